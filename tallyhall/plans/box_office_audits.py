"""Audits of the league's inputs: cells and rows that the report silently drops or zeroes.

Each audit lists what a sheet keeper or the scraper's owner should fix, using the same
parsing rules as the report, so that an audit and the report never disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.functions import money_outcome, parse_date_text, parse_float_text, parse_int_text
from tallyhall.operators.near_text import nearest_texts
from tallyhall.plans import box_office as bo
from tallyhall.sources.scratch import staged
from tallyhall.sources.tables import MONEY_COLUMNS, SNAPSHOT_SCHEMA, TableFolder

RULE_TYPES = ["exclusion", "movie", "round"]


def _stack(df: DataFrame, keep: list[str], pairs: dict[str, object], name: str, value: str) -> DataFrame:
    """Unpivot: one output row per input row and entry of ``pairs`` (label -> column)."""
    entries = F.array(*[F.struct(F.lit(k).alias(name), v.alias(value)) for k, v in pairs.items()])
    return df.select(*keep, F.explode(entries).alias("_e")).select(*keep, f"_e.{name}", f"_e.{value}")


def money_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lines per money column and parse outcome; per column the lines sum to the table's line count."""
    lines = TableFolder(spark, root).read("box_office_snapshots", SNAPSHOT_SCHEMA)
    outcomes = _stack(lines, [], {c: money_outcome(c) for c in MONEY_COLUMNS}, "column_name", "outcome")
    return outcomes.groupBy("column_name", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def manual_adds_cast_audit(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank hand-entered cells that still type as NULL, with their raw text."""
    manual = TableFolder(spark, root).manual_adds()
    typed = {
        "revenue": parse_int_text("revenue"),
        "domestic_rev": parse_int_text("domestic_rev"),
        "foreign_rev": parse_int_text("foreign_rev"),
        "release_date": parse_date_text("release_date"),
    }
    cells = manual.select(
        "title",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("raw_value"),
                        ((F.col(c) != "") & t.isNull()).alias("bad"),
                    )
                    for c, t in typed.items()
                ]
            )
        ).alias("cell"),
    )
    bad = cells.where(F.col("cell.bad"))
    return bad.select("title", "cell.column_name", "cell.raw_value")


def rules_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rules sheet rows that form no usable rule, with the first problem that applies."""
    rules = TableFolder(spark, root).rules()
    weighted = F.col("type").isin("movie", "round")
    problem = (
        F.when(~F.col("type").isin(*RULE_TYPES), "unknown_type")
        .when(F.col("value") == "", "blank_value")
        .when(weighted & (F.col("multiplier") == ""), "no_multiplier")
        .when(weighted & parse_float_text("multiplier").isNull(), "bad_multiplier")
    )
    return rules.select("type", "value", "multiplier", problem.alias("problem")).where(F.col("problem").isNotNull())


def title_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sheet titles with no exact scraped match, and the scraped title they match once trimmed and lower-cased."""
    t = TableFolder(spark, root)
    rules = t.rules()
    values = (
        t.draft().select(F.lit("draft_board").alias("source"), F.col("movie").alias("value"))
        .unionByName(t.ratings().select(F.lit("film_ratings").alias("source"), F.col("movie").alias("value")))
        .unionByName(t.manual_adds().select(F.lit("manual_adds").alias("source"), F.col("title").alias("value")))
        .unionByName(
            rules.where(F.col("type").isin("movie", "exclusion")).select(
                F.lit("draft_rules").alias("source"), F.col("value").alias("value")
            )
        )
        .where(F.col("value") != "")
        .distinct()
    )
    scraped = (
        t.read("box_office_snapshots", SNAPSHOT_SCHEMA)
        .select(F.col("release_group").alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    unmatched = values.join(scraped, "value", "left_anti")

    def fold(c):
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    folded = scraped.groupBy(fold(F.col("value")).alias("folded")).agg(F.min("value").alias("folded_match"))
    return unmatched.join(folded, fold(unmatched["value"]) == folded["folded"], "left").select(
        "source", "value", "folded_match"
    )


def title_alias_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Scraped spellings of one title within a release year that differ only in case or surrounding spaces.

    One row per spelling, with its lines and the number of spellings sharing its folded form.
    """
    lines = bo.scan_snapshots(spark, root).where(F.col("release_group").isNotNull())
    spellings = lines.groupBy("release_year", F.col("release_group").alias("title")).agg(F.count(F.lit(1)).alias("lines"))
    folded = spellings.withColumn("folded_title", F.lower(F.regexp_replace("title", r"^\s+|\s+$", "")))
    w = Window.partitionBy("release_year", "folded_title")
    counted = folded.withColumn("spellings", F.count(F.lit(1)).over(w))
    return counted.where(F.col("spellings") >= 2).select("release_year", "folded_title", "title", "lines", "spellings")


def rules_effect(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """Per rules-sheet row (repeats kept): how many rows of the year's report data it changes.

    An exclusion removes the year's scraped lines of its title; a title rule with a
    readable multiplier sets the multiplier of every report row of that title; a round
    rule with a readable multiplier sets it for report rows drafted in that round that no
    title rule covers. Rules of no known type, and unreadable multipliers, change nothing.
    """
    t = TableFolder(spark, root)
    rules = t.rules()
    lines = (
        bo.clean_lines(bo.scan_snapshots(spark, root, year=year))
        .where((F.col("year_part") == year) & F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    report = bo.draft_report(spark, root, year, with_rule=True)
    by_title = report.groupBy("title").agg(F.count(F.lit(1)).alias("report_rows"))
    by_round = (
        report.where(F.col("multiplier_rule") == "round")
        .groupBy("round_drafted")
        .agg(F.count(F.lit(1)).alias("round_rows"))
    )
    readable = parse_float_text("multiplier").isNotNull()
    joined = (
        rules.join(lines, rules["value"] == lines["title"], "left")
        .drop("title")
        .join(by_title, rules["value"] == by_title["title"], "left")
        .drop("title")
        .join(by_round, rules["value"] == by_round["round_drafted"], "left")
    )
    affected = (
        F.when(F.col("type") == "exclusion", F.coalesce("lines", F.lit(0)))
        .when((F.col("type") == "movie") & readable, F.coalesce("report_rows", F.lit(0)))
        .when((F.col("type") == "round") & readable, F.coalesce("round_rows", F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
    )
    return joined.select("type", "value", "multiplier", affected.alias("affected_rows"))


def suggest_titles(titles: DataFrame, lines: DataFrame, most_edits: int = 3) -> DataFrame:
    """The scraped titles that each typed title may mean: the nearest, whatever their case and outer spaces.

    ``titles`` has ``typed_title``; ``lines`` are snapshot lines. Every title at the smallest
    distance is listed as scraped. A title without one within ``most_edits`` characters
    keeps a row with NULLs; blank ones are left out.
    """
    typed = titles.select("typed_title").distinct().withColumn("text", _plain("typed_title")).where("text != ''")
    titles = lines.select(F.col("release_group").alias("scraped_title")).distinct()
    scraped = staged(titles.withColumn("nearest", _plain("scraped_title")).where("nearest != ''"), "scraped-titles")
    found = nearest_texts(typed.select("text").distinct(), scraped.select(F.col("nearest").alias("text")).distinct(), most_edits)
    matches = found.join(scraped, "nearest").select("text", "scraped_title", "distance")
    return typed.join(matches, "text", "left").select("typed_title", "scraped_title", "distance")


def _plain(title: str) -> Column:
    return F.lower(F.regexp_replace(title, r"(?U)^\s+|\s+$", ""))
