"""Box-office analytics over the snapshot archive and the league's sheets.

Snapshots are cumulative: each chart file lists a title's gross to date, and a title
may be listed many times in one file. The building block is one row per title, release
year and scrape day holding that day's largest figures; everything else is computed
from it or from the cleaned lines with map-side pre-aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.functions.paths import parse_scrape_date, path_key
from tallyhall.operators.keys import repeated
from tallyhall.operators.latest import change_from_previous, max_row, top_n
from tallyhall.plans import box_office as bo
from tallyhall.sources.tables import SNAPSHOT_SCHEMA, TableFolder

# ---------------------------------------------------------------- building blocks


def titled_lines(clean: DataFrame) -> DataFrame:
    """Cleaned lines with a title, keyed by ``release_year``."""
    return clean.where(F.col("title").isNotNull()).select(
        "title", F.col("year_part").alias("release_year"), "loaded_date", "revenue", "domestic_rev", "foreign_rev"
    )


def daily_figures(clean: DataFrame) -> DataFrame:
    """One row per (title, release_year, loaded_date): the day's line with the largest figures."""
    best = max_row(
        ["title", "release_year", "loaded_date"], titled_lines(clean), ["revenue", "domestic_rev", "foreign_rev"]
    )
    return best.select(
        "title",
        "release_year",
        "loaded_date",
        F.col("best.revenue").alias("revenue"),
        F.col("best.domestic_rev").alias("domestic_rev"),
        F.col("best.foreign_rev").alias("foreign_rev"),
    )


def daily_revenue(clean: DataFrame) -> DataFrame:
    """One row per (title, release_year, loaded_date) with that day's largest worldwide gross.

    A plain ``max`` keeps a fixed-width buffer, so Spark runs it as a hash aggregate.
    """
    return (
        titled_lines(clean)
        .groupBy("title", "release_year", "loaded_date")
        .agg(F.max("revenue").alias("revenue"))
    )


def latest_figures(clean: DataFrame) -> DataFrame:
    """Each title's figures on its latest scrape date per release year, and its number of scrape days."""
    daily = daily_figures(clean)
    last = daily.groupBy("title", "release_year").agg(
        F.max(F.struct("loaded_date", "revenue", "domestic_rev", "foreign_rev")).alias("last"),
        F.count(F.lit(1)).alias("scrape_days"),
    )
    return last.select(
        "title",
        "release_year",
        F.col("last.loaded_date").alias("loaded_date"),
        F.col("last.revenue").alias("revenue"),
        F.col("last.domestic_rev").alias("domestic_rev"),
        F.col("last.foreign_rev").alias("foreign_rev"),
        "scrape_days",
    )


def latest_revenue(clean: DataFrame) -> DataFrame:
    """Each title's worldwide gross on its latest scrape date per release year, and its scrape days.

    The same revenue as ``latest_figures`` (the chosen line has the day's largest
    revenue), built from ``daily_revenue`` so that the pass over the lines is a hash
    aggregate; only the one-row-per-day table is ordered.
    """
    last = daily_revenue(clean).groupBy("title", "release_year").agg(
        F.max(F.struct("loaded_date", "revenue")).alias("last"), F.count(F.lit(1)).alias("scrape_days")
    )
    return last.select(
        "title",
        "release_year",
        F.col("last.loaded_date").alias("loaded_date"),
        F.col("last.revenue").alias("revenue"),
        "scrape_days",
    )


def latest_report_rows(report: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` + title, the report row with the latest date (NULL last), then largest revenue (NULL last).

    Struct ordering puts NULL fields first, so ``max`` prefers non-NULL dates and revenues.
    """
    best = max_row([*keys, "title"], report, ["loaded_date", "revenue", "multiplier"], "latest")
    return best.select(
        *keys,
        "title",
        F.col("latest.revenue").cast("bigint").alias("value"),
        F.col("latest.multiplier").alias("multiplier"),
    )


def ordered_sum(points: Column | str) -> Column:
    """Sum of a drafter's points in ascending order, so that it does not depend on how rows were partitioned.

    The list behind it holds one entry per drafted title.
    """
    return F.aggregate(F.array_sort(F.collect_list(points)), F.lit(0.0), lambda total, x: total + x)


# ---------------------------------------------------------------- jobs over a table folder


def latest_gross_per_title(spark: SparkSession, root: str) -> DataFrame:
    return latest_figures(bo.clean_snapshots_bigint(spark, root))


def _latest_revenue(spark: SparkSession, root: str) -> DataFrame:
    return latest_revenue(bo.clean_snapshots_bigint(spark, root))


def daily_gross_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each title's largest daily worldwide gross, per release year."""
    daily = daily_revenue(bo.clean_snapshots_bigint(spark, root))
    changed = change_from_previous(daily, ["title", "release_year"], "loaded_date", "revenue")
    return changed.select(
        "title", "release_year", "loaded_date", "revenue", (F.col("revenue") - F.col("prev_value")).alias("change")
    )


def gross_decreases(spark: SparkSession, root: str) -> DataFrame:
    """Scrape dates on which a title's largest daily worldwide gross is below that of its previous date."""
    daily = daily_revenue(bo.clean_snapshots_bigint(spark, root))
    changed = change_from_previous(daily, ["title", "release_year"], "loaded_date", "revenue")
    return changed.where(F.col("revenue") < F.col("prev_value")).select(
        "title",
        F.col("release_year").alias("year_part"),
        F.col("prev").alias("prev_date"),
        "loaded_date",
        F.col("prev_value").alias("prev_revenue"),
        "revenue",
    )


def title_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    lines = bo.scan_snapshots(spark, root).where(F.col("release_group").isNotNull())
    return lines.groupBy(F.col("release_group").alias("title"), "release_year").agg(
        F.min("scraped_date").cast("date").alias("first_seen"),
        F.max("scraped_date").cast("date").alias("last_seen"),
        F.count(F.lit(1)).alias("lines"),
    )


def cross_year_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles filed under two or more release years, with those years and all their lines."""
    lines = bo.scan_snapshots(spark, root).where(F.col("release_group").isNotNull())
    per_year = lines.groupBy(F.col("release_group").alias("title"), "release_year").agg(F.count(F.lit(1)).alias("n"))
    per_title = per_year.groupBy("title").agg(
        F.sort_array(F.collect_list("release_year")).alias("years"), F.sum("n").alias("lines")
    )
    return per_title.where(F.size("years") >= 2)


def snapshot_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct titles per chart file, with the keys its path encodes."""
    lines = TableFolder(spark, root).read("box_office_snapshots", SNAPSHOT_SCHEMA)
    per_title = lines.groupBy("source_file", "release_group").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_title.groupBy("source_file").agg(
        F.sum("n").alias("lines"), F.count("release_group").alias("titles")
    )
    return per_file.select(
        "source_file",
        path_key("source_file", "release_year").alias("release_year"),
        parse_scrape_date(path_key("source_file", "scraped_date")).cast("date").alias("scraped_date"),
        "lines",
        "titles",
    )


def duplicate_snapshot_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = TableFolder(spark, root).read("box_office_snapshots", SNAPSHOT_SCHEMA)
    return repeated(lines, SNAPSHOT_SCHEMA.fieldNames())


def missing_scrape_days(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days strictly inside each release year's scrape span with no file for that year."""
    paths = TableFolder(spark, root).read("box_office_snapshots", SNAPSHOT_SCHEMA).select("source_file").distinct()
    files = paths.select(
        path_key("source_file", "release_year").alias("release_year"),
        parse_scrape_date(path_key("source_file", "scraped_date")).cast("date").alias("day"),
    ).distinct()
    span = files.groupBy("release_year").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    inside = span.where(F.datediff("last", "first") >= 2).select(
        "release_year",
        F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1))).alias("missing_date"),
    )
    return inside.join(
        files.withColumnRenamed("day", "missing_date"), ["release_year", "missing_date"], "left_anti"
    )


def rating_mix_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Titles per release year and rating; no match, '', 'None' and 'nan' count as 'unrated'."""
    titles = _latest_revenue(spark, root).select("title", "release_year")
    ratings = TableFolder(spark, root).ratings().select(F.col("movie").alias("title"), "rated")
    joined = titles.join(ratings, "title", "left")
    rated = F.when(F.col("rated").isNull() | F.col("rated").isin("", "None", "nan"), "unrated").otherwise(F.col("rated"))
    pairs = joined.select("release_year", rated.alias("rated"), "title").distinct()
    return pairs.groupBy("release_year", "rated").agg(F.count(F.lit(1)).alias("titles"))


def genre_gross_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles and their summed latest gross per genre named in the ratings sheet."""
    ratings = TableFolder(spark, root).ratings()
    genres = (
        ratings.select(F.col("movie").alias("title"), F.explode(F.split("genres", ",", -1)).alias("part"))
        .select("title", F.regexp_replace("part", r"^\s+|\s+$", "").alias("genre"))
        .where(~F.col("genre").isin("", "nan"))
        .distinct()
    )
    latest = _latest_revenue(spark, root).select("title", "release_year", "revenue")
    pairs = genres.join(latest, "title").select("genre", "title", "release_year", "revenue").distinct()
    return pairs.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("revenue").cast("bigint").alias("total_revenue")
    )


def top_titles_by_gross(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    latest = _latest_revenue(spark, root)
    ranked = top_n(latest, ["release_year"], [F.col("revenue").desc(), F.col("title").asc()], n)
    return ranked.select("release_year", F.col("rank").cast("int"), "title", "revenue")


def undrafted_top_grossers(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR, n: int = 20) -> DataFrame:
    """The ``n`` biggest titles of one release year that match no draft board movie exactly."""
    lines = bo.clean_lines(bo.scan_snapshots(spark, root, year=year), "bigint")
    latest = latest_revenue(lines)
    drafted = TableFolder(spark, root).draft().select(F.col("movie").alias("title")).distinct()
    undrafted = latest.join(drafted, "title", "left_anti").select("title", "revenue")
    top = undrafted.orderBy(F.col("revenue").desc(), F.col("title").asc()).limit(n)
    return top_n(top, [], [F.col("revenue").desc(), F.col("title").asc()], n).select(
        F.col("rank").cast("int"), "title", "revenue"
    )


def drafter_standings(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """Per drafter: drafted titles, their latest gross and multiplier-weighted points, densely ranked."""
    report = bo.draft_report(spark, root, year).where(F.col("name").isNotNull())
    latest = latest_report_rows(report, ["name"])
    value = F.coalesce(F.col("value"), F.lit(0))
    per_name = latest.groupBy("name").agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum(value).cast("bigint").alias("total_revenue"),
        ordered_sum(value.cast("double") * F.col("multiplier").cast("double")).alias("points"),
    )
    return per_name.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("points").desc())).cast("int"))


def round_summary(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    report = bo.draft_report(spark, root, year).where(F.col("round_drafted").isNotNull())
    latest = latest_report_rows(report, ["round_drafted"])
    per_round = latest.groupBy("round_drafted").agg(
        F.count(F.lit(1)).alias("titles"), F.sum(F.coalesce(F.col("value"), F.lit(0))).cast("bigint").alias("total_revenue")
    )
    return per_round.withColumn("avg_revenue", F.col("total_revenue") / F.col("titles"))


def approx_distinct_titles_per_year(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL titles per release year (HyperLogLog++, about 1% error).

    Every release year found in the paths gets a row; NULL titles are not counted.
    """
    lines = bo.scan_snapshots(spark, root)
    return lines.groupBy("release_year").agg(
        F.approx_count_distinct("release_group", rsd).cast("double").alias("approx_titles")
    )


def approx_gross_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    latest = _latest_revenue(spark, root)
    q = latest.groupBy("release_year").agg(
        F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "release_year",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def repeated_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys that occur more than once and so multiply report rows."""
    t = TableFolder(spark, root)
    rules = t.rules()
    keys = (
        t.ratings().select(F.lit("film_ratings").alias("source"), F.col("movie").alias("key_value"))
        .unionByName(t.draft().select(F.lit("draft_board").alias("source"), F.col("movie").alias("key_value")))
        .unionByName(
            rules.where(F.col("type") == "movie").select(F.lit("movie_rules").alias("source"), F.col("value").alias("key_value"))
        )
        .unionByName(
            rules.where(F.col("type") == "round").select(F.lit("round_rules").alias("source"), F.col("value").alias("key_value"))
        )
    )
    return repeated(keys, ["source", "key_value"])


def report_points_per_title(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """Each drafted title's latest gross times its multiplier: the points the standings add up.

    The latest row of a (drafter, title) is chosen as in the standings; ``multiplier_rule``
    says whether a title rule, a round rule or the default 1.0 set the multiplier.
    """
    report = bo.draft_report(spark, root, year, with_rule=True).where(F.col("name").isNotNull())
    best = max_row(
        ["name", "title"], report, ["loaded_date", "revenue", "multiplier", "round_drafted", "multiplier_rule"], "latest"
    )
    value = F.col("latest.revenue").cast("bigint")
    return best.select(
        "name",
        "title",
        F.col("latest.round_drafted").alias("round_drafted"),
        F.col("latest.loaded_date").alias("loaded_date"),
        value.alias("revenue"),
        F.col("latest.multiplier").alias("multiplier"),
        F.col("latest.multiplier_rule").alias("multiplier_rule"),
        (F.coalesce(value, F.lit(0)).cast("double") * F.col("latest.multiplier").cast("double")).alias("points"),
    )
