"""The draft league's box-office report.

Scraped snapshot lines are cleaned into typed amounts, one release year is kept, titles
overridden by hand or excluded by the rules sheet are removed, the hand-entered rows are
appended, and each row is enriched with its draft pick, rating and multiplier. The whole
report is one lazy plan: the sheets are small lookups that Spark broadcasts from their
statistics, and the snapshot scan is pruned to the chosen release year.

Functions that take ``(spark, root, ...)`` read the input tables from a folder of
``<name>.parquet`` files; the others are DataFrame-to-DataFrame steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions import parse_date_text, parse_float_text, parse_int_text, parse_money
from tallyhall.functions.render import null_sentinels, render_text
from tallyhall.operators.keys import exclude_keys
from tallyhall.sources.grid import read_grid, write_grid
from tallyhall.sources.increments import lines_kept_current
from tallyhall.sources.lake import replace_table
from tallyhall.sources.snapshots import scan_snapshot_archive
from tallyhall.sources.tables import DRAFT_COLUMNS, MANUAL_ADDS_COLUMNS, RATINGS_COLUMNS, RULES_COLUMNS, TableFolder

REPORT_YEAR = "2025"

REPORT_COLUMNS = [
    "title",
    "revenue",
    "domestic_rev",
    "foreign_rev",
    "loaded_date",
    "round_drafted",
    "overall_pick",
    "multiplier",
    "name",
    "rated",
    "genres",
]


# ---------------------------------------------------------------- cleaning steps


def clean_lines(archive: DataFrame, money_type: str = "int") -> DataFrame:
    """Rename the scraped title and parse the three money texts (0 when they do not parse or fit)."""
    return archive.select(
        F.col("release_group").alias("title"),
        parse_money("worldwide_gross", money_type).alias("revenue"),
        parse_money("domestic_gross", money_type).alias("domestic_rev"),
        parse_money("foreign_gross", money_type).alias("foreign_rev"),
        F.col("scraped_date").alias("loaded_date"),
        F.col("release_year").alias("year_part"),
    )


def type_manual_adds(manual: DataFrame) -> DataFrame:
    """Hand-entered override rows with 32-bit amounts and a date; NULL where a cell does not parse."""
    return manual.select(
        F.col("title").cast("string").alias("title"),
        parse_int_text("revenue").alias("revenue"),
        parse_int_text("domestic_rev").alias("domestic_rev"),
        parse_int_text("foreign_rev").alias("foreign_rev"),
        parse_date_text("release_date").alias("first_seen_date"),
    )


def exclusions(rules: DataFrame) -> DataFrame:
    """Titles of rules whose type is exactly 'exclusion'."""
    return rules.where(F.col("type") == "exclusion").select(F.col("value").alias("movie"))


def movie_multipliers(rules: DataFrame) -> DataFrame:
    """Per-title multipliers: rules of type exactly 'movie', multiplier as a 32-bit float."""
    return rules.where(F.col("type") == "movie").select(
        F.col("value").alias("movie"), parse_float_text("multiplier").alias("multiplier")
    )


def round_multipliers(rules: DataFrame) -> DataFrame:
    """Per-round multipliers: rules of type exactly 'round'; the round stays text."""
    return rules.where(F.col("type") == "round").select(
        F.col("value").alias("round"), parse_float_text("multiplier").alias("multiplier")
    )


# ---------------------------------------------------------------- report steps


def overrides_applied(clean: DataFrame, typed_manual: DataFrame, excluded: DataFrame, year: str) -> DataFrame:
    """One year's scraped rows, less overridden and excluded titles, plus every manual row.

    A manual row removes every scraped line of its title, whatever the date; manual rows
    bypass both the year filter and the exclusions.
    """
    scraped = clean.where((F.col("year_part") == F.lit(year)) & F.col("title").isNotNull())
    scraped = exclude_keys(scraped, "title", typed_manual, "title")
    scraped = exclude_keys(scraped, "title", excluded, "movie")
    scraped = scraped.select("title", "revenue", "domestic_rev", "foreign_rev", "loaded_date")
    manual = typed_manual.select(
        "title",
        "revenue",
        "domestic_rev",
        "foreign_rev",
        F.col("first_seen_date").cast("timestamp_ntz").alias("loaded_date"),
    )
    return scraped.unionByName(manual)


def enrich_report(
    base: DataFrame,
    draft: DataFrame,
    ratings: DataFrame,
    movie_rules: DataFrame,
    round_rules: DataFrame,
    with_rule: bool = False,
) -> DataFrame:
    """Attach draft pick, rating and multiplier by exact-text left joins; nothing is deduplicated.

    The multiplier is the title's rule, else the round's rule, else 1.0: an unreadable
    rule multiplier (NULL) falls through, a 0 does not. ``with_rule`` adds
    ``multiplier_rule`` ('movie', 'round' or 'default'), the rule that set it.
    """
    d = draft.select(
        F.col("movie").alias("_d_movie"), F.col("round").alias("round_drafted"), "overall_pick", "name"
    )
    r = ratings.select(F.col("movie").alias("_r_movie"), "rated", "genres")
    m = movie_rules.select(F.col("movie").alias("_m_movie"), F.col("multiplier").alias("_m_mult"))
    rr = round_rules.select(F.col("round").alias("_rr_round"), F.col("multiplier").alias("_rr_mult"))
    joined = (
        base.join(d, base["title"] == d["_d_movie"], "left")
        .join(r, F.col("title") == F.col("_r_movie"), "left")
        .join(m, F.col("title") == F.col("_m_movie"), "left")
        .join(rr, F.col("round_drafted") == F.col("_rr_round"), "left")
    )
    multiplier = F.coalesce(F.col("_m_mult"), F.col("_rr_mult"), F.lit(1.0).cast("float"))
    rule = F.when(F.col("_m_mult").isNotNull(), "movie").when(F.col("_rr_mult").isNotNull(), "round").otherwise("default")
    extra = [rule.alias("multiplier_rule")] if with_rule else []
    return joined.select(
        "title",
        "revenue",
        "domestic_rev",
        "foreign_rev",
        "loaded_date",
        "round_drafted",
        "overall_pick",
        multiplier.alias("multiplier"),
        "name",
        "rated",
        "genres",
        *extra,
    )


def render_report(report: DataFrame) -> DataFrame:
    """The report as published: every column as text, then 'None' and 'nan' cells as NULL."""
    return null_sentinels(render_text(report))


# ---------------------------------------------------------------- jobs over a table folder


def scan_snapshots(spark: SparkSession, root: str, year: str | None = None) -> DataFrame:
    """Every snapshot line with its path keys (optionally one release year)."""
    return scan_snapshot_archive(spark, TableFolder(spark, root).path("box_office_snapshots"), year=year)


def clean_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned snapshot lines with 32-bit amounts; grosses above 2,147,483,647 become 0."""
    return clean_lines(scan_snapshots(spark, root), "int")


def clean_snapshots_bigint(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned snapshot lines with 64-bit amounts, so grosses above two billion survive."""
    return clean_lines(scan_snapshots(spark, root), "bigint")


def typed_manual_adds(spark: SparkSession, root: str) -> DataFrame:
    return type_manual_adds(TableFolder(spark, root).manual_adds())


def exclusion_rules(spark: SparkSession, root: str) -> DataFrame:
    return exclusions(TableFolder(spark, root).rules())


def movie_multiplier_rules(spark: SparkSession, root: str) -> DataFrame:
    return movie_multipliers(TableFolder(spark, root).rules())


def round_multiplier_rules(spark: SparkSession, root: str) -> DataFrame:
    return round_multipliers(TableFolder(spark, root).rules())


def apply_overrides(
    spark: SparkSession, root: str, year: str = REPORT_YEAR, archive: str | None = None
) -> DataFrame:
    """One year's scraped rows less overridden and excluded titles, plus every manual row.

    ``archive`` points at a snapshot archive stored elsewhere (flat or partitioned);
    by default the folder's ``box_office_snapshots`` table is read.
    """
    t = TableFolder(spark, root)
    clean = clean_lines(scan_snapshot_archive(spark, archive or t.path("box_office_snapshots"), year=year), "int")
    return overrides_applied(clean, type_manual_adds(t.manual_adds()), exclusions(t.rules()), year)


def draft_report(
    spark: SparkSession, root: str, year: str = REPORT_YEAR, with_rule: bool = False, archive: str | None = None
) -> DataFrame:
    """The league's eleven-column report for one release year (plus the multiplier's rule on request)."""
    t = TableFolder(spark, root)
    lines = scan_snapshot_archive(spark, archive or t.path("box_office_snapshots"), year=year)
    return report_of(lines, t.manual_adds(), t.draft(), t.ratings(), t.rules(), year, with_rule)


def report_of(
    lines: DataFrame, manual: DataFrame, draft: DataFrame, ratings: DataFrame, rules: DataFrame, year: str, with_rule: bool = False
) -> DataFrame:
    """The report made from archive lines and the league's four sheets."""
    base = overrides_applied(clean_lines(lines, "int"), type_manual_adds(manual), exclusions(rules), year)
    return enrich_report(base, draft, ratings, movie_multipliers(rules), round_multipliers(rules), with_rule)


def report_from_exports(spark: SparkSession, archive: str, sheets: str, year: str = REPORT_YEAR) -> DataFrame:
    """The report made from the scraper's own folders and from exported worksheets.

    ``sheets`` holds the text grids ``manual_adds``, ``draft_board``, ``film_ratings`` and
    ``draft_rules``, each headed by its column names in any order; further columns are
    ignored, and a column that is missing from a sheet or the archive raises a ValueError.
    """
    wanted = {"manual_adds": MANUAL_ADDS_COLUMNS, "draft_board": DRAFT_COLUMNS, "film_ratings": RATINGS_COLUMNS, "draft_rules": RULES_COLUMNS}
    grids = [read_grid(spark, f"{sheets.rstrip('/')}/{name}", columns) for name, columns in wanted.items()]
    return report_of(scan_snapshot_archive(spark, archive, year=year, partitioned=True), *grids, year)


def report_from_new_files(
    spark: SparkSession, archive: str, state: str, sheets: TableFolder, year: str = REPORT_YEAR
) -> tuple[DataFrame, int]:
    """The report on the whole archive, reading only chart files that are new or changed since the last run.

    ``state`` is a folder that the runs share. The sheets are applied anew to all lines.
    Returns the report and the number of files read.
    """
    lines, files_read = lines_kept_current(spark, archive, state, year)
    return report_of(lines, sheets.manual_adds(), sheets.draft(), sheets.ratings(), sheets.rules(), year), files_read


def report_row_count(spark: SparkSession, root: str, year: str = REPORT_YEAR) -> DataFrame:
    """One row: the number of report rows, repeats counted."""
    return draft_report(spark, root, year).agg(F.count(F.lit(1)).alias("rows"))


def publish_report(
    report: DataFrame, grid_path: str, table_name: str | None = None, table_path: str | None = None
) -> int:
    """Replace the published grid with the rendered report, store it as a table, and count the rows.

    The rendered rows are written once as a named table; the grid is written from that
    table, and the count comes from the table's files, so the report's plan runs once.
    """
    rendered = render_report(report)
    spark = report.sparkSession
    name = table_name or "published_draft_report"
    replace_table(rendered, name, table_path)
    stored = spark.table(name)
    write_grid(stored, grid_path)
    return stored.count()


def publish_with_counts(report: DataFrame, grid_path: str, table_name: str, table_path: str | None = None) -> DataFrame:
    """Publish as ``publish_report`` does, and return the rows, NULL and blank cells of each published column.

    The counts are observed while the table is written, so they are those of the very rows
    that were published and cost no second pass.
    """
    rendered = render_report(report)
    cells = {
        kind: [F.count(F.when(test(F.col(c)), 1)).alias(f"{kind}_{c}") for c in rendered.columns]
        for kind, test in {"nulls": lambda c: c.isNull(), "blanks": lambda c: c == ""}.items()
    }
    written = Observation("published cells")
    replace_table(rendered.observe(written, F.count(F.lit(1)).alias("rows"), *cells["nulls"], *cells["blanks"]), table_name, table_path)
    spark = report.sparkSession
    write_grid(spark.table(table_name), grid_path)
    seen = written.get
    rows = [(i, c, seen["rows"], seen[f"nulls_{c}"], seen[f"blanks_{c}"]) for i, c in enumerate(rendered.columns, 1)]
    return spark.createDataFrame(rows, "position int, column_name string, rows bigint, nulls bigint, blanks bigint")
