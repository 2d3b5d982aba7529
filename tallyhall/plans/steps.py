"""The report's and the ingest's individual steps, each over a folder of tables.

Every function returns the result of one step on the real inputs, so an intermediate
table can be inspected or checked on its own: the report's anti and left joins, its key
lists, the path and money parsing, multiplier resolution and rendering; the payloads'
first result sets, season labels, season-type slugs and slice keys; and the per-endpoint
extraction of the slices a refresh would land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions import (
    drop_first_char as first_char_dropped,
    parse_scrape_date as scrape_date,
    path_key as key_in_path,
    season_label as label_of_season,
    season_type_slug as slug_of_season_type,
    slice_key as key_of_slice,
    strip_commas as commas_stripped,
)
from tallyhall.functions.render import render_text
from tallyhall.operators.keys import exclude_keys
from tallyhall.plans import box_office as bo
from tallyhall.plans import lake
from tallyhall.sources.tables import MONEY_COLUMNS, SNAPSHOT_SCHEMA, TableFolder
from tallyhall.sources.tables import register_views as register_named_views

# ---------------------------------------------------------------- report steps


def _year_rows(spark: SparkSession, root: str, year: str) -> DataFrame:
    lines = bo.scan_snapshots(spark, root, year=year)
    return bo.clean_lines(lines).where((F.col("year_part") == year) & F.col("title").isNotNull())


def draft_picks(spark: SparkSession, root: str) -> DataFrame:
    """The draft sheet's four columns, all text."""
    return TableFolder(spark, root).draft().select("round", "overall_pick", "name", "movie")


def ratings(spark: SparkSession, root: str) -> DataFrame:
    """The ratings sheet's three columns, all text."""
    return TableFolder(spark, root).ratings().select("movie", "rated", "genres")


def filter_release_year(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """Cleaned lines of one release year, read with the year pushed to the scan."""
    return bo.clean_lines(bo.scan_snapshots(spark, root, year=year)).where(F.col("year_part") == year)


def drop_overridden_titles(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """One year's titled lines whose title has no hand-entered row."""
    manual = bo.type_manual_adds(TableFolder(spark, root).manual_adds())
    return exclude_keys(_year_rows(spark, root, year), "title", manual, "title")


def drop_excluded_titles(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """One year's titled lines whose title is on no exclusion rule."""
    excluded = bo.exclusions(TableFolder(spark, root).rules())
    return exclude_keys(_year_rows(spark, root, year), "title", excluded, "movie")


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """The distinct keys of the two exclusion lists: overridden titles and excluded titles."""
    t = TableFolder(spark, root)
    manual = bo.type_manual_adds(t.manual_adds()).select(F.lit("manual_adds").alias("list"), F.col("title").alias("key"))
    excluded = bo.exclusions(t.rules()).select(F.lit("exclusions").alias("list"), F.col("movie").alias("key"))
    return manual.unionByName(excluded).distinct()


def _base(spark: SparkSession, root: str, year: str) -> DataFrame:
    return bo.apply_overrides(spark, root, year)


def join_draft(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """Report base rows with round, pick and drafter; undrafted titles keep NULLs."""
    d = TableFolder(spark, root).draft().select(
        F.col("movie").alias("_movie"), F.col("round").alias("round_drafted"), "overall_pick", "name"
    )
    base = _base(spark, root, year)
    return base.join(d, base["title"] == d["_movie"], "left").drop("_movie")


def join_ratings(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """Report base rows with rating and genres."""
    r = TableFolder(spark, root).ratings().select(F.col("movie").alias("_movie"), "rated", "genres")
    base = _base(spark, root, year)
    return base.join(r, base["title"] == r["_movie"], "left").drop("_movie")


def join_movie_multiplier(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """Report base rows with the title's own multiplier rule."""
    m = bo.movie_multipliers(TableFolder(spark, root).rules()).withColumnRenamed("movie", "_movie")
    base = _base(spark, root, year)
    return base.join(m, base["title"] == m["_movie"], "left").drop("_movie")


def join_round_multiplier(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """Drafted report rows with the multiplier of the round they were drafted in."""
    rr = bo.round_multipliers(TableFolder(spark, root).rules()).withColumnRenamed("round", "_round")
    drafted = join_draft(spark, root, year)
    return drafted.join(rr, drafted["round_drafted"] == rr["_round"], "left").drop("_round")


def resolve_multiplier(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """Per report row: the title rule's and the round rule's multipliers and the one that applies."""
    t = TableFolder(spark, root)
    rules = t.rules()
    m = bo.movie_multipliers(rules).select(F.col("movie").alias("_movie"), F.col("multiplier").alias("movie_multiplier"))
    rr = bo.round_multipliers(rules).select(F.col("round").alias("_round"), F.col("multiplier").alias("round_multiplier"))
    drafted = join_draft(spark, root, year).select("title", "round_drafted")
    joined = drafted.join(m, drafted["title"] == m["_movie"], "left").join(
        rr, F.col("round_drafted") == F.col("_round"), "left"
    )
    resolved = F.coalesce("movie_multiplier", "round_multiplier", F.lit(1.0).cast("float"))
    return joined.select("title", "round_drafted", "movie_multiplier", "round_multiplier", resolved.alias("multiplier"))


def stringify(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """The report with every column rendered as text, before sentinel cells are cleared."""
    return render_text(bo.draft_report(spark, root, year))


def null_sentinels(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """The report as published: text, with 'None' and 'nan' cells turned into NULL."""
    return bo.render_report(bo.draft_report(spark, root, year))


DRAFTER_LINES_SQL = """
select name as drafter, count(distinct movie) as films, count(c.title) as chart_lines, max(c.revenue) as best_revenue
from draft_board left join clean_snapshots as c on c.title = movie
where name <> ''
group by name
"""


def register_views(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """Register the cleaned inputs as views for Spark SQL, and query them for each drafter's chart presence.

    Registering a name again replaces the earlier view. The query gives, per drafter, the
    films picked, the year's chart lines of these films and their highest gross.
    """
    t = TableFolder(spark, root)
    rules = t.rules()
    register_named_views(
        {
            "clean_snapshots": bo.clean_lines(bo.scan_snapshots(spark, root, year=year)),
            "typed_manual_adds": bo.type_manual_adds(t.manual_adds()),
            "exclusion_rules": bo.exclusions(rules),
            "movie_multiplier_rules": bo.movie_multipliers(rules),
            "round_multiplier_rules": bo.round_multipliers(rules),
            "draft_board": t.draft(),
            "film_ratings": t.ratings(),
        }
    )
    return spark.sql(DRAFTER_LINES_SQL)


# ---------------------------------------------------------------- path and money parsing


def path_key(spark: SparkSession, root: str) -> DataFrame:
    """Per chart file: the release-year and scrape-date texts its path encodes ('' when absent)."""
    files = TableFolder(spark, root).read("box_office_snapshots", SNAPSHOT_SCHEMA).select("source_file").distinct()
    return files.select(
        "source_file",
        key_in_path("source_file", "release_year").alias("release_year"),
        key_in_path("source_file", "scraped_date").alias("scraped_date"),
    )


def parse_scrape_date(spark: SparkSession, root: str) -> DataFrame:
    """Per chart file: its scrape date parsed strictly; a bad date fails the job."""
    keys = path_key(spark, root)
    return keys.select("source_file", "scraped_date", scrape_date("scraped_date").alias("loaded_date"))


def _money_cells(spark: SparkSession, root: str) -> DataFrame:
    lines = TableFolder(spark, root).read("box_office_snapshots", SNAPSHOT_SCHEMA)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in MONEY_COLUMNS])
    return lines.select(F.explode(cells).alias("c")).select("c.column_name", "c.cell")


def drop_first_char(spark: SparkSession, root: str) -> DataFrame:
    """Each money cell and its text without the first character (the currency sign when present)."""
    return _money_cells(spark, root).select("column_name", "cell", first_char_dropped("cell").alias("rest"))


def strip_commas(spark: SparkSession, root: str) -> DataFrame:
    """Each money cell and its text without the first character and every comma."""
    return _money_cells(spark, root).select(
        "column_name", "cell", commas_stripped(first_char_dropped("cell")).alias("digits")
    )


# ---------------------------------------------------------------- payload steps


def first_result_set(spark: SparkSession, root: str) -> DataFrame:
    """Per well-formed fetch: its first result set's header list and number of rows."""
    catalog = lake.fetch_catalog(TableFolder(spark, root).payloads())
    return catalog.where(F.col("status").isin("usable", "empty")).select(
        "fetch_id", "endpoint", "season", "season_type", "headers", F.col("n_rows").alias("rows")
    )


def season_label(spark: SparkSession, root: str) -> DataFrame:
    """Each season start year in the fetch table with its label ('2024-25', '1999-00')."""
    seasons = TableFolder(spark, root).payloads().select("season").distinct()
    return seasons.select("season", label_of_season("season").alias("formatted_season"))


def season_type_slug(spark: SparkSession, root: str) -> DataFrame:
    """Each season-type label the fetches were requested with, and its lake slug."""
    p = TableFolder(spark, root).payloads()
    labels = p.select(F.get_json_object("payload", "$.parameters.SeasonType").alias("season_type_label"))
    labels = labels.where(F.col("season_type_label").isNotNull()).distinct()
    return labels.select("season_type_label", slug_of_season_type("season_type_label").alias("season_type"))


def slice_key(spark: SparkSession, root: str) -> DataFrame:
    """Each slice that has a fetch, with the key its lake folder is written under."""
    catalog = lake.fetch_catalog(TableFolder(spark, root).payloads())
    slices = catalog.select("endpoint", "season", "season_type").distinct()
    return slices.select("endpoint", "season", "season_type", key_of_slice("endpoint", "season", "season_type").alias("slice_key"))


def _extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    spec = lake.endpoint(name)
    payloads = TableFolder(spark, root).payloads()
    first, last = lake.season_range(full_refresh=True)
    chosen = lake.chosen_fetches(lake.fetch_catalog(payloads.where(F.col("endpoint") == name)), [name], first, last)
    rows = lake.decoded_fetches(payloads, chosen, spec, spec.payload_schema)
    keys = [F.col(k) for k in spec.keys]
    st = F.col("season_type") if "season_type" in spec.keys else None
    return rows.select(key_of_slice(F.lit(name), "season", st).alias("slice_key"), *keys, *spec.payload_schema)


def extract_team_game_logs(spark: SparkSession, root: str) -> DataFrame:
    """Team game logs of every requested season and season type, from each slice's latest usable fetch."""
    return _extract(spark, root, "teamgamelogs")


def extract_player_game_logs(spark: SparkSession, root: str) -> DataFrame:
    """Player game logs of every requested season and season type, from each slice's latest usable fetch."""
    return _extract(spark, root, "playergamelogs")


def extract_player_index(spark: SparkSession, root: str) -> DataFrame:
    """The player index of every requested season, from each season's latest usable fetch."""
    return _extract(spark, root, "playerindex")
