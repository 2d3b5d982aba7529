"""The report on a small hand-made case (all values invented for the test)."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhall.plans import box_office as bo
from tallyhall.sources.snapshots import land_snapshot_archive, scan_snapshot_archive
from tallyhall.sources.tables import SNAPSHOT_SCHEMA

ARCHIVE = "s3://archive/release_year={y}/scraped_date={d}/data.parquet"
SNAPSHOTS = [
    ("Alpha", "$1,500", "$1,000", "$500", 2025, "2025-03-01"),
    ("Alpha", "$2,000", "$1,200", "$800", 2025, "2025-03-02"),
    ("Bravo", "$900", "$900", "-", 2025, "2025-03-01"),
    ("Charlie", "$2,200,000,000", "$200,000,000", "$2,000,000,000", 2025, "2025-03-01"),
    ("Delta", "$70", "$30", "$40", 2025, "2025-03-01"),
    ("Echo", "$10", "$5", "$5", 2025, "2025-03-01"),
    ("Foxtrot", "$99", "$99", "-", 2024, "2025-03-01"),
    (None, "$1", "$1", "-", 2025, "2025-03-01"),
    ("Hotel", "1234", None, "", 2025, "2025-03-02"),
]
DRAFT = [("1", "1", "Ann", "Alpha"), ("1", "2", "Bo", "Bravo"), ("2", "3", "Ann", "Delta")]
RATINGS = [("Alpha", "PG", "Action, Comedy"), ("Bravo", "None", ""), ("Charlie", "R", "Drama"), ("Charlie", "PG-13", "Drama")]
MANUAL = [("Delta", "100", "60", "40", "2025-02-14"), ("Golf", "1,000", "", "5", "3/1/2025"), ("India", "7", "7", "0", "2024-12-25")]
RULES = [
    ("exclusion", "Echo", ""), ("exclusion", "India", ""), ("movie", "Alpha", "1.5"), ("movie", "Bravo", ""),
    ("round", "1", "2"), ("round", "02", "5"), ("Movie", "Charlie", "9"),
]
T = dt.datetime
EXPECTED = [
    ("Alpha", 1500, 1000, 500, T(2025, 3, 1), "1", "1", 1.5, "Ann", "PG", "Action, Comedy"),
    ("Alpha", 2000, 1200, 800, T(2025, 3, 2), "1", "1", 1.5, "Ann", "PG", "Action, Comedy"),
    ("Bravo", 900, 900, 0, T(2025, 3, 1), "1", "2", 2.0, "Bo", "None", ""),
    ("Charlie", 0, 200000000, 2000000000, T(2025, 3, 1), None, None, 1.0, None, "R", "Drama"),
    ("Charlie", 0, 200000000, 2000000000, T(2025, 3, 1), None, None, 1.0, None, "PG-13", "Drama"),
    ("Delta", 100, 60, 40, T(2025, 2, 14), "2", "3", 1.0, "Ann", None, None),
    ("Golf", None, None, 5, None, None, None, 1.0, None, None, None),
    ("Hotel", 234, 0, 0, T(2025, 3, 2), None, None, 1.0, None, None, None),
    ("India", 7, 7, 0, T(2024, 12, 25), None, None, 1.0, None, None, None),
]


def sheets(spark):
    return (
        spark.createDataFrame(DRAFT, "round string, overall_pick string, name string, movie string"),
        spark.createDataFrame(RATINGS, "movie string, rated string, genres string"),
        spark.createDataFrame(MANUAL, "title string, revenue string, domestic_rev string, foreign_rev string, release_date string"),
        spark.createDataFrame(RULES, "type string, value string, multiplier string"),
    )


def flat_lines(spark):
    rows = [(t, w, d, f, ARCHIVE.format(y=y, d=s)) for t, w, d, f, y, s in SNAPSHOTS]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def report_from(archive, spark):
    draft, ratings, manual, rules = sheets(spark)
    clean = bo.clean_lines(archive, "int")
    base = bo.overrides_applied(clean, bo.type_manual_adds(manual), bo.exclusions(rules), "2025")
    return bo.enrich_report(base, draft, ratings, bo.movie_multipliers(rules), bo.round_multipliers(rules))


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_golden_report_from_partitioned_archive(spark, tmp_path):
    root = str(tmp_path / "archive")
    land_snapshot_archive(flat_lines(spark), root)
    report = report_from(scan_snapshot_archive(spark, root, year="2025"), spark)
    assert report.columns == bo.REPORT_COLUMNS
    assert sorted_rows(report) == sorted(EXPECTED, key=repr)
    assert dict(report.dtypes)["multiplier"] == "float"
    assert dict(report.dtypes)["loaded_date"] == "timestamp_ntz"


def test_golden_report_from_flat_lines(spark, tmp_path):
    path = str(tmp_path / "flat")
    flat_lines(spark).write.parquet(path)
    report = report_from(scan_snapshot_archive(spark, path, year="2025"), spark)
    assert sorted_rows(report) == sorted(EXPECTED, key=repr)


def test_publishing_turns_sentinels_into_null(spark, tmp_path):
    archive = scan_snapshot_archive(spark, str(_flat(spark, tmp_path)), year="2025")
    published = bo.render_report(report_from(archive, spark))
    bravo = published.where(F.col("title") == "Bravo").first()
    assert bravo["rated"] is None and bravo["genres"] == "" and bravo["multiplier"] == "2.0"
    golf = published.where(F.col("title") == "Golf").first()
    assert golf["revenue"] is None and golf["loaded_date"] is None and golf["foreign_rev"] == "5"


def test_blank_manual_title_removes_only_blank_titles(spark, tmp_path):
    draft, ratings, manual, rules = sheets(spark)
    blank = spark.createDataFrame([("", "", "", "", "")], manual.schema)
    clean = bo.clean_lines(scan_snapshot_archive(spark, str(_flat(spark, tmp_path)), year="2025"), "int")
    base = bo.overrides_applied(clean, bo.type_manual_adds(manual.unionByName(blank)), bo.exclusions(rules), "2025")
    titles = sorted(r["title"] for r in base.collect())
    assert "Alpha" in titles and "" in titles and titles.count("Alpha") == 2


def _flat(spark, tmp_path):
    path = tmp_path / "flat-lines"
    if not path.exists():
        flat_lines(spark).write.parquet(str(path))
    return path


def test_republishing_a_shorter_report_leaves_no_old_rows(spark, tmp_path):
    archive = scan_snapshot_archive(spark, str(_flat(spark, tmp_path)), year="2025")
    report = report_from(archive, spark)
    grid, table = str(tmp_path / "grid"), str(tmp_path / "table")
    assert bo.publish_report(report, grid, "golden_report", table) == len(EXPECTED)
    shorter = report.where(F.col("title") == "Alpha")
    assert bo.publish_report(shorter, grid, "golden_report", table) == 2
    from tallyhall.sources.grid import read_grid

    assert read_grid(spark, grid).count() == 2 and spark.table("golden_report").count() == 2


@settings(max_examples=10, deadline=None)
@given(st.lists(st.sampled_from(["Alpha", "Bravo", "Charlie", "Delta", "Zulu", ""]), unique=True))
def test_unique_lookup_keys_keep_the_row_count(spark, tmp_path_factory, drafted):
    path = tmp_path_factory.mktemp("lines")
    flat_lines(spark).write.mode("overwrite").parquet(str(path))
    _, ratings, manual, rules = sheets(spark)
    draft = spark.createDataFrame(
        [(str(i), str(i), "Made-up drafter", t) for i, t in enumerate(drafted)],
        "round string, overall_pick string, name string, movie string",
    )
    one_rating = spark.createDataFrame([(t, "PG", "") for t in drafted], ratings.schema)
    no_rules = spark.createDataFrame([], rules.schema)
    clean = bo.clean_lines(scan_snapshot_archive(spark, str(path), year="2025"), "int")
    base = bo.overrides_applied(clean, bo.type_manual_adds(manual), bo.exclusions(no_rules), "2025")
    report = bo.enrich_report(base, draft, one_rating, bo.movie_multipliers(no_rules), bo.round_multipliers(no_rules))
    assert report.count() == base.count()
