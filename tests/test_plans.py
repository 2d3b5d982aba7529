"""Physical plans of the report: pruned scans, broadcast lookups, no Python and no nested loops."""

from tallyhall.plans import box_office as bo
from tallyhall.sources.snapshots import land_snapshot_archive, scan_snapshot_archive
from tallyhall.sources.tables import SNAPSHOT_SCHEMA, TableFolder


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def report_plan(spark, root, snapshots_path):
    t = TableFolder(spark, root)
    clean = bo.clean_lines(scan_snapshot_archive(spark, snapshots_path, year="2025"))
    rules = t.rules()
    base = bo.overrides_applied(clean, bo.type_manual_adds(t.manual_adds()), bo.exclusions(rules), "2025")
    return bo.enrich_report(base, t.draft(), t.ratings(), bo.movie_multipliers(rules), bo.round_multipliers(rules))


def assert_no_slow_operators(text):
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text


def test_partitioned_archive_is_pruned_to_the_year(spark, sf0001, tmp_path):
    archive = str(tmp_path / "archive")
    land_snapshot_archive(TableFolder(spark, sf0001).read("box_office_snapshots", SNAPSHOT_SCHEMA), archive)
    report = report_plan(spark, sf0001, archive)
    text = plan_text(report)
    assert "PartitionFilters: [isnotnull(release_year" in text and "(release_year#" in text
    assert_no_slow_operators(text)
    assert report.count() == bo.draft_report(spark, sf0001).count()


def test_flat_archive_pushes_the_year_to_the_scan(spark, sf0001):
    report = bo.draft_report(spark, sf0001)
    text = plan_text(report)
    assert "StringContains(source_file,release_year=2025)" in text
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert_no_slow_operators(text)
