"""A growing archive, made up for the tests, read file by file."""

import pytest
from pyspark.sql import functions as F

from tallyhall.sources import increments
from tallyhall.sources.snapshots import scan_snapshot_archive


def put(spark, archive, day, *titles, year=2025):
    lines = spark.createDataFrame([(t, "$1", "$1", "-") for t in titles], "release_group string, worldwide_gross string, domestic_gross string, foreign_gross string")
    lines.coalesce(1).write.mode("overwrite").parquet(f"{archive}/release_year={year}/scraped_date={day}")


def test_each_file_is_read_once(spark, tmp_path, monkeypatch):
    archive, state = str(tmp_path / "archive"), str(tmp_path / "state")

    def run():
        lines, read = increments.lines_kept_current(spark, archive, state, "2025")
        return sorted((str(r["scraped_date"])[:10], r["release_group"]) for r in lines.collect()), read

    assert run() == ([], 0)
    put(spark, archive, "2025-01-01", "A", "B")
    put(spark, archive, "2025-1-2", "A")
    put(spark, archive, "2025-01-01", "Other year", year=2024)
    assert run() == ([("2025-01-01", "A"), ("2025-01-01", "B"), ("2025-01-02", "A")], 2)
    assert run()[1] == 0
    put(spark, archive, "2025-01-01", "A", "C")
    put(spark, archive, "2025-01-03", "D")

    # a run that fails once its lines are written, before its list of files is
    with monkeypatch.context() as patched:
        patched.setattr(increments, "write_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    lines, read = run()
    assert (lines, read) == ([("2025-01-01", "A"), ("2025-01-01", "C"), ("2025-01-02", "A"), ("2025-01-03", "D")], 2)
    whole = scan_snapshot_archive(spark, archive, year="2025")
    current, read = increments.lines_kept_current(spark, archive, state, "2025")
    assert read == 0 and current.columns == whole.columns and current.exceptAll(whole).isEmpty() and whole.exceptAll(current).isEmpty()


def test_lines_are_dealt_out_evenly(spark, tmp_path):
    archive, state = str(tmp_path / "archive"), str(tmp_path / "state")
    put(spark, archive, "2025-01-01", *[f"Title {i}" for i in range(800)])
    put(spark, archive, "2025-01-02", "Title 1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lines, _ = increments.lines_kept_current(spark, archive, state, "2025")
        stored = spark.read.parquet(f"{state}/lines").groupBy(F.input_file_name()).count()
        for portions in (stored, lines.groupBy(F.spark_partition_id()).count()):
            sizes = [r["count"] for r in portions.collect()]
            assert sum(sizes) == 801 and max(sizes) < 400
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
