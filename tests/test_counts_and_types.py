"""Column counts of a published report, value types of responses and title counts over days, on made-up rows."""

import datetime as dt
import json

from tallyhall.operators.keys import repeated
from tallyhall.plans import box_office as bo


def test_counts_come_from_the_write(spark, tmp_path):
    schema = "title string, revenue int, rated string"
    report = spark.createDataFrame([("A", 1, "None"), ("A", 1, "None"), ("", None, ""), (" ", 2, "nan")], schema)

    def publish(rows):
        counts = bo.publish_with_counts(rows, str(tmp_path / "grid"), "made_up_counts", str(tmp_path / "table"))
        return [tuple(r) for r in counts.orderBy("position").collect()]

    assert publish(report) == [(1, "title", 4, 0, 1), (2, "revenue", 4, 1, 0), (3, "rated", 4, 3, 1)]
    assert spark.table("made_up_counts").count() == 4
    assert publish(report.limit(0)) == [(1, "title", 0, 0, 0), (2, "revenue", 0, 0, 0), (3, "rated", 0, 0, 0)]
    assert spark.table("made_up_counts").count() == 0


def test_copies_are_not_counted_while_a_file_is_read(spark):
    rows = [("a", None), ("a", None), ("a", "x"), (None, None), (None, None), (None, None), ("b", "x")]
    found = repeated(spark.createDataFrame(rows, "k string, v string"), ["k", "v"])
    lowest = [x for x in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "Aggregate" in x or "Exchange" in x][-1]
    assert "REBALANCE" in lowest
    assert sorted(map(tuple, found.collect()), key=str) == [("a", None, 2), (None, None, 3)]
