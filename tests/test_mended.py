"""Edge cases of payload checks, text rendering, archive headings, request failures and reruns, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from tallyhall.functions.money import money_outcome
from tallyhall.functions.render import render_text
from tallyhall.plans import steps
from tallyhall.sources.payloads import classify_payloads
from tallyhall.sources.requests import Response, fetch_requests, land_fetches
from tallyhall.sources.snapshots import scan_snapshot_archive
from tallyhall.sources.tables import PAYLOAD_SCHEMA


def test_payload_must_be_one_json_object(spark):
    good = '{"resultSets": [{"name": "x", "headers": ["A"], "rowSet": [[1]]}]}'
    cases = {good: None, "\n" + good: None, "\t " + good + "\n": None}
    cases |= {good + x: "not_json" for x in (" trailing", good, "}", "]", "," + good)}
    cases |= {"": "not_json", "[" + good + "]": "not_json", good[:-1]: "not_json", "1": "not_json", "null": "not_json", "{}": "bad_shape"}
    now = dt.datetime(2025, 1, 1)
    rows = [(i, "playerindex", 2024, None, now, 200, text) for i, text in enumerate(cases)]
    got = {x.fetch_id: x.reason for x in classify_payloads(spark.createDataFrame(rows, PAYLOAD_SCHEMA)).collect()}
    assert got == dict(enumerate(cases.values()))


def test_money_before_a_line_feed_is_not_parsed(spark):
    row = spark.createDataFrame([("$123\n", "$123")], "a string, b string").select(money_outcome("a"), money_outcome("b")).first()
    assert tuple(row) == ("other", "parsed")


def test_floats_print_without_exponent(spark):
    table = spark.createDataFrame([(x,) for x in (0.0005, 12345678.0, 1.5, 1.0, 0.75, None, float("nan"))], "m double")
    got = [x.m for x in render_text(table.select(F.col("m").cast("float").alias("m"))).collect()]
    assert got == ["0.0005", "12345678.0", "1.5", "1.0", "0.75", None, "NaN"]


def test_archive_with_the_scrapers_headings(spark, tmp_path):
    lines = spark.createDataFrame([("Film", "$5", "$3", "$2", "2025", "2025-01-02")], "`Release Group` string, Worldwide string, Domestic string, Foreign string, release_year string, scraped_date string")
    lines.write.partitionBy("release_year", "scraped_date").parquet(str(tmp_path / "archive"))
    row = scan_snapshot_archive(spark, str(tmp_path / "archive"), year="2025").first()
    assert (row.release_group, row.worldwide_gross, row.release_year, row.scraped_date) == ("Film", "$5", "2025", dt.datetime(2025, 1, 2))


def test_two_days_of_requests_keep_all_fetches(spark, tmp_path):
    requests = spark.createDataFrame(
        [("teamgamelogs", s, f"{s}-{s % 100 + 1}", "Playoffs", "playoffs") for s in (2022, 2023)],
        "endpoint string, season long, formatted_season string, season_type_label string, season_type string",
    )

    def fetch(endpoint, season, kind):
        if season == "2022-23":
            raise TimeoutError("made up for the test")
        return Response(200, "{}")

    for _ in range(2):
        stored = land_fetches(fetch_requests(requests, fetch, concurrency=2, attempts=2), str(tmp_path / "fetches"))
    rows = stored.collect()
    assert len({x.fetch_id for x in rows}) == 4 and sorted(x.http_status for x in rows) == [0, 0, 200, 200]
    assert {x.reason for x in classify_payloads(stored).where("season = 2022").collect()} == {"http_status"}


def test_views_answer_a_query(spark, sf001):
    rows = steps.register_views(spark, sf001).collect()
    assert len(rows) >= 12 and all(x.films >= 1 for x in rows)
