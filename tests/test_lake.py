"""Lake refreshes on small invented payloads: slice replacement, empty and malformed fetches, restarts."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tallyhall.plans import lake
from tallyhall.sources.lake import read_lake_table
from tallyhall.sources.tables import PAYLOAD_SCHEMA

HEADERS = ["SEASON_YEAR", "TEAM_ID", "TEAM_ABBREVIATION", "TEAM_NAME", "GAME_ID", "GAME_DATE", "MATCHUP", "WL", "PTS"]


def team_payload(season, rows, extra_set=False):
    """A made-up team game log response."""
    body = {
        "resource": "teamgamelogs",
        "resultSets": [{"name": "TeamGameLogs", "headers": HEADERS, "rowSet": rows}],
    }
    if extra_set:
        body["resultSets"].append({"name": "Ignored", "headers": ["X"], "rowSet": [[0]]})
    return json.dumps(body)


def team_row(season, team, game, pts, wl="W"):
    return [f"{season}-{str(season + 1)[2:]}", team, "ABC", "Made Up", game, f"{season}-11-01T00:00:00", "ABC vs. XYZ", wl, pts]


def fetch(fid, season, st, when, payload, status=200):
    return (fid, "teamgamelogs", season, st, when, status, payload)


def payloads(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def old_lake(spark, root):
    """A lake with three slices of made-up rows."""
    spec = lake.TEAM_GAME_LOGS
    rows = []
    for season, st, n in [(2023, "regular_season", 3), (2024, "regular_season", 5), (2024, "playoffs", 2)]:
        for i in range(n):
            rows.append(tuple([None] * len(spec.lake_columns)) + (season, st))
    df = spark.createDataFrame(rows, spec.lake_schema).withColumn("GAME_ID", F.concat(F.lit("old"), F.col("season")))
    df.write.partitionBy("season", "season_type").parquet(f"{root}/teamgamelogs")


def slice_rows(spark, root):
    t = read_lake_table(spark, f"{root}/teamgamelogs", lake.TEAM_GAME_LOGS.lake_schema)
    return {(r["season"], r["season_type"]): r["n"] for r in t.groupBy("season", "season_type").agg(F.count("*").alias("n")).collect()}


@pytest.fixture
def paths(tmp_path):
    return lake.LakePaths(str(tmp_path / "lake"), str(tmp_path / "quarantine"), str(tmp_path / "progress"))


def T(day, hour=4):
    return dt.datetime(2024, 11, day, hour)


def test_current_season_refresh_replaces_only_its_slices(spark, paths):
    old_lake(spark, paths.lake_root)
    p = payloads(spark, [
        fetch(1, 2024, "regular_season", T(1), team_payload(2024, [team_row(2024, 7, "g1", 100)])),
        fetch(2, 2024, "regular_season", T(2), team_payload(2024, [team_row(2024, 7, "g1", 101), team_row(2024, 8, "g1", 99, "L")], extra_set=True)),
        fetch(3, 2023, "regular_season", T(3), team_payload(2023, [team_row(2023, 7, "g0", 90)])),
    ])
    counts = {r["slice_key"]: r["rows_loaded"] for r in lake.refresh_lake(spark, p, paths, endpoints=["teamgamelogs"]).collect()}
    assert counts == {"teamgamelogs/season=2024/season_type=regular_season": 2}
    assert slice_rows(spark, paths.lake_root) == {(2023, "regular_season"): 3, (2024, "regular_season"): 2, (2024, "playoffs"): 2}
    landed = read_lake_table(spark, paths.table(lake.TEAM_GAME_LOGS), lake.TEAM_GAME_LOGS.lake_schema)
    pts = sorted(r["PTS"] for r in landed.where("season = 2024 and season_type = 'regular_season'").collect())
    assert pts == [99, 101]


def test_empty_and_malformed_fetches_keep_the_old_slice(spark, paths):
    old_lake(spark, paths.lake_root)
    # Made-up broken responses: a cut-off body, an error page and rows shorter than the headers.
    p = payloads(spark, [
        fetch(1, 2024, "regular_season", T(5), team_payload(2024, [])),
        fetch(2, 2024, "playoffs", T(5), '{"resultSets": [{"headers": ["A"], "rowSet": [[1'),
        fetch(3, 2024, "playoffs", T(6), "<html>503</html>", status=503),
        fetch(4, 2023, "regular_season", T(6), team_payload(2023, [[1, 2]])),
    ])
    counts = lake.refresh_lake(spark, p, paths, full_refresh=True, endpoints=["teamgamelogs"]).collect()
    assert counts == []
    assert slice_rows(spark, paths.lake_root) == {(2023, "regular_season"): 3, (2024, "regular_season"): 5, (2024, "playoffs"): 2}
    quarantined = {r["fetch_id"]: r["reason"] for r in spark.read.parquet(paths.quarantine).collect()}
    assert quarantined == {2: "not_json", 3: "http_status", 4: "bad_shape"}


def test_latest_fetch_wins_whatever_the_storage_order_and_copies_count_once(spark, paths):
    rows = [
        fetch(9, 2024, "playoffs", T(9), team_payload(2024, [team_row(2024, 1, "late", 1)])),
        fetch(5, 2024, "playoffs", T(9), team_payload(2024, [team_row(2024, 1, "tie-lower-id", 1)] * 3)),
        fetch(2, 2024, "playoffs", T(1), team_payload(2024, [team_row(2024, 1, "old", 1)] * 4)),
        fetch(9, 2024, "playoffs", T(9), team_payload(2024, [team_row(2024, 1, "late", 1)])),
    ]
    for order in (rows, rows[::-1]):
        chosen = lake.chosen_fetches(lake.fetch_catalog(payloads(spark, order)), ["teamgamelogs"], 2024, 2024).collect()
        assert [(r["fetch_id"], r["rows"], r["fetches"]) for r in chosen] == [(9, 1, 3)]


def test_rerun_and_restart_leave_the_same_lake(spark, paths):
    old_lake(spark, paths.lake_root)
    p = payloads(spark, [
        fetch(1, 2024, "regular_season", T(1), team_payload(2024, [team_row(2024, 7, "g1", 100)])),
        fetch(2, 2023, "regular_season", T(1), team_payload(2023, [team_row(2023, 7, "g1", 100)] * 2)),
    ])
    first = sorted(tuple(r) for r in lake.refresh_lake(spark, p, paths, full_refresh=True, endpoints=["teamgamelogs"]).collect())
    before = slice_rows(spark, paths.lake_root)
    again = sorted(tuple(r) for r in lake.refresh_lake(spark, p, paths, full_refresh=True, endpoints=["teamgamelogs"]).collect())
    assert first == again and slice_rows(spark, paths.lake_root) == before
    assert before == {(2023, "regular_season"): 2, (2024, "regular_season"): 1, (2024, "playoffs"): 2}


def test_unknown_endpoint_is_rejected_before_anything_runs(spark, paths):
    with pytest.raises(ValueError):
        lake.refresh_lake(spark, None, paths, endpoints=["boxscores"])


def test_every_endpoint_total_is_reported_even_when_zero(spark):
    counts = spark.createDataFrame([("teamgamelogs", "k", 3)], "endpoint string, slice_key string, rows_loaded bigint")
    totals = {r[0]: r[1] for r in lake.endpoint_totals(counts, list(lake.ENDPOINTS)).collect()}
    assert totals == {"playergamelogs": 0, "teamgamelogs": 3, "playerindex": 0}


def test_full_refresh_covers_seasons_1946_to_2024():
    assert lake.season_range(True) == (1946, 2024) and lake.season_range(False) == (2024, 2024)


def test_stored_copies_of_a_fetch_are_read_once(spark, tmp_path):
    from tallyhall.sources.payloads import one_copy_per_fetch

    rows = [
        fetch(1, 2024, "playoffs", T(1), team_payload(2024, [team_row(2024, 1, "a", 1)])),
        fetch(2, 2024, "playoffs", T(2), team_payload(2024, [team_row(2024, 1, "b", 2)])),
    ]
    path = str(tmp_path / "stored")
    payloads(spark, rows + rows[:1]).coalesce(1).write.parquet(path)
    payloads(spark, rows[:1]).write.mode("append").parquet(path)
    stored = spark.read.schema(PAYLOAD_SCHEMA).parquet(path)
    assert stored.count() == 4
    once = one_copy_per_fetch(stored)
    assert sorted(r["fetch_id"] for r in once.collect()) == [1, 2]
    assert sorted(r["fetch_id"] for r in one_copy_per_fetch(payloads(spark, rows + rows)).collect()) == [1, 2]
