"""Requests repeated until they are answered, with services and responses made up for the tests."""

import json

import pytest

from tallyhall.plans import ingest, lake
from tallyhall.sources.lake import read_lake_table
from tallyhall.sources.requests import Response
from tallyhall.sources.tables import PAYLOAD_SCHEMA


def moody_service(folder):
    """Answers by season: 2020 at once, 2021 with an error first, 2022 cut off twice, 2023 never, 2024 without rows."""

    def body(season, rows):
        result = {"name": "X", "headers": ["SEASON_YEAR", "TEAM_NAME"], "rowSet": [[season, f"Team {i}"] for i in range(rows)]}
        return json.dumps({"resultSets": [result]})

    def fetch(endpoint, season, season_type):
        calls = folder / f"{endpoint}-{season}-{season_type}"
        with calls.open("a") as log:
            log.write("x")
        times = calls.stat().st_size
        if season == "2023-24" or season == "2021-22" and times == 1:
            raise ConnectionError("made-up failure")
        if season == "2022-23" and times < 3:
            return Response(200, body(season, 2)[:-5])
        return Response(200, body(season, 0 if season == "2024-25" else 3))

    return fetch


def test_only_failed_requests_are_repeated(spark, tmp_path):
    (tmp_path / "calls").mkdir()
    paths = lake.LakePaths(str(tmp_path / "lake"), quarantine=str(tmp_path / "quarantine"))
    old = spark.createDataFrame([("kept", "regular_season", s) for s in (2020, 2023, 2024)], "TEAM_NAME string, season_type string, season long")
    old.write.partitionBy("season", "season_type").parquet(paths.table(lake.TEAM_GAME_LOGS))

    def run():
        send = ingest.calling(moody_service(tmp_path / "calls"), concurrency=2)
        return ingest.ingest(spark, send, paths, str(tmp_path / "responses"), 2020, 2024, ["teamgamelogs"], pause=0)

    found = {(r["season"], r["season_type"]): tuple(r)[3:] for r in run().collect()}
    expected = {2020: (1, "landed", 3), 2021: (2, "landed", 3), 2022: (3, "landed", 3), 2023: (4, "failed", 0), 2024: (1, "empty", 0)}
    for (season, _), (attempts, outcome, fetch_id, rows) in found.items():
        assert (attempts, outcome, rows) == expected[season]
        assert (fetch_id is None) == (outcome == "failed")
    assert len(found) == 10
    calls = {p.name: p.stat().st_size for p in (tmp_path / "calls").iterdir()}
    assert calls["teamgamelogs-2020-21-Playoffs"] == 1 and calls["teamgamelogs-2023-24-Playoffs"] == 4

    table = read_lake_table(spark, paths.table(lake.TEAM_GAME_LOGS), lake.TEAM_GAME_LOGS.lake_schema)
    kept = {r["season"] for r in table.where("TEAM_NAME = 'kept'").collect()}
    assert kept == {2023, 2024}
    stored = spark.read.schema(PAYLOAD_SCHEMA).parquet(str(tmp_path / "responses"))
    assert stored.count() == 2 * (1 + 2 + 3 + 4 + 1)
    assert stored.where("http_status = 0 and payload like 'ConnectionError%'").count() == 2 * (1 + 4)

    run().collect()
    assert spark.read.schema(PAYLOAD_SCHEMA).parquet(str(tmp_path / "responses")).count() == 22 + 2 * (1 + 1 + 1 + 4 + 1)


def test_unknown_endpoints_send_nothing(spark, tmp_path):
    with pytest.raises(ValueError):
        ingest.ingest(spark, None, lake.LakePaths(str(tmp_path)), str(tmp_path), 2024, 2024, ["scoreboard"])
