"""Request tables and parallel fetches with a made-up fetch function."""

import json

import pytest

from tallyhall.plans import lake
from tallyhall.sources.requests import Response, fetch_requests, land_fetches


def test_default_and_full_request_tables(spark):
    one = lake.endpoint_requests(spark, list(lake.ENDPOINTS), *lake.season_range(False))
    assert one.count() == 5
    full = lake.endpoint_requests(spark, list(lake.ENDPOINTS), *lake.season_range(True))
    assert full.count() == 395
    labels = {r[0] for r in full.select("formatted_season").collect()}
    assert {"1946-47", "1999-00", "2024-25"} <= labels
    kinds = {(r[0], r[1]) for r in full.select("season_type_label", "season_type").distinct().collect()}
    assert kinds == {("Regular Season", "regular_season"), ("Playoffs", "playoffs"), (None, None)}


def test_unknown_endpoint_is_rejected(spark):
    with pytest.raises(ValueError):
        lake.endpoint_requests(spark, ["scoreboard"], 2024, 2024)


def test_fetches_run_on_executors_and_land_once(spark, tmp_path):
    def fake_fetch(endpoint, season, season_type):
        # Made-up response: one row naming the request.
        body = {"resultSets": [{"name": "X", "headers": ["SEASON_YEAR", "KIND"], "rowSet": [[season, season_type]]}]}
        return Response(200, json.dumps(body))

    requests = lake.endpoint_requests(spark, ["teamgamelogs", "playerindex"], 2023, 2024)
    stored = land_fetches(fetch_requests(requests, fake_fetch, concurrency=3), str(tmp_path / "fetches"))
    rows = stored.collect()
    assert len(rows) == 6 and len({r["fetch_id"] for r in rows}) == 6
    catalog = lake.fetch_catalog(stored)
    assert {r["status"] for r in catalog.collect()} == {"usable"}
    chosen = lake.chosen_fetches(catalog, ["teamgamelogs", "playerindex"], 2023, 2024)
    assert sorted(r["slice_key"] for r in chosen.collect())[:2] == [
        "playerindex/season=2023", "playerindex/season=2024",
    ]
