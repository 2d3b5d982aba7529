"""Versions of landed rows, compared with the fetches themselves at many moments."""

import datetime as dt
import json
import random

from tallyhall.operators.latest import numbered_in_time
from tallyhall.plans import lake
from tallyhall.plans.lake_history import row_versions
from tallyhall.sources.tables import PAYLOAD_SCHEMA, TableFolder

START = dt.datetime(2025, 1, 1)


def test_versions_give_the_lake_at_any_moment(spark):
    # Made-up responses: 150 fetches of one slice and a few of two others, one of them without a season type.
    rng = random.Random(3)
    fetches, held = [], {i for i in range(12)}
    for i in range(150):
        held ^= {rng.randrange(12)} if rng.random() < 0.3 else set()
        fetches.append((i, 2024, "playoffs", START + dt.timedelta(hours=7 * (i - i % 10 // 9)), sorted(held)))
    fetches += [(200 + i, 2023, None, START + dt.timedelta(days=i), [1, 1, i // 2]) for i in range(5)]
    fetches += [(300, 2023, "playoffs", START, []), (301, 2023, "playoffs", START + dt.timedelta(days=1), [4])]

    def body(players):
        return json.dumps({"resultSets": [{"name": "x", "headers": ["PLAYER_ID", "WL"], "rowSet": [[p, None] for p in players]}]})

    rows = [(i, "playergamelogs", season, kind, at, 200, body(players)) for i, season, kind, at, players in fetches]
    rows.append((400, "playergamelogs", 2024, "playoffs", START + dt.timedelta(hours=30), 503, body([99])))
    payloads = spark.createDataFrame([*rows, rows[5]], PAYLOAD_SCHEMA)
    versions = row_versions(payloads, lake.PLAYER_GAME_LOGS).select("season", "season_type", "PLAYER_ID", "valid_from", "valid_to").collect()

    for moment in sorted({at for _, _, _, at, _ in fetches}):
        latest = {}
        for i, season, kind, at, players in sorted(fetches, key=lambda f: (f[3], f[0])):
            if at <= moment and players:
                latest[season, kind] = players
        expected = sorted((s, str(k), p) for (s, k), players in latest.items() for p in set(players))
        found = [(v[0], str(v[1]), v[2]) for v in versions if v[3] <= moment and (v[4] is None or v[4] > moment)]
        assert sorted(found) == expected
    # Periods of one row never touch: they would be one.
    ends = {(*v[:3], v[4]) for v in versions}
    assert not any((*v[:3], v[3]) in ends for v in versions)
    assert row_versions(payloads.limit(0), lake.PLAYER_GAME_LOGS).count() == 0


def test_versions_end_with_the_latest_fetch_of_each_slice(spark, sf0001):
    payloads = TableFolder(spark, sf0001).payloads()
    spec = lake.PLAYER_GAME_LOGS
    chosen = lake.chosen_fetches(lake.fetch_catalog(payloads), [spec.name], 1946, 2024)
    latest = lake.decoded_fetches(payloads, chosen, spec, spec.payload_schema).drop("fetch_id").distinct()
    now = row_versions(payloads, spec).where("valid_to is null").drop("valid_from", "valid_to").select(*latest.columns)
    assert now.count() > 0 and now.exceptAll(latest).isEmpty() and latest.exceptAll(now).isEmpty()


def test_rows_are_numbered_across_days(spark):
    times = [START + dt.timedelta(hours=h) for h in (0, 1, 30, 31, 100)]
    rows = [(key, at) for key in ("a", None) for at in times]
    found = numbered_in_time(spark.createDataFrame(rows, "key string, at timestamp_ntz"), ["key"], "at").collect()
    expected = {(key, at, i + 1, (times + [None])[i + 1]) for key in ("a", None) for i, at in enumerate(times)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
