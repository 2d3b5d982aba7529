"""Streaming jobs end with the batch result, whatever the arrival order, across a restart."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tallyhall.plans import box_office_stats as stats
from tallyhall.plans import lake
from tallyhall.sources.tables import PAYLOAD_SCHEMA, SNAPSHOT_SCHEMA, TableFolder
from tallyhall.streaming import fetches, gross


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_gross_stream_survives_a_restart(spark, sf0001, tmp_path):
    lines = TableFolder(spark, sf0001).read("box_office_snapshots", SNAPSHOT_SCHEMA)
    staged = str(tmp_path / "staged")
    lines.repartition(6, "source_file").write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for f in files[::-1][:3]:
        os.link(os.path.join(staged, f), incoming / f)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    gross.run_latest_gross(spark, str(incoming), out, ckpt)
    for f in files[::-1][3:]:
        os.link(os.path.join(staged, f), incoming / f)
    final = gross.run_latest_gross(spark, str(incoming), out, ckpt)
    assert bag(final) == bag(stats.latest_gross_per_title(spark, sf0001))


def test_fetch_counts_stream_counts_each_fetch_once(spark, sf001, tmp_path):
    p = TableFolder(spark, sf001).payloads()
    p.repartition(4).write.parquet(str(tmp_path / "in"))
    result = fetches.run_fetch_counts(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt"), files_per_batch=2)
    catalog = lake.fetch_catalog(p)
    assert result.agg(F.sum("fetches")).first()[0] == catalog.count()
    assert result.where("usable + empty + malformed != fetches").count() == 0


def _payload(rows):
    """A made-up team game log response."""
    headers = ["TEAM_ID", "GAME_ID", "GAME_DATE", "MATCHUP", "WL", "PTS"]
    return json.dumps({"resultSets": [{"name": "TeamGameLogs", "headers": headers, "rowSet": rows}]})


def test_late_fetch_never_replaces_a_newer_one(spark, tmp_path):
    new = (2, "teamgamelogs", 2024, "playoffs", dt.datetime(2025, 5, 2), 200, _payload([[1, "g", "2025-05-01T00:00:00", "A vs. B", "W", 100]]))
    old = (1, "teamgamelogs", 2024, "playoffs", dt.datetime(2025, 5, 1), 200, _payload([[1, "g", "2025-05-01T00:00:00", "A vs. B", "W", 90]] * 3))
    inbox = tmp_path / "inbox"
    for i, row in enumerate([new, old]):
        spark.createDataFrame([row], PAYLOAD_SCHEMA).coalesce(1).write.parquet(str(inbox / f"chunk={i}"))
    paths = lake.LakePaths(str(tmp_path / "lake"), str(tmp_path / "q"))
    landed = fetches.run_payload_ingest(spark, str(inbox / "*"), paths, str(tmp_path / "landed"), str(tmp_path / "ckpt"), files_per_batch=1)
    assert bag(landed) == [("teamgamelogs", "teamgamelogs/season=2024/season_type=playoffs", 2, 1)]
    table = spark.read.parquet(paths.table(lake.TEAM_GAME_LOGS))
    assert [r["PTS"] for r in table.collect()] == [100]


def test_ingest_resumes_from_its_checkpoint(spark, tmp_path):
    def row(fid, day, pts, n=1):
        return (fid, "teamgamelogs", 2024, "regular_season", dt.datetime(2025, 1, day), 200,
                _payload([[1, f"g{fid}", "2025-01-01T00:00:00", "A vs. B", "W", pts]] * n))

    inbox = tmp_path / "inbox"
    paths = lake.LakePaths(str(tmp_path / "lake"), str(tmp_path / "q"))
    args = (str(inbox / "*"), paths, str(tmp_path / "landed"), str(tmp_path / "ckpt"))
    spark.createDataFrame([row(1, 1, 80, 2)], PAYLOAD_SCHEMA).coalesce(1).write.parquet(str(inbox / "chunk=0"))
    first = fetches.run_payload_ingest(spark, *args)
    assert bag(first) == [("teamgamelogs", "teamgamelogs/season=2024/season_type=regular_season", 1, 2)]
    # A newer fetch and a late copy of an older one arrive after the restart.
    spark.createDataFrame([row(3, 3, 99, 3), row(2, 2, 70)], PAYLOAD_SCHEMA).coalesce(1).write.parquet(str(inbox / "chunk=1"))
    second = fetches.run_payload_ingest(spark, *args)
    assert bag(second) == [("teamgamelogs", "teamgamelogs/season=2024/season_type=regular_season", 3, 3)]
    assert sorted(r["PTS"] for r in spark.read.parquet(paths.table(lake.TEAM_GAME_LOGS)).collect()) == [99, 99, 99]


def test_payloads_of_a_batch_are_not_kept_in_memory(spark, tmp_path, monkeypatch):
    kept, decode = [], lake.decoded_fetches
    monkeypatch.setattr(lake, "decoded_fetches", lambda batch, *rest: kept.append(batch.is_cached) or decode(batch, *rest))
    payload = _payload([[1, "g1", "2025-01-01T00:00:00", "A vs. B", "W", 80]])
    row = (1, "teamgamelogs", 2024, "playoffs", dt.datetime(2025, 1, 1), 200, payload)
    paths = lake.LakePaths(str(tmp_path / "lake"), str(tmp_path / "q"))
    fetches.land_batch(spark.createDataFrame([row], PAYLOAD_SCHEMA), 0, paths, str(tmp_path / "landed"), 2024, 2024)
    assert kept == [False]
