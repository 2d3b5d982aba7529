"""The API as a data source, with a service made up for the tests that notes every request."""

import pytest

from tallyhall.plans.statistics_service import register_service
from tallyhall.sources.requests import Response


def noting_service(folder):
    def fetch(endpoint, season, season_type):
        with (folder / f"{endpoint} {season} {season_type}").open("a") as log:
            log.write("x")
        return None if season == "1999-00" else Response(200, f"{season} {season_type}", 7)

    return fetch


@pytest.mark.parametrize("pushdown", ["false", "true"])
def test_one_request_per_row(spark, tmp_path, pushdown):
    before = spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", pushdown)
    try:
        name = f"made_up_service_{pushdown}"
        register_service(spark, noting_service(tmp_path), name)

        def read(**options):
            return spark.read.format(name).options(**options).load()

        rows = {tuple(r) for r in read(endpoints="teamgamelogs, playerindex", first=1998, last=2000, at_once=4).collect()}
        assert len(rows) == 9 == len(list(tmp_path.iterdir())) and {p.read_text() for p in tmp_path.iterdir()} == {"x"}
        assert ("teamgamelogs", 2000, "playoffs", "2000-01", "Playoffs", 7, 200, "2000-01 Playoffs") in rows
        assert ("playerindex", 1999, None, "1999-00", None, None, None, None) in rows

        some = read(endpoints="teamgamelogs,playerindex", first=1998, last=2000).where("season >= 2000 and season_type is not null")
        assert {tuple(r) for r in some.collect()} == {r for r in rows if r[1] == 2000 and r[2]}
        sent = sum(p.stat().st_size for p in tmp_path.iterdir())
        assert sent == (9 + 3 if pushdown == "true" else 9 + 9)
        assert {r["season"] for r in read(endpoints="playerindex").collect()} == {2024}
        with pytest.raises(Exception, match="scoreboard"):
            read(endpoints="playerindex,scoreboard").collect()
    finally:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", before)
