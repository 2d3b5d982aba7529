"""Standings, charts, film runs, fetch changes and lake audits on small rows made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tallyhall.plans import box_office_stats as stats
from tallyhall.plans.box_office_history import chart_by_week, picks_in_hindsight, run_milestones, standings_by_day, standings_history
from tallyhall.plans.models import projected_points

DAILY = "title string, release_year string, loaded_date timestamp_ntz, revenue bigint"


def day(text):
    return dt.datetime.fromisoformat(text)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_standings_follow_each_titles_latest_row(spark):
    rows = [
        ("Ann", "A", day("2025-03-01"), 10, 2.0), ("Ann", "A", day("2025-03-01"), 10, 1.0), ("Ann", "A", day("2025-03-03"), 5, 1.0),
        ("Ann", "B", None, 7, 1.0), ("", "C", day("2025-03-02"), None, 3.0), ("", "D", day("2025-03-02"), 12, 1.0), (None, "E", day("2025-03-09"), 1, 1.0),
    ]
    report = spark.createDataFrame(rows, "name string, title string, loaded_date timestamp_ntz, revenue int, multiplier float")
    march = lambda d: dt.date(2025, 3, d)
    assert bag(standings_by_day(report)) == sorted(
        [
            (march(1), "Ann", 2, 27.0, 1), (march(1), "", 0, 0.0, 2),
            (march(2), "Ann", 2, 27.0, 1), (march(2), "", 2, 12.0, 2),
            (march(3), "Ann", 2, 12.0, 1), (march(3), "", 2, 12.0, 1),
        ],
        key=repr,
    )
    assert standings_by_day(report.limit(0)).count() == 0


def test_last_day_of_the_history_is_the_standings(spark, sf0001):
    history = standings_history(spark, sf0001)
    last = history.where(F.col("day") == history.agg(F.max("day")).first()[0])
    columns = ["name", "titles", "points", "rank"]
    assert bag(last.select(columns)) == bag(stats.drafter_standings(spark, sf0001).select(columns))


def test_weekly_chart_skips_weeks_without_a_scrape(spark):
    rows = [
        ("A", "2025", day("2025-01-06"), 10), ("A", "2025", day("2025-01-12"), 30), ("A", "2025", day("2025-01-13"), 35), ("A", "2025", day("2025-01-27"), 33),
        ("B", "2025", day("2025-01-07"), 30), ("B", "2025", day("2025-01-19"), 50),
    ]
    january = lambda d: dt.date(2025, 1, d)
    assert bag(chart_by_week(spark.createDataFrame(rows, DAILY))) == [
        (january(13), 1, "B", "2025", 20, 50, 2, 2),
        (january(13), 2, "A", "2025", 5, 35, 1, 2),
        (january(27), 1, "A", "2025", -2, 33, None, 3),
        (january(6), 1, "A", "2025", 30, 30, None, 1),
        (january(6), 2, "B", "2025", 30, 30, None, 1),
    ]


def test_milestones_need_a_release_date_and_an_archive_that_reaches_them(spark):
    rows = [
        ("A", "2025", day("2025-01-01"), 1), ("A", "2025", day("2025-01-08"), 10), ("A", "2025", day("2025-01-09"), 11), ("A", "2024", day("2025-01-08"), 99),
        ("B", "2025", day("2025-01-20"), 5), ("C", "2025", day("2025-01-20"), 5),
    ]
    releases = [("A", dt.date(2025, 1, 2)), ("A", dt.date(2025, 1, 2)), ("A", dt.date(2024, 12, 1)), ("B", dt.date(2025, 1, 2)), ("C", None), ("D", dt.date(2025, 1, 1))]
    found = run_milestones(spark.createDataFrame(releases, "title string, release_date date"), spark.createDataFrame(rows, DAILY), F.lit("2025-02-01").cast("date"))
    assert bag(found) == [
        ("A", dt.date(2025, 1, 2), 10, 11, None, 11, 1.1),
        ("B", dt.date(2025, 1, 2), None, 5, None, 5, None),
    ]


def fetch(fetch_id, at, rows, season_type="playoffs", endpoint="teamgamelogs"):
    payload = rows if isinstance(rows, str) else json.dumps({"resultSets": [{"name": "x", "headers": ["TEAM_ID", "PTS"], "rowSet": rows}]})
    return (fetch_id, endpoint, 2024, season_type, day(at), 200, payload)


def test_projection_rests_on_earlier_seasons(spark):
    schema = "PLAYER_ID long, season long, games long, pts long, ppg double"
    past = [(1, 2022, 10, 100, 10.0), (1, 2023, 10, 300, 30.0), (2, 2023, 10, 50, 5.0)]
    found = {x.PLAYER_ID: x.projected_ppg for x in projected_points(spark.createDataFrame([*past, (1, 2024, 1, 0, 0.0), (3, 2024, 1, 9, 9.0)], schema)).collect()}
    assert set(found) == {1, 3} and found[3] == 15.0 and 15 < found[1] < 30
    assert [x.projected_ppg for x in projected_points(spark.createDataFrame(past[:1], schema)).collect()] == [0.0]


def test_projection_beats_last_seasons_average(spark, sf01):
    from tallyhall.plans import basketball as nba

    totals = nba.player_season_totals(spark, sf01).where("season_type = 'regular_season' and ppg is not null").toPandas()
    for last in sorted(totals["season"].unique())[-3:]:
        known = totals[totals["season"] <= last]
        real, past = known[known["season"] == last].set_index("PLAYER_ID")["ppg"], known[known["season"] < last]
        plain = past.sort_values("season").groupby("PLAYER_ID")["ppg"].last().reindex(real.index).fillna(past["ppg"].mean())
        projected = projected_points(spark.createDataFrame(known)).toPandas().set_index("PLAYER_ID")["projected_ppg"]
        assert (projected - real).abs().mean() <= (plain - real).abs().mean()


def test_picks_beside_a_perfect_draft(spark):
    # Made-up league: B and C gross the same, D has no figure, E was never scraped.
    first, second = day("2025-01-01"), day("2025-01-02")
    rows = [("A", 50, first), ("A", 10, second), ("A", 20, second), ("A", 90, None), ("C", 30, first), ("B", 30, first), ("D", None, first)]
    report = spark.createDataFrame(rows, "title string, revenue int, loaded_date timestamp_ntz")
    board = [("01", "x", "A"), (" 2 ", "y", "E"), ("2", "y", "E"), ("2", "z", "B"), ("4", "x", "D"), ("7", "z", "C"), ("", "x", "C"), ("1.5", "x", "C"), ("third", "x", "C")]
    draft = spark.createDataFrame(board, "overall_pick string, name string, movie string")
    assert sorted(tuple(r) for r in picks_in_hindsight(draft, report).collect()) == [
        (1, "x", "A", 20, "B", 30, -10),
        (2, "y", "E", 0, "C", 30, -30),
        (2, "z", "B", 30, "C", 30, 0),
        (4, "x", "D", 0, "D", 0, 0),
        (7, "z", "C", 30, None, None, None),
    ]
    assert picks_in_hindsight(draft.limit(0), report).count() == 0
