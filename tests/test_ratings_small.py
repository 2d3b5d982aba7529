"""Ratings and clusters on small made-up schedules, checked by hand-computed or exact values."""

import datetime as dt
import math

import numpy as np

from tallyhall.operators.ratings import elo_ratings, margin_ratings

D = dt.datetime
GAMES = "GAME_ID string, season bigint, game_date timestamp_ntz, home_team_id bigint, away_team_id bigint, home_pts bigint, away_pts bigint, winner_team_id bigint"


def test_elo_replays_by_date_then_game_id(spark):
    # Two games on one day: G2 sorts before G3 whatever the row order.
    rows = [
        ("G3", 2024, D(2024, 11, 2), 1, 3, 100, 90, 1),
        ("G1", 2024, D(2024, 11, 1), 1, 2, 99, 101, 2),
        ("G2", 2024, D(2024, 11, 2), 2, 3, 95, 96, 3),
    ]
    got = {r["TEAM_ID"]: (r["rating"], r["games"]) for r in elo_ratings(spark.createDataFrame(rows, GAMES)).collect()}
    rating = {1: 1500.0, 2: 1500.0, 3: 1500.0}
    for _, _, _, h, a, _, _, w in sorted(rows, key=lambda r: (r[2], r[0])):
        e = 1 / (1 + 10 ** ((rating[a] - rating[h] - 100) / 400))
        d = 20 * ((1.0 if w == h else 0.0) - e)
        rating[h] += d
        rating[a] -= d
    assert {t: g for t, (_, g) in got.items()} == {1: 2, 2: 2, 3: 2}
    for t, (r, _) in got.items():
        assert math.isclose(r, rating[t], rel_tol=1e-12)


def test_elo_in_steps_equals_one_replay(spark):
    # A made-up league of five teams, several games a day.
    rows = [
        (f"G{i:03}", 2024, D(2024, 1, 1 + i // 4), 1 + i % 5, 1 + (i + 1 + i // 7 % 3) % 5, 100, 90, 1 + i % 5 if i % 3 else 1 + (i + 1 + i // 7 % 3) % 5)
        for i in range(100)
    ]
    games = spark.createDataFrame(rows[::-1], GAMES)
    whole, steps = (sorted(map(tuple, elo_ratings(games, most_games=n).collect())) for n in (1000, 30))
    assert whole == steps and sum(g for _, _, g in whole) == 200
    assert elo_ratings(games.limit(0)).collect() == []


def test_margin_ratings_give_each_separate_group_mean_zero(spark):
    # Teams 1-2-3 play each other; teams 7 and 8 only play each other.
    rows = [
        ("a", 2020, D(2021, 1, 1), 1, 2, 110, 100, 1),
        ("b", 2020, D(2021, 1, 2), 2, 3, 105, 99, 2),
        ("c", 2020, D(2021, 1, 3), 3, 1, 90, 120, 1),
        ("d", 2020, D(2021, 1, 4), 1, 3, 101, 100, 1),
        ("e", 2020, D(2021, 1, 1), 7, 8, 80, 100, 8),
        ("f", 2021, D(2022, 1, 1), 1, 2, 100, 100, None),
    ]
    out = {(r["season"], r["TEAM_ID"]): (r["rating"], r["games"]) for r in margin_ratings(spark.createDataFrame(rows, GAMES)).collect()}
    s20 = {t: v for (s, t), v in out.items() if s == 2020}
    assert abs(sum(s20[t][0] for t in (1, 2, 3))) < 1e-9
    assert abs(s20[7][0] + s20[8][0]) < 1e-9 and math.isclose(s20[8][0], 10.0)
    games = [r for r in rows if r[1] == 2020]
    for t, (rating, n) in s20.items():
        terms = [(hp - ap) + s20[a][0] for _, _, _, h, a, hp, ap, _ in games if h == t]
        terms += [(ap - hp) + s20[h][0] for _, _, _, h, a, hp, ap, _ in games if a == t]
        assert n == len(terms) and math.isclose(rating, float(np.mean(terms)), abs_tol=1e-9)
    assert out[(2021, 1)][0] == 0.0 and out[(2021, 2)][0] == 0.0


def test_style_clusters_find_two_obvious_groups(spark, tmp_path, monkeypatch):
    from tallyhall.plans import models

    # Made-up season rates: scorers and passers, far apart.
    scorers = [(i, 2024, 500.0, 1.0 + i * 0.001, 0.2, 0.05, 0.5, 0.4) for i in range(20)]
    passers = [(100 + i, 2024, 500.0, 0.3, 0.1, 0.5 + i * 0.001, 0.4, 0.1) for i in range(20)]
    rates = spark.createDataFrame(
        scorers + passers,
        "PLAYER_ID bigint, season bigint, minutes double, pts_per_min double, reb_per_min double, ast_per_min double, fg_pct double, fg3a_share double",
    )
    monkeypatch.setattr(models, "player_style_rates", lambda spark, root: rates)
    out = {r["PLAYER_ID"]: r["cluster"] for r in models.player_archetype_clusters(spark, "unused", k=2).collect()}
    assert len({out[i] for i in range(20)}) == 1 and len({out[100 + i] for i in range(20)}) == 1
    assert out[0] != out[100]
