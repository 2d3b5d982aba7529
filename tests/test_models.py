"""Approximate aggregates, ratings and models checked against exact or brute-force versions."""

import math

import numpy as np
from pyspark.sql import functions as F

from tallyhall.plans import basketball as nba
from tallyhall.plans import box_office_stats as stats
from tallyhall.plans import models


def test_approx_distinct_titles_within_five_percent(spark, sf001):
    approx = {r[0]: r[1] for r in stats.approx_distinct_titles_per_year(spark, sf001).collect()}
    lines = stats.bo.scan_snapshots(spark, sf001).where(F.col("release_group").isNotNull())
    exact = {r[0]: r[1] for r in lines.groupBy("release_year").agg(F.countDistinct("release_group")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_approx_players_within_five_percent(spark, sf001):
    approx = {(r[0], r[1]): r[2] for r in nba.approx_distinct_players_per_season(spark, sf001).collect()}
    logs = nba.TableFolder(spark, sf001).player_game_logs()
    exact = {(r[0], r[1]): r[2] for r in logs.groupBy("season", "season_type").agg(F.countDistinct("PLAYER_ID")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def _rank_error_ok(values, answer, q):
    v = np.sort(np.asarray(values))
    at_most = np.searchsorted(v, answer, side="right") / len(v)
    below = np.searchsorted(v, answer, side="left") / len(v)
    return answer in set(v.tolist()) and below - 0.01 <= q <= at_most + 0.01


def test_gross_percentiles_have_rank_error_below_one_percent(spark, sf001):
    latest = stats.latest_gross_per_title(spark, sf001).select("release_year", "revenue").collect()
    by_year = {}
    for y, r in latest:
        by_year.setdefault(y, []).append(r)
    for row in stats.approx_gross_percentiles(spark, sf001).collect():
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_error_ok(by_year[row["release_year"]], row[col], q)


def test_points_percentiles_have_rank_error_below_one_percent(spark, sf001):
    g = nba.player_games(spark, sf001).where(F.col("PTS").isNotNull()).select("season", "PTS").collect()
    by_season = {}
    for s, p in g:
        by_season.setdefault(s, []).append(p)
    for row in nba.approx_points_percentiles(spark, sf001).collect():
        assert _rank_error_ok(by_season[row["season"]], row["p50"], 0.5)
        assert _rank_error_ok(by_season[row["season"]], row["p90"], 0.9)


def test_elo_matches_a_plain_replay(spark, sf001):
    games = models.finished_games(spark, sf001).orderBy("game_date", "GAME_ID").collect()
    rating, played = {}, {}
    for g in games:
        h, a = g["home_team_id"], g["away_team_id"]
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh - 100) / 400))
        d = 20 * ((1.0 if g["winner_team_id"] == h else 0.0) - e)
        rating[h], rating[a] = rh + d, ra - d
        played[h], played[a] = played.get(h, 0) + 1, played.get(a, 0) + 1
    got = {r["TEAM_ID"]: (r["rating"], r["games"]) for r in models.team_elo_ratings(spark, sf001).collect()}
    assert got.keys() == rating.keys()
    for t, (r, n) in got.items():
        assert math.isclose(r, rating[t], rel_tol=1e-9) and n == played[t]


def test_margin_ratings_solve_their_equations(spark, sf001):
    games = models.finished_games(spark, sf001).where("season_type = 'regular_season'").collect()
    ratings = {(r["season"], r["TEAM_ID"]): r["rating"] for r in models.team_rating_solve(spark, sf001).collect()}
    per_team = {}
    for g in games:
        s, h, a, m = g["season"], g["home_team_id"], g["away_team_id"], g["home_pts"] - g["away_pts"]
        per_team.setdefault((s, h), []).append(m + ratings[(s, a)])
        per_team.setdefault((s, a), []).append(-m + ratings[(s, h)])
    for key, terms in per_team.items():
        assert math.isclose(ratings[key], sum(terms) / len(terms), rel_tol=1e-6, abs_tol=1e-6)
    assert abs(sum(ratings.values())) < 1e-6 * max(1, len(ratings))


def test_home_win_model_beats_the_constant_rate(spark, sf01):
    pred = models.home_win_model(spark, sf01)
    labels = models.home_win_features(models.finished_games(spark, sf01)).select("GAME_ID", "season", "label")
    base = labels.where("season <= 2019").agg(F.avg("label")).first()[0]
    joined = pred.join(labels.where("season between 2020 and 2024"), "GAME_ID")
    expected = labels.where("season between 2020 and 2024").count()
    assert joined.count() == expected == pred.count()

    def log_loss(p):
        return joined.select(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))).first()[0]

    assert log_loss(F.col("home_win_prob")) <= log_loss(F.lit(base)) + 0.01
    assert joined.where("home_win_prob < 0 or home_win_prob > 1").count() == 0


def test_game_features_are_not_broadcast(spark, sf001):
    features = models.home_win_features(models.finished_games(spark, sf001))
    assert "Broadcast" not in features._jdf.queryExecution().executedPlan().toString()


def test_style_clusters_separate_better_than_one_group(spark, sf001):
    out = models.player_archetype_clusters(spark, sf001, k=4)
    rows = out.toPandas()
    assert len(rows) == models.player_style_rates(spark, sf001).count()
    x = rows[models.STYLE_FEATURES].to_numpy()
    x = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    total = ((x - x.mean(0)) ** 2).sum()
    within = sum(((x[rows.cluster == c] - x[rows.cluster == c].mean(0)) ** 2).sum() for c in rows.cluster.unique())
    assert within < 0.8 * total


def test_gross_forecast_beats_the_early_gross_on_held_out_years(spark, sf01):
    runs = models.gross_runs(spark, sf01)
    model = models.fit_gross_forecast(runs.where("release_year <= '2023'"))
    held = runs.where("release_year = '2024' and run_days >= 120 and latest_revenue > 0")
    scored = models.apply_gross_forecast(model, held)
    err = scored.select(
        F.avg(F.abs(F.log1p("forecast_revenue") - F.log1p("latest_revenue"))).alias("model"),
        F.avg(F.abs(F.log1p("early_revenue") - F.log1p("latest_revenue"))).alias("naive"),
    ).first()
    assert held.count() > 0 and err["model"] < err["naive"]
