"""Ratings and models over the lake and the snapshot archive.

Features are built with DataFrame windows and aggregates; the models are Spark ML
estimators, which train with distributed passes over the feature rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.operators.ratings import elo_ratings, margin_ratings
from tallyhall.plans import basketball as nba
from tallyhall.plans import box_office as bo
from tallyhall.plans.box_office_stats import daily_revenue
from tallyhall.sources.scratch import staged

# ---------------------------------------------------------------- team ratings


def finished_games(spark: SparkSession, root: str) -> DataFrame:
    return nba.game_results(spark, root).where(F.col("winner_team_id").isNotNull())


def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    return elo_ratings(finished_games(spark, root))


def team_rating_solve(spark: SparkSession, root: str) -> DataFrame:
    games = finished_games(spark, root).where(
        (F.col("season_type") == "regular_season") & F.col("home_pts").isNotNull() & F.col("away_pts").isNotNull()
    )
    return margin_ratings(games)


# ---------------------------------------------------------------- home-win model

FORM_FEATURES = ["games", "win_pct", "avg_margin"]


def season_form(games: DataFrame) -> DataFrame:
    """Per team and finished game: its record in the same season before that game's day."""
    sides = games.select(
        "GAME_ID",
        "season",
        "game_date",
        F.explode(
            F.array(
                F.struct(
                    F.col("home_team_id").alias("team"),
                    F.lit(True).alias("home"),
                    (F.col("winner_team_id") == F.col("home_team_id")).cast("double").alias("won"),
                    (F.col("home_pts") - F.col("away_pts")).cast("double").alias("margin"),
                ),
                F.struct(
                    F.col("away_team_id").alias("team"),
                    F.lit(False).alias("home"),
                    (F.col("winner_team_id") == F.col("away_team_id")).cast("double").alias("won"),
                    (F.col("away_pts") - F.col("home_pts")).cast("double").alias("margin"),
                ),
            )
        ).alias("s"),
    ).select("GAME_ID", "season", "game_date", "s.*")
    day = F.datediff(F.col("game_date").cast("date"), F.lit("1900-01-01").cast("date"))
    w = Window.partitionBy("team", "season").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    return sides.select(
        "GAME_ID",
        "season",
        "home",
        F.col("won").alias("won_game"),
        F.count("won").over(w).cast("double").alias("games"),
        F.coalesce(F.avg("won").over(w), F.lit(0.5)).alias("win_pct"),
        F.coalesce(F.avg("margin").over(w), F.lit(0.0)).alias("avg_margin"),
    )


def home_win_features(games: DataFrame) -> DataFrame:
    """One row per finished game: both sides' season-to-date form, and whether the home side won."""
    form = season_form(games.where(F.col("GAME_ID").isNotNull()))
    # Both sides meet in an aggregate: a join would send one of them to the driver.
    feats = form.groupBy("GAME_ID").agg(
        F.max("season").alias("season"),
        F.max(F.when(F.col("home"), F.col("won_game"))).alias("label"),
        *[F.max(F.when(F.col("home"), F.col(c))).alias(f"home_{c}") for c in FORM_FEATURES],
        *[F.max(F.when(~F.col("home"), F.col(c))).alias(f"away_{c}") for c in FORM_FEATURES],
    )
    return feats.withColumn("diff_win_pct", F.col("home_win_pct") - F.col("away_win_pct")).withColumn(
        "diff_margin", F.col("home_avg_margin") - F.col("away_avg_margin")
    )


FEATURE_COLUMNS = [
    *[f"home_{c}" for c in FORM_FEATURES],
    *[f"away_{c}" for c in FORM_FEATURES],
    "diff_win_pct",
    "diff_margin",
]


def home_win_model(
    spark: SparkSession, root: str, last_training_season: int = 2019, first: int = 2020, last: int = 2024
) -> DataFrame:
    """Home-win probability for each finished game of ``first``..``last``, trained on earlier seasons.

    Where all training games ended the same way, or there is none, every game gets the
    smoothed rate of home wins, ``(wins + 1) / (games + 2)``.
    """
    feats = staged(home_win_features(finished_games(spark, root)), "game-features")
    train = feats.where(F.col("season") <= last_training_season)
    test = feats.where(F.col("season").between(first, last))
    games, wins = train.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if wins in (0, games):
        return test.select("GAME_ID", F.lit((wins + 1) / (games + 2)).alias("home_win_prob"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select("GAME_ID", vector_to_array("probability")[1].alias("home_win_prob"))


# ---------------------------------------------------------------- player archetypes

STYLE_FEATURES = ["pts_per_min", "reb_per_min", "ast_per_min", "fg_pct", "fg3a_share"]


def player_style_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per player season: per-minute scoring, rebounding and assists, and shooting rates."""
    g = nba.player_games(spark, root).where(F.col("MIN").isNotNull() & (F.col("MIN") > 0))
    s = g.groupBy("PLAYER_ID", "season").agg(
        F.sum("MIN").alias("minutes"),
        F.sum(F.coalesce("PTS", F.lit(0))).alias("pts"),
        F.sum(F.coalesce("REB", F.lit(0))).alias("reb"),
        F.sum(F.coalesce("AST", F.lit(0))).alias("ast"),
        F.sum(F.coalesce("FGM", F.lit(0))).alias("fgm"),
        F.sum(F.coalesce("FGA", F.lit(0))).alias("fga"),
        F.sum(F.coalesce("FG3A", F.lit(0))).alias("fg3a"),
    )
    return s.select(
        "PLAYER_ID",
        "season",
        "minutes",
        (F.col("pts") / F.col("minutes")).alias("pts_per_min"),
        (F.col("reb") / F.col("minutes")).alias("reb_per_min"),
        (F.col("ast") / F.col("minutes")).alias("ast_per_min"),
        F.when(F.col("fga") > 0, F.col("fgm") / F.col("fga")).otherwise(0.0).alias("fg_pct"),
        F.when(F.col("fga") > 0, F.col("fg3a") / F.col("fga")).otherwise(0.0).alias("fg3a_share"),
    )


def player_archetype_clusters(spark: SparkSession, root: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Player seasons grouped into ``k`` style clusters by k-means on standardized rates.

    Every season with playing time is placed; seasons weigh by their minutes, so that the
    rates of a few minutes do not shape the clusters.
    """
    rates = player_style_rates(spark, root).persist()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=STYLE_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", weightCol="minutes", k=k, seed=seed, maxIter=50),
        ]
    )
    model = pipeline.fit(rates)
    return model.transform(rates).select("PLAYER_ID", "season", F.col("cluster").cast("int"), "minutes", *STYLE_FEATURES)


# ---------------------------------------------------------------- final gross forecast


def gross_runs(spark: SparkSession, root: str, early_days: int = 28) -> DataFrame:
    """Per title and release year: gross after its first ``early_days`` of scrapes, latest gross, run length."""
    daily = daily_revenue(bo.clean_snapshots_bigint(spark, root))
    first = daily.groupBy("title", "release_year").agg(F.min("loaded_date").alias("first_date"))
    d = daily.join(first, ["title", "release_year"])
    age = F.datediff(F.col("loaded_date").cast("date"), F.col("first_date").cast("date"))
    runs = d.groupBy("title", "release_year").agg(
        F.coalesce(F.max(F.when(age < early_days, F.col("revenue"))), F.lit(0)).alias("early_revenue"),
        F.max(F.struct("loaded_date", "revenue")).alias("last"),
        F.max(age).alias("run_days"),
    )
    return runs.select(
        "title",
        "release_year",
        "early_revenue",
        F.col("last.revenue").alias("latest_revenue"),
        "run_days",
    )


def fit_gross_forecast(runs: DataFrame, min_run_days: int = 120):
    """Fit log(final gross) from log(early gross) on runs long enough to be finished."""
    done = runs.where((F.col("run_days") >= min_run_days) & (F.col("latest_revenue") > 0))
    train = done.select(F.log1p("early_revenue").alias("x"), F.log1p("latest_revenue").alias("label"))
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0)
    return lr.fit(VectorAssembler(inputCols=["x"], outputCol="features").transform(train))


def apply_gross_forecast(model, runs: DataFrame) -> DataFrame:
    feats = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        runs.withColumn("x", F.log1p("early_revenue"))
    )
    pred = model.transform(feats)
    forecast = F.greatest(F.expm1("prediction"), F.col("early_revenue").cast("double"))
    return pred.select(
        "title", "release_year", "early_revenue", "latest_revenue", "run_days",
        F.round(forecast).cast("bigint").alias("forecast_revenue"),
    )


def final_gross_forecast(spark: SparkSession, root: str, early_days: int = 28) -> DataFrame:
    """Forecast each title's final worldwide gross from its first weeks of scrapes.

    A log-log regression is fitted on titles whose scrapes span at least four months, and
    applied to every title; the forecast is never below the gross already observed early.
    """
    runs = gross_runs(spark, root, early_days).persist()
    return apply_gross_forecast(fit_gross_forecast(runs), runs)


# ---------------------------------------------------------------- scoring projection


def projected_points(totals: DataFrame, fade: float = 0.8, prior_games: float = 2.0) -> DataFrame:
    """Points per game of each player of the latest season, judged by earlier seasons alone.

    ``totals`` has a row per ``PLAYER_ID`` and ``season`` with ``games``, ``pts`` and ``ppg``.
    A player's past points per game are averaged over games, each season back weighing
    ``fade`` times the next, and drawn towards the mean of all earlier player seasons as if
    by ``prior_games`` games. That mean stands for players without a past, and 0 for it in
    turn when there is no earlier season.
    """
    latest = totals.agg(F.max("season")).scalar()
    dated = totals.withColumn("latest", latest)
    past = dated.where("season < latest").withColumn("weight", F.pow(F.lit(fade), F.col("latest") - F.col("season") - 1))
    mean = F.coalesce(past.agg(F.avg("ppg")).scalar(), F.lit(0.0))
    sums = past.groupBy("PLAYER_ID").agg(F.sum(F.col("weight") * F.col("pts")).alias("pts"), F.sum(F.col("weight") * F.col("games")).alias("games"))
    players = dated.where("season = latest").select("PLAYER_ID", "season").distinct()
    known = players.join(sums, "PLAYER_ID", "left").withColumn("mean", mean)
    drawn = (F.col("pts") + prior_games * F.col("mean")) / (F.col("games") + prior_games)
    return known.select("PLAYER_ID", "season", F.greatest(F.coalesce(drawn, F.col("mean")), F.lit(0.0)).alias("projected_ppg"))


def player_points_projection(spark: SparkSession, root: str) -> DataFrame:
    """Projected regular-season points per game of the latest season's players."""
    totals = nba.player_season_totals(spark, root)
    return projected_points(totals.where("season_type = 'regular_season' and ppg is not null"))
