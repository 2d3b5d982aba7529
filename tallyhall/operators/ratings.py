"""Team strength ratings from game results.

* Margin ratings solve, per season, ``r_t = mean over t's games of (margin + r_opponent)``
  with mean 0 over each group of teams that play each other. One season's schedule (tens
  of teams, about a thousand games) is one group of ``applyInPandas``, so seasons are
  solved in parallel; the per-season system is tiny and solved exactly with numpy.
* Elo ratings replay every finished game in date order. Each update depends on all earlier
  ones, so the replay is sequential by nature. It goes in steps of bounded size, each a
  task that streams its games and passes the ratings on, so a lost executor costs one step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.sources.scratch import staged

RATING_SCHEMA = "season bigint, TEAM_ID bigint, rating double, games bigint"
ELO_SCHEMA = "TEAM_ID bigint, rating double, games bigint"


def margin_ratings(games: DataFrame) -> DataFrame:
    """Per season and team: the rating that equals average margin plus average opponent rating.

    ``games`` has one row per finished game: season, home/away team ids and points. The
    solver is defined here so that it is shipped to executors with the job.
    """

    def solve_season(pdf: pd.DataFrame) -> pd.DataFrame:
        teams = np.unique(np.concatenate([pdf["home_team_id"].to_numpy(), pdf["away_team_id"].to_numpy()]))
        index = {t: i for i, t in enumerate(teams)}
        n = len(teams)
        lap = np.zeros((n, n))
        margin = np.zeros(n)
        games = np.zeros(n, dtype=np.int64)
        for h, a, hp, ap in zip(pdf["home_team_id"], pdf["away_team_id"], pdf["home_pts"], pdf["away_pts"]):
            i, j = index[h], index[a]
            lap[i, i] += 1
            lap[j, j] += 1
            lap[i, j] -= 1
            lap[j, i] -= 1
            margin[i] += hp - ap
            margin[j] += ap - hp
            games[i] += 1
            games[j] += 1
        # The Laplacian's null space is spanned by the indicators of connected groups of teams;
        # the minimum-norm solution is orthogonal to it, i.e. has mean 0 within every group.
        ratings = np.linalg.lstsq(lap, margin, rcond=None)[0]
        return pd.DataFrame(
            {"season": pdf["season"].iloc[0], "TEAM_ID": teams, "rating": ratings, "games": games}
        )

    g = games.select("season", "home_team_id", "away_team_id", "home_pts", "away_pts")
    return g.groupBy("season").applyInPandas(solve_season, RATING_SCHEMA)


def elo_ratings(
    games: DataFrame, start: float = 1500.0, k: float = 20.0, home_edge: float = 100.0, most_games: int = 1_000_000
) -> DataFrame:
    """Final Elo rating and games counted per team after replaying games by date, then GAME_ID.

    Home win expectation is ``1 / (1 + 10 ** ((away - home - home_edge) / 400))``; the home
    team gains ``k * (result - expectation)`` and the away team loses the same. Games
    without a date are left out.

    Each replay step takes whole days until ``most_games`` are reached, streams them in
    order through one task, and hands the teams' ratings to the next step.
    """

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rating: dict[int, float] = {}
        played: dict[int, int] = {}
        for batch in batches:
            for team, r, n, h, a, s in zip(*(batch.column(c).to_pylist() for c in ("TEAM_ID", "rating", "games", "home", "away", "home_won"))):
                if team is not None:
                    rating[team], played[team] = r, n
                    continue
                rh, ra = rating.get(h, start), rating.get(a, start)
                delta = k * (s - 1.0 / (1.0 + 10.0 ** ((ra - rh - home_edge) / 400.0)))
                rating[h], rating[a] = rh + delta, ra - delta
                played[h], played[a] = played.get(h, 0) + 1, played.get(a, 0) + 1
        yield pa.RecordBatch.from_pydict(
            {
                "TEAM_ID": pa.array(list(rating), pa.int64()),
                "rating": pa.array(list(rating.values()), pa.float64()),
                "games": pa.array([played[t] for t in rating], pa.int64()),
            }
        )

    compact = staged(
        games.select(
            F.col("game_date").cast("date").alias("day"), "game_date", "GAME_ID",
            F.col("home_team_id").alias("home"), F.col("away_team_id").alias("away"),
            (F.col("winner_team_id") == F.col("home_team_id")).cast("double").alias("home_won"),
        ),
        "games",
    )
    so_far = F.sum("n").over(Window.orderBy("day"))
    days = compact.groupBy("day").agg(F.count(F.lit(1)).alias("n")).select("day", F.floor((so_far - 1) / most_games).alias("step"))
    steps = days.groupBy("step").agg(F.min("day").alias("first"), F.max("day").alias("last")).orderBy("step").collect()

    ratings = games.sparkSession.createDataFrame([], ELO_SCHEMA)
    for i, step in enumerate(steps):
        # ratings carry no date, so they sort before the games
        rows = compact.where(F.col("day").between(step["first"], step["last"])).unionByName(ratings, allowMissingColumns=True)
        ratings = rows.repartition(1).sortWithinPartitions("game_date", "GAME_ID").mapInArrow(replay, ELO_SCHEMA)
        if i + 1 < len(steps):
            ratings = staged(ratings, "ratings")
    return ratings
