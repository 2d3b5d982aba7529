"""Analytics over the landed basketball lake tables.

Game-log rows that repeat on (player or team, game) are copies and count once. Every
aggregate is keyed by player, team, game or season, so Spark combines rows map-side
before each shuffle; windows run per player-season or per season, whose sizes are
bounded by a season's schedule, not by the size of the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.operators.keys import dedupe, repeated
from tallyhall.operators.latest import top_n
from tallyhall.sources.tables import TableFolder

PLAYER_GAME_KEY = ["PLAYER_ID", "GAME_ID"]
TEAM_GAME_KEY = ["TEAM_ID", "GAME_ID"]


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def player_games(spark: SparkSession, root: str) -> DataFrame:
    return dedupe(TableFolder(spark, root).player_game_logs(), PLAYER_GAME_KEY)


def team_games(spark: SparkSession, root: str) -> DataFrame:
    return dedupe(TableFolder(spark, root).team_game_logs(), TEAM_GAME_KEY)


# ---------------------------------------------------------------- players


def season_totals(games: DataFrame) -> DataFrame:
    """Per player, season and season type: games played, totals and points per game."""
    totals = games.groupBy("PLAYER_ID", "season", "season_type").agg(
        F.min(F.regexp_replace("PLAYER_NAME", r"^\s+|\s+$", "")).alias("player_name"),
        F.count("MIN").alias("games"),
        _sum0("PTS").alias("pts"),
        _sum0("REB").alias("reb"),
        _sum0("AST").alias("ast"),
    )
    return totals.withColumn("ppg", F.when(F.col("games") > 0, F.col("pts") / F.col("games")))


def player_season_totals(spark: SparkSession, root: str) -> DataFrame:
    return season_totals(player_games(spark, root)).select(
        "PLAYER_ID", "season", "season_type", "player_name", "games", "pts", "reb", "ast", "ppg"
    )


def player_career_totals(spark: SparkSession, root: str) -> DataFrame:
    return player_games(spark, root).groupBy("PLAYER_ID").agg(
        F.countDistinct("season").alias("seasons"),
        F.count("MIN").alias("games"),
        _sum0("PTS").alias("pts"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )


def player_rolling_points(spark: SparkSession, root: str, games: int = 10) -> DataFrame:
    """Mean points over each game and up to ``games - 1`` earlier games of the same player-season."""
    g = player_games(spark, root).where(F.col("PTS").isNotNull())
    w = Window.partitionBy("PLAYER_ID", "season", "season_type").orderBy("GAME_DATE", "GAME_ID").rowsBetween(-(games - 1), 0)
    return g.select(
        "PLAYER_ID",
        "GAME_ID",
        "GAME_DATE",
        "PTS",
        F.avg("PTS").over(w).alias("rolling_avg_pts"),
        F.count(F.lit(1)).over(w).cast("int").alias("games_in_window"),
    )


def top_scorers_per_season(spark: SparkSession, root: str, n: int = 10, min_games: int = 10) -> DataFrame:
    totals = season_totals(player_games(spark, root)).where(
        (F.col("season_type") == "regular_season") & (F.col("games") >= min_games)
    )
    ranked = top_n(totals, ["season"], [F.col("ppg").desc(), F.col("PLAYER_ID").asc()], n)
    return ranked.select("season", F.col("rank").cast("int"), "PLAYER_ID", "player_name", "games", "ppg")


def duplicate_game_log_rows(spark: SparkSession, root: str) -> DataFrame:
    return repeated(TableFolder(spark, root).player_game_logs(), PLAYER_GAME_KEY)


def player_points_share(spark: SparkSession, root: str) -> DataFrame:
    """Each player's points as a share of the team's points in the same game."""
    p = player_games(spark, root).where(F.col("PTS").isNotNull()).select("PLAYER_ID", "GAME_ID", "TEAM_ID", F.col("PTS").alias("pts"))
    t = team_games(spark, root).select("GAME_ID", "TEAM_ID", F.col("PTS").alias("team_pts"))
    joined = p.join(t, ["GAME_ID", "TEAM_ID"])
    share = F.when(F.col("team_pts").isNotNull() & (F.col("team_pts") != 0), F.col("pts") / F.col("team_pts"))
    return joined.select("PLAYER_ID", "GAME_ID", "TEAM_ID", "pts", "team_pts", share.alias("share"))


def player_team_changes(spark: SparkSession, root: str) -> DataFrame:
    """Seasons whose set of teams differs from the player's previous listed season."""
    idx = TableFolder(spark, root).player_index()
    sets = idx.groupBy("PERSON_ID", "season").agg(F.sort_array(F.collect_set("TEAM_ID")).alias("teams"))
    w = Window.partitionBy("PERSON_ID").orderBy("season")
    prev = sets.select(
        "PERSON_ID",
        F.lag("season").over(w).alias("prev_season"),
        "season",
        F.lag("teams").over(w).alias("from_teams"),
        F.col("teams").alias("to_teams"),
    )
    return prev.where(F.col("prev_season").isNotNull() & (F.col("from_teams") != F.col("to_teams")))


def current_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Players listed per team in the latest season of the player index."""
    idx = TableFolder(spark, root).player_index()
    latest = idx.agg(F.max("season").alias("latest"))
    rows = idx.join(F.broadcast(latest), idx["season"] == latest["latest"])
    one = rows.dropDuplicates(["TEAM_ID", "PERSON_ID"])
    return one.select(
        "season",
        "TEAM_ID",
        "PERSON_ID",
        F.concat_ws(" ", "PLAYER_FIRST_NAME", "PLAYER_LAST_NAME").alias("player_name"),
        F.col("JERSEY_NUMBER").alias("jersey"),
        "POSITION",
    )


def approx_distinct_players_per_season(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    logs = TableFolder(spark, root).player_game_logs()
    return logs.groupBy("season", "season_type").agg(
        F.approx_count_distinct("PLAYER_ID", rsd).cast("double").alias("approx_players")
    )


def approx_points_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    g = player_games(spark, root).where(F.col("PTS").isNotNull())
    q = g.groupBy("season").agg(F.percentile_approx("PTS", [0.5, 0.9], accuracy).alias("q"))
    return q.select("season", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


# ---------------------------------------------------------------- teams and games


def results_of_games(teams: DataFrame) -> DataFrame:
    """One row per game with both sides: home side's MATCHUP has ' vs. ', the away side's ' @ '."""
    home = F.col("MATCHUP").contains(" vs. ")
    away = F.col("MATCHUP").contains(" @ ")
    g = teams.groupBy("GAME_ID").agg(
        F.first("season", ignorenulls=True).alias("season"),
        F.first("season_type", ignorenulls=True).alias("season_type"),
        F.min("GAME_DATE").alias("game_date"),
        F.max(F.when(home, F.col("TEAM_ID"))).alias("home_team_id"),
        F.max(F.when(away, F.col("TEAM_ID"))).alias("away_team_id"),
        F.max(F.when(home, F.col("PTS"))).alias("home_pts"),
        F.max(F.when(away, F.col("PTS"))).alias("away_pts"),
        F.max(F.when(F.col("WL") == "W", F.col("TEAM_ID"))).alias("winner_team_id"),
    )
    return g.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())


def game_results(spark: SparkSession, root: str) -> DataFrame:
    return results_of_games(team_games(spark, root))


def team_records(teams: DataFrame) -> DataFrame:
    rec = teams.groupBy("TEAM_ID", "season", "season_type").agg(
        F.count(F.when(F.col("WL") == "W", 1)).alias("wins"),
        F.count(F.when(F.col("WL") == "L", 1)).alias("losses"),
        _sum0("PTS").alias("points"),
    )
    played = F.col("wins") + F.col("losses")
    return rec.withColumn("win_pct", F.when(played > 0, F.col("wins") / played))


def team_season_records(spark: SparkSession, root: str) -> DataFrame:
    return team_records(team_games(spark, root)).select(
        "TEAM_ID", "season", "season_type", "wins", "losses", "win_pct", "points"
    )


def records_with_and_without(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Each team's wins and losses in the games that a player played for it, and in all its others.

    One row per player, team, season and season type with a game played, that is, with
    minutes. Games before the player came or after the player left count as missed.
    ``pct_change`` is the share of wins with the player less that without.
    """
    span = ["TEAM_ID", "season", "season_type"]
    finished = teams.where(F.col("WL").isin("W", "L")).select(*span, "GAME_ID", "WL")
    played = players.where(F.col("MIN").isNotNull()).select("PLAYER_ID", *span, "GAME_ID")
    present = played.join(finished, [*span, "GAME_ID"], "left").groupBy("PLAYER_ID", *span).agg(
        F.count_if(F.col("WL") == "W").alias("wins_with"), F.count_if(F.col("WL") == "L").alias("losses_with")
    )
    both = present.join(team_records(teams).select(*span, "wins", "losses"), span, "left").select(
        "PLAYER_ID", *span, "wins_with", "losses_with",
        (F.coalesce("wins", F.lit(0)) - F.col("wins_with")).alias("wins_without"),
        (F.coalesce("losses", F.lit(0)) - F.col("losses_with")).alias("losses_without"),
    )

    def share(kind: str) -> F.Column:
        return F.try_divide(F.col(f"wins_{kind}"), F.col(f"wins_{kind}") + F.col(f"losses_{kind}"))

    return both.withColumn("pct_change", share("with") - share("without"))


def record_with_without_player(spark: SparkSession, root: str) -> DataFrame:
    """How every team fared with and without each of its players."""
    return records_with_and_without(player_games(spark, root), team_games(spark, root))


def team_standings_rank(spark: SparkSession, root: str) -> DataFrame:
    rec = team_records(team_games(spark, root)).where(
        (F.col("season_type") == "regular_season") & ((F.col("wins") + F.col("losses")) > 0)
    )
    w = Window.partitionBy("season").orderBy(F.col("win_pct").desc(), F.col("wins").desc(), F.col("TEAM_ID").asc())
    return rec.select("season", "TEAM_ID", "wins", "losses", "win_pct", F.row_number().over(w).cast("int").alias("rank"))


def head_to_head_records(spark: SparkSession, root: str) -> DataFrame:
    """Per ordered pair of teams: finished meetings and wins, each meeting counted in both directions."""
    done = game_results(spark, root).where(F.col("winner_team_id").isNotNull())
    sides = done.select(
        F.explode(
            F.array(
                F.struct(F.col("home_team_id").alias("TEAM_ID"), F.col("away_team_id").alias("OPP_TEAM_ID")),
                F.struct(F.col("away_team_id").alias("TEAM_ID"), F.col("home_team_id").alias("OPP_TEAM_ID")),
            )
        ).alias("s"),
        "winner_team_id",
    ).select("s.TEAM_ID", "s.OPP_TEAM_ID", "winner_team_id")
    return sides.groupBy("TEAM_ID", "OPP_TEAM_ID").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("winner_team_id") == F.col("TEAM_ID"), 1)).alias("wins"),
    )
