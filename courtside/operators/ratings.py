"""Elo team ratings, replayed over decided games in order of start time and game id.

A game needs the ratings that its two teams have after all games before it. The games are
replayed in blocks by ``operators.replay``, so no task holds more than one block, and
a league of up to ``GAMES_PER_BLOCK`` games takes a single pass.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from courtside.operators.replay import in_blocks, replay_blocks
from courtside.session import checkpoint_dir

# Elo parameters of the league rating: every team starts at 1500, a game moves
# ratings by at most 20 points, a 400-point gap means 10:1 expected odds, and
# there is no home advantage.
INITIAL_RATING = 1500.0
K_FACTOR = 20.0
SCALE = 400.0

# Games replayed by one task.
GAMES_PER_BLOCK = 50_000


def decided_games(final_scores: DataFrame, game: DataFrame) -> DataFrame:
    """Games with a final score and two distinct known teams, with the home
    result (1 win, 0 loss, 0.5 tie) and their start time.

    A game naming no home or away team cannot move two ratings and is left out;
    so is a team playing itself.
    """
    starts = game.select("gameId", "startTime")
    return (
        final_scores.join(starts, "gameId", "left")
        .where(F.col("homeTeamId").isNotNull() & F.col("awayTeamId").isNotNull() & (F.col("homeTeamId") != F.col("awayTeamId")))
        .select(
            "gameId",
            "startTime",
            "homeTeamId",
            "awayTeamId",
            F.when(F.col("home_points") > F.col("away_points"), F.lit(1.0))
            .when(F.col("home_points") < F.col("away_points"), F.lit(0.0))
            .otherwise(F.lit(0.5))
            .alias("home_result"),
        )
    )


def _play(games: pd.DataFrame, states: pd.DataFrame) -> list[float]:
    """Ratings of the teams of one block after its games."""
    rating = dict(zip(states["_key"], states["state"]))
    for home, away, result in zip(games["homeTeamId"], games["awayTeamId"], games["home_result"]):
        expected = 1.0 / (1.0 + 10.0 ** ((rating[away] - rating[home]) / SCALE))
        delta = K_FACTOR * (result - expected)
        rating[home] += delta
        rating[away] -= delta
    return [rating[team] for team in states["_key"]]


def elo_ratings(games: DataFrame, teams: DataFrame, initial: DataFrame | None = None, games_per_block: int = GAMES_PER_BLOCK) -> DataFrame:
    """(teamId, rating, games) for every team id of ``teams`` after replaying ``games``.

    ``games`` comes from :func:`decided_games`; unknown start times come last, equal ones
    go by game id, then by ``tie`` if there is such a column. ``initial`` (teamId, rating) gives ratings to start from; other teams
    start at 1500.
    """
    checkpoint_dir(games.sparkSession)
    day = F.coalesce(F.floor(F.unix_seconds("startTime") / 86_400), F.lit(2**40))
    order = [F.col("startTime").asc_nulls_last(), F.col("gameId"), *[F.col(c) for c in games.columns if c == "tie"]]
    games = in_blocks(games.withColumn("_group", F.lit(0).cast("bigint")), day, order, games_per_block)
    games = games.select("_group", "_block", "_n", "homeTeamId", "awayTeamId", "home_result").checkpoint()
    sides = games.select("_group", "_block", F.explode(F.array("homeTeamId", "awayTeamId")).alias("_key"))
    counts = sides.groupBy("_group", "_block", "_key").agg(F.count(F.lit(1)).alias("games"))
    if initial is None:
        initial = teams.sparkSession.createDataFrame([], "teamId bigint, rating double")
    known = initial.select(F.col("teamId").alias("_key"), F.col("rating").alias("_initial"))
    starts = counts.join(known, "_key", "left").select(
        "_group", "_block", "_key", F.coalesce("_initial", F.lit(INITIAL_RATING)).alias("state")
    )
    ends = replay_blocks(games, starts, _play).groupBy("_key").agg(F.max_by("end", "_block").alias("_end"))
    played = counts.groupBy("_key").agg(F.sum("games").alias("_games"))
    teams = teams.where(F.col("teamId").isNotNull()).select("teamId", F.col("teamId").alias("_key"))
    return teams.join(ends, "_key", "left").join(played, "_key", "left").join(known, "_key", "left").select(
        "teamId",
        F.coalesce("_end", "_initial", F.lit(INITIAL_RATING)).alias("rating"),
        F.coalesce("_games", F.lit(0)).cast("bigint").alias("games"),
    )


def season_games(past: DataFrame, current: DataFrame, game_season: DataFrame, teams: DataFrame) -> DataFrame:
    """Decided games of all seasons between two different teams of ``teams``.

    ``past`` holds final results with their season, ``current`` comes from
    :func:`decided_games` and takes its season from ``game_season``. Of equal game ids that of ``past`` comes first.
    """
    result = F.when(F.col("homePoints") > F.col("awayPoints"), 1.0).when(F.col("homePoints") < F.col("awayPoints"), 0.0).otherwise(0.5)
    past = past.where("homePoints is not null and awayPoints is not null").withColumn("home_result", result)
    seasons = game_season.groupBy("gameId").agg(F.min("season").alias("season"))
    columns = ["season", "gameId", "startTime", "homeTeamId", "awayTeamId", "home_result"]
    games = past.select(*columns, F.lit(0).alias("tie")).unionByName(current.join(seasons, "gameId").select(*columns, F.lit(1).alias("tie")))
    games = games.where("season is not null and homeTeamId <> awayTeamId")
    for side in ("homeTeamId", "awayTeamId"):
        games = games.join(teams.select(F.col("teamId").alias(side)), side, "left_semi")
    return games


def elo_by_season(games: DataFrame, teams: DataFrame, reset: float = 0.25) -> DataFrame:
    """(season, teamId, start_rating, rating, games) for every team in every season with games.

    Between seasons every rating moves the share ``reset`` of its way back to 1500. The
    seasons are replayed one after the other: one pass for each year of play.
    """
    checkpoint_dir(games.sparkSession)
    games = games.checkpoint()
    teams = teams.where(F.col("teamId").isNotNull()).select("teamId").distinct()
    rows = games.sparkSession.createDataFrame([], "season int, teamId bigint, start_rating double, rating double, games bigint")
    start = teams.withColumn("rating", F.lit(INITIAL_RATING))
    for (season,) in sorted(games.select("season").distinct().collect()):
        rated = elo_ratings(games.where(F.col("season") == season), teams, start)
        rated = rated.join(start.withColumnRenamed("rating", "start_rating"), "teamId")
        rated = rated.select(F.lit(season).cast("int").alias("season"), "teamId", "start_rating", "rating", "games").checkpoint()
        rows = rows.unionByName(rated)
        start = rated.select("teamId", (INITIAL_RATING + (1 - reset) * (F.col("rating") - INITIAL_RATING)).alias("rating"))
    return rows


# Reference SQL (DuckDB dialect) over the stored tables registered as views: the
# same replay written game by game, with the ratings of all teams carried as one
# list through a recursive query.
def _elo_sql() -> str:
    from courtside.operators.team_stats import GAME_FINAL_SCORES_SQL

    return f"""
WITH RECURSIVE f AS ({GAME_FINAL_SCORES_SQL}),
d AS (
  SELECT row_number() OVER (ORDER BY g.startTime NULLS LAST, f.gameId) AS rn, f.homeTeamId AS h, f.awayTeamId AS a,
    CASE WHEN home_points > away_points THEN 1.0 WHEN home_points < away_points THEN 0.0 ELSE 0.5 END::DOUBLE AS sh
  FROM f LEFT JOIN game g ON g.gameId = f.gameId
  WHERE f.homeTeamId IS NOT NULL AND f.awayTeamId IS NOT NULL AND f.homeTeamId <> f.awayTeamId
),
ids AS (SELECT teamId FROM team WHERE teamId IS NOT NULL UNION SELECT h FROM d UNION SELECT a FROM d),
r AS (
  SELECT 0::BIGINT AS rn, (SELECT list({{'team': teamId, 'rating': {INITIAL_RATING}::DOUBLE, 'games': 0::BIGINT}}) FROM ids) AS s
  UNION ALL
  SELECT d.rn, list_transform(r.s, lambda x: CASE
      WHEN x.team = d.h THEN {{'team': x.team, 'rating': x.rating + k.delta, 'games': x.games + 1}}
      WHEN x.team = d.a THEN {{'team': x.team, 'rating': x.rating - k.delta, 'games': x.games + 1}}
      ELSE x END)
  FROM r JOIN d ON d.rn = r.rn + 1,
  LATERAL (SELECT {K_FACTOR} * (d.sh - 1.0 / (1.0 + pow(10.0,
      (list_filter(r.s, lambda x: x.team = d.a)[1].rating - list_filter(r.s, lambda x: x.team = d.h)[1].rating) / {SCALE})))) AS k(delta)
),
last AS (SELECT unnest(s) AS u FROM r WHERE rn = (SELECT max(rn) FROM r))
SELECT u.team AS teamId, u.rating AS rating, u.games AS games FROM last JOIN team t ON t.teamId = u.team
"""


TEAM_ELO_RATINGS_SQL = _elo_sql()
