"""Team lines, final scores, standings and team-level breakdowns.

Every report first aggregates events down to (game, team) rows with partial
aggregation on the map side; only those small rows are joined to the game
dimension or windowed. Event tables are never joined to ``game`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtside.functions.scoring import FREE_THROW, THREE, is_made, is_type, shot_type_is, standard_shot_points
from courtside.operators.events import attach_own_details
from courtside.operators.lookup import bounded_broadcast
from courtside.sources.tables import EventStore

TEAM_DETAIL_COLUMNS = {
    "shot_event": ["shotType", "madeShot"],
    "pass_event": ["passOutcome"],
    "rebound_event": ["reboundType"],
}


def team_events(store: EventStore) -> DataFrame:
    parents = store.game_event.select("eventId", "gameId", "teamId", "eventType")
    return attach_own_details(parents, store.details(), TEAM_DETAIL_COLUMNS)


def team_box_score(store: EventStore) -> DataFrame:
    """Each team's line per game, credited to the team named on each event,
    counted under ordinary scoring (free throws outside field goals)."""
    shot = is_type("shot")
    free = shot & shot_type_is(FREE_THROW)
    three = shot & shot_type_is(THREE)
    rebound = is_type("rebound")
    df = team_events(store).where(F.col("gameId").isNotNull() & F.col("teamId").isNotNull())
    return df.groupBy("gameId", "teamId").agg(
        (F.count_if(shot) - F.count_if(free)).alias("field_goals_attempted"),
        (F.count_if(shot & is_made()) - F.count_if(free & is_made())).alias("field_goals_made"),
        F.count_if(three).alias("three_pointers_attempted"),
        F.count_if(three & is_made()).alias("three_pointers_made"),
        F.count_if(free).alias("free_throws_attempted"),
        F.count_if(free & is_made()).alias("free_throws_made"),
        F.count_if(is_type("pass")).alias("total_passes"),
        F.count_if(is_type("pass") & F.coalesce(F.col("passOutcome") == "completed", F.lit(False))).alias("successful_passes"),
        F.count_if(rebound & F.coalesce(F.col("reboundType") == "offensive", F.lit(False))).alias("offensive_rebounds"),
        F.count_if(rebound & F.coalesce(F.col("reboundType") == "defensive", F.lit(False))).alias("defensive_rebounds"),
        F.count_if(is_type("foul")).alias("fouls"),
        F.count_if(is_type("block")).alias("blocks"),
        F.count_if(is_type("steal")).alias("steals"),
        F.count_if(is_type("turnover")).alias("turnovers"),
        F.coalesce(F.sum(F.when(shot, standard_shot_points())), F.lit(0)).cast("bigint").alias("points"),
    )


def team_points_per_game(store: EventStore) -> DataFrame:
    """(gameId, teamId, points) for every game with events; teamId may be NULL."""
    parents = store.game_event.select("eventId", "gameId", "teamId", "eventType")
    df = attach_own_details(parents, store.details(), {"shot_event": ["shotType", "madeShot"]})
    return df.groupBy("gameId", "teamId").agg(
        F.coalesce(F.sum(F.when(is_type("shot"), standard_shot_points())), F.lit(0)).cast("bigint").alias("points")
    )


def game_final_scores(store: EventStore, game: DataFrame) -> DataFrame:
    """Home and away points of every game that has events, and the winner (NULL on a tie)."""
    per_team = team_points_per_game(store)
    games = bounded_broadcast(game.select("gameId", "homeTeamId", "awayTeamId"))
    joined = per_team.join(games, "gameId")
    scores = joined.groupBy("gameId", "homeTeamId", "awayTeamId").agg(
        F.coalesce(F.sum(F.when(F.col("teamId") == F.col("homeTeamId"), F.col("points"))), F.lit(0)).cast("bigint").alias("home_points"),
        F.coalesce(F.sum(F.when(F.col("teamId") == F.col("awayTeamId"), F.col("points"))), F.lit(0)).cast("bigint").alias("away_points"),
    )
    return scores.withColumn(
        "winner_team_id",
        F.when(F.col("home_points") > F.col("away_points"), F.col("homeTeamId")).when(
            F.col("home_points") < F.col("away_points"), F.col("awayTeamId")
        ),
    )


def team_games(final_scores: DataFrame) -> DataFrame:
    """One row per (team, game) from both sides of each final score."""
    home = final_scores.select(
        F.col("homeTeamId").alias("teamId"),
        F.lit("home").alias("venue"),
        F.col("home_points").alias("points_for"),
        F.col("away_points").alias("points_against"),
        "winner_team_id",
    )
    away = final_scores.select(
        F.col("awayTeamId").alias("teamId"),
        F.lit("away").alias("venue"),
        F.col("away_points").alias("points_for"),
        F.col("home_points").alias("points_against"),
        "winner_team_id",
    )
    return home.unionByName(away).where(F.col("teamId").isNotNull())


def team_standings(final_scores: DataFrame, team: DataFrame) -> DataFrame:
    """League table: games, wins, losses, ties, win share and points per team of ``team``."""
    per_team = team_games(final_scores).groupBy("teamId").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("winner_team_id") == F.col("teamId")).alias("wins"),
        F.count_if(F.col("winner_team_id").isNull()).alias("ties"),
        F.sum("points_for").alias("points_for"),
        F.sum("points_against").alias("points_against"),
    )
    out = team.select("teamId", "teamName").join(per_team, "teamId", "left")
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "teamId",
        "teamName",
        F.coalesce("games", zero).alias("games"),
        F.coalesce("wins", zero).alias("wins"),
        F.coalesce("ties", zero).alias("ties"),
        F.coalesce("points_for", zero).cast("bigint").alias("points_for"),
        F.coalesce("points_against", zero).cast("bigint").alias("points_against"),
    ).withColumn("losses", F.col("games") - F.col("wins") - F.col("ties"))
    decided = F.col("wins") + F.col("losses")
    return out.select(
        "teamId",
        "teamName",
        "games",
        "wins",
        "losses",
        "ties",
        F.when(decided > 0, F.col("wins") / decided).cast("double").alias("win_pct"),
        "points_for",
        "points_against",
    )


def home_away_splits(final_scores: DataFrame) -> DataFrame:
    """Each team's home and away results."""
    return (
        team_games(final_scores)
        .groupBy("teamId", "venue")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("winner_team_id") == F.col("teamId")).alias("wins"),
            F.sum("points_for").cast("bigint").alias("points_for"),
            F.sum("points_against").cast("bigint").alias("points_against"),
        )
        .withColumn("avg_margin", ((F.col("points_for") - F.col("points_against")) / F.col("games")).cast("double"))
    )


def team_possessions_and_ratings(team_box: DataFrame) -> DataFrame:
    """Possessions by the box-score estimate FGA - OREB + TOV + 0.44 * FTA, and
    points per hundred possessions."""
    poss = (
        F.col("field_goals_attempted")
        - F.col("offensive_rebounds")
        + F.col("turnovers")
        + F.lit(0.44) * F.col("free_throws_attempted")
    ).cast("double")
    return team_box.select(
        "gameId",
        "teamId",
        poss.alias("possessions"),
        F.when(poss > 0, F.lit(100.0) * F.col("points") / poss).alias("offensive_rating"),
    )


def rebound_split(store: EventStore) -> DataFrame:
    """Each team's rebounds per game: offensive, defensive and unclassified."""
    parents = store.game_event.where(is_type("rebound") & F.col("gameId").isNotNull() & F.col("teamId").isNotNull())
    df = parents.select("eventId", "gameId", "teamId").join(store.rebound_event.select("eventId", "reboundType"), "eventId", "left")
    off = F.coalesce(F.col("reboundType") == "offensive", F.lit(False))
    deff = F.coalesce(F.col("reboundType") == "defensive", F.lit(False))
    return (
        df.groupBy("gameId", "teamId")
        .agg(
            F.count_if(off).alias("offensive"),
            F.count_if(deff).alias("defensive"),
            F.count_if(~off & ~deff).alias("unclassified"),
            F.count(F.lit(1)).alias("total"),
        )
        .withColumn("offensive_share", (F.col("offensive") / F.col("total")).cast("double"))
    )


def turnover_breakdown(store: EventStore) -> DataFrame:
    """Each team's season turnovers by kind, with each kind's share of the team's total."""
    parents = store.game_event.where(is_type("turnover") & F.col("teamId").isNotNull())
    df = parents.select("eventId", "teamId").join(store.turnover_event.select("eventId", "turnoverType"), "eventId", "left")
    counts = df.groupBy("teamId", "turnoverType").agg(F.count(F.lit(1)).alias("turnovers"))
    total = F.sum("turnovers").over(Window.partitionBy("teamId"))
    return counts.withColumn("share", (F.col("turnovers") / total).cast("double"))


def event_type_counts(game_event: DataFrame) -> DataFrame:
    """Events per game and type, with the type's share of the game's events."""
    counts = game_event.groupBy("gameId", "eventType").agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy("gameId"))
    return counts.withColumn("share", (F.col("events") / total).cast("double"))


# Reference SQL (DuckDB dialect) over the stored tables registered as views.

_STD_POINTS = "CASE WHEN s.madeShot THEN CASE WHEN s.shotType = '3pt' THEN 3 WHEN s.shotType = 'freethrow' THEN 1 ELSE 2 END ELSE 0 END"

# Team line per (gameId, teamId) under ordinary scoring.
TEAM_BOX_SCORE_SQL = f"""
SELECT g.gameId, g.teamId,
  CAST(count(*) FILTER (WHERE g.eventType = 'shot') - count(*) FILTER (WHERE g.eventType = 'shot' AND s.shotType = 'freethrow') AS BIGINT) AS field_goals_attempted,
  CAST(count(*) FILTER (WHERE g.eventType = 'shot' AND s.madeShot) - count(*) FILTER (WHERE g.eventType = 'shot' AND s.shotType = 'freethrow' AND s.madeShot) AS BIGINT) AS field_goals_made,
  CAST(count(*) FILTER (WHERE g.eventType = 'shot' AND s.shotType = '3pt') AS BIGINT) AS three_pointers_attempted,
  CAST(count(*) FILTER (WHERE g.eventType = 'shot' AND s.shotType = '3pt' AND s.madeShot) AS BIGINT) AS three_pointers_made,
  CAST(count(*) FILTER (WHERE g.eventType = 'shot' AND s.shotType = 'freethrow') AS BIGINT) AS free_throws_attempted,
  CAST(count(*) FILTER (WHERE g.eventType = 'shot' AND s.shotType = 'freethrow' AND s.madeShot) AS BIGINT) AS free_throws_made,
  CAST(count(*) FILTER (WHERE g.eventType = 'pass') AS BIGINT) AS total_passes,
  CAST(count(*) FILTER (WHERE g.eventType = 'pass' AND p.passOutcome = 'completed') AS BIGINT) AS successful_passes,
  CAST(count(*) FILTER (WHERE g.eventType = 'rebound' AND r.reboundType = 'offensive') AS BIGINT) AS offensive_rebounds,
  CAST(count(*) FILTER (WHERE g.eventType = 'rebound' AND r.reboundType = 'defensive') AS BIGINT) AS defensive_rebounds,
  CAST(count(*) FILTER (WHERE g.eventType = 'foul') AS BIGINT) AS fouls,
  CAST(count(*) FILTER (WHERE g.eventType = 'block') AS BIGINT) AS blocks,
  CAST(count(*) FILTER (WHERE g.eventType = 'steal') AS BIGINT) AS steals,
  CAST(count(*) FILTER (WHERE g.eventType = 'turnover') AS BIGINT) AS turnovers,
  CAST(coalesce(sum(CASE WHEN g.eventType = 'shot' THEN {_STD_POINTS} END), 0) AS BIGINT) AS points
FROM game_event g
LEFT JOIN shot_event s ON s.eventId = g.eventId
LEFT JOIN pass_event p ON p.eventId = g.eventId
LEFT JOIN rebound_event r ON r.eventId = g.eventId
WHERE g.gameId IS NOT NULL AND g.teamId IS NOT NULL
GROUP BY g.gameId, g.teamId
"""

# Final score of every game with events.
GAME_FINAL_SCORES_SQL = f"""
WITH pts AS (
  SELECT g.gameId, g.teamId, CASE WHEN g.eventType = 'shot' THEN {_STD_POINTS} ELSE 0 END AS p
  FROM game_event g LEFT JOIN shot_event s ON s.eventId = g.eventId
), sc AS (
  SELECT gm.gameId, gm.homeTeamId, gm.awayTeamId,
    CAST(coalesce(sum(CASE WHEN pts.teamId = gm.homeTeamId THEN p END), 0) AS BIGINT) AS home_points,
    CAST(coalesce(sum(CASE WHEN pts.teamId = gm.awayTeamId THEN p END), 0) AS BIGINT) AS away_points
  FROM game gm JOIN pts ON pts.gameId = gm.gameId
  GROUP BY gm.gameId, gm.homeTeamId, gm.awayTeamId
)
SELECT *, CASE WHEN home_points > away_points THEN homeTeamId WHEN home_points < away_points THEN awayTeamId END AS winner_team_id
FROM sc
"""

_TEAM_GAMES_SQL = f"""
WITH f AS ({GAME_FINAL_SCORES_SQL}),
tg AS (
  SELECT homeTeamId AS teamId, 'home' AS venue, home_points AS pf, away_points AS pa, winner_team_id FROM f
  UNION ALL
  SELECT awayTeamId, 'away', away_points, home_points, winner_team_id FROM f
)
"""

# League table per team.
TEAM_STANDINGS_SQL = _TEAM_GAMES_SQL + """
, agg AS (
  SELECT teamId, count(*) AS games, count(*) FILTER (WHERE winner_team_id = teamId) AS wins,
    count(*) FILTER (WHERE winner_team_id IS NULL) AS ties, sum(pf) AS pf, sum(pa) AS pa
  FROM tg WHERE teamId IS NOT NULL GROUP BY teamId
)
SELECT t.teamId, t.teamName, CAST(coalesce(games, 0) AS BIGINT) AS games, CAST(coalesce(wins, 0) AS BIGINT) AS wins,
  CAST(coalesce(games, 0) - coalesce(wins, 0) - coalesce(ties, 0) AS BIGINT) AS losses, CAST(coalesce(ties, 0) AS BIGINT) AS ties,
  CASE WHEN coalesce(games, 0) - coalesce(ties, 0) > 0 THEN CAST(wins AS DOUBLE) / (games - ties) END AS win_pct,
  CAST(coalesce(pf, 0) AS BIGINT) AS points_for, CAST(coalesce(pa, 0) AS BIGINT) AS points_against
FROM team t LEFT JOIN agg ON agg.teamId = t.teamId
"""

# Home and away results per team.
HOME_AWAY_SPLITS_SQL = _TEAM_GAMES_SQL + """
SELECT teamId, venue, CAST(count(*) AS BIGINT) AS games, CAST(count(*) FILTER (WHERE winner_team_id = teamId) AS BIGINT) AS wins,
  CAST(sum(pf) AS BIGINT) AS points_for, CAST(sum(pa) AS BIGINT) AS points_against,
  CAST(sum(pf) - sum(pa) AS DOUBLE) / count(*) AS avg_margin
FROM tg WHERE teamId IS NOT NULL GROUP BY teamId, venue
"""

# Possessions and offensive rating per team line.
TEAM_POSSESSIONS_AND_RATINGS_SQL = f"""
WITH b AS ({TEAM_BOX_SCORE_SQL}),
p AS (SELECT gameId, teamId, points,
        CAST(field_goals_attempted - offensive_rebounds + turnovers + 0.44 * free_throws_attempted AS DOUBLE) AS possessions FROM b)
SELECT gameId, teamId, possessions, CASE WHEN possessions > 0 THEN 100.0 * points / possessions END AS offensive_rating FROM p
"""

# Rebounds per team and game by kind.
REBOUND_SPLIT_SQL = """
SELECT g.gameId, g.teamId,
  CAST(count(*) FILTER (WHERE r.reboundType = 'offensive') AS BIGINT) AS offensive,
  CAST(count(*) FILTER (WHERE r.reboundType = 'defensive') AS BIGINT) AS defensive,
  CAST(count(*) FILTER (WHERE r.reboundType IS NULL OR r.reboundType NOT IN ('offensive', 'defensive')) AS BIGINT) AS unclassified,
  CAST(count(*) AS BIGINT) AS total,
  CAST(count(*) FILTER (WHERE r.reboundType = 'offensive') AS DOUBLE) / count(*) AS offensive_share
FROM game_event g LEFT JOIN rebound_event r ON r.eventId = g.eventId
WHERE g.eventType = 'rebound' AND g.gameId IS NOT NULL AND g.teamId IS NOT NULL
GROUP BY g.gameId, g.teamId
"""

# Turnovers per team and kind with shares.
TURNOVER_BREAKDOWN_SQL = """
WITH c AS (
  SELECT g.teamId, t.turnoverType, count(*) AS turnovers
  FROM game_event g LEFT JOIN turnover_event t ON t.eventId = g.eventId
  WHERE g.eventType = 'turnover' AND g.teamId IS NOT NULL
  GROUP BY g.teamId, t.turnoverType
)
SELECT teamId, turnoverType, CAST(turnovers AS BIGINT) AS turnovers,
  CAST(turnovers AS DOUBLE) / sum(turnovers) OVER (PARTITION BY teamId) AS share
FROM c
"""

# Events per game and type with shares.
EVENT_TYPE_COUNTS_SQL = """
WITH c AS (SELECT gameId, eventType, count(*) AS events FROM game_event GROUP BY gameId, eventType)
SELECT gameId, eventType, CAST(events AS BIGINT) AS events,
  CAST(events AS DOUBLE) / sum(events) OVER (PARTITION BY gameId) AS share
FROM c
"""
