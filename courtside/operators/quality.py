"""Integrity checks of the stored tables and roster maintenance.

Parquet enforces no keys, so each constraint becomes a query returning the
offending rows; an empty result means the constraint holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from courtside.operators.lookup import bounded_broadcast, row_count

# Primary key of every stored table.
PRIMARY_KEYS = {
    "team": "teamId",
    "player": "playerId",
    "game": "gameId",
    "game_event": "eventId",
    "shot_event": "eventId",
    "pass_event": "eventId",
    "foul_event": "eventId",
    "rebound_event": "eventId",
    "block_event": "eventId",
    "steal_event": "eventId",
    "turnover_event": "eventId",
}

# (child table, column, parent table, parent key) of every stored reference.
FOREIGN_KEYS = (
    ("player", "teamId", "team", "teamId"),
    ("game", "homeTeamId", "team", "teamId"),
    ("game", "awayTeamId", "team", "teamId"),
    ("game_event", "gameId", "game", "gameId"),
    ("game_event", "teamId", "team", "teamId"),
    ("game_event", "playerId", "player", "playerId"),
    *[(t, "eventId", "game_event", "eventId") for t in (
        "shot_event", "pass_event", "foul_event", "rebound_event", "block_event", "steal_event", "turnover_event")],
    *[(t, "playerId", "player", "playerId") for t in (
        "shot_event", "pass_event", "foul_event", "rebound_event", "block_event", "steal_event", "turnover_event")],
    ("shot_event", "assistPlayerId", "player", "playerId"),
    ("pass_event", "receiverPlayerId", "player", "playerId"),
    ("foul_event", "fouledPlayerId", "player", "playerId"),
    ("block_event", "blockedPlayerId", "player", "playerId"),
    ("steal_event", "stolenFromPlayerId", "player", "playerId"),
)


# Stored events whose ids are compared with those of the details by one task.
EVENTS_PER_TASK = 500_000


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, occurrences) for NULL keys and keys held more than once."""
    parts = []
    for name, key in PRIMARY_KEYS.items():
        counts = tables[name].groupBy(F.col(key).cast("bigint").alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
        bad = counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
        parts.append(bad.select(F.lit(name).alias("table_name"), "key_value", "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per child row whose non-null reference has no parent row.

    A child table is read once for all its references to teams, players and games, and
    one join checks those of all tables. A second join checks the event ids of all details, in parts of
    a fixed number of events: ids given out in sequence compress so well that parts of a fixed number of bytes
    would bring most rows to one task. It is an outer join because Spark splits an anti join of a union into
    one for each table, and every one of them would sort all events.
    """
    small, event_ids = [], []
    for child in dict.fromkeys(c for c, *_ in FOREIGN_KEYS):
        key = F.col(PRIMARY_KEYS[child]).cast("bigint").alias("child_key")
        for parts, to_events in ((small, False), (event_ids, True)):
            refs = [
                F.struct(F.lit(parent).alias("parent"), F.lit(column).alias("child_column"), F.col(column).cast("bigint").alias("missing_value"))
                for table, column, parent, _ in FOREIGN_KEYS
                if table == child and (parent == "game_event") == to_events
            ]
            if refs:
                parts.append(tables[child].select(F.lit(child).alias("child_table"), key, F.inline(F.array(*refs))).where("missing_value is not null"))
    keys = reduce(DataFrame.unionByName, [
        tables[t].select(F.lit(t).alias("parent"), F.col(PRIMARY_KEYS[t]).cast("bigint").alias("missing_value")) for t in ("team", "player", "game")
    ])
    events = tables["game_event"].select(F.col("eventId").cast("bigint").alias("missing_value"))
    parts = max(row_count(events) // EVENTS_PER_TASK + 1, events.sparkSession.sparkContext.defaultParallelism)
    details, events = (df.repartition(parts, "missing_value") for df in (reduce(DataFrame.unionByName, event_ids), events))
    dangling = reduce(DataFrame.unionByName, small).join(bounded_broadcast(keys), ["parent", "missing_value"], "left_anti").unionByName(
        details.join(events.withColumn("found", F.lit(True)), "missing_value", "left").where("found is null").drop("found")
    )
    return dangling.select("child_table", "child_column", "child_key", "missing_value")


def roster_mismatch_events(game_event: DataFrame, player: DataFrame) -> DataFrame:
    """Stored events credited to a team other than the acting player's roster team."""
    roster = bounded_broadcast(player.select("playerId", F.col("teamId").alias("roster_team_id")).dropDuplicates(["playerId"]))
    events = game_event.where(F.col("playerId").isNotNull() & F.col("teamId").isNotNull())
    joined = events.join(roster, "playerId")
    return joined.where(~F.col("roster_team_id").eqNullSafe(F.col("teamId"))).select(
        "eventId", "gameId", "playerId", F.col("teamId").alias("event_team_id"), "roster_team_id"
    )


def roster_with_team_names(player: DataFrame, team: DataFrame) -> DataFrame:
    """Every player with the name of their roster team (NULL when none or unknown)."""
    names = bounded_broadcast(team.select("teamId", "teamName").dropDuplicates(["teamId"]))
    return player.join(names, "teamId", "left").select("playerId", "playerName", "teamId", "teamName")


def dimension_problems(team: DataFrame, player: DataFrame, game: DataFrame) -> DataFrame:
    """Key and reference problems of the three dimensions, as (table, column, value, problem)."""
    tables = {"team": team, "player": player, "game": game}
    parts = []
    for name in tables:
        key = PRIMARY_KEYS[name]
        counts = tables[name].groupBy(F.col(key).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            counts.where(F.col("value").isNull() | (F.col("n") > 1)).select(
                F.lit(name).alias("table_name"), F.lit(key).alias("column"), F.col("value").cast("bigint").alias("value"),
                F.when(F.col("value").isNull(), F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("problem"),
            )
        )
    for child, column, parent, key in FOREIGN_KEYS[:3]:
        keys = bounded_broadcast(tables[parent].select(F.col(key).alias("_k")).distinct())
        refs = tables[child].where(F.col(column).isNotNull()).select(F.col(column).alias("value"))
        parts.append(
            refs.join(keys, refs.value == keys._k, "left_anti").select(
                F.lit(child).alias("table_name"), F.lit(column).alias("column"), F.col("value").cast("bigint").alias("value"),
                F.lit("missing_team").alias("problem"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def reconcile_player_teams(player: DataFrame, game_event: DataFrame) -> DataFrame:
    """Set each player's team to the team named on most of their events (ties to the
    smaller id); players without such events keep theirs. ``changed`` marks updates."""
    counts = (
        game_event.where(F.col("playerId").isNotNull() & F.col("teamId").isNotNull())
        .groupBy("playerId", "teamId")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("playerId").agg(
        F.min_by("teamId", F.struct((-F.col("n")).alias("neg"), F.col("teamId").alias("t"))).alias("_new_team")
    )
    joined = player.join(best, "playerId", "left")
    new_team = F.when(F.col("_new_team").isNotNull(), F.col("_new_team")).otherwise(F.col("teamId"))
    return joined.select(
        "playerId",
        "playerName",
        new_team.cast("bigint").alias("teamId"),
        (~new_team.eqNullSafe(F.col("teamId"))).alias("changed"),
    )


def assign_player_teams(player: DataFrame, team: DataFrame) -> DataFrame:
    """Give every player without a team some team, reproducibly.

    The choice is the team at position ``md5(playerId) mod n`` of the team ids in
    ascending order: a function of the player id and the set of teams only, so
    it does not depend on partitioning or row order. No balancing is attempted.
    """
    ids = bounded_broadcast(team.select("teamId").where(F.col("teamId").isNotNull()).distinct())
    # Numbering a dimension of teams needs one ordered pass over that (small) table.
    numbered = ids.withColumn("_pos", F.row_number().over(Window.orderBy("teamId")) - 1)
    n = ids.count()
    if n == 0:
        raise ValueError("no team to assign players to")
    slot = F.pmod(F.conv(F.substring(F.md5(F.col("playerId").cast("string")), 1, 15), 16, 10).cast("bigint"), F.lit(n))
    unassigned = player.where(F.col("teamId").isNull()).select("playerId").withColumn("_pos", slot)
    chosen = unassigned.join(bounded_broadcast(numbered), "_pos", "left").select("playerId", "teamId")
    assigned = player.where(F.col("teamId").isNotNull()).select("playerId", "teamId")
    return assigned.unionByName(chosen)


# Reference SQL (DuckDB dialect) over the stored tables registered as views.

# Primary-key violations.
CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in PRIMARY_KEYS.items()
)

# Dangling references.
CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, CAST(x.{PRIMARY_KEYS[c]} AS BIGINT) AS child_key, "
    f"CAST(x.{col} AS BIGINT) AS missing_value FROM {c} x "
    f"WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{k} = x.{col})"
    for c, col, p, k in FOREIGN_KEYS
)

# Events credited to a team other than the roster team.
ROSTER_MISMATCH_EVENTS_SQL = """
SELECT g.eventId, g.gameId, g.playerId, g.teamId AS event_team_id, p.teamId AS roster_team_id
FROM game_event g JOIN player p ON p.playerId = g.playerId
WHERE g.playerId IS NOT NULL AND g.teamId IS NOT NULL AND p.teamId IS DISTINCT FROM g.teamId
"""

# Roster with team names.
LOAD_ROSTER_DIMENSIONS_SQL = """
SELECT p.playerId, p.playerName, p.teamId, t.teamName FROM player p LEFT JOIN team t ON t.teamId = p.teamId
"""

# Roster updated to each player's most frequent event team.
RECONCILE_PLAYER_TEAMS_SQL = """
WITH c AS (
  SELECT playerId, teamId, count(*) AS n FROM game_event
  WHERE playerId IS NOT NULL AND teamId IS NOT NULL GROUP BY playerId, teamId
), b AS (
  SELECT playerId, teamId FROM (
    SELECT playerId, teamId, row_number() OVER (PARTITION BY playerId ORDER BY n DESC, teamId ASC) AS r FROM c
  ) WHERE r = 1
)
SELECT p.playerId, p.playerName, CAST(coalesce(b.teamId, p.teamId) AS BIGINT) AS teamId,
  coalesce(b.teamId, p.teamId) IS DISTINCT FROM p.teamId AS changed
FROM player p LEFT JOIN b ON b.playerId = p.playerId
"""
