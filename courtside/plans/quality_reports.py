"""Integrity checks and roster maintenance jobs over a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import quality as q
from courtside.session import scratch_path
from courtside.sources.tables import read_table, write_table


def _tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, store, name) for name in q.PRIMARY_KEYS}


def check_primary_keys(spark: SparkSession, store: str) -> DataFrame:
    return q.check_primary_keys(_tables(spark, store))


def check_foreign_keys(spark: SparkSession, store: str) -> DataFrame:
    return q.check_foreign_keys(_tables(spark, store))


def roster_mismatch_events(spark: SparkSession, store: str) -> DataFrame:
    return q.roster_mismatch_events(read_table(spark, store, "game_event"), read_table(spark, store, "player"))


def load_roster_dimensions_job(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write team, player and game to ``output``, list all their key and reference
    problems in ``dimension_problems``, and publish the roster with team names (returned)."""
    team, player, game = (read_table(spark, store, n) for n in ("team", "player", "game"))
    for name, df in (("team", team), ("player", player), ("game", game)):
        write_table(df, output, name)
    write_table(q.dimension_problems(team, player, game), output, "dimension_problems")
    path = write_table(q.roster_with_team_names(player, team), output, "roster")
    return spark.read.parquet(path)


def load_roster_dimensions(spark: SparkSession, store: str) -> DataFrame:
    return load_roster_dimensions_job(spark, store, scratch_path(spark, "dimensions"))


def reconcile_player_teams(spark: SparkSession, store: str) -> DataFrame:
    return q.reconcile_player_teams(read_table(spark, store, "player"), read_table(spark, store, "game_event"))


def reconcile_player_teams_job(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write the updated player table (playerId, playerName, teamId) to ``output``, and the same
    rows with ``changed`` as ``player_changes`` (returned)."""
    changes = spark.read.parquet(write_table(reconcile_player_teams(spark, store), output, "player_changes"))
    write_table(changes.select("playerId", "playerName", "teamId"), output, "player")
    return changes


def reconciled_player_teams(spark: SparkSession, store: str) -> DataFrame:
    """Run the reconciliation into a fresh folder under the checkpoint location."""
    return reconcile_player_teams_job(spark, store, scratch_path(spark, "rosters"))


def assign_player_teams(spark: SparkSession, store: str) -> DataFrame:
    return q.assign_player_teams(read_table(spark, store, "player"), read_table(spark, store, "team"))


def assign_player_teams_job(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write the player table with every unassigned player given a team."""
    player = read_table(spark, store, "player")
    teams = q.assign_player_teams(player, read_table(spark, store, "team"))
    updated = player.drop("teamId").join(teams, "playerId", "left").select("playerId", "playerName", "teamId")
    return spark.read.parquet(write_table(updated, output, "player"))


def assigned_player_teams(spark: SparkSession, store: str) -> DataFrame:
    """Run the assignment into a fresh folder under the checkpoint location: playerId, teamId."""
    return assign_player_teams_job(spark, store, scratch_path(spark, "rosters")).select("playerId", "teamId")
