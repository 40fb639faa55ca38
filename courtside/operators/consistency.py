"""The largest part of a store in which every reference holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from courtside.operators.lookup import bounded_broadcast
from courtside.operators.quality import FOREIGN_KEYS, PRIMARY_KEYS, check_foreign_keys

DIMENSIONS = ("team", "player", "game")
EVENT_TABLES = tuple(t for t in PRIMARY_KEYS if t not in DIMENSIONS)


def consistent_dimensions(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Teams, and the players and games whose teams all exist. A NULL reference holds."""
    kept = {"team": tables["team"]}
    teams = bounded_broadcast(tables["team"].select(F.col("teamId").alias("_team")).distinct())
    for name in ("player", "game"):
        kept[name] = tables[name]
        for column in (c for child, c, *_ in FOREIGN_KEYS if child == name):
            known = kept[name].join(teams, F.col(column) == F.col("_team"), "left_semi")
            kept[name] = known.unionByName(kept[name].where(F.col(column).isNull()))
    return kept


def broken_events(tables: dict[str, DataFrame]) -> DataFrame:
    """``eventId`` of every event with a reference, in any of its rows, to a row that ``tables`` lack."""
    dangling = check_foreign_keys(tables).where(F.col("child_table").isin(*EVENT_TABLES))
    return dangling.select(F.col("child_key").alias("eventId")).distinct()


def without_events(tables: dict[str, DataFrame], events: DataFrame) -> dict[str, DataFrame]:
    """The event tables without all rows of ``events``."""
    return {name: tables[name].join(events, "eventId", "left_anti").select(*tables[name].columns) for name in EVENT_TABLES}


def left_out_rows(tables: dict[str, DataFrame], kept: dict[str, DataFrame], events: DataFrame) -> DataFrame:
    """(table_name, key_value) of every row of ``tables`` that is not published."""
    gone = {n: tables[n].join(kept[n].select(PRIMARY_KEYS[n]), PRIMARY_KEYS[n], "left_anti") for n in ("player", "game")}
    gone |= {name: tables[name].join(events, "eventId", "left_semi") for name in EVENT_TABLES}
    named = [df.select(F.lit(n).alias("table_name"), F.col(PRIMARY_KEYS[n]).cast("bigint").alias("key_value")) for n, df in gone.items()]
    return reduce(DataFrame.unionByName, named)
