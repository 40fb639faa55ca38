"""Joins against dimension tables, broadcast only behind a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Largest dimension (in rows) that is shipped to every task as a broadcast.
# Team, player and game tables of a league stay far below this; beyond it the
# join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


_ROW_COUNTS: dict[tuple, int] = {}


def row_count(dim: DataFrame) -> int:
    """Rows of ``dim``, counted once for each plan and set of files: a table that grew is counted anew."""
    key = (dim.sparkSession.sparkContext.applicationId, dim.semanticHash(), *sorted(dim.inputFiles()))
    if key not in _ROW_COUNTS:
        _ROW_COUNTS[key] = dim.count()
    return _ROW_COUNTS[key]


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when it has at most ``max_rows`` rows.

    Counting a dimension is one cheap job over a small table (remembered for
    the same plan); when it is larger the frame is returned unmarked and Spark
    plans a shuffle join.
    """
    n = row_count(dim)
    return F.broadcast(dim) if n <= max_rows else dim


def key_set(dim: DataFrame, key: str, alias: str, flag: str) -> DataFrame:
    """Distinct non-null keys of ``dim`` as (``alias``, ``flag`` = true), ready to
    left-join as an existence test without multiplying rows."""
    return dim.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct().withColumn(flag, F.lit(True))


def exists_in(df: DataFrame, value: Column, keys: DataFrame, alias: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``value`` is among ``keys`` (from :func:`key_set`).

    NULL values get false. The key set is broadcast when small.
    """
    keys = bounded_broadcast(keys)
    joined = df.join(keys, value == F.col(alias), "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop(alias)


def name_to_id(dim: DataFrame, name_col: str, id_col: str, alias_name: str, alias_id: str) -> DataFrame:
    """A name -> id map of ``dim`` for exact-match lookups; a name held by several
    rows maps to the smallest id, so a lookup never multiplies rows."""
    return (
        dim.where(F.col(name_col).isNotNull())
        .groupBy(F.col(name_col).alias(alias_name))
        .agg(F.min(id_col).alias(alias_id))
    )


def lookup_id(df: DataFrame, value: Column, names: DataFrame, alias_name: str, alias_id: str, out: str) -> DataFrame:
    """Add ``out``: the id whose name equals ``value`` exactly, else NULL."""
    names = bounded_broadcast(names)
    joined = df.join(names, value == F.col(alias_name), "left")
    return joined.withColumnRenamed(alias_id, out).drop(alias_name)
