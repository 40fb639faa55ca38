"""Keyed upserts of micro-batch results into Parquet tables that are divided into blocks.

A block holds keys that were given out one after another, such as the games of some weeks. A
batch mostly brings recent keys, so the files of older blocks are neither read nor written,
however long the history is.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stream(spark: SparkSession, writer: DataStreamWriter, available_now: bool, every: str = "10 seconds") -> StreamingQuery:
    """Start a stream with its state and its exchanges in one partition for each core.

    Every batch opens, saves and commits each partition of the state, however few rows it brings, so the
    usual number for batch jobs would cost more than the records. State is kept on disk by RocksDB
    unless the session names another store. A restart goes on with the settings of the first start.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    before = {key: spark.conf.get(key, None) for key in (PARTITIONS, STATE_STORE)}
    cores = max(spark.sparkContext.defaultParallelism, 2)
    spark.conf.set(PARTITIONS, min(cores, int(spark.conf.get(PARTITIONS))))
    spark.conf.set(STATE_STORE, before[STATE_STORE] or ROCKSDB)
    try:
        return writer.start()  # takes a copy of the session's settings
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def block_of(number: Column, size: int = 1024) -> Column:
    """The block of a key that is numbered in sequence: ``size`` neighbours share one, NULL has -1."""
    return F.coalesce(F.floor(number / size), F.lit(-1)).cast("long")


def _stored(like: DataFrame, path: str) -> DataFrame | None:
    """The table at ``path``, which has the columns of ``like``, or None if it was never written."""
    try:
        return like.sparkSession.read.schema(like.schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _write_blocks(rows: DataFrame, path: str) -> None:
    """Write all blocks that ``rows`` have, each as one file, in place of what they held."""
    rows.repartition("block").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block").parquet(path)


def upsert(
    batch: DataFrame,
    keys: list[str],
    block: Column,
    path: str,
    replace_whole: list[str] | None = None,
    derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> DataFrame:
    """Replace the rows of ``batch``'s keys in the table at ``path``, and return all rows of the blocks written.

    The table is partitioned by ``block`` (a function of the keys); only blocks holding a key of
    the batch are read and rewritten, with dynamic partition overwrite, each as one file. Rows carry full current
    values, never increments, so replaying a batch writes the same table. With ``replace_whole``
    every existing row sharing those columns with a batch row is replaced (a game's whole set).
    ``derived`` names further tables by their path, each with the function that makes it from this one. They have
    the same blocks, which are made anew from all their rows, so nothing of the derived tables is read.
    An empty batch changes nothing.
    """
    own = not batch.is_cached
    source = batch.persist() if own else batch
    batch = source.withColumn("block", block)
    match = replace_whole or keys
    # One number for each block of the batch. As literals they select folders before any file is opened.
    touched = [row.block for row in batch.select("block").distinct().collect()]
    written = batch
    if touched:
        merged, current = batch, _stored(batch, path)
        if current is not None:
            batch_keys = batch.select(*[F.col(k).alias(f"_k_{k}") for k in match])
            cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in match])
            merged = current.where(F.col("block").isin(touched)).join(batch_keys, cond, "left_anti").unionByName(batch)
        # New files are moved into place after all old ones were read.
        _write_blocks(merged, path)
        written = _stored(batch, path).where(F.col("block").isin(touched))
        for table, make in (derived or {}).items():
            _write_blocks(make(written.drop("block")).withColumn("block", block), table)
    if own:
        source.unpersist()
    return written.drop("block")
