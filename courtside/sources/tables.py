"""Stored tables as Parquet: one folder (or file) per table under a store location."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.schema import GAME_EVENT_COLUMNS, STORED_DETAIL_TABLES, TABLE_SCHEMAS


def table_path(store: str, name: str) -> str:
    """Location of table ``name`` in ``store``.

    A store written by these jobs holds one Parquet folder per table named
    ``<name>.parquet``; single exported files use the same name.
    """
    return f"{store.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Read one stored table and cast it to its declared schema.

    Only the declared columns are selected, so Parquet column pruning still
    reaches the scan, and integer widths are normalized (a BIGINT id stays BIGINT).
    """
    df = spark.read.parquet(table_path(store, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def write_table(df: DataFrame, store: str, name: str, mode: str = "overwrite", partition_by=None) -> str:
    """Write ``df`` as table ``name`` of ``store`` and return its path."""
    path = table_path(store, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


@dataclass(frozen=True)
class EventStore:
    """The parent event table and the seven detail tables the analysis reads."""

    game_event: DataFrame
    shot_event: DataFrame
    pass_event: DataFrame
    foul_event: DataFrame
    rebound_event: DataFrame
    block_event: DataFrame
    steal_event: DataFrame
    turnover_event: DataFrame

    def detail(self, name: str) -> DataFrame:
        return getattr(self, name)

    def details(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STORED_DETAIL_TABLES}


def read_event_store(spark: SparkSession, store: str) -> EventStore:
    """Read ``game_event`` and the seven stored detail tables of ``store``."""
    tables = {name: read_table(spark, store, name) for name in ("game_event",) + STORED_DETAIL_TABLES}
    return EventStore(**tables)


def event_store_from(game_event: DataFrame, details: dict[str, DataFrame]) -> EventStore:
    """Build an ``EventStore`` from in-memory frames (for example, fresh ingest output)."""
    return EventStore(game_event=game_event.select(*GAME_EVENT_COLUMNS), **{n: details[n] for n in STORED_DETAIL_TABLES})


def create_tables(spark: SparkSession, store: str, names=None, database: str | None = None) -> dict[str, str]:
    """Create empty tables with their declared schemas in ``store`` (existing ones are kept).

    With ``database`` they are also entered in the session's catalog under that database, which is
    created if missing, so that SQL finds them by name.
    """
    made = {}
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in names or TABLE_SCHEMAS:
        path = table_path(store, name)
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.mode("ignore").parquet(path)
        if database and not spark.catalog.tableExists(f"`{database}`.`{name}`"):
            spark.catalog.createTable(f"`{database}`.`{name}`", path=path, source="parquet", schema=TABLE_SCHEMAS[name])
        made[name] = path
    return made
