"""Publishing a store: all tables as one version in which every reference holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import consistency as cs
from courtside.operators.quality import PRIMARY_KEYS
from courtside.plans.player_reports import player_statistics_declared
from courtside.session import checkpoint_dir, scratch_path
from courtside.sources.tables import read_table
from courtside.sources.versions import NewVersion, current_version

LEFT_OUT = "left_out_rows"


def publish_store_job(spark: SparkSession, store: str, output: str, as_of: str | None = None) -> DataFrame:
    """Publish the tables of ``store`` in ``output`` as one version, with their ``player_statistics``.

    Players and games of unknown teams are left out, and so is every event that names one of them or any
    other missing row, with all its details. The rows left out are published as ``left_out_rows`` and returned.
    """
    source = current_version(spark, store)
    tables = {name: read_table(spark, source, name) for name in PRIMARY_KEYS}
    version = NewVersion(spark, output)
    version.write(cs.consistent_dimensions(tables))
    kept = {name: read_table(spark, version.path, name) for name in cs.DIMENSIONS}
    # Eight tables are split by these events, so they are found once and kept in the checkpoint folder.
    checkpoint_dir(spark)
    broken = cs.broken_events(tables | kept).checkpoint()
    version.write(cs.without_events(tables, broken) | {LEFT_OUT: cs.left_out_rows(tables, kept, broken)})
    version.write({"player_statistics": player_statistics_declared(spark, version.path, as_of)})
    version.publish()
    return spark.read.parquet(version.tables[LEFT_OUT])


def publish_store_version(spark: SparkSession, store: str) -> DataFrame:
    """Run :func:`publish_store_job` into a fresh folder under the checkpoint location."""
    return publish_store_job(spark, store, scratch_path(spark, "published"))
