"""Feed-health reports over the stored raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.operators import feed as fd
from courtside.operators import ingest as ops
from courtside.plans.ingest import accepted_events, read_dimensions, validate_records
from courtside.session import checkpoint_dir
from courtside.sources.tables import read_table
from courtside.sources.wire import read_wire


def _materialized(df: DataFrame, columns: list[str]) -> DataFrame:
    """The needed columns written once to the checkpoint folder, so a plan that
    reads them twice does not decode the topic twice."""
    checkpoint_dir(df.sparkSession)
    return df.select(*columns).checkpoint()


def late_events(spark: SparkSession, store: str) -> DataFrame:
    events = _materialized(accepted_events(spark, store), ["eventId", "kafka_partition", "kafka_offset", "gameId", "timestamp"])
    return fd.late_events(events)


def replayed_messages(spark: SparkSession, store: str) -> DataFrame:
    return fd.replayed_messages(read_wire(spark, store))


def deduplicate_replays(spark: SparkSession, store: str) -> DataFrame:
    """Accepted events, first copy of each byte-identical payload only."""
    validated = validate_records(read_wire(spark, store), read_dimensions(spark, store), keep_value=True)
    return fd.deduplicate_replays(validated.where(F.col("status") == "accepted"), ["eventId", "timestamp", "gameId", "eventType", "teamId", "playerId"])


def daily_distinct_payloads_approx(spark: SparkSession, store: str) -> DataFrame:
    return fd.daily_distinct_payloads(read_wire(spark, store))


def ingest_latency_percentiles(spark: SparkSession, store: str) -> DataFrame:
    return fd.ingest_latency_percentiles(accepted_events(spark, store))


def player_name_mismatches(spark: SparkSession, store: str) -> DataFrame:
    return fd.player_name_mismatches(ops.parse_records(read_wire(spark, store)), read_table(spark, store, "player"))


def unresolved_team_names(spark: SparkSession, store: str) -> DataFrame:
    return fd.unresolved_team_names(ops.parse_records(read_wire(spark, store)), read_table(spark, store, "team"))
