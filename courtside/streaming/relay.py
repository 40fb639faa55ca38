"""Relaying the valid events of the topic to a second one, each payload once."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.plans.ingest import Dimensions, validate_records
from courtside.sources.wire import kafka_sink_options
from courtside.streaming.sinks import start_stream


def clean_payloads(records: DataFrame, dims: Dimensions) -> DataFrame:
    """``value`` of every accepted record, byte for byte as it came, and only its first copy.

    On a stream the digests of all payloads so far are kept as state, without an end: a replay is
    recognised however late it comes.
    """
    valid = validate_records(records, dims, keep_value=True).where("status = 'accepted'")
    return valid.select("value", F.sha2("value", 256).alias("digest")).dropDuplicates(["digest"]).select("value")


def sink_of(servers: str | None = None, topic: str | None = None, folder: str | None = None) -> tuple[str, dict[str, str]]:
    """Format and options of a stream's sink: a topic, or Parquet files in a folder."""
    if folder:
        return "parquet", {"path": folder}
    if not (servers and topic):
        raise ValueError("name the servers and the topic to publish to, or a folder")
    return "kafka", kafka_sink_options(servers, topic)


def start_publishing(
    payloads: DataFrame,
    checkpoint: str,
    servers: str | None = None,
    topic: str | None = None,
    folder: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Publish a stream's ``value`` column continuously, without message keys.

    Progress is kept in ``checkpoint``. Files are written exactly once. A topic gets every message,
    acknowledged by all replicas, but some of them again if the query fails within a batch.
    """
    kind, options = sink_of(servers, topic, folder)
    writer = payloads.select("value").writeStream.format(kind).options(**options).option("checkpointLocation", checkpoint)
    return start_stream(payloads.sparkSession, writer.outputMode("append"), available_now)
