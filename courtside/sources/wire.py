"""The raw topic: records of (kafka_partition, kafka_offset, kafka_time, value).

Offline the topic is a Parquet table with those four columns. On a cluster
the same frame comes from the Kafka source; :func:`kafka_batch` and
:func:`kafka_stream` rename Kafka's columns to this layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.sources.tables import read_table

WIRE_COLUMNS = ("kafka_partition", "kafka_offset", "kafka_time", "value")


def read_wire(spark: SparkSession, store: str) -> DataFrame:
    """The stored topic export ``wire_messages`` of ``store``, spread over the cluster."""
    return spread(read_table(spark, store, "wire_messages"))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows round-robin when the scan yields fewer splits than there are cores.

    Decoding is CPU-bound per record; an export stored as a few large row groups
    would otherwise decode in a few tasks. A large topic already has many more
    splits than cores and is left as it is, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def from_kafka_frame(df: DataFrame) -> DataFrame:
    """Kafka source rows (partition, offset, timestamp, value, ...) as topic records."""
    return df.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_time"),
        F.col("value"),
    )


def kafka_options(servers: str, topic: str, starting_offsets: str = "earliest", **extra: str) -> dict[str, str]:
    """Reader options for a topic subscription, from the earliest offset on first start."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    opts.update(extra)
    return opts


def kafka_batch(spark: SparkSession, servers: str, topic: str, **extra: str) -> DataFrame:
    """The whole topic as a batch frame (needs the Spark Kafka connector on the classpath)."""
    opts = kafka_options(servers, topic, **extra)
    opts.setdefault("endingOffsets", "latest")
    return from_kafka_frame(spark.read.format("kafka").options(**opts).load())


def kafka_stream(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None, **extra: str) -> DataFrame:
    """The topic as a streaming frame; progress is kept by the query's checkpoint."""
    opts = kafka_options(servers, topic, **extra)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return from_kafka_frame(spark.readStream.format("kafka").options(**opts).load())


def kafka_sink_options(servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Writer options for publishing: all replicas acknowledge, failed sends retry."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.enable.idempotence": "true",
    }
    opts.update(extra)
    return opts


def publish_batch(events: DataFrame, servers: str, topic: str, **extra: str) -> None:
    """Publish ``value`` strings without a message key (needs the Kafka connector)."""
    events.select(F.col("value").cast("binary").alias("value")).write.format("kafka").options(
        **kafka_sink_options(servers, topic, **extra)
    ).save()
