"""Feed-health views over the raw topic: replays, lateness, latency, names.

Per-partition order questions (lateness) use a two-level scan so that no task
holds a whole topic partition; replay questions aggregate on the payload with
map-side combining, so a payload repeated many times collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtside.functions.names import normalized
from courtside.functions.json_fields import STRING_TAG
from courtside.operators.lookup import bounded_broadcast

# Records per block of the two-level running maximum.
BLOCK_SIZE = 1 << 16


def prior_max_timestamp(events: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``prior_max``: the largest ``timestamp`` among rows of the same
    ``kafka_partition`` with a smaller ``kafka_offset`` (NULL for the first).

    Offsets are cut into blocks; block maxima are prefix-maximized per topic
    partition (a small table), and the running maximum within a block runs in a
    window bounded by ``block_size`` rows.
    """
    df = events.withColumn("_block", F.floor(F.col("kafka_offset") / block_size))
    blocks = df.groupBy("kafka_partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    before = Window.partitionBy("kafka_partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("kafka_partition", "_block", F.max("_bmax").over(before).alias("_prev_blocks"))
    inner = Window.partitionBy("kafka_partition", "_block").orderBy("kafka_offset").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_in_block", F.max("timestamp").over(inner))
    df = df.join(blocks, ["kafka_partition", "_block"], "left")
    return df.withColumn("prior_max", F.greatest("_prev_blocks", "_in_block")).drop("_block", "_in_block", "_prev_blocks")


def late_events(accepted: DataFrame, threshold_ms: int = 60000) -> DataFrame:
    """Accepted events that arrived over ``threshold_ms`` after a later-stamped event
    of the same topic partition."""
    ev = accepted.where(F.col("timestamp").isNotNull()).select("eventId", "kafka_partition", "kafka_offset", "gameId", "timestamp")
    ev = prior_max_timestamp(ev)
    lateness = F.col("prior_max") - F.col("timestamp")
    return ev.where(lateness > threshold_ms).select(
        "eventId", "kafka_partition", "kafka_offset", "gameId", "timestamp", lateness.alias("lateness_ms")
    )


def replayed_messages(records: DataFrame) -> DataFrame:
    """Payloads the topic carries more than once, with copies, time span and partitions.

    Aggregating first by (payload, partition) and then by payload counts the
    partitions without the row expansion a distinct aggregate would add.
    """
    per_partition = (
        records.where(F.col("value").isNotNull())
        .groupBy("value", "kafka_partition")
        .agg(F.count(F.lit(1)).alias("n"), F.min("kafka_time").alias("t0"), F.max("kafka_time").alias("t1"))
    )
    return (
        per_partition.groupBy("value")
        .agg(
            F.sum("n").cast("bigint").alias("copies"),
            F.min("t0").alias("first_time"),
            F.max("t1").alias("last_time"),
            F.count(F.lit(1)).alias("partitions"),
        )
        .where(F.col("copies") >= 2)
    )


def deduplicate_replays(accepted_with_value: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the accepted events with byte-identical replays removed.

    The copy with the smallest kafka_time, then partition, then offset stays. Payloads are
    compared by their SHA-256, so they are neither shuffled nor stored.
    """
    first = F.min(F.struct("kafka_time", "kafka_partition", "kafka_offset", F.struct(*columns).alias("kept"))).alias("first")
    return accepted_with_value.groupBy(F.sha2("value", 256)).agg(first).select("first.kept.*")


def daily_distinct_payloads(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Records per UTC day and a HyperLogLog++ estimate of distinct payloads.

    Each task builds a fixed-size sketch per day (2^16 registers at ``rsd``
    0.005, a standard error of about 0.41 %, so a 2 % bound is about five
    standard errors); sketches merge in the shuffle, so memory does not grow
    with the number of payloads.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("kafka_time") / 86400).cast("int"))
    out = records.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_payloads"),
    )
    return out.withColumn("replay_ratio", F.try_divide("records", "distinct_payloads").cast("double"))


def ingest_latency_percentiles(accepted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic partition: events, approximate median and 99th percentile of
    broker time minus event time, and the exact maximum."""
    delay = F.unix_millis(F.col("kafka_time")) - F.col("timestamp")
    ev = accepted.where(F.col("timestamp").isNotNull()).select("kafka_partition", delay.alias("delay_ms"))
    q = F.percentile_approx(F.col("delay_ms"), [0.5, 0.99], accuracy)
    return ev.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("events"), q.alias("q"), F.max("delay_ms").alias("max_ms")
    ).select("kafka_partition", "events", F.col("q")[0].cast("double").alias("p50_ms"), F.col("q")[1].cast("double").alias("p99_ms"), "max_ms")


def player_name_mismatches(parsed: DataFrame, player: DataFrame) -> DataFrame:
    """Topic records whose playerName differs from the roster, marking spelling noise.

    ``parsed`` is the output of ``parse_records``: only records with an
    unquoted integer playerId found in the roster and a string playerName count.
    """
    roster = bounded_broadcast(player.select("playerId", F.col("playerName").alias("roster_name")).dropDuplicates(["playerId"]))
    rec = parsed.where(
        F.col("parsed") & (F.col("_t_playerId") == "BIGINT") & (F.col("_t_playerName") == STRING_TAG)
    ).select("kafka_partition", "kafka_offset", "playerId", F.col("playerName").alias("wire_name"))
    joined = rec.join(roster, "playerId")
    differs = joined.where(~F.col("wire_name").eqNullSafe(F.col("roster_name")))
    return differs.select(
        "kafka_partition",
        "kafka_offset",
        "playerId",
        "wire_name",
        "roster_name",
        F.coalesce(normalized(F.col("wire_name")) == normalized(F.col("roster_name")), F.lit(False)).alias("normalized_equal"),
    )


def unresolved_team_names(parsed: DataFrame, team: DataFrame) -> DataFrame:
    """Team strings on the topic that match no team exactly, with record counts and
    the one team whose name matches after normalization (NULL if none or several)."""
    names = team.where(F.col("teamName").isNotNull()).select("teamId", "teamName")
    exact = bounded_broadcast(names.select(F.col("teamName").alias("_exact")).distinct())
    teams = parsed.where(F.col("parsed") & (F.col("_t_team") == STRING_TAG)).select(F.col("team").alias("team_name"))
    counts = teams.groupBy("team_name").agg(F.count(F.lit(1)).alias("records"))
    unresolved = counts.join(exact, counts.team_name == exact._exact, "left_anti")
    loose = names.select("teamId", normalized(F.col("teamName")).alias("_norm")).groupBy("_norm").agg(
        F.count(F.lit(1)).alias("_matches"), F.min("teamId").alias("_team")
    )
    out = unresolved.withColumn("_norm", normalized(F.col("team_name"))).join(bounded_broadcast(loose), "_norm", "left")
    return out.select(
        "team_name", "records", F.when(F.col("_matches") == 1, F.col("_team")).cast("bigint").alias("suggested_team_id")
    )


# Reference SQL (DuckDB dialect) over the raw topic registered as a view.

# Payloads carried more than once.
REPLAYED_MESSAGES_SQL = """
SELECT value, CAST(count(*) AS BIGINT) AS copies, min(kafka_time) AS first_time, max(kafka_time) AS last_time,
  CAST(count(DISTINCT kafka_partition) AS BIGINT) AS partitions
FROM wire_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""
