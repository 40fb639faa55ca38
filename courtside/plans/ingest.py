"""Batch ingest of the raw topic into the event store.

One run parses every record once and writes them to ``ingested``, in a folder of its own that is
partitioned by ``stored_as``: one of the ten event types, or ``rejected``. The
producer's own text never names a folder. Then the run's offset ranges are added to the ledger
``ingested_ranges``. That entry is the commit: only runs in the ledger are read. A parent row and its
detail are the same row, so neither can land without the other. The familiar store layout
(``game_event``, one table per event type, ``ingest_rejects``) is exported from the committed runs
and published as one version (see ``sources.versions``).

A run starts the store anew (``mode="overwrite"``) or, with ``mode="append"``, takes only records
outside the ledger's ranges. Neither deletes files of earlier runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.operators import ingest as ops
from courtside.operators.offsets import merge_ranges, offset_ranges, outside_ranges
from courtside.schema import WIRE_FIELDS
from courtside.session import scratch_path
from courtside.sources.tables import read_table, table_path
from courtside.sources.versions import NewVersion, add_entry, current_version, read_if_written
from courtside.sources.wire import read_wire

INGESTED = "ingested"
LEDGER = "ingested_ranges"
RECOVERED = "recovered"
PARTITION = "stored_as"
STORED_COLUMNS = (
    "kafka_partition",
    "kafka_offset",
    "kafka_time",
    "eventId",
    *[name for name, _ in WIRE_FIELDS],
    "teamId",
    "losingTeamFirst",
    "losingTeamOther",
    "losingTeamIsArray",
    "value",
    "reason",
    "status",
    PARTITION,
)
STORED_SCHEMA = ", ".join(
    [
        "kafka_partition int, kafka_offset long, kafka_time timestamp, eventId long",
        *[f"{name} {kind.simpleString()}" for name, kind in WIRE_FIELDS],
        "teamId long, losingTeamFirst string, losingTeamOther string, losingTeamIsArray boolean",
        "value binary, reason string, status string, stored_as string",
    ]
)


@dataclass(frozen=True)
class Dimensions:
    team: DataFrame
    player: DataFrame
    game: DataFrame


def read_dimensions(spark: SparkSession, store: str) -> Dimensions:
    return Dimensions(*(read_table(spark, store, n) for n in ("team", "player", "game")))


def validate_records(records: DataFrame, dims: Dimensions, unique_positions: bool = False, keep_value: bool = False, repair: bool = False) -> DataFrame:
    """Validated records in the stored layout (see ``STORED_COLUMNS``).

    A topic position is unique (Kafka never repeats one in a read), so by
    default no deduplication shuffle is spent; ``unique_positions`` collapses
    copies of a record read twice, for inputs stitched from overlapping exports.
    The raw value is kept only for rejects unless ``keep_value``. ``repair`` mends event types
    in odd spelling and quoted integers first.
    """
    if unique_positions:
        records = ops.unique_records(records)
    v = ops.validate(records, dims.team, dims.player, dims.game, repair)
    return v.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_time",
        "eventId",
        *[name for name, _ in WIRE_FIELDS],
        F.col("teamId").cast("bigint").alias("teamId"),
        F.col("_losing_first").alias("losingTeamFirst"),
        F.col("_losing_other").alias("losingTeamOther"),
        F.col("_losing_is_array").alias("losingTeamIsArray"),
        (F.col("value") if keep_value else F.when(F.col("reason").isNotNull(), F.col("value"))).alias("value"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("reason").isNull(), F.col("eventType")).otherwise(F.lit("rejected")).alias(PARTITION),
    )


def accepted_events(spark: SparkSession, store: str) -> DataFrame:
    """Accepted, typed events of the stored topic with their positions (not written)."""
    v = validate_records(read_wire(spark, store), read_dimensions(spark, store))
    return operator_frame(v.where(F.col("status") == "accepted"))


def operator_frame(events: DataFrame) -> DataFrame:
    return (
        events.withColumnRenamed("losingTeamFirst", "_losing_first")
        .withColumnRenamed("losingTeamOther", "_losing_other")
        .withColumnRenamed("losingTeamIsArray", "_losing_is_array")
    )


def _ledger(spark: SparkSession, output: str) -> tuple[int, DataFrame | None]:
    """The number of times the store was started anew, and the ledger's entries since then."""
    ledger = read_if_written(spark, output, LEDGER)
    if ledger is None:
        return 0, None
    start = ledger.agg(F.max("start")).first()[0] or 0
    return start, ledger.where(F.col("start") == start)


def write_run(spark: SparkSession, validated: DataFrame, output: str, late: bool = False) -> DataFrame:
    """Write validated records to ``ingested`` as one run and return its entry for the ledger.

    Rows are dealt by event type first, in parts of even size, so that tasks don't write a small
    file for every type. The records of a ``late`` run were refused by an earlier one.
    """
    run = f"r{uuid4().hex}"
    path = run_path(output, run)
    validated.select(*STORED_COLUMNS).hint("rebalance", PARTITION).write.partitionBy(PARTITION).parquet(path)
    return offset_ranges(spark.read.schema(STORED_SCHEMA).parquet(path)).select("*", F.lit(run).alias("run"), F.lit(late).alias("late"))


def run_path(output: str, run: str) -> str:
    return f"{table_path(output, INGESTED)}/run={run}"


def commit_runs(spark: SparkSession, entries: list[DataFrame], output: str, mode: str = "append", batch: str | None = None) -> None:
    """Make written runs part of the store, all at once. ``batch`` names a stream's batch that they complete."""
    start = _ledger(spark, output)[0] + (mode == "overwrite")
    # A row without a run stands for the commit itself, which may have no records.
    entry = spark.createDataFrame([(start, batch)], "start long, batch string")
    for ranges in entries:
        entry = entry.unionByName(ranges.withColumns({"start": F.lit(start).cast("long"), "batch": F.lit(batch).cast("string")}), True)
    columns = "start", "batch", "run", "late", "kafka_partition", "first_offset", "last_offset"
    add_entry(entry.select(*columns), output, LEDGER)


def is_committed(spark: SparkSession, output: str, batch: str) -> bool:
    _, ledger = _ledger(spark, output)
    return ledger is not None and not ledger.where(F.col("batch") == batch).isEmpty()


def _read_runs(spark: SparkSession, output: str, runs: list[str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], STORED_SCHEMA)
    reader = spark.read.schema(STORED_SCHEMA).option("basePath", table_path(output, INGESTED))
    return reader.parquet(*[run_path(output, r) for r in runs]).select(*STORED_COLUMNS)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Every record that ``output`` has taken in: the committed runs, or what a file stream has committed.

    Records that were refused first and accepted by a late run are accepted.
    """
    _, ledger = _ledger(spark, output)
    if ledger is None:
        return spark.read.schema(STORED_SCHEMA).parquet(table_path(output, INGESTED))
    runs = ledger.where("run is not null").select("run", "late").distinct().collect()
    records, late = (_read_runs(spark, output, [r.run for r in runs if r.late == kind]) for kind in (False, True))
    if not any(r.late for r in runs):
        return records
    refused = records.where(F.col(PARTITION) == "rejected").join(late.select("eventId"), "eventId", "left_anti")
    return records.where(F.col(PARTITION) != "rejected").unionByName(late).unionByName(refused)


def write_event_tables(spark: SparkSession, output: str, team: DataFrame, version: NewVersion, recovered: DataFrame | None = None) -> dict[str, str]:
    """Write the store layout of everything that ``output`` has taken in to a new version.

    Events of ``recovered`` take the place of the rejects with their ids. By default they are those of
    the current version, so events stay in the store once they are recovered.
    """
    ingested = read_ingested(spark, output)
    accepted, rejected = (ingested.where(F.col("status") == status) for status in ("accepted", "rejected"))
    if recovered is None:
        recovered = read_if_written(spark, current_version(spark, output), RECOVERED)
    if recovered is not None:
        recovered = recovered.join(rejected.select("eventId"), "eventId", "left_semi").select(*STORED_COLUMNS)
        recovered = spark.read.schema(STORED_SCHEMA).parquet(version.write({RECOVERED: recovered})[RECOVERED])
        accepted = accepted.unionByName(recovered)
        rejected = rejected.join(recovered.select("eventId"), "eventId", "left_anti")
    events = operator_frame(accepted)
    return version.write(event_tables(events, team) | {"ingest_rejects": rejected.select(*ops.POSITION, "value", "reason")})


def event_tables(events: DataFrame, team: DataFrame) -> dict[str, DataFrame]:
    """The parent table and one detail table for each event type, from accepted events."""
    return {
        "game_event": ops.game_events(events),
        "shot_event": ops.shot_details(events),
        "pass_event": ops.pass_details(events),
        "foul_event": ops.foul_details(events),
        "rebound_event": ops.rebound_details(events),
        "block_event": ops.block_details(events),
        "steal_event": ops.steal_details(events),
        "turnover_event": ops.turnover_details(events),
        "substitution_event": ops.substitution_details(events),
        "timeout_event": ops.timeout_details(events),
        "jump_ball_event": ops.jump_ball_details(events, team),
    }


def export_tables(spark: SparkSession, output: str, team: DataFrame, recovered: DataFrame | None = None) -> dict[str, str]:
    """Publish the store layout of ``output`` as a new version and return where its tables are."""
    version = NewVersion(spark, output)
    write_event_tables(spark, output, team, version, recovered)
    version.publish()
    return version.tables


def ingest_job(spark: SparkSession, records: DataFrame, dims: Dimensions, output: str, mode: str = "overwrite") -> dict[str, str]:
    """Validate ``records``, add them to the event store ``output`` and publish its tables.

    ``mode="overwrite"`` starts the store anew; ``mode="append"`` adds only records whose position is not in
    the ledger. Known records are dropped before they are parsed, and the history is not read for that.
    """
    if mode == "append":
        records = new_records(spark, records, output)
    commit_runs(spark, [write_run(spark, validate_records(records, dims), output)], output, mode)
    return export_tables(spark, output, dims.team)


def new_records(spark: SparkSession, records: DataFrame, output: str) -> DataFrame:
    """The ``records`` that ``output`` has not taken in yet, by their position."""
    _, ledger = _ledger(spark, output)
    return records if ledger is None else outside_ranges(records, merge_ranges(ledger.where("run is not null")))


def recover_rejects_job(spark: SparkSession, dims: Dimensions, output: str) -> DataFrame:
    """Take rejects of the event store ``output`` into it after all, if their only faults are
    the spelling of the event type or quoted integers.

    The recovered events and all tables with them are published as a new version;
    the other rejects stay in ``ingest_rejects`` with their reason. ``ingested`` keeps every record as
    it came, so a rerun gives the same tables, and later versions keep the events. Returns the recovered events.
    """
    rejects = read_ingested(spark, output).where(F.col("status") == "rejected")
    mended = validate_records(rejects.select(*ops.POSITION, "kafka_time", "value"), dims, repair=True)
    paths = export_tables(spark, output, dims.team, mended.where(F.col("status") == "accepted").select(*STORED_COLUMNS))
    return spark.read.parquet(paths[RECOVERED])


def ingest_store(spark: SparkSession, store: str, output: str, mode: str = "overwrite") -> dict[str, str]:
    """Ingest the topic export and dimensions of ``store`` into ``output``."""
    return ingest_job(spark, read_wire(spark, store), read_dimensions(spark, store), output, mode)


# Query views over the ingest of a stored topic -------------------------------------------


def decode_wire_messages(spark: SparkSession, store: str) -> DataFrame:
    """Every record decoded to typed fields, unvalidated, with ``parsed``."""
    return ops.decode(read_wire(spark, store))


def ingest_events_batch(spark: SparkSession, store: str) -> DataFrame:
    """Run the ingest job into a fresh folder under the checkpoint location and
    return the ``game_event`` table it wrote."""
    out = scratch_path(spark, "ingest")
    paths = ingest_store(spark, store, out)
    return spark.read.parquet(paths["game_event"])


def recovered_events(spark: SparkSession, store: str) -> DataFrame:
    """Ingest into a fresh folder under the checkpoint location, recover rejects there and
    return the recovered events."""
    out, dims = scratch_path(spark, "recovery"), read_dimensions(spark, store)
    commit_runs(spark, [write_run(spark, validate_records(read_wire(spark, store), dims), out)], out)
    return ops.game_events(recover_rejects_job(spark, dims, out))


def ingest_rejects(spark: SparkSession, store: str) -> DataFrame:
    v = validate_records(read_wire(spark, store), read_dimensions(spark, store))
    return v.where(F.col("status") == "rejected").select(*ops.POSITION, "value", "reason")


def ingest_shot_details(spark: SparkSession, store: str) -> DataFrame:
    return ops.shot_details(accepted_events(spark, store))


def ingest_pass_details(spark: SparkSession, store: str) -> DataFrame:
    return ops.pass_details(accepted_events(spark, store))


def ingest_simple_details(spark: SparkSession, store: str) -> DataFrame:
    return ops.simple_details(accepted_events(spark, store))


def ingest_substitution_details(spark: SparkSession, store: str) -> DataFrame:
    return ops.substitution_details(accepted_events(spark, store))


def ingest_jump_ball_details(spark: SparkSession, store: str) -> DataFrame:
    return ops.jump_ball_details(accepted_events(spark, store), read_table(spark, store, "team"))


def jump_ball_outcomes(spark: SparkSession, store: str) -> DataFrame:
    return ops.jump_ball_outcomes(accepted_events(spark, store), read_table(spark, store, "team"))


def check_column_types(spark: SparkSession, store: str) -> DataFrame:
    return ops.column_type_problems(read_wire(spark, store))

