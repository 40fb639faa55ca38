"""Mixing sources to target weights along a training curriculum.

Every source has a weight that changes linearly over training time, from ``start`` to
``stop``. The mean weight decides how many words the source gives in all. The integral of the
weight up to a moment decides how many of them are due by then; inverting it turns a
document's place in its source into a position in training, between 0 and 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from courtside.llm.columns import saved, word_count
from courtside.sources.tables import table_path

MAX_PASSES = 3
BLOCK_ROWS = 5000
WEIGHTS = (5.0, 2.0, 1.0)


def source_sizes(documents: DataFrame) -> DataFrame:
    """``source``, its ``source_size`` in words and its number of ``rows``; ``documents`` has ``size``."""
    return documents.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))


def rotating_schedule(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add a schedule: sources in code-point order (NULL last) take ``weights`` in turn.

    The heaviest sources fade by a third of their weight and the others grow by as much, so
    training moves from common to rare text while every mean weight stays as given.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    mean = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    tilt = F.when(mean == max(weights), mean / 3).otherwise(-mean / 3)
    return sources.select("*", (mean + tilt).alias("start"), (mean - tilt).alias("stop"))


def word_targets(schedule: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target``: the words that each source gives, as many in all as the sources hold.

    Words are shared by mean weight, but no source gives more than ``max_passes`` times its
    size. What it can't give is shared by the others, again by weight. Sources fill up in the
    order of size per weight, so one pass in that order finds which do. The windows see one row
    for each source, never documents.
    """
    weight, full = (F.col("start") + F.col("stop")) / 2, F.col("source_size") * float(max_passes)
    rows = schedule.withColumns({"_weight": weight, "_full": full})
    order = Window.orderBy(F.col("_full") / F.col("_weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy(F.lit(0))
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("_full").over(before), F.lit(0.0))
    rows = rows.withColumn("_level", left / F.sum("_weight").over(rest))
    is_open = F.col("_level") * F.col("_weight") <= F.col("_full")
    # The level only falls until the first source that is not full; that one sets it for all others.
    rows = rows.withColumn("_level", F.min(F.when(is_open, F.struct(F.col("_full") / F.col("_weight"), "_level"))).over(everywhere)["_level"])
    target = F.least(F.coalesce(F.col("_level") * F.col("_weight"), F.col("_full")), F.col("_full"))
    return rows.withColumn("target", target).drop("_weight", "_full", "_level")


def training_time(share: Column, start: Column, stop: Column) -> Column:
    """When ``share`` (0 to 1) of a source's words are due, for a weight going from ``start`` to ``stop``."""
    slope = stop - start
    curved = (F.sqrt(F.greatest(start * start + slope * (start + stop) * share, F.lit(0.0))) - start) / slope
    return F.least(F.greatest(F.when(F.abs(slope) < 1e-9, share).otherwise(curved), F.lit(0.0)), F.lit(1.0))


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the ``size`` in words of every row."""
    return documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def plan_mixture(documents: DataFrame, schedule=rotating_schedule, max_passes: int = MAX_PASSES) -> DataFrame:
    """How often and when training sees each document: one row for each, in no order.

    ``doc_id``, ``size`` in words, ``source_size``, ``target``, and ``positions``: a place
    between 0 and 1 for every time the document is used (none: left out). ``schedule`` adds
    ``start`` and ``stop`` to the table of sources.

    Each source is laid out in a fixed pseudo-random order and passed over until its target is
    met, to within half a document. Running sums are taken in blocks of that order, so a source
    with most of the rows is spread over many tasks. NULL is a source like others. Documents
    without words are used as often as their neighbours and give nothing.
    """
    return plan_sizes(document_sizes(documents), schedule, max_passes)


def plan_sizes(sizes: DataFrame, schedule=rotating_schedule, max_passes: int = MAX_PASSES) -> DataFrame:
    """``plan_mixture`` for documents whose ``document_sizes`` are known."""
    sizes = saved(sizes, "sizes")
    sources = saved(word_targets(schedule(source_sizes(sizes)), max_passes), "sources")
    same = lambda a, b, *keys: [a[k].eqNullSafe(b[k]) for k in keys]
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    info = sources.select("source", "source_size", "target", "start", "stop", F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks"))
    rows = sizes.join(info, same(sizes, info, "source")).drop(info["source"])
    rows = rows.withColumn("place", place).withColumn("block", F.floor(F.col("place") * F.col("blocks")))
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("source", "block", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("skipped"))
    inside = Window.partitionBy("source", "block").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("within", F.sum("size").over(inside) - F.col("size"))
    rows = rows.join(blocks, same(rows, blocks, "source", "block")).drop(blocks["source"], blocks["block"])
    at, size = F.col("skipped") + F.col("within"), F.greatest("source_size", F.lit(1))
    passes = F.floor(F.col("target") / size)
    used = F.least(passes + F.when(at + F.col("size") / 2 < F.col("target") - passes * size, 1).otherwise(0), F.lit(max_passes))
    share = lambda k: (k * size + at) / F.greatest("target", F.lit(1.0))
    time = lambda k: training_time(F.least(share(k), F.lit(1.0)), F.col("start"), F.col("stop"))
    return rows.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.when(used > 0, F.transform(F.sequence(F.lit(0), used.cast("int") - 1), time))
        .otherwise(F.array().cast("array<double>"))
        .alias("positions"),
    )


def mixed_documents(documents: DataFrame, schedule=rotating_schedule, max_passes: int = MAX_PASSES) -> DataFrame:
    """The training order: documents with all their columns and ``position``, once for each use,
    range-sorted by position over all partitions. Repeated rows of a ``doc_id`` count as one
    document. A column named ``position`` is replaced."""
    plan = plan_sizes(document_sizes(documents).dropDuplicates(["doc_id"]), schedule, max_passes).where(F.size("positions") > 0)
    plan = plan.select(F.col("doc_id").alias("_planned"), F.explode("positions").alias("_position"))
    whole = documents.drop("position").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("_id"), F.struct("*").alias("doc"))
    uses = whole.join(plan.hint("shuffle_hash"), F.col("_id") == F.col("_planned"))
    return uses.select("doc.*", F.col("_position").alias("position")).orderBy("position", "doc_id")


def training_turns(plan: DataFrame) -> DataFrame:
    """Put the uses of a ``plan_mixture`` in training order: ``turns`` in place of ``positions``.

    They number the document's uses among all uses, from 1, by position and then ``doc_id``. Numbers are
    given within stretches of training time, each starting after the uses of the stretches before it.
    """
    plan = saved(plan, "mixture")
    stretches = plan.count() // BLOCK_ROWS + 1
    uses = plan.withColumn("_row", F.monotonically_increasing_id()).select("*", F.explode_outer("positions").alias("_at")).drop("positions")
    stretch = lambda at: F.floor(at * stretches)
    counts = plan.select(F.explode("positions").alias("_at")).groupBy(stretch(F.col("_at")).alias("_stretch")).agg(F.count("*").alias("_uses"))
    # One row for each stretch, not for each use.
    earlier = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_stretch", F.coalesce(F.sum("_uses").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_stretch").orderBy("_at", "doc_id")
    used = uses.where(F.col("_at").isNotNull()).withColumn("_stretch", stretch(F.col("_at")))
    used = used.withColumn("_turn", F.row_number().over(inside)).join(counts, "_stretch")
    columns = [c for c in plan.columns if c != "positions"]
    turns = used.groupBy("_row", *columns).agg(F.sort_array(F.collect_list(F.col("_before") + F.col("_turn"))).alias("turns"))
    unused = uses.where(F.col("_at").isNull()).select(*columns, F.array().cast("array<bigint>").alias("turns"))
    return turns.select(*columns, "turns").unionByName(unused)


def document_mixture(spark: SparkSession, store: str) -> DataFrame:
    """How many words of each document of ``store`` the mixture takes, repeats counted, and its ``turns`` in training."""
    plan = training_turns(plan_mixture(spark.read.parquet(table_path(store, "documents"))))
    taken = (F.col("size") * F.size("turns")).cast("long")
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "turns")
