"""Removal of benchmark passages from training text.

Test items are cut into runs of thirteen normalized words. The set of runs is small and is
broadcast. A text is not looked up run by run: any thirteen consecutive words hold seven that
start at a multiple of seven, so looking up those sevens finds every place where a run can
be, and only the runs there are compared. Keys are the words themselves, not hashes of them,
so a match is a true one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from courtside.llm.columns import ascii_lower, covered_length, word_count
from courtside.sources.tables import table_path

RUN = 13
BLOCK_WORDS = 2048
BROADCAST_RUNS = 2_000_000  # about 200 MB of runs; larger sets are joined by shuffling

# Words are made of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """The lower-cased words of a text (A to Z only); NULL has none."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def _runs(words: Column, length: int | Column, count: Column) -> Column:
    """The first ``count`` runs of ``length`` consecutive words, as text, in order."""
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " "))


def benchmark_runs(benchmark: DataFrame) -> DataFrame:
    """Distinct runs of the benchmark: ``run``, ``length`` in words and the ``items`` holding it.

    An item shorter than a run is one run as a whole; one without words has none. Repeated
    items count once. An item without an id still marks text, but is not listed.
    """
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(RUN))
    runs = items.select("item_id", length.alias("length"), F.explode(_runs(F.col("words"), length, F.size("words") - length + 1)).alias("run"))
    return runs.groupBy("run", "length").agg(F.collect_set("item_id").alias("items"))


def _possible_places(blocks: DataFrame, known: DataFrame, length: int, small: bool) -> DataFrame:
    """The stretches of ``blocks`` around each sampled part that also stands in a ``known`` run."""
    part = (length + 1) // 2
    step = length - part + 1
    parts = known.select(F.explode(_runs(F.split("run", " "), part, F.lit(step))).alias("part")).distinct()

    def stretch(j: Column) -> Column:
        start = F.greatest(j - (step - 1), F.lit(0))
        return F.struct(
            start.alias("start"),
            F.array_join(F.slice("words", j + 1, F.lit(part)), " ").alias("part"),
            F.slice("words", start + 1, j + length - start).alias("words"),
        )

    last = F.size("words") - part
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    places = blocks.select("doc_id", "at", F.explode(F.transform(starts, stretch)).alias("s"))
    places = places.select("doc_id", (F.col("at") + F.col("s.start")).alias("at"), "s.part", "s.words")
    return places.join(F.broadcast(parts) if small else parts, "part", "left_semi").where(F.size("words") >= length)


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where benchmark runs occur: one row for each document that has any.

    ``doc_id``; ``spans``, the matches as word positions (``start``, ``stop`` exclusive, sorted);
    ``n_hit``, the number of words in them; ``items``, the sorted ids of the test items, as text.
    Long texts are cut into blocks of words that overlap by a run, so memory stays bounded.
    """
    runs = benchmark_runs(benchmark).persist()
    lengths = [row[0] for row in runs.select("length").distinct().collect()]  # 1 to RUN
    small = runs.count() <= BROADCAST_RUNS
    tokens = documents.select("doc_id", normal_words(F.col("text")).alias("words"))
    blocks = tokens.select(
        "doc_id", F.explode(F.sequence(F.lit(0), F.size("words"), F.lit(BLOCK_WORDS))).alias("at"), "words"
    ).select("doc_id", "at", F.slice("words", F.col("at") + 1, F.lit(BLOCK_WORDS + RUN - 1)).alias("words"))
    hits = None
    for length in lengths:
        known = runs.where(F.col("length") == length).drop("length")
        near = _possible_places(blocks, known, length, small)
        windows = near.select("doc_id", "at", F.posexplode(_runs(F.col("words"), length, F.size("words") - length + 1)).alias("i", "run"))
        found = windows.join(F.broadcast(known) if small else known, "run")
        start = F.col("at") + F.col("i")
        found = found.select("doc_id", F.struct(start.alias("start"), (start + length).alias("stop")).alias("span"), "items")
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        hits = documents.select(
            "doc_id", F.struct(F.lit(0).alias("start"), F.lit(0).alias("stop")).alias("span"), F.array(F.lit("")).alias("items")
        ).where(F.lit(False))
    grouped = hits.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("span")).alias("spans"), F.flatten(F.collect_set("items")).alias("items")
    )
    items = F.sort_array(F.transform(F.array_distinct("items"), lambda i: i.cast("string")))
    return grouped.select("doc_id", "spans", covered_length(F.col("spans")).cast("long").alias("n_hit"), items.alias("items"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A text counts as contaminated if at least one word in twenty is part of a test item."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def _with_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents as a struct ``doc`` beside what ``contamination`` found in them (NULL: nothing)."""
    found = contamination(documents, benchmark).withColumnRenamed("doc_id", "_found_id")
    whole = documents.select(F.struct("*").alias("doc"))
    return whole.join(found, F.col("doc.doc_id") == F.col("_found_id"), "left")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    n_words = word_count(F.col("doc.text"), SEPARATORS)
    clean = F.when(F.col("n_hit").isNull(), True).otherwise(~is_contaminated(F.col("n_hit"), n_words))
    return _with_contamination(documents, benchmark).where(clean).select("doc.*")


def cut_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the words of benchmark passages and the marks behind them cut out."""
    text = F.col("doc.text")
    pieces = F.filter(F.split(F.regexp_replace(text, f"({SEPARATORS})", "$1\u0000"), "\u0000"), lambda p: p != "")
    inside = lambda i: F.exists("spans", lambda s: (s["start"] <= i) & (i < s["stop"]))
    lead = F.when(F.regexp_like(text, F.lit(f"^{SEPARATORS}")), 1).otherwise(0)
    cut = F.array_join(F.filter(pieces, lambda p, i: (i < lead) | ~inside(i - lead)), "")
    columns = [
        F.when(F.col("spans").isNull(), text).otherwise(cut).alias(c) if c == "text" else F.col("doc").getField(c).alias(c)
        for c in documents.columns
    ]
    return _with_contamination(documents, benchmark).select(*columns)


def document_contamination(spark: SparkSession, store: str) -> DataFrame:
    """How much of every document of ``store`` is benchmark text, and from how many items."""
    documents = spark.read.parquet(table_path(store, "documents"))
    found = contamination(documents, spark.read.parquet(table_path(store, "benchmark")))
    counted = documents.select("doc_id", word_count(F.col("text"), SEPARATORS).alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )
