"""Drawing the documents that look most like a target text collection.

A word's gain is the logarithm of how much more common it is in the target than in the corpus.
A document's weight is the mean gain of its words. Adding Gumbel noise to the weights and taking
the highest sums draws without replacement, in proportion to the exponentials of the weights.
The ranks come from a radix sort by counting, spread over the cluster: see ``radix_places``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from courtside.llm.columns import saved
from courtside.llm.tokens import chunks, segment_sums
from courtside.sources.tables import table_path

BUCKETS = 10_000
# Gains and scores are whole thousandths, so sums of them are exact.
UNIT = 1000
# A digit of the radix sort, and the rows of a block that one task counts and moves.
DIGIT_BITS = 12
BLOCK_BITS = 15
LONG_WORD = 64


def _word_bytes() -> tuple[np.ndarray, np.ndarray]:
    """Every byte with A to Z in lower case, and which bytes belong to words: letters, digits
    and all bytes of characters beyond ASCII."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    return lower, ((lower >= 97) & (lower <= 122)) | ((lower >= 48) & (lower <= 57)) | (lower >= 128)


def _crc_steps() -> np.ndarray:
    """What the CRC-32 register becomes for each of its lowest bytes."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_LOWER, _IS_WORD = _word_bytes()
_CRC = _crc_steps()


def word_buckets(texts: Sequence[str | None], buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The CRC-32 of every word modulo ``buckets``, in runs of texts: the first text's index, the
    buckets of all words, and where each text's words begin (with one entry more than texts).

    All words advance together, one byte at a time; longer words come first, so the ones still
    going are a prefix.
    """
    for first, data, starts in chunks(texts):
        data = _LOWER[data]
        edge = np.flatnonzero(np.diff(_IS_WORD[data].astype(np.int8), prepend=0))
        begin, end = edge[::2], edge[1::2]
        length = end - begin
        order = np.argsort(-np.minimum(length, LONG_WORD + 1), kind="stable")
        at, sizes = begin[order], length[order]
        going = np.searchsorted(-sizes.clip(max=LONG_WORD + 1), -np.arange(LONG_WORD), side="left")
        state = np.full(len(order), 0xFFFFFFFF, dtype=np.uint32)
        for k, n in enumerate(going):
            if not n:
                break
            state[:n] = _CRC[(state[:n] ^ data[at[:n] + k]) & 255] ^ (state[:n] >> 8)
        hashes = np.empty(len(order), dtype=np.uint32)
        hashes[order] = ~state
        for i in np.flatnonzero(length > LONG_WORD):
            hashes[i] = zlib.crc32(data[begin[i] : end[i]].tobytes())
        yield first, (hashes % np.uint32(buckets)).astype(np.int64), np.searchsorted(begin, starts)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all ``text`` fall into each bucket. Every task sends one row for each bucket."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for frame in frames:
            for _, found, _ in word_buckets(frame["text"].tolist(), buckets):
                total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": some, "n": total[some]})

    counted = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for row in counted.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths: the log ratio of its smoothed shares, rounded down."""
    n = len(corpus)
    ratio = (target + 1.0) * float(corpus.sum() + n) / ((corpus + 1.0) * float(target.sum() + n))
    return np.floor(UNIT * np.log(ratio)).astype(np.int64)


def weigh(gains: np.ndarray):
    """A function of a text column: ``n_features``, its number of words, and ``weight``, their mean gain."""

    @F.pandas_udf("n_features long, weight long")
    def weighed(text: pd.Series) -> pd.DataFrame:
        n, total = np.zeros(len(text), dtype=np.int64), np.zeros(len(text), dtype=np.int64)
        for first, found, offsets in word_buckets(text.tolist(), len(gains)):
            here = slice(first, first + len(offsets) - 1)
            n[here] = np.diff(offsets)
            total[here] = segment_sums(gains[found], offsets)
        return pd.DataFrame({"n_features": n, "weight": total // np.maximum(n, 1)})

    return weighed


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in thousandths that depends only on ``seed`` and ``key`` (NULL counts as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-UNIT * F.log(-F.log(uniform))).cast("long")


def _digits(rows: DataFrame, keys: list[str]) -> list[Column]:
    """The digits in which the values of ``keys`` differ, the least significant first."""
    ends = rows.agg(*[f(k) for k in keys for f in (F.min, F.max)]).first()
    digits = []
    for i, key in enumerate(keys):
        low, high = ends[2 * i] or 0, ends[2 * i + 1] or 0
        fits = high - low < 1 << 63
        value = F.col(key) - F.lit(low) if fits else F.col(key).bitwiseXOR(F.lit(-(1 << 63)))
        for shift in range(0, (high - low).bit_length() if fits else 64, DIGIT_BITS):
            digits.append(F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int"))
    return digits or [F.lit(0)]


def _move(rows: pa.Table, starts: pa.Table) -> pa.Table:
    """Give the rows of one block their new places: equal digits keep their order and stand side by
    side from the digit's start on."""
    if not len(rows):
        return rows.drop_columns(["digit", "block"])
    rows = rows.take(pa.array(np.argsort(rows["place"].to_numpy())))
    digit = rows["digit"].to_numpy().astype(np.uint16)
    count = np.bincount(digit, minlength=1 << DIGIT_BITS)
    order = np.argsort(digit, kind="stable")
    start = np.zeros(1 << DIGIT_BITS, dtype=np.int64)
    start[starts["value"].to_numpy()] = starts["start"].to_numpy()
    place = np.empty(len(digit), dtype=np.int64)
    place[order] = np.arange(len(digit)) + (start - np.cumsum(count) + count)[digit[order]]
    return rows.drop_columns(["digit", "block"]).set_column(rows.column_names.index("place"), "place", pa.array(place))


def radix_places(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``place``, the row's position from 0 on in the order of the whole-number columns ``keys``,
    the least significant key first. Rows equal in all keys take neighbouring places.

    One pass for each digit: blocks count their digits, running sums of the counts say where each
    block's rows of a digit begin, and every block moves its rows there. No task sees more than a
    block, however often a key occurs. Each pass is written to the checkpoint folder. Keys must not be NULL.
    """
    rows = saved(rows.withColumn("place", F.monotonically_increasing_id()), "places")
    for digit in _digits(rows, keys):
        dealt = rows.withColumns({"digit": digit, "block": F.shiftright("place", BLOCK_BITS)})
        counts = dealt.groupBy("digit", "block").agg(F.count("*").alias("n"))
        # One row for each value of a digit, so this running sum stays small.
        totals = counts.groupBy("digit").agg(F.sum("n").alias("n"))
        smaller = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.select("digit", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("before"))
        earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        starts = counts.withColumn("within", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(F.broadcast(totals), "digit")
        starts = starts.select(F.col("block").alias("of"), F.col("digit").alias("value"), (F.col("before") + F.col("within")).alias("start"))
        moved = dealt.groupBy("block").cogroup(starts.groupBy("of")).applyInArrow(_move, rows.schema)
        rows = saved(moved, "places")
    return rows


def importance_sample(
    documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024, buckets: int = BUCKETS
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those most like ``target``.

    Returns for every row of ``documents`` its ``doc_id``, ``n_features`` (words), ``weight``,
    ``score`` (weight and noise) and ``rank``, which is NULL if it isn't drawn. Ties go to the smaller
    ``doc_id``. Words are letters, digits and characters beyond ASCII; A to Z are read in lower
    case. A NULL text has no words and the weight 0. Repeated rows are ranked side by side. A NULL
    ``doc_id`` comes last among equal scores. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    scored = documents.select("doc_id", weigh(gains)(F.col("text")).alias("w")).select("doc_id", "w.*")
    scored = saved(scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scores")
    able = F.col("n_features") >= min_words
    keys = {"tie": F.coalesce("doc_id", F.lit((1 << 63) - 1)), "down": -F.col("score")}
    placed = radix_places(scored.where(able).withColumns(keys), ["tie", "down"])
    drawn = percent * placed.count() // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    ranked = placed.select(*scored.columns, rank.alias("rank"))
    return ranked.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, store: str) -> DataFrame:
    """The tenth of ``store``'s documents that reads most like its benchmark."""
    read = lambda name: spark.read.parquet(table_path(store, name))
    return importance_sample(read("documents"), read("benchmark"))
