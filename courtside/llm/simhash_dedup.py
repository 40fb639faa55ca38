"""Near-duplicate groups by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits. They are cut into ``radius + 3`` blocks, and for every choice of
``radius`` blocks one table compares all the other bits. Two fingerprints that differ in at
most ``radius`` bits agree on all bits of at least one table, so no pair is missed.

Fingerprints that collide in a table are verified without comparing them pair by pair: two
of them are within the radius exactly if some 64-bit value lies within half the radius of
one and within the other half of the other. At most a few thousand fingerprints surround
any value, however many copies a text has.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from courtside.llm.columns import saved
from courtside.llm.components import connected_components
from courtside.sources.tables import table_path

BITS = 64
SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, A to Z lower-cased: a bit is set if it is set in over
    half of the shingles' hashes. Texts shorter than a shingle count as one; no words give 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, _CHUNK):
        part = words[at : at + _CHUNK + shingle - 1]
        runs = zip(*(part[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.array([xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint_column(text: str = "text", shingle: int = 3) -> Column:
    """The fingerprint of each row's whole text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` differing bits are all left out of at least one mask."""
    cuts = [BITS * k // (radius + 3) for k in range(radius + 4)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [_signed(((1 << BITS) - 1) - sum(dropped)) for dropped in combinations(blocks, radius)]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that join exactly the distinct fingerprints ``fp`` which chains of
    steps of at most ``radius`` differing bits connect."""
    tables = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(m).alias("m")) for k, m in enumerate(covering_masks(radius))])
    keyed = prints.select("fp", F.explode(tables).alias("t"))
    keyed = keyed.select("fp", F.struct("t.k", F.col("fp").bitwiseAND(F.col("t.m")).alias("bits")).alias("key"))
    # A fingerprint that is alone in every table's bucket has no partner and drops out here.
    shared = keyed.groupBy("key").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo <> hi").select("key")
    candidates = keyed.join(shared, "key", "left_semi").select("fp").distinct()
    near, far = radius // 2, radius - radius // 2
    flips = [
        F.struct(F.lit(_signed(sum(1 << b for b in bits))).alias("flip"), F.lit(n <= near).alias("near"))
        for n in range(far + 1)
        for bits in combinations(range(BITS), n)
    ]
    around = candidates.select("fp", F.explode(F.array(*flips)).alias("f"))
    around = around.select("fp", F.col("fp").bitwiseXOR(F.col("f.flip")).alias("middle"), "f.near")
    met = around.groupBy("middle").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("a"), F.collect_list("fp").alias("all"))
    return met.where((F.size("all") > 1) & F.col("a").isNotNull()).select("a", F.explode("all").alias("b")).where("a <> b")


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints chains of at most ``radius`` (0 to 3) differing bits join.

    Returns ``doc_id``, ``fp`` (signed fingerprint) and ``component_id``, the smallest
    ``doc_id`` of the group. Texts without words share fingerprint 0 and are one group. Other
    columns are ignored; an empty table gives an empty result.
    """
    if not 0 <= radius <= 3:
        raise ValueError("radius must be 0 to 3")
    prints = saved(documents.select("doc_id", fingerprint_column("text", shingle).alias("fp")), "fingerprints")
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    if radius:
        groups = connected_components(fingerprint_links(classes.select("fp"), radius))
        members = classes.join(groups, classes.fp == groups.node, "left").select(
            "fp", "first", F.coalesce("component", "fp").alias("component")
        )
        least = members.groupBy("component").agg(F.min("first").alias("component_id"))
        classes = members.join(least, "component").select("fp", F.col("component_id"))
    else:
        classes = classes.select("fp", F.col("first").alias("component_id"))
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, store: str) -> DataFrame:
    """Near-duplicate groups of all documents of ``store``, fingerprints in hexadecimal."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(store, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
