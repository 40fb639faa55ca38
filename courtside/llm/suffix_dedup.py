"""Removal of passages that occur earlier in the corpus, byte for byte.

A byte goes if some ``LENGTH``-byte string that covers it also starts earlier: in a document
with a smaller id, or before it in the same one.

Comparing every string with every other would move a hundred times the corpus. Instead each
string is filed under one short part of it, the part of least hash (its anchor). Equal strings
have equal anchors, and neighbouring strings mostly share one, so only one row for about
thirty-five bytes is exchanged:

1. Strings that share an anchor form a stretch of text. A stretch that occurs earlier as a
   whole is settled by its hash; each shard first settles its own copies.
2. Anchors that stand in different stretches need a look at the text. Those stretches are dealt
   to shards, which find equal strings by suffix arrays and common prefixes.
3. An anchor with very many stretches is split over several shards. The strings that are left in
   each are then dealt by hash to as many merges, which find the equal ones.

A part of all texts that stands in ever new surroundings would bring a row for each of them to one task.
A sample of the documents shows such anchors beforehand, and they are split before the exchange. The sample
decides only where rows go, never what is removed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm.columns import saved
from courtside.llm.suffix_arrays import common_prefixes, suffix_array
from courtside.llm.tokens import byte_values, chunks, mixed, powers
from courtside.sources.tables import table_path

LENGTH = 100
ANCHOR = 32
SPLIT = 4096  # stretches of one anchor in a shard
SAMPLED = 50  # one document in so many is looked at for common anchors
COMMON = 16 * SPLIT  # stretches from which on an anchor is split before the exchange
MOST_COMMON = 10_000
BLOCK_BYTES = 1 << 20  # a block takes about 150 times its size in working memory
_VALUES = byte_values()
STRETCH = "anchor long, stretch long, doc_id long, first int, last int, shard int, shards int"
# Repeated runs, and packed strings of split anchors that have to be merged.
REPEATS = "doc_id long, start int, stop int, anchor long, bucket int, docs binary, places binary, strings binary"
NO_ANCHORS = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))


def stretches(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of a chunk of texts: anchor hash, hash of the whole, and first and last string start."""
    n = len(data) - LENGTH + 1
    if n < 1:
        return tuple(np.zeros(0, dtype=t) for t in ("i8", "i8", "i8", "i8"))
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=total[1:])
    part = mixed((total[ANCHOR:] - total[:-ANCHOR]) * down[: len(data) - ANCHOR + 1])
    # The position in the low half makes the leftmost of equal parts the least one.
    least = (part & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(part), dtype=np.uint64)
    width, size = LENGTH - ANCHOR + 1, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:n], least[width - size : width - size + n])
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edge = np.zeros(len(data) + 1, dtype=np.int32)
    long = np.diff(starts) - 1 >= LENGTH
    edge[starts[:-1][long]] += 1
    edge[starts[1:][long] - LENGTH] -= 1
    valid = np.cumsum(edge[:n]) > 0
    chosen[~valid] = -1
    change = np.flatnonzero(np.diff(chosen)) + 1
    first, last = np.append(0, change), np.append(change, n) - 1
    keep = chosen[first] >= 0
    first, last = first[keep], last[keep]
    whole = mixed((total[last + LENGTH] - total[first]) * down[first])
    return part[chosen[first]].view(np.int64), whole.view(np.int64), first, last


def _earlier(anchor, whole, doc, first) -> tuple[np.ndarray, np.ndarray]:
    """Order by (anchor, stretch, document, place), and which rows in it repeat the one before."""
    order = np.lexsort((first, doc, whole, anchor))
    a, w = anchor[order], whole[order]
    return order, np.append(False, (a[1:] == a[:-1]) & (w[1:] == w[:-1]))[: len(order)]


def _shard_stretches(batches: Iterator[pd.DataFrame], common: tuple[np.ndarray, np.ndarray] = NO_ANCHORS) -> Iterator[pd.DataFrame]:
    """All stretches of a task's texts, with the exchange (``deal``) that each one takes part in.

    ``shard`` is -1 for those that a copy in the same batch settles; they are spread by document.
    ``common`` anchors, given with their number of shards, get their shard from 1 on here. All others have 0.
    """
    for batch in batches:
        ids, found = batch["doc_id"].to_numpy(), []
        for at, data, starts in chunks(batch["text"].tolist()):
            anchor, whole, first, last = stretches(data, starts)
            text = np.searchsorted(starts, first, side="right") - 1
            found.append((anchor, whole, ids[at + text], first - starts[text], last - starts[text]))
        if found:
            anchor, whole, doc, first, last = (np.concatenate(c) for c in zip(*found, strict=True))
            order, again = _earlier(anchor, whole, doc, first)
            anchor, whole, doc = anchor[order], whole[order], doc[order]
            shard, shards = np.zeros(len(anchor), dtype=np.int64), np.zeros(len(anchor), dtype="i4")
            if len(common[0]):
                at = np.searchsorted(common[0], anchor).clip(max=len(common[0]) - 1)
                shard = np.where(common[0][at] == anchor, 1 + whole % common[1][at], 0)
                shards = np.where(shard > 0, common[1][at], 0).astype("i4")
            spread = mixed(np.where(again, doc, anchor + shard).astype(np.uint64)).view(np.int64)
            columns = {"anchor": anchor, "stretch": whole, "doc_id": doc, "first": first[order].astype("i4"), "last": last[order].astype("i4")}
            yield pd.DataFrame(columns | {"shard": np.where(again, -1, shard).astype("i4"), "shards": shards, "deal": np.where(again | (shard > 0), spread, anchor)})


def common_anchors(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common anchors of a sample of the documents, sorted, and how many shards each one needs."""
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).mapInPandas(_shard_stretches, f"{STRETCH}, deal long")
    counts = sample.groupBy("anchor").agg((F.count("*") * SAMPLED).alias("n")).where(F.col("n") >= COMMON)
    rows = sorted((r.anchor, -(-r.n // SPLIT)) for r in counts.orderBy(F.desc("n")).limit(MOST_COMMON).collect())
    return tuple(np.array(column, dtype=np.int64) for column in zip(*rows)) if rows else NO_ANCHORS


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep repeated stretches (``shard`` -1) and those whose text has to be compared (``shard`` from 0)."""
    rows = pd.concat(list(batches) or [pd.DataFrame({c.split()[0]: [] for c in STRETCH.split(", ")})])
    yield rows[rows["shard"] < 0]
    rows = rows[rows["shard"] >= 0]
    order, again = _earlier(*(rows[c].to_numpy() for c in ("anchor", "stretch", "doc_id", "first")))
    rows = rows.iloc[order]
    yield rows[again].assign(shard=np.int32(-1))
    rows = rows[~again]
    yield rows[rows["shard"] > 0]
    rows = rows[rows["shard"] == 0]
    _, which, count = np.unique(rows["anchor"].to_numpy(), return_inverse=True, return_counts=True)
    shards = -(-count[which] // SPLIT) if len(rows) else count
    # Split anchors use shards from 1 on, so that the merge can tell them from whole ones.
    shard = np.where(shards > 1, 1 + rows["stretch"].to_numpy() % np.maximum(shards, 1), 0)
    yield rows.assign(shard=shard.astype("i4"), shards=shards.astype("i4"))[count[which] > 1]


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of each requested stretch."""
    for batch in batches:
        out = []
        for doc, text, wanted in zip(batch["doc_id"], batch["text"], batch["wanted"], strict=True):
            data = (text or "").encode("utf-8", "replace")
            out += [(w["anchor"], w["shard"], w["shards"], doc, w["first"], data[w["first"] : w["last"] + LENGTH]) for w in wanted]
        yield pd.DataFrame(out, columns=["anchor", "shard", "shards", "doc_id", "first", "bytes"])


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Equal strings in a block of stretches: all but the earliest are repeats; for split anchors
    the earliest of each is passed on to a merge."""
    parts = rows["bytes"].tolist()
    sizes = np.array([len(p) for p in parts])
    text = np.frombuffer(b"".join(parts), dtype=np.uint8)
    owner = np.repeat(np.arange(len(parts)), sizes)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    sa = suffix_array(text)
    equal = common_prefixes(text, sa, LENGTH) >= LENGTH
    group = np.cumsum(~equal)
    inside = offset[sa] + LENGTH <= sizes[owner[sa]]  # strings that would leave their stretch don't count
    sa, group = sa[inside], group[inside]
    doc, place = rows["doc_id"].to_numpy()[owner[sa]], rows["first"].to_numpy()[owner[sa]] + offset[sa]
    order = np.lexsort((place, doc, group))
    sa, group, doc, place = sa[order], group[order], doc[order], place[order]
    again = np.append(False, group[1:] == group[:-1])[: len(group)]
    split = ~again & (rows["shard"].to_numpy()[owner[sa]] > 0)
    of = rows.iloc[owner[sa[split]]]
    passed = _packed([text[s : s + LENGTH].tobytes() for s in sa[split]], doc[split], place[split], of["anchor"].to_numpy(), of["shards"].to_numpy())
    runs = _runs(doc[again], place[again]).assign(anchor=0, bucket=0, docs=None, places=None, strings=None)
    return pd.concat([runs, passed.assign(doc_id=0, start=0, stop=0)])[runs.columns]


def _packed(strings: list[bytes], doc: np.ndarray, place: np.ndarray, anchor: np.ndarray, shards: np.ndarray) -> pd.DataFrame:
    """Strings with their documents and places, one row for each anchor and bucket. An anchor has as
    many buckets as shards, so a merge gets about as many strings as a shard."""
    bucket = np.fromiter(map(zlib.crc32, strings), dtype=np.int64, count=len(strings)) % np.maximum(shards, 1)
    order = np.lexsort((bucket, anchor))
    anchor, bucket = anchor[order], bucket[order]
    edge = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(bucket) != 0)) + 1
    out = [
        (anchor[part[0]], bucket[part[0]], doc[order[part]].tobytes(), place[order[part]].tobytes(), b"".join(strings[i] for i in order[part]))
        for part in np.split(np.arange(len(order)), edge)
        if len(part)
    ]
    return pd.DataFrame(out, columns=["anchor", "bucket", "docs", "places", "strings"])


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated runs among the packed strings of several shards: all but the earliest of equal strings."""
    doc, place = (np.frombuffer(b"".join(rows[c]), dtype=np.int64) for c in ("docs", "places"))
    packed = b"".join(rows["strings"])
    strings = np.array([packed[i : i + LENGTH] for i in range(0, len(packed), LENGTH)], dtype=object)
    same = pd.factorize(strings)[0]
    order = np.lexsort((place, doc, same))
    again = order[1:][same[order[1:]] == same[order[:-1]]]
    return _runs(doc[again], place[again])


def _runs(doc: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    """The runs that strings beginning at ``place`` cover together."""
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + LENGTH)))[: len(doc)]
    last = np.append(new[1:], len(doc))[: len(new)] - 1
    return pd.DataFrame({"doc_id": doc[new], "start": place[new].astype("i4"), "stop": (place[last] + LENGTH).astype("i4")})


def _shard_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run ``_compare`` over blocks of whole anchors; rows come sorted by anchor and shard."""
    held = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += int(batch["bytes"].str.len().sum())
        if size > BLOCK_BYTES:
            rows = pd.concat(held, ignore_index=True)
            tail = (rows["anchor"] == rows["anchor"].iloc[-1]) & (rows["shard"] == rows["shard"].iloc[-1])
            if not tail.all():
                yield _compare(rows[~tail].reset_index(drop=True))
                held = [rows[tail]]
                size = int(held[0]["bytes"].str.len().sum())
    if held and sum(map(len, held)):
        yield _compare(pd.concat(held, ignore_index=True))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Every repeated string or stretch of them: ``doc_id``, ``start`` and ``stop`` in UTF-8 bytes."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = common_anchors(texts)
    found = texts.mapInPandas(lambda batches: _shard_stretches(batches, common), f"{STRETCH}, deal long")
    found = found.repartition("deal").drop("deal").mapInPandas(_settle, STRETCH)
    found = saved(found, "stretches")
    wanted = found.where("shard >= 0").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "shard", "shards", "first", "last")).alias("wanted"))
    dealt = texts.join(wanted.hint("shuffle_hash"), "doc_id").mapInPandas(
        _texts, "anchor long, shard int, shards int, doc_id long, first int, bytes binary"
    )
    dealt = dealt.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
    compared = saved(dealt.mapInPandas(_shard_repeats, REPEATS), "repeats")
    run = "doc_id long, start int, stop int"
    merged = compared.where("strings is not null").groupBy("anchor", "bucket").applyInPandas(_merge, run)
    whole = found.where("shard < 0").select("doc_id", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("stop"))
    return whole.unionByName(compared.where("strings is null").select("doc_id", "start", "stop")).unionByName(merged)


def remove_spans(text: str | None, spans) -> tuple[bytes, int, int]:
    """What is left of a text's bytes without ``spans``, the number of bytes and of runs removed."""
    data = (text or "").encode("utf-8", "replace")
    runs: list[list[int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop)
        else:
            runs.append([start, stop])
    edges = [0, *(e for run in runs for e in run), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return kept, len(data) - len(kept), len(runs)


def one_row_each(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with one row for each id, the least text if there are several.

    Only the ids are read to find out whether any is repeated; mostly none is, and the texts stay where they are.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return texts
    return saved(texts.groupBy("doc_id").agg(F.min("text").alias("text")), "documents")


def without_repeats(documents: DataFrame) -> DataFrame:
    """Each document's remaining bytes: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``.

    A cut can fall inside a character, so ``kept`` is binary. NULL texts are empty; texts shorter
    than ``LENGTH`` bytes stay whole. ``doc_id`` is a whole number. Rows that share one are versions of
    one document, and the least text stands for it. Rows without an id have no place in the order and stay whole.
    """
    nameless = documents.where("doc_id is null").select(F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("kept"))
    nameless = nameless.selectExpr("cast(null as long) doc_id", "cast(length(kept) as long) n_bytes", "0L n_removed", "0L n_spans", "kept")
    documents = one_row_each(documents)
    merged = repeated_spans(documents).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"], strict=True):
                kept, removed, runs = remove_spans(text, spans if spans is not None else ())
                out.append((doc, len(kept) + removed, removed, runs, kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = documents.join(merged.hint("shuffle_hash"), "doc_id", "left")
    return joined.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").unionByName(nameless)


def document_repeats(spark: SparkSession, store: str) -> DataFrame:
    """What is removed from every document of ``store``, and a checksum of what is left."""
    kept = without_repeats(spark.read.parquet(table_path(store, "documents")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
