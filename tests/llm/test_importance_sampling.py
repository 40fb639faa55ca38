"""The draw against a plain reading of its definition, and the radix sort against sorted rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from courtside.llm import importance_sampling as sampling


def _features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(w.encode()) % 500 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


def _expected(documents, target, percent):
    corpus, wanted = Counter(), Counter()
    for text in documents.values():
        corpus.update(_features(text))
    for text in target:
        wanted.update(_features(text))
    all_s, all_t = sum(corpus.values()) + 500, sum(wanted.values()) + 500
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_s / ((corpus[b] + 1) * all_t)))
    out = {}
    for key, text in documents.items():
        found = _features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    order = sorted((k for k in out if out[k][0] >= 20), key=lambda k: (-out[k][2], k))
    drawn = {k: i + 1 for i, k in enumerate(order[: percent * len(order) // 100])}
    return {k: (*v, drawn.get(k)) for k, v in out.items()}


def test_sample_follows_its_definition(spark, docs):
    more = spark.createDataFrame([(100 + i, f"River {i} " + "stone-bridge7 " * (i % 25)) for i in range(60)], "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(more)
    target = ["The river and the BRIDGE", None, "stone " * 9 + "é日本" * 40]
    frame = spark.createDataFrame([(t, i) for i, t in enumerate(target)], "text string, score int")
    got = {r[0]: tuple(r[1:]) for r in sampling.importance_sample(rows, frame, percent=30, buckets=500).collect()}
    assert got == _expected({r.doc_id: r.text for r in rows.collect()}, target, 30)
    assert sum(r[3] is not None for r in got.values()) > 3


def test_repeated_rows_clashing_columns_and_empty_tables(docs):
    twice = docs.unionByName(docs).unionByName(docs.selectExpr("null as doc_id", *docs.columns[1:]))
    got = sampling.importance_sample(twice, docs, percent=100).collect()
    ranks = sorted(r["rank"] for r in got if r["rank"])
    assert len(got) == 33 and ranks == list(range(1, len(ranks) + 1))
    assert sampling.importance_sample(docs.limit(0), docs).count() == 0
    assert sampling.importance_sample(docs, docs.limit(0)).count() == 11


def test_radix_places_over_blocks_and_wide_keys(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BLOCK_BITS", 4)
    rng = np.random.default_rng(5)
    ids = [-(2**63), 2**63 - 1, 0, -1, *map(int, rng.integers(-(2**62), 2**62, 150))]
    rows = [(k, int(v)) for k, v in zip(ids, rng.integers(-5000, 5000, len(ids)) // 900)]
    placed = sampling.radix_places(spark.createDataFrame(rows, "id long, v long").repartition(5), ["id", "v"]).orderBy("place").collect()
    assert [(r.id, r.v) for r in placed] == sorted(rows, key=lambda r: (r[1], r[0]))
    assert [r.place for r in placed] == list(range(len(rows)))
