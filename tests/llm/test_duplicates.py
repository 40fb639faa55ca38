"""Near duplicates, repeated passages and components against brute force on small rows."""

import numpy as np
import pytest

from courtside.llm import suffix_dedup
from courtside.llm.components import connected_components
from courtside.llm.simhash_dedup import fingerprint, fingerprint_links, near_duplicate_groups
from courtside.llm.suffix_arrays import common_prefixes, suffix_array
from tests.llm.conftest import prose


def _components(nodes, linked):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_join_what_chains_of_close_fingerprints_join(spark, radius):
    rng = np.random.default_rng(radius)
    prints = [int(x) for x in rng.integers(-(2**62), 2**62, 12)]
    prints += [p ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for p in prints for a, b, c in rng.integers(0, 60, (3, 3))]
    prints = sorted(set(prints))
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    got = dict(tuple(r) for r in connected_components(fingerprint_links(frame, radius)).collect())
    want = _components(prints, lambda a, b: (a ^ b).bit_count() <= radius if (a < 0) == (b < 0) else ((a ^ b) & (2**64 - 1)).bit_count() <= radius)
    assert {p: got.get(p, p) for p in prints} == want


def test_groups_with_odd_rows(spark, docs):
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    prints = {k: fingerprint(t, 3) for k, t in texts.items()}
    assert {k: r.fp for k, r in got.items()} == prints
    near = lambda a, b: ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2
    assert {k: r.component_id for k, r in got.items()} == _components(sorted(texts), near)
    assert got[2].component_id == 1 and got[4].fp == got[5].fp == 0
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(3)
    for text in [b"banana" * 9, b"\0" * 40, bytes(rng.integers(97, 100, 300).tolist()), b"ab"]:
        sa = suffix_array(np.frombuffer(text, dtype=np.uint8))
        assert [text[i:] for i in sa] == sorted(text[i:] for i in range(len(text)))
        shared = common_prefixes(np.frombuffer(text, dtype=np.uint8), sa, 1000)
        for k in range(1, len(text)):
            a, b = text[sa[k - 1] :], text[sa[k] :]
            same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared[k] == same


def _without_repeats(texts, length=100):
    seen, out = set(), {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            if part in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(part)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc] = (len(data), sum(gone), runs, bytes(c for c, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("split, common", [(4096, 65536), (2, 65536), (2, 3)])
def test_repeated_passages(spark, docs, split, common, monkeypatch):
    small = docs.where("doc_id <> 8")
    passage = "this passage stands in many of the texts, between words that differ from one text to the next one, always"
    rows = [(100 + i, f"{i * 977} before {passage} after {i * 631} " + "é" * (i % 3) + "end " * i) for i in range(12)]
    small = small.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    for name, value in (("SPLIT", split), ("COMMON", common), ("SAMPLED", 50 if common > 3 else 1)):
        monkeypatch.setattr(suffix_dedup, name, value)
    got = {r[0]: tuple(r[1:4]) + (bytes(r[4]),) for r in suffix_dedup.without_repeats(small).collect()}
    assert got == _without_repeats({r.doc_id: r.text for r in small.collect()})


def test_repeated_rows_keep_one_copy(spark):
    one, other = (prose(seed, 80) for seed in (1, 2))
    rows = [(1, one), (1, one), (2, other), (2, other + " more"), (3, one), (None, one), (None, None)]
    got = sorted(suffix_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=str)
    kept = [(r.doc_id, r.n_removed, bytes(r.kept).decode()) for r in got]
    assert sorted(kept, key=str) == sorted([(1, 0, one), (2, 0, other), (3, len(one), ""), (None, 0, one), (None, 0, "")], key=str)


def test_no_documents_have_no_repeats(docs):
    assert suffix_dedup.without_repeats(docs.limit(0)).count() == 0
