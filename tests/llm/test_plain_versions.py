"""The text operators against plain versions that look at every word, match and pair."""

import hashlib
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from courtside.llm.decontamination import document_contamination
from courtside.llm.mixing import mixed_documents, plan_mixture, rotating_schedule, source_sizes, training_turns
from courtside.llm.preference_format import preference_examples
from courtside.llm.secret_scan import document_secrets
from courtside.llm.simhash_dedup import document_groups

SEPARATE = [" ", " ", " ", "\n", ", ", " - ", "\x0b"]


@pytest.fixture
def store(spark, tmp_path):
    """Writes tables of (id, text) rows and gives their folder."""

    def write(**tables):
        for name, rows in tables.items():
            key = "item_id" if name == "benchmark" else "doc_id"
            spark.createDataFrame(rows, f"{key} long, text string").write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def joined(rng, words):
    return "".join(w + SEPARATE[rng.integers(len(SEPARATE))] for w in words)


def test_contamination_equals_a_search_of_every_window(spark, store):
    rng = np.random.default_rng(1)
    draw = lambda n: rng.choice(["a", "B", "été", "x1", "日本"], n).tolist()
    items = [(k, draw(n)) for k, n in enumerate([13, 13, 14, 20, 40, 1, 3, 6, 12, 0])]
    items[5] = (5, ["rare"])
    texts = [draw(int(n)) for n in rng.integers(0, 120, 60)]
    for k, words in enumerate(texts):  # passages of the items, whole and in part, at any place
        passage = items[k % 5][1][k % 3 :]
        at = int(rng.integers(0, len(words) + 1))
        texts[k] = words[:at] + passage + (["Rare"] if k % 7 == 0 else []) + words[at:]
    texts[3] = draw(5000) + items[4][1] + draw(100)
    docs = [(k, joined(rng, words)) for k, words in enumerate(texts)] + [(100, None), (101, ""), (102, "?!")]
    got = {r.doc_id: r for r in document_contamination(spark, store(documents=docs, benchmark=[(k, joined(rng, w)) for k, w in items])).collect()}

    normal = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for k, words in items:
        words, n = normal(" ".join(words)), min(len(words), 13)
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(str(k))
    assert len(got) == len(docs)
    for k, text in docs:
        words, hit, found = normal(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i : i + n])]
        listed = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want = (len(words), len(hit), len(found), listed, bool(hit) and 20 * len(hit) >= len(words))
        assert tuple(got[k])[1:6] == want, k


def test_secrets_equal_plain_matching(spark, store):
    # All credentials here are put together at random for this test.
    rng = np.random.default_rng(2)
    parts = ["token", "Secret", "PASSWD", "api_key", "apikey", '"', "'", ":", "=", " ", " = ", ": ", "\n", "AKIA", "AKIAABCDEFGHIJKL", "MNOP12", "0123456789ab", "cdef", "x/y+z", "é😀", "G", "."]
    docs = [(k, "".join(rng.choice(parts, int(rng.integers(0, 90))))) for k in range(300)] + [(900, None)]
    got = {r.doc_id: r for r in document_secrets(spark, store(documents=docs)).collect()}
    kinds = [
        ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    total = 0
    for k, text in docs:
        spans = sorted((m.start(), rank, kind, m.end()) for rank, (kind, pattern, good) in enumerate(kinds) for m in re.finditer(pattern, text or "") if good(m))
        counts = tuple(sum(s[1] == rank for s in spans) for rank in range(3))
        listed = [f"{kind}:{start}:{stop}" for start, _, kind, stop in spans]
        assert tuple(got[k])[1:5] == (*counts, hashlib.sha256(",".join(listed).encode()).hexdigest()), text
        assert set(listed) <= set(got[k].spans.split(","))
        total += len(spans)
    assert total > 100


def test_groups_equal_fingerprints_compared_pair_by_pair(spark, store):
    rng = np.random.default_rng(3)
    base = [rng.choice(["River", "stone", "É", "sky", "日本", "a", "B"], 400).tolist() for _ in range(12)]
    docs = [(0, None), (1, " \n"), (2, "One"), (3, "one\ttwo"), (4, "ONE  two")]
    for words in base:
        for changed in range(4):
            copy = list(words)
            for at in rng.integers(0, 400, changed):
                copy[at] = "new"
            docs.append((len(docs), joined(rng, copy)))
    got = {r.doc_id: r for r in document_groups(spark, store(documents=docs)).collect()}

    def bits(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: bits(text) for k, text in docs}
    assert {k: r.fingerprint for k, r in got.items()} == {k: f"{p:016x}" for k, p in prints.items()}
    least = {k: k for k in prints}
    for _ in prints:  # as many passes as the longest chain could need
        least = {a: min(least[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
    assert {k: r.component_id for k, r in got.items()} == least
    assert len(set(least.values())) < len(docs)


def test_mixture_follows_the_schedule_over_time(spark):
    rows = [(i, "w " * (1 + i % 5), "abc"[i % 3]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    uses = mixed_documents(docs).toPandas()
    uses["size"] = uses["text"].str.count("w")
    target = {r.source: r.target for r in plan_mixture(docs).join(docs.select("doc_id", "source"), "doc_id").select("source", "target").distinct().collect()}
    sizes = docs.selectExpr("source", "1 + doc_id % 5 as size")
    for s in rotating_schedule(source_sizes(sizes)).collect():
        mine = uses[uses.source == s.source]
        for t in np.linspace(0.1, 1, 10):
            due = (s.start * t + (s.stop - s.start) * t * t / 2) / ((s.start + s.stop) / 2)
            assert abs(mine["size"][mine.position <= t].sum() / target[s.source] - due) < 0.03


def test_turns_number_all_uses_in_training_order(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "w " * (i % 5), "abc"[i % 7 % 3]) for i in range(900)], "doc_id long, text string, source string")
    monkeypatch.setattr("courtside.llm.mixing.BLOCK_ROWS", 100)
    plan = training_turns(plan_mixture(docs)).collect()
    turns = sorted((turn, r.doc_id) for r in plan for turn in r.turns)
    assert len(plan) == 900 and any(not r.turns for r in plan) and any(len(r.turns) > 1 for r in plan)
    assert turns == [(k, r.doc_id) for k, r in enumerate(mixed_documents(docs).collect(), 1)]


def test_preference_examples_equal_a_turn_by_turn_comparison(spark):
    """Chat turns made up for this test: sides of any length that begin alike, with NULLs and a very long text."""
    rng = np.random.default_rng(5)
    texts, roles = ["a", "b", "", None, "<|end|>\n", "é " * 50_000], ["user", "assistant", None]
    turn = lambda k: (roles[k % 2] if rng.random() < 0.9 else None, texts[min(int(rng.integers(0, 40)) // 8, 4)])
    pairs = {}
    for pair in range(80):
        shared = [turn(k) for k in range(rng.integers(0, 5))]
        pairs[pair] = [shared + [turn(k) for k in range(rng.integers(0, 4))] for _ in "ab"]
    pairs[3] = [[("user", texts[5]), ("assistant", "a")], [("user", texts[5]), ("assistant", texts[5])]]
    rows = [(p, side == 0, k, *t) for p, sides in pairs.items() for side, turns in enumerate(sides) for k, t in enumerate(turns)]
    rows = [rows[k] for k in rng.permutation(len(rows))] + rows[:20]  # any order, some rows twice
    turns = spark.createDataFrame(rows, "pair_id long, chosen boolean, turn int, role string, text string")
    got = {r.pair_id: r for r in preference_examples(turns).collect()}

    assert set(got) == {p for p, (a, b) in pairs.items() if a or b}
    for pair, row in got.items():
        a, b = ([(role or "user", text or "") for role, text in side] for side in pairs[pair])
        n = 0
        while n < min(len(a), len(b)) and a[n] == b[n]:
            n += 1
        assert row.n_shared == n
        assert row.prompt == "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in a[:n])
        for pieces, side in ((row.chosen, a[n:]), (row.rejected, b[n:])):
            want = [piece for role, text in side for piece in ((f"<|{role}|>\n", False), (f"{text}<|end|>\n", role == "assistant"))]
            assert [tuple(p) for p in pieces] == want
