"""Hard negatives against a comparison of every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import hard_negatives as hn


def _expected(rows, positives=5, negatives=3):
    usable = {}
    for key, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(key, (label, [math.floor(256 * x) for x in vector]))
    product = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    out = []
    for a in (k for k in usable if k % 3 == 0):
        scored = sorted(((-product(a, b), b) for b in usable if b != a))
        same = [s for s in scored if usable[s[1]][0] == usable[a][0]][:positives]
        for p, positive in same:
            window = [s for s in scored if usable[s[1]][0] != usable[a][0] and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out += [(a, positive, i + 1, n, -p, -s) for i, (s, n) in enumerate(window[:negatives])]
    return sorted(out)


def _rows():
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=8) * 0.4], int(rng.integers(3))) for i in range(400)]
    rows += [(500 + i, rows[7][1], i % 3) for i in range(60)]  # copies of one vector, all tied
    rows += [(600, [0.0] * 8, 1), (603, None, 1), (606, [1.0] * 8, None), (609, [float("nan")] * 8, 1), (612, [None] * 8, 1)]
    return rows + [(615, [float("inf")] * 8, 0), (618, [1.5, -0.25], 2), rows[3], (-3, [-x for x in rows[0][1]], 0)]


@pytest.mark.parametrize("shard, group, leaf", [(16384, 1024, 32), (50, 20, 2)])
def test_negatives_equal_full_comparison(spark, monkeypatch, shard, group, leaf):
    for name, value in (("SHARD_ROWS", shard), ("QUERY_ROWS", group), ("LEAF_ROWS", leaf)):
        monkeypatch.setattr(hn, name, value)
    rows = _rows()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("clash"))
    got = sorted(tuple(r) for r in hn.hard_negatives(frame, F.col("id") % 3 == 0).collect())
    assert got == _expected(rows) and len(got) > 500


def test_empty_tables_and_lone_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for rows in [[], [(0, [1.0], 1)], [(0, [], 1), (3, [], 2)]]:
        assert hn.hard_negatives(spark.createDataFrame(rows, schema), F.col("id") % 3 == 0).count() == 0


def test_covering_radii_hold_and_shrink():
    points = np.random.default_rng(1).normal(size=(500, 3))
    order, nodes = hn.cover_tree(points)
    assert sorted(order) == list(range(500))
    placed = points[order]
    for at, own in enumerate(nodes):
        for size, radius in own:
            assert np.sqrt(((placed[at : at + size] - placed[at]) ** 2).sum(axis=1)).max() <= radius + 1e-9
        assert all(a[1] / hn.SHRINK >= b[1] - 1e-9 and a[0] >= b[0] for a, b in zip(own, own[1:]))


def test_search_skips_nodes_outside_the_window():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 4)) * 10
    points = np.repeat(centres, 50, axis=0) + rng.normal(size=(2000, 4)) * 0.01
    order, nodes = hn.cover_tree(hn._augmented(points)[0])
    scored = []
    tree = {"vectors": points[order], "ids": order, "nodes": nodes}
    allowed = lambda rows: scored.append(len(rows)) or np.ones((len(rows), 1), dtype=bool)
    best = hn.search_tree(tree, centres[:1], np.zeros(1, int), np.array([-np.inf]), np.array([np.inf]), allowed, 3)
    product = points @ centres[0]
    assert list(best.id[0]) == sorted(range(2000), key=lambda i: (-product[i], i))[:3]
    assert sum(scored) < 400
