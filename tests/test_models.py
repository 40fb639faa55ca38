"""PageRank against a dense power iteration; learned views against their quality bars."""

import os

import numpy as np
import pytest

from courtside.operators import graph as gr
from courtside.operators import models as md
from courtside.plans import player_reports, team_reports
from courtside.sources.tables import read_event_store


@pytest.fixture(scope="module")
def store(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _dense_pagerank(nodes, edges, d=0.85, iters=2000):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    w = np.zeros((n, n))
    for s, t, c in edges:
        w[idx[s], idx[t]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        flow = np.zeros(n)
        nz = out > 0
        flow += (r[nz, None] * w[nz] / out[nz, None]).sum(axis=0)
        dangling = r[~nz].sum()
        r = (1 - d) / n + d * (flow + dangling / n)
    return {node: r[i] for node, i in idx.items()}


def test_pagerank_matches_dense_iteration(spark):
    # A made-up graph: a cycle, a self-loop, a dangling node and a node with only incomplete passes.
    passes = spark.createDataFrame(
        [(1, 2, "completed"), (2, 3, "completed"), (3, 1, "completed"), (3, 1, "completed"), (4, 4, "completed"),
         (1, 5, "completed"), (6, 1, "intercepted"), (None, 2, "completed"), (2, None, "completed")],
        "playerId bigint, receiverPlayerId bigint, passOutcome string")
    nodes, edges = gr.pass_graph(passes)
    got = {r.playerId: (r.rank, r.completed_out) for r in gr.pagerank(nodes, edges).collect()}
    want = _dense_pagerank([1, 2, 3, 4, 5, 6], [(1, 2, 1), (2, 3, 1), (3, 1, 2), (4, 4, 1), (1, 5, 1)])
    assert set(got) == set(want)
    for node, rank in want.items():
        assert abs(got[node][0] - rank) < 1e-9
    assert abs(sum(v[0] for v in got.values()) - 1) < 1e-9
    assert got[3][1] == 2 and got[5][1] == 0 and got[6][1] == 0


def test_pagerank_on_stored_passes(spark, store):
    ranks = player_reports.pass_network_pagerank(spark, store).collect()
    assert abs(sum(r.rank for r in ranks) - 1) < 1e-9
    assert len({r.playerId for r in ranks}) == len(ranks)


def test_shot_model_beats_constant_rate(spark, store):
    shots = read_event_store(spark, store).shot_event
    scored = md.shot_make_model(shots)
    assert scored.count() == shots.count()
    assert scored.where("make_probability < 0 or make_probability > 1 or make_probability is null").count() == 0
    model, constant = md.log_loss(scored, shots)
    assert model <= 0.97 * constant


def test_style_clusters_and_win_probability_shapes(spark, store):
    styles = player_reports.player_style_clusters(spark, store)
    rows = styles.collect()
    assert len({r.playerId for r in rows}) == len(rows) and {r.style for r in rows} <= set(range(5))
    wp = team_reports.win_probability_model(spark, store).collect()
    assert all(0.0 <= r.home_win_probability <= 1.0 for r in wp)
    assert len({r.eventId for r in wp}) == len(wp)
