"""Connected components of an undirected graph, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from courtside.llm.columns import saved


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """The smallest node among each node ``a`` and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (columns ``a``, ``b``).

    Returns ``node`` and ``component``; nodes without an edge do not appear. Every round
    links each node's larger neighbours, then its smaller ones, to the least node near it.
    That keeps components whole and turns each into a star around its least node, in rounds
    that grow with the logarithm of its size. The number of edges never grows. Each round is
    written to the checkpoint folder.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = saved(links, "links"), None
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = _least_neighbour(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        links = saved(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
