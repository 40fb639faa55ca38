"""Weighted PageRank over the completed-pass network."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from courtside.session import checkpoint_dir


def pass_graph(passes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (non-null passers and receivers) and completed-pass edges (src, dst, weight)."""
    nodes = (
        passes.select(F.col("playerId").alias("id"))
        .unionByName(passes.select(F.col("receiverPlayerId").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    completed = passes.where(
        F.col("playerId").isNotNull()
        & F.col("receiverPlayerId").isNotNull()
        & F.coalesce(F.col("passOutcome") == "completed", F.lit(False))
    )
    edges = completed.groupBy(F.col("playerId").alias("src"), F.col("receiverPlayerId").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 400, check_every: int = 20) -> DataFrame:
    """PageRank with rank flowing along edges in proportion to weight, dangling
    nodes spreading evenly and uniform teleport.

    With ranks summing to 1 the fixed point is r = c (I - d P^T)^-1 1 for a
    scalar c, so the walk iterates x <- 1 + d P^T x (no global dangling mass
    per step) and normalizes at the end. Every ``check_every`` steps the ranks
    are checkpointed to cut lineage and the relative L1 change is checked.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    p = edges.join(out_w, "src").select("src", "dst", (F.lit(damping) * F.col("weight") / F.col("out")).alias("p")).checkpoint()
    ids = nodes.select("id").checkpoint()
    x = ids.withColumn("x", F.lit(1.0))
    previous = None
    for step in range(1, max_iter + 1):
        flow = x.join(p, x.id == p.src).groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("x") * F.col("p")).alias("f"))
        x = ids.join(flow, "id", "left").select("id", (F.lit(1.0) + F.coalesce(F.col("f"), F.lit(0.0))).alias("x"))
        if step % check_every == 0:
            x = x.checkpoint()
            total = x.agg(F.sum("x")).first()[0] or 1.0
            if previous is not None:
                joined = x.join(previous.withColumnRenamed("x", "x0"), "id")
                change = joined.agg(F.sum(F.abs(F.col("x") / total - F.col("x0") / previous_total))).first()[0] or 0.0
                if change < tol:
                    break
            previous, previous_total = x, total
    else:
        raise RuntimeError(f"ranks did not settle to {tol} in {max_iter} steps")
    total = x.agg(F.sum("x")).first()[0] or 1.0
    weights = out_w.select(F.col("src").alias("id"), F.col("out").alias("completed_out"))
    return x.join(weights, "id", "left").select(
        F.col("id").alias("playerId"),
        (F.col("x") / F.lit(total)).alias("rank"),
        F.coalesce(F.col("completed_out"), F.lit(0)).cast("bigint").alias("completed_out"),
    )
