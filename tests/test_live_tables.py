"""Tables that micro-batches update: values replaced by key, older blocks left alone."""

from pathlib import Path

from pyspark.sql import functions as F
from courtside.streaming.sinks import block_of, upsert

SCHEMA = "game long, player long, points int"


def files(path, block):
    return {p.name for p in Path(path, f"block={block}").glob("*.parquet")}


def test_a_batch_rewrites_only_the_blocks_of_its_keys(spark, tmp_path):
    path = str(tmp_path / "scores")
    put = lambda rows, **how: {
        tuple(r) for r in upsert(spark.createDataFrame(rows, SCHEMA), ["game", "player"], block_of(F.col("game")), path, **how).collect()
    }
    stored = lambda: {tuple(r) for r in spark.read.parquet(path).select("game", "player", "points").collect()}

    assert put([]) == set() and not Path(path).exists()
    first = {(1, 1, 2), (1023, 1, 3), (1024, 1, 4), (1024, 2, 5), (None, 1, 6), (None, None, 7)}
    assert put(list(first)) == first == stored()
    old = files(path, 0)

    # A new value, a new player and a repeated batch; NULL keys are equal to each other.
    for _ in range(2):
        assert put([(1024, 1, 9), (1025, 1, 1), (None, None, 8)]) == {(1024, 1, 9), (1024, 2, 5), (1025, 1, 1), (None, 1, 6), (None, None, 8)}
    assert stored() == {(1, 1, 2), (1023, 1, 3), (1024, 1, 9), (1024, 2, 5), (1025, 1, 1), (None, 1, 6), (None, None, 8)}
    assert put([(1024, 3, 0)], replace_whole=["game"]) == {(1024, 3, 0), (1025, 1, 1)}
    assert files(path, 0) == old and put([]) == set()


def test_a_derived_table_is_made_anew_for_the_blocks_of_a_batch(spark, tmp_path):
    path, best = str(tmp_path / "scores"), str(tmp_path / "best")
    derived = {best: lambda rows: rows.groupBy("game").agg(F.max("points").alias("points"))}
    put = lambda rows: upsert(spark.createDataFrame(rows, SCHEMA), ["game", "player"], block_of(F.col("game")), path, derived=derived)
    stored = lambda: {tuple(r) for r in spark.read.parquet(best).select("game", "points").collect()}

    put([])
    assert not Path(best).exists()
    put([(1, 1, 2), (1, 2, 5), (2, 1, 3), (1024, 1, 4), (None, 1, 6)])
    assert stored() == {(1, 5), (2, 3), (1024, 4), (None, 6)}
    old = files(best, 1)
    # The best player of game 1 loses points; game 2 is in the same block and keeps its row.
    put([(1, 2, 1), (3, 1, 0)])
    assert stored() == {(1, 2), (2, 3), (3, 0), (1024, 4), (None, 6)}
    assert files(best, 1) == old
