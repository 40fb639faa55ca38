"""Labelled training texts for the classifiers: all of them, or a bounded sample that is the same on every run."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F


def labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    learn_from: Column,
    extra: tuple[str, ...] = (),
    max_rows: int = 6000,
    max_chars: int = 200_000,
    max_total: int = 100_000_000,
) -> pd.DataFrame:
    """At most ``max_rows`` labelled texts with columns ``text``, ``label`` and ``extra``.

    ``learn_from`` is a condition on ``doc_id`` naming the rows that may be learned from.
    Rows are picked in the order of a hash of their id, so the pick does not depend on how
    the tables are stored. Texts longer than ``max_chars`` are left out of the sample (they
    are still scored), and picking ends at ``max_total`` characters in all. NULL labels are
    skipped; a NULL text counts as an empty one. Of repeated rows of an id, one is taken.
    """
    picked = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(learn_from & F.col("label").isNotNull())
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", F.struct(F.coalesce("text", F.lit("")).alias("text"), *extra).alias("row"))
    texts = texts.where(F.length("row.text") <= max_chars).join(F.broadcast(picked), "doc_id")
    single = texts.groupBy("doc_id", "label").agg(F.min("row").alias("row"))
    so_far = F.sum(F.length("row.text")).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    rows = single.withColumn("so_far", so_far).where(F.col("so_far") <= max_total).select("doc_id", "label", "row.*")
    return rows.toPandas().sort_values("doc_id", ignore_index=True)


def all_labelled_texts(documents: DataFrame, labels: DataFrame, label: str, learn_from: Column, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every labelled text, whole, with columns ``doc_id``, ``text``, ``label`` and ``extra``.

    ``learn_from``, NULLs and repeated rows are treated as in :func:`labelled_texts`.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(learn_from & F.col("label").isNotNull())
    known = known.groupBy("doc_id").agg(F.min("label").alias("label"))
    texts = documents.select("doc_id", F.struct(F.coalesce("text", F.lit("")).alias("text"), *extra).alias("row"))
    return texts.join(known, "doc_id").groupBy("doc_id", "label").agg(F.min("row").alias("row")).select("doc_id", "label", "row.*")


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -30, 30)))


class Adagrad:
    """Per-weight step sizes that shrink with the gradients seen so far."""

    def __init__(self, rate: float, **weights: np.ndarray):
        self.rate, self.weights = rate, weights
        self.seen = {name: np.full_like(w, 1e-8) for name, w in weights.items()}

    def step(self, **gradients: np.ndarray) -> None:
        for name, g in gradients.items():
            self.seen[name] += g * g
            self.weights[name] -= self.rate * g / np.sqrt(self.seen[name])

    def step_rows(self, name: str, rows: np.ndarray, g: np.ndarray) -> None:
        """A step of some rows of a weight; those of the others would be zero."""
        seen = self.seen[name][rows] + g * g
        self.seen[name][rows] = seen
        self.weights[name][rows] -= self.rate * g / np.sqrt(seen)
