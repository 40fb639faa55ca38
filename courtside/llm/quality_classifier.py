"""Text quality by a factorization machine over hashed words, text structure and metadata.

Every word occurrence, structure statistic and metadata value is a feature with a weight
and a short factor vector. The score adds the weights and the products of all feature
pairs; with the identity ``2 * sum(i<j) v_i v_j = (sum v)^2 - sum v^2`` those pairs cost
time linear in the length of the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from courtside.llm.tokens import chunks, segment_sums, word_hashes
from courtside.llm.training import Adagrad, labelled_texts, sigmoid
from courtside.sources.tables import table_path

BUCKETS = 1 << 15
FACTORS = 6
METADATA = ("n_chars",)

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LOWER = np.isin(np.arange(256), np.arange(97, 123))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_LINE = np.arange(256) == 10
_MARK = ~(_LETTER | _DIGIT | np.isin(np.arange(256), [9, 10, 11, 12, 13, 32, 44, 46]))


def features(texts, metadata: np.ndarray):
    """For each chunk of texts: first index, word buckets, word offsets, dense statistics.

    ``metadata`` has one row per text. The dense statistics are the shares of marks, capitals,
    digits and line ends among the bytes, the mean and spread of word lengths, the share of
    words equal to the word before, the length, and the logarithm of each metadata value.
    """
    for first, data, starts in chunks(texts):
        hashes, _, lengths, offsets = word_hashes(data, starts)
        size = np.maximum(np.diff(starts) - 1, 1)
        share = lambda table: segment_sums(table[data].astype(np.float32), starts) / size
        n = np.diff(offsets)
        some = np.maximum(n, 1)
        mean = segment_sums(lengths.astype(np.float64), offsets) / some
        spread = np.sqrt(np.maximum(segment_sums(lengths.astype(np.float64) ** 2, offsets) / some - mean**2, 0))
        again = np.zeros(len(hashes))
        again[1:] = hashes[1:] == hashes[:-1]
        upper, lower = share(_UPPER), share(_LOWER)
        dense = [share(_MARK), upper / np.maximum(upper + lower, 1e-9), share(_DIGIT), share(_LINE)]
        dense += [np.log1p(mean), np.log1p(spread), segment_sums(again, offsets) / some, np.log1p(n)]
        known = metadata[first : first + len(n)]
        dense += list(np.log1p(np.maximum(np.nan_to_num(known, nan=0.0), 0)).T)
        yield first, (hashes % np.uint64(BUCKETS)).astype(np.int64), offsets, np.stack(dense, axis=1)


@dataclass
class FactorizationMachine:
    """Weights and factors of word buckets (``w``, ``v``) and dense statistics (``a``, ``u``)."""

    bias: np.ndarray
    w: np.ndarray
    v: np.ndarray
    a: np.ndarray
    u: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    def parts(self, buckets, offsets, dense):
        """Logits, with what their gradients need: word scale, dense inputs and factor sums."""
        x = np.clip((dense - self.center) / self.scale, -4, 4)
        per_word = 1.0 / np.sqrt(np.maximum(np.diff(offsets), 1))
        v = self.v[buckets]
        total = segment_sums(v, offsets) * per_word[:, None] + x @ self.u
        squares = segment_sums((v * v).sum(axis=1), offsets) * per_word**2 + (x * x) @ (self.u**2).sum(axis=1)
        linear = self.bias[0] + segment_sums(self.w[buckets], offsets) * per_word + x @ self.a
        return linear + 0.5 * ((total**2).sum(axis=1) - squares), per_word, x, total

    def score(self, texts, metadata: np.ndarray) -> np.ndarray:
        out = np.empty(len(texts))
        for first, buckets, offsets, dense in features(texts, metadata):
            out[first : first + len(dense)] = sigmoid(self.parts(buckets, offsets, dense)[0])
        return out


def train(texts, labels: np.ndarray, metadata: np.ndarray, epochs: int = 12, batch: int = 128) -> FactorizationMachine:
    """Fit by Adagrad on the log loss. Without both labels every score is the share of label 1."""
    rng = np.random.default_rng(7)
    words, dense = [], []
    for _, buckets, offsets, stats in features(texts, metadata):
        words += np.split(buckets, offsets[1:-1])
        dense.append(stats)
    k = 8 + metadata.shape[1]
    dense = np.concatenate(dense) if dense else np.zeros((0, k))
    y = np.asarray(labels, dtype=np.float64)
    share = (y.sum() + 0.5) / (len(y) + 1)
    fm = FactorizationMachine(
        np.array([np.log(share / (1 - share))]),
        np.zeros(BUCKETS),
        rng.normal(0, 0.01, (BUCKETS, FACTORS)),
        np.zeros(k),
        rng.normal(0, 0.05, (k, FACTORS)),
        dense.mean(axis=0) if len(y) else np.zeros(k),
        dense.std(axis=0) + 1e-3 if len(y) else np.ones(k),
    )
    if len(np.unique(y)) < 2:
        fm.v[:], fm.u[:] = 0, 0
        return fm
    fit = Adagrad(0.05, bias=fm.bias, w=fm.w, v=fm.v, a=fm.a, u=fm.u)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            buckets = np.concatenate([words[r] for r in rows])
            offsets = np.concatenate([[0], np.cumsum([len(words[r]) for r in rows])])
            z, per_word, x, total = fm.parts(buckets, offsets, dense[rows])
            g = (sigmoid(z) - y[rows]) / len(rows)
            each = np.repeat(g * per_word, np.diff(offsets))
            pull = np.repeat((g * per_word)[:, None] * total, np.diff(offsets), axis=0)
            own = np.repeat(g * per_word**2, np.diff(offsets))
            dv = np.stack(
                [np.bincount(buckets, pull[:, f] - own * fm.v[buckets, f], BUCKETS) for f in range(FACTORS)], axis=1
            )
            fit.step(
                bias=g.sum(keepdims=True),
                w=np.bincount(buckets, each, BUCKETS) + 1e-5 * fm.w,
                v=dv + 1e-4 * fm.v,
                a=x.T @ g + 1e-4 * fm.a,
                u=x.T @ (g[:, None] * total) - ((x * x).T @ g)[:, None] * fm.u + 1e-4 * fm.u,
            )
    return fm


def fit_quality(documents: DataFrame, labels: DataFrame, learn_from: Column, max_rows: int = 6000) -> FactorizationMachine:
    """Learn ``labels.quality`` from at most ``max_rows`` labelled documents that meet ``learn_from``."""
    rows = labelled_texts(documents, labels, "quality", learn_from, METADATA, max_rows)
    return train(rows["text"].tolist(), rows["label"].to_numpy(), rows[list(METADATA)].to_numpy(dtype=float))


def quality_score(model: FactorizationMachine) -> Column:
    """The score (0 to 1, higher: better) of each row's ``text`` and metadata columns.

    Texts are scored whole. NULL and empty texts have no words and get the score that the
    structure statistics alone give; NULL metadata counts as zero.
    """

    @F.pandas_udf("double")
    def score(text: pd.Series, n_chars: pd.Series) -> pd.Series:
        return pd.Series(model.score(text.tolist(), n_chars.to_numpy(dtype=float)[:, None]))

    return score("text", *METADATA)


def document_quality(spark: SparkSession, store: str) -> DataFrame:
    """Score every document of ``store``. Ids whose checksum leaves one modulo three are held
    out of learning, to measure accuracy on."""
    documents = spark.read.parquet(table_path(store, "documents"))
    labels = spark.read.parquet(table_path(store, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(documents, labels, ~held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
