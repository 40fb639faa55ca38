"""Toxicity by a convolutional text classifier with thresholds calibrated for each language.

Words and their first bytes are hashed to embeddings; filters one, two and three words wide
slide over the text. Each text is cut into eight equal parts and every filter keeps its
strongest response in each; the largest and the mean of the eight feed a logistic output, so
one insult counts, and so do weaker signs spread over the text. A filter is linear, so its
response is a sum of looked-up numbers: embeddings are multiplied with filter weights once
for each bucket, not each word.

The network learns from all labelled texts. They are dealt to tasks; each improves the same network on
its own texts, and the mean of the results, by number of texts, starts the next pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from courtside.llm.columns import saved
from courtside.llm.tokens import chunks, word_hashes
from courtside.llm.training import Adagrad, all_labelled_texts, sigmoid
from courtside.sources.tables import table_path

BUCKETS = 1 << 16
EMBEDDING = 8
FILTERS = 6
WIDTHS = (1, 2, 3)
PARTS = 8
CALIBRATE_EVERY = 5  # one text in so many sets thresholds and is not learned from
PRIOR = 20.0  # texts' worth of evidence that a word says nothing
PASSES = 2  # times that the tasks' networks are averaged
SHARE_TEXTS = 7500  # texts that one network is improved on, or as many as have SHARE_CHARS characters
SHARE_CHARS = 20_000_000
SLICE = 4096  # weights averaged together


def word_buckets(texts):
    """For each chunk of texts: first index, buckets of words and of their stems, word offsets."""
    for first, data, starts in chunks(texts):
        words = word_hashes(data, starts)
        both = np.stack([words.hashes, words.stems], axis=1) % np.uint64(BUCKETS)
        yield first, both.astype(np.int32), words.offsets


def responses(tables, buckets, offsets):
    """For each filter width: responses at every word, first table, and the strongest in each part.

    ``top`` has a row for each text and part. Windows never reach into the next text; where
    there is no window the response is minus infinity.
    """
    parts = np.append((offsets[:-1, None] + np.diff(offsets)[:, None] * np.arange(PARTS) // PARTS).ravel(), offsets[-1])
    k = 0
    for width in WIDTHS:
        r = np.full((len(buckets), FILTERS), -np.inf, dtype=np.float32)
        m = max(len(buckets) - width + 1, 0)
        r[:m] = 0
        for p in range(width):
            for kind in (0, 1):
                r[:m] += tables[k + p][buckets[p : p + m, kind]]
            if p:
                crossing = offsets[1:] - p
                r[crossing[crossing >= 0]] = -np.inf
        top = np.full((len(parts) - 1, FILTERS), -np.inf, dtype=np.float32)
        full = np.flatnonzero(np.diff(parts))
        if len(full):
            top[full] = np.maximum.reduceat(r, parts[full], axis=0)
        yield r, k, top, parts
        k += width


def pooled(top: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest and mean response of each text's parts, and which part is largest."""
    by_part = np.maximum(top, 0).reshape(-1, PARTS, FILTERS)
    return np.concatenate([by_part.max(axis=1), by_part.mean(axis=1)], axis=1), by_part.argmax(axis=1)


@dataclass
class TextConvolution:
    """``e``: embeddings; ``c``: filter weights for each width and position; ``o``, ``bias``: the output."""

    e: np.ndarray
    c: np.ndarray
    o: np.ndarray
    bias: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    def tables(self) -> list[np.ndarray]:
        """The response of every bucket at every filter position."""
        return [(self.e @ c).astype(np.float32) for c in self.c]

    def score(self, texts) -> np.ndarray:
        tables, out = self.tables(), np.empty(len(texts))
        for first, buckets, offsets in word_buckets(texts):
            inputs = np.concatenate([pooled(top)[0] for _, _, top, _ in responses(tables, buckets, offsets)], axis=1)
            out[first : first + len(inputs)] = sigmoid(inputs @ self.o + self.bias[0])
        return out


def first_network(seen: np.ndarray, labels: np.ndarray) -> TextConvolution:
    """The network before training, from the number of texts of each label (``labels``) and those with each word (``seen``).

    The first embedding value starts as the word's smoothed log odds of standing in a toxic
    text, so that rare insults count from the first pass on. Without both labels the score is
    the share of label 1.
    """
    rng = np.random.default_rng(11)
    share = (labels[1] + 0.5) / (labels.sum() + 1)
    e = rng.normal(0, 0.05, (BUCKETS, EMBEDDING))
    e[:, 0] = np.log((seen[1] + PRIOR * share) / (seen[0] + PRIOR * (1 - share)) * (1 - share) / share)
    c = rng.normal(0, 0.1, (sum(WIDTHS), EMBEDDING, FILTERS))
    c[:, 0] += np.repeat([1 / w for w in WIDTHS], WIDTHS)[:, None] * rng.uniform(0.5, 1, FILTERS)
    o = np.full(2 * len(WIDTHS) * FILTERS, 0.05 if labels.all() else 0.0)
    return TextConvolution(e, c, o, np.array([np.log(share / (1 - share))]))


def improve(net: TextConvolution, texts, labels: np.ndarray, epochs: int = 3, batch: int = 64) -> None:
    """Train ``net`` in place by Adagrad on the log loss."""
    rng = np.random.default_rng(11)
    y = np.asarray(labels, dtype=np.float64)
    words = []
    for _, buckets, offsets in word_buckets(texts):
        words += np.split(buckets, offsets[1:-1])
    fit = Adagrad(0.03, e=net.e, c=net.c, o=net.o, bias=net.bias)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            buckets = np.concatenate([words[r] for r in rows])
            offsets = np.concatenate([[0], np.cumsum([len(words[r]) for r in rows])])
            # Only the batch's own buckets get a response or a gradient.
            used, buckets = np.unique(buckets, return_inverse=True)
            e, buckets = net.e[used], buckets.reshape(-1, 2)
            found = list(responses([(e @ c).astype(np.float32) for c in net.c], buckets, offsets))
            pools = [pooled(top) for _, _, top, _ in found]
            inputs = np.concatenate([values for values, _ in pools], axis=1)
            g = (sigmoid(inputs @ net.o + net.bias[0]) - y[rows]) / len(rows)
            de, dc = np.zeros_like(e), np.zeros_like(net.c)
            for j, (r, k, top, parts) in enumerate(found):
                o_max, o_mean = net.o[2 * j * FILTERS : 2 * (j + 1) * FILTERS].reshape(2, FILTERS)
                part = np.repeat(np.arange(len(top)), np.diff(parts))
                for f in range(FILTERS):
                    at_top = np.flatnonzero((r[:, f] == top[part, f]) & (r[:, f] > 0))
                    hit, one = np.unique(part[at_top], return_index=True)
                    largest = pools[j][1][hit // PARTS, f] == hit % PARTS
                    push = g[hit // PARTS] * (o_mean[f] / PARTS + o_max[f] * largest)
                    for p in range(WIDTHS[j]):
                        for b in buckets[at_top[one] + p].T:
                            np.add.at(de, b, push[:, None] * net.c[k + p, :, f])
                            dc[k + p, :, f] += push @ e[b]
            fit.step_rows("e", used, de)
            fit.step(c=dc + 1e-4 * net.c, o=inputs.T @ g + 1e-4 * net.o, bias=g.sum(keepdims=True))


def words_seen(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For both labels: how many ``texts`` hold a word of each bucket, and how many there are."""

    def count(batches):
        seen, n = np.zeros((2, BUCKETS), dtype=np.int64), np.zeros(2, dtype=np.int64)
        for rows in batches:
            label = rows["label"].to_numpy()
            n += np.bincount(label, minlength=2)
            for first, buckets, offsets in word_buckets(rows["text"].tolist()):
                for i, words in enumerate(np.split(buckets, offsets[1:-1]), first):
                    seen[label[i], np.unique(words)] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"bucket": np.append(used, -1), "n0": np.append(seen[0, used], n[0]), "n1": np.append(seen[1, used], n[1])})

    parts = texts.select("text", "label").mapInPandas(count, "bucket int, n0 long, n1 long")
    rows = parts.groupBy("bucket").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toPandas()
    found = np.zeros((2, BUCKETS + 1), dtype=np.int64)
    found[:, rows["bucket"]] = rows[["n0", "n1"]].to_numpy().T  # -1, the last, has the number of texts
    return found[:, :-1], found[:, -1]


def averaged(net: TextConvolution, texts: DataFrame, tasks: int) -> TextConvolution:
    """The mean, by number of texts, of copies of ``net`` that were each improved on a share of ``texts``."""
    shapes = [w.shape for w in (net.e, net.c, net.o, net.bias)]

    def shares(batches):
        held, n, chars = [], 0, 0
        for rows in batches:
            held, n, chars = [*held, rows], n + len(rows), chars + int(rows["text"].str.len().sum())
            if n >= 1.5 * SHARE_TEXTS or chars >= SHARE_CHARS:
                yield pd.concat(held)
                held, n, chars = [], 0, 0
        if n:
            yield pd.concat(held)

    def learn(batches):
        total, n = 0.0, 0
        for rows in shares(batches):
            own = TextConvolution(net.e.copy(), net.c.copy(), net.o.copy(), net.bias.copy())
            improve(own, rows["text"].tolist(), rows["label"].to_numpy())
            total, n = total + len(rows) * np.concatenate([w.ravel() for w in (own.e, own.c, own.o, own.bias)]), n + len(rows)
        if n:
            yield pd.DataFrame({"slice": range(0, len(total), SLICE), "n": n, "total": [total[k : k + SLICE] for k in range(0, len(total), SLICE)]})

    def mean(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slice": rows["slice"][:1], "mean": [np.sum(rows["total"].tolist(), axis=0) / rows["n"].sum()]})

    parts = texts.select("text", "label").coalesce(tasks).mapInPandas(learn, "slice int, n long, total array<double>")
    means = parts.groupBy("slice").applyInPandas(mean, "slice int, mean array<double>").toPandas().sort_values("slice")
    ends = np.cumsum([np.prod(s) for s in shapes])[:-1]
    return TextConvolution(*[w.reshape(s) for w, s in zip(np.split(np.concatenate(means["mean"].tolist()), ends), shapes, strict=True)])


def best_threshold(scores: np.ndarray, y: np.ndarray, n: np.ndarray | None = None) -> float:
    """The threshold of highest F1, midway between two scores; 0.5 where one label is missing.

    With ``n``, a score stands for so many texts, of which ``y`` are toxic.
    """
    n = np.ones(len(y)) if n is None else n
    if y.sum() in (0, n.sum()):
        return 0.5
    order = np.argsort(-scores, kind="stable")
    s, hits, texts = scores[order], np.cumsum(y[order]), np.cumsum(n[order])
    f1 = np.where(np.append(s[:-1] > s[1:], True), 2 * hits / (texts + y.sum()), 0)
    k = int(np.argmax(f1))
    return float((s[k] + (s[k + 1] if k + 1 < len(s) else 0)) / 2)


def language_thresholds(scores: np.ndarray, y: np.ndarray, langs: np.ndarray, n: np.ndarray | None = None) -> dict[str, float]:
    """The best threshold of every language but NULL."""
    n = np.ones(len(y)) if n is None else n
    return {x: best_threshold(scores[langs == x], y[langs == x], n[langs == x]) for x in sorted({x for x in langs if x is not None})}


def fit_toxicity(documents: DataFrame, labels: DataFrame, learn_from: Column) -> TextConvolution:
    """Learn ``labels.toxic`` from all labelled documents that meet ``learn_from``.

    One in five different texts is kept apart from the network, which would score texts that it
    has learned too surely, and sets the thresholds of the languages, to four decimals. Copies of a text stay on one side.
    """
    apart = F.pmod(F.xxhash64("text"), F.lit(CALIBRATE_EVERY)) == CALIBRATE_EVERY - 1
    rows = all_labelled_texts(documents, labels, "toxic", learn_from, ("lang",)).withColumn("apart", apart)
    rows = saved(rows.sortWithinPartitions("doc_id"), "labelled")
    learn = rows.where(~F.col("apart"))
    seen, n = words_seen(learn)
    model = first_network(seen, n)
    if n.all():
        for _ in range(PASSES):
            model = averaged(model, learn, int(n.sum()) // SHARE_TEXTS + 1)
    scored = rows.where("apart and lang is not null").select("lang", "label", F.round(toxicity_score(model), 4).alias("score"))
    found = scored.groupBy("lang", "score").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).toPandas()
    model.thresholds = language_thresholds(*(found[c].to_numpy() for c in ("score", "toxic", "lang", "n")))
    return model


def toxicity_score(model: TextConvolution) -> Column:
    """The score (0 to 1, higher: likelier toxic) of each row's whole ``text``; NULL counts as empty."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.score(text.tolist()))

    return score("text")


def language_threshold(model: TextConvolution) -> Column:
    """The calibrated threshold of each row's ``lang``; 0.5 for languages without labelled texts."""
    known = [x for lang, t in sorted(model.thresholds.items()) for x in (F.lit(lang), F.lit(t))]
    return F.coalesce(F.create_map(*known)[F.col("lang")], F.lit(0.5)) if known else F.lit(0.5)


def document_toxicity(spark: SparkSession, store: str) -> DataFrame:
    """Score every document of ``store``. Ids whose checksum is divisible by five are held out of
    learning, to measure accuracy on. ``flagged`` applies the language's own threshold."""
    documents = spark.read.parquet(table_path(store, "documents"))
    labels = spark.read.parquet(table_path(store, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(documents, labels, ~held_out)
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score"), language_threshold(model).alias("limit")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= F.col("limit")).alias("flagged"),
    )
