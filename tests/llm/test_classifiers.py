"""Held-out accuracy of the classifiers on the labelled documents, and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm.quality_classifier import document_quality, fit_quality, quality_score
from courtside.llm.tokens import chunks, word_hashes
from courtside.llm.toxicity import best_threshold, document_toxicity, fit_toxicity, language_threshold, language_thresholds, toxicity_score, words_seen
from courtside.llm.training import all_labelled_texts, labelled_texts


def test_word_hashes_tell_words_apart():
    texts = ["The cat the CAT", None, "", " a b  日本 \n", "the"]
    (first, data, starts), = chunks(texts)
    words = word_hashes(data, starts)
    assert first == 0 and words.offsets.tolist() == [0, 4, 4, 4, 6, 7]
    h = words.hashes
    assert h[0] == h[2] == h[6] and h[1] == h[3] and len(set(h.tolist())) == 4


@pytest.mark.parametrize("query, label, least", [(document_quality, "quality", 0.95), (document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_dir, query, label, least):
    store = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{store}/labels.parquet")
    rows = query(spark, store).where("held_out").join(labels, "doc_id").select("predicted", F.col(label).alias("label")).toPandas()
    assert len(rows) > 500
    recall = [(rows.predicted == rows.label)[rows.label == k].mean() for k in (0, 1)]
    assert sum(recall) / 2 > least


def test_odd_rows_get_scores(spark, docs):
    labels = spark.createDataFrame([(1, 1, 0), (9, 0, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        quality, toxic = fit_quality(docs, known, F.lit(True)), fit_toxicity(docs, known, F.lit(True))
        rows = docs.select("doc_id", quality_score(quality).alias("q"), toxicity_score(toxic).alias("t"), language_threshold(toxic).alias("l")).collect()
        assert len(rows) == 11 and all(0 <= x <= 1 for r in rows for x in (r.q, r.t, r.l))


def test_thresholds_have_the_best_f1_of_their_language():
    rng = np.random.default_rng(5)
    y = rng.integers(0, 2, 200)
    scores = np.round(np.clip(0.3 * y + rng.random(200) * 0.7, 0, 1), 2)
    langs = np.array(["en", "fr", None, "de"], dtype=object)[rng.integers(0, 4, 200)]
    y[langs == "de"] = 0
    f1 = lambda t, s, y: 2 * ((s >= t) & (y == 1)).sum() / ((s >= t).sum() + y.sum())
    found = language_thresholds(scores, y, langs)
    assert found.keys() == {"en", "fr", "de"} and found["de"] == 0.5
    for lang in ("en", "fr"):
        s, known = scores[langs == lang], y[langs == lang]
        assert f1(found[lang], s, known) == max(f1(t, s, known) for t in s)
    assert best_threshold(np.array([]), np.array([])) == 0.5


def test_training_texts_are_bounded_and_single(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 12)], "doc_id long, quality int")
    pick = lambda **limits: labelled_texts(docs.union(docs), labels, "quality", F.lit(True), ("lang",), **limits)
    every = pick()
    assert every.doc_id.tolist() == [1, 2, 3, 4, 5, 6, 7, 9, 10, 11]  # the eighth text is too long
    some = pick(max_total=700)
    assert 0 < len(some) < len(every) and some.text.str.len().sum() <= 700
    assert len(pick(max_rows=4, max_chars=10**6)) == 4


def test_toxicity_learns_from_all_labelled_texts_in_shares(spark, monkeypatch):
    # Texts made up for the test. The only toxic one with "grobble" in it is longer than 200,000 characters.
    texts = [(i, ("you utter blarg " if i % 3 == 0 else "a calm day ") + f"w{i % 17} w{i % 5}", "en") for i in range(600)]
    docs = spark.createDataFrame([*texts, (600, "grobble " + "calm " * 50_000, "en")], "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) toxic")
    every = all_labelled_texts(docs.union(docs), labels, "toxic", F.lit(True), ("lang",))
    assert every.count() == 601 and every.where("length(text) > 200000").count() == 1
    seen, n = words_seen(every)
    assert n.tolist() == [400, 201] and seen.sum(axis=0).max() <= 601
    monkeypatch.setattr("courtside.llm.toxicity.SHARE_TEXTS", 100)
    scored = docs.join(labels, "doc_id").withColumn("score", toxicity_score(fit_toxicity(docs.repartition(6), labels, F.lit(True)))).where("doc_id < 600")
    assert scored.where("(score >= 0.5) = (toxic = 1)").count() == 600
