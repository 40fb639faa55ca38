"""From raw documents to a training mixture: filter, deduplicate, clean and mix.

Each stage takes ``(spark, docs, store)`` and returns what it keeps; ``run`` writes every
stage's result to the checkpoint folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm.columns import saved
from courtside.llm.decontamination import drop_contaminated
from courtside.llm.mixing import mixed_documents
from courtside.llm.quality_classifier import fit_quality, quality_score
from courtside.llm.secret_scan import redacted_documents
from courtside.llm.simhash_dedup import near_duplicate_groups
from courtside.sources.tables import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below one half."""
    model = fit_quality(docs, spark.read.parquet(table_path(store, "labels")), F.lit(True))
    return docs.where(quality_score(model) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Keep the first document, by id, of every group of near duplicates, and one row of it."""
    groups = near_duplicate_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(first.hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(table_path(store, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mark."""
    return redacted_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Put the documents in training order, each as often as its source's weight asks for."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, store: str) -> DataFrame:
    """Take the documents of ``store`` through all stages."""
    docs = spark.read.parquet(table_path(store, "documents"))
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, store), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, store)
