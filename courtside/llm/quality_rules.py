"""Rule-based text quality: a short-circuit cascade ordered by measured cost and selectivity.

A document is rejected by the first rule that objects to it, and later rules are not
evaluated for it. So the cascade runs fastest with the rules first that reject most per
second of work. Both figures are measured on a random sample before the cascade runs, and a
rule's time includes the counts that it reads. The order never changes which documents are
kept, only how much work that takes.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from courtside.llm.columns import SPACES, covered_length, let, window_hashes, word_count, words
from courtside.sources.tables import table_path

SAMPLE_ROWS = 2000
SAMPLE_PARTS = 8
WINDOW = 8


def text_lines(text: Column) -> Column:
    """The lines of a text that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")


def word_characters(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))


def markup_symbols(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))


def duplicates(values: Column) -> Column:
    """How many values are equal to an earlier one."""
    return F.size(values) - F.size(F.array_distinct(values))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add to each row's ``doc_id`` and ``text`` the counts that the rules read.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the markup characters
    ``#*$%&|<>``; ``n_lines`` with a word, and ``n_dup_lines`` of them equal to an earlier one;
    ``n_repeat_words``, the words inside runs of eight words that the text holds more than once.
    NULL and blank texts have zeros.
    """
    text = F.coalesce("text", F.lit(""))
    counted = documents.select(
        "doc_id", text.alias("text"), words(text).alias("words"), text_lines(text).alias("lines")
    ).withColumn("windows", window_hashes(F.col("words"), WINDOW))
    return counted.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        word_characters(F.col("text")).cast("long").alias("word_chars"),
        markup_symbols(F.col("text")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        duplicates(F.col("lines")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
    )


def repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more, given all windows' hashes in order."""

    def covered(order: Column) -> Column:
        """``order``: (hash, position) sorted, so that equal windows are neighbours."""
        again = F.transform(
            order,
            lambda w, k: F.when(
                (F.get(order, k - 1)["h"] == w["h"]) | (F.get(order, k + 1)["h"] == w["h"]),
                F.struct(w["i"].alias("start"), (w["i"] + WINDOW).alias("stop")),
            ),
        )
        return covered_length(F.sort_array(F.array_compact(again)))

    paired = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        let(F.sort_array(paired), covered)
    )


def count_in_place(name: str) -> Column:
    """A count of ``text_statistics`` worked out from ``text`` where a rule reads it, so that texts
    which the rule never sees don't pay for it. ``n_words``, which most rules read, stays a column."""
    text = F.col("text")
    match name:
        case "word_chars":
            return word_characters(text)
        case "n_symbols":
            return markup_symbols(text)
        case "n_lines":
            return F.size(text_lines(text))
        case "n_dup_lines":
            return let(text_lines(text), duplicates)
        case "n_repeat_words":
            return let(window_hashes(words(text), WINDOW), repeated_words)
        case _:
            return F.col(name)


Rules = Callable[[Callable[[str], Column]], Mapping[str, Column]]


def default_rules(count: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Rules over ``text`` and its counts: each is true for the texts that it rejects.

    ``count`` gives a count by name: ``F.col`` reads it from ``text_statistics``,
    ``count_in_place`` works it out within the rule.
    """
    n, text = F.greatest("n_words", F.lit(1)), F.col("text")
    capitals = F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))
    letters = F.length(text) - F.length(F.regexp_replace(text, r"\p{L}+", ""))
    return {
        "few_words": F.col("n_words") < 20,
        "markup_symbols": 10 * count("n_symbols") > n,
        "repeated_lines": (count("n_dup_lines") > 3) & (2 * count("n_dup_lines") > count("n_lines")),
        "word_length": (count("word_chars") < 2 * n) | (count("word_chars") > 20 * n),
        "repeated_passages": 100 * count("n_repeat_words") > 30 * n,
        "exclamations": 5 * F.regexp_count(text, F.lit(r"[!?]{2,}")) > n,
        "capitals": 2 * capitals > letters,
        "no_letters": 2 * letters < count("word_chars"),
        "stutter": let(words(text), lambda w: 100 * F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))) > 30 * n),
    }


def _seconds(rows: DataFrame, value: Column) -> tuple[float, int]:
    began = time.perf_counter()
    hits = rows.agg(F.count_if(F.coalesce(value, F.lit(False)))).first()[0]
    return time.perf_counter() - began, hits


def random_rows(rows: DataFrame, about: int = SAMPLE_ROWS) -> DataFrame:
    """About so many rows, drawn from the whole table, as its first rows may all come from one source."""
    return rows.sample(min(1.0, about / max(rows.count(), 1)), seed=7).repartition(SAMPLE_PARTS)


def measured_order(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Rule names by rejections per second on the rows of ``sample``, best first.

    The time of a rule that rejects nothing by looking at nothing is taken off, as every job
    has it. On an empty sample the given order stays.
    """
    sample = sample.persist()
    try:
        sample.count()
        _seconds(sample, F.lit(False))
        idle, _ = _seconds(sample, F.lit(False))
        gain = {}
        for name, rule in rules.items():
            spent, hits = _seconds(sample, rule)
            gain[name] = hits / max(spent - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def apply_cascade(rows: DataFrame, rules: Mapping[str, Column], order: list[str]) -> DataFrame:
    """Add ``rejected_by``: the first rule of ``order`` that rejects the row, or NULL.

    A rule that gives NULL does not reject. Rules behind the first hit are not evaluated.
    """
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(F.coalesce(rules[name], F.lit(False)), F.lit(name)).otherwise(verdict)
    return rows.withColumn("rejected_by", verdict)


def judge_documents(documents: DataFrame, rules: Rules = default_rules, statistics: bool = True) -> DataFrame:
    """``doc_id`` of every document and ``rejected_by``, with all ``text_statistics`` if wanted.

    Without ``statistics``, counts are worked out only for the texts that reach a rule which
    reads them. Only ``doc_id`` and ``text`` are read; the result has no other input columns.
    """
    text = F.coalesce("text", F.lit(""))
    counted = lambda rows: rows.select("doc_id", text.alias("text"), word_count(text).alias("n_words"))
    in_place = rules(count_in_place)
    order = measured_order(counted(random_rows(documents.select("doc_id", "text"))), in_place)
    if statistics:
        return apply_cascade(text_statistics(documents), rules(F.col), order)
    return apply_cascade(counted(documents), in_place, order).select("doc_id", "rejected_by")


def document_rules(spark: SparkSession, store: str) -> DataFrame:
    """Judge every document of ``store``. ``base_failed`` marks texts that are too short or
    mostly repeat themselves; ``kept`` those that no rule rejects."""
    judged = judge_documents(spark.read.parquet(table_path(store, "documents")))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("rejected_by").isNull()).alias("kept"),
    )
