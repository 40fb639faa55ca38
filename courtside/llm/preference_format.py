"""Training examples for preference learning, from pairs of chat conversations.

The two conversations of a pair usually begin alike. Their longest common run of turns is
rendered once as the prompt; what follows in each becomes the chosen and the rejected
completion, with a mask that limits the loss to what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"


def _conversation(is_side: Column) -> Column:
    """The turns of one side in order; copies of a row count once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return F.sort_array(F.collect_set(F.when(is_side, turn)))


def _opening(turn: Column) -> Column:
    before, after = OPEN.split("{}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def render(turns: Column) -> Column:
    """The chat text of some turns: a line with the role, the text and an end mark for each."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), t["text"], F.lit(CLOSE))), "")


def masked(turns: Column) -> Column:
    """Completion pieces (``text``, ``trained``): openings and other speakers' turns are not trained."""
    pieces = lambda t: F.array(
        F.struct(_opening(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit(CLOSE)).alias("text"), (t["role"] == "assistant").alias("trained")),
    )
    return F.flatten(F.transform(turns, pieces))


def preference_examples(turns: DataFrame) -> DataFrame:
    """One example for each ``pair_id`` of ``turns`` (``pair_id``, ``chosen`` boolean, ``turn``,
    ``role``, ``text``): ``n_shared`` turns, ``prompt``, and the pieces ``chosen`` and ``rejected``.

    Turns are equal if role and text are. Turns with the same number stand in the order of role
    and text. A NULL role is a user's, a NULL text is empty and a NULL turn comes first; rows
    without a pair or side are ignored. If one side has no turns, or both are equal, its
    completion is empty. An example is one row, so a conversation has to fit into a string.
    """
    pairs = turns.where(F.col("pair_id").isNotNull() & F.col("chosen").isNotNull())
    both = pairs.groupBy("pair_id").agg(_conversation(F.col("chosen")).alias("a"), _conversation(~F.col("chosen")).alias("b"))
    same = lambda x, y: (x["role"] == y["role"]) & (x["text"] == y["text"])
    differs = F.transform(F.zip_with("a", "b", lambda x, y: F.coalesce(same(x, y), F.lit(False))), lambda ok, i: F.when(~ok, i))
    both = both.withColumn("n_shared", F.coalesce(F.array_min(differs), F.size("a")))
    rest = lambda side: F.slice(side, F.col("n_shared") + 1, F.greatest(F.size(side) - F.col("n_shared"), F.lit(0)))
    return both.select(
        "pair_id",
        "n_shared",
        render(F.slice("a", F.lit(1), F.col("n_shared"))).alias("prompt"),
        masked(rest("a")).alias("chosen"),
        masked(rest("b")).alias("rejected"),
    )
