"""Column expressions shared by the text operators, and tables that cut lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from courtside.session import scratch_path

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine) -> Column:
    """Every value combined with all values before it, as a running sum or maximum.

    Each pass combines values twice as far apart, so the work grows with the number of values
    times its logarithm; building the result value by value would copy it every time.
    """

    distances = F.array(*[F.lit(1 << power) for power in range(28)])

    def pass_over(x: Column, far: Column) -> Column:
        joined = F.transform(x, lambda v, i: F.when(i >= far, combine(v, F.get(x, i - far))).otherwise(v))
        return F.when(F.size(x) <= far, x).otherwise(joined)

    return F.aggregate(distances, values, pass_over)


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; NULL and blank texts have none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return let(
        inner,
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[\x20\x09-\x0D]+")),
    )


def word_count(text: Column, separators: str = r"[\x20\x09-\x0D]+") -> Column:
    """The number of words between ``separators``, without keeping them; NULL has none."""
    blank = lambda piece: F.when(piece == "", 1).otherwise(0)
    return let(
        F.split(F.coalesce(text, F.lit("")), separators),
        lambda p: F.size(p) - blank(p[0]) - F.when(F.size(p) > 1, blank(F.get(p, F.size(p) - 1))).otherwise(0),
    ).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other letter stays as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def window_hashes(items: Column, width: int) -> Column:
    """A 64-bit hash of every run of ``width`` consecutive items (none if there are fewer).

    Runs are built by doubling: a run of eight joins two runs of four, so the work per
    item grows with the logarithm of the width.
    """

    def join(left: Column, right: Column, shift: int) -> Column:
        return let(
            right,
            lambda r: F.transform(
                F.slice(left, F.lit(1), F.greatest(F.size(r) - F.lit(shift), F.lit(0))),
                lambda x, i: F.xxhash64(x, F.get(r, i + F.lit(shift))),
            ),
        )

    def grow(run: Column, length: int, done: Column | None, done_length: int, rest: int) -> Column:
        if rest & length:
            if done is None:
                done, done_length = run, length
            else:
                done, done_length = join(done, run, done_length), done_length + length
            rest -= length
        if not rest:
            return done
        if done is None:
            return let(join(run, run, length), lambda r: grow(r, 2 * length, None, 0, rest))
        return let(done, lambda d: let(join(run, run, length), lambda r: grow(r, 2 * length, d, done_length, rest)))

    hashed = F.transform(items, lambda w: F.xxhash64(w))
    return let(hashed, lambda h: grow(h, 1, None, 0, width))


def covered_length(spans: Column) -> Column:
    """How many places at least one of the ``spans`` (``start``, ``stop`` exclusive, sorted) covers."""
    nothing = F.struct(F.lit(0).alias("stop"), F.lit(0).alias("covered"))
    return F.aggregate(
        spans,
        nothing,
        lambda acc, s: F.struct(
            F.greatest(acc["stop"], s["stop"]).alias("stop"),
            (acc["covered"] + F.greatest(s["stop"] - F.greatest(acc["stop"], s["start"]), F.lit(0))).alias("covered"),
        ),
        lambda acc: acc["covered"],
    )


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared checkpoint folder and read it back."""
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
