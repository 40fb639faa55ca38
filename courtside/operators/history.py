"""Past states of the player statistics, each with the days on which it was the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtside.functions.scoring import COMPAT
from courtside.operators.box_score import box_score_measures
from courtside.schema import COUNTERS

KEY = ("playerId", "gameId")


def statistics_history(events: DataFrame, rules: str = COMPAT) -> DataFrame:
    """One row for each player, game and day on which the pair's statistics changed.

    An accepted event counts from the day (UTC) on which the broker got it, so late events change old games.
    A row holds the numbers after ``valid_from`` and was current until ``valid_to``, both included;
    NULL means that it still is. All numbers are counts, so a state is the sum of the days up to it, and
    the events are read once, whatever the number of days.
    """
    numbers = COUNTERS + ("points",)
    day = F.floor(F.unix_seconds("kafka_time") / 86_400).cast("int")
    daily = events.groupBy(*KEY, day.alias("_day")).agg(*box_score_measures(rules))
    order = Window.partitionBy(*KEY).orderBy("_day")
    changed = (F.row_number().over(order) == 1) | (sum(F.col(c) for c in numbers) > 0)
    so_far = {c: F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, 0)) for c in numbers}
    states = daily.withColumn("_changed", changed).withColumns(so_far).where("_changed")
    return states.select(
        *KEY,
        F.date_from_unix_date("_day").alias("valid_from"),
        F.date_from_unix_date(F.lead("_day").over(order) - 1).alias("valid_to"),
        *numbers,
    )
