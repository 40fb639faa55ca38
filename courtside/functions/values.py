"""Value conversions shared by ingest and export."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from courtside.schema import DISTANCE


def round_distance(col: Column) -> Column:
    """A distance in feet as DECIMAL(5,2), rounded half up; NULL when it does not fit."""
    return F.round(col.cast("decimal(38,10)"), 2).try_cast(DISTANCE)


def epoch_millis(ts: Column) -> Column:
    """A TIMESTAMP (or TIMESTAMP_NTZ, read as UTC) as whole epoch milliseconds."""
    return F.unix_millis(ts.cast("timestamp"))


def first_or_scalar(json_text: Column) -> Column:
    """The first element of a JSON array held as text, or the text itself."""
    return F.coalesce(F.get_json_object(json_text, "$[0]"), json_text)
