"""Loose name matching: Unicode NFC, case folding, trimmed and collapsed white space.

Spark has no Unicode normalization function, so the normalization is a small
Arrow-batched pandas UDF over a name column; everything around it stays in
built-in expressions.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def normalize_name(name: str | None) -> str | None:
    if name is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", name).casefold()).strip()


@F.pandas_udf(StringType())
def _normalized(names: pd.Series) -> pd.Series:
    return names.map(normalize_name, na_action="ignore")


def normalized(col: Column) -> Column:
    """The name in the loose-comparison form used to suggest and group spellings."""
    return _normalized(col)
