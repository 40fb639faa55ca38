"""Shared helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import math
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(got, expected):
    if got != expected:
        g, e = set(got), set(expected)
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; only got: {sorted(g - e, key=_key)[:5]}; "
            f"only expected: {sorted(e - g, key=_key)[:5]}"
        )
