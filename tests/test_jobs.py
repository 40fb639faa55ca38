"""Chained jobs: wide and normalized paths agree, merges obey their law, exports round-trip."""

import json
import os

import pytest
from courtside.plans import ingest as plan
from courtside.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_ingest_append_adds_nothing_twice(spark, odd, tmp_path):
    out = str(tmp_path / "store")
    first = plan.ingest_store(spark, odd, out, mode="append")
    n = spark.read.parquet(first["game_event"]).count()
    again = plan.ingest_store(spark, odd, out, mode="append")
    assert n > 0 and spark.read.parquet(again["game_event"]).count() == n == spark.read.parquet(first["game_event"]).count()
    new = plan.new_records(spark, plan.read_wire(spark, odd), out)
    assert new.isEmpty() and not any("/ingested.parquet/" in f for f in new.inputFiles())
