"""Connector options and file round trips."""

import pytest
from courtside.operators.ingest import event_id
from courtside.sources.jdbc import jdbc_options
from courtside.sources.tables import read_table, write_table
from courtside.sources.wire import kafka_options, kafka_sink_options
from courtside.streaming.relay import sink_of


def test_kafka_options():
    src = kafka_options("broker:9092", "game-events")
    assert src["subscribe"] == "game-events" and src["startingOffsets"] == "earliest"
    sink = kafka_sink_options("broker:9092", "game-events")
    assert sink["kafka.acks"] == "all" and sink["kafka.retries"] == "5" and sink["topic"] == "game-events"


def test_jdbc_options():
    opts = jdbc_options("jdbc:postgresql://db/stats", "player_statistics", user="u", password="p", fetchsize=100)
    assert opts == {"url": "jdbc:postgresql://db/stats", "dbtable": "player_statistics", "user": "u", "password": "p", "fetchsize": "100"}


def test_table_round_trip_and_overwrite(spark, tmp_path):
    store = str(tmp_path / "s")
    df = spark.createDataFrame([(1, "A"), (2, None)], "teamId bigint, teamName string")
    write_table(df, store, "team")
    assert sorted(tuple(r) for r in read_table(spark, store, "team").collect()) == [(1, "A"), (2, None)]
    write_table(df.where("teamId = 1"), store, "team")
    assert [tuple(r) for r in read_table(spark, store, "team").collect()] == [(1, "A")]


def test_publishing_needs_a_place():
    kind, options = sink_of("broker:9092", "clean-events")
    assert kind == "kafka" and options == kafka_sink_options("broker:9092", "clean-events")
    assert sink_of(folder="/some/folder") == ("parquet", {"path": "/some/folder"})
    with pytest.raises(ValueError):
        sink_of("broker:9092")
