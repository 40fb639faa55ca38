"""Records that are not JSON, or carry any text as their type, are refused and never stop a run."""

import datetime
import os

from courtside.operators.ingest import decode
from courtside.operators.lookup import row_count
from courtside.operators.feed import daily_distinct_payloads
from courtside.plans.ingest import Dimensions, read_dimensions
from courtside.plans.player_reports import box_score
from courtside.sources.wire import read_wire
from courtside.schema import WIRE_MESSAGE_SCHEMA

NOON = datetime.datetime(2026, 10, 20, 12)
# Deliberately broken records, made up for these tests.
REFUSED = [
    '{"gameId": 1} and more', '{"gameId": 1}{"gameId": 2}', '{"gameId": 1}, {"gameId": 2}', "{'gameId': 1}", '{"x": NaN}',
    '{"gameId": 1}]', '{"gameId": 1}}', '{"gameId": 1}, "x": 2', "[1]", "null", '"text"', "", " ",
]
GOOD = ['{"gameId": 1}', ' {"gameId": 1, "x": [1, {"y": null}]}\n', "{}"]
LONG = '{"timestamp": 1, "gameId": 1, "eventType": "%s", "team": "A", "playerId": 1}' % ("x" * 300)


def _wire(spark, values):
    rows = [(0, i, NOON, None if v is None else bytearray(v.encode())) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, WIRE_MESSAGE_SCHEMA)


def test_only_json_objects_are_parsed(spark):
    rows = decode(_wire(spark, REFUSED + GOOD)).orderBy("kafka_offset").collect()
    assert [r.parsed for r in rows] == [False] * len(REFUSED) + [True] * len(GOOD)
    assert [r.gameId for r in rows[-3:]] == [1, 1, None]


def test_a_table_that_grew_is_counted_anew(spark, tmp_path):
    for n in (1, 5000):
        spark.range(n).write.mode("overwrite").parquet(str(tmp_path / "dim"))
        assert row_count(spark.read.parquet(str(tmp_path / "dim"))) == n


def test_a_day_of_null_payloads_has_no_ratio(spark):
    row = daily_distinct_payloads(_wire(spark, [None, None])).first()
    assert (row.day, row.records, row.replay_ratio) == (datetime.date(2026, 10, 20), 2, None)
