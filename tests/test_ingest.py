"""Ingest against a record-by-record Python reading of the rules, plus hand-made bad records."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtside.operators import ingest as ops
from courtside.plans import ingest as plan
from tests import ingest_rules as ref
from tests.helpers import norm


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def expected(odd):
    wire = pq.read_table(f"{odd}/wire_messages.parquet").to_pylist()
    games = set(pq.read_table(f"{odd}/game.parquet").column("gameId").to_pylist())
    players = set(pq.read_table(f"{odd}/player.parquet").column("playerId").to_pylist())
    teams = {}
    for r in pq.read_table(f"{odd}/team.parquet").to_pylist():
        if r["teamName"] is not None:
            teams[r["teamName"]] = min(r["teamId"], teams.get(r["teamName"], r["teamId"]))
    return wire, games, players, teams


def test_reject_reasons_match_record_reading(spark, odd, expected):
    wire, games, players, _ = expected
    want = {(r["kafka_partition"], r["kafka_offset"]): ref.reason(r["value"], games, players) for r in wire}
    got = {(r.kafka_partition, r.kafka_offset): r.reason for r in plan.ingest_rejects(spark, odd).collect()}
    assert got == {k: v for k, v in want.items() if v is not None}


def test_accepted_events_match_record_reading(spark, odd, expected):
    wire, games, players, teams = expected
    want = set()
    for r in wire:
        if ref.reason(r["value"], games, players) is None:
            obj = ref.load(r["value"])
            team = obj["team"]
            want.add((ref.event_id(r["kafka_partition"], r["kafka_offset"]), obj["timestamp"], obj["gameId"],
                      obj["eventType"], teams.get(team) if isinstance(team, str) else None, obj["playerId"]))
    events = ops.game_events(plan.accepted_events(spark, odd))
    got = {tuple(r) for r in events.collect()}
    assert got == want


def test_shot_details_round_half_up(spark, odd, expected):
    wire, games, players, _ = expected
    want = {}
    for r in wire:
        obj = ref.load(r["value"])
        if obj is not None and ref.reason(r["value"], games, players) is None and obj["eventType"] == "shot":
            d = obj.get("shotDistance")
            want[ref.event_id(r["kafka_partition"], r["kafka_offset"])] = (
                obj.get("shotType"), obj.get("madeShot"), obj.get("points"), obj.get("assistPlayerId"),
                obj.get("shotClock"), None if d is None else float(ref.round2(d)))
    got = {r.eventId: (r.shotType, r.madeShot, r.points, r.assistPlayerId, r.shotClock, norm(r.shotDistance))
           for r in plan.ingest_shot_details(spark, odd).collect()}
    assert got == want


def test_column_type_problems_match_record_reading(spark, odd, expected):
    wire, _, _, _ = expected
    want = set()
    for r in wire:
        obj = ref.load(r["value"])
        if obj is not None and isinstance(obj.get("eventType"), str) and obj["eventType"] in ref.TYPES:
            for name, problem in ref.field_problems(obj):
                want.add((r["kafka_partition"], r["kafka_offset"], name, problem))
    got = {tuple(r) for r in plan.check_column_types(spark, odd).collect()}
    assert got == want


# Records made up for the test: each changes one field of a valid shot.
BASE = {"timestamp": 1000, "gameId": 1, "eventType": "shot", "team": "Home Team", "playerId": 1, "playerName": "A",
        "shotType": "3pt", "madeShot": True, "points": 3, "assistPlayerId": 2, "shotClock": 12, "shotDistance": 24.5}


def _variant(**changes):
    obj = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            obj.pop(k)
        else:
            obj[k] = v
    return json.dumps(obj).encode()


CASES = [
    (b"{bad", "malformed"),
    (b"", "malformed"),
    (None, "malformed"),
    (b"[1]", "malformed"),
    (b"null", "malformed"),
    (b'{"a": "\xc3("}', "malformed"),
    (_variant(gameId=...), "missing_key"),
    (_variant(eventType="dunk"), "unknown_event_type"),
    (_variant(eventType=None), "unknown_event_type"),
    (_variant(eventType="Shot"), "unknown_event_type"),
    (_variant(shotDistance=1000.0), "bad_value"),
    (_variant(shotDistance=999.995), "bad_value"),
    (_variant(shotType="three-pointer"), "bad_value"),
    (_variant(gameId="1"), "bad_value"),
    (_variant(madeShot="true"), "bad_value"),
    (_variant(gameId=99), "foreign_key"),
    (_variant(playerId=99), "foreign_key"),
    (_variant(assistPlayerId=99), "foreign_key"),
    (_variant(gameId=None), None),
    (_variant(shotType="free-throw"), None),
    (_variant(shotDistance=12.345, extra="ignored"), None),
    (_variant(assistPlayerId=None), None),
]


def test_bad_input_reasons(spark):
    team = spark.createDataFrame([(1, "Home Team"), (2, "Away Team")], "teamId bigint, teamName string")
    player = spark.createDataFrame([(i, f"P{i}", 1 + (i > 3)) for i in range(1, 7)], "playerId bigint, playerName string, teamId bigint")
    game = spark.createDataFrame([(g,) for g in (1, 2, 3)], "gameId bigint").select(
        "gameId", F.lit(None).cast("timestamp").alias("startTime"), F.lit(None).cast("string").alias("location"),
        F.lit(1).cast("bigint").alias("homeTeamId"), F.lit(2).cast("bigint").alias("awayTeamId"))
    records = spark.createDataFrame(
        [(0, i, None, v) for i, (v, _) in enumerate(CASES)],
        "kafka_partition int, kafka_offset bigint, kafka_time timestamp, value binary")
    dims = plan.Dimensions(team, player, game)
    got = {r.kafka_offset: r.reason for r in plan.validate_records(records, dims).collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}
    # Accepted + rejected = input.
    assert len(got) == len(CASES)
