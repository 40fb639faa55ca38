"""Decoded fields, detail views and jump-ball outcomes against the record-by-record reading."""

import json
import os

import pyarrow.parquet as pq
import pytest

from courtside.plans import ingest as plan
from courtside.plans import player_reports
from tests import ingest_rules as ref
from tests.helpers import norm

FIELDS = ["timestamp", "gameId", "eventType", "team", "playerId", "playerName", "shotType", "madeShot", "points",
          "assistPlayerId", "shotClock", "shotDistance", "passType", "receiverPlayerId", "passOutcome", "passDistance",
          "foulType", "fouledPlayerId", "reboundType", "blockedPlayerId", "stolenFromPlayerId", "turnoverType",
          "enteringPlayerId", "leavingPlayerId", "timeoutType", "jumpBallWinner", "losingTeam"]


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def records(odd):
    return pq.read_table(f"{odd}/wire_messages.parquet").to_pylist()


def _typed(name, v):
    """The decoded column value of a JSON value, or None when the JSON type does not fit."""
    if v is None:
        return None
    if name == "losingTeam":
        if isinstance(v, list):
            return json.dumps(v, ensure_ascii=False, separators=(",", ":"), default=str)
        return v if isinstance(v, str) else None
    if name in ref.INTS or name in ref.BOOLS or name in ref.DECIMALS:
        if ref.problem(name, v) is not None:
            return None
        return float(ref.round2(v)) if name in ref.DECIMALS else v
    return v if isinstance(v, str) else None


def test_decode_matches_record_reading(spark, odd, records):
    got = {(r.kafka_partition, r.kafka_offset): r for r in plan.decode_wire_messages(spark, odd).collect()}
    assert len(got) == len(records)
    for rec in records:
        row = got[(rec["kafka_partition"], rec["kafka_offset"])]
        obj = ref.load(rec["value"])
        assert row.parsed == (obj is not None)
        for name in FIELDS:
            want = None if obj is None else _typed(name, obj.get(name))
            assert norm(row[name]) == want, (rec["kafka_offset"], name, row[name], want)


def test_detail_views_match_record_reading(spark, odd, records):
    games = set(pq.read_table(f"{odd}/game.parquet").column("gameId").to_pylist())
    players = set(pq.read_table(f"{odd}/player.parquet").column("playerId").to_pylist())
    teams = {r["teamName"]: r["teamId"] for r in pq.read_table(f"{odd}/team.parquet").to_pylist()}
    subs, simple, jumps = {}, {}, {}
    for rec in records:
        if ref.reason(rec["value"], games, players) is not None:
            continue
        obj = ref.load(rec["value"])
        eid = ref.event_id(rec["kafka_partition"], rec["kafka_offset"])
        et = obj["eventType"]
        if et == "substitution":
            subs[eid] = (obj.get("enteringPlayerId"), obj.get("leavingPlayerId"))
        elif et in ("foul", "rebound", "block", "steal", "turnover", "timeout"):
            sub = {"foul": "foulType", "rebound": "reboundType", "turnover": "turnoverType", "timeout": "timeoutType"}.get(et)
            other = {"foul": "fouledPlayerId", "block": "blockedPlayerId", "steal": "stolenFromPlayerId"}.get(et)
            simple[eid] = (et, obj["playerId"], obj.get(sub) if sub else None, obj.get(other) if other else None)
        elif et == "jump ball":
            lt, winner = obj.get("losingTeam"), obj.get("jumpBallWinner")
            first = (lt[0] if lt else None) if isinstance(lt, list) else lt
            other = next((x for x in lt if x != winner), None) if isinstance(lt, list) else lt
            jumps[eid] = (obj["gameId"], teams.get(winner), teams.get(first), teams.get(other), isinstance(lt, list))
    assert {r.eventId: (r.enteringPlayerId, r.leavingPlayerId) for r in plan.ingest_substitution_details(spark, odd).collect()} == subs
    assert {r.eventId: (r.eventType, r.playerId, r.subtype, r.otherPlayerId) for r in plan.ingest_simple_details(spark, odd).collect()} == simple
    outcomes = {r.eventId: (r.gameId, r.winner_team_id, r.loser_compat, r.loser_standard, r.home_won)
                for r in plan.jump_ball_outcomes(spark, odd).collect()}
    assert outcomes == jumps
    details = {r.eventId: (r.jumpBallWinner, r.losingTeam) for r in plan.ingest_jump_ball_details(spark, odd).collect()}
    assert details == {k: (v[1], v[2]) for k, v in jumps.items()}


def test_declared_statistics_table(spark, odd):
    declared = player_reports.player_statistics_declared(spark, odd, as_of="2027-01-01 00:00:00")
    assert declared.columns[:4] == ["stat_id", "playerId", "gameId", "timestamp"] and len(declared.columns) == 24
    types = dict(declared.dtypes)
    assert types["field_goals_attempted"] == "int" and types["assist_percentage"] == "decimal(5,2)"
    rows = declared.collect()
    assert len({r.stat_id for r in rows}) == len(rows) and all(r.stat_id is not None for r in rows)
    box = {(r.playerId, r.gameId): r for r in player_reports.box_score_standard(spark, odd).collect()}
    shooting = {(r.playerId, r.gameId): r for r in player_reports.shooting_percentages(spark, odd).collect()}
    assists = {(r.playerId, r.gameId): r.assist_percentage for r in player_reports.assist_percentage(spark, odd).collect()}
    assert {(r.playerId, r.gameId) for r in rows} == set(box)
    for r in rows:
        k = (r.playerId, r.gameId)
        assert r.points == box[k].points and r.free_throws_made == box[k].free_throws_made
        assert r.true_shooting_percentage == shooting[k].true_shooting_percentage
        assert r.assist_percentage == assists.get(k)
