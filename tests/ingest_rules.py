"""A plain-Python statement of the ingest rules, used only to check the Spark jobs.

It walks the records one by one with the standard ``json`` module, which is
the brute-force reading of the rules; the library does the same work as
column expressions.
"""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

TYPES = ["shot", "pass", "foul", "rebound", "block", "steal", "turnover", "substitution", "timeout", "jump ball"]
OWN = {
    "shot": ["shotType", "madeShot", "points", "assistPlayerId", "shotClock", "shotDistance"],
    "pass": ["passType", "receiverPlayerId", "passOutcome", "passDistance"],
    "foul": ["foulType", "fouledPlayerId"],
    "rebound": ["reboundType"],
    "block": ["blockedPlayerId"],
    "steal": ["stolenFromPlayerId"],
    "turnover": ["turnoverType"],
    "substitution": ["enteringPlayerId", "leavingPlayerId"],
    "timeout": ["timeoutType"],
    "jump ball": ["jumpBallWinner", "losingTeam"],
}
INTS = {"timestamp", "gameId", "playerId", "assistPlayerId", "receiverPlayerId", "fouledPlayerId", "blockedPlayerId",
        "stolenFromPlayerId", "enteringPlayerId", "leavingPlayerId", "points", "shotClock"}
INT32 = {"points", "shotClock"}
BOOLS = {"madeShot"}
DECIMALS = {"shotDistance", "passDistance"}
LIMITS = {"shotType": 10, "reboundType": 10, "timeoutType": 10, "passType": 20, "passOutcome": 20, "foulType": 20,
          "turnoverType": 20}
PLAYER_REFS = {"shot": ["assistPlayerId"], "pass": ["receiverPlayerId"], "foul": ["fouledPlayerId"],
               "block": ["blockedPlayerId"], "steal": ["stolenFromPlayerId"],
               "substitution": ["enteringPlayerId", "leavingPlayerId"]}


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def round2(v):
    return Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def problem(name, v):
    """'type', 'length', 'range' or None for a present, non-null value."""
    if name in INTS:
        if not is_int(v) or (name in INT32 and not -(2**31) <= v < 2**31) or not -(2**63) <= v < 2**63:
            return "type"
        return None
    if name in BOOLS:
        return None if isinstance(v, bool) else "type"
    if name in DECIMALS:
        if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
            return "type"
        return None if abs(round2(v)) < 1000 else "range"
    if name == "losingTeam":
        return None if isinstance(v, (str, list)) else "type"
    if not isinstance(v, str):
        return "type"
    if name in LIMITS and len(v) > LIMITS[name]:
        return "length"
    return None


def _no_constant(name):
    raise ValueError(f"{name} is not JSON")


def load(value):
    """The decoded JSON object, or None when the record is malformed."""
    if value is None or len(value) == 0:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"), parse_float=Decimal, parse_constant=_no_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def field_problems(obj):
    out = []
    for name in ("timestamp", "gameId", "playerId", "team"):
        if obj.get(name) is not None and problem(name, obj[name]):
            out.append((name, problem(name, obj[name])))
    for name in OWN.get(obj.get("eventType"), []):
        if obj.get(name) is not None and problem(name, obj[name]):
            out.append((name, problem(name, obj[name])))
    return out


def reason(value, games, players):
    obj = load(value)
    if obj is None:
        return "malformed"
    if any(k not in obj for k in ("timestamp", "gameId", "eventType", "team", "playerId")):
        return "missing_key"
    et = obj["eventType"]
    if not isinstance(et, str) or et not in TYPES:
        return "unknown_event_type"
    if field_problems(obj):
        return "bad_value"
    if obj["gameId"] is not None and obj["gameId"] not in games:
        return "foreign_key"
    for name in ["playerId"] + PLAYER_REFS.get(et, []):
        if obj.get(name) is not None and obj[name] not in players:
            return "foreign_key"
    return None


def event_id(partition, offset):
    return partition * 2**48 + offset + 1
