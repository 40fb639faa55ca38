"""Feed-health views against exact or brute-force computations."""

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtside.functions.names import normalize_name
from courtside.plans import feed_reports, ingest as plan, player_reports, quality_reports
from tests import ingest_rules as ref


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def accepted(odd):
    wire = pq.read_table(f"{odd}/wire_messages.parquet").to_pylist()
    games = set(pq.read_table(f"{odd}/game.parquet").column("gameId").to_pylist())
    players = set(pq.read_table(f"{odd}/player.parquet").column("playerId").to_pylist())
    out = []
    for r in wire:
        if ref.reason(r["value"], games, players) is None:
            out.append((r, ref.load(r["value"])))
    return out


def test_late_events_brute_force(spark, odd, accepted):
    by_part = {}
    for r, obj in accepted:
        if obj["timestamp"] is not None:
            by_part.setdefault(r["kafka_partition"], []).append((r["kafka_offset"], obj["timestamp"], r, obj))
    want = set()
    for part, rows in by_part.items():
        rows.sort()
        best = None
        for offset, ts, r, obj in rows:
            if best is not None and best - ts > 60000:
                want.add((ref.event_id(part, offset), part, offset, obj["gameId"], ts, best - ts))
            best = ts if best is None else max(best, ts)
    got = {tuple(x) for x in feed_reports.late_events(spark, odd).collect()}
    assert got == want


def test_deduplicate_keeps_first_copy(spark, odd, accepted):
    first = {}
    for r, obj in accepted:
        key = bytes(r["value"])
        rank = (r["kafka_time"], r["kafka_partition"], r["kafka_offset"])
        if key not in first or rank < first[key][0]:
            first[key] = (rank, ref.event_id(r["kafka_partition"], r["kafka_offset"]))
    got = {r.eventId for r in feed_reports.deduplicate_replays(spark, odd).collect()}
    assert got == {v[1] for v in first.values()}


def test_approximate_views_within_bounds(spark, odd, accepted):
    wire = pq.read_table(f"{odd}/wire_messages.parquet").to_pylist()
    exact = {}
    for r in wire:
        day = r["kafka_time"].date()
        exact.setdefault(day, [0, set()])
        exact[day][0] += 1
        if r["value"] is not None:
            exact[day][1].add(bytes(r["value"]))
    for row in feed_reports.daily_distinct_payloads_approx(spark, odd).collect():
        n, values = exact[row.day]
        assert row.records == n
        assert abs(row.distinct_payloads - len(values)) <= 0.02 * len(values)
    delays = {}
    for r, obj in accepted:
        if obj["timestamp"] is not None:
            ms = int(r["kafka_time"].timestamp() * 1000)
            delays.setdefault(r["kafka_partition"], []).append(ms - obj["timestamp"])
    for row in feed_reports.ingest_latency_percentiles(spark, odd).collect():
        d = sorted(delays[row.kafka_partition])
        n = len(d)
        assert row.events == n and row.max_ms == d[-1]
        for q, got in ((0.5, row.p50_ms), (0.99, row.p99_ms)):
            lo = d[max(1, min(n, math.floor((q - 0.005) * n))) - 1]
            hi = d[max(1, min(n, math.ceil((q + 0.005) * n))) - 1]
            assert lo <= got <= hi


def test_shot_distance_quantiles_within_bounds(spark, data_dir):
    store = os.path.join(data_dir, "odd")
    ge = pq.read_table(f"{store}/game_event.parquet").to_pylist()
    shot_ids = {r["eventId"] for r in ge if r["eventType"] == "shot"}
    dist = {}
    for r in pq.read_table(f"{store}/shot_event.parquet").to_pylist():
        if r["eventId"] in shot_ids and r["shotDistance"] is not None:
            dist.setdefault(r["shotType"], []).append(float(r["shotDistance"]))
    for row in player_reports.shot_distance_quantiles_approx(spark, store).collect():
        d = sorted(dist[row.shotType])
        n = len(d)
        assert row.shots == n
        for q, got in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            lo = d[max(1, min(n, math.floor((q - 0.01) * n))) - 1]
            hi = d[max(1, min(n, math.ceil((q + 0.01) * n))) - 1]
            assert lo - 1e-9 <= got <= hi + 1e-9


def test_name_views(spark, odd):
    wire = pq.read_table(f"{odd}/wire_messages.parquet").to_pylist()
    roster = {r["playerId"]: r["playerName"] for r in pq.read_table(f"{odd}/player.parquet").to_pylist()}
    want = set()
    for r in wire:
        obj = ref.load(r["value"])
        if obj is None:
            continue
        pid, name = obj.get("playerId"), obj.get("playerName")
        if ref.is_int(pid) and pid in roster and isinstance(name, str) and name != roster[pid]:
            want.add((r["kafka_partition"], r["kafka_offset"], pid, name, roster[pid],
                      normalize_name(name) == normalize_name(roster[pid])))
    got = {tuple(x) for x in feed_reports.player_name_mismatches(spark, odd).collect()}
    assert got == want
    teams = {r["teamName"]: r["teamId"] for r in pq.read_table(f"{odd}/team.parquet").to_pylist()}
    unresolved = {r.team_name: r for r in feed_reports.unresolved_team_names(spark, odd).collect()}
    assert not set(unresolved) & set(teams)
    for name, row in unresolved.items():
        matches = [tid for tn, tid in teams.items() if normalize_name(tn) == normalize_name(name)]
        assert row.suggested_team_id == (matches[0] if len(matches) == 1 else None)


def test_assign_player_teams_is_stable(spark, odd):
    a = {r.playerId: r.teamId for r in quality_reports.assign_player_teams(spark, odd).collect()}
    b = {r.playerId: r.teamId for r in quality_reports.assign_player_teams(spark, odd).repartition(7).collect()}
    players = pq.read_table(f"{odd}/player.parquet").to_pylist()
    teams = set(pq.read_table(f"{odd}/team.parquet").column("teamId").to_pylist())
    assert a == b and set(a) == {p["playerId"] for p in players}
    for p in players:
        assert a[p["playerId"]] == p["teamId"] if p["teamId"] is not None else a[p["playerId"]] in teams
