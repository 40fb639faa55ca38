"""Generated event sets: box-score laws, a plain-Python box score, and independence
from row order and partitioning."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings, strategies as st

from courtside.functions.scoring import COMPAT, STANDARD
from courtside.operators import box_score as bs
from courtside.sources.tables import event_store_from

TYPES = ["shot", "pass", "foul", "rebound", "block", "steal", "turnover", "substitution", "timeout", "jump ball", "Shot", None]
SHOT_TYPES = ["2pt", "3pt", "freethrow", "three-pointer", "free-throw", None]

event = st.tuples(
    st.sampled_from([1, 2, None]),             # playerId
    st.sampled_from([10, 20, None]),           # gameId
    st.sampled_from(TYPES),                    # eventType
    st.sampled_from(SHOT_TYPES),               # shotType
    st.sampled_from([True, False, None]),      # madeShot
    st.sampled_from(["completed", "intercepted", None]),  # passOutcome
    st.booleans(),                             # has a detail row
)


def plain_box_score(events, rules):
    out = defaultdict(lambda: defaultdict(int))
    for pid, gid, et, stype, made, outcome, has_detail in events:
        row = out[(pid, gid)]
        shot_type, made = (stype, made) if has_detail else (None, None)
        outcome = outcome if has_detail else None
        if et == "shot":
            row["fga"] += 1
            row["fgm"] += made is True
            row["tpa"] += shot_type == "3pt"
            row["tpm"] += shot_type == "3pt" and made is True
            row["fta"] += shot_type == "freethrow"
            row["ftm"] += shot_type == "freethrow" and made is True
            if rules == COMPAT:
                row["pts"] += 2 * (made is True) + 3 * (shot_type == "three-pointer" and made is True) + (shot_type == "free-throw" and made is True)
            elif made is True:
                row["pts"] += 3 if shot_type == "3pt" else 1 if shot_type == "freethrow" else 2
        for t, key in (("pass", "tp"), ("foul", "f"), ("rebound", "r"), ("block", "b"), ("steal", "s"), ("turnover", "t")):
            row[key] += et == t
        row["sp"] += et == "pass" and outcome == "completed"
    result = set()
    for (pid, gid), r in out.items():
        fga, fgm = (r["fga"] - r["fta"], r["fgm"] - r["ftm"]) if rules == STANDARD else (r["fga"], r["fgm"])
        result.add((pid, gid, fga, fgm, r["tpa"], r["tpm"], r["fta"], r["ftm"], r["tp"], r["sp"], r["f"], r["r"], r["b"], r["s"], r["t"], r["pts"]))
    return result


def _store(spark, events):
    parents = [(i, i, gid, et, None, pid) for i, (pid, gid, et, *_rest) in enumerate(events)]
    ge = spark.createDataFrame(parents, "eventId bigint, timestamp bigint, gameId bigint, eventType string, teamId bigint, playerId bigint")
    shots = spark.createDataFrame(
        [(i, None, e[3], e[4], None, None, None, None) for i, e in enumerate(events) if e[6]],
        "eventId bigint, playerId bigint, shotType string, madeShot boolean, points int, assistPlayerId bigint, shotClock int, shotDistance decimal(5,2)")
    passes = spark.createDataFrame(
        [(i, None, None, None, e[5], None) for i, e in enumerate(events) if e[6]],
        "eventId bigint, playerId bigint, passType string, receiverPlayerId bigint, passOutcome string, passDistance decimal(5,2)")
    empty = spark.createDataFrame([], "eventId bigint, playerId bigint")
    return event_store_from(ge, {"shot_event": shots, "pass_event": passes, **{n: empty for n in (
        "foul_event", "rebound_event", "block_event", "steal_event", "turnover_event")}})


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=0, max_size=40))
def test_box_score_matches_plain_python(spark, events):
    store = _store(spark, events)
    for rules in (COMPAT, STANDARD):
        got = {tuple(r) for r in bs.box_score(store, rules).collect()}
        assert got == plain_box_score(events, rules)
        for r in got:
            _, _, fga, fgm, tpa, tpm, fta, ftm, tp, sp, *_ = r
            assert 0 <= fgm <= fga and 0 <= tpm <= tpa and 0 <= ftm <= fta and 0 <= sp <= tp


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=40), st.integers(min_value=1, max_value=7))
def test_order_and_partitioning_do_not_matter(spark, events, parts):
    store = _store(spark, events)
    shuffled = event_store_from(
        store.game_event.repartition(parts).orderBy("timestamp", ascending=False),
        {n: store.detail(n).repartition(parts) for n in ("shot_event", "pass_event", "foul_event", "rebound_event", "block_event", "steal_event", "turnover_event")})
    a = {tuple(r) for r in bs.box_score(store).collect()}
    b = {tuple(r) for r in bs.box_score(shuffled).collect()}
    assert a == b
