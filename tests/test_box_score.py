"""Box score and leaders: a hand-built golden game set and the reference SQL."""

import os

import pytest

from courtside.functions.scoring import COMPAT, STANDARD
from courtside.operators import box_score as bs
from courtside.plans import player_reports
from courtside.sources.tables import event_store_from
from tests.helpers import assert_same, duck_rows, rows_of

# Golden events: (eventId, timestamp, gameId, eventType, teamId, playerId) and
# shot details (eventId, shotType, madeShot, points) / pass details (eventId, outcome).
PARENTS = [
    (1, 1000, 1, "shot", 1, 1),
    (2, 2000, 1, "shot", 1, 1),
    (3, 3000, 1, "shot", 1, 1),
    (4, 4000, 1, "shot", 1, 2),
    (5, 4000, 1, "shot", 1, 2),
    (6, 6000, 1, "shot", 2, 2),
    (7, 7000, 1, "timeout", 1, 3),
    (8, 8000, 1, "pass", 2, 4),
    (9, 9000, 1, "pass", 2, 4),
    (10, 10000, 1, "foul", 2, 4),
    (11, 11000, 1, "rebound", 2, 4),
    (12, 12000, 1, "block", 2, 4),
    (13, 13000, 1, "steal", 2, 4),
    (14, 500, 1, "turnover", 2, 4),
    (15, 15000, 2, "shot", 1, 1),
    (16, 16000, 2, "shot", 2, 4),
    (17, 17000, 2, "shot", 2, 4),
    (18, 18000, 2, "shot", 2, 5),
    (19, 19000, 3, "substitution", None, 5),
    (20, 20000, 3, "jump ball", 2, 6),
    (21, 21000, 3, "jump ball", 2, 6),
]
SHOTS = [
    (1, "3pt", True), (2, "3pt", True), (3, "3pt", False), (4, "freethrow", True), (5, "freethrow", True),
    (6, "freethrow", True), (15, "2pt", True), (16, "2pt", True), (17, "freethrow", False), (18, None, None),
]
PASSES = [(8, "completed"), (9, "intercepted")]

# gameId, playerId, 13 compat counters, compat points, standard points.
EXPECTED = [
    (1, 1, 3, 2, 3, 2, 0, 0, 0, 0, 0, 0, 0, 0, 0, 4, 6),
    (1, 2, 3, 3, 0, 0, 3, 3, 0, 0, 0, 0, 0, 0, 0, 6, 3),
    (1, 3, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    (1, 4, 0, 0, 0, 0, 0, 0, 2, 1, 1, 1, 1, 1, 1, 0, 0),
    (2, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 2, 2),
    (2, 4, 2, 1, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 2, 2),
    (2, 5, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    (3, 5, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    (3, 6, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
]


@pytest.fixture(scope="module")
def golden(spark):
    ge = spark.createDataFrame(
        PARENTS, "eventId bigint, timestamp bigint, gameId bigint, eventType string, teamId bigint, playerId bigint"
    )
    shots = spark.createDataFrame(
        [(e, None, t, m, None, None, None, None) for e, t, m in SHOTS],
        "eventId bigint, playerId bigint, shotType string, madeShot boolean, points int, assistPlayerId bigint, "
        "shotClock int, shotDistance decimal(5,2)",
    )
    passes = spark.createDataFrame(
        [(e, None, None, None, o, None) for e, o in PASSES],
        "eventId bigint, playerId bigint, passType string, receiverPlayerId bigint, passOutcome string, passDistance decimal(5,2)",
    )
    empty = {
        name: spark.createDataFrame([], "eventId bigint, playerId bigint")
        for name in ("foul_event", "rebound_event", "block_event", "steal_event", "turnover_event")
    }
    # A detail row without a parent is ignored.
    orphan = spark.createDataFrame([(99, None, "3pt", True, 3, None, None, None)], shots.schema)
    return event_store_from(ge, {"shot_event": shots.unionByName(orphan), "pass_event": passes, **empty})


def _expected(rules):
    out = []
    for g, p, *counts, compat_pts, std_pts in EXPECTED:
        counts = list(counts)
        if rules == STANDARD:
            counts[0] -= counts[4]
            counts[1] -= counts[5]
        out.append((p, g, *counts, compat_pts if rules == COMPAT else std_pts))
    return sorted(out)


@pytest.mark.parametrize("rules", [COMPAT, STANDARD])
def test_golden_box_score(golden, rules):
    got = sorted(tuple(r) for r in bs.box_score(golden, rules).collect())
    assert got == _expected(rules)


def test_golden_leaders(golden):
    compat = {(r.gameId, r.playerId) for r in bs.best_player_per_game(bs.box_score(golden, COMPAT)).collect()}
    standard = {(r.gameId, r.playerId) for r in bs.best_player_per_game(bs.box_score(golden, STANDARD)).collect()}
    assert compat == {(1, 2), (2, 1), (2, 4), (3, 5), (3, 6)}
    assert standard == {(1, 1), (2, 1), (2, 4), (3, 5), (3, 6)}
    diff = bs.leader_rule_differences(bs.box_score(golden, COMPAT), bs.box_score(golden, STANDARD)).collect()
    assert [(r.gameId, r.compat_leaders, r.standard_leaders, r.compat_points, r.standard_points) for r in diff] == [
        (1, [2], [1], 6, 6)
    ]


def test_box_score_plan_has_no_python_and_one_aggregate(golden):
    plan = bs.box_score(golden, COMPAT)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("HashAggregate") <= 2


@pytest.mark.parametrize(
    "query,sql",
    [
        (player_reports.box_score, bs.BOX_SCORE_SQL),
        (player_reports.box_score_standard, bs.BOX_SCORE_STANDARD_SQL),
        (player_reports.best_player_per_game, bs.BEST_PLAYER_PER_GAME_SQL),
        (player_reports.best_player_standard, bs.BEST_PLAYER_STANDARD_SQL),
        (player_reports.leaders_preview, bs.LEADERS_PREVIEW_SQL),
    ],
)
def test_matches_reference_sql(spark, duck, data_dir, query, sql):
    got = rows_of(query(spark, os.path.join(data_dir, "sf0.01")))
    assert_same(got, duck_rows(duck, sql))


def test_player_statistics_job_writes_and_reports(spark, data_dir, tmp_path, capsys):
    out = str(tmp_path / "stats")
    written = player_reports.player_statistics_job(spark, os.path.join(data_dir, "sf0.001"), out)
    assert written.columns[:2] == ["playerId", "gameId"] and len(written.columns) == 16
    assert "Best player in each game" in capsys.readouterr().out
    first = written.count()
    again = player_reports.player_statistics_job(spark, os.path.join(data_dir, "sf0.001"), out, show=False)
    assert again.count() == first
