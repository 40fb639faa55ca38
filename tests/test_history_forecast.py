"""Past states of the statistics, forecasts and groups of teammates against plain readings of their rules."""

import datetime
import math
import os

import pytest
from pyspark.sql import functions as F

from courtside.functions.scoring import COMPAT
from courtside.operators import box_score as bs
from courtside.operators import forecast as fc
from courtside.operators.history import statistics_history
from courtside.plans import ingest, team_reports
from tests.helpers import assert_same, rows_of

DAY = datetime.timedelta(days=1)


def test_history_gives_back_every_days_state(spark, data_dir):
    events = ingest.accepted_events(spark, os.path.join(data_dir, "odd")).withColumn("day", F.to_date("kafka_time")).checkpoint()
    history = statistics_history(events).checkpoint()
    days = sorted(r.day for r in events.select("day").distinct().collect())
    for day in {days[0], days[len(days) // 2], days[-1], days[-1] + DAY}:
        valid = history.where((F.col("valid_from") <= day) & (F.coalesce("valid_to", F.lit(day)) >= day)).drop("valid_from", "valid_to")
        assert_same(rows_of(valid), rows_of(bs.box_score_from_wide(events.where(F.col("day") <= day), COMPAT)))
    rows = {}
    for r in history.collect():
        rows.setdefault((r.playerId, r.gameId), []).append(r)
    for own in rows.values():
        own.sort(key=lambda r: r.valid_from)
        assert all(a.valid_to == b.valid_from - DAY and a[4:] != b[4:] for a, b in zip(own, own[1:])) and own[-1].valid_to is None


def _probabilities(frame):
    return {(r.past, r.gameId): r.home_win_probability for r in fc.forecast_home_wins(frame).collect()}


def test_forecast_equals_a_day_by_day_walk(spark):
    rows = [(i % 2 == 0, i, i // 3 * 2, i * 7 % 5, i * 7 % 5 + 1 + i % 3, None if i % 11 == 5 else i * 37 % 41 - 18) for i in range(120)]
    frame = spark.createDataFrame(rows, "past boolean, gameId long, day long, homeTeamId long, awayTeamId long, margin long")
    got = _probabilities(frame)
    for past, game, day, home, away, _ in rows:
        earlier = [r for r in rows if r[2] < day and r[5] is not None]
        won, lost = sum(r[5] > 0 for r in earlier) + 5.5, sum(r[5] < 0 for r in earlier) + 4.5

        def strength(team):
            own = [(0.5 ** ((day - r[2]) / 300), r[5] if r[3] == team else -r[5]) for r in earlier if team in r[3:5]]
            return sum(w * m for w, m in own) / (sum(w for w, _ in own) + 10)

        odds = math.log(won / lost) + 0.15 * (strength(home) - strength(away))
        assert got[past, game] == pytest.approx(1 / (1 + math.exp(-odds)))
    changed = frame.withColumn("margin", F.when(F.col("day") < 40, F.col("margin")).otherwise(-5 * F.col("margin")))
    assert all(_probabilities(changed)[r[:2]] == pytest.approx(got[r[:2]]) for r in rows if r[2] <= 40)


def test_forecasts_beat_the_share_of_home_wins(spark, data_dir):
    store = os.path.join(data_dir, "sf0.1")
    past = spark.read.parquet(f"{store}/past_game.parquet").where("homePoints <> awayPoints")
    chance = team_reports.forecast_game_results(spark, store).where("past").join(past, "gameId").select(
        "home_win_probability", (F.col("homePoints") > F.col("awayPoints")).alias("won")).collect()
    loss = lambda p, won: -math.log(p if won else 1 - p)
    share = sum(r.won for r in chance) / len(chance)
    assert len(chance) > 1000
    assert sum(loss(*r) for r in chance) < 0.95 * sum(loss(share, r.won) for r in chance)
