"""Elo ratings in blocks against a plain game-by-game replay."""

import os

import duckdb
import pytest

from courtside.operators import ratings as rt
from courtside.plans import team_reports

GAME = "gameId bigint, startTime timestamp, location string, homeTeamId bigint, awayTeamId bigint"
SCORES = "gameId bigint, homeTeamId bigint, awayTeamId bigint, home_points bigint, away_points bigint"


def replay(games, teams):
    """Game-by-game Elo replay: games as (gameId, startTime, home, away, home_pts, away_pts)."""
    rating = {t: 1500.0 for t in teams}
    played = {t: 0 for t in teams}
    usable = [g for g in games if g[2] is not None and g[3] is not None and g[2] != g[3]]
    usable.sort(key=lambda g: (g[1] is None, g[1] or 0, g[0]))
    for _, _, h, a, hp, ap in usable:
        sh = 1.0 if hp > ap else 0.0 if hp < ap else 0.5
        rh, ra = rating.setdefault(h, 1500.0), rating.setdefault(a, 1500.0)
        eh = 1 / (1 + 10 ** ((ra - rh) / 400))
        rating[h] = rh + 20 * (sh - eh)
        rating[a] = ra - 20 * (sh - eh)
        played[h] = played.get(h, 0) + 1
        played[a] = played.get(a, 0) + 1
    return {t: (rating[t], played[t]) for t in teams}


def check(rows, expected):
    got = {r.teamId: (r.rating, r.games) for r in rows}
    assert set(got) == set(expected)
    for team, (rating, games) in expected.items():
        assert got[team][1] == games, team
        assert got[team][0] == pytest.approx(rating, abs=1e-9), team


def test_small_schedule(spark):
    from datetime import datetime as dt

    # Made-up schedule with a tie, equal start times, an unknown start time,
    # a missing team, a team playing itself, a team outside the team table
    # and a team (6) without games.
    games = [
        (10, dt(2026, 1, 1), 1, 2, 100, 90),
        (11, dt(2026, 1, 1), 3, 4, 80, 80),
        (12, dt(2026, 1, 2), 2, 3, 70, 95),
        (13, dt(2026, 1, 3), 1, 3, 60, 61),
        (14, None, 4, 1, 100, 50),
        (15, dt(2026, 1, 4), None, 2, 10, 0),
        (16, dt(2026, 1, 5), 5, 5, 10, 0),
        (17, dt(2026, 1, 6), 4, 7, 10, 12),
        (18, dt(2025, 12, 31), 2, 4, 99, 98),
    ]
    teams = [1, 2, 3, 4, 5, 6]
    game = spark.createDataFrame([(g, t, None, h, a) for g, t, h, a, _, _ in games], GAME)
    scores = spark.createDataFrame([(g, h, a, hp, ap) for g, _, h, a, hp, ap in games], SCORES)
    team = spark.createDataFrame([(t,) for t in teams], "teamId bigint")
    rows = rt.elo_ratings(rt.decided_games(scores, game), team, games_per_block=2).collect()
    check(rows, replay(games, teams))


def test_tables_with_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = team_reports.team_elo_ratings(spark, folder).collect()
    scores = {r.gameId: (r.home_points, r.away_points) for r in team_reports.game_final_scores(spark, folder).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    game = con.execute(f"SELECT gameId, startTime, homeTeamId, awayTeamId FROM '{folder}/game.parquet'").fetchall()
    teams = [r[0] for r in con.execute(f"SELECT teamId FROM '{folder}/team.parquet'").fetchall()]
    games = [(g, t, h, a, *scores[g]) for g, t, h, a in game if g in scores]
    check(rows, replay(games, teams))


def test_random_league(spark):
    import random
    from datetime import datetime as dt, timedelta

    # Made-up league: 8 teams, 60 games on 20 days (several games share a start
    # time), scores drawn so that ties occur, and a few unknown start times.
    rnd = random.Random(11)
    teams = list(range(1, 9))
    games = []
    for gid in range(100, 160):
        h, a = rnd.sample(teams, 2)
        start = None if rnd.random() < 0.05 else dt(2026, 1, 1) + timedelta(days=rnd.randrange(20))
        games.append((gid, start, h, a, rnd.randrange(3), rnd.randrange(3)))
    game = spark.createDataFrame([(g, t, None, h, a) for g, t, h, a, _, _ in games], GAME)
    scores = spark.createDataFrame([(g, h, a, hp, ap) for g, _, h, a, hp, ap in games], SCORES)
    team = spark.createDataFrame([(t,) for t in teams], "teamId bigint")
    rows = rt.elo_ratings(rt.decided_games(scores, game), team, games_per_block=3).collect()
    check(rows, replay(games, teams))


def test_seasons_fade_and_average_stays(spark):
    from datetime import datetime as dt

    # Made-up results of three seasons; team 3 sits out the second, team 9 is not in the team table.
    past = [
        (1, 2023, dt(2023, 1, 1), 1, 2, 10, 5), (2, 2023, None, 2, 3, 7, 7), (3, 2024, dt(2024, 1, 1), 2, 1, 3, 9),
        (4, 2024, dt(2024, 1, 2), 1, 2, None, None), (5, 2024, dt(2024, 1, 3), 1, 9, 5, 1), (6, None, dt(2024, 1, 4), 1, 2, 5, 1),
    ]
    past = spark.createDataFrame(past, "gameId long, season int, startTime timestamp, homeTeamId long, awayTeamId long, homePoints long, awayPoints long")
    current = spark.createDataFrame([(7, dt(2026, 1, 1), 3, 1, 1.0)], "gameId long, startTime timestamp, homeTeamId long, awayTeamId long, home_result double")
    seasons = spark.createDataFrame([(7, 2026)], "gameId long, season int")
    team = spark.createDataFrame([(1,), (2,), (3,)], "teamId long")
    rows = rt.elo_by_season(rt.season_games(past, current, seasons, team), team).collect()
    got = {(r.season, r.teamId): (r.start_rating, r.rating, r.games) for r in rows}
    rating, want = {1: 1500.0, 2: 1500.0, 3: 1500.0}, {}
    for season, games in [(2023, [(1, 2, 1), (2, 3, 0.5)]), (2024, [(2, 1, 0)]), (2026, [(3, 1, 1)])]:
        start = dict(rating)
        for h, a, won in games:
            change = 20 * (won - 1 / (1 + 10 ** ((rating[a] - rating[h]) / 400)))
            rating[h], rating[a] = rating[h] + change, rating[a] - change
        for t in rating:
            want[season, t] = (start[t], rating[t], sum(t in g[:2] for g in games))
        rating = {t: 1500 + 0.75 * (r - 1500) for t, r in rating.items()}
    assert got == {k: (pytest.approx(v[0]), pytest.approx(v[1]), v[2]) for k, v in want.items()}
