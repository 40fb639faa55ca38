"""Chances of a home win, forecast from the results of earlier days only.

A team's strength is its mean margin of points so far. Old results fade, and a few games of
margin zero are mixed in, so that a new team counts as average. The home team's advantage is the
share of home wins so far. Everything a forecast uses is a running sum over days before the
game's own day (UTC), so no later result can change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Results lose half of their weight in this many days.
HALF_LIFE = 300.0
# Games of margin zero that every team starts with.
PRIOR_GAMES = 10.0
# Home wins and losses counted before the first game.
PRIOR_HOME = (5.5, 4.5)
# How much a point of difference in strength adds to the log odds.
POINT_ODDS = 0.15


def scheduled_games(past: DataFrame, game: DataFrame, final_scores: DataFrame) -> DataFrame:
    """Games of two different teams with a start time, from earlier seasons (``past``) and the current one.

    ``margin`` is the home team's lead at the end, NULL without a recorded result.
    """
    scores = final_scores.select("gameId", (F.col("home_points") - F.col("away_points")).alias("margin"))
    columns = ["past", "gameId", "day", "homeTeamId", "awayTeamId", "margin"]
    day = F.floor(F.unix_seconds("startTime") / 86_400)
    past = past.withColumns({"past": F.lit(True), "day": day, "margin": F.col("homePoints") - F.col("awayPoints")})
    current = game.join(scores, "gameId", "left").withColumns({"past": F.lit(False), "day": day})
    games = past.select(*columns).unionByName(current.select(*columns))
    return games.where("day is not null and homeTeamId <> awayTeamId")


def forecast_home_wins(games: DataFrame) -> DataFrame:
    """(past, gameId, home_win_probability) for every row of ``games`` from :func:`scheduled_games`.

    The windows see one row for each team and day, and one for each day, never single games.
    """
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # A result's weight grows with its day. Divided by the weight of the game's day, it has faded.
    weight = F.pow(F.lit(2.0), F.col("day") / HALF_LIFE)
    known = F.col("margin").isNotNull()
    sides = F.array(
        F.struct(F.col("homeTeamId").alias("team"), F.col("margin").alias("lead")),
        F.struct(F.col("awayTeamId").alias("team"), (-F.col("margin")).alias("lead")),
    )
    days = games.select("day", F.inline(sides)).groupBy("team", "day").agg(F.sum("lead").alias("lead"), F.count("lead").alias("n"))
    team_before = Window.partitionBy("team").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda column: F.coalesce(F.sum(F.coalesce(column, F.lit(0)) * weight).over(team_before) / weight, F.lit(0.0))
    strength = days.select("team", "day", (so_far(F.col("lead")) / (so_far(F.col("n")) + PRIOR_GAMES)).alias("strength"))

    home = games.groupBy("day").agg(F.count_if(known & (F.col("margin") > 0)).alias("won"), F.count_if(known & (F.col("margin") < 0)).alias("lost"))
    total = lambda column, prior: F.coalesce(F.sum(column).over(before), F.lit(0)) + prior
    advantage = home.select("day", F.log(total("won", PRIOR_HOME[0]) / total("lost", PRIOR_HOME[1])).alias("advantage"))

    rows = games.join(advantage, "day")
    for side in ("home", "away"):
        own = strength.select(F.col("team").alias(f"{side}TeamId"), "day", F.col("strength").alias(side))
        rows = rows.join(own, [f"{side}TeamId", "day"])
    odds = F.col("advantage") + POINT_ODDS * (F.col("home") - F.col("away"))
    odds = F.least(F.greatest(odds, F.lit(-20.0)), F.lit(20.0))
    return rows.select("past", "gameId", (1 / (1 + F.exp(-odds))).alias("home_win_probability"))
