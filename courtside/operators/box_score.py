"""Per-player, per-game box scores and the leaders derived from them.

A player gets a row for every (playerId, gameId) pair found on a parent event,
NULLs included as group values, so even a lone timeout yields a row of zeros.
Only the envelope's player is credited. All thirteen counters and ``points``
come out of a single hash aggregate: Spark combines partial counts on the map
side, so only (player, game) partials are shuffled, never raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from courtside.functions.scoring import (
    COMPAT,
    COMPAT_FREE_THROW,
    COMPAT_THREE,
    FREE_THROW,
    STANDARD,
    THREE,
    check_rules,
    is_made,
    is_type,
    shot_type_is,
    standard_shot_points,
)
from courtside.operators.events import attach_own_details
from courtside.schema import BOX_SCORE_COLUMNS, COUNTERS
from courtside.sources.tables import EventStore

# Detail columns the box score reads.
BOX_SCORE_DETAIL_COLUMNS = {
    "shot_event": ["shotType", "madeShot"],
    "pass_event": ["passOutcome"],
}


def box_score_input(store: EventStore) -> DataFrame:
    """Parent events with the shot and pass columns the box score counts.

    Parents of other types skip the join entirely (see ``attach_own_details``).
    """
    parents = store.game_event.select("eventId", "playerId", "gameId", "eventType")
    return attach_own_details(parents, store.details(), BOX_SCORE_DETAIL_COLUMNS)


def box_score_measures(rules: str = COMPAT) -> list[Column]:
    """The thirteen counters and points as aggregate expressions over wide events."""
    check_rules(rules)
    shot = is_type("shot")
    made = shot & is_made()
    three = shot & shot_type_is(THREE)
    free = shot & shot_type_is(FREE_THROW)
    fga = F.count_if(shot)
    fgm = F.count_if(made)
    fta = F.count_if(free)
    ftm = F.count_if(free & is_made())
    if rules == STANDARD:
        fga = fga - fta
        fgm = fgm - ftm
        points = F.sum(F.when(shot, standard_shot_points()).otherwise(F.lit(0)))
    else:
        points = (
            2 * F.count_if(made)
            + 3 * F.count_if(made & shot_type_is(COMPAT_THREE))
            + F.count_if(made & shot_type_is(COMPAT_FREE_THROW))
        )
    measures = {
        "field_goals_attempted": fga,
        "field_goals_made": fgm,
        "three_pointers_attempted": F.count_if(three),
        "three_pointers_made": F.count_if(three & is_made()),
        "free_throws_attempted": fta,
        "free_throws_made": ftm,
        "total_passes": F.count_if(is_type("pass")),
        "successful_passes": F.count_if(is_type("pass") & F.coalesce(F.col("passOutcome") == "completed", F.lit(False))),
        "fouls": F.count_if(is_type("foul")),
        "rebounds": F.count_if(is_type("rebound")),
        "blocks": F.count_if(is_type("block")),
        "steals": F.count_if(is_type("steal")),
        "turnovers": F.count_if(is_type("turnover")),
        "points": F.coalesce(points, F.lit(0)),
    }
    return [measures[name].cast("bigint").alias(name) for name in COUNTERS + ("points",)]


def box_score_from_wide(wide: DataFrame, rules: str = COMPAT) -> DataFrame:
    """Box score over wide events (parent columns plus shotType, madeShot, passOutcome)."""
    return (
        wide.groupBy(F.col("playerId").cast("bigint").alias("playerId"), F.col("gameId").cast("bigint").alias("gameId"))
        .agg(*box_score_measures(rules))
        .select(*BOX_SCORE_COLUMNS)
    )


def box_score(store: EventStore, rules: str = COMPAT) -> DataFrame:
    """Box score per (playerId, gameId) of the stored events under ``rules``."""
    return box_score_from_wide(box_score_input(store), rules)


def top_rows_per_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows whose ``value`` equals the highest of their ``group``, all ties kept.

    ``rank() == 1`` keeps ties like a max-equality filter does, and lets Spark
    plan a per-partition group limit before the shuffle. A NULL group is a
    group of its own. Rows per group are bounded by the players in one game.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def best_player_per_game(box: DataFrame) -> DataFrame:
    """Each game's top scorer or scorers, all ties kept, columns of the box score."""
    return top_rows_per_group(box, "gameId", "points").select(*BOX_SCORE_COLUMNS)


def leaders_preview(leaders: DataFrame, n: int = 20) -> DataFrame:
    """A stable preview of the first ``n`` leaders by gameId, then playerId (NULLs first)."""
    return leaders.orderBy(F.col("gameId").asc_nulls_first(), F.col("playerId").asc_nulls_first()).limit(n)


def leader_rule_differences(compat_box: DataFrame, standard_box: DataFrame) -> DataFrame:
    """Games whose leaders differ between the compat and the standard scoring rules.

    Both leader sets are small per game (bounded by the players of a game), so
    ``collect_list`` within a game is safe.
    """

    def leader_sets(box: DataFrame, prefix: str) -> DataFrame:
        leaders = best_player_per_game(box)
        return leaders.groupBy("gameId").agg(
            F.array_sort(F.collect_list("playerId")).alias(f"{prefix}_ids"),
            F.max(F.when(F.col("playerId").isNull(), F.lit(1)).otherwise(F.lit(0))).alias(f"{prefix}_has_null"),
            F.max("points").alias(f"{prefix}_points"),
        )

    def with_null_last(ids: str, has_null: str) -> Column:
        return F.when(F.col(has_null) == 1, F.concat(F.col(ids), F.array(F.lit(None).cast("bigint")))).otherwise(F.col(ids))

    c = leader_sets(compat_box, "compat")
    s = leader_sets(standard_box, "standard")
    joined = c.join(s, c.gameId.eqNullSafe(s.gameId), "full").select(
        F.coalesce(c.gameId, s.gameId).alias("gameId"),
        with_null_last("compat_ids", "compat_has_null").alias("compat_leaders"),
        with_null_last("standard_ids", "standard_has_null").alias("standard_leaders"),
        F.col("compat_points").cast("bigint").alias("compat_points"),
        F.col("standard_points").cast("bigint").alias("standard_points"),
    )
    differs = ~F.coalesce(F.col("compat_leaders") == F.col("standard_leaders"), F.lit(False))
    return joined.where(differs)


# Reference SQL (DuckDB dialect) over the stored tables registered as views.
# Box score under the compat rules.
BOX_SCORE_SQL = """
SELECT g.playerId, g.gameId,
  CAST(sum(CASE WHEN g.eventType = 'shot' THEN 1 ELSE 0 END) AS BIGINT) AS field_goals_attempted,
  CAST(sum(CASE WHEN g.eventType = 'shot' AND s.madeShot THEN 1 ELSE 0 END) AS BIGINT) AS field_goals_made,
  CAST(sum(CASE WHEN g.eventType = 'shot' AND s.shotType = '3pt' THEN 1 ELSE 0 END) AS BIGINT) AS three_pointers_attempted,
  CAST(sum(CASE WHEN g.eventType = 'shot' AND s.shotType = '3pt' AND s.madeShot THEN 1 ELSE 0 END) AS BIGINT) AS three_pointers_made,
  CAST(sum(CASE WHEN g.eventType = 'shot' AND s.shotType = 'freethrow' THEN 1 ELSE 0 END) AS BIGINT) AS free_throws_attempted,
  CAST(sum(CASE WHEN g.eventType = 'shot' AND s.shotType = 'freethrow' AND s.madeShot THEN 1 ELSE 0 END) AS BIGINT) AS free_throws_made,
  CAST(sum(CASE WHEN g.eventType = 'pass' THEN 1 ELSE 0 END) AS BIGINT) AS total_passes,
  CAST(sum(CASE WHEN g.eventType = 'pass' AND p.passOutcome = 'completed' THEN 1 ELSE 0 END) AS BIGINT) AS successful_passes,
  CAST(sum(CASE WHEN g.eventType = 'foul' THEN 1 ELSE 0 END) AS BIGINT) AS fouls,
  CAST(sum(CASE WHEN g.eventType = 'rebound' THEN 1 ELSE 0 END) AS BIGINT) AS rebounds,
  CAST(sum(CASE WHEN g.eventType = 'block' THEN 1 ELSE 0 END) AS BIGINT) AS blocks,
  CAST(sum(CASE WHEN g.eventType = 'steal' THEN 1 ELSE 0 END) AS BIGINT) AS steals,
  CAST(sum(CASE WHEN g.eventType = 'turnover' THEN 1 ELSE 0 END) AS BIGINT) AS turnovers,
  CAST(2 * sum(CASE WHEN g.eventType = 'shot' AND s.madeShot THEN 1 ELSE 0 END)
     + 3 * sum(CASE WHEN g.eventType = 'shot' AND s.shotType = 'three-pointer' AND s.madeShot THEN 1 ELSE 0 END)
     + sum(CASE WHEN g.eventType = 'shot' AND s.shotType = 'free-throw' AND s.madeShot THEN 1 ELSE 0 END) AS BIGINT) AS points
FROM game_event g
LEFT JOIN shot_event s ON s.eventId = g.eventId
LEFT JOIN pass_event p ON p.eventId = g.eventId
GROUP BY g.playerId, g.gameId
"""

# Box score under ordinary scoring.
BOX_SCORE_STANDARD_SQL = """
WITH c AS (
  SELECT g.playerId, g.gameId,
    sum(CASE WHEN g.eventType = 'shot' THEN 1 ELSE 0 END) AS shots,
    sum(CASE WHEN g.eventType = 'shot' AND s.madeShot THEN 1 ELSE 0 END) AS makes,
    sum(CASE WHEN g.eventType = 'shot' AND s.shotType = '3pt' THEN 1 ELSE 0 END) AS tpa,
    sum(CASE WHEN g.eventType = 'shot' AND s.shotType = '3pt' AND s.madeShot THEN 1 ELSE 0 END) AS tpm,
    sum(CASE WHEN g.eventType = 'shot' AND s.shotType = 'freethrow' THEN 1 ELSE 0 END) AS fta,
    sum(CASE WHEN g.eventType = 'shot' AND s.shotType = 'freethrow' AND s.madeShot THEN 1 ELSE 0 END) AS ftm,
    sum(CASE WHEN g.eventType = 'pass' THEN 1 ELSE 0 END) AS passes,
    sum(CASE WHEN g.eventType = 'pass' AND p.passOutcome = 'completed' THEN 1 ELSE 0 END) AS completed,
    sum(CASE WHEN g.eventType = 'foul' THEN 1 ELSE 0 END) AS fouls,
    sum(CASE WHEN g.eventType = 'rebound' THEN 1 ELSE 0 END) AS rebounds,
    sum(CASE WHEN g.eventType = 'block' THEN 1 ELSE 0 END) AS blocks,
    sum(CASE WHEN g.eventType = 'steal' THEN 1 ELSE 0 END) AS steals,
    sum(CASE WHEN g.eventType = 'turnover' THEN 1 ELSE 0 END) AS turnovers,
    sum(CASE WHEN g.eventType = 'shot' AND s.madeShot THEN
          CASE WHEN s.shotType = '3pt' THEN 3 WHEN s.shotType = 'freethrow' THEN 1 ELSE 2 END
        ELSE 0 END) AS points
  FROM game_event g
  LEFT JOIN shot_event s ON s.eventId = g.eventId
  LEFT JOIN pass_event p ON p.eventId = g.eventId
  GROUP BY g.playerId, g.gameId
)
SELECT playerId, gameId,
  CAST(shots - fta AS BIGINT) AS field_goals_attempted,
  CAST(makes - ftm AS BIGINT) AS field_goals_made,
  CAST(tpa AS BIGINT) AS three_pointers_attempted,
  CAST(tpm AS BIGINT) AS three_pointers_made,
  CAST(fta AS BIGINT) AS free_throws_attempted,
  CAST(ftm AS BIGINT) AS free_throws_made,
  CAST(passes AS BIGINT) AS total_passes,
  CAST(completed AS BIGINT) AS successful_passes,
  CAST(fouls AS BIGINT) AS fouls,
  CAST(rebounds AS BIGINT) AS rebounds,
  CAST(blocks AS BIGINT) AS blocks,
  CAST(steals AS BIGINT) AS steals,
  CAST(turnovers AS BIGINT) AS turnovers,
  CAST(points AS BIGINT) AS points
FROM c
"""


def _leaders_sql(box_sql: str) -> str:
    return f"""
WITH b AS ({box_sql})
SELECT * FROM b
WHERE points = (SELECT max(b2.points) FROM b b2 WHERE b2.gameId IS NOT DISTINCT FROM b.gameId)
"""


# Each game's top scorers under the compat rules, ties kept.
BEST_PLAYER_PER_GAME_SQL = _leaders_sql(BOX_SCORE_SQL)

# Each game's top scorers under ordinary scoring, ties kept.
BEST_PLAYER_STANDARD_SQL = _leaders_sql(BOX_SCORE_STANDARD_SQL)

# The first twenty compat leaders by gameId, then playerId, NULLs first.
LEADERS_PREVIEW_SQL = f"""
SELECT * FROM ({BEST_PLAYER_PER_GAME_SQL}) l
ORDER BY gameId ASC NULLS FIRST, playerId ASC NULLS FIRST
LIMIT 20
"""
