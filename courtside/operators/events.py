"""Attach detail rows to their parent events.

Every detail table is keyed by the parent's ``eventId``. Joining a detail to
*all* parents shuffles the whole parent table once per detail; most analyses
only read the detail of the parent's own type, so :func:`attach_own_details`
joins each detail with just the parents of its type and passes the rest through.
Both inputs are shuffled on ``eventId`` only, which spreads evenly however
skewed games or players are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from courtside.schema import DETAIL_TABLES


def attach_own_details(
    parents: DataFrame,
    details: dict[str, DataFrame],
    columns: dict[str, list[str]],
) -> DataFrame:
    """Left-join each detail table to the parents of its own event type.

    ``details`` maps a stored table name (``shot_event``) to its frame and
    ``columns`` maps the same name to the detail columns to keep. Parents of
    other types, or of a NULL type, keep NULL detail columns. The result has one
    row per parent row, since detail keys are unique. Detail rows without a
    parent drop out.
    """
    wanted = [c for name in columns for c in columns[name]]
    types = [DETAIL_TABLES[name][0] for name in columns]
    parts = []
    for name, cols in columns.items():
        event_type = DETAIL_TABLES[name][0]
        detail = details[name].select("eventId", *cols)
        part = parents.where(F.col("eventType") == event_type).join(detail, "eventId", "left")
        parts.append(part)
    rest = parents.where(F.col("eventType").isNull() | ~F.col("eventType").isin(*types))
    parts.append(rest)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(
        *parents.columns, *wanted
    )


def attach_all_details(parents: DataFrame, details: dict[str, DataFrame], drop: tuple[str, ...] = ("playerId",)) -> DataFrame:
    """Left-join every detail table to every parent on ``eventId``.

    Unlike :func:`attach_own_details` a detail row is attached whatever the
    parent's type says. The detail's own copies of ``drop`` columns are removed
    first so parent columns keep their names. All joins share the parent's
    ``eventId`` partitioning, so the parents are shuffled once.
    """
    out = parents
    for name, detail in details.items():
        keep = [c for c in detail.columns if c != "eventId" and c not in drop]
        out = out.join(detail.select("eventId", *keep), "eventId", "left")
    return out


WIDE_EVENT_COLUMNS = (
    "eventId", "timestamp", "gameId", "eventType", "teamId", "playerId",
    "shotType", "madeShot", "points", "assistPlayerId", "shotClock", "shotDistance",
    "passType", "receiverPlayerId", "passOutcome", "passDistance",
    "foulType", "fouledPlayerId", "reboundType", "blockedPlayerId", "stolenFromPlayerId", "turnoverType",
)


def reassemble_wide_events(game_event: DataFrame, details: dict[str, DataFrame]) -> DataFrame:
    """One wide row per parent event with every stored detail attached by eventId."""
    return attach_all_details(game_event, details).select(*WIDE_EVENT_COLUMNS)


def encode_events(wide: DataFrame) -> DataFrame:
    """(eventId, value): each event as a wire JSON object.

    Keys are the envelope (timestamp, gameId, eventType, team, playerId,
    playerName) then the columns of the event's own detail table, always
    present and null when unknown. ``wide`` needs the parent columns, ``team``
    and ``playerName`` (names already resolved) and the detail columns.
    """
    envelope = [F.col(c) for c in ("timestamp", "gameId", "eventType", "team", "playerId", "playerName")]
    options = {"ignoreNullFields": "false"}
    value = None
    for table, (event_type, cols) in DETAIL_TABLES.items():
        if table not in (
            "shot_event", "pass_event", "foul_event", "rebound_event", "block_event", "steal_event", "turnover_event"
        ):
            continue
        own = [F.col(c) for c in cols if c != "playerId"]
        encoded = F.to_json(F.struct(*envelope, *own), options)
        cond = F.col("eventType") == event_type
        value = F.when(cond, encoded) if value is None else value.when(cond, encoded)
    value = value.otherwise(F.to_json(F.struct(*envelope), options))
    return wide.select("eventId", value.alias("value"))


# Reference SQL (DuckDB dialect): every stored event with all details attached.
REASSEMBLE_WIDE_EVENTS_SQL = """
SELECT g.eventId, g.timestamp, g.gameId, g.eventType, g.teamId, g.playerId,
  s.shotType, s.madeShot, s.points, s.assistPlayerId, s.shotClock, s.shotDistance,
  p.passType, p.receiverPlayerId, p.passOutcome, p.passDistance,
  f.foulType, f.fouledPlayerId, r.reboundType, b.blockedPlayerId, st.stolenFromPlayerId, t.turnoverType
FROM game_event g
LEFT JOIN shot_event s ON s.eventId = g.eventId
LEFT JOIN pass_event p ON p.eventId = g.eventId
LEFT JOIN foul_event f ON f.eventId = g.eventId
LEFT JOIN rebound_event r ON r.eventId = g.eventId
LEFT JOIN block_event b ON b.eventId = g.eventId
LEFT JOIN steal_event st ON st.eventId = g.eventId
LEFT JOIN turnover_event t ON t.eventId = g.eventId
"""
