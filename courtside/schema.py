"""One registry of event types, their fields, limits and the stored table schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The ten event types a producer may send, exactly as spelled on the wire.
EVENT_TYPES = (
    "shot",
    "pass",
    "foul",
    "rebound",
    "block",
    "steal",
    "turnover",
    "substitution",
    "timeout",
    "jump ball",
)

# Envelope keys every event must carry (null allowed); playerName is optional.
REQUIRED_ENVELOPE = ("timestamp", "gameId", "eventType", "team", "playerId")

# Columns of the wire event after decoding, in wire order, with their stored type.
DISTANCE = DecimalType(5, 2)
WIRE_FIELDS: tuple[tuple[str, DataType], ...] = (
    ("timestamp", LongType()),
    ("gameId", LongType()),
    ("eventType", StringType()),
    ("team", StringType()),
    ("playerId", LongType()),
    ("playerName", StringType()),
    ("shotType", StringType()),
    ("madeShot", BooleanType()),
    ("points", IntegerType()),
    ("assistPlayerId", LongType()),
    ("shotClock", IntegerType()),
    ("shotDistance", DISTANCE),
    ("passType", StringType()),
    ("receiverPlayerId", LongType()),
    ("passOutcome", StringType()),
    ("passDistance", DISTANCE),
    ("foulType", StringType()),
    ("fouledPlayerId", LongType()),
    ("reboundType", StringType()),
    ("blockedPlayerId", LongType()),
    ("stolenFromPlayerId", LongType()),
    ("turnoverType", StringType()),
    ("enteringPlayerId", LongType()),
    ("leavingPlayerId", LongType()),
    ("timeoutType", StringType()),
    ("jumpBallWinner", StringType()),
    ("losingTeam", StringType()),
)
WIRE_TYPES = dict(WIRE_FIELDS)

ENVELOPE_FIELDS = ("timestamp", "gameId", "eventType", "team", "playerId", "playerName")

# Fields each event type adds to the envelope, in wire order.
TYPE_FIELDS: dict[str, tuple[str, ...]] = {
    "shot": ("shotType", "madeShot", "points", "assistPlayerId", "shotClock", "shotDistance"),
    "pass": ("passType", "receiverPlayerId", "passOutcome", "passDistance"),
    "foul": ("foulType", "fouledPlayerId"),
    "rebound": ("reboundType",),
    "block": ("blockedPlayerId",),
    "steal": ("stolenFromPlayerId",),
    "turnover": ("turnoverType",),
    "substitution": ("enteringPlayerId", "leavingPlayerId"),
    "timeout": ("timeoutType",),
    "jump ball": ("jumpBallWinner", "losingTeam"),
}

# Maximum string lengths of the stored subtype columns.
MAX_LENGTH = {
    "shotType": 10,
    "reboundType": 10,
    "timeoutType": 10,
    "passType": 20,
    "passOutcome": 20,
    "foulType": 20,
    "turnoverType": 20,
}

DISTANCE_FIELDS = ("shotDistance", "passDistance")

# Fields holding a player id; each must name a player of the roster when non-null.
PLAYER_REF_FIELDS = (
    "playerId",
    "assistPlayerId",
    "receiverPlayerId",
    "fouledPlayerId",
    "blockedPlayerId",
    "stolenFromPlayerId",
    "enteringPlayerId",
    "leavingPlayerId",
)

# Stored detail tables: name -> (event type, columns after eventId).
DETAIL_TABLES: dict[str, tuple[str, tuple[str, ...]]] = {
    "shot_event": ("shot", ("playerId",) + TYPE_FIELDS["shot"]),
    "pass_event": ("pass", ("playerId",) + TYPE_FIELDS["pass"]),
    "foul_event": ("foul", ("playerId",) + TYPE_FIELDS["foul"]),
    "rebound_event": ("rebound", ("playerId",) + TYPE_FIELDS["rebound"]),
    "block_event": ("block", ("playerId",) + TYPE_FIELDS["block"]),
    "steal_event": ("steal", ("playerId",) + TYPE_FIELDS["steal"]),
    "turnover_event": ("turnover", ("playerId",) + TYPE_FIELDS["turnover"]),
    "substitution_event": ("substitution", TYPE_FIELDS["substitution"]),
    "timeout_event": ("timeout", ("playerId",) + TYPE_FIELDS["timeout"]),
    "jump_ball_event": ("jump ball", TYPE_FIELDS["jump ball"]),
}

# The seven detail tables an analysis reads back from the store.
STORED_DETAIL_TABLES = (
    "shot_event",
    "pass_event",
    "foul_event",
    "rebound_event",
    "block_event",
    "steal_event",
    "turnover_event",
)

GAME_EVENT_COLUMNS = ("eventId", "timestamp", "gameId", "eventType", "teamId", "playerId")


def _detail_type(name: str) -> DataType:
    if name in ("jumpBallWinner", "losingTeam"):
        return LongType()
    return WIRE_TYPES[name]


def detail_schema(table: str) -> StructType:
    """Schema of a stored detail table: eventId and the type's columns."""
    _, cols = DETAIL_TABLES[table]
    return StructType(
        [StructField("eventId", LongType(), False)]
        + [StructField(c, _detail_type(c), True) for c in cols]
    )


GAME_EVENT_SCHEMA = StructType(
    [
        StructField("eventId", LongType(), False),
        StructField("timestamp", LongType(), True),
        StructField("gameId", LongType(), True),
        StructField("eventType", StringType(), True),
        StructField("teamId", LongType(), True),
        StructField("playerId", LongType(), True),
    ]
)

TEAM_SCHEMA = StructType(
    [StructField("teamId", LongType(), False), StructField("teamName", StringType(), True)]
)

PLAYER_SCHEMA = StructType(
    [
        StructField("playerId", LongType(), False),
        StructField("playerName", StringType(), True),
        StructField("teamId", LongType(), True),
    ]
)

GAME_SCHEMA = StructType(
    [
        StructField("gameId", LongType(), False),
        StructField("startTime", TimestampType(), True),
        StructField("location", StringType(), True),
        StructField("homeTeamId", LongType(), True),
        StructField("awayTeamId", LongType(), True),
    ]
)

WIRE_MESSAGE_SCHEMA = StructType(
    [
        StructField("kafka_partition", IntegerType(), False),
        StructField("kafka_offset", LongType(), False),
        StructField("kafka_time", TimestampType(), False),
        StructField("value", BinaryType(), True),
    ]
)

# The sixteen columns of the player statistics table as the analysis job writes it.
COUNTERS = (
    "field_goals_attempted",
    "field_goals_made",
    "three_pointers_attempted",
    "three_pointers_made",
    "free_throws_attempted",
    "free_throws_made",
    "total_passes",
    "successful_passes",
    "fouls",
    "rebounds",
    "blocks",
    "steals",
    "turnovers",
)
BOX_SCORE_COLUMNS = ("playerId", "gameId") + COUNTERS + ("points",)

PERCENTAGE = DecimalType(5, 2)

# The statistics table as it is declared: a row id, the time it was computed for, counters and percentages.
PLAYER_STATISTICS_SCHEMA = StructType(
    [StructField("stat_id", LongType(), False)]
    + [StructField(c, LongType(), True) for c in ("playerId", "gameId")]
    + [StructField("timestamp", TimestampType(), True)]
    + [StructField(c, IntegerType(), True) for c in COUNTERS]
    + [StructField(f"{c}_percentage", PERCENTAGE, True) for c in ("field_goal", "three_point", "free_throw")]
    + [StructField("points", IntegerType(), True)]
    + [StructField(f"{c}_percentage", PERCENTAGE, True) for c in ("effective_field_goal", "true_shooting", "assist")]
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "team": TEAM_SCHEMA,
    "player": PLAYER_SCHEMA,
    "game": GAME_SCHEMA,
    "game_event": GAME_EVENT_SCHEMA,
    "wire_messages": WIRE_MESSAGE_SCHEMA,
    **{t: detail_schema(t) for t in DETAIL_TABLES},
    "player_statistics": PLAYER_STATISTICS_SCHEMA,
}
