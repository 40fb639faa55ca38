"""Decode, validate and normalize raw topic records.

A record is ``(kafka_partition, kafka_offset, kafka_time, value)`` with a UTF-8
JSON object in ``value``. Everything here is a narrow, per-record projection:
the JSON is parsed once into a VARIANT, each field is read with its JSON type,
and dimension lookups are broadcast joins against small, size-checked tables.
No step shuffles the records, so ingest scales with the number of tasks.

Reasons a record is refused, first that applies:
    malformed           NULL or empty value, invalid UTF-8, not JSON, not an object
    missing_key         an envelope key (timestamp, gameId, eventType, team, playerId) is absent
    unknown_event_type  eventType null or not exactly one of the ten types
    bad_value           an envelope or own-type field of the wrong JSON type, a subtype
                        over its length limit, or a distance of 1000 or more after rounding
    foreign_key         gameId not in game, or a player-id field not in player
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, BooleanType, DecimalType, IntegerType, StructField, StructType, VariantType

from courtside.functions.json_fields import (
    NULL_TAG,
    STRING_TAG,
    fits_type,
    repaired_field,
    type_tag,
    typed_value,
    utf8_text,
)
from courtside.operators.lookup import exists_in, key_set, lookup_id, name_to_id
from courtside.schema import (
    DISTANCE_FIELDS,
    EVENT_TYPES,
    MAX_LENGTH,
    REQUIRED_ENVELOPE,
    TYPE_FIELDS,
    WIRE_FIELDS,
    WIRE_TYPES,
)

POSITION = ("kafka_partition", "kafka_offset")
# Envelope fields whose JSON type is checked; eventType is checked by value.
CHECKED_ENVELOPE = ("timestamp", "gameId", "playerId", "team")
# Own-type fields that name a player, by event type.
OWN_PLAYER_FIELDS = {
    "shot": ("assistPlayerId",),
    "pass": ("receiverPlayerId",),
    "foul": ("fouledPlayerId",),
    "block": ("blockedPlayerId",),
    "steal": ("stolenFromPlayerId",),
    "substitution": ("enteringPlayerId", "leavingPlayerId"),
}
WIRE_NAMES = tuple(name for name, _ in WIRE_FIELDS)
CLOSED = "_end_of_record"
# Every wire field as a VARIANT: the JSON parser keeps each value's JSON type,
# absent keys come out as SQL NULL and JSON nulls as a variant null. The last field
# is set only by the marker that parsing puts behind the record.
RECORD_SCHEMA = StructType(
    [StructField(name, VariantType(), True) for name in WIRE_NAMES] + [StructField(CLOSED, BooleanType(), True)]
)


def event_id(partition: Column, offset: Column) -> Column:
    """Stable event id from the record position: partition * 2^48 + offset + 1.

    Unique for partitions below 2^15 and offsets below 2^48 - 1, identical on
    every rerun and independent of how Spark partitions the input.
    """
    return F.shiftleft(partition.cast("bigint"), 48) + offset.cast("bigint") + F.lit(1)


def unique_records(wire: DataFrame) -> DataFrame:
    """One row per topic position; copies of a record read twice collapse to one."""
    return wire.dropDuplicates(list(POSITION))


def tag_col(name: str) -> str:
    return f"_t_{name}"


def parse_records(wire: DataFrame, repair: bool = False) -> DataFrame:
    """Add ``parsed``, a JSON type tag per wire field, and the typed field values.

    The parse is one ``from_json`` per record into VARIANT fields; the tags (``_t_<field>``)
    keep what ingest needs to tell absent keys (tag NULL), JSON nulls (VOID)
    and wrong JSON types apart. Fields of non-objects are NULL. With ``repair``, event types in
    odd spelling and quoted integers are mended before they are judged.
    """
    # The parser stops after the first value. Inside an array that a marker closes, text behind
    # the object breaks the array or changes its length.
    wrapped = F.concat(F.lit("["), utf8_text("value"), F.lit(f', {{"{CLOSED}": true}}]'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    df = wire.withColumn("_a", F.from_json(wrapped, ArrayType(RECORD_SCHEMA), strict))
    one = (F.size("_a") == 2) & F.get("_a", F.lit(0)).isNotNull() & F.get("_a", F.lit(1))[CLOSED]
    df = df.withColumn("parsed", F.coalesce(one, F.lit(False))).withColumn("_s", F.get("_a", F.lit(0))).drop("_a")
    fields = [F.when(F.col("parsed"), F.col("_s").getField(n)).alias(f"_f_{n}") for n in WIRE_NAMES]
    df = df.select(*[c for c in df.columns if c != "_s"], *fields)
    if repair:
        df = df.withColumns({f"_f_{n}": repaired_field(F.col(f"_f_{n}"), WIRE_TYPES[n], n) for n in WIRE_NAMES})
    tags = [type_tag(F.col(f"_f_{n}")).alias(tag_col(n)) for n in WIRE_NAMES]
    df = df.select("*", *tags)
    values = [
        typed_value(F.col(f"_f_{n}"), F.col(tag_col(n)), WIRE_TYPES[n], n).alias(n) for n in WIRE_NAMES
    ]
    losing = F.col("_f_losingTeam")
    is_array = F.coalesce(F.col(tag_col("losingTeam")).startswith("ARRAY"), F.lit(False))
    as_list = F.try_variant_get(losing, "$", "array<string>")
    winner = F.when(F.col(tag_col("jumpBallWinner")) == STRING_TAG, F.try_variant_get(F.col("_f_jumpBallWinner"), "$", "string"))
    others = F.filter(as_list, lambda x: ~x.eqNullSafe(winner))
    extras = [
        is_array.alias("_losing_is_array"),
        F.when(is_array, F.try_variant_get(losing, "$[0]", "string"))
        .when(F.col(tag_col("losingTeam")) == STRING_TAG, F.try_variant_get(losing, "$", "string"))
        .alias("_losing_first"),
        F.when(is_array, F.try_element_at(others, F.lit(1)))
        .when(F.col(tag_col("losingTeam")) == STRING_TAG, F.try_variant_get(losing, "$", "string"))
        .alias("_losing_other"),
    ]
    return df.select(*[c for c in df.columns if not c.startswith("_f_")], *values, *extras)


def decode(wire: DataFrame) -> DataFrame:
    """One typed row per record: position, ``parsed`` and the 27 wire fields."""
    parsed = parse_records(wire)
    return parsed.select(*POSITION, "parsed", *WIRE_NAMES)


def field_problem(name: str) -> Column:
    """``type``, ``length`` or ``range`` when a present, non-null field fails its
    declared type, length or precision (first failing check), else NULL."""
    tag = F.col(tag_col(name))
    data_type = WIRE_TYPES[name]
    present = tag.isNotNull() & (tag != NULL_TAG)
    wrong_type = ~fits_type(tag, data_type, name)
    if isinstance(data_type, IntegerType):
        wrong_type = wrong_type | F.col(name).isNull()
    problem = F.when(present & wrong_type, F.lit("type"))
    if name in MAX_LENGTH:
        problem = problem.when(present & (F.length(F.col(name)) > MAX_LENGTH[name]), F.lit("length"))
    if isinstance(data_type, DecimalType) or name in DISTANCE_FIELDS:
        problem = problem.when(present & F.col(name).isNull(), F.lit("range"))
    return problem


def has_problem() -> Column:
    """Whether :func:`own_type_problems` would list any, without building the list."""

    def any_of(names) -> Column:
        return reduce(lambda a, b: a | b, [field_problem(name).isNotNull() for name in names])

    own = F.lit(False)
    for event_type, names in TYPE_FIELDS.items():
        own = F.when(F.col("eventType") == event_type, any_of(names)).otherwise(own)
    return any_of(CHECKED_ENVELOPE) | own


def own_type_problems(name_filter=None) -> Column:
    """Array of (field, problem) for checked envelope fields and the fields of
    the record's own event type, problems only."""
    structs = []
    for name in CHECKED_ENVELOPE:
        structs.append(F.struct(F.lit(name).alias("field"), field_problem(name).alias("problem")))
    for event_type, names in TYPE_FIELDS.items():
        for name in names:
            problem = F.when(F.col("eventType") == event_type, field_problem(name))
            structs.append(F.struct(F.lit(name).alias("field"), problem.alias("problem")))
    return F.filter(F.array(*structs), lambda s: s["problem"].isNotNull())


def _own_player_slot(i: int) -> Column:
    """The i-th own-type player-id field of the record's type (0-based), or NULL."""
    expr = None
    for event_type, names in OWN_PLAYER_FIELDS.items():
        if len(names) > i:
            cond = F.col("eventType") == event_type
            expr = F.when(cond, F.col(names[i])) if expr is None else expr.when(cond, F.col(names[i]))
    return expr


def validate(records: DataFrame, team: DataFrame, player: DataFrame, game: DataFrame, repair: bool = False) -> DataFrame:
    """Parse records and add ``reason`` (NULL when accepted), ``eventId`` and ``teamId``.

    Reference checks are left joins against distinct key sets of ``game`` and
    ``player`` (broadcast when small); a record has at most three player ids
    to check (the envelope's and up to two of its own type).
    """
    df = parse_records(records, repair)
    missing = reduce(lambda a, b: a | b, [F.col(tag_col(k)).isNull() for k in REQUIRED_ENVELOPE])
    known_type = F.coalesce(F.col("eventType").isin(*EVENT_TYPES), F.lit(False))
    # What the record alone shows is settled first, so that the joins don't carry the type tags.
    fault = (
        F.when(~F.col("parsed"), F.lit("malformed"))
        .when(missing, F.lit("missing_key"))
        .when(~known_type, F.lit("unknown_event_type"))
        .when(has_problem(), F.lit("bad_value"))
    )
    df = df.withColumns({"_fault": fault, "_slot1": _own_player_slot(0), "_slot2": _own_player_slot(1)})
    df = df.drop(*[tag_col(name) for name in WIRE_NAMES])
    games = key_set(game, "gameId", "_game_key", "_game_found")
    df = exists_in(df, F.col("gameId"), games, "_game_key", "_game_found")
    for i, col in enumerate(("playerId", "_slot1", "_slot2")):
        players = key_set(player, "playerId", f"_player_key{i}", f"_player_found{i}")
        df = exists_in(df, F.col(col), players, f"_player_key{i}", f"_player_found{i}")
    dangling = (F.col("gameId").isNotNull() & ~F.col("_game_found")) | reduce(
        lambda a, b: a | b,
        [F.col(c).isNotNull() & ~F.col(f"_player_found{i}") for i, c in enumerate(("playerId", "_slot1", "_slot2"))],
    )
    reason = F.coalesce(F.col("_fault"), F.when(dangling, F.lit("foreign_key")))
    df = df.withColumn("reason", reason).withColumn("eventId", event_id(F.col("kafka_partition"), F.col("kafka_offset")))
    names = name_to_id(team, "teamName", "teamId", "_team_name", "_team_id")
    df = lookup_id(df, F.col("team"), names, "_team_name", "_team_id", "teamId")
    helper = [c for c in df.columns if c.startswith("_player_found") or c in ("_fault", "_game_found", "_slot1", "_slot2")]
    return df.drop(*helper)


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull())


def rejects(validated: DataFrame) -> DataFrame:
    """The quarantine table: position, original value and the first failing reason."""
    return validated.where(F.col("reason").isNotNull()).select(*POSITION, "value", "reason")


def game_events(events: DataFrame) -> DataFrame:
    """Parent rows of accepted events."""
    return events.select(
        "eventId",
        "timestamp",
        "gameId",
        "eventType",
        F.col("teamId").cast("bigint").alias("teamId"),
        "playerId",
    )


def details_of(events: DataFrame, event_type: str, columns) -> DataFrame:
    return events.where(F.col("eventType") == event_type).select("eventId", *columns)


def shot_details(events: DataFrame) -> DataFrame:
    return details_of(events, "shot", ["playerId", *TYPE_FIELDS["shot"]])


def pass_details(events: DataFrame) -> DataFrame:
    return details_of(events, "pass", ["playerId", *TYPE_FIELDS["pass"]])


def foul_details(events: DataFrame) -> DataFrame:
    return details_of(events, "foul", ["playerId", *TYPE_FIELDS["foul"]])


def rebound_details(events: DataFrame) -> DataFrame:
    return details_of(events, "rebound", ["playerId", *TYPE_FIELDS["rebound"]])


def block_details(events: DataFrame) -> DataFrame:
    return details_of(events, "block", ["playerId", *TYPE_FIELDS["block"]])


def steal_details(events: DataFrame) -> DataFrame:
    return details_of(events, "steal", ["playerId", *TYPE_FIELDS["steal"]])


def turnover_details(events: DataFrame) -> DataFrame:
    return details_of(events, "turnover", ["playerId", *TYPE_FIELDS["turnover"]])


def timeout_details(events: DataFrame) -> DataFrame:
    return details_of(events, "timeout", ["playerId", *TYPE_FIELDS["timeout"]])


def substitution_details(events: DataFrame) -> DataFrame:
    """Substitutions carry no acting player of their own: entering and leaving only."""
    return details_of(events, "substitution", list(TYPE_FIELDS["substitution"]))


SUBTYPE = {"foul": "foulType", "rebound": "reboundType", "turnover": "turnoverType", "timeout": "timeoutType"}
OTHER_PLAYER = {"foul": "fouledPlayerId", "block": "blockedPlayerId", "steal": "stolenFromPlayerId"}
SIMPLE_TYPES = ("foul", "rebound", "block", "steal", "turnover", "timeout")


def simple_details(events: DataFrame) -> DataFrame:
    """Foul, rebound, block, steal, turnover and timeout details in one typed view:
    ``subtype`` is the type's kind column, ``otherPlayerId`` the player acted upon."""

    def pick(mapping: dict[str, str]) -> Column:
        expr = None
        for event_type, column in mapping.items():
            cond = F.col("eventType") == event_type
            expr = F.when(cond, F.col(column)) if expr is None else expr.when(cond, F.col(column))
        return expr

    return events.where(F.col("eventType").isin(*SIMPLE_TYPES)).select(
        "eventId",
        "eventType",
        "playerId",
        pick(SUBTYPE).cast("string").alias("subtype"),
        pick(OTHER_PLAYER).cast("bigint").alias("otherPlayerId"),
    )


def jump_ball_details(events: DataFrame, team: DataFrame, rule: str = "compat") -> DataFrame:
    """Jump balls with team ids for winner and loser.

    Under ``compat`` a list of losers yields its first element, as the store
    has always recorded it, so a home-team win names the home team as loser too.
    Under ``standard`` the first listed team other than the winner is the loser.
    """
    loser = "_losing_first" if rule == "compat" else "_losing_other"
    jumps = events.where(F.col("eventType") == "jump ball")
    names = name_to_id(team, "teamName", "teamId", "_team_name", "_team_id")
    jumps = lookup_id(jumps, F.col("jumpBallWinner"), names, "_team_name", "_team_id", "_winner_id")
    jumps = lookup_id(jumps, F.col(loser), names, "_team_name", "_team_id", "_loser_id")
    return jumps.select(
        "eventId",
        F.col("_winner_id").cast("bigint").alias("jumpBallWinner"),
        F.col("_loser_id").cast("bigint").alias("losingTeam"),
    )


def jump_ball_outcomes(events: DataFrame, team: DataFrame) -> DataFrame:
    """Each jump ball resolved under both rules, with whether the home team won
    (the producer sends a list of both teams as loser in that case)."""
    jumps = events.where(F.col("eventType") == "jump ball")
    names = name_to_id(team, "teamName", "teamId", "_team_name", "_team_id")
    jumps = lookup_id(jumps, F.col("jumpBallWinner"), names, "_team_name", "_team_id", "_winner_id")
    jumps = lookup_id(jumps, F.col("_losing_first"), names, "_team_name", "_team_id", "_compat_id")
    jumps = lookup_id(jumps, F.col("_losing_other"), names, "_team_name", "_team_id", "_standard_id")
    return jumps.select(
        "eventId",
        "gameId",
        F.col("_winner_id").cast("bigint").alias("winner_team_id"),
        F.col("_compat_id").cast("bigint").alias("loser_compat"),
        F.col("_standard_id").cast("bigint").alias("loser_standard"),
        F.col("_losing_is_array").alias("home_won"),
    )


def column_type_problems(records: DataFrame) -> DataFrame:
    """Every present, non-null field of a known-type event object that fails its
    declared type, length or precision: one row per (record, field)."""
    df = parse_records(records).where(F.col("parsed") & F.coalesce(F.col("eventType").isin(*EVENT_TYPES), F.lit(False)))
    return df.select(*POSITION, F.explode(own_type_problems()).alias("p")).select(
        *POSITION, F.col("p.field").alias("field"), F.col("p.problem").alias("problem")
    )
