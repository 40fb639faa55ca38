"""Scoring rules as column expressions.

Two rule sets exist. ``compat`` keeps the formula the player statistics table
has always been filled with: points are twice the made shots, plus 3 per made
shot typed ``three-pointer`` and 1 per made shot typed ``free-throw`` (labels
the producer never sends, so in practice the bonus terms stay 0), and free
throws count as field goals. ``standard`` is
ordinary basketball scoring: 3 per made ``3pt``, 1 per made ``freethrow``, 2 per
any other made shot, with free throws kept out of field goals.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

COMPAT = "compat"
STANDARD = "standard"
RULES = (COMPAT, STANDARD)

# Shot type labels as the producer sends them.
THREE = "3pt"
FREE_THROW = "freethrow"
# Labels the compat points formula tests for.
COMPAT_THREE = "three-pointer"
COMPAT_FREE_THROW = "free-throw"


def check_rules(rules: str) -> str:
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}, got {rules!r}")
    return rules


def is_type(event_type: str, col: str = "eventType") -> Column:
    """Exact, case-sensitive type test; NULL type never matches."""
    return F.coalesce(F.col(col) == F.lit(event_type), F.lit(False))


def is_made(col: str = "madeShot") -> Column:
    """A shot counts as made only when madeShot is true; NULL is a miss."""
    return F.coalesce(F.col(col), F.lit(False))


def shot_type_is(label: str, col: str = "shotType") -> Column:
    return F.coalesce(F.col(col) == F.lit(label), F.lit(False))


def standard_shot_points(shot_type: str = "shotType", made: str = "madeShot") -> Column:
    """Ordinary points of one shot: 3 for a made 3pt, 1 for a made freethrow, 2 for
    any other made shot (including a NULL type), 0 otherwise. Never NULL."""
    return (
        F.when(~is_made(made), F.lit(0))
        .when(shot_type_is(THREE, shot_type), F.lit(3))
        .when(shot_type_is(FREE_THROW, shot_type), F.lit(1))
        .otherwise(F.lit(2))
        .cast("bigint")
    )


def producer_shot_points(shot_type: str = "shotType", made: str = "madeShot") -> Column:
    """The per-shot ``points`` value a producer attaches: 3 for a made 3pt, 2 for
    any other make (a made free throw too), 0 for a miss."""
    return (
        F.when(~is_made(made), F.lit(0))
        .when(shot_type_is(THREE, shot_type), F.lit(3))
        .otherwise(F.lit(2))
    )


def assist_on_make(made: str = "madeShot", assist: str = "assistPlayerId") -> Column:
    """The assisting player only when the shot was made; a miss carries no assist."""
    return F.when(is_made(made), F.col(assist))
