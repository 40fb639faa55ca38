"""Column functions on small made-up rows, including odd values."""

from decimal import Decimal

from pyspark.sql import functions as F
from courtside.functions.scoring import assist_on_make, producer_shot_points, standard_shot_points
from courtside.functions.values import epoch_millis, first_or_scalar, round_distance
from courtside.sources.tables import create_tables, read_table


def test_shot_points_rules(spark):
    rows = [("3pt", True), ("3pt", False), ("freethrow", True), ("2pt", True), (None, True), ("three-pointer", True), ("2pt", None)]
    df = spark.createDataFrame(rows, "shotType string, madeShot boolean")
    got = [(r.s, r.p) for r in df.select(standard_shot_points().alias("s"), producer_shot_points().alias("p")).collect()]
    assert got == [(3, 3), (0, 0), (1, 2), (2, 2), (2, 2), (2, 2), (0, 0)]


def test_assist_and_values(spark):
    df = spark.createDataFrame([(True, 7, 12.345, '["A","B"]'), (False, 7, 999.995, "A"), (None, 7, -0.005, None)],
                               "madeShot boolean, assistPlayerId bigint, d double, t string")
    rows = df.select(assist_on_make().alias("a"), round_distance(F.col("d")).alias("r"), first_or_scalar(F.col("t")).alias("f")).collect()
    assert [r.a for r in rows] == [7, None, None]
    assert [r.r for r in rows] == [Decimal("12.35"), None, Decimal("-0.01")]
    assert [r.f for r in rows] == ["A", "A", None]
    ts = spark.sql("SELECT TIMESTAMP'1970-01-01 00:00:01.5 UTC' AS t").select(epoch_millis(F.col("t")).alias("ms")).first()
    assert ts.ms == 1500


def test_create_tables(spark, tmp_path):
    store = str(tmp_path / "store")
    made = create_tables(spark, store, ["game_event", "shot_event", "jump_ball_event"])
    assert set(made) == {"game_event", "shot_event", "jump_ball_event"}
    assert read_table(spark, store, "shot_event").schema["shotDistance"].dataType.simpleString() == "decimal(5,2)"
    assert read_table(spark, store, "jump_ball_event").schema["losingTeam"].dataType.simpleString() == "bigint"
