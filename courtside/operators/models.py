"""Learned views: shot make probability, playing styles, home win probability.

All three train with distributed aggregations or Spark ML estimators and score
with plain column expressions or ``transform``; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from courtside.functions.scoring import FREE_THROW, THREE, is_made, is_type, shot_type_is
from courtside.operators.lookup import bounded_broadcast

# Prior strength (pseudo-shots) of each level of the shot-make table.
SMOOTHING = 20.0
DISTANCE_BAND_FT = 2
CLOCK_BAND_S = 4


def _levels() -> list[dict[str, Column]]:
    """The features of each level of the table by name, coarsest level first."""
    features = {
        "_type": F.col("shotType"),
        "_band": F.floor(F.col("shotDistance") / DISTANCE_BAND_FT).cast("int"),
        "_clock": F.floor(F.col("shotClock") / CLOCK_BAND_S).cast("int"),
    }
    return [dict(list(features.items())[:n]) for n in (1, 2, 3)]


def shot_make_model(shots: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Make probability of every shot from a hierarchically smoothed rate table.

    Training rows have a label and all three features. The table holds make
    rates by shot type, then type and two-foot band, then type, band and
    four-second clock band; each level shrinks toward its parent with
    ``smoothing`` pseudo-shots. Tables are small aggregates, broadcast after a
    size check; shots with missing features fall back to the deepest level
    they have (the global rate when the type is missing).
    """
    label = F.col("madeShot").cast("double")
    train = shots.where(
        F.col("madeShot").isNotNull() & F.col("shotType").isNotNull() & F.col("shotDistance").isNotNull() & F.col("shotClock").isNotNull()
    )
    base = train.agg(F.avg(label).alias("p")).first()["p"]
    base = 0.5 if base is None else float(base)
    scored = shots.withColumn("_p0", F.lit(base))
    parent = "_p0"
    for i, level in enumerate(_levels(), start=1):
        names, keys = list(level), [value.alias(name) for name, value in level.items()]
        table = train.select(*keys, label.alias("_y")).groupBy(*names).agg(F.sum("_y").alias(f"_m{i}"), F.count(F.lit(1)).alias(f"_n{i}"))
        scored = scored.select("*", *keys).join(bounded_broadcast(table), names, "left").drop(*names)
        prior = F.col(parent)
        scored = scored.withColumn(
            f"_p{i}",
            F.when(F.col(f"_n{i}").isNotNull(), (F.col(f"_m{i}") + smoothing * prior) / (F.col(f"_n{i}") + smoothing)).otherwise(prior),
        ).drop(f"_m{i}", f"_n{i}")
        parent = f"_p{i}"
    return scored.select("eventId", F.col(parent).cast("double").alias("make_probability"))


def log_loss(scored: DataFrame, shots: DataFrame) -> tuple[float, float]:
    """(model log loss, constant-rate log loss) over the training rows."""
    train = shots.where(
        F.col("madeShot").isNotNull() & F.col("shotType").isNotNull() & F.col("shotDistance").isNotNull() & F.col("shotClock").isNotNull()
    ).select("eventId", F.col("madeShot").cast("double").alias("y"))
    rate = train.agg(F.avg("y")).first()[0]
    p = F.least(F.greatest(F.col("make_probability"), F.lit(1e-6)), F.lit(1 - 1e-6))
    q = F.least(F.greatest(F.lit(rate), F.lit(1e-6)), F.lit(1 - 1e-6))
    j = train.join(scored, "eventId")
    row = j.agg(
        F.avg(-(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p))).alias("m"),
        F.avg(-(F.col("y") * F.log(q) + (1 - F.col("y")) * F.log(1 - q))).alias("b"),
    ).first()
    return float(row["m"]), float(row["b"])


STYLE_FEATURES = (
    "shots_per_game", "three_share", "free_throw_share", "passes_per_game", "completion_rate",
    "rebounds_per_game", "steals_per_game", "blocks_per_game", "fouls_per_game", "turnovers_per_game",
)


def player_style_features(events: DataFrame) -> DataFrame:
    """Per-player rates over their games: shot mix, passing and defensive activity.
    ``events`` are parents with shotType and passOutcome attached."""
    shot = is_type("shot")
    agg = events.where(F.col("playerId").isNotNull()).groupBy("playerId").agg(
        F.countDistinct("gameId").alias("games"),
        F.count_if(shot).alias("_shots"),
        F.count_if(shot & shot_type_is(THREE)).alias("_threes"),
        F.count_if(shot & shot_type_is(FREE_THROW)).alias("_fts"),
        F.count_if(is_type("pass")).alias("_passes"),
        F.count_if(is_type("pass") & F.coalesce(F.col("passOutcome") == "completed", F.lit(False))).alias("_completed"),
        F.count_if(is_type("rebound")).alias("_reb"),
        F.count_if(is_type("steal")).alias("_stl"),
        F.count_if(is_type("block")).alias("_blk"),
        F.count_if(is_type("foul")).alias("_foul"),
        F.count_if(is_type("turnover")).alias("_tov"),
    )
    g = F.greatest(F.col("games"), F.lit(1)).cast("double")

    def ratio(a: str, b) -> Column:
        return F.coalesce(F.col(a) / F.when(b > 0, b), F.lit(0.0)).cast("double")

    return agg.select(
        "playerId",
        "games",
        (F.col("_shots") / g).alias("shots_per_game"),
        ratio("_threes", F.col("_shots")).alias("three_share"),
        ratio("_fts", F.col("_shots")).alias("free_throw_share"),
        (F.col("_passes") / g).alias("passes_per_game"),
        ratio("_completed", F.col("_passes")).alias("completion_rate"),
        (F.col("_reb") / g).alias("rebounds_per_game"),
        (F.col("_stl") / g).alias("steals_per_game"),
        (F.col("_blk") / g).alias("blocks_per_game"),
        (F.col("_foul") / g).alias("fouls_per_game"),
        (F.col("_tov") / g).alias("turnovers_per_game"),
    )


def player_style_clusters(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """k-means styles on standardized per-player rates; returns the rates, the
    style id and the distance to the style's centre."""
    assembler = VectorAssembler(inputCols=list(STYLE_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_features", predictionCol="style", k=k, seed=seed, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    out = model.transform(features)
    centers = model.stages[-1].clusterCenters()
    spark = features.sparkSession
    center_df = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(centers)], "style int, center array<double>")
    out = out.join(F.broadcast(center_df), "style").withColumn("_f", vector_to_array("_features"))
    dist = F.sqrt(F.aggregate(F.zip_with("_f", "center", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v))
    return out.select("playerId", "style", dist.alias("distance_to_centre"), "games", *STYLE_FEATURES)


def win_probability(plays: DataFrame, final_scores: DataFrame, game_bounds: DataFrame) -> DataFrame:
    """Home win probability after every scoring play, from the running margin and
    the share of the game's event-time span already elapsed.

    A logistic regression on (margin, elapsed share, margin x elapsed share) is
    trained on plays of decided games; every play is scored.
    """
    data = plays.join(final_scores.select("gameId", "homeTeamId", "winner_team_id"), "gameId").join(game_bounds, "gameId")
    span = F.greatest(F.col("last_ts") - F.col("first_ts"), F.lit(1)).cast("double")
    data = data.select(
        "eventId",
        "gameId",
        (F.col("home_score") - F.col("away_score")).cast("double").alias("home_margin"),
        ((F.col("timestamp") - F.col("first_ts")) / span).alias("elapsed_share"),
        (F.col("timestamp") - F.col("first_ts")).alias("elapsed_ms"),
        F.when(F.col("winner_team_id").isNull(), F.lit(None)).otherwise((F.col("winner_team_id") == F.col("homeTeamId")).cast("double")).alias("label"),
    ).withColumn("margin_x_elapsed", F.col("home_margin") * F.col("elapsed_share"))
    assembler = VectorAssembler(inputCols=["home_margin", "elapsed_share", "margin_x_elapsed"], outputCol="_x")
    lr = LogisticRegression(featuresCol="_x", labelCol="label", probabilityCol="_prob", maxIter=100, regParam=1e-4)
    model = lr.fit(assembler.transform(data.where(F.col("label").isNotNull())))
    scored = model.transform(assembler.transform(data))
    return scored.select(
        "eventId", "gameId", F.col("home_margin").cast("bigint").alias("home_margin"), F.col("elapsed_ms").cast("bigint").alias("elapsed_ms"),
        "elapsed_share", vector_to_array("_prob")[1].alias("home_win_probability"),
    )


def game_bounds(game_event: DataFrame) -> DataFrame:
    """First and last event timestamp of every game."""
    return game_event.where(F.col("timestamp").isNotNull() & F.col("gameId").isNotNull()).groupBy("gameId").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
