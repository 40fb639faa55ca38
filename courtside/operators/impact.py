"""Player impact on scoring by ridge regression over who was on court at each play."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

from courtside.session import checkpoint_dir


def player_impact(stints: DataFrame, plays: DataFrame, ridge: float = 1000.0) -> DataFrame:
    """(playerId, plays, offence, defence, impact) for everyone on court at some play.

    ``stints`` and ``plays`` come from ``lineups.court_timeline``. A play's points are modelled as
    a base, plus the attackers' offence, less the defenders' defence; ``ridge`` weighs the
    squares of the players' values against the squared errors. Equal plays (the same ten players
    and points) become one weighted row first. Only the fitted values, two for each
    player, pass through the driver.
    """
    spark = plays.sparkSession
    checkpoint_dir(spark)
    for side, home in (("home", True), ("away", False)):
        five = stints.where(F.col("home") == home).select("gameId", F.col("stint").alias(f"stint_{side}"), F.col("players").alias(f"{side}_five"))
        plays = plays.join(five, ["gameId", f"stint_{side}"])
    attack = F.when(F.col("home"), F.col("home_five")).otherwise(F.col("away_five"))
    defend = F.when(F.col("home"), F.col("away_five")).otherwise(F.col("home_five"))
    rows = plays.groupBy(attack.alias("attack"), defend.alias("defend"), F.col("points").cast("double").alias("points"))
    rows = rows.agg(F.count(F.lit(1)).cast("double").alias("n")).checkpoint()
    total = rows.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("points")).alias("s"), F.sum(F.col("n") * F.col("points") ** 2).alias("q")).first()
    seen = rows.select(F.explode(F.concat("attack", "defend")).alias("playerId"), "n").groupBy("playerId").agg(F.sum("n").cast("bigint").alias("plays"))
    spread = ((total.q / total.n - (total.s / total.n) ** 2) ** 0.5) if total.n else 0.0
    values = []
    if spread > 0:
        names = F.concat(F.transform("attack", lambda p: F.concat(F.lit("o"), p)), F.transform("defend", lambda p: F.concat(F.lit("d"), p)))
        # The solver weighs the penalty against points of unit spread.
        rows = rows.select("n", (F.col("points") / spread).alias("label"), names.alias("names"))
        words = CountVectorizer(inputCol="names", outputCol="features", vocabSize=2**31 - 1).fit(rows)
        fit = LinearRegression(weightCol="n", regParam=ridge / total.n, standardization=False, tol=1e-12, maxIter=1000)
        found = fit.fit(words.transform(rows)).coefficients.toArray() * spread
        values = [(int(w[1:]), w[0], float(v if w[0] == "o" else -v)) for w, v in zip(words.vocabulary, found)]
    fitted = spark.createDataFrame(values, "playerId bigint, part string, value double").groupBy("playerId").agg(
        F.sum(F.when(F.col("part") == "o", F.col("value"))).alias("offence"), F.sum(F.when(F.col("part") == "d", F.col("value"))).alias("defence")
    )
    offence, defence = F.coalesce("offence", F.lit(0.0)), F.coalesce("defence", F.lit(0.0))
    return seen.join(fitted, "playerId", "left").select(
        "playerId", "plays", offence.alias("offence"), defence.alias("defence"), (offence + defence).alias("impact")
    )
