"""Jobs that repair stored tables: duplicates of replayed events, rosters, dimension problems."""

import os

import pytest
from pyspark.sql import functions as F

from courtside.plans import quality_reports


@pytest.fixture(scope="module")
def store(data_dir):
    return os.path.join(data_dir, "odd")


def test_roster_jobs_write_the_player_table(spark, store, tmp_path):
    changes = quality_reports.reconcile_player_teams_job(spark, store, str(tmp_path / "a"))
    players = spark.read.parquet(str(tmp_path / "a" / "player.parquet"))
    assert players.columns == ["playerId", "playerName", "teamId"] and players.count() == changes.count()
    assert changes.where("changed").count() > 0
    assigned = quality_reports.assign_player_teams_job(spark, store, str(tmp_path / "b"))
    assert assigned.where("teamId is null").count() == 0


def test_all_dimension_problems_are_written(spark, store, tmp_path):
    stored, made = str(tmp_path / "in"), str(tmp_path / "out")
    for name in ("team", "game"):
        spark.read.parquet(f"{store}/{name}.parquet").write.parquet(f"{stored}/{name}.parquet")
    strangers = spark.range(1000, 1200).select(F.col("id").alias("playerId"), F.lit("Made Up").alias("playerName"), F.lit(-5).cast("long").alias("teamId"))
    strangers.write.parquet(f"{stored}/player.parquet")
    quality_reports.load_roster_dimensions_job(spark, stored, made)
    assert spark.read.parquet(f"{made}/dimension_problems.parquet").count() >= 200
