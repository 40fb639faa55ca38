"""The event ids of all details are compared in parts of a fixed number of events."""

from pyspark.sql import functions as F

from courtside.operators import quality
from courtside.schema import TABLE_SCHEMAS
from tests.helpers import rows_of


def test_no_task_gets_most_of_the_event_ids(spark, monkeypatch):
    monkeypatch.setattr(quality, "EVENTS_PER_TASK", 50, raising=False)
    tables = {name: spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in quality.PRIMARY_KEYS}
    # Made up for the test: events 0 to 1999, and shots of which every second one has no event.
    ids = lambda start, end, step, name: spark.range(start, end, step).select(F.col("id").alias("eventId")).join(tables[name].drop("eventId"), F.lit(False), "left")
    tables |= {"game_event": ids(0, 2000, 1, "game_event"), "shot_event": ids(1000, 3000, 1, "shot_event")}
    found = quality.check_foreign_keys(tables)
    assert rows_of(found) == [("shot_event", "eventId", i, i) for i in range(2000, 3000)]
    assert found.groupBy(F.spark_partition_id()).count().count() > 30
