"""Matching events with polls: no task gets more rows as a feed grows."""

import pytest
from pyspark.sql import functions as F

from riverbed.operators.reads import poll_reads


@pytest.mark.parametrize("columns", [["arrival_seq"], ["arrival_seq", "event_ms"]])
def test_tasks_stay_small_on_a_long_feed(spark, columns):
    events = spark.range(8_000_000).select(F.col("id").alias("arrival_seq"), (F.col("id") * 10).alias("event_ms")).select(*columns)
    polls = spark.createDataFrame([(1, 0, 5_999_999), (2, 5_000_000, 6_999_999)], "poll_no long, low long, high long")
    reads = poll_reads(events, polls, "arrival_seq", "low", "high")
    tasks = reads.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("n"), F.count(F.when(F.col("times_read") == 2, 1)).alias("twice"), F.count("first_poll").alias("read")).collect()
    assert max(t.n for t in tasks) < 750_000
    assert [sum(t[c] for t in tasks) for c in ("n", "twice", "read")] == [8_000_000, 1_000_000, 7_000_000]
