"""Validation reports across all arrival-ordered feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.event_time import lateness
from riverbed.operators.scan import SEQ_CHUNK
from riverbed.operators.windows import tumble_start
from riverbed.sources.tables import FEED_TIME, read_table

HOUR_MS = 3_600_000


def lateness_profile(df: DataFrame, feed: str, ts: str, chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Rows, late rows and maximum lateness per event-time hour of one feed."""
    late = lateness(df.select(ts, "arrival_seq"), "arrival_seq", ts, "_lateness", chunk_size)
    is_late = F.coalesce(F.col("_lateness") > 0, F.lit(False))
    return (late.withColumn("hour_start_ms", tumble_start(ts, HOUR_MS))
            .groupBy("hour_start_ms")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(is_late, 1)).alias("late_rows"),
                 F.coalesce(F.max(F.when(is_late, F.col("_lateness"))), F.lit(0))
                 .cast("long").alias("max_lateness_ms"))
            .select(F.lit(feed).alias("feed"), "hour_start_ms", "n_rows", "late_rows",
                    "max_lateness_ms"))


def feed_lateness_profile(spark: SparkSession, root: str, chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Disorder per feed and event-time hour: rows that arrived after a
    later-stamped row, and by how much."""
    parts = [lateness_profile(read_table(spark, root, feed, [ts, "arrival_seq"]), feed, ts,
                              chunk_size)
             for feed, ts in FEED_TIME.items()]
    return reduce(DataFrame.unionByName, parts)
