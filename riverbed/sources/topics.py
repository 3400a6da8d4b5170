"""Message topics: a Kafka subscription and its rows.

Kafka rows carry ``topic``, ``partition``, ``offset``, ``key``, ``value`` and
``timestamp``.  The jobs work on the same columns under the names used by
stored topic dumps (``topic_partition``, ``msg_offset``, ``msg_key``,
``msg_value``, ``msg_ts``), so one transformation serves a live
subscription and a stored dump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_COLUMNS = ["topic", "topic_partition", "msg_offset", "msg_key", "msg_value", "msg_ts"]


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offsets, values as strings.
    Needs the Kafka connector on the classpath."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return from_kafka_rows(r.load())


def from_kafka_rows(df: DataFrame) -> DataFrame:
    return df.select("topic", F.col("partition").alias("topic_partition"),
                     F.col("offset").alias("msg_offset"),
                     F.col("key").cast("string").alias("msg_key"),
                     F.col("value").cast("string").alias("msg_value"),
                     F.col("timestamp").alias("msg_ts"))


def to_kafka_rows(df: DataFrame, key: str = "msg_key", value: str = "out_value") -> DataFrame:
    return df.select(F.col(key).alias("key"), F.col(value).alias("value"))


def write_topic_stream(df: DataFrame, servers: str, topic: str, checkpoint: str,
                       key: str = "msg_key", value: str = "out_value"):
    """Write ``value`` (and ``key``) to ``topic``; progress is committed in
    ``checkpoint`` so a restart resumes after the last written batch
    (at-least-once delivery to the topic)."""
    return (to_kafka_rows(df, key, value).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): re-delivered copies dropped."""
    return df.dropDuplicates(["topic", "topic_partition", "msg_offset"])
