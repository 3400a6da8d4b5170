"""Loading the raw feed tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Loading selects
only the columns a job needs so the scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Event-time column of each arrival-ordered feed.
FEED_TIME = {
    "sensor_readings": "reading_ms",
    "order_events": "order_ms",
    "page_clicks": "click_ms",
    "trade_ticks": "trade_ms",
    "login_events": "login_ms",
}

# Rows for one task of a step that holds its rows in memory.
TASK_ROWS = 1 << 19


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def task_count(df: DataFrame, rows: int = TASK_ROWS) -> int:
    """Partitions over which a shuffle of ``df`` gives each task about ``rows`` rows.

    Feeds compress to a few bytes a row, so partitions sized by their bytes, as
    file splits and adaptive execution size them, can hold tens of millions of
    rows, which take a hundred times that space in an aggregate or a sort.
    """
    return max(-(-df.count() // rows), df.sparkSession.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into partitions of a bounded number of rows."""
    return df.repartition(task_count(df), *keys)


def distinct_arrivals(df: DataFrame, seq: str = "arrival_seq") -> DataFrame:
    """Drop exact replays: rows that share ``seq`` are copies of one event.

    Rows are shuffled by ``seq`` first: replays are few, so looking for them in
    each file split would only hold the split in memory.  Operators that
    shuffle by their own keys anyway dedupe inside that shuffle instead; see
    :func:`riverbed.operators.scan.keyed_scan`.
    """
    return spread(df, seq).dropDuplicates([seq])
