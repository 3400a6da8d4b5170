"""Event time and watermarks for arrival-ordered feeds.

In a stream the watermark is the largest event time seen so far minus an
allowed delay, and it is global rather than per key.  For a stored feed the
same quantity is a prefix maximum along the arrival order, computed here with
a chunked global scan: each chunk of arrival positions is summarised, the
small summary table is scanned in one task, and the scan finishes inside the
chunks.  No task sees more than one chunk of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.operators.scan import SEQ_CHUNK, Prefix, keyed_scan, seq_chunk


def watermark_before(df: DataFrame, seq: str, ts: str, delay_ms: int,
                     name: str = "watermark_ms", chunk_size: int = SEQ_CHUNK,
                     dedupe: bool = True) -> DataFrame:
    """``name`` = max(``ts``) over rows with a smaller ``seq``, minus ``delay_ms``;
    null for the first row.  Copies sharing ``seq`` are dropped first."""
    out = keyed_scan(df, [], [seq], [Prefix("_rb_wm", "max", F.col(ts), inclusive=False)],
                     seq_chunk(seq, chunk_size), [seq] if dedupe else None)
    return out.withColumn(name, F.col("_rb_wm") - F.lit(delay_ms)).drop("_rb_wm")


def lateness(df: DataFrame, seq: str, ts: str, name: str = "lateness_ms",
             chunk_size: int = SEQ_CHUNK, dedupe: bool = True) -> DataFrame:
    """``name`` = (largest earlier-arrived event time) - own event time; null
    for the first row.  Positive values mark out-of-order (late) rows."""
    out = keyed_scan(df, [], [seq], [Prefix("_rb_mx", "max", F.col(ts), inclusive=False)],
                     seq_chunk(seq, chunk_size), [seq] if dedupe else None)
    return out.withColumn(name, F.col("_rb_mx") - F.col(ts)).drop("_rb_mx")


def arrival_times(df: DataFrame, seq: str, start_ms: int, step_ms: int,
                  name: str = "assigned_ms", chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Synthetic event time from the dense rank of ``seq``: start, start+step, ..."""
    out = keyed_scan(df, [], [seq], [Prefix("_rb_rank", "count", F.lit(1))],
                     seq_chunk(seq, chunk_size), [seq])
    return out.withColumn(
        name, F.lit(start_ms) + (F.col("_rb_rank") - 1) * F.lit(step_ms)).drop("_rb_rank")


def processing_time() -> Column:
    """Wall-clock processing time of the query (or micro-batch)."""
    return F.current_timestamp()
