"""Event-time streaming operators: watermarked window aggregates and the
watermarked interval join.

Feeds carry event time as epoch milliseconds; a stream needs a TIMESTAMP
column for ``withWatermark``.  The watermark lets Spark emit a window once
no row can still change it (append mode) and drop join state that no future
row can match.  Rows behind the watermark are dropped by Spark, so the delay
must cover the feed's disorder for the stream to equal the batch result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_TIME = "event_time"


def with_event_time(stream: DataFrame, ts_ms: str, delay_ms: int,
                    name: str = EVENT_TIME) -> DataFrame:
    """Add a TIMESTAMP column from epoch milliseconds and a watermark that
    tolerates ``delay_ms`` of disorder."""
    return (stream.withColumn(name, F.timestamp_millis(F.col(ts_ms)))
            .withWatermark(name, f"{delay_ms} milliseconds"))


def window_aggregate_stream(stream: DataFrame, keys: list[str], ts_ms: str, delay_ms: int,
                            aggs: list[Column], size_ms: int, slide_ms: int | None = None,
                            session_gap_ms: int | None = None) -> DataFrame:
    """Tumbling (``size_ms``), sliding (``size_ms`` every ``slide_ms``) or
    session (``session_gap_ms``) window aggregates per key on a stream, with
    ``window_start_ms`` and ``window_end_ms`` as epoch milliseconds.  Use
    append mode: each window is written once, when the watermark passes its
    end."""
    s = with_event_time(stream, ts_ms, delay_ms)
    if session_gap_ms is not None:
        w = F.session_window(EVENT_TIME, f"{session_gap_ms} milliseconds")
    elif slide_ms is not None:
        w = F.window(EVENT_TIME, f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
    else:
        w = F.window(EVENT_TIME, f"{size_ms} milliseconds")
    out = s.groupBy(*keys, w.alias("w")).agg(*aggs)
    return out.select(*keys, F.unix_millis(F.col("w.start")).alias("window_start_ms"),
                      F.unix_millis(F.col("w.end")).alias("window_end_ms"),
                      *[c for c in out.columns if c not in (*keys, "w")])


def interval_join_stream(left: DataFrame, right: DataFrame, keys: list[str], left_ts_ms: str,
                         right_ts_ms: str, lower_ms: int, upper_ms: int, left_delay_ms: int,
                         right_delay_ms: int) -> DataFrame:
    """Stream-stream inner join on ``keys`` with
    ``lower_ms <= right_ts - left_ts <= upper_ms``.  Both sides carry a
    watermark, so Spark keeps only the rows that can still find a partner."""
    return timed_interval_join(with_event_time(left, left_ts_ms, left_delay_ms, "_rb_lt"),
                               with_event_time(right, right_ts_ms, right_delay_ms, "_rb_rt"), keys, lower_ms, upper_ms)


def timed_interval_join(left: DataFrame, right: DataFrame, keys: list[str], lower_ms: int, upper_ms: int) -> DataFrame:
    """:func:`interval_join_stream` on streams whose watermarks are on the
    columns ``_rb_lt`` and ``_rb_rt`` already."""
    l, r = left.alias("l"), right.alias("r")
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys]
    cond.append(F.col("r._rb_rt") >= F.col("l._rb_lt") + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"))
    cond.append(F.col("r._rb_rt") <= F.col("l._rb_lt") + F.expr(f"INTERVAL {upper_ms} MILLISECONDS"))
    return l.join(r, cond, "inner")
