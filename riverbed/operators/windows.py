"""Time windows, sessions and count windows over epoch-millisecond columns.

Windows are half-open ``[start, end)`` and aligned to epoch 0, as with
Spark's ``window`` function; working on BIGINT milliseconds keeps the bounds
exact.  Aggregations run through ``groupBy`` so Spark combines partial
aggregates before the shuffle, which keeps a hot key cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.scan import CHUNK, KEY, Prefix, keyed_scan


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tumble_start(ts_ms: str | Column, size_ms: int) -> Column:
    """Start of the tumbling window holding ``ts_ms``."""
    return F.floor(_c(ts_ms) / F.lit(size_ms)).cast("long") * F.lit(size_ms)


def sliding_starts(ts_ms: str | Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window holding ``ts_ms``."""
    t = _c(ts_ms)
    last = F.floor(t / F.lit(slide_ms)).cast("long")
    first = F.floor((t - F.lit(size_ms)) / F.lit(slide_ms)).cast("long") + 1
    return F.transform(F.sequence(first, last), lambda k: k * F.lit(slide_ms))


def sessionize(df: DataFrame, keys: list[str], ts_ms: str, order: list[str], gap_ms: int,
               chunk: Column, name: str = "session_start_ms",
               dedupe_on: list[str] | None = None, number: str | None = None) -> DataFrame:
    """Tag each row with the start time of its session.

    A session is a maximal run of a key's rows, in ``order`` (which starts
    with ``ts_ms``), where each row is at most ``gap_ms`` after the previous
    one.  ``chunk`` must be a function of ``ts_ms``.

    One shuffle of the rows by (key, chunk), and one of their times alone.  Each
    chunk is summarised from its times in order (first and last, latest start
    inside the chunk; copies do not change any of them), the summaries
    are scanned per key to give each chunk the last time before it and the
    session start in force when it begins, and the rows finish with a lag and
    a running maximum inside their chunk.  With ``number`` set, that column
    holds the 1-based number of the row's session within its key.
    """
    keys = list(keys)
    t = F.col(ts_ms)
    gap = F.lit(gap_ms)
    keyed = (df.withColumn(KEY, F.struct(*[F.col(k) for k in keys]))
             .withColumn(CHUNK, F.coalesce(chunk, F.lit(-1).cast("long"))))

    by_time = Window.partitionBy(KEY, CHUNK).orderBy("_rb_t")
    times = (keyed.select(KEY, CHUNK, t.alias("_rb_t"))
             .withColumn("_rb_opens", F.when(F.col("_rb_t") - F.lag("_rb_t").over(by_time) > gap, F.col("_rb_t")))
             .groupBy(KEY, CHUNK).agg(
                 F.min("_rb_t").alias("_rb_first"), F.max("_rb_t").alias("_rb_last"),
                 F.max("_rb_opens").alias("_rb_inner"), F.count("_rb_opens").alias("_rb_inner_n")))
    per_key = Window.partitionBy(KEY).orderBy(CHUNK)
    chunks = times.withColumn("_rb_prev_last", F.lag("_rb_last").over(per_key))
    opens = F.when(F.col("_rb_prev_last").isNull()
                   | (F.col("_rb_first") - F.col("_rb_prev_last") > gap), F.col("_rb_first"))
    chunks = chunks.withColumn("_rb_max_start", F.greatest(opens, F.col("_rb_inner"))) \
        .withColumn("_rb_starts", F.col("_rb_inner_n") + F.when(opens.isNotNull(), 1).otherwise(0))
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(
        KEY, CHUNK, "_rb_prev_last",
        F.max("_rb_max_start").over(before).alias("_rb_carry_start"),
        F.coalesce(F.sum("_rb_starts").over(before), F.lit(0)).alias("_rb_carry_n"))

    base = keyed.drop(*keys).repartition(F.col(KEY), F.col(CHUNK))
    if dedupe_on:
        base = base.dropDuplicates([KEY, CHUNK, *dedupe_on])
    in_chunk = Window.partitionBy(KEY, CHUNK).orderBy(*[F.col(o) for o in order])
    rows = base.join(carry, [KEY, CHUNK])
    prev = F.coalesce(F.lag(t).over(in_chunk), F.col("_rb_prev_last"))
    rows = rows.withColumn("_rb_cand", F.when(prev.isNull() | (t - prev > gap), t))
    run = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    start = F.greatest(F.col("_rb_carry_start"), F.max("_rb_cand").over(run))
    out = rows.withColumn(name, start)
    extra = [name]
    if number:
        out = out.withColumn(number, F.col("_rb_carry_n") + F.count("_rb_cand").over(run))
        extra.append(number)
    for k in keys:
        out = out.withColumn(k, F.col(KEY)[k])
    return out.select(*df.columns, *extra)


def count_batches(df: DataFrame, keys: list[str], order: list[str], n: int, chunk: Column,
                  name: str = "batch_no", pos: str = "_rb_pos",
                  dedupe_on: list[str] | None = None) -> DataFrame:
    """Number each key's rows by ``order`` and put rows (b-1)*n+1 .. b*n into batch b."""
    out = keyed_scan(df, keys, order, [Prefix(pos, "count", F.lit(1))], chunk, dedupe_on)
    return out.withColumn(name, F.floor((F.col(pos) - 1) / F.lit(n)).cast("long") + 1)
