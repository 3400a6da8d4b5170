"""Segmented scans: running aggregates, previous/next row and suffix lookups
per key, without putting a whole key into one task.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task.  When one key holds a large share of a feed (a crawler, a house
account, a busy sensor) that task holds the same share of the data.  Here the
rows of each key are cut into *chunks*: contiguous ranges of the ordering
column (``floor(seq / size)`` or ``floor(time / width)``).  Then

1. rows are shuffled once by ``(key, chunk)``; exact replays are dropped
   inside that shuffle;
2. each chunk is summarised (sum, count, min, max, first and last row) with no
   further shuffle, because the data is already partitioned that way;
3. the summaries - at most one row per chunk - are scanned per key to get the
   carry-in of every chunk (totals of earlier chunks, last row of the
   previous chunk, ...);
4. the carry-in is joined back on ``(key, chunk)`` and the scan finishes with
   window frames inside each chunk.

No task ever sees more than one chunk of raw rows, and the only per-key
sequential step runs over chunk summaries.  The result equals the plain
window over the whole key; tests check that against brute force with tiny
chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.running import running_items

KEY = "_rb_key"
CHUNK = "_rb_chunk"

# Default chunk sizes: a million arrival positions, or one minute of event time.
SEQ_CHUNK = 1 << 20
TIME_CHUNK_MS = 60_000


@dataclass(frozen=True)
class Prefix:
    """Aggregate over the key's rows up to this one (``inclusive``) or before it."""
    name: str
    kind: str  # sum | count | min | max
    expr: Column
    inclusive: bool = True


@dataclass(frozen=True)
class Suffix:
    """Aggregate over the key's rows after this one (or from it, ``inclusive``)."""
    name: str
    kind: str
    expr: Column
    inclusive: bool = False


@dataclass(frozen=True)
class Concat:
    """Non-null values of ``expr`` on the key's rows up to this one, joined
    with ``sep`` in order (duplicates kept); empty string before any."""
    name: str
    expr: Column
    sep: str


@dataclass(frozen=True)
class Shift:
    """Value of ``expr`` on the previous (``offset=-1``) or next (``+1``) row of the key."""
    name: str
    expr: Column
    offset: int = -1


_AGG = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
# How chunk summaries combine across chunks.
_COMBINE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def _merge(kind: str, carry: Column, within: Column) -> Column:
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "sum":
        return (F.when(carry.isNull(), within)
                .when(within.isNull(), carry)
                .otherwise(carry + within))
    if kind == "min":
        return F.least(carry, within)
    return F.greatest(carry, within)


def seq_chunk(seq: str | Column, size: int = SEQ_CHUNK) -> Column:
    """Chunk number of an arrival position: ranges of ``size`` positions."""
    c = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(c / F.lit(size)).cast("long")


def time_chunk(ts_ms: str | Column, width_ms: int = TIME_CHUNK_MS) -> Column:
    """Chunk number of an epoch-millisecond time: ranges of ``width_ms``."""
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.floor(c / F.lit(width_ms)).cast("long")


def keyed_scan(df: DataFrame, keys: list[str], order: list[str], specs: list,
               chunk: Column, dedupe_on: list[str] | None = None) -> DataFrame:
    """Add one column per spec, computed along ``order`` within each key.

    ``order`` must be unique within a key (after dropping replays) and
    ``chunk`` must not decrease along it.  ``keys`` may be empty for a global
    scan: then only the chunk summaries are scanned in a single task.
    ``dedupe_on`` names columns that identify copies of one row (for example
    ``["arrival_seq"]``); copies are dropped inside the same shuffle.
    """
    keys = list(keys)
    texts = [s for s in specs if isinstance(s, Concat)]
    if texts:  # long values come last, on rows that are numbered and otherwise complete
        items = {f"_rb_item{i}": s.expr for i, s in enumerate(texts)}
        out = keyed_scan(df.withColumns(items), keys, order,
                         [*[s for s in specs if not isinstance(s, Concat)], Prefix("_rb_place", "count", F.lit(1))], chunk, dedupe_on)
        for name, s in zip(items, texts):
            out = running_items(out, keys, "_rb_place", name, s.sep, s.name)
        return out.select(*df.columns, *[s.name for s in specs])
    key_col = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    # A non-nullable chunk keeps Spark from inferring a not-null filter on one
    # branch only, so both branches share one shuffle of the input.
    base = df.withColumn(KEY, key_col).withColumn(CHUNK, F.coalesce(chunk, F.lit(-1).cast("long")))
    # The keys travel only inside the struct: then the summary branch below
    # needs the same columns as the row branch and Spark reuses one shuffle
    # for both (pass in only the columns the result needs).
    out_cols = list(df.columns)
    base = base.drop(*keys).repartition(F.col(KEY), F.col(CHUNK))
    in_chunk = Window.partitionBy(KEY, CHUNK).orderBy(*[F.col(o) for o in order])
    if dedupe_on and order[:len(dedupe_on)] == dedupe_on:
        # Copies are neighbours here, and the sort that shows them serves all later steps.
        this = F.struct(*dedupe_on)
        base = base.withColumn("_rb_copy", F.lag(this).over(in_chunk).eqNullSafe(this)).where("NOT _rb_copy").drop("_rb_copy")
    elif dedupe_on:
        base = base.dropDuplicates([KEY, CHUNK, *dedupe_on])
    for i, s in enumerate(specs):
        base = base.withColumn(f"_rb_v{i}", s.expr)

    ord_struct = F.struct(*[F.col(o) for o in order])
    summary = []
    for i, s in enumerate(specs):
        v = F.col(f"_rb_v{i}")
        if isinstance(s, (Prefix, Suffix)):
            summary.append(_AGG[s.kind](v).alias(f"_rb_s{i}"))
        elif s.offset < 0:
            summary.append(F.max_by(v, ord_struct).alias(f"_rb_s{i}"))
        else:
            summary.append(F.min_by(v, ord_struct).alias(f"_rb_s{i}"))
    chunks = base.groupBy(KEY, CHUNK).agg(*summary)

    per_key = Window.partitionBy(KEY).orderBy(CHUNK)
    carry = []
    for i, s in enumerate(specs):
        sc = F.col(f"_rb_s{i}")
        if isinstance(s, Prefix):
            c = _COMBINE[s.kind](sc).over(
                per_key.rowsBetween(Window.unboundedPreceding, -1))
        elif isinstance(s, Suffix):
            c = _COMBINE[s.kind](sc).over(
                per_key.rowsBetween(1, Window.unboundedFollowing))
        elif s.offset < 0:
            c = F.lag(sc, 1).over(per_key)
        else:
            c = F.lead(sc, 1).over(per_key)
        carry.append(c.alias(f"_rb_c{i}"))
    carry_df = chunks.select(KEY, CHUNK, *carry)

    joined = base.join(carry_df, on=[KEY, CHUNK], how="inner")

    out = joined
    need_pos = any(isinstance(s, Shift) for s in specs)
    if need_pos:
        out = out.withColumn("_rb_pos", F.row_number().over(in_chunk))
        out = out.withColumn("_rb_last", F.lead(F.lit(1), 1).over(in_chunk).isNull())
    for i, s in enumerate(specs):
        v = F.col(f"_rb_v{i}")
        c = F.col(f"_rb_c{i}")
        if isinstance(s, Prefix):
            hi = Window.currentRow if s.inclusive else -1
            w = _AGG[s.kind](v).over(in_chunk.rowsBetween(Window.unboundedPreceding, hi))
            out = out.withColumn(s.name, _merge(s.kind, c, w))
        elif isinstance(s, Suffix):
            lo = Window.currentRow if s.inclusive else 1
            w = _AGG[s.kind](v).over(in_chunk.rowsBetween(lo, Window.unboundedFollowing))
            out = out.withColumn(s.name, _merge(s.kind, c, w))
        elif s.offset < 0:
            out = out.withColumn(
                s.name, F.when(F.col("_rb_pos") == 1, c).otherwise(F.lag(v, 1).over(in_chunk)))
        else:
            out = out.withColumn(
                s.name, F.when(F.col("_rb_last"), c).otherwise(F.lead(v, 1).over(in_chunk)))
    for k in keys:
        out = out.withColumn(k, F.col(KEY)[k])
    return out.select(*out_cols, *[s.name for s in specs])
