"""Sequence patterns over each key's events in event-time order.

Steps are boolean column predicates.  Adjacency comes from the segmented
previous/next-row scan and "followed by" from a segmented suffix minimum, so
a busy key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.operators.scan import Shift, Suffix, keyed_scan


def with_next(df: DataFrame, keys: list[str], order: list[str], fields: list[str],
              chunk: Column, name: str = "nxt", dedupe_on: list[str] | None = None) -> DataFrame:
    """Add struct ``name`` holding ``fields`` of the key's next row (null on the last)."""
    return keyed_scan(df, keys, order,
                      [Shift(name, F.struct(*[F.col(f) for f in fields]), +1)], chunk, dedupe_on)


def match_pair(df: DataFrame, keys: list[str], order: list[str], fields: list[str],
               first: Column, second, chunk: Column,
               dedupe_on: list[str] | None = None) -> DataFrame:
    """Rows where ``first`` holds and the key's very next row satisfies ``second``.

    ``second`` is a function from the next row's struct to a boolean Column.
    Matches may overlap; the next row's fields are in struct ``nxt``.
    """
    nxt = with_next(df, keys, order, fields, chunk, "nxt", dedupe_on)
    return nxt.where(first & F.col("nxt").isNotNull() & second(F.col("nxt")))


def followed_by(df: DataFrame, keys: list[str], order: list[str], fields: list[str],
                first: Column, later: Column, chunk: Column, name: str = "partner",
                dedupe_on: list[str] | None = None, keep_open: bool = False) -> DataFrame:
    """Rows where ``first`` holds, with the first later row of the key where
    ``later`` holds (any rows may lie between) as struct ``name``.

    ``fields`` must start with the ordering columns so the struct minimum is
    the earliest qualifying row.  With ``keep_open``, rows that no such row
    follows stay, with null in ``name``.
    """
    cand = F.when(later, F.struct(*[F.col(f) for f in fields]))
    out = keyed_scan(df, keys, order, [Suffix(name, "min", cand)], chunk, dedupe_on)
    return out.where(first & (F.lit(keep_open) | F.col(name).isNotNull()))
