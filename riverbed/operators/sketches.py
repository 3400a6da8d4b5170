"""Approximate summaries with mergeable sketches, so a busy group is reduced
map-side before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_estimate(col: str | Column, lg_k: int = 14) -> Column:
    """Estimated number of distinct values (HyperLogLog sketch, ``2**lg_k``
    buckets, relative standard error about 1.04/sqrt(2**lg_k)).  The sketch
    keeps exact coupon lists while cardinality is small."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def quantiles(col: str | Column, probs: list[float], accuracy: int = 10_000) -> Column:
    """Array of approximate quantiles; each is an actual input value whose
    rank error is at most ``1/accuracy`` of the group size."""
    return F.percentile_approx(col, probs, accuracy)


def top_k_per_group(counts: DataFrame, group: list[str], item: str, count: str, k: int,
                    salt_buckets: int = 64, rank: str = "top_rank") -> DataFrame:
    """The ``k`` items with the largest ``count`` per group (ties by item
    ascending), ranked 1..k.

    Two stages so a group with very many items is not ranked in one task:
    each (group, hash bucket of item) keeps its own top k, then the at most
    ``salt_buckets * k`` survivors per group are ranked.
    """
    order = [F.col(count).desc(), F.col(item).asc()]
    salted = counts.withColumn("_rb_salt", F.pmod(F.xxhash64(item), F.lit(salt_buckets)))
    local = salted.withColumn(
        "_rb_r", F.row_number().over(Window.partitionBy(*group, "_rb_salt").orderBy(*order)))
    survivors = local.where(F.col("_rb_r") <= k).drop("_rb_salt", "_rb_r")
    ranked = survivors.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank) <= k)
