"""Changelogs of a grouped result, and folding a changelog back into a table.

A changelog row carries ``op`` ('+I' insert, '-U' retract the old value,
'+U' the new value, '-D' delete), the position of the causing event
(``change_seq``) and ``op_order`` (0 for '-U', 1 otherwise) so that rows sort
into the order they were emitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.operators.scan import Prefix, keyed_scan

CHANGE_TYPE = T.ArrayType(T.StructType([
    T.StructField("op_order", T.IntegerType()),
    T.StructField("op", T.StringType()),
    T.StructField("total", T.DecimalType(18, 2)),
]))


def sum_changelog(df: DataFrame, keys: list[str], seq: str, value: Column, chunk: Column,
                  out_type: str = "decimal(18,2)", dedupe_on: list[str] | None = None,
                  name: str = "total") -> DataFrame:
    """Changes of ``SUM(value)`` per key as events arrive in ``seq`` order.

    The first event that makes a key's sum non-null emits '+I'; an event that
    changes it emits '-U' (old) then '+U' (new); an event that leaves it
    unchanged emits nothing.  ``value`` should be exact (decimal) so equal
    sums compare equal however the additions were grouped.
    """
    scanned = keyed_scan(df, keys, [seq],
                         [Prefix("_rb_new", "sum", value),
                          Prefix("_rb_old", "sum", value, inclusive=False)],
                         chunk, dedupe_on)
    new = F.col("_rb_new").cast(out_type)
    old = F.col("_rb_old").cast(out_type)
    changes = (F.when(old.isNull() & new.isNotNull(),
                      F.array(F.struct(F.lit(1).alias("op_order"), F.lit("+I").alias("op"),
                                       new.alias(name))))
               .when(old.isNotNull() & ~old.eqNullSafe(new),
                     F.array(F.struct(F.lit(0).alias("op_order"), F.lit("-U").alias("op"),
                                      old.alias(name)),
                             F.struct(F.lit(1).alias("op_order"), F.lit("+U").alias("op"),
                                      new.alias(name)))))
    return (scanned.select(*[F.col(k) for k in keys], F.col(seq).alias("change_seq"),
                           F.explode(changes).alias("_rb_ch"))
            .select(*keys, "change_seq", "_rb_ch.op_order", "_rb_ch.op", f"_rb_ch.{name}"))


def fold_changelog(log: DataFrame, keys: list[str], order: list[str] = ("change_seq", "op_order"),
                   op: str = "op") -> DataFrame:
    """Current table from a changelog: drop '-U', keep each key's last row by
    ``order``, drop keys whose last row is '-D'.  Idempotent: folding a log
    that repeats rows gives the same table.  Partial aggregation (max by
    order) keeps a busy key cheap."""
    order = list(order)
    rest = [c for c in log.columns if c not in keys]
    ranked = (log.where(F.col(op) != "-U")
              .groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in rest]),
                            F.struct(*[F.col(c) for c in order])).alias("_rb_last")))
    return ranked.where(F.col(f"_rb_last.{op}") != "-D").select(*keys, "_rb_last.*")
