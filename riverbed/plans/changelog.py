"""Changelog of per-customer order totals, and folding it into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.changelog import fold_changelog, sum_changelog
from riverbed.operators.scan import SEQ_CHUNK, seq_chunk
from riverbed.plans.orders import ORDERS_VIEW, declare_orders_view
from riverbed.sinks.keyed_table import KeyedTable


def customer_total_changelog(spark: SparkSession, root: str,
                             chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Every change of ``SUM(amount)`` per customer as '+I', '-U', '+U' rows.

    The orders are declared as a SQL view and read back through ``spark.sql``
    with their declared types.  Amounts are whole cents, so they are summed
    as DECIMAL(18,2): exact, and independent of how additions are grouped.
    """
    declare_orders_view(spark, root)
    view = spark.sql(f"SELECT customer_id, amount, arrival_seq FROM {ORDERS_VIEW}")
    return sum_changelog(view, ["customer_id"], "arrival_seq",
                         F.col("amount").cast("decimal(18,2)"),
                         seq_chunk("arrival_seq", chunk_size))


def apply_changelog(table: KeyedTable, log: DataFrame) -> DataFrame:
    """Merge a changelog into a keyed table and return the current rows.

    Tombstones ('-D') and the position of the last applied change are kept in
    storage, so re-applying a batch, or batches out of order, is harmless."""
    table.merge(log.where(F.col("op") != "-U"),
                lambda both: fold_changelog_keep_deletes(both))
    current = table.read()
    return current.where(F.col("op") != "-D").select("customer_id", "total")


def fold_changelog_keep_deletes(log: DataFrame) -> DataFrame:
    """Last change per customer by (change_seq, op_order), deletes included."""
    rest = [c for c in log.columns if c != "customer_id"]
    return (log.groupBy("customer_id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in rest]),
                          F.struct("change_seq", "op_order")).alias("_rb_last"))
            .select("customer_id", "_rb_last.*"))


def apply_customer_changelog(spark: SparkSession, root: str, target: str | None = None,
                             chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Fold the customer-total changelog into a table keyed by customer."""
    log = customer_total_changelog(spark, root, chunk_size)
    table = KeyedTable.create(spark, "customer_totals", ["customer_id"], log.schema,
                              path=target)
    return apply_changelog(table, log)


__all__ = ["customer_total_changelog", "apply_customer_changelog", "apply_changelog",
           "fold_changelog"]
