"""Discount rules: the current rule per customer, applied to every order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.parsing import rule_fields
from riverbed.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from riverbed.sources.tables import distinct_arrivals, read_table


def latest_rules(messages: DataFrame, value: str = "value", seq: str = "rule_seq") -> DataFrame:
    """Current rule table from ``customer:percent`` messages: per customer the
    valid message with the highest ``seq`` wins (last write wins)."""
    parsed = messages.select(F.col(seq), *rule_fields(F.col(value))).where("ok")
    return (parsed.groupBy("customer_id")
            .agg(F.max_by(F.struct("pct", seq), F.col(seq)).alias("_rb_r"))
            .select("customer_id", F.col("_rb_r.pct").alias("pct"),
                    F.col(f"_rb_r.{seq}").alias("rule_seq")))


def current_discount_rules(spark: SparkSession, root: str) -> DataFrame:
    """One percent per customer: its valid rule with the highest rule_seq."""
    return latest_rules(read_table(spark, root, "discount_rules", ["rule_seq", "value"]))


def apply_discounts(orders: DataFrame, rules: DataFrame,
                    max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join each order to its customer's rule: ``pct`` (0.0 without a
    rule) and ``discounted = amount * (1 - pct/100)``.

    The rule table is copied to every task when it is small enough (checked
    by counting it); otherwise Spark shuffles both sides."""
    small = broadcast_if_small(rules.select("customer_id", "pct"), max_broadcast_rows)
    joined = orders.join(small, "customer_id", "left")
    pct = F.coalesce(F.col("pct"), F.lit(0.0))
    return joined.withColumn("pct", pct).withColumn(
        "discounted", F.col("amount") * (F.lit(1.0) - pct / F.lit(100.0)))


def order_discount_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Each order event with its customer's current discount applied."""
    orders = distinct_arrivals(read_table(spark, root, "order_events",
                                          ["order_id", "arrival_seq", "customer_id", "amount"]))
    return apply_discounts(orders, current_discount_rules(spark, root)).select(
        "order_id", "arrival_seq", "customer_id", "amount", "pct", "discounted")


def customer_discounted_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders, percent, gross and net (discounted) spend per customer."""
    orders = distinct_arrivals(read_table(spark, root, "order_events",
                                          ["customer_id", "amount", "arrival_seq"]))
    # Aggregate first, then attach the rule: the join sees one row per customer.
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("gross"))
    rules = current_discount_rules(spark, root)
    out = apply_discounts(per_customer.withColumn("amount", F.col("gross")), rules)
    return out.select("customer_id", "orders", "pct", "gross",
                      F.col("discounted").alias("net"))
