"""Shipment status over time: every order's history, and reports that look back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.scan import Prefix, Shift, Suffix, keyed_scan, time_chunk
from riverbed.plans.clicks import DAY_MS
from riverbed.plans.shipments import normalised_status, shipments
from riverbed.sinks.keyed_table import KeyedTable
from riverbed.sources.tables import read_table

EVENTS = "order_id string, status_ms long, status string"


def status_changes(rows: DataFrame) -> DataFrame:
    """Usable status events: of those at the same time of an order, the greatest status."""
    return rows.select("order_id", "status_ms", normalised_status().alias("status")).where("status <> ''") \
        .groupBy("order_id", "status_ms").agg(F.max("status").alias("status"))


def merge_status_history(table: KeyedTable, rows: DataFrame) -> None:
    """Merge raw shipment rows into the history.

    The table holds one row per order and time, so batches may come in any order
    or twice, and a late event finds the ones around it whatever periods they form.
    """
    table.merge(status_changes(rows), status_changes)


def status_periods(events: DataFrame, chunk_ms: int = DAY_MS) -> DataFrame:
    """Periods of validity from an order's status events: neighbouring events with the same status are one."""
    scan = lambda df, specs: keyed_scan(df, ["order_id"], ["status_ms"], specs, time_chunk("status_ms", chunk_ms))
    starts = scan(events, [Shift("before", F.col("status"), -1)]).where(~F.col("before").eqNullSafe(F.col("status"))).drop("before")
    return scan(starts, [Prefix("period_no", "count", F.lit(1)), Suffix("valid_to_ms", "min", F.col("status_ms"))]) \
        .select("order_id", "period_no", "status", F.col("status_ms").alias("valid_from_ms"), "valid_to_ms")


def order_status_history(spark: SparkSession, root: str, target: str | None = None, batches: int = 2,
                         chunk_ms: int = DAY_MS) -> DataFrame:
    """Merge the shipment feed into the history table in ``batches`` slices and return every order's periods."""
    schema = spark.createDataFrame([], EVENTS).schema
    table = KeyedTable.create(spark, "order_status_history", ["order_id"], schema, path=target)
    rows = shipments(spark, root)
    for b in range(batches):
        merge_status_history(table, rows.where(F.pmod("status_ms", F.lit(batches)) == b))
    return status_periods(table.read(), chunk_ms)


def day_blocks(first: Column, end: Column, levels: int) -> Column:
    """The days from ``first`` to before ``end`` as few aligned blocks of 1, 2, 4, ... days: (level, block) structs."""
    def cut(state: Column, level: Column) -> Column:
        a, b = state["a"], state["b"]
        odd = lambda x: (a < b) & (x % 2 == 1)
        left = F.when(odd(a), F.array(F.struct(level.alias("level"), a.alias("block")))).otherwise(F.array())
        a2 = F.when(odd(a), a + 1).otherwise(a)
        takes = (a2 < b) & (b % 2 == 1)
        right = F.when(takes, F.array(F.struct(level.alias("level"), (b - 1).alias("block")))).otherwise(F.array())
        return F.struct(F.floor(a2 / 2).alias("a"), F.floor(b / 2).alias("b"), F.concat(state["out"], left, right).alias("out"))

    none = F.array().cast("array<struct<level:int,block:bigint>>")
    start = F.struct(first.cast("long").alias("a"), end.cast("long").alias("b"), none.alias("out"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(levels)), start, cut, lambda s: s["out"])


def daily_order_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders and their amount in each shipment status at the end of every day that has an order.

    An order stays in a status for a range of days.  Instead of listing it under
    each day, its range is cut into a few blocks of 1, 2, 4, ... days; orders are
    added up per block, and a day's figures come from the blocks that hold it.
    """
    o = read_table(spark, root, "order_events", ["order_id", "order_ms", "amount", "arrival_seq"])
    day = lambda ms: F.floor(F.col(ms) / DAY_MS).cast("long")
    orders = o.groupBy("order_id").agg(F.min_by(F.struct("order_ms", "amount"), "arrival_seq").alias("o")) \
        .select("order_id", "o.*", day("o.order_ms").alias("placed"))
    days = o.select(day("order_ms").alias("day")).distinct()
    low, high = days.agg(F.min("day"), F.max("day")).first()
    low, high = low or 0, high or 0
    levels = (high - low + 1).bit_length()
    # Rows without an order go first: dropped by the join below, they would be filtered in one branch of the scans only, which then share no shuffle.
    events = status_changes(shipments(spark, root).where("order_id IS NOT NULL"))
    periods = status_periods(events) \
        .select("order_id", "period_no", "status", day("valid_from_ms").alias("since"), day("valid_to_ms").alias("until"))
    # Only periods in force at the end of a day count, at most one a day for an order; the first also ends the time without a status.
    lasting = periods.where((F.col("period_no") == 1) | F.coalesce(F.col("until") > F.col("since"), F.lit(True)))
    stay = lambda status, since, until: F.struct(status.alias("status"), since.alias("since"), until.alias("until"))
    unshipped = stay(F.lit(None).cast("string"), F.col("placed"), F.coalesce("since", "until"))
    shipped = stay(F.col("status"), F.col("since"), F.col("until"))
    stays = F.when(F.col("period_no").isNull(), F.array(unshipped)).when(F.col("period_no") == 1, F.array(unshipped, shipped)).otherwise(F.array(shipped))
    held = orders.join(lasting, "order_id", "left").select("placed", "order_ms", "amount", F.inline(stays))
    first, end = F.greatest("since", "placed") - low, F.coalesce(F.least("until", F.lit(high + 1)), F.lit(high + 1)) - low
    blocks = held.select("status", "order_ms", F.col("amount").cast("decimal(18,2)").alias("amount"), F.explode(day_blocks(first, end, levels)).alias("b")) \
        .groupBy("status", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), F.min("order_ms").alias("oldest"))
    inside = days.select("day", F.explode(F.transform(F.sequence(F.lit(0), F.lit(levels)), lambda k: F.struct(
        k.alias("level"), F.floor((F.col("day") - low) / F.pow(F.lit(2), k)).cast("long").alias("block")))).alias("b"))
    return inside.join(blocks, "b").groupBy("day", "status").agg(
        F.sum("n").alias("orders"), F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("amount"), F.min("oldest").alias("oldest_order_ms")) \
        .select((F.col("day") * DAY_MS).alias("day_start_ms"), "status", "orders", "amount", "oldest_order_ms")
