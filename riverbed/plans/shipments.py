"""Jobs joining orders with shipment status events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.joins import interval_join, window_join
from riverbed.sinks.keyed_table import KeyedTable
from riverbed.sinks.outputs import output_dir, routed_outputs
from riverbed.sources.tables import distinct_arrivals, read_table

SHIPMENT_COLUMNS = ["order_id", "status", "status_ms"]


def shipments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shipment_events", SHIPMENT_COLUMNS)


def distinct_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows with exact duplicates removed."""
    return shipments(spark, root).dropDuplicates(SHIPMENT_COLUMNS)


def order_shipment_interval_join(spark: SparkSession, root: str, lower_ms: int = -2000,
                                 upper_ms: int = 5000) -> DataFrame:
    """Pairs of an order event and a shipment of the same order with
    ``lower_ms <= status_ms - order_ms <= upper_ms``."""
    o = distinct_arrivals(read_table(spark, root, "order_events",
                                     ["order_id", "order_ms", "arrival_seq"]))
    j = interval_join(o, distinct_shipments(spark, root), ["order_id"], "order_ms", "status_ms",
                      lower_ms, upper_ms)
    return j.select(F.col("l.order_id").alias("order_id"), "l.arrival_seq", "l.order_ms",
                    "r.status", "r.status_ms")


def order_shipment_window_join(spark: SparkSession, root: str,
                               window_ms: int = 3_600_000) -> DataFrame:
    """Pairs of an order event and a shipment of the same order in the same
    tumbling window."""
    o = distinct_arrivals(read_table(spark, root, "order_events",
                                     ["order_id", "order_ms", "arrival_seq"]))
    j = window_join(o, distinct_shipments(spark, root), ["order_id"], "order_ms", "status_ms",
                    window_ms)
    return j.select(F.col("l.order_id").alias("order_id"), "l.arrival_seq", "r.status",
                    "r.status_ms", F.col("l.window_start_ms").alias("window_start_ms"))


def normalised_status() -> F.Column:
    """The status in upper case, without white space around it."""
    return F.upper(F.regexp_replace("status", r"^\s+|\s+$", ""))


def order_fulfillment_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per order: time from the order to its first SHIPPED and first DELIVERED status."""
    o = read_table(spark, root, "order_events", ["order_id", "customer_id", "order_ms",
                                                 "arrival_seq"])
    per_order = o.groupBy("order_id").agg(
        F.min("order_ms").alias("order_ms"),
        F.min_by("customer_id", "arrival_seq").alias("customer_id"))
    s = shipments(spark, root).withColumn("_st", normalised_status())
    firsts = s.groupBy("order_id").agg(
        F.min(F.when(F.col("_st") == "SHIPPED", F.col("status_ms"))).alias("_ship"),
        F.min(F.when(F.col("_st") == "DELIVERED", F.col("status_ms"))).alias("_deliv"))
    j = per_order.join(firsts, "order_id", "left")
    return j.select("order_id", "customer_id", "order_ms",
                    (F.col("_ship") - F.col("order_ms")).alias("ship_delay_ms"),
                    (F.col("_deliv") - F.col("order_ms")).alias("deliver_delay_ms"))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct shipment rows whose order id never appears in the order feed,
    with how many copies of each row there are."""
    order_ids = read_table(spark, root, "order_events", ["order_id"]).distinct()
    s = shipments(spark, root)
    grouped = s.groupBy(*SHIPMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.join(order_ids, "order_id", "left_anti")


def shipment_orphans(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Orphan shipment rows quarantined to their own output, read back."""
    paths = routed_outputs({"orphans": orphan_rows(spark, root)},
                           output_dir(spark, "shipment_orphans", out_dir))
    return spark.read.parquet(paths["orphans"])


def status_events(df: DataFrame) -> DataFrame:
    """Usable status events: normalised status, null or empty ones dropped,
    one row per distinct (order_id, status, status_ms)."""
    return (df.select("order_id", normalised_status().alias("status"), "status_ms")
            .where(F.col("status").isNotNull() & (F.col("status") != ""))
            .dropDuplicates(["order_id", "status", "status_ms"]))


def current_status(events: DataFrame) -> DataFrame:
    """Per order the status of the latest event (ties: greatest status) and
    the number of distinct usable events."""
    return (events.groupBy("order_id")
            .agg(F.max(F.struct("status_ms", "status")).alias("_cur"),
                 F.count(F.lit(1)).alias("n_events"))
            .select("order_id", F.col("_cur.status").alias("status"),
                    F.col("_cur.status_ms").alias("status_ms"), "n_events"))


def merge_status_batch(table: KeyedTable, batch: DataFrame) -> None:
    """Upsert a batch of raw shipment rows into the status event table.  The
    stored rows are distinct events, so merging a batch twice, or batches in
    any order, leaves the same table."""
    table.merge(status_events(batch), lambda both: both.dropDuplicates(
        ["order_id", "status", "status_ms"]))


def order_status_upsert(spark: SparkSession, root: str, target: str | None = None,
                        batches: int = 4) -> DataFrame:
    """Merge the shipment feed into the order-status table in ``batches``
    slices (as it would arrive) and return the current status per order."""
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("order_id", T.StringType()),
                           T.StructField("status", T.StringType()),
                           T.StructField("status_ms", T.LongType())])
    table = KeyedTable.create(spark, "order_status", ["order_id"], schema, path=target)
    s = shipments(spark, root).withColumn("_slice", F.pmod(F.col("status_ms"), F.lit(batches)))
    for b in range(batches):
        merge_status_batch(table, s.where(F.col("_slice") == b).drop("_slice"))
    return current_status(table.read())


def overdue_shipment_alerts(spark: SparkSession, root: str, limit_ms: int = 18_000_000) -> DataFrame:
    """Orders for which no shipment event came within ``limit_ms``.

    An order is judged once both feeds have reached its deadline (the smaller of
    their largest event times).  Shipment events of any status count, and an order
    that was sent again counts as first received."""
    o = read_table(spark, root, "order_events", ["order_id", "customer_id", "order_ms", "arrival_seq"])
    s = read_table(spark, root, "shipment_events", ["order_id", "status_ms"])
    reached = F.least(o.agg(F.max("order_ms")).scalar(), s.agg(F.max("status_ms")).scalar())
    both = o.agg(F.max("order_ms")).scalar().isNotNull() & s.agg(F.max("status_ms")).scalar().isNotNull()
    due = (o.groupBy("order_id").agg(F.min_by(F.struct("customer_id", "order_ms"), "arrival_seq").alias("o"))
           .select("order_id", "o.*", (F.col("o.order_ms") + F.lit(limit_ms)).alias("deadline_ms"))
           .where(both & (F.col("deadline_ms") <= reached)))
    first = s.groupBy("order_id").agg(F.min("status_ms").alias("first_status_ms"))
    return (due.join(first, "order_id", "left")
            .where(F.col("first_status_ms").isNull() | (F.col("first_status_ms") > F.col("deadline_ms")))
            .select("order_id", "customer_id", "order_ms", "deadline_ms", "first_status_ms"))
