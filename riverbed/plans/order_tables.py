"""Order tables for reporting: one row per order, from all that is known of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.parsing import parse_csv_order_line, parse_order_payload
from riverbed.plans.discounts import apply_discounts, current_discount_rules
from riverbed.plans.ingest import PAYLOAD_SCHEMA, csv_lines
from riverbed.plans.shipments import normalised_status, shipments
from riverbed.sinks.outputs import computed_once, output_dir, routed_outputs
from riverbed.sources.tables import read_table
from riverbed.sources.topics import TOPIC_COLUMNS


def order_fact_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the order table and return it read back: each order as first
    received, its customer's current discount, the net amount and the latest
    shipment status (ties: greatest status)."""
    o = read_table(spark, root, "order_events", ["order_id", "customer_id", "order_ms", "amount", "arrival_seq"])
    orders = o.groupBy("order_id").agg(F.min_by(F.struct("customer_id", "order_ms", "amount"), "arrival_seq").alias("o")) \
        .select("order_id", "o.*")
    status = shipments(spark, root).select("order_id", "status_ms", normalised_status().alias("status")).where("status != ''") \
        .groupBy("order_id").agg(F.max(F.struct("status_ms", "status")).alias("s"))
    # Joined on the order first: both sides are already shuffled by it.
    facts = apply_discounts(orders.join(status, "order_id", "left"), current_discount_rules(spark, root)).select(
        "order_id", "customer_id", "order_ms", "amount", "pct", F.col("discounted").alias("net"), "s.status", "s.status_ms")
    return spark.read.parquet(routed_outputs({"orders": facts}, output_dir(spark, "order_fact_table", out_dir))["orders"])


def order_records(spark: SparkSession, root: str) -> DataFrame:
    """Order records of the event feed, the message topic and the landed CSV
    lines in one shape: ``source``, ``place`` (leading record first), ``raw`` text,
    and the order's values where the record is valid (``ok``)."""
    def place(rank: int, time, name, major, minor):
        return F.struct(F.lit(rank).alias("rank"), time.alias("time"), name.alias("name"),
                        major.cast("long").alias("major"), minor.cast("long").alias("minor")).alias("place")

    none, zero = F.lit(None).cast("string"), F.lit(0)
    start = F.timestamp_seconds(zero)
    feed = read_table(spark, root, "order_events", ["order_id", "customer_id", "amount", "arrival_seq"]).select(
        F.lit("feed").alias("source"), place(0, start, F.lit(""), F.col("arrival_seq"), zero), none.alias("raw"), F.lit(True).alias("ok"),
        "order_id", "customer_id", F.round(F.col("amount").cast("decimal(38,6)"), 2).cast("decimal(18,2)").alias("amount"))
    message = F.from_json("msg_value", PAYLOAD_SCHEMA)
    topic = parse_order_payload(read_table(spark, root, "topic_records", TOPIC_COLUMNS)).withColumn("p", message).select(
        F.lit("topic").alias("source"), place(1, F.col("msg_ts").cast("timestamp"), F.col("topic"), F.col("topic_partition"), F.col("msg_offset")),
        F.col("msg_value").alias("raw"), "ok", F.col("p.order").alias("order_id"), none.alias("customer_id"),
        F.col("p.amount").cast("decimal(18,2)").alias("amount"))
    csv = parse_csv_order_line(csv_lines(spark, root)).select(
        F.lit("csv").alias("source"), place(2, start, F.col("file_name"), F.col("line_no"), zero), F.col("line").alias("raw"), "ok",
        "order_id", F.col("customer").alias("customer_id"), F.col("amount").cast("decimal(18,2)").alias("amount"))
    records = feed.unionByName(topic).unionByName(csv)
    key = F.lower(F.regexp_replace("order_id", r"^\s+|\s+$", ""))
    return records.withColumn("order_id", key).withColumn("ok", F.col("ok") & F.coalesce(F.col("order_id") != "", F.lit(False)))


def unified_order_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per order id (trimmed, lower case) over all three sources.

    The feed's record leads, then the topic's, then the CSV lines'; within a
    source the earliest does.  Records that do not parse or have no id go to the
    ``rejected`` output, copies once.  Returns the written ``orders``."""
    records = computed_once(order_records(spark, root))
    lead = F.min_by(F.struct("source", "customer_id", "amount"), "place")
    held = [F.max((F.col("source") == s).cast("int")) for s in ("feed", "topic", "csv")]
    orders = records.where("ok").groupBy("order_id").agg(lead.alias("r"), (held[0] + held[1] + held[2]).alias("n_sources")) \
        .select("order_id", "r.*", "n_sources")
    rejected = records.where(~F.col("ok")).dropDuplicates(["place"]).select(
        "source", "place.time", "place.name", "place.major", "place.minor", "raw")
    paths = routed_outputs({"orders": orders, "rejected": rejected}, output_dir(spark, "unified_order_table", out_dir))
    return spark.read.parquet(paths["orders"])


REVENUE_REPORT_SQL = """
SELECT CASE GROUPING_ID(day_start_ms, status) WHEN 0 THEN 'status' WHEN 1 THEN 'day' ELSE 'total' END AS level,
       day_start_ms, status, COUNT(*) AS orders, COUNT_IF(amount IS NULL) AS unpriced,
       COALESCE(SUM(amount), 0.0D) AS gross, COALESCE(SUM(net), 0.0D) AS net
FROM (SELECT *, FLOOR(order_ms / 86400000) * 86400000 AS day_start_ms FROM order_facts)
GROUP BY GROUPING SETS ((day_start_ms, status), (day_start_ms), ())
"""


def revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per day and shipment status, with a subtotal per day and a total, in SQL over the order table."""
    order_fact_table(spark, root).createOrReplaceTempView("order_facts")
    return spark.sql(REVENUE_REPORT_SQL)
