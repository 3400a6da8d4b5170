"""Jobs over the order feed: filters, SQL reports, running folds per
customer, count windows, expiring totals and the arrival-order watermark.

Every job treats rows that share ``arrival_seq`` as one event (the feed
replays rows), while an order re-sent under a new ``arrival_seq`` is a new
event.  Parameters default to the values the jobs are specified with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.event_time import arrival_times, processing_time, watermark_before
from riverbed.operators.metrics import observed
from riverbed.operators.scan import (SEQ_CHUNK, TIME_CHUNK_MS, Concat, Prefix, keyed_scan,
                                     seq_chunk, time_chunk)
from riverbed.operators.windows import count_batches, sessionize, tumble_start
from riverbed.sinks.outputs import output_dir, routed_outputs
from riverbed.sources.tables import distinct_arrivals, read_table

ORDER_COLUMNS = ["order_id", "customer_id", "amount", "order_ms", "arrival_seq"]
ORDERS_VIEW = "order_events"

# SQL over the declared order view; shared with the DuckDB check in tests.
ORDER_TAX_REPORT_SQL = """
SELECT order_id, arrival_seq, amount,
       ROUND(amount * 0.08, 2) AS tax,
       ROUND(amount * 1.08, 2) AS total
FROM order_events
WHERE amount > 100
"""

CUSTOMER_ORDER_STATS_SQL = """
SELECT customer_id,
       COUNT(*) AS order_count,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM order_events
GROUP BY customer_id
"""

# A user function registered by name and called beside the built-in FLOOR.
TAX_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION tax(x DOUBLE) RETURNS DOUBLE
RETURN ROUND(x * 0.08, 2)
"""

REGISTERED_FUNCTION_REPORT_SQL = """
SELECT order_id, arrival_seq, tax(amount) AS tax, CAST(FLOOR(amount) AS BIGINT) AS floored
FROM order_events
WHERE amount IS NOT NULL
"""


def orders(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "order_events", columns or ORDER_COLUMNS)


def declare_orders_view(spark: SparkSession, root: str, name: str = ORDERS_VIEW,
                        only: Column | None = None) -> DataFrame:
    """Register the order feed, one row per event, as a temporary view with
    the declared column types.  ``only`` is a filter for the scan: copies are
    equal in all columns, so it may run before they are dropped."""
    feed = orders(spark, root)
    df = distinct_arrivals(feed if only is None else feed.where(only)).select(
        F.col("order_id").cast("string"), F.col("customer_id").cast("string"),
        F.col("amount").cast("double"), F.col("order_ms").cast("long"),
        F.col("arrival_seq").cast("long"))
    df.createOrReplaceTempView(name)
    return df


def large_orders(spark: SparkSession, root: str, threshold: float = 100.0) -> DataFrame:
    """Order events whose amount is strictly above ``threshold``."""
    return distinct_arrivals(orders(spark, root).where(F.col("amount") > F.lit(threshold)))


def order_tax_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders over 100 with 8% tax and the total with tax, each rounded to cents."""
    declare_orders_view(spark, root, only=F.col("amount") > 100)
    return spark.sql(ORDER_TAX_REPORT_SQL)


def customer_order_stats_sql(spark: SparkSession, root: str) -> DataFrame:
    """Number of orders and total amount per customer, in SQL over the view."""
    declare_orders_view(spark, root)
    return spark.sql(CUSTOMER_ORDER_STATS_SQL)


def registered_function_report(spark: SparkSession, root: str) -> DataFrame:
    """SQL calling the registered ``tax`` function next to ``FLOOR``.

    ``tax`` is a SQL function, so it is inlined into the plan and runs in the
    JVM like a built-in."""
    declare_orders_view(spark, root)
    spark.sql(TAX_FUNCTION_SQL)
    return spark.sql(REGISTERED_FUNCTION_REPORT_SQL)


def first_received(df: DataFrame, key: str = "order_id", seq: str = "arrival_seq") -> DataFrame:
    """One row per ``key``: the row with the smallest ``seq``.  A two-phase
    aggregate, so a key with many copies is reduced before the shuffle."""
    rest = [c for c in df.columns if c != key]
    return (df.groupBy(key)
            .agg(F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(seq)).alias("_rb_row"))
            .select(key, "_rb_row.*")
            .select(*df.columns))


def order_dedup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Orders without replays and resends: the first received row per order
    id, written as the deduplicated table and returned read back."""
    paths = routed_outputs({"orders": first_received(orders(spark, root))},
                           output_dir(spark, "order_dedup", out_dir))
    return spark.read.parquet(paths["orders"])


def arrival_sequence_times(spark: SparkSession, root: str, start_ms: int = 1000,
                           step_ms: int = 1000, chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Synthetic event times from the arrival order: start, start + step, ..."""
    df = orders(spark, root, ["order_id", "arrival_seq"])
    return arrival_times(df, "arrival_seq", start_ms, step_ms, "assigned_ms", chunk_size) \
        .select("order_id", "arrival_seq", "assigned_ms")


def _per_customer(df: DataFrame, specs: list, chunk_size: int) -> DataFrame:
    return keyed_scan(df, ["customer_id"], ["arrival_seq"], specs,
                      seq_chunk("arrival_seq", chunk_size), ["arrival_seq"])


def keyed_order_rollup(spark: SparkSession, root: str, chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Per customer in arrival order: order ids so far joined with '+', running
    amount and running count after each event."""
    df = orders(spark, root, ["order_id", "customer_id", "amount", "arrival_seq"])
    out = _per_customer(df, [Concat("order_ids", F.col("order_id"), "+"),
                             Prefix("running_amount", "sum", F.col("amount")),
                             Prefix("running_count", "count", F.lit(1))], chunk_size)
    return out.select("customer_id", "arrival_seq", "order_ids",
                      F.coalesce("running_amount", F.lit(0.0)).alias("running_amount"),
                      F.col("running_count").cast("long").alias("running_count"))


def running_customer_totals(df: DataFrame, chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """customer_id, arrival_seq, running_total (0.0 before any amount)."""
    out = _per_customer(df.select("customer_id", "amount", "arrival_seq"),
                        [Prefix("running_total", "sum", F.col("amount"))], chunk_size)
    return out.select("customer_id", "arrival_seq",
                      F.coalesce("running_total", F.lit(0.0)).alias("running_total"))


def order_totals_with_metrics(spark: SparkSession, root: str,
                              chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Running total per customer, publishing two whole-query metrics:
    ``events`` (events processed) and ``running_total`` (the running total of
    the last-arrived event, truncated to a long).

    The metrics are attached with ``DataFrame.observe``; read them from
    :func:`totals_with_metrics` when you need the ``Observation``."""
    return totals_with_metrics(spark, root, chunk_size)[0]


def totals_with_metrics(spark: SparkSession, root: str, chunk_size: int = SEQ_CHUNK):
    totals = running_customer_totals(orders(spark, root), chunk_size)
    return observed(
        totals, "order_totals",
        events=F.count(F.lit(1)),
        running_total=F.max_by(F.col("running_total"), F.col("arrival_seq")).cast("long"))


def customer_count_window_totals(spark: SparkSession, root: str, n: int = 2,
                                 chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Sum of each full batch of ``n`` consecutive orders per customer; an
    incomplete last batch never fires."""
    df = orders(spark, root, ["customer_id", "amount", "arrival_seq"])
    numbered = count_batches(df, ["customer_id"], ["arrival_seq"], n,
                             seq_chunk("arrival_seq", chunk_size), dedupe_on=["arrival_seq"])
    return (numbered.groupBy("customer_id", "batch_no")
            .agg(F.count(F.lit(1)).alias("_rb_n"),
                 F.min("arrival_seq").alias("first_seq"),
                 F.max("arrival_seq").alias("last_seq"),
                 F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"))
            .where(F.col("_rb_n") == n)
            .select("customer_id", "batch_no", "first_seq", "last_seq", "total"))


def customer_every_n_totals(spark: SparkSession, root: str, n: int = 2,
                            chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Every n-th order of a customer emits the running total so far, without
    clearing it."""
    df = orders(spark, root, ["customer_id", "amount", "arrival_seq"])
    out = _per_customer(df, [Prefix("event_no", "count", F.lit(1)),
                             Prefix("running_total", "sum", F.col("amount"))], chunk_size)
    return (out.where(F.col("event_no") % F.lit(n) == 0)
            .select("customer_id", F.col("event_no").cast("long").alias("event_no"),
                    "arrival_seq",
                    F.coalesce("running_total", F.lit(0.0)).alias("running_total")))


def customer_expiring_totals(spark: SparkSession, root: str, ttl_ms: int = 3_600_000,
                             chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Running total per customer that restarts from zero after more than
    ``ttl_ms`` without an order (events in order-time order).

    Segments are sessions with gap ``ttl_ms``: the sessionizer numbers them,
    then one scan per (customer, segment) gives the running total."""
    df = distinct_arrivals(orders(spark, root, ["customer_id", "amount", "order_ms", "arrival_seq"]))
    order = ["order_ms", "arrival_seq"]
    chunk = time_chunk("order_ms", chunk_ms)
    seg = sessionize(df, ["customer_id"], "order_ms", order, ttl_ms, chunk,
                     name="_seg_start", number="segment_no")
    tot = keyed_scan(seg.drop("_seg_start"), ["customer_id", "segment_no"], order,
                     [Prefix("running_total", "sum", F.col("amount"))], chunk)
    return tot.select("customer_id", "arrival_seq",
                      F.col("segment_no").cast("long").alias("segment_no"),
                      F.coalesce("running_total", F.lit(0.0)).alias("running_total"))


def order_count_or_time_batches(spark: SparkSession, root: str, n: int = 2,
                                window_ms: int = 3_600_000,
                                chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Per customer and tumbling window, batches of ``n`` orders in arrival
    order; the window end flushes a smaller last batch."""
    df = orders(spark, root, ["customer_id", "amount", "order_ms", "arrival_seq"]) \
        .withColumn("window_start_ms", tumble_start("order_ms", window_ms))
    numbered = count_batches(df, ["customer_id", "window_start_ms"], ["arrival_seq"], n,
                             seq_chunk("arrival_seq", chunk_size), dedupe_on=["arrival_seq"])
    return (numbered.groupBy("customer_id", "window_start_ms", "batch_no")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"),
                 F.min("arrival_seq").alias("first_seq"),
                 F.max("arrival_seq").alias("last_seq")))


def order_time_audit(spark: SparkSession, root: str, delay_ms: int = 1000,
                     chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Each order with its processing time and the event-time watermark in
    force when it arrived (largest earlier order time minus ``delay_ms``)."""
    df = orders(spark, root, ["order_id", "amount", "order_ms", "arrival_seq"])
    wm = watermark_before(df, "arrival_seq", "order_ms", delay_ms, "watermark_ms", chunk_size)
    return wm.select("order_id", "arrival_seq", "amount",
                     processing_time().alias("processed_at"), "watermark_ms")


def processing_time_customer_totals(spark: SparkSession, root: str,
                                    clock_ms: Column | None = None,
                                    window_ms: int = 10_000) -> DataFrame:
    """Sum of amounts per customer per 10-second window of processing time.

    ``clock_ms`` gives each row's processing time in epoch milliseconds; by
    default the query's wall clock.  The SQL groups by the window on that
    clock, as a streaming query in update mode would."""
    clock = clock_ms if clock_ms is not None else F.unix_millis(F.current_timestamp())
    df = distinct_arrivals(orders(spark, root, ["customer_id", "amount", "arrival_seq"])) \
        .withColumn("proc_ms", clock)
    df.createOrReplaceTempView("timed_orders")
    return spark.sql(f"""
        SELECT CAST(FLOOR(proc_ms / {window_ms}) AS BIGINT) * {window_ms} AS window_start_ms,
               customer_id, SUM(amount) AS total
        FROM timed_orders
        GROUP BY 1, customer_id""")
