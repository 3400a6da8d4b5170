"""Jobs over feeds as one reader took them, poll by poll."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.parsing import rule_fields
from riverbed.operators.joins import asof_join, broadcast_if_small
from riverbed.operators.reads import poll_reads
from riverbed.operators.scan import Prefix, keyed_scan, seq_chunk
from riverbed.sinks.outputs import computed_once, output_dir, routed_outputs
from riverbed.sources.tables import FEED_TIME, read_table

# Prefix of each feed's range columns in the reader's log.
RANGES = {"sensor_readings": "sensor", "order_events": "order", "page_clicks": "click",
          "trade_ticks": "trade", "login_events": "login", "discount_rules": "rule"}
DELAY_MS = {"sensor_readings": 2000}
POLL_CHUNK = 4096


def feed_reads(spark: SparkSession, root: str, feed: str, columns: list[str]) -> DataFrame:
    """Events of ``feed`` (position first in ``columns``) with the polls that read them."""
    name = RANGES[feed]
    low, high = f"{name}_from", f"{name}_to"
    polls = read_table(spark, root, "feed_polls", ["poll_no", low, high])
    return poll_reads(read_table(spark, root, feed, columns), polls, columns[0], low, high)


def feed_read_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every event of six feeds that the reader's polls never read, or read more than once."""
    parts = []
    for feed in RANGES:
        seq = "rule_seq" if feed == "discount_rules" else "arrival_seq"
        reads = feed_reads(spark, root, feed, [seq]).where("times_read != 1")
        parts.append(reads.select(F.lit(feed).alias("feed"), F.col(seq).alias("position"),
                                  "times_read", "first_poll", "last_poll"))
    return reduce(DataFrame.unionByName, parts)


def multi_feed_watermark(spark: SparkSession, root: str, delay_ms: int = 1000, out_dir: str | None = None,
                         chunk_size: int = POLL_CHUNK) -> DataFrame:
    """Event-time progress of five feeds read together, per poll and feed.

    A feed's watermark is the largest event time that earlier polls brought,
    minus the feed's delay; the slowest feed sets the combined watermark, which
    is null until every feed has one.  Events behind it are late: they are
    counted and written to the ``late`` output.  An event belongs to the first
    poll that read it."""
    parts = [feed_reads(spark, root, feed, ["arrival_seq", ts]).where("times_read > 0")
             .select(F.lit(feed).alias("feed"), "arrival_seq", F.col(ts).alias("event_ms"),
                     F.col("first_poll").alias("poll_no")) for feed, ts in FEED_TIME.items()]
    events = computed_once(reduce(DataFrame.unionByName, parts))

    feeds = F.explode(F.array(*[F.struct(F.lit(f).alias("feed"), F.lit(DELAY_MS.get(f, delay_ms)).alias("delay"))
                                for f in FEED_TIME]))
    grid = read_table(spark, root, "feed_polls", ["poll_no"]).select("poll_no", feeds.alias("f")).select("poll_no", "f.*")
    per_poll = events.groupBy("poll_no", "feed").agg(F.count(F.lit(1)).alias("n_rows"), F.max("event_ms").alias("_max"))
    marks = keyed_scan(grid.join(per_poll, ["poll_no", "feed"], "left"), ["feed"], ["poll_no"],
                       [Prefix("_seen", "max", F.col("_max"), inclusive=False)], seq_chunk("poll_no", chunk_size))
    marks = computed_once(marks.select("poll_no", "feed", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                                       (F.col("_seen") - F.col("delay")).alias("feed_watermark_ms")))
    combined = marks.groupBy("poll_no").agg(
        F.when(F.count("feed_watermark_ms") == len(FEED_TIME), F.min("feed_watermark_ms")).alias("combined_watermark_ms"))

    late = events.join(broadcast_if_small(combined), "poll_no").where("event_ms < combined_watermark_ms")
    paths = routed_outputs({"late": late.select("feed", "arrival_seq", "event_ms", "poll_no")},
                           output_dir(spark, "multi_feed_watermark", out_dir))
    n_late = spark.read.parquet(paths["late"]).groupBy("poll_no", "feed").agg(F.count(F.lit(1)).alias("late_rows"))
    return (marks.join(combined, "poll_no").join(n_late, ["poll_no", "feed"], "left")
            .select("poll_no", "feed", "n_rows", F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
                    "feed_watermark_ms", "combined_watermark_ms"))


def live_order_discounts(spark: SparkSession, root: str, chunk_size: int = POLL_CHUNK) -> DataFrame:
    """Each order that was read, priced at the rule in force in its poll.

    Within a poll rules take effect before orders; of a customer's valid rules
    so far, the one read last applies (ties within a poll: highest ``rule_seq``).
    Orders and rules that no poll read are left out, and a second read of either
    changes nothing."""
    orders = feed_reads(spark, root, "order_events", ["arrival_seq", "order_id", "customer_id", "amount"]) \
        .where("times_read > 0").select("order_id", "arrival_seq", "customer_id", "amount", F.col("first_poll").alias("poll_no"))
    rules = feed_reads(spark, root, "discount_rules", ["rule_seq", "value"]).where("times_read > 0") \
        .select("rule_seq", F.col("first_poll").alias("rule_poll"), *rule_fields(F.col("value"))).where("ok").drop("ok")
    return price_orders(orders, rules, chunk_size)


def price_orders(orders: DataFrame, rules: DataFrame, chunk_size: int = POLL_CHUNK) -> DataFrame:
    """``orders`` (with ``poll_no``) priced at their customer's latest of ``rules``
    (``customer_id``, ``rule_poll``, ``rule_seq``, ``pct``) up to the same poll."""
    priced = asof_join(orders, rules, ["customer_id"], "poll_no", "arrival_seq", "rule_poll", ["rule_poll", "rule_seq"],
                       ["pct"], seq_chunk("_rb_t", chunk_size), "rule")
    pct = F.coalesce("rule.pct", F.lit(0.0))
    return priced.select("order_id", "arrival_seq", "customer_id", "amount", "poll_no", F.col("rule.rule_seq").alias("rule_seq"),
                         pct.alias("pct"), (F.col("amount") * (1 - pct / 100)).alias("discounted"))
