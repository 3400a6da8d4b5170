"""Streaming jobs over feeds that one reader delivers poll by poll.

Every delivered row names the poll that brought it (``poll_no``).  Polls may bring rows
again, or more than one feed; rows of a poll land together, and polls land in order.
An event belongs to the first poll that brought it.  Results depend on polls only, not
on how many of them a micro-batch takes, and a restarted job goes on from the tables of
the last finished micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.parsing import rule_fields
from riverbed.operators.joins import broadcast_if_small
from riverbed.operators.scan import Prefix, Suffix, keyed_scan, seq_chunk
from riverbed.operators.windows import tumble_start
from riverbed.plans.polls import DELAY_MS, price_orders
from riverbed.sinks.batch_tables import BatchTables
from riverbed.sources.tables import FEED_TIME
from riverbed.streaming.jobs import read_landed_stream, run_available

RULES = "customer_id string, rule_poll long, rule_seq long, pct double"
TOTALS = "customer_id string, total decimal(28,2)"
METRICS = "poll_no long, batch_events long, repeated_events long, events long, customers long, running_total long"
MARKS = "feed string, latest_ms long"
# Stands for a poll before all others.
BEFORE = -(1 << 62)
COUNTS = {"sensor_readings": "readings", "order_events": "orders", "page_clicks": "clicks", "trade_ticks": "trades", "login_events": "logins"}


class PolledStream:
    """A job over ``feeds`` (name: schema without ``poll_no``) whose files land in ``<source>/<feed>``."""

    feeds: dict[str, str]

    def __init__(self, spark: SparkSession, source: str, folder: str) -> None:
        self.spark, self.source, self.folder = spark, source.rstrip("/"), folder.rstrip("/")
        self.tables = BatchTables(spark, self.folder)

    def stream(self) -> DataFrame:
        """All feeds as one stream; a row stands in the column named after its feed."""
        parts = [read_landed_stream(self.spark, f"{self.source}/{name}", f"poll_no long, {schema}") for name, schema in self.feeds.items()]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                      [p.select(F.lit(name).alias("feed"), F.struct(*p.columns).alias(name)) for name, p in zip(self.feeds, parts, strict=True)])

    def run(self) -> StreamingQuery:
        """Process all polls that have landed since the last run, then stop."""
        # Rows are counted as they are taken in; a metrics listener sees the count of each micro-batch.
        counted = self.stream().observe("delivered", F.count(F.lit(1)).alias("rows"))
        return run_available(counted.writeStream.foreachBatch(self._take).option("checkpointLocation", f"{self.folder}/checkpoint"))

    def _take(self, rows: DataFrame, batch_id: int) -> None:
        self.advance(self.tables.save(rows, "delivered", batch_id), batch_id)
        self.tables.forget(["delivered"], batch_id)

    def advance(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        raise NotImplementedError

    def _delivered(self, rows: DataFrame, feed: str) -> DataFrame:
        return rows.where(F.col("feed") == feed).select(f"{feed}.*")

    def _new(self, delivered: DataFrame, name: str, keys: list[str], batch_id: int) -> DataFrame:
        """Events that no earlier poll brought, each with the first poll that did.

        ``keys`` tell events apart; the last one is a position.  They are kept in
        the table ``seen-<name>``, in order within its files; of it, only pages whose
        range of positions meets this batch's are read.
        """
        first = delivered.groupBy(*keys).agg(F.min_by(F.struct(*[c for c in delivered.columns if c not in keys]), "poll_no").alias("_rb_r")) \
            .select(*keys, "_rb_r.*")
        low, high = delivered.agg(F.min(keys[-1]), F.max(keys[-1])).first() if batch_id else (None, None)
        if low is not None:
            seen = self.tables.all(f"seen-{name}", delivered.select(*keys).schema) \
                .where((F.col("batch_id") < batch_id) & F.col(keys[-1]).between(low, high))
            first = first.join(seen.select(*keys), keys, "left_anti")
        new = self.tables.save(first.sortWithinPartitions(*keys), f"new-{name}", batch_id)
        self.tables.save(new.select(*keys), f"seen-{name}", batch_id)
        self.tables.forget([f"new-{name}"], batch_id - 1)
        return new


class LiveDiscounts(PolledStream):
    """Prices each order at its customer's rule in force when the order was read.

    The current rules are a table with one version per micro-batch.  A batch
    starts from the version before it, so new rules apply without a restart and a
    batch that runs again prices its orders as it did the first time.
    """

    feeds = {"order_events": "order_id string, customer_id string, amount double, arrival_seq long",
             "discount_rules": "rule_seq long, value string"}

    def advance(self, rows: DataFrame, batch_id: int) -> None:
        orders = self._new(self._delivered(rows, "order_events"), "order_events", ["arrival_seq"], batch_id)
        messages = self._new(self._delivered(rows, "discount_rules"), "discount_rules", ["rule_seq"], batch_id)
        fresh = messages.select("rule_seq", F.col("poll_no").alias("rule_poll"), *rule_fields(F.col("value"))).where("ok")
        rules = self.tables.load("rules", batch_id - 1, RULES).unionByName(fresh.drop("ok"))
        self.tables.save(price_orders(orders, rules), "priced", batch_id)
        latest = rules.groupBy("customer_id").agg(F.max(F.struct("rule_poll", "rule_seq", "pct")).alias("r"))
        self.tables.save(latest.select("customer_id", "r.*"), "rules", batch_id)
        self.tables.forget(["rules"], batch_id - 2)

    def results(self) -> DataFrame:
        return self.tables.all("priced").drop("batch_id")


class OrderMetrics(PolledStream):
    """Counters and gauges of the order stream, one row per poll.

    ``events`` and ``customers`` count what has been processed so far, and
    ``running_total`` is the whole-number total of the last processed event's
    customer.  After each micro-batch, ``publish`` is called with the rows of
    its polls, in order, to pass them on to a monitoring system.
    """

    feeds = {"order_events": "customer_id string, amount double, arrival_seq long", "feed_polls": "order_from long, order_to long"}

    def __init__(self, spark: SparkSession, source: str, folder: str, publish: Callable[[list[Row]], None] | None = None) -> None:
        super().__init__(spark, source, folder)
        self.publish = publish

    def advance(self, rows: DataFrame, batch_id: int) -> None:
        polls = self._delivered(rows, "feed_polls").select("poll_no").distinct()
        delivered = self._delivered(rows, "order_events")
        orders = self._new(delivered, "order_events", ["arrival_seq"], batch_id)
        totals = self.tables.load("totals", batch_id - 1, TOTALS)
        amount = F.col("amount").cast("decimal(18,2)").alias("amount")
        place = F.struct("poll_no", "arrival_seq")
        known = totals.select("customer_id", F.col("total").alias("amount"), F.lit(None).cast("long").alias("poll_no"), F.lit(-1).cast("long").alias("arrival_seq"))
        running = keyed_scan(known.unionByName(orders.select("customer_id", amount, "poll_no", "arrival_seq")), ["customer_id"], ["poll_no", "arrival_seq"],
                             [Prefix("total", "sum", F.col("amount")), Prefix("before", "count", F.lit(1), inclusive=False)],
                             F.coalesce(seq_chunk("poll_no", 64), F.lit(BEFORE))).where("poll_no IS NOT NULL")
        per_poll = running.groupBy("poll_no").agg(F.count(F.lit(1)).alias("batch_events"), F.count(F.when(F.col("before") == 0, 1)).alias("_new"),
                                                  F.max_by(F.struct(F.coalesce("total", F.lit(0)).alias("t")), place)["t"].cast("long").alias("_total"))
        reads = delivered.groupBy("poll_no", "arrival_seq").agg(F.lit(1)).groupBy("poll_no").agg(F.count(F.lit(1)).alias("_read"))
        zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
        table = polls.join(per_poll, "poll_no", "left").join(reads, "poll_no", "left") \
            .select("poll_no", zero("batch_events").alias("batch_events"), (zero("_read") - zero("batch_events")).alias("repeated_events"), zero("_new").alias("_new"),
                    F.when(F.col("_total").isNotNull(), F.struct("poll_no", "_total")).alias("_last"))
        before = self.tables.load("metrics", batch_id - 1, METRICS).agg(F.max_by(F.struct("events", "customers", "running_total"), "poll_no")).first()[0] or (0, 0, None)
        sums = keyed_scan(table, [], ["poll_no"], [Prefix("events", "sum", F.col("batch_events")), Prefix("customers", "sum", F.col("_new")),
                                                   Prefix("last", "max", F.col("_last"))], seq_chunk("poll_no"))
        metrics = sums.select("poll_no", "batch_events", "repeated_events", (F.col("events") + before[0]).alias("events"),
                              (F.col("customers") + before[1]).alias("customers"), F.coalesce("last._total", F.lit(before[2])).cast("long").alias("running_total"))
        metrics = self.tables.save(metrics, "metrics", batch_id)
        if self.publish:
            self.publish(metrics.sort("poll_no").collect())
        both = totals.unionByName(orders.select("customer_id", amount.alias("total")))
        self.tables.save(both.groupBy("customer_id").agg(F.sum("total").cast("decimal(28,2)").alias("total")), "totals", batch_id)
        self.tables.forget(["totals"], batch_id - 2)

    def results(self) -> DataFrame:
        return self.tables.all("metrics").drop("batch_id")


class ActivityWindows(PolledStream):
    """Events per feed and time window, over five feeds read as one stream.

    The watermark of a feed is the latest event time that earlier polls brought,
    minus its delay, and the slowest feed's one counts for all.  A window is
    closed once it has passed the window's end; events that come later are left
    out, counted and written to :meth:`late_events`.
    """

    feeds = {feed: f"arrival_seq long, {time} long" for feed, time in FEED_TIME.items()} | {"feed_polls": "order_from long"}

    def __init__(self, spark: SparkSession, source: str, folder: str, size_ms: int = 3_600_000, delay_ms: int = 1000) -> None:
        super().__init__(spark, source, folder)
        self.size_ms = size_ms
        self.delays = {feed: DELAY_MS.get(feed, delay_ms) for feed in FEED_TIME}

    def advance(self, rows: DataFrame, batch_id: int) -> None:
        event_ms = F.coalesce(*[F.col(f"{feed}.{time}") for feed, time in FEED_TIME.items()])
        seq, poll = (F.coalesce(*[F.col(f"{feed}.{c}") for feed in FEED_TIME]) for c in ("arrival_seq", "poll_no"))
        delivered = rows.where("feed <> 'feed_polls'").select("feed", seq.alias("arrival_seq"), event_ms.alias("event_ms"), poll.alias("poll_no"))
        events = self._new(delivered, "events", ["feed", "arrival_seq"], batch_id)

        # Whether an event is late depends on its poll and window alone, so these sums give all but the late events.
        start = tumble_start("event_ms", self.size_ms).alias("window_start_ms")
        sums = self.tables.save(events.groupBy("feed", "poll_no", start).agg(F.count(F.lit(1)).alias("n"), F.max("event_ms").alias("latest_ms")), "sums", batch_id)

        # The carried marks stand for a poll before all others.
        marks = self.tables.load("marks", batch_id - 1, MARKS).select("feed", "latest_ms", F.lit(BEFORE).alias("poll_no"))
        polls = self._delivered(rows, "feed_polls").select("poll_no").distinct()
        grid = polls.select("poll_no", F.explode(F.array(*map(F.lit, FEED_TIME))).alias("feed"))
        latest = marks.unionByName(grid.join(sums.groupBy("poll_no", "feed").agg(F.max("latest_ms").alias("latest_ms")), ["poll_no", "feed"], "left"))
        passed = keyed_scan(latest, ["feed"], ["poll_no"], [Prefix("before", "max", F.col("latest_ms"), inclusive=False)], seq_chunk("poll_no")) \
            .where(F.col("poll_no") > BEFORE)
        delay = F.create_map(*[F.lit(x) for pair in self.delays.items() for x in pair])[F.col("feed")]
        combined = F.when(F.count("before") == len(FEED_TIME), F.min(F.col("before") - delay))
        progress = self.tables.save(passed.groupBy("poll_no").agg(combined.alias("watermark_ms")), "progress", batch_id)
        self.tables.save(latest.groupBy("feed").agg(F.max("latest_ms").alias("latest_ms")), "marks", batch_id)

        progress = broadcast_if_small(progress)
        late = F.coalesce(F.col("window_start_ms") + self.size_ms <= F.col("watermark_ms"), F.lit(False))
        self.tables.save(events.withColumn("window_start_ms", start).join(progress, "poll_no").where(late)
                         .select("feed", "arrival_seq", "event_ms", "poll_no"), "late", batch_id)
        judged = sums.join(progress, "poll_no", "left").withColumn("late", late)
        total = lambda counted: F.sum(F.when(counted, F.col("n")).otherwise(0))
        counts = [total((F.col("feed") == feed) & ~F.col("late")).alias(name) for feed, name in COUNTS.items()]
        self.tables.save(judged.groupBy("window_start_ms").agg(*counts, total(F.col("late")).alias("late_events")), "counts", batch_id)
        self.tables.forget(["sums"], batch_id)
        self.tables.forget(["marks"], batch_id - 2)

    def late_events(self) -> DataFrame:
        """Each event that came after its window had closed, once."""
        return self.tables.all("late").drop("batch_id")

    def results(self) -> DataFrame:
        """One row per window with its counts so far and the first poll at which it was closed."""
        names = [*COUNTS.values(), "late_events"]
        windows = self.tables.all("counts").groupBy("window_start_ms").agg(*[F.sum(c).alias(c) for c in names])
        closed = self.tables.all("progress").where("watermark_ms IS NOT NULL") \
            .groupBy(tumble_start("watermark_ms", self.size_ms).alias("_rb_t")).agg(F.min("poll_no").alias("_rb_poll"))
        # A window is closed by the first poll whose watermark has reached its end.
        line = windows.withColumn("_rb_t", F.col("window_start_ms") + self.size_ms).withColumn("_rb_kind", F.lit(0)) \
            .unionByName(closed.withColumn("_rb_kind", F.lit(1)), allowMissingColumns=True)
        return keyed_scan(line, [], ["_rb_t", "_rb_kind"], [Suffix("closed_poll", "min", F.col("_rb_poll"))], seq_chunk("_rb_t", self.size_ms << 10)) \
            .where("_rb_kind = 0").select("window_start_ms", *names, "closed_poll")
