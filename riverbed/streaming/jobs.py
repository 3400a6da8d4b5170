"""Restartable streaming jobs over the order feed and landed files.

Every job runs with a checkpoint folder: offsets, keyed state and sink
commits live there, so stopping and starting the job again continues where
it stopped.  :func:`run_available` processes everything that has arrived and
stops (``availableNow``), which is how a scheduled incremental job runs.
Sinks are idempotent per micro-batch (each batch overwrites only its own
output), so a batch replayed after a failure writes the same rows again
instead of adding copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from riverbed.operators.scan import Prefix, keyed_scan, seq_chunk
from riverbed.plans.ingest import parse_csv_orders, relay
from riverbed.plans.orders import CUSTOMER_ORDER_STATS_SQL, ORDERS_VIEW
from riverbed.session import RECOMMENDED_CONF
from riverbed.sinks.batch_tables import BatchTables
from riverbed.sinks.keyed_table import KeyedTable
from riverbed.sinks.outputs import computed_once
from riverbed.sources.files import landed_text, numbered_lines
from riverbed.streaming.event_time import timed_interval_join, with_event_time
from riverbed.streaming.stateful import sum_changelog_stream

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()), T.StructField("order_ms", T.LongType()),
    T.StructField("arrival_seq", T.LongType())])

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state via transformWithStateInPandas needs the RocksDB store."""
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])


def read_landed_stream(spark: SparkSession, source: str, schema: T.StructType | str, max_files: int | None = None) -> DataFrame:
    """Parquet files landing in ``source`` as a stream; a micro-batch takes at
    most ``max_files`` of them, or all that are new."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source)


def read_order_stream(spark: SparkSession, source: str, max_files: int | None = 1) -> DataFrame:
    """The order feed as a stream of Parquet files landing in ``source``."""
    return read_landed_stream(spark, source, ORDER_SCHEMA, max_files)


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available, however long it takes, then stop; fail on error."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


STATE = "customer_id string, total double, count long, last_seq long"


def running_total_job(spark: SparkSession, source: str, out_dir: str, checkpoint: str, columns: dict[str, str],
                      max_files: int | None = 1, state: DataFrame | None = None, only: Column | None = None,
                      after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Running total and count per customer for each order event.

    ``columns`` names the output columns for ``running_total`` and
    ``running_count``.  Each micro-batch scans its events together with one row
    per customer that sums up all earlier ones, so a busy customer is spread over
    tasks.  It overwrites its own ``batch_id=N`` folder: a batch that runs again
    writes the same rows.  Events that an earlier batch applied are skipped; a new
    one behind its customer's last would change totals that are already out, so
    it fails the job instead of being lost.
    """
    tables = BatchTables(spark, f"{checkpoint}/tables")

    def write_batch(df: DataFrame, batch_id: int) -> None:
        before = state.select(*tables.load("totals", -1, STATE).columns) if state is not None and batch_id == 0 \
            else tables.load("totals", batch_id - 1, STATE)
        events = df.select("customer_id", "amount", "arrival_seq")
        if state is not None:  # what the job before this one applied
            applied = state.select("customer_id", F.col("last_seq").alias("_rb_applied"))
            events = events.join(applied, "customer_id", "left") \
                .where(F.col("_rb_applied").isNull() | (F.col("arrival_seq") > F.col("_rb_applied"))).drop("_rb_applied")
        fresh = not_in_earlier_batches(events, out_dir, batch_id)
        rows = before.select("customer_id", F.col("total").alias("amount"), F.col("last_seq").alias("arrival_seq"), "count", F.lit(0).alias("_rb_new")) \
            .unionByName(fresh.select("customer_id", "amount", "arrival_seq", F.lit(1).cast("long").alias("count"), F.lit(1).alias("_rb_new")))
        is_new = F.col("_rb_new") == 1
        running = keyed_scan(rows, ["customer_id"], ["_rb_new", "arrival_seq"],
                             [Prefix("running_total", "sum", F.col("amount")), Prefix("running_count", "sum", F.col("count")),
                              Prefix("_rb_last", "max", F.when(~is_new, F.col("arrival_seq")))],
                             F.when(is_new, seq_chunk("arrival_seq")).otherwise(-(1 << 62))).where(is_new)
        values = {"running_total": F.coalesce("running_total", F.lit(0.0)), "running_count": F.col("running_count")}
        behind = F.concat(F.lit("customer "), "customer_id", F.lit(": new event "), "arrival_seq", F.lit(" arrived behind the last one applied"))
        in_order = F.coalesce(F.col("arrival_seq") > F.col("_rb_last"), F.lit(True)) | F.raise_error(behind).cast("boolean")
        running.where(in_order).select("customer_id", "arrival_seq", *[values[c].alias(name) for c, name in columns.items()]) \
            .write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        after = rows.groupBy("customer_id").agg(F.sum("amount").alias("total"), F.sum("count").alias("count"), F.max("arrival_seq").alias("last_seq"))
        tables.save(after, "totals", batch_id)
        tables.forget(["totals"], batch_id - 2)
        if after_write is not None:
            after_write(batch_id)

    orders = read_order_stream(spark, source, max_files)
    return run_available((orders if only is None else orders.where(only)).writeStream
                         .foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def resumable_totals(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     max_files: int | None = 1) -> StreamingQuery:
    """Running total per customer for each event; a restart neither loses nor repeats rows."""
    return running_total_job(spark, source, out_dir, checkpoint, {"running_total": "running_total"}, max_files)


def replay_safe_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       max_files: int | None = 1,
                       after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Per-customer order counter whose output stays the same when a batch runs
    again.  ``after_write`` is called with the batch id once its rows are written
    (a hook for failure drills)."""
    return running_total_job(spark, source, out_dir, checkpoint, {"running_count": "order_count"}, max_files, after_write=after_write)


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows written by a per-batch sink, without the batch column."""
    return spark.read.parquet(out_dir).drop("batch_id")


def not_in_earlier_batches(df: DataFrame, folder: str, batch_id: int, keys: tuple[str, ...] = ("arrival_seq",)) -> DataFrame:
    """``df`` without copies, and without events that batches before
    ``batch_id`` left under ``folder``.

    Events are told apart by their own position (the last of ``keys``, within
    the others), so they may arrive in any order.  Only the keys are read, and
    of those only the files whose range of positions meets the batch's.
    """
    fresh = computed_once(df.dropDuplicates(list(keys)))
    low, high = fresh.agg(F.min(keys[-1]), F.max(keys[-1])).first()
    if batch_id == 0 or low is None:
        return fresh
    schema = T.StructType([*(df.schema[k] for k in keys), T.StructField("batch_id", T.LongType())])
    seen = df.sparkSession.read.schema(schema).option("basePath", folder).parquet(f"{folder}/batch_id=*") \
        .where((F.col("batch_id") < batch_id) & F.col(keys[-1]).between(low, high))
    return fresh.join(seen.select(*keys), list(keys), "left_anti")


TOTALS = T.StructType([
    T.StructField("orders", T.LongType()), T.StructField("total", T.DecimalType(18, 2)),
    T.StructField("last_seq", T.LongType())])
UPSERT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), *TOTALS.fields,
    T.StructField("batch", T.LongType()), T.StructField("before", TOTALS)])


def upsert_order_totals(table: KeyedTable, events: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of order events into the per-customer totals.

    The positions each batch applied are kept beside the table, so an event
    counts once whichever batches bring it.  Every row also keeps its values
    from before the last batch that changed it: a batch that runs again after a
    failure starts from those.
    """
    applied = f"{table.path}-applied"
    fresh = computed_once(not_in_earlier_batches(events.select("customer_id", "amount", "arrival_seq"), applied, batch_id))
    fresh.select("arrival_seq").write.mode("overwrite").parquet(f"{applied}/batch_id={batch_id}")
    delta = fresh.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("amount").cast("decimal(18,2)")).alias("_t"),
                                             F.max("arrival_seq").alias("_s"))

    def combine(old: DataFrame, delta: DataFrame) -> DataFrame:
        now = F.struct("orders", "total", "last_seq")
        j = old.join(delta, "customer_id", "full") \
            .withColumn("_b", F.when(F.col("batch") == batch_id, F.col("before")).otherwise(now))
        total = F.coalesce(F.col("_b.total") + F.col("_t"), F.col("_b.total"), F.col("_t"))
        changed = F.struct((F.coalesce("_b.orders", F.lit(0)) + F.col("_n")).alias("orders"), total.cast("decimal(18,2)").alias("total"),
                           F.greatest("_b.last_seq", "_s").alias("last_seq"), F.lit(batch_id).cast("long").alias("batch"), F.col("_b").alias("before"))
        kept = F.struct("orders", "total", "last_seq", "batch", "before")
        return j.select("customer_id", F.when(F.col("_n").isNull(), kept).otherwise(changed).alias("r")).select("customer_id", "r.*")

    table.rewrite(delta, combine)


def read_order_totals(table: KeyedTable) -> DataFrame:
    """Orders, total and last position per customer."""
    return table.read().select("customer_id", "orders", "total", "last_seq")


def stream_upsert(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                  max_files: int | None = 1) -> StreamingQuery:
    """Keep ``table`` current by upserting each micro-batch's orders."""
    return run_available(
        read_order_stream(spark, source, max_files).writeStream
        .foreachBatch(lambda df, batch_id: upsert_order_totals(table, df, batch_id))
        .option("checkpointLocation", checkpoint))


def export_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state of a stopped running-total job as a table: one row per
    customer with total, count and last_seq."""
    totals = BatchTables(spark, f"{checkpoint}/tables").all("totals", spark.createDataFrame([], STATE).schema)
    last = totals.agg(F.max("batch_id")).first()[0]
    return totals.where(F.col("batch_id") == last).drop("batch_id")


def totals_from_state(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      state: DataFrame | None = None, min_seq: int | None = None,
                      max_seq: int | None = None, state_partitions: int | None = None,
                      max_files: int | None = 1) -> StreamingQuery:
    """Running totals over the events with ``min_seq < arrival_seq <= max_seq``,
    going on from ``state`` (see :func:`export_state`), possibly with another
    number of partitions."""
    only = F.lit(True)
    if min_seq is not None:
        only &= F.col("arrival_seq") > F.lit(min_seq)
    if max_seq is not None:
        only &= F.col("arrival_seq") <= F.lit(max_seq)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions or before))
        return running_total_job(spark, source, out_dir, checkpoint, {"running_total": "running_total"}, max_files, state, only)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def archive_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                   max_rows: int, max_files: int | None = 1) -> StreamingQuery:
    """Archive the order stream as Parquet files of at most ``max_rows`` rows.

    Each micro-batch writes its own ``batch_id=N`` folder, which a replay
    overwrites.  An event that an earlier batch archived is not archived again,
    in whatever order events arrive."""

    def write_batch(df: DataFrame, batch_id: int) -> None:
        (not_in_earlier_batches(df, out_dir, batch_id).select(*df.columns)
         .write.mode("overwrite").option("maxRecordsPerFile", max_rows).parquet(f"{out_dir}/batch_id={batch_id}"))

    return run_available(read_order_stream(spark, source, max_files).writeStream
                         .foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ORDER_SCHEMA).parquet(f"{out_dir}/batch_id=*")


def ingest_landing(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                   max_files: int = 50) -> StreamingQuery:
    """Pick up CSV order files landing under ``landing``; each file is
    processed once (the source remembers the files it has taken).  Valid
    lines go to ``out_dir/data`` and invalid ones to ``out_dir/quarantine``,
    each micro-batch into its own folder so a replay overwrites it."""

    def write_batch(df: DataFrame, batch_id: int) -> None:
        good, bad = parse_csv_orders(numbered_lines(df, landing))
        good.write.mode("overwrite").parquet(f"{out_dir}/data/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    lines = landed_text(spark.readStream.option("maxFilesPerTrigger", max_files), landing)
    return run_available(lines.writeStream.foreachBatch(write_batch)
                         .option("checkpointLocation", checkpoint))


STATS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("order_count", T.LongType()),
    T.StructField("total", T.DecimalType(18, 2))])


def order_stats_sql_stream(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                           max_files: int | None = 1, delay_ms: int = 3 * 3_600_000) -> StreamingQuery:
    """Per-customer order count and total in SQL over a view of the order stream.

    The stream is declared as the ``order_events`` view (replayed rows dropped
    within the event-time watermark, since copies share their order time) and
    queried with the same SQL as the batch report.  In update mode each
    micro-batch emits the customers whose result changed, and those rows
    replace the stored ones in ``table``."""
    events = with_event_time(read_order_stream(spark, source, max_files), "order_ms", delay_ms) \
        .dropDuplicatesWithinWatermark(["arrival_seq"])
    events.createOrReplaceTempView(ORDERS_VIEW)
    stats = spark.sql(CUSTOMER_ORDER_STATS_SQL)

    def merge(df: DataFrame, _batch_id: int) -> None:
        latest = df.select(*[F.col(f.name).cast(f.dataType) for f in STATS_SCHEMA.fields])
        table.rewrite(latest, lambda old, new: old.join(new.select("customer_id"), "customer_id",
                                                        "left_anti").unionByName(new))

    return run_available(stats.writeStream.outputMode("update").foreachBatch(merge)
                         .option("checkpointLocation", checkpoint))


def total_changelog_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           max_files: int | None = 1) -> StreamingQuery:
    """Every change of the per-customer total, from SQL over a view of the
    order stream, appended to Parquet at ``out_dir``."""
    use_rocksdb_state(spark)
    read_order_stream(spark, source, max_files).createOrReplaceTempView(ORDERS_VIEW)
    events = spark.sql(f"SELECT customer_id, amount, arrival_seq FROM {ORDERS_VIEW}")
    return run_available(sum_changelog_stream(events).writeStream.format("parquet")
                         .outputMode("append").option("path", out_dir)
                         .option("checkpointLocation", checkpoint))


SENSOR_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()), T.StructField("temperature", T.DoubleType()),
    T.StructField("reading_ms", T.LongType()), T.StructField("arrival_seq", T.LongType())])


def late_split_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      size_ms: int = 3000, delay_ms: int = 2000, max_files: int | None = 1,
                      spread: int = 64) -> StreamingQuery:
    """Route readings whose tumbling window had already closed when they
    arrived (window end <= watermark) to ``out_dir/late``; the rest go to
    ``out_dir/on_time``, each micro-batch into its own folder.

    Spark's own window aggregation drops such rows silently; a grouped
    pandas function with state (but no timeout) still receives them together
    with the current watermark.  Tagging keeps no state, so rows are grouped
    by a hash of their arrival position: a busy sensor is spread over
    ``spread`` groups.  The watermark advances between micro-batches, so a
    row is judged against the rows of earlier micro-batches."""
    stream = (spark.readStream.schema(SENSOR_SCHEMA).option("maxFilesPerTrigger", max_files)
              .parquet(source))
    timed = with_event_time(stream, "reading_ms", delay_ms) \
        .withColumn("_rb_spread", F.pmod(F.xxhash64("arrival_seq"), F.lit(spread)))
    out_schema = T.StructType(SENSOR_SCHEMA.fields + [T.StructField("is_late", T.BooleanType())])
    cols = [f.name for f in SENSOR_SCHEMA.fields]

    def tag(_key, batches, state):
        import pandas as pd
        mark = state.getCurrentWatermarkMs()
        for pdf in batches:
            pdf = pdf.drop_duplicates(subset=["arrival_seq"])
            end = (pdf["reading_ms"] // size_ms) * size_ms + size_ms
            late = (end <= mark) if mark > 0 else pd.Series(False, index=pdf.index)
            yield pdf[cols].assign(is_late=late.astype(bool))

    tagged = timed.groupBy("_rb_spread").applyInPandasWithState(
        tag, out_schema, T.StructType([T.StructField("unused", T.LongType())]), "append",
        GroupStateTimeout.NoTimeout)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            df.where("is_late").drop("is_late").write.mode("overwrite") \
                .parquet(f"{out_dir}/late/batch_id={batch_id}")
            df.where(~F.col("is_late")).drop("is_late").write.mode("overwrite") \
                .parquet(f"{out_dir}/on_time/batch_id={batch_id}")
        finally:
            df.unpersist()

    return run_available(tagged.writeStream.foreachBatch(write_batch)
                         .option("checkpointLocation", checkpoint))


MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()), T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType())])


def relay_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Relay a topic's messages, landed as files, to an output topic kept as files.

    The first run starts at the earliest message and later ones go on from the
    committed progress.  A message delivered again, in any later batch, is
    relayed once."""
    def write_batch(df: DataFrame, batch_id: int) -> None:
        fresh = not_in_earlier_batches(df, out_dir, batch_id, ("topic", "topic_partition", "msg_offset"))
        relay(fresh).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return run_available(read_landed_stream(spark, source, MESSAGE_SCHEMA, max_files).writeStream
                         .foreachBatch(write_batch).option("checkpointLocation", checkpoint))


SHIPMENT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("status_ms", T.LongType())])


def shipment_join_stream(spark: SparkSession, orders: str, shipments: str, out_dir: str, checkpoint: str,
                         lower_ms: int = -2000, upper_ms: int = 5000, delay_ms: int = 3 * 3_600_000,
                         max_files: int | None = None) -> StreamingQuery:
    """Join the order and shipment streams on the order, with
    ``lower_ms <= status_ms - order_ms <= upper_ms``, appended to ``out_dir``.

    Both streams carry a watermark of ``delay_ms``, after which Spark drops the
    rows kept for the join and for recognising copies.  A row further behind the
    slower stream than that finds no partner."""
    o = with_event_time(read_landed_stream(spark, orders, ORDER_SCHEMA, max_files), "order_ms", delay_ms, "_rb_lt") \
        .dropDuplicatesWithinWatermark(["arrival_seq"])
    s = with_event_time(read_landed_stream(spark, shipments, SHIPMENT_SCHEMA, max_files), "status_ms", delay_ms, "_rb_rt") \
        .dropDuplicatesWithinWatermark(["order_id", "status", "status_ms"])
    pairs = timed_interval_join(o, s, ["order_id"], lower_ms, upper_ms) \
        .select("l.order_id", "l.arrival_seq", "l.order_ms", "r.status", "r.status_ms")
    return run_available(pairs.writeStream.format("parquet").outputMode("append")
                         .option("path", out_dir).option("checkpointLocation", checkpoint))
