"""Jobs over sensor readings: time windows and sessions, watermark tracing,
late-data routing, allowed lateness, running statistics, jump and silence
alerts and approximate quantiles.

Rows sharing ``arrival_seq`` are copies of one reading.  The watermark is
global: the largest event time among earlier-arrived readings minus a delay.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.event_time import watermark_before
from riverbed.operators.scan import (SEQ_CHUNK, TIME_CHUNK_MS, Prefix, Shift, keyed_scan,
                                     seq_chunk, time_chunk)
from riverbed.operators.sketches import quantiles
from riverbed.operators.windows import sliding_starts, tumble_start
from riverbed.sinks.outputs import computed_once, output_dir, routed_outputs
from riverbed.sources.tables import distinct_arrivals, read_table, spread, task_count

SENSOR_COLUMNS = ["sensor_id", "temperature", "reading_ms", "arrival_seq"]

# Windows and sessions are put together within spans of one hour.
SPAN_MS = 3_600_000


def readings(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "sensor_readings", columns or SENSOR_COLUMNS)


def span_of(ms: Column, span_ms: int) -> Column:
    return F.floor(ms / F.lit(span_ms))


def readings_in_spans(spark: SparkSession, root: str, longest_ms: int, span_ms: int) -> DataFrame:
    """Distinct readings with a temperature in each span of time that needs them,
    which stands in ``_span``; partitioned by sensor and span.

    A reading belongs to its own span and, near a border, to those in which a
    window of up to ``longest_ms`` that holds it may start.  So every window is whole
    where its readings meet, and all kinds of windows share one shuffle."""
    feed = readings(spark, root)
    t = F.col("reading_ms")
    spans = F.sequence(span_of(t - F.lit(longest_ms - 1), span_ms), span_of(t, span_ms))
    return (feed.where(F.col("temperature").isNotNull())
            .withColumn("_span", F.explode_outer(spans))  # readings without a time stay, in no span
            .repartition(task_count(feed), "sensor_id", "_span")
            .dropDuplicates(["sensor_id", "_span", "arrival_seq"]).drop("arrival_seq"))


def window_averages(rows: DataFrame, kind: str, size_ms: int, slide_ms: int, span_ms: int) -> DataFrame:
    """Average and count per sensor and window, a window starting every ``slide_ms``;
    ``rows`` are readings in the spans in which their windows start."""
    starts = sliding_starts("reading_ms", size_ms, slide_ms)
    own = F.filter(starts, lambda start: span_of(start, span_ms) == F.col("_span"))
    return (rows.withColumn("window_start_ms", F.explode(own))
            .groupBy("sensor_id", "_span", "window_start_ms")
            .agg(F.avg("temperature").alias("value"), F.count(F.lit(1)).alias("n"))
            .select(F.lit(kind).alias("kind"), "sensor_id", "window_start_ms",
                    (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"), "value", "n"))


def session_report(rows: DataFrame, gap_ms: int, span_ms: int) -> DataFrame:
    """True maximum and count per sensor per session (gap ``gap_ms``); a
    session ends at its last reading plus the gap.

    Sessions are found within spans of time.  Only those so near a border that
    they may go on beyond it are shuffled again and joined up."""
    t, gap = F.col("reading_ms"), F.lit(gap_ms)

    def totals(parts: DataFrame, value: Column, n: Column, last: Column, *keys: str) -> DataFrame:
        return parts.groupBy("sensor_id", *keys, "window_start_ms").agg(
            F.max(value).alias("value"), n.alias("n"), F.max(last).alias("_last"))

    def started(rows: DataFrame, first: str, last: str, *keys: str) -> DataFrame:
        order = Window.partitionBy("sensor_id", *keys).orderBy(first)
        goes_on = F.col(first) - F.lag(last).over(order) <= gap
        return (rows.withColumn("_opens", F.when(goes_on, None).otherwise(F.col(first)))
                .withColumn("window_start_ms", F.max("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))))

    own = rows.where(F.col("_span").eqNullSafe(span_of(t, span_ms)))
    found = totals(started(own, "reading_ms", "reading_ms", "_span"), F.col("temperature"), F.count(F.lit(1)), t, "_span")
    begin = F.col("_span") * F.lit(span_ms)
    near = (F.col("window_start_ms") - gap < begin) | (F.col("_last") + gap >= begin + F.lit(span_ms))
    # Never null, or Spark would infer a filter for one branch only and shuffle the readings for each.
    at_border = F.coalesce(near, F.lit(False))
    parts = found.where(at_border).withColumnRenamed("window_start_ms", "_first")
    joined = totals(started(parts, "_first", "_last"), F.col("value"), F.sum("n"), F.col("_last"))
    return (found.where(~at_border).drop("_span").unionByName(joined)
            .select(F.lit("session").alias("kind"), "sensor_id", "window_start_ms",
                    (F.col("_last") + gap).alias("window_end_ms"), "value", "n"))


def sensor_windows(spark: SparkSession, root: str, size_ms: int = 3000,
                   slide_size_ms: int = 4000, slide_ms: int = 2000, gap_ms: int = 2000,
                   chunk_ms: int = SPAN_MS, rows: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three window outputs, one DataFrame per kind, all from the same
    ``rows`` (see :func:`readings_in_spans`)."""
    if rows is None:
        rows = readings_in_spans(spark, root, max(size_ms, slide_size_ms), chunk_ms)
    return {"tumbling": window_averages(rows, "tumbling", size_ms, size_ms, chunk_ms),
            "sliding": window_averages(rows, "sliding", slide_size_ms, slide_ms, chunk_ms),
            "session": session_report(rows, gap_ms, chunk_ms)}


def sensor_window_report(spark: SparkSession, root: str, size_ms: int = 3000,
                         slide_size_ms: int = 4000, slide_ms: int = 2000, gap_ms: int = 2000,
                         chunk_ms: int = SPAN_MS, out_dir: str | None = None) -> DataFrame:
    """Tumbling, sliding and session windows per sensor, each written to its
    own output folder; returns the three read back, tagged by ``kind``.

    The feed is read and shuffled once: the distinct readings stay on the
    executors' disks, partitioned as all three outputs need them, until these are written."""
    rows = readings_in_spans(spark, root, max(size_ms, slide_size_ms), chunk_ms).persist(StorageLevel.DISK_ONLY)
    try:
        parts = sensor_windows(spark, root, size_ms, slide_size_ms, slide_ms, gap_ms, chunk_ms, rows)
        paths = routed_outputs(parts, output_dir(spark, "sensor_window_report", out_dir))
    finally:
        rows.unpersist()
    back = [spark.read.parquet(paths[k]) for k in ("tumbling", "sliding", "session")]
    return back[0].unionByName(back[1]).unionByName(back[2])


def with_watermark(spark: SparkSession, root: str, delay_ms: int,
                   chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Each distinct reading with ``watermark_ms`` as of its arrival."""
    return watermark_before(readings(spark, root), "arrival_seq", "reading_ms", delay_ms,
                            "watermark_ms", chunk_size)


def sensor_watermark_trace(spark: SparkSession, root: str, delay_ms: int = 2000,
                           chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Every reading with the watermark at its arrival and whether it is behind it."""
    wm = with_watermark(spark, root, delay_ms, chunk_size)
    return wm.select("sensor_id", "arrival_seq", "reading_ms", "watermark_ms",
                     F.coalesce(F.col("reading_ms") < F.col("watermark_ms"),
                                F.lit(False)).alias("is_late"))


def late_split(spark: SparkSession, root: str, size_ms: int = 3000, delay_ms: int = 2000,
               chunk_size: int = SEQ_CHUNK) -> tuple[DataFrame, DataFrame]:
    """(main, late): window averages over on-time readings, and every reading
    whose window had closed (window end <= watermark) when it arrived."""
    wm = with_watermark(spark, root, delay_ms, chunk_size) \
        .withColumn("window_start_ms", tumble_start("reading_ms", size_ms))
    is_late = F.coalesce(F.col("window_start_ms") + F.lit(size_ms) <= F.col("watermark_ms"),
                         F.lit(False))
    tagged = computed_once(wm.withColumn("_late", is_late))
    main = (tagged.where(~F.col("_late") & F.col("temperature").isNotNull())
            .groupBy("sensor_id", "window_start_ms")
            .agg(F.avg("temperature").alias("avg_temperature"), F.count(F.lit(1)).alias("n"))
            .select("sensor_id", "window_start_ms",
                    (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
                    "avg_temperature", "n"))
    late = tagged.where("_late").select(*SENSOR_COLUMNS)
    return main, late


def sensor_late_data_job(spark: SparkSession, root: str, size_ms: int = 3000,
                         delay_ms: int = 2000, chunk_size: int = SEQ_CHUNK,
                         out_dir: str | None = None) -> DataFrame:
    """Window averages over on-time readings and the late readings, written
    to separate outputs (``windows`` and ``late``) from one computation of
    the watermark; returns the window averages read back."""
    main, late = late_split(spark, root, size_ms, delay_ms, chunk_size)
    paths = routed_outputs({"windows": main, "late": late},
                           output_dir(spark, "sensor_late_data_job", out_dir))
    return spark.read.parquet(paths["windows"])


def sensor_windows_allowed_lateness(spark: SparkSession, root: str, size_ms: int = 3000,
                                    delay_ms: int = 2000, grace_ms: int = 2000,
                                    chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Window averages where readings up to ``grace_ms`` behind the window end
    still revise it; later ones are dropped and counted."""
    wm = with_watermark(spark, root, delay_ms, chunk_size) \
        .withColumn("window_start_ms", tumble_start("reading_ms", size_ms)) \
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    end, mark = F.col("window_end_ms"), F.col("watermark_ms")
    cls = (F.when(mark.isNull() | (end > mark), F.lit("on_time"))
           .when(mark < end + F.lit(grace_ms), F.lit("revising"))
           .otherwise(F.lit("late")))
    t = wm.withColumn("_cls", cls)
    counted = F.col("_cls") != "late"
    temp = F.when(counted, F.col("temperature"))
    return (t.groupBy("sensor_id", "window_start_ms", "window_end_ms")
            .agg(F.avg(temp).alias("avg_temperature"),
                 F.count(temp).alias("n"),
                 F.count(F.when(F.col("_cls") == "revising", 1)).alias("revisions"),
                 F.count(F.when(F.col("_cls") == "late", 1)).alias("dropped")))


def sensor_running_stats(spark: SparkSession, root: str,
                         chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Per sensor in arrival order: count, average, minimum and maximum of
    the non-null temperatures so far."""
    t = F.col("temperature")
    out = keyed_scan(readings(spark, root), ["sensor_id"], ["arrival_seq"],
                     [Prefix("n", "count", t), Prefix("_sum", "sum", t),
                      Prefix("min_temp", "min", t), Prefix("max_temp", "max", t)],
                     seq_chunk("arrival_seq", chunk_size), ["arrival_seq"])
    return out.select("sensor_id", "arrival_seq", F.col("n").cast("long").alias("n"),
                      (F.col("_sum") / F.col("n")).alias("avg_temp"), "min_temp", "max_temp")


def sensor_jump_alerts(spark: SparkSession, root: str, threshold: float = 10.0,
                       chunk_ms: int = TIME_CHUNK_MS, out_dir: str | None = None) -> DataFrame:
    """Readings whose temperature differs from the sensor's previous reading
    (in event-time order) by more than ``threshold``, written to their own
    alert output and returned read back."""
    alerts = jump_alerts(spark, root, threshold, chunk_ms)
    path = routed_outputs({"alerts": alerts}, output_dir(spark, "sensor_jump_alerts", out_dir))
    return spark.read.parquet(path["alerts"])


def jump_alerts(spark: SparkSession, root: str, threshold: float = 10.0,
                chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """The jump alerts as a DataFrame (see :func:`sensor_jump_alerts`)."""
    df = readings(spark, root).where(F.col("temperature").isNotNull())
    prev = keyed_scan(df, ["sensor_id"], ["reading_ms", "arrival_seq"],
                      [Shift("prev_temperature", F.col("temperature"), -1)],
                      time_chunk("reading_ms", chunk_ms), ["arrival_seq"])
    jump = F.col("temperature") - F.col("prev_temperature")
    return (prev.withColumn("jump", jump)
            .where(F.abs(F.col("jump")) > F.lit(threshold))
            .select("sensor_id", "arrival_seq", "reading_ms", "temperature",
                    "prev_temperature", "jump"))


def sensor_silence_alerts(spark: SparkSession, root: str, after_ms: int = 600_000,
                          chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """An alert for each reading time not followed by another reading of the
    sensor within ``after_ms`` (the last reading alerts only once the feed's
    latest time has passed the deadline)."""
    all_times = readings(spark, root, ["sensor_id", "reading_ms"])
    latest = all_times.select(F.max("reading_ms")).scalar()
    times = all_times.distinct()
    nxt = keyed_scan(times, ["sensor_id"], ["reading_ms"],
                     [Shift("next_reading_ms", F.col("reading_ms"), +1)],
                     time_chunk("reading_ms", chunk_ms))
    deadline = F.col("reading_ms") + F.lit(after_ms)
    fires = (F.col("next_reading_ms") > deadline) | (
        F.col("next_reading_ms").isNull() & (deadline <= latest))
    return nxt.where(fires).select("sensor_id", F.col("reading_ms").alias("last_reading_ms"),
                                   deadline.alias("alert_ms"), "next_reading_ms")


def approx_temperature_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of temperature per sensor
    (rank error at most 1/accuracy of the sensor's count)."""
    df = spread(readings(spark, root, ["sensor_id", "temperature", "arrival_seq"]), "arrival_seq") \
        .dropDuplicates(["sensor_id", "arrival_seq"]).where(F.col("temperature").isNotNull())
    q = (df.groupBy("sensor_id")
         .agg(F.count(F.lit(1)).alias("n"),
              quantiles("temperature", [0.5, 0.95, 0.99], accuracy).alias("_q")))
    return q.select("sensor_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"))


def sensor_outlier_cleaning(spark: SparkSession, root: str, limit: float = 10.0, out_dir: str | None = None) -> DataFrame:
    """Per sensor and UTC day: the exact median temperature, and the average without outliers.

    Readings more than ``limit`` degrees from their day's median are outliers and
    go to the ``outliers`` output.  The median is taken from counts per
    temperature, so a busy sensor's readings are reduced before the shuffle."""
    df = distinct_arrivals(readings(spark, root).where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))) \
        .withColumn("day_start_ms", tumble_start("reading_ms", 86_400_000))
    day = ["sensor_id", "day_start_ms"]
    medians = df.groupBy(*day).agg(F.percentile("temperature", F.lit(0.5)).alias("median_temperature"))
    judged = computed_once(df.join(medians, day).withColumn("outlier", F.round(F.abs(F.col("temperature") - F.col("median_temperature")), 6) > limit))
    clean = F.when(~F.col("outlier"), F.col("temperature"))
    report = judged.groupBy(*day, "median_temperature").agg(F.count(clean).alias("n_clean"), F.count(F.when(F.col("outlier"), 1)).alias("n_outliers"),
                                                            F.avg(clean).alias("avg_temperature"))
    paths = routed_outputs({"report": report, "outliers": judged.where("outlier").select(*SENSOR_COLUMNS)},
                           output_dir(spark, "sensor_outlier_cleaning", out_dir))
    return spark.read.parquet(paths["report"])
