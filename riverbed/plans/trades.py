"""Jobs over trade ticks: percent-change alerts, OHLC bars and VWAP."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.scan import SEQ_CHUNK, Shift, keyed_scan, seq_chunk
from riverbed.operators.windows import sliding_starts, tumble_start
from riverbed.sinks.outputs import computed_once, output_dir, routed_outputs
from riverbed.sources.tables import distinct_arrivals, read_table

TRADE_COLUMNS = ["symbol", "price", "volume", "trade_ms", "arrival_seq"]


def trades(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "trade_ticks", columns or TRADE_COLUMNS)


def price_changes(spark: SparkSession, root: str, alert_pct: float = 1.0,
                  chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Every trade with the percent change against the symbol's previous trade
    in arrival order (null after a first or zero price) and an alert flag."""
    df = trades(spark, root, ["symbol", "price", "arrival_seq"])
    prev = keyed_scan(df, ["symbol"], ["arrival_seq"],
                      [Shift("prev_price", F.col("price"), -1)],
                      seq_chunk("arrival_seq", chunk_size), ["arrival_seq"])
    pct = F.try_divide(F.col("price") - F.col("prev_price"),
                       F.when(F.col("prev_price") != 0.0, F.col("prev_price"))) * F.lit(100.0)
    # The first trade of a symbol is the only one without a previous price
    # (prices are never null).
    return prev.select(
        "symbol", "arrival_seq", "price", "prev_price", pct.alias("pct_change"),
        F.col("prev_price").isNull().alias("is_first"),
        F.coalesce(F.abs(pct) > F.lit(alert_pct), F.lit(False)).alias("is_alert"))


def trade_change_alerts(spark: SparkSession, root: str, alert_pct: float = 1.0,
                        chunk_size: int = SEQ_CHUNK, out_dir: str | None = None) -> DataFrame:
    """Every trade with its change (main output) and, separately, the alert
    rows; both written from one computation.  Returns the main output read
    back."""
    changes = computed_once(price_changes(spark, root, alert_pct, chunk_size))
    paths = routed_outputs({"trades": changes, "alerts": changes.where("is_alert")},
                           output_dir(spark, "trade_change_alerts", out_dir))
    return spark.read.parquet(paths["trades"])


def trade_ohlc_bars(spark: SparkSession, root: str, bar_ms: int = 60_000) -> DataFrame:
    """Open, high, low, close, volume and trade count per symbol and bar; bad
    ticks (price 0.0) are ignored.  First and last come from min/max of
    (time, arrival) structs, which aggregate map-side."""
    df = distinct_arrivals(trades(spark, root)).where(F.col("price") != 0.0) \
        .withColumn("bar_start_ms", tumble_start("trade_ms", bar_ms))
    key = F.struct("trade_ms", "arrival_seq", "price")
    bars = df.groupBy("symbol", "bar_start_ms").agg(
        F.min(key).alias("_first"), F.max(key).alias("_last"),
        F.max("price").alias("high_price"), F.min("price").alias("low_price"),
        F.sum(F.col("volume").cast("long")).alias("volume"), F.count(F.lit(1)).alias("trades"))
    return bars.select("symbol", "bar_start_ms", F.col("_first.price").alias("open_price"),
                       "high_price", "low_price", F.col("_last.price").alias("close_price"),
                       "volume", "trades")


def trade_vwap_windows(spark: SparkSession, root: str, size_ms: int = 300_000,
                       slide_ms: int = 60_000) -> DataFrame:
    """Volume and volume-weighted average price per symbol per sliding window."""
    df = distinct_arrivals(trades(spark, root)).where(F.col("price") != 0.0) \
        .withColumn("window_start_ms", F.explode(sliding_starts("trade_ms", size_ms, slide_ms)))
    agg = df.groupBy("symbol", "window_start_ms").agg(
        F.sum(F.col("volume").cast("long")).alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("_pv"))
    return agg.select("symbol", "window_start_ms",
                      (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
                      "volume",
                      F.when(F.col("volume") != 0, F.col("_pv") / F.col("volume")).alias("vwap"))
