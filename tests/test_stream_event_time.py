"""Watermarked stream operators equal their batch forms on in-order input
once a final row far in the future has closed every window."""

import time

from pyspark.sql import functions as F

from riverbed.plans import sensors
from riverbed.streaming.event_time import interval_join_stream, window_aggregate_stream
from riverbed.streaming.jobs import run_available
from tests.tables import ORDERS, SENSORS, SHIPMENTS, rows_of, write

READINGS = [("s1", 22.5, 1000), ("s1", 23.1, 2000), ("s2", 18.3, 1500), ("s1", 22.8, 4000),
            ("s2", 19.0, 3500), ("s1", 24.0, 5000), ("s2", 20.5, 6000), ("s1", 25.2, 7000)]


def land(spark, rows, schema, folder, parts=3):
    step = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        if chunk:
            spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(folder)
            time.sleep(0.02)


def run_to_table(spark, df, out, ck):
    run_available(df.writeStream.format("parquet").outputMode("append")
                  .option("path", out).option("checkpointLocation", ck))
    return spark.read.parquet(out)


def test_stream_windows_equal_batch(spark, tmp_path):
    rows = [(*r, i) for i, r in enumerate(READINGS, start=1)]
    rows.append(("s9", 0.0, 10_000_000, 99))  # closes every window; removed below
    land(spark, rows, SENSORS, f"{tmp_path}/src")
    schema = spark.read.parquet(f"{tmp_path}/src").schema
    for kind, kw in (("tumbling", {"size_ms": 3000}),
                     ("sliding", {"size_ms": 4000, "slide_ms": 2000}),
                     ("session", {"size_ms": 0, "session_gap_ms": 2000})):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
            .parquet(f"{tmp_path}/src")
        agg = window_aggregate_stream(stream, ["sensor_id"], "reading_ms", 1000,
                                      [F.count(F.lit(1)).alias("n")], **kw)
        got = run_to_table(spark, agg, f"{tmp_path}/{kind}", f"{tmp_path}/ck_{kind}") \
            .where("sensor_id != 's9'")
        write(spark, str(tmp_path), "sensor_readings", rows[:-1], SENSORS)
        want = sensors.sensor_window_report(spark, str(tmp_path)).where(f"kind = '{kind}'")
        got_rows = rows_of(got, "sensor_id", "window_start_ms", "n")
        if kind == "session":  # a session ends at its last row plus the gap in both
            assert rows_of(got, "window_end_ms") == rows_of(want, "window_end_ms")
        assert got_rows == rows_of(want, "sensor_id", "window_start_ms", "n")


def test_stream_interval_join_equals_batch(spark, tmp_path):
    base = 1_772_323_200_000  # event times in 2026, as in the feeds
    orders = [(f"o{i}", "c", 1.0, base + i * 1000, i) for i in range(1, 9)]
    ships = [(f"o{i}", "S", base + i * 1000 + d) for i in range(1, 9)
             for d in (-2500, -2000, 0, 5000, 5001)]
    land(spark, orders, ORDERS, f"{tmp_path}/o")
    land(spark, sorted(ships, key=lambda r: r[2]), SHIPMENTS, f"{tmp_path}/s")
    os_ = spark.readStream.schema(ORDERS).parquet(f"{tmp_path}/o")
    ss = spark.readStream.schema(SHIPMENTS).parquet(f"{tmp_path}/s")
    j = interval_join_stream(os_, ss, ["order_id"], "order_ms", "status_ms", -2000, 5000, 10_000,
                             10_000).select("l.order_id", "r.status_ms")
    got = run_to_table(spark, j, f"{tmp_path}/out", f"{tmp_path}/ck")
    want = [(f"o{i}", base + i * 1000 + d) for i in range(1, 9) for d in (-2000, 0, 5000)]
    g = rows_of(got, "order_id", "status_ms")
    assert set(want) - set(g) == set() and set(g) - set(want) == set(), (sorted(set(want) - set(g)), sorted(set(g) - set(want)))


def test_stream_late_routing_equals_batch_with_one_reading_per_batch(spark, tmp_path):
    from riverbed.streaming.jobs import late_split_stream, read_batches
    base = 1_772_323_200_000
    times = [1000, 9000, 1100, 6500, 12000, 7000, 9500, 3000]
    rows = [("s1" if i % 2 else "s2", float(i), base + t, i + 1) for i, t in enumerate(times)]
    for r in rows:
        spark.createDataFrame([r], SENSORS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/src")
        time.sleep(0.02)
    late_split_stream(spark, f"{tmp_path}/src", f"{tmp_path}/out", f"{tmp_path}/ck")
    got = sorted(r.arrival_seq for r in read_batches(spark, f"{tmp_path}/out/late").collect())
    on_time = read_batches(spark, f"{tmp_path}/out/on_time").count()
    write(spark, str(tmp_path), "sensor_readings", rows, SENSORS)
    _, late = sensors.late_split(spark, str(tmp_path))
    assert got == sorted(r.arrival_seq for r in late.collect())
    assert len(got) + on_time == len(rows)
