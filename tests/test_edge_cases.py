"""Boundary cases: late rows judged by window end, sessions exactly one gap
apart, negative maxima, overlapping matches, zero prices, repeated map keys,
unchanged totals, rule overrides, missing products, newlines in text,
inclusive join bounds and empty input."""

from decimal import Decimal

from pyspark.sql import functions as F

from riverbed.functions.text import tokens
from riverbed.plans import changelog, logins, sensors, shipments, trades
from riverbed.plans.status_history import daily_order_status_report
from tests.tables import (LOGINS, ORDERS, SENSORS, SHIPMENTS, TRADES,
                          rows_of, write)


def folder(tmp_path_factory, name):
    return str(tmp_path_factory.mktemp(name))


def test_late_is_judged_by_window_end(spark, tmp_path_factory):
    root = folder(tmp_path_factory, "late")
    write(spark, root, "sensor_readings", [("s", 1.0, t, i) for i, t in
                                           enumerate([1000, 9000, 1100, 6500], start=1)], SENSORS)
    main, late = sensors.late_split(spark, root, size_ms=3000, delay_ms=2000, chunk_size=2)
    assert rows_of(late, "reading_ms") == [(1100,)]
    trace = sensors.sensor_watermark_trace(spark, root, delay_ms=2000, chunk_size=2)
    assert rows_of(trace, "arrival_seq", "watermark_ms", "is_late") == [
        (1, None, False), (2, -1000, False), (3, 7000, True), (4, 7000, True)]


def test_sessions_one_gap_apart_and_negative_maximum(spark, tmp_path_factory):
    root = folder(tmp_path_factory, "sessions")
    write(spark, root, "sensor_readings",
          [("s", -5.0, 1500, 1), ("s", -3.0, 3500, 2), ("s", 1.0, 5501, 3)], SENSORS)
    df = sensors.sensor_window_report(spark, root).where("kind = 'session'")
    assert rows_of(df, "window_start_ms", "window_end_ms", "value", "n") == [
        (1500, 5500, -3.0, 2), (5501, 7501, 1.0, 1)]


def test_windows_of_odd_readings(spark, tmp_path_factory):
    root = folder(tmp_path_factory, "odd_readings")
    # Made up for this test: copies, missing values and readings around the border of an hour.
    write(spark, root, "sensor_readings", [
        (None, 4.0, 1000, 1), (None, 4.0, 1000, 1), ("s", 3.0, None, 2), ("s", None, 1000, 3),
        ("s", 1.0, 3_599_000, 4), ("s", 2.0, 3_600_500, 5), ("s", 2.0, 3_600_500, 5), ("s", 5.0, -1, 6)], SENSORS)
    df = sensors.sensor_window_report(spark, root)
    assert {tuple(r) for r in df.collect()} == {
        ("tumbling", None, 0, 3000, 4.0, 1), ("tumbling", "s", -3000, 0, 5.0, 1),
        ("tumbling", "s", 3_597_000, 3_600_000, 1.0, 1), ("tumbling", "s", 3_600_000, 3_603_000, 2.0, 1),
        ("sliding", None, -2000, 2000, 4.0, 1), ("sliding", None, 0, 4000, 4.0, 1),
        ("sliding", "s", -4000, 0, 5.0, 1), ("sliding", "s", -2000, 2000, 5.0, 1),
        ("sliding", "s", 3_596_000, 3_600_000, 1.0, 1), ("sliding", "s", 3_598_000, 3_602_000, 1.5, 2),
        ("sliding", "s", 3_600_000, 3_604_000, 2.0, 1),
        ("session", None, 1000, 3000, 4.0, 1), ("session", "s", None, None, 3.0, 1),
        ("session", "s", -1, 1999, 5.0, 1), ("session", "s", 3_599_000, 3_602_500, 2.0, 2)}
    assert df.count() == 15


def test_statuses_at_the_end_of_each_day(spark, tmp_path_factory):
    root, day = folder(tmp_path_factory, "daily"), 86_400_000
    # Made up for this test: copies, missing values, several statuses within a day and one from before the order.
    write(spark, root, "order_events", [("o1", "c", 1.0, 5, 1), ("o1", "c", 1.0, 5, 1), ("o2", "c", None, 6, 2), ("o3", "c", 4.0, day + 7, 3),
                                        (None, "c", 8.0, 8, 4), ("o5", "c", 16.0, 9, 5), ("o6", "c", 32.0, 2 * day, 6)], ORDERS)
    write(spark, root, "shipment_events", [("o1", "packed", 10), ("o1", "shipped", 20), ("o1", "shipped", 20), ("o1", "delivered", day + 1),
                                           ("o2", "packed", day + 1), ("o2", "shipped", day + 2), ("o3", "packed", 1), ("o4", "packed", 1),
                                           (None, "packed", 1), ("o5", "packed", None), ("o5", "shipped", day + 3)], SHIPMENTS)
    df = daily_order_status_report(spark, root)
    assert rows_of(df.where("status IS NOT NULL"), *df.columns) == [
        (0, "PACKED", 1, 16.0, 9), (0, "SHIPPED", 1, 1.0, 5),
        (day, "DELIVERED", 1, 1.0, 5), (day, "PACKED", 1, 4.0, day + 7), (day, "SHIPPED", 2, 16.0, 6),
        (2 * day, "DELIVERED", 1, 1.0, 5), (2 * day, "PACKED", 1, 4.0, day + 7), (2 * day, "SHIPPED", 2, 16.0, 6)]
    assert rows_of(df.where("status IS NULL"), "day_start_ms", "orders", "amount", "oldest_order_ms") == [
        (0, 3, 24.0, 6), (day, 1, 8.0, 8), (2 * day, 2, 40.0, 8)]


def test_overlapping_and_broken_login_matches(spark, tmp_path_factory):
    root = folder(tmp_path_factory, "logins")
    rows = [("u1", "LOGIN", 1000, 1), ("u1", "LOGIN", 2000, 2), ("u1", "LOGIN", 3000, 3),
            ("u2", "LOGIN", 1000, 4), ("u2", "LOGOUT", 2000, 5), ("u2", "LOGIN", 3000, 6),
            ("u3", "login", 1000, 7), ("u3", "LOGIN ", 1100, 8), ("u3", None, 1200, 9)]
    write(spark, root, "login_events", rows, LOGINS)
    assert logins.repeated_login_matches(spark, root).count() == 2
    rapid = logins.rapid_relogin_matches(spark, root, limit_ms=1000)
    assert rows_of(rapid, "first_seq", "kind") == [(1, "timeout"), (2, "timeout"), (3, "timeout"),
                                                   (6, "timeout")]
    durations = logins.login_session_durations(spark, root)
    assert rows_of(durations, "login_seq", "duration_ms") == [(4, 1000)]


def test_zero_previous_price_and_exact_one_percent(spark, tmp_path_factory):
    root = folder(tmp_path_factory, "trades")
    write(spark, root, "trade_ticks", [("Z", 0.0, 1, 1000, 1), ("Z", 5.0, 1, 2000, 2),
                                       ("Y", 100.0, 1, 1000, 3), ("Y", 101.0, 1, 2000, 4)], TRADES)
    df = trades.trade_change_alerts(spark, root)
    assert rows_of(df, "arrival_seq", "pct_change", "is_alert") == [
        (1, None, False), (2, None, False), (3, None, False), (4, 1.0, False)]


def test_unchanged_total_emits_nothing(spark, tmp_path_factory):
    root = folder(tmp_path_factory, "unchanged")
    write(spark, root, "order_events", [("o1", "c", 10.0, 1, 1), ("o2", "c", 0.0, 2, 2),
                                        ("o3", "c", None, 3, 3)], ORDERS)
    log = changelog.customer_total_changelog(spark, root)
    assert rows_of(log, "change_seq", "op", "total") == [(1, "+I", Decimal("10.00"))]


def test_newline_is_deleted_not_split(spark):
    df = spark.createDataFrame([("one\ntwo",), ("real-time\tdata  A1",)], "line string")
    got = [r[0] for r in df.select(tokens(F.col("line"))).collect()]
    assert got == [["onetwo"], ["realtimedata", "a"]]


def test_interval_bounds_are_inclusive(spark, tmp_path_factory):
    root = folder(tmp_path_factory, "interval")
    write(spark, root, "order_events", [("o", "c", 1.0, 10000, 1)], ORDERS)
    write(spark, root, "shipment_events", [("o", "S", t) for t in (7999, 8000, 15000, 15001)],
          SHIPMENTS)
    df = shipments.order_shipment_interval_join(spark, root)
    assert rows_of(df, "status_ms") == [(8000,), (15000,)]


def test_empty_feeds_keep_their_schema(spark, tmp_path_factory):
    root = folder(tmp_path_factory, "empty")
    write(spark, root, "order_events", [], ORDERS)
    write(spark, root, "sensor_readings", [], SENSORS)
    from riverbed.jobs import JOBS
    for name in ["keyed_order_rollup", "customer_total_changelog", "sensor_window_report",
                 "sensor_late_data_job", "arrival_sequence_times", "customer_expiring_totals"]:
        df = JOBS[name](spark, root)
        assert df.count() == 0, name
