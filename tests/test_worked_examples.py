"""Jobs on small feeds with known answers, including replayed rows, and the
same jobs with chunks small enough that every key spans several chunks."""

from decimal import Decimal

import pytest

from riverbed.plans import (changelog, discounts, logins, orders, sensors,
                            shipments, trades)
from tests.tables import (CLICKS, LOGINS, ORDERS, PRODUCTS, RULES, SENSORS, SHIPMENTS, TRADES,
                          rows_of, write)

ORDER_ROWS = [("ord-1", "cust-a", 100.0), ("ord-2", "cust-b", 250.0), ("ord-3", "cust-a", 75.0),
              ("ord-4", "cust-c", 300.0), ("ord-5", "cust-b", 150.0), ("ord-6", "cust-a", 200.0),
              ("ord-7", "cust-c", 50.0), ("ord-8", "cust-b", 175.0)]
SENSOR_ROWS = [("sensor-1", 22.5, 1000), ("sensor-1", 23.1, 2000), ("sensor-2", 18.3, 1500),
               ("sensor-1", 22.8, 4000), ("sensor-2", 19.0, 3500), ("sensor-1", 24.0, 5000),
               ("sensor-2", 20.5, 6000), ("sensor-1", 25.2, 7000)]
TRADE_ROWS = [("AAPL", 150.0, 100, 1000), ("AAPL", 151.0, 50, 2000), ("GOOG", 2800.0, 10, 1500),
              ("AAPL", 152.0, 200, 4000), ("GOOG", 2795.0, 25, 5000), ("MSFT", 420.0, 75, 3000),
              ("AAPL", 149.0, 150, 6000), ("MSFT", 422.0, 50, 7000)]
LOGIN_ROWS = [("user-1", "LOGIN", 1000), ("user-1", "LOGOUT", 2000), ("user-2", "LOGIN", 1500),
              ("user-1", "LOGIN", 3000), ("user-1", "LOGIN", 3100), ("user-2", "LOGOUT", 4000),
              ("user-1", "LOGOUT", 5000), ("user-2", "LOGIN", 6000)]
CLICK_ROWS = [("user-1", "page-a"), ("user-2", "page-b"), ("user-1", "page-c"), ("user-3", "page-a"),
              ("user-2", "page-a"), ("user-1", "page-b"), ("user-3", "page-c"), ("user-2", "page-c")]


def with_seq(rows, ms=False):
    out = []
    for i, r in enumerate(rows, start=1):
        out.append((*r, i * 1000, i) if ms else (*r, i))
    return out


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feeds"))
    order_rows = with_seq(ORDER_ROWS, ms=True)
    order_rows.append(order_rows[2])  # a replayed copy of arrival 3
    write(spark, root, "order_events", order_rows, ORDERS)
    sensor_rows = with_seq(SENSOR_ROWS)
    sensor_rows.append(sensor_rows[4])
    write(spark, root, "sensor_readings", sensor_rows, SENSORS)
    write(spark, root, "trade_ticks", with_seq(TRADE_ROWS), TRADES)
    write(spark, root, "login_events", with_seq(LOGIN_ROWS), LOGINS)
    write(spark, root, "page_clicks", with_seq(CLICK_ROWS, ms=True), CLICKS)
    write(spark, root, "discount_rules", [(1, "cust-a:10"), (2, "cust-b:5")], RULES)
    write(spark, root, "product_prices", [("P1", Decimal("9.99")), ("P2", Decimal("19.99")),
                                          ("P3", Decimal("29.99"))], PRODUCTS)
    write(spark, root, "shipment_events", [("ord-1", "DELIVERED", 1000), ("ord-2", "SHIPPED", 2000),
                                           ("ord-3", "DELIVERED", 3000), ("ord-4", "SHIPPED", 4000)],
          SHIPMENTS)
    return root


SEQ_CHUNKS = [{}, {"chunk_size": 2}]
TIME_CHUNKS = [{}, {"chunk_ms": 1000}]


@pytest.mark.parametrize("kw", SEQ_CHUNKS)
def test_running_totals_and_counts(spark, feeds, kw):
    df = orders.keyed_order_rollup(spark, feeds, **kw)
    got = rows_of(df, "arrival_seq", "running_amount", "running_count", "order_ids")
    assert [r[1] for r in got] == [100, 250, 175, 300, 400, 375, 350, 575]
    assert [r[2] for r in got] == [1, 1, 2, 1, 2, 3, 2, 3]
    assert {r[3] for r in got} >= {"ord-1+ord-3+ord-6", "ord-2+ord-5+ord-8", "ord-4+ord-7"}


@pytest.mark.parametrize("kw", SEQ_CHUNKS)
def test_count_window_fires_full_batches_only(spark, feeds, kw):
    df = orders.customer_count_window_totals(spark, feeds, n=2, **kw)
    assert rows_of(df, "customer_id", "total") == [("cust-a", 175.0), ("cust-b", 400.0),
                                                   ("cust-c", 350.0)]


@pytest.mark.parametrize("kw", SEQ_CHUNKS)
def test_changelog_and_its_fold(spark, feeds, kw):
    log = changelog.customer_total_changelog(spark, feeds, **kw)
    ops = [r.op for r in log.collect()]
    assert (ops.count("+I"), ops.count("-U"), ops.count("+U")) == (3, 5, 5)
    a = rows_of(log.where("customer_id = 'cust-a'"), "change_seq", "op_order", "op", "total")
    assert [(r[2], float(r[3])) for r in a] == [("+I", 100), ("-U", 100), ("+U", 175),
                                                ("-U", 175), ("+U", 375)]
    table = changelog.apply_customer_changelog(spark, feeds, **kw)
    assert rows_of(table, "customer_id", "total") == [
        ("cust-a", Decimal("375.00")), ("cust-b", Decimal("575.00")), ("cust-c", Decimal("350.00"))]


def test_sql_view_stats_and_tax(spark, feeds):
    stats = orders.customer_order_stats_sql(spark, feeds)
    assert rows_of(stats, "customer_id", "order_count", "total") == [
        ("cust-a", 3, Decimal("375.00")), ("cust-b", 3, Decimal("575.00")),
        ("cust-c", 2, Decimal("350.00"))]
    tax = orders.order_tax_report(spark, feeds)
    assert rows_of(tax, "order_id", "tax", "total") == [
        ("ord-2", 20.0, 270.0), ("ord-4", 24.0, 324.0), ("ord-5", 12.0, 162.0),
        ("ord-6", 16.0, 216.0), ("ord-8", 14.0, 189.0)]


def test_metrics_cover_the_whole_query(spark, feeds):
    df, obs = orders.totals_with_metrics(spark, feeds)
    df.collect()
    assert obs.get == {"events": 8, "running_total": 575}


def test_discounts(spark, feeds):
    df = discounts.order_discount_enrichment(spark, feeds)
    assert [r[1] for r in rows_of(df, "arrival_seq", "discounted")] == [
        90, 237.5, 67.5, 300, 142.5, 180, 50, 166.25]


@pytest.mark.parametrize("kw", TIME_CHUNKS)
def test_sensor_windows(spark, feeds, kw):
    df = sensors.sensor_window_report(spark, feeds, **kw)
    got = {(r.kind, r.sensor_id, r.window_start_ms): (round(r.value, 4), r.n) for r in df.collect()}
    assert got[("tumbling", "sensor-1", 0)] == (22.8, 2)
    assert got[("tumbling", "sensor-1", 3000)] == (23.4, 2)
    assert got[("sliding", "sensor-1", -2000)] == (22.5, 1)
    assert got[("sliding", "sensor-1", 2000)] == (23.3, 3)
    assert got[("sliding", "sensor-2", 0)] == (18.65, 2)
    sessions = {k: v for k, v in got.items() if k[0] == "session"}
    assert sessions == {("session", "sensor-1", 1000): (25.2, 5),
                        ("session", "sensor-2", 1500): (19.0, 2),
                        ("session", "sensor-2", 6000): (20.5, 1)}


def test_no_late_rows_in_ordered_sensor_feed(spark, feeds):
    main, late = sensors.late_split(spark, feeds)
    assert late.count() == 0
    assert main.count() == 6


@pytest.mark.parametrize("kw", SEQ_CHUNKS)
def test_percent_change_and_alert(spark, feeds, kw):
    df = trades.trade_change_alerts(spark, feeds, **kw)
    got = rows_of(df, "arrival_seq", "pct_change", "is_alert")
    pct = [None if r[1] is None else round(r[1], 4) for r in got]
    assert pct == [None, 0.6667, None, 0.6623, -0.1786, None, -1.9737, 0.4762]
    assert [r[0] for r in got if r[2]] == [7]


@pytest.mark.parametrize("kw", TIME_CHUNKS)
def test_repeated_logins(spark, feeds, kw):
    df = logins.repeated_login_matches(spark, feeds, **kw)
    assert rows_of(df, "user_id", "first_ms", "second_ms") == [("user-1", 3000, 3100)]


def test_interval_join_pairs_each_order_with_its_status(spark, feeds):
    df = shipments.order_shipment_interval_join(spark, feeds)
    assert rows_of(df, "order_id") == [("ord-1",), ("ord-2",), ("ord-3",), ("ord-4",)]
