"""Jobs over polls: rules that change while orders stream, and metrics of a running stream."""

import time

from pyspark.sql import functions as F

from riverbed.operators.metrics import StreamMetrics
from riverbed.streaming.polled import ActivityWindows, LiveDiscounts, OrderMetrics

ORDERS = "poll_no long, order_id string, customer_id string, amount double, arrival_seq long"
RULES = "poll_no long, rule_seq long, value string"


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)


def test_new_rules_apply_from_their_poll_on(spark, tmp_path):
    root = str(tmp_path)
    job = LiveDiscounts(spark, f"{root}/in", f"{root}/job")
    land(spark, f"{root}/in/discount_rules", [(1, 1, "a:10"), (1, 2, "b:50"), (1, 3, "b:x")], RULES)
    land(spark, f"{root}/in/order_events", [(1, "o1", "a", 100.0, 1), (1, "o2", "c", None, 2)], ORDERS)
    job.run()
    # Rule 1 is read again, after a newer one; so is order 1.
    land(spark, f"{root}/in/discount_rules", [(2, 4, "a:20"), (3, 1, "a:10")], RULES)
    land(spark, f"{root}/in/order_events", [(2, "o3", "a", 100.0, 3), (3, "o4", "a", 100.0, 4), (3, "o1", "a", 100.0, 1), (3, "o5", "b", 10.0, 5)], ORDERS)
    job.run()
    got = {r.order_id: (r.poll_no, r.rule_seq, r.discounted) for r in job.results().collect()}
    assert got == {"o1": (1, 1, 90.0), "o2": (1, None, None), "o3": (2, 4, 80.0), "o4": (3, 4, 80.0), "o5": (3, 2, 5.0)}
    assert job.results().count() == 5
    # A batch that runs again starts from the rules it had the first time.
    rows = spark.createDataFrame([("order_events", (3, "o4", "a", 100.0, 4), None)],
                                 f"feed string, order_events struct<{ORDERS}>, discount_rules struct<{RULES}>")
    job.advance(rows, 1)
    assert [(r.order_id, r.rule_seq) for r in job.results().where("order_id = 'o4'").collect()] == [("o4", 1)]


def test_metrics_of_a_running_stream(spark, tmp_path):
    root = str(tmp_path)
    polls, orders = "poll_no long, order_from long, order_to long", "poll_no long, customer_id string, amount double, arrival_seq long"
    listener, published = StreamMetrics(), []
    spark.streams.addListener(listener)
    try:
        for part in ([(1, "a", 1.5, 1), (1, "b", 2.25, 2)], [(3, "a", 9.75, 3), (3, "a", None, 4), (3, "b", 2.25, 2)]):
            land(spark, f"{root}/in/feed_polls", [(p, None, None) for p in ((1, 2) if part[0][0] == 1 else (3, 4))], polls)
            land(spark, f"{root}/in/order_events", part, orders)
            job = OrderMetrics(spark, f"{root}/in", f"{root}/job", publish=published.extend)
            job.run()
        deadline = time.time() + 30
        while len(listener.batches) < 2 and time.time() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert listener.total("delivered", "rows") == 9
    want = [(1, 2, 0, 2, 2, 2), (2, 0, 0, 2, 2, 2), (3, 2, 1, 4, 2, 11), (4, 0, 0, 4, 2, 11)]
    assert sorted(map(tuple, job.results().collect())) == [tuple(r) for r in published] == want


def test_a_lagging_feed_holds_all_windows_back(spark, tmp_path):
    root = str(tmp_path)
    times = {"sensor_readings": "reading_ms", "order_events": "order_ms", "page_clicks": "click_ms", "trade_ticks": "trade_ms", "login_events": "login_ms"}
    job = ActivityWindows(spark, f"{root}/in", f"{root}/job", size_ms=10_000, delay_ms=1)
    for poll, login_ms in ((1, 500), (2, 600), (3, 60_000), (4, 61_000)):
        land(spark, f"{root}/in/feed_polls", [(poll, None)], "poll_no long, order_from long")
        for feed, column in times.items():
            at = login_ms if feed == "login_events" else poll * 15_000 if poll < 4 or feed != "order_events" else 7
            land(spark, f"{root}/in/{feed}", [(poll, poll, at)], f"poll_no long, arrival_seq long, {column} long")
        if poll % 2 == 0:
            job.run()
    got = {r.window_start_ms: (r.orders, r.logins, r.late_events, r.closed_poll) for r in job.results().collect()}
    assert got[0] == (0, 2, 1, 4) and got[10_000] == (1, 0, 0, 4) and got[60_000][3] is None
    assert [tuple(r) for r in job.late_events().select("feed", "arrival_seq").collect()] == [("order_events", 4)]
    assert job.tables.all("progress").where(F.col("watermark_ms") > 600).agg(F.min("poll_no")).first()[0] == 4
