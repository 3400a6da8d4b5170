"""Jobs that read a clock: the event-time part is exact, the clock part is
checked for its guarantees."""

import datetime

from pyspark.sql import functions as F

from riverbed.plans import orders
from tests.compare import duck


def test_time_audit_watermark_and_processing_time(spark, sf001):
    start = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None) \
        - datetime.timedelta(seconds=1)
    rows = orders.order_time_audit(spark, sf001).collect()
    want = dict(duck(sf001).execute("""
        SELECT arrival_seq, MAX(order_ms) OVER (ORDER BY arrival_seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000
        FROM (SELECT DISTINCT * FROM order_events)""").fetchall())
    assert len(rows) == len(want)
    last = None
    for r in sorted(rows, key=lambda r: r.arrival_seq):
        assert r.watermark_ms == want[r.arrival_seq]
        assert r.processed_at is not None and r.processed_at >= start
        if last is not None and r.watermark_ms is not None:
            assert r.watermark_ms >= last
        last = r.watermark_ms if r.watermark_ms is not None else last


def test_constant_clock_gives_one_window_of_plain_sums(spark, sf001):
    df = orders.processing_time_customer_totals(spark, sf001, clock_ms=F.lit(1_000_000_123))
    rows = df.collect()
    assert {r.window_start_ms for r in rows} == {1_000_000_000}
    want = dict(duck(sf001).execute(
        "SELECT customer_id, SUM(amount) FROM (SELECT DISTINCT * FROM order_events) GROUP BY 1"
    ).fetchall())
    assert len(rows) == len(want)
    for r in rows:
        assert (r.total is None and want[r.customer_id] is None) or \
            abs(r.total - want[r.customer_id]) < 1e-6


def test_clock_from_arrival_splits_windows(spark, sf001):
    df = orders.processing_time_customer_totals(spark, sf001,
                                                clock_ms=F.col("arrival_seq") * F.lit(10))
    want = duck(sf001).execute("""
        SELECT COUNT(*) FROM (SELECT (arrival_seq * 10 // 10000) * 10000 AS w, customer_id
                              FROM order_events GROUP BY ALL)""").fetchone()[0]
    assert df.count() == want
