"""Streaming jobs: restarts lose and repeat nothing, replayed batches rewrite
the same rows, upserts are idempotent, exported state seeds a job with
another partition count, archives roll at a row bound, landed files are
ingested once.  Inputs are small order feeds written as Parquet files in
arrival order, a few per micro-batch."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F

from riverbed.plans.orders import running_customer_totals
from riverbed.sinks.keyed_table import KeyedTable
from riverbed.streaming import jobs
from tests.tables import ORDERS, rows_of


def make_orders(n=60, seed=7):
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        cust = "hot" if rnd.random() < 0.4 else f"c{rnd.randint(1, 6)}"
        amount = None if rnd.random() < 0.1 else float(rnd.randint(-500, 5000)) / 100
        rows.append((f"o{seq}", cust, amount, 1000 * seq, seq))
    return rows


def land(spark, rows, folder, parts):
    """Write ``rows`` as ``parts`` files in arrival order (one write each)."""
    step = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        if chunk:
            spark.createDataFrame(chunk, ORDERS).coalesce(1).write.mode("append").parquet(folder)
            time.sleep(0.02)


def expected_totals(spark, rows):
    df = spark.createDataFrame(rows, ORDERS).dropDuplicates(["arrival_seq"])
    return {(r.customer_id, r.arrival_seq): r.running_total
            for r in running_customer_totals(df).collect()}


def approx_equal(a: dict, b: dict):
    assert a.keys() == b.keys()
    for k in a:
        assert abs(a[k] - b[k]) < 1e-6, k


@pytest.fixture()
def run_dir(tmp_path):
    return str(tmp_path)


def test_resumable_totals_continue_after_restart(spark, run_dir):
    rows = make_orders()
    rows.insert(30, rows[29])  # a replayed copy
    first, second = rows[:35], rows[35:]
    land(spark, first, f"{run_dir}/src", 3)
    jobs.resumable_totals(spark, f"{run_dir}/src", f"{run_dir}/out", f"{run_dir}/ck")
    land(spark, second, f"{run_dir}/src", 2)
    jobs.resumable_totals(spark, f"{run_dir}/src", f"{run_dir}/out", f"{run_dir}/ck")
    jobs.resumable_totals(spark, f"{run_dir}/src", f"{run_dir}/out", f"{run_dir}/ck")
    out = spark.read.parquet(f"{run_dir}/out")
    assert out.count() == out.select("arrival_seq").distinct().count() == 60
    approx_equal({(r.customer_id, r.arrival_seq): r.running_total for r in out.collect()},
                 expected_totals(spark, rows))


def test_replayed_batch_rewrites_the_same_rows(spark, run_dir):
    rows = make_orders()
    land(spark, rows, f"{run_dir}/src", 4)
    calls = []

    def fail_once(batch_id):
        calls.append(batch_id)
        if batch_id == 2 and calls.count(2) == 1:
            raise RuntimeError("failure after writing batch 2 (made up for the test)")

    with pytest.raises(Exception):
        jobs.replay_safe_counts(spark, f"{run_dir}/src", f"{run_dir}/out", f"{run_dir}/ck",
                                after_write=fail_once)
    jobs.replay_safe_counts(spark, f"{run_dir}/src", f"{run_dir}/out", f"{run_dir}/ck",
                            after_write=fail_once)
    assert calls.count(2) == 2
    out = jobs.read_batches(spark, f"{run_dir}/out")
    got = rows_of(out, "customer_id", "arrival_seq", "order_count")
    assert len(got) == 60 and len({r[1] for r in got}) == 60
    per_cust = {}
    for c, s, n in sorted(got, key=lambda r: r[1]):
        per_cust[c] = per_cust.get(c, 0) + 1
        assert n == per_cust[c]


def test_upsert_is_idempotent_and_drops_old_replays(spark, run_dir):
    rows = make_orders()
    replay, late = rows[10], rows.pop(20)
    land(spark, rows[:40], f"{run_dir}/src", 2)
    table = KeyedTable.create(spark, "t", ["customer_id"], jobs.UPSERT_SCHEMA,
                              path=None, buckets=4)
    jobs.stream_upsert(spark, f"{run_dir}/src", table, f"{run_dir}/ck")
    land(spark, rows[40:] + [replay], f"{run_dir}/src", 2)
    jobs.stream_upsert(spark, f"{run_dir}/src", table, f"{run_dir}/ck")
    jobs.upsert_order_totals(table, spark.createDataFrame(rows[40:50], ORDERS), 9)  # events of an earlier batch
    for _ in range(2):  # a batch that runs again after it was merged
        jobs.upsert_order_totals(table, spark.createDataFrame([late], ORDERS), 10)
    rows = rows + [late]
    got = {r.customer_id: (r.orders, r.total, r.last_seq) for r in jobs.read_order_totals(table).collect()}
    df = spark.createDataFrame(rows, ORDERS)
    want = {r.customer_id: (r.n, r.t, r.s) for r in df.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("decimal(18,2)")).alias("t"),
        F.max("arrival_seq").alias("s")).collect()}
    assert got == want


def test_merge_that_fails_before_its_commit_changes_nothing(spark, run_dir, monkeypatch):
    rows = make_orders()
    table = KeyedTable.create(spark, "t", ["customer_id"], jobs.UPSERT_SCHEMA, path=f"{run_dir}/table", buckets=4)
    assert table.read().count() == 0
    jobs.upsert_order_totals(table, spark.createDataFrame(rows[:30], ORDERS), 0)
    before = sorted(jobs.read_order_totals(table).collect())

    def lost(*_):
        raise OSError("stopped between writing and committing")

    with monkeypatch.context() as m:
        m.setattr(table, "_commit", lost)
        with pytest.raises(OSError):
            jobs.upsert_order_totals(table, spark.createDataFrame(rows[30:], ORDERS), 1)
    again = KeyedTable(spark, f"{run_dir}/table", ["customer_id"], jobs.UPSERT_SCHEMA, buckets=4)
    assert sorted(jobs.read_order_totals(again).collect()) == before
    jobs.upsert_order_totals(again, spark.createDataFrame(rows[30:], ORDERS), 1)
    assert sum(r.orders for r in again.read().collect()) == len(rows)


def test_lines_are_numbered_across_the_blocks_of_a_file(spark, run_dir):
    from riverbed.sources.files import read_landed_lines
    os.makedirs(f"{run_dir}/landing/a b+c")
    lines = {"a b+c/long.txt": [f"line {i} " + "ä" * (i % 40) for i in range(5000)], "short.txt": ["", "x\r", "", "y"]}
    for name, text in lines.items():
        with open(f"{run_dir}/landing/{name}", "w", newline="") as fh:
            fh.write("\n".join(text) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
        got = read_landed_lines(spark, f"{run_dir}/landing").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, got)) == sorted((n, i, t) for n, text in lines.items() for i, t in enumerate(text, 1))


def test_state_export_seeds_a_job_with_other_partitions(spark, run_dir):
    rows = make_orders()
    land(spark, rows, f"{run_dir}/src", 4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        jobs.totals_from_state(spark, f"{run_dir}/src", f"{run_dir}/o1", f"{run_dir}/ck1", max_seq=25)
        state = jobs.export_state(spark, f"{run_dir}/ck1")
        assert state.count() == len({r[1] for r in rows[:25]})
        jobs.totals_from_state(spark, f"{run_dir}/src", f"{run_dir}/o2", f"{run_dir}/ck2",
                               state=state, min_seq=25, state_partitions=5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    out = spark.read.parquet(f"{run_dir}/o1").unionByName(spark.read.parquet(f"{run_dir}/o2"))
    approx_equal({(r.customer_id, r.arrival_seq): r.running_total for r in out.collect()},
                  expected_totals(spark, rows))


def test_archive_rolls_files_and_keeps_every_event_once(spark, run_dir):
    rows = make_orders()
    rows.insert(20, rows[19])
    land(spark, rows[:30], f"{run_dir}/src", 2)
    jobs.archive_stream(spark, f"{run_dir}/src", f"{run_dir}/arch", f"{run_dir}/ck", max_rows=7)
    land(spark, rows[30:] + [rows[5]], f"{run_dir}/src", 2)
    jobs.archive_stream(spark, f"{run_dir}/src", f"{run_dir}/arch", f"{run_dir}/ck", max_rows=7)
    back = jobs.read_archive(spark, f"{run_dir}/arch")
    assert sorted(r.arrival_seq for r in back.collect()) == list(range(1, 61))
    per_file = back.groupBy(F.col("_metadata.file_path")).count().collect()
    assert max(r["count"] for r in per_file) <= 7


def test_upserts_and_archive_take_events_in_any_order(spark, run_dir):
    rows = make_orders()
    mixed = rows[45:] + rows[:15] + rows[30:45] + rows[15:30] + rows[:3]
    land(spark, mixed, f"{run_dir}/src", 4)
    table = KeyedTable.create(spark, "t", ["customer_id"], jobs.UPSERT_SCHEMA, buckets=2)
    jobs.stream_upsert(spark, f"{run_dir}/src", table, f"{run_dir}/ck1")
    assert sum(r.orders for r in table.read().collect()) == len(rows)
    jobs.archive_stream(spark, f"{run_dir}/src", f"{run_dir}/arch", f"{run_dir}/ck2", max_rows=50)
    assert sorted(r.arrival_seq for r in jobs.read_archive(spark, f"{run_dir}/arch").collect()) == list(range(1, 61))


def test_landing_files_are_ingested_once(spark, run_dir):
    landing = f"{run_dir}/landing/orders"
    os.makedirs(landing)
    files = {"a.csv": ["o1,c1,1.50", "bad line", "", "o2,c2,2"],
             "b.csv": ['"o3","c, 3",3.25\r', "o4,c4,N/A"],
             "c.csv": ["orderId,customer,amount", "o5 , c5 , 5.00"]}
    for i, (name, lines) in enumerate(files.items()):
        with open(f"{landing}/{name}", "w") as fh:
            fh.write("\n".join(lines) + "\n")
        jobs.ingest_landing(spark, f"{run_dir}/landing", f"{run_dir}/out", f"{run_dir}/ck")
    jobs.ingest_landing(spark, f"{run_dir}/landing", f"{run_dir}/out", f"{run_dir}/ck")
    good = jobs.read_batches(spark, f"{run_dir}/out/data")
    assert rows_of(good, "file_name", "line_no", "order_id", "customer") == [
        ("orders/a.csv", 1, "o1", "c1"), ("orders/a.csv", 4, "o2", "c2"),
        ("orders/b.csv", 1, "o3", "c, 3"), ("orders/c.csv", 2, "o5", "c5")]
    bad = jobs.read_batches(spark, f"{run_dir}/out/quarantine")
    assert rows_of(bad, "file_name", "line_no") == [
        ("orders/a.csv", 2), ("orders/a.csv", 3), ("orders/b.csv", 2), ("orders/c.csv", 1)]


def test_sql_over_the_order_stream_matches_the_batch_report(spark, run_dir):
    from riverbed.plans import orders
    from tests.tables import write
    rows = [(o, c, a, 1_772_323_200_000 + ms, seq) for o, c, a, ms, seq in make_orders()]
    landed = rows[:30] + [rows[3]] + rows[30:]  # a replay arriving in a later file
    land(spark, landed, f"{run_dir}/src", 4)
    table = KeyedTable.create(spark, "stats", ["customer_id"], jobs.STATS_SCHEMA, buckets=4)
    jobs.order_stats_sql_stream(spark, f"{run_dir}/src", table, f"{run_dir}/ck")
    write(spark, run_dir, "order_events", rows, ORDERS)
    want = rows_of(orders.customer_order_stats_sql(spark, run_dir), "customer_id", "order_count", "total")
    assert rows_of(table.read(), "customer_id", "order_count", "total") == want


def test_changelog_stream_matches_batch(spark, run_dir):
    from riverbed.plans import changelog
    from tests.tables import write
    rows = make_orders(seed=11)
    rows[5] = (rows[5][0], rows[5][1], 0.0, rows[5][3], rows[5][4])
    landed = rows[:25] + [rows[24]] + rows[25:]
    land(spark, landed, f"{run_dir}/src", 4)
    jobs.total_changelog_stream(spark, f"{run_dir}/src", f"{run_dir}/out", f"{run_dir}/ck")
    write(spark, run_dir, "order_events", rows, ORDERS)
    cols = ("customer_id", "change_seq", "op_order", "op", "total")
    want = rows_of(changelog.customer_total_changelog(spark, run_dir, chunk_size=8), *cols)
    assert rows_of(spark.read.parquet(f"{run_dir}/out"), *cols) == want


def test_relay_resumes_and_relays_each_message_once(spark, run_dir):
    rows = [("t", i % 2, i // 2, f"k{i}", None if i == 3 else f' {{"n":{i}') for i in range(12)]
    for part in (rows[6:], rows[:8]):  # later offsets first, two messages again
        spark.createDataFrame(part, jobs.MESSAGE_SCHEMA).write.mode("append").parquet(f"{run_dir}/src")
        jobs.relay_stream(spark, f"{run_dir}/src", f"{run_dir}/out", f"{run_dir}/ck")
    got = {(r.topic, r.topic_partition, r.msg_offset, r.msg_key, r.out_value)
           for r in jobs.read_batches(spark, f"{run_dir}/out").collect()}
    assert got == {(*r[:4], None if r[4] is None else "PROCESSED:" + r[4]) for r in rows}
    assert jobs.read_batches(spark, f"{run_dir}/out").count() == len(rows)


def test_shipment_join_goes_on_after_a_restart(spark, run_dir):
    base = 1_772_323_200_000
    orders = [(f"o{i}", "c", 1.0, base + i * 1000, i) for i in range(1, 9)]
    ships = [(f"o{i}", None if i == 2 else "S", base + i * 1000 + d) for i in range(1, 9) for d in (-2001, -2000, 5000, 5001)]
    for part in (slice(0, 4), slice(4, 8)):
        o, s = orders[part], ships[part.start * 4:part.stop * 4]
        spark.createDataFrame(o + o[:1], jobs.ORDER_SCHEMA).write.mode("append").parquet(f"{run_dir}/o")
        spark.createDataFrame(s + s[1:2], jobs.SHIPMENT_SCHEMA).write.mode("append").parquet(f"{run_dir}/s")
        jobs.shipment_join_stream(spark, f"{run_dir}/o", f"{run_dir}/s", f"{run_dir}/out", f"{run_dir}/ck")
    got = sorted((r.arrival_seq, r.status_ms - r.order_ms) for r in spark.read.parquet(f"{run_dir}/out").collect())
    assert got == [(i, d) for i in range(1, 9) for d in (-2000, 5000)]


def test_new_event_behind_the_last_one_fails_the_job(spark, tmp_path):
    def land_and_run(*seqs):
        rows = [(f"o{s}", "c", 1.0, s, s) for s in seqs]
        spark.createDataFrame(rows, jobs.ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        jobs.resumable_totals(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ck")

    land_and_run(1, 2, 5)
    land_and_run(2, 5, 6)
    assert sorted(r.running_total for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [1.0, 2.0, 3.0, 4.0]
    with pytest.raises(Exception, match="behind the last one applied"):
        land_and_run(3, 7)


def test_shipment_join_keeps_orders_that_arrive_two_hours_late(spark, tmp_path):
    hour = 3_600_000
    for seq, at in enumerate((10 * hour, 8 * hour, 11 * hour)):
        spark.createDataFrame([(f"o{seq}", "c", 1.0, at, seq)], jobs.ORDER_SCHEMA).write.mode("append").parquet(f"{tmp_path}/orders")
        spark.createDataFrame([(f"o{seq}", "sent", at + 1000)], jobs.SHIPMENT_SCHEMA).write.mode("append").parquet(f"{tmp_path}/shipments")
        jobs.shipment_join_stream(spark, f"{tmp_path}/orders", f"{tmp_path}/shipments", f"{tmp_path}/out", f"{tmp_path}/ck")
    assert sorted(r.order_id for r in spark.read.parquet(f"{tmp_path}/out").collect()) == ["o0", "o1", "o2"]
