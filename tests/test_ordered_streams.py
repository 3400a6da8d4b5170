"""Patterns, silences and bursts on streams whose events arrive late, mixed and
twice, over several runs of the job, equal the results over the stored feeds."""

import random

from riverbed.jobs import reference_sql
from riverbed.plans import logins, orders, sensors
from riverbed.streaming import steps
from tests.compare import assert_same_rows, duck
from tests.tables import CLICKS, LOGINS, ORDERS, SENSORS, rows_of, write

MINUTE = 60_000


def arriving(rng, times, spread):
    """Event times in the order in which their events arrive, some much later than others."""
    return sorted(times, key=lambda t: t + rng.expovariate(1 / spread) * rng.choice((0, 1, 1, 6)))


def made_up_feeds(seed):
    rng = random.Random(seed)
    users = ["hot", "hot", "hot", "a", "b", "c"]
    actions = ["LOGIN"] * 6 + ["LOGOUT", "PASSWORD_RESET", "login", None]
    times = [rng.randrange(0, 240) * MINUTE // 2 for _ in range(150)]
    log = [(rng.choice(users), rng.choice(actions), t, i) for i, t in enumerate(arriving(rng, times, 10 * MINUTE))]
    clicks = [(rng.choice(users), rng.choice(["/a", "/b", "/B", None]), t + 7, i) for i, t in enumerate(arriving(rng, times, 10 * MINUTE))]
    return log, clicks


def land(spark, rows, schema, target, wave, waves=3):
    """One wave of a feed, with copies of some events of the wave before."""
    step = -(-len(rows) // waves)
    part = rows[max(0, wave * step - 5):(wave + 1) * step]
    spark.createDataFrame(part + part[-3:], schema).write.mode("append").parquet(target)


def test_login_patterns_equal_batch(spark, tmp_path):
    log, _ = made_up_feeds(1)
    root = str(tmp_path)
    write(spark, root, "login_events", log, LOGINS)
    pairs = {steps.repeated_login_stream: logins.repeated_login_matches, steps.rapid_relogin_stream: logins.rapid_relogin_matches,
             steps.login_reset_stream: logins.login_reset_followed_by}
    for i, (stream, batch) in enumerate(pairs.items()):
        for wave in range(3):
            land(spark, log, LOGINS, f"{root}/in{i}", wave)
            job = stream(spark, f"{root}/in{i}", f"{root}/job{i}", delay_ms=20 * MINUTE)
            job.run()
        want = batch(spark, root)
        final, so_far = (rows_of(r, *want.columns) for r in (job.results(), job.results_if_ended()))
        assert so_far == rows_of(want, *want.columns)
        assert set(final) <= set(so_far) and final


def test_login_bursts_equal_reference(spark, tmp_path):
    log, clicks = made_up_feeds(2)
    root = str(tmp_path)
    write(spark, root, "login_events", log, LOGINS)
    write(spark, root, "page_clicks", clicks, CLICKS)
    for wave in range(3):
        land(spark, log, LOGINS, f"{root}/logins", wave)
        land(spark, clicks, CLICKS, f"{root}/clicks", wave)
        job = steps.login_burst_stream(spark, f"{root}/logins", f"{root}/clicks", f"{root}/job", delay_ms=40 * MINUTE)
        job.run()
    assert job.results().count() > 0
    assert_same_rows(job.results_if_ended(), duck(root), reference_sql("login_burst_incidents"))


def test_silence_alert_comes_without_a_further_reading(spark, tmp_path):
    root = str(tmp_path)
    rows = [("quiet", 1.0, 0, 1), ("busy", 1.0, 0, 2), ("busy", 1.0, 9 * MINUTE, 3), ("busy", 1.0, 15 * MINUTE, 4), ("quiet", 1.0, 40 * MINUTE, 5),
            ("busy", 1.0, 41 * MINUTE, 6), ("quiet", 1.0, 3 * MINUTE, 7)]
    alerts = []
    for part in (rows[:2], rows[2:4], rows[4:6], rows[6:]):
        spark.createDataFrame(part, SENSORS).write.mode("append").parquet(f"{root}/in")
        job = steps.silence_stream(spark, f"{root}/in", f"{root}/job", delay_ms=MINUTE)
        job.run()
        alerts.append(sorted(map(tuple, steps.latest_alerts(job.results()).collect())))
    assert alerts[:2] == [[], [("quiet", 0, 10 * MINUTE, None)]]
    # A late reading moves the alert.
    assert ("quiet", 0, 10 * MINUTE, 40 * MINUTE) not in alerts[3] and ("quiet", 3 * MINUTE, 13 * MINUTE, 40 * MINUTE) in alerts[3]
    write(spark, root, "sensor_readings", rows, SENSORS)
    want = sensors.sensor_silence_alerts(spark, root)
    assert rows_of(steps.latest_alerts(job.results_if_ended()), *want.columns) == rows_of(want, *want.columns)


def test_expiring_totals_forget_quiet_customers(spark, tmp_path):
    log, _ = made_up_feeds(4)
    root = str(tmp_path)
    rows = [(f"o{i}", user, None if action is None else float(i % 7), t, i) for user, action, t, i in log]
    rows += [("o998", "once", 5.0, 0, 998), ("o999", "last", 1.0, 300 * MINUTE, 999)]
    write(spark, root, "order_events", rows, ORDERS)
    for wave in range(2):
        land(spark, rows, ORDERS, f"{root}/in", wave, 2)
        job = steps.expiring_total_stream(spark, f"{root}/in", f"{root}/job", ttl_ms=5 * MINUTE, delay_ms=30 * MINUTE)
        job.run()
    want = orders.customer_expiring_totals(spark, root, ttl_ms=5 * MINUTE)
    columns = ("customer_id", "arrival_seq", "running_total")
    assert rows_of(job.results_if_ended(), *columns) == rows_of(want, *columns)
    assert "once" not in {r.key for r in job.tables.load("kept", 1, job.schema).collect()}


def test_session_medians_see_whole_sessions(spark, tmp_path):
    log, _ = made_up_feeds(5)
    root = str(tmp_path)
    rows = [(user, None if action is None else float(i * 37 % 11), t, i) for user, action, t, i in log]
    write(spark, root, "sensor_readings", rows, SENSORS)
    for wave in range(2):
        land(spark, rows, SENSORS, f"{root}/in", wave, 2)
        job = steps.session_median_stream(spark, f"{root}/in", f"{root}/job", gap_ms=2 * MINUTE, delay_ms=20 * MINUTE)
        job.run()
    assert_same_rows(job.results_if_ended(), duck(root), f"""
        WITH s AS (SELECT *, CASE WHEN reading_ms - LAG(reading_ms) OVER w <= {2 * MINUTE} THEN 0 ELSE 1 END AS new FROM sensor_readings
                   WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_ms, arrival_seq)),
        n AS (SELECT *, SUM(new) OVER (PARTITION BY sensor_id ORDER BY reading_ms, arrival_seq) AS no FROM s)
        SELECT sensor_id, MIN(reading_ms) AS session_start_ms, COUNT(temperature) AS n, quantile_cont(temperature, 0.5) AS median
        FROM n GROUP BY sensor_id, no""")
