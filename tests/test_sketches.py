"""Approximate jobs stay within their error bounds against exact answers."""

from tests.compare import duck
from riverbed.plans import sensors


def test_quantiles_within_rank_bound(spark, sf001):
    got = {r.sensor_id: r for r in sensors.approx_temperature_quantiles(spark, sf001).collect()}
    rows = duck(sf001).execute("""
        SELECT sensor_id, list(temperature ORDER BY temperature)
        FROM (SELECT DISTINCT * FROM sensor_readings) WHERE temperature IS NOT NULL
        GROUP BY sensor_id""").fetchall()
    assert len(got) == len(rows)
    for sensor, values in rows:
        r = got[sensor]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (sensor, q, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
