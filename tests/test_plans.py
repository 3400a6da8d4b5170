"""Plan properties: built-in jobs run no Python, and nothing but aggregated
summaries is ever gathered into a single partition."""

import contextlib
import io

import pytest

from riverbed.jobs import JOBS
from riverbed.plans import sensors
from riverbed.plans.sensors import sensor_windows
from riverbed.sinks.outputs import routed_outputs
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", ["approx_temperature_quantiles", "large_orders"])
def test_no_file_split_is_held_to_find_replays(spark, sf0001, name):
    lines = plan_text(JOBS[name](spark, sf0001)).splitlines()
    first_shuffle = max(i for i, line in enumerate(lines) if "Exchange" in line)
    assert not any("Aggregate" in line or "Sort" in line for line in lines[first_shuffle:])


def test_each_kind_of_window_shuffles_the_readings_once(spark, sf0001):
    for kind, windows in sensor_windows(spark, sf0001).items():
        windows.collect()
        final = plan_text(windows).split("== Initial Plan ==")[0]
        assert "FileScan parquet" in final, kind  # no stored copy of the readings
        assert final.count("REPARTITION_BY_NUM") - final.count("ReusedExchange") == 1, kind


def test_all_kinds_of_windows_share_one_shuffle_of_the_readings(spark, sf0001, monkeypatch):
    plans = {}

    def written(parts, out_dir):
        paths = routed_outputs(parts, out_dir)
        plans.update((kind, plan_text(windows)) for kind, windows in parts.items())
        return paths

    monkeypatch.setattr(sensors, "routed_outputs", written)
    stored = spark.sparkContext._jsc.getPersistentRDDs().size
    before = stored()
    sensors.sensor_window_report(spark, sf0001)
    assert stored() == before
    assert set(plans) == {"tumbling", "sliding", "session"}
    for kind, plan in plans.items():
        own = plan.split("InMemoryRelation")[0]
        assert "InMemoryTableScan" in own, kind
        assert kind == "session" or "Exchange" not in own, kind


def test_orders_meet_their_status_periods_in_one_join(spark, sf0001):
    report = JOBS["daily_order_status_report"](spark, sf0001)
    report.collect()
    final = plan_text(report).split("== Initial Plan ==")[0]
    for column in ("amount", "status_ms"):
        assert sum("FileScan" in line and column in line for line in final.splitlines()) == 1, column
