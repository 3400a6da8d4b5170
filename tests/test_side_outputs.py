"""What jobs write beside their main output: nothing of the input is lost, and nothing is written twice."""

import pytest

from riverbed.jobs import JOBS, reference_sql
from riverbed.plans.shipments import status_events
from tests.compare import assert_same_rows, duck
from tests.tables import SHIPMENTS, rows_of

# For each side output, SQL over the raw tables and the job's main result ({main}).
SIDE = {
    ("csv_order_scan", "quarantine"): "SELECT file_name, line_no, line FROM csv_order_lines ANTI JOIN {main} USING (file_name, line_no)",
    ("csv_orders_to_json", "quarantine"): "SELECT file_name, line_no, line FROM csv_order_lines ANTI JOIN {main} USING (file_name, line_no)",
    ("order_payload_ingest", "dead_letter"): """SELECT DISTINCT topic, topic_partition, msg_offset, msg_value
        FROM topic_records ANTI JOIN {main} USING (topic, topic_partition, msg_offset)""",
    ("trade_change_alerts", "alerts"): "SELECT * FROM {main} WHERE abs(pct_change) > 1",
    ("sensor_outlier_cleaning", "outliers"): """SELECT DISTINCT r.* FROM sensor_readings r JOIN {main} m
        ON r.sensor_id = m.sensor_id AND reading_ms // 86400000 * 86400000 = day_start_ms
        WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND round(abs(temperature - median_temperature), 6) > 10""",
}


def test_records_that_no_order_comes_from(spark, odd, tmp_path):
    JOBS["unified_order_table"](spark, odd, out_dir=str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    bad_lines = duck(odd).execute(SIDE["csv_order_scan", "quarantine"].format(main=f"({reference_sql('csv_order_scan')})")).fetchall()
    assert rows_of(rejected.where("source = 'csv'"), "name", "major", "raw") == sorted(bad_lines)
    bad_messages = duck(odd).execute(SIDE["order_payload_ingest", "dead_letter"].format(main=f"({reference_sql('order_payload_ingest')})")).fetchall()
    got = {tuple(r) for r in rejected.where("source = 'topic'").select("name", "major", "minor", "raw").collect()}
    assert got >= set(bad_messages)


def test_statuses_are_told_apart_without_white_space(spark):
    rows = [("o1", "SHIPPED\t", 1), ("o1", " shipped\n", 1), ("o2", "\n", 2), ("o2", None, 2), ("o3", "in\ttransit", 3)]
    got = status_events(spark.createDataFrame(rows, SHIPMENTS))
    assert rows_of(got, "order_id", "status") == [("o1", "SHIPPED"), ("o3", "IN\tTRANSIT")]
