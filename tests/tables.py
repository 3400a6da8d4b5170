"""Small feed tables built by tests and written as Parquet."""

from __future__ import annotations

import os

ORDERS = "order_id string, customer_id string, amount double, order_ms bigint, arrival_seq bigint"
SENSORS = "sensor_id string, temperature double, reading_ms bigint, arrival_seq bigint"
CLICKS = "user_id string, page string, click_ms bigint, arrival_seq bigint"
TRADES = "symbol string, price double, volume int, trade_ms bigint, arrival_seq bigint"
LOGINS = "user_id string, action string, login_ms bigint, arrival_seq bigint"
RULES = "rule_seq bigint, value string"
PRODUCTS = "product_id string, price decimal(10,2)"
SHIPMENTS = "order_id string, status string, status_ms bigint"
LINES = "file_name string, line_no bigint, line string"


def write(spark, root: str, name: str, rows: list, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(root, f"{name}.parquet"))


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
