"""Ingest jobs: landed CSV order lines to typed rows or JSON, topic payloads
to typed Parquet, and the topic relay.  Bad input is never dropped silently:
it goes to a quarantine (dead-letter) output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.parsing import parse_csv_order_line, parse_order_payload
from riverbed.sources.files import LINE_COLUMNS
from riverbed.sinks.outputs import computed_once, output_dir, routed_outputs
from riverbed.sources.tables import read_table
from riverbed.sources.topics import TOPIC_COLUMNS, distinct_messages

RELAY_PREFIX = "PROCESSED:"

# Declared schema of a valid order payload.
PAYLOAD_SCHEMA = T.StructType([T.StructField("order", T.StringType()),
                               T.StructField("amount", T.DecimalType(10, 2))])


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_order_lines", LINE_COLUMNS)


def parse_csv_orders(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) for lines of headerless ``id,customer,amount`` CSV."""
    parsed = parse_csv_order_line(lines.select("file_name", "line_no", "line"))
    valid = parsed.where("ok").select("file_name", "line_no", "order_id", "customer", "amount")
    bad = parsed.where(~F.col("ok")).select(*LINE_COLUMNS)
    return valid, bad


def csv_order_scan(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of every valid landed CSV order line; invalid lines go to a
    quarantine output.  Both are written from one parse; returns the typed
    rows read back."""
    parsed = computed_once(parse_csv_order_line(csv_lines(spark, root)))
    paths = routed_outputs(
        {"orders": parsed.where("ok").select("file_name", "line_no", "order_id", "customer", "amount"),
         "quarantine": parsed.where(~F.col("ok")).select(*LINE_COLUMNS)},
        output_dir(spark, "csv_order_scan", out_dir))
    return spark.read.parquet(paths["orders"])


def orders_as_json(valid: DataFrame) -> DataFrame:
    """One JSON object per valid line, keys orderId, customer, amount; the
    amount keeps two decimals."""
    obj = F.to_json(F.struct(F.col("order_id").alias("orderId"), F.col("customer"),
                             F.col("amount")))
    return valid.select("file_name", "line_no", obj.alias("json"))


def convert_order_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write each valid CSV order line as a JSON object to ``out_dir/json`` and the
    others as they are to ``out_dir/quarantine``; returns the objects by line."""
    parsed = computed_once(parse_csv_order_line(lines.select(*LINE_COLUMNS)))
    docs = orders_as_json(parsed.where("ok"))
    write_json_lines(docs, f"{out_dir}/json")
    routed_outputs({"quarantine": parsed.where(~F.col("ok")).select(*LINE_COLUMNS)}, out_dir)
    return docs


def csv_orders_to_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Valid landed CSV order lines converted to JSON objects, the others quarantined."""
    return convert_order_lines(csv_lines(spark, root), output_dir(spark, "csv_orders_to_json", out_dir))


def write_json_lines(docs: DataFrame, out_dir: str) -> None:
    """Write the JSON objects as text, one per line."""
    docs.select("json").write.mode("overwrite").text(out_dir)


def parse_payloads(messages: DataFrame, value: str = "msg_value") -> tuple[DataFrame, DataFrame]:
    """(good, dead_letter) order payloads.

    Typed values come from ``from_json`` with :data:`PAYLOAD_SCHEMA`; the
    strict checks (object, string order, non-null number that fits, no
    repeated field) come from parsing the payload as a VARIANT."""
    checked = parse_order_payload(messages, value) \
        .withColumn("_p", F.from_json(F.col(value), PAYLOAD_SCHEMA))
    good = checked.where("ok").select(
        "topic", "topic_partition", "msg_offset", F.col("_p.order").alias("order_id"),
        F.col("_p.amount").alias("amount"), "msg_ts")
    bad = checked.where(~F.col("ok")).select("topic", "topic_partition", "msg_offset", value)
    return good, bad


def topic_messages(spark: SparkSession, root: str) -> DataFrame:
    return distinct_messages(read_table(spark, root, "topic_records", TOPIC_COLUMNS))


def order_payload_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of every good order payload in the topic dump, written as
    Parquet, with bad payloads written to a dead-letter output; returns the
    typed rows read back."""
    good, bad = parse_payloads(computed_once(topic_messages(spark, root)))
    paths = routed_outputs({"orders": good, "dead_letter": bad},
                           output_dir(spark, "order_payload_ingest", out_dir))
    return spark.read.parquet(paths["orders"])


def relay(messages: DataFrame, prefix: str = RELAY_PREFIX) -> DataFrame:
    """Each message's value prefixed (null stays null), with its coordinates."""
    return messages.select("topic", "topic_partition", "msg_offset", "msg_key",
                           F.concat(F.lit(prefix), F.col("msg_value")).alias("out_value"))


def topic_relay(spark: SparkSession, root: str) -> DataFrame:
    """The relay over a stored topic dump read from its first offsets."""
    return relay(topic_messages(spark, root))
