"""Validating parsers for landed CSV lines, JSON payloads and rule messages.

Each parser returns columns plus an ``ok`` flag, so a job can keep the good
rows and route the rest to a quarantine output with one ``filter`` each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field: a double-quoted field with "" for a quote inside, or an
# unquoted field without commas or quotes whose inner spaces sit between
# other characters (padding spaces belong to the separators, so the pattern
# has one way to match).  The repeats are possessive: they run as loops, while
# plain ones recurse once per repeat and overflow the stack on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^," ]*+(?: ++[^," ]++)*+'
_LINE3 = rf'^ *({_FIELD}) *, *({_FIELD}) *, *({_FIELD}) *$'
_DECIMAL = r'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'


def _unquote(f: Column) -> Column:
    # Unquoted fields hold no quotes and no padding, so stripping the outer
    # quotes and undoubling inner ones leaves them unchanged.
    return F.regexp_replace(F.regexp_replace(f, r'^"|"\z', ''), '""', '"')


# A plain decimal whose fraction has at most two digits before any trailing
# zeros; together with a successful cast to DECIMAL(10,2) it is held exactly.
_TWO_PLACES = r'^[+-]?([0-9]+(\.[0-9]{0,2}0*)?|\.[0-9]{1,2}0*)$'


def exact_decimal(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """``text`` as DECIMAL(precision, scale) when it is a plain decimal number
    that the type holds exactly; null otherwise."""
    if (precision, scale) == (10, 2):
        return F.when(text.rlike(_TWO_PLACES), text.try_cast("decimal(10,2)"))
    t = F.when(text.rlike(_DECIMAL), text)
    wide = t.try_cast("decimal(38,18)")
    narrow = t.try_cast(f"decimal({precision},{scale})")
    return F.when(narrow.isNotNull() & (narrow.cast("decimal(38,18)") == wide), narrow)


def parse_csv_order_line(df: DataFrame, line: str = "line",
                         names=("order_id", "customer", "amount")) -> DataFrame:
    """Add the parsed fields of a headerless ``id,customer,amount`` CSV line.

    Comma separated, double-quote quoting with doubled quotes inside, one
    trailing carriage return dropped, spaces around unquoted fields removed.
    Adds the three typed columns (null on invalid lines) and ``ok``: exactly
    three fields, non-empty id and customer, and an amount that fits
    DECIMAL(10,2) exactly (its scale is kept, so 149.50 stays 149.50).  A line
    that is not three fields extracts an empty id, so it is never ok.
    """
    l = F.regexp_replace(F.col(line), "\r\\z", "")
    f1, f2, f3 = [_unquote(F.regexp_extract(l, _LINE3, i)) for i in (1, 2, 3)]
    amount = exact_decimal(f3)
    ok = F.coalesce((f1 != "") & (f2 != "") & amount.isNotNull(), F.lit(False))
    return df.withColumn("ok", ok).withColumn(names[0], F.when(F.col("ok"), f1)) \
        .withColumn(names[1], F.when(F.col("ok"), f2)) \
        .withColumn(names[2], F.when(F.col("ok"), amount))


def parse_order_payload(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add ``ok`` for a JSON order payload: an object with a string ``order``
    and a non-null number ``amount`` fitting DECIMAL(10,2), no repeated field
    names (the JSON parser rejects those), and nothing after it.

    The parser ignores text after a value, so the payload is parsed inside an
    array and inside an object; no text after it can close both."""
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(value), F.lit("}")))
    staged = df.withColumn("_rb_v", F.when(held.isNotNull(), F.try_variant_get(listed, "$[0]", "variant")))
    v = F.col("_rb_v")
    staged = staged.withColumn("_rb_kind", F.schema_of_variant(v)) \
        .withColumn("_rb_order_t", F.schema_of_variant(F.try_variant_get(v, "$.order", "variant"))) \
        .withColumn("_rb_amount_t", F.schema_of_variant(F.try_variant_get(v, "$.amount", "variant"))) \
        .withColumn("_rb_wide", F.try_variant_get(v, "$.amount", "decimal(38,18)")) \
        .withColumn("_rb_narrow", F.try_variant_get(v, "$.amount", "decimal(10,2)"))
    numeric = F.col("_rb_amount_t").rlike(
        r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$")
    exact = F.col("_rb_narrow").isNotNull() & \
        (F.col("_rb_narrow").cast("decimal(38,18)") == F.col("_rb_wide"))
    ok = (v.isNotNull() & F.col("_rb_kind").startswith("OBJECT")
          & (F.col("_rb_order_t") == F.lit("STRING")) & numeric & exact)
    return staged.withColumn("ok", F.coalesce(ok, F.lit(False))).drop(
        "_rb_v", "_rb_kind", "_rb_order_t", "_rb_amount_t", "_rb_wide", "_rb_narrow")


def rule_fields(value: Column) -> list[Column]:
    """Parse a ``customer:percent`` rule message.

    customer = text before the first ':' with surrounding white space removed;
    percent = text between the first and second ':' (or to the end), trimmed,
    read as a plain decimal number.  ``ok`` is false for null or empty values,
    no ':', an empty customer or a percent that does not parse.
    """
    ws = r"^\s+|\s+$"
    has_colon = F.instr(value, ":") > 0
    customer = F.regexp_replace(F.substring_index(value, ":", 1), ws, "")
    pct_text = F.regexp_replace(F.split(value, ":").getItem(1), ws, "")
    pct = F.when(pct_text.rlike(_DECIMAL), pct_text.try_cast("double"))
    ok = F.coalesce(has_colon & (customer != "") & pct.isNotNull(), F.lit(False))
    return [F.when(ok, customer).alias("customer_id"), F.when(ok, pct).alias("pct"),
            ok.alias("ok")]
