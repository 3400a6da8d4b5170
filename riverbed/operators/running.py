"""What a key has seen so far, on every one of its rows: its items joined to one
text, and the number of times each occurred.

The output is quadratic in the number of a key's rows, but only the output is.  Rows
are cut into blocks by their position within the key.  Each block gets what came
before it once, and its rows are completed as the last step, so no long row is ever
sorted or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def running_items(df: DataFrame, keys: list[str], position: str, item: str, sep: str, text: str,
                  counts: str | None = None, known: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """Add ``text``, the non-null values of ``item`` up to each row joined with
    ``sep``, and ``counts``, a map from each of these values to its number of rows.

    ``position`` numbers a key's rows from 1.  ``known`` continues earlier rows: it
    has the keys, ``text`` and ``counts`` as they stood before, one row per key."""
    key = (F.struct(*keys) if keys else F.lit(0)).alias("_rb_key")
    number = F.floor((F.col(position) - 1) / block).cast("long").alias("_rb_block")
    placed = F.struct(F.col(position).alias("at"), F.col(item).alias("item"))
    blocks = df.select(key, number, placed.alias("_rb_placed")).groupBy("_rb_key", "_rb_block") \
        .agg(F.transform(F.array_sort(F.collect_list("_rb_placed")), lambda r: r["item"]).alias("_rb_items")) \
        .withColumn("_rb_text", F.when(F.exists("_rb_items", lambda x: x.isNotNull()), F.array_join("_rb_items", sep)))
    if known is not None:
        blocks = blocks.unionByName(known.select(key, F.lit(-1).cast("long").alias("_rb_block"),
                                                 F.when(F.size(counts) > 0, F.col(text)).alias("_rb_text")), allowMissingColumns=True)
    earlier = F.collect_list("_rb_text").over(
        Window.partitionBy("_rb_key").orderBy("_rb_block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_rb_earlier", earlier).where("_rb_block >= 0") \
        .select("_rb_key", "_rb_block", "_rb_items",
                F.when(F.size("_rb_earlier") > 0, F.array_join("_rb_earlier", sep)).alias("_rb_text"))
    if counts:
        blocks = blocks.join(_block_counts(df.select(key, number, F.col(position).alias("_rb_at"), F.col(item).alias("_rb_item")),
                                           None if known is None else _entries(known, counts, key)),
                             ["_rb_key", "_rb_block"], "left")
    # A merge join completes one row at a time; the texts are longer than Spark's estimate, so they are not broadcast.
    out = df.select("*", key, number).join(blocks.hint("merge"), ["_rb_key", "_rb_block"])
    in_block = ((F.col(position) - 1) % block + 1).cast("int")
    added = [F.concat_ws(sep, "_rb_text", F.slice("_rb_items", F.lit(1), in_block)).alias(text)]
    if counts:
        added.append(_counts_at(F.col(position)).alias(counts))
    return out.select(*df.columns, *added)


def _entries(known: DataFrame, counts: str, key: Column) -> DataFrame:
    """The entries of a map in their order, all before the first position."""
    return known.select(key, F.posexplode(counts).alias("_rb_first", "_rb_item", "_rb_n")) \
        .withColumn("_rb_first", F.col("_rb_first") - F.lit(1 << 40))


def _block_counts(rows: DataFrame, known: DataFrame | None) -> DataFrame:
    """Per block, ``_rb_seen``: every item so far in order of first occurrence, with its
    count before the block and its positions within it."""
    found = rows.where("_rb_item IS NOT NULL").groupBy("_rb_key", "_rb_block", "_rb_item") \
        .agg(F.min("_rb_at").alias("_rb_first"), F.count(F.lit(1)).alias("_rb_n"), F.collect_list("_rb_at").alias("_rb_at"))
    if known is not None:
        found = found.unionByName(known.withColumn("_rb_block", F.lit(-1).cast("long")), allowMissingColumns=True)
    item = Window.partitionBy("_rb_key", "_rb_item")
    before = F.coalesce(F.sum("_rb_n").over(item.orderBy("_rb_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = rows.groupBy("_rb_key").agg(F.max("_rb_block").alias("_rb_last"))
    # A count holds from its block up to the next one with the same item.
    spans = found.withColumn("_rb_before", before).withColumn("_rb_next", F.lead("_rb_block").over(item.orderBy("_rb_block"))) \
        .withColumn("_rb_first", F.min("_rb_first").over(item)).join(last, "_rb_key") \
        .withColumn("_rb_in", F.explode(F.sequence("_rb_block", F.coalesce(F.col("_rb_next") - 1, "_rb_last")))).where("_rb_in >= 0")
    own = F.col("_rb_in") == F.col("_rb_block")
    entry = F.struct("_rb_first", "_rb_item", (F.col("_rb_before") + F.when(own, 0).otherwise(F.col("_rb_n"))).alias("n"), F.when(own, F.col("_rb_at")).alias("at"))
    return spans.groupBy("_rb_key", F.col("_rb_in").alias("_rb_block")).agg(F.array_sort(F.collect_list(entry)).alias("_rb_seen"))


def _counts_at(position: Column) -> Column:
    count = lambda e: F.when(e["at"].isNull(), e["n"]).otherwise(e["n"] + F.size(F.filter(e["at"], lambda at: at <= position)))
    entries = F.transform("_rb_seen", lambda e: F.struct(e["_rb_item"].alias("k"), count(e).alias("n")))
    return F.coalesce(F.map_from_entries(F.filter(entries, lambda e: e["n"] > 0)), F.create_map().cast("map<string,bigint>"))
