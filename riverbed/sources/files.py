"""Landed files read as numbered lines, and line outputs written per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from riverbed.sinks.outputs import computed_once

LINE_COLUMNS = ["file_name", "line_no", "line"]


def landed_text(reader: DataFrameReader | DataStreamReader, root: str) -> DataFrame:
    """The lines of all files under ``root`` with the file and the block of it
    that each was read from; large files are split over tasks."""
    return (reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", True).load(root)
            .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_block")))


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of every file under ``root``: ``file_name`` (path
    relative to ``root``), 1-based ``line_no`` and ``line`` as given (a
    trailing carriage return is kept; parsers drop it)."""
    return numbered_lines(landed_text(spark.read, root), root)


def numbered_lines(lines: DataFrame, root: str) -> DataFrame:
    """Number the lines of :func:`landed_text` within their files.

    A block's lines are neighbours in one task, so their ids rise by one; the
    lines in earlier blocks of the file are counted and added.
    """
    lines = computed_once(lines.withColumn("_id", F.monotonically_increasing_id()))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")) \
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    base = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    # Paths come URL-encoded, but for the plus sign.
    path = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    return lines.join(blocks, ["_path", "_block"]).select(
        F.regexp_extract(path, "^.*?" + _regex_escape(base) + "/(.*)$", 1).alias("file_name"),
        (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line")


def _regex_escape(s: str) -> str:
    return "".join("\\" + c if c in r"\.^$|?*+()[]{}" else c for c in s)


def write_lines_per_file(df: DataFrame, out_dir: str, text_col: str) -> None:
    """Write ``text_col`` of each input file, in line order, under a folder
    per ``file_name``."""
    (df.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", text_col).write.mode("overwrite")
     .partitionBy("file_name").text(out_dir))
