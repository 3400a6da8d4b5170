"""Jobs over landed free-text lines: tokens, word counts, capitalised words
and a line relay.  Each works on a DataFrame of (file_name, line_no, line),
from the ``text_lines`` table or from files via
:func:`riverbed.sources.files.read_landed_lines`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import ASCII_LETTERS, capitalize, tokens
from riverbed.sources.files import LINE_COLUMNS, write_lines_per_file
from riverbed.sources.tables import read_table

RELAY_PREFIX = "TRANSFORMED:"


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines", LINE_COLUMNS)


def tokenize_lines(lines: DataFrame, alphabet: str = ASCII_LETTERS) -> DataFrame:
    """One row per token: file_name, line_no, token_pos (1-based), token."""
    return lines.select("file_name", "line_no",
                        F.posexplode(tokens(F.col("line"), alphabet)).alias("_p", "token")) \
        .select("file_name", "line_no", (F.col("_p") + 1).cast("int").alias("token_pos"), "token")


def line_tokens(spark: SparkSession, root: str, alphabet: str = ASCII_LETTERS) -> DataFrame:
    """Tokens of every landed text line."""
    return tokenize_lines(text_lines(spark, root), alphabet)


def count_tokens(lines: DataFrame) -> DataFrame:
    """Occurrences of each token over all lines (map-side combined)."""
    return (lines.select(F.explode(tokens(F.col("line"))).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each token occurs across all landed text lines."""
    return count_tokens(text_lines(spark, root))


def extract_words(lines: DataFrame, min_len: int = 3) -> DataFrame:
    """Tokens of at least ``min_len`` letters, capitalised, numbered among the
    kept words of their line."""
    kept = F.filter(tokens(F.col("line")), lambda t: F.length(t) >= min_len)
    return lines.select("file_name", "line_no", F.posexplode(kept).alias("_p", "_w")) \
        .select("file_name", "line_no", (F.col("_p") + 1).cast("int").alias("word_pos"),
                capitalize(F.col("_w")).alias("word"))


def sentence_word_extract(spark: SparkSession, root: str) -> DataFrame:
    """Capitalised words longer than two letters from every landed text line."""
    return extract_words(text_lines(spark, root))


def relay_lines(lines: DataFrame, prefix: str = RELAY_PREFIX) -> DataFrame:
    """Every line prefixed, exactly as given otherwise."""
    return lines.select("file_name", "line_no",
                        F.concat(F.lit(prefix), F.col("line")).alias("out_line"))


def file_line_relay(spark: SparkSession, root: str) -> DataFrame:
    """Every landed text line prefixed with ``TRANSFORMED:``."""
    return relay_lines(text_lines(spark, root))


def relay_files(lines: DataFrame, out_dir: str, prefix: str = RELAY_PREFIX) -> None:
    """Write the prefixed lines of each landed file to ``out_dir``."""
    write_lines_per_file(relay_lines(lines, prefix), out_dir, "out_line")


def write_words(words: DataFrame, out_dir: str) -> None:
    """Write the extracted words, partitioned by nothing but sorted by file
    and position within each output file, as Parquet to ``out_dir``."""
    (words.repartition("file_name").sortWithinPartitions("file_name", "line_no", "word_pos")
     .write.mode("overwrite").parquet(out_dir))
