"""The corpus pipeline: from raw documents to piece sequences for training.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next one starts, so a restart or a lost executor
never reaches back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.llm.common import stored
from riverbed.llm.decontaminate import without_benchmark_texts
from riverbed.llm.line_dedup import without_repeated_lines
from riverbed.llm.pieces import encode_corpus
from riverbed.llm.simhash import keep_one_per_group
from riverbed.llm.toxicity import without_toxic_texts
from riverbed.sources.tables import read_table

STAGES = [
    ("toxicity", without_toxic_texts),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", keep_one_per_group),
    ("benchmark decontamination", without_benchmark_texts),
    ("piece encoding", encode_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
