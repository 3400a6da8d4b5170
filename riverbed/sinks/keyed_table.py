"""A Parquet table keyed by some columns and merged batch by batch.

Rows are spread over ``buckets`` by a hash of the key.  A merge reads only the
buckets its batch touches, combines old and new rows with a caller-supplied fold
(for example "keep the latest version per key") and writes the result as a new
version of just those buckets.  One small commit file then makes that version
current, so a merge that fails halfway leaves the table as it was.  Versions
that are no longer current stay on storage for readers that began before.

A table has one writer at a time.  A fold that is idempotent and
order-independent makes the whole merge safe to repeat, which is what replayed
stream batches need.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.session import new_run_dir
from riverbed.sinks.outputs import computed_once

BUCKET, VERSION = "_bucket", "_version"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType,
                 buckets: int = 64):
        self.spark, self.path, self.keys, self.schema, self.buckets = \
            spark, path.rstrip("/"), list(keys), schema, buckets

    @classmethod
    def create(cls, spark: SparkSession, name: str, keys: list[str], schema: T.StructType,
               path: str | None = None, buckets: int = 64) -> "KeyedTable":
        """The table at ``path``, or a new one in a fresh folder under the shared folder."""
        return cls(spark, path or new_run_dir(spark, name), keys, schema, buckets)

    def _current(self) -> dict[int, str]:
        """The version that holds each bucket: at most ``buckets`` entries."""
        try:
            commits = self.spark.read.schema(f"{VERSION} string, buckets array<int>").parquet(f"{self.path}/commits")
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":  # nothing merged yet
                return {}
            raise
        return dict(commits.select(F.explode("buckets").alias(BUCKET), VERSION)
                    .groupBy(BUCKET).agg(F.max(VERSION)).collect())

    def _rows(self, current: dict[int, str]) -> DataFrame:
        """Rows of the given buckets; the scan lists and reads only their folders."""
        if not current:
            return self.spark.createDataFrame([], self.schema)
        held = defaultdict(list)
        for bucket, version in current.items():
            held[version].append(bucket)
        schema = T.StructType([*self.schema.fields, T.StructField(VERSION, T.StringType()), T.StructField(BUCKET, T.IntegerType())])
        df = self.spark.read.schema(schema).option("basePath", f"{self.path}/rows") \
            .parquet(*[f"{self.path}/rows/{VERSION}={v}" for v in held])
        return df.where(reduce(lambda a, b: a | b, [(F.col(VERSION) == v) & F.col(BUCKET).isin(b) for v, b in held.items()])) \
            .drop(VERSION, BUCKET)

    def read(self) -> DataFrame:
        return self._rows(self._current())

    def merge(self, batch: DataFrame, fold: Callable[[DataFrame], DataFrame]) -> None:
        """Replace every touched bucket by ``fold(old rows ∪ batch rows)``."""
        batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        self.rewrite(batch, lambda old, new: fold(old.unionByName(new)))

    def rewrite(self, batch: DataFrame,
                combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace every bucket touched by ``batch`` (which must carry the key
        columns) with ``combine(old rows of those buckets, batch)``."""
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")
        batch = computed_once(batch.withColumn(BUCKET, bucket))
        touched = [r[0] for r in batch.select(BUCKET).distinct().collect()]
        if not touched:
            return
        current = self._current()
        old = self._rows({b: v for b, v in current.items() if b in touched})
        merged = combine(old, batch.drop(BUCKET)) \
            .select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn(BUCKET, bucket)
        latest = max(current.values(), default="0-").split("-")[0]
        version = f"{int(latest) + 1:012d}-{uuid.uuid4().hex}"
        # Large buckets are split over several writing tasks, small ones share a task.
        merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/rows/{VERSION}={version}")
        self._commit(version, touched)

    def _commit(self, version: str, buckets: list[int]) -> None:
        """Make a written version current: one file, which appears whole or not at all."""
        self.spark.createDataFrame([(version, buckets)], f"{VERSION} string, buckets array<int>") \
            .coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
