"""Streams processed in event-time order.

Events of one or more feeds arrive late and mixed.  Each micro-batch adds its new
events to a buffer.  The watermark is the largest event time of the slowest feed,
minus that feed's delay; events that it has passed leave the buffer, complete and in
order, for a *step*.  A step is an ordinary DataFrame function: it gets the released
events together with the earlier ones it asked to keep, and returns results and the
events that it still needs.  So state is a table, and a busy key is spread over tasks
by the same scans and joins as in a batch job.

An event that comes after the watermark has passed it is not lost: all results of its
key are worked out again from the job's log of events, and replace the earlier ones.
The delay therefore decides how much is buffered and how often this happens, never
what comes out.

Every micro-batch writes folders of its own and reads those of earlier batches only,
so a batch that runs again after a failure writes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riverbed.sinks.batch_tables import BatchTables
from riverbed.streaming.jobs import read_landed_stream, run_available

# Event time before any event.
NEVER = -(1 << 62)


@dataclass(frozen=True)
class Feed:
    """Parquet files of one feed landing in ``source``.

    ``key`` is the column that results are grouped by, ``time`` the event time
    in epoch milliseconds, and ``event_id`` tells events from copies.
    """

    name: str
    source: str
    schema: T.StructType | str
    key: str
    time: str
    event_id: str = "arrival_seq"
    delay_ms: int = 3 * 3_600_000

    def as_events(self, rows: DataFrame) -> DataFrame:
        """``rows`` in the form all feeds share, with the row itself in a column named after the feed."""
        return rows.select(F.lit(self.name).alias("feed"), F.col(self.key).alias("key"), F.col(self.time).alias("event_ms"),
                           F.col(self.event_id).cast("long").alias("event_id"), F.struct(*rows.columns).alias(self.name))


def rows_of(events: DataFrame, feed: str) -> DataFrame:
    """The rows of one feed among ``events``."""
    return events.where(F.col("feed") == feed).select(f"{feed}.*")


@dataclass(frozen=True)
class Progress:
    """Event time passed before this step and after it.

    ``ended`` means that no event will follow, as at the end of a bounded feed.
    """

    since_ms: int
    until_ms: int
    ended: bool = False


Step = Callable[[DataFrame, Progress], tuple[DataFrame, DataFrame]]


class OrderedStream:
    """A restartable job that applies ``step`` to ``feeds`` in event-time order.

    ``key`` names the column of the results that holds the feeds' key.  Kept events
    may carry a note, of type ``notes``, from one step to the next, such as a total so
    far.  Everything the job writes lies under ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: str, feeds: list[Feed], step: Step, key: str, notes: str = "boolean") -> None:
        self.spark, self.folder, self.feeds, self.step, self.key = spark, folder.rstrip("/"), feeds, step, key
        self.notes = notes
        self.tables = BatchTables(spark, self.folder)
        self.schema = self._union([spark.createDataFrame([], f.schema) for f in feeds]).schema

    def _union(self, rows: list[DataFrame]) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                      [f.as_events(df) for f, df in zip(self.feeds, rows, strict=True)]).withColumn("note", F.lit(None).cast(self.notes))

    def run(self, max_files: int | None = None) -> StreamingQuery:
        """Process all files that have landed since the last run, then stop."""
        events = self._union([read_landed_stream(self.spark, f.source, f.schema, max_files) for f in self.feeds])
        return run_available(events.writeStream.foreachBatch(self.advance).option("checkpointLocation", f"{self.folder}/checkpoint"))

    def _load(self, name: str, batch_id: int) -> DataFrame:
        return self.tables.load(name, batch_id, self.schema)

    def _log(self) -> DataFrame:
        """Every event that has been released so far, with the micro-batch that did."""
        return self.tables.all("events", self.schema)

    def _passed(self, buffer: DataFrame) -> int:
        """The watermark, ``NEVER`` until every feed has brought an event.

        It never passes the latest event of a feed, so that one is always in the buffer.
        """
        latest = dict(buffer.groupBy("feed").agg(F.max("event_ms")).collect())
        if len(latest) < len(self.feeds):
            return NEVER
        return min(latest[f.name] - max(f.delay_ms, 1) for f in self.feeds)

    def advance(self, new: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        time = F.col("event_ms")
        before = self._load("buffer", batch_id - 1)
        since = self._passed(before)
        buffer = self.tables.save(before.where(time > since).unionByName(new).dropDuplicates(["feed", "event_id"]), "buffer", batch_id)
        until = self._passed(buffer)
        released = buffer.where((time > since) & (time <= until))
        first, last = buffer.where(time <= since).agg(F.min(time), F.max(time)).first()
        if first is not None:
            seen = self._log().where((F.col("batch_id") < batch_id) & time.between(first, last)).select("feed", "event_id")
            released = released.unionByName(buffer.where(time <= since).join(seen, ["feed", "event_id"], "left_anti"))
        released = self.tables.save(released, "events", batch_id)
        kept = self._load("kept", batch_id - 1)
        results, kept = self.step(released.where(time > since).unionByName(kept), Progress(since, until))
        late = released.where(time <= since).select("key").distinct()
        if first is not None and not late.isEmpty():
            late = self.tables.save(late, "redone", batch_id)
            history = _of_keys(self._log().where(F.col("batch_id") <= batch_id).drop("batch_id"), "key", late, "left_semi")
            new_results, new_kept = self.step(history, Progress(NEVER, until))
            results = _of_keys(results, self.key, late, "left_anti").unionByName(new_results)
            kept = _of_keys(kept, "key", late, "left_anti").unionByName(new_kept)
        elif batch_id == 0:
            self.tables.save(late, "redone", batch_id)
        self.tables.save(results, "results", batch_id)
        self.tables.save(kept, "kept", batch_id)
        self.tables.forget(["buffer", "kept"], batch_id - 2)

    def results(self) -> DataFrame:
        """What no event that comes in time can change any more."""
        redone = self.tables.all("redone").groupBy(F.col("key").alias("_rb_key")) \
            .agg(F.max("batch_id").alias("_rb_redone"))
        rows = self.tables.all("results")
        return rows.join(redone, F.col(self.key).eqNullSafe(F.col("_rb_key")), "left") \
            .where(F.col("_rb_redone").isNull() | (F.col("batch_id") >= F.col("_rb_redone"))) \
            .drop("batch_id", "_rb_key", "_rb_redone")

    def results_if_ended(self) -> DataFrame:
        """:meth:`results`, and what follows if no event comes any more.  Changes nothing: the job can go on."""
        last, latest = self.tables.all("buffer", self.schema).agg(F.max("batch_id"), F.max("event_ms")).first()
        buffer = self._load("buffer", last)
        since = self._passed(buffer)
        waiting = buffer.where(F.col("event_ms") > since).unionByName(self._load("kept", last))
        return self.results().unionByName(self.step(waiting, Progress(since, latest, ended=True))[0])


def _of_keys(df: DataFrame, column: str, keys: DataFrame, how: str) -> DataFrame:
    keys = keys.select(F.col("key").alias("_rb_key"))
    return df.join(keys, df[column].eqNullSafe(keys["_rb_key"]), how)
