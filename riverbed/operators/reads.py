"""Matching feed events with the polls that read them.

A reader's log says which range of positions each poll took from a feed.
Ranges may overlap, repeat or leave gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.sources.tables import spread

BLOCK = 1024


def poll_reads(events: DataFrame, polls: DataFrame, seq: str, low: str, high: str,
               block: int = BLOCK) -> DataFrame:
    """One row per distinct ``seq`` of ``events``: its columns, how often it was
    read (``times_read``) and the lowest and highest ``poll_no`` that did
    (``first_poll``, ``last_poll``; null when none did)."""
    rest = [c for c in events.columns if c != seq]
    return (deliveries(events, polls, seq, low, high, block).groupBy("_rb_block", seq)
            .agg(*[F.first(c).alias(c) for c in rest], F.count("poll_no").alias("times_read"),
                 F.min("poll_no").alias("first_poll"), F.max("poll_no").alias("last_poll"))
            .select(*events.columns, "times_read", "first_poll", "last_poll"))


def deliveries(events: DataFrame, polls: DataFrame, seq: str, low: str, high: str,
               block: int = BLOCK) -> DataFrame:
    """Each distinct ``seq`` of ``events`` once per poll that read it, with its
    ``poll_no``; once with null if none did.  Rows also carry their ``_rb_block``,
    by which they are partitioned.

    A poll read a position within ``low`` to ``high``, both included; a range
    with a null end or with its start above its end holds nothing.  Positions
    are cut into blocks and each range is listed under the blocks it touches, so
    an event meets only the polls of its own block, and one shuffle by block
    serves removing copies, the join and the count.
    """
    # Ranges are cut to the positions that exist, which bounds their blocks.
    start = F.greatest(F.col(low), events.agg(F.min(seq)).scalar())
    end = F.least(F.col(high), events.agg(F.max(seq)).scalar())
    ranges = (polls.where(F.col(low) <= F.col(high))
              .select("poll_no", start.alias("_rb_low"), end.alias("_rb_high"))
              .where(F.col("_rb_low") <= F.col("_rb_high"))
              .withColumn("_rb_block", F.explode(F.sequence(F.floor(F.col("_rb_low") / block),
                                                            F.floor(F.col("_rb_high") / block)))))
    single = (events.withColumn("_rb_block", F.floor(F.col(seq) / block))
              .transform(spread, "_rb_block").dropDuplicates(["_rb_block", seq]))
    held = F.col(seq).between(F.col("r._rb_low"), F.col("r._rb_high"))
    joined = single.alias("e").join(ranges.alias("r"), (F.col("e._rb_block") == F.col("r._rb_block")) & held, "left")
    return joined.select("e.*", "r.poll_no")
