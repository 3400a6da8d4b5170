"""Keyed state for streams: click profiles and changelogs of sums.

Each processor keeps a key's state in Spark's state store, in the checkpoint, so a
restarted query continues where it stopped.  A micro-batch's rows of a key are
handled in arrival order; positions at or below the last one applied are skipped.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from riverbed.session import ship_package

# The processor is unpickled by a Python process that Spark starts next to
# the driver, which does not see files added with addPyFile; send this
# module's code along with the processor instead of a reference to it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROFILE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("arrival_seq", T.LongType()),
    T.StructField("click_count", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("page_counts", T.MapType(T.StringType(), T.LongType()))])


class ClickProfiles(StatefulProcessor):
    """Per user: click count (value state), pages in order (list state) and
    page counts (map state).  Emits one profile row per new click; arrival
    positions at or below the last one applied are replays and are skipped."""

    def __init__(self, separator: str):
        self.sep = separator

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", T.StructType([
            T.StructField("n", T.LongType()), T.StructField("last_seq", T.LongType())]))
        self.pages = handle.getListState("pages", T.StructType([T.StructField("page", T.StringType())]))
        self.counts = handle.getMapState("page_counts",
                                         T.StructType([T.StructField("page", T.StringType())]),
                                         T.StructType([T.StructField("n", T.LongType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        n, last = self.count.get() if self.count.exists() else (0, -(1 << 62))
        pdf = (pdf[pdf["arrival_seq"] > last].drop_duplicates(subset=["arrival_seq"])
               .sort_values("arrival_seq", kind="mergesort"))
        if pdf.empty:
            return
        pages = [p[0] for p in self.pages.get()] if self.pages.exists() else []
        counts = {k[0]: v[0] for k, v in self.counts.iterator()} if self.counts.exists() else {}
        # Rebuild the map in first-seen order from the page list.
        ordered: dict[str, int] = {}
        for p in pages:
            ordered[p] = counts[p]
        new_pages, out = [], []
        path, items = self.sep.join(pages), len(pages)
        for seq, page in zip(pdf["arrival_seq"].tolist(), pdf["page"].tolist()):
            n += 1
            if page is not None and not (isinstance(page, float) and np.isnan(page)):
                ordered[page] = ordered.get(page, 0) + 1
                new_pages.append(page)
                path = page if items == 0 else path + self.sep + page
                items += 1
            out.append((key[0], int(seq), n, path, dict(ordered)))
        self.count.update((n, int(pdf["arrival_seq"].iloc[-1])))
        if new_pages:
            self.pages.appendList([(p,) for p in new_pages])
            for p in set(new_pages):
                self.counts.updateValue((p,), (ordered[p],))
        yield pd.DataFrame(out, columns=[f.name for f in PROFILE_SCHEMA.fields])

    def close(self) -> None:
        pass


def click_profiles(stream: DataFrame, separator: str = " \u2192 ") -> DataFrame:
    """Per-click user profiles on a click stream (or a batch DataFrame): click
    count, path of pages so far and page-to-count map so far, kept as keyed
    state so each micro-batch continues where the last one stopped."""
    ship_package(stream.sparkSession)
    return stream.select("user_id", "page", "arrival_seq").groupBy("user_id") \
        .transformWithStateInPandas(statefulProcessor=ClickProfiles(separator),
                                    outputStructType=PROFILE_SCHEMA, outputMode="Append",
                                    timeMode="None")


CHANGELOG_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("change_seq", T.LongType()),
    T.StructField("op_order", T.IntegerType()), T.StructField("op", T.StringType()),
    T.StructField("total", T.DecimalType(18, 2))])


class SumChangelog(StatefulProcessor):
    """Holds each key's current sum (exact, in cents) and emits '+I' for the
    first non-null sum, then '-U' old / '+U' new for every change; events that
    leave the sum unchanged emit nothing."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("sum", T.StructType([
            T.StructField("cents", T.LongType()), T.StructField("last_seq", T.LongType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        cents, last = self.acc.get() if self.acc.exists() else (None, -(1 << 62))
        pdf = (pdf[pdf["arrival_seq"] > last].drop_duplicates(subset=["arrival_seq"])
               .sort_values("arrival_seq", kind="mergesort"))
        if pdf.empty:
            return
        out = []
        for seq, amount in zip(pdf["arrival_seq"].tolist(), pdf["amount"].tolist()):
            if amount is None or (isinstance(amount, float) and np.isnan(amount)):
                continue
            new = (cents or 0) + int(round(amount * 100))
            if cents is None:
                out.append((key[0], int(seq), 1, "+I", Decimal(new).scaleb(-2)))
            elif new != cents:
                out.append((key[0], int(seq), 0, "-U", Decimal(cents).scaleb(-2)))
                out.append((key[0], int(seq), 1, "+U", Decimal(new).scaleb(-2)))
            cents = new
        self.acc.update((cents, int(pdf["arrival_seq"].iloc[-1])))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in CHANGELOG_SCHEMA.fields])

    def close(self) -> None:
        pass


def sum_changelog_stream(events: DataFrame) -> DataFrame:
    """Changelog of SUM(amount) per customer over a stream of
    (customer_id, amount, arrival_seq); amounts are whole cents."""
    ship_package(events.sparkSession)
    return events.select("customer_id", "amount", "arrival_seq").groupBy("customer_id") \
        .transformWithStateInPandas(statefulProcessor=SumChangelog(),
                                    outputStructType=CHANGELOG_SCHEMA, outputMode="Append",
                                    timeMode="None")
