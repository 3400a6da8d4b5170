"""User code that sees every row of a window."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame

from riverbed.session import ship_package

WindowFunction = Callable[[tuple[Any, ...], Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def apply_to_windows(df: DataFrame, window: list[str], order: list[str], function: WindowFunction, schema: str) -> DataFrame:
    """Call ``function`` once per window with all of its rows, sorted by ``order``.

    ``window`` names the columns that make up a window, such as a key and a start
    time.  The function gets their values and the rows as an iterator of frames of
    bounded size, so even the largest window need not fit in memory, and yields
    frames with ``schema``.
    """
    ship_package(df.sparkSession)

    # From these annotations Spark knows that it must hand over an iterator.
    def call(key: tuple[Any, ...], parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return function(key, parts)

    ordered = df.repartition(*window).sortWithinPartitions(*window, *order)
    return ordered.groupBy(*window).applyInPandas(call, schema)
