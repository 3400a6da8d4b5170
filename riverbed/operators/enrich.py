"""Enrichment by an external lookup called with bounded concurrency."""

from __future__ import annotations

import asyncio
import contextlib
import inspect
import threading
import time
from collections.abc import Callable, Iterator
from queue import Empty, SimpleQueue

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riverbed.session import ship_package


class Callers:
    """Threads that call a plain function for as long as a task lasts.

    Nobody waits for a thread: when the task gives up, a hung call is left
    behind and ends with the process.
    """

    def __init__(self, call: Callable, threads: int, timeout_s: float) -> None:
        self.call, self.timeout_s = call, timeout_s
        self.todo, self.answers = SimpleQueue(), SimpleQueue()
        self.since: list[float | None] = [None] * threads  # when each thread's present call began
        for i in range(threads):
            threading.Thread(target=self._work, args=(i,), daemon=True).start()

    def _work(self, thread: int) -> None:
        while (job := self.todo.get()) is not None:
            place, arg = job
            value = error = None
            self.since[thread] = time.monotonic()
            try:
                value = self.call(arg)
            except Exception as e:
                error = e
            self.since[thread] = None
            self.answers.put((place, value, error))

    def results(self, args: list) -> list:
        """The function's value for each argument, in their order."""
        for job in enumerate(args):
            self.todo.put(job)
        values = [None] * len(args)
        for _ in args:
            place, value, error = self._next_answer()
            if error is not None:
                raise error
            values[place] = value
        return values

    def _next_answer(self) -> tuple:
        while True:
            now = time.monotonic()
            oldest = min((s for s in list(self.since) if s is not None), default=now)
            if now - oldest > self.timeout_s:
                raise TimeoutError(f"a lookup took more than {self.timeout_s} seconds")
            try:
                return self.answers.get(timeout=oldest + self.timeout_s - now + 0.001)
            except Empty:
                continue

    def stop(self) -> None:
        """Let idle threads end; calls not yet begun are dropped."""
        with contextlib.suppress(Empty):
            while True:
                self.todo.get_nowait()
        for _ in self.since:
            self.todo.put(None)


class Awaited:
    """Calls a coroutine function on one event loop for as long as a task lasts."""

    def __init__(self, call: Callable, at_once: int, timeout_s: float) -> None:
        self.call, self.at_once, self.timeout_s = call, at_once, timeout_s
        self.runner = asyncio.Runner()

    def results(self, args: list) -> list:
        """The function's value for each argument, in their order."""
        async def everything() -> list:
            free = asyncio.Semaphore(self.at_once)

            async def one(arg):
                async with free:
                    return await asyncio.wait_for(self.call(arg), self.timeout_s)

            return await asyncio.gather(*map(one, args))

        return self.runner.run(everything())

    def stop(self) -> None:
        self.runner.close()


def async_lookup(df: DataFrame, key: str, lookup: Callable, name: str = "rate",
                 result_type: T.DataType = T.DoubleType(), concurrency: int = 4,
                 timeout_s: float = 5.0, position: str | None = None) -> DataFrame:
    """Add column ``name`` = ``lookup(row[key])`` for every row.

    Each task keeps at most ``concurrency`` calls in flight and gives each
    ``timeout_s`` seconds; a timeout or an error fails the task, and Spark's
    task retry re-runs it, so the lookup must be safe to call again.
    ``lookup`` may be a plain function (run in threads that last as long as the
    task) or a coroutine function.  Calls complete in any order, but each result is matched to its
    row, so rows keep their input order within a partition.  ``position`` names
    an optional column for the place (from 1) at which a row left its partition.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(name, result_type)]
                          + ([T.StructField(position, T.LongType())] if position else []))
    service = Awaited if inspect.iscoroutinefunction(lookup) else Callers

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent = 0
        calls = service(lookup, concurrency, timeout_s)
        try:
            for pdf in batches:
                out = pdf.copy()
                out[name] = calls.results(pdf[key].tolist())
                if position:
                    out[position] = range(sent + 1, sent + len(pdf) + 1)
                    sent += len(pdf)
                yield out
        finally:
            calls.stop()

    ship_package(df.sparkSession)
    return df.mapInPandas(per_partition, schema)
