"""Job metrics published alongside a query's result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.streaming.listener import (QueryProgressEvent, QueryStartedEvent, QueryTerminatedEvent,
                                            StreamingQueryListener)


def observed(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to ``df``.

    The metrics are computed over the whole query while its result is
    produced (on streams, per micro-batch and reported in the query
    progress), not per task or key.  Read them from the returned
    ``Observation`` after an action.
    """
    obs = Observation(name)
    return df.observe(obs, *[c.alias(k) for k, c in metrics.items()]), obs


class StreamMetrics(StreamingQueryListener):
    """Collects the observed metrics of running streams, micro-batch by micro-batch.

    Register it with ``spark.streams.addListener``.  ``batches`` maps (query id,
    batch id) to the metrics of that batch by name, so a batch that runs again
    counts once; only the latest ``keep`` batches are held.
    """

    def __init__(self, keep: int = 10_000) -> None:
        self.keep, self.batches = keep, {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        found = {name: row.asDict() for name, row in event.progress.observedMetrics.items()}
        if found:
            self.batches[str(event.progress.id), event.progress.batchId] = found
            while len(self.batches) > self.keep:
                del self.batches[next(iter(self.batches))]

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        pass

    def total(self, name: str, metric: str) -> int:
        """A counter summed over all batches held."""
        return sum(found[name][metric] or 0 for found in self.batches.values() if name in found)
