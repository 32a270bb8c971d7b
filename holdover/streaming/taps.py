"""Collect row counts from a stream as observed metrics, without changing its data."""

from __future__ import annotations

import logging
import threading
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

_PREFIX = "tap:"

_log = logging.getLogger(__name__)


def tap(df: DataFrame, **conditions: Column) -> DataFrame:
    """Return ``df`` with observed metrics that count the rows matching each named condition per micro-batch."""
    counts = [
        F.count_if(condition).alias(label) for label, condition in conditions.items()
    ]
    return df.observe(_PREFIX + ",".join(conditions), *counts)


class TapReport(StreamingQueryListener):
    """Query listener that logs each micro-batch's ``tap`` counts and sums them per run. Use as a context manager."""

    def __init__(self, spark: SparkSession) -> None:
        self._streams = spark.streams
        self._totals: defaultdict[str, Counter] = defaultdict(Counter)
        self._ended: set[str] = set()
        self._changed = threading.Condition()

    def __enter__(self) -> TapReport:
        self._streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self._streams.removeListener(self)

    def totals(self, query: StreamingQuery, timeout_seconds: float = 120) -> Counter:
        """Return a stopped run's total counts. Waits for the termination event, as listeners are asynchronous."""
        run_id = str(query.runId)
        with self._changed:
            if not self._changed.wait_for(
                lambda: run_id in self._ended, timeout_seconds
            ):
                raise TimeoutError(f"the end of run {run_id} was not reported")
            return self._totals[run_id]

    def onQueryStarted(self, event) -> None:
        """No-op: no metrics are available yet."""

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        tap_metrics = [
            row
            for name, row in progress.observedMetrics.items()
            if name.startswith(_PREFIX)
        ]
        counts = {
            label: count for row in tap_metrics for label, count in row.asDict().items()
        }
        if counts:
            _log.info("micro-batch %d: %s", progress.batchId, counts)
            with self._changed:
                self._totals[str(progress.runId)].update(counts)

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()
