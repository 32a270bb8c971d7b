"""Buffered streaming enrichment. Produces the same rows as the batch ``replay`` operator."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.times import to_epoch_micros
from holdover.operators.replay import build_timeline
from holdover.rules import KIND, LOOKUP, Layout, Rules
from holdover.sinks.delivery import Sink
from holdover.streaming.buffers import Buffers
from holdover.streaming.ordered import (
    TAKEN_AT,
    SideOutput,
    OrderedStream,
    WatermarkStep,
    Watermark,
)


class EnrichmentStream(OrderedStream):
    """Enriches a streaming union of core and lookup records.

    Args:
        sink: Receives the released core records in the output schema of ``replay``.
        folder: Location of the checkpoint and state (pending core records, lookups and timers).
        diversion: Side output for rows that bypass the enrichment.
    """

    def __init__(
        self,
        events: DataFrame,
        sink: Sink,
        folder: str,
        layout: Layout = Layout(),
        rules: Rules = Rules(),
        watermark: Watermark = Watermark(),
        diversion: SideOutput | None = None,
    ) -> None:
        if diversion is None:
            required_cols = {
                *layout.columns(rules),
                layout.arrival_time,
                watermark.follows,
            }
            events = events.select(
                *[name for name in events.columns if name in required_cols]
            )
        super().__init__(
            events,
            sink,
            folder,
            layout.stamp(rules.order),
            watermark,
            diversion,
            layout.arrival_time,
        )
        self._layout, self._rules, self._buffers = (
            layout,
            rules,
            Buffers(self._folder, sink, layout, rules),
        )

    def prewarm(self, lookups_df: DataFrame) -> EnrichmentStream:
        """Seed a new job with ``lookups_df``. Lookups take effect at their own timestamps, so they can expire.

        A job that has run before keeps its existing state.
        """
        if self.is_new():
            if self._layout.arrival_time not in lookups_df.columns:
                lookups_df = lookups_df.withColumn(
                    self._layout.arrival_time, F.col(self._layout.event_time)
                )
            effective_micros = F.unix_micros(self._layout.stamp(self._rules.order))
            self._begin(
                lookups_df.withColumns(
                    {KIND: F.lit(LOOKUP), TAKEN_AT: effective_micros}
                )
            )
        return self

    def take_over(self, state_df: DataFrame, cutover: datetime) -> EnrichmentStream:
        """Bootstrap a new job from the ``get_remaining_state`` output of a batch run advanced to ``cutover``."""
        if self.is_new():
            self._buffers.load(state_df)
            self._begin(watermark=to_epoch_micros(cutover))
        return self

    def _apply(self, ready_df: DataFrame, step: WatermarkStep) -> None:
        self._buffers.apply(
            build_timeline(ready_df, self._layout, self._rules, F.col(TAKEN_AT)),
            step,
            step.until,
        )
