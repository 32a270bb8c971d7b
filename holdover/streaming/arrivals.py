"""Streaming enrichments with a deterministic, per-row event-time watermark.

A watermark that advances between micro-batches makes results depend on batch boundaries. These jobs process rows in
arrival order and derive each row's watermark from the rows that arrived strictly before it, so a live run and
any replay of the same messages produce the same output.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.times import EARLIEST, END_OF_INPUT, SECOND
from holdover.operators.frontiers import with_frontiers
from holdover.operators.replay import build_timeline
from holdover.operators.slicing import materialise_for_sampling
from holdover.rules import CORE, KIND, LOOKUP, Clock, Layout, Rules
from holdover.sinks.delivery import Sink
from holdover.sinks.versions import VersionedTable
from holdover.sources.schemas import align_to_schema
from holdover.storage import materialise
from holdover.streaming.buffers import Buffers
from holdover.streaming.ordered import (
    TAKEN_AT,
    SideOutput,
    OrderedStream,
    WatermarkStep,
    Watermark,
)


class BoundedWaitStream(OrderedStream):
    """Enriches rows in event-time order, with a bounded wait for late data.

    A row's progress is the minimum of its event time and arrival time, so a future timestamp cannot advance the
    watermark prematurely. Its watermark is the maximum progress of earlier rows, minus ``wait_seconds``. A late row is
    not dropped: it is processed at its watermark, and its timers start from there. Core records are emitted when the
    watermark passes their deadline.

    Args:
        sink: Receives the released core records in the output schema of ``replay``, plus ``taken_at``.
        late_sink: Receives the late rows that were processed at their watermark.
        arrivals: How long to wait for rows that are out of order by arrival time.
    """

    def __init__(
        self,
        events: DataFrame,
        sink: Sink,
        late_sink: Sink,
        folder: str,
        wait_seconds: int = 60,
        layout: Layout = Layout(),
        rules: Rules = Rules(),
        arrivals: Watermark = Watermark(),
    ) -> None:
        super().__init__(
            events.select(*sorted(_get_arrival_columns(layout))),
            sink,
            folder,
            layout.arrival_time,
            arrivals,
        )
        self._require_unchanged("wait", str(wait_seconds))
        self._retimed = late_sink
        self._wait = wait_seconds * SECOND
        tiebreakers = layout.ties or (layout.event_time, *layout.sequence)
        self._layout = replace(
            layout, carry=(*layout.carry, "taken_at"), ties=tiebreakers
        )
        self._rules = replace(rules, order=Clock.EVENT, buffer_from=Clock.EVENT)
        self._buffers = Buffers(self._folder, sink, self._layout, self._rules)
        self._ahead = VersionedTable(self.spark, self._folder / "state/ahead")

    def _apply(self, ready_df: DataFrame, step: WatermarkStep) -> None:
        event_time = F.unix_micros(self._layout.event_time)
        progress = F.least(event_time, F.unix_micros(self._layout.arrival_time))
        df, frontiers = with_frontiers(
            ready_df, TAKEN_AT, self._buffers.note_before(step), _progress=progress
        )
        effective_time = F.timestamp_micros(
            F.greatest(event_time, F.col("_progress") - self._wait)
        )
        df = materialise(
            df.withColumn("taken_at", effective_time).drop(TAKEN_AT, "_progress")
        )
        self._retimed(
            df.filter(F.col("taken_at") > F.col(self._layout.event_time)), step.label
        )

        if self._ahead.exists(step.number - 1):
            df = df.unionByName(self._ahead.read(step.number - 1))
        until = END_OF_INPUT if step.is_last else frontiers["_progress"] - self._wait
        effective_micros = F.unix_micros("taken_at")
        timeline_df = build_timeline(
            df.filter(effective_micros < until),
            self._layout,
            self._rules,
            effective_micros,
        )
        self._buffers.apply(timeline_df, step, until, note=frontiers)
        if not step.is_last:
            self._ahead.replace(df.filter(effective_micros >= until), step.number)


class TwoClockStream(OrderedStream):
    """Enriches with buffers that fire on the arrival clock, and keys that expire by event time.

    A row's watermark is the least of its arrival time and each kind's greatest event time before it. So an outage
    of one input delays no core, and while it lasts no key is forgotten.

    Args:
        sink: Gets the released cores in the form that ``replay`` returns, and ``watermark``.
        arrivals: How long to wait for rows that come out of arrival order. Let it follow the wall clock for
            live sources, so that cores also leave while all inputs are silent.
    """

    def __init__(
        self,
        events: DataFrame,
        sink: Sink,
        folder: str,
        layout: Layout = Layout(),
        rules: Rules = Rules(),
        arrivals: Watermark = Watermark(),
        diversion: SideOutput | None = None,
    ) -> None:
        super().__init__(events, sink, folder, layout.arrival_time, arrivals, diversion)
        self._layout = replace(layout, carry=(*layout.carry, "watermark"))
        self._rules = replace(rules, order=Clock.ARRIVAL)
        self._needed = [*sorted(_get_arrival_columns(layout)), TAKEN_AT]
        self._buffers = Buffers(self._folder, sink, self._layout, self._rules)

    def prewarm(self, lookups_df: DataFrame) -> TwoClockStream:
        """Seed a new job's state with one lookup per key. Each lookup expires based on its own event time."""
        if self.is_new():
            seed_df = align_to_schema(
                lookups_df.withColumn(KIND, F.lit(LOOKUP)), self._rows.schema
            )
            seed_df = seed_df.withColumn("watermark", F.lit(None).cast("timestamp"))
            self._buffers.load(
                build_timeline(
                    seed_df, self._layout, self._rules, F.lit(EARLIEST), F.lit(EARLIEST)
                )
            )
            self._begin()
        return self

    def _apply(self, ready_df: DataFrame, step: WatermarkStep) -> None:
        event_time = F.unix_micros(self._layout.event_time)
        time_cols = {
            f"_newest_{kind}": F.when(F.col(KIND) == kind, event_time)
            for kind in (CORE, LOOKUP)
        }
        df, frontiers = with_frontiers(
            ready_df.select(*self._needed),
            TAKEN_AT,
            self._buffers.note_before(step),
            **time_cols,
        )
        watermark = F.least(TAKEN_AT, *time_cols)
        df = df.withColumn(
            "watermark", F.timestamp_micros(F.nullif(watermark, F.lit(EARLIEST)))
        )
        timeline_df = materialise_for_sampling(
            build_timeline(df, self._layout, self._rules, F.col(TAKEN_AT), watermark)
        )
        self._buffers.apply(
            timeline_df,
            step,
            step.until,
            min(step.until, *frontiers.values()),
            frontiers,
        )


def _get_arrival_columns(layout: Layout) -> set[str]:
    return layout.columns(Rules(order=Clock.ARRIVAL))
