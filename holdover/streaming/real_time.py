"""Buffered enrichment in processing time, using Spark's keyed state and processing-time timers.

Timers fire whether or not more rows arrive, so an idle key is released on time. The trade-off is that the result
depends on when rows are processed.

Keyed state holds only timers and lookups. Each task pre-aggregates a key's rows into a few *spans* before the
shuffle, and the stateful processor emits *releases*. Core rows are buffered in a table and joined with the releases.
Each key therefore has one deadline and one expiry, while its core rows stay distributed even when the key is hot.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from holdover.functions.times import (
    EARLIEST,
    END_OF_INPUT,
    EXACT_JSON_TIMES,
    SECOND,
    floor_to,
    period_number,
    sortable_column,
)
from holdover.operators.events import is_core
from holdover.operators.joins import join_key_summary
from holdover.rules import CORE, KIND, LOOKUP, Clock, Layout, Rules
from holdover.sinks.delivery import Sink
from holdover.sinks.versions import VersionedTable
from holdover.sources.schemas import align_to_schema
from holdover.storage import cached
from holdover.streaming.job import LARGE_STATE_SETTINGS, StreamJob
from holdover.streaming.ordered import SideOutput, progress_time

_POLL_SECONDS = 0.1
_MILLISECOND = 1000
# Maximum expiry checks per retention period for an idle key, in case the watermark advances slowly.
_SWEEPS_PER_RETENTION = 30

# A release covers core rows buffered in earlier micro-batches, plus those in the current one up to time ``through``.
_Release = Row("key", "through", "deadline", "now", "lookup")


def with_watermark(df: DataFrame, layout: Layout, delay_seconds: int) -> DataFrame:
    """Add the event-time watermark used to expire keys. With multiple streams, Spark uses the minimum watermark."""
    progress_df = df.withColumn(
        "_progress", progress_time(df, layout.event_time, layout.arrival_time)
    )
    return progress_df.withWatermark("_progress", f"{delay_seconds} seconds").drop(
        "_progress"
    )


class RealTimeEnrichment(StreamJob):
    """Enriches a streaming union of core and lookup events.

    The buffer deadline is measured from event time, or from processing time if ``rules.buffer_from`` is the arrival
    clock, and fires on the wall clock. State expiry is measured from event time and takes effect once the watermark
    or the key's next row passes it. Late rows are never dropped.

    Args:
        sink: Receives the released core rows, with the output schema of ``replay`` plus ``emitted_at``.
        known: Lookup table used as the initial state of a new job, as of each row's event time.
        diversion: Side output for rows that are filtered out before enrichment.
        watermark_seconds: Watermark delay, or None if ``events`` already has a watermark.
    """

    def __init__(
        self,
        events: DataFrame,
        sink: Sink,
        folder: str,
        layout: Layout = Layout(),
        rules: Rules = Rules(),
        *,
        known: DataFrame | None = None,
        diversion: SideOutput | None = None,
        watermark_seconds: int | None = 60,
    ) -> None:
        self._layout = layout
        self._rules = rules
        self._diversion = diversion
        self._is_diverted = (
            F.lit(False) if diversion is None else diversion.condition.eqNullSafe(True)
        )
        self._time = progress_time(events, layout.event_time, layout.arrival_time)
        self._taken_schema = events.select(*layout.take).schema

        main_df = events.filter(~self._is_diverted)
        if watermark_seconds is not None:
            main_df = with_watermark(main_df, layout, watermark_seconds)
        spans_df = self._stretches(main_df).observe(
            "timers", F.max("deadline").alias("last_deadline")
        )
        if known is not None:
            known = self._stretches(
                align_to_schema(known.withColumn(KIND, F.lit(LOOKUP)), events.schema)
            ).groupBy("key")
        release_fields = StructType.fromDDL(
            "through long, deadline long, now long, lookup string"
        )
        releases_df = spans_df.groupBy("key").transformWithState(
            _KeyTimers(rules.retention_seconds * 1000),
            StructType([spans_df.schema["key"], *release_fields]),
            outputMode="Append",
            timeMode="ProcessingTime",
            initialState=known,
        )
        passthrough_df = events.filter(
            (F.col(KIND) == CORE) | self._is_diverted
        ).select(F.struct("*").alias("row"))
        union_df = passthrough_df.unionByName(
            releases_df.select(F.struct("*").alias("release")), allowMissingColumns=True
        )
        super().__init__(union_df, sink, folder, settings=LARGE_STATE_SETTINGS)
        self._waiting = VersionedTable(self.spark, self._folder / "state/waiting")

    def catch_up(self) -> StreamingQuery:
        """Run until the input is idle. Core rows with pending timers stay buffered for the next run."""
        return self._run_until_idle(wait_for_timers=False)

    def finish(self) -> None:
        """Run until the input is idle and every buffer has been released."""
        self._run_until_idle(wait_for_timers=True)

    def _run_until_idle(self, wait_for_timers: bool) -> StreamingQuery:
        """Poll progress and stop the query once idle, since processing-time timers keep it from terminating."""
        earliest_stop_time = time.time()
        if wait_for_timers and self._folder.has("checkpoint"):
            earliest_stop_time += self._rules.buffer_seconds
        query = self.start(every="1 second")
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                reports = query.recentProgress
                if wait_for_timers:
                    earliest_stop_time = max(
                        [earliest_stop_time, *map(_get_last_deadline, reports)]
                    )
                # The first micro-batch may replay an interrupted one, so it can't show that the input is idle now.
                if (
                    len(reports) > 1
                    and reports[-1].numInputRows == 0
                    and _get_start_time(reports[-1]) > earliest_stop_time
                ):
                    break
        finally:
            query.stop()
        return query

    def _stretches(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate to one row per Arrow batch, key, kind and retention period. No state expires within a period."""
        layout = self._layout
        buffer_start = F.unix_micros(F.current_timestamp())
        if self._rules.buffer_from is Clock.EVENT:
            buffer_start = F.least(
                buffer_start, floor_to(F.unix_micros(layout.event_time), SECOND)
            )
        tiebreakers = layout.ties or (layout.event_time, *layout.sequence)
        ranks = [
            sortable_column(events, name) for name in (layout.version, *tiebreakers)
        ]
        spans_df = events.select(
            F.col(layout.key).alias("key"),
            is_core().alias("is_core"),
            period_number(self._time, self._rules.retention_micros).alias("period"),
            F.unix_micros(self._time).alias("first"),
            F.unix_micros(self._time).alias("last"),
            F.unix_millis(
                F.timestamp_micros(buffer_start + self._rules.buffer_micros)
            ).alias("deadline"),
            (F.unix_micros(layout.event_time) + self._rules.retention_micros).alias(
                "expiry"
            ),
            # Serialize to JSON so that the state schema is the same for every layout.
            F.when(
                ~is_core(), F.to_json(F.struct(*layout.take), EXACT_JSON_TIMES)
            ).alias("lookup"),
            *[rank.alias(f"rank_{index}") for index, rank in enumerate(ranks)],
        )
        return spans_df.mapInArrow(
            partial(_preaggregate_batches, ranks=spans_df.columns[-len(ranks) :]),
            spans_df.schema.toNullable(),
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Spark also runs empty ones to check timers; these are skipped after batch 0."""
        with cached(batch_df):
            if not batch_df.count() and batch_id:
                return
            input_df = batch_df.filter(F.isnotnull("row")).select("row.*")
            if self._diversion is not None:
                self._diversion.sink(
                    input_df.filter(self._is_diverted), self._label(batch_id)
                )
            columns = [self._layout.key, *self._layout.carry]
            core_df = input_df.filter(~self._is_diverted).select(
                *columns, F.unix_micros(self._time).alias("_time")
            )
            if self._waiting.exists(batch_id - 1):
                core_df = core_df.unionByName(
                    self._waiting.read(batch_id - 1).withColumn(
                        "_time", F.lit(EARLIEST)
                    )
                )
            with cached(
                self._with_release(
                    core_df, batch_df.filter(F.isnotnull("release")).select("release.*")
                )
            ) as joined_df:
                self._sink(
                    self._released(joined_df.filter(F.isnotnull("_release"))),
                    self._label(batch_id),
                )
                self._waiting.replace(
                    joined_df.filter(F.isnull("_release")).select(*columns), batch_id
                )

    def _with_release(self, core_df: DataFrame, releases_df: DataFrame) -> DataFrame:
        """Join each core row to the earliest release that covers it, if any.

        A key has one release per state expiry in the micro-batch, plus one if its deadline passes.
        """
        sorted_releases = F.sort_array(
            F.collect_list(F.struct("through", "deadline", "now", "lookup"))
        ).alias("_releases")
        per_key_df = releases_df.groupBy(F.col("key").alias(self._layout.key)).agg(
            sorted_releases
        )
        first_match = F.get(
            F.filter("_releases", lambda release: release["through"] >= F.col("_time")),
            0,
        )
        return (
            join_key_summary(core_df, per_key_df, self._layout.key, "left")
            .withColumn("_release", first_match)
            .drop("_releases")
        )

    def _released(self, core_df: DataFrame) -> DataFrame:
        return core_df.withColumn(
            "_taken",
            F.from_json("_release.lookup", self._taken_schema, EXACT_JSON_TIMES),
        ).select(
            self._layout.key,
            *self._layout.carry,
            "_taken.*",
            F.isnotnull("_release.lookup").alias("matched"),
            F.timestamp_millis("_release.deadline").alias("flushed_at"),
            F.timestamp_millis("_release.now").alias("emitted_at"),
        )


def _get_start_time(report: StreamingQueryProgress) -> float:
    return datetime.fromisoformat(report.timestamp).timestamp()


def _get_last_deadline(report: StreamingQueryProgress) -> float:
    metrics = report.observedMetrics.get("timers")
    return (
        0
        if metrics is None or metrics.last_deadline is None
        else metrics.last_deadline / 1000
    )


def _preaggregate_batches(
    batches: Iterable[pa.RecordBatch], ranks: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    latest_lookup_aggs = [(name, "last") for name in ("lookup", *ranks)]
    aggregations = [
        ("first", "min"),
        ("last", "max"),
        ("deadline", "min"),
        ("expiry", "max"),
        *latest_lookup_aggs,
    ]
    for batch in batches:
        sorted_table = pa.table(batch).sort_by([(name, "ascending") for name in ranks])
        aggregated = sorted_table.group_by(
            ["key", "is_core", "period"], use_threads=False
        ).aggregate(aggregations)
        yield from aggregated.rename_columns(batch.schema.names).to_batches()


@dataclass
class _Span:
    """Aggregate of rows with the same key and kind: their time range, timer timestamps and latest lookup."""

    is_core: bool
    first: int
    last: int
    deadline: int
    expiry: int
    lookup: str | None
    rank: list

    @classmethod
    def of(cls, row: Row) -> _Span:
        _, is_core, _, first, last, deadline, expiry, lookup, *rank = row
        return cls(
            is_core, first, last, deadline, expiry, lookup, [] if is_core else rank
        )

    def absorb(self, other: _Span) -> None:
        self.first, self.deadline = min(self.first, other.first), min(
            self.deadline, other.deadline
        )
        self.last, self.expiry = max(self.last, other.last), max(
            self.expiry, other.expiry
        )
        if other.rank > self.rank:
            self.lookup, self.rank = other.lookup, other.rank


@dataclass
class _KeyState:
    """Per-key state. ``deadline`` is set while core rows are buffered; ``sweep_at`` is the next expiry check time."""

    expiry: int | None = None
    deadline: int | None = None
    sweep_at: int | None = None
    lookup: str | None = None
    rank: str = "[]"

    def remember(self, span: _Span) -> None:
        if span.rank >= json.loads(self.rank):
            self.lookup, self.rank = span.lookup, json.dumps(span.rank)

    def release(self, key: tuple, through: int, now: int) -> Iterator[Row]:
        if self.deadline is not None:
            yield _Release(key[0], through, min(self.deadline, now), now, self.lookup)
            self.deadline = None


class _KeyTimers(StatefulProcessor):
    """Manages the buffer deadline and state expiry timers for each key.

    Spark timers are unnamed, so a timer whose timestamp no longer matches the state is stale and is ignored.
    """

    def __init__(self, retention_ms: int) -> None:
        self._retention_ms = retention_ms
        self._schema = StructType.fromDDL(
            "expiry long, deadline long, sweep_at long, lookup string, rank string"
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers, self._state = handle, handle.getValueState("status", self._schema)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        state, span = self._read(), _Span.of(initialState)
        state.remember(span)
        state.expiry = max(
            span.expiry, EARLIEST if state.expiry is None else state.expiry
        )
        self._write(state, timerValues)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        spans: dict[tuple, _Span] = {}
        for row in rows:
            spans.setdefault((row.period, row.is_core), _Span.of(row)).absorb(
                _Span.of(row)
            )

        state = self._read()
        now = timerValues.getCurrentProcessingTimeInMs()
        registered_deadline = state.deadline
        through = EARLIEST
        for index, span in enumerate(
            sorted(spans.values(), key=lambda s: (s.first, s.is_core))
        ):
            event_clock = (
                span.first if index else max(span.first, _watermark(timerValues))
            )
            if state.expiry is not None and state.expiry < event_clock:
                yield from state.release(key, through, now)
                state = _KeyState(state.expiry, sweep_at=state.sweep_at)
            if (
                state.deadline is None
                if span.is_core
                else state.deadline is not None and state.lookup is None
            ):
                state.deadline = span.deadline
            if not span.is_core:
                state.remember(span)
            state.expiry = max(state.expiry, span.expiry) if index else span.expiry
            through = max(through, span.last)
        if state.deadline not in (None, registered_deadline):
            self._timers.registerTimer(state.deadline)
        self._write(state, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        state = self._read()
        timer_ms = expiredTimerInfo.getExpiryTimeInMs()
        if timer_ms not in (state.deadline, state.sweep_at):
            return
        has_expired = state.expiry < _watermark(timerValues)
        if has_expired or timer_ms == state.deadline:
            yield from state.release(
                key, END_OF_INPUT, timerValues.getCurrentProcessingTimeInMs()
            )
        if has_expired:
            self._state.clear()
            return
        if timer_ms == state.sweep_at:
            state.sweep_at = None
        self._write(state, timerValues)

    def _read(self) -> _KeyState:
        return _KeyState(*self._state.get() or ())

    def _write(self, state: _KeyState, timer_values) -> None:
        """Save the state and schedule an expiry check if none is pending.

        The check time assumes that the watermark advances at roughly wall-clock speed.
        """
        if state.sweep_at is None:
            remaining_ms = min(
                (state.expiry - _watermark(timer_values)) // _MILLISECOND,
                self._retention_ms,
            )
            wait_ms = max(remaining_ms, self._retention_ms // _SWEEPS_PER_RETENTION) + 1
            state.sweep_at = timer_values.getCurrentProcessingTimeInMs() + wait_ms
            self._timers.registerTimer(state.sweep_at)
        self._state.update(astuple(state))


def _watermark(timer_values) -> int:
    """Return the current watermark in microseconds. Spark reports 0 or less until a watermark is set."""
    watermark_ms = timer_values.getCurrentWatermarkInMs()
    return watermark_ms * _MILLISECOND if watermark_ms > 0 else EARLIEST
