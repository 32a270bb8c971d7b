"""Streaming jobs that process rows in timestamp order, regardless of arrival order.

Spark's keyed state processes each key in a single task, drops rows behind the watermark and cannot be
drained when an input ends. These jobs use ``foreachBatch`` instead. Incoming rows are buffered until the
watermark passes them and are then passed to a regular batch operator, which can spread a hot key
across many tasks. State is stored in tables.
"""

from __future__ import annotations

import json
import time
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.functions.times import EARLIEST, END_OF_INPUT, SECOND
from holdover.rules import CORE, KIND, LOOKUP
from holdover.sinks.delivery import Sink, with_warning
from holdover.sinks.tables import AppendTable
from holdover.sinks.versions import VersionedTable
from holdover.sources.schemas import align_to_schema
from holdover.storage import INTERNAL_CODEC, Folder, scratch_scope
from holdover.streaming.job import StreamJob

# A row's effective time in microseconds: its own timestamp, or the watermark if the row is late.
TAKEN_AT = "_taken_at"


@dataclass(frozen=True)
class Watermark:
    """Configures how long a stream waits for out-of-order rows.

    A late row is not dropped. It is processed at the watermark, after the rows already processed, and is
    recorded in the ``retimed`` table in the work folder. A row never advances the watermark past its own
    arrival time, so a future timestamp does not make other rows late.

    Attributes:
        delay_seconds: How far the watermark lags the latest timestamp. If None, the watermark does not advance
            until the input ends, so the result is independent of row order and batch boundaries.
        follows: The timestamp column that drives the watermark. Defaults to the ordering column.
        follow_slowest: Derive the watermark from the slowest input, as Spark does by default.
        idle_seconds: An input that lags the other by this much is considered idle and holds the watermark back
            no further. If None, an outage of one input stalls the job until that input recovers.
        wall_clock: Advance the watermark from the current time on empty micro-batches, so timers still fire while
            all inputs are idle. Intended for live sources, whose rows are read soon after they arrive.
    """

    delay_seconds: int | None = 60
    follows: str | None = None
    follow_slowest: bool = True
    idle_seconds: int | None = 1800
    wall_clock: bool = False

    def __post_init__(self) -> None:
        if self.delay_seconds is not None and self.delay_seconds < 0:
            raise ValueError(f"the delay ({self.delay_seconds} s) must be at least 0")


ANY_ORDER = Watermark(delay_seconds=None)


@dataclass(frozen=True)
class SideOutput:
    """Routes incoming rows that match ``condition`` directly to ``sink``, bypassing further processing."""

    condition: Column
    sink: Sink


@dataclass(frozen=True)
class WatermarkStep:
    """A single watermark advance, in microseconds. It reads state version ``number - 1`` and writes ``number``."""

    number: int
    label: str
    since: int
    until: int

    @property
    def is_last(self) -> bool:
        return self.until == END_OF_INPUT


@dataclass
class _Progress:
    """Persisted job progress. ``newest`` holds each input's latest timestamp; ``held`` lists the buffer tables."""

    revision: int = 0
    batch_id: int = -1
    steps: int = 0
    watermark: int = EARLIEST
    newest: dict[str, int] = field(default_factory=dict)
    held: list[str] = field(default_factory=list)


class OrderedStream(StreamJob, ABC):
    """Buffers incoming rows and calls ``_apply`` on them once the watermark has passed them.

    Progress is committed after a micro-batch is buffered, and after a step writes its output and
    state. If either fails, it is retried from the last committed progress.

    Args:
        clock: The timestamp column that orders the rows.
        watermark: Watermark settings. If rows have a ``kind`` column, core and lookup records count as two inputs.
        arrival_time: The column that caps the watermark, if present.
    """

    def __init__(
        self,
        df: DataFrame,
        sink: Sink,
        folder: str,
        clock: str,
        watermark: Watermark,
        diversion: SideOutput | None = None,
        arrival_time: str = "publish_time",
    ) -> None:
        if watermark.wall_clock:
            df = _with_heartbeat(df)
        super().__init__(df.withColumn(TAKEN_AT, F.unix_micros(clock)), sink, folder)
        self._require_unchanged("clock", clock)
        self._watermark = watermark
        self._diversion = diversion
        self._followed = F.unix_micros(
            progress_time(df, watermark.follows or clock, arrival_time)
        )
        self._is_retimed = F.col(TAKEN_AT) > F.unix_micros(clock)
        self._inputs = {"all": F.lit(True)}
        if watermark.follow_slowest and KIND in df.columns:
            self._inputs = {kind: F.col(KIND) == kind for kind in (CORE, LOOKUP)}
        self._held = Folder(self.spark, self._folder / "held")
        self._log = Folder(self.spark, self._folder / "progress")
        self._is_finishing = self._holds_all = False

    @abstractmethod
    def _apply(self, ready_df: DataFrame, step: WatermarkStep) -> None:
        """Emit the output for one step's rows and, unless it is the last step, write the new state."""

    def is_new(self) -> bool:
        """Return whether the job has neither run nor been seeded with initial state."""
        return not self._log.names()

    def finish(self, instalments: int | None = 1) -> None:
        """Process a bounded input to completion. The job accepts no further rows afterwards.

        Args:
            instalments: Number of roughly equal-sized steps. All input is buffered first, so its order and batch
                boundaries do not matter. If None, the watermark drives the steps, as in an unbounded run.
        """
        self._is_finishing, self._holds_all = True, instalments is not None
        self.catch_up()
        progress = self._restore()
        probabilities = [i / instalments for i in range(1, instalments or 1)]
        boundaries = (
            self._held_rows(progress).approxQuantile(TAKEN_AT, probabilities, 0.01)
            if probabilities
            else []
        )
        for until in [*map(int, boundaries), END_OF_INPUT]:
            self._advance(progress, until)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        progress = self._restore()
        if batch_id > progress.batch_id:
            self._move_watermark(progress)
            if self._watermark.wall_clock and batch_df.isEmpty():
                progress.newest = dict.fromkeys(self._inputs, time.time_ns() // 1000)
            else:
                self._receive(progress, batch_df, batch_id)
        # A bounded run defers the watermark advance to the next micro-batch, so the last one need not write state.
        if not self._is_finishing:
            self._move_watermark(progress)

    def _receive(self, progress: _Progress, batch_df: DataFrame, batch_id: int) -> None:
        if progress.watermark == END_OF_INPUT:
            raise RuntimeError(
                f"the job in {self._folder.path} has finished; start a new one for further input"
            )
        incoming_df = self._hold(progress, f"batch-{batch_id:010d}", batch_df)
        if self._diversion is not None:
            self._diversion.sink(
                incoming_df.filter(self._diversion.condition).drop(TAKEN_AT),
                self._label(batch_id),
            )
        if self._moves or progress.watermark > EARLIEST:
            self._note_times(
                progress, self._undiverted(incoming_df), self._label(batch_id)
            )
        progress.batch_id = batch_id
        self._save(progress)

    def _begin(
        self, seed_df: DataFrame | None = None, watermark: int = EARLIEST
    ) -> None:
        """Initialise a new job at ``watermark``, optionally buffering ``seed_df`` as its first input."""
        progress = _Progress(watermark=watermark)
        if seed_df is not None:
            self._hold(progress, "initial", align_to_schema(seed_df, self._rows.schema))
        self._save(progress)

    def _hold(self, progress: _Progress, name: str, df: DataFrame) -> DataFrame:
        progress.held.append(name)
        clamped_df = df.withColumn(
            TAKEN_AT, F.greatest(TAKEN_AT, F.lit(progress.watermark))
        )
        return self._held.write_table(name, clamped_df, compression=INTERNAL_CODEC)

    def _note_times(
        self, progress: _Progress, incoming_df: DataFrame, label: str
    ) -> None:
        max_time_exprs = [
            F.greatest(
                F.max(F.when(condition, self._followed)),
                F.lit(progress.newest.get(source, EARLIEST)),
            )
            for source, condition in self._inputs.items()
        ]
        has_late_rows, *max_times = incoming_df.agg(
            F.bool_or(self._is_retimed), *max_time_exprs
        ).first()
        progress.newest = dict(zip(self._inputs, max_times))
        if has_late_rows:
            late_df = incoming_df.filter(self._is_retimed).withColumn(
                "taken_at", F.timestamp_micros(TAKEN_AT)
            )
            late_sink = with_warning(
                AppendTable(self.spark, self._folder / "retimed"),
                "rows taken at the watermark",
            )
            late_sink(late_df.drop(TAKEN_AT), label)

    @property
    def _moves(self) -> bool:
        return self._watermark.delay_seconds is not None and not self._holds_all

    def _move_watermark(self, progress: _Progress) -> None:
        if self._moves and progress.newest:
            reference_time = min(progress.newest.values())
            if self._watermark.idle_seconds is not None:
                reference_time = max(
                    reference_time,
                    max(progress.newest.values())
                    - self._watermark.idle_seconds * SECOND,
                )
            self._advance(
                progress, reference_time - self._watermark.delay_seconds * SECOND
            )

    def _advance(self, progress: _Progress, until: int) -> None:
        if until <= progress.watermark:
            return
        buffered_df = self._held_rows(progress)
        step = WatermarkStep(
            progress.steps + 1,
            self._label(progress.steps + 1),
            progress.watermark,
            until,
        )
        with scratch_scope():
            self._apply(buffered_df.filter(F.col(TAKEN_AT) < until), step)
        progress.steps, progress.watermark = step.number, until
        if step.is_last:
            progress.held = []
        elif not self._holds_all:
            # Only a job that is still ingesting needs to evict processed rows. Fully buffered input is read in place.
            progress.held = []
            self._hold(
                progress,
                f"rest-{step.number:010d}",
                buffered_df.filter(F.col(TAKEN_AT) >= until).hint("rebalance"),
            )
        self._save(progress)

    def _held_rows(self, progress: _Progress) -> DataFrame:
        paths = [self._held / name for name in progress.held]
        buffered_df = self.spark.read.schema(self._rows.schema).parquet(*paths)
        return self._undiverted(
            buffered_df.filter(F.col(TAKEN_AT) >= progress.watermark)
        )

    def _undiverted(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._diversion is None
            else df.filter(~self._diversion.condition.eqNullSafe(True))
        )

    def _restore(self) -> _Progress:
        return _load_latest_progress(self._log)

    def _save(self, progress: _Progress) -> None:
        progress.revision += 1
        file_name = f"{progress.revision:012d}.json"
        self._log.create_text(file_name, json.dumps(asdict(progress)))
        self._log.remove_created(keep=[file_name])
        self._held.remove_created(keep=progress.held)


def progress_time(df: DataFrame, timestamp_col: str, arrival_time: str) -> Column:
    """Return the time that drives the watermark: ``timestamp_col``, capped at ``arrival_time`` if present."""
    return (
        F.least(timestamp_col, arrival_time)
        if arrival_time in df.columns
        else F.col(timestamp_col)
    )


def find_obsolete_paths(spark: SparkSession, work_folder: str) -> list[str]:
    """Return the paths left in a stopped job's work folder by earlier runs that no later run will read.

    A run deletes only the files it wrote, so each run leaves its final state behind.
    """
    log_dir, buffer_dir, state_dir = (
        Folder(spark, f"{work_folder}/{name}") for name in ("progress", "held", "state")
    )
    active_tables = _load_latest_progress(log_dir).held
    return [
        *[log_dir / name for name in log_dir.names()[:-1]],
        *[
            buffer_dir / name
            for name in buffer_dir.names()
            if name not in active_tables
        ],
        *[
            path
            for name in state_dir.names()
            for path in VersionedTable(spark, state_dir / name).outdated()
        ],
    ]


def _load_latest_progress(log_dir: Folder) -> _Progress:
    file_names = log_dir.names()
    return (
        _Progress(**json.loads(log_dir.read_text(file_names[-1])))
        if file_names
        else _Progress()
    )


def _with_heartbeat(df: DataFrame) -> DataFrame:
    """Add a fully filtered rate source to force a micro-batch on every trigger; Spark only runs one for new input."""
    heartbeat_df = (
        df.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    return df.unionByName(
        align_to_schema(heartbeat_df.filter("value < 0").select(), df.schema)
    )
