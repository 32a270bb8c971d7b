"""Buffered enrichment over a bounded DataFrame. See ``Rules`` for the semantics.

All rows are shuffled once, by key. Hot keys are split into slices that run in parallel (see ``handover``).
Streaming jobs call ``advance_timeline`` once per micro-batch, so batch and streaming share one implementation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdover.functions.times import END_OF_INPUT, SECOND, floor_to, sortable_column
from holdover.operators.events import is_core
from holdover.operators.handover import Handover
from holdover.operators.slicing import SLICE, slice_hot_keys
from holdover.operators.timers import (
    CLOCK,
    DEADLINE,
    EXPIRY,
    EXPIRY_CLOCK,
    FLAGS,
    GROUP,
    IS_CORE,
    RETAINED,
    BUFFER_LENGTH,
    MATCHED,
    OPENS_BUFFER,
    VERSION,
    TimerTask,
)
from holdover.rules import KIND, LOOKUP, Clock, Layout, Rules
from holdover.storage import materialise


def replay(
    events: DataFrame,
    layout: Layout = Layout(),
    rules: Rules = Rules(),
    *,
    distinct: bool = False,
) -> DataFrame:
    """Enrich the cores in a bounded union of cores and lookups. All pending timers fire at the end of the input.

    Args:
        distinct: Whether to deduplicate rows on the columns of ``layout``. Requires no extra shuffle.

    Returns:
        One row per core: the key, the ``carry`` columns, the ``take`` columns (null if no lookup matched),
        ``matched``, and ``flushed_at``, the timestamp of the timer that released it.
    """
    return get_released_cores(
        advance_timeline(
            build_timeline(events, layout, rules), layout, rules, distinct=distinct
        ),
        layout,
    )


def replay_buffer_lengths(
    events: DataFrame, layout: Layout, rules: Rules, lengths: Sequence[int]
) -> DataFrame:
    """Run ``replay`` for several buffer lengths with a single shuffle.

    Adds ``buffer_seconds``, and ``opened_buffer``, which is true for one core per buffer flush.
    """
    max_rules = max(
        (replace(rules, buffer_seconds=length) for length in lengths),
        key=lambda r: r.buffer_seconds,
    )
    timeline = build_timeline(
        events, layout, replace(rules, buffer_seconds=0)
    ).withColumn(BUFFER_LENGTH, F.lit(None).cast("int"))
    fired = _fire_timers(
        timeline,
        TimerTask(
            layout.key, layout.sequence, layout.take, lengths=sorted(set(lengths))
        ),
        max_rules,
    )
    return get_released_cores(
        fired, layout, F.col(BUFFER_LENGTH), F.col(OPENS_BUFFER).alias("opened_buffer")
    )


def build_timeline(
    events: DataFrame,
    layout: Layout,
    rules: Rules,
    clock: Column | None = None,
    expiry_clock: Column | None = None,
) -> DataFrame:
    """Project cores and lookups to the columns that ``advance_timeline`` requires.

    The job fails on a row of any other kind, or on a null key, timestamp or lookup version.

    Args:
        clock: The time at which a row is processed, in microseconds. Overrides the row's timestamp on the
            ``rules.order`` clock, including in timers derived from that timestamp.
        expiry_clock: The time used to check expiry before each row. Defaults to ``clock``. Must be non-decreasing.
    """

    def get_micros(clock_type: Clock) -> Column:
        return (
            clock
            if clock_type is rules.order and clock is not None
            else F.unix_micros(_require_non_null(layout.stamp(clock_type)))
        )

    version = F.unix_micros(_require_non_null(layout.version))
    if layout.ties:
        version = F.struct(
            version,
            *[
                _require_non_null(name, sortable_column(events, name))
                for name in layout.ties
            ],
        )
    # Null-check the key in another column so that filters on the key can still be pushed down to the scan.
    checked_kind = _require_non_null(
        layout.key, F.when(F.isnotnull(layout.key), is_core())
    )
    return events.select(
        *dict.fromkeys([layout.key, *layout.sequence, *layout.carry, *layout.take]),
        checked_kind.alias(IS_CORE),
        F.when(F.col(KIND) == LOOKUP, version).alias(VERSION),
        get_micros(rules.order).alias(CLOCK),
        (
            floor_to(get_micros(rules.buffer_from), _timer_granularity(rules))
            + rules.buffer_micros
        ).alias(DEADLINE),
        (get_micros(Clock.EVENT) + rules.retention_micros).alias(EXPIRY),
        *[] if expiry_clock is None else [expiry_clock.alias(EXPIRY_CLOCK)],
    )


def advance_timeline(
    timeline: DataFrame,
    layout: Layout,
    rules: Rules,
    until: int = END_OF_INPUT,
    expire_before: int | None = None,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Process timeline rows, which must all precede ``until``, and fire the timers due before ``until``.

    Split the result with ``get_released_cores`` and ``get_remaining_state``. To resume, union the
    remaining state with the timeline rows from ``until`` onwards.

    Args:
        expire_before: The current time on the expiry clock, if expiry uses a separate clock.
        distinct: Whether to deduplicate identical rows.
    """
    task = TimerTask(
        layout.key,
        layout.sequence,
        layout.take,
        until,
        expire_before=expire_before,
        distinct=distinct,
    )
    return _fire_timers(timeline, task, rules)


def get_released_cores(
    fired: DataFrame, layout: Layout, *extra_cols: Column
) -> DataFrame:
    """Return the cores flushed from their buffers, in the output schema of ``replay``."""
    return fired.filter(~F.col(RETAINED)).select(
        layout.key,
        *layout.carry,
        *layout.take,
        F.col(MATCHED).alias("matched"),
        F.timestamp_micros(F.least(DEADLINE, EXPIRY)).alias("flushed_at"),
        *extra_cols,
    )


def get_remaining_state(fired: DataFrame) -> DataFrame:
    """Return the state as timeline rows: buffered cores and one lookup per key, each with the key's timers."""
    return fired.filter(RETAINED).drop(*FLAGS)


def _require_non_null(name: str, value: Column | None = None) -> Column:
    return F.coalesce(
        name if value is None else value,
        F.raise_error(f"{name} is null in a row of the enrichment"),
    )


def _timer_granularity(rules: Rules) -> int:
    return SECOND if rules.buffer_from is Clock.EVENT else 1


def _fire_timers(timeline: DataFrame, task: TimerTask, rules: Rules) -> DataFrame:
    sliced = slice_hot_keys(timeline, [task.key], task.order, distinct=task.distinct)

    def fire_groups(df: DataFrame) -> DataFrame:
        # Spark sorts by one numeric column much faster than by several columns. The task completes the sort.
        partitioned = sliced.placed(df, [task.key])
        grouped = partitioned.withColumn(
            GROUP, F.xxhash64(task.key, SLICE)
        ).sortWithinPartitions(GROUP)
        return grouped.mapInArrow(task.fire_partition, task.fired_schema(df.schema))

    if sliced.hot is None:
        return fire_groups(sliced.rows).drop(SLICE)

    # The first lookup can double a core's wait. The wait is unbounded if deadlines use a different clock.
    max_wait = 2 * rules.buffer_micros if rules.order is rules.buffer_from else None
    handover = Handover(
        task, _timer_granularity(rules), max_wait, EXPIRY_CLOCK in timeline.columns
    )
    hot_df = sliced.placed(
        materialise(sliced.hot.select(*handover.columns)), [task.key]
    )
    inherited_state = materialise(handover.inherited_rows(hot_df, sliced.slices))
    fired = fire_groups(
        sliced.rows.unionByName(inherited_state, allowMissingColumns=True)
    )
    return handover.settle(fired, hot_df, inherited_state).drop(SLICE)
