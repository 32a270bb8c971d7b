"""Evaluate the timers of a hot key in parallel, one task per slice, with exact results.

Each slice depends on the state left by the preceding slices. This is a prefix scan in three steps:

1. Reduce each slice to its ``Effect``.
2. Compose the effects to get the initial state of each slice. The state is encoded as timeline rows: the
   cached lookup, and a *placeholder* core that represents the cores still buffered in earlier slices.
3. Prepend these inherited rows to each slice and fire its timers. Cores still buffered at the end of a
   slice take the outcome of the first subsequent placeholder that is released.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdover.operators.effects import BEFORE_ALL, EFFECT_COLUMNS, Effect
from holdover.operators.slicing import SLICE, UNSLICED, join_slice_summaries
from holdover.operators.timers import (
    CLOCK,
    DEADLINE,
    EXPIRY,
    EXPIRY_CLOCK,
    IS_CORE,
    RETAINED,
    BUFFER_LENGTH,
    MATCHED,
    VERSION,
    TimerTask,
    with_columns,
)
from holdover.storage import materialise

# Maximum number of effects composed by one task. Larger inputs use a tree aggregation.
FAN_IN = 64


@dataclass(frozen=True)
class Handover:
    """Propagates state across the slices of one timeline. ``grain`` and ``reach`` are passed to ``Effect.of``."""

    task: TimerTask
    grain: int
    reach: int | None
    has_expiry_clock: bool = False

    @property
    def columns(self) -> list[str]:
        """The columns required by the timers and lookups, excluding pass-through columns."""
        timer_cols = [*self._clocks, DEADLINE, EXPIRY]
        return list(
            dict.fromkeys(
                [
                    *self._run,
                    SLICE,
                    *self.task.order,
                    *timer_cols,
                    VERSION,
                    *self.task.take,
                ]
            )
        )

    @property
    def _clocks(self) -> list[str]:
        return [CLOCK, EXPIRY_CLOCK] if self.has_expiry_clock else [CLOCK]

    @property
    def _run(self) -> list[str]:
        return [self.task.key, BUFFER_LENGTH] if self.task.lengths else [self.task.key]

    def inherited_rows(self, hot_df: DataFrame, slices: int) -> DataFrame:
        """Compute each slice's initial state (steps 1 and 2). A key's final state goes to slice ``UNSLICED``."""
        task = self.task
        grain = self.grain
        max_offset = self.reach
        schema = StructType(
            [*hot_df.schema.toNullable(), *StructType.fromDDL(EFFECT_COLUMNS)]
        )
        effects_df = hot_df.groupBy(task.key, SLICE).applyInArrow(
            lambda rows: _compute_effects(rows, task, grain, max_offset), schema
        )
        states_df = self._states_before(effects_df, slices)
        is_core_flags = F.when(F.isnull(VERSION), F.lit([True])).otherwise(
            F.lit([False, True])
        )
        rows = states_df.withColumns(
            {
                **dict.fromkeys(self._clocks, F.lit(BEFORE_ALL)),
                DEADLINE: F.col("_cold")[0],
            }
        )
        return rows.withColumn(IS_CORE, F.explode(is_core_flags)).select(*self.columns)

    def settle(
        self, fired_df: DataFrame, hot_df: DataFrame, inherited_df: DataFrame
    ) -> DataFrame:
        """Resolve the cores in ``fired_df`` that are still buffered at the end of a slice (step 3)."""
        task = self.task
        schema = self.task.fired_schema(hot_df.schema)
        cogrouped = hot_df.groupBy(task.key, SLICE).cogroup(
            inherited_df.groupBy(task.key, SLICE)
        )
        placeholders_df = cogrouped.applyInArrow(
            lambda rows, state: _fire_placeholders(rows, state, task), schema
        )
        outcome_cols = [DEADLINE, EXPIRY, MATCHED, RETAINED, *self.task.take]
        final_outcome = F.when(
            ~F.col(RETAINED) | (F.col(SLICE) == UNSLICED), F.struct(*outcome_cols)
        )
        later_slices = (
            Window.partitionBy(*self._run)
            .orderBy(F.desc(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        outcomes_df = placeholders_df.select(
            *self._run,
            SLICE,
            F.last(final_outcome, ignorenulls=True)
            .over(later_slices)
            .alias("_outcome"),
        )

        def resolve_column(name: str) -> Column:
            is_pending = F.col(RETAINED) & (F.col(SLICE) != UNSLICED)
            return F.when(is_pending, F.col("_outcome")[name]).otherwise(F.col(name))

        non_placeholder_df = fired_df.filter(
            ~F.col(IS_CORE) | (F.col(CLOCK) != BEFORE_ALL)
        )
        joined_df = join_slice_summaries(non_placeholder_df, outcomes_df, self._run)
        return joined_df.withColumns(
            {name: resolve_column(name) for name in outcome_cols}
        ).select(*fired_df.columns)

    def _states_before(self, effects_df: DataFrame, slices: int) -> DataFrame:
        """Compute an exclusive prefix scan of the effects, whose slice ids must be less than ``slices``."""
        if slices <= FAN_IN:
            return effects_df.groupBy(*self._run).applyInArrow(
                lambda rows: _compute_prefix_states(rows, None), effects_df.schema
            )
        block = F.floor(F.col(SLICE) / FAN_IN).cast("int")
        blocks = (
            materialise(effects_df)
            .withColumn("_block", block)
            .groupBy(*self._run, "_block")
        )
        block_effects_df = blocks.applyInArrow(_compose_effects, effects_df.schema)
        block_states_df = materialise(
            self._states_before(block_effects_df, math.ceil(slices / FAN_IN))
        )
        cogrouped = blocks.cogroup(
            block_states_df.filter(F.col(SLICE) != UNSLICED).groupBy(*self._run, SLICE)
        )
        return cogrouped.applyInArrow(
            _compute_prefix_states, effects_df.schema
        ).unionByName(block_states_df.filter(F.col(SLICE) == UNSLICED))


def _compute_effects(
    rows: pa.Table, task: TimerTask, grain: int, max_deadline_offset: int | None
) -> pa.Table:
    effects = (Effect.of(run, grain, max_deadline_offset) for run in task.runs(rows))
    return _concat_as_utc(effect.to_row(rows[SLICE][0].as_py()) for effect in effects)


def _fire_placeholders(rows: pa.Table, state: pa.Table, task: TimerTask) -> pa.Table:
    runs = task.runs(pa.concat_tables([state, rows], promote_options="default"))
    return _concat_as_utc(task.fire(run).take([0]) for run in runs)


def _read_sorted_effects(rows: pa.Table) -> tuple[list[int], list[Effect]]:
    rows = rows.sort_by(SLICE).select(
        [name for name in rows.column_names if name != "_block"]
    )
    return rows[SLICE].to_pylist(), [
        Effect.from_row(rows.slice(i, 1)) for i in range(rows.num_rows)
    ]


def _compose_effects(block: pa.Table) -> pa.Table:
    slice_ids, effects = _read_sorted_effects(block)
    return reduce(Effect.then, effects).to_row(slice_ids[0] // FAN_IN)


def _compute_prefix_states(rows: pa.Table, before: pa.Table | None) -> pa.Table:
    """Return the state before each effect, starting from ``before``.

    If ``before`` is None, the effects cover an entire key and its final state is appended.
    """
    slice_ids, effects = _read_sorted_effects(rows)
    if before is None:
        initial_state, slice_ids = effects[0].nothing_before(), [*slice_ids, UNSLICED]
    else:
        initial_state = Effect.from_row(before)
    states = accumulate(effects, Effect.then, initial=initial_state)
    return _concat_as_utc(
        state.to_row(slice_id) for slice_id, state in zip(slice_ids, states)
    )


def _concat_as_utc(tables: Iterable[pa.Table]) -> pa.Table:
    """Concatenate the tables and cast timezone-aware timestamps to UTC.

    Spark passes a group's timestamps in the session time zone, but only accepts UTC in the result.
    """
    rows = pa.concat_tables(tables)
    tz_aware_cols = [
        field.name
        for field in rows.schema
        if pa.types.is_timestamp(field.type) and field.type.tz
    ]
    return with_columns(
        rows,
        {name: rows[name].cast(pa.timestamp("us", "UTC")) for name in tz_aware_cols},
    )
