"""Streaming enrichment state persisted between steps: a table of pending core records and a table of lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.operators.replay import (
    advance_timeline,
    get_released_cores,
    get_remaining_state,
)
from holdover.operators.timers import EXPIRY, IS_CORE
from holdover.rules import Layout, Rules
from holdover.sinks.delivery import Sink
from holdover.sinks.versions import VersionedTable
from holdover.storage import Folder, cached, materialise
from holdover.streaming.ordered import WatermarkStep


class Buffers:
    """Stores pending core records and lookups in versioned state tables.

    A step reads and rewrites only the lookup buckets of keys with new rows or pending core records, so idle keys
    add no work. An expired lookup is ignored, and evicted the next time its bucket is rewritten.
    """

    def __init__(
        self, folder: Folder, sink: Sink, layout: Layout, rules: Rules
    ) -> None:
        self._sink = sink
        self._layout = layout
        self._rules = rules
        self._waiting = VersionedTable(folder.spark, folder / "state/waiting")
        self._lookups = VersionedTable(
            folder.spark, folder / "state/lookups", [layout.key]
        )

    def load(self, state_df: DataFrame) -> None:
        """Initialise the state tables from rows in the format returned by ``get_remaining_state``."""
        self._waiting.replace(state_df.filter(IS_CORE), version=0)
        self._lookups.replace(state_df.filter(~F.col(IS_CORE)), version=0)

    def note_before(self, step: WatermarkStep) -> dict:
        """Return the ``note`` metadata saved by the previous step."""
        return self._waiting.note(step.number - 1)

    def apply(
        self,
        df: DataFrame,
        step: WatermarkStep,
        until: int,
        expire_before: int | None = None,
        note: Mapping | None = None,
    ) -> None:
        """Run ``advance_timeline``, emit the released core records and, unless this is the last step, save state."""
        previous_version = step.number - 1
        stored_lookups_df = df.limit(0)
        if self._waiting.exists(previous_version):
            df = df.unionByName(self._waiting.read(previous_version))
            stored_lookups_df = materialise(
                self._lookups.read(previous_version, among=df)
            )
        advanced_df = advance_timeline(
            df.unionByName(stored_lookups_df),
            self._layout,
            self._rules,
            until,
            expire_before,
        )
        if step.is_last:
            self._sink(get_released_cores(advanced_df, self._layout), step.label)
            return
        with cached(advanced_df):
            self._sink(get_released_cores(advanced_df, self._layout), step.label)
            self._waiting.replace(
                get_remaining_state(advanced_df).filter(IS_CORE), step.number, note
            )
            is_unexpired = F.col(EXPIRY) >= (
                until if expire_before is None else expire_before
            )
            updated_lookups_df = get_remaining_state(advanced_df).filter(
                ~F.col(IS_CORE)
            )
            self._lookups.upsert(
                updated_lookups_df,
                step.number,
                instead_of=stored_lookups_df,
                keep=is_unexpired,
            )
