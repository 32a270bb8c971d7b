"""The sequential step of the enrichment, run on Arrow tables within a task.

Each buffer's start depends on where the previous buffer ended, which window functions cannot express.
Spark co-locates each key's rows, and this module resolves that dependency with array operations.

The input rows form a *timeline*: each has the time at which it is processed, and the deadline and expiry
it would set. A key's state uses the same schema. It consists of the stored lookup and the buffered cores,
with their timers, and is restored by prepending those rows to the new input.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import BooleanType, StructField, StructType

from holdover.functions.times import EARLIEST, END_OF_INPUT, SECOND
from holdover.operators.slicing import SLICE, UNSLICED

# Timeline columns. Times are in microseconds.
IS_CORE = "_is_core"
CLOCK = "_clock"
DEADLINE = "_deadline"
EXPIRY = "_expiry"
# A number, or a struct when there are tiebreaker columns for equal versions.
VERSION = "_version"
# Present only when expiry uses a different clock from the one that orders the rows.
EXPIRY_CLOCK = "_expiry_clock"
# Hash of the key and slice. Each task's input is sorted by this column.
GROUP = "_group"
# The buffer length a row applies to when several are evaluated. Null if the row applies to all.
BUFFER_LENGTH = "buffer_seconds"

# Output columns added when timers fire.
MATCHED = "_matched"
OPENS_BUFFER = "_opens"
RETAINED = "_kept"
FLAGS = (MATCHED, OPENS_BUFFER, RETAINED)

_OUTPUT_BATCH_ROWS = 10_000


class Timers:
    """State lifetimes and buffers for sorted timeline rows, as arrays with one entry per row.

    Args:
        table: Complete groups, each sorted in processing order.
        group_starts: True at the first row of each group.
        remembered: Whether a lookup is already in state before the first row.

    Attributes:
        life_end: Exclusive end index of the rows processed before the state expires.
        next_core: Index of the first core at or after this row, with a trailing sentinel entry.
        first_lookup: Index of the lifetime's first lookup, or at least ``life_end`` if none applies.
        deadline, stop: Final deadline and exclusive end index of a buffer opened at this row.
        newest: Index of the highest-version lookup so far in the lifetime, or -1.
    """

    def __init__(
        self, table: pa.Table, group_starts: np.ndarray, remembered: bool = False
    ) -> None:
        self.size = table.num_rows
        self.is_core, self.clock, self.expiry = (
            table[name].to_numpy() for name in (IS_CORE, CLOCK, EXPIRY)
        )

        self.expiry_clock = (
            table[EXPIRY_CLOCK].to_numpy()
            if EXPIRY_CLOCK in table.column_names
            else self.clock
        )
        lifetime_starts = group_starts | np.append(
            False, self.expiry_clock[1:] > self.expiry[:-1]
        )
        lifetime_id = np.cumsum(lifetime_starts) - 1
        bounds = np.append(np.flatnonzero(lifetime_starts), self.size)
        self.life_end = bounds[lifetime_id + 1]
        self.next_core = _next_true_index(self.is_core)
        self.first_lookup = _next_true_index(~self.is_core)[bounds[lifetime_id]]
        if remembered:
            self.first_lookup[lifetime_id == 0] = self.size

        # Offset ranks by lifetime so that a single search or running maximum covers all lifetimes.
        offset = lifetime_id * (self.size + 1)
        self.deadline, self.stop = self._buffers(table[DEADLINE].to_numpy(), offset)
        self.newest = self._newest(table[VERSION], offset)

    def openers(self) -> np.ndarray:
        """Return the indices of the cores that open a new buffer."""
        next_opener = self.next_core[self.stop].tolist()
        indices, idx = [], int(self.next_core[0])
        while idx < self.size:
            indices.append(idx)
            idx = next_opener[idx]
        return np.array(indices, np.int64)

    def _buffers(
        self, row_deadline: np.ndarray, offset: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the deadline and exclusive end index of a buffer opened at each row.

        The opening row sets the deadline. The lifetime's first lookup resets it if it falls within the buffer.
        """
        idx = np.arange(self.size)
        times, rank = np.unique(self.clock, return_inverse=True)
        first_past_deadline = np.searchsorted(
            offset + rank, offset + np.searchsorted(times, row_deadline, "right")
        )
        row_stop = np.maximum(first_past_deadline, idx + 1)
        deadline_idx = np.where(
            (idx < self.first_lookup) & (self.first_lookup < row_stop),
            self.first_lookup,
            idx,
        )
        return row_deadline[deadline_idx], row_stop[deadline_idx]

    def _newest(self, versions: pa.ChunkedArray, offset: np.ndarray) -> np.ndarray:
        """Return the index of the highest-version lookup so far in each row's lifetime, or -1.

        The sort is stable, so version ties resolve to the last lookup processed. Cores have rank 0.
        """
        lookup_idx = np.flatnonzero(~self.is_core)
        version_fields = pa.table({VERSION: versions.take(lookup_idx)}).flatten()
        sort_idx = pc.sort_indices(
            version_fields,
            [(name, "ascending") for name in version_fields.column_names],
        )
        idx_by_rank = np.append(-1, lookup_idx[sort_idx.to_numpy()])
        rank = np.zeros(self.size, np.int64)
        rank[idx_by_rank[1:]] = np.arange(1, len(idx_by_rank))
        return idx_by_rank[np.maximum.accumulate(offset + rank) - offset]


@dataclass(frozen=True)
class TimerTask:
    """Processes timeline rows and fires their timers within a Spark task.

    Attributes:
        key, sequence, take: Column names, as in ``Layout``.
        until: Timers due before this time fire.
        lengths: Buffer lengths to evaluate, in seconds. Each is added to the row deadlines in a separate run.
        expire_before: Overrides ``until`` for expiry, if expiry uses a separate clock.
        distinct: Whether to deduplicate identical rows.
    """

    key: str
    sequence: Sequence[str]
    take: Sequence[str]
    until: int = END_OF_INPUT
    lengths: Sequence[int] = ()
    expire_before: int | None = None
    distinct: bool = False

    @property
    def order(self) -> list[str]:
        return [CLOCK, IS_CORE, *self.sequence]

    @staticmethod
    def fired_schema(timeline_schema: StructType) -> StructType:
        return StructType(
            [
                *timeline_schema.toNullable(),
                *[StructField(flag, BooleanType()) for flag in FLAGS],
            ]
        )

    def fire_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Apply ``fire`` to a partition, a few groups at a time."""
        for groups in _iter_complete_groups(batches):
            groups = groups.drop_columns(GROUP)
            for table in self.runs(
                _drop_duplicates(groups) if self.distinct else groups
            ):
                yield from self.fire(table).to_batches(_OUTPUT_BATCH_ROWS)

    def runs(self, table: pa.Table) -> Iterator[pa.Table]:
        """Yield the table in processing order, once per buffer length, or just once if ``lengths`` is empty."""
        sort_keys = [(name, "ascending") for name in (self.key, SLICE, *self.order)]
        table = table.combine_chunks().sort_by(sort_keys, null_placement="at_start")
        if not self.lengths:
            yield table
        for length in self.lengths:
            deadline = pc.add(
                table[DEADLINE],
                pc.if_else(table[BUFFER_LENGTH].is_null(), length * SECOND, 0),
            )
            run = with_columns(
                table,
                {
                    DEADLINE: deadline,
                    BUFFER_LENGTH: table[BUFFER_LENGTH].fill_null(length),
                },
            )
            yield run.filter(pc.equal(run[BUFFER_LENGTH], length))

    def fire(self, table: pa.Table) -> pa.Table:
        """Process complete groups of sorted rows, then fire the timers due before ``until``.

        Returns every core with its buffer's timers and lookup, plus each lookup still in state.
        ``RETAINED`` marks the rows that remain in state. No timers fire at the end of a hot-key slice,
        because the outcome depends on later slices.
        """
        group_starts = mark_group_starts(table, [self.key, SLICE])
        group_ends = np.append(group_starts[1:], True)
        is_unsliced = table[SLICE].to_numpy() == UNSLICED
        timers = Timers(table, group_starts)
        is_active = timers.expiry >= (
            self.until if self.expire_before is None else self.expire_before
        )

        core_idx = np.flatnonzero(timers.is_core)
        buffer_starts = timers.openers()
        start_idx = buffer_starts[np.searchsorted(buffer_starts, core_idx, "right") - 1]
        last_idx = timers.stop[start_idx] - 1
        deadline = timers.deadline[start_idx]
        is_buffered = group_ends[last_idx] & (
            ~is_unsliced[last_idx] | ((deadline >= self.until) & is_active[last_idx])
        )

        retained_ends = np.flatnonzero(
            group_ends & is_unsliced & (timers.newest >= 0) & is_active
        )
        earliest_times = np.full(len(retained_ends), EARLIEST)
        all_true = np.ones(len(retained_ends), bool)
        state_idx = np.append(last_idx, retained_ends)
        lookup_idx = timers.newest[state_idx]
        return with_columns(
            table.take(np.append(core_idx, timers.newest[retained_ends])),
            {
                **{
                    name: table[name].take(pa.array(lookup_idx, mask=lookup_idx < 0))
                    for name in self.take
                },
                CLOCK: np.append(timers.clock[core_idx], earliest_times),
                DEADLINE: np.append(deadline, earliest_times),
                EXPIRY: timers.expiry[state_idx],
                MATCHED: lookup_idx >= 0,
                OPENS_BUFFER: np.append(start_idx == core_idx, ~all_true),
                RETAINED: np.append(is_buffered, all_true),
            },
        )


def mark_group_starts(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    """Return a mask that is True at the first row and wherever any of ``columns`` differs from the previous row."""
    group_starts = np.arange(table.num_rows) == 0
    for name in columns:
        group_starts[1:] |= pc.not_equal(table[name][1:], table[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    return group_starts


def with_columns(table: pa.Table, columns: Mapping[str, object]) -> pa.Table:
    """Return the table with the given columns added or replaced."""
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})


def _iter_complete_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables of complete groups, buffering only the trailing group of each batch."""
    pending = []
    for batch in batches:
        split_idx = np.flatnonzero(mark_group_starts(batch, [GROUP])).max(initial=0)
        if split_idx:
            yield pa.Table.from_batches([*pending, batch[:split_idx]])
            pending = []
        pending.append(batch[split_idx:])
    if any(batch.num_rows for batch in pending):
        yield pa.Table.from_batches(pending)


def _drop_duplicates(table: pa.Table) -> pa.Table:
    flat = table.flatten()
    indexed = flat.append_column("_at", pa.array(np.arange(table.num_rows)))
    return table.take(
        indexed.group_by(flat.column_names, use_threads=False).aggregate(
            [("_at", "min")]
        )["_at_min"]
    )


def _next_true_index(mask: np.ndarray) -> np.ndarray:
    indices = np.append(np.where(mask, np.arange(len(mask)), len(mask)), len(mask))
    return np.minimum.accumulate(indices[::-1])[::-1]
