"""Composable state transitions (effects) for consecutive rows of a single key.

The state consists of the cached lookup, the expiry and the deadline of any open buffer. Only the deadline
is hard to compose, because buffer boundaries within a run depend on its incoming deadline. An effect
therefore stores a mapping from every possible incoming deadline to the outgoing deadline.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from holdover.functions.times import EARLIEST
from holdover.operators.slicing import SLICE
from holdover.operators.timers import (
    CLOCK,
    EXPIRY,
    VERSION,
    Timers,
    mark_group_starts,
    with_columns,
)

# Sentinel timestamp that sorts before all rows, including a key's state rows.
BEFORE_ALL = EARLIEST - 1
# Sentinel deadlines for "no buffer is open" and "the inherited buffer is still open".
NO_DEADLINE = -(2**63)
_UNCHANGED = NO_DEADLINE + 1

# An effect is serialized as a timeline row with these additional columns.
EFFECT_COLUMNS = (
    "_cases array<long>, _cold array<long>, _warm array<long>, _one_lifetime boolean"
)


@dataclass(frozen=True)
class Effect:
    """The state transition produced by consecutive rows of one key.

    Attributes:
        row, version: The latest of their lookups still cached at the end, or else an arbitrary row and None.
        start, expiry: The time used to check for expiry at the first row,
            and the expiry set by the last row.
        one_lifetime: True if the state does not expire between the rows.
        cases: Sorted lower bounds of the incoming deadline ranges that need separate handling.
        cold, warm: The outgoing deadline per case, without (cold) and with (warm) an inherited lookup.
    """

    row: pa.Table
    version: int | tuple | None
    start: int
    expiry: int
    one_lifetime: bool
    cases: np.ndarray
    cold: np.ndarray
    warm: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, grain: int, max_deadline_offset: int | None) -> Effect:
        """Compute the effect of sorted timeline rows.

        Args:
            grain: Deadline granularity in microseconds. Every deadline is a multiple of it.
            max_deadline_offset: The maximum time from the first row to an incoming deadline, if known.
        """
        group_starts = mark_group_starts(rows, [])
        cold = Timers(rows, group_starts)
        warm = Timers(rows, group_starts, remembered=True)
        # Two incoming deadlines give different results only if a row lies between them.
        times = (
            cold.clock
            if max_deadline_offset is None
            else cold.clock[cold.clock <= cold.clock[0] + max_deadline_offset]
        )
        cases = np.append(NO_DEADLINE, np.unique(times + -times % grain))
        latest_index = int(cold.newest[-1])
        return cls(
            row=rows.take([max(latest_index, 0)]),
            version=(
                _to_comparable(rows[VERSION][latest_index])
                if latest_index >= 0
                else None
            ),
            start=cold.expiry_clock[0],
            expiry=cold.expiry[-1],
            one_lifetime=cold.life_end[0] == cold.size,
            **_deduplicate_cases(
                cases,
                _propagate_deadlines(cold, cases),
                _propagate_deadlines(warm, cases),
            ),
        )

    def nothing_before(self) -> Effect:
        """Return the initial effect for a key, which produces an empty state."""
        unset = np.array([NO_DEADLINE])
        return replace(
            self,
            version=None,
            start=BEFORE_ALL,
            expiry=BEFORE_ALL,
            cases=unset,
            cold=unset,
            warm=unset,
        )

    def then(self, other: Effect) -> Effect:
        """Compose two effects, applying this one first and then ``other``."""
        is_unexpired = other.start <= self.expiry
        cases = np.union1d(self.cases, other.cases)

        def compose_deadlines(warm: bool) -> np.ndarray:
            intermediate = (
                self._passes(cases, warm)
                if is_unexpired
                else np.full(len(cases), NO_DEADLINE)
            )
            has_lookup = is_unexpired and (
                self.version is not None or (warm and self.one_lifetime)
            )
            outgoing = other._passes(
                np.where(intermediate == _UNCHANGED, cases, intermediate), has_lookup
            )
            return np.where(outgoing == _UNCHANGED, intermediate, outgoing)

        keep_state = is_unexpired and other.one_lifetime
        keep_lookup = (
            keep_state
            and self.version is not None
            and (other.version is None or self.version > other.version)
        )
        return replace(
            self if keep_lookup else other,
            start=self.start,
            expiry=other.expiry,
            one_lifetime=self.one_lifetime and keep_state,
            **_deduplicate_cases(
                cases, compose_deadlines(warm=False), compose_deadlines(warm=True)
            ),
        )

    def to_row(self, slice_id: int) -> pa.Table:
        fields = {
            CLOCK: self.start,
            EXPIRY: self.expiry,
            "_cases": self.cases,
            "_cold": self.cold,
            "_warm": self.warm,
        }
        return with_columns(
            self.row,
            {
                SLICE: pa.array([slice_id], pa.int32()),
                VERSION: pa.array([self.version], self.row[VERSION].type),
                **{name: [value] for name, value in fields.items()},
                "_one_lifetime": [self.one_lifetime],
            },
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> Effect:
        fields = [
            _to_comparable(row[name][0])
            for name in (VERSION, CLOCK, EXPIRY, "_one_lifetime")
        ]
        return cls(
            row,
            *fields,
            *[row[name][0].values.to_numpy() for name in ("_cases", "_cold", "_warm")],
        )

    def _passes(self, incoming_deadlines: np.ndarray, warm: bool) -> np.ndarray:
        return (self.warm if warm else self.cold)[
            np.searchsorted(self.cases, incoming_deadlines, "right") - 1
        ]


def _to_comparable(scalar: pa.Scalar):
    value = scalar.as_py()
    return tuple(value.values()) if isinstance(value, dict) else value


def _deduplicate_cases(
    cases: np.ndarray, cold: np.ndarray, warm: np.ndarray
) -> dict[str, np.ndarray]:
    has_changed = np.append(True, (cold[1:] != cold[:-1]) | (warm[1:] != warm[:-1]))
    return {
        "cases": cases[has_changed],
        "cold": cold[has_changed],
        "warm": warm[has_changed],
    }


def _propagate_deadlines(timers: Timers, incoming_deadlines: np.ndarray) -> np.ndarray:
    """Map each incoming deadline to the deadline of the buffer that is open after the last row."""
    size = timers.size
    # Use pointer jumping to follow each chain of buffer-opening rows to its end.
    successor = timers.next_core[timers.stop]
    chain_end = np.where(successor < size, successor, np.arange(size))
    while not np.array_equal(next_hop := chain_end[chain_end], chain_end):
        chain_end = next_hop
    final_deadlines = np.append(
        np.where(timers.stop == size, timers.deadline, NO_DEADLINE)[chain_end],
        NO_DEADLINE,
    )

    # The inherited buffer closes at its deadline, unless the state expires or a first lookup reschedules it.
    stop = np.minimum(
        np.searchsorted(timers.clock, incoming_deadlines, "right"), timers.life_end[0]
    )
    deadline = np.full(len(incoming_deadlines), _UNCHANGED)
    is_reset = timers.first_lookup[0] < stop
    if is_reset.any():
        stop[is_reset], deadline[is_reset] = (
            timers.stop[timers.first_lookup[0]],
            timers.deadline[timers.first_lookup[0]],
        )
    return np.where(stop == size, deadline, final_deadlines[timers.next_core[stop]])
