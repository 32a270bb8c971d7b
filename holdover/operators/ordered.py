"""Window functions that stay parallel under key skew.

The window is evaluated within each slice of a key (see ``slicing``). Cross-slice values are computed
from one summary row per slice and joined back. Without hot keys this is a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdover.operators.slicing import SLICE, join_slice_summaries, slice_hot_keys
from holdover.storage import materialise


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed for per-slice evaluation.

    Attributes:
        inside: Computes the local value over the ordered rows of one slice.
        summary: Aggregates a slice into a summary for the other slices, given the rows' sort key.
        across: Computes the cross-slice value over the key's ordered slice summaries.
        combine: Merges ``inside`` and ``across`` into the final value. ``across`` is null for unsliced keys.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def position() -> SlicedWindowFunction:
    """Return the 1-based row number within each key."""
    return SlicedWindowFunction(
        inside=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda _: F.count("*"),
        across=lambda row_count, window: F.sum(row_count).over(before(window)),
        combine=lambda inside, across: inside + F.coalesce(across, F.lit(0)),
    )


def key_row_count() -> SlicedWindowFunction:
    """Return the total row count for each key."""
    return SlicedWindowFunction(
        inside=lambda window: F.count("*").over(_unbounded_frame(window)),
        summary=lambda _: F.count("*"),
        across=lambda row_count, window: F.sum(row_count).over(
            _unbounded_frame(window)
        ),
        combine=lambda inside, across: F.coalesce(across, inside),
    )


def previous(value: Column) -> SlicedWindowFunction:
    """Return ``value`` from the previous row, like ``lag``."""
    return _adjacent_value(value, F.lag, F.max_by)


def following(value: Column) -> SlicedWindowFunction:
    """Return ``value`` from the next row, like ``lead``."""
    return _adjacent_value(value, F.lead, F.min_by)


def preceding_max(value: Column) -> SlicedWindowFunction:
    """Return the maximum ``value`` over all preceding rows."""
    return _max_over_frame(value, before)


def running_max(value: Column) -> SlicedWindowFunction:
    """Return the maximum ``value`` up to and including the current row."""
    return _max_over_frame(value, so_far)


class SlicedWindow:
    """Evaluates ``SlicedWindowFunction`` columns over each key's rows in ascending order. All rows are shuffled once.

    Args:
        keys: The partition columns. If empty, all rows form one sequence.
        order: The sort columns. Nulls sort first.
        distinct: Whether to deduplicate identical rows.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        distinct: bool = False,
    ) -> None:
        sliced = slice_hot_keys(df, keys, order, distinct=distinct)
        self._keys = list(keys)
        self._order = list(order)
        self._rows = sliced.rows
        self._hot = sliced.hot
        # Without hot keys the slice column is constant, and Spark does not reuse a partitioning that includes one.
        self._group = self._keys if keys and self._hot is None else [*keys, SLICE]
        if distinct or keys and sliced.n_rows:
            self._rows = sliced.shuffled(self._rows, self._group)
        if distinct:
            # Slice size bounds the size of each duplicate group, so deduplication can reuse the window shuffle.
            self._rows = self._rows.distinct()
            self._hot = (
                None
                if self._hot is None
                else sliced.shuffled(self._hot, self._group).distinct()
            )
        if keys and self._hot is not None:
            self._hot = materialise(self._hot)

    def with_running(self, **columns: SlicedWindowFunction) -> SlicedWindow:
        """Add one window column per keyword argument. Chained calls can reference these columns."""
        window = Window.partitionBy(*self._group).orderBy(*self._order)
        exprs = {
            name: func.combine(
                func.inside(window),
                F.lit(None) if self._hot is None else F.col("_across")[name],
            )
            for name, func in columns.items()
        }
        result = copy(self)
        if self._hot is None:
            result._rows = self._rows.withColumns(exprs)
        else:
            cross_slice_df = materialise(self._received(columns))
            result._rows, result._hot = (
                join_slice_summaries(df, cross_slice_df, self._keys)
                .withColumns(exprs)
                .select(*df.columns, *columns)
                for df in (self._rows, self._hot)
            )
        return result

    def rows(self) -> DataFrame:
        return self._rows.drop(SLICE)

    def _received(self, columns: Mapping[str, SlicedWindowFunction]) -> DataFrame:
        """Return one row per hot-key slice, with the values computed from the key's other slices."""
        summary_exprs = [
            func.summary(F.struct(*self._order)).alias(name)
            for name, func in columns.items()
        ]
        summaries = self._hot.groupBy(*self._group).agg(*summary_exprs)
        slice_window = Window.partitionBy(*self._keys).orderBy(SLICE)
        across = F.struct(
            *[
                func.across(F.col(name), slice_window).alias(name)
                for name, func in columns.items()
            ]
        )
        return summaries.select(*self._group, across.alias("_across"))


def before(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def so_far(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _max_over_frame(
    value: Column, frame: Callable[[WindowSpec], WindowSpec]
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        inside=lambda window: F.max(value).over(frame(window)),
        summary=lambda _: F.max(value),
        across=lambda slice_max, window: F.max(slice_max).over(before(window)),
        combine=F.greatest,
    )


def _adjacent_value(
    value: Column,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    # Wrap in a struct to distinguish a null value from having no adjacent row in this slice.
    wrapped = F.struct(value.alias("value"))
    return SlicedWindowFunction(
        inside=lambda window: offset_fn(wrapped).over(window),
        summary=lambda order: boundary_agg(wrapped, order),
        across=lambda boundary_value, window: offset_fn(boundary_value).over(window),
        combine=lambda inside, across: F.coalesce(inside, across)["value"],
    )
