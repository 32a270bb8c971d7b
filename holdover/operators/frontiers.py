"""Compute frontiers: the high-water marks of time columns before each row, across all keys."""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdover.functions.times import EARLIEST
from holdover.operators.slicing import SLICE, slice_by_range


def with_frontiers(
    df: DataFrame, order: str, start: Mapping[str, int], **time_cols: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add the running maximum of each of ``time_cols`` over the rows that are strictly earlier in ``order``.

    Rows are range-partitioned into slices, and per-slice maxima propagate the frontiers to later slices. The maxima
    are aggregated map-side, so the rows are shuffled only once. Rows with equal ``order`` values are independent,
    so any number of them can be distributed across tasks.

    Args:
        df: Materialised input, which is scanned more than once.
        order: The name of a non-null integer column.
        start: The initial frontiers. A missing entry defaults to ``EARLIEST``.

    Returns:
        The DataFrame with the frontier columns added, and the final frontiers.
    """
    sliced, sub_partition = slice_by_range(df, order)
    max_aggs = [
        F.coalesce(F.max(time_col), F.lit(EARLIEST)).alias(name)
        for name, time_col in time_cols.items()
    ]
    summaries = {
        row[SLICE]: row for row in sliced.rows.groupBy(SLICE).agg(*max_aggs).collect()
    }

    preceding_window = (
        Window.partitionBy(SLICE, "_part")
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    frontier_cols, final_frontiers = {}, {}
    for name, time_col in time_cols.items():
        slice_maxima = [
            summaries[i][name] if i in summaries else EARLIEST
            for i in range(sliced.slices)
        ]
        *prefix_maxima, final_frontiers[name] = accumulate(
            slice_maxima, max, initial=start.get(name, EARLIEST)
        )
        prefix_max_col = F.get(
            F.from_json(F.lit(json.dumps(prefix_maxima)), "array<bigint>"), SLICE
        )
        frontier_cols[name] = F.greatest(
            F.max(time_col).over(preceding_window), prefix_max_col
        )
    shuffled_df = sliced.shuffled(
        sliced.rows.withColumn("_part", sub_partition), [SLICE, "_part"]
    )
    return (
        shuffled_df.withColumns(frontier_cols).select(*df.columns, *time_cols),
        final_frontiers,
    )
