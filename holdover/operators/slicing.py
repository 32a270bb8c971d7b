"""Mitigate skew by splitting the ordered rows of hot keys into slices, so that no task processes an entire hot key.

Sampling detects keys with several times ``spark.holdover.sliceRows`` rows and picks boundaries that
split them evenly. This only affects work distribution: any choice of keys and boundaries gives the
same results. The sample also estimates the row count, so that shuffles get one partition per
``spark.holdover.taskRows`` rows and task memory does not grow with the input.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StructType,
    TimestampType,
)

from holdover.functions.columns import once
from holdover.functions.times import EXACT_JSON_TIMES
from holdover.storage import Folder, cached, materialise

SLICE_ROWS_SETTING = "spark.holdover.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
TASK_ROWS_SETTING = "spark.holdover.taskRows"
DEFAULT_TASK_ROWS = 200_000

SLICE = "_slice"
# Slice number for keys that are not split. It sorts after all others.
UNSLICED = 2**31 - 1

# Limits on the data collected to the driver and embedded in a plan. A key outside the top 16,384 has under
# 1/16,384 of the rows, and slices grow past the configured size when the boundary limit would be exceeded.
MAX_HOT_KEYS = 16_384
MAX_SLICE_BOUNDARIES = 131_072

# Splitting a key requires extra passes over it, which is not worthwhile for fewer slices than this.
_MIN_SLICES = 4
_SAMPLES_PER_SLICE = 16
# Reading row counts from more Parquet footers than this is slower than a sampling job.
_MAX_FOOTERS = 64
_ROW_NUMBER = "_row_number"


@dataclass(frozen=True)
class SlicedRows:
    """Rows with a ``SLICE`` column that is non-decreasing in each key's sort order.

    Attributes:
        rows: All rows.
        hot: The rows of the keys that were split, or None if no key was split.
        slices: Exclusive upper bound on the slice numbers of those keys.
        n_rows: Estimated row count, or 0 if the input was too small to sample.
    """

    rows: DataFrame
    hot: DataFrame | None = None
    slices: int = 0
    n_rows: int = 0

    def placed(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by key and slice."""
        return self.shuffled(df, [*keys, SLICE])

    def shuffled(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Repartition by ``columns`` into partitions of bounded size.

        The partition count is fixed for hot keys or large inputs. Adaptive query execution uses compressed size,
        a poor estimate of memory use, and would coalesce the slices of a large group of duplicates.
        """
        spark = df.sparkSession
        required_partitions = math.ceil(
            self.n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
        )
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if self.hot is not None:
            return df.repartition(
                max(required_partitions, shuffle_partitions), *columns
            )
        if required_partitions > min(
            shuffle_partitions, spark.sparkContext.defaultParallelism
        ):
            return df.repartition(required_partitions, *columns)
        return df.repartition(*columns)


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *, distinct: bool = False
) -> SlicedRows:
    """Sample ``df`` and assign slice numbers to the rows of its hot keys.

    Args:
        keys: The grouping columns. If empty, all rows are treated as one key, which is always split.
        order: The columns that sort each key's rows, ascending.
        distinct: Whether the caller deduplicates rows, in which case duplicates must not span slices.
    """
    unsliced = SlicedRows(df.withColumn(SLICE, F.lit(UNSLICED)))
    if keys and not _should_sample(df):
        return unsliced
    sort_cols = [*keys, *order]
    is_hot, bounds, n_rows = _sample_boundaries(df, keys, sort_cols)
    if any(bound == next_bound for bound, next_bound in pairwise(bounds)):
        # Rows tied on every sort column exceed one slice. Use a materialised row ID as a tiebreaker.
        base_df = df.distinct() if distinct else df
        df = materialise(
            base_df.withColumn(_ROW_NUMBER, F.monotonically_increasing_id())
        )
        sort_cols.append(_ROW_NUMBER)
        is_hot, bounds, _ = _sample_boundaries(df, keys, sort_cols)
    if not bounds:
        return SlicedRows(
            df.drop(_ROW_NUMBER).withColumn(SLICE, F.lit(UNSLICED)), n_rows=n_rows
        )
    sliced = _assign_slices(df, is_hot, F.struct(*sort_cols), bounds).drop(_ROW_NUMBER)
    return SlicedRows(sliced, sliced.filter(is_hot), len(bounds) + 1, n_rows)


def slice_by_range(df: DataFrame, order: str) -> tuple[SlicedRows, Column]:
    """Split a materialised DataFrame into ranges of an integer column, keeping equal values in the same slice.

    A value with more rows than the slice size gets a dedicated slice. The returned column subdivides those
    slices into chunks of the normal size, and is constant within every other slice.
    """
    is_hot, sampled_bounds, n_rows = _sample_boundaries(df, [], [order])
    values = [bound[order] for bound in sampled_bounds]
    skewed = {value for value, next_value in pairwise(values) if value == next_value}
    bounds = sorted({*values, *[value + 1 for value in skewed]})
    sliced = _assign_slices(
        df, is_hot, F.struct(order), [{order: bound} for bound in bounds]
    )
    is_skewed = F.col(SLICE).isin(
        [idx for idx, bound in enumerate(bounds, 1) if bound in skewed] or [UNSLICED]
    )
    chunk_id = F.when(
        is_skewed, F.floor(F.monotonically_increasing_id() / _get_rows_per_slice(df))
    ).otherwise(0)
    return SlicedRows(sliced, slices=len(bounds) + 1, n_rows=n_rows), chunk_id


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the keys that ``slice_hot_keys`` would split, or None if there are none."""
    if not _should_sample(df):
        return None
    samples_per_slice = min(_get_rows_per_slice(df), _SAMPLES_PER_SLICE)
    sample = df.select(*keys).sample(
        samples_per_slice / _get_rows_per_slice(df), seed=0
    )
    is_hot, n_hot_rows = _detect_hot_keys(sample, keys, _MIN_SLICES * samples_per_slice)
    return is_hot if n_hot_rows else None


def join_slice_summaries(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join one summary row per slice. ``MAX_SLICE_BOUNDARIES`` limits the number of summaries."""
    return df.join(broadcast_if_fixed_width(summaries), [*keys, SLICE], "left")


def broadcast_if_fixed_width(small_df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame with a bounded row count, unless it has a variable-width column such as a string."""
    return F.broadcast(small_df) if _has_fixed_width(small_df.schema) else small_df


def materialise_for_sampling(df: DataFrame) -> DataFrame:
    """Materialise an expensive DataFrame if slicing will sample it, to avoid recomputation."""
    return materialise(df) if _should_sample(df) else df


def _sample_boundaries(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str]
) -> tuple[Column, list[dict], int]:
    """Return a hot-key predicate, evenly spaced boundaries among the hot rows, and the estimated total row count."""
    slice_rows = _get_rows_per_slice(df)
    if not keys:
        slice_rows = min(
            slice_rows,
            df.count() // df.sparkSession.sparkContext.defaultParallelism + 1,
        )
    stride = min(slice_rows, _SAMPLES_PER_SLICE)
    with cached(df.select(*sort_cols).sample(stride / slice_rows, seed=0)) as sample:
        n_samples = sample.count()
        n_rows = n_samples * slice_rows // stride
        is_hot, n_hot_rows = (
            _detect_hot_keys(sample, keys, _MIN_SLICES * stride)
            if keys
            else (F.lit(True), n_samples)
        )
        if not n_hot_rows:
            return is_hot, [], n_rows
        downsampled = sample.filter(is_hot).sample(
            1 / math.ceil(n_hot_rows / stride / MAX_SLICE_BOUNDARIES), seed=1
        )
        bounds = F.filter(
            F.sort_array(F.collect_list(F.struct(*sort_cols))),
            lambda _, idx: idx % stride == stride - 1,
        )
        return (
            is_hot,
            json.loads(
                downsampled.select(F.to_json(bounds, EXACT_JSON_TIMES)).first()[0]
            ),
            n_rows,
        )


def _detect_hot_keys(
    sample: DataFrame, keys: Sequence[str], threshold: int
) -> tuple[Column, int]:
    """Return a predicate for keys with more than ``threshold`` sampled rows, and their total sampled row count."""
    # A predicate on the key itself can be pushed down to the table scan; one on its hash cannot.
    is_integer_key = len(keys) == 1 and isinstance(
        sample.schema[keys[0]].dataType, IntegralType
    )
    key_expr = (
        f"`{keys[0]}`"
        if is_integer_key
        else f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    )
    key_counts = (
        sample.groupBy(F.expr(key_expr)).count().filter(F.col("count") > threshold)
    )
    hot_counts = dict(key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect())
    values = ", ".join(map(str, sorted(hot_counts.keys() - {None})))
    in_clause = f"{key_expr} IN ({values})" if values else "false"
    null_clause = (
        f"{key_expr} IS NULL OR"
        if None in hot_counts
        else f"{key_expr} IS NOT NULL AND"
    )
    return F.expr(f"{null_clause} {in_clause}"), sum(hot_counts.values())


def _assign_slices(
    df: DataFrame, is_hot: Column, sort_key: Column, bounds: list[dict]
) -> DataFrame:
    """Set each hot row's slice to the number of boundaries at or before it. Each binary search step adds one bit."""
    array_type = df.select(F.array(sort_key)).schema[0].dataType
    row_key = F.col("_place")
    df = df.withColumn("_place", once(F.when(is_hot, sort_key))).withColumn(
        SLICE, F.when(row_key.isNotNull(), 0)
    )
    for stride in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        midpoints = F.from_json(
            F.lit(json.dumps(bounds[stride - 1 :: 2 * stride])),
            array_type,
            EXACT_JSON_TIMES,
        )
        df = df.withColumn(
            SLICE,
            2 * F.col(SLICE)
            + F.when(F.get(midpoints, SLICE) <= row_key, 1).otherwise(0),
        )
    return df.withColumn(SLICE, F.coalesce(SLICE, F.lit(UNSLICED))).drop("_place")


def _has_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_has_fixed_width(field.dataType) for field in data_type)
    return isinstance(data_type, BooleanType | DateType | NumericType | TimestampType)


def _get_rows_per_slice(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _should_sample(df: DataFrame) -> bool:
    """Return True unless the source tables of ``df`` are known to be too small to contain a hot key."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    files, n_rows = set(), 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().toString() == "Parquet"
        ):
            leaf_files = leaf.relation().inputFiles()
            if len(files) + len(leaf_files) > _MAX_FOOTERS:
                return True
            files.update(leaf_files)
        elif leaf.maxRows().isDefined():
            n_rows += leaf.maxRows().get()
        else:
            return True
    n_rows += sum(
        Folder(df.sparkSession, unquote(file)).parquet_rows() for file in files
    )
    return n_rows > _MIN_SLICES * _get_rows_per_slice(df)
