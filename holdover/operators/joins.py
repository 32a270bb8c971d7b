"""Skew-resistant joins between a DataFrame with many rows per key and one with few rows per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdover.operators.ordered import SlicedWindow, running_max
from holdover.operators.slicing import (
    broadcast_if_fixed_width,
    find_hot_keys,
    materialise_for_sampling,
)


def join_key_summary(
    df: DataFrame, summary_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``df`` to a summary with one or a few rows per key.

    Rows with hot keys are not shuffled. There are at most ``MAX_HOT_KEYS`` such keys, so their summary
    rows are broadcast. Spark chooses the join strategy for the remaining keys based on size.
    """
    is_hot = find_hot_keys(df, [join_key])
    if is_hot is None:
        return df.join(summary_df, join_key, how)
    hot_joined_df = df.filter(is_hot).join(
        broadcast_if_fixed_width(summary_df.filter(is_hot)), join_key, how
    )
    return hot_joined_df.unionByName(
        df.filter(~is_hot).join(summary_df.filter(~is_hot), join_key, how)
    )


def as_of_join(
    left_df: DataFrame,
    left_time: Column,
    right_df: DataFrame,
    right_time: Column,
    value: Column,
    join_key: str,
) -> DataFrame:
    """Add ``found``: the maximum ``value`` of the ``right_df`` rows with the same key and ``right_time <= left_time``.

    Uses a running maximum over the ordered union of both sides, which avoids a many-to-many join.
    """
    tagged_left_df = left_df.withColumns({"_at": left_time, "_asks": F.lit(True)})
    tagged_right_df = right_df.select(
        join_key,
        right_time.alias("_at"),
        F.lit(False).alias("_asks"),
        value.alias("_value"),
    )
    combined_df = tagged_left_df.unionByName(tagged_right_df, allowMissingColumns=True)
    windowed = SlicedWindow(
        materialise_for_sampling(combined_df), [join_key], ["_at", "_asks"]
    ).with_running(found=running_max(F.col("_value")))
    return windowed.rows().filter("_asks").select(*left_df.columns, "found")
