"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """At most ``size`` distinct rows, those with the least hash and in that order, however the rows are partitioned.

    Rows that are very unlikely to be among them are removed first, so the tasks together pass on
    little more than ``size`` rows, however many tasks there are.
    """
    row_hash = hash_uniform(*df.columns)
    fraction = (max_rows + 6 * math.sqrt(max_rows) + 6) / max(df.count(), 1)
    return df.filter(row_hash < fraction).distinct().orderBy(row_hash).limit(max_rows)


def is_held_out(key: Column | str, n_folds: int = 5) -> Column:
    """Return whether a row is in the holdout fold, based on the CRC-32 of its key cast to a string."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string")) % n_folds == 0
