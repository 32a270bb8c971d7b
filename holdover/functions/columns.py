"""General-purpose column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """Evaluate ``value`` once per row, regardless of how it is used downstream.

    Catalyst inlines a column's expression into every filter that it pushes down. It does not push
    filters through a generator, so a single-element ``explode`` avoids repeating an expensive parse.
    """
    return F.explode(F.array(value))


def exact_sum(micros: Column) -> Column:
    """Sum durations as decimals to avoid overflow on large row counts."""
    return F.sum(micros.cast("decimal(28,0)"))
