"""The lifetimes of an id's state: the runs of its rows with no gap longer than the retention.

Two rows in the same retention-long period of the calendar are always in the same lifetime. So the
rows are first reduced to one *stretch* per id and period, by an ordinary aggregation. The windows
that follow see a few stretches per id, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdover.functions.times import period_number, add_seconds
from holdover.operators.lookups import version
from holdover.operators.ordered import so_far
from holdover.rules import KIND, LOOKUP, Rules

# Span columns and the aggregate functions used to merge them.
_SPAN_AGGREGATES = {
    "first_event_time": F.min,
    "last_event_time": F.max,
    "cores": F.sum,
    "lookups": F.sum,
    "first_lookup_time": F.min,
    "newest_lookup": F.max,
}
SPAN_COLUMNS = ("id", *_SPAN_AGGREGATES)


def to_spans(events_df: DataFrame, time_col: Column | None = None) -> DataFrame:
    """Convert each core or lookup to a single-event span at ``time_col``, which defaults to the event time."""
    time_col = F.col("event_time") if time_col is None else time_col
    is_lookup = F.col(KIND) == LOOKUP
    return events_df.select(
        "id",
        time_col.alias("first_event_time"),
        time_col.alias("last_event_time"),
        (~is_lookup).cast("bigint").alias("cores"),
        is_lookup.cast("bigint").alias("lookups"),
        F.when(is_lookup, time_col).alias("first_lookup_time"),
        F.when(is_lookup, version("serial_number")).alias("newest_lookup"),
    )


def compute_running_state(
    spans_df: DataFrame, rules: Rules, *extra_buckets: Column
) -> DataFrame:
    """Compute each id's cumulative state within its lifetime after every non-empty time bucket.

    Args:
        spans_df: The spans to aggregate.
        extra_buckets: Additional grouping expressions on ``last_event_time``, such as its day or month.

    Returns:
        The span columns, accumulated over the lifetime; ``session_no``, the lifetime's sequence number;
        ``expires_at``; and ``next_event_time``, the time of the id's next row, if any.
    """
    bucket = period_number("last_event_time", rules.retention_micros)
    merged_df = spans_df.groupBy("id", bucket, *extra_buckets).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in _SPAN_AGGREGATES.items()]
    )

    id_window = Window.partitionBy("id").orderBy("last_event_time")
    expires_at = add_seconds("last_event_time", rules.retention_seconds)
    is_new_session = F.coalesce(
        F.col("first_event_time") > F.lag(expires_at).over(id_window), F.lit(True)
    )
    sessionized_df = merged_df.withColumns(
        {
            "begins": is_new_session,
            "expires_at": expires_at,
            "next_event_time": F.lead("first_event_time").over(id_window),
        }
    ).withColumn("session_no", F.count_if("begins").over(so_far(id_window)))

    lifetime_window = so_far(
        Window.partitionBy("id", "session_no").orderBy("last_event_time")
    )
    running_aggs = [
        agg_fn(name).over(lifetime_window).alias(name)
        for name, agg_fn in _SPAN_AGGREGATES.items()
    ]
    return sessionized_df.select(
        "id", "session_no", *running_aggs, "expires_at", "next_event_time"
    )


def state_valid_until() -> Column:
    """Return the last time at which a ``compute_running_state`` row is the id's current state."""
    return F.least("expires_at", "next_event_time")


def compute_lifetimes(spans_df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per id and lifetime, with the span columns, ``session_no`` and ``expires_at``."""
    is_session_end = F.isnull("next_event_time") | (
        F.col("next_event_time") > F.col("expires_at")
    )
    return (
        compute_running_state(spans_df, rules)
        .filter(is_session_end)
        .drop("next_event_time")
    )
