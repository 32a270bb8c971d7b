"""Reports on enrichment state over time, reconstructed from stored cores and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdover.functions.times import (
    DAY,
    SECOND,
    floor_to,
    month_number,
    month_start,
    period_number,
    period_start,
    add_seconds,
)
from holdover.operators.events import usable_events
from holdover.operators.lifetimes import (
    state_valid_until,
    compute_lifetimes,
    compute_running_state,
    to_spans,
)
from holdover.operators.replay import replay
from holdover.rules import Layout, Rules


def compute_idle_sessions(
    cores: DataFrame, lookups: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return one row per id and session (state lifetime), including sessions still open at the end of the input."""
    sessions = compute_lifetimes(to_spans(usable_events(cores, lookups)), rules)
    return sessions.select(
        "id",
        "session_no",
        "first_event_time",
        "last_event_time",
        "expires_at",
        "cores",
        "lookups",
    )


def compute_daily_state_size(
    cores: DataFrame, lookups: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Count ids with state, ids with a lookup and stored lookup versions at each midnight in the input range."""
    events = usable_events(cores, lookups)
    day = period_number("last_event_time", DAY)
    lookup_count = F.col("lookups")
    measures = {
        "live_ids": F.lit(1),
        "ids_with_lookup": (lookup_count > 0).cast("int"),
        "stored_lookups": lookup_count,
    }

    # Pre-aggregate states that span the same midnights before exploding them to one row per day.
    spans = (
        compute_running_state(to_spans(events), rules, day)
        .groupBy(
            (day + 1).alias("first"),
            period_number(state_valid_until(), DAY).alias("last"),
        )
        .agg(*[F.sum(value).alias(name) for name, value in measures.items()])
    )
    input_span = events.agg(
        (period_number(F.min("event_time"), DAY) + 1).alias("first"),
        period_number(F.max("event_time"), DAY).alias("last"),
    ).withColumns({"within_input": F.lit(True), **dict.fromkeys(measures, F.lit(0))})
    return (
        _explode_range(
            spans.unionByName(input_span, allowMissingColumns=True),
            "day",
            F.col("first"),
            F.col("last"),
        )
        .groupBy(F.timestamp_micros(F.col("day") * DAY).alias("at_time"))
        .agg(
            F.bool_or("within_input").alias("within_input"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .filter("within_input")
        .drop("within_input")
    )


def compute_peak_waiting_cores(
    cores: DataFrame, lookups: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Compute the daily peak number of buffered cores across all ids, and the first second it is reached.

    Buffers flush only on whole seconds, so only those are evaluated. Each date has at most one row per second.
    """
    released = replay(
        usable_events(cores, lookups), Layout(carry=("event_time",), take=()), rules
    )
    first_second = -floor_to(-F.unix_micros("event_time"), SECOND)
    wait_intervals = released.select(
        first_second.alias("first"), F.unix_micros("flushed_at").alias("last")
    )
    first_day, last_day = (
        period_number(F.timestamp_micros(name), DAY) for name in ("first", "last")
    )
    deltas = _explode_range(wait_intervals, "day", first_day, last_day).selectExpr(
        "day",
        f"stack(2, greatest(first, day * {DAY}), 1, last + {SECOND}, -1) AS (time, change)",
    )
    running_total = F.sum(F.sum("change")).over(
        Window.partitionBy("day").orderBy("time")
    )
    buffered_counts = deltas.groupBy("day", "time").agg(running_total.alias("waiting"))
    return buffered_counts.groupBy(F.date_from_unix_date("day").alias("date")).agg(
        F.timestamp_micros(F.min_by("time", F.struct(-F.col("waiting"), "time"))).alias(
            "peak_time"
        ),
        F.max("waiting").alias("waiting_cores"),
    )


def build_monthly_snapshots(
    cores: DataFrame, lookups: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Snapshot each live id's state at every month start in the input range, after applying earlier rows and timers."""
    events = usable_events(cores, lookups)
    month = month_number("last_event_time")
    end_of_input = events.select(F.max("event_time")).scalar()
    states = compute_running_state(to_spans(events), rules, month).withColumn(
        "until", F.least(state_valid_until(), end_of_input)
    )
    live_states = _explode_range(states, "month", month + 1, month_number("until"))

    released = replay(events, Layout(carry=("event_time",), take=()), rules)
    open_buffers = (
        _explode_range(
            released,
            "month",
            month_number("event_time") + 1,
            month_number("flushed_at"),
        )
        .groupBy("id", "month")
        .agg(
            F.count("*").alias("waiting"),
            F.min("event_time").alias("opened_at"),
            F.max("flushed_at").alias("flushed_at"),
        )
    )
    # A buffer keeps its initial deadline until the first lookup arrives.
    initial_deadline = add_seconds(
        period_start("opened_at", SECOND), rules.buffer_seconds
    )
    return live_states.join(open_buffers, ["id", "month"], "left").select(
        month_start(F.col("month")).alias("snapshot_time"),
        "id",
        F.coalesce("waiting", F.lit(0)).alias("waiting_cores"),
        F.when(F.col("lookups") > 0, F.col("flushed_at"))
        .otherwise(initial_deadline)
        .alias("deadline"),
        F.col("newest_lookup.serial_number").alias("current_serial"),
        "expires_at",
    )


def _explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive, dropping rows with an empty range."""
    return df.withColumn(
        output_col, F.explode(F.when(first <= last, F.sequence(first, last)))
    )
