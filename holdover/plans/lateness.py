"""Reports on feed timing: late arrivals, outages and payload clock skew.

All of these reports deduplicate redeliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdover.functions.times import (
    DAY,
    HOUR,
    SECOND,
    micros_between,
    period_number,
    add_seconds,
)
from holdover.operators.events import filter_valid_id_and_time, unite, usable_events
from holdover.operators.ordered import (
    SlicedWindow,
    following,
    preceding_max,
    running_max,
    key_row_count,
    position,
)
from holdover.rules import CORE, KIND, LOOKUP, Rules


def with_lateness(cores: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each message with ``lateness_us``, its lag behind the maximum event time published before it."""
    messages = unite(cores, lookups).select(
        KIND, "message_id", "id", "event_time", "publish_time"
    )
    # Break publish time ties by event time, so messages published together cannot make each other late.
    window = SlicedWindow(
        messages, [], ["publish_time", "event_time", "message_id"], distinct=True
    )
    with_max_event_time = window.with_running(
        frontier=running_max(F.col("event_time"))
    ).rows()
    return with_max_event_time.select(
        *messages.columns, micros_between("event_time", "frontier").alias("lateness_us")
    )


def find_late_messages(
    cores: DataFrame, lookups: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return messages whose lateness exceeds the buffer length."""
    return with_lateness(cores, lookups).filter(
        F.col("lateness_us") > rules.buffer_micros
    )


def sweep_allowed_lateness(
    cores: DataFrame, lookups: DataFrame, allowed_seconds: Sequence[int]
) -> DataFrame:
    """Count the messages that would be dropped, and the affected ids, per kind and allowed lateness."""
    late_conditions = {
        threshold: F.col("lateness_us") > threshold * SECOND
        for threshold in allowed_seconds
    }
    per_id = (
        with_lateness(cores, lookups)
        .groupBy(KIND, "id")
        .agg(
            F.count("*").alias("messages"),
            F.array(*map(F.count_if, late_conditions.values())).alias("late"),
        )
    )
    thresholds = F.lit(list(late_conditions)).alias("allowed_seconds")
    return (
        per_id.select(
            KIND, "id", "messages", F.inline(F.arrays_zip(thresholds, "late"))
        )
        .groupBy(KIND, "allowed_seconds")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("late").alias("late_messages"),
            F.count_if(F.isnotnull("id") & (F.col("late") > 0)).alias("late_ids"),
            (F.sum("late") / F.sum("messages")).alias("late_share"),
        )
    )


def find_premature_expiries(
    cores: DataFrame, lookups: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """The late messages that make a job in arrival order forget an id which it would otherwise have kept.

    Every row sets the expiry from its own event time, so a late one moves it back, from ``was_due_at`` to
    ``expired_at``. That does harm if the id's next message is published between the two.
    """
    is_core = (F.col(KIND) == CORE).alias("is_core")
    messages = usable_events(cores, lookups).select(
        KIND, "message_id", "id", "event_time", "publish_time", is_core
    )
    expiry = add_seconds("event_time", rules.retention_seconds)
    window = SlicedWindow(
        messages, ["id"], ["publish_time", "is_core", "message_id"], distinct=True
    )
    with_prior_expiry = window.with_running(
        was_due_at=preceding_max(expiry),
        next_publish_time=following(F.col("publish_time")),
    )
    is_premature = (F.col("next_publish_time") > expiry) & (
        F.col("next_publish_time") <= F.col("was_due_at")
    )
    columns = [
        KIND,
        "message_id",
        "id",
        expiry.alias("expired_at"),
        "was_due_at",
        "next_publish_time",
    ]
    return with_prior_expiry.rows().filter(is_premature).select(*columns)


def compute_clock_skew(cores: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compute the minimum, exact lower median and maximum clock skew (payload time minus event time) per id.

    ``future_lookups`` counts the lookups that are more than a day ahead; each one masks later updates.
    """
    skew = F.col("skew_us")
    messages = filter_valid_id_and_time(unite(cores, lookups)).select(
        "id",
        KIND,
        "message_id",
        micros_between("event_time", "payload_ts").alias("skew_us"),
    )
    window = SlicedWindow(
        messages, ["id"], ["skew_us", "message_id", KIND], distinct=True
    )
    ranked = window.with_running(rank=position(), size=key_row_count()).rows()
    return ranked.groupBy("id").agg(
        F.count("*").alias("messages"),
        F.min(skew).alias("min_skew_us"),
        F.max(F.when(2 * F.col("rank") <= F.col("size") + 1, skew)).alias(
            "median_skew_us"
        ),
        F.max(skew).alias("max_skew_us"),
        F.count_if((F.col(KIND) == LOOKUP) & (skew > DAY)).alias("future_lookups"),
    )


def find_feed_outages(cores: DataFrame, lookups: DataFrame) -> DataFrame:
    """Find gaps of over an hour in the lookup feed during which cores were published.

    ``held_lookups`` counts the lookups that have an event time inside the gap and were published after it.
    """
    is_core = F.col(KIND) == CORE
    reference_time = F.when(is_core, F.col("publish_time")).otherwise(
        F.col("event_time")
    )
    is_in_gap = (reference_time > F.col("gap_start")) & (
        reference_time < F.col("gap_end")
    )
    gap_days = F.explode(
        F.sequence(period_number("gap_start", DAY), period_number("gap_end", DAY))
    )
    # Safe to broadcast: a day overlaps at most 25 such gaps, regardless of message volume.
    gaps = F.broadcast(_find_feed_gaps(lookups).withColumn("day", gap_days))
    affected = (
        unite(cores, lookups)
        .withColumn("day", period_number(reference_time, DAY))
        .join(gaps, "day")
        .filter(is_in_gap & (is_core | (F.col("publish_time") >= F.col("gap_end"))))
        .select("gap_start", "gap_end", KIND, "message_id", "id")
        .distinct()
    )
    outages = affected.groupBy("gap_start", "gap_end").agg(
        F.count_if(is_core).alias("cores"),
        F.count_distinct(F.when(is_core, F.col("id"))).alias("ids"),
        F.count_if(~is_core).alias("held_lookups"),
    )
    return outages.filter("cores > 0")


def _find_feed_gaps(lookups: DataFrame) -> DataFrame:
    """Find publish gaps of over an hour. These always cross an hour boundary, so only one row per hour is sorted."""
    hourly_bounds = lookups.groupBy(period_number("publish_time", HOUR)).agg(
        F.min("publish_time").alias("first"), F.max("publish_time").alias("last")
    )
    gaps = hourly_bounds.select(
        F.lag("last").over(Window.orderBy("first")).alias("gap_start"),
        F.col("first").alias("gap_end"),
    )
    return gaps.filter(micros_between("gap_start", "gap_end") > HOUR)
