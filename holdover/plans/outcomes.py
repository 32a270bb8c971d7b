"""Reports on enrichment outcomes for stored cores and lookups. As in the job, redeliveries are not deduplicated."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    period_start,
    utc_date,
)
from holdover.operators.events import (
    filter_valid_id_and_time,
    drop_null_ids,
    unite,
    usable_events,
)
from holdover.operators.joins import as_of_join, join_key_summary
from holdover.operators.lookups import (
    get_first_lookup_times,
    get_latest_usable_lookups,
    get_prewarm_lookups,
    version,
)
from holdover.operators.replay import replay
from holdover.operators.slicing import materialise_for_sampling
from holdover.rules import Clock, Layout, Rules


def with_latest_serial(cores: DataFrame, lookups: DataFrame) -> DataFrame:
    """Inner join cores to their id's latest serial number, without buffering or state expiry."""
    enriched = join_key_summary(
        drop_null_ids(cores), get_latest_usable_lookups(lookups, "serial_number"), "id"
    )
    return enriched.select(
        "message_id",
        "id",
        "color",
        "can_dance",
        F.col("serial_number").alias("current_serial"),
        "payload_time",
    )


def build_flush_log(
    cores: DataFrame, lookups: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return one row per buffer flush. ``extended`` is true if the id's first lookup moved the deadline."""
    released = replay(
        usable_events(cores, lookups), Layout(carry=("message_id", "event_time")), rules
    )
    open_duration = micros_between(
        period_start(F.min("event_time"), SECOND), "flushed_at"
    )
    return released.groupBy("id", "flushed_at").agg(
        F.min("event_time").alias("opened_at"),
        F.sort_array(F.collect_list("message_id")).alias("message_ids"),
        (open_duration > rules.buffer_micros).alias("extended"),
        F.max("serial_number").alias("current_serial"),
    )


def summarise_by_color(
    cores: DataFrame, lookups: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Aggregate enriched cores by event date and color, with daily subtotals flagged by ``is_total``."""
    released = replay(
        usable_events(cores, lookups),
        Layout(carry=("event_time", "color", "can_dance")),
        rules,
    )
    enriched = released.filter("matched").withColumn(
        "event_date", utc_date("event_time")
    )
    summary = enriched.groupingSets(
        [["event_date", "color"], ["event_date"]], "event_date", "color"
    ).agg(
        (F.grouping("color") == 1).alias("is_total"),
        F.count("*").alias("cores"),
        F.count_if("can_dance").alias("dancing"),
        F.count_distinct("serial_number").alias("serials"),
    )
    return summary.select(
        "event_date", "is_total", "color", "cores", "dancing", "serials"
    )


def count_unmatched_by_cause(
    cores: DataFrame, lookups: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Count the dropped cores by event date and cause: ``expired``, ``lookup_too_late`` or ``no_lookup``."""
    unmatched = replay(
        usable_events(cores, lookups), Layout(carry=("event_time",)), rules
    ).filter("NOT matched")
    cause = (
        F.when(F.isnull("first_lookup_time"), "no_lookup")
        .when(F.col("first_lookup_time") < F.col("flushed_at"), "expired")
        .otherwise("lookup_too_late")
    )
    return (
        join_key_summary(
            materialise_for_sampling(unmatched),
            get_first_lookup_times(lookups),
            "id",
            "left",
        )
        .groupBy(utc_date("event_time").alias("event_date"), cause.alias("cause"))
        .agg(F.count("*").alias("cores"), F.count_distinct("id").alias("ids"))
    )


def count_version_usage(
    cores: DataFrame, lookups: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Count the cores enriched by each usable lookup message, with their first and last flush times."""
    lookups = lookups.withColumn("lookup_id", F.col("message_id"))
    released = replay(
        usable_events(cores, lookups),
        Layout(take=("lookup_id", "serial_number")),
        rules,
    )
    # Add a row with a null flush time for each lookup, so that unused lookups appear too.
    usage = released.filter("matched").unionByName(
        filter_valid_id_and_time(lookups), allowMissingColumns=True
    )
    return usage.groupBy(
        F.col("lookup_id").alias("message_id"), "id", "serial_number"
    ).agg(
        F.count("flushed_at").alias("cores_served"),
        F.min("flushed_at").alias("first_used_at"),
        F.max("flushed_at").alias("last_used_at"),
    )


def audit_serials(
    cores: DataFrame, lookups: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Compare each core's assigned serial number with the one in effect as of its payload timestamp."""
    released = replay(
        usable_events(cores, lookups),
        Layout(carry=("message_id", "payload_time")),
        rules,
    )
    valid_cores = filter_valid_id_and_time(released).select(
        "message_id", "id", "payload_ts", F.col("serial_number").alias("current_serial")
    )
    payload_ts = F.col("payload_ts")
    joined = as_of_join(
        valid_cores,
        payload_ts,
        filter_valid_id_and_time(lookups),
        payload_ts,
        version("serial_number"),
        "id",
    )
    comparison = joined.selectExpr(
        "message_id", "id", "current_serial", "found.serial_number AS serial_in_force"
    )
    return comparison.withColumn(
        "agrees", F.expr("current_serial IS NOT DISTINCT FROM serial_in_force")
    )


def find_order_mismatches(
    cores: DataFrame, lookups: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """The cores that get another serial number in arrival order, as the live job works, than in event order.

    The second replay carries the result of the first, so the two need not be joined.
    """
    backfill_layout = Layout(carry=("message_id", "event_time", "publish_time"))
    backfill = replay(
        usable_events(cores, lookups),
        backfill_layout,
        replace(rules, order=Clock.EVENT),
    )
    events = unite(
        materialise_for_sampling(
            backfill.withColumnRenamed("serial_number", "backfill_serial")
        ),
        filter_valid_id_and_time(lookups),
    )
    live = replay(
        events,
        Layout(carry=("message_id", "backfill_serial")),
        replace(rules, order=Clock.ARRIVAL),
    )
    comparison = live.select(
        "message_id",
        "id",
        F.col("serial_number").alias("live_serial"),
        "backfill_serial",
    )
    return comparison.filter("live_serial IS DISTINCT FROM backfill_serial")


def compute_prewarm_gain(
    cores: DataFrame, lookups: DataFrame, archive: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Count matched cores per event date after a cold start and after a start pre-warmed from ``archive``.

    Adding a lookup never removes a match, and unmatched cores come first in their state lifetimes, so the
    warm run needs only those cores and the archive.
    """
    layout = Layout(carry=("event_time",), sequence=(), take=())
    cold_unmatched = (
        replay(usable_events(cores, lookups), layout, rules)
        .filter("NOT matched")
        .select("id", "event_time")
    )
    warm_results = replay(
        materialise_for_sampling(unite(cold_unmatched, get_prewarm_lookups(archive))),
        layout,
        rules,
    )
    event_date = utc_date("event_time").alias("event_date")
    unmatched_counts = warm_results.groupBy(event_date).agg(
        F.count("*").alias("cold"), F.count_if(~F.col("matched")).alias("warm")
    )
    totals = drop_null_ids(cores).groupBy(event_date).agg(F.count("*").alias("cores"))
    daily_counts = totals.join(unmatched_counts, "event_date", "left").fillna(0)
    return daily_counts.selectExpr(
        "event_date",
        "cores",
        "cores - cold AS matched_cold",
        "cores - warm AS matched_warm",
    )


def hourly_counts(released: DataFrame) -> DataFrame:
    """Count released cores by flush hour. The input must include ``event_time``."""
    return released.groupBy(period_start("flushed_at", HOUR).alias("hour_start")).agg(
        F.count("*").alias("cores"),
        F.count_if("matched").alias("matched"),
        F.max(micros_between("event_time", "flushed_at")).alias("max_wait_us"),
    )


def compute_match_rates(counts: DataFrame) -> DataFrame:
    """Merge any number of partial ``hourly_counts`` results and add the hourly match rate."""
    return counts.groupBy("hour_start").agg(
        F.sum("cores").alias("cores"),
        F.sum("matched").alias("matched"),
        (F.sum("matched") / F.sum("cores")).alias("match_rate"),
        F.max("max_wait_us").alias("max_wait_us"),
    )
