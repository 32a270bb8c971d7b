"""Reports on hot keys, active ids and ids that can never be enriched. Redeliveries are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdover.functions.times import MINUTE, period_start, utc_date
from holdover.operators.bloom import probe_bloom_filter
from holdover.operators.events import drop_null_ids, unite, with_payload_ts
from holdover.rules import CORE, KIND, LOOKUP
from holdover.storage import materialise

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def count_by_kind(cores: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each id's core count, lookup count and last event time. Supports batch and streaming input."""
    return (
        drop_null_ids(unite(cores, lookups))
        .groupBy("id")
        .agg(
            F.count_if(F.col(KIND) == CORE).alias("cores"),
            F.count_if(F.col(KIND) == LOOKUP).alias("lookups"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def find_busiest_ids(
    cores: DataFrame, lookups: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` ids by row count, with their share of the traffic and their peak clock minute."""
    events = drop_null_ids(unite(cores, lookups))
    sort_order = [F.desc("elements"), F.asc("id")]
    counts = materialise(count_by_kind(cores, lookups)).withColumn(
        "elements", F.col("cores") + F.col("lookups")
    )
    top_ids = (
        counts.orderBy(*sort_order)
        .limit(top_n)
        .withColumn("position", F.row_number().over(Window.orderBy(*sort_order)))
    )

    group_cols = ["position", "id", "elements", "cores", "lookups"]
    minute = period_start("event_time", MINUTE).alias("minute")
    minute_counts = (
        events.join(F.broadcast(top_ids), "id").groupBy(*group_cols, minute).count()
    )
    peaks = minute_counts.groupBy(*group_cols).agg(
        F.min_by("minute", F.struct(-F.col("count"), "minute")).alias("peak_minute"),
        F.max("count").alias("peak_elements"),
    )
    share = F.col("elements") / counts.select(F.sum("elements")).scalar()
    return peaks.select(
        *group_cols, share.alias("share"), "peak_minute", "peak_elements"
    )


def estimate_active_ids(
    cores: DataFrame, lookups: DataFrame, trailing_days: int = 30
) -> DataFrame:
    """Estimate daily and trailing-window distinct id counts for each event date that has rows.

    The input is scanned once to build one HyperLogLog sketch per date. Trailing counts merge those sketches.
    """
    daily_sketches = (
        drop_null_ids(unite(cores, lookups))
        .groupBy(utc_date("event_time").alias("date"))
        .agg(
            F.count("*").alias("elements"),
            F.hll_sketch_agg("id", _SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(F.date_add("date", "age").alias("event_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("elements"))).alias("elements"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_ids"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trailing_ids"),
        )
        .filter(F.isnotnull("elements"))
    )


def find_ids_without_lookup(
    cores: DataFrame, lookups: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return ids that have cores but no usable lookup, with their count of rejected lookups."""
    is_core = F.col(KIND) == CORE
    core_time = F.when(is_core, F.col("event_time"))
    all_lookups = with_payload_ts(
        lookups.unionByName(archive, allowMissingColumns=True)
    )
    per_id = (
        drop_null_ids(unite(cores, all_lookups))
        .groupBy("id")
        .agg(
            F.count_if(is_core).alias("cores"),
            F.min(core_time).alias("first_event_time"),
            F.max(core_time).alias("last_event_time"),
            F.count_if(~is_core).alias("rejected_lookups"),
            F.count("payload_ts").alias("usable_lookups"),
        )
    )
    return per_id.filter("cores > 0 AND usable_lookups = 0").drop("usable_lookups")


def screen_core_ids(cores: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count cores per id and flag the ids that ``bloom_filter`` might contain."""
    return probe_bloom_filter(
        drop_null_ids(cores).groupBy("id").agg(F.count("*").alias("cores")),
        "id",
        bloom_filter,
        "maybe_known",
    )
