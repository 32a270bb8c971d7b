"""Replay historical events with different settings to tune the buffer length and state retention."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdover.functions.columns import exact_sum
from holdover.functions.times import DAY, SECOND, micros_between
from holdover.operators.events import drop_null_ids, unite, usable_events
from holdover.operators.joins import join_key_summary
from holdover.operators.lifetimes import compute_lifetimes, to_spans
from holdover.operators.lookups import get_first_lookup_times
from holdover.operators.ordered import before, so_far
from holdover.operators.replay import replay, replay_buffer_lengths
from holdover.operators.slicing import materialise_for_sampling
from holdover.rules import Layout, Rules
from holdover.storage import materialise

# A core's match status and flush time do not depend on lookup versions or tie-breaking order.
_TIMES_ONLY_LAYOUT = Layout(version="event_time", sequence=(), take=())
_PROBES_PER_PASS = 15


def sweep_buffer_lengths(
    cores: DataFrame, lookups: DataFrame, lengths: Sequence[int], rules: Rules = Rules()
) -> DataFrame:
    """Compute matched and unmatched core counts, flush count and mean wait for each buffer length in seconds."""
    layout = replace(_TIMES_ONLY_LAYOUT, carry=("event_time",))
    released = replay_buffer_lengths(
        usable_events(cores, lookups), layout, rules, lengths
    )
    return (
        _add_placeholder_rows(released, "buffer_seconds", lengths)
        .groupBy("buffer_seconds")
        .agg(
            F.count_if("matched").alias("matched"),
            F.count_if(~F.col("matched")).alias("unmatched"),
            F.count_if("opened_buffer").alias("flushes"),
            (F.avg(micros_between("event_time", "flushed_at")) / SECOND).alias(
                "mean_wait_seconds"
            ),
        )
    )


def sweep_retention_days(
    cores: DataFrame, lookups: DataFrame, days: Sequence[int], rules: Rules = Rules()
) -> DataFrame:
    """Compute matched and unmatched core counts and total days of state across ids for each retention in days.

    Only the shortest retention needs a replay. A longer retention merges some of the resulting lifetimes,
    each of which either inherits a lookup that matches all its cores or behaves exactly as before.
    """
    rules = replace(rules, retention_seconds=min(days) * DAY // SECOND)
    lifetimes = _materialise_lifetimes(cores, lookups, rules)
    early_cores = replay(
        materialise_for_sampling(_get_cold_start_events(cores, lifetimes)),
        replace(_TIMES_ONLY_LAYOUT, carry=("session_no",)),
        rules,
    )
    early_unmatched_counts = (
        early_cores.filter("NOT matched")
        .groupBy("id", "session_no")
        .agg(F.count("*").alias("too_early"))
    )

    id_window = Window.partitionBy("id").orderBy("session_no")
    since_lookup_window = so_far(
        Window.partitionBy("id", "lookups_before").orderBy("session_no")
    )
    lifetimes_with_gaps = lifetimes.join(
        early_unmatched_counts, ["id", "session_no"], "left"
    ).withColumns(
        {
            "gap": micros_between(
                F.lag("last_event_time").over(id_window), "first_event_time"
            ),
            "lookups_before": F.sum("lookups").over(before(id_window)),
        }
    )
    retention = F.col("retention_days") * F.lit(DAY)
    inherits_lookup = (F.col("lookups_before") > 0) & (
        F.col("longest_gap") <= retention
    )
    unmatched = (
        F.when(inherits_lookup, 0)
        .when(F.col("lookups") == 0, F.col("cores"))
        .otherwise(F.col("too_early"))
    )
    state_duration = micros_between("first_event_time", "last_event_time") + F.least(
        "gap", retention
    )
    scenarios = lifetimes_with_gaps.withColumn(
        "longest_gap", F.max("gap").over(since_lookup_window)
    ).withColumn("retention_days", F.explode(F.lit(sorted(set(days)))))
    totals = (
        _add_placeholder_rows(scenarios, "retention_days", days)
        .groupBy("retention_days")
        .agg(
            F.sum("cores").alias("cores"),
            F.sum(unmatched).alias("unmatched"),
            exact_sum(state_duration).alias("held"),
        )
    )
    return totals.fillna(0).selectExpr(
        "retention_days",
        "cores - unmatched AS matched",
        "unmatched",
        f"double(held) / {DAY} AS state_days",
    )


def find_sufficient_buffer(
    cores: DataFrame,
    lookups: DataFrame,
    max_seconds: int = 3600,
    percent: int = 90,
    rules: Rules = Rules(),
) -> DataFrame:
    """Find a buffer length that just reaches ``percent`` of the match gain from one second to ``max_seconds``.

    The match count is not necessarily monotonic in the length. The search keeps a lower bound that misses
    the target and an upper bound that reaches it, and narrows the interval until they are adjacent.
    """
    lifetimes = _materialise_lifetimes(cores, lookups, rules)
    cold_starts = materialise(_get_cold_start_events(cores, lifetimes))
    matchable_count = (
        lifetimes.filter("lookups > 0").agg(F.sum("cores")).first()[0] or 0
    )

    def probe_match_counts(low: int, high: int) -> dict[int, int]:
        lengths = [
            low + (high - low) * step // (_PROBES_PER_PASS + 1)
            for step in range(_PROBES_PER_PASS + 2)
        ]
        released = replay_buffer_lengths(
            cold_starts, _TIMES_ONLY_LAYOUT, rules, lengths
        )
        unmatched_counts = dict(
            released.filter("NOT matched").groupBy("buffer_seconds").count().collect()
        )
        return {
            length: matchable_count - unmatched_counts.get(length, 0)
            for length in lengths
        }

    match_counts = probe_match_counts(1, max_seconds)
    target = (
        (100 - percent) * match_counts[1] + percent * match_counts[max_seconds] + 99
    ) // 100
    while True:
        upper_bound = min(
            length for length, count in match_counts.items() if count >= target
        )
        lower_bound = max(
            (length for length in match_counts if length < upper_bound), default=0
        )
        if lower_bound == upper_bound - 1:
            break
        match_counts = probe_match_counts(lower_bound, upper_bound)
    return cores.sparkSession.range(1).select(
        F.lit(upper_bound).alias("buffer_seconds"),
        F.lit(match_counts[upper_bound]).cast("bigint").alias("matched_cores"),
        F.lit(target).cast("bigint").alias("target_cores"),
    )


def compute_wait_quantiles(
    cores: DataFrame, lookups: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the time by which cores precede their id's first lookup, within 0.05% rank error."""
    early_cores = join_key_summary(
        drop_null_ids(cores), get_first_lookup_times(lookups), "id"
    ).filter("event_time < first_lookup_time")
    wait = micros_between("event_time", "first_lookup_time")
    estimates = F.percentile_approx(
        wait, [percentile / 100 for percentile in percentiles], accuracy=2000
    )
    summary = early_cores.agg(
        F.count("*").alias("waits"), estimates.alias("wait_us")
    ).filter("waits > 0")
    quantiles = summary.select(
        "waits",
        F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "wait_us")),
    )
    return quantiles.select("percentile", "waits", "wait_us")


def _materialise_lifetimes(
    cores: DataFrame, lookups: DataFrame, rules: Rules
) -> DataFrame:
    return materialise(
        compute_lifetimes(to_spans(usable_events(cores, lookups)), rules).drop(
            "newest_lookup", "expires_at"
        )
    )


def _get_cold_start_events(cores: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Return the cores that precede their lifetime's first lookup, along with those lookups.

    Buffering affects the match status of only these cores. Cores from the first lookup onward always
    match, and cores in a lifetime without lookups never do.
    """
    cold_lifetimes = lifetimes.filter("first_event_time < first_lookup_time")
    early_cores = join_key_summary(cores, cold_lifetimes, "id").filter(
        "first_event_time <= event_time AND event_time < first_lookup_time"
    )
    first_lookups = cold_lifetimes.select(
        "id", "session_no", F.col("first_lookup_time").alias("event_time")
    )
    return unite(early_cores.select("id", "session_no", "event_time"), first_lookups)


def _add_placeholder_rows(
    df: DataFrame, column: str, values: Sequence[int]
) -> DataFrame:
    """Add an otherwise null row for each value, so that it appears in the aggregate even if the input is empty."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)
