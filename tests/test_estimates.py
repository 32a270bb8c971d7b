"""Validate sketches, searches and models against exact results and held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from holdover import Rules
from holdover.functions.times import is_before
from holdover.operators.bloom import build_bloom_filter, probe_bloom_filter
from holdover.plans.forecasts import hourly_load, return_probabilities
from holdover.queries import enrichment, monitoring, sizing, warehouse
from holdover.queries.shared_sql import DAY, MESSAGE_CTES, LATEST_FIRST, TYPED_CTES
from holdover.sources.tables import Feeds
from tests.compare import assert_same_rows, connect_duckdb
from tests.feeds import make_edge_case_tables, write_tables
from tests.model import Event, get_release_states


@pytest.fixture(scope="module", params=["stored", "awkward"])
def folder(request, data_root, tmp_path_factory) -> str:
    if request.param == "stored":
        return str(data_root / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=3)
    )


def run_exact_query(folder: str, select_sql: str) -> list[tuple]:
    return connect_duckdb(folder).sql(f"WITH {TYPED_CTES} {select_sql}").fetchall()


def is_within_rank_tolerance(
    value: int, sorted_values: list[int], quantile: float
) -> bool:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.005 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_active_id_estimates_are_within_five_percent(spark, folder):
    daily_sql = "SELECT event_time::DATE, count(*), list(DISTINCT id) FROM feeds WHERE id IS NOT NULL GROUP BY 1"
    daily_stats = run_exact_query(folder, daily_sql)
    rows_by_date = {
        row.event_date: row
        for row in sizing.approx_active_keys(spark, folder).collect()
    }
    assert len(rows_by_date) == len(daily_stats)
    for date, event_count, ids in daily_stats:
        trailing_ids = {
            id
            for other_date, _, other_ids in daily_stats
            if 0 <= (date - other_date).days < 30
            for id in other_ids
        }
        assert rows_by_date[date].elements == event_count
        assert rows_by_date[date].day_ids == pytest.approx(len(ids), rel=0.05, abs=3)
        assert rows_by_date[date].trailing_ids == pytest.approx(
            len(trailing_ids), rel=0.05, abs=3
        )


def test_heavy_hitters_are_detected_with_counts_within_tolerance(spark, folder):
    counts = dict(
        run_exact_query(
            folder, "SELECT id, count(*) FROM feeds WHERE id IS NOT NULL GROUP BY id"
        )
    )
    total = sum(counts.values())
    rows = monitoring.approx_hot_keys_stream(spark, folder).collect()
    assert {id for id, count in counts.items() if count >= 0.005 * total} <= {
        row.id for row in rows
    }
    for row in rows:
        assert row.total_elements == total and counts[row.id] >= 0.003 * total - 1
        assert abs(row.estimated_elements - counts[row.id]) <= 0.001 * total + 1


def test_wait_percentiles_are_within_rank_tolerance(spark, folder):
    first_lookups_sql = (
        "(SELECT id, min(event_us) AS first_us FROM lookups GROUP BY id)"
    )
    early_cores_sql = (
        f"FROM cores JOIN {first_lookups_sql} USING (id) WHERE event_us < first_us"
    )
    waits = run_exact_query(folder, f"SELECT first_us - event_us {early_cores_sql}")
    sorted_waits = sorted(wait for (wait,) in waits)
    rows = sizing.approx_lookup_wait_quantiles(spark, folder).collect()
    assert sorted(row.percentile for row in rows) == list(sizing.WAIT_PERCENTILES)
    assert all(
        row.waits == len(waits)
        and is_within_rank_tolerance(row.wait_us, sorted_waits, row.percentile / 100)
        for row in rows
    )


def test_delay_percentiles_are_within_rank_tolerance(spark, folder):
    select_sql = "SELECT publish_time::DATE, list_sort(list(epoch_us(publish_time) - epoch_us(event_time)))"
    delays_by_topic_and_date = {
        (topic, date): delays
        for topic in ("core_topic", "lookup_topic")
        for date, delays in run_exact_query(
            folder, f"{select_sql} FROM {topic} GROUP BY 1"
        )
    }
    rows = monitoring.approx_publish_delay_quantiles(spark, folder).collect()
    assert len(rows) == len(delays_by_topic_and_date)
    for row in rows:
        delays = delays_by_topic_and_date[row.source, row.publish_date]
        assert (row.deliveries, row.max_delay_us) == (len(delays), delays[-1])
        assert (
            is_within_rank_tolerance(row.p50_us, delays, 0.5)
            and is_within_rank_tolerance(row.p95_us, delays, 0.95)
            and is_within_rank_tolerance(row.p99_us, delays, 0.99)
        )


def test_key_screen_has_no_false_negatives_and_few_false_positives(spark, folder):
    known_ids = {
        id
        for (id,) in run_exact_query(
            folder, "SELECT id FROM lookups UNION SELECT id FROM archived"
        )
    }
    rows = monitoring.approx_unknown_key_screen(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == run_exact_query(
        folder, "SELECT id, count(*) FROM cores GROUP BY id ORDER BY id"
    )
    assert all(row.maybe_known for row in rows if row.id in known_ids)
    false_positive_flags = [row.maybe_known for row in rows if row.id not in known_ids]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_bloom_filter_is_compact_and_selective(spark):
    bloom_filter = build_bloom_filter(spark.range(100_000), "id")
    positives_df = probe_bloom_filter(
        spark.range(200_000), "id", bloom_filter, "passes"
    ).filter("passes")
    positive_counts = dict(
        positives_df.groupBy(F.col("id") < 100_000).count().collect()
    )
    assert (
        positive_counts[True] == 100_000
        and positive_counts[False] < 300
        and bloom_filter.count() < 100_000 / 25
    )


def test_buffer_search_finds_threshold_length_for_match_target(spark, folder):
    columns = "kind, id, message_id, event_us, publish_us, payload_us, serial_number"
    events = [
        Event(*row) for row in run_exact_query(folder, f"SELECT {columns} FROM used")
    ]

    def count_matches(buffer_seconds: int) -> int:
        return sum(
            len(state.waiting)
            for state in get_release_states(
                events, Rules(buffer_seconds=buffer_seconds)
            )
            if state.newest
        )

    ((buffer_seconds, match_count, target),) = sizing.search_buffer_length(
        spark, folder
    ).collect()
    assert target == -(-(count_matches(1) + 9 * count_matches(3600)) // 10)
    assert match_count == count_matches(buffer_seconds) >= target
    assert buffer_seconds == 1 or count_matches(buffer_seconds - 1) < target


def test_real_time_job_enriches_backlog_with_latest_unexpired_lookups(spark, folder):
    reference_sql = f"""
        WITH {MESSAGE_CTES},
        timed AS (SELECT *, least(event_us, publish_us) AS time FROM valid_messages WHERE source <> 'mixed_messages'),
        gaps AS (
            SELECT *, time - max(event_us) OVER (
                PARTITION BY id ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS gap FROM timed
        ),
        lives AS (SELECT *, count(*) FILTER (gap > 30 * {DAY}) OVER (PARTITION BY id ORDER BY time) AS life FROM gaps),
        newest AS (
            SELECT id, life, first(serial_number ORDER BY {LATEST_FIRST}) AS current_serial
            FROM lives WHERE kind = 'lookup' GROUP BY id, life
        )
        SELECT id, color, can_dance, current_serial, payload_time AS "timestamp"
        FROM lives JOIN newest USING (id, life) WHERE kind = 'core'"""
    result_df = enrichment.enrich_live_real_time(spark, folder).filter(
        "emitted_at <= current_timestamp()"
    )
    assert_same_rows(
        result_df.drop("emitted_at").toArrow(),
        connect_duckdb(folder).sql(reference_sql).to_arrow_table(),
    )


@pytest.mark.parametrize(("scale", "error_share"), [("sf0.01", 0.95), ("sf0.1", 0.6)])
def test_load_forecast_beats_recent_mean_baseline(spark, data_root, scale, error_share):
    folder = str(data_root / scale)
    cutoff = f"TIMESTAMPTZ '{sizing.FORECAST_CUTOFF}'"
    recent_filter = (
        f"event_time >= {cutoff} - INTERVAL 14 DAYS AND event_time < {cutoff}"
    )
    hourly_counts = run_exact_query(
        folder, "SELECT kind, event_us // 3600000000, count(*) FROM feeds GROUP BY ALL"
    )
    counts = {(kind, hour): count for kind, hour, count in hourly_counts}
    rows = (
        sizing.forecast_hourly_load(spark, folder)
        .withColumn("hour", F.unix_seconds("hour_start") / 3600)
        .collect()
    )
    assert all(
        row.actual_elements == counts.get((row.kind, row.hour), 0) for row in rows
    )
    for kind, mean in run_exact_query(
        folder,
        f"SELECT kind, count(*) / 336 FROM feeds WHERE {recent_filter} GROUP BY kind",
    ):
        forecasts = [row for row in rows if row.kind == kind]
        mae = fmean(
            abs(row.actual_elements - row.forecast_elements) for row in forecasts
        )
        assert len(forecasts) == 336 and mae <= error_share * fmean(
            abs(row.actual_elements - mean) for row in forecasts
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_return_probabilities_beat_best_constant_baseline(spark, data_root, scale):
    folder = str(data_root / scale)
    day_offset = f"event_time::DATE - DATE '{sizing.RETURN_CUTOFF.date()}'"
    ground_truth_sql = f"""
        SELECT id, count(*) FILTER ({day_offset} BETWEEN -30 AND -1) AS recent, bool_or({day_offset} BETWEEN 0 AND 29)
        FROM feeds WHERE id IS NOT NULL GROUP BY id HAVING recent > 0 ORDER BY id"""
    rows = sizing.predict_key_return(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == run_exact_query(folder, ground_truth_sql)
    baseline_brier_score = pvariance([int(row.returned) for row in rows])
    assert (
        fmean((row.p_return - row.returned) ** 2 for row in rows)
        <= 0.95 * baseline_brier_score
    )


@pytest.mark.parametrize(
    ("model", "cutoff", "outcome"),
    [
        (hourly_load, sizing.FORECAST_CUTOFF, "actual_elements"),
        (return_probabilities, sizing.RETURN_CUTOFF, "returned"),
    ],
)
def test_models_have_no_data_leakage_past_cutoff(
    spark, data_root, model, cutoff, outcome
):
    feeds = Feeds(spark, str(data_root / "sf0.01")).read_typed()
    pre_cutoff_feeds = [df.filter(is_before("event_time", cutoff)) for df in feeds]
    assert_same_rows(
        *[
            model(*inputs, cutoff).drop(outcome).toArrow()
            for inputs in (pre_cutoff_feeds, feeds)
        ]
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (enrichment.enrich_live_real_time, 0),
        (warehouse.export_enriched_json, 0),
        (monitoring.approx_hot_keys_stream, 0),
        (monitoring.approx_publish_delay_quantiles, 0),
        (monitoring.approx_unknown_key_screen, 0),
        (sizing.approx_active_keys, 0),
        (sizing.approx_lookup_wait_quantiles, 0),
        (sizing.search_buffer_length, 1),
        (sizing.predict_key_return, 0),
        (sizing.forecast_hourly_load, 672),
    ],
)
def test_queries_handle_empty_tables(spark, tmp_path, query, rows):
    assert len(query(spark, write_tables(tmp_path)).collect()) == rows
