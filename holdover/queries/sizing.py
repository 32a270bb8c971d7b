"""Queries for tuning the job's configuration and planning its capacity."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from holdover.jobs.warehouse import export_snapshots
from holdover.plans import forecasts, keys, lateness, outcomes, state, tuning
from holdover.sources.tables import Feeds
from holdover.storage import scratch_folder

BUFFER_SECONDS = (5, 30, 120, 600, 3600)
RETENTION_DAYS = (1, 7, 30, 90)
ALLOWED_LATENESS_SECONDS = (0, 30, 600, 3600, 86_400, 604_800)
WAIT_PERCENTILES = (10, 25, 50, 75, 90, 99)

RETURN_CUTOFF = datetime(2025, 6, 1, tzinfo=UTC)
FORECAST_CUTOFF = datetime(2025, 6, 17, tzinfo=UTC)


def buffer_length_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Replay history with several buffer lengths to compare match counts against latency."""
    return tuning.sweep_buffer_lengths(
        *Feeds(spark, folder).read_typed(), BUFFER_SECONDS
    )


def search_buffer_length(spark: SparkSession, folder: str) -> DataFrame:
    """Find a buffer length that just reaches 90% of the additional matches gained by a one-hour buffer."""
    return tuning.find_sufficient_buffer(*Feeds(spark, folder).read_typed())


def approx_lookup_wait_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate wait-time quantiles for core events that precede their id's first lookup."""
    return tuning.compute_wait_quantiles(
        *Feeds(spark, folder).read_typed(), WAIT_PERCENTILES
    )


def retention_length_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Replay history with several retention periods to compare match counts against state size."""
    return tuning.sweep_retention_days(
        *Feeds(spark, folder).read_typed(), RETENTION_DAYS
    )


def allowed_lateness_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages dropped and the ids affected at each allowed-lateness threshold."""
    return lateness.sweep_allowed_lateness(
        *Feeds(spark, folder).read_typed(), ALLOWED_LATENESS_SECONDS
    )


def prewarm_gain_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily counts of matched core events after a cold start and a pre-warmed start."""
    feeds = Feeds(spark, folder)
    return outcomes.compute_prewarm_gain(
        *feeds.read_typed(), feeds.read("lookup_archive")
    )


def key_idle_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each id's activity on gaps of over 30 days, giving one session per state lifetime."""
    return state.compute_idle_sessions(*Feeds(spark, folder).read_typed())


def state_size_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ids and lookup versions held in state at each midnight."""
    return state.compute_daily_state_size(*Feeds(spark, folder).read_typed())


def peak_waiting_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily peak number of buffered core events, the short-lived part of the state."""
    return state.compute_peak_waiting_cores(*Feeds(spark, folder).read_typed())


def export_state_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Write each id's state at the start of every month to a table partitioned by ``snapshot_time``."""
    return export_snapshots(
        *Feeds(spark, folder).read_typed(), scratch_folder(spark).path
    )


def approx_active_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct active ids per day and over a trailing 30-day window."""
    return keys.estimate_active_ids(*Feeds(spark, folder).read_typed())


def predict_key_return(
    spark: SparkSession, folder: str, cutoff: datetime = RETURN_CUTOFF
) -> DataFrame:
    """Return each recently active id's probability of reappearing within retention, and the actual outcome."""
    return forecasts.return_probabilities(*Feeds(spark, folder).read_typed(), cutoff)


def forecast_hourly_load(
    spark: SparkSession, folder: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return a two-week forecast of hourly core event and lookup counts, alongside the actuals."""
    return forecasts.hourly_load(*Feeds(spark, folder).read_typed(), cutoff)
