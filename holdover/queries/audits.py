"""Audit queries that explain how the enrichment processed each core."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdover.plans import histories, keys, outcomes
from holdover.sources.tables import Feeds


def core_history(spark: SparkSession, folder: str) -> DataFrame:
    """Number each id's cores by payload time, with the gap to the previous core."""
    return histories.build_core_history(Feeds(spark, folder).read("core_events"))


def key_event_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each id's timeline of cores and lookups, with the serial number known as of each event."""
    return histories.event_timeline(*Feeds(spark, folder).read_typed())


def buffer_flush_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buffer flush with its open and flush times, its cores and their assigned serial number."""
    return outcomes.build_flush_log(*Feeds(spark, folder).read_typed())


def audit_serial_at_core_time(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each core was assigned the serial number in effect at its payload time."""
    return outcomes.audit_serials(*Feeds(spark, folder).read_typed())


def lookup_version_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cores enriched by each lookup, to assess the impact of an incorrect version."""
    return outcomes.count_version_usage(*Feeds(spark, folder).read_typed())


def unmatched_core_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count dropped cores by day and cause: an expired, late or missing lookup."""
    return outcomes.count_unmatched_by_cause(*Feeds(spark, folder).read_typed())


def cores_without_any_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return ids that have cores but no usable lookup in the feed or archive. No setting can make these match."""
    feeds = Feeds(spark, folder)
    return keys.find_ids_without_lookup(
        *feeds.read_typed(), feeds.read("lookup_archive")
    )


def reconcile_live_with_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return cores whose live and backfill results differ because rows arrived out of order."""
    return outcomes.find_order_mismatches(*Feeds(spark, folder).read_typed())
