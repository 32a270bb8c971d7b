"""Batch enrichment queries and their derived tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.functions.times import EPOCH, month_number, month_start, utc_date
from holdover.jobs import warehouse
from holdover.jobs.restatement import ENRICHED_KEYS, restate
from holdover.operators.events import unite, usable_events
from holdover.operators.replay import replay
from holdover.plans import outcomes
from holdover.rules import FULL_CORE_LAYOUT
from holdover.sinks.tables import AppendTable
from holdover.sinks.versions import VersionedTable
from holdover.sources.tables import Feeds
from holdover.storage import scratch_folder


def enrich_backfill_table(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill date-partitioned tables by replaying the typed feeds under the streaming rules."""
    return warehouse.backfill(
        *Feeds(spark, folder).read_typed(), scratch_folder(spark).path
    )


def enrich_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich stored core events with the latest lookup for their id, ignoring timers."""
    return outcomes.with_latest_serial(*Feeds(spark, folder).read_typed())


def export_enriched_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export core events with their id's latest serial number as JSON Lines for a warehouse load."""
    exported_df = warehouse.export_json(
        enrich_latest_snapshot(spark, folder), scratch_folder(spark).path
    )
    return exported_df.select("message_id", "id", "current_serial", "row_json")


def recover_unmatched_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the core events dropped as unmatched, each with the next lookup for its id, if any."""
    cores, lookups = Feeds(spark, folder).read_typed()
    unmatched_df = (
        replay(usable_events(cores, lookups), FULL_CORE_LAYOUT)
        .filter("NOT matched")
        .drop("serial_number", "matched")
    )
    scratch = scratch_folder(spark)
    retry_table = VersionedTable(spark, scratch / "retry")
    recovered_df = warehouse.recover_cores(
        unmatched_df, lookups, scratch / "enriched", retry_table
    )
    combined_df = recovered_df.unionByName(retry_table.read(), allowMissingColumns=True)
    return combined_df.select(
        "message_id", "id", "flushed_at", "current_serial", "recovered_at"
    )


def refresh_enriched_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write core events with archived serial numbers, then merge newer lookups into that table."""
    feeds = Feeds(spark, folder)
    table = VersionedTable(spark, scratch_folder(spark).path)
    warehouse.write_enriched(
        feeds.read("core_events"), feeds.read("lookup_archive"), table
    )
    warehouse.refresh_serials(table, feeds.read("lookup_updates"))
    return warehouse.read_enriched(table)


def restate_after_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Update the enriched table once per arrival month and return the core events changed by each run."""
    (cores, lookups), scratch = Feeds(spark, folder).read_typed(), scratch_folder(spark)
    table = VersionedTable(spark, scratch / "enriched", ENRICHED_KEYS)
    changelog = AppendTable(spark, scratch / "changes")
    month_end = F.unix_micros(month_start(month_number("publish_time") + 1))
    for (end_micros,) in sorted(
        unite(cores, lookups).select(month_end).distinct().collect()
    ) or [(0,)]:
        restate(
            cores, lookups, table, changelog, EPOCH + timedelta(microseconds=end_micros)
        )
    run_month = F.add_months(utc_date("period_end"), -1).alias("run_month")
    return changelog.read().select(
        run_month, "message_id", "id", "change", "flushed_at", "current_serial"
    )


def daily_color_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate enriched core events by day and color, with daily totals."""
    return outcomes.summarise_by_color(*Feeds(spark, folder).read_typed())
