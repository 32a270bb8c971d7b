"""Queries over lookup records and their version history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.jobs import lookups
from holdover.plans import histories
from holdover.queries.running import run_append_job, run_update_job
from holdover.sinks.versions import VersionedTable
from holdover.sources.tables import Feeds
from holdover.storage import scratch_folder
from holdover.streaming.ordered import ANY_ORDER


def latest_lookup_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce the lookup stream to the latest version per id, ordered by payload time."""
    return run_update_job(
        spark,
        partial(lookups.track_newest, Feeds(spark, folder).stream("lookup_updates")),
        "id",
    ).read()


def upsert_current_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the current lookups table from the archive, then upsert the lookup stream into it."""
    feeds = Feeds(spark, folder)
    job = partial(
        lookups.maintain_current,
        feeds.read("lookup_archive"),
        feeds.stream("lookup_updates"),
    )
    return lookups.read_current_lookups(run_update_job(spark, job, "id"))


def lookup_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Emit a change record for each incoming lookup that changes its id's serial number."""
    updates = Feeds(spark, folder).stream("lookup_updates")
    return run_append_job(
        spark,
        lambda table, work: lookups.ChangeFeed(updates, table.append, work, ANY_ORDER),
    ).read()


def publish_prewarm_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest archived lookups, and return the messages with their original event times and send order."""
    topic = lookups.publish_prewarm(
        Feeds(spark, folder).read("lookup_archive"), scratch_folder(spark).path
    )
    send_order = F.col("message_id").alias("send_order")
    return topic.read().select(
        "id", F.col("payload").cast("string"), "event_time", send_order
    )


def compact_lookup_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the archive to its last 30 days plus the latest lookup per id, which is all that pre-warming loads."""
    return lookups.compact_archive(
        Feeds(spark, folder).read("lookup_archive"), scratch_folder(spark).path
    )


def lookup_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each id's lookup versions and their validity intervals to an SCD Type 2 history table."""
    table = VersionedTable(spark, scratch_folder(spark).path)
    lookups.write_history(Feeds(spark, folder).read("lookup_updates"), table)
    return table.read()


def stale_lookup_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-order lookups that were ignored because a newer version for the same id had already arrived."""
    return histories.find_stale_arrivals(Feeds(spark, folder).read("lookup_updates"))


def conflicting_lookup_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids with different serial numbers at the same payload timestamp, resolved only by the tie-breaker."""
    return histories.find_version_conflicts(Feeds(spark, folder).read("lookup_updates"))


def serial_sharing_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group ids into connected components by shared serial number, to trace swapped or re-registered units."""
    feeds = Feeds(spark, folder)
    return histories.group_ids_by_shared_serial(
        feeds.read("lookup_updates"), feeds.read("lookup_archive")
    )
