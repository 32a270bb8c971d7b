"""Monitoring queries for the input feeds and the streaming job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdover.jobs import monitoring
from holdover.jobs.lookups import write_id_bloom_filter
from holdover.operators.messages import label_and_union_topics
from holdover.plans import keys, lateness, outcomes
from holdover.queries.running import run_append_job, run_update_job
from holdover.sinks.tables import AppendTable
from holdover.sinks.versions import VersionedTable
from holdover.sources.tables import Feeds
from holdover.storage import scratch_folder
from holdover.streaming.ordered import ANY_ORDER


def alert_unmatched_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each buffer that is flushed without a matching lookup."""
    scratch = scratch_folder(spark)
    alerts = AppendTable(spark, scratch / "alerts")
    dropped = AppendTable(spark, scratch / "dropped")
    feeds = Feeds(spark, folder).stream_typed()
    monitoring.alert_unmatched(
        *feeds, alerts, dropped, scratch / "work", watermark=ANY_ORDER
    ).finish()
    return alerts.read()


def hourly_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of emitted core events, the lookup match rate and the maximum wait time per hour."""
    job = partial(
        monitoring.count_releases,
        *Feeds(spark, folder).stream_typed(),
        watermark=ANY_ORDER,
    )
    return outcomes.compute_match_rates(run_append_job(spark, job).read())


def expired_key_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Emit a notice for each id whose state is evicted after 30 days of inactivity."""
    job = partial(
        monitoring.ExpiryNotices,
        *Feeds(spark, folder).stream_typed(),
        watermark=ANY_ORDER,
    )
    return run_append_job(spark, lambda table, work: job(table.append, work)).read()


def counts_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts of core events and lookups per id, and return the final totals."""
    return run_update_job(
        spark,
        partial(monitoring.count_kinds, *Feeds(spark, folder).stream_typed()),
        "id",
    ).read()


def approx_hot_keys_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent ids in the streams with a fixed-size heavy-hitters sketch."""
    return run_update_job(
        spark,
        partial(monitoring.track_heavy_hitters, *Feeds(spark, folder).stream_typed()),
    ).read()


def approx_publish_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Track approximate publish delay percentiles per topic and day over the stream."""
    job = partial(
        monitoring.track_delays,
        label_and_union_topics(*Feeds(spark, folder).stream_topics()),
    )
    return run_update_job(spark, job, "source", "publish_date").read()


def approx_unknown_key_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Check the ids of core events against a persisted Bloom filter of ids that have a valid lookup."""
    feeds = Feeds(spark, folder)
    known_ids = VersionedTable(spark, scratch_folder(spark).path)
    write_id_bloom_filter(
        feeds.read("lookup_updates"), feeds.read("lookup_archive"), known_ids
    )
    return keys.screen_core_ids(feeds.read("core_events"), known_ids.read())


def hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 ids by row count, with their traffic share and peak minute."""
    return keys.find_busiest_ids(*Feeds(spark, folder).read_typed())


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Find messages that arrived more than one buffer duration behind the maximum event time seen so far."""
    return lateness.find_late_messages(*Feeds(spark, folder).read_typed())


def premature_expiries(spark: SparkSession, folder: str) -> DataFrame:
    """Find late messages that move an active id's expiry earlier, causing the live job to evict its state."""
    return lateness.find_premature_expiries(*Feeds(spark, folder).read_typed())


def clock_skew_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the clock skew between payload time and event time per id. Payload time determines the latest lookup."""
    return lateness.compute_clock_skew(*Feeds(spark, folder).read_typed())


def lookup_feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the lookup feed during which core events continued to arrive."""
    return lateness.find_feed_outages(*Feeds(spark, folder).read_typed())
