"""Streaming enrichment queries, covering different time semantics and restart scenarios."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.jobs import deployments, enrichment
from holdover.jobs.lookups import write_current_lookups
from holdover.operators.events import unite, usable_events
from holdover.queries.running import run_append_job
from holdover.rules import CORE, KIND, Clock, Layout, Rules
from holdover.sinks.tables import AppendTable
from holdover.sinks.versions import VersionedTable
from holdover.sources.tables import Feeds
from holdover.storage import scratch_folder
from holdover.streaming.enrichment import EnrichmentStream
from holdover.streaming.ordered import ANY_ORDER

START = datetime(2025, 3, 1, tzinfo=UTC)
CUTOVER = datetime(2025, 5, 1, tzinfo=UTC)

_MESSAGE_IDS = Layout(carry=("message_id",))


def enrich_mixed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich core events with lookups from the same mixed JSON stream, in event-time order."""
    messages = Feeds(spark, folder).stream("mixed_messages")
    return run_append_job(
        spark, lambda table, work: enrichment.enrich_mixed(messages, work, table.append)
    ).read()


def enrich_two_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the core topic from the lookup topic in arrival order, with the settings of the production job."""
    return run_append_job(
        spark, partial(enrichment.enrich_topics, *Feeds(spark, folder).stream_topics())
    ).read()


def enrich_prewarmed_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the core topic in event-time order, pre-warmed with the latest archived lookups so early events match."""
    feeds = Feeds(spark, folder)
    options = {"archive": feeds.read("lookup_archive"), "rules": Rules()}
    return run_append_job(
        spark, partial(enrichment.enrich_topics, *feeds.stream_topics(), **options)
    ).read()


def prewarm_from_current_lookups(
    spark: SparkSession, folder: str, start: datetime = START
) -> DataFrame:
    """Pre-warm state from the current lookups table, resetting timers so that ids with old lookups still match."""
    feeds = Feeds(spark, folder)
    current = VersionedTable(spark, scratch_folder(spark).path, ["id"])
    write_current_lookups(feeds.read("lookup_archive"), current)
    job = partial(
        enrichment.enrich_from_current_lookups, current, start, *feeds.stream_typed()
    )
    enriched = run_append_job(spark, job).read()
    return enriched.selectExpr(
        "message_id", "id", "serial_number AS current_serial", "lookup_event_time"
    )


def enrich_on_both_clocks(
    spark: SparkSession, folder: str, instalments: int = 3
) -> DataFrame:
    """Replay the pre-warmed live job: buffers flush on publish time, and state expires on the event-time watermark."""
    feeds = Feeds(spark, folder)
    scratch = scratch_folder(spark)
    table = AppendTable(spark, scratch / "output")
    inputs = (feeds.read("lookup_archive"), *feeds.stream_topics())
    job = enrichment.enrich_topics_with_two_clocks(
        *inputs, scratch / "work", table.append, arrivals=ANY_ORDER
    )
    job.finish(instalments)
    unmatched = enrichment.unmatched_cores_table(spark, scratch / "work").read()
    cores = table.read().unionByName(unmatched, allowMissingColumns=True)
    return cores.select(
        "message_id",
        "id",
        "color",
        "can_dance",
        "current_serial",
        "timestamp",
        "watermark",
    )


def enrich_with_bounded_wait(
    spark: SparkSession, folder: str, instalments: int = 3
) -> DataFrame:
    """Enrich in event-time order, processing rows more than a minute late at the current watermark."""
    scratch = scratch_folder(spark)
    table = AppendTable(spark, scratch / "output")
    feeds = Feeds(spark, folder).stream_typed()
    enrichment.enrich_after_bounded_wait(*feeds, table, scratch / "work").finish(
        instalments
    )
    return _select_serials(table.read(), "taken_at", "flushed_at")


def enrich_live_real_time(
    spark: SparkSession, folder: str, buffer_seconds: int = 2
) -> DataFrame:
    """Enrich the core topic using processing-time timers, and add ``emitted_at`` to each row.

    Stored messages arrive all at once as a backlog. Each core event is buffered for ``buffer_seconds`` from arrival,
    then joined to the latest lookup, unless an inactivity gap of a full retention period separates them.
    """
    rules = Rules(buffer_seconds, buffer_from=Clock.ARRIVAL)
    job = partial(
        enrichment.enrich_topics_in_real_time,
        *Feeds(spark, folder).stream_topics(),
        rules=rules,
    )
    return run_append_job(spark, job).read()


def enrich_on_arrival_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Start each buffer's timer when its first row arrives, so late core events also get the full buffer duration."""
    rules = Rules(order=Clock.ARRIVAL, buffer_from=Clock.ARRIVAL)
    return _select_serials(
        _run_enrichment_stream(
            usable_events(*Feeds(spark, folder).stream_typed()), _MESSAGE_IDS, rules
        )
    )


def enrich_within_lateness_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich only rows at most ten minutes late, and label each core event ``late``, ``matched`` or ``unmatched``."""
    scratch = scratch_folder(spark)
    table = AppendTable(spark, scratch / "output")
    late_table = AppendTable(spark, scratch / "late")
    feeds = Feeds(spark, folder).stream_typed()
    enrichment.enrich_on_time(*feeds, table, late_table, scratch / "work").finish()
    on_time = table.read().withColumn(
        "status", F.when(F.col("matched"), "matched").otherwise("unmatched")
    )
    late_cores = (
        late_table.read()
        .filter(F.col(KIND) == CORE)
        .withColumn("status", F.lit("late"))
    )
    return _select_serials(on_time, "status").unionByName(
        _select_serials(late_cores, "status")
    )


def enrich_stream_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the core stream from the archive only, as a fallback for lookup stream outages."""
    feeds = Feeds(spark, folder)
    job = partial(
        enrichment.enrich_from_archive,
        feeds.stream("core_events"),
        feeds.read("lookup_archive"),
    )
    return run_append_job(spark, job).read()


def enrich_clicks_with_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich clicks with each user's latest purchase, using a one-day buffer and three-day state retention."""
    events = Feeds(spark, folder).stream("events").dropna(subset=["user_id", "ts"])
    clicks = events.filter(F.col("event_type") == "click")
    purchases = events.filter(F.col("event_type") == "purchase").withColumn(
        "purchase_event_id", F.col("event_id")
    )
    layout = Layout(
        key="user_id",
        event_time="ts",
        version="ts",
        sequence=("event_id",),
        carry=("event_id", "value"),
        take=("purchase_event_id",),
    )
    enriched = _run_enrichment_stream(
        unite(clicks, purchases),
        layout,
        Rules(buffer_seconds=86_400, retention_seconds=259_200),
    )
    return enriched.filter("matched").select(
        "event_id", "user_id", "value", "purchase_event_id"
    )


def enrich_resume_after_stop(
    spark: SparkSession, folder: str, stop_at: datetime = CUTOVER
) -> DataFrame:
    """Stop the job in arrival order with cores still waiting, and resume it. Each core is written once."""
    scratch = scratch_folder(spark)
    table = AppendTable(spark, scratch / "output")
    events = usable_events(*Feeds(spark, folder).read_typed())
    deployments.simulate_restart(
        events, stop_at, table, scratch / "work", _MESSAGE_IDS, enrichment.ARRIVAL_ORDER
    )
    return _select_serials(table.read())


def enrich_across_redeploy(
    spark: SparkSession, folder: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Redeploy without migrating state: drain the old job and pre-warm the new one."""
    feeds = Feeds(spark, folder)
    inputs = usable_events(*feeds.stream_typed()), feeds.read("lookup_updates")
    job = partial(deployments.redeploy, *inputs, cutover, layout=_MESSAGE_IDS)
    return _select_serials(run_append_job(spark, job).read(), "deployment")


def backfill_then_stream(
    spark: SparkSession, folder: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Backfill in batch up to ``cutover``, then start streaming from the backfill's full state."""
    feeds = Feeds(spark, folder)
    inputs = usable_events(*feeds.read_typed()), usable_events(*feeds.stream_typed())
    job = partial(
        deployments.stream_after_backfill, *inputs, cutover, layout=_MESSAGE_IDS
    )
    return _select_serials(run_append_job(spark, job).read(), "stage")


def _run_enrichment_stream(
    events: DataFrame, layout: Layout, rules: Rules
) -> DataFrame:
    def build_job(table: AppendTable, work_folder: str) -> EnrichmentStream:
        return EnrichmentStream(events, table.append, work_folder, layout, rules)

    return run_append_job(events.sparkSession, build_job).read()


def _select_serials(enriched: DataFrame, *extra_columns: str) -> DataFrame:
    return enriched.select(
        "message_id",
        "id",
        *extra_columns,
        F.col("serial_number").alias("current_serial"),
    )
