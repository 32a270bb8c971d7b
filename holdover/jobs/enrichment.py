"""Streaming enrichment jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.functions.times import SECOND, micros_between, to_epoch_micros
from holdover.jobs.ingest import quarantine_sink
from holdover.operators.events import drop_null_ids, usable_events
from holdover.operators.joins import join_key_summary
from holdover.operators.lookups import get_prewarm_lookups
from holdover.operators.messages import (
    label_mixed_source,
    label_and_union_topics,
    is_rejected,
    rejected,
    validate,
)
from holdover.rules import FULL_CORE_LAYOUT, Clock, Layout, Rules
from holdover.sinks.delivery import (
    Sink,
    console,
    fail_on_rows,
    tee,
    through,
    with_warning,
)
from holdover.sinks.tables import AppendTable
from holdover.sinks.versions import VersionedTable
from holdover.sources.schemas import ARCHIVE_SCHEMA, require_schema
from holdover.storage import scratch_folder
from holdover.streaming.arrivals import BoundedWaitStream, TwoClockStream
from holdover.streaming.enrichment import EnrichmentStream
from holdover.streaming.job import StreamJob
from holdover.streaming.ordered import SideOutput, Watermark
from holdover.streaming.real_time import RealTimeEnrichment, with_watermark

ARRIVAL_ORDER = Rules(order=Clock.ARRIVAL)
# A broker timestamps messages in order, so a few seconds of delay covers the time skew between partitions.
LIVE_TOPICS = Watermark(delay_seconds=5, idle_seconds=30, wall_clock=True)

_MESSAGES = Layout(carry=("message_id", "color", "can_dance", "timestamp"))


def enrich_mixed(
    messages: DataFrame,
    work_folder: str,
    sink: Sink = console,
    *,
    strict: bool = False,
    rules: Rules = Rules(),
    watermark: Watermark = Watermark(follow_slowest=False),
) -> EnrichmentStream:
    """Enrich the cores in a mixed stream of JSON messages with the lookups from the same stream.

    Messages that match neither schema are dropped silently. Invalid messages go to the ``quarantine`` table in the
    work folder, and cores emitted without a lookup go to ``unmatched``; both log a warning.

    Args:
        sink: Receives ``id``, ``color``, ``can_dance``, ``current_serial`` and ``timestamp`` for each enriched
            core. Defaults to the console.
        strict: Fail on the first invalid message instead of quarantining it.
    """
    return _build_enrichment_stream(
        validate(label_mixed_source(messages)),
        sink,
        work_folder,
        _MESSAGES,
        rules,
        watermark,
        strict,
    )


def enrich_topics(
    core_messages: DataFrame,
    lookup_messages: DataFrame,
    table: AppendTable,
    work_folder: str,
    *,
    archive: DataFrame | None = None,
    strict: bool = False,
    rules: Rules = ARRIVAL_ORDER,
    watermark: Watermark = Watermark(),
) -> EnrichmentStream:
    """Enrich a core topic from a lookup topic and append to ``table``. Otherwise behaves like ``enrich_mixed``.

    Args:
        archive: Historical lookups. A new job is pre-warmed with the latest one per id, at its original event time.
    """
    validated = validate(label_and_union_topics(core_messages, lookup_messages))
    if archive is None:
        return _build_enrichment_stream(
            validated, table.append, work_folder, _MESSAGES, rules, watermark, strict
        )

    # Use is_live as the final tiebreaker: the archived lookup is processed first, so the live one overrides it.
    layout = replace(_MESSAGES, sequence=("message_id", "is_live"))
    live_events = validated.withColumn("is_live", F.lit(True))
    prewarm_lookups = get_prewarm_lookups(
        require_schema(archive, ARCHIVE_SCHEMA, "archive")
    ).withColumn("is_live", F.lit(False))
    return _build_enrichment_stream(
        live_events, table.append, work_folder, layout, rules, watermark, strict
    ).prewarm(prewarm_lookups)


def enrich_topics_with_two_clocks(
    archive: DataFrame | None,
    core_messages: DataFrame,
    lookup_messages: DataFrame,
    work_folder: str,
    sink: Sink = console,
    *,
    strict: bool = False,
    rules: Rules = Rules(),
    arrivals: Watermark = LIVE_TOPICS,
) -> TwoClockStream:
    """Enrich a core topic, firing buffer timers on publish time and expiring ids by event time.

    A new job is pre-warmed with each id's latest lookup in ``archive``, at its original event time. ``sink`` also
    receives each core's ``message_id`` and ``watermark``. Otherwise behaves like ``enrich_mixed``.

    Args:
        arrivals: The publish-time watermark. By default, it falls back to the wall clock while both topics are idle.
    """
    validated = validate(label_and_union_topics(core_messages, lookup_messages))
    output_sink = _matched_sink_with_warnings(
        validated.sparkSession, sink, work_folder, "message_id", "watermark"
    )
    rejected_output = _route_rejected_messages(validated, work_folder, strict)
    job = TwoClockStream(
        validated, output_sink, work_folder, _MESSAGES, rules, arrivals, rejected_output
    )
    return (
        job
        if archive is None
        else job.prewarm(
            get_prewarm_lookups(require_schema(archive, ARCHIVE_SCHEMA, "archive"))
        )
    )


def enrich_topics_in_real_time(
    core_messages: DataFrame,
    lookup_messages: DataFrame,
    table: AppendTable,
    work_folder: str,
    *,
    archive: DataFrame | None = None,
    strict: bool = False,
    rules: Rules = Rules(),
    watermark_seconds: int = 60,
) -> RealTimeEnrichment:
    """Enrich a core topic using Spark's processing-time timers. Rows in ``table`` include an ``emitted_at`` timestamp.

    Ids expire by the event-time watermark of the slower topic. Otherwise behaves like ``enrich_topics``.
    """
    topics = [
        with_watermark(topic, _MESSAGES, watermark_seconds)
        for topic in (core_messages, lookup_messages)
    ]
    validated = validate(label_and_union_topics(*topics))
    return RealTimeEnrichment(
        validated,
        _matched_sink_with_warnings(
            validated.sparkSession, table.append, work_folder, "emitted_at"
        ),
        work_folder,
        _MESSAGES,
        rules,
        known=(
            None
            if archive is None
            else get_prewarm_lookups(require_schema(archive, ARCHIVE_SCHEMA, "archive"))
        ),
        diversion=_route_rejected_messages(validated, work_folder, strict),
        watermark_seconds=None,
    )


def enrich_after_bounded_wait(
    cores: DataFrame,
    lookups: DataFrame,
    table: AppendTable,
    work_folder: str,
    wait_seconds: int = 60,
    *,
    rules: Rules = Rules(),
    arrivals: Watermark = Watermark(follow_slowest=False),
) -> BoundedWaitStream:
    """Enrich typed streams in event-time order, processing rows more than ``wait_seconds`` late at the watermark.

    ``table`` receives every core with its ``taken_at``. In the work folder, the ``late`` table records the rows moved
    up to the watermark, and ``unmatched`` records the cores without a lookup; both log a warning.
    """
    late_sink = with_warning(
        AppendTable(cores.sparkSession, f"{work_folder}/late"),
        "late rows taken at their watermark",
    )
    events = usable_events(cores, lookups)
    output_sink = _table_sink_with_warnings(table, work_folder)
    return BoundedWaitStream(
        events,
        output_sink,
        late_sink,
        work_folder,
        wait_seconds,
        FULL_CORE_LAYOUT,
        rules,
        arrivals,
    )


def enrich_from_current_lookups(
    current: VersionedTable,
    start: datetime,
    cores: DataFrame,
    lookups: DataFrame,
    table: AppendTable,
    work_folder: str,
    *,
    rules: Rules = Rules(),
    watermark: Watermark = Watermark(),
) -> EnrichmentStream:
    """Enrich typed streams, pre-warming the job with every lookup in ``current`` as if it had arrived at ``start``.

    Pre-warming at the original event times expires ids whose lookup is older than the retention period; this keeps
    them for a full period. ``table`` receives every core, with its lookup's original time as ``lookup_event_time``.

    Args:
        current: A table from ``lookups.write_current_lookups`` or ``lookups.maintain_current``. It is not modified.
    """

    def with_provenance(df: DataFrame, is_live: bool) -> DataFrame:
        return df.withColumns(
            {"is_live": F.lit(is_live), "lookup_event_time": F.col("event_time")}
        )

    tiebreakers = ("is_live", "lookup_event_time", "message_id")
    layout = replace(
        FULL_CORE_LAYOUT, take=("serial_number", "lookup_event_time"), ties=tiebreakers
    )
    events = usable_events(cores, with_provenance(lookups, True))
    output_sink = _table_sink_with_warnings(table, work_folder)
    prewarm_lookups = with_provenance(current.read(), False).withColumn(
        "event_time", F.timestamp_micros(F.lit(to_epoch_micros(start)))
    )
    return EnrichmentStream(
        events, output_sink, work_folder, layout, rules, watermark
    ).prewarm(prewarm_lookups)


def enrich_on_time(
    cores: DataFrame,
    lookups: DataFrame,
    table: AppendTable,
    late_table: AppendTable,
    work_folder: str,
    *,
    limit_seconds: int = 600,
    layout: Layout = Layout(carry=("message_id",)),
    rules: Rules = Rules(),
    watermark: Watermark | None = None,
) -> EnrichmentStream:
    """Enrich typed streams, excluding rows published more than ``limit_seconds`` after their event time.

    Late rows go to ``late_table``, and their count is logged as a warning. All other rows are within the allowed
    lateness, so the default watermark, which lags publish time by that limit, is exact for ordered topics.
    """
    is_late = micros_between("event_time", "publish_time") > limit_seconds * SECOND
    late_output = SideOutput(
        is_late, with_warning(late_table, f"rows more than {limit_seconds} s late")
    )
    watermark = watermark or Watermark(limit_seconds, follows="publish_time")
    events = usable_events(cores, lookups)
    return EnrichmentStream(
        events, table.append, work_folder, layout, rules, watermark, late_output
    )


def enrich_from_archive(
    cores: DataFrame, archive: DataFrame, table: AppendTable, work_folder: str
) -> StreamJob:
    """Left-join a core stream to an archive snapshot taken at job start, without buffering. Unmatched cores are kept."""
    latest_lookups = get_prewarm_lookups(archive).select(
        "id", "serial_number", F.col("event_time").alias("lookup_event_time")
    )
    snapshot = VersionedTable(
        cores.sparkSession, scratch_folder(cores.sparkSession).path, ["id"]
    )
    snapshot.replace(latest_lookups)

    def enrich_batch(batch: DataFrame) -> DataFrame:
        return join_key_summary(batch, snapshot.read(among=batch), "id", "left").select(
            "message_id",
            "id",
            "color",
            "can_dance",
            "payload_time",
            F.isnotnull("serial_number").alias("matched"),
            F.coalesce("serial_number", F.lit(0)).alias("current_serial"),
            "lookup_event_time",
        )

    return StreamJob(
        drop_null_ids(cores), tee(through(enrich_batch, table.append)), work_folder
    )


def unmatched_cores_table(spark: SparkSession, work_folder: str) -> AppendTable:
    """Return the table of cores that a job emitted without a matching lookup."""
    return AppendTable(spark, f"{work_folder}/unmatched")


def _build_enrichment_stream(
    validated: DataFrame,
    sink: Sink,
    work_folder: str,
    layout: Layout,
    rules: Rules,
    watermark: Watermark,
    strict: bool,
) -> EnrichmentStream:
    output_sink = _matched_sink_with_warnings(validated.sparkSession, sink, work_folder)
    rejected_output = _route_rejected_messages(validated, work_folder, strict)
    return EnrichmentStream(
        validated, output_sink, work_folder, layout, rules, watermark, rejected_output
    )


def _route_rejected_messages(
    validated: DataFrame, work_folder: str, strict: bool
) -> SideOutput:
    sink = (
        fail_on_rows("bad message")
        if strict
        else quarantine_sink(validated, work_folder)
    )
    return SideOutput(is_rejected(), through(rejected, sink))


def _matched_sink_with_warnings(
    spark: SparkSession, sink: Sink, work_folder: str, *also: str
) -> Sink:
    columns = [
        "id",
        "color",
        "can_dance",
        F.col("serial_number").alias("current_serial"),
        "timestamp",
        *also,
    ]
    return tee(
        through(lambda df: df.filter("matched").select(*columns), sink),
        _unmatched_warning_sink(spark, work_folder),
    )


def _table_sink_with_warnings(table: AppendTable, work_folder: str) -> Sink:
    return tee(table.append, _unmatched_warning_sink(table.spark, work_folder))


def _unmatched_warning_sink(spark: SparkSession, work_folder: str) -> Sink:
    warning_sink = with_warning(
        unmatched_cores_table(spark, work_folder), "cores released without a lookup"
    )
    return through(
        lambda df: df.filter("NOT matched").drop("serial_number", "matched"),
        warning_sink,
    )
