"""Message decoding and validation queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.jobs import ingest
from holdover.operators.messages import label_mixed_source, label_and_union_topics
from holdover.plans import formats
from holdover.queries.running import run_append_job
from holdover.rules import KIND
from holdover.sinks.tables import AppendTable
from holdover.sources.tables import Feeds
from holdover.storage import scratch_folder
from holdover.streaming.taps import TapReport


def ingest_core_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the core topic and decode its payloads into typed, unenriched core events."""
    return run_append_job(
        spark, partial(ingest.ingest_cores, Feeds(spark, folder).stream("core_topic"))
    ).read()


def ingest_lookup_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lookup topic into typed lookups with integer serial numbers and parsed payload timestamps."""
    return run_append_job(
        spark,
        partial(ingest.ingest_lookups, Feeds(spark, folder).stream("lookup_topic")),
    ).read()


def split_mixed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the mixed stream into a union of typed core events and lookups."""
    messages = Feeds(spark, folder).stream("mixed_messages")
    return run_append_job(
        spark, lambda table, work: ingest.split_by_kind(messages, table.append, work)
    ).read()


def tap_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count at each decoding stage of the mixed stream, from metrics reported during the run."""
    scratch = scratch_folder(spark)
    table = AppendTable(spark, scratch / "output")
    job = ingest.split_with_taps(
        Feeds(spark, folder).stream("mixed_messages"), table.append, scratch / "work"
    )
    with TapReport(spark) as report:
        totals = report.totals(job.catch_up())
    return spark.createDataFrame(
        [(stage, totals[stage]) for stage in ingest.STAGES],
        "stage string, elements bigint",
    )


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine each malformed or invalid message with its failure reason, so that the producer can resend it."""
    quarantined = ingest.quarantine(
        _read_all_messages(spark, folder), scratch_folder(spark) / "quarantine"
    )
    payload_size = F.octet_length("payload").cast("bigint")
    return quarantined.select(
        "source",
        "message_id",
        KIND,
        "reason",
        "member",
        payload_size.alias("payload_bytes"),
    )


def audit_message_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages by source, day and payload shape to reveal silently dropped or misrouted messages."""
    return formats.count_by_route(_read_all_messages(spark, folder))


def profile_payload_members(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source's JSON fields, their types and when they first appeared, to detect schema drift."""
    return formats.profile_members(_read_all_messages(spark, folder))


def parse_payload_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the payload timestamps of the typed feeds and flag invalid values."""
    return formats.validate_payload_times(*Feeds(spark, folder).read_typed())


def drop_repeated_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the typed core stream, removing broker redeliveries and producer retries."""
    cores = Feeds(spark, folder).stream("core_events")
    return ingest.read_deduplicated(
        run_append_job(spark, partial(ingest.drop_copies, cores))
    )


def repeat_rates_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count retries and redeliveries per day, to assess whether deduplication is worth its state overhead."""
    return formats.count_duplicates(*Feeds(spark, folder).read_typed())


def _read_all_messages(spark: SparkSession, folder: str) -> DataFrame:
    read = Feeds(spark, folder).read
    return label_mixed_source(read("mixed_messages")).unionByName(
        label_and_union_topics(read("core_topic"), read("lookup_topic"))
    )
