"""Ingest messages into typed tables, filtering out invalid and duplicate records before enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.times import parse_payload_time
from holdover.operators import messages as decoding
from holdover.operators.messages import (
    filter_valid,
    label_mixed_source,
    label_source,
    rejected,
    validate,
)
from holdover.rules import CORE, KIND, LOOKUP
from holdover.sinks.delivery import Sink, tee, through, with_warning
from holdover.sinks.tables import AppendTable, append_new_rows
from holdover.sources.schemas import CORE_SCHEMA, require_schema
from holdover.streaming.job import LARGE_STATE_SETTINGS, StreamJob
from holdover.streaming.taps import tap

STAGES = ("read", "decoded", CORE, LOOKUP, "merged", "discarded")

# Deduplication key: cores that match on these columns are the same event, regardless of message id.
_EVENT_COLUMNS = ("event_time", "id", "color", "can_dance", "payload_time")


def quarantine_sink(messages: DataFrame, work_folder: str) -> Sink:
    """Return a sink that quarantines a streaming job's rejected messages and logs a warning."""
    return with_warning(
        AppendTable(messages.sparkSession, f"{work_folder}/quarantine"),
        "messages quarantined",
    )


def ingest_cores(
    messages: DataFrame, table: AppendTable, work_folder: str
) -> StreamJob:
    """Append a topic's valid cores to ``table``, with ``current_serial`` set to 0 to mark them as not enriched."""
    default_serial = F.lit(0).cast("bigint").alias("current_serial")
    columns = [
        "message_id",
        "id",
        "color",
        "can_dance",
        default_serial,
        "timestamp",
        "event_time",
    ]
    return _build_ingest_job(
        label_source(messages, "core_topic", CORE), columns, table, work_folder
    )


def ingest_lookups(
    messages: DataFrame, table: AppendTable, work_folder: str
) -> StreamJob:
    """Append a topic's valid lookups to ``table``."""
    columns = [
        "message_id",
        "id",
        "serial_number",
        "timestamp",
        "payload_ts",
        "event_time",
    ]
    return _build_ingest_job(
        label_source(messages, "lookup_topic", LOOKUP), columns, table, work_folder
    )


def split_by_kind(messages: DataFrame, sink: Sink, work_folder: str) -> StreamJob:
    """Write a mixed stream to ``sink`` as typed rows tagged by kind. A message valid as both kinds yields two rows."""
    typed = filter_valid(validate(label_mixed_source(messages)))
    typed = typed.withColumn(
        "payload_ts", F.coalesce("payload_ts", parse_payload_time(F.col("timestamp")))
    )
    columns = [
        "message_id",
        KIND,
        "id",
        "color",
        "can_dance",
        "serial_number",
        "timestamp",
        "payload_ts",
        "event_time",
    ]
    return StreamJob(typed.select(*columns), sink, work_folder)


def split_with_taps(messages: DataFrame, sink: Sink, work_folder: str) -> StreamJob:
    """Write a mixed stream to ``sink`` as typed rows, exposing row counts for each of ``STAGES`` to a ``TapReport``."""
    is_core = decoding.is_valid(CORE)
    is_lookup = decoding.is_valid(LOOKUP)
    raw = tap(label_mixed_source(messages), read=F.lit(True))
    decoded = tap(decoding.with_members(raw), decoded=decoding.is_readable())
    typed = tap(
        decoding.with_typed_values(decoded),
        core=is_core,
        lookup=is_lookup,
        discarded=~is_core & ~is_lookup,
    )
    return StreamJob(
        tap(filter_valid(decoding.explode_by_kind(typed)), merged=F.lit(True)),
        sink,
        work_folder,
    )


def quarantine(messages: DataFrame, table: str) -> DataFrame:
    """Validate stored, labelled messages, idempotently append the rejected ones to ``table``, and return the table."""
    return append_new_rows(
        rejected(validate(messages)).distinct(), table, ["source", "message_id", KIND]
    )


def deduplicate_events(cores: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the earliest published record of each event. Supports both batch and streaming DataFrames."""
    earliest = F.min(F.struct("publish_time", "message_id", *extra_columns)).alias(
        "first"
    )
    return (
        cores.groupBy(*_EVENT_COLUMNS)
        .agg(earliest)
        .select(*_EVENT_COLUMNS, "first.*")
        .select(*cores.columns)
    )


def drop_copies(cores: DataFrame, table: AppendTable, work_folder: str) -> StreamJob:
    """Deduplicate a core stream, appending each event to ``table`` when it is first seen. State never expires.

    If the source is not in publish order, an event's earliest record may arrive after a later duplicate. It is then
    appended as well, and ``read_deduplicated`` keeps the earliest one.
    """
    timestamped = require_schema(cores, CORE_SCHEMA, "cores").withColumn(
        "batch_time", F.current_timestamp()
    )
    new_events = deduplicate_events(timestamped, "batch_time").filter(
        F.col("batch_time") == F.current_timestamp()
    )
    return StreamJob(
        new_events.drop("batch_time"),
        table.append,
        work_folder,
        "update",
        LARGE_STATE_SETTINGS,
    )


def read_deduplicated(table: AppendTable) -> DataFrame:
    """Read a table written by ``drop_copies``, removing any remaining duplicates."""
    return table.read() if table.deliveries() == 1 else deduplicate_events(table.read())


def _build_ingest_job(
    messages: DataFrame, columns: list, table: AppendTable, work_folder: str
) -> StreamJob:
    valid_sink = through(lambda df: filter_valid(df).select(*columns), table.append)
    rejected_sink = through(rejected, quarantine_sink(messages, work_folder))
    return StreamJob(validate(messages), tee(valid_sink, rejected_sink), work_folder)
