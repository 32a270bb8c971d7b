"""Jobs that maintain the current lookups, their change feed, the archive and pre-warm messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.times import EARLIEST, add_seconds
from holdover.operators.bloom import build_bloom_filter
from holdover.operators.events import filter_valid_id_and_time, with_payload_ts
from holdover.operators.lookups import (
    ARRIVAL_VERSION_ORDER,
    MERGE_ORDER,
    VERSION_ORDER,
    get_latest_per_id,
    get_latest_usable_lookups,
    version,
)
from holdover.operators.ordered import SlicedWindow, preceding_max, position
from holdover.plans.histories import build_version_history
from holdover.rules import Rules
from holdover.sinks.delivery import Sink
from holdover.sinks.tables import append_new_rows
from holdover.sinks.versions import VersionedTable
from holdover.sources.schemas import (
    ARCHIVE_SCHEMA,
    BINARY_MESSAGE_SCHEMA,
    require_schema,
)
from holdover.sources.topics import FolderTopic
from holdover.storage import Folder, cached, materialise
from holdover.streaming.job import LARGE_STATE_SETTINGS, StreamJob
from holdover.streaming.ordered import TAKEN_AT, OrderedStream, WatermarkStep, Watermark

_STORED_COLUMNS = ("serial_number", "payload_time", *VERSION_ORDER)


def track_newest(
    lookups: DataFrame, table: VersionedTable, work_folder: str
) -> StreamJob:
    """Upsert the latest version of each id in a lookup stream into a table keyed by ``id``."""
    latest = get_latest_usable_lookups(
        lookups, "message_id", "serial_number", "payload_time", "payload_ts"
    )
    return StreamJob(
        latest,
        lambda batch, _: table.upsert(batch),
        work_folder,
        "update",
        LARGE_STATE_SETTINGS,
    )


def write_current_lookups(archive: DataFrame, table: VersionedTable) -> None:
    """Overwrite a table keyed by ``id`` with the latest archived lookup per id, preserving its timestamps."""
    archived = get_latest_usable_lookups(archive, *_STORED_COLUMNS)
    table.replace(
        archived.withColumns(
            {"is_update": F.lit(False), "archived_serial": F.col("serial_number")}
        )
    )


def maintain_current(
    archive: DataFrame, updates: DataFrame, table: VersionedTable, work_folder: str
) -> StreamJob:
    """Merge a lookup stream into a table keyed by ``id``, bootstrapping a new table from the archive."""
    if not table.exists():
        write_current_lookups(archive, table)
    return StreamJob(
        updates, lambda batch, _: upsert_lookups(table, batch), work_folder
    )


def upsert_lookups(table: VersionedTable, updates: DataFrame) -> None:
    """Upsert the updates that are newer than the stored row for their id. This is idempotent."""
    with cached(
        get_latest_usable_lookups(updates, *_STORED_COLUMNS).withColumn(
            "is_update", F.lit(True)
        )
    ) as incoming:
        row_version = version(order=MERGE_ORDER)
        existing = table.read(among=incoming).select(
            "id", "archived_serial", row_version.alias("standing")
        )
        newer = incoming.join(existing, "id", "left").filter(
            F.isnull("standing") | (row_version > F.col("standing"))
        )
        table.upsert(newer.drop("standing"))


def read_current_lookups(table: VersionedTable) -> DataFrame:
    """Read the table written by ``maintain_current``. ``outcome`` shows how updates affected each id's archived row."""
    outcome = (
        F.when(F.isnull("archived_serial"), "inserted")
        .when(~F.col("is_update"), "kept")
        .when(F.col("serial_number") == F.col("archived_serial"), "confirmed")
        .otherwise("changed")
    )
    return table.read().select(
        "id", "serial_number", "payload_time", "event_time", outcome.alias("outcome")
    )


class ChangeFeed(OrderedStream):
    """Processes lookups in publish order and emits a record whenever an id's serial number changes."""

    def __init__(
        self,
        lookups: DataFrame,
        sink: Sink,
        work_folder: str,
        watermark: Watermark = Watermark(),
    ) -> None:
        rows = filter_valid_id_and_time(lookups).select(
            "id", "serial_number", *ARRIVAL_VERSION_ORDER
        )
        super().__init__(rows, sink, work_folder, "publish_time", watermark)
        self._current = VersionedTable(
            self.spark, self._folder / "state/current", ["id"]
        )

    def _apply(self, batch: DataFrame, step: WatermarkStep) -> None:
        rows = batch
        if self._current.exists(step.number - 1):
            rows = batch.unionByName(
                self._current.read(step.number - 1, among=batch).withColumn(
                    TAKEN_AT, F.lit(EARLIEST)
                )
            )

        # A redelivered message has the same version as the original, so the strict comparison ignores it.
        incoming = version("serial_number", order=ARRIVAL_VERSION_ORDER)
        previous = F.col("standing")
        is_change = previous.isNull() | (
            (incoming > previous)
            & (F.col("serial_number") != previous["serial_number"])
        )
        with_previous = (
            SlicedWindow(rows, ["id"], [TAKEN_AT, "message_id"])
            .with_running(standing=preceding_max(incoming))
            .rows()
        )
        changes = with_previous.filter(
            (F.col(TAKEN_AT) != EARLIEST) & is_change
        ).selectExpr(
            "message_id",
            "id",
            "standing.serial_number AS old_serial",
            "serial_number AS new_serial",
            "publish_time",
        )
        self._sink(changes, step.label)
        if not step.is_last:
            current = get_latest_per_id(
                rows,
                "serial_number",
                *ARRIVAL_VERSION_ORDER,
                order=ARRIVAL_VERSION_ORDER,
            )
            self._current.upsert(current, step.number)


def publish_prewarm(archive: DataFrame, destination: str) -> FolderTopic:
    """Publish the latest archived lookup per id to a folder that a new job can read as its lookup topic.

    Each message uses its original event time as both event time and publish time, so it is processed before
    live messages under either clock. Message ids are assigned in that order, starting at 1. Messages already
    in the folder are not republished.
    """
    latest = get_latest_usable_lookups(
        require_schema(archive, ARCHIVE_SCHEMA, "archive"),
        "serial_number",
        "payload_time",
        "event_time",
    )
    numbered = (
        SlicedWindow(materialise(latest), [], ["event_time", "id"])
        .with_running(message_id=position())
        .rows()
    )
    payload = F.to_json(
        F.struct("id", "serial_number", F.col("payload_time").alias("timestamp"))
    )
    topic = FolderTopic(
        archive.sparkSession, destination, f"{BINARY_MESSAGE_SCHEMA}, id bigint"
    )
    messages = numbered.withColumns(
        {"payload": payload.cast("binary"), "publish_time": F.col("event_time")}
    )
    append_new_rows(
        require_schema(messages, topic.schema, destination),
        destination,
        ["payload", "event_time"],
    )
    return topic


def compact_archive(
    archive: DataFrame, output_folder: str, rules: Rules = Rules()
) -> DataFrame:
    """Write and return a new version of the ``compacted`` table: the latest lookup per id plus all recent lookups.

    A lookup is recent if it falls within the last retention period. Rows without an id or a valid payload time are
    appended to the ``skipped`` table, unless an earlier run already added them. The archive is not modified.
    """
    archive, output = require_schema(archive, ARCHIVE_SCHEMA, "archive"), Folder(
        archive.sparkSession, output_folder
    )
    skipped = with_payload_ts(archive).filter("id IS NULL OR payload_ts IS NULL")
    append_new_rows(skipped.drop("payload_ts"), output / "skipped", ["message_id"])

    valid = filter_valid_id_and_time(archive)
    cutoff = valid.select(
        add_seconds(F.max("event_time"), -rules.retention_seconds)
    ).scalar()
    recent = valid.filter(F.col("event_time") >= cutoff).select(
        *archive.columns, F.lit(False).alias("is_newest")
    )
    latest = get_latest_per_id(valid, *archive.drop("id").columns).withColumn(
        "is_newest", F.lit(True)
    )
    retained = (
        recent.unionByName(latest)
        .groupBy(*archive.columns)
        .agg(F.bool_or("is_newest").alias("is_newest"))
    )
    compacted = VersionedTable(archive.sparkSession, output / "compacted")
    compacted.replace(retained)
    return compacted.read()


def write_history(lookups: DataFrame, table: VersionedTable) -> None:
    """Overwrite ``table`` with every lookup version and its validity interval."""
    table.replace(build_version_history(lookups))


def write_id_bloom_filter(
    lookups: DataFrame, archive: DataFrame, table: VersionedTable
) -> None:
    """Overwrite ``table`` with a Bloom filter of the ids that have a valid lookup."""
    table.replace(
        build_bloom_filter(
            filter_valid_id_and_time(
                lookups.unionByName(archive, allowMissingColumns=True)
            ),
            "id",
        )
    )
