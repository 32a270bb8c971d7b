"""Batch jobs that load, correct and export the warehouse's enriched tables. All are safe to rerun."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdover.functions.times import utc_date
from holdover.operators.events import (
    filter_valid_id_and_time,
    drop_null_ids,
    usable_events,
)
from holdover.operators.joins import as_of_join, join_key_summary
from holdover.operators.lookups import MERGE_ORDER, get_prewarm_lookups, version
from holdover.operators.replay import replay
from holdover.plans.state import build_monthly_snapshots
from holdover.rules import Layout, Rules
from holdover.sinks.tables import (
    append_new_rows,
    overwrite_date_partitions,
    overwrite_partitions,
)
from holdover.sinks.versions import VersionedTable
from holdover.sources.schemas import CORE_SCHEMA, LOOKUP_SCHEMA, require_schema
from holdover.storage import Folder, cached

_CORE_PAYLOAD_COLUMNS = ("color", "can_dance", "payload_time")

# JSON allows these line separators unescaped, but some line-based readers split on them.
_UNICODE_LINE_BREAKS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def backfill(
    cores: DataFrame, lookups: DataFrame, output_folder: str, rules: Rules = Rules()
) -> DataFrame:
    """Replay stored history into ``table=enriched`` and ``table=unmatched``, and return the rows of both.

    Both tables are partitioned by ``flush_date``. A run overwrites only the partitions for dates on which
    it flushes cores. Unmatched cores get serial number 0.
    """
    events = usable_events(
        require_schema(cores, CORE_SCHEMA, "cores"),
        require_schema(lookups, LOOKUP_SCHEMA, "lookups"),
    )
    rows = replay(
        events, Layout(carry=("message_id", *_CORE_PAYLOAD_COLUMNS)), rules
    ).select(
        "message_id",
        "id",
        *_CORE_PAYLOAD_COLUMNS,
        "matched",
        F.coalesce("serial_number", F.lit(0)).alias("current_serial"),
        "flushed_at",
        utc_date("flushed_at").alias("flush_date"),
        F.when(F.col("matched"), "enriched").otherwise("unmatched").alias("table"),
    )
    return overwrite_date_partitions(rows, output_folder, "table", "flush_date").drop(
        "table"
    )


def recover_cores(
    dropped: DataFrame,
    lookups: DataFrame,
    enriched_path: str,
    retry_table: VersionedTable,
) -> DataFrame:
    """Join each dropped core to the first lookup for its id after ``flushed_at``, and return the enriched table.

    Recovered cores are appended to the enriched table with all their columns, unless already present.
    Cores that remain unmatched overwrite ``retry_table``, to be included in ``dropped`` on the next run.
    """
    # Negate the timestamps so that the backward as-of join finds the first lookup after the flush.
    negated_time = -F.unix_micros("event_time")
    candidate = F.struct(
        negated_time, F.bitwise_not("message_id"), "serial_number", "event_time"
    )
    joined = as_of_join(
        dropped,
        -F.unix_micros("flushed_at"),
        filter_valid_id_and_time(lookups),
        negated_time + 1,
        candidate,
        "id",
    )
    with cached(joined):
        recovered = joined.filter(F.isnotnull("found")).select(
            *dropped.columns,
            F.col("found.serial_number").alias("current_serial"),
            F.col("found.event_time").alias("recovered_at"),
        )
        enriched = append_new_rows(
            recovered, enriched_path, ["message_id", "flushed_at"]
        )
        retry_table.replace(joined.filter(F.isnull("found")).drop("found"))
    return enriched


def write_enriched(cores: DataFrame, archive: DataFrame, table: VersionedTable) -> None:
    """Overwrite ``table`` with every core message and the serial number of its id's latest archived lookup."""
    messages = drop_null_ids(cores).select("message_id", "id", *_CORE_PAYLOAD_COLUMNS)
    enriched = join_key_summary(
        messages, _get_latest_versions(archive, is_update=False), "id", "left"
    ).distinct()
    table.replace(
        enriched.select(
            *messages.columns,
            F.col("lookup.serial_number").alias("previous_serial"),
            "lookup",
        )
    )


def refresh_serials(table: VersionedTable, updates: DataFrame) -> None:
    """Merge newer lookups into a table written by ``write_enriched``. No cores are added or removed."""
    latest = _get_latest_versions(updates, is_update=True).withColumnRenamed(
        "lookup", "update"
    )
    existing = table.read()
    merged = join_key_summary(existing, latest, "id", "left").withColumn(
        "lookup", F.greatest("lookup", "update")
    )
    table.replace(merged.select(*existing.columns))


def read_enriched(table: VersionedTable) -> DataFrame:
    """Read the cores written by ``write_enriched``, with their original and current serial numbers."""
    rows = (
        table.read()
        .withColumn("current_serial", F.col("lookup.serial_number"))
        .drop("lookup")
    )
    return rows.withColumn(
        "changed", F.expr("previous_serial IS DISTINCT FROM current_serial")
    )


def export_json(enriched: DataFrame, output_folder: str) -> DataFrame:
    """Write enriched cores as UTF-8 JSON Lines to ``enriched_json`` in the folder, overwriting any previous export.

    Returns the cores with their serialised JSON in ``row_json``.
    """
    record = F.struct(
        "id",
        "color",
        "can_dance",
        "current_serial",
        F.col("payload_time").alias("timestamp"),
    )
    rows = enriched.withColumn("row_json", _to_json_line(record))
    rows.select("row_json").write.mode("overwrite").text(
        Folder(enriched.sparkSession, output_folder) / "enriched_json"
    )
    return rows


def export_snapshots(
    cores: DataFrame, lookups: DataFrame, table_path: str, rules: Rules = Rules()
) -> DataFrame:
    """Write start-of-month state snapshots to a table partitioned by ``snapshot_time``, and return the table."""
    return overwrite_partitions(
        build_monthly_snapshots(cores, lookups, rules), table_path, "snapshot_time"
    )


def _get_latest_versions(lookups: DataFrame, is_update: bool) -> DataFrame:
    latest = get_prewarm_lookups(lookups).withColumn("is_update", F.lit(is_update))
    return latest.select(
        "id", version("serial_number", order=MERGE_ORDER).alias("lookup")
    )


def _to_json_line(record: Column) -> Column:
    line = F.to_json(record, {"ignoreNullFields": "false"})
    for character in _UNICODE_LINE_BREAKS:
        line = F.replace(line, F.lit(character), F.lit(f"\\u{ord(character):04x}"))
    return line
