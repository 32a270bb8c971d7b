"""Update an enriched table in scheduled incremental batches, restating results affected by late-arriving rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdover.functions.times import (
    is_before,
    micros_between,
    to_epoch_micros,
    period_number,
)
from holdover.operators.events import usable_events
from holdover.operators.joins import join_key_summary
from holdover.operators.replay import replay
from holdover.rules import CORE, KIND, LOOKUP, FULL_CORE_LAYOUT, Clock, Layout, Rules
from holdover.sinks.tables import AppendTable
from holdover.sinks.versions import VersionedTable
from holdover.sources.schemas import CORE_SCHEMA, LOOKUP_SCHEMA, require_schema
from holdover.storage import materialise, scratch_scope

ENRICHED_KEYS = ("id", "message_id")

# A replayed core carries its stored outcome, if any, and a flag for placeholders that only reproduce timer state.
_REPLAYED = replace(
    FULL_CORE_LAYOUT, carry=(*FULL_CORE_LAYOUT.carry, "_before", "_is_landmark")
)
_OUTCOME = "struct<flushed_at: timestamp, current_serial: bigint>"


def restate(
    cores: DataFrame,
    lookups: DataFrame,
    enriched: VersionedTable,
    change_log: AppendTable,
    period_end: datetime,
    rules: Rules = Rules(),
) -> bool:
    """Apply the rows published since the last run and before ``period_end``, deduplicating redeliveries.

    Only ids with new rows are replayed, along with all history that affects their results. Earlier cores are read
    from ``enriched``. The period end is committed atomically with the rows, so repeating a run is a no-op and
    returns False.

    Args:
        enriched: Table keyed by ``ENRICHED_KEYS``. Receives every core with ``flushed_at`` and ``current_serial``.
        change_log: Receives the ``inserted`` and ``restated`` cores, with ``change`` and ``period_end`` columns.
    """
    metadata = enriched.note()
    period_start = (
        datetime.fromisoformat(metadata["applied_until"])
        if "applied_until" in metadata
        else None
    )
    if period_start and period_start >= period_end:
        return False
    events = usable_events(
        require_schema(cores, CORE_SCHEMA, "cores"),
        require_schema(lookups, LOOKUP_SCHEMA, "lookups"),
    )
    replay_defaults = {
        "_before": F.lit(None).cast(_OUTCOME),
        "_is_landmark": F.lit(False),
    }
    rows = events.filter(is_before("publish_time", period_end)).withColumns(
        replay_defaults
    )
    # Lookups need only the parsed payload timestamp, not the raw value.
    rows = rows.withColumn(
        "payload_time", F.when(F.col(KIND) == CORE, F.col("payload_time"))
    )
    same_rules = period_start is None or metadata.get("rules") == repr(rules)
    with scratch_scope():
        if period_start:
            rows = _select_replay_events(
                rows, period_start, enriched, rules, same_rules
            )
        results = replay(rows, _REPLAYED, rules, distinct=True).withColumnRenamed(
            "serial_number", "current_serial"
        )
        columns = results.drop("matched", *replay_defaults).columns
        changes = results.filter(
            ~F.col("_is_landmark") & ~_outcome().eqNullSafe(F.col("_before"))
        ).select(
            *columns,
            F.when(F.isnull("_before"), "inserted")
            .otherwise("restated")
            .alias("change"),
            F.timestamp_micros(F.lit(to_epoch_micros(period_end))).alias("period_end"),
        )
        # Label by period start so a retry overwrites an interrupted run, even if the retry covers a longer period.
        logged_changes = change_log.append(
            changes,
            f"since-{to_epoch_micros(period_start) if period_start else 'start'}",
        )
        # The first run does not read the table's rows, so it cannot tell which keys are new.
        is_new = (F.col("change") == "inserted") & F.lit(period_start is not None)
        enriched.upsert(
            logged_changes.filter(~is_new).select(*columns),
            new=logged_changes.filter(is_new).select(*columns),
            note={
                "applied_until": period_end.isoformat(),
                "rules": repr(rules) if same_rules else None,
            },
        )
    return True


def _outcome() -> Column:
    return F.struct("flushed_at", "current_serial")


def _select_replay_events(
    events: DataFrame,
    period_start: datetime,
    enriched: VersionedTable,
    rules: Rules,
    same_rules: bool,
) -> DataFrame:
    """Return events published at or after ``period_start``, plus their ids' earlier lookups and relevant stored cores.

    In event-time order, an event cannot affect cores flushed before its event time, so those cores are replaced by
    placeholders from ``_summarise_stored_cores``. With any other clock, or if the rules differed in any run
    (``same_rules`` is False), all stored cores of the affected ids are replayed.
    """
    is_earlier = is_before("publish_time", period_start)
    new_events = events.filter(~is_earlier)
    affected_ids = materialise(
        new_events.groupBy("id").agg(F.min("event_time").alias("_since"))
    )
    stored_cores = enriched.read_buckets(affected_ids)
    lookups = events.filter(is_earlier & (F.col(KIND) == LOOKUP)).select(
        *sorted(Layout().columns(rules))
    )
    history = join_key_summary(lookups, affected_ids.select("id"), "id")
    replay_ids = affected_ids
    needs_replay = F.lit(True)
    if same_rules and rules.order is rules.buffer_from is Clock.EVENT:
        summaries = materialise(
            _summarise_stored_cores(stored_cores, rules).join(affected_ids, "id")
        )
        # A zero-length buffer flushes at the preceding whole second, so flushed_at can be earlier than event_time.
        needs_replay = F.greatest("flushed_at", "event_time") >= F.col("_since")
        replay_ids = materialise(
            summaries.filter(needs_replay).select("id", "_since").distinct()
        )
        placeholders = summaries.select(
            F.lit(CORE).alias(KIND), "id", F.explode("_times").alias("event_time")
        )
        history = history.unionByName(
            placeholders.withColumn("_is_landmark", F.lit(True)),
            allowMissingColumns=True,
        )
    replay_cores = join_key_summary(stored_cores, replay_ids, "id").filter(needs_replay)
    replay_cores = replay_cores.withColumns(
        {KIND: F.lit(CORE), "_before": _outcome(), "_is_landmark": F.lit(False)}
    )
    history = history.unionByName(
        replay_cores.select(KIND, "id", *_REPLAYED.carry), allowMissingColumns=True
    )
    return new_events.unionByName(materialise(history), allowMissingColumns=True)


def _summarise_stored_cores(stored_cores: DataFrame, rules: Rules) -> DataFrame:
    """Return the latest ``event_time`` and ``flushed_at``, and up to three core ``_times``, per id and time bucket.

    Replaying just those cores produces the same timers as replaying the whole bucket. A bucket is too short for state
    to expire within it, so its first and last cores capture every inactivity gap. The core that opened its last
    buffer determines that buffer's deadline.
    """
    # An id's first lookup can double the time a core stays buffered.
    time_bucket = period_number(
        "flushed_at", max(rules.retention_micros - 2 * rules.buffer_micros, 1)
    )
    wait_micros = micros_between("event_time", "flushed_at")
    last_buffer_start = F.max(F.struct("flushed_at", wait_micros, "event_time"))[
        "event_time"
    ]
    return stored_cores.groupBy("id", time_bucket.alias("_stretch")).agg(
        F.max("event_time").alias("event_time"),
        F.max("flushed_at").alias("flushed_at"),
        F.array_distinct(
            F.array(F.min("event_time"), last_buffer_start, F.max("event_time"))
        ).alias("_times"),
    )
