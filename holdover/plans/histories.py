"""Ordered message histories and serial number versions per id. Redeliveries are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.times import micros_between
from holdover.operators.components import connected_components
from holdover.operators.events import (
    filter_valid_id_and_time,
    drop_null_ids,
    usable_events,
    with_payload_ts,
)
from holdover.operators.joins import join_key_summary
from holdover.operators.lookups import ARRIVAL_VERSION_ORDER, VERSION_ORDER, version
from holdover.operators.ordered import (
    SlicedWindow,
    following,
    preceding_max,
    running_max,
    position,
    previous,
)
from holdover.operators.slicing import materialise_for_sampling
from holdover.rules import CORE, KIND, Rules
from holdover.storage import materialise


def build_core_history(cores: DataFrame) -> DataFrame:
    """Number each id's cores by payload timestamp, invalid ones last, with the gap to the previous core."""
    parsed_cores = with_payload_ts(drop_null_ids(cores)).select(
        "id",
        "color",
        "can_dance",
        F.isnull("payload_ts").alias("undated"),
        *VERSION_ORDER,
    )
    window = SlicedWindow(
        parsed_cores, ["id"], ["undated", *VERSION_ORDER], distinct=True
    )
    numbered = window.with_running(
        position=position(), previous_ts=previous(F.col("payload_ts"))
    ).rows()
    gap = micros_between("previous_ts", "payload_ts")
    return numbered.select(
        "message_id",
        "id",
        "position",
        "color",
        "can_dance",
        "payload_ts",
        gap.alias("gap_us"),
    )


def build_version_history(lookups: DataFrame) -> DataFrame:
    """Build an SCD Type 2 lookup history per id. Each version is valid from its payload timestamp to the next one's."""
    valid_lookups = filter_valid_id_and_time(lookups).select(
        "id", "serial_number", *VERSION_ORDER
    )
    window = SlicedWindow(valid_lookups, ["id"], VERSION_ORDER, distinct=True)
    numbered = window.with_running(
        version=position(), valid_to=following(F.col("payload_ts"))
    ).rows()
    return numbered.select(
        "message_id",
        "id",
        "version",
        "serial_number",
        F.col("payload_ts").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def find_stale_arrivals(lookups: DataFrame) -> DataFrame:
    """Return lookups that arrived after a newer version, with that version's serial number and their lag behind it."""
    valid_lookups = filter_valid_id_and_time(lookups).select(
        "id", "serial_number", *ARRIVAL_VERSION_ORDER
    )
    window = SlicedWindow(
        valid_lookups, ["id"], ["publish_time", "message_id"], distinct=True
    )
    with_current_version = window.with_running(
        standing=preceding_max(version("serial_number", order=ARRIVAL_VERSION_ORDER))
    )
    return (
        with_current_version.rows()
        .filter(F.col("payload_ts") < F.col("standing.payload_ts"))
        .select(
            "message_id",
            "id",
            "serial_number",
            F.col("standing.serial_number").alias("standing_serial"),
            micros_between("payload_ts", "standing.payload_ts").alias("behind_us"),
        )
    )


def find_version_conflicts(lookups: DataFrame) -> DataFrame:
    """Find conflicting serial numbers for the same id and payload timestamp, and the one the tie-breaker selects."""
    valid_lookups = filter_valid_id_and_time(lookups).select(
        "id", "serial_number", *VERSION_ORDER
    )
    per_timestamp = (
        valid_lookups.distinct()
        .groupBy("id", "payload_ts")
        .agg(
            F.sort_array(F.collect_set("serial_number")).alias("serial_numbers"),
            F.count("*").alias("messages"),
            F.max(version("serial_number"))["serial_number"].alias("winning_serial"),
        )
    )
    latest_timestamps = valid_lookups.groupBy("id").agg(
        F.max("payload_ts").alias("newest_ts")
    )
    conflicts = join_key_summary(
        materialise_for_sampling(per_timestamp.filter(F.size("serial_numbers") > 1)),
        latest_timestamps,
        "id",
    )
    return conflicts.select(
        *per_timestamp.columns,
        (F.col("payload_ts") == F.col("newest_ts")).alias("is_newest"),
    )


def event_timeline(
    cores: DataFrame, lookups: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Number each id's cores and lookups in enrichment order, with the serial number known as of each event."""
    events = usable_events(cores, lookups).select(
        KIND,
        "id",
        "serial_number",
        (F.col(KIND) == CORE).alias("is_core"),
        *VERSION_ORDER,
    )
    starts_new_session = (
        micros_between("previous_time", "event_time") > rules.retention_micros
    )
    # Compare by session start first, so any row in the current session supersedes lookups from expired sessions.
    lookup_state = F.struct(
        "awake_since",
        F.when(~F.col("is_core"), version("serial_number")).alias("lookup"),
    )
    timeline = (
        SlicedWindow(
            events, ["id"], ["event_time", "is_core", "message_id"], distinct=True
        )
        .with_running(position=position(), previous_time=previous(F.col("event_time")))
        .with_running(
            awake_since=running_max(F.when(starts_new_session, F.col("event_time")))
        )
        .with_running(known=running_max(lookup_state))
    )
    known_serial = F.col("known.lookup.serial_number").alias("known_serial")
    return timeline.rows().select(
        KIND, "message_id", "id", "event_time", "position", known_serial
    )


def group_ids_by_shared_serial(lookups: DataFrame, archive: DataFrame) -> DataFrame:
    """Group ids into connected components by shared serial numbers. Serial number 0 creates no edges.

    Each id is linked only to the smallest id with the same serial number, so a hot key costs one edge per id.
    """
    valid_lookups = filter_valid_id_and_time(
        lookups.unionByName(archive, allowMissingColumns=True)
    )
    id_serials = materialise(valid_lookups.select("id", "serial_number").distinct())
    nonzero_serials = id_serials.filter(F.col("serial_number") != 0)
    per_serial = nonzero_serials.groupBy("serial_number").agg(
        F.min("id").alias("a"), F.count("*").alias("holders")
    )
    edges = join_key_summary(
        nonzero_serials, per_serial.filter(F.col("holders") > 1), "serial_number"
    ).select("a", F.col("id").alias("b"))

    members = materialise(connected_components(edges).withColumnRenamed("node", "id"))
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    assignments = (
        id_serials.select("id")
        .distinct()
        .join(join_key_summary(members, groups, "component"), "id", "left")
    )
    return assignments.select(
        "id",
        F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
