"""Order lookups by version and select the latest one for each id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdover.operators.events import filter_valid_id_and_time

# Order by payload timestamp. The other two columns are tie-breakers.
VERSION_ORDER = ("payload_ts", "event_time", "message_id")
# For jobs that process lookups in arrival order: the latest arrival wins ties on payload timestamp.
ARRIVAL_VERSION_ORDER = ("payload_ts", "publish_time", "message_id")
# For upserts into archived lookups: the update wins ties on payload timestamp.
MERGE_ORDER = ("payload_ts", "is_update", "event_time", "message_id")


def version(*columns: str, order: Sequence[str] = VERSION_ORDER) -> Column:
    """Build a struct that sorts by lookup version and also contains ``columns``."""
    return F.struct(*dict.fromkeys([*order, *columns]))


def get_latest_per_id(
    lookups_df: DataFrame, *columns: str, order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return ``id`` and ``columns`` of each id's latest row by ``order``, aggregating map-side before the shuffle."""
    latest_df = lookups_df.groupBy("id").agg(
        F.max(version(*columns, order=order)).alias("newest")
    )
    return latest_df.select("id", *[f"newest.{name}" for name in columns])


def get_latest_usable_lookups(lookups_df: DataFrame, *columns: str) -> DataFrame:
    """Apply ``get_latest_per_id`` to static or streaming lookups, excluding null ids and invalid payload times."""
    return get_latest_per_id(filter_valid_id_and_time(lookups_df), *columns)


def get_prewarm_lookups(archive_df: DataFrame) -> DataFrame:
    """Return each id's latest lookup with its original timestamps, to bootstrap the state of a new job."""
    return get_latest_usable_lookups(archive_df, "serial_number", *VERSION_ORDER)


def get_first_lookup_times(lookups_df: DataFrame) -> DataFrame:
    """Return the earliest event time of each id's usable lookups as ``first_lookup_time``."""
    return (
        filter_valid_id_and_time(lookups_df)
        .groupBy("id")
        .agg(F.min("event_time").alias("first_lookup_time"))
    )
