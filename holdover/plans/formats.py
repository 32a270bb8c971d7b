"""Profiling reports on producer messages: shapes, JSON fields, timestamps and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.payloads import json_type
from holdover.functions.times import offset_minutes, utc_date
from holdover.operators.events import unite, with_payload_ts
from holdover.operators.messages import has_marker_field, is_readable, with_members
from holdover.rules import CORE, KIND, LOOKUP


def count_by_route(messages: DataFrame) -> DataFrame:
    """Count labelled messages by source, publish date and shape, whether or not they are valid.

    Jobs silently drop messages whose shape is ``neither`` or is unexpected for their source, so they
    appear only in this report. ``deliveries`` includes redeliveries; ``messages`` does not.
    """
    shape = (
        F.when(~is_readable(), "unreadable")
        .when(has_marker_field(CORE) & has_marker_field(LOOKUP), "both")
        .when(has_marker_field(CORE), CORE)
        .when(has_marker_field(LOOKUP), LOOKUP)
        .otherwise("neither")
    )
    return (
        with_members(messages)
        .groupBy(
            "source",
            utc_date("publish_time").alias("publish_date"),
            shape.alias("shape"),
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("message_id").alias("messages"),
        )
    )


def profile_members(messages: DataFrame) -> DataFrame:
    """Count parseable messages by source, top-level field and JSON type, with first and last publish times."""
    deduplicated = messages.select(
        "source", "message_id", "payload", "publish_time"
    ).distinct()
    members = with_members(deduplicated).select(
        "source", "publish_time", F.explode("members").alias("member", "value")
    )
    return members.groupBy(
        "source", "member", json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("messages"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )


def validate_payload_times(cores: DataFrame, lookups: DataFrame) -> DataFrame:
    """Validate each row's payload time, adding the parsed timestamp and original UTC offset when it is valid."""
    is_valid = F.isnotnull("payload_ts")
    return with_payload_ts(unite(cores, lookups)).select(
        KIND,
        "message_id",
        "payload_time",
        is_valid.alias("valid"),
        "payload_ts",
        F.when(is_valid, offset_minutes(F.col("payload_time"))).alias("offset_minutes"),
    )


def count_duplicates(cores: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count deliveries, unique events, producer retries and broker redeliveries by kind and event date.

    A redelivery repeats a message id. A retry repeats the content and event time with a new message id.
    """
    deliveries = unite(cores, lookups)
    content_cols = deliveries.drop("message_id", "publish_time").columns
    events = deliveries.groupBy(*content_cols).agg(
        F.count("*").alias("rows"), F.count_distinct("message_id").alias("messages")
    )
    return events.groupBy(KIND, utc_date("event_time").alias("event_date")).agg(
        F.sum("rows").alias("deliveries"),
        F.count("*").alias("events"),
        (F.sum("messages") - F.count("*")).alias("retries"),
        (F.sum("rows") - F.sum("messages")).alias("redeliveries"),
    )
