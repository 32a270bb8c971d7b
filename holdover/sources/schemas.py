"""Schema definitions and validation for the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_TIMESTAMP_FIELDS = "event_time timestamp, publish_time timestamp"

TEXT_MESSAGE_SCHEMA = f"message_id bigint, payload string, {_TIMESTAMP_FIELDS}"
BINARY_MESSAGE_SCHEMA = f"message_id bigint, payload binary, {_TIMESTAMP_FIELDS}"
CORE_SCHEMA = f"message_id bigint, id bigint, color string, can_dance boolean, payload_time string, {_TIMESTAMP_FIELDS}"
LOOKUP_SCHEMA = f"message_id bigint, id bigint, serial_number bigint, payload_time string, {_TIMESTAMP_FIELDS}"
ARCHIVE_SCHEMA = "message_id bigint, id bigint, serial_number bigint, payload_time string, event_time timestamp"
USER_EVENT_SCHEMA = (
    "event_id bigint, ts timestamp, user_id bigint, event_type string, value double"
)

TABLE_SCHEMAS = {
    "mixed_messages": TEXT_MESSAGE_SCHEMA,
    "core_topic": BINARY_MESSAGE_SCHEMA,
    "lookup_topic": BINARY_MESSAGE_SCHEMA,
    "core_events": CORE_SCHEMA,
    "lookup_updates": LOOKUP_SCHEMA,
    "lookup_archive": ARCHIVE_SCHEMA,
    "events": USER_EVENT_SCHEMA,
}


def require_schema(df: DataFrame, schema: str, source_name: str) -> DataFrame:
    """Select the columns of ``schema`` from ``df``, raising ``TypeError`` on missing columns or type mismatches."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {sql_type}"
        for name, sql_type in expected_types.items()
        if actual_types.get(name) != sql_type
    ]
    if mismatches:
        raise TypeError(f"{source_name}: {'; '.join(mismatches)}")
    return df.select(*expected_types)


def require_message_schema(messages: DataFrame, source_name: str) -> DataFrame:
    """Apply ``require_schema`` to raw messages, whose payload may be string or binary."""
    is_text = dict(messages.dtypes).get("payload") == "string"
    return require_schema(
        messages, TEXT_MESSAGE_SCHEMA if is_text else BINARY_MESSAGE_SCHEMA, source_name
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``df``, filling missing columns with nulls."""
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_columns).select(*schema.names)
