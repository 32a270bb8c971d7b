"""Parse raw text or binary messages into typed cores and lookups. Supports batch and streaming DataFrames.

A message is *readable* if its payload is valid UTF-8 and exactly one JSON object. It *matches* a
kind if it contains that kind's marker field, even with a null value. It is *valid* for that kind if,
in addition, every required field is present and passes validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdover.functions import payloads
from holdover.functions.columns import once
from holdover.functions.times import parse_payload_time
from holdover.rules import CORE, KIND, LOOKUP
from holdover.sources.schemas import require_message_schema

UNKNOWN = "unknown"

# Message format: the marker field that identifies each kind, and its required fields.
MARKER_FIELDS = {CORE: "color", LOOKUP: "serial_number"}
REQUIRED_FIELDS = {
    CORE: ("id", "color", "can_dance", "timestamp"),
    LOOKUP: ("id", "serial_number", "timestamp"),
}

_EXPECTED = "_expected"


def label_source(messages: DataFrame, source: str, *kinds: str) -> DataFrame:
    """Label messages with their source and its expected kinds. Labelled sources can be unioned."""
    return require_message_schema(messages, source).withColumns(
        {
            "source": F.lit(source),
            _EXPECTED: F.lit(list(kinds)),
            "payload": F.col("payload").cast("binary"),
        }
    )


def label_mixed_source(messages: DataFrame) -> DataFrame:
    """Label a source that contains both cores and lookups."""
    return label_source(messages, "mixed_messages", CORE, LOOKUP)


def label_and_union_topics(
    core_messages: DataFrame, lookup_messages: DataFrame
) -> DataFrame:
    """Label and union the core and lookup topics. Messages on the wrong topic are ignored."""
    cores = label_source(core_messages, "core_topic", CORE)
    return cores.unionByName(label_source(lookup_messages, "lookup_topic", LOOKUP))


def with_members(messages: DataFrame) -> DataFrame:
    """Add ``members``, a map of top-level JSON field names to values, or null if the message is unreadable."""
    payloads.allow_duplicate_json_keys(messages.sparkSession)
    text = F.col("payload").cast("string")
    parsed = messages.withColumn("_document", payloads.parse_guarded_json(text))
    return parsed.withColumn(
        "members", once(payloads.top_level_fields(F.col("_document"), text))
    ).drop("_document")


def is_readable() -> Column:
    """Return whether the payload is a single JSON object. Requires ``with_members``."""
    return F.col("members").isNotNull()


def has_marker_field(kind: str) -> Column:
    """Return whether the payload contains the marker field for ``kind``. Requires ``with_members``."""
    return _member(MARKER_FIELDS[kind]).isNotNull()


def with_typed_values(parsed: DataFrame) -> DataFrame:
    """Add typed fields, a lookup's ``payload_ts``, and each kind's first invalid field. Requires ``with_members``."""
    typed = parsed.withColumns(
        {
            "id": payloads.as_type(_member("id"), "bigint"),
            "color": payloads.as_type(_member("color"), "string"),
            "can_dance": payloads.as_type(_member("can_dance"), "boolean"),
            "serial_number": payloads.as_long(_member("serial_number")),
            "timestamp": payloads.as_type(_member("timestamp"), "string"),
        }
    )
    ts_df = typed.withColumn(
        "payload_ts",
        F.when(F.isnotnull("serial_number"), parse_payload_time(F.col("timestamp"))),
    )
    return ts_df.withColumns(
        {_fault(kind): _first_invalid_member(kind) for kind in MARKER_FIELDS}
    )


def is_valid(kind: str) -> Column:
    """Return whether the message is valid for ``kind``. Requires ``with_typed_values``."""
    return has_marker_field(kind) & F.col(_fault(kind)).isNull()


def explode_by_kind(typed: DataFrame) -> DataFrame:
    """Emit one row per expected kind a message matches, or one if it is unreadable. Requires ``with_typed_values``.

    ``reason`` is null for valid rows. Rejected rows keep their payload, and ``member`` names the invalid field.
    """
    is_core, is_lookup = (
        has_marker_field(kind) & F.array_contains(_EXPECTED, kind)
        for kind in (CORE, LOOKUP)
    )
    kinds = (
        F.when(~is_readable(), F.lit([UNKNOWN]))
        .when(is_core & is_lookup, F.lit([CORE, LOOKUP]))
        .when(is_core, F.lit([CORE]))
        .when(is_lookup, F.lit([LOOKUP]))
    )
    invalid_field = F.coalesce(
        *[F.when(F.col(KIND) == kind, F.col(_fault(kind))) for kind in MARKER_FIELDS]
    )
    exploded = typed.withColumn(KIND, F.explode(kinds)).withColumn(
        "member", invalid_field
    )
    return exploded.selectExpr(
        "source",
        "message_id",
        KIND,
        "id",
        f"if({KIND} = '{CORE}', color, null) AS color",
        f"if({KIND} = '{CORE}', can_dance, null) AS can_dance",
        f"if({KIND} = '{LOOKUP}', serial_number, null) AS serial_number",
        "timestamp",
        "payload_ts",
        "event_time",
        "publish_time",
        """CASE WHEN members IS NULL THEN 'unreadable'
                WHEN member IS NULL THEN NULL
                WHEN members[member] IS NULL THEN 'missing'
                ELSE 'bad_value' END AS reason""",
        "member",
        "if(members IS NULL OR member IS NOT NULL, payload, null) AS payload",
    )


def validate(messages: DataFrame) -> DataFrame:
    """Parse and validate labelled messages, ending with ``explode_by_kind``. Each payload is parsed once."""
    return explode_by_kind(with_typed_values(with_members(messages)))


def is_rejected() -> Column:
    """Return whether the row is an unreadable or invalid message. Requires ``validate``."""
    return F.col("reason").isNotNull()


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the valid cores and lookups, tagged by ``kind``."""
    return validated.filter(~is_rejected()).drop(
        "source", "reason", "member", "payload"
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return quarantine records with the raw payload, timestamps and rejection reason."""
    return validated.filter(is_rejected()).select(
        "source",
        "message_id",
        KIND,
        "reason",
        "member",
        "payload",
        "event_time",
        "publish_time",
    )


def _member(name: str) -> Column:
    return F.col(f"members.{name}")


def _fault(kind: str) -> str:
    return f"_{kind}_fault"


def _first_invalid_member(kind: str) -> Column:
    return F.coalesce(
        *[
            F.when(_is_valid_member(kind, name), None).otherwise(name)
            for name in REQUIRED_FIELDS[kind]
        ]
    )


def _is_valid_member(kind: str, name: str) -> Column:
    if kind == LOOKUP and name == "timestamp":
        return F.isnotnull("payload_ts")
    if kind == CORE and name != "id":
        return F.isnotnull(name) | F.is_variant_null(_member(name))
    return F.isnotnull(name)
