"""Small synthetic versions of the standard tables, with far more edge cases than real feeds."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_TIMESTAMP_FIELDS = {"event_time": _TIMESTAMP_TYPE, "publish_time": _TIMESTAMP_TYPE}
_LOOKUP_FIELDS = {
    "message_id": pa.int64(),
    "id": pa.int64(),
    "serial_number": pa.int64(),
    "payload_time": pa.string(),
}
_CORE_FIELDS = {
    "message_id": pa.int64(),
    "id": pa.int64(),
    "color": pa.string(),
    "can_dance": pa.bool_(),
}
SCHEMAS = {
    "mixed_messages": {
        "message_id": pa.int64(),
        "payload": pa.string(),
        **_TIMESTAMP_FIELDS,
    },
    "core_topic": {
        "message_id": pa.int64(),
        "payload": pa.binary(),
        **_TIMESTAMP_FIELDS,
    },
    "lookup_topic": {
        "message_id": pa.int64(),
        "payload": pa.binary(),
        **_TIMESTAMP_FIELDS,
    },
    "core_events": {**_CORE_FIELDS, "payload_time": pa.string(), **_TIMESTAMP_FIELDS},
    "lookup_updates": {**_LOOKUP_FIELDS, **_TIMESTAMP_FIELDS},
    "lookup_archive": {**_LOOKUP_FIELDS, "event_time": _TIMESTAMP_TYPE},
    "events": {
        "event_id": pa.int64(),
        "ts": _TIMESTAMP_TYPE,
        "user_id": pa.int64(),
        "event_type": pa.string(),
        "value": pa.float64(),
    },
}

BASE_TIME = datetime(2025, 5, 1, tzinfo=UTC)

# Rows cluster around month boundaries and around days that are exactly one retention period apart.
_DAY_OFFSETS = (-92, -61, -60, -30, -7, -1, 0, 0, 1, 3, 30, 31, 61)
_SECOND_OFFSETS = (
    -3601,
    -60,
    -31,
    -30,
    -29.5,
    -20,
    -5,
    -1e-6,
    0,
    0,
    1e-6,
    0.5,
    5,
    10,
    29.999999,
    30,
    31,
    40,
    60,
    3600,
)
_DELAYS = (
    0,
    0,
    0,
    0,
    0.25,
    2,
    -3,
    30,
    45,
    600,
    600.000001,
    4000,
    30 * 86_400,
    45 * 86_400,
)
_IDS = (None, 0, -1, 2**63 - 1, -(2**63), *range(2, 60))
_HOT_ID = 1
_COLORS = (
    *(None, "", "red", "Red", "red ", "ros\xe9", "rose\N{COMBINING ACUTE ACCENT}"),
    *('so-called "sand"\\', "two\nlines\N{LINE SEPARATOR}", "\N{LARGE GREEN CIRCLE}"),
)
_BAD_TIMES = (
    None,
    "",
    "2025-05-01T00:00:00",
    "2025-02-30T00:00:00Z",
    "2025-05-01T00:00:00.123456789Z",
)
# Intentionally malformed.
_BAD_PAYLOADS = (
    None,
    "",
    "{",
    "[]",
    "{}",
    "null",
    "{} {}",
    "{'id':1}",
    '{"id":1,"color":2}',
    '{"serial_number":"x"}',
)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all standard tables as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate tables with many ties, nulls and boundary timestamps.

    One hot key accounts for a third of the rows, and one message is heavily duplicated.
    """
    rng = random.Random(seed)
    core_rows = _rows(rng, 500)
    lookup_rows = _rows(rng, 170)
    archive_rows = _rows(rng, 60)
    events = [
        {
            "event_id": row["message_id"] // 2,
            "ts": rng.choice([None, *[row["event_time"]] * 20]),
            "user_id": row["id"],
            "event_type": rng.choice(
                ["click", "click", "purchase", "Click", "view", None]
            ),
            "value": rng.choice([None, float("nan"), 1.5, -2.0]),
        }
        for row in _rows(rng, 500)
    ]
    return {
        "core_events": core_rows,
        "lookup_updates": lookup_rows,
        "lookup_archive": archive_rows
        + [
            {**row, "serial_number": 999}
            for row in lookup_rows
            if row["message_id"] > 60
        ][:20],
        "mixed_messages": _make_messages(rng, 500, lookup_share=0.3, encode=False),
        "core_topic": _make_messages(rng, 400, lookup_share=0.05, encode=True),
        "lookup_topic": _make_messages(rng, 150, lookup_share=0.95, encode=True),
        "events": events,
    }


def _make_distinct_rows(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for message_id in rng.sample(range(count), count):
        event_time = BASE_TIME + timedelta(
            days=rng.choice(_DAY_OFFSETS), seconds=rng.choice(_SECOND_OFFSETS)
        )
        tz = timezone(timedelta(minutes=rng.choice([0, 120, -210, 345, 1080])))
        payload_time = rng.choice(
            [
                event_time,
                event_time,
                BASE_TIME,
                event_time + timedelta(days=rng.choice([-2, 1, 400])),
            ]
        )
        row = {
            "id": _HOT_ID if rng.random() < 1 / 3 else rng.choice(_IDS),
            "color": rng.choice(_COLORS),
            "can_dance": rng.choice([True, False, None]),
            "serial_number": rng.choice(
                [0, rng.randrange(-5, 200)] if rng.random() < 0.2 else range(200)
            ),
            "payload_time": (
                rng.choice(_BAD_TIMES)
                if rng.random() < 0.1
                else payload_time.astimezone(tz).isoformat()
            ),
            "event_time": event_time,
        }
        content = rng.choice(rows) if rows and rng.random() < 0.05 else row
        publish_time = content["event_time"] + timedelta(seconds=rng.choice(_DELAYS))
        rows.append({**content, "message_id": message_id, "publish_time": publish_time})
    return rows


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    duplicates = rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (
        len(rows) // 5
    )
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _rows(rng: random.Random, count: int) -> list[dict]:
    return _add_duplicates(rng, _make_distinct_rows(rng, count))


def _make_messages(
    rng: random.Random, count: int, lookup_share: float, encode: bool
) -> list[dict]:
    rows = _make_distinct_rows(rng, count)
    for row in rows:
        field_sets = [
            ["color", "can_dance"],
            ["serial_number"],
            ["color", "can_dance", "serial_number"],
        ]
        (field_names,) = rng.choices(field_sets, [1 - lookup_share, lookup_share, 0.05])
        payload = json.dumps(
            {
                "timestamp": row["payload_time"],
                **{name: row[name] for name in ("id", *field_names)},
            }
        )
        payload = rng.choice(_BAD_PAYLOADS) if rng.random() < 0.08 else payload
        row["payload"] = payload
        if encode and payload is not None:
            row["payload"] = payload.encode().replace(b"Red", b"R\xffd")
    return _add_duplicates(rng, rows)
