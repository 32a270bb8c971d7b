"""Tests for message decoding and validation. All payloads are synthetic, and many are deliberately malformed."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from holdover.functions.times import to_epoch_micros, offset_minutes, parse_payload_time
from holdover.operators.messages import (
    label_mixed_source,
    label_and_union_topics,
    validate,
)
from holdover.plans.formats import profile_members
from holdover.sources.schemas import BINARY_MESSAGE_SCHEMA
from holdover.sources.topics import kafka_records_to_messages

NOW = datetime(2025, 5, 1, tzinfo=UTC)
TIMESTAMP_JSON = '"2025-05-01T02:00:00+02:00"'

VALID_TIMESTAMPS = [
    "2025-05-01T10:19:27Z",
    "2025-05-01T10:19:27+00:00",
    "2025-05-01T10:19:27-00:00",
    "2025-05-01T10:19:27.5-05:30",
    "2025-05-01T10:19:27.000001+0545",
    "2025-05-01T10:19:27-0030",
    "2024-02-29T23:59:59.999999+18:00",
    "1969-12-31T23:59:59.25-1800",
    "1582-10-10T00:00:00Z",
    "0001-01-02T00:00:00Z",
    "9999-12-30T23:59:59Z",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-05-01",
    "2025-05-01T10:19:27",
    "2025-05-01 10:19:27Z",
    "2025-05-01t10:19:27z",
    " 2025-05-01T10:19:27Z",
    "2025-05-01T10:19:27Z\n",
    "2025-05-01T10:19Z",
    "2025-5-1T10:19:27Z",
    "2025-05-01T10:19:27.Z",
    "2025-05-01T10:19:27.1234567Z",
    "2025-05-01T10:19:27+02",
    "2025-05-01T10:19:27+02:60",
    "2025-05-01T10:19:27+18:01",
    "2025-05-01T10:19:27+02:00:00",
    "2025-02-29T10:19:27Z",
    "2025-13-01T10:19:27Z",
    "2025-05-01T24:00:00Z",
    "2025-05-01T23:59:60Z",
    "\N{ARABIC-INDIC DIGIT TWO}025-05-01T10:19:27Z",
]


def core(id="1", color='"red"', can_dance="true", timestamp=TIMESTAMP_JSON) -> str:
    return (
        f'{{"id":{id},"color":{color},"can_dance":{can_dance},"timestamp":{timestamp}}}'
    )


def lookup(serial_number="75", id="1", timestamp=TIMESTAMP_JSON) -> str:
    return f'{{"id":{id},"serial_number":{serial_number},"timestamp":{timestamp}}}'


def create_messages_df(spark, payloads):
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    return spark.createDataFrame(
        [(message_id, payload, NOW, NOW) for message_id, payload in enumerate(encoded)],
        BINARY_MESSAGE_SCHEMA,
    )


def parse_payloads(spark, payloads, *columns) -> dict:
    """Parse and validate the payloads, mapping each one to the given columns of its output rows."""
    rows = (
        validate(label_mixed_source(create_messages_df(spark, payloads)))
        .orderBy("kind")
        .collect()
    )
    return {
        payload: [
            tuple(row[name] for name in columns)
            for row in rows
            if row.message_id == message_id
        ]
        for message_id, payload in enumerate(payloads)
    }


def test_parses_payload_timestamps_and_offsets(spark):
    input_df = spark.createDataFrame(
        [(text,) for text in VALID_TIMESTAMPS + INVALID_TIMESTAMPS], "text string"
    )
    parsed_time = parse_payload_time(F.col("text"))
    result_df = input_df.select(
        "text",
        F.unix_micros(parsed_time),
        F.when(parsed_time.isNotNull(), offset_minutes(F.col("text"))),
    )
    expected_times = {text: datetime.fromisoformat(text) for text in VALID_TIMESTAMPS}
    assert {text: (micros, offset) for text, micros, offset in result_df.collect()} == {
        **{
            text: (to_epoch_micros(dt), dt.utcoffset().total_seconds() / 60)
            for text, dt in expected_times.items()
        },
        **dict.fromkeys(INVALID_TIMESTAMPS, (None, None)),
    }


def test_payload_must_be_single_strict_json_object(spark):
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "17",
            '"ping"',
            "timeout",
            f"[{core()}]",
            core()[:-1],
            core().replace('"', "'"),
        ),
        *(
            core() + suffix
            for suffix in (
                core(),
                "x",
                ",",
                ",0",
                "]",
                ",0]",
                "\x00",
                "// note",
                "\N{NO-BREAK SPACE}",
            )
        ),
        "\N{BYTE ORDER MARK}" + core(),
        core()[:-1] + ",}",
        *(
            core(id=number)
            for number in ("01", "+1", "1.", ".5", "NaN", "Infinity", "0x1")
        ),
        *(core(color=text) for text in ('"a\nb"', r'"\x41"', r'"\u12"')),
        core(can_dance="True"),
        *(
            core().encode().replace(b"red", invalid_utf8)
            for invalid_utf8 in (b"\xff", b"\xc0\x80", b"\xed\xa0\x80", b"\xe2\x82")
        ),
        core().encode("utf-16"),
    ]
    expected = dict.fromkeys(payloads, [("unknown", "unreadable", None)])
    assert parse_payloads(spark, payloads, "kind", "reason", "member") == expected


def test_message_kind_is_inferred_from_presence_of_top_level_fields(spark):
    expected = {
        "{}": [],
        '{"id":1,"Color":"red","serialNumber":7}': [],
        f'{{"id":1,"body":{core()}}}': [],
        f" \t\r\n{core(color='null')}\n": [("core", None)],
        core().replace("color", r"\u0063olor"): [("core", None)],
        core()[:-1] + ',"serial_number":7}': [("core", None), ("lookup", None)],
        core()[:-1]
        + ',"serial_number":null}': [("core", None), ("lookup", "bad_value")],
    }
    assert parse_payloads(spark, expected, "kind", "reason") == expected


def test_validation_reports_first_invalid_field(spark):
    expected = {
        '{"color":7}': [("missing", "id")],
        '{"id":1,"color":7}': [("bad_value", "color")],
        '{"id":1,"color":null}': [("missing", "can_dance")],
        '{"id":1,"color":null,"can_dance":null}': [("missing", "timestamp")],
        **{
            core(id=invalid): [("bad_value", "id")]
            for invalid in ("null", '"1"', "1.0", "1e0", "true", str(2**63), "9" * 50)
        },
        **{
            core(can_dance=invalid): [("bad_value", "can_dance")]
            for invalid in ("1", '"true"', "[]")
        },
        core(timestamp="1746057600"): [("bad_value", "timestamp")],
        **{
            core(timestamp=unchecked): [(None, None)]
            for unchecked in ("null", '"yesterday"')
        },
        **{
            lookup(timestamp=invalid): [("bad_value", "timestamp")]
            for invalid in ("null", '"yesterday"')
        },
        '{"id":1,"serial_number":7}': [("missing", "timestamp")],
        lookup('"x"', timestamp="null"): [("bad_value", "serial_number")],
    }
    assert parse_payloads(spark, expected, "reason", "member") == expected


def test_serial_numbers_are_coerced_to_integers(spark):
    expected = {
        **dict.fromkeys(["75", "75.9", "7.59e1", "7590E-2"], 75),
        **dict.fromkeys(['"75"', '" 75 "', '"+75"', '"0075"', f'"{75:032d}"'], 75),
        **dict.fromkeys(["-75", "-75.9", '"-75"'], -75),
        **dict.fromkeys(["0", "-0", "-0.5", "1e-400"], 0),
        **dict.fromkeys(
            [str(2**63 - 1), f"{2**63 - 1}.9", f'"{2**63 - 1}"'], 2**63 - 1
        ),
        **dict.fromkeys([str(-(2**63)), f'"{-(2**63)}"'], -(2**63)),
        **dict.fromkeys(["null", "true", "[75]", "{}"], None),
        **dict.fromkeys(
            ['""', '"75.5"', '"7 5"', '"7_5"', '"1e3"', '"+"', r'"\t75"'], None
        ),
        **dict.fromkeys(
            [
                str(2**63),
                str(-(2**63) - 1),
                f'"{2**63}"',
                "1e19",
                "-1e19",
                "1e400",
                "9" * 50,
            ],
            None,
        ),
    }
    actual = parse_payloads(spark, [lookup(text) for text in expected], "serial_number")
    assert {text: actual[lookup(text)][0][0] for text in expected} == expected


def test_decodes_values_and_keeps_last_duplicate_key(spark):
    expected = {
        core(str(-(2**63)), r'"a\"\\\n\u00e9\ud83d\udfe2"', "false"): [
            (-(2**63), 'a"\\\n\xe9\U0001f7e2', False)
        ],
        core(color='"null"', can_dance="null"): [(1, "null", None)],
        '{"id":"x","color":1,' + core(id="2")[1:]: [(2, "red", True)],
        core(color=f'"{"x" * 100_000}"'): [(1, "x" * 100_000, True)],
    }
    assert parse_payloads(spark, expected, "id", "color", "can_dance") == expected


def test_each_topic_validates_only_its_own_message_kind(spark):
    messages_df = create_messages_df(
        spark, [core(), lookup(), core(id="null"), lookup(id="null")]
    )
    rows = (
        validate(label_and_union_topics(messages_df, messages_df))
        .select("source", "message_id")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        ("core_topic", 0),
        ("core_topic", 2),
        ("lookup_topic", 1),
        ("lookup_topic", 3),
    ]


def test_profile_reports_json_type_of_each_field(spark):
    payload = '{"s":"1","i":1,"d":1.5,"e":1e99,"b":false,"n":null,"o":{"x":1},"a":[1],"":{},"A":[],"r":1,"r":"last"}'
    profile_df = profile_members(
        label_mixed_source(create_messages_df(spark, [payload, "{}", "[1]"]))
    )
    assert dict(profile_df.select("member", "json_type").collect()) == {
        **dict.fromkeys("sr", "string"),
        **dict.fromkeys("ide", "number"),
        **dict.fromkeys(["o", ""], "object"),
        **dict.fromkeys("aA", "array"),
        "b": "boolean",
        "n": "null",
    }


def test_missing_required_column_raises_type_error(spark):
    with pytest.raises(TypeError, match="event_time is missing"):
        label_mixed_source(create_messages_df(spark, []).drop("event_time"))


def test_converts_kafka_records_to_messages(spark):
    headers_type = "array<struct<key string, value binary>>"
    schema = f"value binary, partition int, offset long, timestamp timestamp, headers {headers_type}"
    records = [
        (b"{}", 0, 1, NOW, None),
        (b"{}", 1, 1, NOW, [("event_time", b"2025-04-30T23:59:58Z")]),
    ]
    messages_df = kafka_records_to_messages(spark.createDataFrame(records, schema))
    delay = F.unix_seconds("publish_time") - F.unix_seconds("event_time")
    rows = label_mixed_source(messages_df).select("message_id", delay).collect()
    assert [delay for _, delay in sorted(rows)] == [0, 2] and rows[
        0
    ].message_id != rows[1].message_id
