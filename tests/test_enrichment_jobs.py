"""End-to-end tests of the enrichment jobs, from JSON messages to output, through the Python API and the CLI.

All messages are synthetic.
"""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdover import AppendTable, Watermark
from holdover.cli import main
from holdover.functions.times import EPOCH
from holdover.jobs import ingest
from holdover.jobs.enrichment import enrich_mixed
from holdover.sources.schemas import BINARY_MESSAGE_SCHEMA
from holdover.sources.tables import stream_files
from holdover.streaming.taps import TapReport
from tests.feeds import SCHEMAS, write_tables


def stamp(second: int) -> str:
    return f"2023-05-28T10:19:{second}+00:00"


def core(id: int, color: str, can_dance: bool, second: int) -> str:
    return json.dumps(
        {"id": id, "color": color, "can_dance": can_dance, "timestamp": stamp(second)}
    )


def lookup(id: int, serial_number: int, second: int) -> str:
    return json.dumps(
        {"id": id, "serial_number": serial_number, "timestamp": stamp(second)}
    )


# Sample input as (event time in seconds, payload) pairs, and the expected enriched rows.
CORE_MESSAGES = [
    (0, core(123, "gold", True, 27)),
    (4, core(124, "blue", False, 28)),
    (6, core(125, "grey", True, 29)),
    (6, core(123, "yellow", True, 29)),
]
LOOKUP_MESSAGES = [
    (0, lookup(123, 321, 27)),
    (4, lookup(124, 422, 28)),
    (6, lookup(125, 521, 29)),
    (6, lookup(123, 322, 29)),
]
EXPECTED_ENRICHED_ROWS = [
    (123, "gold", True, 322, stamp(27)),
    (123, "yellow", True, 322, stamp(29)),
    (124, "blue", False, 422, stamp(28)),
    (125, "grey", True, 521, stamp(29)),
]
# Deliberately malformed JSON, a heartbeat, and a core with no matching lookup.
EDGE_CASE_MESSAGES = [
    (1, '{"id": 1, "col'),
    (2, '{"id": 1, "status": "alive"}'),
    (3, core(999, "red", True, 27)),
]


def publish(topic_path: Path, messages: list[tuple[int, str]]) -> str:
    topic_path.mkdir(exist_ok=True)
    file_index = len(list(topic_path.iterdir()))
    rows = [
        {"message_id": 100 * file_index + offset, "payload": payload.encode()}
        | dict.fromkeys(
            ["event_time", "publish_time"], EPOCH + timedelta(seconds=event_seconds)
        )
        for offset, (event_seconds, payload) in enumerate(messages)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS["core_topic"])),
        topic_path / f"{file_index}.parquet",
    )
    return str(topic_path)


def stored(spark, table_path: Path, *columns: str) -> list[tuple]:
    return sorted(
        map(
            tuple,
            AppendTable(spark, str(table_path))
            .read()
            .select(*columns or "*")
            .collect(),
        )
    )


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_enriches_each_core_with_latest_lookup_at_release_time(spark, tmp_path, caplog):
    messages_df = stream_files(
        spark,
        publish(
            tmp_path / "topic", CORE_MESSAGES + LOOKUP_MESSAGES + EDGE_CASE_MESSAGES
        ),
        BINARY_MESSAGE_SCHEMA,
    )
    enrich_mixed(
        messages_df, str(tmp_path), AppendTable(spark, str(tmp_path / "output")).append
    ).finish()
    assert stored(spark, tmp_path / "output") == EXPECTED_ENRICHED_ROWS
    assert stored(spark, tmp_path / "quarantine", "reason", "payload") == [
        ("unreadable", b'{"id": 1, "col')
    ]
    assert stored(spark, tmp_path / "unmatched", "id", "color") == [(999, "red")]
    assert (
        "messages quarantined: 1" in caplog.text
        and "cores released without a lookup: 1" in caplog.text
    )


def test_late_core_is_enriched_and_stale_lookup_is_ignored(spark, tmp_path):
    def create_job():
        messages_df = stream_files(
            spark, str(tmp_path / "topic"), BINARY_MESSAGE_SCHEMA
        )
        table = AppendTable(spark, str(tmp_path / "output"))
        return enrich_mixed(
            messages_df, str(tmp_path), table.append, watermark=Watermark(0)
        )

    publish(tmp_path / "topic", CORE_MESSAGES + LOOKUP_MESSAGES)
    create_job().catch_up()
    publish(
        tmp_path / "topic",
        [(0, core(124, "violet", False, 27)), (0, lookup(124, 421, 27))],
    )
    create_job().finish()
    assert stored(spark, tmp_path / "output") == sorted(
        [*EXPECTED_ENRICHED_ROWS, (124, "violet", False, 422, stamp(27))]
    )


def test_default_sink_is_console(spark, tmp_path, capsys):
    run(
        "enrich-mixed",
        publish(tmp_path / "topic", CORE_MESSAGES + LOOKUP_MESSAGES),
        "--work-folder",
        tmp_path,
        "--until",
        "finished",
    )
    assert f"|123|gold|true|322|{stamp(27)}|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_console_sink_prints_every_row(spark, tmp_path, capsys):
    core_messages = [(1, core(123, f"shade {i}", True, 27)) for i in range(1500)]
    run(
        "enrich-mixed",
        publish(tmp_path / "topic", core_messages + LOOKUP_MESSAGES),
        "--work-folder",
        tmp_path,
        "--until",
        "finished",
    )
    output_lines = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|123|")
    ]
    assert sorted(output_lines) == sorted(
        f"|123|shade {i}|true|322|{stamp(27)}|" for i in range(1500)
    )


def test_messages_per_batch_sets_kafka_max_offsets_per_trigger(
    spark, tmp_path, monkeypatch
):
    def fake_subscribe_kafka(_, *args, **options):
        raise ConnectionError(args, options)

    monkeypatch.setattr("holdover.cli.subscribe_kafka", fake_subscribe_kafka)
    with pytest.raises(ConnectionError) as exc_info:
        run(
            "enrich-mixed",
            "kafka://broker:9092/mixed",
            "--work-folder",
            tmp_path,
            "--messages-per-batch",
            500,
        )
    assert exc_info.value.args == (
        ("broker:9092", "mixed"),
        {"maxOffsetsPerTrigger": 500},
    )


def test_two_clock_job_writes_expected_rows(spark, tmp_path):
    topics = publish(tmp_path / "cores", CORE_MESSAGES + EDGE_CASE_MESSAGES), publish(
        tmp_path / "lookups", LOOKUP_MESSAGES
    )
    run(
        "enrich-live",
        *topics,
        "--output",
        tmp_path / "output",
        "--work-folder",
        tmp_path,
        "--until",
        "finished",
    )
    assert [
        row[:5] for row in stored(spark, tmp_path / "output")
    ] == EXPECTED_ENRICHED_ROWS
    assert stored(spark, tmp_path / "quarantine", "reason") == [("unreadable",)]


def test_strict_mode_fails_real_time_job_on_malformed_message(spark, tmp_path):
    topics = publish(tmp_path / "cores", EDGE_CASE_MESSAGES), publish(
        tmp_path / "lookups", LOOKUP_MESSAGES
    )
    with pytest.raises(StreamingQueryException, match="bad message.*unreadable"):
        run(
            "enrich-real-time",
            *topics,
            tmp_path / "out",
            "--strict",
            "--work-folder",
            tmp_path,
            "--until",
            "finished",
        )


def test_strict_mode_fails_mixed_job_on_malformed_message(spark, tmp_path):
    topic = publish(tmp_path / "topic", CORE_MESSAGES + EDGE_CASE_MESSAGES)
    with pytest.raises(StreamingQueryException, match="bad message.*unreadable"):
        run(
            "enrich-mixed",
            topic,
            "--strict",
            "--work-folder",
            tmp_path,
            "--until",
            "finished",
        )


def test_two_topic_job_resumes_from_work_folder(spark, tmp_path):
    topics = publish(
        tmp_path / "cores", CORE_MESSAGES[:2] + LOOKUP_MESSAGES[2:]
    ), publish(tmp_path / "lookups", LOOKUP_MESSAGES[:2] + CORE_MESSAGES)
    command = [
        "enrich-topics",
        *topics,
        tmp_path / "output",
        "--work-folder",
        tmp_path / "work",
        "--delay-seconds",
        0,
    ]
    run(*command, "--until", "caught-up")
    publish(tmp_path / "cores", CORE_MESSAGES[2:])
    publish(tmp_path / "lookups", LOOKUP_MESSAGES[2:])
    run(*command, "--until", "finished")
    assert stored(spark, tmp_path / "output") == EXPECTED_ENRICHED_ROWS


def test_real_time_job_writes_expected_rows_with_emit_timestamp(spark, tmp_path):
    topics = publish(tmp_path / "cores", CORE_MESSAGES + EDGE_CASE_MESSAGES), publish(
        tmp_path / "lookups", LOOKUP_MESSAGES
    )
    run(
        "enrich-real-time",
        *topics,
        tmp_path / "output",
        "--work-folder",
        tmp_path / "work",
        "--until",
        "finished",
    )
    rows = stored(spark, tmp_path / "output")
    assert [row[:-1] for row in rows] == EXPECTED_ENRICHED_ROWS and all(
        row[-1].year > 2023 for row in rows
    )
    assert stored(spark, tmp_path / "work" / "unmatched", "id") == [(999,)]
    assert stored(spark, tmp_path / "work" / "quarantine", "reason") == [
        ("unreadable",)
    ]


def test_prewarm_messages_can_be_used_as_lookup_topic(spark, tmp_path):
    archive_rows = [
        {
            **json.loads(payload),
            "message_id": i,
            "payload_time": json.loads(payload)["timestamp"],
            "event_time": EPOCH,
        }
        for i, (_, payload) in enumerate(LOOKUP_MESSAGES)
    ]
    write_tables(tmp_path, lookup_archive=archive_rows)
    run("publish-prewarm", tmp_path / "lookup_archive.parquet", tmp_path / "lookups")
    topics = publish(tmp_path / "cores", CORE_MESSAGES), tmp_path / "lookups"
    run(
        "enrich-topics",
        *topics,
        tmp_path / "output",
        "--work-folder",
        tmp_path / "work",
        "--until",
        "finished",
    )
    assert stored(spark, tmp_path / "output") == EXPECTED_ENRICHED_ROWS


def test_ingestion_resumes_after_restart(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "output"))
    for messages in (
        CORE_MESSAGES[:2] + EDGE_CASE_MESSAGES[:2],
        CORE_MESSAGES[2:] + LOOKUP_MESSAGES,
    ):
        messages_df = stream_files(
            spark, publish(tmp_path / "topic", messages), BINARY_MESSAGE_SCHEMA
        )
        ingest.ingest_cores(messages_df, table, str(tmp_path)).catch_up()
    assert stored(spark, tmp_path / "output", "id", "color", "current_serial") == [
        (*row[:2], 0) for row in EXPECTED_ENRICHED_ROWS
    ]
    assert len(stored(spark, tmp_path / "quarantine")) == 1


def test_taps_accumulate_counts_across_micro_batches_and_pass_rows_through(
    spark, tmp_path
):
    for messages in (CORE_MESSAGES, LOOKUP_MESSAGES, EDGE_CASE_MESSAGES):
        topic = publish(tmp_path / "topic", messages)
    table = AppendTable(spark, str(tmp_path / "output"))
    messages_df = stream_files(
        spark, topic, BINARY_MESSAGE_SCHEMA, maxFilesPerTrigger=1
    )
    job = ingest.split_with_taps(messages_df, table.append, str(tmp_path))
    with TapReport(spark) as report:
        totals = report.totals(job.catch_up())
    assert totals == {
        "read": 11,
        "decoded": 10,
        "core": 5,
        "lookup": 4,
        "merged": 9,
        "discarded": 2,
    }
    assert (table.deliveries(), table.read().count()) == (3, 9)


def test_cli_lists_and_runs_queries(spark, data_root, tmp_path, capsys):
    run("list")
    assert "hot_keys " in capsys.readouterr().out
    run("query", "hot_keys", data_root / "sf0.001", "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 20
