"""Test batch job and table writer output, and that reruns neither duplicate nor lose data."""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdover.cli import main
from holdover.functions.times import is_before
from holdover.jobs import ingest, lookups, warehouse
from holdover.operators.events import usable_events
from holdover.operators.messages import label_and_union_topics
from holdover.operators.replay import replay
from holdover.plans.outcomes import with_latest_serial
from holdover.queries import warehouse_sql
from holdover.rules import FULL_CORE_LAYOUT
from holdover.session import temporary_settings
from holdover.sinks import versions
from holdover.sinks.versions import VersionedTable
from holdover.sources.tables import Feeds
from holdover.storage import Folder, materialise
from holdover.streaming.job import StreamJob
from tests.compare import assert_same_rows, to_multiset, connect_duckdb
from tests.feeds import BASE_TIME, make_edge_case_tables, write_tables

TABLES = make_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory) -> Feeds:
    return Feeds(spark, write_tables(tmp_path_factory.mktemp("tables"), **TABLES))


def check(feeds: Feeds, actual_df, reference_sql: str) -> None:
    assert_same_rows(
        actual_df.toArrow(),
        connect_duckdb(feeds.folder).sql(reference_sql).to_arrow_table(),
    )


def test_backfill_overwrites_only_affected_partitions_in_both_tables(
    spark, feeds, tmp_path
):
    cores_df, updates_df = feeds.read_typed()
    warehouse.backfill(cores_df, updates_df.limit(0), str(tmp_path))
    main(
        [
            "backfill",
            feeds.path("core_events"),
            feeds.path("lookup_updates"),
            str(tmp_path),
        ]
    )
    is_before_cutoff = is_before("event_time", BASE_TIME - timedelta(days=45))
    result_df = warehouse.backfill(
        cores_df.filter(is_before_cutoff), updates_df, str(tmp_path)
    )
    check(feeds, result_df, warehouse_sql.ENRICH_BACKFILL_TABLE)

    for table, matched in (("enriched", True), ("unmatched", False)):
        assert (tmp_path / f"table={table}" / "flush_date=2025-05-01").is_dir()
        table_df = spark.read.parquet(str(tmp_path / f"table={table}"))
        assert table_df.select("matched").distinct().collect() == [(matched,)]


def test_backfill_clears_partition_when_all_cores_move_to_other_table(feeds, tmp_path):
    cores_df, updates_df = feeds.read_typed()
    total_rows = warehouse.backfill(cores_df, updates_df, str(tmp_path)).count()
    unmatched_df = warehouse.backfill(cores_df, updates_df.limit(0), str(tmp_path))
    assert unmatched_df.groupBy("matched").count().collect() == [(False, total_rows)]


def test_backfill_validates_input_schema(feeds, tmp_path):
    cores_df, updates_df = feeds.read_typed()
    with pytest.raises(
        TypeError, match="lookups: serial_number is string, expected bigint"
    ):
        warehouse.backfill(
            cores_df, updates_df.withColumn("serial_number", F.lit("7")), str(tmp_path)
        )


def test_cores_are_recovered_once_across_retries(spark, feeds, tmp_path):
    cores_df, updates_df = feeds.read_typed()
    unmatched_df = (
        replay(usable_events(cores_df, updates_df), FULL_CORE_LAYOUT)
        .filter("NOT matched")
        .drop("serial_number", "matched")
    )
    path = str(tmp_path / "enriched")
    retry_table = VersionedTable(spark, str(tmp_path / "retry"))
    warehouse.recover_cores(
        unmatched_df,
        updates_df.filter(is_before("event_time", BASE_TIME)),
        path,
        retry_table,
    )
    warehouse.recover_cores(retry_table.read(), updates_df, path, retry_table)
    enriched_df = warehouse.recover_cores(unmatched_df, updates_df, path, retry_table)

    assert set(cores_df.columns) < set(enriched_df.columns)
    combined_df = enriched_df.unionByName(retry_table.read(), allowMissingColumns=True)
    result_df = combined_df.select(
        "message_id", "id", "flushed_at", "current_serial", "recovered_at"
    )
    check(feeds, result_df, warehouse_sql.RECOVER_UNMATCHED_CORES)


def test_refresh_is_idempotent_and_ignores_stale_updates(spark, feeds, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    updates_df = feeds.read("lookup_updates")
    warehouse.write_enriched(
        feeds.read("core_events"), feeds.read("lookup_archive"), table
    )
    for batch_df in (
        updates_df,
        updates_df,
        updates_df.filter(is_before("event_time", BASE_TIME)),
    ):
        warehouse.refresh_serials(table, batch_df)
    check(feeds, warehouse.read_enriched(table), warehouse_sql.REFRESH_ENRICHED_TABLE)


def test_json_export_round_trips(feeds, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the export")
    enriched_df = with_latest_serial(*feeds.read_typed())
    warehouse.export_json(enriched_df, str(tmp_path))
    rows = warehouse.export_json(enriched_df, str(tmp_path)).collect()

    files = (tmp_path / "enriched_json").glob("part-*")
    lines = [line for file in files for line in file.read_text("utf-8").splitlines()]
    assert sorted(lines) == sorted(row.row_json for row in rows)
    fields = ("id", "color", "can_dance", "current_serial")
    for row in rows:
        assert json.loads(row.row_json) == {
            "timestamp": row.payload_time,
            **{name: row[name] for name in fields},
        }
    assert rows and (tmp_path / "notes.txt").exists()


def test_quarantine_is_idempotent_and_preserves_raw_payloads(feeds, tmp_path):
    messages_df = label_and_union_topics(
        feeds.read("core_topic"), feeds.read("lookup_topic")
    )
    single_run = ingest.quarantine(messages_df, str(tmp_path / "once")).toArrow()
    ingest.quarantine(
        messages_df.filter(is_before("event_time", BASE_TIME)), str(tmp_path / "twice")
    )
    assert to_multiset(
        ingest.quarantine(messages_df, str(tmp_path / "twice")).toArrow()
    ) == to_multiset(single_run)

    topics = ("core_topic", "lookup_topic")
    published = {
        (topic, row["message_id"], row["payload"])
        for topic in topics
        for row in TABLES[topic]
    }
    assert (
        single_run.num_rows
        and set(to_multiset(single_run.select(["source", "message_id", "payload"])))
        <= published
    )


def test_compaction_quarantines_invalid_rows_and_preserves_prewarm_output(
    spark, feeds, tmp_path
):
    archive_df = feeds.read("lookup_archive")
    compacted_df = lookups.compact_archive(archive_df, str(tmp_path))
    before = (
        lookups.publish_prewarm(archive_df, str(tmp_path / "before")).read().toArrow()
    )
    after = (
        lookups.publish_prewarm(compacted_df, str(tmp_path / "after")).read().toArrow()
    )
    assert to_multiset(before) == to_multiset(after)
    skipped_df = spark.read.parquet(str(tmp_path / "skipped"))
    assert (
        skipped_df.count() > 0 and skipped_df.join(compacted_df, "message_id").isEmpty()
    )


def test_compaction_and_publishing_are_idempotent(spark, feeds, tmp_path):
    def compact_and_publish() -> list:
        compacted_df = lookups.compact_archive(
            feeds.read("lookup_archive"), str(tmp_path)
        )
        topic = lookups.publish_prewarm(
            feeds.read("lookup_archive"), str(tmp_path / "topic")
        )
        output_dfs = (
            compacted_df,
            spark.read.parquet(str(tmp_path / "skipped")),
            topic.read(),
        )
        return [to_multiset(df.toArrow()) for df in output_dfs]

    assert compact_and_publish() == compact_and_publish()


def create_key_value_df(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, value int")


def test_upserts_retain_only_last_two_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    for values in ({"a": 1, "b": 1}, {"b": -1}, {"c": 3}, {"a": 4}):
        table.upsert(create_key_value_df(spark, **values), keep=F.col("value") > 0)
    assert dict(table.read().collect()) == {"a": 4, "c": 3}
    assert dict(table.read(version=2).collect()) == {"a": 1, "c": 3}
    assert dict(table.read(among=create_key_value_df(spark, a=0, z=0)).collect()) == {
        "a": 4
    }
    assert not table.exists(version=1) and not table.outdated()


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.replace(create_key_value_df(spark, a=1))
    table.upsert(create_key_value_df(spark, a=2))
    max(tmp_path.glob("*.json")).unlink()
    assert dict(table.read().collect()) == {"a": 1}
    table.upsert(create_key_value_df(spark, b=3))
    assert dict(table.read().collect()) == {"a": 1, "b": 3}


def test_oversized_buckets_are_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "_BUCKET_BYTES", 10_000)
    table = VersionedTable(spark, str(tmp_path), ["id"], n_buckets=2)
    table.replace(spark.range(10_000).withColumn("value", F.xxhash64("id")))
    table.upsert(spark.range(1).withColumn("value", F.col("id")))
    assert (
        len(table.read(among=spark.range(1)).inputFiles()) == 1
        and len(table.read().inputFiles()) > 10
    )
    assert table.read().count() == 10_000 and table.read(
        among=spark.range(1)
    ).collect() == [(0, 0)]


def test_folder_removes_only_files_it_created(spark, tmp_path):
    Folder(spark, str(tmp_path)).create_text("earlier", "kept")
    folder = Folder(spark, str(tmp_path))
    folder.create_text("own", "removed")
    with pytest.raises(FileExistsError):
        folder.create_text("earlier", "overwritten")
    folder.remove_created()
    assert folder.names() == ["earlier"] and folder.read_text("earlier") == "kept"


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with temporary_settings(spark, settings), temporary_settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file://")).is_relative_to(tmp_path) for file in files
    )


def test_micro_batch_cleans_up_scratch_tables(feeds, tmp_path):
    events_df, files = feeds.stream("events"), []
    StreamJob(
        events_df,
        lambda batch_df, _: files.extend(materialise(batch_df).inputFiles()),
        str(tmp_path),
    ).finish()
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
