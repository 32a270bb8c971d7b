"""Streaming enrichment matches the row-by-row reference model regardless of batching, restarts or failures."""

from __future__ import annotations

import shutil
from collections import Counter
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from holdover import (
    ANY_ORDER,
    AppendTable,
    Clock,
    EnrichmentStream,
    Layout,
    Rules,
    Watermark,
)
from holdover.sinks.versions import VersionedTable
from holdover.sources.topics import FolderTopic
from holdover.streaming.ordered import find_obsolete_paths
from tests.buckets import only_bucket_of
from tests.model import (
    MICROS_PER_SECOND,
    SHORT_WINDOW_RULES,
    core,
    create_events_df,
    compute_expected_rows,
    sort_events,
    lookup,
    generate_random_events,
    collect_result_rows,
)
from tests.parallel import started

LAYOUT = Layout(carry=("message_id",))
MULTI_KEY_EVENTS = generate_random_events(seed=6, keys=60, rows_per_key=40)


@dataclass
class StreamingJobHarness:
    """Test harness with an input topic, the streaming job that consumes it, and the job's output table."""

    spark: SparkSession
    folder: Path

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(
            self.spark,
            str(self.folder / "topic"),
            create_events_df(self.spark, []).schema.toDDL(),
        )

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.spark, str(self.folder / "output"))

    def publish(self, *events) -> None:
        self.topic.publish(create_events_df(self.spark, list(events)).coalesce(1))

    def job(
        self,
        rules: Rules = Rules(),
        watermark: Watermark = Watermark(0, follow_slowest=False),
        sink=None,
    ):
        events_df = self.topic.subscribe(maxFilesPerTrigger=1)
        return EnrichmentStream(
            events_df,
            sink or self.table.append,
            str(self.folder / "work"),
            LAYOUT,
            rules,
            watermark,
        )

    def output(self) -> Counter:
        return (
            Counter(collect_result_rows(self.table.read()))
            if self.table.deliveries()
            else Counter()
        )

    def serials(self) -> dict:
        return {message_id: serial for _, message_id, serial, _ in self.output()}


@pytest.fixture
def rig(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def streamed(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streamed")

    def run_in_six_batches(case: str) -> StreamingJobHarness:
        harness = StreamingJobHarness(spark, base_dir / case.replace(" ", "-"))
        rules = SHORT_WINDOW_RULES[case]
        for batch in batched(
            sort_events(MULTI_KEY_EVENTS, rules), len(MULTI_KEY_EVENTS) // 6 + 1
        ):
            harness.publish(*batch)
        harness.job(rules).finish(instalments=None)
        return harness

    yield from started(request, run_in_six_batches)


@pytest.mark.parametrize("case", SHORT_WINDOW_RULES)
def test_ordered_micro_batches_match_reference_model(case, streamed):
    harness = streamed[case].result()
    assert harness.table.deliveries() == 6
    assert harness.output() == Counter(
        compute_expected_rows(MULTI_KEY_EVENTS, SHORT_WINDOW_RULES[case])
    )


def test_hot_keys_are_sliced_within_a_micro_batch(rig, tiny_slices):
    rules = Rules(5, 20)
    events = sorted(generate_random_events(seed=7, keys=8), key=lambda row: row.event)
    for batch in batched(events, len(events) // 2 + 1):
        rig.publish(*batch)
    rig.job(rules).finish(instalments=None)
    assert rig.output() == Counter(compute_expected_rows(events, rules))


def test_out_of_order_batches_match_reference_model_with_any_order_watermark(rig):
    rules = Rules(5, 20)
    events = generate_random_events(seed=8)
    for batch in batched(events, len(events) // 3 + 1):
        rig.publish(*batch)
        rig.job(rules, ANY_ORDER).catch_up()
    assert not rig.output()
    rig.job(rules, ANY_ORDER).finish()
    assert rig.output() == Counter(compute_expected_rows(events, rules))


def test_restart_neither_flushes_nor_drops_buffered_rows(rig):
    rig.publish(lookup(7, 0), core(1, 10), core(2, 100))
    rig.job().catch_up()
    assert rig.serials() == {1: 7}

    rig.publish(lookup(8, 120), core(3, 500))
    resumed_query = rig.job().catch_up()
    assert rig.serials() == {1: 7, 2: 8}
    assert sum(progress.numInputRows for progress in resumed_query.recentProgress) == 2


@pytest.mark.parametrize("fails_in", ["the sink", "the state"])
def test_failed_micro_batch_is_retried_without_duplicates(rig, monkeypatch, fails_in):
    def fail_after(method):
        def wrapper(*args, **kwargs):
            method(*args, **kwargs)
            raise OSError("executor lost")

        return wrapper

    events = [
        lookup(7, 0),
        core(1, 10),
        core(2, 20),
        lookup(8, 35),
        core(3, 100),
        core(4, 110),
    ]
    rig.publish(*events[:3])
    rig.job().catch_up()
    rig.publish(*events[3:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="executor lost"
    ):
        table_cls, method_name = (
            (AppendTable, "append")
            if fails_in == "the sink"
            else (VersionedTable, "upsert")
        )
        patch.setattr(
            table_cls, method_name, fail_after(getattr(table_cls, method_name))
        )
        rig.job().catch_up()
    rig.job().finish()
    assert rig.output() == Counter(compute_expected_rows(events))


def test_late_rows_are_enriched_and_reported(rig, caplog):
    rig.publish(lookup(7, 950), core(1, 1000))
    rig.publish(core(2, 5), lookup(6, 4, version=-1), core(3, 1040))
    rig.job(Rules(30, 100)).finish(instalments=None)
    assert rig.output() == Counter(
        [
            (1, 1, 7, 1030 * MICROS_PER_SECOND),
            (1, 2, 7, 1030 * MICROS_PER_SECOND),
            (1, 3, 7, 1070 * MICROS_PER_SECOND),
        ]
    )
    retimed_df = AppendTable(rig.spark, str(rig.folder / "work" / "retimed")).read()
    assert sorted(
        retimed_df.selectExpr("message_id", "unix_seconds(taken_at)").collect()
    ) == [(2, 1000), (6, 1000)]
    assert "rows taken at the watermark: 2" in caplog.text


def test_future_event_time_does_not_make_other_rows_late(rig):
    events = [
        core(9, 40 * 86_400, arrives=0, id=2),
        lookup(7, 10),
        core(1, 20),
        core(2, 100),
    ]
    rig.publish(*events[:1])
    rig.publish(*events[1:])
    rig.job().finish(instalments=None)
    assert (
        rig.output() == Counter(compute_expected_rows(events))
        and not (rig.folder / "work" / "retimed").exists()
    )


def test_core_events_are_emitted_while_lookup_input_is_idle(rig):
    rig.publish(lookup(7, 0), *[core(hour, hour * 3600) for hour in range(1, 25)])
    rig.job(watermark=Watermark()).catch_up()
    assert rig.serials() == dict.fromkeys(range(1, 24), 7)


def test_watermark_follows_slowest_input(rig):
    rig.publish(lookup(7, 0, id=2), core(1, 10), core(2, 1000))
    rig.job(watermark=Watermark(0)).catch_up()
    assert not rig.output()
    rig.publish(lookup(8, 20), lookup(9, 900))
    rig.job(watermark=Watermark(0)).catch_up()
    assert rig.serials() == {1: 8}


def test_lookup_expired_by_very_late_row_is_not_restored(rig):
    rules = Rules(5, 100, order=Clock.ARRIVAL)
    batches = [
        [lookup(7, 0), core(9, 1, id=2)],
        [core(1, -500, arrives=10), core(8, 20, id=2)],
        [core(2, 30)],
    ]
    for batch in batches:
        rig.publish(*batch)
    rig.job(rules).finish(instalments=None)
    assert rig.serials() == {1: 7, 2: None, 8: None, 9: None}


def test_micro_batch_reads_and_writes_only_the_bucket_for_its_key(rig):
    rig.publish(*[lookup(key, 0, id=key) for key in range(100)], core(1, 1, id=3))
    rig.job().catch_up()
    rig.publish(core(2, 50, id=3), core(3, 200, id=3))
    with only_bucket_of(3, rig.folder / "work" / "state" / "lookups"):
        rig.job().catch_up()
    assert rig.serials() == {1: 3, 2: 3}


def test_obsolete_files_from_restarts_are_small_and_safe_to_delete(rig):
    events = [
        lookup(7, 0),
        *[core(message_id, 10 * message_id) for message_id in range(1, 300)],
    ]
    work_dir = rig.folder / "work"
    for batch in batched(events, 100):
        rig.publish(*batch)
        rig.job().catch_up()
    assert rig.spark.read.parquet(*map(str, (work_dir / "held").iterdir())).count() == 3

    for path in map(Path, find_obsolete_paths(rig.spark, str(work_dir))):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    assert [
        len(list((work_dir / name).glob("[!.]*")))
        for name in ("held", "progress", "state/waiting")
    ] == [1, 1, 4]
    rig.job().finish()
    assert rig.output() == Counter(compute_expected_rows(events))


def test_prewarmed_state_is_loaded_once_and_can_expire(rig):
    initial_lookups_df = create_events_df(
        rig.spark, [lookup(7, -10), lookup(8, -1000, id=2)]
    ).drop("kind", "publish_time")
    rig.publish(core(1, 0), core(2, 0, id=2))
    rig.job(Rules(5, 100)).prewarm(initial_lookups_df).catch_up()
    rig.job(Rules(5, 100)).prewarm(create_events_df(rig.spark, [lookup(9, 0)])).finish()
    assert rig.output() == Counter(
        [(1, 1, 7, 5 * MICROS_PER_SECOND), (2, 2, None, 5 * MICROS_PER_SECOND)]
    )


def test_finished_job_rejects_new_rows(rig):
    rig.job().finish()
    rig.job().finish()
    assert not rig.output()
    rig.publish(core(1, 0))
    with pytest.raises(StreamingQueryException, match="has finished"):
        rig.job().catch_up()


def test_start_runs_query_in_background(rig):
    query = rig.job().start(every="100 milliseconds")
    try:
        rig.publish(lookup(7, 0), core(1, 1), core(2, 99))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rig.serials() == {1: 7}


def test_job_cannot_resume_with_different_ordering_clock(rig):
    rig.job(Rules())
    with pytest.raises(
        ValueError, match="started with clock event_time, not publish_time"
    ):
        rig.job(Rules(order=Clock.ARRIVAL))
