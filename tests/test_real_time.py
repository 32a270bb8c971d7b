"""Test streaming enrichment with wall-clock timers."""

from __future__ import annotations

import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from holdover import AppendTable, Clock, Layout, RealTimeEnrichment, Rules
from holdover.sources.topics import FolderTopic
from tests.model import MICROS_PER_SECOND, core, create_events_df, lookup

LAYOUT = Layout(carry=("message_id", "event_time"))


@pytest.fixture
def publish(spark, topic):
    return lambda *events: topic.publish(create_events_df(spark, list(events)))


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(
        spark, str(tmp_path / "topic"), create_events_df(spark, []).schema.toDDL()
    )


@pytest.fixture
def table(spark, tmp_path) -> AppendTable:
    return AppendTable(spark, str(tmp_path / "output"))


@pytest.fixture
def job(topic, table, tmp_path):
    return lambda rules, **options: RealTimeEnrichment(
        topic.subscribe(),
        table.append,
        str(tmp_path / "work"),
        LAYOUT,
        rules,
        **options,
    )


def serials(table: AppendTable) -> list[tuple]:
    return sorted(
        map(tuple, table.read().select("message_id", "serial_number").collect())
    )


def test_idle_key_is_flushed_on_buffer_timeout(publish, job, table):
    publish(core(1, 0), lookup(7, 0), core(2, 0, id=2))
    start_time = time.time()
    job(Rules(3, 600, buffer_from=Clock.ARRIVAL)).finish()
    assert serials(table) == [(1, 7), (2, None)]
    for flushed_at, emitted_at in (
        table.read().selectExpr("double(flushed_at)", "double(emitted_at)").collect()
    ):
        assert start_time + 3 <= flushed_at <= emitted_at <= time.time()


def test_buffered_cores_survive_restart_and_match_later_lookup(publish, job, table):
    publish(core(1, 0), core(1, 0))
    job(Rules(300, 600, buffer_from=Clock.ARRIVAL)).catch_up()
    assert serials(table) == []

    # The first lookup resets the deadline. Use a short buffer so the test can wait for the flush.
    publish(lookup(7, 0), core(2, 0))
    job(Rules(1, 600, buffer_from=Clock.ARRIVAL)).finish()
    assert serials(table) == [(1, 7), (1, 7), (2, 7)]


def test_keys_expire_by_event_time_even_when_prewarmed(spark, publish, job, table):
    prewarm_df = create_events_df(
        spark, [lookup(5, 1, id=2), lookup(6, 950, id=3)]
    ).drop("kind", "publish_time")
    publish(
        core(1, 1),
        lookup(7, 2),
        core(2, 1000),
        core(3, 1000, id=2),
        core(4, 1000, id=3),
        lookup(8, 5, id=4),
    )
    job(Rules(0, 100), known=prewarm_df).catch_up()
    # Key 4's events are close in event time, but the watermark has already passed its expiry.
    publish(core(5, 10, id=4), core(6, 990, id=3))
    job(Rules(0, 100), known=prewarm_df).catch_up()
    assert serials(table) == [(1, 7), (2, None), (3, None), (4, 6), (5, None), (6, 6)]


def test_hot_key_uses_single_deadline_and_latest_lookup(
    spark, publish, job, table, tiny_slices
):
    prewarm_df = create_events_df(
        spark, [lookup(6, 0, version=1), lookup(5, 0, version=9, id=2)]
    ).drop("kind", "publish_time")
    cores = [core(i, i + 0.000001, id=1 + i % 2) for i in range(200)]
    publish(
        *cores,
        lookup(8, 0, version=5),
        lookup(7, 1, version=4),
        lookup(9, 1, version=8, id=2),
    )
    job(Rules(), known=prewarm_df).finish()
    time_exprs = "unix_micros(event_time)", "unix_seconds(flushed_at)"
    rows = table.read().selectExpr("message_id", *time_exprs, "serial_number").collect()
    assert sorted(rows) == [
        (i, i * MICROS_PER_SECOND + 1, 30 + i % 2, [8, 5][i % 2]) for i in range(200)
    ]


def test_late_cores_of_hot_key_are_added_to_open_buffer(
    publish, job, table, tiny_slices
):
    now, rules = int(time.time()), Rules(3600)
    publish(core(0, now))
    job(rules).catch_up()
    publish(*[core(i, now - 7200, arrives=now) for i in range(1, 100)])
    job(rules).catch_up()
    assert serials(table) == []

    # The first lookup resets the deadline, in this case to a time in the past.
    publish(lookup(7, now - 5000, arrives=now))
    job(rules).catch_up()
    flush_counts_df = (
        table.read().groupBy("serial_number", F.unix_seconds("flushed_at")).count()
    )
    assert flush_counts_df.collect() == [(7, now - 1400, 100)]


def test_unknown_event_kind_fails_job(publish, job):
    publish(replace(lookup(7, 0), kind="heartbeat"))
    with pytest.raises(
        StreamingQueryException, match="neither a core nor a lookup: heartbeat"
    ):
        job(Rules()).catch_up()
