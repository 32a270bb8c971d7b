"""Test the timer rules individually and against the row-by-row reference model."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from holdover import Clock, Layout, Rules, replay
from holdover.operators import handover
from holdover.operators.replay import (
    advance_timeline,
    get_released_cores,
    get_remaining_state,
    replay_buffer_lengths,
    build_timeline,
)
from holdover.operators.slicing import slice_hot_keys
from holdover.operators.timers import CLOCK
from holdover.session import temporary_settings
from tests.model import (
    MICROS_PER_SECOND,
    SHORT_WINDOW_RULES,
    core,
    create_events_df,
    compute_expected_rows,
    lookup,
    generate_random_events,
    get_release_states,
    collect_result_rows,
)

LAYOUT = Layout(carry=("message_id",))
DAYS_30 = 30 * 86_400

# Each case holds the input events and the expected (serial number, flush time in seconds) per core, by message ID.
EVENT_ORDER_CASES = {
    "a lookup within the buffer serves an earlier core": (
        [core(1, 0), lookup(7, 0.5)],
        [(7, 30)],
    ),
    "the deadline is floored to seconds": ([lookup(7, 0), core(1, 100.9)], [(7, 130)]),
    "the floor also holds before 1970": ([core(1, -0.5)], [(None, 29)]),
    "a row at the deadline still joins": (
        [core(1, 0), core(2, 30)],
        [(None, 30), (None, 30)],
    ),
    "a row just past it opens the next buffer": (
        [core(1, 0), core(2, 30.000001)],
        [(None, 30), (None, 60)],
    ),
    "the first lookup moves the deadline": (
        [core(1, 0), lookup(7, 20), core(2, 45)],
        [(7, 50), (7, 50)],
    ),
    "later lookups do not": (
        [lookup(7, -100), core(1, 0), lookup(8, 20), lookup(9, 31)],
        [(8, 30)],
    ),
    "a lone lookup's deadline does not bind the next core": (
        [lookup(7, 0), core(1, 20)],
        [(7, 50)],
    ),
    "a lookup after the release serves only later cores": (
        [core(1, 0), lookup(7, 31), core(2, 99)],
        [(None, 30), (7, 129)],
    ),
    "the payload time decides, not the order": (
        [lookup(7, 0, version=9), lookup(8, 1, version=8), core(1, 2)],
        [(7, 32)],
    ),
    "equal payload times go to the later row": (
        [lookup(8, 0, version=5), lookup(7, 1, version=5), core(1, 2)],
        [(7, 32)],
    ),
    "full ties go to the greater message id": (
        [lookup(8, 0), lookup(7, 0), core(1, 2)],
        [(8, 32)],
    ),
    "copies all leave": ([lookup(7, 0), core(1, 0), core(1, 0)], [(7, 30), (7, 30)]),
    "exactly the retention keeps the lookup": (
        [lookup(7, 0), core(1, DAYS_30)],
        [(7, DAYS_30 + 30)],
    ),
    "a microsecond more erases it": (
        [lookup(7, 0), core(1, DAYS_30 + 0.000001)],
        [(None, DAYS_30 + 30)],
    ),
    "cores keep a key alive": (
        [lookup(7, 0), core(1, DAYS_30), core(2, 2 * DAYS_30)],
        [(7, DAYS_30 + 30), (7, 2 * DAYS_30 + 30)],
    ),
    "after the expiry a lookup is the first again": (
        [
            lookup(9, 0, version=10**9),
            core(1, 2 * DAYS_30),
            lookup(7, 2 * DAYS_30 + 10),
        ],
        [(7, 2 * DAYS_30 + 40)],
    ),
}

ARRIVAL_ORDER_CASES = {
    "a late core leaves before the next row": (
        [core(1, 0, arrives=100), lookup(7, 101)],
        [(None, 30)],
    ),
    "a late core joins an open buffer": (
        [core(1, 90), core(2, 0, arrives=100), lookup(7, 101)],
        [(7, 131), (7, 131)],
    ),
    "a late first lookup pulls the deadline back": (
        [core(1, 90), lookup(7, 0, arrives=95), lookup(8, 96)],
        [(7, 30)],
    ),
    "a very late row makes the expiry release the buffer": (
        [
            lookup(7, DAYS_30),
            core(1, DAYS_30 + 90),
            core(2, 5, arrives=DAYS_30 + 95),
            core(3, DAYS_30 + 96),
        ],
        [(7, DAYS_30 + 5), (7, DAYS_30 + 5), (None, DAYS_30 + 126)],
    ),
}


@pytest.mark.parametrize(
    ("cases", "rules"),
    [(EVENT_ORDER_CASES, Rules()), (ARRIVAL_ORDER_CASES, Rules(order=Clock.ARRIVAL))],
)
def test_timer_rules(spark, cases, rules):
    events = [
        replace(row, id=key)
        for key, (rows, _) in enumerate(cases.values())
        for row in rows
    ]
    rows = sorted(
        collect_result_rows(replay(create_events_df(spark, events), LAYOUT, rules)),
        key=lambda row: row[:2],
    )
    actual = {
        name: [(row[2], row[3] / MICROS_PER_SECOND) for row in rows if row[0] == key]
        for key, name in enumerate(cases)
    }
    assert actual == {name: expected for name, (_, expected) in cases.items()}


@pytest.mark.parametrize("rules", SHORT_WINDOW_RULES.values(), ids=SHORT_WINDOW_RULES)
def test_random_events_match_reference_model(spark, either_slicing, rules):
    events = generate_random_events(seed=1, keys=40)
    actual = collect_result_rows(replay(create_events_df(spark, events), LAYOUT, rules))
    assert Counter(actual) == Counter(compute_expected_rows(events, rules))


@pytest.mark.parametrize("rules", SHORT_WINDOW_RULES.values(), ids=SHORT_WINDOW_RULES)
def test_tree_merge_of_slices_matches_reference_model(
    spark, tiny_slices, monkeypatch, rules
):
    monkeypatch.setattr(handover, "FAN_IN", 6)
    events = generate_random_events(seed=9, keys=4, rows_per_key=250)
    actual = collect_result_rows(replay(create_events_df(spark, events), LAYOUT, rules))
    assert Counter(actual) == Counter(compute_expected_rows(events, rules))


def test_tiny_slices_fixture_splits_random_events(spark, tiny_slices):
    timeline_df = build_timeline(
        create_events_df(spark, generate_random_events(seed=1)), LAYOUT, Rules()
    )
    assert slice_hot_keys(timeline_df, ["id"], [CLOCK, "message_id"]).slices > 100


def test_groups_may_span_arrow_batches(spark):
    events = generate_random_events(seed=2)
    rules = SHORT_WINDOW_RULES["arrival order"]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ):
        actual = collect_result_rows(
            replay(create_events_df(spark, events), LAYOUT, rules)
        )
    assert Counter(actual) == Counter(compute_expected_rows(events, rules))


@pytest.mark.parametrize("rules", SHORT_WINDOW_RULES.values(), ids=SHORT_WINDOW_RULES)
def test_resuming_from_saved_state_preserves_results(spark, either_slicing, rules):
    events = generate_random_events(seed=3, keys=30)
    cutoff = 41 * MICROS_PER_SECOND
    timeline_df = build_timeline(create_events_df(spark, events), LAYOUT, rules)
    first_run = advance_timeline(
        timeline_df.filter(F.col(CLOCK) < cutoff), LAYOUT, rules, until=cutoff
    )
    state_df = spark.createDataFrame(get_remaining_state(first_run).toArrow())
    second_run = advance_timeline(
        state_df.unionByName(timeline_df.filter(F.col(CLOCK) >= cutoff)), LAYOUT, rules
    )
    first_rows = collect_result_rows(get_released_cores(first_run, LAYOUT))
    second_rows = collect_result_rows(get_released_cores(second_run, LAYOUT))
    assert Counter(first_rows + second_rows) == Counter(
        compute_expected_rows(events, rules)
    )
    assert first_rows and max(row[3] for row in first_rows) < cutoff


def test_multiple_buffer_lengths_match_separate_replays(spark, either_slicing):
    events = generate_random_events(seed=4)
    lengths = (0, 1, 15)
    result_df = spark.createDataFrame(
        replay_buffer_lengths(
            create_events_df(spark, events), LAYOUT, Rules(5, 20), lengths
        ).toArrow()
    )
    for buffer_seconds in lengths:
        run_df = result_df.filter(F.col("buffer_seconds") == buffer_seconds)
        rules = Rules(buffer_seconds, 20)
        assert Counter(collect_result_rows(run_df)) == Counter(
            compute_expected_rows(events, rules)
        )
        assert run_df.filter("opened_buffer").count() == len(
            get_release_states(events, rules)
        )


def test_supports_string_keys(spark, either_slicing):
    events = generate_random_events(seed=5)
    rules = SHORT_WINDOW_RULES["event order"]
    result_df = replay(
        create_events_df(spark, events).withColumn("id", F.col("id").cast("string")),
        LAYOUT,
        rules,
    )
    actual = collect_result_rows(result_df.withColumn("id", F.col("id").cast("long")))
    assert Counter(actual) == Counter(compute_expected_rows(events, rules))


@pytest.mark.parametrize("events", [[], [lookup(7, 0)]], ids=["no rows", "no cores"])
def test_output_is_empty_without_cores(spark, events):
    assert replay(create_events_df(spark, events), LAYOUT).count() == 0


def test_rejects_unknown_event_kind(spark):
    events_df = create_events_df(spark, [replace(core(1, 0), kind="heartbeat")])
    with pytest.raises(
        PySparkException, match="neither a core nor a lookup: heartbeat"
    ):
        replay(events_df, LAYOUT).collect()


@pytest.mark.parametrize("column", ["id", "event_time", "payload_ts"])
def test_rejects_null_key_or_timestamp(spark, column):
    events_df = create_events_df(spark, [lookup(7, 0)]).withColumn(
        column, F.nullif(F.col(column), F.col(column))
    )
    with pytest.raises(PySparkException, match=f"{column} is null"):
        replay(events_df, LAYOUT).collect()


@pytest.mark.parametrize(("buffer", "retention"), [(30, 30), (31, 30), (-1, 30)])
def test_buffer_must_be_non_negative_and_shorter_than_retention(buffer, retention):
    with pytest.raises(ValueError, match="shorter than the retention"):
        Rules(buffer, retention)
