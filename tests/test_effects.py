"""Property-based tests for code that runs inside tasks, covering far more inputs than is practical with Spark jobs."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from holdover import Clock, Rules
from holdover.operators.effects import NO_DEADLINE, Effect
from holdover.operators.slicing import SLICE, UNSLICED
from holdover.operators.timers import (
    CLOCK,
    DEADLINE,
    EXPIRY,
    IS_CORE,
    VERSION,
    TimerTask,
)
from tests.model import (
    MICROS_PER_SECOND,
    Event,
    clock,
    core,
    compute_expected_rows,
    sort_events,
    lookup,
    own_deadline,
    iter_key_states,
)

TASK = TimerTask("id", ["message_id"], ["serial"])

half_seconds_strategy = st.integers(0, 80).map(lambda half_seconds: half_seconds / 2)
rules_strategy = st.builds(
    Rules,
    st.integers(0, 6),
    st.integers(7, 12),
    st.sampled_from(Clock),
    st.sampled_from(Clock),
)


@st.composite
def one_key(draw) -> list[Event]:
    rows = draw(
        st.lists(
            st.tuples(half_seconds_strategy, st.integers(-3, 14), st.integers(0, 11)),
            min_size=1,
            max_size=30,
        )
    )
    return [
        (
            lookup(i, event_time, arrives=event_time + delay, version=choice)
            if choice < 3
            else core(i, event_time, arrives=event_time + delay)
        )
        for i, (event_time, delay, choice) in enumerate(rows)
    ]


def build_timeline_table(events: list[Event], rules: Rules) -> pa.Table:
    rows = [
        (
            row.id,
            row.message_id,
            row.serial,
            UNSLICED,
            row.version,
            clock(row, rules),
            own_deadline(row, rules),
            row.event,
        )
        for row in sort_events(events, rules)
    ]
    *columns, event_times = zip(*rows)
    column_names = ["id", "message_id", "serial", SLICE, VERSION, CLOCK, DEADLINE]
    return pa.table(
        {
            **{
                name: pa.array(column, pa.int64())
                for name, column in zip(column_names, columns)
            },
            EXPIRY: [event_time + rules.retention_micros for event_time in event_times],
            IS_CORE: [row.kind == "core" for row in sort_events(events, rules)],
        }
    )


@settings(max_examples=500, deadline=None, database=None)
@given(one_key(), rules_strategy)
def test_timer_firing_matches_reference_model(events, rules):
    released_rows = TASK.fire(build_timeline_table(events, rules)).to_pylist()
    actual = [
        (row["id"], row["message_id"], row["serial"], min(row[DEADLINE], row[EXPIRY]))
        for row in released_rows
    ]
    assert actual == compute_expected_rows(events, rules)


@settings(max_examples=1000, deadline=None, database=None)
@given(one_key(), rules_strategy, st.sets(st.integers(1, 29)), st.booleans())
def test_composed_effects_match_reference_state_for_any_split_and_fold_direction(
    events, rules, split_points, fold_right
):
    timeline = build_timeline_table(events, rules)
    granularity_micros = MICROS_PER_SECOND if rules.buffer_from is Clock.EVENT else 1
    max_wait_micros = rules.buffer_micros if rules.order is rules.buffer_from else None
    bounds = sorted(
        {0, len(events), *[point for point in split_points if point < len(events)]}
    )
    effects = [
        Effect.of(timeline[start:end], granularity_micros, max_wait_micros)
        for start, end in pairwise(bounds)
    ]
    if fold_right:
        composed = reduce(lambda acc, effect: effect.then(acc), reversed(effects))
    else:
        composed = reduce(Effect.then, effects)

    actual, (*_, expected) = composed.nothing_before().then(composed), iter_key_states(
        events, rules
    )
    assert actual.cold.tolist() == [
        expected.deadline if expected.waiting else NO_DEADLINE
    ]
    assert actual.expiry == expected.expiry
    serial = None if actual.version is None else actual.row["serial"][0].as_py()
    assert serial == (expected.newest and expected.newest.serial)
