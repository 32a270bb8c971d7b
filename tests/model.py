"""Row-by-row reference implementation of the enrichment rules in plain Python, used to verify the Spark jobs."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import astuple, dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover import Clock, Rules

MICROS_PER_SECOND = 1_000_000

SHORT_WINDOW_RULES = {
    "event order": Rules(5, 20),
    "arrival order": Rules(5, 20, order=Clock.ARRIVAL),
    "arrival clock": Rules(5, 20, order=Clock.ARRIVAL, buffer_from=Clock.ARRIVAL),
}


@dataclass(frozen=True)
class Event:
    """A core or lookup event. Times are microseconds since the epoch."""

    kind: str
    id: int
    message_id: int
    event: int
    arrival: int
    version: int | None = None
    serial: int | None = None


def core(
    message_id: int, event_time: float, *, arrives: float | None = None, id: int = 1
) -> Event:
    """Create a core event from times given in seconds."""
    return Event(
        "core",
        id,
        message_id,
        _to_micros(event_time),
        _to_micros(event_time if arrives is None else arrives),
    )


def lookup(
    serial: int,
    event_time: float,
    *,
    version: float | None = None,
    arrives: float | None = None,
    id: int = 1,
) -> Event:
    """Create a lookup event from times given in seconds. Its serial number is also its message id."""
    times = (
        _to_micros(event_time if time is None else time)
        for time in (event_time, arrives, version)
    )
    return Event("lookup", id, serial, *times, serial)


def _to_micros(seconds: float) -> int:
    return int(f"{seconds:.6f}".replace(".", ""))


@dataclass
class KeyState:
    """Per-key state: the buffered cores, the latest lookup, and the buffer and expiry timers."""

    waiting: list[Event] = field(default_factory=list)
    newest: Event | None = None
    deadline: int | None = None
    expiry: int | None = None

    @property
    def release_time(self) -> int:
        return min(self.deadline, self.expiry)


def clock(row: Event, rules: Rules) -> int:
    return row.event if rules.order is Clock.EVENT else row.arrival


def own_deadline(row: Event, rules: Rules) -> int:
    start = (
        row.event // MICROS_PER_SECOND * MICROS_PER_SECOND
        if rules.buffer_from is Clock.EVENT
        else row.arrival
    )
    return start + rules.buffer_seconds * MICROS_PER_SECOND


def sort_events(rows: list[Event], rules: Rules) -> list[Event]:
    return sorted(
        rows, key=lambda row: (clock(row, rules), row.kind == "core", row.message_id)
    )


def iter_key_states(rows: list[Event], rules: Rules) -> Iterator[KeyState]:
    """Yield a key's state each time a timer releases its buffered cores, and again after its last row."""
    state = KeyState()
    for row in sort_events(rows, rules):
        if state.waiting and clock(row, rules) > state.release_time:
            yield state
            state = replace(state, waiting=[])
        if state.expiry is not None and clock(row, rules) > state.expiry:
            state.newest = None
        if not state.waiting if row.kind == "core" else state.newest is None:
            state.deadline = own_deadline(row, rules)
        if row.kind == "core":
            state.waiting.append(row)
        elif state.newest is None or row.version >= state.newest.version:
            state.newest = row
        state.expiry = row.event + rules.retention_seconds * MICROS_PER_SECOND
    yield state


def get_release_states(events: list[Event], rules: Rules = Rules()) -> list[KeyState]:
    """Return the state at every release, across all keys. Cores still buffered are released at end of input."""
    events_by_key = defaultdict(list)
    for event in events:
        events_by_key[event.id].append(event)
    return [
        state
        for rows in events_by_key.values()
        for state in iter_key_states(rows, rules)
        if state.waiting
    ]


def compute_expected_rows(events: list[Event], rules: Rules = Rules()) -> list[tuple]:
    """Return the expected (id, message id, serial number, release time) for every core."""
    return [
        (
            core_event.id,
            core_event.message_id,
            state.newest and state.newest.serial,
            state.release_time,
        )
        for state in get_release_states(events, rules)
        for core_event in state.waiting
    ]


def collect_result_rows(released_df: DataFrame) -> list[tuple]:
    """Collect released cores in the format of ``compute_expected_rows``, checking their ``matched`` flag."""
    rows = released_df.select(
        "id", "message_id", "serial_number", F.unix_micros("flushed_at"), "matched"
    ).collect()
    assert all(row.matched == (row.serial_number is not None) for row in rows)
    return [tuple(row)[:4] for row in rows]


def create_events_df(spark: SparkSession, events: list[Event]) -> DataFrame:
    columns = [
        "kind",
        "id",
        "message_id",
        "event",
        "arrival",
        "version",
        "serial_number",
    ]
    schema = pa.schema(
        {name: pa.string() if name == "kind" else pa.int64() for name in columns}
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, astuple(event))) for event in events], schema
    )
    return (
        spark.createDataFrame(arrow_table)
        .coalesce(3)
        .select(
            "kind",
            "id",
            "message_id",
            "serial_number",
            F.timestamp_micros("event").alias("event_time"),
            F.timestamp_micros("arrival").alias("publish_time"),
            F.timestamp_micros("version").alias("payload_ts"),
        )
    )


def generate_random_events(
    seed: int,
    keys: int = 12,
    rows_per_key: int = 120,
    delays=(0, 0, 0, 0.25, 1, 3, 12, 45, -2, -40),
):
    """Generate dense events on a coarse time grid so that ties, boundary cases, duplicates and expiries are frequent.

    The timings are tuned for ``SHORT_WINDOW_RULES``.
    """
    rng = random.Random(seed)
    events = []
    for key in range(keys):
        now = rng.choice([-300, 0, 1_700_000_000])
        lookup_fraction = rng.choice([0, 0.03, 0.2, 0.6])
        gaps = rng.choice(
            [
                (0, 0.25, 1),
                (0, 0.5, 1, 2, 5, 6),
                (0, 0.25, 1, 1, 1, 4, 5, 20, 20.25, 60),
            ]
        )
        for _ in range(rng.randrange(1, 2 * rows_per_key)):
            now += rng.choice(gaps)
            message_id = len(events) * 7919 % 100_003
            arrival_time = now + rng.choice(delays)
            if rng.random() < lookup_fraction:
                events.append(
                    lookup(
                        message_id,
                        now,
                        version=now // 8 + rng.randrange(-2, 3),
                        arrives=arrival_time,
                        id=key,
                    )
                )
            else:
                events.append(core(message_id, now, arrives=arrival_time, id=key))
            if rng.random() < 0.05:
                events.append(events[-1])
    rng.shuffle(events)
    return events
