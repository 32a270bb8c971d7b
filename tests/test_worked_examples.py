"""Test reports and jobs on small synthetic datasets against hand-computed results.

Times are offsets in seconds from the start of May 2025.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from holdover import AppendTable
from holdover.cli import main
from holdover.jobs.restatement import ENRICHED_KEYS
from holdover.queries.catalog import all_queries
from holdover.sinks.versions import VersionedTable
from tests.feeds import BASE_TIME, write_tables
from tests.parallel import started

HOUR, DAY, TICK = 3600, 86_400, 0.000001


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def row(
    message_id: int,
    id: int | None,
    event_offset: float,
    publish_offset: float | None = None,
    version: float | None = None,
):
    """Build a record usable as a core event or a lookup, with its message id as the serial number."""
    timestamps = {
        "event_time": at(event_offset),
        "publish_time": at(event_offset if publish_offset is None else publish_offset),
    }
    payload_time = at(event_offset if version is None else version).isoformat()
    return {
        "message_id": message_id,
        "id": id,
        "serial_number": message_id,
        "payload_time": payload_time,
        **timestamps,
    }


# Query name -> (core events, lookup updates, archived lookups, expected rows).
EXAMPLES = {
    # Message 2 moves the expiry back to day 10, and message 3 arrives later. For id 2, message 6 arrives exactly at expiry.
    "premature_expiries": (
        [row(1, 1, 0), row(2, 1, -20 * DAY, DAY), row(3, 1, 15 * DAY)]
        + [row(4, 2, 0), row(5, 2, -20 * DAY, DAY), row(6, 2, 10 * DAY)],
        [],
        [],
        [("core", 2, 1, at(10 * DAY), at(30 * DAY), at(15 * DAY))],
    ),
    # Events for id 1 stay buffered across midnight, up to and including second 20, when core event 3 arrives.
    "peak_waiting_cores": (
        [row(1, 1, -10), row(2, 1, 4.5), row(3, 2, 20), row(4, 3, 21)],
        [],
        [],
        [(date(2025, 4, 30), at(-10), 1), (date(2025, 5, 1), at(20), 3)],
    ),
    # Message 1 is delivered twice and retried as message 2.
    "repeat_rates_by_day": (
        [row(1, 1, 0), row(1, 1, 0), row(2, 1, 0, 9), row(3, 1, 1), row(4, 1, -TICK)],
        [row(7, 1, 0)] * 3,
        [],
        [
            ("core", date(2025, 4, 30), 1, 1, 0, 0),
            ("core", BASE_TIME.date(), 4, 2, 1, 1),
            ("lookup", BASE_TIME.date(), 3, 1, 0, 2),
        ],
    ),
    # Rows at midnight are first counted the next midnight. On day 30, id 1 (expiring exactly then) is live; id 2 is not.
    "state_size_by_day": (
        [row(1, 2, -TICK), row(2, 3, 31 * DAY)],
        [row(7, 1, 0)] * 2,
        [],
        [(at(0), 1, 0, 0), *[(at(day * DAY), 2, 1, 2) for day in range(1, 30)]]
        + [(at(30 * DAY), 1, 1, 2), (at(31 * DAY), 0, 0, 0)],
    ),
    # The snapshot time is exclusive: deadlines, expiries and rows at exactly that time are not yet applied.
    "export_state_snapshots": (
        [row(1, 1, -30), row(2, 1, 0), row(3, 2, -31)],
        [
            row(6, 1, 0),
            row(7, 3, -30 * DAY + TICK),
            row(8, 5, -30 * DAY),
            row(9, 4, -30 * DAY - TICK),
        ],
        [],
        [
            (at(-30 * DAY), 4, 0, None, 9, at(-TICK)),
            (at(0), 1, 1, at(0), None, at(30 * DAY - 30)),
            (at(0), 2, 0, None, None, at(30 * DAY - 31)),
            (at(0), 3, 0, None, 7, at(TICK)),
            (at(0), 5, 0, None, 8, at(0)),
        ],
    ),
    # The first gap is exactly an hour, and the last has core events only on its boundaries.
    "lookup_feed_outages": (
        [
            row(1, 1, 60),
            row(2, 1, HOUR),
            row(3, 1, 2 * HOUR),
            row(3, 1, 2 * HOUR),
            row(4, None, 2 * HOUR),
        ]
        + [row(5, 2, 3 * HOUR), row(6, 2, 9 * HOUR)],
        [
            row(1, 1, 0),
            row(2, 1, HOUR),
            row(3, 1, 2 * HOUR, 3 * HOUR),
            row(4, 1, HOUR, 9 * HOUR),
        ],
        [],
        [(at(HOUR), at(3 * HOUR), 2, 1, 1)],
    ),
    # Message 2 arrives together with the row that sets the max event time, and message 3 lags that max by exactly 30 seconds.
    "late_messages": (
        [row(2, 1, 0, 100), row(3, 1, 70, 101), *[row(4, None, 70 - TICK, 102)] * 2],
        [row(1, 9, 100)],
        [],
        [("core", 4, None, at(70 - TICK), at(102), 30_000_001)],
    ),
    # Core event 1 sets the watermark to 940 despite its future event time. Lookup 8 is processed after 7 but is older.
    "enrich_with_bounded_wait": (
        [row(1, 2, 9 * DAY, 1000), row(2, 1, 5, 1001), row(3, 1, 971, 1002)],
        [row(7, 1, 20, version=0), row(8, 1, 10, 1001, version=0)],
        [],
        [
            (1, 2, at(9 * DAY), at(9 * DAY + 30), None),
            (2, 1, at(940), at(970), 7),
            (3, 1, at(971), at(1001), 7),
        ],
    ),
    # The job starts on day -61, so prewarmed lookups expire on day -31. On a version tie, a live lookup overrides an archived one.
    "prewarm_from_current_lookups": (
        [row(1, 1, -31 * DAY), row(2, 2, -31 * DAY + TICK), row(3, 3, -60 * DAY)],
        [row(4, 3, -70 * DAY, version=0)],
        [row(7, 1, -200 * DAY), row(8, 2, -200 * DAY), row(9, 3, -65 * DAY, version=0)],
        [(1, 1, 7, at(-200 * DAY)), (2, 2, None, None), (3, 3, 4, at(-70 * DAY))],
    ),
    # An April lookup arrives late, in May. It falls within the buffer window of core event 1 and extends its deadline.
    "restate_after_late_arrivals": (
        [row(1, 1, -100), row(2, 2, -100), row(2, 2, -100), row(3, 2, 50)],
        [row(7, 1, -90, DAY)],
        [],
        [
            (date(2025, 4, 1), 1, 1, "inserted", at(-70), None),
            (date(2025, 4, 1), 2, 2, "inserted", at(-70), None),
            (BASE_TIME.date(), 1, 1, "restated", at(-60), 7),
            (BASE_TIME.date(), 3, 2, "inserted", at(80), None),
        ],
    ),
}


def write_example_tables(query_name: str, data_dir) -> str:
    return write_tables(
        data_dir,
        **dict(
            zip(
                ["core_events", "lookup_updates", "lookup_archive"],
                EXAMPLES[query_name],
            )
        ),
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")
    yield from started(
        request,
        lambda name: all_queries()[name](
            spark, write_example_tables(name, base_dir / name)
        ).toArrow(),
    )


@pytest.mark.parametrize("case", EXAMPLES)
def test_query_returns_expected_rows(case, results):
    assert (
        sorted(tuple(row.values()) for row in results[case].result().to_pylist())
        == EXAMPLES[case][-1]
    )


def test_restatement_is_idempotent(spark, tmp_path):
    write_example_tables("restate_after_late_arrivals", tmp_path)
    paths = [
        str(tmp_path / name)
        for name in (
            "core_events.parquet",
            "lookup_updates.parquet",
            "enriched",
            "changes",
        )
    ]
    for month in (5, 6, 6, 5):
        main(["restate", *paths, f"2025-0{month}-01T00:00Z"])
    enriched_df = VersionedTable(spark, paths[2], ENRICHED_KEYS).read()
    assert sorted(enriched_df.select("message_id", "current_serial").collect()) == [
        (1, 7),
        (2, None),
        (3, None),
    ]
    assert (
        "color" in enriched_df.columns
        and AppendTable(spark, paths[3]).read().count() == 4
    )
