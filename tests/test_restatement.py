"""Test that incremental runs match a full replay without reprocessing the entire history."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdover.functions.times import is_before
from holdover.jobs import restatement
from holdover.jobs.restatement import ENRICHED_KEYS, restate
from holdover.operators.events import usable_events
from holdover.operators.replay import replay
from holdover.rules import FULL_CORE_LAYOUT, Clock, Rules
from holdover.sinks import versions
from holdover.sinks.tables import AppendTable
from holdover.sinks.versions import VersionedTable
from holdover.sources.tables import Feeds
from tests.compare import assert_same_rows
from tests.feeds import BASE_TIME, make_edge_case_tables, write_tables

DAY = 86_400
END = BASE_TIME + timedelta(days=200)


class RestatementHarness:
    def __init__(self, spark, folder, **tables) -> None:
        self.feeds = Feeds(spark, write_tables(folder / "input", **tables)).read_typed()
        self.table = VersionedTable(
            spark, str(folder / "enriched"), ENRICHED_KEYS, n_buckets=2
        )
        self.log = AppendTable(spark, str(folder / "changes"))

    def until(self, cutoff, rules=Rules()) -> None:
        assert restate(*self.feeds, self.table, self.log, cutoff, rules)

    def assert_as_replayed(self, rules=Rules()) -> None:
        history_df = (
            usable_events(*self.feeds).filter(is_before("publish_time", END)).distinct()
        )
        expected_df = replay(history_df, FULL_CORE_LAYOUT, rules).withColumnRenamed(
            "serial_number", "current_serial"
        )
        assert_same_rows(
            self.table.read().toArrow(), expected_df.drop("matched").toArrow()
        )


def make_message(
    message_id: int,
    event_seconds: float,
    published: float | None = None,
    serial: int = 0,
) -> dict:
    event_time, publish_time = (
        BASE_TIME + timedelta(seconds=offset)
        for offset in (event_seconds, published or event_seconds)
    )
    time_fields = {
        "payload_time": event_time.isoformat(),
        "event_time": event_time,
        "publish_time": publish_time,
    }
    return {
        "message_id": message_id,
        "id": 1,
        "color": "red",
        "serial_number": serial,
        **time_fields,
    }


def test_finalized_cores_extend_lookup_retention_without_reprocessing(
    spark, tmp_path, monkeypatch
):
    def replay_spy(events_df, *args, **kwargs):
        replayed_counts.append(events_df.count())
        return replay(events_df, *args, **kwargs)

    replayed_counts = []
    monkeypatch.setattr(restatement, "replay", replay_spy)
    finalized_cores = [make_message(i, -i * 1700) for i in range(1, 5001)]
    recent_cores = [
        make_message(6000, -25),
        make_message(6001, -1),
        make_message(6002, 4),
        make_message(6003, 6),
    ]
    lookups = [
        make_message(1, -100 * DAY, serial=7),
        make_message(2, -2000, published=50, serial=8),
    ]
    harness = RestatementHarness(
        spark,
        tmp_path,
        core_events=finalized_cores + recent_cores,
        lookup_updates=lookups,
    )
    harness.until(BASE_TIME)
    harness.until(END)
    assert replayed_counts[0] > 5000 and replayed_counts[1] < 30
    harness.assert_as_replayed()
    assert {
        row.message_id
        for row in harness.log.read().filter("change = 'restated'").collect()
    } == {1, 6000, 6001}


@pytest.mark.parametrize(
    "rules", [Rules(0, 30), Rules(30, 40), Rules(10, 45), Rules(order=Clock.ARRIVAL)]
)
def test_incremental_runs_match_full_replay_with_custom_rules(spark, tmp_path, rules):
    harness = RestatementHarness(spark, tmp_path, **make_edge_case_tables(seed=3))
    for cutoff in (BASE_TIME + timedelta(seconds=7), END):
        harness.until(cutoff, rules)
    harness.assert_as_replayed(rules)


def test_changed_rules_apply_to_all_cores_of_keys_with_new_events(spark, tmp_path):
    harness = RestatementHarness(
        spark, tmp_path, core_events=[make_message(1, -DAY), make_message(2, DAY)]
    )
    harness.until(BASE_TIME)
    harness.until(END, Rules(5))
    harness.assert_as_replayed(Rules(5))


def test_upsert_copies_large_files_without_shuffling_them(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), ["id"], n_buckets=2)
    table.replace(spark.range(5000).withColumn("value", F.xxhash64("id")))
    monkeypatch.setattr(versions, "_SMALL_FILE_BYTES", 1000, raising=False)
    table.upsert(
        spark.range(4999, 5001).select(F.col("id").cast("int"), F.lit(0).alias("value"))
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("*/bucket=*/*.parquet")
    ]
    assert (
        sum(count for count in row_counts if count < 100) == 2
        and table.read().count() == 5001
    )
    assert sorted(table.read(among=spark.range(4999, 5001)).collect()) == [
        (4999, 0),
        (5000, 0),
    ]
