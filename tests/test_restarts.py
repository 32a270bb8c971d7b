"""Test that streaming jobs match the reference SQL when restarted for each batch of edge-case data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from holdover import AppendTable, Watermark
from holdover.jobs import enrichment, ingest, lookups, monitoring
from holdover.plans.outcomes import compute_match_rates
from holdover.queries import enrichment_sql, ingest_sql, lookups_sql, monitoring_sql
from holdover.sinks.versions import VersionedTable
from holdover.sources.tables import Feeds
from holdover.streaming.job import StreamJob
from tests.compare import assert_same_rows, connect_duckdb
from tests.feeds import BASE_TIME, SCHEMAS, make_edge_case_tables
from tests.parallel import started

TABLES = make_edge_case_tables(seed=1)
NUM_BATCHES = 3


def make_time_batch_assigner(column: str) -> Callable[[int, dict], int]:
    return lambda _, row: (row[column] >= BASE_TIME - timedelta(days=30)) + (
        row[column] >= BASE_TIME + timedelta(seconds=5)
    )


def shuffled(position: int, _: dict) -> int:
    return position % NUM_BATCHES


@dataclass
class Drill:
    spark: SparkSession
    folder: Path

    def __post_init__(self) -> None:
        self.feeds, self.work = Feeds(self.spark, str(self.folder)), str(
            self.folder / "work"
        )
        self.appended = AppendTable(self.spark, str(self.folder / "appended"))
        self.side_table = AppendTable(self.spark, str(self.folder / "side"))
        self.by_id = VersionedTable(self.spark, str(self.folder / "by_id"), ["id"])

    def run(
        self,
        create_job: Callable[[], StreamJob],
        assign_batch: Callable[[int, dict], int],
    ) -> None:
        for batch_id in range(NUM_BATCHES):
            for name, rows in TABLES.items():
                is_stream = name in ("core_events", "lookup_updates")
                batch = [
                    row
                    for i, row in enumerate(rows)
                    if (assign_batch(i, row) if is_stream else 0) == batch_id
                ]
                Path(self.feeds.path(name)).mkdir(parents=True, exist_ok=True)
                table = pa.Table.from_pylist(batch, pa.schema(SCHEMAS[name]))
                pq.write_table(table, f"{self.feeds.path(name)}/{batch_id}.parquet")
            create_job().catch_up()
        create_job().finish()

    def check(self, actual_df: DataFrame, reference_sql: str) -> None:
        assert_same_rows(
            actual_df.toArrow(),
            connect_duckdb(self.folder).sql(reference_sql).to_arrow_table(),
        )


def copies_are_recognised_across_restarts(drill: Drill) -> None:
    def create_job():
        return ingest.drop_copies(
            drill.feeds.stream("core_events"), drill.appended, drill.work
        )

    drill.run(create_job, make_time_batch_assigner("publish_time"))
    drill.check(drill.appended.read(), ingest_sql.DROP_REPEATED_CORES)


def the_first_copy_wins_also_if_it_comes_last(drill: Drill) -> None:
    drill.run(
        lambda: ingest.drop_copies(
            drill.feeds.stream("core_events"), drill.appended, drill.work
        ),
        shuffled,
    )
    drill.check(
        ingest.read_deduplicated(drill.appended), ingest_sql.DROP_REPEATED_CORES
    )


def newest_lookups(drill: Drill) -> None:
    drill.run(
        lambda: lookups.track_newest(
            drill.feeds.stream("lookup_updates"), drill.by_id, drill.work
        ),
        shuffled,
    )
    drill.check(drill.by_id.read(), lookups_sql.LATEST_LOOKUP_PER_KEY)


def running_counts(drill: Drill) -> None:
    drill.run(
        lambda: monitoring.count_kinds(
            *drill.feeds.stream_typed(), drill.by_id, drill.work
        ),
        shuffled,
    )
    drill.check(drill.by_id.read(), monitoring_sql.COUNTS_BY_KIND)


def current_lookups_also_when_all_updates_are_merged_again(drill: Drill) -> None:
    def create_job():
        archive_df = drill.feeds.read("lookup_archive")
        updates_df = drill.feeds.stream("lookup_updates")
        return lookups.maintain_current(archive_df, updates_df, drill.by_id, drill.work)

    drill.run(create_job, shuffled)
    drill.check(
        lookups.read_current_lookups(drill.by_id), lookups_sql.UPSERT_CURRENT_LOOKUPS
    )
    lookups.upsert_lookups(drill.by_id, drill.feeds.read("lookup_updates"))
    drill.check(
        lookups.read_current_lookups(drill.by_id), lookups_sql.UPSERT_CURRENT_LOOKUPS
    )


def no_change_is_repeated(drill: Drill) -> None:
    def create_job():
        return lookups.ChangeFeed(
            drill.feeds.stream("lookup_updates"),
            drill.appended.append,
            drill.work,
            Watermark(0),
        )

    drill.run(create_job, make_time_batch_assigner("publish_time"))
    drill.check(drill.appended.read(), lookups_sql.LOOKUP_CHANGE_FEED)


def no_expiry_is_announced_twice(drill: Drill) -> None:
    def create_job():
        return monitoring.ExpiryNotices(
            *drill.feeds.stream_typed(), drill.appended.append, drill.work
        )

    drill.run(create_job, make_time_batch_assigner("event_time"))
    drill.check(drill.appended.read(), monitoring_sql.EXPIRED_KEY_NOTICES)


def no_alert_is_raised_twice_and_the_dropped_cores_are_kept(drill: Drill) -> None:
    def create_job():
        return monitoring.alert_unmatched(
            *drill.feeds.stream_typed(), drill.appended, drill.side_table, drill.work
        )

    drill.run(create_job, make_time_batch_assigner("event_time"))
    drill.check(drill.appended.read(), monitoring_sql.ALERT_UNMATCHED_CORES)
    assert (
        drill.side_table.read().count()
        == drill.appended.read().groupBy().sum("cores").first()[0]
    )


def hourly_rates_add_up_over_deliveries(drill: Drill) -> None:
    def create_job():
        return monitoring.count_releases(
            *drill.feeds.stream_typed(), drill.appended, drill.work
        )

    drill.run(create_job, make_time_batch_assigner("event_time"))
    drill.check(
        compute_match_rates(drill.appended.read()), monitoring_sql.HOURLY_MATCH_RATE
    )


def a_lateness_limit_makes_the_watermark_exact_for_topics_in_publish_order(
    drill: Drill,
) -> None:
    def create_job():
        return enrichment.enrich_on_time(
            *drill.feeds.stream_typed(), drill.appended, drill.side_table, drill.work
        )

    drill.run(create_job, make_time_batch_assigner("publish_time"))
    status_sql = enrichment_sql.ENRICH_WITHIN_LATENESS_LIMIT
    cores_sql = (
        f"SELECT message_id, current_serial AS serial_number FROM ({status_sql})"
    )
    late_df = drill.side_table.read()
    drill.check(
        drill.appended.read().select("message_id", "serial_number"),
        f"{cores_sql} WHERE status <> 'late'",
    )
    drill.check(
        late_df.filter("kind = 'core'").select("message_id", "serial_number"),
        f"{cores_sql} WHERE status = 'late'",
    )
    assert late_df.filter("kind = 'lookup'").count() > 0


def enrichment_from_the_archive_doubles_no_row(drill: Drill) -> None:
    def create_job():
        cores_df = drill.feeds.stream("core_events")
        archive_df = drill.feeds.read("lookup_archive")
        return enrichment.enrich_from_archive(
            cores_df, archive_df, drill.appended, drill.work
        )

    drill.run(create_job, shuffled)
    drill.check(drill.appended.read(), enrichment_sql.ENRICH_STREAM_FROM_ARCHIVE)


@pytest.fixture(scope="module")
def drills(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("drills")
    yield from started(request, lambda case: case(Drill(spark, folder / case.__name__)))


@pytest.mark.parametrize(
    "case",
    [
        copies_are_recognised_across_restarts,
        the_first_copy_wins_also_if_it_comes_last,
        newest_lookups,
        running_counts,
        current_lookups_also_when_all_updates_are_merged_again,
        no_change_is_repeated,
        no_expiry_is_announced_twice,
        no_alert_is_raised_twice_and_the_dropped_cores_are_kept,
        hourly_rates_add_up_over_deliveries,
        a_lateness_limit_makes_the_watermark_exact_for_topics_in_publish_order,
        enrichment_from_the_archive_doubles_no_row,
    ],
)
def test_restarts_preserve_results(case, drills):
    drills[case].result()
