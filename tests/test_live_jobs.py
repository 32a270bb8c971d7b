"""Long-running jobs: each step's cost scales with its batch, and idle inputs do not block the release of cores."""

from __future__ import annotations

import time
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdover import AppendTable, Layout, Rules, TwoClockStream, Watermark
from holdover.jobs import enrichment, lookups, monitoring
from holdover.sinks.versions import VersionedTable
from holdover.sources.tables import Feeds
from holdover.sources.topics import FolderTopic
from holdover.storage import Folder
from tests.buckets import only_bucket_of
from tests.feeds import BASE_TIME, SCHEMAS
from tests.model import core, create_events_df, lookup


@pytest.fixture
def feeds(spark, tmp_path) -> Feeds:
    feeds = Feeds(spark, str(tmp_path))
    for table_name in ("lookup_updates", "lookup_archive"):
        publish(feeds, table_name, range(100), day=0)
    publish(feeds, "core_events", [3], day=1)
    return feeds


@pytest.fixture
def output(spark, tmp_path) -> AppendTable:
    return AppendTable(spark, str(tmp_path / "output"))


def publish(feeds: Feeds, table_name: str, ids, day: int) -> None:
    timestamp = BASE_TIME + timedelta(days=day)
    time_fields = {
        "payload_time": timestamp.isoformat(),
        "event_time": timestamp,
        "publish_time": timestamp,
    }
    rows = [
        {
            "message_id": 1000 * day + id,
            "id": id,
            "serial_number": 1000 * day + id,
            **time_fields,
        }
        for id in ids
    ]
    Path(feeds.path(table_name)).mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])),
        f"{feeds.path(table_name)}/{day}.parquet",
    )


def test_expiry_notices_read_only_active_or_expiring_ids(feeds, output, tmp_path):
    def create_job():
        return monitoring.ExpiryNotices(
            *feeds.stream_typed(), output.append, str(tmp_path / "work")
        )

    create_job().catch_up()
    publish(feeds, "core_events", [3], day=2)
    with only_bucket_of(3, tmp_path / "work" / "state" / "live"):
        create_job().catch_up()
    assert output.deliveries() == 2 and output.read().isEmpty()


def test_upsert_touches_only_bucket_of_updated_id(spark, feeds, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "current"), ["id"])
    lookups.write_current_lookups(feeds.read("lookup_archive"), table)
    publish(feeds, "lookup_updates", [3], day=2)
    update_df = feeds.read("lookup_updates").filter("message_id = 2003")
    with only_bucket_of(3, tmp_path / "current"):
        lookups.upsert_lookups(table, update_df)
    assert table.read(among=update_df).select("serial_number").collect() == [(2003,)]


def test_enrich_from_archive_reads_only_buckets_in_batch(
    spark, feeds, output, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        enrichment,
        "scratch_folder",
        lambda _: Folder(spark, str(tmp_path / "snapshot")),
    )
    inputs = feeds.stream("core_events"), feeds.read("lookup_archive")
    job = enrichment.enrich_from_archive(*inputs, output, str(tmp_path / "work"))
    with only_bucket_of(3, tmp_path / "snapshot"):
        job.catch_up()
    assert output.read().select("message_id", "current_serial").collect() == [(1003, 3)]


def test_wall_clock_releases_cores_when_all_inputs_are_idle(spark, tmp_path):
    def create_job() -> TwoClockStream:
        layout = Layout(carry=("message_id",))
        arrival_watermark = Watermark(0, wall_clock=True)
        return TwoClockStream(
            topic.subscribe(),
            collect_batch,
            str(tmp_path / "work"),
            layout,
            Rules(2, 3),
            arrival_watermark,
        )

    def collect_batch(batch_df, _) -> None:
        released_rows.extend(batch_df.select("message_id", "serial_number").collect())

    released_rows, now = [], time.time()
    topic = FolderTopic(
        spark, str(tmp_path / "topic"), create_events_df(spark, []).schema.toDDL()
    )
    topic.publish(create_events_df(spark, [core(1, now), lookup(7, now)]))
    query = create_job().start(every="1 second")
    try:
        while not released_rows and time.time() < now + 180:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert released_rows == [(1, 7)]
