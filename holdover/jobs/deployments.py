"""Three ways to transition between enrichment runs while appending to a single output table.

All take ``events``, a union of cores and lookups, and write cores with the schema that ``replay`` returns.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.times import is_before, to_epoch_micros
from holdover.operators.lookups import get_prewarm_lookups
from holdover.operators.replay import (
    advance_timeline,
    get_released_cores,
    get_remaining_state,
    build_timeline,
)
from holdover.rules import Layout, Rules
from holdover.sinks.delivery import Sink, through
from holdover.sinks.tables import AppendTable
from holdover.sources.topics import FolderTopic
from holdover.storage import Folder, cached
from holdover.streaming.enrichment import EnrichmentStream
from holdover.streaming.ordered import ANY_ORDER, Watermark


def simulate_restart(
    events: DataFrame,
    stop_at: datetime,
    table: AppendTable,
    work_folder: str,
    layout: Layout,
    rules: Rules,
) -> None:
    """Replay stored events through a topic, stopping and restarting the job at ``stop_at``.

    The second run is a new job instance. It recovers its input offsets and its pending cores,
    lookups and timers from the work folder alone.
    """
    events = events.select(*sorted(layout.columns(rules)))
    topic = FolderTopic(
        events.sparkSession, f"{work_folder}/topic", events.schema.toNullable().toDDL()
    )
    before_stop = is_before(layout.stamp(rules.order), stop_at)

    def create_job(watermark: Watermark) -> EnrichmentStream:
        return EnrichmentStream(
            topic.subscribe(),
            table.append,
            f"{work_folder}/job",
            layout,
            rules,
            watermark,
        )

    topic.publish(events.filter(before_stop))
    create_job(Watermark(delay_seconds=0)).catch_up()
    topic.publish(events.filter(~before_stop))
    create_job(ANY_ORDER).finish()


def redeploy(
    events: DataFrame,
    stored_lookups: DataFrame,
    cutover: datetime,
    table: AppendTable,
    work_folder: str,
    layout: Layout,
    rules: Rules = Rules(),
    watermark: Watermark = Watermark(),
) -> EnrichmentStream:
    """Drain the old job on the streaming events before ``cutover``, and return a new job for the remaining events.

    No state is transferred, so the new job may use different code or settings. It is pre-warmed with each id's
    latest pre-cutover lookup in ``stored_lookups``. The ``deployment`` column identifies which job wrote each row.
    """
    folder = Folder(events.sparkSession, work_folder)
    before_cutover = is_before(layout.event_time, cutover)

    def create_job(name: str, df: DataFrame) -> EnrichmentStream:
        return EnrichmentStream(
            df,
            _tagged_sink(table, "deployment", name),
            folder / name,
            layout,
            rules,
            watermark,
        )

    new_job = create_job("new", events.filter(~before_cutover))
    if new_job.is_new():
        create_job("old", events.filter(before_cutover)).finish()
        new_job.prewarm(
            folder.write_table(
                "known_lookups",
                get_prewarm_lookups(stored_lookups.filter(before_cutover)),
            )
        )
    return new_job


def stream_after_backfill(
    history: DataFrame,
    events: DataFrame,
    cutover: datetime,
    table: AppendTable,
    work_folder: str,
    layout: Layout,
    rules: Rules = Rules(),
    watermark: Watermark = Watermark(),
) -> EnrichmentStream:
    """Backfill ``history`` up to ``cutover`` in batch, and return a streaming job for the events from then on.

    The job inherits the backfill's buffered cores, lookups and timers, so the combined output matches a single run.
    The ``stage`` column distinguishes batch rows from streaming rows.
    """
    before_cutover = is_before(layout.stamp(rules.order), cutover)
    sink = _tagged_sink(table, "stage", "stream")
    job = EnrichmentStream(
        events.filter(~before_cutover), sink, work_folder, layout, rules, watermark
    )
    if job.is_new():
        cutover_micros = to_epoch_micros(cutover)
        with cached(
            advance_timeline(
                build_timeline(history.filter(before_cutover), layout, rules),
                layout,
                rules,
                cutover_micros,
            )
        ) as timeline:
            _tagged_sink(table, "stage", "batch")(
                get_released_cores(timeline, layout), f"backfill-{cutover_micros}"
            )
            job.take_over(get_remaining_state(timeline), cutover)
    return job


def _tagged_sink(table: AppendTable, column: str, tag: str) -> Sink:
    return through(lambda df: df.withColumn(column, F.lit(tag)), table.append)
