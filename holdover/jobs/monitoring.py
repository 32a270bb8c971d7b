"""Streaming jobs that monitor the input feeds and the enrichment."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.times import DAY, micros_between, period_number, utc_date
from holdover.operators.events import drop_null_ids, unite, usable_events
from holdover.operators.lifetimes import SPAN_COLUMNS, compute_lifetimes, to_spans
from holdover.operators.lookups import VERSION_ORDER
from holdover.plans.keys import count_by_kind
from holdover.plans.outcomes import hourly_counts
from holdover.rules import KIND, FULL_CORE_LAYOUT, Layout, Rules
from holdover.sinks.delivery import Sink, through
from holdover.sinks.tables import AppendTable
from holdover.sinks.versions import VersionedTable
from holdover.storage import cached
from holdover.streaming.enrichment import EnrichmentStream
from holdover.streaming.job import LARGE_STATE_SETTINGS, StreamJob
from holdover.streaming.ordered import TAKEN_AT, OrderedStream, WatermarkStep, Watermark


def alert_unmatched(
    cores: DataFrame,
    lookups: DataFrame,
    alerts_table: AppendTable,
    dropped_table: AppendTable,
    work_folder: str,
    rules: Rules = Rules(),
    watermark: Watermark = Watermark(),
) -> EnrichmentStream:
    """Emit one alert per buffer flushed without a matching lookup, and store its cores for ``recover_cores``."""

    def write_batch(batch: DataFrame, label: str) -> None:
        unmatched = dropped_table.append(
            batch.filter("NOT matched").drop("serial_number", "matched"), label
        )
        alerts = unmatched.groupBy("id", "flushed_at").agg(
            F.count("*").alias("cores"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
        alerts_table.append(alerts, label)

    return EnrichmentStream(
        usable_events(cores, lookups),
        write_batch,
        work_folder,
        FULL_CORE_LAYOUT,
        rules,
        watermark,
    )


def count_releases(
    cores: DataFrame,
    lookups: DataFrame,
    table: AppendTable,
    work_folder: str,
    rules: Rules = Rules(),
    watermark: Watermark = Watermark(),
) -> EnrichmentStream:
    """Append each output batch's ``hourly_counts`` to ``table``, for ``compute_match_rates`` to aggregate."""
    sink = through(hourly_counts, table.append)
    layout = Layout(carry=("event_time",), take=())
    return EnrichmentStream(
        usable_events(cores, lookups), sink, work_folder, layout, rules, watermark
    )


class ExpiryNotices(OrderedStream):
    """Emits a notice for each id whose state expires, describing the evicted lookups.

    The state consists of one row per active id and an index of ids by expiry day. Each step reads only the ids
    that have new rows or are due to expire. Time advances only with the input, so reaching the end of the input
    does not trigger expiries later than the last event.
    """

    def __init__(
        self,
        cores: DataFrame,
        lookups: DataFrame,
        sink: Sink,
        work_folder: str,
        rules: Rules = Rules(),
        watermark: Watermark = Watermark(),
    ) -> None:
        events = usable_events(cores, lookups).select(
            KIND, "id", "serial_number", *VERSION_ORDER
        )
        super().__init__(events, sink, work_folder, "event_time", watermark)
        self._rules, self._live = rules, VersionedTable(
            self.spark, self._folder / "state/live", ["id"]
        )
        self._calendar = VersionedTable(
            self.spark, self._folder / "state/calendar", ["day", "id"], n_buckets=64
        )

    def _apply(self, batch: DataFrame, step: WatermarkStep) -> None:
        spans = to_spans(batch, F.timestamp_micros(TAKEN_AT))
        previous_step = step.number - 1
        if self._live.exists(previous_step):
            ids = (
                None if step.is_last else batch.select("id").union(self._ids_due(step))
            )
            spans = spans.unionByName(self._live.read(previous_step, among=ids))
        now = (
            spans.select(F.max("last_event_time")).scalar()
            if step.is_last
            else F.timestamp_micros(F.lit(step.until))
        )
        is_active = F.col("expires_at") >= now
        with cached(compute_lifetimes(spans, self._rules)) as lifetimes:
            eviction_columns = (
                "lookups AS erased_lookups",
                "newest_lookup.serial_number AS erased_serial",
            )
            self._sink(
                lifetimes.filter(~is_active).selectExpr(
                    "id", "expires_at AS expired_at", *eviction_columns
                ),
                step.label,
            )
            if not step.is_last:
                self._live.upsert(
                    lifetimes.filter(is_active).select(*SPAN_COLUMNS),
                    step.number,
                    instead_of=lifetimes,
                )
                expiry_day = period_number("expires_at", DAY).alias("day")
                self._calendar.upsert(
                    lifetimes.filter(is_active).select(expiry_day, "id", "expires_at"),
                    step.number,
                    keep=is_active,
                )

    def _ids_due(self, step: WatermarkStep) -> DataFrame:
        """Return ids due to expire in this step. Stale entries left by an extended expiry only cause a recheck."""
        scan_end = min(step.until, step.since + self._rules.retention_micros)
        days = self.spark.range(
            step.since // DAY, scan_end // DAY + 1, numPartitions=1
        ).toDF("day")
        entries = self._calendar.read(step.number - 1, among=days)
        return entries.filter(
            F.unix_micros("expires_at").between(step.since, step.until - 1)
        ).select("id")


def count_kinds(
    cores: DataFrame, lookups: DataFrame, table: VersionedTable, work_folder: str
) -> StreamJob:
    """Maintain each id's running ``count_by_kind`` totals in a table keyed by ``id``."""
    counts = count_by_kind(cores, lookups)
    return StreamJob(
        counts,
        lambda batch, _: table.upsert(batch),
        work_folder,
        "update",
        LARGE_STATE_SETTINGS,
    )


def track_delays(
    messages: DataFrame, table: VersionedTable, work_folder: str
) -> StreamJob:
    """Maintain publish delay percentiles of labelled messages in a table keyed by ``source`` and ``publish_date``."""
    delay = micros_between("event_time", "publish_time")
    quantiles = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy=2000)
    daily_stats = messages.groupBy(
        "source", utc_date("publish_time").alias("publish_date")
    ).agg(
        F.count("*").alias("deliveries"),
        *[
            quantiles[i].alias(name)
            for i, name in enumerate(["p50_us", "p95_us", "p99_us"])
        ],
        F.max(delay).alias("max_delay_us"),
    )
    return StreamJob(
        daily_stats, lambda batch, _: table.upsert(batch), work_folder, "update"
    )


def track_heavy_hitters(
    cores: DataFrame,
    lookups: DataFrame,
    table: VersionedTable,
    work_folder: str,
    share: float = 0.004,
) -> StreamJob:
    """Maintain a table of the ids whose estimated fraction of all rows is at least ``share``.

    The only state is a single frequent-items sketch, whose error is less than a tenth of ``share``.
    """
    sketch = F.expr(
        f"approx_top_k(id, {math.ceil(2 / share)}, {math.ceil(40 / share)})"
    )
    summary = drop_null_ids(unite(cores, lookups)).agg(
        sketch.alias("top"), F.count("*").alias("total_elements")
    )
    candidates = summary.select(
        F.inline("top").alias("id", "estimated_elements"), "total_elements"
    )
    heavy_hitters = candidates.filter(
        F.col("estimated_elements") >= share * F.col("total_elements")
    )
    return StreamJob(
        heavy_hitters, lambda batch, _: table.replace(batch), work_folder, "complete"
    )
