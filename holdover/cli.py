"""Run the enrichment jobs and the reports from the command line."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from holdover.jobs.enrichment import (
    LIVE_TOPICS,
    enrich_mixed,
    enrich_topics,
    enrich_topics_in_real_time,
    enrich_topics_with_two_clocks,
)
from holdover.jobs.lookups import publish_prewarm
from holdover.jobs.restatement import ENRICHED_KEYS, restate
from holdover.jobs.warehouse import backfill
from holdover.queries.catalog import all_queries
from holdover.rules import Clock, Rules
from holdover.session import get_session
from holdover.sinks.delivery import Sink, console
from holdover.sinks.tables import AppendTable
from holdover.sinks.versions import VersionedTable
from holdover.sources.schemas import BINARY_MESSAGE_SCHEMA
from holdover.sources.tables import stream_files
from holdover.sources.topics import subscribe_kafka
from holdover.streaming.job import StreamJob
from holdover.streaming.ordered import ANY_ORDER, Watermark, find_obsolete_paths

_SOURCE_HELP = "a folder of Parquet messages, or kafka://host:port/topic"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdover").setLevel(logging.INFO)
    options.command(options)


def _enrich_mixed(options: argparse.Namespace) -> None:
    """Enrich a single stream that contains both cores and lookups."""
    spark = get_session()
    job = enrich_mixed(
        _read_source_stream(spark, options.source, options),
        options.work_folder,
        _sink(spark, options),
        strict=options.strict,
        rules=_rules(options, order=options.order),
        watermark=_watermark(options, follow_slowest=False),
    )
    _run(job, options)


def _enrich_topics(options: argparse.Namespace) -> None:
    """Enrich a core topic from a lookup topic, with deterministic results."""
    spark = get_session()
    job = enrich_topics(
        _read_source_stream(spark, options.cores, options),
        _read_source_stream(spark, options.lookups, options),
        AppendTable(spark, options.output),
        options.work_folder,
        archive=spark.read.parquet(options.archive) if options.archive else None,
        strict=options.strict,
        rules=_rules(options, order=options.order),
        watermark=_watermark(options, follow_slowest=not options.follow_fastest),
    )
    _run(job, options)


def _enrich_live(options: argparse.Namespace) -> None:
    """Enrich live topics: buffer timers fire on publish time or wall-clock time, and ids expire by event time."""
    spark = get_session()
    job = enrich_topics_with_two_clocks(
        spark.read.parquet(options.archive) if options.archive else None,
        _read_source_stream(spark, options.cores, options),
        _read_source_stream(spark, options.lookups, options),
        options.work_folder,
        _sink(spark, options),
        strict=options.strict,
        rules=_rules(options),
        arrivals=replace(
            LIVE_TOPICS,
            delay_seconds=options.delay_seconds,
            idle_seconds=options.idle_seconds,
        ),
    )
    _run(job, options)


def _enrich_real_time(options: argparse.Namespace) -> None:
    """Enrich a core topic from a lookup topic, using processing-time timers."""
    spark = get_session()
    job = enrich_topics_in_real_time(
        _read_source_stream(spark, options.cores, options),
        _read_source_stream(spark, options.lookups, options),
        AppendTable(spark, options.output),
        options.work_folder,
        archive=spark.read.parquet(options.archive) if options.archive else None,
        strict=options.strict,
        rules=_rules(options, buffer_from=options.buffer_from),
    )
    _run(job, options)


def _backfill(options: argparse.Namespace) -> None:
    """Replay typed tables in batch, writing to tables partitioned by day."""
    read_parquet = get_session().read.parquet
    backfill(
        read_parquet(options.cores),
        read_parquet(options.lookups),
        options.output,
        _rules(options),
    )


def _restate(options: argparse.Namespace) -> None:
    """Merge records that arrived since the last run into an enriched table, and log the changes."""
    spark = get_session()
    enriched = VersionedTable(spark, options.enriched, ENRICHED_KEYS)
    change_log = AppendTable(spark, options.change_log)
    cores = spark.read.parquet(options.cores)
    lookups = spark.read.parquet(options.lookups)
    restate(cores, lookups, enriched, change_log, options.period_end, _rules(options))


def _outdated(options: argparse.Namespace) -> None:
    """List obsolete paths from earlier runs that can be deleted from a stopped job's work folder."""
    for path in find_obsolete_paths(get_session(), options.work_folder):
        print(path)


def _publish_prewarm(options: argparse.Namespace) -> None:
    """Publish the archive's latest lookups to a folder that a new job reads as its lookup topic."""
    publish_prewarm(get_session().read.parquet(options.archive), options.destination)


def _query(options: argparse.Namespace) -> None:
    """Run a job or report on a folder that contains the standard tables."""
    result = all_queries()[options.name](get_session(), options.folder)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list_queries(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name:32} {query.__doc__.splitlines()[0]}")


def _read_source_stream(
    spark: SparkSession, source: str, options: argparse.Namespace
) -> DataFrame:
    url = urlsplit(source)
    if url.scheme == "kafka":
        limits = _drop_unset_limits(maxOffsetsPerTrigger=options.messages_per_batch)
        return subscribe_kafka(spark, url.netloc, url.path.lstrip("/"), **limits)
    limits = _drop_unset_limits(
        maxFilesPerTrigger=options.files_per_batch,
        maxBytesPerTrigger=options.bytes_per_batch,
    )
    return stream_files(spark, source, BINARY_MESSAGE_SCHEMA, **limits)


def _drop_unset_limits(**limits: int | None) -> dict[str, int]:
    return {name: limit for name, limit in limits.items() if limit}


def _sink(spark: SparkSession, options: argparse.Namespace) -> Sink:
    return AppendTable(spark, options.output).append if options.output else console


def _rules(options: argparse.Namespace, **clock_names: str) -> Rules:
    clocks = {field: Clock(name) for field, name in clock_names.items()}
    return Rules(options.buffer_seconds, options.retention_seconds, **clocks)


def _watermark(options: argparse.Namespace, follow_slowest: bool) -> Watermark:
    if options.any_order:
        return ANY_ORDER
    return Watermark(
        options.delay_seconds,
        follow_slowest=follow_slowest,
        idle_seconds=options.idle_seconds,
    )


def _run(job: StreamJob, options: argparse.Namespace) -> None:
    if options.until == "stopped":
        job.start(options.every).awaitTermination()
    elif options.until == "caught-up":
        job.catch_up()
    else:
        job.finish()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="holdover", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    mixed_parser = add_command("enrich-mixed", _enrich_mixed)
    mixed_parser.add_argument("source", help=_SOURCE_HELP)
    mixed_parser.add_argument(
        "--output", help="the table to append to (default: the console)"
    )
    _add_stream_options(mixed_parser)
    _add_order_options(mixed_parser, Clock.EVENT)

    topics_parser = add_command("enrich-topics", _enrich_topics)
    real_time_parser = add_command("enrich-real-time", _enrich_real_time)
    for subparser in (topics_parser, real_time_parser):
        subparser.add_argument("cores", help=_SOURCE_HELP)
        subparser.add_argument("lookups", help=_SOURCE_HELP)
        subparser.add_argument("output", help="the table to append to")
        subparser.add_argument(
            "--archive", help="a table of earlier lookups to pre-warm a new job with"
        )
        _add_stream_options(subparser)
    _add_order_options(topics_parser, Clock.ARRIVAL)
    topics_parser.add_argument(
        "--follow-fastest",
        action="store_true",
        help="keep releasing while one topic is silent",
    )
    real_time_parser.add_argument(
        "--buffer-from",
        choices=[clock.value for clock in Clock],
        default=Clock.EVENT.value,
    )

    live_parser = add_command("enrich-live", _enrich_live)
    live_parser.add_argument("cores", help=_SOURCE_HELP)
    live_parser.add_argument("lookups", help=_SOURCE_HELP)
    live_parser.add_argument(
        "--output", help="the table to append to (default: the console)"
    )
    live_parser.add_argument(
        "--archive", help="a table of earlier lookups to pre-warm a new job with"
    )
    _add_stream_options(live_parser)
    _add_watermark_options(live_parser, LIVE_TOPICS)

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument("cores", help="a Parquet table of typed cores")
    backfill_parser.add_argument("lookups", help="a Parquet table of typed lookups")
    backfill_parser.add_argument(
        "output", help="the folder for the enriched and the unmatched table"
    )
    _add_timer_options(backfill_parser)

    restate_parser = add_command("restate", _restate)
    restate_parser.add_argument("cores", help="a Parquet table of typed cores")
    restate_parser.add_argument("lookups", help="a Parquet table of typed lookups")
    restate_parser.add_argument("enriched", help="the table to keep up to date")
    restate_parser.add_argument("change_log", help="the table to append the changes to")
    restate_parser.add_argument(
        "period_end", type=datetime.fromisoformat, help="such as 2025-04-01T00:00Z"
    )
    _add_timer_options(restate_parser)

    add_command("outdated", _outdated).add_argument("work_folder")

    prewarm_parser = add_command("publish-prewarm", _publish_prewarm)
    prewarm_parser.add_argument("archive", help="a Parquet table of earlier lookups")
    prewarm_parser.add_argument("destination", help="the folder to add the messages to")

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command list"
    )
    query_parser.add_argument("folder")
    query_parser.add_argument(
        "--output",
        help="a new Parquet table for the result (default: show its first rows)",
    )

    add_command("list", _list_queries)
    return parser


def _add_timer_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--buffer-seconds",
        type=int,
        default=Rules.buffer_seconds,
        help="how long cores wait",
    )
    parser.add_argument(
        "--retention-seconds",
        type=int,
        default=Rules.retention_seconds,
        help="how long idle ids last",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    _add_timer_options(parser)
    parser.add_argument(
        "--work-folder",
        required=True,
        help="checkpoint, state and side tables; reuse it to resume",
    )
    parser.add_argument(
        "--until",
        choices=["stopped", "caught-up", "finished"],
        default="stopped",
        help="run for good, stop after the present input and keep the state, or also release all waiting cores",
    )
    parser.add_argument(
        "--every", default="10 seconds", help="the interval between micro-batches"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at a bad message instead of quarantining it",
    )
    parser.add_argument(
        "--messages-per-batch",
        type=int,
        help="the most messages that a micro-batch takes from Kafka",
    )
    file_limit_group = parser.add_mutually_exclusive_group()
    file_limit_group.add_argument(
        "--files-per-batch", type=int, help="the most files that it takes from a folder"
    )
    file_limit_group.add_argument(
        "--bytes-per-batch", type=int, help="the most bytes that it takes from a folder"
    )


def _add_order_options(parser: argparse.ArgumentParser, default: Clock) -> None:
    parser.add_argument(
        "--order", choices=[clock.value for clock in Clock], default=default.value
    )
    parser.add_argument(
        "--any-order",
        action="store_true",
        help="release nothing before the input has finished",
    )
    _add_watermark_options(parser, Watermark())


def _add_watermark_options(parser: argparse.ArgumentParser, default: Watermark) -> None:
    parser.add_argument(
        "--delay-seconds",
        type=int,
        default=default.delay_seconds,
        help="the wait for stragglers",
    )
    parser.add_argument(
        "--idle-seconds",
        type=int,
        default=default.idle_seconds,
        help="the wait for a silent topic",
    )
