"""Sinks for streaming jobs, and helpers to compose them.

A sink is called with a DataFrame and a batch label. The label is unique to the batch and stable
across retries, so a sink that uses it as an idempotency key is exactly-once.
The DataFrame is only valid until the sink returns.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.sinks.tables import AppendTable
from holdover.storage import cached

Sink = Callable[[DataFrame, str], object]

_log = logging.getLogger(__name__)


def console(rows: DataFrame, _: str) -> None:
    """Print all rows under a header, fetching one small partition at a time."""
    values = [
        F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("NULL"))
        for name in rows.columns
    ]
    line = F.replace(F.concat_ws("|", *values), F.lit("\n"), F.lit("\\n"))
    for index, (text,) in enumerate(
        rows.select(line).hint("rebalance").toLocalIterator(prefetchPartitions=True)
    ):
        if not index:
            print(f"|{'|'.join(rows.columns)}|")
        print(f"|{text}|")


def through(transform: Callable[[DataFrame], DataFrame], sink: Sink) -> Sink:
    """Return a sink that applies ``transform`` to each batch before passing it to ``sink``."""
    return lambda rows, batch_label: sink(transform(rows), batch_label)


def tee(*sinks: Sink) -> Sink:
    """Return a sink that caches each batch and writes it to all ``sinks``, in order."""

    def write_batch(rows: DataFrame, batch_label: str) -> None:
        with cached(rows):
            for sink in sinks:
                sink(rows, batch_label)

    return write_batch


def with_warning(table: AppendTable, description: str) -> Sink:
    """Return a sink that appends to ``table`` and logs a warning with the row count of each non-empty batch."""

    def write_batch(rows: DataFrame, batch_label: str) -> None:
        if row_count := table.append(rows, batch_label).count():
            _log.warning(
                "%s: %d, listed in %s under %s",
                description,
                row_count,
                table.path,
                batch_label,
            )

    return write_batch


def fail_on_rows(description: str) -> Sink:
    """Return a sink that fails the job on the first non-empty batch."""

    def require_empty_batch(rows: DataFrame, _: str) -> None:
        if (row := rows.first()) is not None:
            raise ValueError(f"{description}: {row.asDict()}")

    return require_empty_batch
