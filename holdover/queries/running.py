"""Run streaming jobs over bounded input in a scratch folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from holdover.sinks.tables import AppendTable
from holdover.sinks.versions import VersionedTable
from holdover.storage import scratch_folder
from holdover.streaming.job import StreamJob


def run_append_job(
    spark: SparkSession, job: Callable[[AppendTable, str], StreamJob]
) -> AppendTable:
    """Build a job with a new append table and work folder, run it to completion, and return the table."""
    scratch = scratch_folder(spark)
    table = AppendTable(spark, scratch / "output")
    job(table, scratch / "work").finish()
    return table


def run_update_job(
    spark: SparkSession, job: Callable[[VersionedTable, str], StreamJob], *keys: str
) -> VersionedTable:
    """Build a job that updates a new versioned table keyed by ``keys``, run it to completion, and return the table."""
    scratch = scratch_folder(spark)
    table = VersionedTable(spark, scratch / "output", keys)
    job(table, scratch / "work").finish()
    return table
