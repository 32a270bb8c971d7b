"""Batch and streaming readers for stored tables."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdover.sources.schemas import (
    BINARY_MESSAGE_SCHEMA,
    TABLE_SCHEMAS,
    TEXT_MESSAGE_SCHEMA,
)
from holdover.storage import Folder

# Spark's default minimum split size for file scans.
_LEAST_SPLIT_BYTES = 4 << 20


def stream_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet", **options
) -> DataFrame:
    """Stream a folder or a single file with an explicit schema.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the size of a micro-batch.
    """
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so convert the file path to a glob.
        folder, separator, file_name = path.rpartition("/")
        path = folder + separator + "{" + re.sub(r"([^\w.-])", r"\\\1", file_name) + "}"
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )


def repartition_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` for expensive processing if its source file is too small to use all CPU cores."""
    source = Folder(df.sparkSession, path)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small_file = (
        source.is_file() and source.stored_bytes() < parallelism * _LEAST_SPLIT_BYTES
    )
    return df.repartition(parallelism) if is_small_file else df


@dataclass(frozen=True)
class Feeds:
    """Reader for a folder of the standard tables, each stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self._spread(
            table,
            self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table)),
        )

    def stream(self, table: str) -> DataFrame:
        return self._spread(
            table, stream_files(self.spark, self.path(table), TABLE_SCHEMAS[table])
        )

    def read_typed(self) -> tuple[DataFrame, DataFrame]:
        """Return the typed core events and lookups as batch DataFrames."""
        return self.read("core_events"), self.read("lookup_updates")

    def stream_typed(self) -> tuple[DataFrame, DataFrame]:
        """Return the typed core events and lookups as streaming DataFrames."""
        return self.stream("core_events"), self.stream("lookup_updates")

    def stream_topics(self) -> tuple[DataFrame, DataFrame]:
        """Return the core and lookup topics as streaming DataFrames."""
        return self.stream("core_topic"), self.stream("lookup_topic")

    def _spread(self, table: str, df: DataFrame) -> DataFrame:
        is_costly_to_decode = TABLE_SCHEMAS[table] in (
            TEXT_MESSAGE_SCHEMA,
            BINARY_MESSAGE_SCHEMA,
        )
        return (
            repartition_small_file(df, self.path(table)) if is_costly_to_decode else df
        )
