"""Idempotent Parquet table writes that can be retried or rerun without duplicating rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdover.storage import Folder, materialise

DELIVERY = "delivery"


@dataclass(frozen=True)
class AppendTable:
    """A table that stores each appended batch in its own partition. Compatible with any Parquet reader."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_label: str) -> DataFrame:
        """Append a batch and return it as stored. A retry with the same label overwrites the earlier attempt."""
        return Folder(self.spark, self.path).write_table(
            f"{DELIVERY}={batch_label}", df
        )

    def deliveries(self) -> int:
        return len(Folder(self.spark, self.path).names())

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(DELIVERY)


def append_new_rows(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows whose keys are not in the table yet, and return the whole table."""
    spark, new_df = df.sparkSession, df
    if Folder(spark, path).names():
        existing_keys = spark.read.parquet(path).select(*keys).distinct()
        new_df = df.join(existing_keys, list(keys), "left_anti").select(*df.columns)
    new_df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, *partition_columns: str
) -> DataFrame:
    """Overwrite only the partitions present in ``df``, and return the whole table.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    writer = (
        df.hint("rebalance", *partition_columns)
        .write.partitionBy(*partition_columns)
        .mode("overwrite")
    )
    writer.options(partitionOverwriteMode="dynamic", timeZone="UTC").parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .option("timeZone", "UTC")
        .parquet(path)
        .select(*df.columns)
    )


def overwrite_date_partitions(
    df: DataFrame, path: str, table_col: str, date_col: str
) -> DataFrame:
    """Write several date-partitioned tables in one pass, and return all their rows.

    Rows are written to ``<path>/<table_col>=.../<date_col>=...``. Every date present in ``df`` is
    overwritten in all tables, so a row that has moved between tables leaves no stale copy.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    existing = {
        (name, date)
        for name in folder.names()
        for date in Folder(spark, folder / name).names()
    }
    if existing:
        df = materialise(df)
        incoming = {
            (f"{table_col}={name}", f"{date_col}={date}")
            for name, date in df.select(table_col, date_col).distinct().collect()
        }
        affected_dates = {date for _, date in incoming}
        for name, date in existing - incoming:
            if name.startswith(f"{table_col}=") and date in affected_dates:
                folder.write_table(
                    f"{name}/{date}", df.drop(table_col, date_col).limit(0)
                )
    return overwrite_partitions(df, path, table_col, date_col)
