"""Union typed cores and lookups into one DataFrame, tagged by ``kind``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdover.functions.columns import once
from holdover.functions.times import parse_payload_time
from holdover.rules import CORE, KIND, LOOKUP


def unite(cores_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Tag and union cores and lookups, static or streaming. Missing columns are filled with nulls."""
    tagged_cores_df = cores_df.withColumn(KIND, F.lit(CORE))
    return tagged_cores_df.unionByName(
        lookups_df.withColumn(KIND, F.lit(LOOKUP)), allowMissingColumns=True
    )


def is_core() -> Column:
    """Return a column that is true for cores and false for lookups. Any other kind fails the job."""
    kind = F.col(KIND)
    unknown_kind_error = F.raise_error(
        F.format_string("neither a core nor a lookup: %s", kind)
    )
    return (
        F.when(kind == CORE, True)
        .when(kind == LOOKUP, False)
        .otherwise(unknown_kind_error)
    )


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null id."""
    return df.filter(F.col("id").isNotNull())


def with_payload_ts(df: DataFrame) -> DataFrame:
    """Parse ``payload_time`` into a new ``payload_ts`` column, which is null for invalid values."""
    return df.withColumn("payload_ts", parse_payload_time(F.col("payload_time")))


def filter_valid_id_and_time(df: DataFrame) -> DataFrame:
    """Add ``payload_ts`` and keep rows with a non-null id and a valid payload time. Usable lookups need both."""
    parsed_df = drop_null_ids(df).withColumn(
        "payload_ts", once(parse_payload_time(F.col("payload_time")))
    )
    return parsed_df.filter(F.col("payload_ts").isNotNull())


def usable_events(cores_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Return the enrichment input: cores with a non-null id, and usable lookups."""
    return unite(drop_null_ids(cores_df), filter_valid_id_and_time(lookups_df))
