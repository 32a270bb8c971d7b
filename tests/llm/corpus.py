"""Helpers for building small test corpora of synthetic words."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_same_rows

SYLLABLES = {
    "north": "ka ki ko tu ta ssa lla nen ä ö".split(),
    "south": "za zio ne ggi ma ro la cci e to".split(),
    "east": "да не ко ва ст ро ли ен".split(),
}
# Texts with no words, no letters, unusual whitespace, or characters outside the Basic Multilingual Plane.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "12 34 ...",
    "\0",
    "a\xa0b\x1cc\x85d e",
    "\U0001f600 \U00020000 İß",
]


def prose(rng: random.Random, n_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Build a documents DataFrame. ``doc_id`` defaults to a zero-based index; extra columns are strings."""
    texts = list(texts)
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(pa.table({"doc_id": ids, **string_columns})).coalesce(
        2
    )


def by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def assert_matches_duckdb(result_df: DataFrame, sql: str, **tables: DataFrame) -> None:
    """Assert that ``result_df`` matches a DuckDB query over ``tables``, comparing only the query's columns."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(result_df.select(*expected.column_names).toArrow(), expected)


def stored(data_dir, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
