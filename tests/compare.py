"""Compare results from any engine as multisets of rows, ignoring row order."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from holdover.sources.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each standard table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def to_multiset(table: pa.Table) -> Counter:
    """Count each distinct row, with timestamps as microseconds and floats rounded to ten significant digits."""
    return Counter(zip(*map(_normalise_values, table.columns)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, as {extra[:3]}; {len(missing)} missing, as {missing[:3]}"


def _normalise_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return (
            column.cast(pa.timestamp("us", column.type.tz)).cast(pa.int64()).to_pylist()
        )
    if pa.types.is_floating(column.type):
        return [value and f"{value:.10g}" for value in column.to_pylist()]
    if pa.types.is_list(column.type):
        return [tuple(values) for values in column.to_pylist()]
    return column.to_pylist()
