"""Check that a job reads and writes only one bucket of a table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq


@contextmanager
def only_bucket_of(key: int, table: Path) -> Iterator[None]:
    """Corrupt every bucket that doesn't contain ``key`` so reads of it fail, and assert that none gets new files."""
    files = set(table.glob("**/bucket=*/*.parquet"))
    key_buckets = {
        file.parent.name
        for file in files
        if key in pq.ParquetFile(file).read()["id"].to_pylist()
    }
    other_files = [file for file in files if file.parent.name not in key_buckets]
    assert len(key_buckets) == 1 and other_files
    for file in other_files:
        file.write_bytes(b"not Parquet")
    yield
    assert {
        file.parent.name for file in set(table.glob("**/bucket=*/*.parquet")) - files
    } <= key_buckets
