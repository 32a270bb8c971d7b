"""Bounded runs return the same rows whether input arrives in one batch or as shuffled files, one per micro-batch."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdover import AppendTable
from holdover.cli import main
from holdover.queries.catalog import all_queries, all_statements
from holdover.sources import tables
from tests.compare import assert_same_rows, connect_duckdb
from tests.feeds import SCHEMAS, make_edge_case_tables
from tests.parallel import started


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("shuffled")
    for name, rows in make_edge_case_tables(seed=4).items():
        (table_path := folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], pa.schema(SCHEMAS[name])),
                table_path / f"{part}.parquet",
            )
    return folder


@pytest.fixture(scope="module")
def results(request, spark, folder):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            tables, "stream_files", partial(tables.stream_files, maxFilesPerTrigger=1)
        )
        yield from started(
            request, lambda name: all_queries()[name](spark, str(folder)).toArrow()
        )


@pytest.mark.parametrize(
    "case",
    [
        "enrich_mixed_stream",
        "enrich_two_topics",
        "enrich_within_lateness_limit",
        "enrich_on_both_clocks",
        "enrich_with_bounded_wait",
        "prewarm_from_current_lookups",
    ],
)
def test_query_matches_reference_sql(case, folder, results):
    assert_same_rows(
        results[case].result(),
        connect_duckdb(folder).sql(all_statements()[case]).to_arrow_table(),
    )


def test_cli_output_matches_reference_sql(spark, folder, tmp_path):
    paths = [
        folder / "core_topic.parquet",
        folder / "lookup_topic.parquet",
        tmp_path / "output",
    ]
    main(
        [
            "enrich-topics",
            *map(str, paths),
            f"--work-folder={tmp_path}",
            "--files-per-batch=1",
            "--until=finished",
        ]
    )
    expected = (
        connect_duckdb(folder)
        .sql(all_statements()["enrich_two_topics"])
        .to_arrow_table()
    )
    assert_same_rows(AppendTable(spark, str(paths[-1])).read().toArrow(), expected)
