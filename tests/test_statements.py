"""Test every query with an exact, deterministic result against its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from holdover.operators.slicing import SLICE_ROWS_SETTING
from holdover.queries.catalog import all_queries, all_statements
from holdover.session import temporary_settings
from tests.compare import assert_same_rows, connect_duckdb
from tests.feeds import make_edge_case_tables, write_tables
from tests.parallel import started

QUERIES = all_queries()
STATEMENTS = all_statements()


@pytest.fixture(scope="module", params=["stored", "awkward", "empty"])
def folder(request, spark, data_root, tmp_path_factory):
    """Yield the dataset path. In the edge-case data, the hot key and duplicate group are large enough to be sliced."""
    if request.param == "stored":
        yield str(data_root / "sf0.01")
    elif request.param == "empty":
        yield write_tables(tmp_path_factory.mktemp("empty"))
    else:
        with temporary_settings(spark, {SLICE_ROWS_SETTING: "15"}):
            yield write_tables(
                tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
            )


@pytest.fixture(scope="module")
def results(request, spark, folder):
    yield from started(
        request, lambda query_name: QUERIES[query_name](spark, folder).toArrow()
    )


@pytest.mark.parametrize("case", STATEMENTS)
def test_query_matches_reference_sql(case, folder, results):
    assert_same_rows(
        results[case].result(),
        connect_duckdb(folder).sql(STATEMENTS[case]).to_arrow_table(),
    )
