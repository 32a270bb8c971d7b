"""Per-row watermarks are exact and do not materialise extra copies of the rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from holdover.operators.frontiers import with_frontiers
from holdover.operators.slicing import SLICE_ROWS_SETTING
from holdover.queries import enrichment, enrichment_sql
from holdover.session import temporary_settings
from holdover.storage import Folder, materialise
from tests.compare import assert_same_rows, connect_duckdb
from tests.feeds import make_edge_case_tables, write_tables


def test_skewed_timestamp_is_split_across_tasks_and_watermark_uses_only_earlier_rows(
    spark,
):
    skewed_time_expr = "if(id BETWEEN 300 AND 2700, 100, id DIV 3) AS at"
    df = materialise(
        spark.range(3000).selectExpr(
            skewed_time_expr, "nullif(id + id * 37 % 101, 1000) AS time"
        )
    )
    with temporary_settings(
        spark, {SLICE_ROWS_SETTING: "100", "spark.holdover.taskRows": "200"}
    ):
        result, final_watermarks = with_frontiers(
            df, "at", {"seen": 50}, seen=F.col("time")
        )
        result = result.withColumn("task", F.spark_partition_id()).collect()
    times = [(row.at, row.time) for row in result if row.time is not None]
    expected = {
        arrival: max(
            [50, *[time for other_arrival, time in times if other_arrival < arrival]]
        )
        for arrival in {row.at for row in result}
    }
    assert len(result) == 3000 and all(row.seen == expected[row.at] for row in result)
    assert final_watermarks == {"seen": max(time for _, time in times)}
    assert max(Counter(row.task for row in result).values()) < 1000


def test_incremental_batches_write_each_row_on_arrival_and_once_with_watermark(
    spark, tmp_path, monkeypatch
):
    def write_and_count(folder, name, df, *args, **options):
        written_df = original_write(folder, name, df, *args, **options)
        if "kind" in written_df.columns and not folder.path.endswith("/late"):
            row_counts.append(written_df.count())
        return written_df

    row_counts = []
    original_write = Folder._write
    tables = make_edge_case_tables()
    monkeypatch.setattr(Folder, "_write", write_and_count)
    folder = write_tables(tmp_path, **tables)
    enriched = enrichment.enrich_with_bounded_wait(spark, folder).toArrow()
    assert_same_rows(
        enriched,
        connect_duckdb(folder)
        .sql(enrichment_sql.ENRICH_WITH_BOUNDED_WAIT)
        .to_arrow_table(),
    )
    assert (
        row_counts[0] > len(tables["core_events"])
        and sum(row_counts) < 2.5 * row_counts[0]
    )
