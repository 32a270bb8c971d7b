"""Task count scales with input size while rows per task stay bounded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from holdover import replay
from holdover.operators.events import usable_events
from holdover.operators.slicing import SLICE_ROWS_SETTING, slice_hot_keys
from holdover.plans.histories import event_timeline
from holdover.session import temporary_settings


@pytest.mark.parametrize(
    "key", ["id % 2000", "if(id % 4 = 0, 0, id % 2000)"], ids=["even", "hot"]
)
@pytest.mark.parametrize(
    "operator", [event_timeline, lambda *typed_dfs: replay(usable_events(*typed_dfs))]
)
def test_rows_per_task_are_bounded_regardless_of_shuffle_partitions(
    spark, operator, key
):
    cores_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id AS message_id", f"{key} AS id", "timestamp_seconds(id) AS event_time"
    )
    lookups_df = cores_df.filter("message_id < 10").selectExpr(
        "*", "7L AS serial_number", "'2025-05-01T00:00:00Z' AS payload_time"
    )
    settings = {
        "spark.sql.shuffle.partitions": "2",
        SLICE_ROWS_SETTING: "500",
        "spark.holdover.taskRows": "2000",
    }
    with temporary_settings(spark, settings):
        partition_sizes = [
            size
            for _, size in operator(cores_df, lookups_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert (
        sum(partition_sizes) == (20_010 if operator is event_timeline else 20_000)
        and max(partition_sizes) < 5000
    )


def test_hot_key_is_deduplicated_before_shuffle_to_single_task(spark):
    duplicates_df = spark.range(20_000).selectExpr("id * 0 AS key", "id * 0 AS place")
    with temporary_settings(spark, {SLICE_ROWS_SETTING: "500"}):
        assert (
            slice_hot_keys(
                duplicates_df, ["key"], ["place"], distinct=True
            ).rows.count()
            == 1
        )
