"""Test that skew-handling operators distribute hot keys across tasks and produce exact results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdover.operators import ordered
from holdover.operators.components import connected_components
from holdover.operators.joins import join_key_summary
from holdover.operators.slicing import (
    SLICE,
    SLICE_ROWS_SETTING,
    UNSLICED,
    slice_hot_keys,
)
from holdover.session import temporary_settings
from holdover.storage import Folder
from tests.compare import assert_same_rows

ROWS, SLICE_ROWS = 60_000, 1000


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which key 0 accounts for a third of the rows."""
    with temporary_settings(spark, {SLICE_ROWS_SETTING: str(SLICE_ROWS)}):
        yield spark.range(ROWS, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, 1 + id % 997) AS key",
            "xxhash64(id) AS place",
            "nullif(hash(id) % 5, 0) * id AS value",
        )


@pytest.mark.parametrize("place", ["place", "0"], ids=["distinct rows", "copies"])
def test_only_hot_key_is_sliced_and_slice_size_is_bounded(skewed, place):
    sliced = slice_hot_keys(
        skewed.withColumn("place", F.expr(place)), ["key"], ["place"]
    )
    sizes = sliced.rows.groupBy("key", SLICE).count().collect()
    assert {key for key, slice_id, _ in sizes if slice_id != UNSLICED} == {0}
    assert (
        sum(count for *_, count in sizes) == ROWS
        and max(count for *_, count in sizes) < 2.5 * SLICE_ROWS
    )


def test_hot_key_is_sliced_regardless_of_compression_ratio(spark, tmp_path):
    path = str(tmp_path / "two words")
    spark.range(600_000, numPartitions=1).selectExpr(
        "0 AS key", "id DIV 100 AS place"
    ).write.parquet(path)
    assert Folder(spark, path).stored_bytes() < 100_000
    assert slice_hot_keys(spark.read.parquet(path), ["key"], ["place"]).slices >= 4


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "all rows"])
def test_sliced_windows_match_native_windows(skewed, keys):
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy("place")
    columns = {
        "position": (ordered.position(), F.row_number().over(window)),
        "size": (ordered.key_row_count(), F.count("*").over(Window.partitionBy(*keys))),
        "previous": (ordered.previous(value), F.lag(value).over(window)),
        "following": (ordered.following(value), F.lead(value).over(window)),
        "before": (
            ordered.preceding_max(value),
            F.max(value).over(ordered.before(window)),
        ),
        "so_far": (ordered.running_max(value), F.max(value).over(window)),
    }
    sliced_window = ordered.SlicedWindow(
        skewed.union(skewed), keys, ["place"], distinct=True
    )
    actual_df = sliced_window.with_running(
        **{name: sliced for name, (sliced, _) in columns.items()}
    ).rows()
    expected_df = skewed.withColumns(
        {name: native for name, (_, native) in columns.items()}
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_summary_join_keeps_hot_key_distributed_across_partitions(spark, skewed, how):
    df = skewed.replace(5, None, "key")
    summary_df = skewed.filter("key < 900").groupBy("key").count()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        joined_df = join_key_summary(df, summary_df, "key", how)
        assert_same_rows(joined_df.toArrow(), df.join(summary_df, "key", how).toArrow())
        assert (
            joined_df.withColumn("task", F.spark_partition_id())
            .filter("key = 0")
            .select("task")
            .distinct()
            .count()
            == 8
        )


@pytest.mark.parametrize("task_edges", [0, 100, 10_000])
def test_connected_components_handles_long_chains_and_stars(spark, task_edges):
    nodes = random.Random(0).sample(range(-(10**6), 10**6), 900)
    chain = nodes[:400]
    star = nodes[400:800]
    pairs = nodes[800:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *zip(pairs[::2], pairs[1::2]),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long"), task_edges
    )
    groups = [
        sorted(members)
        for _, members in labels_df.groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    ]
    assert sorted(groups) == sorted(
        map(sorted, [chain, star, *zip(pairs[::2], pairs[1::2])])
    )
