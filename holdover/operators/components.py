"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to the node with the smallest hash among itself and its neighbours. This
shrinks the graph by a constant factor regardless of topology, so even long chains need few iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.operators.joins import join_key_summary
from holdover.operators.slicing import materialise_for_sampling
from holdover.storage import materialise


def connected_components(
    edges_df: DataFrame, max_local_edges: int = 100_000
) -> DataFrame:
    """Assign a connected component to every node that has an edge to another node.

    Args:
        edges_df: An edge list with two bigint columns, ``a`` and ``b``.
        max_local_edges: Contraction stops once the edge count is at or below this threshold. A single
            task then processes the remaining graph.

    Returns:
        ``node`` and ``component``, a representative node. Nodes share it if and only if they are connected.
    """
    mappings = []
    edges_df = _normalise_edges(edges_df)
    while edges_df.count() > max_local_edges:
        mappings.append(materialise(_compute_contraction(edges_df, seed=len(mappings))))
        edges_df = _normalise_edges(
            _relabel_nodes(
                materialise_for_sampling(_relabel_nodes(edges_df, "a", mappings[-1])),
                "b",
                mappings[-1],
            )
        )

    labels_df = edges_df.repartition(1).mapInArrow(
        _compute_local_components, "node bigint, component bigint"
    )
    for mapping_df in reversed(mappings):
        labels_df = materialise(_relabel_nodes(mapping_df, "component", labels_df))
    return labels_df


def _normalise_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_df = edges_df.filter(F.col("a") != F.col("b"))
    return materialise(
        non_loop_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _compute_contraction(edges_df: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("rank"), F.col(col).alias("node"))
        for col in ("a", "b")
    ]
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("best")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("best.node", "best.rank").alias("component")
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    targets_df = mapping_df.select(
        F.col("node").alias(node_col), F.col("component").alias("_target")
    )
    joined_df = join_key_summary(df, targets_df, node_col, "left")
    return joined_df.withColumn(node_col, F.coalesce("_target", node_col)).select(
        *df.columns
    )


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find: link each root to its smallest neighbour and compress paths until no edge spans two trees."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
