"""Cluster documents that are near-duplicates of each other, directly or transitively.

Documents with identical shingle sets are deduplicated first. MinHash LSH buckets the rest, and each member of a
bucket is compared with a single centre: a star of n - 1 pairs instead of n^2 / 2. This resolves tight clusters
of near-duplicates. A bucket is unresolved if its other members still belong to different groups, since they may
be similar to each other but not to the centre. Members of unresolved buckets are rebucketed by their rarest shingles
(prefix filtering; Xiao et al., 2008), which separates documents that only share a passage but never separates a
similar pair. Further rounds of star comparisons resolve the remainder. As a result, no pair that shares a bucket is
missed, and no bucket is capped or collected into a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdover.llm.minhash import ShingleSets, get_shingles
from holdover.llm.texts import annotate, to_list_array, lengths_to_bounds, whole_text
from holdover.operators.components import connected_components
from holdover.storage import materialise, materialise_with_cleanup

# Maximum number of 8-byte ids to broadcast. Larger sets use a shuffle join.
_BROADCAST_IDS = 2_000_000
# Up to this many rows per key, Spark applies a top-N window limit before the shuffle.
_MOST_CENTRES = 1000


@dataclass(frozen=True)
class Similarity:
    """Similarity settings. Documents match if the Jaccard similarity of their word shingles is at least ``percent``.

    With the default bands, the false negative rate is about three in a million for a pair exactly at the
    threshold, and about seven in a billion for a pair at 85%. Lower thresholds need narrower bands.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 32
    band_width: int = 5

    def is_reached(self, overlap, size, other_size):
        """Return whether sets of these sizes sharing ``overlap`` shingles match. Accepts numbers or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum key in the connected component, and that document is marked ``kept``. Matches
    are verified on the shingles of the full texts. Texts that are null or have no words never match. Keys are
    integers that each identify one document: duplicate rows get identical results, and rows with a null key are
    excluded from matching and kept. If a key has multiple texts, each is matched with its own exact duplicates,
    but a near-duplicate match applies to the key. Empty input produces an empty result. Other columns are ignored,
    regardless of their names.
    """
    assignments = materialise_with_cleanup(
        docs.sparkSession,
        lambda: _assign_components(docs, similarity, key, text).drop("text_hash"),
    )
    return assignments.withColumnRenamed("id", key)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` marks as kept, preserving all columns.

    Rows with the same key and text are deduplicated.
    """
    assignments = materialise_with_cleanup(
        docs.sparkSession, lambda: _assign_components(docs, similarity, key, text)
    )
    key_stats = (
        assignments.groupBy("id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .dropna()
    )
    affected_keys = materialise(key_stats.filter("NOT kept OR n_rows > 1"))
    keyed_docs = docs.select(
        F.col(key).cast("long").alias("id"), F.struct("*").alias("row")
    )
    result = _filter_by_ids(keyed_docs, affected_keys, "left_anti")
    if not (dup_keys := affected_keys.filter("kept")).isEmpty():
        dedup_cols = ["id", "text_hash"]
        rows = _filter_by_ids(keyed_docs, dup_keys, "left_semi").withColumn(
            "text_hash", F.xxhash64(F.col("row")[text])
        )
        deduped = rows.dropDuplicates(dedup_cols).join(
            assignments.filter("kept").select(dedup_cols).distinct(), dedup_cols
        )
        result = result.unionByName(deduped.drop("text_hash"))
    return result.select("row.*")


def _assign_components(
    docs: DataFrame, similarity: Similarity, key: str, text: str
) -> DataFrame:
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "size long, digest binary, buckets array<long>"
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    signatures = materialise(
        annotate(hashed, partial(_compute_signatures, similarity), schema, "text").drop(
            "text"
        )
    )
    signatures = signatures.withColumn(
        "takes_part", (F.col("size") > 0) & F.col("id").isNotNull()
    )
    first_aggs = [F.first(name).alias(name) for name in ("size", "buckets")]
    deduped = materialise(
        signatures.filter("takes_part")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), *first_aggs)
    )

    groups = deduped.join(
        _cluster_candidates(_find_candidate_buckets(deduped), texts, similarity),
        "id",
        "left",
    )
    grouped = signatures.join(
        groups.select("digest", F.coalesce("group", "id").alias("group")),
        "digest",
        "left",
    )
    component = F.when(F.col("takes_part"), F.col("group")).otherwise(F.col("id"))
    return grouped.select(
        "id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
        "text_hash",
    )


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return members of buckets with collisions. Each starts in its own ``group``, with ``shared`` set to its size."""
    members = signatures.select(F.explode("buckets").alias("bucket"), "id", "size")
    candidate_buckets = (
        members.groupBy("bucket").count().filter("count > 1").drop("count")
    )
    members = materialise(_join_aggregate(members, candidate_buckets, "bucket"))
    return members.withColumns(
        {"group": F.col("id"), "group_size": F.lit(1), "shared": F.col("size")}
    )


def _cluster_candidates(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Iterate until all similar pairs in each bucket are connected, and return each matched ``id``'s ``group``."""
    texts = materialise(_filter_by_ids(texts, members, "left_semi"))
    edges, n_extra_centres = [], 0
    while True:
        centres = materialise(_select_centres(members, n_extra_centres))
        edges.append(
            materialise(
                _confirmed(
                    _build_candidate_pairs(members, centres, similarity),
                    texts,
                    similarity,
                )
            )
        )
        groups = _compute_groups(reduce(DataFrame.unionByName, edges))
        remaining = members.join(
            centres.select("bucket", "id"), ["bucket", "id"], "left_anti"
        )
        members = _filter_unresolved_members(
            _reassign_groups(remaining, groups), similarity
        )
        if len(edges) == 1 and not members.isEmpty():
            members = _filter_unresolved_members(
                _rebucket_by_rare_shingles(members, texts, similarity), similarity
            )
        if members.isEmpty():
            return groups
        n_extra_centres = min(max(8, 8 * n_extra_centres), _MOST_CENTRES)


def _select_centres(members: DataFrame, n_extra_centres: int) -> DataFrame:
    """Select each bucket's member with the fewest unshared shingles, plus extra centres from its smallest groups.

    The primary centre is the most likely to match the others. The extra centres speed up convergence, since a
    bucket is resolved once every member outside its largest group has been a centre.
    """

    def top_n_per_bucket(n: int, *order_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("bucket").orderBy(*order_cols, "size", "id")
        )
        return (
            members.withColumn("place", row_number)
            .filter(F.col("place") <= n)
            .drop("place")
        )

    primary = top_n_per_bucket(1, F.col("size") - F.col("shared"))
    return (
        primary.unionByName(top_n_per_bucket(n_extra_centres, "group_size"))
        if n_extra_centres
        else primary
    )


def _build_candidate_pairs(
    members: DataFrame, centres: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the distinct pairs of a centre ``a`` and a member ``b`` of its bucket that could merge two groups."""
    centre = F.col("centre")
    joined = members.join(
        centres.select(
            "bucket", F.struct("id", "size", "group", "shared").alias("centre")
        ),
        "bucket",
    )
    can_match = similarity.is_reached(
        F.least("shared", centre["shared"]), F.col("size"), centre["size"]
    )
    pairs = joined.filter(can_match & (F.col("group") != centre["group"]))
    pair_key = F.least("id", centre["id"]).alias("low"), F.greatest(
        "id", centre["id"]
    ).alias("high")
    return (
        pairs.groupBy(*pair_key)
        .agg(F.min(centre["id"]).alias("a"))
        .selectExpr("a", "if(a = low, high, low) AS b")
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    joined = pairs.join(texts.toDF("a", "a_text"), "a").join(
        texts.toDF("b", "b_text"), "b"
    )
    compared = annotate(
        joined,
        partial(_compare_pairs, similarity),
        "is_linked boolean",
        "a_text",
        whole_text("b_text"),
    )
    return compared.filter("is_linked").select("a", "b")


def _compute_groups(edges: DataFrame) -> DataFrame:
    """Return the ``group`` (minimum id in its connected component) and ``group_size`` of each ``id`` with an edge."""
    components = materialise(connected_components(edges)).withColumnRenamed(
        "node", "id"
    )
    sizes = components.groupBy("component").agg(
        F.min("id").alias("group"), F.count("*").alias("group_size")
    )
    return _join_aggregate(components, sizes, "component").drop("component")


def _reassign_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    joined = members.drop("group", "group_size").join(groups, "id", "left")
    return materialise(
        joined.withColumn("group", F.coalesce("group", "id")).fillna({"group_size": 1})
    )


def _filter_unresolved_members(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep the members of multi-group buckets that could match the smallest shingle set in their bucket."""
    is_mixed = (F.min("group") < F.max("group")).alias("is_mixed")
    unresolved = (
        members.groupBy("bucket")
        .agg(is_mixed, F.min("size").alias("least_size"))
        .filter("is_mixed")
    )
    can_match = similarity.is_reached(
        F.col("shared"), F.col("size"), F.col("least_size")
    )
    return materialise(
        _join_aggregate(members, unresolved, "bucket")
        .filter(can_match)
        .select(*members.columns)
    )


def _rebucket_by_rare_shingles(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Apply prefix filtering: bucket members by each of their rarest shingles that also occurs in another group.

    With shingles sorted by ascending document frequency, two sets collide in the bucket of their first common
    shingle. Their overlap is bounded by ``shared``, the number of shingles each has from that position on. A set
    is left out of buckets where this bound is too low to reach the threshold.
    """
    docs = texts.join(
        members.select("id", "size", "group", "group_size").distinct(), "id"
    )
    hashed = annotate(
        docs,
        partial(_compute_shingle_hashes, similarity),
        "shingles array<long>",
        "text",
    )
    shingles = (
        materialise(hashed.drop("text"))
        .withColumn("bucket", F.explode("shingles"))
        .drop("shingles")
    )
    is_mixed = (F.min("group") < F.max("group")).alias("is_mixed")
    doc_freqs = (
        shingles.groupBy("bucket")
        .agg(is_mixed, F.count("*").alias("holders"))
        .filter("is_mixed")
    )
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("id").orderBy(F.desc("holders"), "bucket"))
        .cast("long")
    )
    ranked = _join_aggregate(shingles, doc_freqs, "bucket").withColumn(
        "shared", max_overlap
    )
    can_match = similarity.is_reached(F.col("shared"), F.col("size"), F.col("shared"))
    return materialise(ranked.filter(can_match).select(*members.columns))


def _join_aggregate(df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join a DataFrame with an aggregate of itself, tolerating skewed join keys.

    Adaptive query execution splits a skewed key across tasks only if there is no aggregation between the shuffle
    and the join. Materialising the summary ensures this, and gives Spark accurate size statistics.
    """
    return df.join(materialise(summary), key)


def _filter_by_ids(df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``id``. Count the ids and broadcast them if few enough, to avoid shuffling ``df``."""
    ids = ids_df.select("id").distinct()
    return df.join(
        F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids, "id", how
    )


def _compute_signatures(similarity: Similarity, texts: pa.Array) -> dict:
    shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
    buckets = shingle_sets.buckets(similarity.n_bands, similarity.band_width)
    bounds = lengths_to_bounds(np.full(len(texts), similarity.n_bands))
    return {
        "size": shingle_sets.sizes,
        "digest": shingle_sets.digests(),
        "buckets": to_list_array(buckets.ravel(), bounds),
    }


def _compute_shingle_hashes(similarity: Similarity, texts: pa.Array) -> dict:
    shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
    return {
        "shingles": to_list_array(
            shingle_sets.hashes.view(np.int64), shingle_sets.bounds
        )
    }


def _compare_pairs(similarity: Similarity, firsts: pa.Array, seconds: pa.Array) -> dict:
    """Check each pair for a match, caching shingles: ``firsts`` holds a few centres and ``seconds`` repeats in runs."""
    centre_cache: dict[bytes, set] = {}
    prev_text = None
    member_shingles = set()
    is_linked = []
    for first, second in zip(
        *(texts.cast(pa.large_binary()).to_pylist() for texts in (firsts, seconds))
    ):
        if first not in centre_cache:
            centre_cache[first] = get_shingles(first, similarity.shingle_words)
        if second != prev_text:
            prev_text = second
            member_shingles = get_shingles(second, similarity.shingle_words)
        overlap = len(centre_cache[first] & member_shingles)
        is_linked.append(
            overlap > 0
            and similarity.is_reached(
                overlap, len(centre_cache[first]), len(member_shingles)
            )
        )
    return {"is_linked": is_linked}
