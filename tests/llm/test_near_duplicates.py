"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdover.llm import near_duplicates, queries, queries_sql
from holdover.llm.minhash import ShingleSets, get_shingles
from holdover.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    by_id,
    documents,
    prose,
    stored,
)
from tests.parallel import started


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = prose(rng, 1)
    return " ".join(words)


@given(st.lists(st.text("aAbéÉ \n", max_size=30), min_size=1), st.integers(1, 5))
@settings(deadline=None, database=None)
def test_hashed_shingle_sets_match_raw_shingles(texts, width):
    hashed = ShingleSets.of(pa.array(texts), width)
    raw = [get_shingles(text.encode(), width) for text in texts]
    assert hashed.sizes.tolist() == list(map(len, raw))
    assert len(set(hashed.hashes)) == len(set().union(*raw))
    assert len(set(hashed.digests())) == len(set(map(frozenset, raw)))


@pytest.mark.parametrize("union", [5, 40, 1000])
def test_sketches_estimate_jaccard_similarity_even_with_mostly_empty_bins(union):
    word_lists = [[f"{pair}-{i}" for i in range(union)] for pair in range(200)]
    texts = [
        " ".join(subset)
        for words in word_lists
        for subset in (words[: union * 4 // 5], words[union // 5 :])
    ]
    sketches = ShingleSets.of(pa.array(texts), 1).sketches(160)
    assert np.mean(sketches[::2] == sketches[1::2]) == pytest.approx(0.6, abs=0.015)


def groups_equal_those_of_all_pairs(spark, folder):
    """Check transitive chains, borderline clusters, a shared passage, and pairs at and just below the threshold."""
    rng = random.Random(0)
    base_text = prose(rng, 120)
    passage = prose(rng, 80)
    chain_words = prose(rng, 400).split()
    texts = [
        *[apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(120)],
        *[f"{passage} {prose(rng, rng.randint(5, 40))}" for _ in range(120)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)],
        *[
            "a b c d e f g",
            "A b c d e f g h",
            "i j k l m n",
            "i j k l m n o",
            "x y",
            "X\ty",
            "x y z",
            "É",
            "é",
        ],
        *EDGE_CASE_TEXTS * 2,
        *[prose(rng, 30)] * 40,
    ]
    docs = documents(spark, texts, doc_id=rng.sample(range(-999, 999), len(texts)))
    result = queries.near_duplicate_groups(spark, stored(folder, documents=docs))
    assert_matches_duckdb(result, queries_sql.NEAR_DUPLICATE_GROUPS, documents=docs)


def a_link_is_found_although_the_centre_of_its_only_bucket_is_a_stranger(spark, _):
    rng = random.Random(1)
    single_bin_config = Similarity(shingle_words=1, n_bands=1, band_width=1)
    words = [f"common{i}" for i in range(5000)]
    prefix = " ".join(
        [*words[:60], words[ShingleSets.of(pa.array(words), 1).hashes.argmin()]]
    )
    texts = [
        f"{prefix} {body} {suffix}"
        for body in (prose(rng, 25) for _ in range(20))
        for suffix in ("left", "right")
    ]
    expected = [row - row % 2 for row in range(len(texts))]
    assert len(np.unique(ShingleSets.of(pa.array(texts), 1).buckets(1, 1))) == 1
    assert (
        by_id(
            find_near_duplicates(documents(spark, texts), single_bin_config),
            "component_id",
        )
        == expected
    )


def odd_rows(spark, _):
    rng = random.Random(2)
    long_text = prose(rng, 150_000)
    ids = [5, 4, 3, 3, None, None, 7, 8]
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 50),
        "x",
        "x",
        "x",
        "x",
        None,
        None,
    ]
    docs = documents(
        spark,
        texts,
        doc_id=ids,
        **dict.fromkeys(["id", "size", "kept", "row", "a.b"], [None] * 8),
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [
        row.doc_id for row in deduped_df.select("doc_id").orderBy("doc_id").collect()
    ] == [None, None, 3, 4, 7, 8]


def an_empty_table(spark, _):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("near")
    yield from started(request, lambda case: case(spark, folder / case.__name__))


@pytest.mark.parametrize(
    "case",
    [
        groups_equal_those_of_all_pairs,
        a_link_is_found_although_the_centre_of_its_only_bucket_is_a_stranger,
        odd_rows,
        an_empty_table,
    ],
)
def test_grouping(case, outcomes):
    outcomes[case].result()


def test_comparison_count_is_bounded_for_large_groups_and_shared_passages(
    spark, monkeypatch
):
    def spy_confirmed(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    pair_counts = []
    original_confirmed = near_duplicates._confirmed
    rng = random.Random(3)
    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    base_text = prose(rng, 200)
    passage = prose(rng, 100)
    texts = [apply_random_edits(rng, base_text, 1) for _ in range(1000)] + [
        f"{passage} {prose(rng, 20)}" for _ in range(1000)
    ]
    assert by_id(find_near_duplicates(documents(spark, texts)), "component_id") == [
        0
    ] * 1000 + list(range(1000, 2000))
    assert sum(pair_counts) < 10 * len(texts)


def test_keeps_unique_text_that_shares_an_id_with_a_dropped_duplicate(spark):
    texts = ["one two three", "one two three", "four five six", "four five six", None]
    deduped_rows = drop_near_duplicates(
        documents(spark, texts, doc_id=[1, 2, 2, 2, 2])
    ).collect()
    assert sorted(map(tuple, deduped_rows), key=str) == [
        (1, "one two three"),
        (2, "four five six"),
        (2, None),
    ]
    deduped_rows = drop_near_duplicates(
        documents(spark, texts[:3], doc_id=[1, 2, 2])
    ).collect()
    assert sorted(map(tuple, deduped_rows)) == [
        (1, "one two three"),
        (2, "four five six"),
    ]
