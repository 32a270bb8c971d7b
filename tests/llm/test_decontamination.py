"""Tests for detecting benchmark contamination in documents. All benchmark questions are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from holdover.llm import queries, queries_sql
from holdover.llm.decontamination import find_contamination
from holdover.llm.word_automaton import WordAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    by_id,
    documents,
    prose,
    stored,
)

RNG = random.Random(0)


def make_random_text(n_words: int) -> str:
    return "".join(
        RNG.choice(["a", "B", "b", "é", "É"]) + RNG.choice([" ", ", ", "_", "\n"])
        for _ in range(n_words)
    )


ITEMS = [make_random_text(n) for n in (4, 5, 9, 10, 11, 14, 20, 30, 30, 30, 30, 30)] + [
    None,
    "",
    "?!",
]
TEXTS = [
    make_random_text(RNG.randrange(40))
    + RNG.choice(ITEMS[:12])[RNG.randrange(30) :]
    + make_random_text(5)
    for _ in range(150)
]


@pytest.fixture
def items(spark):
    return documents(
        spark, ITEMS * 2, doc_id=[*range(len(ITEMS))] * 2
    ).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("seed", range(5))
def test_automaton_matches_brute_force_search(seed):
    rng = np.random.default_rng(seed)
    words = rng.integers(3, size=60)
    text = rng.integers(-1, 4, size=700 + 68 * seed)
    starts = rng.integers(50, size=25)
    lengths = rng.integers(1, 8, size=25)
    automaton = WordAutomaton(words, starts, lengths)
    expected = {
        (offset + length, state)
        for start, length, state in zip(starts, lengths, automaton.final_states)
        for offset in range(len(text))
        if np.array_equal(text[offset : offset + length], words[start : start + length])
    }
    assert sorted(zip(*automaton.find(text))) == sorted(expected)


def test_benchmark_overlap_matches_reference_sql(spark, items, tmp_path):
    docs = documents(spark, TEXTS + EDGE_CASE_TEXTS + [ITEMS[3][:10], ITEMS[3][10:]])
    result_df = queries.benchmark_overlap(
        spark, stored(tmp_path, documents=docs, benchmark=items)
    )
    assert_matches_duckdb(
        result_df, queries_sql.BENCHMARK_OVERLAP, documents=docs, benchmark=items
    )


def test_multiple_automata_match_single_automaton(spark, items):
    docs = documents(spark, TEXTS)
    multi_pass_df = find_contamination(docs, items, max_index_bytes=500)
    assert sorted(multi_pass_df.collect()) == sorted(
        find_contamination(docs, items).collect()
    )


def test_passage_offsets_refer_to_original_text(spark):
    benchmark_df = spark.createDataFrame(
        [("q1", "What is the tallest tree?", "The café oak")], ["name", "q", "a"]
    )
    text = "\U0001f600 Quiz: WHAT -- is\nthe tallest... bush? the Café oak!"
    row = find_contamination(
        documents(spark, [text]),
        benchmark_df,
        window=4,
        item_id="name",
        item_texts=["q", "a"],
    ).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "WHAT -- is\nthe tallest",
        "the Café oak",
    ]
    assert (row.n_words, row.n_hit, row.item_ids) == (10, 7, ["q1"])


def test_handles_edge_case_rows(spark, items):
    long_text = f"{prose(RNG, 300_000)} {ITEMS[3]}"
    docs = documents(
        spark,
        [None, long_text, long_text],
        passages=["clash"] * 3,
        n_hit=["clash"] * 3,
        id=[None] * 3,
    )
    null_id_items = spark.createDataFrame(
        [(None, ITEMS[3])], "item_id long, text string"
    )
    rows = (
        find_contamination(docs, null_id_items).drop("text").orderBy("doc_id").collect()
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == [
        (0, 0, []),
        *[(300_010, 10, [])] * 2,
    ]
    assert by_id(find_contamination(docs, items.limit(0)).drop("text"), "n_hit") == [
        0,
        0,
        0,
    ]
    assert find_contamination(docs.limit(0), items).isEmpty()
