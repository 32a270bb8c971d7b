"""Tests for each stage of the corpus pipeline. The password is a dummy value."""

from __future__ import annotations

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdover.storage import materialise
from tests.llm.corpus import documents, prose, stored

RNG = random.Random(0)
DOCUMENT_LANGUAGES = ["north", "south"] * 40
CLEAN_DOCUMENTS = dict(
    enumerate(prose(RNG, 80, language) for language in DOCUMENT_LANGUAGES)
)
BENCHMARK_QUESTION = prose(RNG, 14)
DIRTY_DOCUMENTS = {
    100: None,
    101: "",
    102: "12345 !!!",
    103: CLEAN_DOCUMENTS[0].upper().replace("Ä", "ä").replace("Ö", "ö"),
    104: f"{CLEAN_DOCUMENTS[2]} kato",
    105: f"{prose(RNG, 40)} {BENCHMARK_QUESTION} {prose(RNG, 40)}",
    106: f"{prose(RNG, 40)} password=opensesame",
    107: prose(RNG, 100_000),
    None: prose(RNG, 60),
}
CONFLICTING_COLUMN_NAMES = [
    "score",
    "rejected",
    "kept",
    "spans",
    "n_hit",
    "passages",
    "size",
    "document",
    "a.b",
]


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Return the rows after each stage, the end-to-end output, and the output for an empty table."""
    rows = [*CLEAN_DOCUMENTS.items(), *DIRTY_DOCUMENTS.items(), (4, CLEAN_DOCUMENTS[4])]
    docs = documents(
        spark,
        [text for _, text in rows],
        doc_id=[doc_id for doc_id, _ in rows],
        lang=DOCUMENT_LANGUAGES + [None] * len(DIRTY_DOCUMENTS) + ["north"],
        source=[["a", "b", None][(doc_id or 0) % 3] for doc_id, _ in rows],
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, ["mine"] * len(rows)),
    ).withColumn("n_chars", F.length("text").cast("long"))
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    )
    corpus_dir = stored(
        tmp_path_factory.mktemp("corpus"), documents=docs, benchmark=benchmark
    )
    empty_corpus_dir = stored(
        tmp_path_factory.mktemp("empty"), documents=docs.limit(0), benchmark=benchmark
    )

    def collect_stage_outputs() -> dict[str, list]:
        results = {"input": docs.collect()}
        current_df = docs
        for name, stage in corpus_pipeline.STAGES:
            current_df = materialise(stage(spark, current_df, corpus_dir))
            assert name == "mixing" or current_df.dtypes == docs.dtypes
            results[name] = current_df.collect()
        return results

    with ThreadPoolExecutor() as pool:
        run_outputs = pool.map(
            lambda path: corpus_pipeline.run(spark, path).collect(),
            (corpus_dir, empty_corpus_dir),
        )
        return collect_stage_outputs(), *run_outputs


def test_each_stage_removes_only_expected_documents(runs):
    id_counts = [Counter(row.doc_id for row in rows) for rows in runs[0].values()]
    removed_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:5])
    ]
    assert removed_ids == [[100, 101, 102], [4, 103, 104], [105], []]


def test_only_secrets_are_changed(runs):
    expected = (
        CLEAN_DOCUMENTS
        | DIRTY_DOCUMENTS
        | {106: DIRTY_DOCUMENTS[106].replace("password=opensesame", "[ASSIGN]")}
    )
    assert all(row.text == expected[row.doc_id] for row in runs[0]["secret_scan"])
    for row in runs[0]["secret_scan"] + runs[0]["mixing"]:
        assert row.n_chars == len(row.text) and all(
            row[name] == "mine" for name in CONFLICTING_COLUMN_NAMES
        )


def test_mixing_preserves_total_word_count(runs):
    n_cleaned, n_mixed = (
        sum(len(row.text.split()) for row in runs[0][name])
        for name in ("secret_scan", "mixing")
    )
    assert abs(n_cleaned - n_mixed) <= 1


def test_end_to_end_run_matches_staged_run_and_handles_empty_corpus(runs):
    stage_outputs, pipeline_output, empty_output = runs
    assert (
        Counter(pipeline_output) == Counter(stage_outputs["mixing"])
        and empty_output == []
    )
