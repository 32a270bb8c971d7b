"""Tests for language identification, evaluated on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdover.llm import queries
from holdover.llm.language_id import identify_language, train_language_model
from holdover.llm.sampling import is_held_out
from tests.llm.corpus import SYLLABLES, by_id, documents, prose, stored

RNG = random.Random(0)


@pytest.fixture(scope="module")
def model(spark):
    """Train on an imbalanced corpus: one language is rare, and a third of the rows are duplicates of one text."""
    languages = ["north"] * 500 + ["south"] * 150 + ["east"] * 25
    texts = [prose(RNG, RNG.randint(3, 80), language) for language in languages]
    docs = documents(
        spark,
        texts + [texts[0]] * 330 + [None, "1", "x"],
        lang=languages + ["north"] * 332 + [None],
    )
    return train_language_model(docs, max_examples=300)


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_parquet_table(spark, data_dir, "documents")
    result = sorted(queries.document_languages(spark, data_dir).collect())
    languages = by_id(docs.drop("text"), "lang")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    held_out = [row for row in result if row.held_out]
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id] and not row.rejected
                for row in held_out
            ]
        )
        > 0.98
    )

    relabelled_df = docs.withColumn(
        "lang", F.when(is_held_out("doc_id"), "xx").otherwise(F.col("lang"))
    ).repartition(3)
    assert (
        sorted(
            queries.document_languages(
                spark, stored(tmp_path, documents=relabelled_df)
            ).collect()
        )
        == result
    )


def test_scores_are_calibrated_for_short_texts(spark, data_root):
    docs = queries.read_parquet_table(spark, str(data_root / "sf0.01"), "documents")
    model = train_language_model(docs.filter(~is_held_out("doc_id")))
    held_out_df = docs.filter(is_held_out("doc_id"))
    samples = [
        (word, row.lang)
        for row in held_out_df.collect()
        for word in row.text.split()[20:30]
        if word.isalpha()
    ]
    predicted, scores = model.predict(pa.array([word for word, _ in samples]))
    is_correct = predicted == [language for _, language in samples]
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.08)
    assert is_correct[scores >= 0.6].mean() > is_correct[scores < 0.6].mean() + 0.2


def test_learns_rare_languages_and_rejects_unknown_scripts(spark, model):
    texts = [prose(RNG, 30, language) for language in SYLLABLES] + [
        "καλημέρα κόσμε " * 20,
        "今日は良い天気ですね",
    ]
    predictions_df = identify_language(documents(spark, texts), model)
    assert by_id(predictions_df, "lang_pred")[:3] == list(SYLLABLES)
    assert by_id(predictions_df, "rejected") == [False, False, False, True, True]


def test_supports_as_many_languages_as_dimensions(spark):
    languages = list(SYLLABLES) * 30
    docs = documents(
        spark, [prose(RNG, 20, language) for language in languages], lang=languages
    )
    predicted, _ = train_language_model(docs, dimensions=3).predict(
        pa.array([prose(RNG, 20, lang) for lang in languages])
    )
    assert predicted.tolist() == languages


def test_handles_edge_case_rows(spark, model):
    long_text = f"{prose(RNG, 20_000, 'south')} {prose(RNG, 150_000, 'north')}"
    docs = documents(
        spark,
        [None, "", "12 ... ́ \U0001f600", long_text, long_text],
        score=["clash"] * 5,
        lang=[None] * 5,
    )
    rows = (
        identify_language(docs, model)
        .orderBy("doc_id")
        .select("lang_pred", "score", "rejected")
        .collect()
    )
    assert (
        rows[:3] == [("und", 0, True)] * 3
        and rows[3] == rows[4]
        and rows[3].lang_pred == "north"
    )
    assert identify_language(docs.limit(0), model).isEmpty()
    assert set(
        by_id(
            identify_language(docs, train_language_model(docs)).drop("text"),
            "lang_pred",
        )
    ) == {"und"}
    monolingual_model = train_language_model(documents(spark, ["kato"], lang=["north"]))
    assert [
        values.tolist() for values in monolingual_model.predict(pa.array(["x", "?"]))
    ] == [["north", "und"], [1, 0]]
