"""Tests for the factorisation machine, checked against its definition and on held-out documents."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdover.llm import queries
from holdover.llm.quality_classifier import (
    FactorisationMachine,
    SparseRows,
    feature_gradients,
    score_quality,
    train_quality_model,
)
from holdover.llm.sampling import is_held_out
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, prose, stored

RNG = random.Random(0)


def test_logits_match_pairwise_sum_and_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(4, 6))
    model = FactorisationMachine(
        np.array([0.3]), parameters[0], parameters[1:], np.zeros(0), np.zeros(0)
    )
    rows = SparseRows(
        np.array([0, 2, 5, 1, 2, 3, 4]), rng.normal(size=7), np.array([0, 3, 7])
    )
    for row_index, logit in enumerate(model.logits(rows)):
        sample = rows.take(np.array([row_index]))
        terms = model.vectors.T[sample.features] * sample.values[:, None]
        interaction_sum = sum(
            first @ second for first, second in itertools.combinations(terms, 2)
        )
        assert logit == pytest.approx(
            0.3 + model.weights[sample.features] @ sample.values + interaction_sum
        )

    errors = np.array([0.7, -0.2])
    baseline, (_, gradients) = errors @ model.logits(rows), feature_gradients(
        model, rows, errors
    )
    for index in np.ndindex(parameters.shape):
        parameters[index] += 1e-6
        assert (errors @ model.logits(rows) - baseline) / 1e-6 == pytest.approx(
            gradients[index], abs=1e-4
        )
        parameters[index] -= 1e-6


def test_predicts_held_out_quality_without_label_leakage(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    docs, labels = (
        queries.read_parquet_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    result = sorted(queries.quality_scores(spark, data_dir).collect())
    y_true = dict(labels.drop("toxic").collect())
    for label in (0, 1):
        held_out = [
            row for row in result if row.held_out and y_true.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.9

    flipped_labels = labels.withColumn(
        "quality", F.abs(F.col("quality") - is_held_out("doc_id").cast("int"))
    )
    flipped_dir = stored(
        tmp_path,
        documents=docs.select("doc_id", "text").repartition(3),
        labels=flipped_labels,
    )
    assert sorted(queries.quality_scores(spark, flipped_dir).collect()) == result


def test_learns_interaction_between_word_and_source(spark):
    cases = [(RNG.randrange(2), RNG.randrange(2)) for _ in range(600)]
    texts = [f"{['offer', 'proof'][word]} {prose(RNG, 2)}" for word, _ in cases]
    docs = documents(
        spark, texts, source=[["shop", None][source] for _, source in cases]
    )
    y_true = [int(word == source) for word, source in cases]
    labels = spark.createDataFrame(list(enumerate(y_true[:500])), ["doc_id", "quality"])
    metadata = [F.col("source")]
    scores = by_id(
        score_quality(
            docs, train_quality_model(docs, labels, metadata=metadata), metadata
        ),
        "score",
    )
    assert np.mean(np.round(scores[500:]) == y_true[500:]) > 0.95


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *[prose(RNG, 200_000)] * 2]
    docs = documents(
        spark,
        texts,
        **dict.fromkeys(["score", "label", "quality", "features"], [None] * len(texts)),
    )
    labels = spark.createDataFrame(
        [(0, 0), (0, 0), (7, 1), (2, None), (None, 1), (99, 0)],
        "doc_id long, quality int",
    )
    model = train_quality_model(docs, labels)
    scores = by_id(score_quality(docs, model).drop("text"), "score")
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1] < 0.5 < scores[-1] == scores[-2]
    )
    assert score_quality(docs.limit(0), model).isEmpty()
    assert set(
        by_id(
            score_quality(docs, train_quality_model(docs, labels.limit(0))).drop(
                "text"
            ),
            "score",
        )
    ) == {0.5}
