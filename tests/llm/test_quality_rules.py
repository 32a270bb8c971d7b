"""Tests for quality rules and host-level filtering."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdover.llm import queries, queries_sql
from holdover.llm.quality_rules import BetaPrior, apply_quality_rules, extract_domain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    documents,
    prose,
    stored,
)

RNG = random.Random(0)


def test_text_metrics_match_reference_sql(spark, data_root, tmp_path):
    half_repeated = (
        f"{prose(RNG, 25)} {(passage := prose(RNG, 25))} x {passage} {prose(RNG, 24)}"
    )
    lines = "a b\n\n \na b\nA b\na b \n\r\n\r\na b"
    corpus_texts = [
        row.text
        for row in queries.read_parquet_table(
            spark, str(data_root / "sf0.001"), "documents"
        ).collect()
    ]
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "a a a",
            "a a a a",
            "<#> é%",
            lines,
            half_repeated,
            half_repeated,
            *corpus_texts,
        ],
    )
    docs = docs.withColumn("source", F.lit("one"))
    result = queries.host_quality_rules(spark, stored(tmp_path, documents=docs))
    assert_matches_duckdb(result, queries_sql.TEXT_METRICS, documents=docs)
    assert result.filter("base_failed AND kept").isEmpty()


def test_rejects_low_quality_host_only_with_sufficient_sample_size(
    spark, either_slicing
):
    counts = {"farm": (70, 10), "unlucky": (2, 1), None: (9, 1)} | {
        f"good{n}": (1 + n % 2, 9) for n in range(200)
    }
    rows = [
        (host, text)
        for host, (n_bad, n_good) in counts.items()
        for text in ["spam"] * n_bad + [prose(RNG, 60)] * n_good
    ]
    urls = [host and f"https://WWW.{host}.example/page" for host, _ in rows]
    result = apply_quality_rules(
        documents(spark, [text for _, text in rows], url=urls), extract_domain("url")
    )
    n_kept = dict(result.groupBy("host").agg(F.count_if("kept")).collect())
    assert (
        n_kept["farm.example"],
        n_kept["unlucky.example"],
        n_kept[None],
        n_kept["good0.example"],
    ) == (0, 1, 1, 9)


def test_fit_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    hosts = pa.table(
        {
            "n_docs": doc_counts,
            "n_failed": rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))),
        }
    )
    prior = BetaPrior.fitted(spark.createDataFrame(hosts))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_handles_edge_case_rows(spark):
    conflicting_columns = dict.fromkeys(
        ["host", "kept", "n_words", "id"], ["clash"] * 4
    )
    texts = [None, "", *[prose(RNG, 200_000)] * 2]
    docs = documents(
        spark, texts, doc_id=[None, 1, 2, 2], source=[None] * 4, **conflicting_columns
    )
    result = apply_quality_rules(docs, F.col("source")).orderBy("doc_id")
    assert result.select("doc_id", "n_words", "failed_rules", "kept").collect() == [
        (None, 0, ["short"], False),
        (1, 0, ["short"], False),
        *[(2, 200_000, [], True)] * 2,
    ]
    assert apply_quality_rules(docs.limit(0), F.col("source")).isEmpty()
