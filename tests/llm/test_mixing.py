"""Tests for data mixing: exact targets, balanced shards, and the distribution of a uniform shuffle."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from holdover.llm.mixing import MixPlan, MixConfig, cyclic_weights, weights_by_name
from holdover.llm.quota_tree import hypergeometric, split_quotas
from holdover.session import temporary_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

RNG = random.Random(0)
# Document count per source, in code point order. The two small sources cannot fill their weighted quotas.
SIZES = {"B": 4, "a": 150, "b": 60, "ａ": 30, "\U0001f600": 60, None: 40}
SOURCES = [source for source, n_docs in SIZES.items() for _ in range(n_docs)]
TEXTS = [
    prose(RNG, RNG.randrange(60)) for _ in SOURCES[len(EDGE_CASE_TEXTS) :]
] + EDGE_CASE_TEXTS


def n_words(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def make_mix(docs) -> MixPlan:
    return MixPlan(
        docs, MixConfig(cyclic_weights([5, 2, 1]), block_words=64, n_shards=7)
    )


@pytest.fixture(scope="module")
def mix(spark) -> MixPlan:
    return make_mix(documents(spark, TEXTS, source=SOURCES))


@pytest.fixture(scope="module")
def usage(mix) -> list:
    return sorted(mix.usage().collect())


def test_each_source_meets_target_word_count(usage):
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row.source] += n_words(TEXTS[row.doc_id])
        sampled_words[row.source] += row.taken
    targets = compute_reference_targets(sizes, dict(zip(SIZES, [5, 2, 1] * 2)))
    assert targets["B"] == 3 * sizes["B"] and targets["ａ"] == 3 * sizes["ａ"]
    assert [(row.doc_id, row.size) for row in usage] == list(
        enumerate(map(n_words, TEXTS))
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        epochs = row.target / row.source_size
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )


def test_shards_contain_exactly_the_sampled_words(mix, usage):
    word_counts = Counter()
    positions = defaultdict(list)
    for row in mix.documents().collect():
        assert TEXTS[row.doc_id].startswith(row.text) and n_words(row.text) == row.taken
        word_counts[row.doc_id] += row.taken
        positions[row.shard].append(row.position)
    assert word_counts == {row.doc_id: row.taken for row in usage if row.taken}
    assert len(positions) == 7 and all(
        indices == list(range(len(indices))) for indices in positions.values()
    )


def test_mix_is_independent_of_partitioning(spark, usage):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sorted(
                make_mix(documents(spark, TEXTS, source=SOURCES).repartition(5))
                .usage()
                .collect()
            )
            == usage
        )


def test_query_plan_has_no_python_udfs_or_nested_loop_joins(mix, capsys):
    mix.documents().explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(n: int, *params: int) -> list[int]:
        rows = (
            spark.range(n)
            .selectExpr(hypergeometric(*[f"{param}L" for param in params], key="id"))
            .collect()
        )
        return [value for (value,) in rows]

    for outcome, count in Counter(draw_samples(20_000, 20, 14, 9)).items():
        probability = (
            math.comb(14, outcome) * math.comb(6, 9 - outcome) / math.comb(20, 9)
        )
        assert probability > 0 and count / 20_000 == pytest.approx(
            probability, abs=0.012
        )
    samples = draw_samples(300, 4 * 10**6, 10**6, 2 * 10**6)
    assert fmean(samples) == pytest.approx(500_000, abs=100) and pvariance(
        samples
    ) == pytest.approx(187_500, rel=0.25)


def test_split_quotas_yields_disjoint_ranges_and_balanced_shards_with_shuffle_variance(
    spark,
):
    quotas = [3000, 0, 1, 6004]
    quotas_df = spark.createDataFrame(
        list(enumerate(quotas)), "source_number int, quota long"
    )
    ranges = split_quotas(quotas_df, sum(quotas), n_shards=300, seed=1).collect()
    for source, quota in enumerate(quotas):
        source_ranges = [row for row in ranges if row.source_number == source]
        assert sorted(
            row.first_draw + n for row in source_ranges for n in range(row.n_blocks)
        ) == list(range(quota))
    shard_sizes = Counter(row.shard for row in ranges for _ in range(row.n_blocks))
    assert shard_sizes == {shard: 31 if shard < 5 else 30 for shard in range(300)}
    assert pvariance(
        row.n_blocks for row in ranges if row.source_number == 0
    ) == pytest.approx(30 * 2 / 9, rel=0.25)


def test_handles_edge_case_rows(spark):
    conflicting_columns = dict.fromkeys(
        ["size", "key", "shard", "target", "a.b"], ["clash"] * 4
    )
    texts = [prose(RNG, 199_994), "x y", "x y", "left out"]
    sources = ["long", None, None, "other"]
    docs = documents(
        spark, texts, doc_id=[1, None, None, 2], source=sources, **conflicting_columns
    )
    mixed_rows = (
        MixPlan(docs, MixConfig(weights_by_name({"long": 1, None: 1}), volume=0.5))
        .documents()
        .collect()
    )
    assert Counter((row.doc_id, n_words(row.text), row.size) for row in mixed_rows) == {
        (1, 99_988, "clash"): 1,
        (None, 2, "clash"): 6,
    }
    empty_plan = MixPlan(docs.limit(0), MixConfig(F.lit(1)))
    assert empty_plan.usage().isEmpty() and empty_plan.documents().isEmpty()
    null_text_plan = MixPlan(
        documents(spark, [None], source=["a"]), MixConfig(F.lit(1))
    )
    assert null_text_plan.usage().collect() == [(0, 0, 0, 0.0, 0, "a", [])]
