"""Tests for personal data (PII) detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdover.llm.lstm_crf import LstmCrf
from holdover.llm.personal_data import KINDS, RULES, find_personal_data
from holdover.llm.personal_data_examples import generate_synthetic_examples
from holdover.llm.span_tagger import train_tagger
from holdover.llm.spans import SPANS_SCHEMA, Span, matched, redact, summary
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, prose

RNG = random.Random(0)
PIECES = [*"a_@.-+ (é٣", "b.c", "1", "0025.", "255.", "256.", "4242", "4242 4242"]
CLEAN = [prose(RNG, 200, language) for language in ("north", "south", "east") * 10]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        generate_synthetic_examples(documents(spark, CLEAN + EDGE_CASE_TEXTS)), KINDS
    )


def find_reference_matches(text: str) -> list[tuple]:
    def reversed_digits(value: str) -> list[int]:
        return [int(digit) for digit in reversed(re.findall("[0-9]", value))]

    def luhn_sum(value: str) -> int:
        return sum(
            (2 * digit) % 10 + digit // 5 if i % 2 else digit
            for i, digit in enumerate(reversed_digits(value))
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(reversed_digits(value)) <= 19
            and luhn_sum(value) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(reversed_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (regex, is_valid) in rules.items()
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


@given(st.lists(st.sampled_from(PIECES), max_size=30))
@settings(deadline=None, database=None, max_examples=400)
def test_rules_match_reference_regexes(pieces):
    text = "".join(pieces)
    assert [span[:3] for span in matched(RULES, text)] == find_reference_matches(text)


def test_rule_prefilter_has_no_false_negatives(spark):
    class NoOpTagger:
        kinds = ()

        def tag(self, texts: pa.Array) -> list[list[Span]]:
            return [[] for _ in texts]

    rng = random.Random(1)
    minimal_matches = [
        "a@b.c",
        "1.2.3.4",
        "+1 (2) 3. 4 - 5 (6) 7. 8 - 9 (0",
        "0-0 0-0 0-0 0-0 0-0 0-0 0-0",
    ]
    texts = minimal_matches + [
        "".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(2000)
    ]
    detected = by_id(find_personal_data(documents(spark, texts), NoOpTagger()), "spans")
    assert all(detected[: len(minimal_matches)])
    assert [{span[:3] for span in spans} for spans in detected] == [
        set(find_reference_matches(text)) for text in texts
    ]


def compute_path_scores(
    network: LstmCrf, symbols: np.ndarray
) -> dict[tuple, np.ndarray]:
    scores = network.scores(symbols)
    transitions = network.allowed_transitions()
    paths = itertools.product(range(len(transitions)), repeat=len(symbols))
    return {
        path: scores[range(len(path)), path].sum(axis=0)
        + transitions[path[:-1], path[1:]].sum()
        for path in paths
    }


def test_gradients_match_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(0)
    template_weights = LstmCrf.random(
        np.zeros((2, 4)), hidden=2, n_kinds=1, rng=rng
    ).weights
    network = LstmCrf(*[rng.normal(size=weights.shape) for weights in template_weights])
    symbols = np.array([[1], [3], [2], [0]])
    tags = np.array([[0], [1], [2], [0]])

    def compute_loss() -> float:
        path_scores = compute_path_scores(network, symbols)
        scores = network.scores(symbols)[..., 0]
        cross_entropy = (
            np.logaddexp.reduce(scores, axis=1).sum()
            - scores[range(4), tags[:, 0]].sum()
        )
        return (
            np.logaddexp.reduce(list(path_scores.values())) - path_scores[0, 1, 2, 0]
        ).item() + cross_entropy

    for weights, gradient in zip(network.weights, network.gradients(symbols, tags)):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )
            weights[index] -= 1e-6


def test_decode_finds_best_path_even_when_search_is_skipped():
    rng = np.random.default_rng(1)
    network = LstmCrf.random(rng.normal(0, 3, (3, 9)), hidden=3, n_kinds=2, rng=rng)
    network.output *= 8
    network.bias[0], network.transitions[:] = 2, rng.normal(0, 0.4, (5, 5))
    symbols = rng.integers(1, 9, (4, 300))
    windows, tags, _ = network.decode(symbols)
    decoded = np.zeros_like(symbols)
    decoded[:, windows] = tags
    path_scores = compute_path_scores(network, symbols)
    assert tags.any() and len(windows) < 300
    assert (
        decoded.T
        == np.array(list(path_scores))[np.argmax(list(path_scores.values()), axis=0)]
    ).all()


@pytest.mark.parametrize("longest", [0, 5, 8])
def test_inference_scores_match_training_scores(longest):
    rng = np.random.default_rng(2)
    network = LstmCrf.random(rng.normal(0, 3, (3, 9)), hidden=4, n_kinds=2, rng=rng)
    network.bias[:] = rng.normal(size=network.bias.shape)
    symbols = rng.integers(1, 9, (8, 50)) * (
        np.arange(8)[:, None] < rng.integers(longest + 1, size=50)
    )
    scores = network.scores(symbols)
    assert network.leads(symbols) == pytest.approx(
        scores[:, 1:] - scores[:, :1], abs=1e-5
    )


def test_batch_tagging_matches_single_text_tagging(tagger):
    texts = [
        f"{CLEAN[0][:length]} (555) 010-4477 {CLEAN[1][:length]}"
        for length in range(0, 900, 100)
    ] + CLEAN[:3]
    unbatched_spans = [tagger.tag(pa.array([text]))[0] for text in texts]
    assert any(unbatched_spans)
    assert tagger.tag(pa.array(texts * 150)) == unbatched_spans * 150


def test_tagger_has_high_precision_and_recall_on_held_out_spans(spark, tagger):
    examples = generate_synthetic_examples(
        documents(spark, CLEAN), n_examples=300, seed=1
    ).toArrow()
    labels = enumerate(examples["spans"].to_pylist())
    expected = {
        (row, span["kind"], span["start"], span["end"])
        for row, spans in labels
        for span in spans
    }
    tagged = tagger.tag(examples["text"].combine_chunks())
    predicted = {(row, *span[:3]) for row, spans in enumerate(tagged) for span in spans}
    assert len(predicted & expected) >= 0.85 * max(len(predicted), len(expected))


def test_span_crossing_window_boundary_is_detected_once(tagger):
    phone, starts = "(555) 010-4477", range(290, 400)
    texts = pa.array(
        [f"{CLEAN[0][: start - 1]} {phone} {CLEAN[1]}" for start in starts]
    )
    assert [[span[:3] for span in spans] for spans in tagger.tag(texts)] == [
        [("phone", i, i + 14)] for i in starts
    ]


def test_span_longer_than_overlap_is_merged_across_windows(tagger):
    text = f"{CLEAN[0][:83]} 4242 4242 4242 4241 {CLEAN[1][:40]}"
    ((span,),) = replace(tagger, window=100, overlap=14).tag(pa.array([text]))
    assert span[:3] == ("card", 84, 103)


def test_redacts_and_summarises_spans_from_rules_and_tagger(spark, tagger):
    rule_text = "\U0001f600 kato ann.lee@example.com kiko 192.0.2.7 tuta 4242 4242 4242 4242 kata +1 555 010 4477 koki"
    tagger_text = (
        "kato ann [at] example [dot] com kiko 555-010-4477 tuta 4242424242424241 koki"
    )
    non_pii_text = "kato 2021-03-14 kiko v1.22.3 tuta $129.99 koki 1984 kata 12:30:45"
    spans_df = find_personal_data(
        documents(spark, [rule_text, tagger_text, non_pii_text, *CLEAN]), tagger
    )
    assert by_id(redact(spans_df), "text") == [
        "\U0001f600 kato [EMAIL] kiko [IP] tuta [CARD] kata [PHONE] koki",
        "kato [EMAIL] kiko [PHONE] tuta [CARD] koki",
        non_pii_text,
        *CLEAN,
    ]
    rule_summary, tagger_summary = (
        spans_df.filter("doc_id < 2")
        .orderBy("doc_id")
        .select(*summary(RULES))
        .collect()
    )
    expected_spans = "email:7:26,ip:32:41,card:47:66,phone:72:87"
    assert rule_summary == (
        1,
        1,
        1,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )
    assert tagger_summary == (
        0,
        0,
        0,
        0,
        hashlib.sha256(b"").hexdigest(),
        "email:5:31,phone:37:49,card:55:71",
    )


def test_redacts_values_despite_inaccurate_tagger_boundaries(spark):
    cases = {
        "(ann[at]example[dot]com)": (Span("email", 0, 24), "([EMAIL])"),
        "(555) 010-4477.": (Span("phone", 0, 15), "[PHONE]."),
        "(555-010-4477)": (Span("phone", 0, 14), "([PHONE])"),
        "555-010-4477, 12": (Span("phone", 0, 8), "[PHONE], 12"),
        "12 555.010.4477": (Span("phone", 6, 15), "12 [PHONE]"),
        "123456789012": (Span("phone", 0, 3), "123456789012"),
        "...": (Span("card", 0, 3), "..."),
    }

    class StubTagger:
        kinds = KINDS

        def tag(self, texts: pa.Array) -> list[list[Span]]:
            return [[cases[text][0]] for text in texts.to_pylist()]

    redacted_df = redact(find_personal_data(documents(spark, cases), StubTagger()))
    assert by_id(redacted_df, "text") == [expected for _, expected in cases.values()]


def test_handles_edge_case_rows(spark, tagger):
    long_text = f"{'a' * 300_000} {'1' * 20_000} @ kato ann@example.com"
    texts = [*EDGE_CASE_TEXTS, long_text, long_text]
    docs = documents(
        spark, texts, spans=["clash"] * len(texts), kind=[None] * len(texts)
    )
    spans_df = find_personal_data(docs, tagger)
    assert spans_df.columns == ["doc_id", "text", "kind", "spans"]
    assert (
        by_id(spans_df, "spans")
        == [[]] * len(EDGE_CASE_TEXTS)
        + [[("email", len(long_text) - 15, len(long_text), True)]] * 2
    )
    assert find_personal_data(docs.limit(0), tagger).isEmpty()
    assert generate_synthetic_examples(docs.limit(0), n_examples=20).count() == 20


def test_tagger_trained_without_labels_returns_no_spans(spark):
    unlabelled_df = spark.createDataFrame(
        [(None, None)], f"text string, {SPANS_SCHEMA}"
    )
    assert train_tagger(unlabelled_df, KINDS).tag(pa.array(["555-010-4477"])) == [[]]
