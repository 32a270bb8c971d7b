"""Score document quality with a factorisation machine (Rendle, 2010).

Each document is a sparse vector of hashed words, text statistics and hashed metadata. Each feature has a weight
and a latent vector, and each pair of features interacts through the dot product of their vectors. Since
``sum over pairs = ((sum of terms)^2 - sum of squared terms) / 2``, scoring is linear in the number of features.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdover.llm.sampling import bounded_sample, hash_uniform
from holdover.llm.texts import (
    WordBatch,
    annotate,
    to_list_array,
    lengths_to_bounds,
    segment_ids,
    segment_positions,
    segment_sums,
    utf8_bytes,
)
from holdover.storage import cached

# Byte classes whose relative frequencies describe a text's structure.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>=_~^",
    "\n",
)
_N_STATISTICS = len(_BYTE_CLASSES) + 6
_N_WORD_BUCKETS = 1 << 18
_N_METADATA_BUCKETS = 1 << 12
# Features are indexed in this order: statistics, words, metadata.
_N_FEATURES = _N_STATISTICS + _N_WORD_BUCKETS + _N_METADATA_BUCKETS


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row ``i`` holds the features and values at ``bounds[i]:bounds[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_ids: np.ndarray) -> SparseRows:
        bounds = lengths_to_bounds(self.bounds[row_ids + 1] - self.bounds[row_ids])
        indices = self.bounds[row_ids][segment_ids(bounds)] + segment_positions(bounds)
        return SparseRows(self.features[indices], self.values[indices], bounds)


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters. ``means`` and ``spreads`` standardise the statistics; ``vectors`` has one row per factor."""

    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    def standardised(self, rows: SparseRows) -> SparseRows:
        values = rows.values.copy()
        indices = _statistic_indices(rows)
        values[indices] = np.clip((values[indices] - self.means) / self.spreads, -4, 4)
        return SparseRows(rows.features, values, rows.bounds)

    def logits(self, rows: SparseRows) -> np.ndarray:
        logits = self.bias + segment_sums(
            self.weights.take(rows.features) * rows.values, rows.bounds
        )
        for factor in self.vectors:
            terms = factor.take(rows.features) * rows.values
            logits += (
                segment_sums(terms, rows.bounds) ** 2
                - segment_sums(terms**2, rows.bounds)
            ) / 2
        return logits

    def chances(self, rows: SparseRows) -> np.ndarray:
        return (1 + np.tanh(self.logits(rows) / 2)) / 2


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[Column] = (),
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 8192,
    max_features: int = 4_000_000,
    rank: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> FactorisationMachine:
    """Train a model on binary labels. Null labels and keys are skipped; with no labelled rows, every score is 0.5.

    Args:
        metadata: Categorical feature expressions over ``docs``. Pass the same expressions to ``score_quality``.
        max_examples: Maximum number of labelled rows to sample.
        max_features: Maximum total feature count across the sampled documents. The sample is truncated to fit.
    """
    valid_labels = labels.select(
        F.col(key).alias("key"), (F.col(label).cast("int") > 0).alias("label")
    ).dropna()
    inputs = docs.select(
        F.col(key).alias("key"),
        F.col(text).alias("text"),
        _hash_metadata(metadata).alias("metadata"),
    )
    sample = inputs.join(F.broadcast(bounded_sample(valid_labels, max_examples)), "key")
    featurised = annotate(
        sample,
        _extract_feature_lists,
        "features array<int>, values array<float>",
        "text",
        "metadata",
    )
    with cached(
        featurised.select(
            hash_uniform("key", "label").alias("draw"), "label", "features", "values"
        )
    ) as examples:
        sizes = (
            examples.select("draw", F.size("features").alias("size"))
            .orderBy("draw")
            .limit(max_examples)
            .toArrow()
        )
        n_examples = int(
            np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_features, "right")
        )
        table = examples.orderBy("draw").limit(n_examples).toArrow()

    features = table["features"].combine_chunks()
    values = table["values"].combine_chunks()
    rows = SparseRows(
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
        lengths_to_bounds(features.value_lengths()),
    )
    return _fit_model(
        rows,
        table["label"].to_numpy().astype(np.float64),
        rank,
        steps,
        np.random.default_rng(seed),
    )


def score_quality(
    docs: DataFrame,
    model: FactorisationMachine,
    metadata: Sequence[Column] = (),
    text: str = "text",
) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1, given the full text and ``metadata``.

    Null texts are scored as empty strings, and null metadata is its own category. Rows are processed independently,
    so duplicate rows get identical scores and empty input produces an empty result. All input columns are
    preserved, except that an existing ``score`` column is replaced.
    """
    score_fn = partial(_score_batch, model)
    return annotate(docs, score_fn, "score double", text, _hash_metadata(metadata))


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = [
        F.xxhash64(F.lit(i), value.cast("string")) for i, value in enumerate(metadata)
    ]
    return F.array(
        *[F.pmod(hash_col, F.lit(_N_METADATA_BUCKETS)) for hash_col in hashes]
    ).cast("array<int>")


def _score_batch(
    model: FactorisationMachine, texts: pa.Array, metadata: pa.Array
) -> dict[str, np.ndarray]:
    return {
        "score": model.chances(model.standardised(_extract_features(texts, metadata)))
    }


def _extract_feature_lists(texts: pa.Array, metadata: pa.Array) -> dict[str, pa.Array]:
    rows = _extract_features(texts, metadata)
    return {
        "features": to_list_array(rows.features, rows.bounds),
        "values": to_list_array(rows.values, rows.bounds),
    }


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse feature rows, statistics first. Words use sqrt(relative frequency) to normalise for text length."""
    words, n_texts = WordBatch.of(texts), len(texts)
    hashes = words.hashes()
    flat_indices = segment_ids(words.bounds) * _N_WORD_BUCKETS + (
        hashes % _N_WORD_BUCKETS
    ).astype(np.int64)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    word_row_ids, buckets = np.divmod(flat_indices, _N_WORD_BUCKETS)
    term_freqs = counts / words.counts[word_row_ids]
    statistics = _compute_text_statistics(
        texts,
        words,
        hashes,
        term_freqs,
        np.searchsorted(word_row_ids, np.arange(n_texts + 1)),
    )
    categories = metadata.flatten().to_numpy()

    rows = np.arange(n_texts)
    row_ids = np.concatenate(
        [
            rows.repeat(_N_STATISTICS),
            word_row_ids,
            rows.repeat(len(categories) // n_texts),
        ]
    )
    features = [
        np.tile(np.arange(_N_STATISTICS), n_texts),
        _N_STATISTICS + buckets,
        _N_FEATURES - 1 - categories,
    ]
    values = [statistics.ravel(), np.sqrt(term_freqs), np.ones(len(categories))]
    order = np.argsort(row_ids, kind="stable")
    return SparseRows(
        np.concatenate(features, dtype=np.int32)[order],
        np.concatenate(values, dtype=np.float32)[order],
        lengths_to_bounds(np.bincount(row_ids)),
    )


def _compute_text_statistics(
    texts: pa.Array,
    words: WordBatch,
    hashes: np.ndarray,
    term_freqs: np.ndarray,
    term_bounds: np.ndarray,
) -> np.ndarray:
    data, bounds = utf8_bytes(texts)
    n_bytes = np.maximum(np.diff(bounds), 1)
    n_words = np.maximum(words.counts, 1)

    def compute_byte_ratio(byte_class: str) -> np.ndarray:
        in_class = np.frombuffer(
            data.translate(bytes(chr(byte) in byte_class for byte in range(256))),
            np.uint8,
        )
        return segment_sums(in_class, bounds) / n_bytes

    has_prev = segment_positions(words.bounds) > 0
    bigrams = (
        segment_ids(words.bounds) << 32
        | ((hashes * 3 + np.roll(hashes, 1)) >> 32).astype(np.int64)
    )[has_prev]
    bigrams.sort()
    duplicate_bigrams = np.bincount(
        bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 32, minlength=len(texts)
    )
    ratios = [
        *map(compute_byte_ratio, _BYTE_CLASSES),
        np.diff(term_bounds) / n_words,
        segment_sums(term_freqs**2, term_bounds),
        segment_sums(has_prev & (hashes == np.roll(hashes, 1)), words.bounds) / n_words,
        duplicate_bigrams / n_words,
    ]
    return np.stack(
        [*np.sqrt(ratios), np.log1p(words.counts), np.log(n_bytes / n_words)], axis=1
    )


def _statistic_indices(rows: SparseRows) -> np.ndarray:
    return rows.bounds[:-1, None] + np.arange(_N_STATISTICS)


def _fit_model(
    rows: SparseRows,
    labels: np.ndarray,
    rank: int,
    steps: int,
    rng: np.random.Generator,
) -> FactorisationMachine:
    """Minimise the logistic loss with AdaGrad, updating only the features present in each batch."""
    batch_size = 32
    learning_rate = 0.2
    initial_accum = 1.0
    vector_decay = 0.05
    statistics = (
        rows.values[_statistic_indices(rows)]
        if len(labels)
        else np.zeros((1, _N_STATISTICS))
    )
    parameters = np.zeros((1 + rank, _N_FEATURES), np.float32)
    seen_features = np.unique(rows.features)
    parameters[1:, seen_features] = rng.normal(0, 0.02, (rank, len(seen_features)))
    model = FactorisationMachine(
        np.zeros(1),
        parameters[0],
        parameters[1:],
        statistics.mean(axis=0),
        statistics.std(axis=0) + 0.02,
    )
    rows = model.standardised(rows)
    grad_sq_sums = np.full_like(parameters, initial_accum)
    bias_grad_sq_sum = initial_accum
    for _ in range(steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=batch_size)
        batch = rows.take(batch_indices)
        errors = model.chances(batch) - labels[batch_indices]
        active_features, gradients = feature_gradients(model, batch, errors)
        gradients[1:] += vector_decay * model.vectors[:, active_features]
        grad_sq_sums[:, active_features] += gradients**2
        parameters[:, active_features] -= (
            learning_rate * gradients / np.sqrt(grad_sq_sums[:, active_features])
        )
        bias_grad_sq_sum += errors.sum() ** 2
        model.bias[:] -= learning_rate * errors.sum() / np.sqrt(bias_grad_sq_sum)
    return model


def feature_gradients(
    model: FactorisationMachine, rows: SparseRows, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active features and the gradient of ``errors @ logits`` w.r.t. their weights (row 0) and vectors."""
    row_ids = segment_ids(rows.bounds)
    active_features, inverse = np.unique(rows.features, return_inverse=True)
    weight_grads = errors[row_ids] * rows.values
    gradients = [np.bincount(inverse, weight_grads)]
    for factor in model.vectors:
        terms = factor.take(rows.features) * rows.values
        gradients.append(
            np.bincount(
                inverse,
                weight_grads * (segment_sums(terms, rows.bounds)[row_ids] - terms),
            )
        )
    return active_features, np.stack(gradients)
