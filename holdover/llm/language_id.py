"""Identify languages with averaged embeddings of hashed character n-grams and a softmax (Joulin et al., 2017).

The softmax temperature is calibrated on held-out examples and increases for shorter texts.
Scores can therefore be interpreted as probabilities, and low-confidence predictions are rejected.
"""

from __future__ import annotations

import itertools
import unicodedata
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.llm.sampling import hash_uniform
from holdover.llm.texts import (
    annotate,
    to_list_array,
    lengths_to_bounds,
    code_points,
    segment_sums,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_BUCKET_BITS = 18
_MAX_NGRAM_SIZE = 4
_NGRAMS_PER_POSITION = _MAX_NGRAM_SIZE - 1
_SPACE = ord(" ")
# Number of n-gram positions per training example, sampled at random from the whole text.
_EXAMPLE_POSITIONS = 128
# Training and calibration subsample each example to these numbers of positions, to cover short texts too.
_SAMPLE_SIZES = (4, 16, 48, _EXAMPLE_POSITIONS)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one ``embeddings`` row per hash bucket and one ``weights`` column per language.

    A text with ``n`` n-gram positions uses the softmax temperature ``temperature * (1 + short_length / n)``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    short_length: float = 8.0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability, or ``und`` and 0 if it has no letters."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        ngrams, bounds = _hash_ngrams(texts)
        lengths = np.maximum(np.diff(bounds), 1)[:, None]
        tables, projection = self._factors
        sums = np.stack(
            [segment_sums(table.take(ngrams).sum(axis=0), bounds) for table in tables],
            axis=1,
        )
        probs = self.calibrated(
            sums @ projection / (lengths * _NGRAMS_PER_POSITION), lengths
        )
        has_letter = np.diff(bounds) > 0
        predictions = np.array(self.languages)[probs.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            probs.max(axis=1) * has_letter,
        )

    def calibrated(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _softmax(logits / (self.temperature * (1 + self.short_length / lengths)))

    @cached_property
    def _factors(self) -> tuple[np.ndarray, np.ndarray]:
        """The lookup tables and the projection to logits.

        The output layer is linear, and is cheaper to apply before averaging if there are fewer languages than dimensions.
        """
        if len(self.languages) < len(self.weights):
            return self.weights.T @ self.embeddings.T, np.eye(len(self.languages))
        return np.ascontiguousarray(self.embeddings.T), self.weights.astype(np.float64)


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    max_examples: int = 8192,
    dimensions: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train on the labelled documents that contain a letter. If there are none, the model has no languages.

    Args:
        max_examples: Maximum number of distinct texts to sample, balanced across languages as far as the data allows.
        steps: Number of SGD mini-batches. Increase this with the number of languages.
    """
    labelled_df = docs.select(
        F.col(language).cast("string").alias("language"), F.col(text).alias("text")
    )
    sample_df = _balanced_sample(
        labelled_df.filter(F.col("language").isNotNull()), max_examples
    )
    examples_df = annotate(
        sample_df, _build_training_examples, "grams array<int>, length int", "text"
    ).filter(F.col("length") > 0)
    table = (
        examples_df.select("draw", "language", "grams", "length")
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    languages, labels = np.unique(table["language"].to_numpy(), return_inverse=True)
    ngrams = (
        table["grams"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _EXAMPLE_POSITIONS, _NGRAMS_PER_POSITION)
    )

    rng = np.random.default_rng(seed)
    # Zero-initialise the embeddings so that unseen n-grams do not favour any language.
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
        np.float32
    )
    model = LanguageModel(tuple(languages), embeddings, weights)
    if len(languages) < 2:
        return model
    is_holdout = (rng.random(len(labels)) < 0.15) & (np.bincount(labels)[labels] >= 20)
    _run_gradient_descent(model, ngrams[~is_holdout], labels[~is_holdout], steps, rng)
    if not is_holdout.any():
        return model
    return _calibrate_temperature(
        model,
        ngrams[is_holdout],
        labels[is_holdout],
        table["length"].to_numpy()[is_holdout],
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.6
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag for scores below ``min_score``.

    Predictions use only the text column, without truncation. Texts that are null, empty or have no letters get
    ``und`` with score 0, as do all texts if the model has no languages. Ties go to the language that sorts
    first. Duplicate rows get identical results, and empty input gives empty output. Input columns are preserved
    unless they share a name with an added column.
    """
    predict_fn = partial(_predict_batch, model)
    predictions_df = annotate(
        docs, predict_fn, "lang_pred string, score double", text, chunk_bytes=1 << 18
    )
    return predictions_df.withColumn("rejected", F.col("score") < min_score)


def _predict_batch(model: LanguageModel, texts: pa.Array) -> dict[str, np.ndarray]:
    return dict(zip(("lang_pred", "score"), model.predict(texts)))


def _balanced_sample(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    counts = labelled_df.groupBy("language").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    with_counts_df = labelled_df.join(
        F.broadcast(labelled_df.sparkSession.createDataFrame(counts)), "language"
    )
    # Scale the sampling key by the language's row count, so a threshold selects about as many rows from each language.
    keyed_df = with_counts_df.withColumn(
        "draw", hash_uniform("language", "text") * F.col("count")
    )
    return keyed_df.filter(F.col("draw") < sample_size / max(len(counts), 1)).distinct()


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the 2-, 3- and 4-grams (rows) ending at each position (columns), and the text bounds.

    Letters are lowercased, and each run of other characters collapses to a space. A text with no letters has no positions.
    """
    codes, bounds = code_points(texts)
    counts = np.bincount(codes)
    char_map = np.full(len(counts), _SPACE, np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for code in np.flatnonzero(counts):
        if (category := unicodedata.category(chr(code))[0]) in "LM":
            char_map[code], is_letter[code] = ord(chr(code).lower()[0]), category == "L"
    chars = char_map.take(codes)
    has_letter = segment_sums(is_letter.take(codes), bounds) > 0
    keep_mask = (
        (chars != _SPACE) | (_previous_characters(chars, bounds) != _SPACE)
    ) & np.repeat(has_letter, np.diff(bounds))
    chars = chars[keep_mask]
    bounds = lengths_to_bounds(segment_sums(keep_mask, bounds))

    multiplier = np.uint32(0x9E3779B1)
    ngrams = np.empty((_NGRAMS_PER_POSITION, len(chars)), np.intp)
    hashes = chars * multiplier
    for row in ngrams:
        chars = _previous_characters(chars, bounds)
        hashes = (hashes ^ (hashes >> 15) ^ chars) * multiplier
        row[:] = hashes >> (32 - _BUCKET_BITS)
    return ngrams, bounds


def _previous_characters(chars: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the preceding character at each position, or a space at the start of a text."""
    shifted = np.insert(chars, 0, _SPACE)
    shifted[bounds] = _SPACE
    return shifted[:-1]


def _build_training_examples(texts: pa.Array) -> dict:
    ngrams, bounds = _hash_ngrams(texts)
    lengths = np.diff(bounds)
    fractions = np.random.default_rng(0).random(_EXAMPLE_POSITIONS)
    positions = (bounds[:-1, None] + (lengths[:, None] * fractions).astype(np.int64))[
        lengths > 0
    ]
    sizes = (lengths > 0) * _EXAMPLE_POSITIONS * _NGRAMS_PER_POSITION
    return {
        "grams": to_list_array(
            ngrams.T[positions].ravel().astype(np.int32), lengths_to_bounds(sizes)
        ),
        "length": lengths,
    }


def _run_gradient_descent(
    model: LanguageModel,
    ngrams: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    batch_size = 32
    embedding_lr = 4.0
    weight_lr = 0.002
    for step in range(steps):
        batch = rng.integers(len(labels), size=batch_size)
        features = ngrams[batch][
            :, rng.permutation(_EXAMPLE_POSITIONS)[: rng.choice(_SAMPLE_SIZES[:-1])]
        ].reshape(batch_size, -1)
        mean_embeddings = model.embeddings[features].mean(axis=1)
        errors = _softmax(mean_embeddings @ model.weights)
        errors[np.arange(batch_size), labels[batch]] -= 1
        errors *= 1 - step / steps
        np.subtract.at(
            model.embeddings,
            features,
            (embedding_lr / features.shape[1] * errors @ model.weights.T)[:, None],
        )
        model.weights[:] -= weight_lr * mean_embeddings.T @ errors


def _calibrate_temperature(
    model: LanguageModel, ngrams: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> LanguageModel:
    """Grid-search the temperature parameters and return the model that maximises the log-likelihood of ``labels``."""
    logits = np.vstack(
        [
            model.embeddings[ngrams[:, :size]].mean(axis=(1, 2)) @ model.weights
            for size in _SAMPLE_SIZES
        ]
    )
    sample_lengths = np.concatenate(
        [np.minimum(lengths, size) for size in _SAMPLE_SIZES]
    )[:, None]
    label_indices = np.arange(len(logits)), np.tile(labels, len(_SAMPLE_SIZES))
    grid = itertools.product(np.geomspace(0.05, 20, 27), (0, 2, 4, 8, 16, 32, 64, 128))
    candidates = [
        replace(model, temperature=float(temperature), short_length=length)
        for temperature, length in grid
    ]
    return max(
        candidates,
        key=lambda candidate: np.log(
            candidate.calibrated(logits, sample_lengths)[label_indices] + 1e-6
        ).sum(),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
