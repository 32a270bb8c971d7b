"""Train a character-level span tagger on labelled examples and apply it to texts of any length."""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.llm.lstm_crf import PADDING, LstmCrf, fit
from holdover.llm.sampling import bounded_sample
from holdover.llm.spans import Span
from holdover.llm.texts import (
    annotate,
    lengths_to_bounds,
    code_points,
    segment_ids,
    segment_positions,
)

# Printable ASCII characters use their own code as the symbol ID. Control codes are reused for other characters.
_OTHER_LETTER, _OTHER_SIGN, _N_SYMBOLS = 1, 2, 128
_EMBEDDING_WIDTH = 8
_TRAINING_WINDOW = 64
_WINDOW_BATCH_SIZE = 2048


class _Candidate(NamedTuple):
    """A span predicted in one window. ``is_cut`` marks possible truncation at a window boundary inside the text."""

    start: int
    end: int
    kind: int
    score: float
    is_cut: bool


@dataclass(frozen=True)
class SpanTagger:
    """Tags the full text using sliding windows of ``window`` characters that overlap by ``overlap`` characters."""

    kinds: tuple[str, ...]
    network: LstmCrf
    window: int = 384
    overlap: int = 48

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return sorted, non-overlapping spans for each text, independent of the other texts in the batch."""
        symbols, bounds = _encode_texts(texts)
        lengths = np.diff(bounds)
        text_ids, starts = _window_starts(lengths, self.window, self.overlap)
        # Batch the short trailing windows together to minimise the steps spent on padding.
        longest_first = np.argsort(starts - lengths[text_ids], kind="stable")
        candidates: list[list[_Candidate]] = [[] for _ in lengths]
        for batch_offset in range(0, len(text_ids), _WINDOW_BATCH_SIZE):
            batch = longest_first[batch_offset : batch_offset + _WINDOW_BATCH_SIZE]
            batch_text_ids = text_ids[batch]
            batch_starts = starts[batch]
            hits, tags, margins = self.network.decode(
                _build_windows(
                    symbols, bounds, batch_text_ids, batch_starts, self.window
                )
            )
            for text_id, offset, path, path_margins in zip(
                batch_text_ids[hits], batch_starts[hits], tags.T, margins.T
            ):
                candidates[text_id] += _extract_candidates(
                    path, path_margins, int(offset), int(lengths[text_id])
                )
        return [
            [Span(self.kinds[c.kind], c.start, c.end) for c in _resolve_overlaps(group)]
            for group in candidates
        ]


def train_tagger(
    labelled_df: DataFrame,
    kinds: Sequence[str],
    *,
    max_windows: int = 8192,
    hidden_size: int = 12,
    steps: int = 500,
    seed: int = 0,
) -> SpanTagger:
    """Train a span tagger. If there is no labelled text, the tagger predicts no spans.

    Args:
        labelled_df: ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end`` with code point offsets.
            Nulls are treated as empty.
        kinds: Span kinds to learn. Spans of other kinds are treated as ordinary text.
        max_windows: Maximum number of 64-character windows to sample from the texts for training.
        hidden_size: LSTM hidden state size per direction. Larger values increase inference time.
    """
    kernel = partial(_build_labelled_windows, tuple(kinds))
    windows_df = annotate(
        labelled_df, kernel, "windows array<binary>", "text", "spans"
    ).select(F.explode("windows"))
    sample = b"".join(
        bounded_sample(windows_df, max_windows).toArrow().column(0).to_pylist()
    )
    symbols, tags = (
        np.frombuffer(sample, np.uint8)
        .reshape(-1, 2, _TRAINING_WINDOW)
        .transpose(1, 2, 0)
    )
    rng = np.random.default_rng(seed)
    network = LstmCrf.random(_init_embeddings(rng), hidden_size, len(kinds), rng)
    if sample:
        fit(network, symbols, tags, steps, rng)
    else:
        network.output[:] = 0
    return SpanTagger(tuple(kinds), network)


def _init_embeddings(rng: np.random.Generator) -> np.ndarray:
    """Initialise similar embeddings within each character class (digits, letters) so training generalises across it."""
    embeddings = rng.normal(0, 1, (_N_SYMBOLS, _EMBEDDING_WIDTH))
    for char_class in (string.digits, string.ascii_letters + chr(_OTHER_LETTER)):
        codes = list(char_class.encode())
        embeddings[codes] = embeddings[codes[0]] + 0.1 * embeddings[codes]
    return np.ascontiguousarray(embeddings.T)


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes, bounds = code_points(texts)
    unique_codes = np.union1d(np.arange(_N_SYMBOLS), codes[codes >= _N_SYMBOLS])
    lookup = np.zeros(unique_codes[-1] + 1, np.uint8)
    lookup[unique_codes] = [_encode_character(chr(code)) for code in unique_codes]
    return lookup[codes], bounds


def _encode_character(character: str) -> int:
    if character.isspace():
        return ord(" ")
    if character.isdecimal():
        return ord("0") + int(character)
    if character.isascii() and character.isprintable():
        return ord(character)
    return _OTHER_LETTER if character.isalpha() else _OTHER_SIGN


def _window_starts(
    lengths: np.ndarray, window_size: int, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's text index and its start offset within that text."""
    stride = window_size - overlap
    bounds = lengths_to_bounds(
        np.maximum(-((overlap - lengths) // stride), lengths > 0)
    )
    return segment_ids(bounds), segment_positions(bounds) * stride


def _build_windows(
    values: np.ndarray,
    bounds: np.ndarray,
    text_ids: np.ndarray,
    starts: np.ndarray,
    size: int,
) -> np.ndarray:
    """Build a matrix with one column per window, padded past the end of each text."""
    offsets = bounds[text_ids] + starts
    windows = np.full((len(offsets), size), PADDING, values.dtype)
    for window, start, end in zip(
        windows,
        offsets.tolist(),
        np.minimum(offsets + size, bounds[text_ids + 1]).tolist(),
    ):
        window[: end - start] = values[start:end]
    return np.ascontiguousarray(windows.T)


def _build_labelled_windows(
    kinds: tuple[str, ...], texts: pa.Array, spans: pa.Array
) -> dict[str, list]:
    """Serialise each training window as its symbols followed by its tags, one byte per value."""
    symbols, bounds = _encode_texts(texts)
    tags = np.zeros_like(symbols)
    for text_tags, labels in zip(np.split(tags, bounds[1:-1]), spans.to_pylist()):
        for label in filter(None, labels or ()):
            if label["kind"] in kinds and None not in (label["start"], label["end"]):
                span_tags = text_tags[label["start"] : label["end"]]
                span_tags[:] = 2 * kinds.index(label["kind"]) + 2
                span_tags[:1] -= 1
    text_ids, starts = _window_starts(np.diff(bounds), _TRAINING_WINDOW, 0)
    stacked = np.vstack(
        [
            _build_windows(values, bounds, text_ids, starts, _TRAINING_WINDOW)
            for values in (symbols, tags)
        ]
    )
    windows: list[list[bytes]] = [[] for _ in range(len(texts))]
    for text_id, window in zip(text_ids, stacked.T):
        windows[text_id].append(window.tobytes())
    return {"windows": windows}


def _extract_candidates(
    tags: np.ndarray, margins: np.ndarray, offset: int, text_length: int
) -> Iterator[_Candidate]:
    is_boundary = np.append((tags == 0) | (tags % 2 == 1), True)
    is_boundary[0] = True
    boundaries = np.flatnonzero(is_boundary)
    for i in np.flatnonzero(tags[boundaries[:-1]]):
        start, end = boundaries[i : i + 2].tolist()
        is_truncated = (start == 0 and offset > 0) or (
            end == len(tags) and offset + end < text_length
        )
        yield _Candidate(
            offset + start,
            offset + end,
            (tags[start] - 1) // 2,
            float(margins[start:end].sum()),
            is_truncated,
        )


def _resolve_overlaps(candidates: list[_Candidate]) -> list[_Candidate]:
    """Select the highest-scoring set of non-overlapping spans across all windows (weighted interval scheduling).

    A span truncated at a window boundary is dropped if a complete span from another window contains it. Otherwise
    it is considered both on its own and merged with its continuation from the next window.
    """
    candidates = _drop_fragments(candidates)
    by_start = sorted(candidates)
    merged = [
        left._replace(end=right.end, score=left.score + right.score)
        for left, right in zip(by_start, by_start[1:])
        if left.is_cut
        and right.is_cut
        and left.kind == right.kind
        and right.start < left.end < right.end
    ]
    by_end = sorted(candidates + merged, key=lambda candidate: candidate.end)
    ends = [candidate.end for candidate in by_end]
    best_scores = [0.0]
    for candidate in by_end:
        best_scores.append(
            max(
                best_scores[-1],
                best_scores[bisect_right(ends, candidate.start)]
                + max(candidate.score, 1e-3),
            )
        )
    selected, n_remaining = [], len(by_end)
    while n_remaining:
        if best_scores[n_remaining] == best_scores[n_remaining - 1]:
            n_remaining -= 1
        else:
            selected.append(by_end[n_remaining - 1])
            n_remaining = bisect_right(ends, selected[-1].start)
    return selected[::-1]


def _drop_fragments(candidates: list[_Candidate]) -> list[_Candidate]:
    """Drop truncated spans that are contained in a complete span."""
    complete = sorted(c for c in candidates if not c.is_cut)
    starts = [c.start for c in complete]
    max_ends = [0, *accumulate((c.end for c in complete), max)]
    return complete + [
        c
        for c in candidates
        if c.is_cut and max_ends[bisect_right(starts, c.start)] < c.end
    ]
