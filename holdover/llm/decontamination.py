"""Detect benchmark contamination in a training corpus, so that a model is not evaluated on its training data.

Texts are normalised by lower-casing A-Z and tokenised into words: runs of ASCII letters, digits and non-ASCII
characters. A single Aho-Corasick automaton indexes every word n-gram of every question and answer.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.llm.texts import (
    WordBatch,
    annotate,
    lengths_to_bounds,
    segment_ids,
    segment_positions,
    whole_text,
)
from holdover.llm.word_automaton import UNKNOWN, WordAutomaton
from holdover.storage import scratch_folder

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD = re.compile(f"[^{re.escape(_SEPARATORS.decode())}]+")
_PASSAGES_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, passages {_PASSAGES_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    max_index_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark ``items``. The documents are never shuffled.

    Null or empty text in a document or item has no words. Long texts are scanned in full. Duplicate documents
    get identical results, and duplicate items count once. An item with a null id still produces matches but is
    omitted from ``item_ids``. Empty ``items`` yield no matches, and empty ``docs`` yield an empty result. Input
    columns are preserved, except those with the same name as an output column.

    Args:
        window: Number of consecutive item words required for a match. Shorter items must match in full.
        item_texts: The items' text columns, such as a question and an answer. N-grams are built per column.
        max_index_bytes: Approximate bytes of item text per broadcast automaton, which is about 30 times that
            size. Larger benchmarks are split into shards, each requiring one pass over the documents.

    Returns:
        The documents with ``n_words``; ``n_hit``, the number of matched words; ``passages``, the runs of matched
        words as word offsets and code point offsets into the original text; and sorted ``item_ids``, as strings.
    """
    benchmark_texts = items.select(
        F.col(item_id).cast("string").alias("id"),
        F.explode(F.array(*map(whole_text, item_texts))).alias("text"),
    )
    (total_bytes,) = benchmark_texts.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "id", "text")))
    ).first()
    n_passes = math.ceil((total_bytes or 1) / max_index_bytes)
    earlier_results = F.array().cast(_PASSAGES_TYPE), F.array().cast("array<string>")
    scratch = scratch_folder(docs.sparkSession)
    for pass_number in range(n_passes):
        if pass_number:
            docs = scratch.create_table(f"pass-{pass_number}", docs)
            earlier_results = ("passages", "item_ids")
            scratch.remove_created(keep=[f"pass-{pass_number}"])
        shard = benchmark_texts.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(n_passes)) == pass_number
        ).toArrow()
        index = _BenchmarkIndex(
            shard["id"].to_pylist(), shard["text"].combine_chunks(), window
        )
        kernel = partial(_find_contamination_batch, index)
        docs = annotate(
            docs,
            kernel,
            _CONTAMINATION_SCHEMA,
            text,
            *earlier_results,
            chunk_bytes=4 << 20,
        )
    return docs


class _BenchmarkIndex:
    """An automaton over benchmark items, with their vocabulary and a mapping from final states to items."""

    def __init__(self, ids: list[str | None], texts: pa.Array, window: int) -> None:
        words = WordBatch.of(texts, _SEPARATORS)
        encoded = words.values.dictionary_encode()
        ngram_bounds = lengths_to_bounds(
            np.maximum(words.counts - window + 1, words.counts > 0)
        )
        item_indices = segment_ids(ngram_bounds)
        starts = words.bounds[item_indices] + segment_positions(ngram_bounds)
        lengths = np.minimum(words.counts, window)[item_indices]
        self._ids = ids
        self._vocabulary = encoded.dictionary
        self._automaton = WordAutomaton(encoded.indices.to_numpy(), starts, lengths)
        order = np.argsort(self._automaton.final_states)
        self._states = self._automaton.final_states[order].astype(np.int32)
        self._items = item_indices[order].astype(np.int32)

    def occurrences(self, words: WordBatch) -> dict[int, np.ndarray]:
        """Map the index of each matching text to an array with one (start word, end word, final state) row per match."""
        word_ids = (
            pc.index_in(words.values, self._vocabulary).fill_null(UNKNOWN).to_numpy()
        )
        # Insert an UNKNOWN sentinel after each text so that matches cannot cross text boundaries.
        ends, states = self._automaton.find(
            np.insert(word_ids, words.bounds[1:], UNKNOWN)
        )
        order = np.argsort(ends)
        ends, states = ends[order], states[order]
        text_offsets = words.bounds + np.arange(len(words.bounds))
        text_indices = np.searchsorted(text_offsets, ends) - 1
        ends -= text_offsets[text_indices]
        matches = np.stack(
            [ends - self._automaton.depths[states], ends, states], axis=1
        )
        matched_indices, group_starts = np.unique(text_indices, return_index=True)
        return dict(zip(matched_indices.tolist(), np.split(matches, group_starts[1:])))

    def item_ids(self, states: np.ndarray) -> set[str]:
        states = np.unique(states).astype(np.int32)
        starts = self._states.searchsorted(states)
        ends = self._states.searchsorted(states, "right")
        bounds = lengths_to_bounds(ends - starts)
        item_indices = np.unique(
            self._items[starts[segment_ids(bounds)] + segment_positions(bounds)]
        )
        return {self._ids[i] for i in item_indices} - {None}


def _find_contamination_batch(
    index: _BenchmarkIndex,
    texts: pa.Array,
    earlier_passages: pa.Array,
    earlier_ids: pa.Array,
) -> dict:
    words = WordBatch.of(texts, _SEPARATORS)
    passages = earlier_passages.to_pylist()
    ids = earlier_ids.to_pylist()
    for row, matches in index.occurrences(words).items():
        earlier_ranges = np.array(
            [(passage["first_word"], passage["end_word"]) for passage in passages[row]],
            np.int64,
        )
        passages[row] = _merge_passages(
            texts[row].as_py(),
            np.vstack([matches[:, :2], earlier_ranges.reshape(-1, 2)]),
        )
        ids[row] = sorted(index.item_ids(matches[:, 2]).union(ids[row]))
    n_hit = [
        sum(passage["end_word"] - passage["first_word"] for passage in doc_passages)
        for doc_passages in passages
    ]
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "passages": passages,
        "item_ids": ids,
    }


def _merge_passages(text: str, word_ranges: np.ndarray) -> list[dict[str, int]]:
    """Merge overlapping or adjacent word ranges and map them to code point offsets in the original text."""
    word_spans = [match.span() for match in _WORD.finditer(text)]
    start_counts, end_counts = (
        np.bincount(offsets, minlength=len(word_spans) + 1) for offsets in word_ranges.T
    )
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    return [
        {
            "first_word": start,
            "end_word": end,
            "start": word_spans[start][0],
            "end": word_spans[end - 1][1],
        }
        for start, end in boundaries.reshape(-1, 2).tolist()
    ]
