"""Compute word shingle sets and MinHash signatures for a batch of texts.

One-permutation hashing (Li, Owen and Zhang, 2012) hashes each shingle once, partitions the hashes into bins and keeps
the minimum of each bin. Each empty bin copies a non-empty bin chosen by its own random probe sequence (optimal
densification; Shrivastava, 2017). Two sets then match in a bin with probability equal to their Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from holdover.llm.texts import (
    WordBatch,
    lengths_to_bounds,
    segment_ids,
    segment_positions,
    segment_sums,
    mix64,
)

_EMPTY_HASH = np.iinfo(np.uint64).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def get_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased shingles of ``width`` words. A shorter, non-empty text produces a single shingle."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


@dataclass(frozen=True)
class ShingleSets:
    """Hashed shingle sets. The sorted, distinct hashes of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        words = WordBatch.of(texts)
        # Zero-pad each text so that a short text still produces one full shingle.
        text_ids = segment_ids(words.bounds)
        padded = np.zeros(len(text_ids) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(text_ids)) + width * text_ids] = words.hashes()
        rolling_hashes = padded[:-width].copy()
        for offset in range(1, width):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += padded[offset : offset - width]

        bounds = lengths_to_bounds(
            np.maximum(words.counts - width + 1, words.counts > 0)
        )
        text_starts = words.bounds[:-1] + width * np.arange(len(texts))
        hashes = mix64(
            rolling_hashes[text_starts[segment_ids(bounds)] + segment_positions(bounds)]
        )
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = np.append(hashes != np.roll(hashes, 1), True)
        is_first_occurrence[bounds] = True
        return cls(
            hashes[is_first_occurrence[:-1]],
            lengths_to_bounds(segment_sums(is_first_occurrence[:-1], bounds)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Identical sets have identical digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.bounds.tolist())
        ]

    def sketches(self, n_bins: int) -> np.ndarray:
        """Return the MinHash signatures, one row of ``n_bins`` values per set."""
        min_hashes = np.full((len(self.sizes), n_bins), _EMPTY_HASH)
        flat_indices = segment_ids(self.bounds) * n_bins + (
            self.hashes % n_bins
        ).astype(np.int64)
        np.minimum.at(min_hashes.reshape(-1), flat_indices, self.hashes)

        signatures = min_hashes.copy()
        rows, bins = np.nonzero(
            (min_hashes == _EMPTY_HASH)
            & (min_hashes != _EMPTY_HASH).any(axis=1, keepdims=True)
        )
        for attempt in count(1):
            if not len(rows):
                return signatures
            probes = (
                mix64(
                    np.arange(attempt * n_bins, (attempt + 1) * n_bins, dtype=np.uint64)
                    * _HASH_MULTIPLIER
                )
                % n_bins
            )
            signatures[rows, bins] = probed_hashes = min_hashes[rows, probes[bins]]
            rows = rows[probed_hashes == _EMPTY_HASH]
            bins = bins[probed_hashes == _EMPTY_HASH]

    def buckets(self, n_bands: int, band_width: int) -> np.ndarray:
        """Return one LSH bucket key per set and band. Sets share a key if their signatures match across that band."""
        bands = self.sketches(n_bands * band_width).reshape(-1, band_width, n_bands)
        keys = np.arange(n_bands, dtype=np.uint64) * _HASH_MULTIPLIER
        for offset in range(band_width):
            keys = mix64(keys + bands[:, offset])
        return keys.view(np.int64)
