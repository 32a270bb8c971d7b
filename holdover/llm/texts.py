"""Utilities for running NumPy kernels over a text column and representing text batches as arrays."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from holdover.functions.columns import once

WHITE_SPACE = b" \t\n\v\f\r"
# Use less than Spark's 64 MB default, since several copies of each batch are held off-heap and in the Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

Kernel = Callable[..., Mapping[str, Sequence]]


def whole_text(column: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def annotate(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    text: Column | str,
    *extra_cols: Column | str,
    chunk_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the ``schema`` columns computed by ``kernel`` without a shuffle, replacing any columns of the same name.

    Sets the session's Arrow batch size to 4 MB unless it is already configured.

    Args:
        kernel: Takes an Arrow array of full texts (nulls as empty strings) and one array per ``extra_cols`` entry,
            and returns the values of each new column. Spark broadcasts a kernel that holds a large model.
        chunk_bytes: Approximate bytes of text per kernel call; a longer text is passed on its own. This keeps
            the kernel's memory usage independent of partition size.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def apply_kernel(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        results = []
        for chunk in _iter_chunks(texts, chunk_bytes):
            values = kernel(texts[chunk], *[column[chunk] for column in columns])
            arrays = [
                pa.array(values[field.name], field.type) for field in arrow_fields
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return (
            pa.concat_arrays(results)
            if results
            else pa.array([], pa.struct(arrow_fields))
        )

    result_col = f"_added_{uuid.uuid4().hex}"
    annotated_df = df.select(
        "*",
        once(
            F.arrow_udf(apply_kernel, output_schema)(whole_text(text), *extra_cols)
        ).alias(result_col),
    )
    return (
        annotated_df.drop(*output_schema.names)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )


def _iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    bounds = lengths_to_bounds(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + chunk_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_positions(bounds: np.ndarray) -> np.ndarray:
    """Return each element's offset within its segment."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    is_nonempty = np.diff(bounds) > 0
    nonempty_sums = np.add.reduceat(values, bounds[:-1][is_nonempty], axis=0)
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and the text boundaries as byte offsets."""
    _, offsets, data = (binary_array := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes() if data else b"", bounds - bounds[
        0
    ]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the text boundaries as code point offsets."""
    codes = np.frombuffer(utf8_bytes(texts)[0].decode().encode("utf-32-le"), np.uint32)
    return codes, lengths_to_bounds(pc.utf8_length(texts).to_numpy())


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts tokenised into words, with ASCII letters lowercased.

    Attributes:
        values: The words of all texts, in order, as bytes.
        bounds: Offsets into ``values``. The words of text ``i`` are ``values[bounds[i] : bounds[i + 1]]``.
    """

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordBatch:
        """Split each text into non-empty words on any of the ASCII ``separators``."""
        data, text_bounds = utf8_bytes(texts)
        is_word_byte = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        follows_boundary = np.concatenate([[True], ~is_word_byte])
        follows_boundary[text_bounds] = True
        is_word_start = is_word_byte & follows_boundary[:-1]
        word_bytes = data.translate(bytes(range(256)).lower(), separators)
        offsets = np.append(
            np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        values = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return cls(values, np.searchsorted(np.flatnonzero(is_word_start), text_bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Each distinct word in the batch is hashed only once."""
        encoded = self.values.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            encoded.indices.to_numpy()
        ]
