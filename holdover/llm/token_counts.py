"""Incrementally maintained token totals by source, language and tokenizer version.

Totals are additive, so changes are expressed as signed deltas: positive for an insert, negative for a delete,
and one of each for an update. A batch only tokenizes its own documents, regardless of the corpus size.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.llm.texts import annotate
from holdover.storage import Folder

DIMENSIONS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"

MAX_VOCABULARY_BYTES = 128 << 20
# Pre-tokenization pattern for byte-level BPE vocabularies supplied as merge ranks.
RANKS_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: ``.tiktoken`` ranks, a ``.json`` tokenizer or a SentencePiece ``.model``.

    The content is serialized with the job, so executors do not need a local copy of the file.
    """

    name: str
    content: bytes

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        path = Path(path)
        if path.suffix not in _COUNTERS:
            raise ValueError(
                f"{path} is none of the known formats: {', '.join(_COUNTERS)}"
            )
        if path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        return cls(path.name, path.read_bytes())

    @property
    def version(self) -> str:
        """An identifier that includes a content hash, so counts from different vocabularies are never summed."""
        return f"{Path(self.name).stem}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    @cached_property
    def count(self) -> Callable[[str], int]:
        """A function that counts the tokens in a text. Special tokens are neither added nor recognised."""
        return _COUNTERS[Path(self.name).suffix](self.content)


def count_tokens(
    docs_df: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``tokenizer`` and the ``n_tokens`` and ``n_bytes`` of each full text. Null and empty texts count as zero.

    Input columns are preserved, except that any with these names are overwritten.
    """
    kernel = partial(_count_tokens_batch, vocabulary)
    new_cols = {
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)),
        "tokenizer": F.lit(vocabulary.version),
    }
    return annotate(docs_df.withColumns(new_cols), kernel, "n_tokens long", text)


def inserted(counts_df: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents, given their ``count_tokens`` output."""
    return _signed_deltas(counts_df, 1)


def deletion_deltas(counts_df: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents. The counts must match those used on insert."""
    return _signed_deltas(counts_df, -1)


def update_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return deltas that replace the old counts after a change of text, source, language or tokenizer."""
    return deletion_deltas(before_df).unionByName(inserted(after_df))


class TokenLedger:
    """A directory-backed store of token totals that applies each batch of deltas exactly once.

    A batch writes a uniquely named snapshot, then commits by creating the next numbered commit log entry. A failed
    batch therefore leaves the totals unchanged and can be retried, and earlier snapshots stay readable. The ledger
    assumes a single writer; if two writers race for the same commit number, the later one fails.

    A null source or language forms its own group. Rows are not deduplicated, and empty batches are
    committed like any other. A group is dropped when all its totals are zero.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._tables = Folder(spark, f"{path}/totals")
        self._log = Folder(spark, f"{path}/commits")
        self._table_after: dict[str, str] = {}

    def commit(self, batch_id: str | int, deltas_df: DataFrame) -> bool:
        """Apply ``deltas_df`` to the totals unless the batch is already committed. Return whether it was applied.

        Raises:
            ValueError: A total would become negative, meaning the batch deletes data that was never inserted.
        """
        committed = self._committed()
        if str(batch_id) in committed:
            return False
        combined_df = self._read(next(reversed(committed.values()), None)).unionByName(
            deltas_df
        )
        totals_df = combined_df.groupBy(*DIMENSIONS).agg(
            *[F.sum(name).alias(name) for name in MEASURES]
        )
        table = uuid.uuid4().hex
        snapshot_df = self._tables.create_table(
            table, totals_df.filter(F.greatest(*map(F.abs, MEASURES)) > 0)
        )
        if negative_row := snapshot_df.filter(F.least(*MEASURES) < 0).first():
            raise ValueError(
                f"batch {batch_id} deletes more than was inserted: {negative_row}"
            )
        self._log.create_text(
            f"{len(committed):012d}.json",
            json.dumps({"batch": str(batch_id), "table": table}),
        )
        return True

    def totals(self, as_of: str | int | None = None) -> DataFrame:
        """Return the ``DIMENSIONS`` and ``MEASURES`` after batch ``as_of``, which defaults to the latest batch."""
        committed = self._committed()
        return self._read(
            next(reversed(committed.values()), None)
            if as_of is None
            else committed[str(as_of)]
        )

    def _committed(self) -> dict[str, str]:
        for name in self._log.names()[len(self._table_after) :]:
            record = json.loads(self._log.read_text(name))
            self._table_after[record["batch"]] = record["table"]
        return dict(self._table_after)

    def _read(self, table: str | None) -> DataFrame:
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            *[self._tables / table] if table else []
        )


def _signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    measure_values = F.lit(1), F.col("n_tokens"), F.col("n_bytes")
    return counts_df.select(
        *[F.col(name).cast("string") for name in DIMENSIONS],
        *[
            (sign * value).cast("long").alias(name)
            for name, value in zip(MEASURES, measure_values)
        ],
    )


def _count_tokens_batch(
    vocabulary: Vocabulary, texts: pa.Array
) -> dict[str, list[int]]:
    return {"n_tokens": list(map(vocabulary.count, texts.to_pylist()))}


class _TiktokenCounter(dict):
    """A per-word token counter that caches the counts of short words, which recur frequently in a corpus.

    No ``RANKS_PATTERN`` match spans a word and its trailing space, so summing the per-word counts is exact.
    """

    def __init__(self, content: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        # Pre-tokenize here, because tiktoken's own regex engine overflows its stack on very long pieces.
        self._merges = tiktoken.Encoding(
            "ranks", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._pieces = regex.compile(RANKS_PATTERN).findall

    def __call__(self, text: str) -> int:
        first_word, *remaining_words = _SPACE_AFTER_WORD.split(text)
        return self._count(first_word) + sum(map(self.__getitem__, remaining_words))

    def __missing__(self, word: str) -> int:
        count = self._count(f" {word}")
        if len(word) <= _MAX_CACHED_WORD_LENGTH and len(self) < _MAX_CACHED_WORDS:
            self[word] = count
        return count

    def _count(self, text: str) -> int:
        return sum(map(len, map(self._merges.encode_ordinary, self._pieces(text))))


def _json_counter(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_str(content.decode())
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTERS = {
    ".tiktoken": _TiktokenCounter,
    ".json": _json_counter,
    ".model": _sentencepiece_counter,
}
