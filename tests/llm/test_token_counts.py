"""Tests for token counting and the token ledger."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdover.llm.token_counts import (
    TokenLedger,
    Vocabulary,
    count_tokens,
    deletion_deltas,
    inserted,
    update_deltas,
)
from holdover.storage import Folder
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, prose

RNG = random.Random(0)
TOKEN_COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_tokens long, n_bytes long"
)


def load_vocabulary(name: str) -> Vocabulary:
    return Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture
def counted(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), TOKEN_COUNTS_SCHEMA
    ).coalesce(1)


def test_tokenizer_backends_agree_on_same_vocabulary_including_edge_cases(spark):
    random_texts = [
        "".join(RNG.choices([*"  \n\t\x1c\x85\xa0a1.é", "'s", " the"], k=40))
        for _ in range(500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "Hello world",
        "Hello world",
        "<|endoftext|>",
        prose(RNG, 70_000),
    ]
    docs = documents(
        spark, texts, n_tokens=["clash"] * len(texts), tokenizer=["clash"] * len(texts)
    )
    counts = by_id(
        count_tokens(docs, load_vocabulary("byte_bpe_50k.tiktoken")), "n_tokens"
    )
    assert counts == list(
        map(load_vocabulary("byte_bpe_50k.json").count, [text or "" for text in texts])
    )
    assert counts[:2] == [0, 0] and counts[-4:-1] == [2, 2, 7]
    assert count_tokens(docs.limit(0), load_vocabulary("piece_bpe_32k.model")).isEmpty()


def test_counts_tokens_in_long_single_character_run():
    assert (
        load_vocabulary("byte_bpe_50k.tiktoken").count(" " * 1_100_000 + "a")
        == 1_100_000
    )


def test_vocabulary_version_depends_on_content():
    assert Vocabulary("a.json", b"1").version != Vocabulary("a.json", b"2").version
    assert load_vocabulary("piece_bpe_32k.model").count("Hello world") == 2


def test_deltas_match_full_recount_and_commits_are_idempotent(spark, counted, tmp_path):
    def open_ledger() -> TokenLedger:
        return TokenLedger(spark, str(tmp_path))

    web = ("web", "en", "v1", 10, 40)
    book = ("books", "de", "v1", 500, 2000)
    unknown = (None, None, "v1", 0, 0)
    assert open_ledger().totals().isEmpty()
    assert open_ledger().commit("load", inserted(counted(web, web, book, unknown)))
    assert open_ledger().commit(
        2, update_deltas(counted(book), counted(("books", "de", "v2", 450, 2000)))
    )
    assert open_ledger().commit("take/down", deletion_deltas(counted(web)))
    assert open_ledger().commit("nothing", inserted(counted()))
    assert not open_ledger().commit(
        "take/down", deletion_deltas(counted(web))
    ) and not open_ledger().commit(2, inserted(counted(web)))
    assert set(open_ledger().totals().collect()) == {
        ("web", "en", "v1", 1, 10, 40),
        ("books", "de", "v2", 1, 450, 2000),
        (None, None, "v1", 1, 0, 0),
    }
    assert open_ledger().totals(as_of="load").agg(F.sum("n_tokens")).first() == (520,)


def test_failed_or_invalid_commit_leaves_totals_unchanged(
    spark, counted, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise OSError("connection lost")

    ledger = TokenLedger(spark, str(tmp_path))
    web_df = counted(("web", "en", "v1", 10, 40))
    with pytest.raises(ValueError, match="deletes more than was inserted"):
        ledger.commit("first", deletion_deltas(web_df))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "create_text", raise_connection_error)
        ledger.commit("first", inserted(web_df))
    assert ledger.totals().isEmpty()
    assert ledger.commit("first", inserted(web_df))
    assert ledger.totals().collect() == [("web", "en", "v1", 1, 10, 40)]
