"""Utilities for matching, summarising and redacting text spans."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdover.llm.texts import annotate, whole_text

SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
)


class Span(NamedTuple):
    """The code point range ``[start, end)``. ``by_rule`` is true if a regex rule matched it."""

    kind: str
    start: int
    end: int
    by_rule: bool = False


class Rule(NamedTuple):
    """A regex rule that selects the leftmost non-overlapping matches of ``pattern``, filtered by ``accepts``."""

    kind: str
    pattern: re.Pattern
    accepts: Callable[[re.Match], object] = bool


def matched(rules: Iterable[Rule], text: str) -> list[Span]:
    return [
        Span(rule.kind, *match.span(), by_rule=True)
        for rule in rules
        for match in filter(rule.accepts, rule.pattern.finditer(text))
    ]


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, then by the order of ``kinds``, then by end offset."""
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def summary(rules: Iterable[Rule]) -> list[Column]:
    """Return flat summary columns over ``spans`` for reporting and comparing scans.

    The columns are the match count for each rule, the SHA-256 of the rule matches, and the full list of spans.
    Spans are formatted as comma-separated ``kind:start:end`` values.
    """
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [count_matches(rule.kind) for rule in rules]
    return [
        *counts,
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    ]


def redact(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans are merged.

    Texts without spans, including nulls, are left unchanged and are not sent to the Python worker.
    """
    has_spans = F.size(spans) > 0
    redacted = F.arrow_udf(_redact_batch, "string")(
        F.when(has_spans, whole_text(text)), spans
    )
    return docs.withColumn(text, F.when(has_spans, redacted).otherwise(F.col(text)))


def find_and_redact(
    docs: DataFrame,
    find_spans: Callable[[pa.Array], list[list[Span]]],
    text: str = "text",
) -> DataFrame:
    """Redact the spans that ``find_spans`` returns for each text in a batch. No other column is added or changed.

    Running detection and redaction as separate steps would require two Python workers per task.
    """
    redacted_col = f"blanked_{uuid.uuid4().hex}"

    def kernel(texts: pa.Array) -> dict[str, list[str | None]]:
        return {
            redacted_col: [
                _redact_text(value.as_py(), spans) if spans else None
                for value, spans in zip(texts, find_spans(texts))
            ]
        }

    annotated_df = annotate(docs, kernel, f"{redacted_col} string", text)
    return annotated_df.withColumn(text, F.coalesce(redacted_col, text)).drop(
        redacted_col
    )


def _redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    span_lists = (
        [Span(span["kind"], span["start"], span["end"]) for span in row or ()]
        for row in spans.to_pylist()
    )
    return pa.array(
        [
            text and _redact_text(text, text_spans)
            for text, text_spans in zip(texts.to_pylist(), span_lists)
        ],
        pa.string(),
    )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
