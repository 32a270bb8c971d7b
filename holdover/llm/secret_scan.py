"""Detect credentials in text.

Regex rules match password assignments, access key IDs and long hexadecimal tokens. In addition, base64 and
hexadecimal sequences are decoded and reported only if they parse as, or contain, a private key or signed token.
This validation avoids false positives on hashes, images and certificates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdover.llm.key_formats import from_base64, is_private_key, is_signed_token
from holdover.llm.spans import (
    SPANS_SCHEMA,
    Rule,
    Span,
    find_and_redact,
    sort_spans,
    matched,
)
from holdover.llm.texts import annotate

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", re.compile(_ASSIGNMENT, re.ASCII), lambda match: len(match[1]) >= 8),
    Rule("access", re.compile(r"AKIA[A-Z0-9]{12,}")),
    Rule("hex", re.compile(r"[0-9a-f]{32,}")),
)
KINDS = (*(rule.kind for rule in RULES), "private_key", "signed_token")

_TOKEN = re.compile(r"(?<![\w-])e[\w-]{15,}+\.[\w-]++\.[\w-]{40,}+", re.ASCII)
# Separators allowed between lines of encoded text: string literal concatenation, comment or email quote
# prefixes, whitespace, and JSON-style newline escapes.
_LINE_WRAP = re.compile(
    r"""(?:["']\s*+[+,]?\s*+["']|\n[ \t#>*]*+|\s|\\[rn])++""", re.ASCII
)
_FIRST_LINE = re.compile(r"(?<!\\)[\w+/-]{40,}+=?=?", re.ASCII)
_NEXT_LINE = re.compile(rf"{_LINE_WRAP.pattern}([\w+/-]++=?=?)", re.ASCII)
_HEXADECIMAL = re.compile(r"(?:0x)?((?:[0-9a-fA-F]{2})++)")
_MAX_WRAP_WIDTH = 80
_MAX_DECODE_DEPTH = 3
# Every detected secret contains a match for this pattern, and Arrow searches for it much faster than Python.
_PREFILTER_PATTERN = "|".join(
    [*(rule.pattern.pattern for rule in RULES), r"[\w+/-]{40}"]
)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``spans`` column of the credentials in each full text, sorted by start, for use with ``spans.redact``.

    Spans of different kinds may overlap. Null and empty texts have no spans. Runtime is linear in text length.
    Rows are processed independently, so duplicate rows get identical spans and empty input gives an empty result.
    An existing ``spans`` column is replaced; all other columns are preserved.
    """
    return annotate(docs, _find_spans_batch, SPANS_SCHEMA, text, chunk_bytes=8 << 20)


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each secret that ``find_secrets`` detects with a placeholder for its kind, such as ``[PRIVATE_KEY]``.

    All rows are preserved, including duplicates, and empty input gives an empty result. Null, empty and
    secret-free texts are unchanged, as are all other columns, regardless of their names.
    """
    return find_and_redact(docs, _scan_texts, text)


def find_secrets_in_text(text: str) -> list[Span]:
    """Return the sorted credential spans in a single text."""
    return sort_spans(
        [*matched(RULES, text), *_confirmed(text, _MAX_DECODE_DEPTH)], KINDS
    )


def _find_spans_batch(texts: pa.Array) -> dict[str, list]:
    return {"spans": _scan_texts(texts)}


def _scan_texts(texts: pa.Array) -> list[list[Span]]:
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        spans[row] = find_secrets_in_text(texts[row].as_py())
    return spans


def _confirmed(text: str, max_depth: int) -> Iterator[Span]:
    for match in _TOKEN.finditer(text):
        if is_signed_token(match[0]):
            yield Span("signed_token", *match.span())
    position = 0
    while max_depth and (first_line := _FIRST_LINE.search(text, position)):
        for start, end in _get_candidate_ranges(text, first_line):
            if start >= position and (
                kind := _classify_decoded(
                    _decode_hex_or_base64(text[start:end]), max_depth - 1
                )
            ):
                yield Span(kind, start, end)
                position = end
        position = max(position, end)


def _get_candidate_ranges(text: str, first_line: re.Match) -> list[tuple[int, int]]:
    """Return ranges to decode for a fixed-width block: with a shorter trailing line, without it, then line by line."""
    lines = [first_line.span()]
    width = len(first_line[0])
    while (next_line := _NEXT_LINE.match(text, lines[-1][1])) and len(
        next_line[1]
    ) == width:
        lines.append(next_line.span(1))
    has_remainder = next_line and len(next_line[1]) < width <= _MAX_WRAP_WIDTH
    with_remainder = [(first_line.start(), next_line.end())] if has_remainder else []
    return list(
        dict.fromkeys([*with_remainder, (first_line.start(), lines[-1][1]), *lines])
    )


def _decode_hex_or_base64(encoded: str) -> bytes:
    unwrapped = _LINE_WRAP.sub("", encoded)
    hex_match = _HEXADECIMAL.fullmatch(unwrapped)
    return bytes.fromhex(hex_match[1]) if hex_match else from_base64(unwrapped)


def _classify_decoded(data: bytes, max_depth: int) -> str | None:
    """Return the kind of secret in the decoded bytes, or None. ASCII content is scanned recursively."""
    if is_private_key(data):
        return "private_key"
    if not data.isascii():
        return None
    return next((span.kind for span in _confirmed(data.decode(), max_depth)), None)
