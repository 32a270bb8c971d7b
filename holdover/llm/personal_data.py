"""Detect personal data (PII): email addresses, IP addresses, card numbers and phone numbers.

Strict regexes detect well-formed values. A character-level BiLSTM-CRF also tags every text and adds values
that the regexes miss, such as obfuscated addresses, national phone numbers and mistyped card numbers.
"""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdover.llm.span_tagger import SpanTagger
from holdover.llm.spans import SPANS_SCHEMA, Rule, Span, sort_spans, matched
from holdover.llm.texts import annotate


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdecimal()]


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = _digits(match[0])
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The first two patterns also consume incomplete matches, so a long run of characters is scanned only once.
RULES = (
    Rule(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
    ),
    Rule("ip", re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?"), _is_ip),
    Rule("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    Rule(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_digits(match[0])) <= 15,
    ),
)
KINDS = tuple(rule.kind for rule in RULES)
# Every value a rule accepts contains a match for this pattern, which Arrow can search much faster than Python.
_PREFILTER_PATTERN = r"@[A-Za-z0-9-]+\.|([0-9][ ().-]*){4}"

# Minimal format that a tagged span of each kind must match. Spans of unlisted kinds skip this check.
_FORMAT_PATTERNS = {
    "email": re.compile(
        r"\w\S*?(@|\s@\s|\s?[\[({]at[\])}]\s?|\sat\s)\w.*(\.|\Wdot\W\s?)\w+",
        re.IGNORECASE,
    ),
    "ip": re.compile(
        r"\d{1,3}(\[?\.\]?\d{1,3}){3}|[0-9a-f]{1,4}(::?[0-9a-f]{1,4}){3,7}",
        re.IGNORECASE,
    ),
    "card": re.compile(r"\d([\s.-]?\d){12,18}"),
    "phone": re.compile(r"[+(]{0,2}\d([\s()./-]{0,3}\d){8,14}"),
}
# A value without surrounding punctuation. Only a phone number's plus or bracketed area code may precede a digit.
_BARE_VALUE = re.compile(r"(?:\((?=\+?\d+\)))?\+?\w(?:.*\w)?", re.DOTALL)
_ADJACENT_DIGITS = re.compile(r"(?<=\d)(?:[./-]?\d)+|")


def find_personal_data(
    docs: DataFrame, tagger: SpanTagger, text: str = "text"
) -> DataFrame:
    """Add a ``spans`` column with the PII in each full text, sorted by start. Use ``spans.redact`` to mask it.

    All matches of ``RULES`` are kept. A tagger span is added if it overlaps none of them, does not start or end
    inside a word, and matches the format of its kind. Before these checks, surrounding punctuation is stripped
    and partially tagged numbers are extended.

    Null and empty texts have no spans. Long texts are tagged in bounded batches of windows. Rows are processed
    independently, so duplicate rows get identical spans and empty input produces an empty result. All input
    columns are preserved, except that an existing ``spans`` column is replaced.
    """
    return annotate(
        docs,
        partial(_find_spans_batch, tagger),
        SPANS_SCHEMA,
        text,
        chunk_bytes=4 << 20,
    )


def _find_spans_batch(tagger: SpanTagger, texts: pa.Array) -> dict[str, list]:
    may_match = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    spans_per_text = map(
        _merge_rule_and_tagger_spans, texts.to_pylist(), may_match, tagger.tag(texts)
    )
    return {
        "spans": [sort_spans(spans, KINDS + tagger.kinds) for spans in spans_per_text]
    }


def _merge_rule_and_tagger_spans(
    text: str, may_match: bool, tagged: list[Span]
) -> list[Span]:
    rule_spans = (
        matched([rule for rule in RULES if rule.kind != "email" or "@" in text], text)
        if may_match
        else []
    )
    if not tagged:
        return rule_spans
    is_covered = bytearray(len(text))
    for span in rule_spans:
        is_covered[span.start : span.end] = b"\1" * (span.end - span.start)
    accepted_spans = []
    for span in tagged:
        for variant in _get_span_variants(text, span):
            if not any(is_covered[variant.start : variant.end]) and _has_valid_format(
                text, variant
            ):
                is_covered[variant.start : variant.end] = b"\1" * (
                    variant.end - variant.start
                )
                accepted_spans.append(variant)
    return rule_spans + accepted_spans


def _get_span_variants(text: str, span: Span) -> list[Span]:
    """Return the trimmed span, and a variant extended over adjacent digits by up to its own length on each side."""
    value_match = span.kind in _FORMAT_PATTERNS and _BARE_VALUE.search(
        text, span.start, span.end
    )
    if not value_match:
        return [span]
    (start, end), max_extension = value_match.span(), len(value_match[0])
    contexts = (
        text[max(start - max_extension, 0) : start + 1][::-1],
        text[end - 1 : end + max_extension],
    )
    n_before, n_after = (
        len(_ADJACENT_DIGITS.match(context, 1)[0]) for context in contexts
    )
    return [
        Span(span.kind, start, end),
        Span(span.kind, start - n_before, end + n_after),
    ]


def _has_valid_format(text: str, span: Span) -> bool:
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
    )
    if any(character.isascii() and character.isalnum() for character in adjacent_chars):
        return False
    return span.kind not in _FORMAT_PATTERNS or bool(
        _FORMAT_PATTERNS[span.kind].fullmatch(text, span.start, span.end)
    )
