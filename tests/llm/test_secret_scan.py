"""Tests for secret scanning. All keys, tokens and passwords are dummy values and grant no access."""

from __future__ import annotations

import base64
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdover.llm.key_formats import is_private_key
from holdover.llm.secret_scan import (
    RULES,
    find_secrets,
    redact_secrets,
    find_secrets_in_text,
)
from holdover.llm.spans import redact, summary
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents

RNG = random.Random(0)


def encode_der(tag: int, *contents: bytes) -> bytes:
    size = len(content := b"".join(contents))
    length_bytes = size.to_bytes((size.bit_length() + 7) // 8)
    return (
        bytes(
            [tag, size]
            if size < 0x80
            else [tag, 0x80 + len(length_bytes), *length_bytes]
        )
        + content
    )


def integers(*numbers: int) -> bytes:
    return b"".join(
        encode_der(0x02, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def counted(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_pem_body(data: bytes, line_break: str = "\n") -> str:
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def make_jwt(header: object, signature_size: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        RNG.randbytes(signature_size),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**521 - 1, 2**607 - 1
RSA_ALGORITHM_IDENTIFIER = encode_der(
    0x30, encode_der(0x06, bytes.fromhex("2a864886f70d010101")), encode_der(0x05)
)
PKCS1_KEY = encode_der(0x30, integers(0, P * Q, 65537, 7, P, Q, 1, 2, 3))
PRIVATE_KEYS = {
    "PKCS 1": PKCS1_KEY,
    "PKCS 8": encode_der(
        0x30, integers(0), RSA_ALGORITHM_IDENTIFIER, encode_der(0x04, PKCS1_KEY)
    ),
    "encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(0x04, RNG.randbytes(64)),
    ),
    "SEC 1": encode_der(
        0x30,
        integers(1),
        encode_der(0x04, RNG.randbytes(32)),
        encode_der(0xA0, encode_der(0x06, b"\x2b\x81\x04\x00\x0a")),
    ),
    "DSA": encode_der(0x30, integers(0, 6 * P + 1, P, 2, 3, 5)),
    "OpenSSH": b"openssh-key-v1\0"
    + counted(b"none", b"none", b"")
    + (1).to_bytes(4)
    + counted(
        counted(b"ssh-ed25519", bytes(32)),
        b"abcdabcd" + counted(b"ssh-ed25519", RNG.randbytes(37)),
    ),
}
NON_SECRET_PAYLOADS = {
    "public key": encode_der(
        0x30,
        RSA_ALGORITHM_IDENTIFIER,
        encode_der(0x03, b"\0", encode_der(0x30, integers(P * Q, 65537))),
    ),
    "wrong primes": encode_der(0x30, integers(0, P * Q + 2, 65537, 7, P, Q, 1, 2, 3)),
    "wrong inner length": encode_der(
        0x30, integers(0), RSA_ALGORITHM_IDENTIFIER, encode_der(0x04, PKCS1_KEY[:-1])
    ),
    "cut off": PKCS1_KEY[:-9],
    "noise": RNG.randbytes(900),
    "prose": b"nothing to see here, " * 9,
}


def confirmed(text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in find_secrets_in_text(text)
        if not span.by_rule
    ]


@pytest.mark.parametrize("name", PRIVATE_KEYS)
def test_detects_private_key_in_every_encoding(name):
    key = PRIVATE_KEYS[name]
    pem = f"-----BEGIN KEY-----\n{encode_pem_body(key)}\n-----END KEY-----"
    assert confirmed(pem) == [("private_key", encode_pem_body(key))]
    assert confirmed(json.dumps({"key": pem})) == [
        ("private_key", encode_pem_body(key, "\\n"))
    ]
    for encoded in (
        encode_pem_body(key, ""),
        encode_pem_body(key, "\r\n  "),
        key.hex().upper(),
        encode_pem_body(pem.encode(), ""),
    ):
        assert confirmed(f"é key={encoded} and so on") == [("private_key", encoded)]


@pytest.mark.parametrize(
    "line_break",
    ['\\n" +\n    "', '"\n  + "', "',\n  '", '\\n"\n"', "\n# ", "\r\n> > ", "\n * "],
)
def test_detects_key_split_across_string_literals_comments_and_quoted_email(line_break):
    private_key = encode_pem_body(PKCS1_KEY, line_break)
    public_key = encode_pem_body(NON_SECRET_PAYLOADS["public key"], line_break)
    assert confirmed(f'private = "{private_key}"; public = "{public_key}";') == [
        ("private_key", private_key)
    ]


@pytest.mark.parametrize("name", NON_SECRET_PAYLOADS)
def test_ignores_non_secret_payloads(name):
    assert not confirmed(
        f"{encode_pem_body(NON_SECRET_PAYLOADS[name])}, {NON_SECRET_PAYLOADS[name].hex().upper()}"
    )


def test_detects_key_between_long_words():
    key = encode_pem_body(PRIVATE_KEYS["PKCS 1"], "").rstrip("=")
    assert confirmed(f"{'G' * 45} {key} {'H' * 50}") == [("private_key", key)]


@given(
    st.sampled_from(list(PRIVATE_KEYS.values())),
    st.integers(0, 60),
    st.binary(max_size=4),
)
@settings(deadline=None, database=None)
def test_parser_does_not_raise_on_corrupted_keys(key, offset, replacement):
    assert is_private_key(key[:offset] + replacement + key[offset + 1 :]) in (
        True,
        False,
    )


def test_jwt_requires_header_algorithm_matching_signature_length():
    valid_jwt = make_jwt({"alg": "HS256", "typ": "JWT"}, 32)
    invalid_jwts = [
        make_jwt({"alg": "HS512"}, 32),
        make_jwt({"alg": ["HS256"]}, 32),
        make_jwt({"typ": "a document"}, 32),
    ]
    assert confirmed(" ".join([*invalid_jwts, f"Bearer {valid_jwt}."])) == [
        ("signed_token", valid_jwt)
    ]


def test_rules_match_reference_regexes(spark):
    pieces = [
        *" =:'\"é",
        "Token",
        "toKen",
        "API_key",
        "passwd",
        "AKIA",
        "ABCDEF",
        "abcdef0123456789",
        "x.y/z",
    ]
    texts = ["".join(RNG.choices(pieces, k=25)) for _ in range(3000)]
    reference_rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    for text, spans in zip(
        texts, by_id(find_secrets(documents(spark, texts)), "spans")
    ):
        expected = [
            (kind, *match.span(), True)
            for kind, (regex, group, min_length) in reference_rules.items()
            for match in re.finditer(regex, text)
            if len(match[group]) >= min_length
        ]
        assert spans == sorted(expected, key=lambda span: span[1])


def test_overlapping_spans_are_reported_separately_and_merged_for_redaction(spark):
    spans_df = find_secrets(
        documents(
            spark,
            [f'\U0001f600 token = "{"ab" * 16}" and {encode_pem_body(PKCS1_KEY)} end'],
        )
    )
    assert redact(spans_df).first().text == '\U0001f600 [ASSIGN]" and [PRIVATE_KEY] end'
    report = spans_df.select(*summary(RULES)).first()
    assert report[:3] == (1, 0, 1) and report.spans.startswith(
        "assign:2:43,hex:11:43,private_key:49:"
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{'eZ' * 500_000} {('Z' * 64 + ' ') * 5000}password=opensesame"
    texts = [*EDGE_CASE_TEXTS, long_text, long_text]
    docs = documents(
        spark, texts, spans=["clash"] * len(texts), source=[None] * len(texts)
    )
    assert by_id(redact(find_secrets(docs)), "text") == [
        *EDGE_CASE_TEXTS,
        *[long_text[:-19] + "[ASSIGN]"] * 2,
    ]
    assert redact(find_secrets(docs.limit(0))).isEmpty()


def test_redact_secrets_matches_find_then_redact(spark):
    secret_text = (
        f'\U0001f600 token = "{"ab" * 16}" and {encode_pem_body(PKCS1_KEY)} end'
    )
    texts = [
        *EDGE_CASE_TEXTS,
        secret_text,
        secret_text,
        "word " * 500_000 + secret_text,
    ]
    docs = documents(
        spark, texts, spans=["clash"] * len(texts), source=[None] * len(texts)
    )
    redacted_df = redact_secrets(docs)
    assert by_id(redacted_df, "text") == by_id(redact(find_secrets(docs)), "text")
    assert redacted_df.columns == docs.columns and set(by_id(redacted_df, "spans")) == {
        "clash"
    }
    assert (
        redact_secrets(docs)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert redact_secrets(docs.limit(0)).isEmpty()
