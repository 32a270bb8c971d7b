"""Detect private keys and signed tokens by parsing them.

These formats require mutually consistent lengths, so random bytes almost never match.
Public keys and certificates have different structures, so they are not mistaken for secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
from typing import NamedTuple

# DER tags (X.690).
_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# Encoded OID prefixes of the password-based encryption schemes: PKCS #5 and PKCS #12.
_ENCRYPTION_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature sizes in bytes for each JWS algorithm (RFC 7518 and RFC 8037).
_RSA_SIZES = range(128, 2049)
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "RS256": _RSA_SIZES,
    "RS384": _RSA_SIZES,
    "RS512": _RSA_SIZES,
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "PS256": _RSA_SIZES,
    "PS384": _RSA_SIZES,
    "PS512": _RSA_SIZES,
    "EdDSA": (64, 114),
}


class _DerField(NamedTuple):
    tag: int
    content: bytes


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with optional padding. Return empty bytes for invalid base64."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except binascii.Error:
        return b""


def is_private_key(data: bytes) -> bool:
    """Return whether ``data`` is exactly one private key: PKCS #1, PKCS #8 (plain or encrypted), SEC 1, DSA or OpenSSH."""
    try:
        return (
            _is_openssh_key(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _is_der_key(data)
        )
    except ValueError:
        return False


def is_signed_token(token: str) -> bool:
    """Return whether ``token`` is a compact JWS whose signature length is valid for the algorithm in its header."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        return (
            bool(payload)
            and len(signature) in _SIGNATURE_SIZES[json.loads(header)["alg"]]
        )
    except (ValueError, LookupError, TypeError, RecursionError):
        return False


def _is_der_key(data: bytes) -> bool:
    if data[:1] != bytes([_SEQUENCE]):
        return False
    (sequence,) = _parse_der_fields(data)
    first, second, *rest = fields = _parse_der_fields(sequence.content)
    tags = [field.tag for field in fields]
    if tags == [_SEQUENCE, _OCTET_STRING]:
        return _parse_algorithm_oid(first).startswith(_ENCRYPTION_SCHEMES)
    if first not in ((_INTEGER, b"\0"), (_INTEGER, b"\1")):
        return False
    if tags[1:3] == [_SEQUENCE, _OCTET_STRING]:
        return (
            bool(_parse_algorithm_oid(second))
            and len(_parse_der_fields(rest[0].content)) == 1
        )
    if second.tag == _OCTET_STRING:
        return (
            first.content == b"\1"
            and 20 <= len(second.content) <= 72
            and set(tags[2:]) <= {0xA0, 0xA1}
        )
    integers = [
        int.from_bytes(field.content) for field in fields[1:] if field.tag == _INTEGER
    ]
    if len(integers) == 8:
        modulus, _, _, first_prime, second_prime, *_ = integers
        return (
            min(modulus, first_prime, second_prime) > 1
            and modulus % (first_prime * second_prime) == 0
        )
    if len(integers) == 5:
        prime, order, _, _, private_key = integers
        return 0 < private_key < order and (prime - 1) % order == 0
    return False


def _parse_algorithm_oid(identifier: _DerField) -> bytes:
    oid, *_ = _parse_der_fields(identifier.content)
    return oid.content if oid.tag == _OBJECT_ID else b""


def _parse_der_fields(data: bytes) -> list[_DerField]:
    """Parse all of ``data`` as consecutive DER tag-length-value fields."""
    reader, fields = _ByteReader(data), []
    while not reader.is_done():
        tag, length = reader.take(2)
        if length >= 0x80:
            length = int.from_bytes(reader.take(length - 0x80))
            if length < 0x80:
                raise ValueError("a length is not in its shortest form")
        fields.append(_DerField(tag, reader.take(length)))
    return fields


def _is_openssh_key(data: bytes) -> bool:
    reader = _ByteReader(data.removeprefix(_OPENSSH_MAGIC))
    cipher, _kdf_name, _kdf_options = (reader.counted() for _ in range(3))
    key_types = [
        _ByteReader(reader.counted()).counted()
        for _ in range(int.from_bytes(reader.take(4)))
    ]
    private = reader.counted()
    if not key_types or not private or len(private) % 8:
        return False
    # An unencrypted private section starts with two identical check integers, followed by the key type.
    return cipher != b"none" or (
        private[:4] == private[4:8]
        and _ByteReader(private[8:]).counted() == key_types[0]
    )


class _ByteReader:
    def __init__(self, data: bytes) -> None:
        self._data, self._at = data, 0

    def is_done(self) -> bool:
        return self._at == len(self._data)

    def take(self, length: int) -> bytes:
        if length > len(self._data) - self._at:
            raise ValueError("a length reaches past the end")
        self._at += length
        return self._data[self._at - length : self._at]

    def counted(self) -> bytes:
        """Read a byte string with a 32-bit length prefix."""
        return self.take(int.from_bytes(self.take(4)))
