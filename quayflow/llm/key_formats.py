"""Structural detection of private keys and signed tokens.

Random bytes almost never have consistent nested length fields, so false positives are negligible.
Public keys and certificates also parse, but they are not secrets and are not reported.
"""

from __future__ import annotations

import base64
import json
import re

# ASN.1 tags (ITU-T X.690), and the flag that marks an element as containing nested elements.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20

_MAX_NESTING = 16

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes in bytes for each JSON Web Signature algorithm (RFC 7518, 8037).
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        family + bits: range(128, 2049)
        for family in ("RS", "PS")
        for bits in ("256", "384", "512")
    },
}

DerElement = tuple[int, "bytes | list[Element]"]


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes on invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def decode_hex(text: str) -> bytes:
    """Decode a hexadecimal string. Return empty bytes on invalid input."""
    try:
        return bytes.fromhex(text)
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the key format if the entire input is a private key, otherwise None."""
    try:
        return (
            _detect_openssh_format(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_format(data)
        )
    except ValueError:
        return None


def is_signed_jwt(header: str, payload: str, signature: str) -> bool:
    """Check that the payload decodes and the signature size matches the algorithm in the JSON header."""
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
        return (
            bool(decode_base64(payload))
            and len(decode_base64(signature)) in _SIGNATURE_SIZES[algorithm]
        )
    except (ValueError, LookupError, TypeError, RecursionError):
        return False


def _detect_der_format(data: bytes) -> str | None:
    if not data.startswith(bytes([_SEQUENCE])):
        return None
    [(_, fields)] = _parse_der_elements(data)
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags[:9] == [_INTEGER] * 9 and values[0] in (b"\0", b"\1"):
        return "rsa_key"
    if tags == [_INTEGER] * 6 and values[0] == b"\0":
        return "dsa_key"
    if tags[:2] == [_INTEGER, _OCTETS] and values[0] == b"\1" and len(values[1]) >= 20:
        return "ec_key"
    if (
        tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]
        and values[0] in (b"\0", b"\1")
        and _is_algorithm_identifier(values[1])
    ):
        return "pkcs8_key"
    # A digest has the same outer structure, but its algorithm identifier has no parameter sequence.
    if (
        tags == [_SEQUENCE, _OCTETS]
        and _is_algorithm_identifier(values[0])
        and values[0][-1][0] == _SEQUENCE
    ):
        return "encrypted_key"
    return None


def _is_algorithm_identifier(fields: list[DerElement]) -> bool:
    return len(fields) in (1, 2) and fields[0][0] == _OBJECT_ID


def _parse_der_elements(data: bytes, depth: int = 0) -> list[DerElement]:
    """Recursively parse tag-length-value elements, which must consume the input exactly at every level."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            num_length_bytes = length & 0x7F
            if not 1 <= num_length_bytes <= 4:
                raise ValueError("not a definite length")
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset = offset + num_length_bytes
        if offset + length > len(data) or depth > _MAX_NESTING:
            raise ValueError("an element does not fit its parent")
        value = data[offset : offset + length]
        offset = offset + length
        elements.append(
            (
                tag,
                _parse_der_elements(value, depth + 1) if tag & _CONSTRUCTED else value,
            )
        )
    return elements


def _detect_openssh_format(data: bytes) -> str | None:
    (cipher, _, _), rest = _read_ssh_strings(data.removeprefix(_OPENSSH_MAGIC), 3)
    (public_key, private_section), trailing = _read_ssh_strings(rest[4:], 2)
    (algorithm,), _ = _read_ssh_strings(public_key, 1)
    # An unencrypted private section starts with two equal check integers. An auth tag may follow an encrypted one.
    has_valid_framing = (
        private_section[:4] == private_section[4:8] and not trailing
        if cipher == b"none"
        else len(trailing) <= 16
    )
    is_key = (
        int.from_bytes(rest[:4]) == 1
        and len(private_section) > 8
        and re.match(rb"ssh-|ecdsa-|sk-", algorithm)
    )
    return "openssh_key" if is_key and has_valid_framing else None


def _read_ssh_strings(data: bytes, count: int) -> tuple[list[bytes], bytes]:
    """Read `count` strings with 32-bit length prefixes and return them with the remaining bytes."""
    strings = []
    for _ in range(count):
        end = 4 + int.from_bytes(data[:4])
        if end > len(data):
            raise ValueError("a string runs past the end")
        strings.append(data[4:end])
        data = data[end:]
    return strings, data
