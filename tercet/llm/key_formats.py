"""Structural validation of private keys and signed tokens.

Random bytes almost never have consistent nested length fields, so a successful parse is treated
as a true positive. Public keys and certificates have different structures and are not matched.
"""

import base64
import json

# ASN.1 tags.
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
# Password-based encryption OIDs start with the PKCS #5 or PKCS #12 prefix.
PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature sizes in bytes for each JSON Web Signature algorithm.
SIGNATURE_SIZES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 2049)
    ),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding; return empty bytes if invalid."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), b"-_", validate=True)
    except ValueError:
        return b""


def _parse_der_items(data: bytes) -> list[tuple[int, bytes]]:
    """Return (tag, value) for consecutive DER items, or [] unless they span the input exactly."""
    items, offset = [], 0
    while offset + 2 <= len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            num_length_bytes = length - 0x80
            length = int.from_bytes(data[offset : offset + num_length_bytes], "big")
            offset += num_length_bytes
        items.append((tag, data[offset : offset + length]))
        offset += length
    return items if offset == len(data) else []


def _is_der_key(data: bytes) -> bool:
    outer = _parse_der_items(data) if data[:1] == bytes([SEQUENCE]) else []
    fields = _parse_der_items(outer[0][1]) if len(outer) == 1 else []
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags == [SEQUENCE, OCTET_STRING]:  # Encrypted PKCS #8
        scheme = _parse_der_items(values[0])[:1]
        return any(
            tag == OBJECT_ID and oid.startswith(PBE_OID_PREFIXES) for tag, oid in scheme
        )
    if fields[:1] not in ([(INTEGER, b"\0")], [(INTEGER, b"\1")]):
        return False
    if tags[1:3] == [
        SEQUENCE,
        OCTET_STRING,
    ]:  # PKCS #8: algorithm identifier and DER-encoded key
        algorithm_tags = [tag for tag, _ in _parse_der_items(values[1])]
        return (
            algorithm_tags[:1] == [OBJECT_ID] and len(_parse_der_items(values[2])) == 1
        )
    if tags[1:2] == [OCTET_STRING]:  # SEC 1: elliptic curve private scalar
        return 20 <= len(values[1]) <= 72
    return tags[:9] == [INTEGER] * 9 or tags == [INTEGER] * 6  # PKCS #1 for RSA, or DSA


def _skip_strings(data: bytes, offset: int, count: int) -> int:
    for _ in range(count):
        offset += 4 + int.from_bytes(data[offset : offset + 4], "big")
    return offset


def _is_openssh_key(data: bytes) -> bool:
    """Check the OpenSSH layout: cipher, KDF, KDF options, key count of 1, public and private key."""
    offset = _skip_strings(data, len(OPENSSH_MAGIC), 3)
    has_one_key = (
        data.startswith(OPENSSH_MAGIC) and data[offset : offset + 4] == b"\0\0\0\1"
    )
    return has_one_key and _skip_strings(data, offset + 4, 2) == len(data)


def is_private_key(data: bytes) -> bool:
    return _is_der_key(data) or _is_openssh_key(data)


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check for a non-empty payload and a signature size matching the JSON header's algorithm."""
    try:
        valid_sizes = SIGNATURE_SIZES[json.loads(decode_base64(header))["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return bool(decode_base64(payload)) and len(decode_base64(signature)) in valid_sizes
