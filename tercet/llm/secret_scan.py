"""Detect and redact credentials in text.

Three types are detected by regex: assignments to a sensitive name, cloud access key ids, and long
hex strings. Three more are reported only after a base64 or hex candidate has been decoded and its
structure validated: private keys, signed tokens, and encoded text that itself contains a secret.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce

from tercet.llm.batches import batch_udf, sanitised_text
from tercet.llm.key_formats import decode_base64, is_private_key, is_signed_token

HEURISTIC_SECRET_TYPES = ("assign", "access", "hex")
VALIDATED_SECRET_TYPES = ("private_key", "signed_token", "encoded")
REDACTED = "[REDACTED]"

MIN_VALUE_CHARS = 12
SECRET_NAMES = "password|passwd|secret|token|api_?key"
ASSIGNMENT = re.compile(
    rf"""({SECRET_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
LOWER_HEX = re.compile(r"[0-9a-f]{16,}")

# Candidates for decoding.
PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----([^-]*(?:-[^-]+)*)-----END \1-----"
)
PEM_LINE_BREAK = re.compile(r"[\r\n]|\\[rn]")
JWT_CANDIDATE = re.compile(
    r"(?<![\w-])(?=([\w-]{16,})\.([\w-]+)\.([\w-]{40,}))", re.ASCII
)
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
HEX_RUN = re.compile(r"[0-9A-Fa-f]{36,}")
# Every finding contains a match for this pattern, so Arrow can prefilter a whole batch at once.
PREFILTER_PATTERN = (
    rf"(?i:{SECRET_NAMES})|AKIA|-----BEGIN|[0-9a-f]{{16}}|[A-Za-z0-9+/_-]{{24}}"
)


class Span(NamedTuple):
    """A finding from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def _find_keyword_secrets(text: str) -> Iterator[Span]:
    for match in ASSIGNMENT.finditer(text):
        if len(match[2]) >= MIN_VALUE_CHARS:
            yield Span("assign", *match.span())
    for match in ACCESS_KEY.finditer(text):
        yield Span("access", *match.span())


def _is_pem_key(label: str, body: str) -> bool:
    """Return whether a PEM block contains a private key.

    Legacy encrypted keys can only be checked by their headers and cipher block alignment.
    """
    lines = [line for line in PEM_LINE_BREAK.split(body) if ":" not in line]
    data = decode_base64("".join("".join(lines).split()))
    if label.endswith("PRIVATE KEY") and "DEK-Info:" in body:
        return len(data) >= 32 and len(data) % 8 == 0
    return is_private_key(data)


def _classify_decoded_secret(data: bytes) -> str | None:
    if is_private_key(data):
        return "private_key"
    text = data.decode("latin-1")
    return (
        "encoded"
        if any(_find_keyword_secrets(text)) or any(_find_validated_secrets(text))
        else None
    )


def _find_validated_secrets(text: str) -> Iterator[Span]:
    key_spans = {
        match.span()
        for match in PEM_BLOCK.finditer(text)
        if _is_pem_key(*match.groups())
    }
    yield from (Span("private_key", *span) for span in key_spans)
    # Mask validated PEM blocks so that their bodies are not matched again below.
    text = PEM_BLOCK.sub(
        lambda pem: " " * len(pem[0]) if pem.span() in key_spans else pem[0], text
    )
    for match in JWT_CANDIDATE.finditer(text):
        if is_signed_token(*match.groups()):
            yield Span("signed_token", match.start(1), match.end(3))
    for match in BASE64_RUN.finditer(text):
        if kind := _classify_decoded_secret(decode_base64(match[0])):
            yield Span(kind, *match.span())
    for match in HEX_RUN.finditer(text):
        if len(match[0]) % 2 == 0 and (
            kind := _classify_decoded_secret(bytes.fromhex(match[0]))
        ):
            yield Span(kind, *match.span())


def find_secrets(text: str) -> list[Span]:
    """Return all findings sorted by start, then kind. Findings of different kinds may overlap."""
    hex_spans = (Span("hex", *match.span()) for match in LOWER_HEX.finditer(text))
    spans = {*_find_keyword_secrets(text), *hex_spans, *_find_validated_secrets(text)}
    kinds = HEURISTIC_SECRET_TYPES + VALIDATED_SECRET_TYPES
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def redact(text: str) -> str | None:
    """Replace findings with `REDACTED`, merging overlaps. Return None if there are no findings."""
    parts, end = [], 0
    for span in find_secrets(text):
        if span.start >= end:
            parts += [text[end : span.start], REDACTED]
        end = max(end, span.end)
    return "".join([*parts, text[end:]]) if parts else None


def _apply_to_candidates(
    docs: DataFrame,
    func: Callable[[str], object],
    arrow_type: pa.DataType,
    return_type: str,
) -> Column:
    """Apply ``func`` to texts that match `PREFILTER_PATTERN`, returning null for the rest."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, None
        ).to_pylist()
        return pa.array([text and func(text) for text in candidates], arrow_type)

    return batch_udf(docs.sparkSession, scan_batch, return_type)(sanitised_text())


def scan_secrets(docs: DataFrame, output_col: str = "secrets") -> DataFrame:
    """Add or replace ``output_col`` with the array of `Span` findings in each full ``text``.

    Preserves all rows and needs no shuffle. Null, empty and clean texts get an empty array.
    """
    arrow_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    return_type = "array<struct<kind string, start bigint, end bigint>>"
    findings = _apply_to_candidates(docs, find_secrets, arrow_type, return_type)
    return docs.withColumn(output_col, coalesce(findings, array().cast(return_type)))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows. Clean and null texts are unchanged."""
    redacted = _apply_to_candidates(docs, redact, pa.string(), "string")
    return docs.withColumn("text", coalesce(redacted, "text"))
