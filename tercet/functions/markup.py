"""HTML text extraction using regular expressions, so that processing stays in the JVM."""

import json
from collections import defaultdict
from functools import cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
)

from tercet.functions.binding import let

# Possessive quantifiers prevent backtracking and keep stack usage independent of page size.
# Unclosed markup matches to the end of the page.
REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+>?+"""
COMMENT = r"!--(?:[^-]++|-(?!->))*+(?:-->)?+"
SCRIPT_OR_STYLE = rf"(?i:(script|style)(?=[\s/>]){REST_OF_TAG}(?:[^<]++|<(?!/\1[\s/>]))*+){REST_OF_TAG}"
TAG = rf"[A-Za-z/!?]{REST_OF_TAG}"
MARKUP = f"<(?:{COMMENT}|{SCRIPT_OR_STYLE}|{TAG})"

ENTITY_AT_START = r"\A(#[0-9]++|#[xX][0-9a-fA-F]++|[A-Za-z][A-Za-z0-9]*+);"
REPLACEMENT_CHARACTER = "�"


def normalise_line_breaks(text: Column) -> Column:
    return regexp_replace(text, r"\r\n?", "\n")


def html_to_text(html: Column) -> Column:
    """Extract plain text from HTML. Null input returns an empty string.

    Comments, scripts, styles and tags are removed without inserting a separator. Character
    entities are then decoded once, and consecutive ASCII whitespace is collapsed to one space.
    """
    text = decode_entities(regexp_replace(coalesce(html, lit("")), MARKUP, ""))
    return trim(regexp_replace(text, r"[\t-\r]\s*+| \s++", " "))


def decode_entities(text: Column) -> Column:
    """Decode named, decimal and hex entities ending in ``;``. Unknown names are left unchanged."""

    def decode_segment(segment: Column) -> Column:
        return let(
            regexp_extract(segment, ENTITY_AT_START, 1),
            lambda entity: coalesce(
                concat(_decode_entity(entity), substr(segment, length(entity) + 2)),
                concat(lit("&"), segment),
            ),
        )

    segments = transform(
        split(text, "&"),
        lambda segment, index: when(index == 0, segment).otherwise(
            decode_segment(segment)
        ),
    )
    return array_join(segments, "")


@cache
def _named_entities_json() -> str:
    """Return named entities as JSON, grouped by first letter since Spark map lookups are linear."""
    by_initial = defaultdict(dict)
    for name, characters in html5.items():
        if name.endswith(";"):
            by_initial[name[0]][name[:-1]] = characters
    return json.dumps(by_initial)


def _decode_entity(entity: Column) -> Column:
    """Decode the entity between ``&`` and ``;``, or return null if it is unknown."""
    entity_map = from_json(
        lit(_named_entities_json()), "map<string, map<string, string>>"
    )
    # Truncation is safe: eight significant digits exceed the Unicode range in both bases.
    digits = regexp_extract(entity, r"\A#[xX]?0*(.{1,8})", 1)
    code = when(entity.rlike(r"\A#[xX]"), conv(digits, 16, 10)).otherwise(digits)
    return when(
        entity.startswith("#"), let(code.cast("bigint"), _decode_code_point)
    ).otherwise(
        try_element_at(try_element_at(entity_map, substring(entity, 1, 1)), entity)
    )


def _decode_code_point(code: Column) -> Column:
    """Decode a numeric entity, treating codes 128 to 159 as Windows-1252 as browsers do."""
    cp1252_chars = "".join(
        bytes([b]).decode("cp1252", "ignore") or chr(b) for b in range(128, 160)
    )
    utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0")))
    return (
        when(
            ~code.between(1, 0x10FFFF) | code.between(0xD800, 0xDFFF),
            REPLACEMENT_CHARACTER,
        )
        .when(
            code.between(128, 159),
            substr(lit(cp1252_chars), code.cast("int") - 127, lit(1)),
        )
        .otherwise(decode(utf32, "UTF-32"))
    )
