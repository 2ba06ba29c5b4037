"""Encoding and parsing of meter feed formats: hour keys, message payloads and alert IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    format_string,
    lit,
    regexp_replace,
    struct,
    substring,
    substring_index,
    when,
)

from tercet.functions.binding import let
from tercet.functions.json_text import json_string, parse_json_object

ID = "[0-9]{1,18}"
EPOCH_SECONDS = "[0-9]{1,10}"
COUNT = "[0-9]{1,9}"
DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
HOUR_KEY = f"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}_(?:[01][0-9]|2[0-3])_{ID}_{ID}"
LINE_FIELDS = (ID, ID, EPOCH_SECONDS, DECIMAL)

# The literal prefix, separator and suffix around a payload's key and load value.
PAYLOAD_TEMPLATE_PARTS = ('{"DT_HR_HH":"', '","VAL":"', '"}')


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Returns false for null."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def two_digits(number: Column) -> Column:
    """Zero-pad a non-negative number to two digits. Unlike ``lpad``, this never truncates."""
    digits = number.cast("string")
    return when(number < 10, concat(lit("0"), digits)).otherwise(digits)


def plain_decimal(number: Column) -> Column:
    """Format a finite double without scientific notation so that it round-trips exactly."""
    shortest = number.cast("string")
    # The smallest double needs 325 decimal places.
    expanded = regexp_replace(format_string("%.330f", number), r"(\.[0-9]+?)0*\z", "$1")
    return when(shortest.contains("E"), expanded).otherwise(shortest)


def hour_key(house_id: Column, household_id: Column, dt: Column, hr: Column) -> Column:
    """Build the ``yyyy-MM-dd_HH_house_household`` key used by messages and partial sums."""
    return concat_ws("_", dt.cast("string"), two_digits(hr), house_id, household_id)


def _parse_date_at(text: Column, position: int) -> Column:
    return substring(text, position, len("yyyy-MM-dd")).try_cast("date")


def is_hour_key(key: Column) -> Column:
    """Check whether the key is well-formed and contains a valid date."""
    return is_full_match(key, HOUR_KEY) & _parse_date_at(key, 1).isNotNull()


def parse_hour_key(key: Column) -> list[Column]:
    """Parse a key passing `is_hour_key` into ``house_id``, ``household_id``, ``dt`` and ``hr``."""
    ids = substring_index(key, "_", -2)
    return [
        substring_index(ids, "_", 1).try_cast("bigint").alias("house_id"),
        substring_index(ids, "_", -1).try_cast("bigint").alias("household_id"),
        _parse_date_at(key, 1).alias("dt"),
        substring(key, 12, 2).try_cast("int").alias("hr"),
    ]


def line_status(line: Column) -> Column:
    """Validate a ``house,household,epoch seconds,load`` line; return ``'ok'`` or the first error."""

    def has_valid_prefix(num_fields: int) -> Column:
        field_patterns = (rf"\s*+{pattern}\s*+" for pattern in LINE_FIELDS[:num_fields])
        return line.rlike(rf"\A{','.join(field_patterns)}(?:,|\z)")

    return (
        when(has_valid_prefix(4), "ok")
        .when(~line.rlike(r"\A(?:[^,]*+,){3}"), "too_few_fields")
        .when(has_valid_prefix(3), "bad_load")
        .when(has_valid_prefix(2), "bad_time")
        .otherwise("bad_id")
    )


def encode_payload(key: Column, load_text: Column) -> Column:
    """Encode one load value as a JSON payload. Keys and decimals never need escaping."""
    prefix, separator, suffix = map(lit, PAYLOAD_TEMPLATE_PARTS)
    return concat(prefix, key, separator, load_text, suffix)


def parse_payload(payload: Column) -> Column:
    """Parse into ``struct<status, key, load_text>``, where status is ``'ok'`` or the first error.

    Valid payloads in the `encode_payload` format, which make up nearly all of a feed, take a fast
    path: they are validated with one regex and split without invoking the JSON parser.
    """

    def build_result(status: Column, key: Column, load_text: Column) -> Column:
        return struct(
            status.alias("status"), key.alias("key"), load_text.alias("load_text")
        )

    def extract_before_quote(quote_number: int) -> Column:
        return substring_index(substring_index(payload, '"', quote_number), '"', -1)

    def validate_record(record: Column) -> Column:
        key = record["DT_HR_HH"]
        load_text = json_string(record["VAL"])
        status = (
            when(record.isNull(), "bad_json")
            .when(~is_hour_key(key), "bad_key")
            .when(~is_full_match(load_text, DECIMAL), "bad_value")
            .otherwise("ok")
        )
        return build_result(status, key, load_text)

    # Only a JSON string can match the key format. VAL uses a variant to distinguish "1" from 1,
    # but variants reject objects with duplicate keys, so fall back to parsing without VAL.
    key_only = parse_json_object(payload, "DT_HR_HH string")
    parsed = coalesce(
        parse_json_object(payload, "DT_HR_HH string, VAL variant"),
        let(
            key_only, lambda record: record.withField("VAL", lit(None).cast("variant"))
        ),
    )
    prefix, separator, suffix = PAYLOAD_TEMPLATE_PARTS
    is_canonical = is_full_match(
        payload, rf"\Q{prefix}\E{HOUR_KEY}\Q{separator}\E{DECIMAL}\Q{suffix}\E"
    )
    return when(
        is_canonical & _parse_date_at(payload, len(prefix) + 1).isNotNull(),
        build_result(lit("ok"), extract_before_quote(4), extract_before_quote(8)),
    ).otherwise(let(parsed, validate_record))


def alert_id(house_id: Column, household_id: Column, dt: Column, hr: Column) -> Column:
    """Build the alert file ID ``house_household_dd-MM-yyyy_hour``, with unpadded IDs and hour."""
    return concat_ws("_", house_id, household_id, date_format(dt, "dd-MM-yyyy"), hr)
