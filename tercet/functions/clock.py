"""UTC calendar arithmetic on integers, independent of the session time zone.

An *epoch minute* or *epoch hour* counts whole minutes or hours since 1970-01-01 00:00 UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    minute,
    pmod,
    second,
    unix_date,
)


def epoch_minute(epoch_seconds: Column) -> Column:
    return floor(epoch_seconds / 60)


def epoch_hour(epoch_seconds: Column) -> Column:
    return floor(epoch_seconds / 3600)


def to_epoch_hour(dt: Column, hr: Column) -> Column:
    return unix_date(dt).cast("bigint") * 24 + hr


def epoch_hour_to_date(hour: Column) -> Column:
    """Return the UTC date of an epoch hour."""
    return date_from_unix_date(floor(hour / 24).cast("int"))


def hour_of_day(hour: Column) -> Column:
    return pmod(hour, 24).cast("int")


def date_and_hour_columns(hour: Column) -> list[Column]:
    """Split an epoch hour into ``dt`` and ``hr`` columns."""
    return [epoch_hour_to_date(hour).alias("dt"), hour_of_day(hour).alias("hr")]


def to_epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a timezone-naive timestamp, interpreted as UTC, to whole epoch seconds."""
    hour = to_epoch_hour(timestamp_ntz.cast("date"), F.hour(timestamp_ntz))
    return hour * 3600 + minute(timestamp_ntz) * 60 + second(timestamp_ntz)
