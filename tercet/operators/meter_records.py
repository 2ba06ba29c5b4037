"""Parsing and serialisation of meter data: file lines, topic messages and partial sums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, expr, lit, split, when

from tercet.execution import with_column_evaluated_once
from tercet.functions import meter_codec as codec
from tercet.functions.clock import epoch_hour_to_date, epoch_hour, hour_of_day
from tercet.operators.meter_series import (
    HOUSEHOLD_KEYS,
    HOUSEHOLD_HOUR,
    is_valid_reading,
)
from tercet.operators.ordered import OrderedGroups
from tercet.operators.ranges import explode_range

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
DEFAULT_LOAD = "0.0"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``house,household,epoch seconds,load`` lines, skipping each file's header.

    Adds ``status``, which is ``'ok'`` or the first validation error. Valid lines also get the
    four numeric fields and the original load string (``load_text``).
    """
    text = col("line_text")
    validated = with_column_evaluated_once(
        lines.filter("line_no != 1"), "status", codec.line_status(text)
    )
    valid_fields = when(
        col("status") == "ok", split(text, ",", len(codec.LINE_FIELDS) + 1)
    )
    return validated.withColumn("fields", valid_fields).select(
        *validated.columns,
        expr("bigint(fields[0]) AS house_id"),
        expr("bigint(fields[1]) AS household_id"),
        expr("bigint(fields[2]) AS epoch_seconds"),
        expr("double(fields[3]) AS load_value"),
        btrim(expr("fields[3]"), lit(ASCII_WHITE_SPACE)).alias("load_text"),
    )


def _hour_key_at(epoch_seconds: Column) -> Column:
    hour = epoch_hour(epoch_seconds)
    return codec.hour_key(
        *map(col, HOUSEHOLD_KEYS), epoch_hour_to_date(hour), hour_of_day(hour)
    )


def compute_message_runs(lines: DataFrame) -> DataFrame:
    """Compute the ``start`` and ``length`` of the run of messages for each valid parsed line.

    A line is expected one minute after the previous line in the file if both belong to the same
    household. A line with any other timestamp is marked ``replaced``: its reading is dropped and
    it emits one zero load per minute of difference (rounded up), starting at the expected time.
    """
    lines = lines.select(
        "file_name", "line_no", *HOUSEHOLD_KEYS, "epoch_seconds", "load_text"
    )
    file_groups = OrderedGroups.of(lines, ["file_name"], ["line_no"])
    same_household = (
        "previous.house_id = house_id AND previous.household_id = household_id"
    )
    return file_groups.with_previous(
        lines, "previous", [*HOUSEHOLD_KEYS, "epoch_seconds"]
    ).selectExpr(
        *lines.columns,
        f"if({same_household}, previous.epoch_seconds + 60, epoch_seconds) AS start",
        "start != epoch_seconds AS replaced",
        "greatest(ceil(abs(epoch_seconds - start) / 60), 1) AS length",
    )


def expand_message_runs(runs: DataFrame) -> DataFrame:
    """Expand materialized `compute_message_runs` output into payloads, indexed by ``step`` per line."""
    unchanged = runs.filter("NOT replaced").withColumn("step", lit(0))
    replaced = runs.filter("replaced").withColumn("load_text", lit(DEFAULT_LOAD))
    zero_filled = explode_range(
        replaced, "step", lit(0), expr("int(length - 1)"), scatter=True
    )
    payload = codec.encode_payload(
        _hour_key_at(expr("start + step * 60L")), col("load_text")
    )
    return unchanged.unionByName(zero_filled).select(
        "file_name", "line_no", "step", payload.alias("payload")
    )


def summarise_publishing_losses(runs: DataFrame) -> DataFrame:
    """Summarise dropped readings and emitted zeros per household from `compute_message_runs` output."""
    return runs.groupBy(*HOUSEHOLD_KEYS).agg(
        expr("count(*) AS n_lines"),
        expr("count_if(replaced) AS n_replaced"),
        expr("sum(if(replaced, length, 0)) AS n_zeros"),
        expr("avg(double(load_text)) AS avg_read"),
        expr("sum(if(replaced, 0, double(load_text))) / sum(length) AS avg_published"),
    )


def readings_to_messages(readings: DataFrame) -> DataFrame:
    """Encode each valid reading as a message with ``reading_no``, key ``dt_hr_hh`` and ``payload``."""
    keyed = readings.filter(is_valid_reading()).withColumn(
        "dt_hr_hh", _hour_key_at(col("epoch_seconds"))
    )
    payload = codec.encode_payload(
        col("dt_hr_hh"), codec.plain_decimal(col("load_value"))
    )
    return keyed.select("reading_no", "dt_hr_hh", payload.alias("payload"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the ``payload`` of a batch or stream of messages.

    Adds ``status``, which is ``'ok'`` or the first validation error. Valid messages also get the
    household-hour, the load and the original message key (``dt_hr_hh``).
    """
    parsed = with_column_evaluated_once(
        messages, "sent", codec.parse_payload(col("payload"))
    )
    decoded = parsed.selectExpr(
        *messages.columns,
        "sent.status",
        "if(sent.status = 'ok', double(sent.load_text), NULL) AS load_value",
        "if(sent.status = 'ok', sent.key, NULL) AS dt_hr_hh",
    )
    key_cols = codec.parse_hour_key(col("dt_hr_hh"))
    return decoded.select(
        *messages.columns, "status", *key_cols, "load_value", "dt_hr_hh"
    )


def is_valid_partial() -> Column:
    """Check that a ``key,sum,count`` row has a valid key, a decimal sum and a positive count."""
    count = col("load_count")
    return (
        codec.is_hour_key(col("dt_hr_hh"))
        & codec.is_full_match(col("load_sum"), codec.DECIMAL)
        & codec.is_full_match(count, codec.COUNT)
        & (count.try_cast("bigint") > 0)
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge valid partial sums into the mean load (``avg_load``) per household-hour."""
    return (
        partials.filter(is_valid_partial())
        .groupBy(*codec.parse_hour_key(col("dt_hr_hh")))
        .agg(expr("sum(double(load_sum)) / sum(bigint(load_count)) AS avg_load"))
    )


def format_hourly_rows(hours: DataFrame) -> DataFrame:
    """Sort and format hourly means for the hourly CSV output."""
    return hours.orderBy(*HOUSEHOLD_HOUR).select(
        codec.two_digits(col("house_id")).alias("hh1"),
        codec.two_digits(col("household_id")).alias("hh2"),
        col("dt").cast("string"),
        codec.two_digits(col("hr")).alias("hr"),
        "avg_load",
    )
