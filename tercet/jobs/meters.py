"""Smart-meter batch jobs for ingestion, aggregation and alerting."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tercet.execution import run_concurrently, spread
from tercet.operators import alerts, meter_records, meter_series
from tercet.operators.joins import broadcast_if_small
from tercet.operators.meter_hours import (
    HISTORY_KEYS,
    get_latest_hours,
    get_latest_hours_partitioned,
    is_valid_hour,
    filter_valid_hours,
)
from tercet.sources import readers, schemas
from tercet.sources.partitioned_table import (
    PartitionedTable,
    filter_affected_partitions,
)
from tercet.sources.sinks import (
    Topic,
    publish,
    write_csv,
    write_with_quarantine,
    write_table,
)
from tercet.sources.snapshots import Snapshot, SnapshotStore

HOURLY_FILE_SCHEMA = "hh1 string, hh2 string, dt string, hr string, avg_load double"


def ingest_lines(
    spark: SparkSession, lines: str, output: str, raw: bool = False
) -> DataFrame:
    """Parse meter files into typed readings and quarantined lines under ``output/readings``."""
    parsed_df = meter_records.parse_lines(
        spread(readers.read_meter_lines(spark, lines, raw))
    )
    return write_with_quarantine(parsed_df, f"{output}/readings", "line_text")


def publish_lines(
    spark: SparkSession,
    lines: str,
    output: str,
    topic: Topic | None = None,
    raw: bool = False,
) -> DataFrame:
    """Publish meter files as messages, zero-filling gaps in the per-minute readings.

    Messages go to ``topic``, or to ``output/messages`` if none is given. Invalid lines are
    quarantined as in `ingest_lines`, and ``output/runs`` records the outcome of each valid line.
    """
    accepted_df = ingest_lines(spark, lines, output, raw).filter("verdict = 'accepted'")
    runs_df = write_table(
        meter_records.compute_message_runs(accepted_df), f"{output}/runs"
    )
    messages = meter_records.expand_message_runs(runs_df)
    publish(messages, topic or f"{output}/messages")
    return messages


def publish_readings(
    spark: SparkSession, readings: str, output: str, topic: Topic | None = None
) -> DataFrame:
    """Replay stored readings as messages to ``topic``, or to ``output/messages`` by default."""
    readings_df = spread(readers.read_meter_readings(spark, readings), "reading_no")
    messages = meter_records.readings_to_messages(readings_df)
    publish(messages, topic or f"{output}/messages")
    return messages


def ingest_messages(spark: SparkSession, messages: str, output: str) -> DataFrame:
    """Decode archived messages into a typed table and quarantined rows under ``output/loads``."""
    decoded_df = meter_records.decode_messages(
        spread(readers.read_meter_messages(spark, messages))
    )
    return write_with_quarantine(
        decoded_df.drop("dt_hr_hh"), f"{output}/loads", "payload"
    )


def merge_partial_sums(
    spark: SparkSession, partials: str, output: str, raw: bool = False
) -> DataFrame:
    """Merge partial sums into hourly means and write them as sorted CSV to ``output/hourly``.

    Invalid rows go to ``output/invalid``.
    """
    df = readers.read_meter_partials(spark, partials, raw)
    hourly_df = meter_records.format_hourly_rows(meter_records.merge_partials(df))
    run_concurrently(
        spark,
        lambda: write_csv(hourly_df, f"{output}/hourly", header=False),
        lambda: write_table(
            df.filter(~meter_records.is_valid_partial()), f"{output}/invalid"
        ),
    )
    return spark.read.schema(HOURLY_FILE_SCHEMA).csv(f"{output}/hourly")


def alerts_from_readings(spark: SparkSession, readings: str, output: str) -> DataFrame:
    """Gap-fill minute readings, compute hourly means and generate own-history and peer alerts.

    Writes the tables ``unusable``, ``hourly`` and ``alerts`` and the ``id,alert`` CSV directories
    ``own_alerts`` and ``peer_alerts``.
    """
    df = readers.read_meter_readings(spark, readings)
    hourly_df, _ = run_concurrently(
        spark,
        lambda: write_table(meter_series.compute_hourly_means(df), f"{output}/hourly"),
        lambda: write_table(
            df.filter(~meter_series.is_valid_reading()), f"{output}/unusable"
        ),
    )
    loads_df = hourly_df.select(
        *meter_series.HOUSEHOLD_HOUR, col("avg_load").alias("load_value")
    )
    flagged_df = alerts.with_running_peers(
        alerts.own_alerts(loads_df), alerts.peer_groups(loads_df)
    ).select(
        *meter_series.HOUSEHOLD_HOUR,
        col("load_value").alias("avg_load"),
        "own_alert",
        alerts.outlier_flag("peers").alias("peer_alert"),
    )
    alerts_df = write_table(flagged_df, f"{output}/alerts")
    own_df, peer_df = (
        alerts.format_alert_rows(alerts_df, flag)
        for flag in ("own_alert", "peer_alert")
    )
    run_concurrently(
        spark,
        lambda: write_csv(own_df, f"{output}/own_alerts", header=True),
        lambda: write_csv(peer_df, f"{output}/peer_alerts", header=True),
    )
    return alerts_df


def upsert_hours(
    spark: SparkSession,
    deliveries: str,
    output: str,
    first: int | None = None,
    last: int | None = None,
    raw: bool = False,
) -> DataFrame:
    """Upsert deliveries into the hourly table, keeping the highest ``row_no`` per key.

    Processes deliveries ``first`` through ``last``, or all by default. Only affected date
    partitions are rewritten, and the upsert is idempotent and order-independent. The table is
    ``output/hours/table``; invalid rows go to ``output/ignored``. A missing ``row_no``, as in
    `merge_partial_sums` output, defaults to the file modification time in microseconds.
    """
    version = expr("coalesce(row_no, unix_micros(_metadata.file_modification_time))")
    df = readers.read_meter_hours(spark, deliveries, raw).withColumn("row_no", version)
    if first is not None:
        df = df.filter(col("delivery") >= first)
    if last is not None:
        df = df.filter(col("delivery") <= last)
    table = PartitionedTable(spark, f"{output}/hours", schemas.METER_HOURS, ["dt"])
    updates_df = filter_valid_hours(df)

    def merge_updates(target_df: DataFrame) -> DataFrame:
        return get_latest_hours(
            filter_affected_partitions(target_df, updates_df, col("dt")).unionByName(
                updates_df
            )
        )

    def quarantine_invalid_rows() -> None:
        writer = df.filter(~is_valid_hour()).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(f"{output}/ignored", mode="overwrite", partitionBy="delivery")

    run_concurrently(
        spark, lambda: table.revise(merge_updates), quarantine_invalid_rows
    )
    return table.read()


def judge_day(
    spark: SparkSession, deliveries: str, output: str, day: datetime.date | None = None
) -> DataFrame:
    """Compute one day's alerts from the stored history summaries, then update the summaries.

    Intended to run nightly. ``day`` defaults to the latest date. The first run summarises all
    earlier dates. Later runs incrementally add dates not yet covered by ``output/summaries`` and
    rebuild only the histories with late or corrected hours in a newer delivery. The day's
    ``id,alert`` file is written to ``output/alerts/dt=DAY``. Reruns are idempotent unless there
    are new deliveries, and days before the last processed day are skipped.
    """
    hours_df = filter_valid_hours(readers.read_meter_hours(spark, deliveries))
    store = SnapshotStore(spark, f"{output}/summaries", alerts.HISTORY_SUMMARIES_SCHEMA)
    max_date, max_delivery = hours_df.agg(F.max("dt"), F.max("delivery")).first()
    day, snapshot = day or max_date, store.latest()
    if day is None or snapshot.notes.get("through", "") > day.isoformat():
        return snapshot.rows
    for end_date in (
        [day] if snapshot.notes else [day - datetime.timedelta(days=1), day]
    ):
        updated_df = _refresh_summaries(
            snapshot, hours_df.filter(col("dt") <= end_date), end_date
        )
        store.save(
            snapshot.step + 1,
            updated_df,
            through=end_date.isoformat(),
            delivery=max_delivery,
        )
        snapshot = store.latest()
    alerts_df = snapshot.rows.filter("alert IS NOT NULL").withColumnRenamed(
        "last_dt", "dt"
    )
    write_csv(
        alerts.format_alert_rows(alerts_df, "alert"),
        f"{output}/alerts/dt={day}",
        header=True,
    )
    return snapshot.rows


def _refresh_summaries(
    snapshot: Snapshot, hours_df: DataFrame, day: datetime.date
) -> DataFrame:
    """Incrementally summarise ``hours_df``, reusing stored summaries that are still valid."""
    summaries_df, pending_df = snapshot.rows, hours_df
    if snapshot.notes:
        is_covered = col("dt") <= datetime.date.fromisoformat(snapshot.notes["through"])
        was_merged = (col("delivery") <= lit(snapshot.notes["delivery"])).eqNullSafe(
            True
        )
        stale_keys_df = (
            hours_df.filter(is_covered & ~was_merged).select(*HISTORY_KEYS).distinct()
        )
        pending_df = hours_df.filter(~is_covered)
        if not stale_keys_df.isEmpty():
            stale_keys_df = broadcast_if_small(stale_keys_df)
            summaries_df = summaries_df.join(
                stale_keys_df, list(HISTORY_KEYS), "left_anti"
            )
            reprocess_df = hours_df.filter(is_covered).join(
                stale_keys_df, list(HISTORY_KEYS), "left_semi"
            )
            pending_df = pending_df.unionByName(reprocess_df)
    return alerts.update_history_summaries(
        summaries_df, get_latest_hours_partitioned(pending_df, HISTORY_KEYS), day
    )
