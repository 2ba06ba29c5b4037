"""Streaming alerts on hourly loads, with each load evaluated once, on arrival.

The state is a table with one row per history: its latest record and three moments that summarize
all its loads. Each batch updates these histories with window functions. Unlike a stateful Python
function per key, this runs in the JVM and can split a hot key, such as one hour of all households,
across many tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, max_by, struct, when

from tercet.functions.moments import MOMENTS_TYPE
from tercet.operators import alerts
from tercet.operators.meter_hours import HISTORY_KEYS, PEER_KEYS, filter_valid_hours
from tercet.operators.meter_series import HOUSEHOLD_KEYS, HOUSEHOLD_HOUR
from tercet.operators.ordered import OrderedGroups
from tercet.sources import schemas
from tercet.sources.readers import read_table_or_empty
from tercet.sources.sinks import write_csv, write_table
from tercet.streaming.feeds import Feed, batch_path, build_foreach_batch_writer
from tercet.streaming.keyed_state import BatchState, read_latest_state

INPUT_COLUMNS = (*HOUSEHOLD_HOUR, "load_value", "row_no", "delivery")
STATE_SCHEMA = f"{schemas.METER_HOURS}, moments {MOMENTS_TYPE}"
ALERTS_SCHEMA = f"{schemas.METER_HOURS}, n bigint, alert int"


@dataclass(frozen=True)
class AlertScope:
    """Groups loads into histories by ``keys``, with each delivery's rows sorted by ``order``.

    The state table is bucketed by the ``stored_by`` columns.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    stored_by: tuple[str, ...]


OWN_HISTORY_SCOPE = AlertScope(HISTORY_KEYS, ("dt",), HOUSEHOLD_KEYS)
PEER_SCOPE = AlertScope(PEER_KEYS, HOUSEHOLD_KEYS, PEER_KEYS)


def own_history_alerts(
    feed: Feed, output: str, forget_after: int | None = None
) -> DataFrame:
    """Flag outliers against the household's history for that hour and write the alert file.

    If ``forget_after`` is set, a history expires once idle for more than that many deliveries.
    """
    return _export_alerts(
        evaluate_alerts_on_arrival(feed, output, OWN_HISTORY_SCOPE, forget_after),
        output,
        OWN_HISTORY_SCOPE,
    )


def peer_alerts(feed: Feed, output: str) -> DataFrame:
    """Flag outliers against the households seen so far in that hour and write the alert file."""
    return _export_alerts(
        evaluate_alerts_on_arrival(feed, output, PEER_SCOPE), output, PEER_SCOPE
    )


def _export_alerts(alerts_df: DataFrame, output: str, scope: AlertScope) -> DataFrame:
    csv_df = alerts.format_alert_rows(
        alerts_df, "alert", [*scope.keys, *scope.order, "row_no"]
    )
    write_csv(csv_df, f"{output}/alert_file", header=True)
    return alerts_df


def evaluate_alerts_on_arrival(
    feed: Feed, output: str, scope: AlertScope, forget_after: int | None = None
) -> DataFrame:
    """Append every valid row with its ``alert`` flag and history size ``n`` to ``output/alerts``.

    Duplicate and corrected hours count as new events, and late rows never change earlier alerts.
    A missing delivery number defaults to the batch ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.fillna({"delivery": batch_id, "row_no": 0})
        max_delivery = (
            None
            if forget_after is None
            else incoming_df.agg(F.max("delivery")).first()[0]
        )
        state = BatchState(
            incoming_df,
            batch_id,
            f"{output}/state",
            STATE_SCHEMA,
            scope.stored_by,
            max_delivery,
        )
        scored_df = _compute_running_moments(
            state.rows, incoming_df, scope, forget_after
        )
        scored_df = scored_df.select(
            "*", "moments.n", alerts.outlier_flag("moments").alias("alert")
        )
        scored_df = write_table(scored_df, batch_path(f"{output}/alerts", batch_id))
        combined_df = _union_state_and_batch(state.rows, scored_df.drop("n", "alert"))
        if state.clock is not None and forget_after is not None:
            combined_df = combined_df.filter(
                col("delivery") >= state.clock - forget_after
            )
        latest_record = max_by(
            struct(*INPUT_COLUMNS, "moments"), struct(*_arrival_order(scope))
        )
        state.save(
            combined_df.groupBy(*scope.keys)
            .agg(latest_record.alias("last"))
            .select("last.*")
        )

    feed.run(
        build_foreach_batch_writer(filter_valid_hours(feed.rows), process_batch, output)
    )
    return read_table_or_empty(feed.spark, f"{output}/alerts", ALERTS_SCHEMA)


def read_state(spark: SparkSession, output: str) -> DataFrame:
    """Read the stream's state under ``output``: each history's latest record and ``moments``."""
    return read_latest_state(spark, f"{output}/state", STATE_SCHEMA)


def _arrival_order(scope: AlertScope) -> list[str]:
    return ["is_new", "delivery", *scope.order, "row_no"]


def _union_state_and_batch(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    existing_df = state_df.selectExpr("*", "false is_new")
    new_df = batch_df.selectExpr("*", "true is_new")
    return existing_df.unionByName(new_df, allowMissingColumns=True)


def _compute_running_moments(
    state_df: DataFrame,
    batch_df: DataFrame,
    scope: AlertScope,
    forget_after: int | None,
) -> DataFrame:
    """Return the batch's rows, each with the running ``moments`` of its history."""
    new_df = batch_df.selectExpr("*", "true is_new")
    groups = OrderedGroups.of(new_df, scope.keys, _arrival_order(scope))
    df = _union_state_and_batch(state_df, batch_df)
    if forget_after is not None:
        delivery = col("delivery")
        df = groups.with_running_max(df, "heard", delivery, include_own=False)
        reset_delivery = when(
            delivery.cast("bigint") - col("heard") > forget_after, delivery
        )
        df = groups.with_running_max(df, "restarted", reset_delivery, include_own=True)
        df = df.withColumn("era", concat_ws("", "restarted"))
        groups = groups.subdivided("era")
    new_load = when(col("is_new"), col("load_value"))
    df = groups.with_running_moments(df, "so_far", new_load, seed=col("moments"))
    return df.filter("is_new").selectExpr(*INPUT_COLUMNS, "so_far AS moments")
