"""Outlier alerts for hourly loads that deviate from a household's own history or from its peers.

``hours`` has one row per household-hour with its ``load_value``; ``deliveries`` has all versions.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tercet.functions.clock import epoch_hour_to_date, hour_of_day
from tercet.functions.meter_codec import alert_id
from tercet.functions.moments import MOMENTS_TYPE, alert_flag, merge_moments
from tercet.operators.joins import skew_aware_left_join
from tercet.operators.meter_hours import (
    HISTORY_KEYS,
    PEER_KEYS,
    get_latest_hours,
    get_latest_hours_partitioned,
    row_epoch_hour,
    aggregate_load_moments,
    filter_valid_hours,
)
from tercet.operators.meter_series import HOUSEHOLD_KEYS, HOUSEHOLD_HOUR
from tercet.operators.ordered import OrderedGroups

HISTORY_SUMMARIES_SCHEMA = f"house_id bigint, household_id bigint, hr int, moments {MOMENTS_TYPE}, last_dt date, alert int"
PEER_SUMMARY_BYTES = 64


def outlier_flag(moments_col: str) -> Column:
    """Return a flag that is 1 if the load is an outlier above or below the mean in ``moments_col``."""
    return alert_flag(col("load_value"), col(moments_col), two_sided=True)


def high_outlier_flag(moments_col: str) -> Column:
    """Return a flag that is 1 if the load is an outlier above the mean in ``moments_col``."""
    return alert_flag(col("load_value"), col(moments_col), two_sided=False)


def alert_id_column() -> Column:
    return alert_id(*map(col, HOUSEHOLD_HOUR)).alias("id")


def format_alert_rows(
    flagged: DataFrame, flag_col: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Format rows as ``id,alert`` records for an alert file."""
    ordered = flagged.orderBy(*order_by) if order_by else flagged
    return ordered.select(alert_id_column(), col(flag_col).alias("alert"))


def with_own_history(hours: DataFrame) -> DataFrame:
    """Add ``history``: running load moments per household and hour of day, ordered by date.

    Each window partition has one row per date, so no household can produce a large partition.
    """
    history_groups = OrderedGroups(HISTORY_KEYS, ("dt",))
    return history_groups.with_running_moments(hours, "history", col("load_value"))


def peer_groups(hours: DataFrame) -> OrderedGroups:
    """Group rows by date and hour, ordered by household key. Large groups are split into blocks."""
    return OrderedGroups.of(hours, PEER_KEYS, HOUSEHOLD_KEYS)


def with_running_peers(hours: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Add ``peers``: running load moments within `peer_groups`, up to the current row."""
    return groups.with_running_moments(hours, "peers", col("load_value"))


def with_all_peers(df: DataFrame, hours: DataFrame, like: DataFrame) -> DataFrame:
    """Add ``peers`` to ``df``: load moments over all households in ``hours`` for the same hour.

    ``like`` must cover at least the same dates and be cheap to scan. Its date range gives an upper
    bound on the size of the statistics, which determines whether they are broadcast.
    """
    n_days = like.selectExpr("datediff(max(dt), min(dt)) + 1").first()[0] or 0
    peer_stats = aggregate_load_moments(hours, PEER_KEYS).withColumnRenamed(
        "moments", "peers"
    )
    return skew_aware_left_join(
        df,
        peer_stats,
        PEER_KEYS,
        HOUSEHOLD_KEYS,
        n_days * 24 * PEER_SUMMARY_BYTES,
        like,
    )


def own_alerts(hours: DataFrame) -> DataFrame:
    """Add ``own_alert``, a two-sided outlier flag based on the household's own history."""
    return (
        with_own_history(hours)
        .withColumn("own_alert", outlier_flag("history"))
        .drop("history")
    )


def house_daily_summary(deliveries: DataFrame) -> DataFrame:
    """Count own-history alerts, high-load peer alerts and their overlap per house and day."""
    hours = get_latest_hours_partitioned(deliveries, HISTORY_KEYS)
    hours_with_peers = with_all_peers(own_alerts(hours), hours, like=deliveries)
    flagged = hours_with_peers.withColumn("peer_alert", high_outlier_flag("peers"))
    return flagged.groupBy("house_id", "dt").agg(
        expr("count(DISTINCT household_id) AS n_households"),
        expr("count(*) AS n_hours"),
        expr("sum(own_alert) AS n_own"),
        expr("sum(peer_alert) AS n_peer"),
        expr("sum(own_alert * peer_alert) AS n_both"),
    )


def top_households(hours: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's ``top_n`` households by own-history alert count, with lower ids first on ties.

    Spark also applies the ``row_number`` limit before the shuffle, so each task emits only its
    local top rows for each day.
    """
    daily_counts = (
        own_alerts(hours)
        .groupBy("dt", *HOUSEHOLD_KEYS)
        .agg(F.sum("own_alert").alias("n_alerts"), count("*").alias("n_hours"))
        .filter("n_alerts > 0")
    )
    rank = row_number().over(
        Window.partitionBy("dt").orderBy(desc("n_alerts"), *HOUSEHOLD_KEYS)
    )
    ranked = daily_counts.select(
        "dt", rank.alias("place"), *HOUSEHOLD_KEYS, "n_alerts", "n_hours"
    )
    return ranked.filter(col("place") <= top_n)


def find_alert_episodes(deliveries: DataFrame) -> DataFrame:
    """Return one row per run of consecutive hours in which a household has own-history alerts."""
    households = OrderedGroups.of(deliveries, HOUSEHOLD_KEYS, ["dt", "hr"])
    alert_hours = own_alerts(get_latest_hours(households.together(deliveries))).filter(
        "own_alert = 1"
    )
    return (
        households.with_position(alert_hours, "position")
        .withColumns(
            {"hour": row_epoch_hour(), "episode": row_epoch_hour() - col("position")}
        )
        .groupBy(*HOUSEHOLD_KEYS, "episode")
        .agg(
            epoch_hour_to_date(F.min("hour")).alias("start_dt"),
            hour_of_day(F.min("hour")).alias("start_hr"),
            count("*").alias("n_hours"),
            F.min("load_value").alias("min_load"),
            F.max("load_value").alias("max_load"),
        )
        .drop("episode")
    )


def find_revised_alerts(deliveries: DataFrame) -> DataFrame:
    """Find household-hours whose initial own-history alert differs from the one after all corrections."""
    valid_hours = filter_valid_hours(deliveries)
    arrival_groups = OrderedGroups.of(
        valid_hours, HISTORY_KEYS, ["delivery", "dt", "row_no"]
    )
    corrected = (
        arrival_groups.with_running_moments(
            valid_hours, "on_arrival", col("load_value")
        )
        .groupBy(*HISTORY_KEYS, "dt")
        .agg(
            min_by(outlier_flag("on_arrival"), struct("delivery", "row_no")).alias(
                "issued"
            ),
            max_by("load_value", "row_no").alias("load_value"),
        )
    )
    return (
        own_alerts(corrected)
        .select(*HOUSEHOLD_HOUR, "issued", col("own_alert").alias("revised"))
        .filter("issued != revised")
    )


def update_history_summaries(
    summaries: DataFrame, hours: DataFrame, day: datetime.date
) -> DataFrame:
    """Merge newer hours up to ``day`` into the summaries (see `HISTORY_SUMMARIES_SCHEMA`).

    ``alert`` is the outlier flag for the load on ``day``.
    """
    latest_aggs = F.max("dt").alias("dt"), max_by("load_value", "dt").alias(
        "load_value"
    )
    updates = aggregate_load_moments(
        hours, HISTORY_KEYS, *latest_aggs
    ).withColumnRenamed("moments", "added")
    merged = summaries.join(updates, list(HISTORY_KEYS), "full").withColumn(
        "moments", merge_moments(col("moments"), col("added"))
    )
    return merged.select(
        *HISTORY_KEYS,
        "moments",
        greatest("last_dt", "dt").alias("last_dt"),
        when(col("dt") == day, outlier_flag("moments"))
        .when(col("last_dt") == day, col("alert"))
        .alias("alert"),
    )
