"""DuckDB SQL reference queries for `tercet.plans.alerts`."""

from tercet.plans.meters_sql import CURRENT_HOURS, HOURLY_MEANS, VALID_HOURS

IS_OUTLIER = "(abs(load_value - mean) > sd * (1 + 1e-9) + 1e-9)::INTEGER"
IS_HIGH = "(load_value - mean > sd * (1 + 1e-9) + 1e-9)::INTEGER"
ALERT_ID = "concat_ws('_', house_id, household_id, strftime(dt, '%d-%m-%Y'), hr)"
HOUSEHOLD_HOUR = "house_id, household_id, dt, hr"

BY_DATE = "PARTITION BY house_id, household_id, hr ORDER BY dt"
BY_ARRIVAL = "PARTITION BY house_id, household_id, hr ORDER BY delivery, dt, row_no"
BY_HOUSEHOLD = "PARTITION BY dt, hr ORDER BY house_id, household_id"
ALL_PEERS = "PARTITION BY dt, hr"


def with_statistics(loads_sql: str, window_spec: str) -> str:
    """Build a subquery that adds ``n``, ``mean`` and ``sd`` of the loads over a window."""
    return f"""(
SELECT *, count(*) OVER w AS n, avg(load_value) OVER w AS mean, stddev_pop(load_value) OVER w AS sd
FROM ({loads_sql}) WINDOW w AS ({window_spec}))"""


def build_running_alerts_sql(hourly_means_sql: str) -> str:
    """Build a query that flags ``avg_load`` outliers against own history and running peers."""
    return f"""
WITH hours AS (SELECT {HOUSEHOLD_HOUR}, avg_load AS load_value FROM ({hourly_means_sql})), own AS (
    SELECT {HOUSEHOLD_HOUR}, load_value, {IS_OUTLIER} AS own_alert
    FROM {with_statistics("FROM hours", BY_DATE)}
)
SELECT {ALERT_ID} AS id, load_value AS avg_load, own_alert, {IS_OUTLIER} AS peer_alert
FROM {with_statistics("FROM own", BY_HOUSEHOLD)}
"""


ALERTS_FROM_READINGS = build_running_alerts_sql(HOURLY_MEANS)

OWN_HISTORY_ALERTS = f"""
SELECT {HOUSEHOLD_HOUR}, load_value, n, mean, sd, {IS_OUTLIER} AS alert
FROM {with_statistics(CURRENT_HOURS, BY_DATE)}
"""

LOADS_ABOVE_HISTORY = f"""
SELECT {ALERT_ID} AS id, load_value, mean + sd AS threshold
FROM ({OWN_HISTORY_ALERTS}) WHERE {IS_HIGH} = 1
"""

RUNNING_PEER_ALERTS = f"""
SELECT {HOUSEHOLD_HOUR}, load_value, n, mean, sd, {IS_OUTLIER} AS alert
FROM {with_statistics(CURRENT_HOURS, BY_HOUSEHOLD)}
"""

ALL_PEER_ALERTS = f"""
SELECT {HOUSEHOLD_HOUR}, load_value, n, mean, sd, {IS_HIGH} AS alert, {IS_OUTLIER} AS alert_two_sided
FROM {with_statistics(CURRENT_HOURS, ALL_PEERS)}
"""

NIGHTLY_SUMMARIES = f"""
SELECT house_id, household_id, hr, dt AS last_dt, n, mean, sd,
       if(dt = max(dt) OVER (), alert, NULL) AS alert
FROM ({OWN_HISTORY_ALERTS}) QUALIFY dt = max(dt) OVER (PARTITION BY house_id, household_id, hr)
"""

HOUSE_DAILY_SUMMARY = f"""
SELECT house_id, dt, count(DISTINCT household_id) AS n_households, count(*) AS n_hours,
       sum(own.alert)::BIGINT AS n_own, sum(peer.alert)::BIGINT AS n_peer,
       sum(own.alert * peer.alert)::BIGINT AS n_both
FROM ({OWN_HISTORY_ALERTS}) own JOIN ({ALL_PEER_ALERTS}) peer USING ({HOUSEHOLD_HOUR})
GROUP BY ALL
"""

TOP_HOUSEHOLDS = f"""
SELECT dt, (row_number() OVER w)::INTEGER AS place, house_id, household_id, n_alerts, n_hours
FROM (SELECT dt, house_id, household_id, sum(alert)::BIGINT AS n_alerts, count(*) AS n_hours
      FROM ({OWN_HISTORY_ALERTS}) GROUP BY ALL)
WHERE n_alerts > 0
WINDOW w AS (PARTITION BY dt ORDER BY n_alerts DESC, house_id, household_id)
QUALIFY place <= 20
"""

EPISODES = f"""
WITH alerting AS (
    SELECT *, dt + to_hours(hr) AS start,
           row_number() OVER (PARTITION BY house_id, household_id ORDER BY dt, hr) AS place
    FROM ({OWN_HISTORY_ALERTS}) WHERE alert = 1
)
SELECT house_id, household_id, min(start)::DATE AS start_dt, hour(min(start))::INTEGER AS start_hr,
       count(*) AS n_hours, min(load_value) AS min_load, max(load_value) AS max_load
FROM alerting GROUP BY house_id, household_id, start - to_hours(place)
"""

REVISIONS = f"""
WITH on_arrival AS (
    SELECT {HOUSEHOLD_HOUR}, arg_min({IS_OUTLIER}, n) AS issued
    FROM {with_statistics(VALID_HOURS, BY_ARRIVAL)} GROUP BY ALL
)
SELECT {HOUSEHOLD_HOUR}, issued, alert AS revised
FROM on_arrival JOIN ({OWN_HISTORY_ALERTS}) USING ({HOUSEHOLD_HOUR}) WHERE issued <> alert
"""
