"""DuckDB SQL equivalents of the queries in `tercet.plans.streams`."""

from tercet.plans.alerts_sql import (
    ALERT_ID,
    ALL_PEERS,
    BY_ARRIVAL,
    BY_DATE,
    HOUSEHOLD_HOUR,
    IS_HIGH,
    IS_OUTLIER,
    build_running_alerts_sql,
    with_statistics,
)
from tercet.plans.meters_sql import (
    HOUR_PROFILES,
    MESSAGE_FIELDS,
    PUBLISHED_MEANS,
    VALID_HOURS,
    VALID_READINGS,
    build_gap_fill_sql,
)

_PEERS_BY_ARRIVAL = (
    "PARTITION BY dt, hr ORDER BY delivery, house_id, household_id, row_no"
)
_ERA_BY_ARRIVAL = (
    "PARTITION BY house_id, household_id, hr, era ORDER BY delivery, dt, row_no"
)

VALID_MESSAGES = f"SELECT * FROM ({MESSAGE_FIELDS}) WHERE status = 'ok'"

PARTIAL_SUMS = f"""
SELECT floor(epoch(arrived_at) / 3)::BIGINT * 3 AS batch_start, dt_hr_hh,
       sum(load_value) AS load_sum, count(*) AS load_count
FROM ({VALID_MESSAGES}) GROUP BY ALL
"""

MESSAGE_MEANS = f"""
SELECT {HOUSEHOLD_HOUR}, count(*) AS n, avg(load_value) AS avg_load
FROM ({VALID_MESSAGES}) GROUP BY ALL
"""

ON_TIME_MEANS = f"""
SELECT {HOUSEHOLD_HOUR}, count(*) AS n, avg(load_value) AS avg_load
FROM ({VALID_MESSAGES}) WHERE arrived_at < dt + to_hours(hr + 2) GROUP BY ALL
"""

LIVE_ALERTS = f"""
WITH hours AS (SELECT {HOUSEHOLD_HOUR}, avg_load AS load_value FROM ({MESSAGE_MEANS})), own AS (
    SELECT {HOUSEHOLD_HOUR}, load_value, {IS_HIGH} AS own_alert
    FROM {with_statistics("FROM hours", BY_DATE)}
)
SELECT {HOUSEHOLD_HOUR}, load_value AS avg_load, own_alert, {IS_HIGH} AS peer_alert
FROM {with_statistics("FROM own", ALL_PEERS)}
"""

PROFILE_ALERTS = f"""
SELECT {HOUSEHOLD_HOUR}, avg_load, mean, sd, coalesce({IS_HIGH}, 0) AS alert
FROM (SELECT *, avg_load AS load_value FROM ({MESSAGE_MEANS}))
LEFT JOIN ({HOUR_PROFILES}) USING (house_id, household_id, hr)
"""

ACCEPTED_READINGS = f"""
SELECT house_id, household_id, minute, load_value FROM ({VALID_READINGS})
QUALIFY coalesce(minute > max(minute) OVER (PARTITION BY house_id, household_id ORDER BY reading_no
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
"""

MINUTES_FILLED_ON_ARRIVAL = build_gap_fill_sql(ACCEPTED_READINGS)

OWN_ALERTS_ON_ARRIVAL = f"""
SELECT row_no, {ALERT_ID} AS id, {IS_OUTLIER} AS alert FROM {with_statistics(VALID_HOURS, BY_ARRIVAL)}
"""

PEER_ALERTS_ON_ARRIVAL = f"""
SELECT row_no, {ALERT_ID} AS id, {IS_OUTLIER} AS alert
FROM {with_statistics(VALID_HOURS, _PEERS_BY_ARRIVAL)}
"""

ALERTS_WITH_EXPIRY = f"""
WITH silences AS (
    SELECT *, delivery - lag(delivery) OVER ({BY_ARRIVAL}) AS silence FROM ({VALID_HOURS})
), eras AS (
    SELECT *, count(*) FILTER (silence > 7) OVER ({BY_ARRIVAL}) AS era FROM silences
)
SELECT row_no, n, {IS_OUTLIER} AS alert FROM {with_statistics("FROM eras", _ERA_BY_ARRIVAL)}
"""

HISTORY_STATE = f"""
SELECT house_id, household_id, hr, n, mean, sd, dt AS last_dt, load_value AS last_load
FROM {with_statistics(VALID_HOURS, BY_ARRIVAL)}
QUALIFY n = max(n) OVER (PARTITION BY house_id, household_id, hr)
"""

ALERTS_FROM_FILES = build_running_alerts_sql(PUBLISHED_MEANS)
