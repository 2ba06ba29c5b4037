"""DuckDB SQL equivalents of the queries in `tercet.plans.meters`."""

_DECIMAL_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"
_ID_PATTERN = "'[0-9]{1,18}'"


def _to_utc_timestamp(seconds: str) -> str:
    return f"make_timestamp(({seconds})::BIGINT * 1000000)"


def _is_valid_key(key: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}_([01][0-9]|2[0-3])_[0-9]{1,18}_[0-9]{1,18}"
    return f"""coalesce(regexp_full_match({key}, '{pattern}') AND {key}[:4] <> '0000'
               AND try_cast({key}[:10] AS DATE) IS NOT NULL, false)"""


def _parse_key(key: str) -> str:
    return f"""try_cast(split_part({key}, '_', 3) AS BIGINT) AS house_id,
               try_cast(split_part({key}, '_', 4) AS BIGINT) AS household_id,
               try_cast(split_part({key}, '_', 1) AS DATE) AS dt,
               try_cast(split_part({key}, '_', 2) AS INTEGER) AS hr"""


VALID_READINGS = f"""
SELECT *, floor(epoch_seconds / 60)::BIGINT * 60 AS minute, {_to_utc_timestamp("epoch_seconds")} AS read_at
FROM meter_readings
WHERE house_id IS NOT NULL AND household_id IS NOT NULL AND epoch_seconds IS NOT NULL
  AND isfinite(load_value)
"""

MINUTE_LOADS = f"""
SELECT house_id, household_id, minute, arg_min(load_value, reading_no) AS load_value
FROM ({VALID_READINGS}) GROUP BY ALL
"""

VALID_HOURS = """
SELECT * FROM meter_hours
WHERE house_id IS NOT NULL AND household_id IS NOT NULL AND dt IS NOT NULL
  AND hr BETWEEN 0 AND 23 AND isfinite(load_value)
"""

CURRENT_HOURS = f"""
SELECT house_id, household_id, dt, hr, load_value, row_no, delivery FROM ({VALID_HOURS})
QUALIFY row_no = max(row_no) OVER (PARTITION BY house_id, household_id, dt, hr)
"""

LINE_FIELDS = rf"""
SELECT file_name, line_no, f,
       CASE WHEN len(f) < 4 THEN 'too_few_fields'
            WHEN NOT (regexp_full_match(f[1], {_ID_PATTERN}) AND regexp_full_match(f[2], {_ID_PATTERN}))
                THEN 'bad_id'
            WHEN NOT regexp_full_match(f[3], '[0-9]{{1,10}}') THEN 'bad_time'
            WHEN NOT regexp_full_match(f[4], {_DECIMAL_PATTERN}) THEN 'bad_load'
            ELSE 'ok' END AS status
FROM (SELECT *, list_transform(string_split(line_text, ','),
                               lambda x: regexp_replace(x, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')) AS f
      FROM meter_lines WHERE line_no <> 1)
"""

PARSED_LINES = f"""
SELECT file_name, line_no, status, good[1]::BIGINT AS house_id, good[2]::BIGINT AS household_id,
       good[3]::BIGINT AS epoch_seconds, good[4]::DOUBLE AS load_value
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS good FROM ({LINE_FIELDS}))
"""

PUBLISHED_LOADS = f"""
WITH good AS (
    SELECT file_name, line_no, try_cast(f[3] AS BIGINT) AS t, f[4] AS read_load,
           try_cast(f[1] AS BIGINT) AS house_id, try_cast(f[2] AS BIGINT) AS household_id,
           house_id || '_' || household_id AS household
    FROM ({LINE_FIELDS}) WHERE status = 'ok'
), paced AS (
    SELECT *, lag(t) OVER w + 60 AS expected,
           coalesce(lag(household) OVER w = household AND lag(t) OVER w + 60 <> t, false) AS broken
    FROM good WINDOW w AS (PARTITION BY file_name ORDER BY line_no)
), sent AS (
    SELECT *, unnest(range(if(broken, ceil(abs(t - expected) / 60)::BIGINT, 1))) AS step FROM paced
)
SELECT *, {_to_utc_timestamp("if(broken, expected + 60 * step, t)")} AS sent_for,
       if(broken, '0.0', read_load) AS sent_load
FROM sent
"""

PUBLISHED_MESSAGES = f"""
SELECT file_name, line_no, step::INTEGER AS step,
       '{{"DT_HR_HH":"' || strftime(sent_for, '%Y-%m-%d_%H_') || household
       || '","VAL":"' || sent_load || '"}}' AS payload
FROM ({PUBLISHED_LOADS})
"""

PUBLISHING_LOSSES = f"""
SELECT house_id, household_id, count(*) FILTER (step = 0) AS n_lines,
       count(*) FILTER (broken AND step = 0) AS n_replaced, count(*) FILTER (broken) AS n_zeros,
       avg(read_load::DOUBLE) FILTER (step = 0) AS avg_read, avg(sent_load::DOUBLE) AS avg_published
FROM ({PUBLISHED_LOADS}) GROUP BY ALL
"""

PUBLISHED_MEANS = f"""
SELECT house_id, household_id, sent_for::DATE AS dt, hour(sent_for) AS hr,
       avg(sent_load::DOUBLE) AS avg_load
FROM ({PUBLISHED_LOADS}) GROUP BY ALL
"""

MESSAGE_FIELDS = f"""
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
                   CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object
    FROM meter_messages
), fields AS (
    SELECT *, if(json_type(object, '$.DT_HR_HH') = 'VARCHAR', object ->> 'DT_HR_HH', NULL) AS sent,
           if(json_type(object, '$.VAL') = 'VARCHAR', object ->> 'VAL', NULL) AS val
    FROM objects
), judged AS (
    SELECT *, CASE WHEN object IS NULL THEN 'bad_json'
                   WHEN NOT {_is_valid_key("sent")} THEN 'bad_key'
                   WHEN NOT coalesce(regexp_full_match(val, {_DECIMAL_PATTERN}), false) THEN 'bad_value'
                   ELSE 'ok' END AS status,
           if(status = 'ok', sent, NULL) AS dt_hr_hh
    FROM fields
)
SELECT message_id, status, {_parse_key("dt_hr_hh")},
       if(status = 'ok', val, NULL)::DOUBLE AS load_value, dt_hr_hh, arrived_at
FROM judged
"""

DECODED_MESSAGES = f"SELECT * EXCLUDE (dt_hr_hh, arrived_at) FROM ({MESSAGE_FIELDS})"

MERGED_PARTIAL_SUMS = f"""
SELECT printf('%02d', house_id) AS hh1, printf('%02d', household_id) AS hh2, dt::VARCHAR AS dt,
       printf('%02d', hr) AS hr, sum(load_sum::DOUBLE) / sum(load_count::BIGINT) AS avg_load
FROM (SELECT {_parse_key("dt_hr_hh")}, load_sum, load_count FROM meter_partials
      WHERE {_is_valid_key("dt_hr_hh")} AND regexp_full_match(load_sum, {_DECIMAL_PATTERN})
        AND regexp_full_match(load_count, '[0-9]{{1,9}}') AND try_cast(load_count AS BIGINT) > 0)
GROUP BY ALL
"""

FEED_AUDIT = f"""
WITH usable AS (
    SELECT reading_no, minute,
           max(minute) OVER (PARTITION BY house_id, household_id ORDER BY reading_no) AS latest
    FROM ({VALID_READINGS})
)
SELECT house_id, household_id, count(*) AS n_rows, count(minute) AS n_usable,
       count(*) FILTER (minute <> epoch_seconds) AS n_off_minute,
       count(minute) - count(DISTINCT minute) AS n_repeats,
       count(*) FILTER (minute < latest) AS n_late
FROM meter_readings LEFT JOIN usable USING (reading_no) GROUP BY ALL
"""


def build_gap_fill_sql(minute_loads_sql: str) -> str:
    """Build SQL that zero-fills gaps so each household has one load per minute."""
    return f"""
WITH loads AS ({minute_loads_sql}), grid AS (
    SELECT house_id, household_id, unnest(generate_series(min(minute), max(minute), 60)) AS minute
    FROM loads GROUP BY house_id, household_id
)
SELECT house_id, household_id, minute AS epoch_seconds, coalesce(load_value, 0) AS load_value,
       loads.load_value IS NULL AS imputed
FROM grid LEFT JOIN loads USING (house_id, household_id, minute)
"""


FILLED_MINUTES = build_gap_fill_sql(MINUTE_LOADS)

OUTAGES = f"""
SELECT house_id, household_id, lag(minute) OVER w + 60 AS gap_start, minute - 60 AS gap_end,
       (minute - lag(minute) OVER w) // 60 - 1 AS n_minutes,
       lag(load_value) OVER w AS load_before, load_value AS load_after
FROM ({MINUTE_LOADS}) WINDOW w AS (PARTITION BY house_id, household_id ORDER BY minute)
QUALIFY n_minutes > 0
"""

HOURLY_MEANS = f"""
SELECT house_id, household_id, {_to_utc_timestamp("epoch_seconds")}::DATE AS dt,
       hour({_to_utc_timestamp("epoch_seconds")})::INTEGER AS hr, count(*) AS n_minutes,
       count(*) FILTER (imputed) AS n_imputed, sum(load_value) AS load_sum,
       avg(load_value) AS avg_load
FROM ({FILLED_MINUTES}) GROUP BY ALL
"""

DAILY_COVERAGE = f"""
SELECT house_id, {_to_utc_timestamp("epoch_seconds")}::DATE AS dt, count(DISTINCT household_id) AS n_households,
       count(*) FILTER (NOT imputed) AS n_real, count(*) FILTER (imputed) AS n_imputed,
       avg(load_value) AS avg_filled, avg(load_value) FILTER (NOT imputed) AS avg_real
FROM ({FILLED_MINUTES}) GROUP BY ALL
"""

FILLED_HOURS = f"""
WITH loads AS (SELECT *, dt + to_hours(hr) AS start FROM ({CURRENT_HOURS})), grid AS (
    SELECT house_id, household_id,
           unnest(generate_series(min(start), max(start), INTERVAL 1 HOUR)) AS start
    FROM loads GROUP BY house_id, household_id
)
SELECT house_id, household_id, start::DATE AS dt, hour(start)::INTEGER AS hr,
       coalesce(load_value, 0) AS load_value, loads.load_value IS NULL AS imputed
FROM grid LEFT JOIN loads USING (house_id, household_id, start)
"""

HOUR_PROFILES = f"""
SELECT house_id, household_id, hr, count(*) AS n, avg(load_value) AS mean,
       var_pop(load_value) AS variance, stddev_pop(load_value) AS sd
FROM ({CURRENT_HOURS}) GROUP BY ALL
"""

PEER_STATISTICS = f"""
SELECT dt, hr, count(*) AS n, sum(load_value) AS total, avg(load_value) AS mean,
       stddev_pop(load_value) AS sd
FROM ({CURRENT_HOURS}) GROUP BY ALL
"""
