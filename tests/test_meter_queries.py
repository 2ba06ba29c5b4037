"""Test meter, alert and stream queries against reference SQL on sample, edge-case and empty tables."""

import datetime
import json
import math
import random
import re
from bisect import bisect_left, bisect_right

import pytest

from tercet.plans import alerts, alerts_sql, meters, meters_sql, streams, streams_sql
from tests.support import (
    assert_matches_sql,
    name_of,
    run_sql,
    collect_tuples,
    write_tables,
)

QUERY_SQL_CASES = [
    (meters.meter_lines_ingest, meters_sql.PARSED_LINES),
    (meters.meter_publish_job, meters_sql.PUBLISHED_MESSAGES),
    (meters.meter_publish_losses, meters_sql.PUBLISHING_LOSSES),
    (meters.meter_message_decode, meters_sql.DECODED_MESSAGES),
    (meters.meter_hourly_merge_job, meters_sql.MERGED_PARTIAL_SUMS),
    (meters.meter_feed_audit, meters_sql.FEED_AUDIT),
    (meters.meter_gap_fill, meters_sql.FILLED_MINUTES),
    (meters.meter_gap_report, meters_sql.OUTAGES),
    (meters.meter_hourly_mean, meters_sql.HOURLY_MEANS),
    (meters.house_daily_coverage, meters_sql.DAILY_COVERAGE),
    (meters.meter_hours_upsert, meters_sql.CURRENT_HOURS),
    (meters.meter_gap_fill_hourly, meters_sql.FILLED_HOURS),
    (meters.household_hour_profile, meters_sql.HOUR_PROFILES),
    (meters.peer_hour_stats, meters_sql.PEER_STATISTICS),
    (alerts.meter_alerts_end_to_end, alerts_sql.ALERTS_FROM_READINGS),
    (alerts.alert_own_history, alerts_sql.OWN_HISTORY_ALERTS),
    (alerts.alert_own_history_above, alerts_sql.LOADS_ABOVE_HISTORY),
    (alerts.alert_peer_running, alerts_sql.RUNNING_PEER_ALERTS),
    (alerts.alert_peer_all, alerts_sql.ALL_PEER_ALERTS),
    (alerts.alert_new_days_incremental, alerts_sql.NIGHTLY_SUMMARIES),
    (alerts.alert_house_daily_summary, alerts_sql.HOUSE_DAILY_SUMMARY),
    (alerts.alert_top_households, alerts_sql.TOP_HOUSEHOLDS),
    (alerts.alert_episodes, alerts_sql.EPISODES),
    (alerts.alert_revisions, alerts_sql.REVISIONS),
    (streams.meter_partial_sums_job, streams_sql.PARTIAL_SUMS),
    (streams.stream_hourly_mean, streams_sql.MESSAGE_MEANS),
    (streams.stream_hourly_late_cutoff, streams_sql.ON_TIME_MEANS),
    (streams.stream_messages_to_alerts, streams_sql.LIVE_ALERTS),
    (streams.stream_alerts_against_profile, streams_sql.PROFILE_ALERTS),
    (streams.stream_gap_fill, streams_sql.MINUTES_FILLED_ON_ARRIVAL),
    (streams.own_history_alert_job, streams_sql.OWN_ALERTS_ON_ARRIVAL),
    (streams.peer_alert_job, streams_sql.PEER_ALERTS_ON_ARRIVAL),
    (streams.stream_alerts_expiring_history, streams_sql.ALERTS_WITH_EXPIRY),
    (streams.stream_history_state, streams_sql.HISTORY_STATE),
    (streams.meter_files_to_alerts, streams_sql.ALERTS_FROM_FILES),
]

# The tables below are synthetic, deliberately corrupted and skewed towards one key.
START_EPOCH_SECONDS = 1_710_028_500
FIRST_DAY = datetime.date(2024, 2, 26)
HOUSEHOLDS = [(7, 0), (7, 1), (12, 0), (123, 0), (999_999_999_999_999_999, 3)]
EDGE_CASE_LOADS = [None, math.nan, math.inf, -math.inf, -2.5, 0.0, 1.5e13, 3e-9]


def maybe_null(rng, value):
    return None if rng.random() < 0.02 else value


def random_load(rng):
    return (
        rng.choice(EDGE_CASE_LOADS) if rng.random() < 0.1 else rng.randrange(5000) / 10
    )


def hostile_readings(rng):
    for reading_no in rng.sample(range(10**12), 900):
        house, household = rng.choice([HOUSEHOLDS[0], rng.choice(HOUSEHOLDS)])
        offset_seconds = rng.choice(
            [0, reading_no // 10**7, reading_no // 10**7, rng.randrange(9000)]
        )
        fields = [
            maybe_null(rng, value)
            for value in (house, household, START_EPOCH_SECONDS + offset_seconds)
        ]
        yield reading_no, *fields, random_load(rng)
    yield from [
        (-3, 5, 5, -61, 1.0),
        (-2, 5, 5, 59, 2.0),
        (-1, 6, 6, START_EPOCH_SECONDS, None),
    ]


def hostile_lines(rng):
    malformed = [
        "",
        "\r",
        "1,2,3",
        "a,b,c,d",
        "1,2,x,4",
        "1,2,3,4.",
        "1,2,12345678901,4",
        "٣,2,3,4",
    ]
    for file_name, n_lines in [("big.csv", 500), ("small.csv", 40), ("header.csv", 1)]:
        timestamp, household = START_EPOCH_SECONDS, "7,0"
        for line_no in range(1, n_lines + 1):
            timestamp += rng.choice([60] * 12 + [0, 30, -120, 3700])
            household = rng.choice([household] * 20 + ["007, 0", "7,1", "12,0"])
            text = f"{household},\t{timestamp} ,{rng.randrange(900) / 10}"
            suffix = rng.choice(["", "\r", ",resent"])
            yield file_name, line_no, (
                rng.choice(malformed) if rng.random() < 0.1 else text + suffix
            )


def random_key(rng):
    house, household = rng.choice(HOUSEHOLDS)
    valid_key = f"2024-03-{rng.randrange(9, 15):02}_{rng.choice(['02', '23'])}_{house}_{household}"
    invalid_keys = [
        "2024-02-30_02_7_0",
        "2024-03-10_24_7_0",
        "2024-03-10_02_7",
        " " + valid_key,
        valid_key + "\n",
    ]
    return rng.choice(
        [valid_key] * 12 + ["2024-03-10_02_07_00"] * 7 + [rng.choice(invalid_keys)]
    )


def hostile_messages(rng):
    malformed = [
        None,
        "",
        "null",
        "[]",
        "7",
        "{}",
        '{"VAL":"1"',
        '{"VAL":"1"} x',
        "{'VAL':'1'}",
    ]
    for message_id in range(900):
        load = rng.choice(
            [str(rng.randrange(900) / 10)] * 20 + ["-3", "1e3", " 1", 12.5, None]
        )
        fields = {"DT_HR_HH": random_key(rng), "VAL": load}
        payload = json.dumps(fields, separators=rng.choice([(",", ":"), (" , ", ": ")]))
        minutes = 30 * rng.randrange(7 * 48)
        arrived_at = datetime.datetime(2024, 3, 9) + datetime.timedelta(minutes=minutes)
        yield message_id, arrived_at, (
            rng.choice(malformed) if rng.random() < 0.05 else payload
        )


def hostile_partials(rng):
    for _ in range(400):
        total = rng.choice(
            [str(rng.randrange(9000) / 10)] * 10 + ["n/a", "1.", None, "-4"]
        )
        count = rng.choice(
            [str(rng.randrange(1, 60))] * 10 + ["0", "3x", None, "007", "9" * 10]
        )
        yield maybe_null(rng, random_key(rng)), total, count


def hostile_hours(rng):
    for row_no in rng.sample(range(10**9), 1200):
        house, household = rng.choice(HOUSEHOLDS)
        day = rng.randrange(9)
        hr = rng.choice([0, 1, 2, 22, 23, 23, 24, -1])
        skew_case = rng.randrange(3)
        if skew_case == 0:
            (house, household), hr = HOUSEHOLDS[0], 23
        elif skew_case == 1:
            (house, household), day, hr = (
                (rng.choice([7, 8, 90]), rng.randrange(99)),
                4,
                1,
            )
        load = 0.1 if house == 123 else random_load(rng)
        fields = (house, household, FIRST_DAY + datetime.timedelta(days=day), hr)
        delivery_no = rng.choice([1, 2, 9, 17, 18, 19, 30, 39])
        yield *(maybe_null(rng, value) for value in fields), load, row_no, delivery_no


TABLE_GENERATORS = {
    "meter_readings": hostile_readings,
    "meter_lines": hostile_lines,
    "meter_messages": hostile_messages,
    "meter_partials": hostile_partials,
    "meter_hours": hostile_hours,
}


@pytest.fixture(scope="module")
def hostile_dir(spark, tmp_path_factory):
    tables = {
        name: list(generate(random.Random(name)))
        for name, generate in TABLE_GENERATORS.items()
    }
    return write_tables(tmp_path_factory.mktemp("hostile"), **tables)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_GENERATORS, [])
    )


@pytest.mark.parametrize("query, statement", QUERY_SQL_CASES, ids=name_of)
def test_query_matches_sql_on_sample_tables(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


@pytest.mark.parametrize("query, statement", QUERY_SQL_CASES, ids=name_of)
def test_query_matches_sql_on_edge_case_tables(
    spark, hostile_dir, as_if_huge, query, statement
):
    assert_matches_sql(query(spark, hostile_dir), statement, hostile_dir)


@pytest.mark.parametrize("query, statement", QUERY_SQL_CASES, ids=name_of)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, query, statement):
    assert_matches_sql(query(spark, empty_dir), statement, empty_dir)


def test_message_encoding_round_trips(spark, hostile_dir):
    valid_readings = run_sql(
        f"""SELECT reading_no, strftime(read_at, '%Y-%m-%d_%H_') || house_id || '_' || household_id,
                   load_value FROM ({meters_sql.VALID_READINGS})""",
        hostile_dir,
    ).fetchall()
    decoded = []
    for reading_no, key, payload in collect_tuples(
        meters.meter_message_encode(spark, hostile_dir)
    ):
        fields = json.loads(payload)
        assert list(fields) == ["DT_HR_HH", "VAL"] and fields["DT_HR_HH"] == key
        assert re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", fields["VAL"])
        decoded.append((reading_no, key, float(fields["VAL"])))
    assert sorted(decoded) == sorted(valid_readings)


def test_approx_quantiles_are_observed_loads_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        f"""SELECT house_id, hour(read_at), list(load_value ORDER BY load_value)
            FROM ({meters_sql.VALID_READINGS}) GROUP BY ALL""",
        data_dir,
    ).fetchall()
    loads_by_key = {(house, hr): loads for house, hr, loads in exact}
    estimates = collect_tuples(meters.load_quantiles_approx(spark, data_dir))
    assert len(estimates) == len(loads_by_key)
    for house, hr, n, *quantiles in estimates:
        loads = loads_by_key[house, hr]
        assert n == len(loads)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(loads, value) + 1
            max_rank = bisect_right(loads, value)
            assert min_rank <= max_rank
            assert min_rank - (0.005 * n + 1) <= q * n <= max_rank + (0.005 * n + 1)


def test_approx_household_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        f"""SELECT read_at::DATE, hour(read_at), count(*), count(DISTINCT (house_id, household_id))
            FROM ({meters_sql.VALID_READINGS}) GROUP BY ALL ORDER BY ALL""",
        data_dir,
    ).fetchall()
    estimates = sorted(
        collect_tuples(streams.reporting_households_approx(spark, data_dir))
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for (*_, estimate), (*_, n_households) in zip(estimates, exact):
        assert abs(estimate - n_households) <= max(2, 0.05 * n_households)
