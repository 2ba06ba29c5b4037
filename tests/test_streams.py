"""Test streaming jobs across micro-batches, restarts and crashes."""

import datetime
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tercet.jobs.pages import train_classifier
from tercet.plans import reports_sql
from tercet.sources import schemas
from tercet.sources.page_store import PageStore
from tercet.sources.readers import table_path
from tercet.streaming import (
    backfill,
    documents,
    feeds,
    hourly_alerts,
    messages,
    readings,
)
from tercet.streaming.closed_hours import close_hours
from tercet.streaming.settled import compute_moments_before
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    create_df,
    read_output_lines,
    get_executed_plan,
    run_sql,
    settings,
    collect_tuples,
)

DAY = datetime.date(2024, 3, 11)


def day(offset):
    return DAY + datetime.timedelta(days=offset)


def make_message(key, load, arrival_time="11T18:30:00"):
    payload = f'{{"DT_HR_HH":"2024-03-{key}","VAL":"{load}"}}'
    return 0, datetime.datetime.fromisoformat(f"2024-03-{arrival_time}"), payload


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def crashing(spark, tmp_path, output):
    """Return a feed factory simulating a crash just before each input file's checkpoint commit."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def simulate_arrivals(schema, batches):
        for batch_idx, rows in enumerate(batches):
            pq.write_table(
                create_arrow_table(rows, schema), input_dir / f"{batch_idx}.parquet"
            )
            yield
            for commits_dir in Path(output).rglob("commits"):
                last_batch_id = max(
                    int(path.name) for path in commits_dir.glob("[0-9]*")
                )
                (commits_dir / str(last_batch_id)).unlink()
                (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
            yield

    return lambda open_feed, schema, *batches: replace(
        open_feed(spark, str(input_dir)), arrivals=simulate_arrivals(schema, batches)
    )


def test_partial_sums_count_each_message_once(spark, crashing, output):
    first = [
        make_message("11_18_07_1", 2),
        make_message("11_18_07_1", 2),
        make_message("11_24_7_1", 1),
    ]
    second = [
        make_message("11_18_07_1", 3, "11T18:30:02"),
        make_message("11_18_07_1", 9, "11T18:30:03"),
    ]
    feed = crashing(feeds.message_feed, schemas.METER_MESSAGES, first, second)
    sums_df = messages.partial_sums(feed, output)
    key = "2024-03-11_18_07_1"
    assert sorted(collect_tuples(sums_df)) == [
        (1710181800, key, 7.0, 3),
        (1710181803, key, 9.0, 1),
    ]
    expected_lines = [f"{key},3.0,1", f"{key},4.0,2", f"{key},9.0,1"]
    assert sorted(read_output_lines(f"{output}/partials")) == expected_lines
    assert collect_tuples(spark.read.parquet(f"{output}/invalid").select("status")) == [
        ("bad_key",)
    ]


def test_partial_sums_are_sorted_within_a_batch(spark, tiny_dir, output):
    messages.partial_sums(
        feeds.message_feed(spark, table_path(tiny_dir, "meter_messages")), output
    )
    keys = [line.split(",")[0] for line in read_output_lines(f"{output}/partials")]
    assert len(set(keys)) > 10 and keys == sorted(keys)


def test_late_message_updates_subsequent_alerts(crashing, output):
    first = [make_message(f"{11 + n}_18_7_1", load) for n, load in enumerate([5, 5, 9])]
    first += [
        make_message("11_18_7_2", 5),
        make_message("11_18_7_3", 5),
        make_message("11_19_7_1", 1),
    ]
    feed = crashing(
        feeds.message_feed,
        schemas.METER_MESSAGES,
        first,
        [make_message("11_18_7_1", 35)],
    )
    alerts_df = (
        messages.live_alerts(feed, output)
        .filter("household_id = 1")
        .orderBy("hr", "dt")
    )
    assert collect_tuples(
        alerts_df.select("n", "avg_load", "own_alert", "peer_alert")
    ) == [
        (2, 20.0, 0, 1),
        (1, 5.0, 0, 0),
        (1, 9.0, 0, 0),
        (1, 1.0, 0, 0),
    ]


def test_historical_moments_update_incrementally_and_include_late_data(spark, output):
    def get_moments_before(day_offset, loads):
        hourly_df = create_df(
            spark, [(7, 1, day(n), 5, x, 0, 0) for n, x in loads], schemas.METER_HOURS
        )
        cutoff_hour = (day(day_offset) - datetime.date(1970, 1, 1)).days * 24 + 5
        moments_df = compute_moments_before(hourly_df, {5: cutoff_hour}, output)
        return collect_tuples(
            moments_df.selectExpr("moments.n", "round(moments.mean, 9)")
        )

    loads = [(day_offset, float(day_offset)) for day_offset in range(12)]
    assert get_moments_before(9, loads) == [(9, 4.0)]
    # Already aggregated dates are not re-read, so omitting them does not change the result.
    assert get_moments_before(11, loads[6:]) == [(11, 5.0)]
    assert get_moments_before(9, loads[8:]) == [(9, 4.0)]
    assert get_moments_before(0, loads) == []
    assert get_moments_before(11, [(0, 11.0), *loads[1:]]) == [(11, 6.0)]


def test_hourly_windows_close_once_and_are_evicted_from_state(spark, crashing, output):
    future_dated_message = make_message("30_18_9_9", 1)
    first = [make_message("11_18_7_1", 2), future_dated_message]
    second = [
        make_message("11_18_7_1", 4, "11T19:59:59"),
        make_message("11_18_7_1", 99, "11T20:00:00"),
        make_message("11_20_7_1", 8, "11T20:10:00"),
    ]
    hourly_df = close_hours(
        crashing(feeds.message_feed, schemas.METER_MESSAGES, first, second), output
    )

    def read_output_table(name):
        return sorted(
            collect_tuples(
                spark.read.parquet(f"{output}/{name}").select("dt", "hr", "avg_load")
            )
        )

    assert read_output_table("hours") == [(DAY, 18, 3.0)]
    assert read_output_table("open_hours") == [(DAY, 20, 8.0), (day(19), 18, 1.0)]
    assert hourly_df.count() == 3
    assert collect_tuples(
        spark.read.parquet(f"{output}/diverted").select("status")
    ) == [("late",)]


@pytest.mark.parametrize(
    "idle_batches, disorder, counted", [(1, 300, 1), (0, 300, 2), (1, 900, 4)]
)
def test_out_of_order_messages_are_counted_or_dead_lettered(
    spark, crashing, output, idle_batches, disorder, counted
):
    first = [make_message("11_18_7_1", 2), make_message("11_20_7_1", 8, "11T20:06:00")]
    out_of_order_batches = [[make_message("11_18_7_1", 4, "11T19:59:00")]] * 3
    feed = crashing(
        feeds.message_feed, schemas.METER_MESSAGES, first, *out_of_order_batches
    )
    with settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": bool(idle_batches)}
    ):
        hourly_df = close_hours(feed, output, disorder)
    assert sorted(collect_tuples(hourly_df.select("hr", "n"))) == [
        (18, counted),
        (20, 1),
    ]
    dead_letter_df = spark.read.parquet(f"{output}/diverted").select("status")
    assert collect_tuples(dead_letter_df) == [("overtaken",)] * (4 - counted)


def test_single_household_batch_rewrites_one_state_bucket(spark, tmp_path, output):
    input_dir, state_files = tmp_path / "inbox", []
    input_dir.mkdir()
    for delivery, house_ids in enumerate([range(40), [7]]):
        rows = [
            (h, 1, day(delivery), hr, 1.0, 0, delivery)
            for h in house_ids
            for hr in (3, 4)
        ]
        pq.write_table(
            create_arrow_table(rows, schemas.METER_HOURS),
            input_dir / f"{delivery}.parquet",
        )
        hourly_alerts.own_history_alerts(
            feeds.hourly_feed(spark, str(input_dir)), output
        )
        state_files.append(set(Path(output, "state").rglob("*.parquet")))
    assert (
        len(state_files[0]) == 4
        and len(state_files[1] - state_files[0]) == 1
        and state_files[0] < state_files[1]
    )
    history_sizes_df = (
        hourly_alerts.read_state(spark, output).groupBy("moments.n").count()
    )
    assert sorted(collect_tuples(history_sizes_df)) == [(1, 78), (2, 2)]


def test_backfill_batch_count_scales_with_input_without_splitting_deliveries(
    spark, tiny_dir, data_dir
):
    def count_batches(table_dir):
        path = table_path(table_dir, "meter_hours")
        df = spark.read.parquet(path)
        ranges = backfill.compute_batch_ranges(df, df.delivery, path)
        covered = [
            delivery for first, last in ranges for delivery in range(first, last + 1)
        ]
        assert covered == list(range(1, df.agg({"delivery": "max"}).first()[0] + 1))
        return len(ranges)

    with settings(spark, {backfill.BACKFILL_TASK_BYTES_SETTING: "3000"}):
        assert count_batches(tiny_dir) == 2 and count_batches(data_dir) >= 6


def test_page_fetch_prunes_partitions_to_one_bucket(
    spark, tiny_dir, output, as_if_huge
):
    page = run_sql("FROM web_pages", tiny_dir).fetchall()[0]
    store = PageStore(spark, table_path(tiny_dir, "web_pages"), output)
    fetched_df = store.fetch(create_df(spark, [page[:1]], "webpage_id bigint"))
    assert re.search(
        r"PartitionFilters: \[[^\]]*bucket#\d+ = \d", get_executed_plan(fetched_df)
    )
    assert collect_tuples(fetched_df) == [page]


def test_gaps_are_filled_across_batches(crashing, output):
    first = [(1, 7, 1, 60, 1.0)]
    second = [(2, 7, 1, 245, 4.0), (3, 7, 1, 120, 2.0)]
    feed = crashing(feeds.reading_feed, schemas.METER_READINGS, first, second)
    filled_df = readings.fill_gaps(feed, output).select("epoch_seconds", "load_value")
    assert sorted(collect_tuples(filled_df)) == [
        (60, 1.0),
        (120, 0.0),
        (180, 0.0),
        (240, 4.0),
    ]


def test_reporting_households_are_counted_across_batches(crashing, output):
    first = [(1, 7, 1, 60, 1.0)]
    second = [(2, 7, 1, 120, 4.0), (3, 1, 7, 120, 2.0)]
    feed = crashing(feeds.reading_feed, schemas.METER_READINGS, first, second)
    counts_df = readings.count_reporting_households(feed, output)
    assert collect_tuples(counts_df) == [(datetime.date(1970, 1, 1), 0, 3, 2)]


def test_history_state_is_retained_until_ttl_expires(spark, crashing, output):
    def make_hourly_row(house_id, day_offset, load, delivery):
        return (
            house_id,
            1,
            day(day_offset),
            5,
            load,
            10 * day_offset + delivery,
            delivery,
        )

    first = [
        make_hourly_row(house_id, day_offset, 5.0, 1)
        for house_id in (9, 10, 100)
        for day_offset in (0, 1)
    ]
    second = [make_hourly_row(9, 2, 9.0, 8), make_hourly_row(10, 2, 9.0, 9)]
    feed = crashing(feeds.hourly_feed, schemas.METER_HOURS, first, second)
    hourly_alerts.own_history_alerts(feed, output, forget_after=7)
    assert read_output_lines(f"{output}/alert_file", header="id,alert") == [
        *("9_1_11-03-2024_5,0", "9_1_12-03-2024_5,0", "9_1_13-03-2024_5,1"),
        *("10_1_11-03-2024_5,0", "10_1_12-03-2024_5,0", "10_1_13-03-2024_5,0"),
        *("100_1_11-03-2024_5,0", "100_1_12-03-2024_5,0"),
    ]
    state_df = hourly_alerts.read_state(spark, output).select("house_id", "moments.n")
    assert sorted(collect_tuples(state_df)) == [(9, 3), (10, 1)]


def test_each_requested_page_gets_one_response(spark, tiny_dir, crashing, output):
    pages_path = table_path(tiny_dir, "web_pages")
    labels_path = table_path(tiny_dir, "page_tags")
    train_classifier(spark, pages_path, labels_path, output)
    ids = [page_id for page_id, _ in run_sql("FROM web_pages", tiny_dir).fetchall()]
    min_id, max_id = min(ids), max(ids)
    batches = [
        [(page_id, None, None) for page_id in ids]
        for ids in ([min_id, min_id, None], [min_id, max_id + 1])
    ]
    feed = crashing(feeds.request_feed, schemas.PAGE_REQUESTS, *batches)
    responses_df = documents.answer_page_requests(feed, pages_path, output, output)
    actual_df = responses_df.selectExpr("webpage_id", "found", "tag IS NOT NULL")
    assert sorted(collect_tuples(actual_df)) == [
        (min_id, True, True),
        (max_id + 1, False, False),
    ]


def test_each_report_is_counted_once(spark, tiny_dir, crashing, output):
    files = run_sql("FROM report_files", tiny_dir).fetchall()
    feed = crashing(feeds.report_feed, schemas.REPORT_FILES, files[::2], files[1::2])
    totals_df = documents.label_arriving_reports(feed, output)
    assert_matches_sql(totals_df, reports_sql.TAG_TOTALS, tiny_dir)
    tokens_df = spark.read.parquet(f"{output}/tokens").drop("batch")
    assert_matches_sql(tokens_df, reports_sql.TOKEN_TABLE, tiny_dir)


def test_live_feed_processes_new_files_until_query_fails(spark, tmp_path, output):
    input_dir, payloads = tmp_path / "inbox", []
    input_dir.mkdir()
    (input_dir / "1.txt").write_text("first\n")

    def on_batch(batch_df, batch_id):
        payloads.extend(row.payload for row in batch_df.collect())
        if batch_id > 0:
            raise RuntimeError("enough")
        (input_dir / "2.txt").write_text("second\n")

    feed = replace(feeds.message_feed(spark, str(input_dir), raw=True), live=True)
    with pytest.raises(StreamingQueryException, match="enough"):
        feed.run(feeds.build_foreach_batch_writer(feed.rows, on_batch, output))
    assert payloads == ["first", "second"] and not spark.streams.active


def test_kafka_records_are_converted_to_messages(spark):
    sent_at = datetime.datetime(2024, 3, 11, 18, 30, 0, 900_000, datetime.timezone.utc)
    schema = "partition int, offset bigint, value binary, timestamp timestamp"
    records_df = create_df(spark, [(2, 41, "é".encode(), sent_at)], schema)
    assert collect_tuples(feeds.as_messages(records_df)) == [(2, 41, "é", 1710181800)]
