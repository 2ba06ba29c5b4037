"""End-to-end tests for CLI jobs on file inputs, including reruns."""

import csv
import datetime
import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tercet import cli
from tercet.jobs.meters import judge_day, upsert_hours
from tercet.models.page_classifier import PageClassifier
from tercet.plans import alerts_sql, meters_sql, streams_sql
from tercet.sources.partitioned_table import PartitionedTable
from tercet.sources.readers import read_meter_lines, table_path
from tercet.sources.schemas import METER_HOURS
from tercet.sources.scratch import CHECKPOINT_SETTING, scratch_root, scratch_tables
from tercet.sources.sinks import Topic
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    read_output_lines,
    run_sql,
    settings,
    collect_tuples,
)


@pytest.fixture
def run(spark):
    def run_job(job, *flags, **options):
        cli.main(
            [job, *flags, *(f"--{n.replace('_', '-')}={v}" for n, v in options.items())]
        )

    return run_job


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["stream-partial-sums", "--output=out"],
        ["stream-partial-sums", "--output=out", "--topic=no-brokers"],
        [
            "stream-partial-sums",
            "--output=out",
            "--topic=host:9092/loads",
            "--source=in",
        ],
        ["stream-gap-fill", "--output=out", "--archive=in", "--live"],
        ["publish-lines", "--lines=in", "--output="],
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2


def test_kafka_producer_options_enable_compression():
    options = Topic.parse("a:9092,b:9092/loads").producer_options()
    assert (
        options["kafka.bootstrap.servers"] == "a:9092,b:9092"
        and options["topic"] == "loads"
    )
    assert options["kafka.compression.type"] == "gzip"


def test_meter_pipeline_writes_alerts_from_raw_files(spark, run, tmp_path):
    # Synthetic upload: one missing minute, one malformed line and a high load on the third day.
    uploads_dir = tmp_path / "uploads"
    start = 1710180000
    uploads_dir.mkdir()
    daily_lines = [
        [f"123,1,{start},4", f"123,1,{start + 120},77", "oops"],
        [f"123,01,{start + 86400}, 2.0\r"],
        [f"123,1,{start + 2 * 86400},9"],
    ]
    for i, lines in enumerate(daily_lines):
        (uploads_dir / f"{i}.csv").write_text(
            "\n".join(["house,household,time,load", *lines])
        )
    for _ in range(2):
        run("publish-lines", "--raw", lines=uploads_dir, output=tmp_path)
    assert len(read_output_lines(tmp_path / "messages")) == 4
    assert {path.suffix for path in (tmp_path / "messages").glob("part-*")} == {".gz"}
    quarantine_df = spark.read.parquet(f"{tmp_path}/readings/verdict=quarantine")
    assert collect_tuples(quarantine_df.select("line_no", "line_text", "status")) == [
        (4, "oops", "too_few_fields")
    ]
    for _ in range(2):
        run(
            "stream-partial-sums",
            "--raw",
            source=tmp_path / "messages",
            output=tmp_path / "sums",
        )
        run(
            "merge-partial-sums",
            "--raw",
            partials=tmp_path / "sums/partials",
            output=tmp_path,
        )
    assert read_output_lines(tmp_path / "hourly") == [
        f"123,01,2024-03-{day},18,{load}"
        for day, load in [(11, 2.0), (12, 2.0), (13, 9.0)]
    ]
    run(
        "upsert-hours",
        "--raw",
        deliveries=tmp_path / "hourly",
        output=tmp_path / "stored",
    )
    stored_df = spark.read.parquet(f"{tmp_path}/stored/hours/table").orderBy("dt")
    assert collect_tuples(stored_df.select("load_value")) == [(2.0,), (2.0,), (9.0,)]
    run(
        "stream-own-alerts",
        "--raw",
        source=tmp_path / "hourly",
        output=tmp_path / "own",
    )
    assert read_output_lines(tmp_path / "own/alert_file", header="id,alert") == [
        f"123_1_{day}-03-2024_18,{alert}" for day, alert in [(11, 0), (12, 0), (13, 1)]
    ]


def test_archive_backfill_writes_sorted_alert_file(run, tiny_dir, tmp_path):
    run(
        "stream-peer-alerts",
        archive=table_path(tiny_dir, "meter_hours"),
        output=tmp_path,
    )
    expected = run_sql(
        f"""SELECT id || ',' || alert
            FROM ({streams_sql.PEER_ALERTS_ON_ARRIVAL}) JOIN meter_hours USING (row_no)
            ORDER BY dt, hr, house_id, household_id, row_no""",
        tiny_dir,
    ).fetchall()
    assert read_output_lines(tmp_path / "alert_file", header="id,alert") == [
        line for (line,) in expected
    ]
    with pytest.raises(SystemExit, match="needs a new one"):
        run(
            "stream-peer-alerts",
            archive=table_path(tiny_dir, "meter_hours"),
            output=tmp_path,
        )


def test_query_command_writes_parquet_table(spark, run, tiny_dir, tmp_path):
    run("query", "alert_episodes", f"--data-dir={tiny_dir}", output=tmp_path)
    stored_df = spark.read.parquet(f"{tmp_path}/alert_episodes")
    assert_matches_sql(stored_df, alerts_sql.EPISODES, tiny_dir)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, as_if_huge):
    (tmp_path / "big.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 1001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = collect_tuples(
            read_meter_lines(spark, str(tmp_path), raw=True).drop("file_name")
        )
    assert sorted(lines) == [(line_no, str(line_no)) for line_no in range(1, 1001)]


def test_rerun_overwrites_both_alert_files(spark, run, tiny_dir, tmp_path):
    readings_path = table_path(tiny_dir, "meter_readings")
    for _ in range(2):
        run("alerts-from-readings", readings=readings_path, output=tmp_path)
    expected = run_sql(alerts_sql.ALERTS_FROM_READINGS, tiny_dir).fetchall()
    for subdir, column_index in [("own_alerts", 2), ("peer_alerts", 3)]:
        lines = read_output_lines(tmp_path / subdir, header="id,alert")
        assert sorted(lines) == sorted(
            f"{row[0]},{row[column_index]}" for row in expected
        )
    invalid_sql = f"FROM meter_readings ANTI JOIN ({meters_sql.VALID_READINGS}) USING (reading_no)"
    assert spark.read.parquet(f"{tmp_path}/unusable").count() == len(
        run_sql(invalid_sql, tiny_dir)
    )


def test_upsert_hours_is_order_independent_and_idempotent(spark, tiny_dir, tmp_path):
    deliveries_path = table_path(tiny_dir, "meter_hours")
    for first, last in [(12, None), (None, 11), (8, 15)]:
        stored_df = upsert_hours(spark, deliveries_path, str(tmp_path), first, last)
    assert_matches_sql(stored_df, meters_sql.CURRENT_HOURS, tiny_dir)


def test_interrupted_update_is_applied_exactly_once_on_retry(
    spark, tmp_path, monkeypatch
):
    schema = "total bigint, part int"
    table = PartitionedTable(spark, str(tmp_path), schema, ["part"])
    table.revise(lambda _: create_df(spark, [(1, 1), (1, 2)], schema), batch_id=0)

    def add_ten(stored_df):
        return stored_df.filter("part = 2").selectExpr("total + 10 AS total", "part")

    with monkeypatch.context() as patch:
        patch.setattr(table, "finish", lambda: None)
        table.revise(add_ten, batch_id=1)
    assert sorted(collect_tuples(table.read())) == [(1, 1), (1, 2)]
    table.revise(add_ten, batch_id=1)
    assert sorted(collect_tuples(table.read())) == [(1, 1), (11, 2)]


def test_nightly_job_catches_up_and_is_idempotent(spark, tiny_dir, tmp_path):
    deliveries_path = table_path(tiny_dir, "meter_hours")
    expected = run_sql(alerts_sql.NIGHTLY_SUMMARIES, tiny_dir).fetchall()
    latest_date = max(row[3] for row in expected)
    for day in (latest_date - datetime.timedelta(days=3), latest_date, latest_date):
        stored_df = judge_day(spark, deliveries_path, str(tmp_path), day)
    columns = "house_id household_id hr last_dt moments.n moments.mean sqrt(moments.variance) alert"
    assert_same_rows(collect_tuples(stored_df.selectExpr(*columns.split())), expected)
    scored_rows = [row for row in expected if row[-1] is not None]
    lines = [
        f"{row[0]}_{row[1]}_{latest_date:%d-%m-%Y}_{row[2]},{row[-1]}"
        for row in scored_rows
    ]
    assert sorted(
        read_output_lines(tmp_path / f"alerts/dt={latest_date}", header="id,alert")
    ) == sorted(lines)


def test_nightly_job_handles_late_and_corrected_hours(spark, tmp_path):
    # One list of (house, day of March, load) rows per delivery.
    deliveries = [
        [(1, 1, 5.0), (2, 1, 5.0), (3, 1, 5.0)],
        [(1, 2, 5.0), (3, 2, 50.0)],
        [(1, 3, 9.0), (2, 3, 9.0), (2, 2, 5.0), (3, 3, 9.0), (3, 2, 5.0), (4, 1, 7.0)],
        [(1, 1, 30.0), (2, 3, 5.0)],
    ]
    deliveries_path = tmp_path / "meter_hours.parquet"
    output_dir = str(tmp_path / "output")
    deliveries_path.mkdir()
    columns = "house_id household_id hr last_dt moments.n moments.mean sqrt(moments.variance) alert"
    for delivery_no, loads in enumerate(deliveries, start=1):
        rows = [
            (h, 1, datetime.date(2024, 3, d), 5, load, delivery_no, delivery_no)
            for h, d, load in loads
        ]
        pq.write_table(
            create_arrow_table(rows, METER_HOURS),
            deliveries_path / f"{delivery_no}.parquet",
        )
        stored_df = judge_day(spark, str(deliveries_path), output_dir).selectExpr(
            *columns.split()
        )
        assert_same_rows(
            collect_tuples(stored_df),
            run_sql(alerts_sql.NIGHTLY_SUMMARIES, tmp_path).fetchall(),
        )


def test_retraining_promotes_only_a_better_model(run, tiny_dir, tmp_path):
    table_names = {"pages": "web_pages", "labels": "page_tags"}
    inputs = {
        option: table_path(tiny_dir, name) for option, name in table_names.items()
    }
    run(
        "train-classifier", "--stop-words", **inputs, output=tmp_path, vocabulary_size=1
    )
    assert len(PageClassifier.load(f"{tmp_path}/model").vocabulary) == 1
    inputs["requests"] = table_path(tiny_dir, "page_requests")
    for size in (500, 2):
        run(
            "retrain-classifier",
            **inputs,
            output=tmp_path,
            vocabulary_size=size,
            min_pages=2,
        )
        assert PageClassifier.load(f"{tmp_path}/model").settings.vocabulary_size == 500
    assert read_output_lines(tmp_path / "tags", header="Webpage_id,Tag")


def test_scratch_tables_are_cleaned_up_on_job_failure(spark):
    with pytest.raises(RuntimeError), scratch_tables(spark, "job") as materialize:
        file, *_ = (
            Path(uri.removeprefix("file:"))
            for uri in materialize(spark.range(3)).inputFiles()
        )
        assert file.exists()
        raise RuntimeError("the job fails")
    assert not file.parents[1].exists()


def test_classify_requests_writes_tags_from_raw_csv(run, tmp_path):
    def write_csv(name, *rows):
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file).writerows(rows)
        return tmp_path / name

    html_by_tag = {
        "staff-page": '<p class="a,b">\nprofessor\n</p>',
        "news": "<h1>today</h1>",
    }
    tags = [list(html_by_tag)[page_id % 2] for page_id in range(40)]
    label_rows = [(tag, "site", page_id) for page_id, tag in enumerate(tags)][2:]
    run(
        "classify-requests",
        "--raw",
        pages=write_csv(
            "pages.csv", ("Webpage_id", "Html"), *enumerate(map(html_by_tag.get, tags))
        ),
        labels=write_csv("labels.csv", ("Tag", "Site", "Webpage_id"), *label_rows),
        requests=write_csv(
            "asked.csv", ("Webpage_id", "Site", "Url"), (0, "s", "u"), (1, "s", "u")
        ),
        output=tmp_path,
    )
    predictions = read_output_lines(tmp_path / "tags", header="Webpage_id,Tag")
    assert sorted(predictions) == ["0,staff-page", "1,news"]


def test_batch_and_stream_jobs_build_token_table_from_json(spark, run, tmp_path):
    # A synthetic report and a deliberately truncated copy of it.
    words = [
        (0, "ibuprofen"),
        (10, "for"),
        (14, "pain"),
        (19, "References"),
        (30, "Smith"),
    ]
    tokens = [
        {
            "begin": offset,
            "end": offset + len(word),
            "id": f"s3-t{offset}",
            "text": word,
            "whiteSpace": False,
        }
        for offset, word in words
    ]
    mentions = [{"begin": 14, "end": 18, "type": "ReportedIndication"}]
    report_json = json.dumps(
        {"sentences": [{"tokens": tokens}], "mentions": mentions}, indent=1
    )
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "case-12.v2.json").write_text(report_json)
    (input_dir / "case-13.json").write_text(report_json[:-9])
    (input_dir / "case-14.json").touch()
    run("build-token-table", "--raw", files=input_dir, output=tmp_path / "batch")
    run("stream-reports", "--raw", source=input_dir, output=tmp_path / "stream")
    for output_dir in (tmp_path / "batch", tmp_path / "stream"):
        assert sorted(
            collect_tuples(spark.read.parquet(f"{output_dir}/tokens").drop("batch"))
        ) == [
            ("case-12.v2.json", 0, "12s3", "ibuprofen", "I-SuspectedProductName"),
            ("case-12.v2.json", 1, "12s3", "for", "O"),
            ("case-12.v2.json", 2, "12s3", "pain", "I-ReportedIndication"),
        ]
        unreadable_df = spark.read.parquet(f"{output_dir}/unreadable").drop("batch")
        assert sorted(collect_tuples(unreadable_df)) == [
            ("case-13.json", "bad_json", report_json[:-9]),
            ("case-14.json", "bad_json", ""),
        ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert scratch_root(configured_spark) == "hdfs:///shared"
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))
