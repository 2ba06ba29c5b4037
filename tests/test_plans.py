"""Tests for scans, shuffles and Python execution in physical plans."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tercet.models import word_baseline
from tercet.operators import tokens as token_operators
from tercet.operators.joins import MAX_PUSHDOWN_KEYS
from tercet.operators.meter_hours import row_epoch_hour
from tercet.plans import alerts, meters, pages, tokens
from tercet.sources.partitioned_table import (
    PartitionedTable,
    filter_affected_partitions,
)
from tests.support import get_executed_plan, write_tables


def test_gap_fill_shuffles_minutes_once_and_otherwise_only_bitmaps(spark, tiny_dir):
    plan = get_executed_plan(meters.meter_gap_fill(spark, tiny_dir))
    after_bitmap_agg, before_bitmap_agg = plan.split("partial_bit_or")
    assert len(re.findall(r"Exchange .*minute#", after_bitmap_agg)) == 1
    assert "Exchange" not in before_bitmap_agg


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(token_operators, "materialize", lambda df, _: df)
    plan = get_executed_plan(tokens.drug_word_tag_counts(spark, tiny_dir))
    assert "In(word" in plan and "ReadSchema: struct<word:string,tag:string>" in plan
    assert "html" not in get_executed_plan(pages.page_join_audit(spark, tiny_dir))
    assert "html" not in get_executed_plan(pages.page_split(spark, tiny_dir))


def test_top_households_applies_window_group_limit_before_shuffle(spark, tiny_dir):
    plan = get_executed_plan(alerts.alert_top_households(spark, tiny_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_long_outage_does_not_skew_partitions(spark, tmp_path):
    sparse_readings = [(1, 7, 1, 0, 1.0), (2, 7, 1, 100_000 * 3600, 1.0)]
    hourly_df = meters.meter_hourly_mean(
        spark, write_tables(tmp_path, meter_readings=sparse_readings)
    )
    partition_sizes = [
        size for _, size in hourly_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_001 and max(partition_sizes) < 35_000


def test_sentence_inspection_limits_lexicon_to_sentence_words(
    spark, tiny_dir, monkeypatch
):
    lexicons = []
    monkeypatch.setattr(
        word_baseline, "materialize", lambda df, _: lexicons.append(df) or df
    )
    words = {row.word for row in tokens.sentence_inspection(spark, tiny_dir).collect()}
    assert [{row.word for row in lexicon_df.collect()} for lexicon_df in lexicons] == [
        words
    ]


def test_partition_filter_prunes_for_few_keys_and_semi_joins_for_many(spark, tmp_path):
    def create_days_df(*range_args):
        columns = "date_add(DATE '2024-03-01', int(id)) AS dt", "7 AS hr", "id AS day"
        return spark.range(*range_args).selectExpr(*columns)

    table = PartitionedTable(
        spark, str(tmp_path), "dt date, hr int, day bigint", ["dt", "hr"]
    )
    table.revise(lambda _: create_days_df(5))
    pruned_df = filter_affected_partitions(
        table.read(), create_days_df(0, 4, 2), row_epoch_hour()
    )
    joined_df = filter_affected_partitions(
        table.read(), create_days_df(0, 4 * MAX_PUSHDOWN_KEYS, 2), row_epoch_hour()
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*dt#", get_executed_plan(pruned_df)
    ) and "Join" not in get_executed_plan(pruned_df)
    assert "LeftSemi" in get_executed_plan(
        joined_df
    ) and "INSET" not in get_executed_plan(joined_df)
    assert sorted(row.day for row in pruned_df.collect()) == [0, 2]
    assert sorted(row.day for row in joined_df.collect()) == [0, 2, 4]
