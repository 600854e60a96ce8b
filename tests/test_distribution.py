"""Tests for the data distribution helpers and the physical plans of queries that use them."""

from __future__ import annotations

import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, expr, lit, repeat

from rackrank.operators.distribution import (
    BROADCAST_LIMIT_KEY,
    ROWS_PER_TASK_KEY,
    Lookup,
    top_per_group,
    with_running_totals,
)
from rackrank.queries import evaluation, profiles
from rackrank.queries.folder import DataFolder
from rackrank.queries.listing import get_all_queries
from tests.helpers import assert_rows_equal, get_executed_plan, session_settings


def test_lookup_is_broadcast_only_within_size_limit(spark):
    with session_settings(spark, {BROADCAST_LIMIT_KEY: "5000"}):
        assert Lookup(spark.range(100)).fits_broadcast
        assert not Lookup(spark.range(1000)).fits_broadcast
        assert not Lookup(
            spark.range(2).withColumn("text", repeat(lit("x"), 3000))
        ).fits_broadcast
        assert Lookup(spark.range(0)).count == 0


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_key_uses_skew_join_above_broadcast_limit(spark):
    facts_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 500)")
    )
    lookup = Lookup(facts_df.groupBy("key").count())
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
    }
    with session_settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            facts_df.join(lookup.side, "key", "left")
        )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("group", col("id") % 2)
    top_df = top_per_group(df, ["group"], [desc("id")], 2)
    assert re.search(
        r"Exchange.*WindowGroupLimit[^\n]*Partial", get_executed_plan(top_df), re.DOTALL
    )
    assert_rows_equal(top_df, [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)])


def test_running_totals_span_partitions_without_single_partition_shuffle(spark):
    df = spark.range(500).withColumn("weight", col("id") % 7)
    totals_df = with_running_totals(
        df, [desc("weight"), "id"], place=lit(1), so_far=col("weight")
    )
    ids = sorted(range(500), key=lambda row_id: -(row_id % 7))
    weights = [row_id % 7 for row_id in ids]
    assert_rows_equal(totals_df, zip(ids, weights, range(1, 501), accumulate(weights)))
    assert "SinglePartition" not in get_executed_plan(totals_df)


def test_week_filter_is_pushed_down_to_parquet_scan(spark, tiny_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(get_all_queries()["most_popular"](spark, tiny_dir))
    assert (
        "LessThan(t_dat,2020-02-26)" in plan
        and "GreaterThanOrEqual(t_dat,2020-02-19)" in plan
    )
    assert "ReadSchema: struct<t_dat:date,article_id:bigint>" in plan


def test_bestseller_rows_are_never_shuffled_or_cross_joined(spark, tiny_dir):
    shop = DataFolder(spark, tiny_dir).shop()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_lines = get_executed_plan(
            shop.training_table(shop.log.split())
        ).splitlines()
    assert not [
        line
        for line in plan_lines
        if re.search("Cartesian|NestedLoop|Python|SinglePartition", line)
    ]

    def get_depth(line):
        return len(line) - len(line.lstrip(" :+-"))

    (explode_index,) = [
        i for i, line in enumerate(plan_lines) if "Generate explode([103,104])" in line
    ]
    current_depth = get_depth(plan_lines[explode_index])
    for line in reversed(plan_lines[:explode_index]):
        if get_depth(line) < current_depth:
            current_depth = get_depth(line)
            assert "Exchange" not in line


def count_pair_shuffle_partitions(df):
    """Return the partition count of each shuffle keyed by customer and article."""
    partition_counts = re.findall(
        r"hashpartitioning\(customer_id\S+ article_id[^)]* (\d+)\)",
        get_executed_plan(df),
    )
    return [int(count) for count in partition_counts]


def test_recall_sweep_merges_pairs_in_one_shuffle_sized_by_row_count(spark, tiny_dir):
    with session_settings(spark, {ROWS_PER_TASK_KEY: "2"}):
        sweep_df = evaluation.recall_sweep(spark, tiny_dir)
    merge_partitions, *input_partitions = count_pair_shuffle_partitions(sweep_df)
    assert merge_partitions > max(input_partitions)
    assert_rows_equal(sweep_df, evaluation.recall_sweep(spark, tiny_dir))


def test_repeat_rate_uses_one_pair_shuffle_sized_by_row_count(spark, tiny_dir):
    with session_settings(spark, {ROWS_PER_TASK_KEY: "2"}):
        repeat_rate_df = profiles.repeat_rate(spark, tiny_dir)
    assert count_pair_shuffle_partitions(repeat_rate_df) == [9]
    assert_rows_equal(repeat_rate_df, profiles.repeat_rate(spark, tiny_dir))
