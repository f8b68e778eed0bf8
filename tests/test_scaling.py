"""Tests for the query plan properties that jobs rely on with large tables and skewed keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from civicstats.cli import jobs
from civicstats.operators.joins import broadcast_if_small, lookup, never_broadcast
from civicstats.operators.ranking import top_n_per_group, number_rows
from civicstats.plans import comparisons, dashboard, reports
from tests.support import executed_plan, collect_tuples

REPORTS = {*reports.__all__, *comparisons.__all__, *dashboard.__all__}
SINGLE_PASS_REPORTS = REPORTS - {"dashboard_refresh"}


def final_plan(df):
    df.collect()
    return executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).alias("key")
    return spark.range(30_000, numPartitions=8).select(
        "id", key, F.xxhash64("id").alias("noise")
    )


@pytest.mark.parametrize("name", sorted(SINGLE_PASS_REPORTS))
def test_report_uses_single_pruned_scan_with_pushdown_and_no_python_udfs(
    spark, odd_dir, configure, name
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    plan = final_plan(jobs()[name](spark, odd_dir))
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line]
    pushed_filters, _, read_schema = scan.partition("PushedFilters")[2].partition(
        "ReadSchema"
    )
    assert (
        "series" in pushed_filters
        and "loaded_at" not in read_schema
        and "value3" not in read_schema
    )
    assert "Python" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize("group", [["key"], ["key", "parity"]])
def test_window_group_limit_runs_before_shuffle(skewed, group):
    plan = final_plan(
        top_n_per_group(
            skewed.withColumn("parity", F.col("id") % 2), group, ["noise"], 3
        )
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_salts_hot_key_when_broadcast_is_disabled(skewed, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = skewed.withColumn("key", F.nullif("key", F.lit(1)))
    lookup_df = df.groupBy("key").count().filter("key IS NULL OR key < 400")
    joined_df = lookup(df, lookup_df, "key", how)
    assert collect_tuples(joined_df) == collect_tuples(df.join(lookup_df, "key", how))
    partition_sizes = joined_df.rdd.glom().map(len).collect()
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_lookup_on_small_table_salts_hot_key_unless_broadcast(spark, skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "8k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    lookup_df = spark.range(500).toDF("key")
    partition_sizes = (
        lookup(skewed, never_broadcast(lookup_df), "key", "inner")
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )
    plan = final_plan(lookup(skewed, lookup_df, "key", "inner"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_broadcast_if_small_respects_row_limit(spark, skewed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys_df = spark.range(100).toDF("key")
    broadcast_df, shuffled_df = (
        skewed.join(broadcast_if_small(keys_df, limit), "key") for limit in (100, 99)
    )
    assert "Broadcast" in final_plan(broadcast_df) and "Broadcast" not in final_plan(
        shuffled_df
    )
    assert collect_tuples(broadcast_df) == collect_tuples(shuffled_df)


def test_number_rows_spreads_skewed_group_across_partitions(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = skewed.withColumn("key", F.nullif("key", F.lit(0)))
    order_by = [F.desc("noise"), F.col("id")]
    expected_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    numbered_df = number_rows(df, ["key"], order_by, "rank")
    assert collect_tuples(numbered_df) == collect_tuples(expected_df)
    rows = collect_tuples(
        numbered_df.withColumn("task", F.spark_partition_id()), "key", "rank", "task"
    )
    assert len({partition_id for key, _, partition_id in rows if key is None}) > 1
