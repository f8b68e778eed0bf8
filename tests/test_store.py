from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from civicstats.sources import scratch
from civicstats.sources.merged import MergedTable
from civicstats.sources.store import MAX_APPENDS, Store
from tests.support import executed_plan, collect_tuples


@pytest.fixture
def sums(store):
    return MergedTable(
        store,
        "sums",
        ["key"],
        lambda df: df.groupBy("key").agg(F.sum("amount").alias("amount")),
    )


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, store):
    store.append("numbers", spark.range(5))
    store.replace("numbers", store.read("numbers").filter("id > 3"))
    store.append("numbers", spark.range(1))
    assert collect_tuples(Store(spark, store.root).read("numbers")) == [(0,), (4,)]
    assert [folder.number for folder in store.stale_folders("numbers")] == [1]


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        store.replace(
            "numbers", spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
        )
    assert collect_tuples(store.read("numbers")) == [(0,), (1,)]
    store.append("numbers", spark.range(1))
    assert collect_tuples(store.read("numbers")) == [(0,), (0,), (1,)]


def test_reading_missing_table_raises(store):
    assert not store.has("nothing")
    with pytest.raises(LookupError):
        store.read("nothing")


def test_batch_replay_is_idempotent_across_compaction(spark, store, sums):
    batch_df = spark.range(1, numPartitions=1).select(
        F.lit("k").alias("key"), F.lit(1).alias("amount")
    )
    for batch_id in range(MAX_APPENDS + 2):
        sums.merge(batch_df, tag=f"batch{batch_id}")
        sums.merge(batch_df, tag=f"batch{batch_id}")
    assert collect_tuples(sums.read()) == [("k", MAX_APPENDS + 2)]
    assert len(store.live_folders("sums")) == 2


def test_small_batches_are_compacted_without_rewriting_large_folder(
    spark, store, sums, monkeypatch
):
    monkeypatch.setattr("civicstats.sources.store.MAX_APPENDS", 2)
    sums.merge(spark.range(100_000).selectExpr("id AS key", "1 AS amount"))
    base_folders = store.live_folders("sums")
    for _ in range(3):
        sums.merge(spark.range(1).selectExpr("id AS key", "1 AS amount"))
    assert store.live_folders("sums")[:-1] == base_folders
    assert (
        collect_tuples(sums.read().filter("amount > 1")) == [(0, 4)]
        and sums.read().count() == 100_000
    )


def test_small_merge_reaggregates_only_affected_keys(spark, sums):
    base_df = spark.range(50_000).select(
        F.nullif("id", F.lit(0)).alias("key"), F.lit(1).alias("amount")
    )
    sums.merge(base_df)
    sums.merge(
        spark.createDataFrame([(None, 1), (7, 2), (-1, 5)], "key long, amount int")
    )
    merged_df = sums.read()
    assert "LeftAnti" in executed_plan(merged_df)
    assert (
        collect_tuples(merged_df.filter("amount > 1")) == [(None, 2), (-1, 5), (7, 3)]
        and merged_df.count() == 50_001
    )


def test_scratch_space_uses_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Store(spark).root.startswith(f"file:{checkpoint_dir}")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3), "numbers").inputFiles()
    )


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
