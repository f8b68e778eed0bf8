"""Helpers that tune partitioning and parallelism to the input size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.session import tuned
from civicstats.sources.scratch import materialize

# An input is small if its total file size is within this multiple of Spark's broadcast threshold.
SMALL_INPUT_FACTOR = 8
# Below MIN_SPREAD_BYTES a shuffle costs more than it saves. Above SPLIT_BYTES per core, a scan has enough splits.
MIN_SPREAD_BYTES = 2**19
SPLIT_BYTES = 2**22

# Number of narrow rows that one task can group, sort and join repeatedly without spilling.
ROWS_PER_TASK = 250_000
# Skew limit: skip co-location if rows that must share a partition exceed this multiple of ROWS_PER_TASK.
MAX_PARTITION_FACTOR = 8
SIZE_BUCKETS = 2**16
TASK_COLUMN = "_task"

# This many compressed bytes of short cells expand to a few hundred megabytes when sorted or hashed.
SMALL_TASK_BYTES = 2**23
MAX_SHUFFLE_PARTITIONS = 2**15


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files without triggering a job."""
    return sum(_scan_sizes(rows))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return Spark's auto-broadcast join threshold in bytes; negative if auto-broadcast is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is too small to justify an extra job to split hot keys."""
    return input_bytes(rows) <= SMALL_INPUT_FACTOR * broadcast_threshold(
        rows.sparkSession
    )


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores only if the input is small, since Spark would read it in one or two tasks."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, key)
        if MIN_SPREAD_BYTES < input_bytes(rows) < cores * SPLIT_BYTES
        else rows
    )


def estimate_task_count(*inputs: DataFrame) -> int:
    """Estimate tasks for an expensive stage: one per core, scaling with input up to the shuffle partition count."""
    spark = inputs[0].sparkSession
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        min(max_tasks, sum(map(input_bytes, inputs)) // SPLIT_BYTES),
    )


def task_count_for_size(spark: SparkSession, size: int, per_task: int) -> int:
    """Return the task count needed to use every core with at most ``per_task`` units of work per task."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / per_task))


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily configure Spark so that a larger input increases the task count rather than the task size.

    Spark sizes tasks by compressed bytes, but short cells expand about 20x in a sort or hash table. This caps file
    splits and shuffle reads at ``SMALL_TASK_BYTES`` and raises the shuffle partition count to match. Settings that
    already give smaller tasks are preserved, and nothing changes if the input is small or its size is unknown.
    """
    spark = rows.sparkSession
    total_bytes = sum(
        size for size in _scan_sizes(rows) if size < spark._jconf.defaultSizeInBytes()
    )
    if total_bytes <= SMALL_TASK_BYTES:
        yield
        return

    def get_capped_conf(key: str) -> tuple[str, str]:
        current_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                spark.conf.get(key)
            )
        )
        return key, str(min(current_bytes, SMALL_TASK_BYTES))

    # Shuffle data compresses worse than Parquet. AQE coalesces any partitions that turn out small.
    required_partitions = min(
        math.ceil(2 * total_bytes / SMALL_TASK_BYTES), MAX_SHUFFLE_PARTITIONS
    )
    num_partitions = max(
        required_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with (
        tuned(spark, *get_capped_conf("spark.sql.files.maxPartitionBytes")),
        tuned(
            spark, *get_capped_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        ),
        tuned(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
    ):
        yield


def materialize_in_small_tasks(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame under :func:`small_tasks` and read it back from the shared scratch directory."""
    with small_tasks(rows):
        return materialize(rows, label)


def co_locate(rows: DataFrame, group_col: str, *subkeys: Column | str) -> DataFrame:
    """Shuffle once into bounded partitions, co-locating rows with the same ``group_col`` and ``subkeys``.

    Intended for nearly unique keys, where map-side aggregation fills memory without reducing the shuffle. Subsequent
    aggregations, windows and joins whose keys include :func:`task_key` need no further shuffle. A small group stays in
    one partition, which compresses best, and a large one is split by its subkeys. Sizes are computed in one pass over
    the key columns. If all rows fit in one task, or a hot key would overload its task, the input is returned unchanged
    and left to Spark's two-phase aggregation.
    """
    group_hash = F.xxhash64(group_col)
    key_hash = F.xxhash64(group_col, *subkeys)
    group_bucket, key_bucket = (
        F.pmod(hash_col, F.lit(SIZE_BUCKETS)) for hash_col in (group_hash, key_hash)
    )
    buckets = rows.select(
        F.explode(F.array(group_bucket, key_bucket + SIZE_BUCKETS)).alias("bucket")
    )
    bucket_counts = buckets.groupBy("bucket").count().toArrow()
    sizes = np.zeros(2 * SIZE_BUCKETS, np.int64)
    sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    group_sizes, key_sizes = np.split(sizes, 2)
    if (
        key_sizes.sum() <= ROWS_PER_TASK
        or key_sizes.max() - key_sizes.mean() > MAX_PARTITION_FACTOR * ROWS_PER_TASK
    ):
        return rows
    is_large_group = group_bucket.isin(
        np.flatnonzero(group_sizes > ROWS_PER_TASK / 4).tolist()
    )
    num_tasks = task_count_for_size(
        rows.sparkSession, int(key_sizes.sum()), ROWS_PER_TASK
    )
    partition_id = F.pmod(
        F.when(is_large_group, key_hash).otherwise(group_hash), F.lit(num_tasks)
    ).cast("int")
    return rows.withColumn(TASK_COLUMN, partition_id).repartitionById(
        num_tasks, TASK_COLUMN
    )


def task_key(rows: DataFrame) -> list[str]:
    """Return the partition column added by :func:`co_locate` as a list, or an empty list if it is absent."""
    return [TASK_COLUMN] if TASK_COLUMN in rows.columns else []


def _scan_sizes(rows: DataFrame) -> list[int]:
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    ]
