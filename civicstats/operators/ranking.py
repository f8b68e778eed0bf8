"""Skew-tolerant top-N selection, deduplication and row numbering within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstats.operators.partitioning import is_small
from civicstats.sources.scratch import materialize

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col`` if given.

    Spark rewrites the filter as a group limit that runs before the shuffle, so a task emits at most
    ``n`` rows of a hot key. This applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    # Sorting is faster when the first column decides most comparisons, so prefix composite keys with their hash.
    partition_cols = [F.xxhash64(*keys), *keys] if len(keys) > 1 else keys
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order)
    )
    top_rows = df.withColumn(rank_col or "_rank", row_number).filter(
        F.col(rank_col or "_rank") <= n
    )
    return top_rows if rank_col else top_rows.drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], *version_cols: str) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols`` with nulls lowest."""
    return top_n_per_group(df, keys, [F.desc(column) for column in version_cols], 1)


def latest_by_id(df: DataFrame, keys: Sequence[str], unique_id: str) -> DataFrame:
    """Return the row with the highest ``unique_id`` for each key. Intended for rows that hold entire files.

    The latest ids are computed from the narrow columns alone. The wide rows are then semi-joined on their
    evenly distributed id, which avoids shuffling all files of one key to the same task.
    """
    latest_ids = (
        df.groupBy(*keys).agg(F.max(unique_id).alias(unique_id)).select(unique_id)
    )
    return df.join(latest_ids, unique_id, "left_semi")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    rank_col: str,
    data_type: str = "int",
) -> DataFrame:
    """Number the rows of each group from 1 without shuffling a large group to a single task.

    Rows are range-partitioned by group and sort order, then numbered within each partition. A group that spans
    partitions is offset by its row count in the preceding ones.
    """
    if is_small(df):
        return df.withColumn(
            rank_col,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order))
            .cast(data_type),
        )
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range bounds are sampled, so materialise to give both downstream steps the same partitioning.
    partitioned = materialize(partitioned, "ranges").withColumn(
        "_group", F.struct(*keys)
    )
    preceding = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum(F.count("*")).over(preceding).alias("_shift"))
        .filter(F.col("_shift").isNotNull())
    )
    row_number = F.row_number().over(
        Window.partitionBy("_range", *keys).orderBy(*order)
    )
    # Only a partition's first group can start in an earlier one, so there is at most one offset per shuffle partition.
    return partitioned.join(F.broadcast(offsets), ["_group", "_range"], "left").select(
        *df.columns,
        (row_number + F.coalesce("_shift", F.lit(0))).cast(data_type).alias(rank_col),
    )
