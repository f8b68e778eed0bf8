"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.operators.partitioning import is_small
from civicstats.sources.scratch import materialize

MAX_BROADCAST_ROWS = 100_000
KEY_BUCKETS = 2**16
# A bucket larger than this multiple of the mean is hot, and is salted into groups of that size.
SKEW_FACTOR = 4
MIN_ROWS_PER_SALT = 200
MAX_PUSHDOWN_VALUES = 100


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Left, inner or semi join ``rows`` to a lookup table with few rows per key, salting hot keys.

    Salting is skipped if ``rows`` is small or Spark plans a broadcast join. Otherwise one pass over the join key
    finds the hot keys; set ``costly`` to materialize ``rows`` before that pass if it is expensive to recompute.
    The join key columns must have the same types on both sides.
    """
    key = [key] if isinstance(key, str) else list(key)
    unsalted_join = rows.join(table, key, how)
    if is_small(rows) or _is_broadcast(unsalted_join):
        return unsalted_join
    rows = materialize(rows, "lookup") if costly else rows
    hot_buckets = _find_hot_buckets(rows, key)
    if hot_buckets is None:
        return rows.join(table, key, how)

    left, right = (
        side.join(hot_buckets, _bucket(key) == F.col("_bucket"), "left")
        for side in (rows, table)
    )
    # The partition id spreads duplicate rows across salts and, unlike a random salt, is stable across task retries.
    salt = F.coalesce(
        F.pmod(F.hash(F.spark_partition_id(), *rows.columns), "_salts"), F.lit(0)
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
    left = left.select(*rows.columns, salt.alias("_salt"))
    right = right.select(*table.columns, all_salts.alias("_salt"))
    return left.join(right, [*key, "_salt"], how).drop("_salt")


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Mark a narrow table for broadcast if it has at most ``max_rows`` rows; otherwise rebalance it."""
    head = table.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        # AQE only splits a skewed key if both sides of the join read directly from a shuffle.
        return table.hint("rebalance")
    return F.broadcast(table.sparkSession.createDataFrame(head, table.schema))


def build_pushdown_filter(wanted: DataFrame, column: str) -> Column:
    """Build a pre-join filter that keeps at least the rows whose ``column`` value occurs in ``wanted``.

    A small set of values becomes an IN list, so predicate pushdown can skip data in sorted Parquet files.
    If there are too many values or one is null, the filter matches every row.
    """
    values = [
        row[0]
        for row in wanted.select(column)
        .distinct()
        .limit(MAX_PUSHDOWN_VALUES + 1)
        .collect()
    ]
    return (
        F.lit(True)
        if len(values) > MAX_PUSHDOWN_VALUES or None in values
        else F.col(column).isin(values)
    )


def never_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a text-heavy table that is about as large as the other side.

    Spark estimates size from compressed files, which for repetitive text can be a hundredth of the actual size.
    """
    return table.hint("merge")


def _is_broadcast(joined: DataFrame) -> bool:
    """Return whether the topmost join is planned as a broadcast hash join. Does not trigger a Spark job."""
    node = joined._jdf.queryExecution().sparkPlan()
    while node.children().size() == 1:
        node = node.children().head()
    return node.nodeName() == "BroadcastHashJoin"


def _bucket(key: list[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS)).cast("int")


def _find_hot_buckets(rows: DataFrame, key: list[str]) -> DataFrame | None:
    """Return the hot hash buckets and their salt counts (at most ``KEY_BUCKETS`` rows), or None if there are none."""
    bucket_counts = rows.groupBy(_bucket(key).alias("bucket")).count().toArrow()
    sizes = bucket_counts["count"].to_numpy()
    num_salts = np.ceil(
        sizes / max(SKEW_FACTOR * sizes.sum() / KEY_BUCKETS, MIN_ROWS_PER_SALT)
    ).astype(np.int32)
    hot_buckets = pa.table(
        {"_bucket": bucket_counts["bucket"], "_salts": num_salts}
    ).filter(pa.array(num_salts > 1))
    return (
        F.broadcast(rows.sparkSession.createDataFrame(hot_buckets))
        if len(hot_buckets)
        else None
    )
