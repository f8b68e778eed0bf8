"""Mergeable frequent-item summaries for many columns (Misra and Gries, 1982; Agarwal et al., 2012).

For each column, a summary holds at most ``capacity`` counters (``cell_text``, ``estimate``), plus one row with a null
``cell_text`` for the residual count. Compaction subtracts the estimate ranked ``capacity + 1`` from every counter.
Estimates therefore never overcount and, after any number of merges, undercount by at most the residual divided by
``capacity + 1``. Every value that makes up more than ``1 / (capacity + 1)`` of its column is retained.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstats.operators.joins import broadcast_if_small, lookup
from civicstats.operators.ranking import top_n_per_group
from civicstats.sources.scratch import materialize

# Retains every value above 0.1% of a column. Up to this size, Spark also applies a merge's top-N limit before the shuffle.
CAPACITY = 999
# Number of cells a task buffers before compacting its counters.
CELLS_PER_STEP = 2**20
MAX_BROADCAST_HASHES = 2**21


def summarize(
    cells: DataFrame,
    previous_summary: DataFrame | None = None,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Summarize the ``cell_text`` values, which must be non-null, and merge in ``previous_summary`` if given.

    All other columns identify the cell's source column. Each task emits only a summary of its own partition.
    """
    group_cols = cells.drop("cell_text").columns
    unit_counts = cells.select(
        *group_cols, "cell_text", F.lit(1).cast("long").alias("estimate")
    )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, pending_count = [], 0
        for batch in batches:
            buffer.append(pa.record_batch(batch.columns, batch.schema.names))
            if (pending_count := pending_count + len(batch)) >= CELLS_PER_STEP:
                buffer = list(_merge_partition_summaries(buffer, group_cols, capacity))
                pending_count = 0
        yield from (
            _merge_partition_summaries(buffer, group_cols, capacity) if buffer else ()
        )

    partition_summaries = unit_counts.mapInArrow(
        summarize_partition, unit_counts.schema.toNullable()
    )
    return merge_summaries(
        (
            partition_summaries
            if previous_summary is None
            else partition_summaries.unionByName(previous_summary)
        ),
        capacity,
    )


def merge_summaries(summaries: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Merge the rows of several summaries into a single summary."""
    group_cols = summaries.drop("cell_text", "estimate").columns
    estimate = F.col("estimate")
    counters = materialize(
        summaries.groupBy(*group_cols, "cell_text").agg(
            F.sum(estimate).alias("estimate")
        ),
        "counters",
    )
    top_counters = top_n_per_group(
        counters.dropna(subset="cell_text"),
        group_cols,
        [estimate.desc(), "cell_text"],
        capacity + 1,
        "rank",
    )
    decrement = F.max(F.when(F.col("rank") > capacity, estimate).otherwise(0)).over(
        Window.partitionBy(group_cols)
    )
    retained_counters = (
        top_counters.withColumn("estimate", estimate - decrement)
        .filter(estimate > 0)
        .drop("rank")
    )
    residuals = (
        counters.union(retained_counters.withColumn("estimate", -estimate))
        .groupBy(group_cols)
        .agg(F.sum(estimate).alias("estimate"))
    )
    return retained_counters.unionByName(residuals, allowMissingColumns=True)


def find_heavy_hitters(
    summary: DataFrame, cells: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Return exactly the values that make up more than ``1 / (capacity + 1)`` of their column's ``cells``.

    Each row has the exact ``frequency`` and the ``estimate``. Only values in the summary are counted, so the shuffle
    size does not grow with column cardinality.
    """
    key_cols = summary.drop("estimate").columns
    summary_with_totals = summary.withColumn(
        "cells", F.sum("estimate").over(Window.partitionBy(key_cols[:-1]))
    )
    hashes = broadcast_if_small(
        summary.select(F.xxhash64(*key_cols).alias("hash")), MAX_BROADCAST_HASHES
    )
    candidates = lookup(
        cells.withColumn("hash", F.xxhash64(*key_cols)), hashes, "hash", "left_semi"
    )
    # A struct key makes the join null-safe, since the fields that identify a column may be null.
    join_key = F.struct(key_cols).alias("key")
    frequencies = (
        candidates.groupBy(join_key)
        .agg(F.count("*").alias("frequency"))
        .join(summary_with_totals.select("*", join_key), "key")
    )
    is_frequent = F.col("frequency") * (capacity + 1) > F.col("cells")
    return frequencies.filter(is_frequent).select(
        *key_cols, "frequency", "cells", "estimate"
    )


def _merge_partition_summaries(
    batches: list[pa.RecordBatch], group_cols: Sequence[str], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Merge the summaries within one partition. This is the Arrow equivalent of :func:`merge_summaries`."""
    table = pa.Table.from_batches(batches)
    counters = table.group_by([*group_cols, "cell_text"], use_threads=False).aggregate(
        [("estimate", "sum")]
    )
    grouped = counters.group_by(group_cols, use_threads=False).aggregate(
        [("cell_text", "list"), ("estimate_sum", "list")]
    )
    for *group_values, texts, counts in zip(
        *grouped.select([*group_cols, "cell_text_list", "estimate_sum_list"]).columns
    ):
        texts, counts = texts.values, counts.values.to_numpy()
        estimates = counts * texts.is_valid().to_numpy(zero_copy_only=False)
        estimates -= (
            np.partition(estimates, -capacity - 1)[-capacity - 1]
            if len(estimates) > capacity
            else 0
        )
        retained_indices = np.flatnonzero(estimates > 0)
        texts = pa.concat_arrays(
            [texts.take(retained_indices), pa.nulls(1, texts.type)]
        )
        estimates = np.append(
            estimates[retained_indices],
            counts.sum() - estimates[retained_indices].sum(),
        )
        yield pa.record_batch(
            [
                *(pa.repeat(value, len(texts)) for value in group_values),
                texts,
                estimates,
            ],
            table.column_names,
        )
