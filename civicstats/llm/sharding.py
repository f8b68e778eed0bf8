"""Range-partition a corpus into shards of near-equal byte size, using splitters from a size-weighted sample.

Documents are ordered by key and then by id. Splitters (range boundaries) divide that order into many more ranges
than there are shards. Range sizes are computed exactly, oversized ranges are resampled and split again, and each
shard is assigned a contiguous run of ranges. All row-level work uses built-in functions. Only the sample and the
range statistics are collected to the driver, and both are bounded by the number of ranges.
"""

from __future__ import annotations

import json
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from civicstats.sources.scratch import materialize

RANGES_PER_SHARD = 128
# Use more ranges for a large corpus, so that each is small enough for one task to sort.
RANGE_BYTES, MAX_RANGES = 2**30, 2**17
SAMPLES_PER_RANGE = 8
# A range is oversized if, excluding its largest record, it exceeds this multiple of the target size.
OVERSIZE_FACTOR = 1.75

_MIN_LONG = -(2**63)

Splitter = tuple[int, int]


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Add or replace the columns ``size``, ``shard`` and ``slot`` (the row's zero-based position in its shard).

    ``size`` is the text's byte length plus 1, so null and empty texts have size 1. ``key`` is an integer column,
    with nulls sorted first. It defaults to a hash of the text, which mixes sources and keeps duplicates adjacent.
    A skewed key too large for one range is split by ``doc_id``. A shard deviates from its target size by at most
    about ``2 / ranges_per_shard`` of that size plus one record. A very long text counts as one record, as do rows
    with the same key and id, which get consecutive slots. Small inputs may leave shards empty, and empty input
    returns no rows.
    """
    if not 1 <= shards <= MAX_RANGES or ranges_per_shard < 1:
        raise ValueError(
            f"shards must be from 1 to {MAX_RANGES}, and ranges_per_shard must be positive."
        )
    text = F.col("text").cast("string")
    size = F.coalesce(F.octet_length(text).cast("long"), F.lit(0)) + 1
    sort_cols = {
        "key": F.xxhash64(text) if key is None else key,
        "tie": F.col("doc_id"),
    }
    sort_key = F.struct(
        *(
            F.coalesce(col.cast("long"), F.lit(_MIN_LONG)).alias(name)
            for name, col in sort_cols.items()
        )
    )

    records = docs.groupBy(sort_key.alias("place")).agg(
        F.sum(size).alias("bytes"), F.count("*").alias("rows")
    )
    splitters, range_stats = _choose_splitters(
        materialize(records, "records"), shards * ranges_per_shard
    )
    assignments = _struct_array_literal(
        _assign_ranges_to_shards(range_stats, shards), "shard int, first_slot long"
    )

    # Make the temporary column name longer than any input column name to avoid collisions.
    range_col = "_" * max(map(len, docs.columns)) + "range"
    assignment = F.get(assignments, F.col(range_col))
    # Partition the window by range, so that a task sorts one range rather than a whole shard.
    slot = (
        assignment["first_slot"]
        + F.row_number().over(Window.partitionBy(range_col).orderBy(sort_key))
        - 1
    )
    docs_with_range = docs.withColumn(range_col, _find_range_index(sort_key, splitters))
    return docs_with_range.withColumns(
        {"size": size, "shard": assignment["shard"], "slot": slot}
    ).drop(range_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard, with each file sorted by slot."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _choose_splitters(
    records: DataFrame, wanted: int
) -> tuple[list[Splitter], list[Row]]:
    """Return splitters and range statistics, starting from a single range and splitting until none is oversized."""
    splitters, range_stats = [], _compute_range_stats(records, [])
    total_bytes = range_stats[0].bytes
    target_bytes = max(
        total_bytes / min(max(wanted, total_bytes // RANGE_BYTES), MAX_RANGES), 1
    )
    for seed in count():
        is_oversized = [
            stats.bytes - stats.largest > OVERSIZE_FACTOR * target_bytes
            for stats in range_stats
        ]
        if not any(is_oversized):
            return splitters, range_stats
        sample = _weighted_sample(
            records, splitters, is_oversized, target_bytes / SAMPLES_PER_RANGE, seed
        )
        splitter_set = set(splitters)
        for range_index, range_sample in groupby(sample, lambda row: row.range):
            _add_quantile_splitters(
                splitter_set,
                list(range_sample),
                round(range_stats[range_index].bytes / target_bytes),
            )
        splitters = sorted(splitter_set)
        range_stats = _compute_range_stats(records, splitters)


def _compute_range_stats(records: DataFrame, splitters: list[Splitter]) -> list[Row]:
    agg_exprs = (
        F.sum("bytes").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.max("bytes").alias("largest"),
    )
    range_stats = records.groupBy(
        _find_range_index(F.col("place"), splitters).alias("range")
    ).agg(*agg_exprs)
    stats_by_range = {row.range: row for row in range_stats.collect()}
    return [
        stats_by_range.get(i, Row(bytes=0, rows=0, largest=0))
        for i in range(len(splitters) + 1)
    ]


def _weighted_sample(
    records: DataFrame,
    splitters: list[Splitter],
    is_oversized: list[bool],
    bytes_per_sample: float,
    seed: int,
) -> list[Row]:
    """Sample about one record per ``bytes_per_sample`` bytes from the oversized ranges.

    The result is sorted, and each row's ``weight`` is the number of bytes it represents.
    """
    # Use a hash instead of a random number to stay deterministic across task retries.
    uniform = F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(2**52)) / 2**52
    sample = records.filter(uniform * bytes_per_sample < F.col("bytes")).withColumn(
        "range", _find_range_index(F.col("place"), splitters)
    )
    flags = _struct_array_literal(
        [(flag,) for flag in is_oversized], "overfull boolean"
    )
    sample = sample.filter(F.get(flags, F.col("range"))["overfull"])
    return sorted(
        sample.select(
            "range",
            "place.*",
            F.greatest("bytes", F.lit(bytes_per_sample)).alias("weight"),
        ).collect()
    )


def _add_quantile_splitters(
    splitters: set[Splitter], sample: list[Row], num_buckets: int
) -> None:
    """Add splitters at a range's weighted quantiles. A key is split by id only if it already starts a range."""
    bucket_weight = sum(row.weight for row in sample) / num_buckets
    cumulative_weight = 0.0
    bucket = None
    for row in sample:
        prev_bucket = bucket
        bucket = int((cumulative_weight + row.weight / 2) / bucket_weight)
        cumulative_weight += row.weight
        if prev_bucket is not None and bucket != prev_bucket:
            splitters.add(
                (row.key, row.tie if (row.key, _MIN_LONG) in splitters else _MIN_LONG)
            )


def _assign_ranges_to_shards(
    range_stats: list[Row], shards: int
) -> list[tuple[int, int]]:
    """Return ``(shard, first_slot)`` for each range, assigning it to the shard that contains its byte midpoint."""
    total_bytes = max(sum(stats.bytes for stats in range_stats), 1)
    byte_offset = 0
    next_slots = [0] * shards
    assignments = []
    for stats in range_stats:
        shard = min(
            (2 * byte_offset + stats.bytes) * shards // (2 * total_bytes), shards - 1
        )
        assignments.append((shard, next_slots[shard]))
        byte_offset += stats.bytes
        next_slots[shard] += stats.rows
    return assignments


def _find_range_index(place: Column, splitters: list[Splitter]) -> Column:
    """Return the number of splitters less than or equal to the sort key ``place``, using binary search."""
    splitter_array = _struct_array_literal(splitters, "key long, tie long")
    steps = F.lit([2**power for power in range(len(splitters).bit_length(), -1, -1)])

    def binary_search(sort_key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.try_element_at(splitter_array, index + step) <= sort_key, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    # Wrap the sort key in an array so that it is evaluated once rather than at every step.
    return F.transform(F.array(place), binary_search)[0]


def _struct_array_literal(rows: list[tuple], fields: str) -> Column:
    """Encode rows as one array-of-structs literal, which is far cheaper to plan than an expression per value."""
    names = [field.split()[0] for field in fields.split(",")]
    return F.from_json(
        F.lit(json.dumps([dict(zip(names, row)) for row in rows])),
        f"array<struct<{fields}>>",
    )
