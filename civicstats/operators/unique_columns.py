"""Discover all minimal unique column combinations for many tables at once.

The *difference set* of two records is the set of columns in which they differ. A column combination is unique if and
only if it intersects every difference set, so the candidate keys are the minimal hitting sets of the difference sets
found so far. The initial difference sets come from blocks of records. Spark then validates the candidates against all
records, and each violation yields a new difference set that extends only the failed candidates (Birnick et al.,
VLDB 2020). This avoids enumerating all record pairs or all column combinations.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstats.operators.joins import lookup
from civicstats.operators.partitioning import estimate_task_count
from civicstats.operators.ranking import top_n_per_group
from civicstats.sources.scratch import materialize

BLOCK_RECORDS = 2_000
# One record pair is enough to reject a candidate, but sampling more reduces the number of validation passes.
PAIRS_PER_FAILURE = 32


def find_minimal_keys(records: DataFrame) -> DataFrame:
    """Return each minimal unique ``key`` (ascending column positions) per ``table_id``, with its ``distinct_rows`` count.

    Records must be deduplicated and have a unique ``record_id``. Their ``cells`` arrays must contain no nulls and have
    the same length within a table. A single-record table has no keys.
    """
    row_counts = (
        records.groupBy("table_id")
        .agg(F.count("*").alias("distinct_rows"))
        .filter("distinct_rows > 1")
    )
    row_counts = materialize(row_counts, "sizes")
    block = F.pmod(F.xxhash64("cells"), F.ceil(F.col("distinct_rows") / BLOCK_RECORDS))
    blocks = lookup(records, row_counts, "table_id", "inner").select(
        "table_id", "cells", block.alias("block")
    )
    blocks = blocks.repartition(
        estimate_task_count(records), "table_id", "block"
    ).groupBy("table_id", "block")
    difference_sets = materialize(
        blocks.applyInArrow(
            _find_block_difference_sets, "table_id long, columns array<int>"
        ),
        "evidence",
    )

    # Tables that fit in a single block are already fully validated.
    large_tables = row_counts.filter(F.col("distinct_rows") > BLOCK_RECORDS)
    candidates = seen_candidates = materialize(
        _generate_candidate_keys(
            difference_sets.join(large_tables, "table_id", "left_semi")
        ),
        "trials",
    )
    while not candidates.isEmpty():
        counterexamples = materialize(
            _find_counterexamples(records, candidates), "evidence"
        )
        difference_sets = difference_sets.union(counterexamples)
        next_candidates = _generate_candidate_keys(
            difference_sets.join(counterexamples, "table_id", "left_semi")
        )
        candidates = materialize(
            next_candidates.join(seen_candidates, ["table_id", "key"], "left_anti"),
            "trials",
        )
        seen_candidates = seen_candidates.union(candidates)
    return _generate_candidate_keys(difference_sets).join(row_counts, "table_id")


def _generate_candidate_keys(difference_sets: DataFrame) -> DataFrame:
    @F.arrow_udf("array<array<int>>")
    def compute_hitting_sets(sets_per_table: pa.Array) -> pa.Array:
        keys_per_table = (
            reduce(_extend_hitting_sets, sorted(table_sets, key=len), [frozenset()])
            for table_sets in sets_per_table.to_pylist()
        )
        return pa.array(
            [list(map(sorted, keys)) for keys in keys_per_table],
            pa.list_(pa.list_(pa.int32())),
        )

    grouped_sets = difference_sets.groupBy("table_id").agg(
        F.collect_set("columns").alias("differences")
    )
    return grouped_sets.select(
        "table_id", F.explode(compute_hitting_sets("differences")).alias("key")
    )


def _find_counterexamples(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return difference sets for sampled record pairs that collide on a candidate ``key``. Unique keys yield no rows."""
    key_values = F.transform("key", lambda position: F.col("cells")[position])
    groups = lookup(records, candidates, "table_id", "inner").groupBy(
        "table_id", "key", key_values
    )
    pairs = groups.agg(
        F.min("record_id").alias("one"), F.max("record_id").alias("other")
    ).filter("one < other")
    pairs = top_n_per_group(
        pairs, ["table_id", "key"], [F.xxhash64("one", "other")], PAIRS_PER_FAILURE
    )
    pair_record_ids = (
        pairs.select("one", "other")
        .distinct()
        .withColumn("record_id", F.explode(F.array("one", "other")))
    )
    records_by_pair = records.join(pair_record_ids, "record_id").groupBy(
        "table_id", "one", "other"
    )
    diff_mask = F.zip_with(
        F.min("cells"), F.max("cells"), lambda left, right: left != right
    )
    diff_positions = F.array_compact(
        F.transform(diff_mask, lambda differs, position: F.when(differs, position))
    )
    return records_by_pair.agg(diff_positions.alias("columns")).select(
        "table_id", "columns"
    )


def _find_block_difference_sets(block: pa.Table) -> pa.Table:
    """Find enough difference sets to guarantee that every hitting set is a unique key within the block."""
    codes = (
        block["cells"]
        .combine_chunks()
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
        .reshape(len(block), -1)
    )
    keys, unique_keys, difference_sets = [frozenset()], set(), []
    while untested_keys := [key for key in keys if key not in unique_keys]:
        key_positions = sorted(key := min(untested_keys, key=len))
        # Sorting by the candidate key makes records with duplicate key values adjacent.
        diff_mask = (
            np.diff(
                codes[np.lexsort(codes[:, key_positions].T)] if key else codes, axis=0
            )
            != 0
        )
        if len(violations := diff_mask[~diff_mask[:, key_positions].any(axis=1)]):
            difference_sets.append(
                np.flatnonzero(violations[violations.sum(axis=1).argmin()]).tolist()
            )
            keys = _extend_hitting_sets(keys, difference_sets[-1])
        else:
            unique_keys.add(key)
    table_id = pa.repeat(block["table_id"][0], len(difference_sets))
    return pa.table(
        {
            "table_id": table_id,
            "columns": pa.array(difference_sets, pa.list_(pa.int32())),
        }
    )


def _extend_hitting_sets(
    keys: list[frozenset], difference: Iterable[int]
) -> list[frozenset]:
    """Extend the minimal hitting sets in ``keys`` to also intersect ``difference``, pruning non-minimal results."""
    valid_keys = [key for key in keys if not key.isdisjoint(difference)]
    extended_keys = (
        key | {column}
        for key in keys
        if key.isdisjoint(difference)
        for column in difference
    )
    return valid_keys + [
        key
        for key in extended_keys
        if not any(valid_key <= key for valid_key in valid_keys)
    ]
