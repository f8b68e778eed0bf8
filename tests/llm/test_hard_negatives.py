import math
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicstats.llm import jobs
from civicstats.llm.hard_negatives import mine_hard_negatives
from civicstats.llm.threshold_search import SortedListIndex
from civicstats.operators import nearest
from tests.llm.samples import with_clashing_columns
from tests.support import executed_plan, read_rows, collect_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_triplets(rows, is_anchor, k=5):
    """Compute the expected triplets by scoring every anchor against every row."""
    valid_by_id = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            entry = label, [math.floor(256 * x) for x in vector]
            valid_by_id[vec_id] = max(entry, valid_by_id.get(vec_id, entry))
    triplets = []
    for anchor in filter(is_anchor, valid_by_id):
        label, vector = valid_by_id[anchor]
        scored = sorted(
            (
                -sum(a * b for a, b in zip(vector, candidate)),
                vec_id,
                candidate_label == label,
            )
            for vec_id, (candidate_label, candidate) in valid_by_id.items()
            if vec_id != anchor and len(candidate) == len(vector)
        )
        for pos_score, pos_id in [
            (-score, vec_id) for score, vec_id, same_label in scored if same_label
        ][:k]:
            negatives = (
                (-score, neg_id)
                for score, neg_id, same_label in scored
                if not same_label
            )
            hard_negatives = [
                (score, neg_id)
                for score, neg_id in negatives
                if 80 * pos_score <= 100 * score <= 100 * pos_score
            ]
            triplets += [
                (anchor, pos_id, rank, neg_id, pos_score, score)
                for rank, (score, neg_id) in enumerate(hard_negatives[:k], 1)
            ]
    return sorted(triplets)


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 200), st.integers(0, 4), st.integers(1, 6))
def test_threshold_search_matches_brute_force(seed, num_vectors, dimensions, k):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (num_vectors, dimensions))
    anchor = rng.integers(-2, 3, dimensions)
    eligible = rng.random(num_vectors) < 0.8
    score_ranges = [(-99, 99), *map(tuple, rng.integers(-8, 12, (4, 2)))]
    ranked_rows = sorted(
        np.flatnonzero(eligible), key=lambda row: (-(vectors[row] @ anchor), row)
    )
    expected = [
        [row for row in ranked_rows if low <= vectors[row] @ anchor <= high][:k]
        for low, high in score_ranges
    ]
    assert [
        top_k.tolist()
        for top_k in SortedListIndex(vectors)
        .search(anchor, eligible, score_ranges, k)
        .best
    ] == expected


def test_threshold_search_stops_early_for_sparse_anchor():
    vectors = np.random.default_rng(0).integers(-256, 256, (20_000, 8))
    result = SortedListIndex(vectors).search(
        np.array([200, 0, 0, -90, 0, 0, 0, 0]), np.ones(20_000, bool), [(0, 10**9)], 5
    )
    assert len(result.best[0]) == 5 and result.random_accesses < 3_000


def test_sample_triplets_match_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_rows(sample_dir, "embeddings")
    ]
    triplets_df = jobs.hard_negatives(spark, sample_dir, anchor_step=20)
    assert (
        collect_tuples(triplets_df)
        == reference_triplets(rows, lambda vec_id: vec_id % 20 == 0)
        != []
    )
    assert "Cartesian" not in executed_plan(
        triplets_df
    ) and "NestedLoop" not in executed_plan(triplets_df)


@pytest.mark.parametrize("block_rows", [50_000, 17])
def test_handles_ties_duplicates_label_skew_and_edge_cases_across_block_sizes(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(nearest, "MAX_BLOCK_ROWS", block_rows)
    rng = Random(1)
    rows = [
        (n, [rng.randint(-2, 2) / 100 for _ in range(3)], rng.choice([0, 0, 1, 2]))
        for n in range(150)
    ]
    edge_cases = [
        None,
        [],
        [],
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
        [1.0],
        [0.9],
        [0.8],
    ]
    rows += [
        (200 + 3 * n + label, vector, label // 2)
        for n, vector in enumerate(edge_cases)
        for label in range(3)
    ]
    rows += [
        *rows[:9],
        (3, [0.5] * 3, 2),
        (None, [1.0] * 3, 0),
        (300, [1.0] * 3, None),
        (303, [0.01] * 3, 9),
    ]
    vectors_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).withColumn(
        "vector", F.lit(1)
    )
    triplets_df = mine_hard_negatives(vectors_df, F.col("vec_id") % 3 == 0)
    assert collect_tuples(triplets_df) == reference_triplets(
        rows, lambda vec_id: vec_id % 3 == 0
    )


def test_empty_table_returns_no_triplets(spark):
    assert (
        collect_tuples(
            mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True))
        )
        == []
    )


def test_raises_on_score_overflow(spark):
    with pytest.raises(Exception, match="too long to score exactly"):
        mine_hard_negatives(
            spark.createDataFrame([(1, [1e30], 0)], SCHEMA), F.lit(True)
        )
