import math

import numpy as np
import pytest

from civicstats.llm import jobs
from civicstats.llm.dimension_scan import (
    compute_critical_ratios,
    build_rotated_block,
    prune_candidate_pairs,
)
from civicstats.llm.neighbours import (
    LISTS_PER_SHELF,
    build_index,
    find_neighbours,
    search_index,
    assign_list_shards,
)
from tests.llm.samples import with_clashing_columns
from tests.support import read_rows, collect_tuples


def embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def compute_recall(result, vectors, query_ids, k):
    """Return recall@k, asserting that scores are exact and ranks are in order."""
    hits = 0
    for query_id in query_ids:
        scores = np.array([math.fsum(row) for row in vectors * vectors[query_id]])
        scores[query_id] = -np.inf
        ranks, ids, actual_scores = zip(
            *(row[1:] for row in result if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and actual_scores == pytest.approx(
            scores[list(ids)], rel=1e-12
        )
        assert list(ids) == sorted(ids, key=lambda vec_id: (-scores[vec_id], vec_id))
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(query_ids))


def test_pruning_drops_most_candidates_with_high_recall():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((2000, 64))
    rotation = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    scores = vectors[:50] @ vectors.T
    thresholds = np.sort(scores, axis=1)[:, -20]
    queries = build_rotated_block(np.arange(50), vectors[:50], rotation)
    block = build_rotated_block(np.arange(2000), vectors, rotation)
    query_indices, candidate_indices = prune_candidate_pairs(
        queries, thresholds, block, compute_critical_ratios(64, 0.005)
    )
    assert (
        len(query_indices) < 0.25 * scores.size
        and np.sum(
            scores[query_indices, candidate_indices] >= thresholds[query_indices]
        )
        >= 0.98 * 50 * 20
    )


def test_skewed_lists_yield_bounded_number_of_balanced_shards():
    sizes = np.array([*[100] * 200, 20_000, 0, *[100] * 200])
    shards_by_list = assign_list_shards(sizes)
    shard_counts = [len(shards) for shards in shards_by_list]
    loads = np.bincount(
        np.concatenate(shards_by_list), np.repeat(sizes / shard_counts, shard_counts)
    )
    assert (
        len(loads) < 1.5 * len(sizes) / LISTS_PER_SHELF
        and loads.max() < 1.5 * loads.mean()
    )
    assert loads.sum() == pytest.approx(sizes.sum())


def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((12, 40))[
        rng.integers(12, size=3000)
    ] + rng.standard_normal((3000, 40))
    vectors *= rng.uniform(0.2, 3, (3000, 1))
    vectors[::3] = vectors[0]
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    result = collect_tuples(
        search_index(
            build_index(vectors_df, 10, sample_size=1000),
            vectors_df.filter("vec_id % 50 = 0"),
            10,
        )
    )
    assert compute_recall(result, vectors, range(0, 3000, 50), 10) >= 0.93


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            collect_tuples(jobs.nearest_neighbours(spark, sample_dir)),
            vectors,
            range(0, len(rows), 20),
            20,
        )
        >= 0.93
    )


def test_exact_search_matches_brute_force(spark):
    vectors = np.random.default_rng(3).standard_normal((1500, 48))
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    result = collect_tuples(
        search_index(
            build_index(vectors_df, 10, lists=20),
            vectors_df.filter("vec_id % 10 = 0"),
            10,
            exact=True,
        )
    )
    assert compute_recall(result, vectors, range(0, 1500, 10), 10) == 1


def test_find_neighbours_accepts_mixed_dimensions_but_index_rejects_them(spark):
    vectors_df = embeddings(
        spark,
        enumerate(
            [[1.0, 0.0], [2.0, 1.0], [3.0, 1.0], [1.0, 1.0, 1.0], [1.0, 2.0, 3.0]]
        ),
    )
    assert collect_tuples(
        find_neighbours(vectors_df, vectors_df.filter("vec_id % 3 = 0"), 1)
    ) == [(0, 1, 2, 3.0), (3, 1, 4, 6.0)]
    with pytest.raises(ValueError, match="one length"):
        build_index(vectors_df, 1)
    with pytest.raises(ValueError, match="must have 2 numbers"):
        search_index(build_index(vectors_df.filter("vec_id < 3"), 1), vectors_df, 1)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
        (4, [-5.0, 0.0]),
    ]
    vectors_df = with_clashing_columns(
        embeddings(
            spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
        )
    )
    index = build_index(vectors_df, 5)
    queries_df = vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    assert collect_tuples(search_index(index, queries_df, 5)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert collect_tuples(
        search_index(index, queries_df, 3, skip_own=False), "rank", "vec_id"
    ) == [(1, 2), (2, 3), (3, 1)]
    assert collect_tuples(search_index(index, queries_df.limit(0), 5)) == []
    with pytest.raises(ValueError):
        search_index(index, queries_df, 6)


def test_empty_table(spark):
    index = build_index(embeddings(spark, []), 5)
    assert collect_tuples(search_index(index, embeddings(spark, [(1, [1.0])]), 5)) == []
