"""Scan a block of vectors a few dimensions at a time, pruning candidates early with a hypothesis test.

A candidate ``c`` can exceed the inner product ``threshold`` for a query ``q`` only if their squared distance is below
``|q|^2 + |c|^2 - 2 * threshold``. After a random rotation, the fraction of a squared distance in the first ``d`` of
``n`` dimensions follows a Beta(d/2, (n-d)/2) distribution. A partial distance above that distribution's upper
quantile therefore rejects the candidate at a known significance level (based on Gao and Long, 2023).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

COLUMN_BLOCK_WIDTH = 16
# Maximum number of vector components gathered at once.
MAX_CELLS = 2**22
# While more than this fraction of the pairs remains unpruned, a matrix product is cheaper than gathering them.
DENSITY_THRESHOLD = 1 / 8


class VectorBlock(NamedTuple):
    """Ids, original vectors, and rotated vectors with shape (column block, vector, dimension)."""

    ids: np.ndarray
    vectors: np.ndarray
    columns: np.ndarray


class Hits(NamedTuple):
    """Scored query-candidate pairs, stored as three parallel arrays."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def build_rotated_block(
    ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray
) -> VectorBlock:
    """Rotate vectors and split them into column blocks. The last is omitted, as pairs that reach it are scored exactly."""
    n_blocks = (len(rotation) - 1) // COLUMN_BLOCK_WIDTH
    rotated = vectors @ rotation[:, : n_blocks * COLUMN_BLOCK_WIDTH]
    return VectorBlock(
        ids,
        vectors,
        rotated.reshape(len(ids), n_blocks, COLUMN_BLOCK_WIDTH)
        .transpose(1, 0, 2)
        .copy(),
    )


def compute_critical_ratios(dimensions: int, significance: float) -> list[float]:
    """Return, per column block, the partial-to-total squared distance ratio exceeded with probability ``significance``."""
    ratios = np.linspace(0, 1, 10_001)[1:-1]
    critical_ratios = []
    for scanned_dims in range(COLUMN_BLOCK_WIDTH, dimensions, COLUMN_BLOCK_WIDTH):
        log_density = (scanned_dims / 2 - 1) * np.log(ratios) + (
            (dimensions - scanned_dims) / 2 - 1
        ) * np.log1p(-ratios)
        cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
        critical_ratios.append(
            np.append(ratios, 1.0)[
                np.searchsorted(
                    cumulative_mass, (1 - significance) * cumulative_mass[-1], "right"
                )
            ]
        )
    return critical_ratios


def scan(
    queries: VectorBlock,
    thresholds: np.ndarray,
    block: VectorBlock,
    critical_ratios: list[float],
    k: int,
    exclude_self: bool,
) -> Hits:
    """Return each query's top ``k`` hits in a block, among the candidates that meet its score threshold.

    Candidates are processed in batches of increasing size, and each batch's results raise the thresholds for the next.
    """
    scores = np.full((len(queries.ids), len(block.ids)), -np.inf)
    start = 0
    max_batch_size = max(MAX_CELLS // queries.vectors.size, 1)
    while start < len(block.ids):
        batch_slice = slice(start, start + min(max(start, 2 * k), max_batch_size))
        batch = VectorBlock(
            block.ids[batch_slice],
            block.vectors[batch_slice],
            block.columns[:, batch_slice],
        )
        query_idx, candidate_idx = prune_candidate_pairs(
            queries, thresholds, batch, critical_ratios
        )
        if exclude_self:
            not_self = queries.ids[query_idx] != batch.ids[candidate_idx]
            query_idx = query_idx[not_self]
            candidate_idx = candidate_idx[not_self]
        # Sum from left to right so that identical vectors get identical scores regardless of their position.
        scores[query_idx, start + candidate_idx] = np.cumsum(
            queries.vectors[query_idx] * batch.vectors[candidate_idx], axis=1
        )[:, -1]
        start += len(batch.ids)
        if start >= k:
            thresholds = np.maximum(
                thresholds, np.partition(scores[:, :start], -k, axis=1)[:, -k]
            )
    query_idx, candidate_idx = np.nonzero(
        (scores >= thresholds[:, None]) & (scores > -np.inf)
    )
    return top_k_hits(
        [
            Hits(
                queries.ids[query_idx],
                block.ids[candidate_idx],
                scores[query_idx, candidate_idx],
            )
        ],
        k,
    )


def prune_candidate_pairs(
    queries: VectorBlock,
    thresholds: np.ndarray,
    block: VectorBlock,
    critical_ratios: list[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass every partial distance test."""
    squared_norm_sums = np.add.outer(
        _squared_norms(queries.vectors), _squared_norms(block.vectors)
    )
    # The tolerance prevents rounding errors from pruning a candidate that ties with the threshold.
    max_distances = (squared_norm_sums * (1 + 1e-9) - 2 * thresholds[:, None]).ravel()
    pairs = np.arange(squared_norm_sums.size)
    partial_distances = np.zeros(squared_norm_sums.size)
    for query_columns, candidate_columns, ratio in zip(
        queries.columns, block.columns, critical_ratios
    ):
        partial_distances += _squared_distances(query_columns, candidate_columns, pairs)
        unpruned_idx = np.flatnonzero(partial_distances <= ratio * max_distances)
        pairs = pairs[unpruned_idx]
        partial_distances = partial_distances[unpruned_idx]
        max_distances = max_distances[unpruned_idx]
    return np.divmod(pairs, len(block.ids))


def top_k_hits(hit_batches: list[Hits], k: int) -> Hits:
    """Return the top ``k`` hits per query, breaking ties by smaller id. Duplicate ids keep only their best score."""
    query_id, vec_id, score = map(np.concatenate, zip(*hit_batches))
    order = np.lexsort((-score, vec_id, query_id))
    is_duplicate = (np.diff(query_id[order]) == 0) & (np.diff(vec_id[order]) == 0)
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    order = order[np.lexsort((-score[order], query_id[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_id[order], query_id[order]) < k
    ]
    return Hits(query_id[order], vec_id[order], score[order])


def _squared_distances(
    queries: np.ndarray, candidates: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute squared distances within one column block. ``pairs`` holds flat indices in query-major order."""
    if len(pairs) > DENSITY_THRESHOLD * len(queries) * len(candidates):
        return (
            np.add.outer(_squared_norms(queries), _squared_norms(candidates))
            - 2 * queries @ candidates.T
        ).take(pairs)
    query_idx, candidate_idx = np.divmod(pairs, len(candidates))
    return _squared_norms(
        queries.take(query_idx, axis=0) - candidates.take(candidate_idx, axis=0)
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
