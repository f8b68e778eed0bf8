"""Top-k inner product search within score ranges, using the threshold algorithm (Fagin, Lotem and Naor, 2003).

A block of candidates is indexed as one sorted list per dimension. Each list is scanned in descending order where the
anchor is positive and ascending order where it is negative, and new candidates are scored by random access. The last
values read give a *threshold*, an upper bound on the score of any unseen candidate. The search of a score range stops
once the threshold falls strictly below its k-th score; at equality, an unseen candidate with a smaller id could
still win the tie.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The sorted lists are scanned to this depth first, and the depth doubles on each iteration.
INITIAL_SCAN_DEPTH = 8


class SearchResult(NamedTuple):
    """Top-k row indices per score range (best first), ``scores`` by row index, and the number of random accesses."""

    best: list[np.ndarray]
    scores: np.ndarray
    random_accesses: int


class SortedListIndex:
    """An index of an integer matrix's rows, sorted by each column. Score ties go to the lower row index."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        ascending = np.argsort(vectors.T, axis=1, kind="stable").astype(np.int32)
        self.lists = np.stack([ascending, ascending[:, ::-1]])

    def search(
        self,
        anchor: np.ndarray,
        eligible: np.ndarray,
        score_ranges: Sequence[tuple[int, int]],
        k: int,
    ) -> SearchResult:
        """Return the top ``k`` of the ``eligible`` candidates in each inclusive ``(low, high)`` score range."""
        num_vectors = len(self.vectors)
        nonzero_dims = np.flatnonzero(anchor)
        unseen = eligible.copy()
        scores = np.zeros(num_vectors, np.int64)
        if not len(nonzero_dims):
            return SearchResult(
                [
                    np.flatnonzero(eligible)[: k * (low <= 0 <= high)]
                    for low, high in score_ranges
                ],
                scores,
                0,
            )

        directions = (anchor[nonzero_dims] > 0).astype(np.intp)
        top_k = [np.zeros(0, np.intp)] * len(score_ranges)
        min_scores = [low for low, _ in score_ranges]
        active_ranges, depth = [
            i for i, (low, high) in enumerate(score_ranges) if low <= high
        ], 0
        while active_ranges and unseen.any():
            start = depth
            depth = max(2 * depth, INITIAL_SCAN_DEPTH)
            scanned = self.lists[directions, nonzero_dims, start:depth]
            is_scanned = np.zeros(num_vectors, bool)
            is_scanned[scanned] = True
            new_indices = np.flatnonzero(is_scanned & unseen)
            unseen[new_indices] = False
            scores[new_indices] = new_scores = self.vectors[new_indices] @ anchor
            for i in active_ranges:
                qualifying = new_indices[
                    (new_scores >= min_scores[i]) & (new_scores <= score_ranges[i][1])
                ]
                if len(qualifying):
                    candidates = np.append(top_k[i], qualifying)
                    top_k[i] = candidates[
                        np.lexsort((candidates, -scores[candidates]))[:k]
                    ]
                    min_scores[i] = (
                        scores[top_k[i][-1]] if len(top_k[i]) == k else min_scores[i]
                    )
            threshold = (
                self.vectors[scanned[:, -1], nonzero_dims] @ anchor[nonzero_dims]
            )
            active_ranges = [i for i in active_ranges if threshold >= min_scores[i]]
        return SearchResult(top_k, scores, int(eligible.sum() - unseen.sum()))
