"""MaxScore top-k search (Turtle and Flood, 1995) over one segment's posting lists, run within a task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from civicstats.functions.scoring import SCORE_SCALE

# Scores within this tolerance may tie after rounding, so they must not be pruned.
SCORE_TOLERANCE = 2 / SCORE_SCALE


class QueryTerm(NamedTuple):
    """A bigram's query ``weight`` and posting list: ascending ``chunks``, their ``weights`` and an upper bound."""

    weight: float
    chunks: np.ndarray
    weights: np.ndarray
    max_weight: float


def find_top_k_candidates(
    terms: Sequence[QueryTerm], filter_mask: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a superset of the top ``limit`` chunks in ``filter_mask``, their exact scores and the postings read count.

    Posting lists with the highest score bound per posting are scanned first, raising the top-k threshold. Once the
    remaining lists cannot bring a new chunk up to the threshold, they are only probed for existing candidates.
    """
    terms = sorted(
        terms, key=lambda term: len(term.chunks) / (term.weight * term.max_weight)
    )
    weights, max_weights = (
        np.array([(term.weight, term.max_weight) for term in reversed(terms)])
        .reshape(-1, 2)
        .T
    )
    # Chunk weights are L2-normalised, which gives a second upper bound on the remaining lists' contribution.
    upper_bounds = (
        np.minimum(np.cumsum(weights * max_weights), np.sqrt(np.cumsum(weights**2)))[
            ::-1
        ]
        + SCORE_TOLERANCE
    )
    scores = np.zeros(len(filter_mask))
    threshold = 0.0
    terms_scanned = 0
    postings_read = 0
    while terms_scanned < len(terms) and upper_bounds[terms_scanned] >= threshold:
        term, terms_scanned = terms[terms_scanned], terms_scanned + 1
        scores[term.chunks] = new_scores = (
            scores[term.chunks] + term.weight * term.weights * filter_mask[term.chunks]
        )
        threshold = max(threshold, _kth_largest_score(new_scores, limit))
        postings_read = postings_read + len(new_scores)

    chunks = np.flatnonzero(scores)
    scores = scores[chunks]
    for term, upper_bound in zip(terms[terms_scanned:], upper_bounds[terms_scanned:]):
        is_candidate = scores + upper_bound >= max(
            threshold, _kth_largest_score(scores, limit)
        )
        chunks = chunks[is_candidate]
        scores = scores[is_candidate]
        positions = np.searchsorted(term.chunks, chunks).clip(max=len(term.chunks) - 1)
        scores += (
            term.weight * term.weights[positions] * (term.chunks[positions] == chunks)
        )
        postings_read += len(chunks)
    return chunks, scores, postings_read


def _kth_largest_score(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) >= k else 0.0
