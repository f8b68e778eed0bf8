"""Score one bounded tile of questions against its chunks within a task.

A *scorer* takes the question features, the chunk features and the result limit. It yields blocks of
question indices, the ascending indices of their top-k candidate chunks, and the corresponding
score matrix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from civicstats.functions.vectors import encode_bigrams, as_normalized_matrix

ScoreBlocks = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
Scorer = Callable[[pa.ChunkedArray, pa.ChunkedArray, int], ScoreBlocks]

SCORES_PER_BATCH = 2_000_000
# Round scores to this many decimals before ranking so floating-point noise does not break ties.
SCORE_DECIMALS = 9
SCORE_SCALE = 10**SCORE_DECIMALS
NO_MATCH = -np.inf

QUESTIONS_PER_PIVOT = 64
INITIAL_CANDIDATES = 256
# In radians. Exceeds both the arccos error and the angle between two scores that round to the same value.
ANGLE_TOLERANCE = 1e-4


def cosine_scorer(
    question_vectors: pa.ChunkedArray, chunk_vectors: pa.ChunkedArray, limit: int
) -> ScoreBlocks:
    """Compute double-precision cosine similarity, pruning chunks that provably cannot be in the top ``limit``."""
    questions = as_normalized_matrix(question_vectors)
    chunks = as_normalized_matrix(chunk_vectors)
    if len(questions) * len(
        chunks
    ) <= SCORES_PER_BATCH or not limit <= INITIAL_CANDIDATES < len(chunks):
        for rows in split_into_batches(np.arange(len(questions)), len(chunks)):
            yield rows, np.arange(len(chunks)), questions[rows] @ chunks.T
        return
    # Prefilter the remaining chunks in single precision, which is twice as fast and has a known error bound.
    questions_f32 = questions.astype(np.float32)
    chunks_f32 = chunks.astype(np.float32)
    error_bound = (chunks.shape[1] + 2) * np.finfo(np.float32).eps
    for rows, columns in _prune_chunks(questions, chunks, limit):
        approx_scores = (
            questions_f32[rows]
            @ (chunks_f32 if len(columns) == len(chunks) else chunks_f32[columns]).T
        )
        columns = columns[
            _top_k_candidate_mask(approx_scores, limit, 2 * error_bound).any(axis=0)
        ]
        yield rows, columns, questions[rows] @ chunks[columns].T


def bigram_scorer(
    question_texts: pa.ChunkedArray, chunk_texts: pa.ChunkedArray, limit: int
) -> ScoreBlocks:
    """Compute cosine similarity of bigram counts once per distinct question. A match requires a shared bigram."""
    chunk_indices, chunk_codes, chunk_counts, chunk_norms = _count_bigrams(
        chunk_texts.to_pylist()
    )
    encoded = question_texts.combine_chunks().dictionary_encode()
    text_ids = encoded.indices.to_numpy()
    for batch in split_into_batches(
        np.arange(len(encoded.dictionary)), len(chunk_texts)
    ):
        text_indices, codes, counts, norms = _count_bigrams(
            encoded.dictionary.take(batch).to_pylist()
        )
        # Chunk entries are sorted by bigram, so each question bigram matches one contiguous slice.
        starts = np.searchsorted(chunk_codes, codes, "left")
        ends = np.searchsorted(chunk_codes, codes, "right")
        dot_products = np.zeros((len(batch), len(chunk_texts)))
        for term in np.flatnonzero(starts < ends).tolist():
            postings = slice(starts[term], ends[term])
            np.add.at(
                dot_products[text_indices[term]],
                chunk_indices[postings],
                counts[term] * chunk_counts[postings],
            )
        scores = np.full_like(dot_products, NO_MATCH)
        np.divide(
            dot_products,
            np.outer(norms, chunk_norms),
            out=scores,
            where=dot_products > 0,
        )
        columns = np.flatnonzero(_top_k_candidate_mask(scores, limit).any(axis=0))
        for rows in split_into_batches(
            np.flatnonzero((text_ids >= batch[0]) & (text_ids <= batch[-1])),
            len(columns),
        ):
            yield rows, columns, scores[np.ix_(text_ids[rows] - batch[0], columns)]


def top_k_per_row(
    scores: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and rounded score of each row's top ``limits`` scores; ties go to the lower column."""
    row, column = np.divmod(
        np.flatnonzero(_top_k_candidate_mask(scores, limits.max())), scores.shape[1]
    )
    rounded = np.floor(scores[row, column] * SCORE_SCALE + 0.5).astype(np.int64)
    order = np.argsort(row * (4 * SCORE_SCALE) - rounded, kind="stable")
    top_k = order[np.arange(len(row)) - np.searchsorted(row, row) < limits[row]]
    return row[top_k], column[top_k], rounded[top_k]


def split_into_batches(rows: np.ndarray, num_columns: int) -> list[np.ndarray]:
    """Split rows into batches whose score matrices fit in memory. Empty if there are no rows or columns."""
    num_batches = min(len(rows), math.ceil(len(rows) * num_columns / SCORES_PER_BATCH))
    return np.array_split(rows, num_batches) if num_batches else []


def _top_k_candidate_mask(
    scores: np.ndarray, limit: int, margin: float = 2 / SCORE_SCALE
) -> np.ndarray:
    """Flag each row's top-k candidates, using the k-th largest column-range maximum as a lower bound."""
    num_ranges = min(4 * int(limit), scores.shape[1])
    maxima = np.maximum.reduceat(
        scores, np.arange(num_ranges) * scores.shape[1] // num_ranges, axis=1
    )
    kth = -min(int(limit), num_ranges)
    return scores > np.partition(maxima, kth)[:, kth, None] - margin


def _prune_chunks(
    questions: np.ndarray, chunks: np.ndarray, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield clusters of similar questions with their candidate chunks, pruned by the triangle inequality.

    The chunks nearest the centroid give an upper bound on the angle to each question's k-th result. No
    result is further from the centroid than that bound plus the question's own angle to the centroid.
    """
    needs_full_scan = np.ones(len(questions), bool)
    for cluster in _cluster_questions(questions, len(chunks)):
        centroid = questions[cluster].sum(axis=0)
        centroid = (
            centroid / np.linalg.norm(centroid)
            if centroid.any()
            else questions[cluster[0]]
        )
        similarities = chunks @ centroid
        initial_scores = (
            questions[cluster]
            @ chunks[
                similarities.argpartition(-INITIAL_CANDIDATES)[-INITIAL_CANDIDATES:]
            ].T
        )
        radii = (
            _cosine_to_angle(questions[cluster] @ centroid)
            + _cosine_to_angle(np.partition(initial_scores, -limit)[:, -limit])
            + ANGLE_TOLERANCE
        )
        # A question whose radius covers half the chunks would defeat pruning, so defer it to a full scan.
        is_prunable = radii < _cosine_to_angle(np.median(similarities))
        if is_prunable.any():
            needs_full_scan[cluster[is_prunable]] = False
            yield cluster[is_prunable], np.flatnonzero(
                similarities >= np.cos(radii[is_prunable].max())
            )
    for rows in split_into_batches(np.flatnonzero(needs_full_scan), len(chunks)):
        yield rows, np.arange(len(chunks))


def _cluster_questions(questions: np.ndarray, num_chunks: int) -> Iterator[np.ndarray]:
    pivots = questions[::QUESTIONS_PER_PIVOT]
    labels = np.concatenate(
        [
            (batch @ pivots.T).argmax(axis=1)
            for batch in split_into_batches(questions, len(pivots))
        ]
    )
    for pivot in range(len(pivots)):
        yield from split_into_batches(np.flatnonzero(labels == pivot), num_chunks // 2)


def _cosine_to_angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _count_bigrams(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, code and count of each text's distinct bigrams, sorted by code, and per-text L2 norms."""
    text_indices, codes = encode_bigrams(texts)
    pairs, counts = np.unique(codes * len(texts) + text_indices, return_counts=True)
    codes, text_indices = np.divmod(pairs, len(texts))
    return (
        text_indices,
        codes,
        counts.astype(np.float64),
        np.sqrt(np.bincount(text_indices, counts**2, len(texts))),
    )
