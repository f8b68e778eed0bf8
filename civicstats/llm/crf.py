"""A linear-chain conditional random field for BIO tagging (Lafferty et al., 2001).

Sequences are processed in batches. For training, tokens are packed by position, longest sequence first, so that one
NumPy operation advances every active sequence. For decoding, sequences are concatenated and split into equal blocks,
so that one very long sequence costs no more per token than many short ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

TAGS = OUTSIDE, BEGIN, INSIDE = range(3)
EPOCHS = 12
LEARNING_RATE = 0.5
L2_PENALTY = 0.002

_FORBIDDEN_TRANSITION_SCORE = -1e4


class SequenceBatch(NamedTuple):
    """A batch of sequences: one array of per-token value indices for each feature, and the sequence lengths."""

    features: Sequence[np.ndarray]
    lengths: np.ndarray


class CrfModel(NamedTuple):
    """Per-feature emission weights indexed by (value, tag), and transition weights by (previous tag, next tag)."""

    weights: list[np.ndarray]
    transitions: np.ndarray


def fit(
    batches: Sequence[tuple[SequenceBatch, np.ndarray]], feature_sizes: Sequence[int]
) -> CrfModel:
    """Fit a CRF by maximising the L2-regularised log-likelihood of the given tags with AdaGrad."""
    model = CrfModel(
        [np.zeros((size, len(TAGS)), np.float32) for size in feature_sizes],
        np.zeros((len(TAGS),) * 2),
    )
    model.transitions[OUTSIDE, INSIDE] = _FORBIDDEN_TRANSITION_SCORE
    parameters = [*model.weights, model.transitions]
    squared_grad_sums = [np.full(parameter.shape, 0.01) for parameter in parameters]
    for batch, tags in list(batches) * EPOCHS:
        for parameter, squared_grad_sum, grad in zip(
            parameters, squared_grad_sums, compute_gradients(model, batch, tags)
        ):
            grad = grad + L2_PENALTY * parameter * (
                parameter > _FORBIDDEN_TRANSITION_SCORE
            )
            squared_grad_sum += grad**2
            parameter -= LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
    return model


def viterbi(model: CrfModel, batch: SequenceBatch) -> np.ndarray:
    """Return each token's tag on the highest-scoring path. Every sequence starts from an implicit ``OUTSIDE`` tag.

    All blocks are decoded in parallel, once for each possible preceding tag. Max-plus products then combine
    their best scores into the exact best path.
    """
    n_tokens = int(batch.lengths.sum())
    block_size = math.isqrt(n_tokens // 16) + 1
    n_blocks = n_tokens // block_size + 1
    # Each padding token starts a new sequence, so padding cannot affect the real sequences.
    emissions = np.zeros((n_blocks * block_size, len(TAGS)), np.float32)
    is_start = np.arange(n_blocks * block_size) >= n_tokens
    emissions[:n_tokens], is_start[np.cumsum(batch.lengths) - batch.lengths] = (
        _emission_scores(model, batch),
        True,
    )
    emissions = emissions.reshape(n_blocks, block_size, -1).transpose(1, 2, 0)
    is_start = is_start.reshape(n_blocks, block_size).T

    # Axes: (tag preceding the block, current tag, block).
    best_scores = np.where(np.eye(len(TAGS)), 0, -np.inf)[:, :, None]
    backpointers = np.empty((block_size, len(TAGS), len(TAGS), n_blocks), np.int8)
    for step in range(block_size):
        transition_scores = np.where(
            is_start[step],
            model.transitions[OUTSIDE, :, None],
            model.transitions[:, :, None],
        )
        path_scores = best_scores[:, :, None] + transition_scores
        best_scores = path_scores.max(axis=1)
        backpointers[step] = (path_scores[:, OUTSIDE] < best_scores) * (
            BEGIN + (path_scores[:, BEGIN] < best_scores).view(np.int8)
        )
        best_scores += emissions[step]

    boundary_tags = _decode_boundary_tags(best_scores.transpose(2, 0, 1))
    tags = np.empty((block_size, n_blocks), np.int8)
    current_tags = boundary_tags[1:]
    block_idx = np.arange(n_blocks)
    for step in reversed(range(block_size)):
        tags[step], current_tags = (
            current_tags,
            backpointers[step, boundary_tags[:-1], current_tags, block_idx],
        )
    return tags.T.ravel()[:n_tokens]


def compute_gradients(
    model: CrfModel, batch: SequenceBatch, tags: np.ndarray
) -> list[np.ndarray]:
    """Compute negative log-likelihood gradients by forward-backward: one per feature, then one for the transitions."""
    order, steps = _pack_by_position(batch.lengths)
    scores = _emission_scores(model, batch)[order].astype(np.float64)
    starts = slice(len(batch.lengths))
    exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(model.transitions)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    targets = np.eye(len(TAGS))[tags[order]]
    forward[starts] = _normalise_rows(exp_emissions[starts] * exp_transitions[OUTSIDE])
    for prev, curr in steps:
        forward[curr] = _normalise_rows(
            forward[prev] @ exp_transitions * exp_emissions[curr]
        )

    transition_grad = np.zeros_like(exp_transitions)
    for prev, curr in reversed(steps):
        weighted_backward = exp_emissions[curr] * backward[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        normaliser = (forward[prev] * backward[prev]).sum(axis=1, keepdims=True)
        transition_grad += (
            forward[prev] / normaliser
        ).T @ weighted_backward * exp_transitions - targets[prev].T @ targets[curr]
        backward[prev] /= normaliser
    errors = _normalise_rows(forward * backward) - targets
    transition_grad[OUTSIDE] += errors[starts].sum(axis=0)
    feature_grads = (
        np.column_stack(
            [np.bincount(values[order], errors[:, tag], len(weights)) for tag in TAGS]
        )
        for values, weights in zip(batch.features, model.weights)
    )
    return [*feature_grads, transition_grad]


def _decode_boundary_tags(block_scores: np.ndarray) -> np.ndarray:
    """Decode the tags at all block boundaries, given each block's best score by (preceding tag, last tag)."""
    scores = np.where(np.arange(len(TAGS)) == OUTSIDE, 0, -np.inf)
    backpointers = []
    for score_matrix in block_scores:
        path_scores = scores[:, None] + score_matrix
        scores = path_scores.max(axis=0)
        backpointers.append(path_scores.argmax(axis=0))
    boundary_tags = [scores.argmax()]
    for backpointer in reversed(backpointers):
        boundary_tags.append(backpointer[boundary_tags[-1]])
    return np.array(boundary_tags[::-1])


def _emission_scores(model: CrfModel, batch: SequenceBatch) -> np.ndarray:
    return sum(
        weights.take(values, axis=0)
        for weights, values in zip(model.weights, batch.features)
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _pack_by_position(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the packed token order, and the (previous, current) token slices for each position after the first."""
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    active_counts = np.bincount(positions)
    offsets = np.cumsum(active_counts) - active_counts
    order = np.empty(len(positions), np.int64)
    order[offsets[positions] + np.repeat(ranks, lengths)] = np.arange(len(positions))
    spans = zip(offsets.tolist(), offsets[1:].tolist(), active_counts[1:].tolist())
    return order, [
        (slice(prev, prev + count), slice(curr, curr + count))
        for prev, curr, count in spans
    ]
