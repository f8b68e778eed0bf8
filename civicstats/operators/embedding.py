"""Text embeddings based on feature hashing, with no external model required.

An *embedder* is any function from a text column to an ``array<float>`` column, so a neural model wrapped
in a pandas UDF or ``predict_batch_udf`` can replace the one defined here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.functions.text import normalize_for_comparison
from civicstats.functions.vectors import as_list_array, encode_bigrams

Embedder = Callable[[Column], Column]

VECTOR_SIZE = 256
BUCKET_BITS = 16
# Sentinel bucket that counts every text, so its frequency is the corpus size.
TOTAL_COUNT_BUCKET = 1 << BUCKET_BITS
TEXTS_PER_BATCH = 1_000

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def bigram_embedder(
    frequencies: DataFrame | None = None, size: int = VECTOR_SIZE
) -> Embedder:
    """Create an embedder that hashes character bigrams into a unit vector (Weinberger et al., ICML 2009).

    With ``frequencies`` from :func:`bigram_frequencies`, bigrams are IDF-weighted, so that a text's subject
    outweighs its boilerplate. Embeddings are only comparable if they were computed with the same frequencies.
    """
    weights = np.ones(TOTAL_COUNT_BUCKET, np.float32)
    if frequencies is not None:
        # Safe to collect: at most one row per bucket, regardless of corpus size.
        bucket_counts = frequencies.toArrow()
        doc_freq = np.zeros(TOTAL_COUNT_BUCKET + 1)
        doc_freq[bucket_counts["bucket"].to_numpy()] = bucket_counts["texts"].to_numpy()
        weights = (
            np.log1p(doc_freq[TOTAL_COUNT_BUCKET] / (doc_freq[:TOTAL_COUNT_BUCKET] + 1))
            .clip(min=1e-3)
            .astype(np.float32)
        )

    @F.arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                as_list_array(_embed(batch, weights, size))
                for batch in _iter_batches(texts)
            ]
        )

    return lambda text: embed(normalize_for_comparison(text))


def bigram_frequencies(texts: DataFrame, column: str) -> DataFrame:
    """Compute document frequencies: for each hash ``bucket``, the number of ``texts`` with a bigram in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(TOTAL_COUNT_BUCKET + 1, np.int64)
        for batch in batches:
            doc_freq[TOTAL_COUNT_BUCKET] += len(batch)
            for text_batch in _iter_batches(batch["text"]):
                text_indices, buckets = _hash_bigrams(text_batch)
                pairs = np.sort(text_indices << BUCKET_BITS | buckets)
                deduped_buckets = (
                    pairs[np.diff(pairs, prepend=-1) > 0] % TOTAL_COUNT_BUCKET
                )
                doc_freq += np.bincount(deduped_buckets, minlength=len(doc_freq))
        nonzero_buckets = np.flatnonzero(doc_freq)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "texts": doc_freq[nonzero_buckets]}
        )

    counts = texts.select(normalize_for_comparison(column).alias("text")).mapInArrow(
        count, "bucket bigint, texts bigint"
    )
    return counts.groupBy("bucket").agg(F.sum("texts").alias("texts"))


def _iter_batches(texts: pa.Array) -> Iterator[list[str]]:
    for start in range(0, max(len(texts), 1), TEXTS_PER_BATCH):
        yield texts.slice(start, TEXTS_PER_BATCH).fill_null("").to_pylist()


def _hash_bigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    text_indices, codes = encode_bigrams(texts)
    return text_indices, (
        codes.astype(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - BUCKET_BITS)
    ).astype(np.int64)


def _embed(texts: list[str], weights: np.ndarray, size: int) -> np.ndarray:
    text_indices, buckets = _hash_bigrams(texts)
    flat_indices = text_indices * size + buckets % size
    bigram_weights = weights[buckets]
    signs = 1 - 2 * (buckets >> (BUCKET_BITS - 1))
    vectors = np.bincount(
        flat_indices, bigram_weights * signs, len(texts) * size
    ).reshape(-1, size)
    # In a very short text the signed weights can cancel to a zero vector; fall back to unsigned weights.
    zero_mask = ~vectors.any(axis=1)[text_indices]
    vectors = vectors + np.bincount(
        flat_indices[zero_mask], bigram_weights[zero_mask], vectors.size
    ).reshape(-1, size)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)
