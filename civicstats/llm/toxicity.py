"""Compression-based toxicity classification using toxic and non-toxic Zstandard dictionaries.

Each text is split into windows of words. A window's *gain* is its compressed size with the non-toxic dictionary
minus its size with the toxic one. Gains that meet a threshold are summed, and logistic regression maps the sum to
a score.

Two design choices keep the signal from a few toxic words from being diluted in a long text. Words are replaced by
8-byte codes, so only whole words match. Each dictionary is also built from the words that distinguish its class,
whereas Zstandard's own trainer would fill both with words that are frequent in both classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.llm.corpus import broadcast_or_salted_join, row_key, sanitized_text
from civicstats.llm.words import WordTokenizer, TokenizedBatch
from civicstats.llm.workers import batch_udf, build_list_array, cache_per_worker
from civicstats.operators.partitioning import repartition_if_small
from civicstats.sources.scratch import materialize

MAX_EXAMPLES = 5_000
WINDOW_WORDS = 16
FOLDS = 5
# Cross-validation grid: a word's minimum contrast (signed G statistic), and a window's minimum gain in bytes.
CONTRAST_THRESHOLDS = (4, 8, 12, 18, 30, 60)
GAIN_THRESHOLDS = (3, 8)
# Examples that share any of these MinHash values over five-word shingles are treated as near-duplicates.
COPY_HASHES, COPY_SHINGLE_WORDS = 3, 5
# Prior for the logistic regression weights (intercept, total gain, window count), and its regularization strength.
PRIOR_WEIGHTS = (-3.0, 1.5, 0.0)
PRIOR_STRENGTH = 0.5


class ToxicityModel(NamedTuple):
    """The contents of both dictionaries, the minimum window gain, and the logistic regression weights."""

    toxic: bytes
    ordinary: bytes
    min_gain: int
    weights: tuple[float, ...]


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` documents are sampled per class, and near-duplicates among them count once. The
    thresholds and logistic regression are fitted on out-of-fold features. Null ids and labels are skipped, and a
    document with conflicting labels is treated as toxic. Without toxic examples, the model rejects nothing.
    """
    examples, class_counts = _sample_examples(docs, labels, max_examples)
    codes, contrasts = _compute_word_contrasts(examples)
    fold_dictionaries = [
        [
            _build_dictionaries(codes, contrasts[:, fold], min_contrast)
            for min_contrast in CONTRAST_THRESHOLDS
        ]
        for fold in range(FOLDS)
    ]
    targets, features = _compute_out_of_fold_features(examples, fold_dictionaries)
    # Reweight the examples to restore the class distribution from before sampling.
    class_weights = np.array(
        [
            class_counts.get(label, 0) / max(np.sum(targets == label), 1)
            for label in (0, 1)
        ]
    )
    sample_weights = (
        class_weights[targets] * len(targets) / max(sum(class_counts.values()), 1)
    )

    param_grid = [
        (min_contrast, min_gain)
        for min_contrast in CONTRAST_THRESHOLDS
        for min_gain in GAIN_THRESHOLDS
    ]
    fits = [
        _fit_logistic_regression(features[:, i], targets, sample_weights)
        for i in range(len(param_grid))
    ]
    (_, weights), (min_contrast, min_gain) = min(zip(fits, param_grid))
    return ToxicityModel(
        *_build_dictionaries(codes, contrasts[:, FOLDS], min_contrast),
        min_gain,
        weights,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, a toxicity score from 0 to 1 that depends only on the text.

    Every window is scored, with long texts processed in chunks. Null and empty texts score the same as a text with
    no gain, duplicate rows are each scored, and empty input returns no rows.
    """
    return docs.withColumn("score", _apply_score_udf(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_apply_score_udf(docs, model) < threshold)


class _DictionaryCompressors:
    """A pair of reusable Zstandard compressors, one for each dictionary."""

    def __init__(self, toxic_dict: bytes, nontoxic_dict: bytes):
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=6,
            window_log=18,
            hash_log=18,
            chain_log=18,
            search_log=4,
        )
        self.toxic, self.ordinary = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(
                    content, zstandard.DICT_TYPE_RAWCONTENT
                ),
                compression_params=params,
            )
            for content in (toxic_dict, nontoxic_dict)
        )

    def tallies(
        self, codes: np.ndarray, offsets: np.ndarray, min_gains: Sequence[int]
    ) -> np.ndarray:
        """Return each text's window count, then its total gain per threshold. Results are additive across chunks."""
        lengths = np.diff(offsets)
        window_counts = -(-lengths // WINDOW_WORDS)
        positions = np.arange(len(codes)) + np.repeat(
            (np.cumsum(window_counts) - window_counts) * WINDOW_WORDS - offsets[:-1],
            lengths,
        )
        # Zstandard leaves a block uncompressed unless it saves enough bytes. Zero padding makes every window compress.
        windows = np.zeros((window_counts.sum(), WINDOW_WORDS + 3), "<u8")
        windows[np.divmod(positions, WINDOW_WORDS)] = codes
        blocks = windows.view(f"V{8 * windows.shape[1]}").ravel().tolist()
        toxic_sizes, nontoxic_sizes = (
            np.fromiter(map(len, map(compressor.compress, blocks)), np.int64)
            for compressor in (self.toxic, self.ordinary)
        )
        gains = nontoxic_sizes - toxic_sizes
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        total_gains = (
            np.bincount(text_indices, gains * (gains >= min_gain), len(window_counts))
            for min_gain in min_gains
        )
        return np.column_stack([window_counts, *total_gains])


def _compute_features(gain_stats: np.ndarray, min_gains: Sequence[int]) -> np.ndarray:
    """Compute the logistic regression features for each text and gain threshold."""
    features = np.ones((len(gain_stats), len(min_gains), len(PRIOR_WEIGHTS)))
    features[:, :, 1] = np.log1p(gain_stats[:, 1:] / min_gains)
    features[:, :, 2] = np.log(np.maximum(gain_stats[:, :1], 1))
    return features


def _casefold_texts(texts: pa.Array) -> list[str]:
    return [text.casefold() for text in texts.to_pylist()]


def _apply_score_udf(docs: DataFrame, model: ToxicityModel) -> Column:
    get_tokenizer = cache_per_worker(docs.sparkSession, WordTokenizer)
    get_compressors = cache_per_worker(
        docs.sparkSession, _DictionaryCompressors, model.toxic, model.ordinary
    )
    min_gain = model.min_gain
    weights = np.array(model.weights)

    def score_batch(texts: pa.Array) -> np.ndarray:
        gain_stats = np.zeros((len(texts), 2))
        for chunk, num_words, first_index, *_ in get_tokenizer().windows(
            _casefold_texts(texts), multiple=WINDOW_WORDS
        ):
            chunk_stats = get_compressors().tallies(
                chunk.codes[:num_words], chunk.bounds.clip(max=num_words), [min_gain]
            )
            gain_stats[first_index : first_index + len(chunk_stats)] += chunk_stats
        return _sigmoid(
            (_compute_features(gain_stats, [min_gain])[:, 0] * weights).sum(axis=1)
        )

    return batch_udf(score_batch, "double")(sanitized_text())


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return deduplicated examples (``words``, ``toxic``, ``fold``) and the label count per class before sampling."""
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(labels.groupBy("toxic").count().collect())
    nontoxic_labels, toxic_labels = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        for label in (0, 1)
    )
    sampled_docs = broadcast_or_salted_join(
        docs.select("doc_id", "text"),
        nontoxic_labels.union(toxic_labels),
        2 * max_examples,
        "doc_id",
    )

    get_tokenizer = cache_per_worker(docs.sparkSession, WordTokenizer)
    return_type = "struct<words array<long>, marks array<long>>"
    encode_udf = batch_udf(
        lambda texts: _encode_and_minhash(
            get_tokenizer().split(_casefold_texts(texts))
        ),
        return_type,
    )
    encoded = repartition_if_small(sampled_docs, "doc_id").select(
        row_key().alias("row"), "toxic", encode_udf(sanitized_text()).alias("coded")
    )
    encoded = materialize(encoded.select("row", "toxic", "coded.*"), "examples")
    minhashes = encoded.select("row", "toxic", F.posexplode("marks"))
    first_per_bucket = minhashes.groupBy("toxic", "pos", "col").agg(
        F.min("row").alias("row")
    )
    canonical_keys = (
        first_per_bucket.groupBy("row").count().filter(F.col("count") == COPY_HASHES)
    )
    examples = broadcast_or_salted_join(
        encoded, canonical_keys, 2 * max_examples, "row", "left_semi"
    )
    return (
        materialize(
            examples.selectExpr(
                "words", "toxic", f"int(pmod(row.hash, {FOLDS})) AS fold"
            ),
            "folds",
        ),
        class_counts,
    )


def _encode_and_minhash(batch: TokenizedBatch) -> pa.Array:
    """Return each text's word codes and MinHash signature. A text shorter than one shingle is hashed as a whole."""
    shingle_starts, shingles = batch.grams(COPY_SHINGLE_WORDS)
    multipliers = 2 * np.arange(COPY_HASHES, dtype=np.uint64) * np.uint64(
        0x2545F491
    ) + np.uint64(1)
    split_offsets = batch.bounds[1:-1]
    texts = zip(
        np.split(shingles, np.searchsorted(shingle_starts, split_offsets)),
        np.split(batch.codes, split_offsets),
    )
    minhashes = np.array(
        [
            np.outer(hashes if len(hashes) else codes.sum(), multipliers).min(axis=0)
            for hashes, codes in texts
        ]
    )
    arrays = [
        build_list_array(batch.codes, batch.bounds),
        build_list_array(
            minhashes.ravel(), COPY_HASHES * np.arange(len(minhashes) + 1)
        ),
    ]
    return pa.StructArray.from_arrays(arrays, ["words", "marks"])


def _compute_word_contrasts(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes of all discriminative words, and their contrasts with each fold held out and then on all folds."""
    fold_counts = examples.groupBy("toxic", "fold").count().collect()

    def compute_contrast(held_out_fold: int) -> Column:
        doc_counts = [
            F.count_if((F.col("toxic") == label) & (F.col("fold") != held_out_fold))
            for label in (1, 0)
        ]
        class_counts = [
            sum(
                count
                for toxic, fold, count in fold_counts
                if toxic == label and fold != held_out_fold
            )
            for label in (1, 0)
        ]
        return (
            _signed_g_statistic(*doc_counts, *class_counts)
            if all(class_counts)
            else F.lit(0.0)
        )

    words = examples.select(
        "toxic", "fold", F.explode(F.array_distinct("words")).alias("code")
    )
    words = words.groupBy("code").agg(
        F.array(*map(compute_contrast, range(FOLDS + 1))).alias("contrasts")
    )
    max_abs_contrast = F.greatest(F.array_max("contrasts"), -F.array_min("contrasts"))
    selected_words = (
        words.filter(max_abs_contrast >= min(CONTRAST_THRESHOLDS))
        .withColumn("strength", max_abs_contrast)
        .toArrow()
    )
    selected_words = selected_words.sort_by(
        [("strength", "descending"), ("code", "ascending")]
    )
    return selected_words["code"].to_numpy(), np.array(
        selected_words["contrasts"].to_pylist()
    ).reshape(-1, FOLDS + 1)


def _signed_g_statistic(
    toxic_count: Column, nontoxic_count: Column, toxic_total: int, nontoxic_total: int
) -> Column:
    """Compute the G statistic of a word's document frequencies: positive for toxic words, negative for non-toxic.

    Returns 0 unless the word is at least four times as common in one class, even if a smaller difference is significant.
    """
    pooled_rate = F.greatest(toxic_count + nontoxic_count, F.lit(1)) / (
        toxic_total + nontoxic_total
    )
    toxic_rate = toxic_count / toxic_total
    nontoxic_rate = nontoxic_count / nontoxic_total
    g_statistic = 2 * (
        F.zeroifnull(toxic_count * F.log(toxic_rate / pooled_rate))
        + F.zeroifnull(nontoxic_count * F.log(nontoxic_rate / pooled_rate))
    )
    return g_statistic * F.when(toxic_rate >= 4 * nontoxic_rate, 1).when(
        nontoxic_rate >= 4 * toxic_rate, -1
    ).otherwise(0)


def _build_dictionaries(
    codes: np.ndarray, contrasts: np.ndarray, min_contrast: float
) -> tuple[bytes, bytes]:
    """Build dictionaries of the toxic words that meet ``min_contrast`` and of up to as many top non-toxic words."""
    sorted_codes = codes[np.argsort(contrasts, kind="stable")].astype("<i8")
    num_toxic = np.sum(contrasts >= min_contrast)
    toxic_codes = sorted_codes[len(sorted_codes) - num_toxic :]
    nontoxic_codes = sorted_codes[: min(num_toxic, np.sum(contrasts < 0))][::-1]
    # Zstandard does not index the last bytes of a dictionary.
    padding = bytes(range(1, 17))
    return toxic_codes.tobytes() + padding, nontoxic_codes.tobytes() + padding


def _compute_out_of_fold_features(
    examples: DataFrame, fold_dictionaries: list[list[tuple[bytes, bytes]]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's label and features per parameter combination, using dictionaries built without its fold."""
    spark = examples.sparkSession
    get_compressors = cache_per_worker(
        spark,
        lambda folds: [
            [_DictionaryCompressors(*pair) for pair in pairs] for pairs in folds
        ],
        fold_dictionaries,
    )

    def extract_features(words: pa.Scalar, fold: int) -> np.ndarray:
        codes = words.values.to_numpy().view(np.uint64)
        gain_stats = [
            compressors.tallies(codes, np.array([0, len(codes)]), GAIN_THRESHOLDS)
            for compressors in get_compressors()[fold]
        ]
        return _compute_features(np.concatenate(gain_stats), GAIN_THRESHOLDS).ravel()

    features_udf = batch_udf(
        lambda rows: list(
            map(extract_features, rows.field(0), rows.field(1).to_pylist())
        ),
        "array<double>",
    )
    rows = sorted(
        examples.select("toxic", features_udf(F.struct("words", "fold"))).collect()
    )
    shape = (
        len(rows),
        len(CONTRAST_THRESHOLDS) * len(GAIN_THRESHOLDS),
        len(PRIOR_WEIGHTS),
    )
    return np.array([row[0] for row in rows], int), np.reshape(
        [row[1] for row in rows], shape
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression with damped Newton steps, regularized towards the prior. Return ``(loss, weights)``."""
    weights = prior = np.array(PRIOR_WEIGHTS)
    for _ in range(60):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (
            sample_weights * (probs - targets)
        ) + PRIOR_STRENGTH * (weights - prior)
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / (1 + np.linalg.norm(step))
    logits = features @ weights
    return float(sample_weights @ (np.logaddexp(0, logits) - targets * logits)), tuple(
        weights.tolist()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
