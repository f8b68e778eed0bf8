"""Detect and mask credentials using three regex rules and a conditional random field (CRF).

The rules catch the obvious cases. The CRF assigns a BIO (begin, inside, outside) tag to every token, so it also
detects standalone keys, bearer tokens, and passwords assigned to names the rules do not cover.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.llm import crf
from civicstats.llm.corpus import sanitized_text
from civicstats.llm.secret_examples import (
    TrainingExample,
    build_context_text,
    generate_examples,
)
from civicstats.llm.secret_features import Featurizer
from civicstats.llm.words import WINDOW_CHARACTERS
from civicstats.llm.workers import batch_udf, cache_per_worker

# Regex rules as (kind, pattern, minimum secret length). The last capture group is the secret.
RULES = (
    (
        "assign",
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
        ),
        6,
    ),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"([0-9a-f]{24,})"), 24),
)
RULE_KINDS = tuple(kind for kind, _, _ in RULES)
# Kind assigned to spans predicted by the tagger.
CRF_KIND = "crf"
MASK = "[SECRET]"
SAMPLE_DOCUMENTS, SETTINGS_FILES = 400, 1_500
# Approximate characters per training batch, and tokens per chunk when splitting long lines.
BATCH_CHARACTERS, PIECE_TOKENS = 100_000, 32
# Characters of context included on each side of a window when tagging a long text.
CONTEXT_CHARACTERS = 2**13


class SecretSpan(NamedTuple):
    """A detection in code point offsets, end exclusive. An assignment span starts at its name, before the secret."""

    kind: str
    start: int
    end: int
    secret_start: int


def train_tagger(docs: DataFrame, sample_size: int = SAMPLE_DOCUMENTS) -> crf.CrfModel:
    """Train on synthetic credentials and hard negatives injected into up to ``sample_size`` full documents.

    Rule matches in those documents are also labelled as secrets. Built-in prose is used even if ``docs`` is empty.
    """
    sample_df = docs.select(
        F.xxhash64("doc_id", "text").alias("luck"), sanitized_text().alias("text")
    )
    sample_df = sample_df.filter(
        F.pmod("luck", F.lit(max(docs.count(), 1))) < sample_size
    )
    base_examples = [
        TrainingExample(
            "", text, [(span.secret_start, span.end) for span in find_rule_spans(text)]
        )
        for _, text in sample_df.orderBy("luck").limit(sample_size).collect()
    ]
    return fit_tagger(generate_examples(base_examples, SETTINGS_FILES))


def fit_tagger(examples: Sequence[TrainingExample]) -> crf.CrfModel:
    """Fit the CRF on every token of the labelled examples."""
    featurizer = Featurizer(build_context_text())
    batches = []
    cardinalities = []
    num_batches = min(
        sum(len(example.text) for example in examples) // BATCH_CHARACTERS + 1,
        len(examples),
    )
    for batch_index in range(num_batches):
        paths, texts, spans = zip(*examples[batch_index::num_batches])
        tokens, sequences, cardinalities = featurizer.describe(texts, paths)
        tags = np.full(len(tokens.starts), crf.OUTSIDE)
        for offset, doc_spans in zip(tokens.text_starts, spans):
            for start, end in _merge_overlapping_ranges(doc_spans):
                first_token = np.searchsorted(tokens.ends, offset + start, "right")
                tags[first_token : np.searchsorted(tokens.starts, offset + end)] = (
                    crf.INSIDE
                )
                tags[first_token] = crf.BEGIN
        # Each sequence implicitly follows an OUTSIDE tag, so lines can be split after one. Short sequences train faster.
        split_points = np.arange(PIECE_TOKENS, len(tags), PIECE_TOKENS)
        ends = np.union1d(
            np.cumsum(sequences.lengths),
            split_points[tags[split_points - 1] == crf.OUTSIDE],
        )
        batches.append(
            (
                crf.SequenceBatch(
                    [feature.astype(np.int16) for feature in sequences.features],
                    np.diff(ends, prepend=0),
                ),
                tags,
            )
        )
    return crf.fit(batches, cardinalities)


def find_secrets(
    docs: DataFrame, tagger: crf.CrfModel, path: Column | None = None
) -> DataFrame:
    """Add ``secrets``, an array of :class:`SecretSpan` sorted by start, then in ``RULES`` order with ``crf`` last.

    ``path`` optionally gives each document's file name. Null and empty texts have no secrets, long texts are not
    truncated, and duplicate rows are each scanned. Empty input gives empty output, and an existing ``secrets`` column
    is overwritten.

    Long texts are tagged in overlapping windows. Windowing does not affect the tags of lines up to
    ``CONTEXT_CHARACTERS`` long, and tokens in longer lines get at least that much context on each side.
    """
    return_type = "array<struct<kind string, start int, end int, secret_start int>>"
    return docs.withColumn(
        "secrets",
        _apply_scan_udf(docs, tagger, path, lambda _, spans: spans, return_type),
    )


def mask_secrets(
    docs: DataFrame, tagger: crf.CrfModel, path: Column | None = None
) -> DataFrame:
    """Replace every secret in ``text`` with ``MASK``, preserving setting names, null texts and other columns."""
    masked = _apply_scan_udf(docs, tagger, path, _mask_spans, "string")
    return docs.withColumn("text", F.coalesce(masked, F.col("text").cast("string")))


def find_rule_spans(text: str) -> list[SecretSpan]:
    """Return each rule's leftmost non-overlapping matches, excluding secrets below its minimum length."""
    return [
        SecretSpan(kind, *match.span(), match.start(pattern.groups))
        for kind, pattern, min_length in RULES
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]


def _apply_scan_udf(
    docs: DataFrame,
    tagger: crf.CrfModel,
    path: Column | None,
    result: Callable[[str, list[SecretSpan]], object],
    return_type: str,
) -> Column:
    get_featurizer = cache_per_worker(
        docs.sparkSession, Featurizer, build_context_text()
    )
    get_model = cache_per_worker(docs.sparkSession, crf.CrfModel, *tagger)

    def scan(files: pa.Array) -> list:
        texts = files.field(0).to_pylist()
        paths = files.field(1).to_pylist()
        predictions = _predict_spans(get_featurizer(), get_model(), texts, paths)
        return [
            result(
                text,
                sorted(find_rule_spans(text) + crf_spans, key=lambda span: span.start),
            )
            for text, crf_spans in zip(texts, predictions)
        ]

    return batch_udf(scan, return_type)(
        F.struct(
            sanitized_text(), F.lit("") if path is None else F.coalesce(path, F.lit(""))
        )
    )


def _predict_spans(
    featurizer: Featurizer, tagger: crf.CrfModel, texts: list[str], paths: list[str]
) -> list[list[SecretSpan]]:
    spans = []
    for is_long, files in groupby(
        zip(texts, paths), lambda file: len(file[0]) > WINDOW_CHARACTERS
    ):
        if is_long:
            spans += [_decode_in_windows(featurizer, tagger, *file) for file in files]
        else:
            spans += _decode_spans(featurizer, tagger, *zip(*files))
    return spans


def _decode_in_windows(
    featurizer: Featurizer, tagger: crf.CrfModel, text: str, path: str
) -> list[SecretSpan]:
    """Decode the spans overlapping each window. Spans that cross a boundary appear in both windows and are merged."""
    code_ratio = featurizer.code_share(text)
    spans = []
    for window_start in range(0, len(text), WINDOW_CHARACTERS):
        offset, window_end = (
            max(window_start - CONTEXT_CHARACTERS, 0),
            window_start + WINDOW_CHARACTERS,
        )
        (window_spans,) = _decode_spans(
            featurizer,
            tagger,
            [text[offset : window_end + CONTEXT_CHARACTERS]],
            [path],
            code_ratio,
        )
        for start, end in (
            (offset + span.start, offset + span.end) for span in window_spans
        ):
            if start < window_end and end > window_start:
                while spans and start < spans[-1].end:
                    previous = spans.pop()
                    start = min(start, previous.start)
                    end = max(end, previous.end)
                spans.append(SecretSpan(CRF_KIND, start, end, start))
    return spans


def _decode_spans(
    featurizer: Featurizer,
    tagger: crf.CrfModel,
    texts: Sequence[str],
    paths: Sequence[str],
    code_ratio: float | None = None,
) -> list[list[SecretSpan]]:
    tokens, sequences, _ = featurizer.describe(texts, paths, code_ratio)
    tags = crf.viterbi(tagger, sequences)
    starts = tokens.starts[tags == crf.BEGIN]
    ends = tokens.ends[(tags != crf.OUTSIDE) & (np.roll(tags, -1) != crf.INSIDE)]
    doc_indices = np.searchsorted(tokens.text_starts, starts, "right") - 1
    offsets = tokens.text_starts[doc_indices]
    spans = [[] for _ in texts]
    for doc_index, start, end in zip(
        doc_indices, (starts - offsets).tolist(), (ends - offsets).tolist()
    ):
        spans[doc_index].append(SecretSpan(CRF_KIND, start, end, start))
    return spans


def _merge_overlapping_ranges(ranges: Sequence[tuple[int, int]]) -> list[list[int]]:
    """Sort ranges and merge those that overlap or touch."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _mask_spans(text: str, spans: list[SecretSpan]) -> str | None:
    """Return the masked text, or None if there are no secrets, to avoid serializing clean texts back to the JVM."""
    if not spans:
        return None
    starts, ends = zip(
        *_merge_overlapping_ranges([(span.secret_start, span.end) for span in spans])
    )
    return MASK.join(
        text[start:end] for start, end in zip((0, *ends), (*starts, len(text)))
    )
