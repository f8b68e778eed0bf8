"""Map-side token counting with a two-tier lookup.

A text's token count is the sum of its pre-tokens' token counts. Counts for frequent pre-tokens come from a compact
broadcast hash table. On a miss, the worker encodes the pre-token and caches the result, so pre-tokens are never
shuffled. The table is built from the tokenizer's vocabulary or, for text unlike the tokenizer's training data,
from a bounded-size frequency summary emitted by each task.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, decoders

from civicstats.llm.corpus import sanitized_text
from civicstats.llm.pretokens import (
    BYTE_CHARACTERS,
    PreTokenizer,
    read_tokenizer,
    extract_splitting_rules,
)
from civicstats.llm.workers import BoundedCache, batch_udf, cache_per_worker

# Each slot holds a 64-bit hash and a one-byte token count, so the table takes 4.5 MiB.
TABLE_SLOTS = 2**19
# Number of most frequent pre-tokens that a task emits, and the counter size above which it evicts the rest.
OFFERS_PER_TASK, COUNTERS_PER_TASK = 2**16, 2**19
# A pre-token of this many characters has at most 252 tokens, so its count fits in a byte.
MAX_TABLE_CHARACTERS = 63

_CANDIDATE_DTYPE = np.dtype([("hash", "<u8"), ("length", "u1"), ("uses", "<i8")])


class TokenCountTable(NamedTuple):
    """First-tier lookup table, with a pre-token's hash and token count in each slot."""

    hashes: np.ndarray
    lengths: np.ndarray


def count_tokens(
    docs: DataFrame, tokenizer_file: str, table: TokenCountTable | None = None
) -> DataFrame:
    """Add ``n_tokens``, the text's token count under a byte-level BPE tokenizer, without adding special tokens.

    Texts are scanned once. ``table`` defaults to the result of :func:`build_table_from_vocabulary`; any table for
    the same tokenizer, such as one from :func:`build_table_from_corpus`, gives the same exact counts. Null and empty
    texts have zero tokens, long texts are not truncated, and a special token in the text counts as one. Duplicate
    rows are each counted, empty input returns no rows, and an existing ``n_tokens`` column is replaced.
    """
    get_counter = _per_worker_counter(docs.sparkSession, tokenizer_file)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        tuple(table or build_table_from_vocabulary(tokenizer_file))
    )

    def count_text_tokens(text: str) -> int:
        (table_hashes, token_counts), pretokens = (
            broadcast_table.value,
            get_counter().pre_tokenizer.split(text),
        )
        hashes = _hash_pretokens(pretokens)
        slots = hashes % TABLE_SLOTS
        is_hit = table_hashes[slots] == hashes
        misses = map(pretokens.__getitem__, np.flatnonzero(~is_hit).tolist())
        return int(token_counts[slots[is_hit]].sum()) + sum(
            map(get_counter().cached.__getitem__, misses)
        )

    count_udf = batch_udf(
        lambda texts: [count_text_tokens(text) for text in texts.to_pylist()], "long"
    )
    return docs.withColumn("n_tokens", count_udf(sanitized_text()))


def build_table_from_vocabulary(tokenizer_file: str) -> TokenCountTable:
    """Build a lookup table from the vocabulary, which holds the most frequent strings in the tokenizer's training data.

    On a slot collision, the entry merged earliest is kept.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)
    counter = _CachedTokenCounter(
        tokenizer_json, extract_splitting_rules(tokenizer_json)
    )
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    decoder = decoders.ByteLevel()
    pretokens = (
        decoder.decode([entry]) for entry in sorted(vocabulary, key=vocabulary.get)
    )
    pretokens = [
        pretoken for pretoken in pretokens if len(pretoken) <= MAX_TABLE_CHARACTERS
    ]
    # A decoded entry may not round-trip to a single token, so encode each one.
    return _build_lookup_table(
        _hash_pretokens(pretokens),
        np.fromiter(map(counter.cached.__getitem__, pretokens), np.uint8),
    )


def build_table_from_corpus(docs: DataFrame, tokenizer_file: str) -> TokenCountTable:
    """Build a lookup table from the corpus's frequent pre-tokens. On a slot collision, the most frequent is kept."""
    get_counter = _per_worker_counter(docs.sparkSession, tokenizer_file)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histogram = Counter()
        for text in (text.as_py() for batch in batches for text in batch["text"]):
            histogram.update(get_counter().pre_tokenizer.split(text))
            if len(histogram) > COUNTERS_PER_TASK:
                histogram = Counter(dict(histogram.most_common(OFFERS_PER_TASK)))
        pretokens = [
            pretoken
            for pretoken, _ in histogram.most_common(OFFERS_PER_TASK)
            if len(pretoken) <= MAX_TABLE_CHARACTERS
        ]
        token_counts = map(get_counter().cached.__getitem__, pretokens)
        frequencies = map(histogram.get, pretokens)
        candidates = np.fromiter(
            zip(_hash_pretokens(pretokens), token_counts, frequencies), _CANDIDATE_DTYPE
        )
        yield pa.record_batch({"offers": [candidates.tobytes()]})

    summaries = docs.select(sanitized_text().alias("text")).mapInArrow(
        summarise_partition, "offers binary"
    )
    candidates = np.frombuffer(
        summaries.rdd.keys().treeAggregate(
            b"", _merge_summaries, _merge_summaries, depth=3
        ),
        _CANDIDATE_DTYPE,
    )
    return _build_lookup_table(candidates["hash"], candidates["length"])


class _CachedTokenCounter:
    """Second-tier lookup: a per-worker tokenizer with a cache of computed token counts."""

    def __init__(self, tokenizer_json: str, rules: dict):
        self.pre_tokenizer = PreTokenizer(rules)
        self.model = Tokenizer.from_str(tokenizer_json).model
        self.cached = BoundedCache(self._length)

    def _length(self, pretoken: str) -> int:
        if pretoken in self.pre_tokenizer.special:
            return 1
        return len(
            self.model.tokenize(
                pretoken.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            )
        )


def _per_worker_counter(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], _CachedTokenCounter]:
    tokenizer_json = read_tokenizer(tokenizer_file)
    return cache_per_worker(
        spark,
        _CachedTokenCounter,
        tokenizer_json,
        extract_splitting_rules(tokenizer_json),
    )


def _hash_pretokens(pretokens: Sequence[str]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, pretokens)),
        np.uint64,
        len(pretokens),
    )


def _build_lookup_table(
    hashes: np.ndarray, token_counts: np.ndarray
) -> TokenCountTable:
    """Build a direct-mapped hash table. On a slot collision, the first hash is kept."""
    slots, first_indices = np.unique(hashes % TABLE_SLOTS, return_index=True)
    table = TokenCountTable(
        np.zeros(TABLE_SLOTS, np.uint64), np.zeros(TABLE_SLOTS, np.uint8)
    )
    table.hashes[slots], table.lengths[slots] = (
        hashes[first_indices],
        token_counts[first_indices],
    )
    return table


def _merge_summaries(summary: bytes, other: bytes) -> bytes:
    """Sum two summaries' frequencies by hash and keep the top ``TABLE_SLOTS`` candidates, most frequent first."""
    candidates = np.frombuffer(summary + other, _CANDIDATE_DTYPE)
    _, first_indices, inverse = np.unique(
        candidates["hash"], return_index=True, return_inverse=True
    )
    merged = candidates[first_indices]
    merged["uses"] = np.bincount(inverse, candidates["uses"])
    return merged[np.argsort(-merged["uses"], kind="stable")[:TABLE_SLOTS]].tobytes()
