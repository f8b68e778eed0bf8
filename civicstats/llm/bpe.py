"""Encode text to token ids with a byte-level BPE tokenizer, and decode ids back to text.

Merges within a pre-token use a segment tree over the ranks of adjacent pairs, so even an unbroken run of a
million characters takes only ``O(n log n)`` steps. Each worker caches token ids by pre-token,
and no shuffle is needed.
"""

from __future__ import annotations

import json
from array import array
from base64 import b64encode
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstats.functions.json_text import typed_literal
from civicstats.llm.corpus import sanitized_text
from civicstats.llm.pretokens import (
    BYTE_CHARACTERS,
    PreTokenizer,
    read_tokenizer,
    extract_splitting_rules,
)
from civicstats.llm.workers import (
    BoundedCache,
    batch_udf,
    build_list_array,
    cache_per_worker,
)


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library with no special tokens added and no truncation.

    Null and empty texts yield no ids, long texts are encoded in full, and special tokens in the text map to their ids.
    Duplicate rows are each encoded, empty input stays empty, and an existing ``token_ids`` column is replaced.
    """
    tokenizer = read_tokenizer(tokenizer_file)
    get_encoder = cache_per_worker(
        docs.sparkSession, _BpeEncoder, tokenizer, extract_splitting_rules(tokenizer)
    )
    encode_udf = batch_udf(
        lambda texts: get_encoder().encode(texts.to_pylist()), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(sanitized_text()))


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens. An existing column is replaced.

    A byte-level decoder restores the bytes, replacing invalid UTF-8 with U+FFFD. Without a decoder, tokens are
    joined with spaces. Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    spec = json.loads(read_tokenizer(tokenizer_file))
    # A token may hold a partial UTF-8 sequence, so pass the vocabulary as binary, base64-encoded for JSON.
    encoded = [
        None if raw_bytes is None else b64encode(raw_bytes).decode()
        for raw_bytes in _build_decode_table(spec)
    ]
    vocabulary = typed_literal(encoded, "array<binary>").cast("array<string>")
    tokens = F.transform(
        F.col("token_ids").cast("array<int>"),
        lambda token_id: F.get(vocabulary, token_id),
    )
    text = (
        F.make_valid_utf8(F.array_join(tokens, ""))
        if spec["decoder"]
        else F.array_join(tokens, " ")
    )
    return df.withColumn("decoded", F.coalesce(text, F.lit("")))


def merge_pairs(
    symbols: list[int], ranks: Mapping[tuple[int, int], int], merged_ids: Sequence[int]
) -> list[int]:
    """Repeatedly merge the leftmost lowest-rank pair until no merge rule applies.

    Leaf ``i`` of the segment tree holds ``rank * n + i`` for the pair starting at position ``i``, and each internal
    node holds the minimum of its children. The root identifies the next merge, which updates three leaves.
    """
    count, unranked = len(symbols), len(merged_ids)
    if count < 2:
        return symbols
    symbols, sentinel = [*symbols, None], unranked * count
    prev_index = list(range(-1, count))
    next_index = list(range(1, count + 1))
    tree = [sentinel] * count + [
        ranks.get(pair, unranked) * count + i
        for i, pair in enumerate(pairwise(symbols))
    ]
    for node in range(count - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(position: int, rank: int) -> None:
        node = count + position
        min_key = rank * count + position
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    while tree[1] < sentinel:
        rank, left = divmod(tree[1], count)
        previous = prev_index[left]
        right = next_index[left]
        following = next_index[left] = next_index[right]
        prev_index[following] = left
        symbols[left], symbols[right] = merged_ids[rank], None
        update(right, unranked)
        update(left, ranks.get((symbols[left], symbols[following]), unranked))
        if previous >= 0:
            update(previous, ranks.get((symbols[previous], symbols[left]), unranked))
    return [symbol for symbol in symbols if symbol is not None]


class _BpeEncoder:
    """Per-worker BPE encoder holding the merge table and a cache of packed token ids by pre-token."""

    def __init__(self, tokenizer: str, rules: dict):
        model = json.loads(tokenizer)["model"]
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self.products = [vocabulary[left + right] for left, right in merges]
        self.inner_bytes = [vocabulary[character] for character in BYTE_CHARACTERS]
        self.last_bytes = [
            vocabulary[character + word_suffix] for character in BYTE_CHARACTERS
        ]
        self.pre_tokenizer = PreTokenizer(rules)
        self.cached = BoundedCache(self._packed_ids)

    def encode(self, texts: list[str]) -> pa.Array:
        packed = [
            b"".join(map(self.cached.__getitem__, self.pre_tokenizer.split(text)))
            for text in texts
        ]
        return build_list_array(
            np.frombuffer(b"".join(packed), np.int32),
            np.cumsum([0, *map(len, packed)]) // 4,
        )

    def _packed_ids(self, pre_token: str) -> bytes:
        if pre_token in self.pre_tokenizer.special:
            return array("i", [self.pre_tokenizer.special[pre_token]]).tobytes()
        data = pre_token.encode()
        symbols = [
            *map(self.inner_bytes.__getitem__, data[:-1]),
            self.last_bytes[data[-1]],
        ]
        return array("i", merge_pairs(symbols, self.ranks, self.products)).tobytes()


def _build_decode_table(spec: dict) -> list[bytes | None]:
    """Build a lookup table from token id to decoded bytes, with ``None`` for unused ids."""
    tokens = {token_id: token for token, token_id in spec["model"]["vocab"].items()}
    tokens.update({token["id"]: token["content"] for token in spec["added_tokens"]})
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("Only a byte-level decoder, or none, is supported.")
    char_to_byte = (
        {character: byte for byte, character in enumerate(BYTE_CHARACTERS)}
        if spec["decoder"]
        else {}
    )

    def decode_token(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    return [
        decode_token(tokens[token_id]) if token_id in tokens else None
        for token_id in range(max(tokens) + 1)
    ]
