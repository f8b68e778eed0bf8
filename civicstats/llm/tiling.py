"""Greedy string tiling of two token sequences with running Karp-Rabin hashes (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Sentinel token that never matches. It replaces omitted tokens and tokens already covered by a tile.
GAP = 0

_BASE, _MODULUS = 1_000_003, 2**61 - 1


class Tile(NamedTuple):
    """A span of tokens that matches in both sequences."""

    item_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    item: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens until no match of at least ``min_match`` tokens remains.

    Ties are broken by the earliest position in the item, then in the text.
    """
    item, text, tiles = list(item), list(text), []
    length = min(len(item), len(text))
    while (length := _longest_match_length(item, text, min_match, length)) >= min_match:
        for tile in _find_matches(item, text, length):
            item[tile.item_start : tile.item_start + length] = [GAP] * length
            text[tile.text_start : tile.text_start + length] = [GAP] * length
            tiles.append(tile)
        length = min(length - 1, len(item) - item.count(GAP))
    return tiles


def _longest_match_length(
    item: list[int], text: list[int], min_length: int, max_length: int
) -> int:
    """Binary search for the longest match length. The upper bound is tried first because full copies are common."""
    best_length, length = min_length - 1, max_length
    while best_length < max_length:
        if any(_find_matches(item, text, length)):
            best_length = length
        else:
            max_length = length - 1
        length = (best_length + max_length + 1) // 2
    return best_length


def _find_matches(item: list[int], text: list[int], length: int) -> Iterator[Tile]:
    """Yield matches of exactly ``length`` tokens, skipping tokens that the caller marks during iteration."""
    starts_by_hash = defaultdict(deque)
    for start, window_hash in _rolling_hashes(text, length):
        starts_by_hash[window_hash].append(start)
    for start, window_hash in list(_rolling_hashes(item, length)):
        candidates = starts_by_hash.get(window_hash)
        if not candidates or GAP in (tokens := item[start : start + length]):
            continue
        while candidates and GAP in text[candidates[0] : candidates[0] + length]:
            candidates.popleft()
        text_start = next(
            (
                offset
                for offset in candidates
                if text[offset : offset + length] == tokens
            ),
            None,
        )
        if text_start is not None:
            yield Tile(start, text_start, length)


def _rolling_hashes(tokens: list[int], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start offset and rolling hash of every window that contains no ``GAP``."""
    base_power = pow(_BASE, length, _MODULUS)
    window_hash = 0
    run_length = 0
    for position, token in enumerate(tokens):
        if token == GAP:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * _BASE
            + token
            - (tokens[position - length] * base_power if run_length > length else 0)
        ) % _MODULUS
        if run_length >= length:
            yield position - length + 1, window_hash
