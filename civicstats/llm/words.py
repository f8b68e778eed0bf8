"""Vectorized word tokenization and 64-bit token hashing for batches of texts, with no per-token Python loop."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

SPACE, SYMBOL, LETTER, SYLLABLE = range(4)
# All Unicode letters and digits are in the first four planes.
NUM_CODE_POINTS = 0x40000
# Kana and ideographs are written without spaces, so each character is its own token.
UNSPACED_RANGES = (
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, NUM_CODE_POINTS),
)
# Longer texts are processed in windows of this many characters, since tokenizing uses tens of bytes per character.
WINDOW_CHARACTERS = 2**18

_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedBatch(NamedTuple):
    """Tokens for a batch of texts. ``points`` holds the concatenated code points, with a newline after each text."""

    points: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    # The tokens of text ``i`` span ``bounds[i]`` to ``bounds[i + 1]``.
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start token index and hash of every n-gram of ``length`` tokens within a single text."""
        ngram_starts = np.flatnonzero(
            np.arange(len(self.codes)) + length <= self.bounds[self.owners() + 1]
        )
        return ngram_starts, hash_spans(self.codes, ngram_starts, ngram_starts + length)


class Window(NamedTuple):
    """Tokens from short texts or part of a long one. Tokens from index ``own`` onward belong to the next window."""

    words: TokenizedBatch
    own: int
    first_text: int
    # Character and token offsets of the window within its text.
    first_point: int = 0
    first_word: int = 0


class WordTokenizer:
    """Tokenizer for runs of letters, marks and digits. Token hashes are case-insensitive."""

    def __init__(self):
        characters = [chr(code_point) for code_point in range(NUM_CODE_POINTS)]
        self.folded = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint64
        )
        self.kinds = np.array(
            [_classify_character(character) for character in characters], np.uint8
        )
        for start, end in UNSPACED_RANGES:
            block = self.kinds[start:end]
            block[block == LETTER] = SYLLABLE

    def split(self, texts: Sequence[str], keep_symbols: bool = False) -> TokenizedBatch:
        """Tokenize the texts into words. With ``keep_symbols``, any other non-space character is its own token."""
        code_points = np.frombuffer(
            "".join(text + "\n" for text in texts).encode("utf-32-le"), np.uint32
        )
        kinds = self.kinds.take(code_points, mode="clip")
        in_token = kinds >= (SYMBOL if keep_symbols else LETTER)
        is_continuation = (kinds == LETTER) & (np.roll(kinds, 1) == LETTER)
        starts = np.flatnonzero(in_token & ~is_continuation)
        ends = np.flatnonzero(in_token & ~np.roll(is_continuation, -1)) + 1
        hashes = hash_spans(self.folded.take(code_points, mode="clip"), starts, ends)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return TokenizedBatch(
            code_points,
            text_starts,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, text_starts),
        )

    def windows(
        self,
        texts: Sequence[str],
        overlap: int = 0,
        multiple: int = 1,
        keep_symbols: bool = False,
    ) -> Iterator[Window]:
        """Yield the same tokens as :meth:`split`, in order, processing long texts one window at a time.

        Except at the end of a text, a window's stride in tokens is divisible by ``multiple``, and the window also
        includes the next ``overlap`` tokens. It grows only if it could not otherwise advance, e.g. in a very long word.
        """
        for is_long, group in groupby(
            enumerate(texts), lambda item: len(item[1]) > WINDOW_CHARACTERS
        ):
            if is_long:
                for text_index, text in group:
                    yield from self._stretches(
                        text_index, text, overlap, multiple, keep_symbols
                    )
            else:
                text_indices, short_texts = zip(*group)
                tokens = self.split(short_texts, keep_symbols)
                yield Window(tokens, len(tokens.codes), text_indices[0])

    def _stretches(
        self, number: int, text: str, overlap: int, multiple: int, keep_symbols: bool
    ) -> Iterator[Window]:
        char_offset = 0
        token_offset = 0
        window_size = WINDOW_CHARACTERS
        while char_offset + window_size < len(text):
            tokens = self.split(
                [text[char_offset : char_offset + window_size]], keep_symbols
            )
            # Exclude the last token, which may be truncated.
            stride = (len(tokens.codes) - 1 - overlap) // multiple * multiple
            if stride <= 0:
                window_size *= 2
                continue
            yield Window(tokens, stride, number, char_offset, token_offset)
            char_offset = char_offset + int(tokens.starts[stride])
            token_offset = token_offset + stride
            window_size = WINDOW_CHARACTERS
        tokens = self.split([text[char_offset:]], keep_symbols)
        yield Window(tokens, len(tokens.codes), number, char_offset, token_offset)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each ``values[start:end]`` from prefix sums, then mix the bits."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_HASH_BASE, len(values)), out=prefix_sums[1:])
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        pow(_HASH_BASE, -1, 2**64), len(values)
    )[starts]
    for _ in range(2):
        hashes *= np.uint64(_HASH_BASE)
        hashes ^= hashes >> np.uint64(31)
    return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return LETTER
    return SPACE if character.isspace() else SYMBOL
