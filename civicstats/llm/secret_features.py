"""Feature extraction for the secret tagger: token shape, context words and file type."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np

from civicstats.llm.crf import SequenceBatch
from civicstats.llm.words import LETTER, WordTokenizer, TokenizedBatch

# A token's shape bitmask has one bit per character class, plus one for non-ASCII letters.
CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    ascii_lowercase[6:] + ascii_uppercase[6:],
    "+/_.-",
)
# Bin edges for length, character class changes per character, and a file's ratio of code symbols.
LENGTH_BIN_EDGES = (2, 4, 6, 8, 12, 16, 20, 24, 32, 37)
CHANGE_RATE_BIN_EDGES = (0.05, 0.15, 0.25, 0.35, 0.45)
CODE_RATIO_BIN_EDGES = (0.02, 0.1, 0.2)
CODE_SYMBOLS = "=:;{}[]()<>\"'_$"
ASSIGNING_SIGNS, QUOTES = "=:>", "\"'"
# File extensions for prose, config and source code.
FILE_EXTENSION_GROUPS = (
    ("md", "txt", "rst", "html"),
    ("env", "ini", "cfg", "conf", "json", "yaml", "yml", "toml", "xml", "properties"),
    ("py", "js", "ts", "java", "go", "rb", "php", "sh", "c", "cpp", "rs", "sql"),
)

_OTHER_CHARACTER_BIT = 1 << len(CHARACTER_CLASSES)
_ALPHANUMERIC_MASK = 0b111


class Featurizer:
    """Tokenizes files into words and single symbols, and extracts CRF features for each token.

    Each line is one sequence. A token's features also cover its whitespace-delimited run, the part of that run made up
    only of words and API key symbols (e.g. ``sk_live_9fQ2``), and the name of the setting whose value contains it.
    """

    def __init__(self, context_text: str):
        self.coder = WordTokenizer()
        self.cues = np.unique(
            self.coder.split([context_text, punctuation], keep_symbols=True).codes
        )
        self.classes = np.where(
            self.coder.kinds == LETTER, _OTHER_CHARACTER_BIT, 0
        ).astype(np.uint8)
        self.classes[:128] = 0
        for bit, chars in enumerate(CHARACTER_CLASSES):
            self.classes[list(chars.encode())] |= 1 << bit

    def code_share(self, text: str) -> float:
        """Return the fraction of tokens that are code symbols, processing the text one window at a time."""
        num_symbols = num_tokens = 0
        for tokens, num_window_tokens, *_ in self.coder.windows(
            [text], keep_symbols=True
        ):
            num_symbols = num_symbols + np.searchsorted(
                _find_code_symbols(tokens), num_window_tokens
            )
            num_tokens = num_tokens + num_window_tokens
        return num_symbols / max(num_tokens, 1)

    def describe(
        self,
        texts: Sequence[str],
        paths: Sequence[str],
        code_ratio: float | None = None,
    ) -> tuple[TokenizedBatch, SequenceBatch, list[int]]:
        """Return the tokens, their features and the cardinality of each feature.

        When featurizing chunks of a single file, pass the whole file's :meth:`code_share` as ``code_ratio``.
        """
        tokens = self.coder.split(texts, keep_symbols=True)
        starts = tokens.starts
        num_tokens = len(tokens.starts)
        line_ends = np.unique(
            np.append(
                0, np.searchsorted(starts, np.flatnonzero(tokens.points == ord("\n")))
            )
        )
        line_pos = np.arange(num_tokens) - np.repeat(line_ends[:-1], np.diff(line_ends))
        is_adjacent = starts == np.roll(tokens.ends, 1)

        def shift_in_line(values: np.ndarray, offset: int) -> np.ndarray:
            """Return the value ``offset`` positions from each token, or 0 if that falls outside its line."""
            return np.roll(values, -offset) * (
                line_pos >= -offset
                if offset < 0
                else np.roll(line_pos, -offset) >= offset
            )

        classes = self.classes.take(tokens.points, mode="clip")
        alnum_classes = classes & _ALPHANUMERIC_MASK
        is_change = (alnum_classes != np.roll(alnum_classes, 1)) & (
            alnum_classes * np.roll(alnum_classes, 1) > 0
        )
        changes = np.add.reduceat(is_change, starts, dtype=np.int32)
        flags = np.bitwise_or.reduceat(classes, starts).astype(np.int64)
        lengths = tokens.ends - starts
        num_length_bins = len(LENGTH_BIN_EDGES) + 1
        shape_ids = 1 + flags * num_length_bins + _bucketize(lengths, LENGTH_BIN_EDGES)
        num_shapes = 1 + 2 * _OTHER_CHARACTER_BIT * num_length_bins

        def extract_run_features(
            is_run_start: np.ndarray,
        ) -> list[tuple[np.ndarray, int]]:
            """Encode the length and class change rate of each token's run, without and with its character classes."""
            run_starts = np.flatnonzero(is_run_start)
            run_ids = np.cumsum(is_run_start) - 1
            run_lengths = np.add.reduceat(lengths, run_starts)
            change_rate_bins = _bucketize(
                np.add.reduceat(changes, run_starts) / run_lengths,
                CHANGE_RATE_BIN_EDGES,
            )
            run_shape_ids = (
                2
                * (
                    change_rate_bins * num_length_bins
                    + _bucketize(run_lengths, LENGTH_BIN_EDGES)
                )[run_ids]
                + is_run_start
            )
            num_run_shapes = 2 * (len(CHANGE_RATE_BIN_EDGES) + 1) * num_length_bins
            crossed_ids = (
                np.bitwise_or.reduceat(flags, run_starts)[run_ids] * num_run_shapes
                + run_shape_ids
            )
            return [
                (run_shape_ids, num_run_shapes),
                (crossed_ids, 2 * _OTHER_CHARACTER_BIT * num_run_shapes),
            ]

        vocab_indices = np.searchsorted(self.cues, tokens.codes)
        word_ids = np.where(
            self.cues.take(vocab_indices, mode="clip") == tokens.codes,
            vocab_indices + 2,
            1,
        )
        vocab_size = len(self.cues) + 2
        spacing = 2 * is_adjacent + np.roll(is_adjacent, -1)
        features = [
            (shape_ids, num_shapes),
            *extract_run_features(~is_adjacent),
            *extract_run_features(
                ~(is_adjacent & (flags > 0) & (np.roll(flags, 1) > 0))
            ),
            (word_ids, vocab_size),
            (spacing, 4),
            (4 * word_ids + spacing, 4 * vocab_size),
            *((shift_in_line(shape_ids, offset), num_shapes) for offset in (-1, 1)),
            *(
                (shift_in_line(word_ids, offset), vocab_size)
                for offset in (-4, -3, -2, -1, 1)
            ),
            *(
                (name_ids, vocab_size)
                for name_ids in _setting_name_features(
                    tokens, word_ids, line_pos, is_adjacent
                )
            ),
            (
                _file_type_features(tokens, paths, code_ratio),
                (len(FILE_EXTENSION_GROUPS) + 1) * (len(CODE_RATIO_BIN_EDGES) + 1),
            ),
        ]
        return (
            tokens,
            SequenceBatch([values for values, _ in features], np.diff(line_ends)),
            [size for _, size in features],
        )


def _setting_name_features(
    tokens: TokenizedBatch,
    word_ids: np.ndarray,
    line_pos: np.ndarray,
    is_adjacent: np.ndarray,
) -> list[np.ndarray]:
    """Map value tokens to the last word ID of their setting name, separately for quoted and unquoted values."""
    first_chars = tokens.points[tokens.starts]
    num_tokens = len(word_ids)
    is_operator = _is_one_of(first_chars, ASSIGNING_SIGNS)
    is_quote = _is_one_of(first_chars, QUOTES)
    value_starts = np.flatnonzero(
        np.roll(is_operator, 1) & ~is_operator & (line_pos > 1)
    )
    name_indices = value_starts - 2
    for _ in range(2):
        name_indices -= (is_operator | is_quote)[name_indices] & (
            line_pos[name_indices] > 0
        )

    def find_next(is_end: np.ndarray) -> np.ndarray:
        ends = np.append(np.flatnonzero(is_end), num_tokens)
        return ends[np.searchsorted(ends, value_starts, "right")]

    def forward_fill_names(
        mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        span_ids = np.cumsum(np.bincount(starts[mask], minlength=num_tokens))
        return np.append(0, word_ids[name_indices[mask]])[span_ids] * (
            np.arange(num_tokens) < np.append(0, ends[mask])[span_ids]
        )

    closing_quotes = sum(
        (first_chars[value_starts] == ord(quote)) * find_next(first_chars == ord(quote))
        for quote in QUOTES
    )
    is_closed = is_quote[value_starts] & (closing_quotes < find_next(line_pos == 0))
    return [
        forward_fill_names(is_closed, value_starts + 1, closing_quotes),
        forward_fill_names(
            ~is_quote[value_starts], value_starts, find_next(~is_adjacent)
        ),
    ]


def _is_one_of(code_points: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce(
        [code_points == ord(character) for character in characters]
    )


def _bucketize(values: np.ndarray, bin_edges: Sequence[float]) -> np.ndarray:
    return sum((values >= edge).view(np.uint8) for edge in bin_edges).astype(np.int64)


def _find_code_symbols(tokens: TokenizedBatch) -> np.ndarray:
    return np.flatnonzero(
        np.isin(tokens.points[tokens.starts], list(CODE_SYMBOLS.encode()))
    )


def _file_type_features(
    tokens: TokenizedBatch, paths: Sequence[str], code_ratio: float | None
) -> np.ndarray:
    """Return a per-token feature cross of the file's extension group and its binned code symbol ratio."""
    token_counts = np.diff(tokens.bounds)
    if code_ratio is None:
        code_ratios = np.diff(
            np.searchsorted(_find_code_symbols(tokens), tokens.bounds)
        ) / np.maximum(token_counts, 1)
    else:
        code_ratios = np.full(len(paths), code_ratio)
    group_by_extension = {
        ext: group
        for group, extensions in enumerate(FILE_EXTENSION_GROUPS, 1)
        for ext in extensions
    }
    groups = np.array(
        [group_by_extension.get(path.rpartition(".")[2].lower(), 0) for path in paths]
    )
    return np.repeat(
        groups * (len(CODE_RATIO_BIN_EDGES) + 1)
        + _bucketize(code_ratios, CODE_RATIO_BIN_EDGES),
        token_counts,
    )
