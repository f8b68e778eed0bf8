"""Pre-tokenization for byte-level BPE: special token handling, normalisation and splitting."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import cache, partial
from pathlib import Path

from tokenizers import Regex, normalizers, pre_tokenizers

from civicstats.llm.words import NUM_CODE_POINTS

# Default split pattern of the byte-level pre-tokenizer, used unless the tokenizer file defines its own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Vocabulary byte-to-character mapping: printable bytes map to themselves, the rest to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_CHARACTERS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

_BMP_SIZE = 0x10000


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` file as text. A bare filename is resolved against ``TOKENIZER_DIR``."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_text(encoding="utf-8")


def extract_splitting_rules(tokenizer_json: str) -> dict:
    """Extract :class:`PreTokenizer` rules from tokenizer JSON. Raises ``ValueError`` for unsupported features."""
    spec = json.loads(tokenizer_json)
    steps = _get_pipeline_steps(spec["pre_tokenizer"], "pretokenizers")
    model = spec["model"]
    signatures = [
        (step["type"], step.get("use_regex"), step.get("behavior"), step.get("invert"))
        for step in steps
    ]
    if signatures == [("ByteLevel", True, None, None)]:
        pattern = BYTE_LEVEL_PATTERN
    elif signatures == [
        ("Split", None, "Removed", True),
        ("ByteLevel", False, None, None),
    ]:
        pattern = _get_split_pattern(steps[0])
    else:
        raise ValueError(
            "Only a byte-level pre-tokenizer, alone or after one split by a pattern, is supported."
        )

    patterns = [
        _to_python_regex(pattern, limit) for limit in (_BMP_SIZE, NUM_CODE_POINTS)
    ]
    normalizer_steps = _get_pipeline_steps(spec["normalizer"], "normalizers")
    options = [
        "add_prefix_space",
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    ]
    options += ["single_word", "lstrip", "rstrip", "normalized"]
    unsupported = [
        name
        for config in (*steps, model, *spec["added_tokens"])
        for name in options
        if config.get(name)
    ]
    unsupported += {config["type"] for config in (model, *normalizer_steps)} - {
        "BPE",
        "NFC",
        "Lowercase",
        "Replace",
    }
    unsupported += [
        token["content"]
        for token in spec["added_tokens"]
        if re.fullmatch(patterns[1], token["content"])
    ]
    if unsupported:
        raise ValueError(
            f"The tokenizer uses features that are not supported: {unsupported}"
        )
    for step in normalizer_steps:
        if step["type"] == "Replace":
            # Skip single spaces: replacing them is a no-op, and they account for nearly every match.
            collapses_whitespace = (_get_split_pattern(step), step["content"]) == (
                r"\s+",
                " ",
            )
            step["pattern"] = _to_python_regex(
                (
                    r"\s(?:\s+|(?<! ))"
                    if collapses_whitespace
                    else _get_split_pattern(step)
                ),
                NUM_CODE_POINTS,
            )
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    return {
        "special": special_tokens,
        "cleaning": normalizer_steps,
        "patterns": patterns,
    }


class PreTokenizer:
    """Splits text into the same pre-tokens as the ``tokenizers`` library, without the cost of tracking offsets."""

    def __init__(self, rules: dict):
        self.special = rules["special"]
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._cleaning = [_build_normalizer(step) for step in rules["cleaning"]]
        # Python checks non-BMP character classes one range at a time, so use the full pattern only when needed.
        self._basic, self._full = map(re.compile, rules["patterns"])

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens. Each special token (a key of ``special``) becomes its own pre-token."""
        pretokens = []
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                pretokens.append(segment)
                continue
            for normalize in self._cleaning:
                segment = normalize(segment)
            is_bmp = len(segment.encode("utf-16-le")) == 2 * len(segment)
            pretokens += (self._basic if is_bmp else self._full).findall(segment)
        return pretokens


def _get_pipeline_steps(config: dict | None, key: str) -> list[dict]:
    return config.get(key, [config]) if config else []


def _get_split_pattern(step: dict) -> str:
    return step["pattern"].get("Regex") or re.escape(step["pattern"]["String"])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] == "Replace":
        return partial(
            re.compile(step["pattern"]).sub, step["content"].replace("\\", r"\\")
        )
    if step["type"] == "Lowercase":
        # Outside Latin-1, Python's case mappings may differ from the library's, and Python special-cases final sigma.
        lower = normalizers.Lowercase().normalize_str
        return lambda text: (
            text.lower()
            if len(text.encode("latin-1", "ignore")) == len(text)
            else lower(text)
        )
    normalize_nfc = normalizers.NFC().normalize_str
    return lambda text: (
        text if unicodedata.is_normalized("NFC", text) else normalize_nfc(text)
    )


def _to_python_regex(pattern: str, limit: int) -> str:
    """Convert a pattern to Python regex syntax, expanding Unicode classes into ranges up to code point ``limit``."""
    parts, in_char_class = [], False
    for part in re.findall(r"\\p\{\w+\}|\\.|\(\?|.", pattern, re.DOTALL):
        in_char_class = part == "[" or (in_char_class and part != "]")
        if part == r"\s" or part.startswith(r"\p"):
            part = (
                _expand_unicode_class(part, limit)
                if in_char_class
                else f"[{_expand_unicode_class(part, limit)}]"
            )
        elif part == r"\S" and not in_char_class:
            part = "[^" + _expand_unicode_class(r"\s", limit) + "]"
        elif part == "(" and not in_char_class:
            part = "(?:"
        parts.append(part)
    return "".join(parts)


def _expand_unicode_class(name: str, limit: int) -> str:
    return "".join(
        rf"\U{low:08x}-\U{high:08x}"
        for low, high in _unicode_class_ranges(name)
        if low < limit
    )


@cache
def _unicode_class_ranges(name: str) -> list[tuple[int, int]]:
    """Return a class's code point ranges from ``tokenizers``, whose Unicode version may differ from Python's."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, NUM_CODE_POINTS)]))
    matches = pre_tokenizers.Split(
        Regex(name + "+"), "removed", invert=True
    ).pre_tokenize_str(all_chars)
    return [(ord(match[0]), ord(match[-1])) for match, _ in matches]
