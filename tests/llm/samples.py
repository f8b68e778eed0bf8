"""Synthetic texts and rows shared across the operator tests."""

from __future__ import annotations

from hashlib import sha256
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicstats.llm.jobs import ENCODING_TOKENIZER
from civicstats.llm.pretokens import read_tokenizer

# Column names that the operators use internally or add to their output.
CLASHING_COLUMNS = (
    "row",
    "hash",
    "score",
    "size",
    "shard",
    "slot",
    "range",
    "place",
    "words",
    "seed",
    "item",
    "fingerprint",
    "root",
    "count",
    "toxic",
    "secrets",
    "replacements",
    "n_tokens",
    "token_ids",
    "decoded",
    "position",
    "keys",
    "a.b",
    "docs",
)
# Unicode script, whitespace and casing edge cases that tokenizers often mishandle.
EDGE_CASE_TEXTS = (
    "",
    " ",
    "\n\n",
    "a",
    "Hello,  World!\tIt's 2024; we'll SEE what'S  \n there…  ",
    "ΟΔΥΣΣΕΥΣ İstanbul STRAẞE ǅ",
    "é Å Å ́ 한글 한",
    "路面電車の乗客は１２３人、½ Ⅳ ²",
    "👩‍👩‍👧 🙂x 𝒜𝓑 𠮷野家 \U00011f04\U0001e4d0",
    "a\x00b\x1c\x1fc\x85d\xa0e᠎​ f　g﻿",
    "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|><|endoftext|>",
    "''s 'll'd' 't",
    "\U0010ffff\U000e0001ꟋᲉ",
    "aaaaaaa bbbbbbbb abababab",
    "to" * 20_000,
    "!" * 5_000 + " " * 5_000,
)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate text from synthetic words with a long-tailed frequency distribution."""
    rng = Random(seed)
    syllables = ["ka", "to", "mi", "ren", "su", "lo", "né", "vi", "dor", "ü"]
    word_ids = (int(5_000 ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def make_edge_case_rows(text: str) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty and blank texts, plus ``text`` duplicated, with a null id and after 60,000 words."""
    return [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text),
        (4, text),
        (None, text),
        (5, f"{generate_prose(99, 60_000)} {text}"),
    ]


def round_trip_digests(rows) -> list[tuple]:
    """Use ``tokenizers`` to compute the token count and digests of the ids and decoded text per ``(doc_id, text)``."""
    tokenizer = Tokenizer.from_str(read_tokenizer(ENCODING_TOKENIZER))
    digests = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    return digests
