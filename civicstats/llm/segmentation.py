"""Word segmentation for names written without spaces, such as ``cheaponlinecasino``.

The model is a table of unigram probabilities, which grows with the corpus and is never collected to the driver.
Substrings of each distinct name are joined to it, and the Viterbi algorithm finds the best path through the
resulting word lattice.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.llm.corpus import (
    BROADCAST_SIZE,
    broadcast_or_salted_join,
    sanitized_text,
)
from civicstats.llm.workers import batch_udf
from civicstats.sources.scratch import materialize

# Maximum length of a hostname label. Longer runs of letters are not treated as words.
MAX_WORD_LETTERS = 63
# Minimum probability of a caller-supplied word, regardless of its corpus frequency.
LISTED_WORD_PROBABILITY = 1e-5
# Log probabilities for out-of-vocabulary spans, applied per span and per letter respectively.
UNKNOWN_WORD = math.log(1e-4)
UNKNOWN_LETTER = -math.log(26)


class Lexicon(NamedTuple):
    """A DataFrame of ``word`` and ``log_probability``, plus the maximum word length."""

    words: DataFrame
    longest: int


def extract_letter_runs(text: Column) -> Column:
    """Extract runs of ASCII letters from the text and lowercase them."""
    return F.transform(
        F.regexp_extract_all(text, F.lit("[A-Za-z]+"), 0), lambda run: F.lower(run)
    )


def learn_lexicon(docs: DataFrame, extra_words: Sequence[str] = ()) -> Lexicon:
    """Build a lexicon from word counts over the untruncated ``text`` column, plus ``extra_words``.

    Null texts and empty input contribute no words.
    """
    matches = F.regexp_extract_all(
        sanitized_text(),
        F.lit(f"(?<![A-Za-z])[A-Za-z]{{1,{MAX_WORD_LETTERS}}}+(?![A-Za-z])"),
        0,
    )
    word_counts = (
        docs.select(F.explode(matches).alias("word"))
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    word_counts = materialize(word_counts, "words")
    total_count, max_length = word_counts.agg(
        F.sum("count"), F.max(F.length("word"))
    ).first()
    extra_words_df = docs.sparkSession.createDataFrame(
        pa.table({"word": pa.array(sorted(set(extra_words)), pa.string())})
    )
    # An extra word that also occurs in the corpus gets two rows; Viterbi decoding uses the higher probability.
    words = word_counts.select(
        "word", F.log(F.col("count") / (total_count or 1)).alias("log_probability")
    )
    words = words.union(
        extra_words_df.withColumn(
            "log_probability", F.lit(math.log(LISTED_WORD_PROBABILITY))
        )
    )
    return Lexicon(words, max([max_length or 1, *map(len, extra_words)]))


def segment(names: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Split each distinct ``name`` (lowercase ASCII letters) into ``words`` that concatenate back to it."""
    names = materialize(
        names.select("name").distinct().withColumn("key", F.unhex(F.md5("name"))),
        "names",
    )
    # Extract the substring at every offset in one regex pass; a substring call per offset would rescan long names.
    lookaheads = F.regexp_extract_all(
        "name", F.lit(f"(?=(.{{1,{lexicon.longest}}}))."), 1
    )
    offsets = names.select("key", F.posexplode(lookaheads).alias("start", "ahead"))
    substrings = offsets.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.length("ahead")))
    )
    substrings = substrings.select(
        "key", "start", "length", F.left("ahead", "length").alias("word")
    )

    candidates = materialize(substrings.select("word").distinct(), "pieces")
    num_candidates = candidates.count()
    matched_words = lexicon.words.join(
        F.broadcast(candidates) if num_candidates <= BROADCAST_SIZE else candidates,
        "word",
        "left_semi",
    )
    lattices = broadcast_or_salted_join(
        substrings, matched_words, num_candidates, "word"
    ).groupBy("key")
    lattices = lattices.agg(
        F.collect_list(F.struct("start", "length", "log_probability")).alias("pieces")
    )

    def segment_batch(rows: pa.Array) -> list[list[str]]:
        return [
            segment_name(row["name"], (piece.values() for piece in row["pieces"] or ()))
            for row in rows.to_pylist()
        ]

    segmentation = batch_udf(segment_batch, "array<string>")(F.struct("name", "pieces"))
    return names.join(lattices, "key", "left").select(
        "name", segmentation.alias("words")
    )


def segment_name(name: str, pieces: Iterable[Iterable]) -> list[str]:
    """Return the most likely segmentation of a name into known words and out-of-vocabulary spans.

    ``pieces`` holds the lexicon matches as ``(start, length, log_probability)``.
    """
    edges_by_end = defaultdict(list)
    for start, length, log_probability in pieces:
        edges_by_end[start + length].append((start, log_probability))
    # Store (score, start of last word) for the best path to each offset, and for the best one ending in an unknown span.
    best_paths = [(0.0, 0)]
    best_unknown = (-math.inf, 0)
    for end in range(1, len(name) + 1):
        score, start = max(best_unknown, (best_paths[-1][0] + UNKNOWN_WORD, end - 1))
        best_unknown = score + UNKNOWN_LETTER, start
        best_paths.append(
            max(
                [
                    best_unknown,
                    *(
                        (best_paths[start][0] + weight, start)
                        for start, weight in edges_by_end.pop(end, ())
                    ),
                ]
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best_paths[end][1] : end])
        end = best_paths[end][1]
    return words[::-1]
