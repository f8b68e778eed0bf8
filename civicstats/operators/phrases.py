"""Dictionary phrase matching over many texts, using joins whose fan-out does not grow with the dictionary.

At each text position, the one- and two-character prefixes are joined to the *lengths* of the phrases with that prefix.
A candidate substring of each length is then extracted and joined to the phrases. This avoids comparing a position with
every phrase that shares its prefix, and supports dictionaries that are far too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstats.operators.joins import lookup

# Maximum lookahead characters per position. Longer phrases are matched on this prefix, then verified against the text.
STEM_LENGTH = 32


def find_phrases(
    texts: DataFrame, phrases: DataFrame, key: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Find every occurrence of a ``phrase`` in a ``text`` with matching ``scope`` columns, including overlaps.

    Returns the text's ``key`` and scope, the phrase, and its zero-based ``position`` in code points. Null or empty
    texts and phrases never match. ``phrases`` is evaluated several times, so materialize it first if it is expensive.
    """
    max_length = phrases.agg(F.max(F.length("phrase"))).first()[0] or 1
    stems = phrases.select(
        *scope, "phrase", F.left("phrase", F.lit(STEM_LENGTH)).alias("stem")
    ).distinct()
    lengths_by_prefix = stems.groupBy(*scope, F.left("stem", F.lit(2)).alias("head"))
    lengths_by_prefix = lengths_by_prefix.agg(
        F.collect_set(F.length("stem")).alias("lengths")
    )

    # Use a single regex pass; a substring call per position would rescan the text from the start each time.
    lookaheads = F.regexp_extract_all(
        "text", F.lit(f"(?s)(?=(.{{1,{min(max_length, STEM_LENGTH)}}}))."), 1
    )
    positions = texts.select(
        key, *scope, F.posexplode(lookaheads).alias("position", "ahead")
    )
    prefixes = F.explode(
        F.array_distinct(F.array(F.left("ahead", F.lit(1)), F.left("ahead", F.lit(2))))
    )
    prefix_matches = lookup(
        positions.withColumn("head", prefixes),
        lengths_by_prefix,
        [*scope, "head"],
        "inner",
    )
    candidates = prefix_matches.withColumn("length", F.explode("lengths")).filter(
        F.col("length") <= F.length("ahead")
    )
    candidates = candidates.select(
        key, *scope, "position", F.left("ahead", "length").alias("stem")
    )
    matches = lookup(candidates, stems, [*scope, "stem"], "inner").select(
        key, *scope, "phrase", "position"
    )
    if max_length <= STEM_LENGTH:
        return matches
    is_short = F.length("phrase") <= STEM_LENGTH
    span = F.substr("text", F.col("position") + 1, F.length("phrase"))
    verified = (
        matches.filter(~is_short)
        .join(texts.select(key, "text").distinct(), key)
        .filter(span == F.col("phrase"))
    )
    return matches.filter(is_short).union(verified.drop("text"))
