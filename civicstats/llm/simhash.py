"""Near-duplicate detection with SimHash, using a grid join on the popcounts of fingerprint segments.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments. Flipping a bit moves
the point one step along one axis, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. A range join on the grid therefore finds every similar pair, and the few
candidate pairs it produces are verified by exact Hamming distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.llm.components import connected_components
from civicstats.llm.corpus import (
    filter_by_keys,
    broadcast_or_salted_join,
    select_keyed_texts,
    row_key,
)
from civicstats.llm.workers import batch_udf
from civicstats.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# With 32 segments, one in 5e10 pairs of unrelated fingerprints falls within Manhattan distance 2.
SEGMENTS = 32
HASH_SEED = 42
# Long texts are tokenized in windows of this many bytes, extended to the next whitespace.
WINDOW_BYTES = 2**18

_WORD_END = re.compile(rb"\s|\Z")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text, as a long.

    The text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, counting duplicates. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    return batch_udf(
        lambda texts: [
            _simhash(text_bytes, shingle_words) for text_bytes in texts.to_pylist()
        ],
        "long",
    )(text.cast("binary"))


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int = SEGMENTS,
) -> DataFrame:
    """Return pairs ``low`` < ``high`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Two points are within that Manhattan distance if and only if some grid cell is within half of it from both.
    Each point is therefore exploded to its neighbouring cells, and the cell is used as the join key. There are about
    ``(1.5 * num_segments) ** ceil(max_distance / 2)`` cells per point, so use fewer segments for distances above 2.
    """
    if num_segments not in (2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segments must be 2, 4, 8, 16 or 32, and max_distance must not be negative."
        )
    width = 64 // num_segments
    # Pack each popcount into its segment's bit field, so that a point fits in one long.
    popcounts = (
        f"(bigint(bit_count({_bit_field_sql('fingerprint', shift, width)})) << {shift})"
        for shift in range(0, 64, width)
    )
    points = fingerprints.select(
        "fingerprint", F.expr(" | ".join(popcounts)).alias("cell")
    )
    low_cells = _explode_neighbour_cells(
        points, max_distance - max_distance // 2, width
    ).toDF("low", "cell")
    high_cells = _explode_neighbour_cells(points, max_distance // 2, width).toDF(
        "high", "cell"
    )
    candidates = low_cells.join(high_cells.hint("merge"), "cell").filter("low < high")
    return (
        candidates.filter(F.expr("bit_count(low ^ high)") <= max_distance)
        .select("low", "high")
        .distinct()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    num_segments: int = SEGMENTS,
) -> DataFrame:
    """Label each input row with its connected component in the graph of similar fingerprints.

    Returns ``row``, ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id), ``component_size`` and
    ``is_first``, which flags the document with that id. Null and blank texts have fingerprint 0 and therefore form
    one group; long texts are processed in full, one window at a time. Null ids sort last, duplicate rows get
    identical results, and other columns are ignored. Fingerprints are deduplicated before the join, so exact
    duplicates never generate pairs. Empty input returns no rows.
    """
    fingerprints = select_keyed_texts(docs).select(
        "row", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    first_row = F.min(F.struct(F.isnull("row.doc_id").alias("unnamed"), "row")).alias(
        "first"
    )
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(first_row, F.count("*").alias("size")),
        "distinct",
    )

    roots = connected_components(
        find_similar_pairs(unique_fingerprints, max_distance, num_segments)
    ).toDF("fingerprint", "root")
    members = unique_fingerprints.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR size > 1"
    )
    members = materialize(
        members.withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )
    num_members = members.count()
    groups = members.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    group_lookup = broadcast_or_salted_join(
        members.select("fingerprint", "root"), groups, num_members, "root"
    )
    canonical_row = F.coalesce("first.row", "row")
    return broadcast_or_salted_join(
        fingerprints, group_lookup, num_members, "fingerprint", "left"
    ).select(
        "row",
        "row.doc_id",
        "fingerprint",
        canonical_row["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (canonical_row == F.col("row")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    num_segments: int = SEGMENTS,
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    Ties between rows with the same id and text go to the smallest JSON representation. Empty input returns no rows.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, num_segments
    ).filter("component_size > 1")
    duplicate_keys = (
        groups.groupBy("row", "is_first").count().filter("NOT is_first OR count > 1")
    )
    duplicate_keys = materialize(duplicate_keys, "surplus")
    unique_docs = filter_by_keys(docs, duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return unique_docs
    min_row = F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("least")
    return unique_docs.union(
        filter_by_keys(docs, tied_keys, "left_semi")
        .groupBy(row_key())
        .agg(min_row)
        .select("least.*")
    )


def _bit_field_sql(name: str, shift: int | str, width: int) -> str:
    return f"(({name} >>> {shift}) & {2**width - 1}L)"


def _explode_neighbour_cells(points: DataFrame, radius: int, width: int) -> DataFrame:
    """Pair each fingerprint with every grid cell within Manhattan distance ``radius`` of its point."""
    moves = [
        (0, 0),
        *((shift, step) for shift in range(0, 64, width) for step in (-1, 1)),
    ]
    moves_sql = f"inline(array({', '.join(f'struct{move}' for move in moves)})) AS (shift, step)"
    popcount = _bit_field_sql("cell", "shift", width)
    for hop in range(radius):
        valid_moves = points.selectExpr("*", moves_sql).filter(
            f"{popcount} + step BETWEEN 0 AND {width}"
        )
        points = valid_moves.selectExpr(
            "fingerprint",
            f"cell ^ (({popcount} ^ ({popcount} + step)) << shift) AS cell",
        )
        points = points.distinct() if hop else points
    return points


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.uint32)
    num_shingles = 0
    for shingles in _shingle_windows(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _shingle_windows(
    text: bytes, shingle_words: int
) -> Iterator[Iterator[tuple[bytes, ...]]]:
    """Yield the shingles of each window, carrying over trailing words so that every shingle is emitted exactly once."""
    words, start, num_words = [], 0, 0
    while start < len(text):
        end = _WORD_END.search(text, start + WINDOW_BYTES).end()
        new_words = text[start:end].lower().split()
        words, start, num_words = (
            words[max(len(words) - shingle_words + 1, 0) :] + new_words,
            end,
            num_words + len(new_words),
        )
        yield zip(*(islice(words, offset, None) for offset in range(shingle_words)))
    if 0 < num_words < shingle_words:
        yield iter([tuple(words)])
