"""An inverted index of character bigrams with exact top-k search.

Each organisation's texts are hash-partitioned into *segments* of bounded size, with one posting list per segment and
bigram. This splits even the most frequent bigrams' lists, so one task can score a whole segment. A search shuffles
only the posting lists of the query bigrams and emits only the top-k chunks per question.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstats.functions.max_score import QueryTerm, find_top_k_candidates
from civicstats.functions.scoring import top_k_per_row
from civicstats.functions.text import bigrams, normalize_for_comparison
from civicstats.operators.joins import build_pushdown_filter, broadcast_if_small, lookup
from civicstats.operators.nearest import search_tiles, build_tile_grid
from civicstats.operators.partitioning import task_count_for_size

SEGMENT_CHARACTERS = 2**22
TASK_CHARACTERS = 2**21
SEGMENT_KEY = ["org_code", "segment"]

MEMBERS_SCHEMA = "org_code string, segment bigint, text_id bigint, characters int"
POSTING_LISTS_SCHEMA = """
    org_code string, segment bigint, bigram string, max_weight double,
    entries array<struct<text_id bigint, occurrences bigint, weight double>>"""


class Postings(NamedTuple):
    """Segment membership (``members``) and posting lists (``lists``), with entries sorted by ascending ``text_id``.

    An entry's weight is its occurrence count divided by the L2 norm of its text's bigram counts. Entries for deleted
    texts remain until the segments are merged, so readers must filter to the current texts.
    """

    members: DataFrame
    lists: DataFrame


def build_postings(texts: DataFrame, revision: int) -> Postings:
    """Index ``chunk_text`` into new segments by ``org_code`` and ``text_id``. Only the texts are shuffled, once."""
    texts = texts.select(
        "org_code", "text_id", "chunk_text", F.length("chunk_text").alias("characters")
    )
    texts = _with_segment(texts, revision)
    total_chars = texts.agg(F.zeroifnull(F.sum("characters"))).first()[0]
    partitioned = texts.repartition(
        task_count_for_size(texts.sparkSession, total_chars, TASK_CHARACTERS),
        *SEGMENT_KEY,
    )
    return Postings(
        texts.drop("chunk_text"), _build_posting_lists(_count_bigrams(partitioned))
    )


def merge_postings(postings: Postings, current: DataFrame, revision: int) -> Postings:
    """Compact the postings of the ``current`` texts into as few segments as possible, without rereading the texts."""
    members = _with_segment(
        postings.members.join(current, "text_id", "left_semi").drop("segment"), revision
    )
    return Postings(
        members,
        _build_posting_lists(entries(postings, members.select("text_id", "segment"))),
    )


def entries(postings: Postings, current: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the posting lists to one row per ``current`` text and ``bigram``, with ``occurrences`` and ``weight``.

    Each posting list's ``extra_cols`` are passed through to all of its rows.
    """
    return postings.lists.select(
        "org_code", "bigram", *extra_cols, F.inline("entries")
    ).join(current, "text_id")


def search_postings(
    questions: DataFrame, postings: Postings, chunks: DataFrame, hit: Sequence[str]
) -> DataFrame:
    """Return each question's top ``max_results`` chunks in its organisation, by cosine similarity of bigram counts.

    Questions have a ``question_id``, their normalized text as ``features``, and optionally ``file_filter`` and
    ``max_chunk_index``. Chunks have a ``text_id``, ``file_name`` and ``chunk_index``. Their ``hit`` columns are
    used as tie-breakers and returned with ``hit_rank`` and ``score``.
    """
    terms = questions.select(
        "org_code", F.explode(bigrams("features")).alias("bigram")
    ).distinct()
    org_filter = build_pushdown_filter(terms, "org_code")
    lists = lookup(
        postings.lists.filter(org_filter & build_pushdown_filter(terms, "bigram")),
        terms,
        ["org_code", "bigram"],
        "left_semi",
    )
    lists = lists.selectExpr(
        *SEGMENT_KEY,
        "bigram",
        "max_weight",
        "entries.text_id AS ids",
        "entries.weight AS weights",
    )
    members = postings.members.filter(org_filter).drop("characters")
    segments = members.select(SEGMENT_KEY).distinct()
    chunk_metadata = chunks.select(
        *dict.fromkeys(["text_id", *hit, "file_name", "chunk_index"])
    )
    segment_rows = lists.unionByName(
        members.join(chunk_metadata, "text_id"), allowMissingColumns=True
    )
    segment_questions = lookup(questions, segments, "org_code", "inner")
    # Count each segment as a single row so that it is never split into blocks.
    grid = build_tile_grid(segment_questions.select(SEGMENT_KEY), segments)
    return search_tiles(
        segment_questions,
        segment_rows,
        grid,
        hit,
        partial(_search_segment, hit=hit),
        presort=False,
    )


def _with_segment(texts: DataFrame, revision: int) -> DataFrame:
    segment_counts = texts.groupBy("org_code").agg(
        F.ceil(F.sum("characters") / SEGMENT_CHARACTERS).alias("parts")
    )
    segment_idx = F.pmod(F.xxhash64("text_id"), F.coalesce("parts", F.lit(1)))
    # Collect the few multi-segment organisations once to avoid re-aggregating each time the texts are used.
    with_segment_counts = lookup(
        texts, broadcast_if_small(segment_counts.filter(F.col("parts") > 1)), "org_code"
    )
    return with_segment_counts.withColumn(
        "segment", segment_idx + (revision << 32)
    ).drop("parts")


def _count_bigrams(texts: DataFrame) -> DataFrame:
    """Count each distinct ``bigram`` per text by run-length encoding the sorted bigrams within the row."""
    texts = texts.select(
        *SEGMENT_KEY,
        "text_id",
        F.sort_array(bigrams(normalize_for_comparison("chunk_text"))).alias("pairs"),
    )
    run_ends = F.transform(
        "pairs",
        lambda bigram, i: F.when(~bigram.eqNullSafe(F.get("pairs", i + 1)), i + 1),
    )
    counts = F.transform(
        "ends", lambda end, i: (end - F.zeroifnull(F.get("ends", i - 1))).cast("long")
    )
    l2_norm = F.sqrt(
        F.aggregate("counts", F.lit(0.0), lambda acc, count: acc + count * count)
    )
    runs = texts.withColumn("ends", F.array_compact(run_ends)).withColumn(
        "counts", counts
    )
    bigram_counts = F.arrays_zip(
        F.transform("ends", lambda end: F.get("pairs", end - 1)), "counts"
    )
    runs = runs.select(
        *SEGMENT_KEY, "text_id", l2_norm.alias("length"), bigram_counts.alias("counted")
    )
    # With a plain inline, Catalyst would infer a size filter that re-evaluates all of these expressions.
    exploded = runs.select(
        *SEGMENT_KEY,
        "text_id",
        "length",
        F.inline_outer("counted").alias("bigram", "occurrences"),
    )
    return exploded.dropna(subset="bigram").withColumn(
        "weight", F.col("occurrences") / F.col("length")
    )


def _build_posting_lists(postings: DataFrame) -> DataFrame:
    posting_list = F.sort_array(
        F.collect_list(F.struct("text_id", "occurrences", "weight"))
    )
    return postings.groupBy(*SEGMENT_KEY, "bigram").agg(
        F.max("weight").alias("max_weight"), posting_list.alias("entries")
    )


def _search_segment(
    asked: pa.Table, offered: pa.Table, hit: Sequence[str]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Search one tile. ``offered`` holds the segment's chunks and its posting lists, which have a null ``text_id``."""
    chunk_idx = (
        pc.sort_indices(offered["text_id"])
        .to_numpy()[: offered["bigram"].null_count]
        .astype(np.int64)
    )
    if not len(chunk_idx):
        return
    chunks = offered.select(["text_id", "file_name", "chunk_index"]).take(chunk_idx)
    hit_order = pc.sort_indices(
        offered.select(hit).take(chunk_idx), [(name, "ascending") for name in hit]
    )
    tie_ranks = np.argsort(hit_order.to_numpy())
    lists = _load_posting_lists(offered, chunks["text_id"].to_numpy())
    for question_idx, question in enumerate(asked.to_pylist()):
        text, limit = question["features"], question["max_results"]
        counts = Counter(text[i : i + 2] for i in range(len(text) - 1))
        l2_norm = math.sqrt(sum(count**2 for count in counts.values()))
        terms = [
            QueryTerm(count / l2_norm, *lists[bigram])
            for bigram, count in counts.items()
            if bigram in lists
        ]
        candidates, scores, _ = find_top_k_candidates(
            terms, _build_filter_mask(chunks, question), limit
        )
        if len(candidates):
            order = np.argsort(tie_ranks[candidates])
            _, top_k, rounded = top_k_per_row(scores[None, order], np.array([limit]))
            yield np.full(len(top_k), question_idx), chunk_idx[
                candidates[order[top_k]]
            ], scores[order[top_k]], rounded


def _load_posting_lists(
    offered: pa.Table, text_ids: np.ndarray
) -> dict[str, tuple[np.ndarray, np.ndarray, float]]:
    """Load each bigram's posting list as indices into the sorted ``text_ids``, dropping entries for other texts.

    The lists are read in place, one at a time, to avoid copying the whole segment.
    """
    posting_lists = {}
    for bigram, ids, weights, max_weight in zip(
        *offered.select(["bigram", "ids", "weights", "max_weight"]).columns
    ):
        if not bigram.is_valid:
            continue
        ids = ids.values.to_numpy()
        weights = weights.values.to_numpy()
        positions = np.searchsorted(text_ids, ids)
        is_current = text_ids.take(positions, mode="clip") == ids
        if not is_current.all():
            positions = positions[is_current]
            weights = weights[is_current]
        if len(positions):
            posting_lists[bigram.as_py()] = positions, weights, max_weight.as_py()
    return posting_lists


def _build_filter_mask(chunks: pa.Table, question: dict) -> np.ndarray:
    mask = np.ones(len(chunks), bool)
    if question.get("file_filter") is not None:
        mask &= (
            pc.equal(chunks["file_name"], question["file_filter"])
            .fill_null(False)
            .to_numpy()
        )
    if question.get("max_chunk_index") is not None:
        mask &= chunks["chunk_index"].to_numpy() <= question["max_chunk_index"]
    return mask
