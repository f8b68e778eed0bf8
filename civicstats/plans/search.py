"""Build, refresh and search the chunk index.

``chunk_changes`` is a change feed. A chunk's current state is its row with the highest ``change_id``, and a
null text marks a delete. Given a ``store_dir``, searches read the index persisted there by a build, refresh or
streaming job instead of the feed. See :mod:`civicstats.sources.chunk_index`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.periods import is_before
from civicstats.functions.planning import evaluate_once
from civicstats.functions.scoring import bigram_scorer, cosine_scorer
from civicstats.functions.text import normalize_for_comparison
from civicstats.functions.vectors import (
    EMBEDDING_SIZE,
    as_list_array,
    embedding_validation_error,
    unit_vector,
)
from civicstats.operators.cells import (
    Cells,
    search_ivf,
    fit_cells,
    pruned_matches,
    with_cell,
)
from civicstats.operators.embedding import Embedder, bigram_embedder, bigram_frequencies
from civicstats.operators.fusion import fuse_rankings
from civicstats.operators.joins import broadcast_if_small, lookup, never_broadcast
from civicstats.operators.nearest import best_matches, build_tile_grid
from civicstats.operators.postings import Postings, search_postings
from civicstats.operators.ranking import top_n_per_group, latest_per_key
from civicstats.sources.chunk_index import (
    ATTRIBUTE_COLUMNS,
    CHUNK_KEY,
    ChunkIndex,
    question_scope,
    explode_file_scopes,
)
from civicstats.sources.concurrency import run_concurrently
from civicstats.sources.scratch import materialize
from civicstats.sources.store import Store
from civicstats.sources.tables import read_table

__all__ = [
    "chunk_length_stats",
    "chunk_text_embed",
    "search_index_build",
    "search_index_refresh",
    "search_index_serve",
    "search_index_cells",
    "chunk_search",
    "chunk_search_filtered",
    "chunk_search_lexical",
    "chunk_search_hybrid",
    "chunk_search_approx",
]

FILTER_COLUMNS = ["file_filter", "max_chunk_index"]
DISPLAY_COLUMNS = ["file_name", "chunk_text"]
DEFAULT_RESULTS = 5
FUSION_DEPTH = 20
PREVIEW_LENGTH = 150


class ChunkSource(NamedTuple):
    """Search input: the ``current`` chunks and, when read from an index, its IVF ``cells`` and ``postings``.

    ``versions`` holds the stored rows, including superseded ones. It is used for size estimates and text lookups
    because reading it requires no shuffle.
    """

    current: DataFrame
    versions: DataFrame
    cells: DataFrame | None = None
    postings: Postings | None = None

    @classmethod
    def of_feed(cls, changes: DataFrame) -> ChunkSource:
        """Create a source from the latest state of a change feed."""
        return cls(current_chunks(changes), changes)

    @classmethod
    def of_store(cls, store: Store, questions: DataFrame | None = None) -> ChunkSource:
        """Create a source from a stored index, optionally pruned to the data relevant to ``questions``."""
        index = ChunkIndex.open(store)
        if not index.revisions:
            raise LookupError(f"No chunk index in {store.root}")
        versions = index.versions(questions)
        return cls(index.chunks(versions), versions, index.cells(), index.postings())


def chunk_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chunk and file counts, chunk length statistics and a first-chunk preview per organisation."""
    text_columns = {
        "chars": F.length("chunk_text"),
        "preview": F.substring("chunk_text", 1, PREVIEW_LENGTH),
    }
    chunks = current_chunks(
        read_table(spark, data_dir, "chunk_changes").withColumns(text_columns)
    )
    return chunks.groupBy("org_code").agg(
        F.count("*").alias("chunk_count"),
        F.count_distinct("file_name").alias("file_count"),
        F.round(F.avg("chars")).cast("int").alias("avg_chars"),
        F.min("chars").alias("min_chars"),
        F.max("chars").alias("max_chars"),
        F.min(F.struct("chunk_index", "chunk_id", "preview"))["preview"].alias(
            "first_preview"
        ),
    )


def chunk_text_embed(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Embed the text of every chunk and store the vectors as ``chunk_vectors``.

    The default embedder is fitted on the chunks' bigram frequencies. To embed questions in the same
    vector space later, use ``bigram_embedder(store.read("bigram_frequencies"))``.
    """
    store = Store(spark, store_dir)
    chunks = current_chunks(read_table(spark, data_dir, "chunk_changes"))
    if embedder is None:
        embedder = bigram_embedder(
            store.replace(
                "bigram_frequencies", bigram_frequencies(chunks, "chunk_text")
            )
        )
    vectors = chunks.select(
        *CHUNK_KEY,
        *ATTRIBUTE_COLUMNS,
        embedder(F.col("chunk_text")).alias("text_vector"),
    )
    return store.replace("chunk_vectors", vectors).drop(*ATTRIBUTE_COLUMNS)


def search_index_build(
    spark: SparkSession,
    data_dir: str,
    *,
    wording: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Rebuild the stored index and return its chunks with their unit vectors.

    Chunks with invalid embeddings are written to ``unusable_chunks``. If ``wording`` is set, the index also
    stores postings for lexical search.
    """
    store = Store(spark, store_dir)
    chunks = ChunkIndex.build(
        store, read_table(spark, data_dir, "chunk_changes"), wording=wording
    ).chunks()
    output_columns = [*CHUNK_KEY, *ATTRIBUTE_COLUMNS, "chunk_text"]
    store.replace(
        "unusable_chunks",
        chunks.filter("cell IS NULL").select(
            *output_columns, embedding_validation_error().alias("reason")
        ),
    )
    return chunks.dropna(subset="cell").select(
        *output_columns, unit_vector("embedding").alias("unit_vector")
    )


def search_index_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = "2024-09-01",
    embedder: Embedder | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored index and report whether each chunk's text was added, removed, changed or kept.

    A missing index is first bootstrapped from the changes before ``since``. The index stores the feed's embeddings
    or, given an ``embedder``, embeds the new and edited texts. Only 64-dimensional vectors are searched.
    """
    store = Store(spark, store_dir)
    changes = read_table(spark, data_dir, "chunk_changes")
    previous_index = ChunkIndex.open(store)
    if not previous_index.revisions:
        previous_index = previous_index.apply(
            changes.filter(is_before("changed_at", since)), embedder
        )
    payload = F.struct(*ATTRIBUTE_COLUMNS, "chunk_text")
    old_chunks = previous_index.chunks().select(*CHUNK_KEY, payload.alias("old"))
    new_chunks = (
        previous_index.apply(changes, embedder)
        .chunks()
        .select(*CHUNK_KEY, payload.alias("new"))
    )
    action = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old.chunk_text") != F.col("new.chunk_text"), "changed")
        .otherwise("kept")
    )
    diff = new_chunks.join(old_chunks, CHUNK_KEY, "full").withColumn(
        "shown", F.coalesce("new", "old")
    )
    return diff.select(*CHUNK_KEY, action.alias("action"), "shown.*")


def search_index_serve(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = "2024-09-01",
    store_dir: str | None = None,
) -> DataFrame:
    """Build an index and serve the earlier questions, then refresh it and serve the later ones.

    Version 1 contains the changes before ``since`` and serves the questions asked before then. The refresh
    writes only the later changes. Use :func:`search_stored_index` to run further queries against the store.
    """
    store = Store(spark, store_dir)
    questions = read_table(spark, data_dir, "user_questions")
    changes = read_table(spark, data_dir, "chunk_changes")

    def search_batch(version: int, question_batch: DataFrame) -> DataFrame:
        hits = search_stored_index(store, question_batch).withColumn(
            "index_version", F.lit(version)
        )
        return hits.select(
            "question_id",
            "hit_rank",
            "index_version",
            "chunk_id",
            *ATTRIBUTE_COLUMNS,
            "chunk_text",
            "score",
        )

    index = ChunkIndex.build(store, changes.filter(is_before("changed_at", since)))
    store.replace(
        "served_hits", search_batch(1, questions.filter(is_before("asked_at", since)))
    )
    index.apply(changes.filter(~is_before("changed_at", since)))
    store.append(
        "served_hits", search_batch(2, questions.filter(~is_before("asked_at", since)))
    )
    return store.read("served_hits")


def search_stored_index(
    store: Store, questions: DataFrame, by_wording: bool = False
) -> DataFrame:
    """Return the top chunks matching each question's filters, with their text.

    Uses vector search, or lexical search if ``by_wording`` is set. The stored index is not modified, and only
    the data files relevant to the questions are read.
    """
    source = ChunkSource.of_store(store, questions)
    return with_chunk_text(
        (wording_matches if by_wording else meaning_matches)(
            questions, source, "change_id"
        ),
        source,
    )


def search_index_cells(
    spark: SparkSession, data_dir: str, *, k: int = 16, store_dir: str | None = None
) -> DataFrame:
    """Cluster all chunks by embedding into ``k`` IVF cells, stored as ``cell_centres`` and ``chunk_cells``."""
    store = Store(spark, store_dir)
    chunks = current_chunks(read_table(spark, data_dir, "chunk_changes"))
    vectors = materialize(
        filter_searchable(chunks).select(*CHUNK_KEY, "embedding"), "vectors"
    )
    empty_matrix = np.zeros((0, EMBEDDING_SIZE))
    cells = fit_cells(vectors, k) or Cells(
        empty_matrix, empty_matrix, np.zeros(0, np.int64)
    )
    nonempty_ids = np.flatnonzero(cells.sizes).astype(np.int32)
    centroids = pa.table(
        {
            "cell": nonempty_ids,
            "chunks": cells.sizes[nonempty_ids],
            "centre": as_list_array(cells.centres[nonempty_ids]),
        }
    )
    tables = {
        "chunk_cells": with_cell(vectors, cells).drop("embedding"),
        "cell_centres": spark.createDataFrame(centroids),
    }
    return store.replace_all(tables)["chunk_cells"]


def chunk_search(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Run a vector search for each question over its own organisation's documents."""
    questions = read_table(spark, data_dir, "user_questions").drop(*FILTER_COLUMNS)
    source = _load_chunk_source(spark, data_dir, store_dir, questions)
    hits = with_chunk_text(meaning_matches(questions, source, "change_id"), source)
    return hits.select("question_id", "hit_rank", "chunk_id", *DISPLAY_COLUMNS, "score")


def chunk_search_filtered(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Run a vector search over the chunks that match each question's file and position filters."""
    questions = read_table(spark, data_dir, "user_questions").dropna(
        how="all", subset=FILTER_COLUMNS
    )
    return meaning_matches(
        questions,
        _load_chunk_source(spark, data_dir, store_dir, questions),
        "file_name",
    )


def chunk_search_lexical(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_RESULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Run a lexical search for each question. Requires no model and works on text without spaces.

    If the stored index has postings, chunk text is not read.
    """
    questions = (
        read_table(spark, data_dir, "user_questions")
        .drop(*FILTER_COLUMNS)
        .withColumn("max_results", F.lit(limit))
    )
    return wording_matches(
        questions,
        _load_chunk_source(spark, data_dir, store_dir, questions),
        "file_name",
    )


def chunk_search_hybrid(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int = FUSION_DEPTH,
    wording_weight: float = 1.0,
    store_dir: str | None = None,
) -> DataFrame:
    """Run a hybrid vector and lexical search for each question, applying its filters.

    Vector search misses exact names and numbers, and lexical search misses paraphrases, so each retrieves its top
    ``max(depth, max_results)`` chunks and the rankings are fused. Questions and chunks without a valid embedding
    are matched lexically only. ``meaning_rank`` and ``wording_rank`` give a hit's vector and lexical ranks.
    """
    questions = read_table(spark, data_dir, "user_questions")
    source = _load_chunk_source(spark, data_dir, store_dir, questions)
    hits = with_chunk_text(
        find_hybrid_matches(questions, source, depth, wording_weight), source
    )
    output_columns = (
        "chunk_id",
        *ATTRIBUTE_COLUMNS,
        "chunk_text",
        "meaning_rank",
        "wording_rank",
        "score",
    )
    return hits.select("question_id", "hit_rank", *output_columns)


def chunk_search_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_RESULTS,
    recall: float = 0.97,
    k: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run an approximate nearest neighbour search across all organisations, trading a little recall for speed.

    Reuses the centroids stored by :func:`search_index_cells` if they exist and no ``k`` is given.
    """
    questions = deduplicate_questions(
        filter_searchable(read_table(spark, data_dir, "user_questions"))
    )
    centroids = []
    if store_dir and not k and (store := Store(spark, store_dir)).has("cell_centres"):
        centroids = [
            centroid
            for centroid in store.read("cell_centres").toArrow()["centre"].to_pylist()
            if any(centroid)
        ]
    chunks = filter_searchable(_load_chunk_source(spark, data_dir, store_dir).current)
    return search_ivf(
        questions,
        chunks,
        CHUNK_KEY,
        limit,
        recall,
        k,
        np.array(centroids) if centroids else None,
    )


def filter_searchable(df: DataFrame) -> DataFrame:
    """Keep the rows with a valid ``embedding`` and copy it to ``features``."""
    return df.filter(embedding_validation_error().isNull()).withColumn(
        "features", F.col("embedding")
    )


def current_chunks(changes: DataFrame) -> DataFrame:
    """Return the latest version of each chunk, excluding deleted chunks."""
    # Compute the flag before the shuffle so that queries that don't need the text can prune that column.
    changes = changes.withColumn("is_present", F.col("chunk_text").isNotNull())
    return (
        latest_per_key(changes, CHUNK_KEY, "change_id")
        .filter("is_present")
        .drop("is_present")
    )


def deduplicate_questions(questions: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``question_id``."""
    return top_n_per_group(questions, ["question_id"], ["question_id"], 1)


def filter_searchable_questions(questions: DataFrame) -> DataFrame:
    """Fill in the default ``max_results`` and return the distinct questions that request at least one result."""
    return deduplicate_questions(
        questions.fillna(DEFAULT_RESULTS, ["max_results"]).filter(
            F.col("max_results") > 0
        )
    )


def meaning_matches(
    questions: DataFrame, source: ChunkSource, column: str
) -> DataFrame:
    """Return ``chunk_id`` and the given ``column`` for each question's ``max_results`` nearest chunks by embedding.

    If the questions have the ``FILTER_COLUMNS``, those filters are applied and the hits also include ``chunk_index``.
    The source's IVF cells prune the search in large organisations without affecting the results.
    """
    search_fn = partial(best_matches, scorer=cosine_scorer)
    search_columns = ["features"]
    if source.cells is not None:
        search_fn = partial(pruned_matches, cells=source.cells)
        search_columns = [*search_columns, "cell", "distance"]
    source = source._replace(current=filter_searchable(source.current))
    return _find_matches(
        filter_searchable_questions(filter_searchable(questions)),
        questions,
        source,
        column,
        search_fn,
        search_columns,
    )


def wording_matches(
    questions: DataFrame, source: ChunkSource, column: str
) -> DataFrame:
    """Like :func:`meaning_matches`, but score by bigram overlap between ``question`` and ``chunk_text``.

    Questions with the same text and settings are searched once, and the hits are joined back to each of them.
    """
    queries = filter_searchable_questions(
        questions.dropna(subset="question")
    ).withColumn("features", normalize_for_comparison("question"))
    request_columns = [
        "org_code",
        "features",
        "max_results",
        *(name for name in FILTER_COLUMNS if name in questions.columns),
    ]
    queries = queries.withColumn(
        "request", F.sha2(F.to_json(F.struct(request_columns)), 256)
    )
    requests = queries.select(
        F.col("request").alias("question_id"), *request_columns
    ).distinct()
    if source.postings is None:
        source = source._replace(
            current=source.current.withColumn(
                "features", normalize_for_comparison("chunk_text")
            )
        )
        hits = _find_matches(
            requests,
            requests,
            source,
            column,
            partial(best_matches, scorer=bigram_scorer),
            ["features"],
        )
    else:
        hit_columns = [
            "chunk_id",
            column,
            *["chunk_index"] * ("file_filter" in request_columns),
        ]
        hits = search_postings(
            materialize(requests, "requests"),
            source.postings,
            source.current,
            hit_columns,
        )
    hits = hits.withColumnRenamed("question_id", "request")
    return lookup(
        queries.select("question_id", "request"), hits, "request", "inner"
    ).drop("request")


def embedded_matches(
    questions: DataFrame, source: ChunkSource, column: str, embedder: Embedder
) -> DataFrame:
    """Like :func:`meaning_matches`, but embed each ``question`` with the chunks' ``embedder``, at any dimension."""
    is_valid = embedding_validation_error("features", size=None).isNull()
    queries = filter_searchable_questions(questions.dropna(subset="question"))
    queries = queries.withColumn(
        "features", evaluate_once(embedder(F.col("question")))
    ).filter(is_valid)
    source = source._replace(
        current=source.current.withColumn("features", F.col("embedding")).filter(
            is_valid
        )
    )
    return _find_matches(
        queries,
        questions,
        source,
        column,
        partial(best_matches, scorer=cosine_scorer),
        ["features"],
    )


def find_hybrid_matches(
    questions: DataFrame,
    source: ChunkSource,
    depth: int = FUSION_DEPTH,
    lexical_weight: float = 1.0,
) -> DataFrame:
    """Fuse each question's top ``depth`` vector and lexical hits and return the best ``max_results`` chunks."""
    limits = filter_searchable_questions(questions.select("question_id", "max_results"))
    queries = questions.fillna(DEFAULT_RESULTS, ["max_results"]).filter(
        F.col("max_results") > 0
    )
    queries = queries.withColumn("max_results", F.greatest("max_results", F.lit(depth)))
    searches = {"meaning": meaning_matches, "wording": wording_matches}
    rankings = run_concurrently(
        questions.sparkSession,
        searches,
        lambda name: searches[name](queries, source, "change_id"),
    )
    hit_columns = rankings["meaning"].drop("question_id", "hit_rank", "score").columns
    fused = fuse_rankings(rankings, hit_columns, {"wording": lexical_weight}).join(
        limits, "question_id"
    )
    return fused.filter(F.col("hit_rank") <= F.col("max_results")).drop("max_results")


def with_chunk_text(hits: DataFrame, source: ChunkSource) -> DataFrame:
    """Join the file name and chunk text to each hit on ``change_id``.

    Text is excluded from the search itself, so only the text of matched versions is shuffled.
    """
    hits = materialize(hits, "hits")
    matched_ids = broadcast_if_small(hits.select("change_id").distinct())
    texts = source.versions.select("change_id", *DISPLAY_COLUMNS).join(
        matched_ids, "change_id", "left_semi"
    )
    return lookup(
        hits, never_broadcast(texts.dropDuplicates(["change_id"])), "change_id", "inner"
    )


def _load_chunk_source(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    questions: DataFrame | None = None,
) -> ChunkSource:
    if store_dir:
        return ChunkSource.of_store(Store(spark, store_dir), questions)
    return ChunkSource.of_feed(read_table(spark, data_dir, "chunk_changes"))


def _find_matches(
    queries: DataFrame,
    sizing_queries: DataFrame,
    source: ChunkSource,
    column: str,
    search_fn: Callable[..., DataFrame],
    search_columns: list[str],
) -> DataFrame:
    """Run a tiled search for ``queries``, sizing the tiles from ``sizing_queries``, a superset that is cheaper to count."""
    group_keys = ["org_code"]
    hit_columns = ["chunk_id", column]
    limit_columns = ["max_results"]
    chunks, versions = source.current, source.versions
    if "file_filter" in queries.columns:
        group_keys = [*group_keys, "scope"]
        hit_columns = [*hit_columns, "chunk_index"]
        limit_columns = [*limit_columns, "max_chunk_index"]
        queries = queries.withColumn("scope", question_scope())
        sizing_queries = sizing_queries.withColumn("scope", question_scope())
        chunks = chunks.withColumn("scope", explode_file_scopes())
        versions = versions.withColumn("scope", explode_file_scopes())
        queried_groups = sizing_queries.select(group_keys).distinct()
        chunks = lookup(
            chunks.select(*group_keys, *hit_columns, *search_columns),
            queried_groups,
            group_keys,
            "left_semi",
            costly=source.cells is None,
        )
    grid = build_tile_grid(
        sizing_queries.select(group_keys), versions.select(group_keys)
    )
    queries = queries.select(*group_keys, "question_id", *limit_columns, "features")
    return search_fn(
        queries,
        chunks.select(*group_keys, *hit_columns, *search_columns),
        grid,
        hit_columns,
    )
