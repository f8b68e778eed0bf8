"""Incremental search index updates from document uploads and a chunk change feed."""

from __future__ import annotations

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicstats.functions.periods import is_before
from civicstats.functions.splitting import fixed_windows
from civicstats.operators.documents import (
    FILE_KEY,
    TEXT_EXTRACTORS,
    UPLOAD_KEY,
    Extractor,
    extract_text,
)
from civicstats.operators.embedding import Embedder, bigram_embedder
from civicstats.operators.joins import lookup
from civicstats.sources.chunk_index import ATTRIBUTE_COLUMNS, CHUNK_KEY, ChunkIndex
from civicstats.sources.indexed_files import IndexedFiles, as_file_chunks
from civicstats.sources.scratch import materialize
from civicstats.sources.store import Store
from civicstats.sources.tables import SCHEMAS, escape_glob, read_table
from civicstats.streaming.runner import BATCH_BYTES, start_stream
from civicstats.streaming.state import keep_latest_versions

__all__ = ["document_index_stream", "search_index_stream", "search_index_upkeep"]

REFRESH_LAG = "1 day"
TEXTS = "uploaded_texts"
VERSIONS = "index_versions"


def document_index_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    store_dir: str | None = None,
) -> DataFrame:
    """Index the available uploads and return each file's status, chunk count and indexed character count."""
    store = Store(spark, store_dir)
    start_document_index(
        store, data_dir, lag=None, batch_bytes=batch_bytes
    ).awaitTermination()
    stats = IndexedFiles(store).chunks().groupBy(FILE_KEY)
    stats = stats.agg(
        F.count("*").alias("chunk_count"),
        F.sum(F.length("chunk_text")).alias("indexed_chars"),
    )
    files = (
        IndexedFiles(store)
        .files()
        .join(stats, FILE_KEY, "left")
        .fillna(0, ["chunk_count", "indexed_chars"])
    )
    return files.select(
        *FILE_KEY, "upload_id", "status", "chunk_count", "indexed_chars"
    )


def start_document_index(
    store: Store,
    data_dir: str,
    lag: str | None = REFRESH_LAG,
    batch_bytes: int = BATCH_BYTES,
    extractors: Mapping[str, Extractor] = TEXT_EXTRACTORS,
    embedder: Embedder | None = None,
    wording: bool = False,
) -> StreamingQuery:
    """Start a query that indexes new uploads at least once per ``lag``. The chunk index remains searchable.

    Spark's state store tracks the latest upload per path, so stale and duplicate uploads are dropped before their
    contents are read, and a micro-batch never scans the list of indexed files.
    """
    indexed_files = IndexedFiles(
        store, fixed_windows, embedder or bigram_embedder(), wording
    )

    def with_source_metadata(uploads: DataFrame) -> DataFrame:
        return uploads.selectExpr(
            "*", "_metadata.file_path AS origin", "_metadata.row_index"
        )

    def keep_latest_uploads(uploads: DataFrame) -> DataFrame:
        return keep_latest_versions(
            with_source_metadata(uploads).drop("content", "uploaded_at"),
            FILE_KEY,
            "upload_id",
        )

    def index_batch(latest_df: DataFrame, tag: str) -> None:
        latest_df = materialize(latest_df.select("origin", "row_index"), "uploads")
        # Safe to collect: these are a subset of the batch's input paths, which the driver already holds.
        paths = [
            unquote(row.origin)
            for row in latest_df.select("origin").distinct().collect()
        ]
        uploads = latest_df.sparkSession.read.schema(
            SCHEMAS["staged_documents"]
        ).parquet(*map(escape_glob, paths))
        uploads = with_source_metadata(uploads).join(
            latest_df, latest_df.columns, "left_semi"
        )
        indexed_files.apply(
            store.append(TEXTS, extract_text(uploads, extractors), tag=tag), tag
        )
        store.defragment(
            TEXTS,
            lambda texts: texts.join(indexed_files.files(), "upload_id", "left_semi"),
        )

    return start_stream(
        store,
        data_dir,
        "staged_documents",
        index_batch,
        lag,
        batch_bytes,
        keep_latest_uploads,
    )


def document_index(store: Store) -> DataFrame:
    """Return the chunks and embeddings of each file's latest upload."""
    indexed_files = IndexedFiles(store)
    chunks = as_file_chunks(indexed_files.chunks()).select(
        *FILE_KEY, *ATTRIBUTE_COLUMNS, "chunk_id", "chunk_text", "embedding"
    )
    return lookup(chunks, indexed_files.files().select(UPLOAD_KEY), FILE_KEY)


def search_index_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    store_dir: str | None = None,
) -> DataFrame:
    """Apply the available chunk changes to the stored index and return all indexed chunks."""
    store = Store(spark, store_dir)
    start_search_index(
        store, data_dir, lag=None, batch_bytes=batch_bytes
    ).awaitTermination()
    return (
        ChunkIndex.open(store)
        .chunks()
        .select(*CHUNK_KEY, "change_id", *ATTRIBUTE_COLUMNS, "chunk_text", "changed_at")
    )


def search_index_upkeep(
    spark: SparkSession,
    data_dir: str,
    *,
    built_before: str = "2024-03-01",
    refreshed_before: str = "2024-10-01",
    wording: bool = False,
    batch_bytes: int = BATCH_BYTES,
    store_dir: str | None = None,
) -> DataFrame:
    """Build, refresh and stream changes into an index, and return its cell assignments after each step.

    Version 1 is built from the changes before ``built_before``, version 2 adds those before ``refreshed_before``,
    and version 3 streams in the rest. Each version lists the chunks with a valid embedding. A ``cell`` holds 50 to 200
    distinct vectors; a chunk is reassigned only when its vector changes or on a cell split or merge. An interrupted
    run resumes after the last recorded version, and ``chunk_search`` can read the store concurrently.
    """
    store = Store(spark, store_dir)
    changes = read_table(spark, data_dir, "chunk_changes")
    before_build = is_before("changed_at", built_before)
    before_refresh = is_before("changed_at", refreshed_before)
    steps = (
        lambda: ChunkIndex.build(store, changes.filter(before_build), wording=wording),
        lambda: ChunkIndex.open(store).apply(
            changes.filter(before_refresh & ~before_build)
        ),
        lambda: start_search_index(
            store, data_dir, None, batch_bytes, refreshed_before
        ).awaitTermination(),
    )
    num_completed = len(store.live_folders(VERSIONS))
    for version, step in enumerate(steps[num_completed:], num_completed + 1):
        step()
        snapshot = (
            ChunkIndex.open(store)
            .chunks()
            .dropna(subset="cell")
            .withColumn("index_version", F.lit(version))
        )
        store.append(
            VERSIONS,
            snapshot.select(
                "index_version", *CHUNK_KEY, "change_id", *ATTRIBUTE_COLUMNS, "cell"
            ),
        )
    return store.read(VERSIONS)


def start_search_index(
    store: Store,
    data_dir: str,
    lag: str | None = REFRESH_LAG,
    batch_bytes: int = BATCH_BYTES,
    since: str | None = None,
) -> StreamingQuery:
    """Start a query that applies new chunk changes at least once per ``lag``, skipping any before ``since``.

    Searches can read the store while the query runs.
    """

    def apply_changes(changes: DataFrame, _: str) -> None:
        index = ChunkIndex.open(store).apply(
            changes.filter(~is_before("changed_at", since)) if since else changes
        )
        if index.is_worth_compacting():
            index.compact()

    checkpoint_name = f"chunk_changes-{re.sub('[^0-9]', '', since)}" if since else None
    return start_stream(
        store,
        data_dir,
        "chunk_changes",
        apply_changes,
        lag,
        batch_bytes,
        name=checkpoint_name,
    )
