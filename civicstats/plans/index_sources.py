"""Jobs that sync the chunk index with uploads and web pages, and measure its lag behind a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.periods import is_before
from civicstats.functions.splitting import fixed_windows
from civicstats.operators.documents import FILE_KEY, Splitter, extract_text
from civicstats.operators.embedding import Embedder, bigram_embedder
from civicstats.operators.joins import lookup
from civicstats.operators.ranking import latest_by_id
from civicstats.plans.pages import page_text_extract
from civicstats.sources.chunk_index import CHUNK_KEY, ChunkIndex
from civicstats.sources.indexed_files import FILES_TABLE, IndexedFiles
from civicstats.sources.scratch import materialize
from civicstats.sources.store import Store
from civicstats.sources.tables import read_table

__all__ = ["upload_index_refresh", "page_index_refresh", "search_index_lag"]

SECONDS_PER_HOUR = 3_600


def upload_index_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = "2024-09-01",
    wording: bool = False,
    splitter: Splitter = fixed_windows,
    embedder: Embedder | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the index from the uploaded files and return the action taken for each chunk.

    If the store has no index, one is first built from the uploads before ``since``. Only newer uploads are extracted,
    and only their ``added``, ``changed`` or ``removed`` chunks are written; the rest are reported as ``kept``.
    Removed chunks have no text. If a file's latest upload is unreadable, all its chunks are removed.
    """
    store = Store(spark, store_dir)
    uploads = read_table(spark, data_dir, "staged_documents")
    indexed = IndexedFiles(store, splitter, embedder or bigram_embedder(), wording)

    def index_uploads(batch: DataFrame) -> DataFrame:
        latest = batch.groupBy(FILE_KEY).agg(F.max("upload_id").alias("upload_id"))
        if store.has(FILES_TABLE):
            indexed_versions = indexed.files().select(
                *FILE_KEY, F.col("upload_id").alias("known")
            )
            latest = latest.join(indexed_versions, FILE_KEY, "left").filter(
                "known IS NULL OR upload_id > known"
            )
        texts = extract_text(
            batch.join(latest.select("upload_id"), "upload_id", "left_semi")
        )
        return indexed.apply(materialize(texts, "texts"))

    if not ChunkIndex.open(store).revisions:
        index_uploads(uploads.filter(is_before("uploaded_at", since)))
    changes = index_uploads(uploads)
    output_cols = [*FILE_KEY, "chunk_index", "action", "chunk_text"]
    unchanged = (
        indexed.chunks()
        .join(changes, CHUNK_KEY, "left_anti")
        .withColumn("action", F.lit("kept"))
    )
    return changes.select(output_cols).union(unchanged.select(output_cols))


def page_index_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    wording: bool = False,
    embedder: Embedder | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Refresh the index from a crawl and return index statistics for each URL.

    Sites map to organisations and URLs to files. The highest ``page_id`` for a ``url`` is its current version, and
    pages without a URL are dropped. Site boilerplate is stripped before indexing, so a menu-only change causes no
    writes. ``changed_chunks`` counts the chunks added, changed or removed by this run.
    """
    store = Store(spark, store_dir)
    indexed = IndexedFiles(
        store, embedder=embedder or bigram_embedder(), wording=wording
    )
    pages = page_text_extract(spark, data_dir, store_dir=store.root).dropna(
        subset="url"
    )
    column_map = {"site": "org_code", "url": "file_path", "page_id": "upload_id"}
    texts = pages.withColumns(
        {"file_name": F.col("url"), "status": F.lit("OK")}
    ).withColumnsRenamed(column_map)
    changes = indexed.apply(indexed.pending(latest_by_id(texts, FILE_KEY, "upload_id")))

    sizes = indexed.chunks().groupBy(FILE_KEY)
    sizes = sizes.agg(
        F.count("*").alias("chunk_count"),
        F.sum(F.length("chunk_text")).alias("indexed_chars"),
    )
    change_counts = changes.groupBy(FILE_KEY).agg(F.count("*").alias("changed_chunks"))
    files = (
        indexed.files()
        .select(*column_map.values())
        .join(sizes, FILE_KEY, "left")
        .join(change_counts, FILE_KEY, "left")
    )
    return files.fillna(0).withColumnsRenamed(
        {file_col: page_col for page_col, file_col in column_map.items()}
    )


def search_index_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    target_hours: int = 24,
    since: str = "2024-12-01",
    store_dir: str | None = None,
) -> DataFrame:
    """Compare the stored index with its change feed and report the lag for each organisation.

    Each chunk is ``current``, ``missing`` from the index, ``outdated``, or ``lingering`` (deleted but still indexed).
    ``pending_since`` is the time of the oldest unapplied change to an out-of-sync chunk, and ``lag_hours`` runs from
    then to the feed's latest change. ``is_overdue`` flags a lag above ``target_hours``. An existing index is only
    read, skipping its texts and vectors; if the store has none, one is first built from the changes before ``since``.
    """
    store = Store(spark, store_dir)
    changes = read_table(spark, data_dir, "chunk_changes")
    index = ChunkIndex.open(store)
    if not index.revisions:
        index = index.apply(changes.filter(is_before("changed_at", since)))
    is_indexed = F.col("is_held")
    is_upsert = F.col("is_present")
    index_state = index.states().selectExpr(
        *CHUNK_KEY, "change_id AS held_id", "text_id IS NOT NULL AS is_held", "cell"
    )
    feed = changes.selectExpr(
        *CHUNK_KEY, "change_id", "changed_at", "chunk_text IS NOT NULL AS is_present"
    )
    pending = lookup(feed, index_state.select(*CHUNK_KEY, "held_id"), CHUNK_KEY)
    pending = pending.filter("held_id IS NULL OR change_id > held_id").groupBy(
        CHUNK_KEY
    )
    pending = pending.agg(
        F.min("changed_at").alias("oldest"),
        F.max_by("is_present", "change_id").alias("is_present"),
    )
    chunks = index_state.join(pending, CHUNK_KEY, "full").fillna(False, ["is_held"])
    report = chunks.groupBy("org_code").agg(
        F.count_if(is_indexed & is_upsert.isNull()).alias("current"),
        F.count_if(~is_indexed & is_upsert).alias("missing"),
        F.count_if(is_indexed & is_upsert).alias("outdated"),
        F.count_if(is_indexed & ~is_upsert).alias("lingering"),
        F.count_if(is_indexed & F.col("cell").isNull()).alias("without_vector"),
        F.min(F.when(is_indexed | is_upsert, F.col("oldest"))).alias("pending_since"),
    )
    max_changed_at = changes.agg(F.max("changed_at")).scalar()
    lag = F.zeroifnull(
        F.timestamp_diff("MICROSECOND", "pending_since", max_changed_at)
        / (SECONDS_PER_HOUR * 1e6)
    )
    return report.withColumn("lag_hours", lag).withColumn(
        "is_overdue", F.col("lag_hours") > target_hours
    )
