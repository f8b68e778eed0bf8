"""Text extraction, chunking and search indexing for uploaded documents.

Files are keyed by organisation and path. Only the latest upload is used, with no fallback to earlier uploads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.splitting import (
    CHUNK_OVERLAP,
    CHUNK_SIZE,
    fixed_windows,
    split_at_boundaries,
)
from civicstats.operators.documents import (
    FILE_KEY,
    TEXT_EXTRACTORS,
    Extractor,
    Splitter,
    build_chunk_table,
    extract_text,
    file_extension,
    convert_pdfs_to_markdown,
    split_naturally,
)
from civicstats.operators.embedding import Embedder, bigram_embedder
from civicstats.operators.joins import never_broadcast
from civicstats.operators.partitioning import repartition_if_small
from civicstats.operators.ranking import latest_by_id, latest_per_key
from civicstats.plans.search import (
    FILTER_COLUMNS,
    ChunkSource,
    embedded_matches,
    with_chunk_text,
    wording_matches,
)
from civicstats.sources.indexed_files import IndexedFiles, as_file_chunks
from civicstats.sources.pdf import TextRunReader, text_layer
from civicstats.sources.spark_catalog import get_or_create_store_database
from civicstats.sources.stage import land_files, list_staged
from civicstats.sources.store import Store
from civicstats.sources.tables import read_table

__all__ = [
    "document_search_build",
    "document_search",
    "staged_file_listing",
    "document_text_extract",
    "pdf_layout_extract",
    "document_rechunk",
    "document_chunks_fixed",
]

DOCUMENT_EXTENSIONS = ["pdf", "md", "txt"]
PREVIEW_LENGTH = 300

CREATE_PARSED_DOCUMENTS = """
    CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) (
        org_code STRING COMMENT 'The organisation that uploaded the file',
        file_path STRING COMMENT 'The path under which it was uploaded',
        upload_id BIGINT COMMENT 'The upload that the text comes from',
        file_name STRING COMMENT 'The path without its extension',
        status STRING COMMENT 'OK, PARTIAL, ERROR or UNSUPPORTED',
        full_text STRING COMMENT 'The whole extracted text; null unless the status is OK or PARTIAL',
        parsed_at TIMESTAMP_NTZ DEFAULT localtimestamp() COMMENT 'When the text was extracted'
    )
    USING parquet
    COMMENT 'The text of each uploaded file, kept so that it can be chunked again without extracting it again'
    LOCATION :path"""


def document_search_build(
    spark: SparkSession,
    data_dir: str,
    *,
    extractors: Mapping[str, Extractor] = TEXT_EXTRACTORS,
    pdf_readers: Sequence[TextRunReader] = (),
    splitter: Splitter = split_naturally,
    embedder: Embedder | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Extract, chunk and embed all files, and return each file with its indexed chunks.

    Writes ``parsed_documents``, ``document_chunks`` and ``document_index``. Reruns reuse the stored text,
    even with a different splitter or embedder.
    """
    store = Store(spark, store_dir)
    parsed = parsed_documents(
        store, _read_latest_uploads(spark, data_dir), extractors, pdf_readers
    )
    # Rebalance to avoid skew: otherwise a single task would embed every chunk of a very long document.
    chunks = store.replace(
        "document_chunks", build_chunk_table(parsed, splitter).hint("rebalance")
    )
    embedding = (embedder or bigram_embedder())(F.col("chunk_text"))
    index = store.replace("document_index", chunks.withColumn("embedding", embedding))

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("chunk_index", "chunk_id", "chunk_text"))
    )
    fields = ("chunk_id", "chunk_index", "chunk_text")
    chunk_array = F.transform(
        sorted_chunks,
        lambda chunk: F.struct(*(chunk[name].alias(name) for name in fields)),
    )
    chunks_by_upload = never_broadcast(
        index.groupBy("upload_id").agg(chunk_array.alias("chunks"))
    )
    return parsed.join(chunks_by_upload, "upload_id", "left").select(
        *FILE_KEY,
        "file_name",
        "status",
        "total_chars",
        F.coalesce("chunks", F.array()).alias("chunks"),
    )


def document_search(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Index the uploaded documents, including PDFs, and return the passages most similar to each question.

    Ranks by cosine similarity of bigram counts, or of embeddings if an ``embedder`` is given. The index is updated
    incrementally with only the chunks changed by new uploads, so a store must always use the same embedder.
    """
    store = Store(spark, store_dir)
    indexed_files = IndexedFiles(store, embedder=embedder, wording=embedder is None)
    parsed = parsed_documents(
        store, _read_latest_uploads(spark, data_dir), TEXT_EXTRACTORS, [text_layer]
    )
    indexed_files.apply(indexed_files.pending(parsed))
    return search_documents(
        store,
        read_table(spark, data_dir, "user_questions").drop(*FILTER_COLUMNS),
        embedder,
    )


def staged_file_listing(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write the current files to a staging directory, then list its documents with their size and checksum."""
    uploads = read_table(spark, data_dir, "staged_documents")
    upload_stats = uploads.groupBy(FILE_KEY).agg(
        F.max("upload_id").alias("upload_id"), F.count("*").alias("uploads")
    )
    stage_dir, manifest = land_files(
        Store(spark, store_dir), uploads.join(upload_stats.drop(*FILE_KEY), "upload_id")
    )
    return list_staged(stage_dir, manifest, DOCUMENT_EXTENSIONS).select(
        *FILE_KEY,
        file_extension().alias("extension"),
        "size_bytes",
        "content_md5",
        "upload_id",
        "uploads",
    )


def document_text_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    extractors: Mapping[str, Extractor] = TEXT_EXTRACTORS,
    pdf_readers: Sequence[TextRunReader] = (),
    store_dir: str | None = None,
) -> DataFrame:
    """Extract and store each file's full text once, and return it with its length and a preview."""
    parsed = parsed_documents(
        Store(spark, store_dir),
        _read_latest_uploads(spark, data_dir),
        extractors,
        pdf_readers,
    )
    preview = F.substring("full_text", 1, PREVIEW_LENGTH).alias("text_preview")
    return parsed.select(
        *FILE_KEY,
        "file_name",
        "status",
        "full_text",
        "total_chars",
        preview,
        "parsed_at",
    )


def pdf_layout_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    reader: TextRunReader = text_layer,
    ocr: TextRunReader | None = None,
    by_page: bool = False,
) -> DataFrame:
    """Convert each current PDF file to Markdown, preserving headings, paragraphs and tables.

    Pages that the ``reader`` cannot read, such as scans, fall back to ``ocr`` if provided. Pages that are still
    unreadable are counted in ``unread_pages``; the file's status is then ``PARTIAL``, or ``NO_TEXT`` if no page
    was read. With ``by_page``, returns one row per ``page_no``, each with its own status.
    """
    uploads = read_table(spark, data_dir, "staged_documents").filter(
        file_extension() == "pdf"
    )
    converted = convert_pdfs_to_markdown(
        latest_by_id(uploads, FILE_KEY, "upload_id"),
        [reader, ocr] if ocr else [reader],
        by_page,
    )
    status = (
        F.when(F.col("markdown").isNull(), "NO_TEXT")
        .when(F.col("unread_pages") > 0, "PARTIAL")
        .otherwise("OK")
    )
    return converted.withColumn("status", status)


def document_rechunk(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
) -> DataFrame:
    """Split the text stored in the ``documents`` table at natural boundaries, without re-extracting it."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")
    chunked = documents.withColumn(
        "split", split_at_boundaries(F.col("text"), size, overlap)
    )
    return chunked.select(
        "doc_id", F.length("text").cast("long").alias("total_chars"), "split.*"
    )


def document_chunks_fixed(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Overwrite ``document_chunks`` with fixed-size overlapping chunks of all text files, and return it."""
    chunks = build_chunk_table(
        extract_text(_read_latest_uploads(spark, data_dir)), fixed_windows
    )
    return Store(spark, store_dir).replace("document_chunks", chunks).drop("upload_id")


def parsed_documents(
    store: Store,
    files: DataFrame,
    extractors: Mapping[str, Extractor],
    pdf_readers: Sequence[TextRunReader],
) -> DataFrame:
    """Append the text of new files to the catalog table ``parsed_documents`` and return the latest row per file.

    Files that were not fully extracted before are retried, since the extractors may have changed.
    """
    spark = store.spark
    table_name = f"{get_or_create_store_database(store)}.parsed_documents"
    store.make_folder("parsed_documents")
    spark.sql(
        CREATE_PARSED_DOCUMENTS,
        {"name": table_name, "path": f"{store.root}/parsed_documents"},
    )
    spark.catalog.refreshTable(table_name)
    existing = spark.table(table_name)
    is_first_run = existing.isEmpty()
    if is_first_run:
        new_rows = extract_text(files, extractors, pdf_readers)
    else:
        pending = files.join(
            existing.filter(F.col("status") == "OK"), "upload_id", "left_anti"
        )
        new_rows = extract_text(pending, extractors, pdf_readers).join(
            existing, ["upload_id", "status"], "left_anti"
        )
    spark.sql(f"INSERT INTO {table_name} BY NAME SELECT * FROM {{new}}", new=new_rows)
    parsed = spark.table(table_name).withColumn(
        "total_chars", F.length("full_text").cast("long")
    )
    return (
        parsed
        if is_first_run
        else latest_per_key(parsed, FILE_KEY, "upload_id", "parsed_at")
    )


def search_documents(
    store: Store, questions: DataFrame, embedder: Embedder | None = None
) -> DataFrame:
    """Return the top ``max_results`` chunks per ``question`` from its organisation's indexed files, after any filters.

    The embedder must match the one used to build the index. Without one, chunks are ranked by lexical similarity.
    """
    source = ChunkSource.of_store(store, questions)
    search = (
        partial(embedded_matches, embedder=embedder) if embedder else wording_matches
    )
    passages = as_file_chunks(
        with_chunk_text(search(questions, source, "change_id"), source)
    )
    return passages.select(
        "question_id", "hit_rank", "file_path", "chunk_id", "chunk_text", "score"
    )


def _read_latest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_by_id(
        read_table(spark, data_dir, "staged_documents"), FILE_KEY, "upload_id"
    )
