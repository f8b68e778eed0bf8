"""Chunk index structures that reduce the data a search scans: posting lists, zone maps and vector codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.periods import is_before
from civicstats.functions.vectors import EMBEDDING_SIZE, dot, norm
from civicstats.operators.joins import lookup
from civicstats.operators.partitioning import input_bytes
from civicstats.operators.postings import entries
from civicstats.operators.quantization import (
    Codebook,
    search_ivf_pq,
    restored_vector,
    train_codebook,
    with_codes,
)
from civicstats.plans import search
from civicstats.plans.search import (
    DEFAULT_RESULTS,
    ChunkSource,
    deduplicate_questions,
    filter_searchable,
)
from civicstats.sources.chunk_index import CHUNK_KEY, ChunkIndex
from civicstats.sources.scratch import materialize
from civicstats.sources.store import Store
from civicstats.sources.tables import read_table

__all__ = [
    "wording_index_build",
    "wording_index_search",
    "attribute_index_search",
    "search_index_compress",
    "chunk_search_compressed",
]

CODEBOOK = "vector_codebook"
CODES = "vector_codes"


def wording_index_build(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = "2024-09-01",
    store_dir: str | None = None,
) -> DataFrame:
    """Build or refresh the inverted index and return the indexed bigrams of each chunk.

    If the store has no postings, the index is first built from the changes before ``since``. The refresh tokenizes
    only new texts. ``weight`` is a bigram's ``occurrences`` divided by the norm of its chunk's count vector;
    ``chunk_count`` and ``max_weight`` are aggregated per organisation and bigram.
    """
    store = Store(spark, store_dir)
    changes = read_table(spark, data_dir, "chunk_changes")
    index = ChunkIndex.open(store)
    if not index.wording:
        is_before_cutoff = is_before("changed_at", since)
        index = ChunkIndex.build(store, changes.filter(is_before_cutoff), wording=True)
        # Exclude changes that are already indexed so the refresh does not reprocess them.
        changes = changes.filter(
            ~is_before_cutoff
            | F.expr("changed_at IS NULL OR org_code IS NULL OR chunk_id IS NULL")
        )
    index = index.apply(changes)
    postings = index.postings()
    chunks = index.chunks().select("text_id", "chunk_id")
    term_key = ["org_code", "bigram"]
    entries_by_term = entries(postings, chunks).groupBy(term_key)
    term_stats = entries_by_term.agg(
        F.count("*").alias("chunk_count"), F.max("weight").alias("max_weight")
    )
    # Join to posting lists, which are far fewer than their entries. A stored max_weight may come from a deleted text.
    postings_with_stats = postings._replace(
        lists=lookup(postings.lists.drop("max_weight"), term_stats, term_key, "inner")
    )
    posting_entries = entries(postings_with_stats, chunks, "chunk_count", "max_weight")
    return posting_entries.select(
        *term_key, "chunk_id", "occurrences", "weight", "chunk_count", "max_weight"
    )


def wording_index_search(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_RESULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the best lexical matches for each question from the stored postings, building them first if missing."""
    store = Store(spark, store_dir)
    if not ChunkIndex.open(store).wording:
        ChunkIndex.build(
            store, read_table(spark, data_dir, "chunk_changes"), wording=True
        )
    return search.chunk_search_lexical(
        spark, data_dir, limit=limit, store_dir=store.root
    )


def attribute_index_search(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Return the nearest chunks that match each question's filters, skipping data files that cannot match.

    Builds the index first if the store has none.
    """
    store = Store(spark, store_dir)
    if not ChunkIndex.open(store).revisions:
        ChunkIndex.build(store, read_table(spark, data_dir, "chunk_changes"))
    return search.chunk_search_filtered(spark, data_dir, store_dir=store.root)


def search_index_compress(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Quantize each chunk's vector to a 16-byte code and return the code, reconstructed vector and squared error.

    Writes ``vector_codebook``, ``vector_codes`` and the JSON ``compression_report`` with the stored bytes per vector.
    An existing codebook is reused, and only chunks without a code are encoded.
    """
    store = Store(spark, store_dir)
    feed = ChunkSource.of_feed(read_table(spark, data_dir, "chunk_changes"))
    chunks = materialize(
        filter_searchable(feed.current).select(*CHUNK_KEY, "change_id", "embedding"),
        "vectors",
    )
    codes, codebook = get_or_create_codes(store, chunks)
    report = store.read(CODES).agg(
        F.count("*").alias("vectors"),
        F.lit(4 * EMBEDDING_SIZE).alias("vector_bytes"),
        F.max(F.length("vector_code")).alias("code_bytes"),
        F.try_divide(F.lit(input_bytes(store.read(CODES))), F.count("*")).alias(
            "stored_bytes_per_vector"
        ),
        F.lit(input_bytes(store.read(CODEBOOK))).alias("codebook_bytes"),
    )
    store.replace("compression_report", report, file_format="json")
    decoded = chunks.join(codes, "change_id").withColumn(
        "restored_vector", restored_vector(spark, codebook)
    )
    error = (
        1
        - 2 * dot("embedding", "restored_vector") / norm("embedding")
        + dot("restored_vector", "restored_vector")
    )
    return decoded.select(
        *CHUNK_KEY,
        "vector_code",
        "restored_vector",
        F.abs(error).alias("squared_error"),
    )


def chunk_search_compressed(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_RESULTS,
    recall: float = 0.98,
    store_dir: str | None = None,
) -> DataFrame:
    """Search all organisations' chunks with IVF-PQ and rerank only the top candidates by exact score.

    Chunks come from the stored index, or from the change feed if there is no index. Missing codes are created first.
    """
    store = Store(spark, store_dir)
    if ChunkIndex.open(store).revisions:
        chunks = ChunkIndex.open(store).chunks().dropna(subset="cell")
    else:
        feed = ChunkSource.of_feed(read_table(spark, data_dir, "chunk_changes"))
        chunks = materialize(
            filter_searchable(feed.current).select(
                *CHUNK_KEY, "change_id", "embedding"
            ),
            "vectors",
        )
    questions = deduplicate_questions(
        filter_searchable(read_table(spark, data_dir, "user_questions"))
    )
    return search_ivf_pq(
        questions, *get_or_create_codes(store, chunks), chunks, CHUNK_KEY, limit, recall
    )


def get_or_create_codes(
    store: Store, chunks: DataFrame
) -> tuple[DataFrame, Codebook | None]:
    """Return the chunks' codes by ``change_id`` and the codebook, creating and storing any that are missing.

    Codes are stored sorted by cell. If none are missing, ``embedding`` is not read and nothing is written.
    """
    codebook = Codebook.of_table(store.read(CODEBOOK)) if store.has(CODEBOOK) else None
    codebook = codebook or Codebook.of_table(
        store.replace(CODEBOOK, train_codebook(chunks))
    )
    missing = (
        chunks.join(store.read(CODES), "change_id", "left_anti")
        if store.has(CODES)
        else chunks
    )
    if not store.has(CODES) or not missing.isEmpty():
        new_codes = materialize(
            with_codes(missing.select("change_id", "embedding"), codebook).drop(
                "embedding"
            ),
            "codes",
        )
        store.append(CODES, _partition_by_cell(new_codes))
        store.defragment(
            CODES,
            lambda codes: _partition_by_cell(
                codes.join(chunks, "change_id", "left_semi")
            ),
        )
    return store.read(CODES).join(chunks, "change_id", "left_semi"), codebook


def _partition_by_cell(codes: DataFrame) -> DataFrame:
    return codes.repartitionByRange("cell", "change_id").sortWithinPartitions(
        "cell", "change_id"
    )
