"""Incrementally sync the chunk index with whole files, such as uploads and web pages.

Files arrive in full, but an edit affects few of their chunks. Each new version is therefore chunked and diffed against
that file's indexed chunks, scanning only the data files that contain them, and only the differences are applied.
Text that has only moved reuses its embedding, and text shared by many files is embedded once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.operators.documents import (
    FILE_KEY,
    UPLOAD_KEY,
    Splitter,
    chunk_name,
    build_chunk_table,
    split_naturally,
)
from civicstats.operators.embedding import Embedder
from civicstats.operators.joins import lookup, never_broadcast
from civicstats.operators.ranking import latest_per_key, number_rows
from civicstats.session import tuned
from civicstats.sources.chunk_index import (
    ATTRIBUTE_COLUMNS,
    CHUNK_KEY,
    INDEX_NAME,
    ChunkIndex,
)
from civicstats.sources.merged import MergedTable
from civicstats.sources.scratch import materialize
from civicstats.sources.store import Store

FILES_TABLE = "indexed_files"
# A change ID stores the revision number in its high bits and the sequence within that revision in this many low bits.
CHANGE_ID_BITS = 40
# Approximate size of the Arrow batches of whole files passed to a splitter.
SPLIT_BATCH_BYTES = 2**22

_CHUNK_SUFFIX_PATTERN = r"#[0-9]+\z"


@dataclass(frozen=True)
class IndexedFiles:
    """A store's :class:`ChunkIndex`, populated from file texts instead of a change feed.

    Input texts use the output schema of ``extract_text``. Indexed chunk IDs are ``<file_path>#<position>``, since
    two paths can share a ``file_name``. Without an ``embedder``, chunks have no embeddings, and only 64-dimensional
    embeddings are assigned to cells. ``wording`` controls whether a new index stores postings. A store must always
    use the same splitter and embedder.
    """

    store: Store
    splitter: Splitter = split_naturally
    embedder: Embedder | None = None
    wording: bool = False

    def files(self) -> DataFrame:
        """Return each path with the ``upload_id`` and ``status`` of its indexed version."""
        return self._files().read()

    def chunks(self) -> DataFrame:
        """Return the indexed chunks with their ``file_path``."""
        return ChunkIndex.open(self.store).chunks().withColumn("file_path", file_path())

    def pending(self, texts: DataFrame) -> DataFrame:
        """Filter texts (one per path) to new files, newer uploads and changed extractions of the indexed upload."""
        if not self.store.has(FILES_TABLE):
            return texts
        indexed_files = self.files().select(
            *FILE_KEY, F.struct("upload_id", "reading").alias("known")
        )
        candidates = texts.select(*UPLOAD_KEY, _extraction_hash()).join(
            indexed_files, FILE_KEY, "left"
        )
        extraction_changed = "upload_id = known.upload_id AND reading != known.reading"
        pending_uploads = candidates.filter(
            f"known IS NULL OR upload_id > known.upload_id OR {extraction_changed}"
        )
        return texts.join(
            materialize(pending_uploads.select("upload_id"), "pending"),
            "upload_id",
            "left_semi",
        )

    def apply(self, texts: DataFrame, tag: str = "") -> DataFrame:
        """Upsert texts (one per path) into the index and return the chunk changes with their ``action``.

        A null text deletes its file's chunks. Searches see the update atomically. The files table is updated last
        and reapplying the same texts is a no-op, so an interrupted run is safe to retry.
        """
        index = ChunkIndex.open(self.store)
        batch = F.lit(self.store.next_number(FILES_TABLE)).alias("batch")
        files = materialize(
            texts.select(*UPLOAD_KEY, "file_name", "status", _extraction_hash(), batch),
            "files",
        )
        if not self.store.has(FILES_TABLE):
            if index.revisions:
                raise ValueError(
                    f"The index in {self.store.root} follows a change feed, and cannot take files too."
                )
            self.store.append(FILES_TABLE, files.limit(0))
        if not index.revisions:
            index = ChunkIndex(self.store, wording=self.wording)

        existing = index.chunks(
            index.versions(
                files.select("org_code", F.col("file_name").alias("file_filter"))
            )
        )
        existing = lookup(
            existing.withColumn("file_path", file_path()),
            files.select(FILE_KEY),
            FILE_KEY,
            "left_semi",
        )
        chunk_id = F.format_string("%s#%04d", "file_path", "chunk_index")
        changes = _diff_chunks(
            existing,
            build_chunk_table(texts, self.splitter).withColumn("chunk_id", chunk_id),
        )
        with tuned(
            self.store.spark,
            "spark.sql.execution.arrow.maxBytesPerBatch",
            str(SPLIT_BATCH_BYTES),
        ):
            changes = materialize(
                changes.withColumn(
                    "revision", F.lit(self.store.next_number(INDEX_NAME))
                ),
                "differences",
            )
        index = index.apply(
            materialize(
                self._with_vectors(_assign_change_ids(changes), existing), "changes"
            )
        )
        if not files.isEmpty():
            self._files().merge(files, tag=tag, folded=True)
        if index.is_worth_compacting():
            index.compact()
        return changes.select(
            *CHUNK_KEY, file_path(), *ATTRIBUTE_COLUMNS, "action", "chunk_text"
        )

    def _with_vectors(self, changes: DataFrame, existing: DataFrame) -> DataFrame:
        """Add ``embedding``, reusing embeddings from ``existing`` chunks and embedding each distinct new text once."""
        if self.embedder is None:
            return changes.withColumn("embedding", F.lit(None).cast("array<float>"))
        digest = F.unhex(F.sha2("chunk_text", 224)).alias("digest")
        distinct_texts = (
            changes.dropna(subset="chunk_text")
            .select(digest, "chunk_text")
            .dropDuplicates(["digest"])
        )
        reusable = (
            existing.dropna(subset="embedding")
            .select(digest, "embedding")
            .dropDuplicates(["digest"])
        )
        reusable = materialize(
            reusable.join(changes.select(digest).distinct(), "digest", "left_semi"),
            "known",
        )
        new_rows = distinct_texts.join(reusable, "digest", "left_anti").hint(
            "rebalance"
        )
        new_rows = new_rows.select(
            "digest",
            self.embedder(F.col("chunk_text")).cast("array<float>").alias("embedding"),
        )
        return lookup(
            changes.select("*", digest),
            reusable.union(materialize(new_rows, "embedded")),
            "digest",
        )

    def _files(self) -> MergedTable:
        return MergedTable(
            self.store,
            FILES_TABLE,
            FILE_KEY,
            lambda df: latest_per_key(df, FILE_KEY, "upload_id", "batch"),
        )


def file_path() -> Column:
    """Extract the file path from an indexed ``chunk_id``."""
    return F.regexp_replace("chunk_id", _CHUNK_SUFFIX_PATTERN, "").alias("file_path")


def as_file_chunks(chunks: DataFrame) -> DataFrame:
    """Add ``file_path`` and ``chunk_index`` to indexed chunks or hits, and convert IDs to the chunk table format."""
    position = F.substring_index("chunk_id", "#", -1).cast("int")
    return chunks.withColumns(
        {"file_path": file_path(), "chunk_index": position}
    ).withColumn("chunk_id", chunk_name())


def _extraction_hash() -> Column:
    return F.xxhash64("status", "full_text").alias("reading")


def _diff_chunks(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``added``, ``changed`` and ``removed`` chunks. Existing texts are hashed before the shuffle."""
    existing_digests = existing.select(
        *CHUNK_KEY, *ATTRIBUTE_COLUMNS, F.sha2("chunk_text", 224).alias("old")
    )
    joined = never_broadcast(incoming).join(
        existing_digests, [*CHUNK_KEY, *ATTRIBUTE_COLUMNS], "full"
    )
    action = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("chunk_text").isNull(), "removed")
        .when(F.col("old") != F.sha2("chunk_text", 224), "changed")
    )
    return joined.select(
        *CHUNK_KEY, *ATTRIBUTE_COLUMNS, "chunk_text", action.alias("action")
    ).dropna(subset="action")


def _assign_change_ids(changes: DataFrame) -> DataFrame:
    """Add ``changed_at`` and a ``change_id`` that exceeds all earlier IDs and is stable across task retries."""
    change_id = F.shiftleft(F.col("revision").cast("long"), CHANGE_ID_BITS) + F.col(
        "change_id"
    )
    numbered = number_rows(changes, ["revision"], CHUNK_KEY, "change_id", "long")
    return numbered.withColumns(
        {"change_id": change_id, "changed_at": F.localtimestamp()}
    )
