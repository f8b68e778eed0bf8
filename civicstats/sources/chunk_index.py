"""The persistent chunk index, written by builds, refreshes and streams and read by all searches.

Each batch of changes adds a *revision*, a directory of Parquet tables that are committed atomically:

=========== ==========================================================================================================
``chunks``  New chunk states and their cell assignments, clustered by organisation, file and position. Deletes are
            stored as tombstones, so that a late-arriving older change cannot undo them.
``zones``   Zone map: the organisations and source files in each data file, with their minimum chunk position.
``retired`` Keys of the earlier rows that this revision supersedes.
``cells``   Newly opened cells with their anchors, and closed cells with a null anchor.
``members`` Together with ``lists``, the postings of the new texts. Only present if built with ``wording``.
=========== ==========================================================================================================

A revision therefore writes only the changed chunks and those whose cell was split or merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.functions.vectors import embedding_validation_error, unit_vector
from civicstats.operators.cell_upkeep import (
    ASSIGNMENT_COLUMNS,
    filter_by_cells,
    assign_and_rebalance,
)
from civicstats.operators.embedding import Embedder
from civicstats.operators.joins import build_pushdown_filter, lookup
from civicstats.operators.partitioning import input_bytes
from civicstats.operators.postings import (
    POSTING_LISTS_SCHEMA,
    MEMBERS_SCHEMA,
    Postings,
    build_postings,
    merge_postings,
)
from civicstats.operators.ranking import latest_per_key
from civicstats.sources.concurrency import run_concurrently
from civicstats.sources.scratch import materialize
from civicstats.sources.store import TableCommit, Store
from civicstats.sources.tables import SCHEMAS

INDEX_NAME = "chunk_index"
CHUNK_KEY = ["org_code", "chunk_id"]
ATTRIBUTE_COLUMNS = ["file_name", "chunk_index"]
CHANGE_COLUMNS = [
    *CHUNK_KEY,
    *ATTRIBUTE_COLUMNS,
    "change_id",
    "changed_at",
    "chunk_text",
    "embedding",
]
ROWS_PER_FILE = 100_000

# text_id is the change_id that introduced the text, or null after a delete. vector_id is set only for valid embeddings.
_STATE_COLUMNS = [*CHANGE_COLUMNS, "text_id", "text_hash", "vector_id"]
_ROW_KEY = ["change_id", "revision"]
_PART_SCHEMAS = {
    "chunks": f"""{SCHEMAS["chunk_changes"]},
        text_id bigint, text_hash bigint, vector_id binary, cell bigint, distance double, revision int""",
    "zones": "org_code string, file_name string, revision int, data_file string, first_index int",
    "retired": "org_code string, change_id bigint, revision int",
    "cells": "cell bigint, anchor array<float>",
    "members": MEMBERS_SCHEMA,
    "lists": POSTING_LISTS_SCHEMA,
}
_LEXICAL_MARKER = "worded"
_LAST_INDEX = 2**31 - 1


@dataclass(frozen=True)
class ChunkIndex:
    """A snapshot of the index at the given ``revisions``. Reads are isolated from later writes."""

    store: Store
    revisions: Sequence[TableCommit] = ()
    wording: bool = False

    @classmethod
    def open(cls, store: Store) -> ChunkIndex:
        """Return the latest snapshot of the store's index, or an empty index if there is none."""
        revisions = store.live_folders(INDEX_NAME)
        return cls(
            store, revisions, any(commit.tag == _LEXICAL_MARKER for commit in revisions)
        )

    @classmethod
    def build(
        cls,
        store: Store,
        changes: DataFrame,
        embedder: Embedder | None = None,
        wording: bool = False,
    ) -> ChunkIndex:
        """Rebuild the store's index from ``changes``. ``wording`` enables postings for this and later revisions."""
        return cls(store, (), wording).apply(changes, embedder)

    def apply(self, changes: DataFrame, embedder: Embedder | None = None) -> ChunkIndex:
        """Upsert the changes that are newer than the stored chunk states and return the updated index.

        Stale and duplicate changes are ignored, so a batch can be replayed after an interruption. An ``embedder``
        overrides the embeddings in ``changes`` and runs only on chunks whose text is new or has changed.
        """
        updates = materialize(self._overtaking(changes, embedder), "changes")
        if self.revisions and updates.isEmpty():
            return self
        superseded = updates.filter(F.col("old").isNotNull()).select(
            "org_code", "old.*"
        )
        with self._writing() as commit:
            steps = {"chunks": lambda: self._place(commit, updates, superseded)}
            if self.wording:
                new_texts = updates.filter(F.col("text_id") == F.col("change_id"))
                steps["postings"] = lambda: self._write(
                    commit, **build_postings(new_texts, commit.number)._asdict()
                )
            run_concurrently(self.store.spark, steps, lambda name: steps[name]())
        return self.open(self.store)

    def compact(self) -> ChunkIndex:
        """Rewrite the index as a single revision, dropping retired rows. Cells and search results are unchanged."""
        with ChunkIndex(self.store, (), self.wording)._writing() as commit:
            tables = {
                "chunks": self.states(),
                "retired": self._part("retired").limit(0),
                "cells": self.cells(),
            }
            if self.wording:
                tables |= merge_postings(
                    self.postings(), self.chunks(), commit.number
                )._asdict()
            self._write(commit, **tables)
        return self.open(self.store)

    def is_worth_compacting(self) -> bool:
        """Return whether the index is fragmented and the later revisions combined are larger than the first."""
        if not self.store.is_fragmented(INDEX_NAME):
            return False
        return input_bytes(self.versions()) > 2 * input_bytes(
            ChunkIndex(self.store, self.revisions[:1]).versions()
        )

    def versions(self, questions: DataFrame | None = None) -> DataFrame:
        """Return the stored rows, including retired ones, optionally pruned to the data files ``questions`` need.

        ``questions`` has an ``org_code`` column and optional ``file_filter`` and ``max_chunk_index`` columns. If it
        references only a few organisations or files, a pushdown filter also skips data within the data files.
        """
        if questions is None or not self.revisions:
            return self._part("chunks")
        predicate = build_pushdown_filter(questions, "org_code")
        scope = F.lit("")
        max_index = F.lit(_LAST_INDEX)
        if "file_filter" in questions.columns:
            predicate &= build_pushdown_filter(
                questions.select(F.col("file_filter").alias("file_name")), "file_name"
            )
            scope = question_scope()
        if "max_chunk_index" in questions.columns:
            max_index = F.coalesce("max_chunk_index", max_index)
        bounds = questions.groupBy("org_code", scope.alias("scope")).agg(
            F.max(max_index).alias("last_index")
        )
        zones = lookup(
            self._part("zones")
            .filter(predicate)
            .withColumn("scope", explode_file_scopes()),
            bounds,
            bounds.columns[:2],
        )
        matching_zones = zones.filter(
            F.coalesce("first_index", "last_index") <= F.col("last_index")
        )
        # This collects no more file names than the driver would list for a full scan of the index.
        files = matching_zones.select("revision", "data_file").distinct().collect()
        paths = {commit.number: commit.path for commit in self.revisions}
        return self._read(
            "chunks", [f"{paths[revision]}/chunks/{name}" for revision, name in files]
        ).filter(predicate)

    def states(self, versions: DataFrame | None = None) -> DataFrame:
        """Return each chunk's latest row, including tombstones, from all :meth:`versions` or the given subset."""
        return (self.versions() if versions is None else versions).join(
            self._part("retired"), _ROW_KEY, "left_anti"
        )

    def chunks(self, versions: DataFrame | None = None) -> DataFrame:
        """Return non-deleted chunks. Those with a valid embedding have a ``cell`` and a ``distance`` to its anchor."""
        return self.states(versions).filter(F.col("text_id").isNotNull())

    def cells(self) -> DataFrame:
        """Return every open ``cell`` with its ``anchor``."""
        events = self._part("cells")
        is_close_event = F.col("anchor").isNull()
        return events.filter(~is_close_event).join(
            events.filter(is_close_event), "cell", "left_anti"
        )

    def postings(self) -> Postings | None:
        """Return the postings of all revisions, or ``None`` if postings are disabled."""
        return (
            Postings(self._part("members"), self._part("lists"))
            if self.wording
            else None
        )

    def _overtaking(self, changes: DataFrame, embedder: Embedder | None) -> DataFrame:
        """Return the new state of each chunk that has a newer change, with fields of its previous row in ``old``."""
        old = F.struct(
            *_ROW_KEY, "cell", "text_id", "text_hash", *["embedding"] * bool(embedder)
        )
        stored = self.states(self.versions(changes.select("org_code"))).select(
            *CHUNK_KEY, old.alias("old")
        )
        updates = latest_per_key(
            changes.select(CHANGE_COLUMNS), CHUNK_KEY, "change_id"
        ).join(stored, CHUNK_KEY, "left")
        updates = updates.filter("old IS NULL OR change_id > old.change_id")
        has_text = F.col("chunk_text").isNotNull()
        text_hash = F.when(has_text, F.xxhash64("chunk_text"))
        text_id = F.when(
            text_hash == F.col("old.text_hash"), F.col("old.text_id")
        ).when(has_text, F.col("change_id"))
        updates = updates.withColumns({"text_id": text_id, "text_hash": text_hash})
        if embedder:
            is_new = F.col("text_id").eqNullSafe(F.col("change_id"))
            embedded = updates.filter(is_new).withColumn(
                "embedding", embedder(F.col("chunk_text")).cast("array<float>")
            )
            reused = updates.filter(~is_new).withColumn(
                "embedding", F.col("old.embedding")
            )
            updates = materialize(embedded, "embedded").union(reused)
        is_valid = has_text & embedding_validation_error().isNull()
        return updates.withColumn(
            "vector_id", F.when(is_valid, _vector_id(unit_vector("embedding")))
        )

    def _place(
        self, commit: TableCommit, updates: DataFrame, superseded: DataFrame
    ) -> None:
        """Assign the updated chunks to cells and write them, along with any chunks reassigned by a split or merge."""
        cells = self.cells()
        unchanged = self.chunks().join(superseded, _ROW_KEY, "left_anti")
        normalized = unit_vector("embedding").alias("embedding")
        vectors = (
            updates.dropna(subset="vector_id")
            .select("vector_id", normalized)
            .dropDuplicates(["vector_id"])
        )
        # Reuse any past assignment to a cell that is still open, so that identical vectors always share a cell.
        history = lookup(
            self.versions().select(ASSIGNMENT_COLUMNS),
            vectors.select("vector_id"),
            "vector_id",
            "left_semi",
        )
        prior_assignments = filter_by_cells(history.distinct(), cells)
        prior_assignments = (
            materialize(prior_assignments, "homes")
            if self.revisions
            else prior_assignments
        )
        vectors = vectors.join(prior_assignments.drop("distance"), "vector_id", "left")
        assigned = (
            unchanged.select("vector_id", normalized, "cell")
            .unionByName(vectors)
            .dropna(subset="cell")
        )
        removed_members = superseded.dropna(subset="cell")
        rebalanced = assign_and_rebalance(
            vectors.filter("cell IS NULL"),
            assigned,
            cells,
            removed_members,
            commit.number,
        )

        reassigned = filter_by_cells(unchanged, rebalanced.closed)
        assignments = prior_assignments.join(
            rebalanced.closed, "cell", "left_anti"
        ).unionByName(rebalanced.moved)
        self._write(
            commit,
            chunks=lookup(
                updates.select(_STATE_COLUMNS).union(reassigned.select(_STATE_COLUMNS)),
                assignments,
                "vector_id",
                costly=True,
            ),
            retired=superseded.select("org_code", *_ROW_KEY).union(
                reassigned.select("org_code", *_ROW_KEY)
            ),
            cells=rebalanced.opened.unionByName(
                rebalanced.closed, allowMissingColumns=True
            ),
        )

    def _writing(self) -> AbstractContextManager[TableCommit]:
        return self.store.writing(
            INDEX_NAME,
            "append" if self.revisions else "replace",
            _LEXICAL_MARKER * self.wording,
        )

    def _write(self, commit: TableCommit, **tables: DataFrame) -> None:
        def write_table(name: str) -> None:
            if name == "chunks":
                return self._write_clustered(commit, tables[name])
            sort_keys = [
                column
                for column in ("org_code", "bigram", "cell")
                if column in tables[name].columns
            ]
            return (
                tables[name]
                .sortWithinPartitions(sort_keys)
                .write.parquet(f"{commit.path}/{name}")
            )

        run_concurrently(self.store.spark, tables, write_table)

    def _write_clustered(self, commit: TableCommit, chunks: DataFrame) -> None:
        sort_keys = ["org_code", *ATTRIBUTE_COLUMNS, "chunk_id"]
        path = f"{commit.path}/chunks"
        chunks = chunks.withColumn("revision", F.lit(commit.number)).repartitionByRange(
            *sort_keys
        )
        chunks.sortWithinPartitions(sort_keys).write.option(
            "maxRecordsPerFile", ROWS_PER_FILE
        ).parquet(path)
        zone_keys = (
            "org_code",
            "file_name",
            "revision",
            F.col("_metadata.file_name").alias("data_file"),
        )
        zones = (
            self._read("chunks", [path])
            .groupBy(*zone_keys)
            .agg(F.min("chunk_index").alias("first_index"))
        )
        zones.sortWithinPartitions("org_code", "file_name").write.parquet(
            f"{commit.path}/zones"
        )

    def _part(self, name: str) -> DataFrame:
        return self._read(name, [f"{commit.path}/{name}" for commit in self.revisions])

    def _read(self, name: str, paths: Sequence[str]) -> DataFrame:
        df = self.store.spark.read.schema(_PART_SCHEMAS[name]).parquet(*paths)
        # limit(0) tells Catalyst that the table is empty, so it can eliminate joins against it.
        return df if paths else df.limit(0)


def question_scope() -> Column:
    """Return a question's search scope: the file in its ``file_filter``, or ``''`` for the whole organisation."""
    return F.coalesce(F.concat(F.lit("file:"), "file_filter"), F.lit(""))


def explode_file_scopes() -> Column:
    """Explode ``file_name`` into two rows: its file scope and the organisation-wide scope."""
    return F.explode(F.array(F.concat(F.lit("file:"), "file_name"), F.lit("")))


def _vector_id(vector: Column) -> Column:
    """Return a deterministic 128-bit hash of the vector."""

    def hash_vector(value: Column) -> Column:
        return F.unhex(
            F.concat(
                *(
                    F.lpad(F.hex(F.xxhash64(F.lit(salt), value)), 16, "0")
                    for salt in range(2)
                )
            )
        )

    return F.transform(F.array(vector), hash_vector)[0]
