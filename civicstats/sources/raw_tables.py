"""Raw, all-string tables loaded from CSV files.

A portal has far too many files to run a Spark write for each, so they share three stored tables:

``raw_rows``
    the header (row 0) and the repaired records of every loaded file, partitioned into buckets;
``raw_files``
    one row per loaded file, with its parse status, header, row count and bucket;
``raw_tables``
    the directory that maps each table to its current file.

Replacing a table is atomic: only its directory entry changes, after the new rows are stored, so a reader
sees either the whole old table or the whole new one. Rows orphaned by a failed load are never referenced.
A bucket contains the files parsed by one task, so bucketing needs no shuffle and the bucket count grows with load size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.operators.joins import lookup
from civicstats.operators.partitioning import repartition_if_small
from civicstats.sources.csv_files import ENCODINGS, parse_files, extract_repaired_rows
from civicstats.sources.merged import MergedTable
from civicstats.sources.scratch import materialize
from civicstats.sources.store import Store

ROWS = "raw_rows"
FILES = "raw_files"
DIRECTORY = "raw_tables"
FILE_KEY = ["fetch_id", "load_no"]
FILE_METADATA_COLUMNS = [*FILE_KEY, "bucket", "header", "row_count", "content_hash"]


class RawTables:
    """The raw tables of a store, each identified by its ``key`` column values.

    A store must always use the same key, and only one of :meth:`publish` and :meth:`publish_newest`.
    """

    def __init__(
        self, store: Store, key: Sequence[str], encodings: Sequence[str] = ENCODINGS
    ):
        self.store = store
        self.key = list(key)
        self.encodings = encodings
        self._directory = MergedTable.of_latest(store, DIRECTORY, key, "revision")

    def load(
        self,
        responses: DataFrame,
        fetch_ids: DataFrame | None = None,
        mentioning: Sequence[str] = (),
    ) -> DataFrame:
        """Parse and store the responses that have not been loaded yet, and return all of ``raw_files``.

        ``fetch_ids`` restricts the responses to its distinct ``fetch_id`` values. Only successfully parsed files
        have rows beyond the header. For ``mentioning``, see ``parse_files``.
        """
        if self.store.has(FILES):
            # Materializing the few new IDs lets Spark filter the response history without a shuffle.
            candidate_ids = (responses if fetch_ids is None else fetch_ids).select(
                "fetch_id"
            )
            fetch_ids = materialize(
                candidate_ids.join(self.store.read(FILES), "fetch_id", "left_anti"),
                "new",
            )
        new_files = (
            responses
            if fetch_ids is None
            else responses.join(fetch_ids, "fetch_id", "left_semi")
        )
        new_files = new_files.select(
            "fetch_id", F.sha2("content", 256).alias("content_hash"), "content"
        )
        blocks = parse_files(
            repartition_if_small(new_files, "fetch_id"), self.encodings, mentioning
        )
        blocks = blocks.withColumn(
            "records",
            F.when(F.col("status") == "OK", F.col("records")).otherwise(F.array()),
        )
        is_header = F.col("row_no") == 0
        # Store the file metadata on row 0, so that a single parse populates both raw_rows and raw_files.
        file_metadata = F.struct(
            "status", "message", "encoding", "header", "content_hash"
        ).alias("file")
        rows = extract_repaired_rows(
            blocks, "fetch_id", file_metadata, with_header=True
        ).withColumns(
            {
                "file": F.when(is_header, F.col("file")),
                "load_no": F.lit(self.store.next_number(ROWS)),
            }
        )
        rows = self.store.append(
            ROWS,
            rows.withColumn("bucket", F.spark_partition_id()),
            partition_by=["bucket"],
        )
        counts = rows.groupBy("fetch_id").agg((F.count("*") - 1).alias("row_count"))
        self.store.append(
            FILES,
            rows.filter(is_header)
            .select(*FILE_KEY, "bucket", "file.*")
            .join(counts, "fetch_id"),
        )
        self.store.defragment(ROWS, partition_by=["bucket"])
        self.store.defragment(FILES)
        return self.store.read(FILES)

    def publish(self, tables: DataFrame) -> None:
        """Point each given table at one loaded file, leaving all other tables unchanged."""
        revision = (
            F.lit(self.store.next_number(DIRECTORY)).cast("long").alias("revision")
        )
        self._directory.merge(
            tables.select(*self.key, *FILE_METADATA_COLUMNS, revision), folded=True
        )

    def publish_newest(self, candidates: DataFrame) -> None:
        """Upsert candidate files, keeping the highest ``fetch_id`` per table regardless of arrival order."""
        self._directory.merge(
            candidates.select(
                *self.key, *FILE_METADATA_COLUMNS, F.col("fetch_id").alias("revision")
            )
        )

    def directory(self) -> DataFrame:
        """Return one row per table, with its key and the ``FILE_METADATA_COLUMNS`` of its current file."""
        return self._directory.read().drop("revision")

    def rows(
        self, tables: DataFrame | None = None, with_header: bool = False
    ) -> DataFrame:
        """Return ``row_no`` and ``cells`` for all tables, or for the given directory entries, for bulk processing."""
        cells = (
            self.store.read(ROWS)
            .filter(F.col("row_no") >= (0 if with_header else 1))
            .drop("file", "bucket")
        )
        return lookup(
            cells, self.directory() if tables is None else tables, FILE_KEY, "inner"
        )

    def rows_where(self, condition: Column) -> DataFrame:
        """Return :meth:`rows` for the directory entries matching ``condition``, scanning only their buckets."""
        entries = self.directory().filter(condition)
        buckets = [
            entry.bucket for entry in entries.select("bucket").distinct().collect()
        ]
        cells = self.store.read(ROWS).filter(
            F.col("bucket").isin(buckets) & (F.col("row_no") > 0)
        )
        return lookup(cells.drop("file", "bucket"), entries, FILE_KEY, "inner")

    def read(self, *key_values: str) -> DataFrame:
        """Read one table, with a string column for each of its original headers."""
        matches = self.directory()
        for column, value in zip(self.key, key_values, strict=True):
            matches = matches.filter(F.col(column) == value)
        entry = matches.first()
        if entry is None:
            raise LookupError(f"No raw table {key_values!r} in {self.store.root}")
        file_filter = (F.col("fetch_id") == entry.fetch_id) & (
            F.col("load_no") == entry.load_no
        )
        rows = self.store.read(ROWS).filter(
            (F.col("bucket") == entry.bucket) & file_filter & (F.col("row_no") > 0)
        )
        return rows.select(
            *(
                F.col("cells")[position].alias(header)
                for position, header in enumerate(entry.header)
            )
        )

    def compact(self) -> None:
        """Drop the files that no table references."""
        live_files = self._directory.compact().select(FILE_KEY)
        # Rewrite the file list first: a listed file is never parsed again, so its rows must exist.
        self.store.replace(
            FILES, self.store.read(FILES).join(live_files, FILE_KEY, "left_semi")
        )
        rows = lookup(self.store.read(ROWS), live_files, FILE_KEY, "left_semi")
        self.store.replace(
            ROWS, rows.hint("rebalance", "bucket"), partition_by=["bucket"]
        )

    def compact_if_wasteful(self) -> None:
        """Compact once stale rows from reloads outnumber live rows, so compaction costs no more than the reloads."""
        if len(self.store.live_folders(ROWS)) > 1:
            file_lists = self.store.read(FILES), self.directory()
            stored_row_count, live_row_count = (
                files.agg(F.sum("row_count")).first()[0] for files in file_lists
            )
            if (stored_row_count or 0) > 2 * (live_row_count or 0):
                self.compact()
