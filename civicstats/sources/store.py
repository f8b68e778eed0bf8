"""A Parquet table store with atomic commits, so jobs can be safely interrupted and rerun.

Spark's overwrite mode deletes a table before writing the new one, so a job that fails in between
leaves nothing to read. Here each write goes to a new directory, ``<table>/<number>-<mode>-<tag>-<id>``,
and is committed only once its marker file exists. A table consists of its latest ``replace`` commit plus
subsequent ``append`` commits; a ``from<n>`` commit supersedes earlier commits numbered ``n`` or higher.
Nothing is ever deleted; :meth:`Store.stale_folders` lists cleanup candidates. Only one writer per table at a time.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicstats.sources.concurrency import run_concurrently
from civicstats.sources.scratch import new_scratch_path, write_partitioned

COMMIT_MARKER = "_committed.json"
MAX_APPENDS = 16

_FOLDER_NAME = re.compile(r"(\d+)-(replace|append|from\d+)-(\w*)-[0-9a-f]+")


class TableCommit(NamedTuple):
    """Metadata for a single write to a table."""

    number: int
    mode: str
    tag: str
    path: str

    @property
    def first_number(self) -> int:
        """The earliest sequence number covered by this commit."""
        if self.mode == "append":
            return self.number
        return 0 if self.mode == "replace" else int(self.mode.removeprefix("from"))


class Store:
    """Tables stored under ``root`` on any Spark-supported file system. Omit ``root`` to create an empty store."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._path(str(root) if root else new_scratch_path(spark, "store"))
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._files.makeQualified(root_path).toString()

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read them back. ``rows`` may be derived from the same table."""
        commits = self.live_folders(name)
        # Carry the last tag forward so that a batch replayed after compaction is still detected.
        return self._write(
            name,
            rows,
            "replace",
            commits[-1].tag if commits else "",
            partition_by,
            file_format,
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        return run_concurrently(
            self.spark, tables, lambda name: self.replace(name, tables[name])
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        *,
        tag: str = "",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append ``rows`` to the table and read them back.

        A ``tag`` matching the previous commit's indicates a replay: skip the write and return that commit's rows.
        """
        if not re.fullmatch(r"\w*", tag):
            raise ValueError(
                f"A tag holds only letters, digits and underscores: {tag!r}"
            )
        if tag and (commits := self.live_folders(name)) and commits[-1].tag == tag:
            return self.read(name, commits[-1:])
        return self._write(name, rows, "append", tag, partition_by, "parquet")

    @contextmanager
    def writing(
        self, name: str, mode: str, tag: str = "", metadata: Mapping | None = None
    ) -> Iterator[TableCommit]:
        """Yield a pending commit to write to, and commit it only if the block exits without an error."""
        number = self.next_number(name)
        commit = TableCommit(
            number,
            mode,
            tag,
            f"{self.root}/{name}/{number:06d}-{mode}-{tag}-{uuid.uuid4().hex[:8]}",
        )
        yield commit
        temp_path = self._path(commit.path, COMMIT_MARKER + ".draft")
        marker = self._files.create(temp_path)
        try:
            marker.write(json.dumps(metadata or {}).encode())
        finally:
            marker.close()
        if not self._files.rename(temp_path, self._path(commit.path, COMMIT_MARKER)):
            raise OSError(f"Could not commit {commit.path}")

    def read(self, name: str, commits: Sequence[TableCommit] = ()) -> DataFrame:
        """Read the current table snapshot, or only the given commits. Later writes do not affect the result."""
        paths = [commit.path for commit in commits or self.live_folders(name)]
        if not paths:
            raise LookupError(f"No table {name!r} in {self.root}")
        marker = self._files.open(self._path(paths[-1], COMMIT_MARKER))
        try:
            metadata = json.loads(bytes(marker.readAllBytes()))
        finally:
            marker.close()
        # Spark's partition discovery supports only one root path per read.
        roots = paths if metadata.get("partition_by") else [paths]
        schema = StructType.fromJson(metadata["schema"])
        return reduce(
            DataFrame.unionByName,
            (self.spark.read.load(root, metadata["format"], schema) for root in roots),
        )

    def has(self, name: str) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self.live_folders(name))

    def is_fragmented(self, name: str) -> bool:
        """Return whether the table has accumulated enough appends to need compaction."""
        return len(self.live_folders(name)) > MAX_APPENDS

    def defragment(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Compact the latest commits of a fragmented table into one, applying ``transform`` to their rows.

        An older commit is skipped while it is more than twice the size of all later commits combined. This keeps
        write amplification logarithmic in the table size.
        """
        if not self.is_fragmented(name):
            return
        commits = self.live_folders(name)
        sizes = [
            self._files.getContentSummary(self._path(commit.path)).getLength()
            for commit in commits
        ]
        start = next(
            (i for i in range(len(commits) - 2) if sizes[i] <= 2 * sum(sizes[i + 1 :])),
            len(commits) - 2,
        )
        rows = transform(self.read(name, commits[start:]))
        self._write(
            name,
            rows,
            f"from{commits[start].first_number}",
            commits[-1].tag,
            partition_by,
            "parquet",
        )

    def next_number(self, name: str) -> int:
        """Return a sequence number higher than that of every previous write to the table."""
        return max((commit.number for commit in self._folders(name)), default=0) + 1

    def make_folder(self, relative_path: str) -> str:
        """Create a directory under the root and return its full URI, for use by non-Spark writers."""
        path = self._path(f"{self.root}/{relative_path}")
        self._files.mkdirs(path)
        return path.toUri().toASCIIString()

    def has_folder(self, relative_path: str) -> bool:
        """Return whether a directory exists under the root."""
        return self._files.exists(self._path(f"{self.root}/{relative_path}"))

    def live_folders(self, name: str) -> list[TableCommit]:
        """Return the commits in the current table snapshot, oldest first."""
        live_commits, superseded_from = [], math.inf
        for commit in reversed(self._folders(name)):
            if commit.number < superseded_from and self._files.exists(
                self._path(commit.path, COMMIT_MARKER)
            ):
                live_commits.append(commit)
                superseded_from = commit.first_number
        return live_commits[::-1]

    def partition_folders(self, name: str) -> dict[str, str]:
        """Map each partition value to its directory, for a table overwritten with a single partition column."""
        path = self.live_folders(name)[-1].path
        return {
            child.partition("=")[2]: f"{path}/{child}"
            for child in self._children(path)
            if "=" in child
        }

    def stale_folders(self, name: str) -> list[TableCommit]:
        """Return superseded commits and aborted writes. They can be deleted once no running job reads them."""
        live_commits = self.live_folders(name)
        return [
            commit
            for commit in self._folders(name)
            if live_commits and commit < live_commits[-1] and commit not in live_commits
        ]

    def _folders(self, name: str) -> list[TableCommit]:
        table_dir = f"{self.root}/{name}"
        matches = filter(None, map(_FOLDER_NAME.fullmatch, self._children(table_dir)))
        return sorted(
            TableCommit(int(match[1]), match[2], match[3], f"{table_dir}/{match[0]}")
            for match in matches
        )

    def _children(self, path: str) -> list[str]:
        if not self._files.exists(self._path(path)):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(path))
        ]

    def _write(
        self,
        name: str,
        rows: DataFrame,
        mode: str,
        tag: str,
        partition_by: Sequence[str],
        file_format: str,
    ) -> DataFrame:
        metadata = {
            "format": file_format,
            "schema": rows.schema.jsonValue(),
            "partition_by": list(partition_by),
        }
        with self.writing(name, mode, tag, metadata) as commit:
            if partition_by:
                write_partitioned(rows, commit.path, partition_by, file_format)
            else:
                rows.write.save(commit.path, file_format)
        return self.spark.read.load(commit.path, file_format, rows.schema)
