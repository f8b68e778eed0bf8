"""Merge-on-read tables whose upsert cost scales with the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstats.operators.partitioning import broadcast_threshold, input_bytes
from civicstats.operators.ranking import latest_per_key
from civicstats.sources.store import Store

# Reads broadcast one key hash per changed row.
HASH_BYTES = 8


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per ``key``.

    ``fold`` reduces rows to one per key. Its result must not depend on how the rows are batched, as with
    taking the latest version or a sum. Each batch is reduced and appended, and reads merge the batches.
    When there are many batches, the small recent ones are compacted into one.
    """

    store: Store
    name: str
    key: Sequence[str]
    fold: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_latest(
        cls, store: Store, name: str, key: Sequence[str], version_column: str
    ) -> MergedTable:
        """Create a table that keeps the row with the highest ``version_column`` for each key."""
        return cls(
            store, name, key, lambda rows: latest_per_key(rows, key, version_column)
        )

    def merge(self, rows: DataFrame, *, tag: str = "", folded: bool = False) -> None:
        """Upsert a batch. Set ``folded`` if it already has one row per key. See ``Store.append`` for ``tag``."""
        self.store.append(self.name, rows if folded else self.fold(rows), tag=tag)
        self.store.defragment(self.name, self.fold)

    def merge_for_reading(self, rows: DataFrame) -> None:
        """Upsert a batch when the whole table is about to be read.

        If a batch has too many keys to broadcast, the next read would reduce every row, and the batch's rows a second
        time. In that case the table is rewritten with the batch merged in, so the read is a plain scan.
        """
        max_broadcast_rows = max(broadcast_threshold(self.store.spark), 0) // HASH_BYTES
        if self.store.has(self.name) and rows.select().offset(max_broadcast_rows).take(
            1
        ):
            self.store.replace(
                self.name, self.fold(self.store.read(self.name).unionByName(rows))
            )
        else:
            self.merge(rows)

    def read(self) -> DataFrame:
        """Return the current rows. While the later batches are small, only the changed keys are shuffled."""
        folders = self.store.live_folders(self.name)
        base = self.store.read(self.name, folders[:1])
        if len(folders) == 1:
            return base
        changes = self.store.read(self.name, folders[1:])
        if input_bytes(changes) > min(
            broadcast_threshold(self.store.spark), input_bytes(base) // 4
        ):
            return self.fold(base.unionByName(changes))
        # Joining on hashes is null-safe, and a collision only causes an unchanged row to be reduced unnecessarily.
        changed_key_hashes = changes.select(F.xxhash64(*self.key).alias("_touched"))
        join_condition = F.xxhash64(*self.key) == F.col("_touched")
        merged = self.fold(
            base.join(changed_key_hashes, join_condition, "left_semi").unionByName(
                changes
            )
        )
        return base.join(changed_key_hashes, join_condition, "left_anti").unionByName(
            merged
        )

    def compact(self) -> DataFrame:
        """Rewrite the table with only its current rows, so that reads are plain scans again."""
        return self.store.replace(self.name, self.read())
