"""Tests that the chunk index stays consistent with its change feed across builds, refreshes and streaming updates."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicstats.functions.clustering import balanced_groups
from civicstats.operators import cell_upkeep
from civicstats.plain_sql import duckdb_sql
from civicstats.plans import search
from civicstats.sources import chunk_index
from civicstats.sources.chunk_index import ChunkIndex
from civicstats.sources.tables import read_table
from civicstats.streaming.indexes import search_index_upkeep
from tests.support import collect_dicts, run_sql, collect_tuples, write_table

CUTOFFS = ("2024-03-01", "2024-10-01", "9999-01-01")
EARLY = datetime(2024, 1, 1)
LATER = datetime(2024, 6, 1)
LAST = datetime(2024, 12, 1)


def check_versions(result_df, data_dir):
    """Assert the cell invariants for each index version and return one chunk-to-cell mapping per version."""
    rows, versions, retired_cells, previous = collect_dicts(result_df), [], set(), {}
    for version, cutoff in enumerate(CUTOFFS, 1):
        sql = duckdb_sql("searchable_chunks").replace(
            "chunk_changes", f"chunk_changes WHERE changed_at < '{cutoff}'"
        )
        expected = {
            (row["org_code"], row["chunk_id"]): row for row in run_sql(sql, data_dir)
        }
        actual = [row for row in rows if row["index_version"] == version]
        columns = ("org_code", "chunk_id", "change_id", "file_name", "chunk_index")
        assert Counter(tuple(map(row.get, columns)) for row in actual) == Counter(
            tuple(map(row.get, columns)) for row in expected.values()
        )
        cell_by_chunk, members, current = (
            {(row["org_code"], row["chunk_id"]): row["cell"] for row in actual},
            defaultdict(list),
            {},
        )
        for key, row in expected.items():
            vector = tuple(
                (row["embedding"] / np.linalg.norm(row["embedding"])).astype(np.float32)
            )
            current[key] = vector, cell_by_chunk[key]
            members[cell_by_chunk[key]].append(vector)
        sizes = [len(set(vectors)) for vectors in members.values()]
        assert sum(sizes) == len({vector for vector, _ in current.values()})
        assert all(size <= 200 and (size >= 50 or len(sizes) == 1) for size in sizes)
        centroids = np.array([np.mean(vectors, axis=0) for vectors in members.values()])
        is_near_centroid = [
            cell_index in np.argsort(np.linalg.norm(centroids - vector, axis=1))[:3]
            for cell_index, vectors in enumerate(members.values())
            for vector in vectors
        ]
        assert sum(is_near_centroid) >= 0.9 * len(is_near_centroid)
        assert not retired_cells & members.keys()
        retired_cells |= {cell for _, cell in previous.values()} - members.keys()
        cell_pairs = [
            (cell, current[key][1])
            for key, (vector, cell) in previous.items()
            if current.get(key, [None])[0] == vector
        ]
        assert all(old == new or old in retired_cells for old, new in cell_pairs)
        previous = current
        versions.append(cell_by_chunk)
    return versions


def feed(*batches):
    """Build change records from ``(timestamp, {chunk_id: vector})`` batches. A ``None`` vector marks a delete."""
    changes = [
        (timestamp, str(chunk_id), vector)
        for timestamp, vectors in batches
        for chunk_id, vector in vectors.items()
    ]
    return [
        {
            "change_id": change_id,
            "chunk_id": chunk_id,
            "file_name": "f",
            "chunk_index": 0,
            "changed_at": timestamp,
        }
        | (
            {}
            if vector is None
            else {"chunk_text": chunk_id, "embedding": list(vector)}
        )
        for change_id, (timestamp, chunk_id, vector) in enumerate(changes)
    ]


def around(axis, count, start_index=0):
    """Generate vectors clustered around the unit vector along ``axis``, keyed by ``(axis, index)``."""
    noise = np.random.default_rng([axis, start_index]).normal(size=(count, 64))
    return {
        (axis, start_index + n): np.eye(64)[axis] + 0.04 * offset
        for n, offset in enumerate(noise)
    }


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 99),
    st.integers(1, 400),
    st.sampled_from([0, 1e-9, 1]),
    st.integers(1, 30),
)
def test_balanced_groups_respect_size_limits(seed, count, spread, min_size):
    points = 1 + spread * np.random.default_rng(seed).standard_cauchy((count, 3))
    sizes = np.bincount(balanced_groups(points, min_size, 2 * min_size))
    assert min(min_size, count) <= sizes.min() and sizes.max() <= 2 * min_size


def test_cells_split_and_merge_without_rewriting_unaffected_cells(
    spark, tmp_path, store, crash_before
):
    initial = {
        chunk_id: vector
        for axis in range(5)
        for chunk_id, vector in around(axis, 100).items()
    }
    duplicates = {("copy", n): 4 * initial[2, 0] for n in range(300)}
    deletes = dict.fromkeys(around(1, 70))
    changes = feed(
        (EARLY, initial), (LATER, around(0, 150, 100) | duplicates), (LAST, deletes)
    )
    stale_change = {**changes[100], "change_id": -1, "changed_at": LAST}
    folder = write_table(
        tmp_path, "chunk_changes", [*changes, stale_change, *changes[-5:]]
    )
    for table in ("chunk_index", "index_versions"):
        crash_before(table)
        with pytest.raises(RuntimeError):
            search_index_upkeep(spark, folder, store_dir=store.root)
    built, refreshed, streamed = check_versions(
        search_index_upkeep(spark, folder, store_dir=store.root), folder
    )
    assert [
        len(set(cell_by_chunk.values()))
        for cell_by_chunk in (built, refreshed, streamed)
    ] == [5, 6, 5]

    index = ChunkIndex.open(store)
    rows_per_revision = Counter(
        revision for (revision,) in collect_tuples(index.versions(), "revision")
    )
    assert [rows_per_revision[revision.number] for revision in index.revisions] == [
        500,
        250 + 300,
        70 + 30,
    ]
    assert index.apply(read_table(spark, folder, "chunk_changes")) == index
    compacted = index.compact()
    assert (
        len(compacted.revisions) == 1
        and compacted.versions().count() == 500 + 150 + 300
    )
    assert {
        ("A", chunk_id): cell
        for chunk_id, cell in collect_tuples(compacted.chunks(), "chunk_id", "cell")
    } == streamed


def test_index_handles_inputs_above_task_and_broadcast_limits(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(cell_upkeep, "TASK_VECTORS", 1_500)
    monkeypatch.setattr(cell_upkeep, "SAMPLE_SIZES", (100, 300))
    monkeypatch.setattr(cell_upkeep, "BROADCAST_ANCHORS", 4)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    initial_batches = ((EARLY, around(axis, 110)) for axis in range(25))
    incremental_batches = ((LAST, around(axis, 9, 110)) for axis in range(25))
    folder = write_table(
        tmp_path, "chunk_changes", feed(*initial_batches, *incremental_batches)
    )
    _, refreshed, streamed = check_versions(search_index_upkeep(spark, folder), folder)
    assert np.mean([streamed[key] == cell for key, cell in refreshed.items()]) > 0.9


def test_search_raises_when_store_has_no_index(spark, odd_dir, store):
    with pytest.raises(LookupError, match="No chunk index"):
        search.chunk_search(spark, odd_dir, store_dir=store.root)
