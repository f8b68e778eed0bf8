"""Tests that streaming results match batch results regardless of micro-batch boundaries and failure points."""

from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from civicstats.plain_sql import duckdb_sql
from civicstats.plans.search import chunk_search
from civicstats.sources import store as store_module
from civicstats.sources.merged import MergedTable
from civicstats.sources.raw_tables import RawTables
from civicstats.streaming import indexes, portal, totals
from tests.brute_force import CsvFile
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
    write_table,
)

NUM_BATCHES = 4


@pytest.fixture
def interrupted(spark, odd_dir, tmp_path, store, crash_before, monkeypatch):
    """Return a runner that streams an edge-case table in out-of-order batches, crashes before a write and restarts."""
    monkeypatch.setattr(store_module, "MAX_APPENDS", 2)

    def run_with_restart(job, source_table, crash_table):
        rows = read_rows(odd_dir, source_table)
        folder = write_table(tmp_path / "in [1]", source_table, rows[::NUM_BATCHES])
        job(spark, folder, store_dir=store.root)
        for part in range(1, NUM_BATCHES):
            write_table(
                tmp_path / "in [1]", source_table, rows[part::NUM_BATCHES], part
            )
        crash_before(crash_table)
        with pytest.raises(StreamingQueryException):
            job(spark, folder, batch_bytes=1, store_dir=store.root)
        return job(spark, folder, batch_bytes=1, store_dir=store.root)

    return run_with_restart


def expected_current_tables(data_dir):
    responses_by_url = defaultdict(list)
    for row in sorted(
        read_rows(data_dir, "portal_downloads"), key=lambda row: row["fetch_id"]
    ):
        if row["redirect_to"] is None:
            responses_by_url[row["url"]].append((row["fetch_id"], CsvFile.of(row)))
    for url, responses in sorted(responses_by_url.items()):
        successful = [
            (fetch_id, file.header, len(file.rows))
            for fetch_id, file in responses
            if file.status == "OK"
        ]
        yield url, len(responses), len(responses) - len(successful), *(
            successful[-1] if successful else [None] * 3
        )


def test_yearly_totals_stream_recovers_from_crash(interrupted, odd_dir):
    result_df = interrupted(totals.yearly_totals_stream, "stat_rows", "yearly_totals")
    assert_same_rows(
        collect_dicts(result_df), run_sql(duckdb_sql("yearly_totals_stream"), odd_dir)
    )


def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, odd_dir, store, monkeypatch
):
    original_merge = MergedTable.merge

    def merge_then_fail(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise RuntimeError("stopped midway")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergedTable, "merge", merge_then_fail)
        totals.yearly_totals_stream(spark, odd_dir, store_dir=store.root)
    result_df = totals.yearly_totals_stream(spark, odd_dir, store_dir=store.root)
    assert_same_rows(
        collect_dicts(result_df), run_sql(duckdb_sql("yearly_totals_stream"), odd_dir)
    )


@pytest.mark.parametrize("stop", ["uploaded_texts", "chunk_index", "indexed_files"])
def test_document_index_stream_recovers_from_crash(interrupted, odd_dir, store, stop):
    result_df = interrupted(indexes.document_index_stream, "staged_documents", stop)
    assert_same_rows(
        collect_dicts(result_df), run_sql(duckdb_sql("document_index_stream"), odd_dir)
    )
    index_df = (
        indexes.document_index(store)
        .dropna(subset="embedding")
        .drop("upload_id", "embedding")
    )
    assert_same_rows(
        collect_dicts(index_df), run_sql(duckdb_sql("document_chunks_fixed"), odd_dir)
    )


@pytest.mark.parametrize("stop", ["raw_files", "response_log", "raw_tables"])
def test_portal_ingest_stream_recovers_from_crash(interrupted, odd_dir, store, stop):
    expected = list(expected_current_tables(odd_dir))
    assert (
        collect_tuples(
            interrupted(portal.portal_ingest_stream, "portal_downloads", stop)
        )
        == expected
    )
    stored_counts = dict(
        collect_tuples(RawTables(store, ["url"]).rows().groupBy("url").count())
    )
    assert stored_counts == {
        url: row_count for url, *_, row_count in expected if row_count
    }
    reasons = {
        reason for (reason,) in collect_tuples(store.read("response_log"), "failure")
    }
    assert {"HTTP status 404", "no answer", "a header is repeated"} <= reasons


def test_portal_ingest_stream_on_sample_data(spark, sample_dir):
    assert collect_tuples(portal.portal_ingest_stream(spark, sample_dir)) == list(
        expected_current_tables(sample_dir)
    )


def test_running_stream_processes_new_uploads(spark, tmp_path, store):
    def upload(upload_id, content):
        row = {"upload_id": upload_id, "file_path": "a.md", "content": content}
        return write_table(tmp_path, "staged_documents", [row], upload_id)

    query = indexes.start_document_index(store, upload(1, b"x" * 900), lag="1 second")
    try:
        query.processAllAvailable()
        assert indexes.document_index(store).count() == 2
        upload(2, b"y" * 40)
        query.processAllAvailable()
        assert collect_tuples(indexes.document_index(store), "chunk_text") == [
            ("y" * 40,)
        ]
    finally:
        query.stop()


def test_late_and_duplicate_uploads_are_dropped_without_reading_index(
    spark, tmp_path, store, monkeypatch
):
    def ingest_batch(part, *uploads):
        rows = [
            {
                "upload_id": upload_id,
                "file_path": path,
                "content": b"%d " % upload_id * 20,
            }
            for upload_id, path in uploads
        ]
        folder = write_table(tmp_path, "staged_documents", rows, part)
        indexes.start_document_index(store, folder, lag=None).awaitTermination()

    ingest_batch(0, (5, "a.md"), (2, "a.md"), (3, "b.md"), (3, "b.md"))
    with monkeypatch.context() as patch:
        patch.delattr(store_module.Store, "read")
        ingest_batch(1, (4, "a.md"), (5, "a.md"))
        ingest_batch(2, (1, "a.md"), (6, "b.md"), (7, "c.md"))
    assert collect_tuples(store.read("uploaded_texts"), "upload_id") == [
        (3,),
        (5,),
        (6,),
        (7,),
    ]
    assert collect_tuples(indexes.document_index(store), "file_path", "upload_id") == [
        ("a.md", 5),
        ("b.md", 6),
        ("c.md", 7),
    ]
    state_df = spark.read.format("statestore").load(
        f"{store.root}/checkpoints/staged_documents"
    )
    assert collect_tuples(state_df, "key.file_path", "value.groupState.version") == [
        ("a.md", 5),
        ("b.md", 6),
        ("c.md", 7),
    ]
