"""Tests for incremental chunk indexing of uploads and web pages. All texts are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from civicstats.functions.vectors import EMBEDDING_SIZE
from civicstats.operators.embedding import bigram_embedder
from civicstats.plans import index_sources
from civicstats.plans.documents import search_documents
from civicstats.plans.search import search_index_build
from civicstats.sources.chunk_index import ChunkIndex
from civicstats.sources.indexed_files import IndexedFiles
from civicstats.sources.scratch import materialize
from civicstats.sources.tables import read_table
from tests.support import read_rows, collect_tuples, write_table

TEXT_SCHEMA = "org_code string, file_path string, upload_id long, file_name string, status string, full_text string"
QUESTION_SCHEMA = "question_id long, org_code string, question string, max_results int"


def paragraph(word):
    return f"{word} " * 12


@pytest.fixture
def upload(spark, store):
    """Return a function that indexes files with one chunk per word. Each embedding records which call created it."""
    call_ids = []

    def index_files(*files):
        call_ids.append(F.lit(float(len(call_ids))))
        index = IndexedFiles(
            store,
            lambda text: F.split(text, "\n"),
            lambda _: F.array(call_ids[-1]),
            wording=True,
        )
        rows = [
            (
                "A",
                path,
                upload_id,
                path.partition(".")[0],
                "OK",
                words and "\n".join(map(paragraph, words.split())),
            )
            for upload_id, path, words in files
        ]
        changes = index.apply(
            index.pending(
                materialize(spark.createDataFrame(rows, TEXT_SCHEMA), "texts")
            )
        )
        return collect_tuples(changes, "chunk_id", "action")

    return index_files


def held(store):
    chunks = IndexedFiles(store).chunks()
    return collect_tuples(
        chunks.select(
            "chunk_id", F.substring_index("chunk_text", " ", 1), F.col("embedding")[0]
        )
    )


def test_edit_writes_only_changed_chunks_and_reuses_embeddings_of_moved_text(
    spark, store, upload
):
    upload(
        (1, "a.md", "tram zoo fire"),
        (2, "a.txt", "water waste"),
        (5, "b#1.md", "museum"),
        (6, "c.md", "airport"),
    )
    edits = (
        (7, "a.md", "tram jobs zoo fire"),
        (8, "a.txt", "water"),
        (3, "b#1.md", "late"),
        (9, "c.md", None),
    )
    assert upload(*edits) == [
        ("a.md#0001", "changed"),
        ("a.md#0002", "changed"),
        ("a.md#0003", "added"),
        ("a.txt#0001", "removed"),
        ("c.md#0000", "removed"),
    ]
    assert held(store) == [
        ("a.md#0000", "tram", 0),
        ("a.md#0001", "jobs", 1),
        ("a.md#0002", "zoo", 0),
        ("a.md#0003", "fire", 0),
        ("a.txt#0000", "water", 0),
        ("b#1.md#0000", "museum", 0),
    ]
    versions = collect_tuples(ChunkIndex.open(store).versions(), "change_id")
    assert len(versions) == len(set(versions)) == 7 + 5
    questions = spark.createDataFrame(
        [(1, "A", "zoo", 1), (2, "A", "port", 1), (3, "A", "museum", 1)],
        QUESTION_SCHEMA,
    )
    actual = collect_tuples(
        search_documents(store, questions), "question_id", "file_path", "chunk_id"
    )
    assert actual == [(1, "a.md", "a_0002"), (3, "b#1.md", "b#1_0000")]


def test_retry_after_crash_before_recording_files_is_idempotent(
    store, upload, crash_before
):
    upload((1, "a.md", "tram"))
    crash_before("indexed_files")
    with pytest.raises(RuntimeError):
        upload((1, "a.md", "tram zoo"))
    assert upload((1, "a.md", "tram zoo")) == []
    assert held(store) == [("a.md#0000", "tram", 0), ("a.md#0001", "zoo", 1)]
    assert (
        len(ChunkIndex.open(store).revisions) == 2
        and IndexedFiles(store).files().count() == 1
    )


def test_index_lag_counts_pending_changes_until_refresh(spark, tmp_path, store, upload):
    history = {
        1: {"kept": "a", "edited": "a", "gone": "a"},
        2: {"brief": "a"},
        3: {"edited": "b", "gone": None},
    }
    history[5] = {"brief": None, "new": "a", "edited": "c"}
    changes = [
        {
            "chunk_id": name,
            "chunk_text": text,
            "changed_at": datetime(2024, 1, day),
            "file_name": "f",
            "chunk_index": 0,
        }
        for day, texts in history.items()
        for name, text in texts.items()
    ]
    changes = [
        {"change_id": change_id, **change} for change_id, change in enumerate(changes)
    ]
    search_index_build(
        spark, write_table(tmp_path, "chunk_changes", changes[:3]), store_dir=store.root
    )
    input_dir = write_table(tmp_path, "chunk_changes", changes[2:], part=1)
    lag_before = index_sources.search_index_lag(spark, input_dir, store_dir=store.root)
    assert collect_tuples(lag_before) == [
        ("A", 1, 1, 1, 1, 3, datetime(2024, 1, 3), 48, True)
    ]
    ChunkIndex.open(store).apply(read_table(spark, input_dir, "chunk_changes"))
    lag_after = index_sources.search_index_lag(spark, input_dir, store_dir=store.root)
    assert collect_tuples(lag_after) == [("A", 3, 0, 0, 0, 3, None, 0, False)]
    with pytest.raises(ValueError, match="follows a change feed"):
        upload((1, "a.md", "tram"))


def test_recrawl_writes_only_pages_whose_main_content_changed(spark, tmp_path, store):
    def crawl(part, topics):
        pages = [
            {
                "page_id": 10 * part + number,
                "url": f"https://town.test/{number}",
                "html": f"<nav>Menu {part}</nav><p>{paragraph(topic)}</p>",
            }
            for number, topic in enumerate(topics)
        ]
        input_dir = write_table(
            tmp_path,
            "pages",
            [*pages, {"page_id": 10 * part + 9, "html": paragraph("lost")}],
            part,
        )
        indexed = index_sources.page_index_refresh(
            spark, input_dir, wording=True, store_dir=store.root
        )
        return collect_tuples(indexed, "page_id", "chunk_count", "changed_chunks")

    assert crawl(0, ["tram", "zoo", "fire"]) == [(0, 1, 1), (1, 1, 1), (2, 1, 1)]
    assert crawl(1, ["tram", "museum"]) == [(2, 1, 0), (10, 1, 0), (11, 1, 1)]
    questions = spark.createDataFrame(
        [(1, "town.test", "museum", 1), (2, "town.test", "zoo", 1)], QUESTION_SCHEMA
    )
    assert collect_tuples(
        search_documents(store, questions), "question_id", "file_path"
    ) == [(1, "https://town.test/1")]


def test_every_sample_url_is_indexed_with_chunks_assigned_to_cells(
    spark, sample_dir, store
):
    pages = sorted(
        (page["page_id"], page["url"])
        for page in read_rows(sample_dir, "pages")
        if page["url"] is not None
    )
    latest_ids = {url: page_id for page_id, url in pages}
    embedder = bigram_embedder(size=EMBEDDING_SIZE)
    indexed = index_sources.page_index_refresh(
        spark, sample_dir, embedder=embedder, store_dir=store.root
    )
    actual = collect_tuples(indexed, "url", "page_id", "chunk_count")
    assert [row[:2] for row in actual] == sorted(latest_ids.items())
    assert (
        IndexedFiles(store).chunks().dropna(subset="cell").count()
        == sum(row[2] for row in actual)
        > len(latest_ids)
    )
