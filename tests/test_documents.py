import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from civicstats.functions.splitting import find_chunk_bounds
from civicstats.operators.documents import UPLOAD_KEY, build_chunk_table, extract_text
from civicstats.plain_sql import duckdb_sql
from civicstats.plans import documents
from civicstats.sources.chunk_index import ChunkIndex
from civicstats.sources.pdf import text_layer
from civicstats.sources.spark_catalog import get_or_create_store_database
from civicstats.sources.stage import land_files, list_staged
from civicstats.sources.tables import read_table
from civicstats.streaming.indexes import document_index
from tests.brute_force import WHITESPACE, assert_valid_chunks
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
    write_table,
)

FRAGMENTS = [
    "x",
    "語",
    "😀",
    " ",
    "\n",
    "\r\n",
    "\n\n",
    "\n# ",
    "#",
    "。",
    ". ",
    "\t",
    "\N{IDEOGRAPHIC SPACE}",
]
SEPARATOR_PAIRS = [
    ("\n## ", "\n\n"),
    ("\n\n", "\n"),
    ("\n", ". "),
    (". ", " "),
    ("。", "、"),
]

repeats = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 7, 19, 39, 60])
)
texts = st.lists(repeats).map("".join)


def pieces(text, *sizes):
    return [text[start:end] for start, end in find_chunk_bounds(text, *sizes)]


def write_uploads(folder, *files, part=0):
    rows = [
        {"upload_id": upload_id, "file_path": path, "content": content}
        for upload_id, path, content in files
    ]
    return write_table(folder, "staged_documents", rows, part)


def pdf(*pages):
    """Build a synthetic PDF with just enough structure to hold the given page content streams."""
    return b"%PDF-1.4\n" + b"".join(
        b"<< >>\nstream\n" + page + b"\nendstream\n" for page in pages
    )


@settings(max_examples=2_000, deadline=None)
@given(texts)
def test_chunks_respect_size_limit_and_cover_text(text):
    assert_valid_chunks(
        text,
        pieces(text, 50, 5),
        [start for start, _ in find_chunk_bounds(text, 50, 5)],
        50,
        5,
    )


def test_text_without_separators_is_split_into_overlapping_chunks():
    assert [len(chunk) for chunk in pieces("x" * 1_000)] == [500, 500, 100]


@pytest.mark.parametrize(("better", "worse"), SEPARATOR_PAIRS)
def test_splits_on_higher_priority_separator(better, worse):
    text = "a" * 200 + better + "b" * 200 + worse + "c" * 200
    assert pieces(text)[0] == "a" * 200 + better.strip("\n# ")


def test_stored_texts_are_rechunked(spark, data_dir):
    text_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")
    }
    actual = collect_dicts(documents.document_rechunk(spark, data_dir))
    assert sorted(row["doc_id"] for row in actual) == sorted(text_by_id)
    for row in actual:
        text = text_by_id[row["doc_id"]]
        assert row["total_chars"] == (None if text is None else len(text))
        assert_valid_chunks(text or "", row["pieces"], row["starts"])


def test_chunk_ids_are_assigned_before_short_chunks_are_dropped(spark):
    text = "|".join(["a" * 31, " " + "b" * 30 + " ", *[""] * 9_998, "c" * 31])
    parsed_df = spark.createDataFrame(
        [("A", "f.md", 1, "f", text)], [*UPLOAD_KEY, "file_name", "full_text"]
    )
    assert collect_tuples(
        build_chunk_table(parsed_df, lambda text: F.split(text, r"\|")), "chunk_id"
    ) == [("f_0000",), ("f_10000",)]


def test_text_extraction(spark, data_dir, store):
    expected_sql = f"""
        SELECT org_code, file_path, file_name, status, full_text, length(full_text) AS total_chars,
               full_text[1:300] AS text_preview
        FROM ({duckdb_sql("current_texts")})"""
    parsed_df = documents.document_text_extract(spark, data_dir, store_dir=store.root)
    assert_same_rows(
        collect_dicts(parsed_df.dropna(subset="parsed_at").drop("parsed_at")),
        run_sql(expected_sql, data_dir),
    )
    first_run_rows = collect_tuples(parsed_df)
    assert (
        collect_tuples(
            documents.document_text_extract(spark, data_dir, store_dir=store.root)
        )
        == first_run_rows
    )
    table = f"{get_or_create_store_database(store)}.parsed_documents"
    assert spark.table(table).count() == len(first_run_rows)
    assert spark.catalog.getTable(table).description
    assert all(column.description for column in spark.catalog.listColumns(table))


def test_index_contains_all_chunks_above_length_threshold(spark, data_dir, store):
    expected = []
    for file in run_sql(duckdb_sql("current_texts"), data_dir):
        text = file["full_text"]
        chunks = [
            {
                "chunk_id": f"{file['file_name']}_{index:04d}",
                "chunk_index": index,
                "chunk_text": chunk,
            }
            for index, chunk in enumerate(pieces(text or ""))
            if len(chunk.strip(" ")) > 30
        ]
        metadata = {
            name: file[name]
            for name in ("org_code", "file_path", "file_name", "status")
        }
        expected.append(
            {
                **metadata,
                "total_chars": None if text is None else len(text),
                "chunks": chunks,
            }
        )
        assert_valid_chunks(
            text or "",
            pieces(text or ""),
            [start for start, _ in find_chunk_bounds(text or "")],
        )
    assert_same_rows(
        collect_dicts(
            documents.document_search_build(spark, data_dir, store_dir=store.root)
        ),
        expected,
    )
    embedded_df = store.read("document_index").filter(F.size("embedding") == 256)
    assert (
        embedded_df.count()
        == store.read("document_chunks").count()
        == sum(len(row["chunks"]) for row in expected)
    )


def bigram_counts(text):
    chars = [char for char in (text or "").lower() if char not in WHITESPACE]
    counts = Counter(zip(chars, chars[1:]))
    return counts, math.hypot(*counts.values())


def test_search_ranks_chunks_by_bigram_cosine_similarity(spark, data_dir, store):
    actual = collect_tuples(
        documents.document_search(spark, data_dir, store_dir=store.root),
        "question_id",
        "hit_rank",
        "score",
    )
    index, expected = defaultdict(list), []
    for org, text in collect_tuples(document_index(store), "org_code", "chunk_text"):
        index[org].append(bigram_counts(text))
    questions_df = (
        read_table(spark, data_dir, "user_questions")
        .dropDuplicates(["question_id"])
        .fillna(5, ["max_results"])
    )
    for question_id, org, limit, text in collect_tuples(
        questions_df, "question_id", "org_code", "max_results", "question"
    ):
        query_counts, query_norm = bigram_counts(text)
        dot_products = (
            (
                sum(count * counts[bigram] for bigram, count in query_counts.items()),
                chunk_norm,
            )
            for counts, chunk_norm in index[org]
        )
        scores = sorted(
            (dot / query_norm / chunk_norm for dot, chunk_norm in dot_products if dot),
            reverse=True,
        )
        expected += [
            (question_id, rank, score)
            for rank, score in enumerate(scores, 1)
            if rank <= limit
        ]
    assert expected and np.allclose(actual, expected, atol=1e-8)


def test_second_search_embeds_only_new_uploads(spark, tmp_path, store):
    def search(run_number):
        hits_df = documents.document_search(
            spark,
            str(tmp_path),
            embedder=lambda text: F.array(F.lit(run_number).cast("float")),
            store_dir=store.root,
        )
        return collect_tuples(hits_df, "chunk_text")

    # The question is synthetic test data.
    write_table(
        tmp_path, "user_questions", [{"question_id": 1, "question": "anything"}]
    )
    write_uploads(tmp_path, (1, "kept.md", b"k" * 40), (2, "edited.md", b"e" * 40))
    assert search(1) == [("e" * 40,), ("k" * 40,)]
    write_uploads(tmp_path, (3, "edited.md", b"n" * 40), part=1)
    assert search(2) == [("k" * 40,), ("n" * 40,)]
    stored = collect_tuples(
        ChunkIndex.open(store).versions(), "chunk_text", "embedding"
    )
    assert stored == [("e" * 40, [1.0]), ("k" * 40, [1.0]), ("n" * 40, [2.0])]
    assert collect_tuples(document_index(store), "upload_id", "embedding") == [
        (1, [1.0]),
        (3, [2.0]),
    ]


def test_search_returns_matching_pdf_chunk(spark, tmp_path):
    page = b"BT /F1 9 Tf (Nursery places will double within the next five years.) Tj ET"
    write_uploads(
        tmp_path,
        (1, "plan.pdf", pdf(page)),
        (2, "roads.md", b"Two bridges and a road are due for repair."),
    )
    # The question is synthetic test data.
    question = {"question_id": 1, "question": "nursery places", "max_results": 1}
    hits_df = documents.document_search(
        spark, write_table(tmp_path, "user_questions", [question])
    )
    assert collect_tuples(hits_df, "file_path", "chunk_id") == [
        ("plan.pdf", "plan_0000")
    ]


def test_staging_prevents_path_traversal_and_detects_missing_files(
    spark, tmp_path, store
):
    uploads_df = read_table(
        spark, write_uploads(tmp_path, (1, "../../x.MD", b"text")), "staged_documents"
    )
    stage_dir, manifest_df = land_files(store, uploads_df)
    assert [
        path.read_bytes()
        for path in Path(stage_dir.removeprefix("file:")).rglob("*.md")
    ] == [b"text"]
    with pytest.raises(PySparkException, match="Missing from the stage"):
        list_staged(
            stage_dir, manifest_df.withColumn("staged_name", F.lit("0/2.md")), ["md"]
        ).collect()


def test_pdf_layout_is_converted_to_markdown(spark, tmp_path):
    first_page = rb"""BT /F1 20 Tf 50 800 Td (Annual report) Tj /F1 10 Tf 12 TL 0 -40 Td
        (The first line \(of two\) is here) Tj [(and the sec) 20 (ond) -300 (follows.)] T* ET"""
    first_page = first_page.replace(b"Tj [", b"Tj T* [").replace(b"] T*", b"] TJ")
    cells = [
        (50, 700, "Ward"),
        (200, 700, "Visits"),
        (50, 670, "North"),
        (200, 670, "1|2"),
    ]
    second_page = b"BT /F1 14 Tf 50 800 Td (Figures) Tj /F1 10 Tf 0 -30 Td <436166e9> Tj 0 -30 Td (Another paragraph.) Tj "
    second_page += (
        b" ".join(
            b"1 0 0 1 %d %d Tm (%s) Tj" % (x, y, text.encode())
            for x, y, text in reversed(cells)
        )
        + b" ET"
    )
    files = [
        (1, "report.PDF", pdf(first_page, zlib.compress(second_page))),
        (2, "scan.pdf", pdf(b"image")),
    ]
    folder = write_uploads(
        tmp_path, *files, (3, "bad.pdf", pdf(b"BT Tf")), (4, "note.md", b"not a PDF")
    )

    markdown = (
        "# Annual report\n\nThe first line (of two) is here\nand the second follows.\n\n## Figures\n\nCafé\n\n"
        "Another paragraph.\n\n| Ward | Visits |\n|---|---|\n| North | 1\\|2 |"
    )
    actual = collect_tuples(
        documents.pdf_layout_extract(spark, folder).drop("org_code", "file_path")
    )
    no_text_result = (0, 0, 0, 0, 0, None, "NO_TEXT")
    assert actual == [
        (1, 2, 0, 2, 3, 1, markdown, "OK"),
        (2, *no_text_result),
        (3, *no_text_result),
    ]
    ocr_df = documents.pdf_layout_extract(
        spark, folder, ocr=lambda content: [(1, 0.0, 0.0, 10.0, "seen")]
    )
    assert collect_tuples(ocr_df, "upload_id", "markdown") == [
        (1, markdown),
        (2, "seen"),
        (3, "seen"),
    ]


def test_mixed_pdf_falls_back_to_ocr_only_for_unreadable_pages(spark, tmp_path):
    text_page = b"1 0 0 1 0 0 cm BT /F1 9 Tf (5 cm of snow) Tj ET"
    scanned_page = b"q 600 0 0 800 0 0 cm /Im1 Do Q"
    composite_font_page = b"BT /F2 9 Tf <00450046> Tj ET"
    transformed_page = b"1 0 0 1 50 700 cm BT /F1 9 Tf (moved) Tj ET"
    folder = write_uploads(
        tmp_path,
        (
            1,
            "mixed.pdf",
            pdf(text_page, scanned_page, composite_font_page, transformed_page)
            + b"/Subtype /Type0",
        ),
    )
    result_columns = "pages", "unread_pages", "status", "markdown"
    assert collect_tuples(
        documents.pdf_layout_extract(spark, folder), *result_columns
    ) == [(4, 3, "PARTIAL", "5 cm of snow")]
    extracted_df = extract_text(
        read_table(spark, folder, "staged_documents"), pdf_readers=[text_layer]
    )
    assert collect_tuples(extracted_df, "status", "full_text") == [
        ("PARTIAL", "5 cm of snow")
    ]

    def make_fake_ocr(*pages):
        return lambda content: [(page, 0.0, 0.0, 9.0, f"seen {page}") for page in pages]

    full_ocr_df = documents.pdf_layout_extract(
        spark, folder, ocr=make_fake_ocr(1, 2, 3, 4)
    )
    assert collect_tuples(full_ocr_df, *result_columns) == [
        (4, 0, "OK", "5 cm of snow\n\nseen 2\n\nseen 3\n\nseen 4")
    ]
    pages_df = documents.pdf_layout_extract(
        spark, folder, ocr=make_fake_ocr(2), by_page=True
    )
    assert collect_tuples(pages_df, "page_no", "status") == [
        (1, "OK"),
        (2, "OK"),
        (3, "NO_TEXT"),
        (4, "NO_TEXT"),
    ]


def test_sample_pdf_extraction_preserves_all_lines(spark, sample_dir):
    contents = {
        row["upload_id"]: row["content"].decode("latin-1")
        for row in read_rows(sample_dir, "staged_documents")
    }
    actual = collect_tuples(
        documents.pdf_layout_extract(spark, sample_dir), "upload_id", "markdown"
    )
    assert actual
    for upload_id, markdown in actual:
        assert markdown.split("\n") == [
            segment.rpartition("(")[2]
            for segment in contents[upload_id].split(") Tj")[:-1]
        ]
