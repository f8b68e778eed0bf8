"""Check that posting lists and quantized vectors reduce reads while search results stay correct."""

from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicstats.functions.max_score import QueryTerm, find_top_k_candidates
from civicstats.operators import joins, nearest, postings
from civicstats.plain_sql import duckdb_sql
from civicstats.plans import index_parts, search
from civicstats.sources.chunk_index import ChunkIndex
from civicstats.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    executed_plan,
    collect_dicts,
    run_sql,
    collect_tuples,
    write_table,
)
from tests.test_search import read_searchable_vectors, unit


def build_query_terms(query_weights, chunk_weights):
    terms = (
        (weight, np.flatnonzero(column), column)
        for weight, column in zip(query_weights, chunk_weights.T)
        if weight and column.any()
    )
    return [
        QueryTerm(weight, chunks, column[chunks], column.max())
        for weight, chunks, column in terms
    ]


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 80), st.integers(1, 8))
def test_max_score_pruning_keeps_top_k_chunks_and_ties(seed, num_chunks, limit):
    rng = np.random.default_rng(seed)
    counts = rng.poisson(2 / np.arange(1, 11), (num_chunks + 1, 10))
    (query, *chunks), filter_mask = (
        unit(np.column_stack([counts, ~counts.any(axis=1)])),
        rng.random(num_chunks) < 0.8,
    )
    exact_scores = np.array(chunks) @ query * filter_mask
    candidates, scores, _ = find_top_k_candidates(
        build_query_terms(query, np.array(chunks)), filter_mask, limit
    )
    assert scores == pytest.approx(exact_scores[candidates])
    assert set(candidates) >= set(
        np.flatnonzero(
            (exact_scores > 0)
            & (exact_scores >= np.sort(exact_scores)[-limit:][0] - 1e-9)
        )
    )


def test_common_bigram_posting_lists_are_not_fully_scanned():
    rng = np.random.default_rng(0)
    counts = np.hstack(
        [
            rng.poisson(1, (5_000, 200)),
            np.repeat(5 * (np.arange(5_000) < 20)[:, None], 4, axis=1),
        ]
    )
    terms = build_query_terms(unit([0] * 198 + [1] * 6), unit(counts))
    candidates, _, postings_read = find_top_k_candidates(terms, np.ones(5_000, bool), 5)
    assert set(candidates) <= set(range(20)) and postings_read < 0.05 * sum(
        len(term.chunks) for term in terms
    )


def test_hot_bigrams_are_split_and_compaction_preserves_results(
    spark, odd_dir, store, monkeypatch, configure
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    monkeypatch.setattr(nearest, "MAX_BLOCK_ROWS", 7)
    with monkeypatch.context() as patch:
        patch.setattr(postings, "SEGMENT_CHARACTERS", 300)
        index_rows = collect_dicts(
            index_parts.wording_index_build(spark, odd_dir, store_dir=store.root)
        )
    assert_same_rows(index_rows, run_sql(duckdb_sql("wording_index_build"), odd_dir))
    index = ChunkIndex.open(store)
    max_list_length = max(
        len(entries) for (entries,) in collect_tuples(index.postings().lists, "entries")
    )
    assert max_list_length <= max(row["chunk_count"] for row in index_rows) / 2

    hits_df = search.chunk_search_lexical(spark, odd_dir, store_dir=store.root)
    assert "chunk_text" not in executed_plan(
        hits_df
    ) and "chunk_changes" not in executed_plan(hits_df)
    assert_same_rows(
        collect_dicts(hits_df), run_sql(duckdb_sql("chunk_search_lexical"), odd_dir)
    )

    compacted = index.compact().postings()
    assert sum(
        len(entries) for (entries,) in collect_tuples(compacted.lists, "entries")
    ) == len(index_rows)
    assert compacted.lists.count() == len(
        {(row["org_code"], row["bigram"]) for row in index_rows}
    )
    questions_df, changes_df = (
        read_table(spark, odd_dir, name) for name in ("user_questions", "chunk_changes")
    )
    expected_df = search.wording_matches(
        questions_df, search.ChunkSource.of_feed(changes_df), "chunk_text"
    )
    actual_df = search.search_stored_index(store, questions_df, by_wording=True)
    assert_same_rows(
        collect_dicts(actual_df.select(expected_df.columns)), collect_dicts(expected_df)
    )


def test_refresh_tokenizes_only_new_texts_and_single_query_pushes_down_filters(
    spark, tmp_path, store, configure
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    texts = [("kept", "ab"), ("moved", "bc"), ("edited", "cd"), ("removed", "de")]
    texts += [("moved", "bc"), ("edited", "bcx"), ("removed", None), ("added", "x")]
    rows = [
        {
            "change_id": n,
            "chunk_id": name,
            "chunk_text": text,
            "file_name": str(n),
            "changed_at": datetime(2024, n, 1),
        }
        for n, (name, text) in enumerate(texts, 5)
    ]
    write_table(tmp_path, "user_questions", [{"question_id": 1, "question": "B CDE"}])
    index_parts.wording_index_build(
        spark, write_table(tmp_path, "chunk_changes", rows), store_dir=store.root
    )
    incremental_index = ChunkIndex(
        store, ChunkIndex.open(store).revisions[1:], wording=True
    )
    assert collect_tuples(incremental_index.postings().members, "text_id") == [
        (10,),
        (12,),
    ]
    hits_df = index_parts.wording_index_search(
        spark, str(tmp_path), store_dir=store.root
    )
    assert collect_tuples(hits_df, "hit_rank", "chunk_id", "file_name") == [
        (1, "moved", "9"),
        (2, "edited", "10"),
    ]
    assert "In(bigram, [bc,cd,de])" in executed_plan(
        hits_df
    ) and "EqualTo(org_code,A)" in executed_plan(hits_df)


def write_edge_case_changes(folder):
    """Write synthetic changes with duplicate rows, empty and deleted texts, and null keys and timestamps."""
    early = datetime(2024, 1, 1)
    late = datetime(2024, 10, 1)
    changes = [
        *[(1, "A", "kept", "aaab", early)] * 2,
        (2, "A", "edited", "ab", early),
        (3, "A", "removed", "aa", early),
        (4, "A", "empty", "", early),
        (5, None, "unowned", "aa", early),
        (6, "B", None, "aa", early),
        *[(7, "A", "edited", "cd", late)] * 2,
        (8, "A", "removed", None, late),
        (9, "A", "undated", "cd", None),
        (0, "A", "kept", "overtaken", late),
    ]
    columns = "change_id", "org_code", "chunk_id", "chunk_text", "changed_at"
    return write_table(
        folder, "chunk_changes", [dict(zip(columns, change)) for change in changes]
    )


def test_score_bounds_use_current_texts_without_materializing_postings(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    materialized_columns = []
    applied_batches = []
    original_materialize = joins.materialize
    original_apply = ChunkIndex.apply
    monkeypatch.setattr(
        joins,
        "materialize",
        lambda *args: materialized_columns.extend(args[0].columns)
        or original_materialize(*args),
    )
    monkeypatch.setattr(
        ChunkIndex,
        "apply",
        lambda *args: applied_batches.append(args[1]) or original_apply(*args),
    )
    assert collect_tuples(
        index_parts.wording_index_build(spark, write_edge_case_changes(tmp_path))
    ) == [
        ("A", "aa", "kept", 2, 2 / 5**0.5, 1, 2 / 5**0.5),
        ("A", "ab", "kept", 1, 1 / 5**0.5, 1, 1 / 5**0.5),
        ("A", "cd", "edited", 1, 1.0, 2, 1.0),
        ("A", "cd", "undated", 1, 1.0, 2, 1.0),
        # A null chunk_id never matches a stored chunk, so the refresh duplicates both the chunk and its posting.
        *[("B", "aa", None, 1, 1.0, 4, 1.0)] * 4,
    ]
    assert "bigram" not in materialized_columns
    assert applied_batches[-1].filter("change_id BETWEEN 1 AND 4").isEmpty()


def test_segment_sizes_are_computed_once_for_members_and_posting_lists(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(postings, "SEGMENT_CHARACTERS", 5)
    texts_df = read_table(
        spark, write_edge_case_changes(tmp_path), "chunk_changes"
    ).withColumnRenamed("change_id", "text_id")
    inverted_index = postings.build_postings(texts_df, 1)
    assert [executed_plan(df).count("FileScan") for df in inverted_index] == [1, 1]
    assert (
        len(
            set(
                collect_tuples(
                    inverted_index.members.filter("org_code = 'A'"), "segment"
                )
            )
        )
        > 1
    )


def check_codes(spark, data_dir, store):
    vectors = read_searchable_vectors(data_dir)
    rows = collect_tuples(
        index_parts.search_index_compress(spark, data_dir, store_dir=store.root)
    )
    assert [row[:2] for row in rows] == sorted(vectors)
    centroids = {
        (codebook, codeword): centroid
        for codebook, codeword, centroid in collect_tuples(
            store.read("vector_codebook")
        )
    }
    assert sum(map(len, centroids.values())) <= 65_536
    for *key, code, reconstructed, error in rows:
        residual = [
            value
            for codebook, codeword in enumerate(code[2:], 1)
            for value in centroids[codebook, codeword]
        ]
        assert len(code) == 16 and np.allclose(
            reconstructed,
            np.add(centroids[0, 256 * code[0] + code[1]], residual),
            atol=1e-6,
        )
        assert error == pytest.approx(
            ((vectors[tuple(key)] - reconstructed) ** 2).sum(), abs=1e-9
        )
    assert np.mean([row[-1] for row in rows]) <= 0.15
    return rows
