from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicstats.functions import scoring
from civicstats.functions.vectors import as_list_array
from civicstats.operators import cells as cell_operators
from civicstats.operators.embedding import bigram_embedder
from civicstats.plain_sql import duckdb_sql
from civicstats.plans import search
from civicstats.sources.chunk_index import ChunkIndex
from civicstats.sources.tables import read_table
from tests.brute_force import WHITESPACE
from tests.support import run_sql, collect_tuples, write_table


def unit(vectors):
    matrix = np.array(list(vectors), np.float64)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def read_searchable_vectors(data_dir):
    chunks = run_sql(duckdb_sql("searchable_chunks"), data_dir)
    return {
        (row["org_code"], row["chunk_id"]): unit(row["embedding"]) for row in chunks
    }


def write_vectors(folder, chunks, questions=()):
    rows = [
        {"question_id": n, "embedding": list(vector)}
        for n, vector in enumerate(questions)
    ]
    write_table(folder, "user_questions", rows)
    rows = [
        {
            "change_id": n,
            "chunk_id": str(n),
            "chunk_text": "text",
            "embedding": list(vector),
        }
        for n, vector in enumerate(chunks)
    ]
    return write_table(folder, "chunk_changes", rows)


def write_clustered_vectors(folder):
    """Write 900 chunk and 100 question embeddings sampled from 30 clusters."""
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(30, 64))
    embeddings = (
        rng.choice(centroids, count) + 0.5 * rng.normal(size=(count, 64))
        for count in (900, 100)
    )
    return write_vectors(folder, *embeddings)


@pytest.fixture
def visits(monkeypatch):
    """Record the questions and their probed cells for each cell-based search."""
    recorded_probes = []
    original_best_matches = cell_operators.best_matches

    def best_matches_spy(probes_df, *args):
        recorded_probes.append(probes_df)
        return original_best_matches(probes_df, *args)

    monkeypatch.setattr(cell_operators, "best_matches", best_matches_spy)
    return recorded_probes


@pytest.mark.parametrize(
    ("size", "noise", "most_scored"),
    [(64, 0.3, 0.2), (64, 0, 0.2), (64, 9, 1), (2, 1, 0.3)],
)
def test_pruning_scores_fewer_pairs_without_changing_results(size, noise, most_scored):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(20, size))
    questions, chunks = (
        rng.choice(centroids, n) + noise * rng.normal(size=(n, size))
        for n in (5_000, 2_000)
    )
    expected = np.argsort(
        -np.round(unit(questions) @ unit(chunks).T, 9), kind="stable"
    )[:, :3]
    actual, num_scored = np.full_like(expected, -1), 0
    for rows, columns, scores in scoring.cosine_scorer(
        as_list_array(questions), as_list_array(chunks), 3
    ):
        actual[rows] = columns[
            scoring.top_k_per_row(scores, np.full(len(rows), 3))[1]
        ].reshape(-1, 3)
        num_scored += scores.size
    assert np.array_equal(actual, expected)
    assert num_scored <= most_scored * len(questions) * len(chunks)


def test_invalid_embeddings_are_quarantined_with_reason(spark, odd_dir, store):
    index_df = search.search_index_build(spark, odd_dir, store_dir=store.root)
    reasons = Counter(
        reason for (reason,) in collect_tuples(store.read("unusable_chunks"), "reason")
    )
    assert reasons.keys() == {"missing", "wrong size", "not finite", "all zero"}
    assert index_df.count() + reasons.total() == len(
        run_sql(duckdb_sql("current_chunks"), odd_dir)
    )


def test_refresh_embeds_only_new_texts_and_recovers_from_crash(
    spark, tmp_path, store, crash_before
):
    initial = [
        ("kept", "a", 0),
        ("moved", "b", 0),
        ("edited", "c", 0),
        ("removed", "d", 0),
    ]
    updates = [
        ("moved", "b", 1),
        ("edited", "C", 0),
        ("removed", None, 0),
        ("added", "e", 0),
    ]
    changes = [
        {
            "change_id": n,
            "chunk_id": name,
            "chunk_text": text,
            "chunk_index": index,
            "changed_at": datetime(2024, n, 1),
        }
        for n, (name, text, index) in enumerate(initial + updates, 5)
    ]

    def refresh(change_rows, run_id):
        folder = write_table(tmp_path / str(run_id), "chunk_changes", change_rows)
        return search.search_index_refresh(
            spark,
            folder,
            embedder=lambda text: F.when(text.isNotNull(), F.array(F.lit(run_id))),
            store_dir=store.root,
        )

    def read_index():
        return collect_tuples(
            ChunkIndex.open(store).chunks(),
            "chunk_id",
            "chunk_text",
            "chunk_index",
            "embedding",
        )

    refresh(changes[:4], 1)
    crash_before("chunk_index")
    with pytest.raises(RuntimeError):
        refresh(changes, 2)
    assert read_index() == sorted((*chunk, [1]) for chunk in initial)

    actions = dict(collect_tuples(refresh(changes, 3), "chunk_id", "action"))
    assert actions == {
        "kept": "kept",
        "moved": "kept",
        "edited": "changed",
        "removed": "removed",
        "added": "added",
    }
    expected = [
        ("added", "e", 0, [3]),
        ("edited", "C", 0, [3]),
        ("kept", "a", 0, [1]),
        ("moved", "b", 1, [1]),
    ]
    assert read_index() == expected
    assert collect_tuples(refresh(changes, 4), "action") == [("kept",)] * 4
    assert read_index() == expected


def test_served_index_is_refreshed_and_searchable_without_change_feed(
    spark, tmp_path, store
):
    early = datetime(2024, 8, 31)
    late = datetime(2024, 9, 1)
    near = [1.0] * 64
    far = [1.0] + [0.0] * 63
    changes = [
        (1, "a", "old", near, early),
        (3, "b", "gone", far, early),
        (4, "a", "new", far, late),
    ]
    changes += [
        (5, "b", None, far, late),
        (2, "b", "overtaken", near, late),
        (6, "c", "unusable", [0.0] * 64, late),
    ]
    change_columns = ("change_id", "chunk_id", "chunk_text", "embedding", "changed_at")
    rows = [
        dict(zip(change_columns, row), file_name="f", chunk_index=row[0])
        for row in changes
    ]
    write_table(tmp_path, "chunk_changes", rows)
    questions = [
        (1, early, None),
        (2, late, None),
        (2, late, None),
        (3, early, 2),
        (4, late, 2),
    ]
    rows = [
        dict(zip(("question_id", "asked_at", "max_chunk_index"), row), embedding=near)
        for row in questions
    ]
    folder = write_table(tmp_path, "user_questions", rows)
    columns = ("question_id", "hit_rank", "chunk_text", "score")
    served_df = search.search_index_serve(spark, folder, store_dir=store.root)
    expected = [
        (1, 1, "old", 1.0, 1),
        (1, 2, "gone", 0.125, 1),
        (2, 1, "new", 0.125, 2),
        (3, 1, "old", 1.0, 1),
    ]
    assert collect_tuples(served_df, *columns, "index_version") == expected

    folders_before = store.live_folders("chunk_index")
    hits_df = search.search_stored_index(
        store, read_table(spark, folder, "user_questions")
    )
    assert collect_tuples(hits_df, *columns) == [
        (1, 1, "new", 0.125),
        (2, 1, "new", 0.125),
    ]
    assert store.live_folders("chunk_index") == folders_before


def test_text_embeddings_are_normalized_and_reproducible(spark, data_dir, store):
    current_chunks = run_sql(duckdb_sql("current_chunks"), data_dir)
    chunk_texts = {
        (row["org_code"], row["chunk_id"]): row["chunk_text"] for row in current_chunks
    }
    actual = collect_tuples(
        search.chunk_text_embed(spark, data_dir, store_dir=store.root)
    )
    assert [row[:2] for row in actual] == sorted(chunk_texts)
    texts_df = spark.createDataFrame(
        [(text,) for text in set(chunk_texts.values())], "text string"
    )
    recomputed = dict(
        collect_tuples(
            texts_df.withColumn(
                "vector",
                bigram_embedder(store.read("bigram_frequencies"))(F.col("text")),
            )
        )
    )
    for *key, vector in actual:
        text = chunk_texts[tuple(key)]
        has_bigram = sum(char not in WHITESPACE for char in text) >= 2
        assert np.linalg.norm(vector) == pytest.approx(float(has_bigram), abs=1e-5)
        assert vector == recomputed[text]


def test_text_embeddings_cluster_by_topic(spark, sample_dir):
    reference = read_searchable_vectors(sample_dir)
    computed = {
        (org, chunk): vector
        for org, chunk, vector in collect_tuples(
            search.chunk_text_embed(spark, sample_dir)
        )
    }
    text_vectors = unit(computed[key] for key in reference)
    model_vectors = unit(reference.values())
    neighbours = (text_vectors @ text_vectors.T - 3 * np.eye(len(reference))).argmax(
        axis=1
    )
    assert (
        np.mean((model_vectors * model_vectors[neighbours]).sum(axis=1) >= 0.3) >= 0.9
    )


def check_cells(spark, data_dir, store):
    vectors = read_searchable_vectors(data_dir)
    actual = collect_tuples(
        search.search_index_cells(spark, data_dir, store_dir=store.root)
    )
    assert [row[:2] for row in actual] == sorted(vectors)
    points = np.array([vectors[row[:2]] for row in actual])
    cells = np.array([row[2] for row in actual])
    centroids = {
        cell: points[cells == cell].mean(axis=0) for cell in sorted(set(cells))
    }
    assigned_distances = np.linalg.norm(
        points - [centroids[cell] for cell in cells], axis=1
    )
    min_distances = np.min(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert [row[3] for row in actual] == pytest.approx(assigned_distances, abs=1e-6)
    assert np.mean(assigned_distances <= min_distances + 1e-6) >= 0.98
    num_distinct = len({tuple(point) for point in points})
    assert (
        len({(tuple(point), cell) for point, cell in zip(points, cells)})
        == num_distinct
    )
    assert set(centroids) <= set(range(16)) and len(centroids) >= min(12, num_distinct)
    stored = dict(collect_tuples(store.read("cell_centres"), "cell", "centre"))
    assert stored.keys() == centroids.keys() and np.allclose(
        list(stored.values()), list(centroids.values())
    )


def test_cell_assignments_converge(spark, data_dir, store):
    check_cells(spark, data_dir, store)


@pytest.mark.parametrize(
    ("distinct", "copies"), [(1, 0), (5, 10), (32, 3_000), (4_000, 0)]
)
def test_clustering_handles_few_duplicate_or_unclustered_vectors(
    spark, tmp_path, store, distinct, copies
):
    vectors = np.random.default_rng(1).normal(size=(distinct, 64))
    check_cells(
        spark, write_vectors(tmp_path, [*vectors, *[vectors[0]] * copies]), store
    )


def test_clustering_warns_when_not_converged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cell_operators, "MAX_PASSES", 1)
    with pytest.warns(UserWarning, match="not stable"):
        search.search_index_cells(
            spark,
            write_vectors(tmp_path, np.random.default_rng(1).normal(size=(500, 64))),
        )


def check_recall(spark, data_dir, k, **options):
    check_hits(search.chunk_search_approx(spark, data_dir, k=k, **options), data_dir)


def check_hits(hits_df, data_dir):
    chunks = read_searchable_vectors(data_dir)
    matrix = np.array(list(chunks.values()))
    question_rows = run_sql(duckdb_sql("searchable_questions"), data_dir)
    questions = {row["question_id"]: unit(row["embedding"]) for row in question_rows}
    hits_by_question, in_top_k = defaultdict(list), []
    for question_id, *hit in collect_tuples(hits_df):
        hits_by_question[question_id].append(hit)
    assert hits_by_question.keys() == questions.keys()
    for question_id, hits in hits_by_question.items():
        ranks, orgs, chunk_ids, scores = zip(*hits)
        top_k = min(5, len(chunks))
        assert (
            list(ranks) == list(range(1, top_k + 1))
            and len(set(zip(orgs, chunk_ids))) == top_k
        )
        assert scores == pytest.approx(
            [chunks[key] @ questions[question_id] for key in zip(orgs, chunk_ids)],
            abs=1e-9,
        )
        assert scores == pytest.approx(sorted(scores, reverse=True), abs=1e-9)
        in_top_k += [
            score >= np.sort(matrix @ questions[question_id])[-top_k] - 1e-9
            for score in scores
        ]
    assert np.mean(in_top_k) >= 0.93
