from functools import partial

import pytest
from pyspark.sql import functions as F

from civicstats.llm import jobs, merkle
from civicstats.sources.scratch import materialize
from tests.llm import plain_merkle
from tests.llm.samples import make_edge_case_rows, with_clashing_columns
from tests.support import executed_plan, read_rows, collect_tuples

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
PROOF_COLUMNS = ("doc_id", "leaf", "subroot", "root", "proof")


def make_corpus(source_counts):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return [
        (1_000 - 7 * i, source, "en", i, f"Text {i}")
        for i, source in enumerate(sources)
    ]


def collect_proofs(manifest):
    return collect_tuples(
        merkle.with_proofs(manifest, manifest.entries).withColumn(
            "root", F.lit(manifest.root)
        ),
        *PROOF_COLUMNS,
    )


def record_logs(written, rows, label):
    materialized_df = materialize(rows, label)
    if label == "log":
        written.append(materialized_df)
    return materialized_df


def postorder(subtrees, fan_out):
    """Return a tree's digests in postorder, given the postorder traversal of each subtree."""
    if len(subtrees) == 1:
        return subtrees[0]
    sibling_groups = (
        subtrees[start : start + fan_out] for start in range(0, len(subtrees), fan_out)
    )
    return postorder(
        [
            [
                *sum(siblings, []),
                plain_merkle.digest(*(subtree[-1] for subtree in siblings)),
            ]
            for siblings in sibling_groups
        ],
        fan_out,
    )


def test_sample_proofs_match_reference_and_saved_manifest_verifies_corpus(
    spark, sample_dir, tmp_path
):
    rows = [
        tuple(row[name] for name in merkle.FIELDS)
        for row in read_rows(sample_dir, "documents")
    ]
    proofs_df = jobs.manifest_proofs(
        spark, sample_dir, store_dir=str(tmp_path / "manifest")
    )
    expected = sorted(plain_merkle.reference_proofs(rows))
    assert collect_tuples(proofs_df) == expected and "NestedLoop" not in executed_plan(
        proofs_df
    )

    unchanged, edited, moved = sorted(rows)[:3]
    rows_to_verify = [
        unchanged,
        unchanged,
        (*edited[:4], edited[4] + " "),
        (moved[0], "elsewhere", *moved[2:]),
        (-1, *unchanged[1:]),
    ]
    verification_df = merkle.verify_corpus(
        merkle.read_manifest(spark, f"{tmp_path}/manifest"),
        spark.createDataFrame(rows_to_verify, SCHEMA),
    )
    recomputed_roots = [
        plain_merkle.fold(plain_merkle.leaf(row), proof_row[4])
        for row, proof_row in zip(rows_to_verify[1:4], expected)
    ]
    assert collect_tuples(verification_df, "doc_id", "folded_root", "verified") == [
        (-1, None, False),
        *[(unchanged[0], expected[0][3], True)] * 2,
        (edited[0], recomputed_roots[1], False),
        (moved[0], recomputed_roots[2], False),
    ]


def test_multi_level_build_writes_contiguous_postorder_log(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(merkle, "BUILDER_NODES", 9)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source_counts = {None: 1, "": 2, "a": 9, "b": 10, "hot": 100, "～": 27, "😀": 28}
    rows = make_corpus(source_counts)
    manifest = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA), fan_out=3)
    assert collect_proofs(manifest) == sorted(plain_merkle.reference_proofs(rows, 3))
    log = collect_tuples(manifest.log, "tree", "position", "digest")
    for tree_id, source in enumerate(source_counts):
        leaves = [
            [plain_merkle.leaf(row)]
            for row in sorted(row for row in rows if row[1] == source)
        ]
        assert [row[1:] for row in log if row[0] == tree_id] == list(
            enumerate(postorder(leaves, 3))
        )


def test_extend_manifest_matches_full_build_and_rebuilds_only_affected_subtrees(
    spark, monkeypatch
):
    monkeypatch.setattr(merkle, "BUILDER_NODES", 9)
    existing_rows = make_corpus(
        {
            None: 1,
            "full": 81,
            "hot": 100,
            "inside": 30,
            "nine": 9,
            "quiet": 10,
            "start": 4,
        }
    )
    new_ids_by_source = {
        "": [5],
        "full": [2_000],
        "hot": range(3_000, 3_150),
        "nine": [4_000],
        "start": [None],
        None: [5_000],
    }
    new_rows = [
        (doc_id, source, "en", 0, "New")
        for source, doc_ids in new_ids_by_source.items()
        for doc_id in doc_ids
    ] + [existing_rows[190]]
    before = merkle.build_manifest(
        spark.createDataFrame(existing_rows, SCHEMA), fan_out=3
    )
    written_logs = []
    monkeypatch.setattr(merkle, "materialize", partial(record_logs, written_logs))
    after = merkle.extend_manifest(before, spark.createDataFrame(new_rows, SCHEMA))

    assert sorted(map(repr, collect_proofs(after))) == sorted(
        map(repr, plain_merkle.reference_proofs(existing_rows + new_rows, 3))
    )
    log = collect_tuples(after.log, "tree", "position", "digest")
    entries = collect_tuples(after.entries, "tree", "index", "leaf")
    for tree_id in range(after.sources):
        leaves = [
            [leaf] for entry_tree_id, _, leaf in entries if entry_tree_id == tree_id
        ]
        assert [row[1:] for row in log if row[0] == tree_id] == list(
            enumerate(postorder(leaves, 3))
        )
    rebuilt_counts_df = (
        written_logs[0]
        .filter("level = 0")
        .join(after.trees, "tree")
        .groupBy("source")
        .count()
    )
    assert dict(collect_tuples(rebuilt_counts_df)) == {
        None: 2,
        "": 1,
        "full": 1,
        "hot": 151,
        "inside": 13,
        "nine": 1,
        "start": 5,
    }
    assert set(collect_tuples(merkle.compare_manifests(before, after))) == {
        (row[1], row[0], "added") for row in new_rows
    }


def test_extend_handles_empty_inputs_and_compare_reports_changes(spark):
    rows = make_corpus({None: 3, "same": 2})
    empty_df = spark.createDataFrame([], SCHEMA)
    before = merkle.extend_manifest(
        merkle.build_manifest(empty_df), spark.createDataFrame(rows, SCHEMA)
    )
    assert (
        before.root
        == merkle.extend_manifest(before, empty_df).root
        == plain_merkle.reference_proofs(rows)[0][3]
    )
    after = merkle.build_manifest(
        spark.createDataFrame([(*rows[1][:4], "Edited"), *rows[2:], rows[2]], SCHEMA)
    )
    expected = [(None, 986, "added"), (None, 993, "edited"), (None, 1_000, "removed")]
    assert collect_tuples(merkle.compare_manifests(before, after)) == expected
    assert collect_tuples(merkle.compare_manifests(after, after)) == []


def test_handles_nulls_duplicates_long_texts_and_extra_columns(spark):
    rows = [
        (doc_id, "s", None, None, text) for doc_id, text in make_edge_case_rows("Ünï")
    ] + [(4, "s", "", 0, "-"), (None,) * 5]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).withColumns(
        {"leaf": F.lit(1), "tree": F.lit(2)}
    )
    manifest = merkle.build_manifest(docs_df)
    assert sorted(map(repr, collect_proofs(manifest))) == sorted(
        map(repr, plain_merkle.reference_proofs(rows))
    )
    assert collect_tuples(merkle.verify_corpus(manifest, docs_df), "verified") == [
        (True,)
    ] * len(rows)


@pytest.mark.parametrize("count", [0, 1])
def test_root_is_leaf_for_single_row_and_none_for_empty_table(spark, count):
    rows = make_corpus({"s": count})
    docs_df = spark.createDataFrame(rows, SCHEMA)
    leaves = list(map(plain_merkle.leaf, rows))
    manifest = merkle.build_manifest(docs_df)
    assert [manifest.root] == (leaves or [None])
    assert collect_tuples(merkle.verify_corpus(manifest, docs_df)) == [
        (1_000, leaf, leaf, leaf, [], leaf, True) for leaf in leaves
    ]
