import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from civicstats.sources.scratch import materialize
from tests.llm.samples import (
    documents,
    generate_prose,
    round_trip_digests,
    with_clashing_columns,
)
from tests.support import read_rows, collect_tuples


def test_each_stage_handles_edge_case_rows(spark, sample_dir):
    benchmark_text = read_rows(sample_dir, "benchmark")[0]["text"]
    text = generate_prose(1, 3000)
    long_text = generate_prose(2, 60_000)
    # The insult and the password are synthetic test data.
    toxic_text = "you idiot, you stupid worthless clown, moron and loser"
    secret_text = "my password = kato1234 here"
    rows = [
        (None, long_text),
        (3, text),
        *enumerate(
            [None, "", text, f"{text} ka", toxic_text, benchmark_text, secret_text], 1
        ),
    ]
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected_ids_by_stage = [
        [None, 1, 2, 3, 3, 4, 6, 7],
        [None, 1, 3, 6, 7],
        [None, 1, 3, 7],
        [None, 1, 3, 7],
    ]
    result_df = docs_df
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        result_df = materialize(stage(spark, result_df, sample_dir), name)
        assert (
            result_df.dtypes == docs_df.dtypes
            and [doc_id for (doc_id,) in collect_tuples(result_df, "doc_id")]
            == expected_ids
        )

    expected_rows = [
        (None, long_text),
        (1, None),
        (3, text),
        (7, "my password = [SECRET] here"),
    ]
    assert collect_tuples(result_df, "doc_id", "text", "n_chars") == [
        (doc_id, doc_text, doc_text and len(doc_text))
        for doc_id, doc_text in expected_rows
    ]
    encoded_df = corpus_pipeline.encode_tokens(spark, result_df, sample_dir)
    assert collect_tuples(encoded_df.drop("token_ids")) == round_trip_digests(
        expected_rows
    )


@pytest.mark.parametrize("count", [0, 3])
def test_keeps_all_rows_when_labels_and_benchmark_are_empty(spark, tmp_path, count):
    rows = [(seed, generate_prose(seed, 50)) for seed in range(count)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for name, schema in {
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert collect_tuples(
        corpus_pipeline.run(spark, str(tmp_path)).drop("token_ids")
    ) == round_trip_digests(rows)
