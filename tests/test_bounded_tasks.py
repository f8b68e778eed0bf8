"""Tests that per-task memory and shuffle counts stay bounded as tables grow."""

import hashlib
import re
import tracemalloc
from datetime import datetime
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from civicstats.cli import jobs
from civicstats.functions import splitting
from civicstats.operators import (
    nearest,
    partitioning,
    postings,
    profiling,
    quantization,
    relationships,
)
from civicstats.plain_sql import duckdb_sql
from civicstats.plans import answers, drafting, live_catalog, quality, semantic, trends
from civicstats.session import tuned
from civicstats.sources import csv_files
from civicstats.sources.model import read_model
from civicstats.sources.scratch import OPEN_WRITERS, materialize
from civicstats.sources.spark_catalog import get_or_create_store_database
from civicstats.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    executed_plan,
    collect_dicts,
    run_sql,
    collect_tuples,
    write_table,
)


def final_plan(df):
    df.collect()
    return executed_plan(df).partition("== Initial Plan ==")[0]


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", final_plan(df)))


@pytest.fixture
def folder(tmp_path, monkeypatch):
    """Write two years of spending (20 items) and household data for one town, and set ROWS_PER_TASK to 100."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100, raising=False)
    entries = []
    for series, members in {"spending": {"member1": "item"}, "households": {}}.items():
        for slot, header in {
            "stat_year": "year",
            "stat_month": "month",
            **members,
            "value1": series,
        }.items():
            kind = "fact" if slot == "value1" else "dimension"
            names = {
                "entry_name": f"{series}.{header}",
                "source_name": header,
                "synonyms": [header],
            }
            entries.append(
                {"entry_kind": kind, "series": series, "slot": slot, **names}
            )
    write_table(tmp_path, "semantic_model", entries)
    series_keys = [
        {"series": "households"},
        *({"series": "spending", "member1": f"item {item}"} for item in range(20)),
    ]
    months = [
        {
            "stat_year": f"{year}",
            "stat_month": f"{year}-{month:02d}",
            "loaded_at": datetime(year, month, 28),
        }
        for year in (2019, 2020)
        for month in range(1, 13)
    ]
    rows = [
        {"org_code": "1", "value1": "2", **key, **month}
        for key in series_keys
        for month in months
    ]
    return write_table(tmp_path, "stat_rows", rows)


def test_co_locate_splits_only_skewed_groups_and_bounds_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    df = spark.range(3_000).selectExpr(
        "IF(id < 2000, NULL, id % 100) AS owner", "id % 500 AS unit"
    )
    partitioned_df = partitioning.co_locate(df, "owner", "unit")
    counts_df = partitioned_df.groupBy(
        "owner", "unit", *partitioning.task_key(partitioned_df)
    ).count()
    assert (
        count_shuffles(counts_df) == 1
        and max(partitioned_df.rdd.glom().map(len).collect()) < 300
    )
    assert collect_tuples(counts_df, "owner", "unit", "count") == collect_tuples(
        df.groupBy("owner", "unit").count()
    )
    assert partitioned_df.dropna().drop("unit").distinct().count() == 100
    assert partitioning.co_locate(df, "owner") is df


def test_question_fan_out_is_not_materialized(spark, folder, tmp_path, monkeypatch):
    saved_dfs = []
    monkeypatch.setattr(
        answers,
        "materialize",
        lambda *args: saved_dfs.append(materialize(*args)) or saved_dfs[-1],
    )
    question = {
        "org_code": "1",
        "question": "spending by item",
        "tool_label": "statistics",
    }
    write_table(
        tmp_path,
        "user_questions",
        [{"question_id": number, **question} for number in range(30)],
    )
    write_table(tmp_path, "chunk_changes", [])
    actual = collect_tuples(
        answers.answer_questions(spark, folder),
        "question_id",
        "period",
        "label",
        "amount",
    )
    assert actual == sorted(
        product(
            range(30), ("2019", "2020"), (f"item {item}" for item in range(20)), [24.0]
        )
    )
    assert max(df.count() for df in saved_dfs) == 30 * 2


def measure_peak_bytes(func):
    """Return the peak Python and NumPy memory usage of ``func`` in bytes, measured after a warm-up call."""
    func()
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_split_batch_peak_memory_is_close_to_output_size():
    text = "市電の乗客は増えた。" * 500
    texts = pa.array([None, *[text] * 200])
    bounds = list(splitting.find_chunk_bounds(text))
    expected = {
        "pieces": [text[start:end] for start, end in bounds],
        "starts": [start for start, _ in bounds],
    }
    assert splitting._split_batch(texts, 500, 50).to_pylist() == [
        {"pieces": [], "starts": []},
        *[expected] * 200,
    ]
    assert (
        measure_peak_bytes(lambda: splitting._split_batch(texts, 500, 50))
        < 1.5 * texts.nbytes
    )


def test_segment_posting_lists_load_without_copying():
    ids = np.arange(2_000)
    posting_list = {"ids": ids, "weights": ids / 2_000, "max_weight": 1.0}
    posting_lists = pa.Table.from_pylist(
        [{"bigram": f"{number:02d}", **posting_list} for number in range(100)]
    )
    assert (
        measure_peak_bytes(lambda: postings._load_posting_lists(posting_lists, ids))
        < 0.6 * posting_lists.nbytes
    )
    positions, weights, _ = postings._load_posting_lists(
        posting_lists, np.array([500, 1_000, 5_000])
    )["07"]
    assert (positions.tolist(), weights.tolist()) == ([0, 1], [0.25, 0.5])


def test_monthly_joins_are_profiled_without_shuffling_join_keys(spark, folder):
    inferred = relationships.infer_relationships(read_model(spark, folder))
    profile_df = relationships.profile_relationships(
        read_table(spark, folder, "stat_rows"), inferred
    )
    assert collect_tuples(
        profile_df, "left_records", "right_matched", "cardinality"
    ) == [(24, 480, "one_to_many")]
    assert count_shuffles(profile_df) == 2


def test_questions_are_sent_once_per_shard_and_sharding_preserves_hits(
    spark, monkeypatch
):
    points = np.random.default_rng(1).normal(size=(450, 64)).tolist()
    vectors = spark.createDataFrame(
        enumerate(points[50:]), "change_id long, embedding array<float>"
    )
    vectors = vectors.selectExpr("*", "string(change_id) AS chunk_id")
    questions = spark.createDataFrame(
        enumerate(points[:50]), "question_id long, embedding array<float>"
    )
    codebook = quantization.Codebook.of_table(quantization.train_codebook(vectors))
    codes = materialize(quantization.with_codes(vectors, codebook), "codes")
    sent_counts = []
    in_tiles = nearest.in_tiles
    monkeypatch.setattr(
        nearest,
        "in_tiles",
        lambda *args: sent_counts.append(args[0].count()) or in_tiles(*args),
    )

    def collect_hits():
        return collect_tuples(
            quantization.search_ivf_pq(
                questions, codes, codebook, vectors, ["chunk_id"], 3, 0.9
            )
        )

    single_shard_hits = collect_hits()
    assert sent_counts == [50] and len(single_shard_hits) == 150
    monkeypatch.setattr(quantization, "SHELF_CODES", 15)
    assert collect_hits() == single_shard_hits


def test_corrections_are_upserted_without_sorting_whole_files(spark, folder):
    merged_df = trends.series_corrections_upsert(spark, folder)
    assert collect_tuples(merged_df.groupBy("action").count()) == [
        ("inserted", 252),
        ("untouched", 252),
    ]
    assert (
        count_shuffles(merged_df) == 1
        and "Sort" not in final_plan(merged_df).partition("Exchange")[2]
    )


def test_related_facts_are_aggregated_and_joined_with_one_shuffle_per_side(
    spark, folder
):
    ratios_df = semantic.related_fact_ratios(spark, folder)
    assert collect_tuples(ratios_df, "stat_year", "periods", "ratio") == [
        ("2019", 12, 20.0),
        ("2020", 12, 20.0),
    ]
    assert count_shuffles(ratios_df) == 3


@pytest.mark.parametrize("encoding", ["cp932", "utf-8-sig", "utf-16", "utf-16-le"])
def test_decode_batch_peak_memory_is_close_to_one_decoded_file(monkeypatch, encoding):
    monkeypatch.setattr(csv_files, "DECODE_BYTES", 1_001)
    texts = ["年度,人数【人】\r\n" * lines for lines in (1, 2, 30_000, 3, 1)]
    batch = pa.record_batch(
        {"content": [*(text.encode(encoding) for text in texts), b"", None]}
    )
    encodings = ["utf-16"] if "16" in encoding else csv_files.ENCODINGS
    assert pa.Table.from_batches(csv_files._decode_batch(batch, encodings))[
        "file_text"
    ].to_pylist() == [*texts, "", None]
    assert measure_peak_bytes(
        lambda: sum(map(len, csv_files._decode_batch(batch, encodings)))
    ) < 1.3 * len(texts[2].encode())


def test_large_file_keys_are_repartitioned_before_aggregation(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100, raising=False)
    df = spark.range(1, 1_001).selectExpr(
        "id % 2 AS fetch_id", "id AS row_no", "array(string(id % 998)) AS cells"
    )
    keys_df = spark.range(2).selectExpr("id AS fetch_id", "array(0) AS key")
    duplicates_df = drafting._find_files_with_duplicate_keys(
        df.filter("row_no != 1"), keys_df
    )
    assert collect_tuples(duplicates_df) == [(0, 1)]
    assert "Aggregate" not in re.split(r"\bExchange ", final_plan(duplicates_df))[-1]


def test_integrity_check_does_not_shuffle_keys_per_reference(spark, folder, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    audit_df = quality.model_integrity(spark, folder)
    assert collect_tuples(audit_df, "series", "key_count", "broken_keys") == [
        ("households", 24, 0),
        *[("spending", 480, 0)] * 2,
    ]
    assert count_shuffles(audit_df) == 3


@pytest.fixture
def open_writers(spark, configure, monkeypatch):
    """Record each partitioned write's concurrent writer limit in a session that defaults to sort-based writes."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_save = DataFrameWriter.save
    configure({setting: "0"})

    def save_spy(self, *args, **options):
        if options.get("partitionBy"):
            writer_limits.append(int(spark.conf.get(setting)))
        original_save(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    yield writer_limits
    assert spark.conf.get(setting) == "0"


def test_typed_tables_are_written_without_sorting(spark, folder, open_writers):
    assert semantic.semantic_layer_build(spark, folder).count() == 504
    assert min(open_writers) >= 2


def test_database_tables_are_written_without_sorting(
    spark, folder, store, open_writers
):
    df = read_table(spark, folder, "stat_rows")
    database = get_or_create_store_database(store)
    saved_tables = live_catalog.save_series_tables(
        store, database, df, ["households", "spending"]
    )
    assert [spark.table(f"{database}.{table}").count() for table in saved_tables] == [
        24,
        480,
    ]
    assert min(open_writers) >= 2


TASK_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.shuffle.partitions",
)


@pytest.fixture
def digests(spark, tmp_path, configure, monkeypatch):
    """Yield a Parquet table with 4,000 distinct digests per core. Small tasks are set to 64 kB (under 2,000 rows)."""
    monkeypatch.setattr(partitioning, "SMALL_TASK_BYTES", 2**16, raising=False)
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    num_files = 8 * spark.sparkContext.defaultParallelism
    path = str(tmp_path / "digests")
    spark.range(500 * num_files, numPartitions=num_files).selectExpr(
        "md5(string(id)) AS digest"
    ).write.parquet(path)
    original_settings = list(map(spark.conf.get, TASK_SETTINGS))
    yield spark.read.parquet(path)
    assert list(map(spark.conf.get, TASK_SETTINGS)) == original_settings


def enforce_task_row_limit(df):
    """Return ``df`` with an assertion that fails any task processing more than 2,500 rows."""
    partition_offset = F.monotonically_increasing_id() % 2**33
    return df.filter(
        F.assert_true(partition_offset < 2_500, "too many rows in a task").isNull()
    )


def test_large_table_is_counted_and_profiled_in_small_tasks(
    spark, store, digests, monkeypatch
):
    count = profiling.count_cells
    top = profiling.top_values
    profile = profiling.profile_columns
    monkeypatch.setattr(
        profiling,
        "count_cells",
        lambda df, table: enforce_task_row_limit(
            count(enforce_task_row_limit(df), table)
        ),
    )
    monkeypatch.setattr(
        profiling,
        "top_values",
        lambda counts, *args: top(enforce_task_row_limit(counts), *args),
    )
    monkeypatch.setattr(
        profiling,
        "profile_columns",
        lambda counts, *args: profile(enforce_task_row_limit(counts), *args),
    )
    database = get_or_create_store_database(store)
    row_count = digests.count()
    digests.write.saveAsTable(f"{database}.digests", maxRecordsPerFile=500)
    outcomes_df = live_catalog.document_catalog(
        spark, database, use_data=True, store_dir=store.root
    )
    assert collect_tuples(outcomes_df, "status", "tbl_updated", "cols_updated") == [
        ("ok", 1, 1)
    ]
    min_digest = min(
        hashlib.md5(str(number).encode()).hexdigest() for number in range(row_count)
    )
    assert collect_tuples(store.read("evidence"), "ordinal_position", "evidence") == [
        (0, str(row_count)),
        (1, min_digest),
    ]
    comment = spark.catalog.listColumns(f"{database}.digests")[0].description
    assert f"{row_count}種類の値がある。例は「{min_digest}」" in comment


def test_large_upsert_reads_small_input_splits(
    spark, store, digests, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    deduplicate = trends._newest_rows
    monkeypatch.setattr(
        trends, "_newest_rows", lambda df: deduplicate(enforce_task_row_limit(df))
    )
    blank_columns = dict.fromkeys(
        [*trends.ROW_KEY, "value1", "value2", "value3"], F.lit("")
    )
    is_early = F.col("digest") < "8"
    loaded_at = (
        F.when(is_early, "2019-01-01").otherwise("2021-01-01").cast("timestamp_ntz")
    )
    input_df = digests.withColumns(
        {**blank_columns, "member1": F.col("digest"), "loaded_at": loaded_at}
    )
    input_df.drop("digest").write.option("maxRecordsPerFile", 500).parquet(
        str(tmp_path / "stat_rows.parquet")
    )
    merged_df = trends.series_corrections_upsert(
        spark, str(tmp_path), store_dir=store.root
    )
    expected_df = digests.select(
        "digest", F.when(is_early, "untouched").otherwise("inserted")
    )
    assert collect_tuples(merged_df, "member1", "action") == collect_tuples(expected_df)
    assert count_shuffles(merged_df) == 0


@pytest.mark.parametrize(("threshold", "folders"), [("-1", 1), ("10m", 3)])
def test_only_large_upserts_rewrite_table_and_both_strategies_match(
    spark, odd_dir, store, configure, crash_before, threshold, folders
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    trends.merge_rows(
        store,
        read_table(spark, odd_dir, "stat_rows").filter("loaded_at < '2020-01-01'"),
    )
    crash_before("current_rows")
    with pytest.raises(RuntimeError, match="stopped midway"):
        trends.series_corrections_upsert(spark, odd_dir, store_dir=store.root)
    for _ in range(2):
        merged_df = trends.series_corrections_upsert(
            spark, odd_dir, store_dir=store.root
        )
        assert_same_rows(
            collect_dicts(merged_df),
            run_sql(duckdb_sql("series_corrections_upsert"), odd_dir),
        )
    assert len(store.live_folders("current_rows")) == folders


def test_series_are_written_in_small_tasks_when_exceeding_writer_limit(
    spark, store, digests, monkeypatch
):
    replace = store.replace
    monkeypatch.setattr(
        store,
        "replace",
        lambda name, df, **options: replace(
            name, enforce_task_row_limit(df), **options
        ),
    )
    names = [f"s{number}" for number in range(OPEN_WRITERS + 1)]
    series = F.concat(F.lit("s"), F.crc32("digest") % len(names))
    blank_columns = dict.fromkeys(live_catalog.SERIES_COLUMNS, F.lit(""))
    input_df = digests.withColumns(
        {**blank_columns, "series": series, "value1": F.col("digest")}
    )
    assert sorted(
        live_catalog.save_series_tables(
            store, get_or_create_store_database(store), input_df, names
        )
    ) == sorted(names)
    assert collect_tuples(
        store.read("series_rows"), "table", "value1"
    ) == collect_tuples(input_df, "series", "digest")


def test_small_tasks_skips_small_inputs_and_preserves_stricter_settings(spark, digests):
    original_settings = list(map(spark.conf.get, TASK_SETTINGS))
    with partitioning.small_tasks(
        spark.createDataFrame([], "id long").union(spark.range(10))
    ):
        assert list(map(spark.conf.get, TASK_SETTINGS)) == original_settings
    split_key, advisory_key, partitions_key = TASK_SETTINGS
    with tuned(spark, split_key, "1k"), tuned(
        spark, partitions_key, "9999"
    ), partitioning.small_tasks(digests):
        assert list(map(spark.conf.get, (split_key, advisory_key, partitions_key))) == [
            "1024",
            "65536",
            "9999",
        ]


def test_postings_partitions_are_sized_by_text_length(spark, monkeypatch):
    monkeypatch.setattr(postings, "TASK_CHARACTERS", 6, raising=False)
    num_texts = 3 * spark.sparkContext.defaultParallelism
    texts_df = spark.range(num_texts).selectExpr(
        "string(id) AS org_code", "id AS text_id", "'aaaA b' AS chunk_text"
    )
    postings_df = postings.build_postings(texts_df, 1).lists
    assert (
        "Window" not in final_plan(postings_df)
        and postings_df.rdd.getNumPartitions() == num_texts
    )
    actual = collect_tuples(
        postings_df.selectExpr("bigram", "inline(entries)").drop("text_id").distinct()
    )
    assert actual == [("aa", 3, 3 / 10**0.5), ("ab", 1, 1 / 10**0.5)]


def test_monthly_changes_use_one_shuffle(spark, folder):
    changes_df = trends.series_period_change(spark, folder)
    assert collect_tuples(changes_df.groupBy("amount_change").count()) == [
        (None, 21),
        (0.0, 21 * 23),
    ]
    assert count_shuffles(changes_df) == 1


@pytest.mark.parametrize(
    "name",
    [
        "model_integrity",
        "model_relationships",
        "related_fact_ratios",
        "series_corrections_upsert",
        "series_period_change",
    ],
)
def test_co_locate_preserves_job_results(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(
        partitioning,
        "ROWS_PER_TASK",
        read_table(spark, odd_dir, "stat_rows").count() // 10,
    )
    assert_same_rows(
        collect_dicts(jobs()[name](spark, odd_dir)), run_sql(duckdb_sql(name), odd_dir)
    )
