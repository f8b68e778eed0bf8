import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from civicstats.llm import jobs, sharding
from civicstats.llm.sharding import assign_shards, write_shards
from tests.llm.samples import documents, make_edge_case_rows, with_clashing_columns
from tests.support import executed_plan, read_rows, collect_tuples


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def shard_bytes(sharded_df):
    return [size for _, size in collect_tuples(sharded_df.groupBy("shard").sum("size"))]


@pytest.fixture
def skewed(spark):
    """Return documents of widely varying size, a third of which share the same text."""
    unique_text = F.repeat(F.col("id").cast("string"), F.col("id") % 97)
    text = F.when(F.col("id") % 3 == 0, F.lit("copy" * 50)).otherwise(unique_text)
    return spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))


def test_splits_hot_key_to_balance_shards(skewed):
    sharded_df = assign_shards(skewed, 8)
    sizes = shard_bytes(sharded_df)
    assert len(sizes) == 8 and max(sizes) < 1.03 * min(sizes)
    assert_contiguous_slots(collect_tuples(sharded_df, "shard", "slot"))
    assert "Python" not in executed_plan(
        sharded_df
    ) and "SinglePartition" not in executed_plan(sharded_df)


def test_splits_oversized_ranges_caused_by_undersampling(skewed, monkeypatch):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 1)
    sizes = shard_bytes(assign_shards(skewed, 40, ranges_per_shard=8))
    assert len(sizes) == 40 and max(sizes) < (1 + 2 / 8) * sum(sizes) / 40


def test_assignments_follow_sort_key_regardless_of_partitioning(skewed):
    sharded_dfs = (
        assign_shards(df, 5, -F.col("doc_id")) for df in (skewed, skewed.repartition(3))
    )
    assignments = [
        collect_tuples(sharded_df, "shard", "slot", "doc_id")
        for sharded_df in sharded_dfs
    ]
    assert assignments[0] == assignments[1] and [
        doc_id for _, _, doc_id in assignments[0]
    ] == list(range(29_999, -1, -1))


def test_shard_boundaries_match_exact_prefix_sum_within_tolerance(skewed):
    assignments = collect_tuples(
        assign_shards(skewed, 7, F.col("doc_id") % 11), "shard", "slot", "doc_id"
    )
    sorted_rows = sorted(
        (doc_id % 11, doc_id, len(text.encode()) + 1)
        for doc_id, text in collect_tuples(skewed)
    )
    assert [row[2] for row in assignments] == [row[1] for row in sorted_rows]
    sizes = [size for *_, size in sorted_rows]
    target_bytes = sum(sizes) / 7
    tolerance = 2 * target_bytes / sharding.RANGES_PER_SHARD + max(sizes)
    for (shard, *_), end_offset in zip(assignments, accumulate(sizes)):
        assert (
            shard * target_bytes - tolerance
            <= end_offset
            <= (shard + 1) * target_bytes + tolerance
        )


def test_null_and_empty_text_have_same_size_and_checksum(spark, tmp_path):
    documents(spark, [(1, None), (2, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_tuples(
        jobs.byte_balanced_shards(spark, str(tmp_path)), "size", "text_crc32"
    ) == [(1, 0), (1, 0)]


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_rows("é")
    docs_df = with_clashing_columns(documents(spark, rows))
    write_shards(assign_shards(docs_df, 16), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.columns) == sorted(docs_df.columns)
    assert set(collect_tuples(written_df, "range", "place")) == {("extra", "extra")}
    expected = Counter(
        (doc_id, text, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    assert Counter(collect_tuples(written_df, "doc_id", "text", "size")) == expected
    assert_contiguous_slots(collect_tuples(written_df, "shard", "slot"))


def test_accepts_empty_table_and_rejects_zero_shards(spark):
    assert collect_tuples(assign_shards(documents(spark, []), 4)) == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)


def test_sample_documents_produce_balanced_shards(spark, sample_dir):
    texts = sorted(
        (row["doc_id"], row["text"].encode())
        for row in read_rows(sample_dir, "documents")
    )
    sharded_df = jobs.byte_balanced_shards(spark, sample_dir)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert (
        collect_tuples(sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    sizes = shard_bytes(sharded_df)
    assert len(sizes) == 16 and max(sizes) < sum(sizes) / 16 + max(
        size for _, size, *_ in expected
    )
