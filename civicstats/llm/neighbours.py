"""Approximate maximum inner product search using an inverted file (IVF) index and an adaptive dimension scan.

The index is a table of blocks, each holding part of one inverted list. Blocks from a few lists are grouped into a
shard (the ``shelf`` column). Search runs in two passes, each sending a query once to every shard where it probes a
list. The first pass scans the nearest lists to establish a score threshold. The second scans the other probed lists
and uses that threshold to prune most candidates after a few dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstats.llm.dimension_scan import (
    COLUMN_BLOCK_WIDTH,
    VectorBlock,
    Hits,
    top_k_hits,
    compute_critical_ratios,
    build_rotated_block,
    scan,
)
from civicstats.llm.workers import batch_udf
from civicstats.sources.scratch import materialize, get_shared_folder

SAMPLE_SIZE = 50_000
MIN_SAMPLES_PER_LIST = 16
CLUSTERING_ITERATIONS = 10
BLOCK_ROWS = 2048
# A task holds one shard in memory: about LISTS_PER_SHELF list segments of at most PIECE_ROWS vectors each.
LISTS_PER_SHELF, PIECE_ROWS = 8, 4 * BLOCK_ROWS
QUERY_BATCH_SIZE = 512
CALIBRATION_QUERIES = 500
TARGET_RECALL = 0.97
SIGNIFICANCE = 0.005
INITIAL_PROBE_FRACTION = 1 / 8
# A task merges its buffered hits whenever their count exceeds this threshold.
HIT_MERGE_THRESHOLD = 2**19

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SCHEMA = "shelf long, list_ids array<long>, query_ids binary, queries binary, floors binary, probed binary"


class VectorIndex(NamedTuple):
    """An IVF index: the stored blocks, the rotation matrix, and each inverted list's centroid and vector count."""

    blocks: DataFrame
    rotation: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    max_k: int


def find_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, exact: bool = False
) -> DataFrame:
    """Build one index per embedding dimension and search it with the queries of that dimension.

    See :func:`build_index` and :func:`search_index`. Returns no rows if either input is empty.
    """
    # The collect is small: the number of distinct dimensions is bounded by the length of the longest vector.
    dims = [
        row[0]
        for row in _filter_valid_vectors(queries)
        .select(F.size("vector"))
        .distinct()
        .collect()
    ] or [1]
    dim_filters = [F.size("embedding") == dim for dim in sorted(dims)]
    results = (
        search_index(
            build_index(vectors.filter(cond), k), queries.filter(cond), k, exact=exact
        )
        for cond in dim_filters
    )
    return reduce(DataFrame.union, results)


def build_index(
    vectors: DataFrame,
    max_k: int,
    sample_size: int = SAMPLE_SIZE,
    lists: int | None = None,
) -> VectorIndex:
    """Build an index over ``vec_id`` and ``embedding`` that supports searches for up to ``max_k`` neighbours.

    ``lists`` is the number of inverted lists and defaults to the square root of the row count. Centroids are trained
    on at most ``sample_size`` vectors. Each needs ``MIN_SAMPLES_PER_LIST`` samples, so the sample caps the list count.
    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite component. Mixed
    dimensions raise an error. Duplicate rows count once, other columns are ignored, and empty input produces an empty
    index. Large lists are split into blocks. Each block keeps only the ``max_k + 1`` smallest ids among identical
    vectors, since tie-breaking excludes the rest from every result.
    """
    valid_df = _filter_valid_vectors(vectors)
    dim = F.size("vector")
    row_count, min_dim, dimensions = valid_df.agg(
        F.count("*"), F.min(dim), F.coalesce(F.max(dim), F.lit(1))
    ).first()
    if row_count and min_dim != dimensions:
        raise ValueError(
            f"An index takes vectors of one length, but these have from {min_dim} to {dimensions}."
        )
    rng = np.random.default_rng(0)
    rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    centroids = _train_centroids(
        _sample_vectors(valid_df, row_count, sample_size, dimensions)[1],
        lists or math.isqrt(row_count),
        rng,
    )
    broadcast = vectors.sparkSession.sparkContext.broadcast((centroids, rotation))

    assign_list = batch_udf(
        lambda batch: _find_nearest_centroids(
            _to_matrix(batch, dimensions), broadcast.value[0]
        ),
        "int",
    )
    assigned_df = valid_df.withColumn("list_id", assign_list("vector"))
    list_counts = dict(assigned_df.groupBy("list_id").count().collect())
    sizes = np.array([list_counts.get(list_id, 0) for list_id in range(len(centroids))])
    list_shards = assign_list_shards(sizes)
    block_counts = np.maximum(
        [len(shards) for shards in list_shards], -(-sizes // BLOCK_ROWS)
    )

    def build_block(group: pa.Table) -> pa.Table:
        ids, matrix = _limit_duplicate_vectors(
            group["id"].to_numpy(), _to_matrix(group["vector"], dimensions), max_k + 1
        )
        list_id = group["list_id"][0].as_py()
        block_id = group["part"][0].as_py()
        fields = {
            name: [value.tobytes()]
            for name, value in build_rotated_block(ids, matrix, broadcast.value[1])
            ._asdict()
            .items()
        }
        return pa.table(
            {
                "list_id": [list_id],
                "shelf": [list_shards[list_id].take(block_id, mode="wrap")],
                **fields,
            }
        )

    block_id = F.pmod(F.xxhash64("id"), F.get(F.lit(block_counts), F.col("list_id")))
    groups = assigned_df.withColumn("part", block_id).groupBy("list_id", "part")
    blocks = groups.applyInArrow(
        build_block,
        "list_id long, shelf long, ids binary, vectors binary, columns binary",
    )
    return VectorIndex(_persist_blocks(blocks), rotation, centroids, sizes, max_k)


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    target_recall: float = TARGET_RECALL,
    significance: float = SIGNIFICANCE,
    calibration_queries: int = CALIBRATION_QUERIES,
    exact: bool = False,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries are validated like indexed rows and deduplicated by id, keeping the greatest vector. The score is the exact
    inner product, and ties go to the smaller id. ``skip_own`` excludes a query's own id from its results. The probe
    count is calibrated to reach ``target_recall`` against a brute-force search of ``calibration_queries`` sampled
    queries. ``significance`` is the probability that a single test prunes a candidate at the score threshold.
    An ``exact`` search probes every list and prunes only candidates that a partial distance provably rules out.
    """
    if not 1 <= k <= index.max_k:
        raise ValueError(f"k must be from 1 to {index.max_k} for this index.")
    query_df = _filter_valid_vectors(queries).filter(F.lit(bool(index.sizes.any())))
    query_df = materialize(
        query_df.groupBy("id").agg(F.max("vector").alias("vector")), "queries"
    )
    if not query_df.filter(F.size("vector") != len(index.rotation)).isEmpty():
        raise ValueError(
            f"The queries of this index must have {len(index.rotation)} numbers."
        )
    critical_ratios = [
        1.0 if exact else ratio
        for ratio in compute_critical_ratios(len(index.rotation), significance)
    ]
    nprobe = len(index.sizes)
    nprobe = (
        nprobe
        if exact
        else _calibrate_probe_count(
            index, query_df, k, skip_own, target_recall, calibration_queries
        )
    )

    def run_pass(df: DataFrame, is_first_pass: bool) -> DataFrame:
        return _scan_inverted_lists(
            index,
            _batch_queries(index, df, nprobe, k, is_first_pass),
            critical_ratios,
            k,
            skip_own,
        )

    first_pass_hits = materialize(
        _rank_hits(run_pass(query_df.withColumn("floor", F.lit(-math.inf)), True), k),
        "near",
    )
    thresholds = first_pass_hits.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    second_pass_hits = run_pass(
        query_df.join(thresholds, "id", "left").fillna({"floor": -math.inf}), False
    )
    return _rank_hits(first_pass_hits.drop("rank").unionByName(second_pass_hits), k)


def assign_list_shards(sizes: np.ndarray) -> list[np.ndarray]:
    """Return each list's shard ids. Large lists span several shards, in segments of at most twice the mean size."""
    segment_counts = (
        np.maximum(sizes * len(sizes) // max(2 * sizes.sum(), 1), sizes // PIECE_ROWS)
        + 1
    )
    num_shards = math.ceil(segment_counts.sum() / LISTS_PER_SHELF)
    return [
        np.arange(end - count, end) % num_shards
        for count, end in zip(segment_counts, np.cumsum(segment_counts))
    ]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr(
        "bigint(vec_id) AS id", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _persist_blocks(blocks: DataFrame) -> DataFrame:
    """Checkpoint blocks in row format, since a Parquet reader would load thousands of these large rows at once."""
    sc = blocks.sparkSession.sparkContext
    checkpoint_dir = get_shared_folder(blocks.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return blocks.checkpoint()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimensions)


def _sample_vectors(
    df: DataFrame, row_count: int, sample_size: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample at most ``sample_size`` rows by id hash and return their ids and vectors, deduplicated by vector."""
    sampled_df = df.filter(
        F.pmod(F.xxhash64("id", F.lit(sample_size)), F.lit(max(row_count, 1)))
        < sample_size
    )
    table = sampled_df.orderBy(F.xxhash64("id", "vector")).limit(sample_size).toArrow()
    vectors, first_indices = np.unique(
        _to_matrix(table["vector"], dimensions), axis=0, return_index=True
    )
    return table["id"].to_numpy()[first_indices], vectors


def _train_centroids(
    sample: np.ndarray, lists: int, rng: np.random.Generator
) -> np.ndarray:
    """Train unit-length centroids with spherical k-means."""
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centroids = rng.permutation(unit_vectors)[
        : max(min(lists, len(sample) // MIN_SAMPLES_PER_LIST), 1)
    ]
    for _ in range(CLUSTERING_ITERATIONS if len(sample) else 0):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(unit_vectors, centroids), unit_vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids.copy()


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.split(vectors, range(BLOCK_ROWS, len(vectors), BLOCK_ROWS))
    return np.concatenate([np.argmax(chunk @ centroids.T, axis=1) for chunk in chunks])


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    unique_vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
    inverse, ids = np.unique(np.column_stack([inverse.ravel(), ids]), axis=0).T
    keep_mask = np.arange(len(ids)) - np.searchsorted(inverse, inverse) < max_copies
    return ids[keep_mask], unique_vectors[inverse[keep_mask]]


def _deserialize_vectors(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(
        len(ids) // 8, -1
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _calibrate_probe_count(
    index: VectorIndex,
    query_df: DataFrame,
    k: int,
    skip_own: bool,
    target_recall: float,
    sample_size: int,
) -> int:
    """Estimate how many lists to probe to reach ``target_recall``, using a brute-force search of sampled queries."""
    ids, sample = _sample_vectors(
        query_df, query_df.count(), sample_size, len(index.rotation)
    )
    depths = (
        np.argsort(np.argsort(-sample @ index.centres.T, axis=1, kind="stable"), axis=1)
        + 1
    )
    broadcast = query_df.sparkSession.sparkContext.broadcast((ids, sample, depths))

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_ids, queries, list_depths = broadcast.value
        scores = np.empty((len(queries), 0))
        depth = np.empty((len(queries), 0), np.int64)
        for row in _iter_rows(batches):
            vec_ids, vectors = _deserialize_vectors(row["ids"], row["vectors"])
            products = np.where(
                skip_own & np.equal.outer(query_ids, vec_ids),
                -np.inf,
                queries @ vectors.T,
            )
            scores = np.hstack([scores, products])
            depth = np.hstack(
                [
                    depth,
                    np.repeat(list_depths[:, [row["list_id"]]], len(vec_ids), axis=1),
                ]
            )
            top_k = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
            scores = np.take_along_axis(scores, top_k, 1)
            depth = np.take_along_axis(depth, top_k, 1)
        hit_idx = np.nonzero(scores > -np.inf)
        yield pa.record_batch(
            {
                "query_id": query_ids[hit_idx[0]],
                "score": scores[hit_idx],
                "depth": depth[hit_idx],
            }
        )

    hits = index.blocks.drop("columns").mapInArrow(
        search_brute_force, "query_id long, score double, depth long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "depth")
    )
    ground_truth = hits.withColumn("rank", rank).filter(F.col("rank") <= k)
    return math.ceil(
        ground_truth.agg(F.percentile("depth", target_recall)).first()[0] or 1
    )


def _batch_queries(
    index: VectorIndex, query_df: DataFrame, nprobe: int, k: int, is_first_pass: bool
) -> DataFrame:
    """Return one row per shard and query batch, with the ``list_ids`` to scan and a query-by-list ``probed`` mask."""
    lists_by_shard: dict[int, set[int]] = {}
    for list_id, shards in enumerate(assign_list_shards(index.sizes)):
        for shard in shards.tolist():
            lists_by_shard.setdefault(shard, set()).add(list_id)
    broadcast = query_df.sparkSession.sparkContext.broadcast(
        (index.centres, index.sizes, lists_by_shard)
    )

    def route_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        centroids, sizes, shard_map = broadcast.value
        vectors = _to_matrix(batch["vector"], centroids.shape[1])
        fields = {
            "query_ids": batch["id"].to_numpy(),
            "queries": vectors,
            "floors": batch["floor"].to_numpy(),
        }
        lists = np.argsort(-vectors @ centroids.T, axis=1, kind="stable")
        depth = np.arange(len(centroids))
        # Extend the first pass until it covers at least k candidates besides the query itself.
        is_near = (depth < nprobe * INITIAL_PROBE_FRACTION) | (
            np.cumsum(sizes[lists], axis=1) - sizes[lists] <= k
        )
        probe_mask = np.zeros(lists.shape, bool)
        np.put_along_axis(
            probe_mask,
            lists,
            is_near if is_first_pass else ~is_near & (depth < nprobe),
            axis=1,
        )
        probed_lists = set(np.flatnonzero(probe_mask.any(axis=0)).tolist())
        for shard, shard_lists in shard_map.items():
            if list_ids := sorted(shard_lists & probed_lists):
                shard_mask = probe_mask[:, list_ids]
                query_mask = shard_mask.any(axis=1)
                payload = {
                    name: [values[query_mask].tobytes()]
                    for name, values in {**fields, "probed": shard_mask}.items()
                }
                yield {"shelf": [shard], "list_ids": [list_ids], **payload}

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_BATCH_SIZE):
                yield from map(
                    pa.record_batch, route_batch(batch.slice(start, QUERY_BATCH_SIZE))
                )

    return query_df.mapInArrow(route_partition, _QUERY_BATCH_SCHEMA)


def _scan_inverted_lists(
    index: VectorIndex,
    query_batches: DataFrame,
    critical_ratios: list[float],
    k: int,
    skip_own: bool,
) -> DataFrame:
    rotation = query_batches.sparkSession.sparkContext.broadcast(index.rotation)

    def scan_shard(rows: Iterable[dict]) -> Iterator[Hits]:
        """Buffer the shard's index blocks, which sort first, then scan them for each streamed query batch."""
        blocks: dict[int, list[VectorBlock]] = {}
        for row in rows:
            if row["list_id"] is not None:
                ids, vectors = _deserialize_vectors(row["ids"], row["vectors"])
                columns = np.frombuffer(row["columns"]).reshape(
                    len(critical_ratios), len(ids), COLUMN_BLOCK_WIDTH
                )
                blocks.setdefault(row["list_id"], []).append(
                    VectorBlock(ids, vectors, columns)
                )
                continue
            batch = build_rotated_block(
                *_deserialize_vectors(row["query_ids"], row["queries"]), rotation.value
            )
            thresholds, probe_mask = np.frombuffer(row["floors"]), np.frombuffer(
                row["probed"], bool
            ).reshape(len(batch.ids), -1)
            for list_id, mask in zip(row["list_ids"], probe_mask.T):
                queries = VectorBlock(
                    batch.ids[mask], batch.vectors[mask], batch.columns[:, mask]
                )
                yield from (
                    scan(queries, thresholds[mask], block, critical_ratios, k, skip_own)
                    for block in blocks.get(list_id, ())
                )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hit_buffer: list[Hits] = []
        buffer_size = 0
        for _, rows in groupby(_iter_rows(batches), lambda row: row["shelf"]):
            for hits in scan_shard(rows):
                hit_buffer.append(hits)
                buffer_size += len(hits.score) + 1
                if buffer_size > HIT_MERGE_THRESHOLD:
                    yield pa.record_batch(top_k_hits(hit_buffer, k)._asdict())
                    hit_buffer, buffer_size = [], 0
        if hit_buffer:
            yield pa.record_batch(top_k_hits(hit_buffer, k)._asdict())

    # Use a union: a join would send Python a copy of both sides for every pair of block and query batch.
    sharded_df = index.blocks.unionByName(
        query_batches, allowMissingColumns=True
    ).repartition("shelf")
    return sharded_df.sortWithinPartitions("shelf", F.isnull("list_id")).mapInArrow(
        scan_partition, _HITS_SCHEMA
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    unique_hits = (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return unique_hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
