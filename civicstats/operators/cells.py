"""Cluster embeddings into cells with k-means, and search only the cells near each query.

Every step runs over all vectors in Spark tasks. Only a few rows per cell are collected to the driver.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstats.functions.clustering import group_sums, nearest
from civicstats.functions.scoring import (
    ANGLE_TOLERANCE,
    SCORE_DECIMALS,
    SCORE_SCALE,
    cosine_scorer,
    split_into_batches,
)
from civicstats.functions.vectors import as_normalized_matrix
from civicstats.operators.joins import lookup
from civicstats.operators.nearest import MAX_BLOCK_ROWS, best_matches, build_tile_grid
from civicstats.operators.ranking import top_n_per_group
from civicstats.sources.scratch import materialize

MAX_PASSES = 100
CONVERGENCE_THRESHOLD = 0.99
# Cells used only to route queries can have a looser convergence threshold.
SEARCH_CONVERGENCE_THRESHOLD = 0.85
# Centroids are broadcast, so larger cell counts are rejected. Reaching this limit takes a trillion chunks.
MAX_BROADCAST_CELLS = 2**20
BISECTION_STEPS = 16
# Maximum number of index cell anchors to broadcast. Above this, they are accessed only through joins.
BROADCAST_ANCHORS = 2**16
MIN_SHELVES, MAX_SHELVES = 32, 2**12


class Cells(NamedTuple):
    """Fitted k-means cells. Vectors are assigned to the nearest anchor, and ``centres`` holds each cell's centroid."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray


def fit_cells(
    vectors: DataFrame,
    k: int,
    convergence_threshold: float = CONVERGENCE_THRESHOLD,
    seeds: np.ndarray | None = None,
) -> Cells | None:
    """Run Lloyd's algorithm on the L2-normalized ``embedding`` column. Return ``None`` for empty input.

    Initializes from ``seeds`` if given, otherwise from ``k`` input vectors. Stops once moving the anchors to the
    centroids would leave a ``convergence_threshold`` fraction of assignments unchanged, and warns if it has not
    converged after ``MAX_PASSES`` iterations.
    """
    if k > MAX_BROADCAST_CELLS:
        raise ValueError(
            f"At most {MAX_BROADCAST_CELLS} cells can be broadcast; pass a smaller k."
        )
    seeds = (
        _take_distinct_vectors(vectors, F.xxhash64("embedding"), k)
        if seeds is None
        else seeds
    )
    if seeds is None:
        return None
    cells, _ = _run_lloyd_iteration(vectors, seeds)
    for _ in range(MAX_PASSES):
        updated_cells, num_reassigned = _run_lloyd_iteration(
            vectors, _update_anchors(vectors, cells), cells.anchors
        )
        if num_reassigned <= (
            1 - convergence_threshold
        ) * cells.sizes.sum() and np.array_equal(
            updated_cells.sizes > 0, cells.sizes > 0
        ):
            return cells
        cells = updated_cells
    warnings.warn(
        f"The cells are not stable after {MAX_PASSES} passes: {num_reassigned} vectors still move.",
        stacklevel=2,
    )
    return cells


def with_cell(vectors: DataFrame, cells: Cells) -> DataFrame:
    """Add each vector's ``cell`` and its ``distance`` from that cell's centroid."""
    broadcast = vectors.sparkSession.sparkContext.broadcast(
        (cells.anchors, cells.centres)
    )

    @F.arrow_udf("cell int, distance double")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        anchors, centroids = broadcast.value
        points = as_normalized_matrix(embeddings)
        cell_ids = nearest(points, anchors)
        return pa.StructArray.from_arrays(
            [cell_ids, np.linalg.norm(points - centroids[cell_ids], axis=1)],
            ["cell", "distance"],
        )

    return vectors.withColumn("placed", assign_cell("embedding")).select(
        *vectors.columns, "placed.*"
    )


def search_ivf(
    questions: DataFrame,
    chunks: DataFrame,
    hit: Sequence[str],
    limit: int,
    recall: float,
    k: int | None = None,
    initial_centroids: np.ndarray | None = None,
) -> DataFrame:
    """Find each query's ``limit`` approximate nearest chunks by ``embedding``, using an inverted file (IVF) index.

    Chunks are clustered into ``k`` cells, by default the square root of the chunk count (Jégou et al., TPAMI 2011).
    Each query probes enough cells to reach the target ``recall`` in expectation.
    Pass ``initial_centroids`` from an earlier fit to warm-start k-means and save iterations.
    """
    # A query needs at most ``limit`` chunks with the same vector; further duplicates would only inflate a cell.
    hashed_chunks = chunks.select(
        *hit, "embedding", F.xxhash64("embedding").alias("hash")
    )
    chunks = materialize(
        top_n_per_group(hashed_chunks, ["hash", "embedding"], hit, limit).drop("hash"),
        "vectors",
    )
    if not (num_chunks := chunks.count()):
        questions = questions.withColumn("cell", F.lit(0))
        chunks = chunks.withColumn("cell", F.lit(0))
    else:
        cells = fit_cells(
            chunks,
            k or math.isqrt(num_chunks),
            SEARCH_CONVERGENCE_THRESHOLD,
            initial_centroids,
        )
        chunks = materialize(with_cell(chunks, cells).drop("distance"), "cells")
        probes = cells_to_probe(chunks.sparkSession, cells, limit, recall)
        questions = materialize(
            questions.select("question_id", "embedding", probes.alias("cell")), "visits"
        )
        questions = questions.withColumn("cell", F.explode("cell"))
    features = F.col("embedding").alias("features")
    queries = questions.select(
        "cell", "question_id", F.lit(limit).alias("max_results"), features
    )
    grid = build_tile_grid(questions.select("cell"), chunks.select("cell"))
    hits = best_matches(
        queries, chunks.select("cell", *hit, features), grid, hit, cosine_scorer
    )
    return hits.withColumn("score", F.round("score", SCORE_DECIMALS))


def pruned_matches(
    questions: DataFrame,
    chunks: DataFrame,
    grid: DataFrame,
    hit: Sequence[str],
    cells: DataFrame,
) -> DataFrame:
    """Return the same results as cosine ``best_matches``, tiling the large groups in ``grid`` by their stored cells.

    Chunks already have a ``cell`` and a ``distance`` from its ``anchor`` in ``cells``, so none is reassigned or
    rewritten. Neighbouring cells are grouped into shards (the ``shelf`` column). Each query first searches its primary
    shard, the one with its nearest anchor. Its lowest-ranked hit there bounds the search radius, and it then probes
    only the shards that have a cell within that radius.
    """
    group_keys = grid.drop("question_blocks", "chunk_blocks").columns
    sharding = (
        None
        if grid.isEmpty()
        else _shard_cells(chunks.join(grid, group_keys, "left_semi"), cells)
    )
    if sharding is None:
        return best_matches(
            questions, chunks.drop("cell", "distance"), grid, hit, cosine_scorer
        )
    cell_shards, primary_shard, candidate_shards = sharding

    def unshard_small_groups(df: DataFrame) -> DataFrame:
        """Assign groups that fit in one tile to shard -1 so they are not split."""
        shard = F.when(F.isnull("chunk_blocks"), -1).otherwise(F.col("shelf"))
        return (
            df.join(grid, group_keys, "left")
            .withColumn("shelf", shard)
            .select(df.columns)
        )

    def search_shards(queries: DataFrame) -> DataFrame:
        tiles = build_tile_grid(
            queries.select(*group_keys, "shelf"), chunks.select(*group_keys, "shelf")
        )
        return best_matches(queries, chunks, tiles, hit, cosine_scorer)

    questions = materialize(
        unshard_small_groups(questions.withColumn("shelf", primary_shard)), "questions"
    )
    chunks = unshard_small_groups(
        lookup(chunks, cell_shards, "cell").drop("cell", "distance")
    )
    primary_hits = materialize(search_shards(questions), "hits")
    min_scores = primary_hits.select(
        "question_id",
        F.col("hit_rank").alias("max_results"),
        F.col("score").alias("floor"),
    )
    sharded_queries = questions.filter(F.col("shelf") >= 0).join(
        min_scores, ["question_id", "max_results"], "left"
    )
    secondary_hits = search_shards(
        sharded_queries.withColumn("shelf", F.explode(candidate_shards))
    )
    hits = primary_hits.union(secondary_hits).join(
        questions.select("question_id", "max_results"), "question_id"
    )
    rank_window = Window.partitionBy("question_id").orderBy(
        F.floor(F.col("score") * SCORE_SCALE + 0.5).desc(), *hit
    )
    return (
        hits.withColumn("hit_rank", F.row_number().over(rank_window))
        .filter("hit_rank <= max_results")
        .select(primary_hits.columns)
    )


def _shard_cells(
    chunks: DataFrame, cells: DataFrame
) -> tuple[DataFrame, Column, Column] | None:
    """Return the shard of each non-empty ``cell``, plus columns for a query's primary and other candidate shards.

    Pruning uses a bounding ball per cell, or per shard if there are too many cells to broadcast.
    """
    bounding_balls = chunks.groupBy("cell").agg(
        F.max("distance").alias("chord"), F.count("*").alias("chunks")
    )
    bounding_balls = materialize(
        bounding_balls.join(cells.withColumnRenamed("anchor", "embedding"), "cell"),
        "balls",
    )
    num_cells, num_chunks = bounding_balls.agg(F.count("*"), F.sum("chunks")).first()
    if not num_cells:
        return None
    centroids = fit_cells(
        bounding_balls,
        min(max(num_chunks // MAX_BLOCK_ROWS, MIN_SHELVES), MAX_SHELVES),
        SEARCH_CONVERGENCE_THRESHOLD,
    ).anchors
    centroids = np.where(centroids.any(axis=1, keepdims=True), centroids, 1)
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    bounding_balls = with_cell(
        bounding_balls.withColumnRenamed("cell", "own"),
        Cells(centroids, centroids, np.ones(len(centroids))),
    )
    bounding_balls = materialize(bounding_balls, "shelves")
    if num_cells <= BROADCAST_ANCHORS:
        bounds = bounding_balls.select("cell", "chord", "embedding").toArrow()
        anchors = as_normalized_matrix(bounds["embedding"])
    else:
        bounds = (
            bounding_balls.groupBy("cell")
            .agg(F.max(F.col("distance") + F.col("chord")).alias("chord"))
            .toArrow()
        )
        anchors = centroids[bounds["cell"].to_numpy()]
    radii = (
        2 * np.arcsin(np.minimum(bounds["chord"].to_numpy() / 2, 1)) + ANGLE_TOLERANCE
    )
    broadcast = chunks.sparkSession.sparkContext.broadcast(
        (bounds["cell"].to_numpy(), anchors, radii)
    )

    @F.arrow_udf("int")
    def find_primary_shard(vectors: pa.Array) -> pa.Array:
        shard_ids, ball_anchors, _ = broadcast.value
        return pa.array(shard_ids[nearest(as_normalized_matrix(vectors), ball_anchors)])

    @F.arrow_udf("array<int>")
    def find_candidate_shards(
        vectors: pa.Array, min_scores: pa.Array, primary_shards: pa.Array
    ) -> pa.Array:
        """Return the non-primary shards that could meet each query's minimum score, by the triangle inequality."""
        (shard_ids, ball_anchors, ball_radii), probes = broadcast.value, []
        for point, max_angle, primary_shard in zip(
            as_normalized_matrix(vectors),
            np.arccos(min_scores.to_numpy().clip(-1, 1)),
            primary_shards.to_numpy(),
        ):
            probes.append(
                np.setdiff1d(
                    shard_ids[
                        np.arccos((ball_anchors @ point).clip(-1, 1)) - ball_radii
                        <= max_angle
                    ],
                    primary_shard,
                )
            )
        return pa.array(probes, pa.list_(pa.int32()))

    cell_shards = bounding_balls.selectExpr("own AS cell", "cell AS shelf")
    return (
        cell_shards,
        find_primary_shard("features"),
        find_candidate_shards("features", F.coalesce("floor", F.lit(-1.0)), "shelf"),
    )


def _take_distinct_vectors(
    vectors: DataFrame, order: Column, count: int
) -> np.ndarray | None:
    """Return up to the first ``count`` unit vectors by ``order``, deduplicated so repeats cannot fill the limit."""
    keyed = vectors.select(
        order.alias("order"), F.xxhash64("embedding").alias("hash"), "embedding"
    )
    top_hashes = F.broadcast(
        keyed.groupBy("hash")
        .agg(F.min("order").alias("order"))
        .orderBy("order", "hash")
        .limit(count)
    )
    rows = (
        keyed.drop("order")
        .join(top_hashes, "hash", "left_semi")
        .distinct()
        .toArrow()
        .sort_by("hash")
    )
    if not len(rows):
        return None
    points = as_normalized_matrix(rows["embedding"])
    return points[np.sort(np.unique(points.round(6), axis=0, return_index=True)[1])]


def _compute_centroids(
    sums: np.ndarray, sizes: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    return np.divide(sums, sizes[:, None], out=anchors.copy(), where=sizes[:, None] > 0)


def _update_anchors(vectors: DataFrame, cells: Cells) -> np.ndarray:
    """Return the centroids as new anchors, reseeding empty cells with the vectors furthest from their centroids."""
    anchors = cells.centres.copy()
    empty_cells = np.flatnonzero(cells.sizes == 0)
    if len(empty_cells):
        furthest = _take_distinct_vectors(
            with_cell(vectors, cells), -F.col("distance"), len(empty_cells)
        )
        anchors[empty_cells[: len(furthest)]] = furthest
    return anchors


def _run_lloyd_iteration(
    vectors: DataFrame, anchors: np.ndarray, previous_anchors: np.ndarray | None = None
) -> tuple[Cells, int]:
    """Assign vectors to ``anchors``, returning the cells and the number reassigned relative to ``previous_anchors``."""
    k, dim = anchors.shape
    broadcast = vectors.sparkSession.sparkContext.broadcast((anchors, previous_anchors))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current, previous = broadcast.value
        totals = np.zeros((k, dim + 2))
        for batch in batches:
            points = as_normalized_matrix(batch["embedding"])
            cell_ids = nearest(points, current)
            is_reassigned = (
                np.zeros(len(cell_ids))
                if previous is None
                else cell_ids != nearest(points, previous)
            )
            totals += group_sums(
                np.column_stack([points, np.ones(len(cell_ids)), is_reassigned]),
                cell_ids,
                k,
            )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"position": nonzero_indices, "total": totals.ravel()[nonzero_indices]}
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        aggregate_partition, "position bigint, total double"
    )
    global_sums = (
        partial_sums.groupBy("position").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros((k, dim + 2))
    totals.flat[global_sums["position"].to_numpy()] = global_sums["total"].to_numpy()
    sizes = totals[:, dim].astype(np.int64)
    return Cells(
        anchors, _compute_centroids(totals[:, :dim], sizes, anchors), sizes
    ), int(totals[:, -1].sum())


def cells_to_probe(
    spark: SparkSession, cells: Cells, limit: int, recall: float
) -> Column:
    """Return the cells a query ``embedding`` should probe for the expected ``recall`` of its top ``limit`` neighbours."""
    nonempty_cells = np.flatnonzero(cells.sizes).astype(np.int32)
    broadcast = spark.sparkContext.broadcast(
        (nonempty_cells, cells.centres[nonempty_cells], cells.sizes[nonempty_cells])
    )

    @F.arrow_udf("array<int>")
    def select_probes(embeddings: pa.Array) -> pa.Array:
        cell_ids, centroids, sizes = broadcast.value
        batches = split_into_batches(as_normalized_matrix(embeddings), len(cell_ids))
        probes = [
            cell_ids[indices]
            for batch in batches
            for indices in _select_probe_cells(batch, centroids, sizes, limit, recall)
        ]
        return pa.array(probes, pa.list_(pa.int32()))

    return select_probes("embedding")


def _select_probe_cells(
    questions: np.ndarray,
    centroids: np.ndarray,
    sizes: np.ndarray,
    limit: int,
    recall: float,
) -> list[np.ndarray]:
    """For each query, select the cells expected to contain a ``recall`` fraction of its top ``limit`` chunks.

    A cell's scores are modelled as a logistic distribution around its centroid's score, with a standard deviation of
    the cell radius over the square root of the dimension. Bisection finds the score that ``limit`` chunks are expected
    to exceed, which gives the expected hits per cell. More cells are added if the selected ones contain fewer than
    ``limit`` chunks in total.
    """
    # For unit vectors, the mean squared distance from the centroid is 1 minus the centroid's squared norm.
    radii = np.sqrt(np.maximum(1 - (centroids**2).sum(axis=1), 1e-4))
    means = questions @ centroids.T
    scales = radii * math.sqrt(3 / centroids.shape[1]) / math.pi
    threshold = np.zeros((len(questions), 1))
    for step in 0.5 ** np.arange(BISECTION_STEPS):
        probabilities = (1 + np.tanh((means - threshold) / scales / 2)) / 2
        threshold += np.where(probabilities @ sizes > limit, step, -step)[:, None]
    order = np.argsort((threshold - means) / scales, axis=1)
    expected_hits = np.cumsum(
        np.take_along_axis(probabilities * sizes, order, axis=1), axis=1
    )
    below_target = (expected_hits < recall * expected_hits[:, -1:]) | (
        np.cumsum(sizes[order], axis=1) < limit
    )
    return [
        ranked_cells[: count + 1]
        for ranked_cells, count in zip(order, below_target.sum(axis=1))
    ]
