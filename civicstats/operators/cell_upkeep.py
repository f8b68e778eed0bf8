"""Incrementally maintain small cells of similar vectors as vectors are inserted and deleted.

A cell has an ID and an *anchor*, the mean direction of its vectors at creation. Both are immutable, so a vector's
stored distance from its anchor stays valid. A new vector is assigned to the cell with the nearest anchor. Oversized
cells are split and undersized cells are merged into their neighbours; either way the cell ID is permanently retired
(following Xu et al., SOSP 2023). Only vectors in those cells are shuffled. All counts are of distinct vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.functions.clustering import balanced_groups, group_means, nearest
from civicstats.functions.scoring import SCORE_SCALE
from civicstats.functions.vectors import as_list_array, as_normalized_matrix
from civicstats.operators.cells import BROADCAST_ANCHORS, search_ivf
from civicstats.operators.joins import broadcast_if_small, lookup
from civicstats.operators.ranking import top_n_per_group
from civicstats.sources.scratch import materialize

MIN_VECTORS, MAX_VECTORS = 50, 200
# Cell sizes after a split. The margin from the limits keeps small changes from triggering another rebalance.
NEW_CELL_SIZE_RANGE = 65, 165
# Maximum number of vectors split in one task. Larger cells are first pre-split by clustering a sample.
TASK_VECTORS = 20_000
SAMPLE_VECTORS, SAMPLE_SIZES = 1_000, (20, 60)
ROUTING_RECALL = 0.97
# Sentinel cell ID used when there are no cells to assign vectors to.
NO_CELL = -1

VECTOR_COLUMNS = ["vector_id", "embedding"]
ASSIGNMENT_COLUMNS = ["vector_id", "cell", "distance"]


class CellAssignment(NamedTuple):
    """The ``ASSIGNMENT_COLUMNS`` of new and reassigned vectors (``moved``), and the cells ``opened`` and ``closed``."""

    moved: DataFrame
    opened: DataFrame
    closed: DataFrame


def assign_and_rebalance(
    new: DataFrame,
    existing: DataFrame,
    cells: DataFrame,
    shrunk_cells: DataFrame,
    revision: int,
) -> CellAssignment:
    """Assign the ``new`` vectors to cells, and split or merge cells that fall outside the size limits.

    Vectors have a ``vector_id`` and an ``embedding``, and may be duplicated; ``existing`` vectors also have a ``cell``.
    ``cells`` lists every active ``cell`` with its ``anchor``, and ``shrunk_cells`` lists those that had vectors removed.
    ``revision`` must be unique across calls.
    """
    # A single cell has no neighbour to merge into, so it is removed only when empty.
    min_size = MIN_VECTORS if len(cells.select("cell").take(2)) > 1 else 1
    shrunk_cells = broadcast_if_small(shrunk_cells.select("cell").distinct())
    retained_cells = _count_cell_vectors(
        filter_by_cells(existing, shrunk_cells)
    ).filter(F.col("vectors") >= min_size)
    undersized = broadcast_if_small(
        shrunk_cells.join(retained_cells, "cell", "left_anti")
    )

    unassigned = (
        new.select(VECTOR_COLUMNS)
        .union(filter_by_cells(existing, undersized).select(VECTOR_COLUMNS))
        .dropDuplicates(["vector_id"])
    )
    assigned = materialize(
        _assign_nearest_cell(unassigned, cells.join(undersized, "cell", "left_anti")),
        "routed",
    )
    target_cells = broadcast_if_small(assigned.select("cell").distinct())
    members = (
        filter_by_cells(existing, target_cells)
        .select("cell", *VECTOR_COLUMNS)
        .union(assigned.select("cell", *VECTOR_COLUMNS))
    )
    cells_to_split = broadcast_if_small(
        _count_cell_vectors(members).filter(
            (F.col("vectors") > MAX_VECTORS) | (F.col("cell") == NO_CELL)
        )
    )
    reassigned = materialize(
        _split_cells(
            filter_by_cells(members, cells_to_split).dropDuplicates(["vector_id"]),
            cells_to_split,
            revision,
        ),
        "split",
    )
    return CellAssignment(
        assigned.join(cells_to_split, "cell", "left_anti")
        .select(ASSIGNMENT_COLUMNS)
        .union(reassigned.select(ASSIGNMENT_COLUMNS)),
        reassigned.filter(F.col("anchor").isNotNull()).select("cell", "anchor"),
        undersized.union(
            cells_to_split.filter(F.col("cell") != NO_CELL).select("cell")
        ),
    )


def filter_by_cells(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the rows whose ``cell`` appears in ``cells``."""
    return lookup(rows, cells.select("cell"), "cell", "left_semi")


def _count_cell_vectors(members: DataFrame) -> DataFrame:
    return members.groupBy("cell").agg(F.count_distinct("vector_id").alias("vectors"))


def _assign_nearest_cell(vectors: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the nearest anchor's ``cell`` and ``distance``, using IVF search if there are too many anchors to broadcast."""
    collected_cells = cells.limit(BROADCAST_ANCHORS + 1).toArrow().sort_by("cell")
    if not len(collected_cells):
        return vectors.withColumns(
            {"cell": F.lit(NO_CELL).cast("long"), "distance": F.lit(0.0)}
        )
    if len(collected_cells) > BROADCAST_ANCHORS:
        queries = vectors.toDF("question_id", "embedding")
        anchors = cells.toDF("number", "embedding")
        hits = search_ivf(queries, anchors, ["number"], 1, ROUTING_RECALL)
        # The score is rounded, so pad the distance to keep it an upper bound.
        distance = F.sqrt(2 - 2 * F.col("score") + 2 / SCORE_SCALE)
        return vectors.join(
            hits.select("question_id", "number", distance).toDF(*ASSIGNMENT_COLUMNS),
            "vector_id",
        )
    broadcast = vectors.sparkSession.sparkContext.broadcast(
        (
            collected_cells["cell"].to_numpy(),
            as_normalized_matrix(collected_cells["anchor"]),
        )
    )

    @F.arrow_udf("cell long, distance double")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        (cell_ids, anchors), points = broadcast.value, as_normalized_matrix(embeddings)
        indices = nearest(points, anchors)
        return pa.StructArray.from_arrays(
            [cell_ids[indices], np.linalg.norm(points - anchors[indices], axis=1)],
            ASSIGNMENT_COLUMNS[1:],
        )

    return vectors.withColumn("place", assign_cell("embedding")).select(
        *VECTOR_COLUMNS, "place.*"
    )


def _split_cells(members: DataFrame, cell_sizes: DataFrame, revision: int) -> DataFrame:
    """Split cells and return their vectors' new ``ASSIGNMENT_COLUMNS``. One row per new cell holds its ``anchor``."""

    def split_cell(cell_vectors: pa.Table) -> pa.Table:
        cell_vectors = cell_vectors.sort_by("vector_id")
        points = as_normalized_matrix(cell_vectors["embedding"])
        labels = balanced_groups(points, *NEW_CELL_SIZE_RANGE)
        first_indices = np.unique(labels, return_index=True)[1]
        means = group_means(points, labels).astype(np.float32)
        # Opposite vectors can average to zero; fall back to the cluster's first vector in that case.
        anchors = as_list_array(
            np.where(
                means.any(axis=1, keepdims=True),
                means,
                points[first_indices].astype(np.float32),
            )
        )
        new_columns = {
            "part": labels,
            "distance": np.linalg.norm(
                points - as_normalized_matrix(anchors)[labels], axis=1
            ),
            "anchor": anchors.take(
                pa.array(labels, mask=first_indices[labels] != np.arange(len(labels)))
            ),
        }
        return pa.table(
            {
                "vector_id": cell_vectors["vector_id"],
                "cell": cell_vectors["cell"],
                **new_columns,
            }
        )

    while not (
        large_cells := cell_sizes.filter(F.col("vectors") > TASK_VECTORS)
    ).isEmpty():
        members = materialize(
            members.join(large_cells, "cell", "left_anti").unionByName(
                _presplit_large_cells(members, large_cells)
            ),
            "pieces",
        )
        cell_sizes = broadcast_if_small(
            members.groupBy("cell").agg(F.count("*").alias("vectors"))
        )
    schema = (
        "vector_id binary, cell long, part int, distance double, anchor array<float>"
    )
    return (
        members.groupBy("cell")
        .applyInArrow(split_cell, schema)
        .withColumn("cell", _new_cell_id(F.lit(revision)))
    )


def _presplit_large_cells(members: DataFrame, large_cells: DataFrame) -> DataFrame:
    """Partition large cells into smaller ones. All blocks of a cell cluster the same sample, so their splits agree."""

    def assign_block(block: pa.Table, sample: pa.Table) -> pa.Table:
        labels = np.zeros(0, np.int32)
        if len(block):
            points = as_normalized_matrix(sample.sort_by("vector_id")["embedding"])
            # Mean-centre the vectors so that even those differing only in the last digit can be separated.
            origin = points.mean(axis=0)
            anchors = group_means(
                points - origin, balanced_groups(points - origin, *SAMPLE_SIZES)
            )
            labels = nearest(as_normalized_matrix(block["embedding"]) - origin, anchors)
        return block.select(["cell", *VECTOR_COLUMNS]).append_column(
            "part", pa.array(labels)
        )

    members = lookup(members, large_cells, "cell", "inner").withColumn(
        "blocks", F.ceil(F.col("vectors") / TASK_VECTORS)
    )
    sample = top_n_per_group(members, ["cell"], ["vector_id"], SAMPLE_VECTORS).toDF(
        *members.columns
    )
    replicated_samples = sample.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).groupBy("cell", "block")
    blocks = members.withColumn(
        "block", F.pmod(F.xxhash64("vector_id"), "blocks")
    ).groupBy("cell", "block")
    schema = "cell long, vector_id binary, embedding array<float>, part int"
    return (
        blocks.cogroup(replicated_samples)
        .applyInArrow(assign_block, schema)
        .withColumn("cell", _new_cell_id())
        .drop("part")
    )


def _new_cell_id(*salt: Column) -> Column:
    """Derive an ID for a ``part`` of a ``cell``. A 63-bit hash avoids sharing a counter across tasks."""
    return F.shiftrightunsigned(F.xxhash64("cell", "part", *salt), 1)
