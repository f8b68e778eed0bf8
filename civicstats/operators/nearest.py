"""Top-k chunk search for each question in a group, without materializing the cross join.

A group's questions and chunks are cogrouped into *tiles*. A small group is a single tile. A large one
is split into a grid of question blocks by chunk blocks, which bounds the rows a task holds regardless
of group size. Each tile is scored with NumPy and emits only its top-k chunks per question; the
per-tile results are then merged. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicstats.functions.scoring import Scorer, top_k_per_row
from civicstats.operators.joins import broadcast_if_small
from civicstats.operators.partitioning import estimate_task_count

MIN_BLOCK_ROWS = 2_000
MAX_BLOCK_ROWS = 50_000

# Takes a tile's questions and its chunks in tie-break order. Yields batches of question indices, the indices of their
# top-k chunks, raw scores and rounded scores.
TileSearch = Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, ...]]]


def build_tile_grid(
    question_groups: DataFrame, chunk_groups: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Compute the question and chunk block counts for groups that need more than one tile.

    Each input holds only its group columns. Overcounting is safe, so the sizes can be estimated
    cheaply from the raw tables, before duplicates and old versions are removed.
    """
    # Use enough blocks to keep every core busy on one large group, within the block size limits.
    blocks_per_side = math.isqrt(
        2 * question_groups.sparkSession.sparkContext.defaultParallelism
    )

    def count_blocks(condition: Column) -> Column:
        size = F.count_if(condition)
        limit = max_rows or MAX_BLOCK_ROWS
        return F.greatest(
            F.ceil(size / limit),
            F.least(F.ceil(size / MIN_BLOCK_ROWS), F.lit(blocks_per_side)),
        )

    combined = question_groups.withColumn("asks", F.lit(True)).union(
        chunk_groups.withColumn("asks", F.lit(False))
    )
    block_counts = combined.groupBy(question_groups.columns).agg(
        count_blocks(F.col("asks")).alias("question_blocks"),
        count_blocks(~F.col("asks")).alias("chunk_blocks"),
    )
    return broadcast_if_small(
        block_counts.where(F.greatest("question_blocks", "chunk_blocks") > 1)
    )


def best_matches(
    questions: DataFrame,
    chunks: DataFrame,
    grid: DataFrame,
    hit: Sequence[str],
    scorer: Scorer,
) -> DataFrame:
    """Return each question's top ``max_results`` chunks from its group, or groups if it has several rows.

    Both inputs need the group columns from :func:`build_tile_grid` and ``features`` for the scorer. Questions have
    ``question_id`` and ``max_results``; chunks have the ``hit`` columns, which are returned and used as tie-breakers.
    Questions with a ``max_chunk_index`` match only chunks where ``chunk_index <= max_chunk_index``.
    Adds ``hit_rank`` and ``score``.
    """
    return search_tiles(
        questions, chunks, grid, hit, partial(_search_tile, scorer=scorer)
    )


def search_tiles(
    questions: DataFrame,
    chunks: DataFrame,
    grid: DataFrame,
    hit: Sequence[str],
    search_fn: TileSearch,
    presort: bool = True,
) -> DataFrame:
    """Run ``search_fn`` on every tile and merge the results into each question's top ``max_results``.

    Sorting a tile's chunks copies them. Disable ``presort`` if the search function breaks ties by ``hit`` itself.
    """
    hit = list(hit)
    schema = StructType(
        [
            *questions.select("question_id", "max_results").schema,
            *chunks.select(hit).schema,
        ]
    )
    schema = schema.add("score", "double").add("rounded", "long").toNullable()
    arrow_schema = to_arrow_schema(schema)

    def search_tile(asked: pa.Table, offered: pa.Table) -> pa.Table:
        offered = (
            offered.sort_by([(name, "ascending") for name in hit])
            if presort
            else offered
        )
        batches = list(search_fn(asked, offered)) if len(asked) and len(offered) else []
        if not batches:
            return arrow_schema.empty_table()
        question_idx, chunk_idx, scores, rounded = map(np.concatenate, zip(*batches))
        columns = (
            asked.select(["question_id", "max_results"]).take(question_idx).columns
        )
        return pa.table(
            [*columns, *offered.select(hit).take(chunk_idx).columns, scores, rounded],
            schema=arrow_schema,
        )

    hits = in_tiles(questions, chunks, grid, ["question_id"], hit).applyInArrow(
        search_tile, schema
    )
    rank = F.row_number().over(
        Window.partitionBy("question_id").orderBy(F.desc("rounded"), *hit)
    )
    ranked = hits.withColumn("hit_rank", rank).where(
        F.col("hit_rank") <= F.col("max_results")
    )
    return ranked.select("question_id", "hit_rank", *hit, "score")


def in_tiles(
    questions: DataFrame,
    chunks: DataFrame,
    grid: DataFrame,
    question_key: Sequence[str],
    chunk_key: Sequence[str],
) -> PandasCogroupedOps:
    """Cogroup both inputs so that every question-chunk pair within a group falls in exactly one tile."""
    # Re-alias the question columns to avoid ambiguous references when both inputs come from the same table.
    questions, num_tasks = questions.toDF(*questions.columns), estimate_task_count(
        questions, chunks
    )
    question_tiles = _assign_tiles(
        questions, grid, num_tasks, "question_block", question_key, "chunk_block"
    )
    return question_tiles.cogroup(
        _assign_tiles(
            chunks, grid, num_tasks, "chunk_block", chunk_key, "question_block"
        )
    )


def _assign_tiles(
    rows: DataFrame,
    grid: DataFrame,
    num_tasks: int,
    block_col: str,
    key: Sequence[str],
    other: str,
) -> GroupedData:
    """Hash each row to one block in ``block_col`` and replicate it for every block of the ``other`` side."""
    group_cols = grid.drop("question_blocks", "chunk_blocks").columns
    with_block_counts = rows.join(grid, group_cols, "left").fillna(
        1, ["question_blocks", "chunk_blocks"]
    )
    tiled = with_block_counts.where(F.col(f"{other}s") > 0).select(
        "*",
        F.pmod(F.xxhash64(*key), f"{block_col}s").alias(block_col),
        F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other),
    )
    # A group has only a few expensive tiles. Assign them to tasks round-robin, since hashing would cause skew.
    tile_idx = (
        F.hash(*group_cols)
        + F.col("question_block") * F.col("chunk_blocks")
        + F.col("chunk_block")
    )
    tiled = tiled.select(
        *rows.columns,
        block_col,
        other,
        F.pmod(tile_idx, F.lit(num_tasks)).cast("int").alias("task"),
    )
    return tiled.repartitionById(num_tasks, "task").groupBy(
        "task", *group_cols, "question_block", "chunk_block"
    )


def _search_tile(
    asked: pa.Table, offered: pa.Table, scorer: Scorer
) -> Iterator[tuple[np.ndarray, ...]]:
    limits = asked["max_results"].to_numpy()
    for question_idx, chunk_idx in _group_by_filters(asked, offered):
        features = asked["features"].take(question_idx), offered["features"].take(
            chunk_idx
        )
        for rows, columns, scores in scorer(*features, limits[question_idx].max()):
            top_rows, top_cols, rounded = top_k_per_row(
                scores, limits[question_idx[rows]]
            )
            yield question_idx[rows[top_rows]], chunk_idx[columns[top_cols]], scores[
                top_rows, top_cols
            ], rounded


def _group_by_filters(
    asked: pa.Table, offered: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of questions whose filters match the same chunks, and of those chunks. Only these are scored."""
    if "max_chunk_index" not in asked.column_names:
        yield np.arange(len(asked)), np.arange(len(offered))
        return
    chunk_indexes = offered["chunk_index"].to_numpy()
    sort_order = np.argsort(chunk_indexes)
    # A null limit becomes NaN, which sorts after every index.
    eligible_counts = np.searchsorted(
        chunk_indexes[sort_order], asked["max_chunk_index"].to_numpy(), "right"
    )
    for count in np.unique(eligible_counts[eligible_counts > 0]):
        yield np.flatnonzero(eligible_counts == count), np.sort(sort_order[:count])
