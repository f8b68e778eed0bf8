"""Product quantisation (PQ) of embeddings, and IVF-PQ search with exact re-ranking.

A unit vector is encoded as the two-byte index of its nearest centroid, plus one byte per subvector of the residual:
the nearest of that subspace's 256 codewords (Jégou, Douze and Schmid, TPAMI 2011). The centroids also define the
cells of an inverted file (IVF). A search shortlists chunks from the codes in a few cells and scores only those exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.clustering import k_means, nearest
from civicstats.functions.json_text import typed_literal
from civicstats.functions.scoring import SCORE_DECIMALS, SCORE_SCALE, split_into_batches
from civicstats.functions.vectors import (
    as_list_array,
    as_matrix,
    dot,
    norm,
    as_normalized_matrix,
    unit_vector,
)
from civicstats.operators.cells import Cells, cells_to_probe
from civicstats.operators.joins import build_pushdown_filter, broadcast_if_small
from civicstats.operators.nearest import search_tiles, build_tile_grid
from civicstats.operators.partitioning import task_count_for_size
from civicstats.operators.ranking import top_n_per_group
from civicstats.sources.scratch import materialize

SLICES, WORDS = 14, 256
# At 64 dimensions, this many centroids plus the codewords make a codebook of 65,536 values.
MAX_CELLS = 768
SAMPLE_VECTORS = 50_000
SHORTLIST_FACTOR = 8
# A task handles one batch of questions, either shortlisting from one shard of codes or re-ranking exactly.
SHELF_CODES, PACK_QUESTIONS = 250_000, 20_000

_CELL_DTYPE = np.dtype(">u2")
_EMPTY_SLOT = np.iinfo(np.int64).max


class Codebook(NamedTuple):
    """The coarse centroids (``centres``) and the codewords of each subspace (``words``)."""

    centres: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def of_table(cls, codebooks: DataFrame) -> Codebook | None:
        """Build a codebook from the output of :func:`train_codebook`, or return ``None`` if it is empty."""
        rows = codebooks.toArrow().sort_by(
            [("book", "ascending"), ("word", "ascending")]
        )
        codebooks = [
            as_matrix(rows.filter(pc.field("book") == book)["numbers"])
            for book in rows["book"].unique()
        ]
        return cls(codebooks[0], codebooks[1:]) if codebooks else None

    def encode(self, vectors: np.ndarray) -> list[bytes]:
        """Return the PQ code of each unit vector."""
        cell = nearest(vectors, self.centres)
        subvectors = np.array_split(
            vectors - self.centres[cell], len(self.words), axis=1
        )
        codes = np.column_stack(
            [
                cell.astype(_CELL_DTYPE)[:, None].view(np.uint8),
                *map(nearest, subvectors, self.words),
            ]
        )
        return [code.tobytes() for code in codes.astype(np.uint8)]

    def restore(self, codes: Sequence[bytes]) -> np.ndarray:
        """Reconstruct an approximate vector from each code."""
        parsed = np.frombuffer(
            b"".join(codes),
            [("cell", _CELL_DTYPE), ("words", np.uint8, (len(self.words),))],
        )
        return self.centres[parsed["cell"]] + np.hstack(
            [book[ids] for book, ids in zip(self.words, parsed["words"].T)]
        )


class _CellLayout(NamedTuple):
    """A row ordering that keeps similar cells adjacent, split into ``parts`` partitions of equal ``length``."""

    starts: Column
    sizes: Column
    parts: int
    length: int

    @classmethod
    def of(
        cls, centroids: np.ndarray, sizes: np.ndarray, num_partitions: int
    ) -> _CellLayout:
        """Build the layout greedily, following each cell with the nearest remaining one."""
        starts = np.zeros_like(sizes)
        remaining = np.arange(1, len(sizes))
        cell = 0
        while len(remaining):
            next_cell = remaining[
                np.linalg.norm(centroids[remaining] - centroids[cell], axis=1).argmin()
            ]
            starts[next_cell] = starts[cell] + sizes[cell]
            cell = next_cell
            remaining = remaining[remaining != next_cell]
        columns = (
            typed_literal(values.tolist(), "array<bigint>")
            for values in (starts, sizes.clip(min=1))
        )
        return cls(*columns, num_partitions, int(sizes.sum()) // num_partitions + 1)

    def part_of(self, cell: Column, id_col: str) -> Column:
        """Return the partition that a row is assigned to."""
        return self._part(
            self.starts[cell] + F.pmod(F.xxhash64(id_col), self.sizes[cell])
        )

    def parts_of(self, cell: Column) -> Column:
        """Return all partitions that a cell spans."""
        return F.sequence(
            self._part(self.starts[cell]),
            self._part(self.starts[cell] + self.sizes[cell] - 1),
        )

    def _part(self, place: Column) -> Column:
        return F.floor(place / self.length).cast("int")


def train_codebook(
    vectors: DataFrame,
    num_subspaces: int = SLICES,
    max_cells: int = MAX_CELLS,
    sample_size: int = SAMPLE_VECTORS,
) -> DataFrame:
    """Fit a codebook on at most ``sample_size`` distinct values of ``embedding``, sampled by hash.

    Returns one row per codebook (``book``) and codeword (``word``), with its vector in ``numbers``. Codebook 0 holds
    the coarse centroids, about sqrt(n) for n vectors. Each codebook is fitted in its own task, and the result does
    not depend on row order.
    """
    if not 1 <= max_cells <= 2**16:
        raise ValueError(
            "A code has two bytes for its cell, so max_cells must be from 1 to 65,536."
        )
    keyed = vectors.select(F.xxhash64("embedding").alias("key"), "embedding")
    count = max(keyed.agg(F.approx_count_distinct("key")).first()[0], 1)
    raw_sample = (
        keyed.filter(F.pmod("key", F.lit(count)) < 2 * sample_size)
        .distinct()
        .orderBy("key")
        .limit(sample_size)
    )
    sample = raw_sample.select(
        F.lit(0).alias("book"), "key", unit_vector("embedding").alias("numbers")
    )
    sample = materialize(sample, "sample")
    coarse_codebook = materialize(
        _fit_codebooks(sample, 1, min(math.isqrt(count), max_cells)), "centres"
    )
    codebook_bc = vectors.sparkSession.sparkContext.broadcast(
        Codebook.of_table(coarse_codebook)
    )

    def split_residuals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch["numbers"])
            centroids = codebook_bc.value.centres
            residuals = (points - centroids[nearest(points, centroids)]).astype(
                np.float32
            )
            for book, subvectors in enumerate(
                np.array_split(residuals, num_subspaces, axis=1), 1
            ):
                columns = [
                    np.full(len(subvectors), book, np.int32),
                    batch["key"],
                    as_list_array(subvectors),
                ]
                yield pa.record_batch(columns, batch.schema.names)

    return coarse_codebook.union(
        _fit_codebooks(
            sample.mapInArrow(split_residuals, sample.schema), num_subspaces, WORDS
        )
    )


def with_codes(vectors: DataFrame, codebook: Codebook | None) -> DataFrame:
    """Add the ``vector_code`` of each valid ``embedding``, and the ``cell`` stored in the code's prefix."""
    codebook_bc = vectors.sparkSession.sparkContext.broadcast(codebook)

    @F.arrow_udf("binary")
    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            codebook_bc.value.encode(as_normalized_matrix(embeddings)), pa.binary()
        )

    cell = F.conv(
        F.hex(F.substring("vector_code", 1, _CELL_DTYPE.itemsize)), 16, 10
    ).cast("int")
    return vectors.withColumn(
        "vector_code", encode.asNondeterministic()("embedding")
    ).withColumn("cell", cell)


def restored_vector(spark: SparkSession, codebook: Codebook | None) -> Column:
    """Return the approximate vector reconstructed from a row's ``vector_code``."""
    codebook_bc = spark.sparkContext.broadcast(codebook)

    @F.arrow_udf("array<float>")
    def restore(codes: pa.Array) -> pa.Array:
        return as_list_array(
            codebook_bc.value.restore(codes.to_pylist()).astype(np.float32)
        )

    return restore.asNondeterministic()("vector_code")


def search_ivf_pq(
    questions: DataFrame,
    codes: DataFrame,
    codebook: Codebook | None,
    vectors: DataFrame,
    hit: Sequence[str],
    limit: int,
    target_recall: float,
    shortlist_factor: int = SHORTLIST_FACTOR,
) -> DataFrame:
    """Return each question's ``limit`` approximate nearest chunks by ``embedding``, with exact cosine as ``score``.

    ``codes`` and ``vectors`` are joined on ``change_id``, and ``vectors`` supplies the ``hit`` columns. Each question
    probes enough cells for an expected recall of ``target_recall`` and shortlists ``limit * shortlist_factor`` chunks.
    Similar cells share a shard (``shelf``); a question is sent once to each shard it probes and gets one shortlist from
    it. Similar questions share a batch (``pack``), so a candidate vector is shuffled once per batch that needs it.
    """
    spark = questions.sparkSession
    probes = F.array().cast("array<int>")
    centroids = codebook.centres if codebook else np.zeros((1, 1))
    codebook_bc = spark.sparkContext.broadcast(codebook)
    sizes = _cell_sizes(codes, F.col("cell"), len(centroids))
    if sizes.any():
        probes = cells_to_probe(
            spark,
            Cells(centroids, centroids, sizes.astype(np.float64)),
            limit,
            target_recall,
        )
    questions = questions.select(
        "question_id", F.col("embedding").alias("features"), probes.alias("cells")
    )
    questions = materialize(questions, "visits")
    primary_cell = F.get("cells", 0)
    question_counts = _cell_sizes(questions, primary_cell, len(centroids))
    shards = _CellLayout.of(centroids, sizes, int(sizes.sum()) // SHELF_CODES + 1)
    batches = _CellLayout.of(
        centroids,
        question_counts,
        task_count_for_size(spark, int(question_counts.sum()), PACK_QUESTIONS),
    )

    probed_shards = F.array_distinct(F.flatten(F.transform("cells", shards.parts_of)))
    queries = questions.withColumn("shelf", F.explode(probed_shards)).withColumn(
        "max_results", F.lit(limit * shortlist_factor)
    )
    codes = codes.filter(
        build_pushdown_filter(
            questions.select(F.explode("cells").alias("cell")), "cell"
        )
    )
    codes = codes.select(
        "cell",
        "change_id",
        "vector_code",
        shards.part_of(F.col("cell"), "change_id").alias("shelf"),
    )
    # Count each shard as a single row so that it is never split into blocks.
    shard_ids = spark.range(shards.parts, numPartitions=1).select(
        F.col("id").cast("int")
    )
    grid = build_tile_grid(queries.select("shelf"), shard_ids, batches.length)
    approx_hits = search_tiles(
        queries,
        codes,
        grid,
        ["change_id"],
        lambda *tile: _search_shard(*tile, codebook_bc.value),
    )

    batched = questions.select(
        "question_id",
        "features",
        batches.part_of(primary_cell, "question_id").alias("pack"),
    )
    shortlists = approx_hits.groupBy("question_id").agg(
        F.collect_list("change_id").alias("listed")
    )
    shortlists = materialize(
        shortlists.join(batched, "question_id"), "shortlists"
    ).repartitionById(batches.parts, "pack")
    pairs = shortlists.withColumn("question_norm", norm("features")).withColumn(
        "change_id", F.explode("listed")
    )
    candidates = (
        pairs.select("pack", "change_id")
        .distinct()
        .groupBy("change_id")
        .agg(F.collect_list("pack").alias("pack"))
    )
    candidates = broadcast_if_small(materialize(candidates, "listed"))
    vectors = vectors.select("change_id", *hit, "embedding").join(
        candidates, "change_id"
    )
    vectors = vectors.withColumn("pack", F.explode("pack")).repartitionById(
        batches.parts, "pack"
    )
    vectors = vectors.dropDuplicates(["change_id", "pack"]).withColumn(
        "chunk_norm", norm("embedding")
    )
    # Build the hash table on the vectors to avoid sorting the pairs, which carry the question embeddings.
    pairs = pairs.join(vectors.hint("shuffle_hash"), ["change_id", "pack"])
    score = F.round(
        dot("features", "embedding") / F.col("question_norm") / F.col("chunk_norm"),
        SCORE_DECIMALS,
    )
    scored = pairs.select("question_id", *hit, score.alias("score"))
    top_hits = top_n_per_group(
        scored, ["question_id"], [F.desc("score"), *hit], limit, "hit_rank"
    )
    return top_hits.select("question_id", "hit_rank", *hit, "score")


def _cell_sizes(rows: DataFrame, cell: Column, cells: int) -> np.ndarray:
    counts = rows.groupBy(cell.alias("cell")).count().dropna().toArrow()
    sizes = np.zeros(cells, np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _search_shard(
    queries: pa.Table, shard: pa.Table, codebook: Codebook
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each question's top-scoring codes from the cells that it probes in one shard."""
    query_vectors = as_normalized_matrix(queries["features"])
    probes = queries["cells"].combine_chunks()
    max_results = queries["max_results"][0]
    query_indices = pc.list_parent_indices(probes).to_numpy()
    probed_cells = probes.flatten().to_numpy()
    cells = shard["cell"].to_numpy()
    top_keys = np.full((len(query_vectors), max(max_results.as_py(), 1)), _EMPTY_SLOT)
    for cell in np.intersect1d(probed_cells, cells):
        for chunk_indices in split_into_batches(
            np.flatnonzero(cells == cell), query_vectors.shape[1]
        ):
            decoded = codebook.restore(
                shard["vector_code"].take(chunk_indices).to_pylist()
            )
            # The original vectors have unit length, so renormalising reduces the quantisation error.
            decoded /= np.linalg.norm(decoded, axis=1, keepdims=True).clip(min=1e-9)
            for rows in split_into_batches(
                query_indices[probed_cells == cell],
                len(chunk_indices) + top_keys.shape[1],
            ):
                scaled_scores = np.floor(
                    query_vectors[rows] @ decoded.T * SCORE_SCALE + 0.5
                ).astype(np.int64)
                # A single integer sort key orders the codes by descending score, then by position.
                sort_keys = np.hstack(
                    [top_keys[rows], chunk_indices - scaled_scores * 2**32]
                )
                sort_keys.partition(top_keys.shape[1] - 1)
                top_keys[rows] = sort_keys[:, : top_keys.shape[1]]
    is_filled = top_keys < _EMPTY_SLOT
    negated_scores, chunk_indices = np.divmod(top_keys[is_filled], 2**32)
    yield np.nonzero(is_filled)[
        0
    ], chunk_indices, -negated_scores / SCORE_SCALE, -negated_scores


def _fit_codebooks(points: DataFrame, num_codebooks: int, words: int) -> DataFrame:
    """Fit at most ``words`` codewords per ``book`` by running k-means on its ``numbers``, sorted by ``key``."""

    def fit(group: pa.Table) -> pa.Table:
        centroids = k_means(as_matrix(group.sort_by("key")["numbers"]), words).astype(
            np.float32
        )
        word_ids = np.arange(len(centroids), dtype=np.int32)
        return pa.table(
            {
                "book": group["book"][: len(centroids)],
                "word": word_ids,
                "numbers": as_list_array(centroids),
            }
        )

    by_codebook = points.repartitionById(num_codebooks, "book").groupBy("book")
    return by_codebook.applyInArrow(fit, "book int, word int, numbers array<float>")
