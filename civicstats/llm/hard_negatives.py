"""Mine triplets for contrastive training: an anchor, a positive, and negatives that score just below that positive.

Vectors are quantized to integers, so scores and ties are exact. Anchors and candidates are compared in tiles of bounded
size, regardless of label skew. Each tile runs the threshold algorithm and emits only the top k per score window, and
those results are merged. The first pass finds the positives, whose scores define the windows for the second pass.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.llm.threshold_search import SortedListIndex
from civicstats.operators.nearest import in_tiles, build_tile_grid
from civicstats.operators.ranking import top_n_per_group
from civicstats.sources.scratch import materialize

QUANTIZATION_SCALE = 256
# Maximum squared norm of a quantized vector, so that scores, their percentages and thresholds all fit in 64 bits.
MAX_SCORE = 2**52

_HIT_COLUMNS = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = QUANTIZATION_SCALE,
) -> DataFrame:
    """Mine triplets for the rows (``vec_id``, ``embedding``, ``label``) that satisfy ``is_anchor``.

    Each component ``x`` is quantized to ``floor(scale * x)``, and a score is an inner product with the anchor. Rows are
    ranked by descending score, then ascending id. An anchor's positives are the top other rows with the same label. A
    positive's negatives are the top rows with other labels that score within the ``percent`` range of its score.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Only vectors of the same
    dimension are compared, and zero and empty vectors score 0. Rows are deduplicated by id, keeping the greatest by
    label and vector. Other columns are ignored, and empty input returns no rows. The job fails if a vector's norm is
    so large that its scores would overflow 64 bits.
    """
    if n_positives < 1 or n_negatives < 1 or not 0 <= percent[0] <= percent[1] <= 1_000:
        raise ValueError(
            "positives and negatives must be at least 1, and percent must rise within 0 to 1,000."
        )
    quantized = materialize(_quantize_vectors(vectors, is_anchor, scale), "scaled")
    anchors = quantized.filter("is_anchor")

    full_window = _score_window(
        F.col("vec_id"), F.lit(0), F.lit(-MAX_SCORE), F.lit(MAX_SCORE)
    )
    positives = _top_k_in_windows(
        anchors.withColumn("windows", F.array(full_window)),
        quantized,
        n_positives,
        same_label=True,
    )
    score = F.col("score")
    window = _score_window(
        F.col("vec_id"),
        score,
        -_floor_div_100(-score * percent[0]),
        _floor_div_100(score * percent[1]),
    )
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(window).alias("windows")
    )
    negatives = _top_k_in_windows(
        materialize(anchors.join(windows, "vec_id"), "windows"),
        quantized,
        n_negatives,
        False,
    )
    return negatives.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Return one valid row per id, with its quantized ``vector`` and number of ``dimensions``."""
    df = vectors.select(
        F.col("vec_id").cast("long"),
        "label",
        F.col("embedding").cast("array<double>").alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    df = df.dropna(subset=["vec_id", "label"]).filter(
        F.forall("vector", lambda x: F.abs(x) < float("inf"))
    )
    squared_norm_bound = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) * scale + 1, 2)
    )
    overflow_error = F.raise_error(
        F.format_string(
            "Vector %d is too long to score exactly; lower the scale.", "vec_id"
        )
    )
    quantized = F.when(
        squared_norm_bound <= MAX_SCORE,
        F.transform("vector", lambda x: F.floor(x * scale)),
    ).otherwise(overflow_error)
    df = df.withColumns({"vector": quantized, "dimensions": F.size("vector")})
    return top_n_per_group(
        df, ["vec_id"], [F.desc("label"), F.desc("vector"), F.desc("is_anchor")], 1
    )


def _score_window(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    fields = {
        "positive_id": positive_id,
        "positive_score": positive_score,
        "low": low,
        "high": high,
    }
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _floor_div_100(value: Column) -> Column:
    """Floor-divide an integer column by 100 using exact integer arithmetic."""
    return F.call_function("div", value - F.pmod(value, F.lit(100)), F.lit(100))


def _top_k_in_windows(
    anchors: DataFrame, candidates: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` same-label or different-label candidates in each of an anchor's score ``windows``."""
    group_cols = ["dimensions", "label"] if same_label else ["dimensions"]
    grid = build_tile_grid(anchors.select(group_cols), candidates.select(group_cols))
    tiles = in_tiles(anchors, candidates, grid, ["vec_id"], ["vec_id"])
    search = partial(_search_tile, k=k, same_label=same_label)
    hits = tiles.applyInArrow(
        lambda left, right: search(left, right),
        ", ".join(f"{name} long" for name in _HIT_COLUMNS),
    )
    return top_n_per_group(
        hits, ["anchor_id", "positive_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, k: int, same_label: bool
) -> pa.Table:
    hits = [np.zeros((0, len(_HIT_COLUMNS)), np.int64)]
    if len(anchors) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        index = SortedListIndex(_to_matrix(candidates))
        unique_labels = candidates["label"].unique()
        candidate_labels, anchor_labels = (
            pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
            for table in (candidates, anchors)
        )
        anchor_rows = zip(
            anchors["vec_id"].to_pylist(),
            anchor_labels,
            _to_matrix(anchors),
            anchors["windows"].to_pylist(),
        )
        for anchor_id, label, vector, windows in anchor_rows:
            eligible = ids != anchor_id if same_label else candidate_labels != label
            result = index.search(
                vector,
                eligible,
                [(window["low"], window["high"]) for window in windows],
                k,
            )
            for window, top_idx in zip(windows, result.best):
                fields = (
                    anchor_id,
                    window["positive_id"],
                    window["positive_score"],
                    ids[top_idx],
                    result.scores[top_idx],
                )
                hits.append(np.column_stack(np.broadcast_arrays(*fields)))
    return pa.table(list(np.concatenate(hits).T), _HIT_COLUMNS)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .reshape(len(table), table["dimensions"][0].as_py())
    )
