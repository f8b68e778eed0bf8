"""Merge multiple rankings using reciprocal rank fusion (Cormack, Clarke and Büttcher, SIGIR 2009).

Scores from different searches are not comparable, but ranks are. Each ranking adds ``weight / (RRF_K + rank)`` to the
score of each of its hits, so a hit returned by several searches can outrank the top hit of a single search.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RRF_K = 60
# Scores that differ only by floating-point error are treated as ties.
TIE_DIGITS = 12


def fuse_rankings(
    rankings: Mapping[str, DataFrame],
    hit: Sequence[str],
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return every hit in the named rankings with its ``<name>_rank`` in each, a fused ``score`` and ``hit_rank``.

    Each ranking has ``question_id``, ``hit_rank`` and the ``hit`` columns, which identify a hit and break ties. Weights
    default to 1. Rows are shuffled once, by question, and the rows per question are bounded by its rankings' lengths.
    """
    weights = dict.fromkeys(rankings, 1.0) | dict(weights or {})
    if weights.keys() != rankings.keys() or min(weights.values(), default=0) <= 0:
        raise ValueError(
            "There must be a ranking, and each weight must be positive and name one."
        )
    tagged = (
        df.select("question_id", *hit, "hit_rank", F.lit(name).alias("by"))
        for name, df in rankings.items()
    )
    rank_cols = (
        F.min(F.when(F.col("by") == name, F.col("hit_rank"))).alias(f"{name}_rank")
        for name in rankings
    )
    hits = (
        reduce(DataFrame.union, tagged)
        .repartition("question_id")
        .groupBy("question_id", *hit)
        .agg(*rank_cols)
    )
    score = sum(
        F.zeroifnull(weight / (RRF_K + F.col(f"{name}_rank")))
        for name, weight in weights.items()
    )
    rank_window = Window.partitionBy("question_id").orderBy(
        F.round("score", TIE_DIGITS).desc(), *hit
    )
    return hits.withColumn("score", score).withColumn(
        "hit_rank", F.row_number().over(rank_window)
    )
