"""Route questions to tools using multinomial naive Bayes over character bigrams.

The model is a plain table of counts with one row per hash bucket, so its size is bounded, it can be
stored like any other table, and training is a single aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstats.functions.text import bigrams, normalize_for_comparison

# Listed in tie-break order, so the first tool is the default.
TOOLS = ("statistics", "documents", "email")
FEATURE_BUCKETS = 1 << 18
# Present in every question, so it counts the training questions per tool (the class priors).
PRIOR_FEATURE = -1
SMOOTHING = 0.5
# Log-probabilities are summed as scaled integers so that scores do not depend on row order.
WEIGHT_SCALE = 10**6


def train_router(labelled_questions: DataFrame) -> DataFrame:
    """Count the questions that contain each ``feature``, with one column per ``tool_label``."""
    counts = (F.count_if(F.col("tool_label") == tool).alias(tool) for tool in TOOLS)
    return (
        _extract_features(labelled_questions, "tool_label")
        .groupBy("feature")
        .agg(*counts)
    )


def route_questions(
    questions: DataFrame, model: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return each ``question_id`` with its ``keep_cols`` and a non-null ``predicted_tool``."""
    is_prior = F.col("feature") == PRIOR_FEATURE
    sums = (F.sum(tool).alias(tool) for tool in TOOLS)
    totals = model.filter(~is_prior).agg(F.count("*").alias("features"), *sums).first()
    weights = []
    for tool in TOOLS:
        log_total = math.log((totals[tool] or 0) + SMOOTHING * (totals["features"] + 1))
        weight = F.log(F.col(tool) + SMOOTHING) - F.when(is_prior, 0.0).otherwise(
            log_total
        )
        weights.append(F.round(weight * WEIGHT_SCALE).cast("long").alias(tool))
    weighted = _extract_features(questions, "question_id", *keep_cols).join(
        F.broadcast(model.select("feature", *weights)), "feature", "left"
    )
    tool_scores = [
        F.struct(
            F.sum(tool).alias("score"),
            F.lit(-position).alias("priority"),
            F.lit(tool).alias("tool"),
        )
        for position, tool in enumerate(TOOLS)
    ]
    return weighted.groupBy("question_id", *keep_cols).agg(
        F.greatest(*tool_scores)["tool"].alias("predicted_tool")
    )


def _extract_features(questions: DataFrame, *keep_cols: str) -> DataFrame:
    distinct_bigrams = F.array_distinct(
        bigrams(normalize_for_comparison(F.coalesce("question", F.lit(""))))
    )
    exploded = questions.select(
        *keep_cols, F.explode(F.array_append(distinct_bigrams, "")).alias("bigram")
    )
    bucket = F.pmod(F.xxhash64("bigram"), F.lit(FEATURE_BUCKETS))
    return exploded.select(
        *keep_cols,
        F.when(F.col("bigram") == "", PRIOR_FEATURE).otherwise(bucket).alias("feature"),
    )
