"""Pipeline that cleans and tokenizes raw documents into a training corpus.

Each stage takes a Spark session, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns, regardless of name.
Every stage processes untruncated text and handles null ids, null and empty texts, duplicate rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.llm import bpe
from civicstats.llm.decontamination import drop_contaminated
from civicstats.llm.jobs import (
    ENCODING_TOKENIZER,
    read_corpus_table,
    train_toxicity_from_corpus,
    with_round_trip_digests,
)
from civicstats.llm.secret_scan import MASK, mask_secrets, train_tagger
from civicstats.llm.simhash import drop_near_duplicates
from civicstats.llm.toxicity import drop_toxic
from civicstats.operators.partitioning import repartition_if_small
from civicstats.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring 0.5 or higher on a toxicity model trained on ``labels``. Keep null and empty texts."""
    return drop_toxic(
        repartition_if_small(docs, "doc_id"), train_toxicity_from_corpus(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster. Duplicate rows form a cluster, as do all null and blank texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least half of a benchmark item, in any order. Keep null and empty texts."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for masked texts. All rows are kept, and nulls are preserved."""
    masked_df = mask_secrets(docs, train_tagger(docs))
    if "n_chars" not in docs.columns:
        return masked_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked_df.withColumn(
        "n_chars",
        F.when(F.col("text").contains(MASK), length).otherwise(F.col("n_chars")),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. A null text yields no ids."""
    return with_round_trip_digests(
        bpe.encode(docs, ENCODING_TOKENIZER), ENCODING_TOKENIZER
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
