"""Jobs that run each operator on the full tables in a data directory, using production settings.

The tables are ``documents`` (doc_id, text, source, lang, n_chars), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html), each stored at
``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.llm import bpe
from civicstats.llm.corpus import sanitized_text
from civicstats.llm.decontamination import contamination_report
from civicstats.llm.hard_negatives import mine_hard_negatives
from civicstats.llm.licenses import build_license_report
from civicstats.llm.merkle import (
    build_manifest,
    extend_manifest,
    read_manifest,
    with_proofs,
    write_manifest,
)
from civicstats.llm.neighbours import find_neighbours
from civicstats.llm.pseudonyms import pseudonymize
from civicstats.llm.secret_scan import RULE_KINDS, find_secrets, train_tagger
from civicstats.llm.segmentation import learn_lexicon
from civicstats.llm.sharding import assign_shards
from civicstats.llm.simhash import find_near_duplicate_groups
from civicstats.llm.token_counts import count_tokens
from civicstats.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from civicstats.llm.url_filter import (
    BLOCKED_KEYWORDS,
    classify_urls_by_topic,
    build_rule_table,
)
from civicstats.operators.partitioning import repartition_if_small

__all__ = [
    "benchmark_contamination",
    "toxicity_scores",
    "simhash_groups",
    "byte_balanced_shards",
    "nearest_neighbours",
    "pseudonymized_documents",
    "license_labels",
    "token_counts",
    "secret_findings",
    "bpe_round_trip",
    "hard_negatives",
    "manifest_proofs",
    "url_verdicts",
]

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
PSEUDONYM_SECRET_CONF = "spark.civicstats.pseudonym.secret"
DEMO_SECRET_KEY = "for trials only"
BLOCKED_ADDRESSES = ("net/", "example.com/de/")
ALLOWED_ADDRESSES = ("example.net/en/", "org/fr/")
# Matches HTML that does not render as words: scripts, styles, comments, tags and character references.
MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&\w++;"
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_from_corpus(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, holding out 20% for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_corpus_table(spark, data_dir), labels)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, whether matching runs of four or more words cover at least half of a benchmark item."""
    return contamination_report(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its prediction at a 0.5 threshold, and whether it is in the holdout set."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), train_toxicity_from_corpus(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 2.
    """
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def byte_balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot, with a text checksum for verifying the shards.

    Shards are balanced by byte size, so assignments are not stable when the shard count grows.
    """
    sharded = assign_shards(
        read_corpus_table(spark, data_dir).withColumn(
            "text_crc32", F.crc32(sanitized_text())
        ),
        shards,
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_step: int = 20,
    exact: bool = False,
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_step``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_step == 0), k, exact
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymized, plus the count and kinds of the replaced values.

    The key is read from ``spark.civicstats.pseudonym.secret``. If unset, a non-secret demo key is used with a warning.
    """
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, DEMO_SECRET_KEY)
    if key == DEMO_SECRET_KEY:
        warnings.warn(
            f"{PSEUDONYM_SECRET_CONF} is not set, so anyone can undo these pseudonyms.",
            stacklevel=2,
        )
    kinds = F.array_join(F.sort_array(F.array_distinct("replacements.kind")), ",")
    pseudonymized = pseudonymize(_read_texts(spark, data_dir), key)
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("replacements").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reuse-restricting phrases and licence notices found in each document."""
    return build_license_report(read_corpus_table(spark, data_dir))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = COUNTING_TOKENIZER,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether the token count exceeds ``limit``."""
    docs = _read_texts(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(sanitized_text()).cast("long")
    )
    counts = count_tokens(docs, tokenizer_file)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding count per rule, a digest of those findings, and all spans including the tagger's."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    findings = find_secrets(
        _read_texts(spark, data_dir), train_tagger(read_corpus_table(spark, data_dir))
    )
    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str = ENCODING_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    encoded = bpe.encode(_read_texts(spark, data_dir), tokenizer_file)
    return with_round_trip_digests(encoded, tokenizer_file).drop("token_ids")


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_step: int = 100
) -> DataFrame:
    """Mine five hard negatives for each of five positives, per embedding whose id is a multiple of ``anchor_step``."""
    return mine_hard_negatives(
        read_corpus_table(spark, data_dir, "embeddings"),
        F.col("vec_id") % anchor_step == 0,
    )


def manifest_proofs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, extends: str = ""
) -> DataFrame:
    """Build a Merkle manifest, write it to ``store_dir`` if given, and return each document's inclusion proof.

    If ``extends`` is the directory of an existing manifest, the new manifest also includes its documents.
    """
    docs = read_corpus_table(spark, data_dir)
    manifest = (
        extend_manifest(read_manifest(spark, extends), docs)
        if extends
        else build_manifest(docs)
    )
    if store_dir:
        write_manifest(manifest, store_dir)
    root = F.lit(manifest.root).cast("string").alias("root")
    return with_proofs(manifest, manifest.entries).select(
        "doc_id", "leaf", "subroot", root, "proof"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    block: tuple[str, ...] = BLOCKED_ADDRESSES,
    allow: tuple[str, ...] = ALLOWED_ADDRESSES,
) -> DataFrame:
    """Classify each page as allowed or blocked by the longest matching rule, falling back to the words in its URL.

    The lexicon for word segmentation is learned from the text of the pages themselves.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = repartition_if_small(pages, "page_id").select(
        F.regexp_replace(sanitized_text("html"), MARKUP_PATTERN, " ").alias("text")
    )
    rules = build_rule_table(
        spark,
        [*(("block", rule) for rule in block), *(("allow", rule) for rule in allow)],
    )
    classified = classify_urls_by_topic(
        pages.select("page_id", "url"), rules, learn_lexicon(texts, BLOCKED_KEYWORDS)
    )
    return classified.drop("url").withColumn(
        "host_words", F.array_join("host_words", " ")
    )


def with_round_trip_digests(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` with the token count and SHA-256 digests of the ids and decoded text."""
    return bpe.decode(encoded.select("doc_id", "token_ids"), tokenizer_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), "doc_id"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
