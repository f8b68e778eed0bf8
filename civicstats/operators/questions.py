"""Tag free-text questions with the fields and members they mention, and match them to verified queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstats.functions.text import bigrams, is_blank, normalize_for_comparison
from civicstats.operators.joins import lookup
from civicstats.operators.phrases import find_phrases
from civicstats.operators.semantic import MEMBER_SLOTS, expand_by_series, slot_value
from civicstats.sources.model import ModelEntry, SemanticModel, create_text_table
from civicstats.sources.scratch import materialize


def tag_synonyms(questions: DataFrame, entries: Sequence[ModelEntry]) -> DataFrame:
    """Return one row per ``question_id`` and matched entry, with the longest ``synonym`` found in the question.

    Matching ignores case and word boundaries, which Japanese does not mark. Duplicate questions count once.
    """
    fields = ("entry_name", "entry_kind", "series")
    records = [
        {
            **{field: getattr(entry, field) for field in fields},
            "synonym": synonym,
            "phrase": synonym.lower(),
        }
        for entry in entries
        for synonym in entry.synonyms or ()
        if synonym
    ]
    synonyms = create_text_table(
        questions.sparkSession, records, *fields, "synonym", "phrase"
    )
    matches = find_phrases(
        questions.withColumn("text", F.lower("question")), synonyms, "question_id"
    )
    longest = F.min(F.struct(-F.length("synonym"), "synonym"))["synonym"].alias(
        "synonym"
    )
    return (
        lookup(matches, synonyms, "phrase", "inner")
        .groupBy("question_id", *fields)
        .agg(longest)
    )


def get_published_members(df: DataFrame, model: SemanticModel) -> DataFrame:
    """Return the distinct non-blank ``member`` values per organisation and categorical ``dimension``."""
    records = {
        series: [
            {"dimension": entry.entry_name, "slot": entry.slot}
            for entry in entries
            if entry.slot in MEMBER_SLOTS
        ]
        for series, entries in model.by_series("dimension").items()
    }
    expanded = expand_by_series(
        df.select("org_code", "series", *MEMBER_SLOTS),
        records,
        "dimension: string, slot: string",
    )
    members = expanded.select(
        "org_code", "dimension", slot_value(MEMBER_SLOTS).alias("member")
    ).distinct()
    return members.filter(~is_blank("member"))


def tag_members(questions: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per ``question_id`` and mentioned member published by its organisation, ignoring case.

    ``first_pos`` is the position of the first match. ``stands_alone`` is false if every match is inside a longer one.
    """
    members = materialize(members.withColumn("phrase", F.lower("member")), "members")
    texts = questions.withColumn("text", F.lower("question"))
    matches = (
        find_phrases(texts, members, "question_id", ["org_code"])
        .repartition("question_id")
        .distinct()
    )
    end = F.col("position") + F.length("phrase")
    preceding = (
        Window.partitionBy("question_id")
        .orderBy("position", -end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = matches.withColumn(
        "is_free", end > F.zeroifnull(F.max(end).over(preceding))
    )
    matches = matches.groupBy("question_id", "org_code", "phrase")
    matches = matches.agg(
        F.min("position").alias("first_pos"), F.max("is_free").alias("stands_alone")
    )
    matched_members = lookup(
        matches, members, ["org_code", "phrase"], "inner", costly=True
    )
    return matched_members.select(
        "question_id", "dimension", "member", "first_pos", "stands_alone"
    )


def match_verified_queries(
    questions: DataFrame, verified_queries: Sequence[ModelEntry]
) -> DataFrame:
    """Return each question's closest ``verified_query``, with the Jaccard index of their bigrams as ``similarity``.

    A question that shares no bigram with any verified query gets null and 0.
    """
    records = [
        {"verified_query": entry.entry_name, "wording": entry.description}
        for entry in verified_queries
    ]
    candidates = create_text_table(
        questions.sparkSession, records, "verified_query", "wording"
    )
    candidates = _explode_bigrams(candidates, "verified_query", "wording", "known_size")
    joined = _explode_bigrams(questions, "question_id", "question", "size").join(
        F.broadcast(candidates), "bigram", "left"
    )
    overlap = F.count("verified_query")
    scored = joined.groupBy("question_id", "verified_query", "size", "known_size").agg(
        F.coalesce(
            overlap / (F.col("size") + F.col("known_size") - overlap), F.lit(0.0)
        ).alias("similarity")
    )
    best_match = F.min(F.struct(-F.col("similarity"), "verified_query"))[
        "verified_query"
    ]
    return scored.groupBy("question_id").agg(
        best_match.alias("verified_query"), F.max("similarity").alias("similarity")
    )


def _explode_bigrams(
    df: DataFrame, key_col: str, text_col: str, size_col: str
) -> DataFrame:
    bigram_sets = df.select(
        key_col,
        F.array_distinct(bigrams(normalize_for_comparison(text_col))).alias("bigrams"),
    )
    return bigram_sets.select(
        key_col,
        F.size("bigrams").alias(size_col),
        F.explode_outer("bigrams").alias("bigram"),
    )
