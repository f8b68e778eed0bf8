"""Detect licence notices in text by diagonal voting, using only built-in Spark functions.

Word n-grams in each text are joined to template n-grams on their hash. Each hit votes for a *diagonal*: its position
in the text minus its offset in the template. An exact copy of a notice puts all its votes on one diagonal, while an
inserted or deleted word shifts the remaining votes to an adjacent one. Adjacent diagonals are therefore merged into
a span, which is then verified against the template's words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstats.llm.corpus import select_keyed_texts
from civicstats.sources.scratch import materialize

NGRAM_SIZE = 3
# Maximum gap between merged diagonals. Short templates are limited to the edits that their min_score allows.
MAX_DIAGONAL_DRIFT = 8
# Limit on the total word count, because templates are broadcast with one row per word.
MAX_TEMPLATE_WORDS = 200_000
# Matches runs of ASCII letters, ASCII digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class LicenseTemplate(NamedTuple):
    """A labelled licence text and the fraction of its words that a span must match. 1 requires an exact phrase."""

    label: str
    text: str
    min_score: float = 1.0


# Phrases that restrict reuse wherever they appear.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)
# The names of common licences, and the opening words of their standard notices.
NOTICES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        0.7,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.7,
    ),
    LicenseTemplate(
        "cc-by-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        0.9,
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        0.7,
    ),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        0.7,
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        0.7,
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        0.8,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.8,
    ),
)


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*BASE_PHRASES, *NOTICES),
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Return every template match: ``row``, ``doc_id``, ``template``, ``label``, the word range and the ``score``.

    ``template`` is an index into ``templates``. ``first_word`` and ``end_word`` are 0-based word offsets, end exclusive.
    The score is the number of words that match in order, divided by the greater of the template length and the span
    length. Matching is ASCII case-insensitive. Null and empty texts have no spans, long texts are not truncated, null
    ids are preserved, duplicate rows count once, and other columns are ignored. Empty input returns
    no rows.
    """
    return _hits_to_spans(_find_ngram_hits(docs, templates, ngram_size))


def build_license_report(
    docs: DataFrame,
    phrases: Sequence[LicenseTemplate] = BASE_PHRASES,
    notices: Sequence[LicenseTemplate] = NOTICES,
) -> DataFrame:
    """Summarize the matches from :func:`find_license_spans`, with one output row per input row.

    Returns ``doc_id`` and ``n_words``; for phrases only, the match count ``n_base``, the start offsets ``first_word``
    and ``last_word`` of the first and last match, and ``base_labels``; and for phrases and notices together, ``labels``
    and the highest ``score``. Labels are sorted and comma-separated. Rows with no match get null offsets, empty
    labels, and 0 for ``n_base`` and ``score``.
    """
    is_base = F.col("template") < len(phrases)
    base_start = F.when(is_base, F.col("first_word"))
    base_label = F.when(is_base, F.col("label"))
    hits = materialize(
        _find_ngram_hits(docs, (*phrases, *notices), NGRAM_SIZE), "license-hits"
    )
    spans_by_row = _hits_to_spans(hits).groupBy("row")
    span_summary = spans_by_row.agg(
        F.count_if(is_base).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(base_label)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"),
    )
    word_counts = hits.filter("offset IS NULL").select(
        "row", F.col("position").alias("n_words")
    )
    report = word_counts.join(span_summary, "row", "left").select(
        "row.doc_id", "n_words", *span_summary.columns[1:]
    )
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def _find_ngram_hits(
    docs: DataFrame, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Return all template n-gram hits, plus a sentinel row with a null ``offset`` at each text's end ``position``."""
    lengths = [len(re.findall(WORD_PATTERN, template.text)) for template in templates]
    if not lengths or not all(lengths) or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Each template needs a word, and together they may have {MAX_TEMPLATE_WORDS}."
        )
    sizes = sorted({min(length, ngram_size) for length in lengths})
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, ngram_size)
    hits = (
        _extract_text_ngrams(docs, sizes)
        .join(F.broadcast(template_ngrams), "hash", "left")
        .filter("offset IS NOT NULL OR is_end")
    )
    words_match = (
        F.slice("words", 1, F.col("template.gram_size")) == F.col("gram")
    ).alias("agrees")
    return hits.select("row", "template", "position", "offset", words_match)


def _hits_to_spans(hits: DataFrame) -> DataFrame:
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    votes = hits.filter("offset IS NOT NULL").groupBy("row", "template", diagonal)
    votes = votes.agg(
        F.collect_set(F.struct("position", "offset", "agrees")).alias("hits")
    )
    return _verify_spans(_merge_adjacent_diagonals(votes)).select(
        "row",
        "row.doc_id",
        F.col("template.number").alias("template"),
        "template.label",
        "first_word",
        "end_word",
        "score",
    )


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.translate(text_col, ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Return each template n-gram (``gram``) with its ``offset`` and ``hash``. A short template is a single n-gram."""
    templates_json = F.lit(
        json.dumps(
            [
                {"number": index, **entry._asdict()}
                for index, entry in enumerate(templates)
            ]
        )
    )
    parsed = F.from_json(
        templates_json,
        "array<struct<number int, label string, text string, min_score double>>",
    )
    df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(parsed))
        .withColumn("words", _tokenize("text"))
    )
    length = F.size("words")
    size = F.least(F.size("words"), F.lit(ngram_size))
    template = F.struct(
        "number", "label", "min_score", length.alias("length"), size.alias("gram_size")
    )
    ngrams = F.transform(
        F.sequence(F.lit(1), length - size + 1),
        lambda start: F.slice("words", start, size),
    )
    df = df.select(
        template.alias("template"), F.posexplode(ngrams).alias("offset", "gram")
    )
    return df.withColumn("hash", F.xxhash64("gram"))


def _extract_text_ngrams(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """Return one row per text ``position`` and n-gram size, with the ``words`` starting there and the n-gram ``hash``.

    The position after the last word has null hashes, and one of its rows is flagged ``is_end``.
    """
    words_with_sentinel = F.concat(
        _tokenize("text"), F.array(F.lit(None).cast("string"))
    )
    # A separate generator makes Spark evaluate the key and the words once per text instead of once per word.
    texts = select_keyed_texts(docs).select(
        F.inline_outer(F.array(F.struct("row", words_with_sentinel.alias("words"))))
    )
    shifted = [
        F.slice("words", shift + 1, F.size("words")).alias(f"word{shift}")
        for shift in range(sizes[-1])
    ]
    positions = texts.select(
        "row", F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "ahead")
    )
    words = [F.col(f"ahead.word{shift}") for shift in range(sizes[-1])]
    hashes = F.array(
        *(
            F.when(words[size - 1].isNotNull(), F.xxhash64(*words[:size]))
            for size in sizes
        )
    )
    ngrams = positions.select(
        "*", F.posexplode_outer(hashes).alias("size_number", "hash")
    )
    is_end = (words[0].isNull() & (F.col("size_number") == 0)).alias("is_end")
    return ngrams.select(
        "row",
        F.col("position").cast("long"),
        F.array(*words).alias("words"),
        "hash",
        is_end,
    )


def _merge_adjacent_diagonals(votes: DataFrame) -> DataFrame:
    """Group nearby diagonals into runs and collect each run's hits, sorted by text position."""
    diagonal_window = Window.partitionBy("row", "template").orderBy("diagonal")
    max_drift = F.least(
        F.col("template.length") * (1 - F.col("template.min_score")),
        F.lit(MAX_DIAGONAL_DRIFT),
    )
    starts_run = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > max_drift
    runs = votes.withColumn("starts_run", starts_run).withColumn(
        "run", F.count_if("starts_run").over(diagonal_window)
    )
    return runs.groupBy("row", "template", "run").agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    )


def _verify_spans(runs: DataFrame) -> DataFrame:
    """Score each span by the template words it matches in order, and keep those that reach ``min_score``."""
    ngram_size = F.col("template.gram_size")
    template_length = F.col("template.length")

    def build_state(
        matched_words: Column, text_end: Column, template_end: Column
    ) -> Column:
        fields = {
            "agreed": matched_words,
            "text_end": text_end,
            "template_end": template_end,
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def extend_alignment(state: Column, hit: Column) -> Column:
        text_end = hit["position"] + ngram_size
        template_end = hit["offset"] + ngram_size
        new_words = F.least(
            ngram_size,
            text_end - state["text_end"],
            template_end - state["template_end"],
        )
        next_state = build_state(state["agreed"] + new_words, text_end, template_end)
        return F.when(hit["agrees"] & (new_words > 0), next_state).otherwise(state)

    aligned = runs.withColumn(
        "walk",
        F.aggregate(
            "hits", build_state(F.lit(0), F.lit(0), F.lit(0)), extend_alignment
        ),
    )
    spans = aligned.withColumns(
        {"first_word": F.col("hits")[0]["position"], "end_word": F.col("walk.text_end")}
    )
    score = F.col("walk.agreed") / F.greatest(
        template_length, F.col("end_word") - F.col("first_word")
    )
    return spans.withColumn("score", score).filter("score >= template.min_score")
