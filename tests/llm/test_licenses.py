import re
from random import Random

import pytest

from civicstats.llm import jobs
from civicstats.llm.licenses import (
    MAX_DIAGONAL_DRIFT,
    LicenseTemplate,
    build_license_report,
    find_license_spans,
)
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import executed_plan, read_rows, collect_tuples

BASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_report(doc_id, text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def reference_spans(words, template, min_score):
    """Yield spans found by diagonal voting, comparing all text and template n-grams without hashing."""
    ngram_size = min(len(template), 3)
    max_drift = min(len(template) * (1 - min_score), MAX_DIAGONAL_DRIFT)
    runs = []
    candidates = (
        (pos, offset)
        for pos in range(len(words))
        for offset in range(len(template) - ngram_size + 1)
    )
    hits = [
        (pos, offset)
        for pos, offset in candidates
        if words[pos : pos + ngram_size] == template[offset : offset + ngram_size]
    ]
    for diagonal in sorted({pos - offset for pos, offset in hits}):
        if not runs or diagonal - runs[-1][-1] > max_drift:
            runs.append([])
        runs[-1].append(diagonal)
    for run in runs:
        votes = [hit for hit in hits if hit[0] - hit[1] in run]
        matched_words = 0
        text_end = 0
        template_end = 0
        for pos, offset in votes:
            if (
                new_words := min(
                    ngram_size,
                    pos + ngram_size - text_end,
                    offset + ngram_size - template_end,
                )
            ) > 0:
                matched_words = matched_words + new_words
                text_end = pos + ngram_size
                template_end = offset + ngram_size
        if (
            score := matched_words / max(len(template), text_end - votes[0][0])
        ) >= min_score:
            yield votes[0][0], text_end, score


def test_diagonal_voting_matches_brute_force_on_randomly_edited_notices(spark):
    rng = Random(0)
    vocabulary = [f"w{i}" for i in range(12)]
    texts = []
    template_specs = (1, 1.0), (2, 1.0), (4, 1.0), (12, 0.5), (25, 0.7), (60, 0.6)
    templates = [
        (rng.choices(vocabulary, k=length), min_score)
        for length, min_score in template_specs
    ]
    for _ in range(150):
        words = [
            word for template, _ in rng.choices(templates, k=3) for word in template
        ]
        for pos in rng.choices(range(len(words)), k=rng.randrange(8)):
            words[pos : pos + rng.randrange(3)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
        texts.append(words)
    expected = [
        (doc_id, template_id, *span)
        for doc_id, words in enumerate(texts)
        for template_id, template in enumerate(templates)
        for span in reference_spans(words, *template)
    ]
    license_templates = [
        LicenseTemplate("own", " ".join(words), min_score)
        for words, min_score in templates
    ]
    spans_df = find_license_spans(
        documents(spark, enumerate(map(" ".join, texts))), license_templates
    )
    assert collect_tuples(
        spans_df, "doc_id", "template", "first_word", "end_word", "score"
    ) == sorted(expected)
    assert sum(
        score < 1 for *_, score in expected
    ) > 50 and "Python" not in executed_plan(spans_df)


def test_merges_votes_shifted_to_nearby_diagonals_by_edits(spark):
    words = [f"w{i}" for i in range(30)]
    texts = [
        ["x", *words, *words],
        [*words[:10], "put", "in", *words[10:20], *words[21:]],
        [*words[:15], *generate_prose(1, 40).split(), *words[15:]],
        [*words[15:], *words[:15]],
        words[:23],
        [
            word
            for start in range(0, 30, 6)
            for word in (*words[start + 3 : start + 6], *words[start : start + 3])
        ],
    ]
    spans_df = find_license_spans(
        documents(spark, enumerate(map(" ".join, texts))),
        [LicenseTemplate("own", " ".join(words), 0.8)],
    )
    expected = [(0, 1, 31, 1), (0, 31, 61, 1), (1, 0, 31, 29 / 31)]
    assert (
        collect_tuples(spans_df, "doc_id", "first_word", "end_word", "score")
        == expected
    )


def test_labels_reworded_notice(spark):
    notice = """# Permission is hereby granted, free of charge, to any person or company obtaining a copy
                # of this software and associated documentation files (the "Software"), to deal in the Software"""
    report_df = build_license_report(
        documents(
            spark,
            enumerate([notice, "Licensed under CC BY-NC 4.0.", "a public license"]),
        )
    )
    expected = [(0, "", "mit"), (1, "cc-by", "cc-by,cc-by-nc"), (2, "", "")]
    assert collect_tuples(report_df, "doc_id", "base_labels", "labels") == expected


def test_handles_edge_case_rows(spark):
    texts = [
        "cc by cc by CC_BY",
        "cc",
        "cc\xa0by ÉCC by all rights\nRESERVED",
        "general public",
        "cc by " * 20_000,
    ]
    rows = [
        *make_edge_case_rows("(c) All Rights Reserved"),
        *enumerate(texts, 10),
        (4, "cc by"),
    ]
    report_df = build_license_report(with_clashing_columns(documents(spark, rows)))
    assert sorted(collect_tuples(report_df, *BASE_COLUMNS), key=repr) == sorted(
        (reference_report(*row) for row in rows), key=repr
    )


def test_accepts_empty_table_and_rejects_empty_template(spark):
    assert collect_tuples(build_license_report(documents(spark, []))) == []
    with pytest.raises(ValueError):
        find_license_spans(documents(spark, []), [LicenseTemplate("none", "?")])


def test_sample_report_matches_reference(spark, sample_dir):
    report_df = jobs.license_labels(spark, sample_dir)
    expected = sorted(
        reference_report(row["doc_id"], row["text"])
        for row in read_rows(sample_dir, "documents")
    )
    assert collect_tuples(
        report_df, *BASE_COLUMNS
    ) == expected and "Python" not in executed_plan(report_df)
