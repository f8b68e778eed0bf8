import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from civicstats.llm import jobs
from civicstats.llm.tiling import greedy_string_tiling
from civicstats.llm.words import WordTokenizer
from tests.llm.samples import documents
from tests.support import read_rows, collect_tuples

BENCHMARK_ITEM = " ".join(f"w{i}" for i in range(24))


def reference_tiles(item, text, min_match):
    """Compute greedy string tiling by brute force over all pairs of start positions."""
    item, text, tiles = list(item), list(text), []
    while True:
        best_match = (0, 0, 0)
        for item_start in range(len(item)):
            for text_start in range(len(text)):
                length = 0
                for item_token, text_token in zip(
                    item[item_start:], text[text_start : text_start + len(item)]
                ):
                    if item_token is None or item_token != text_token:
                        break
                    length += 1
                best_match = (
                    (item_start, text_start, length)
                    if length > best_match[2]
                    else best_match
                )
        item_start, text_start, length = best_match
        if length < min_match:
            return tiles
        item[item_start : item_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append(best_match)


def benchmark(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_tiling_matches_brute_force_reference(item, text, min_match):
    assert greedy_string_tiling(item, text, min_match) == reference_tiles(
        item, text, min_match
    )


def test_tokenizer_ignores_case_and_punctuation_and_respects_document_boundaries():
    words = WordTokenizer().split(["Élan, élan—ÉLAN 市電", "", "elan 42"])
    assert (
        words.bounds.tolist() == [0, 5, 5, 7]
        and len(set(words.codes[:3])) == 1
        and len(set(words.codes)) == 5
    )
    assert words.grams(2)[0].tolist() == [0, 1, 2, 3, 5]


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [normalize_text(row) for row in read_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id,)
        for doc_id, text in sorted(texts.items())
        if any(item in text for item in items)
    ]
    report = jobs.benchmark_contamination(spark, sample_dir)
    assert (
        expected and collect_tuples(report.filter("contaminated"), "doc_id") == expected
    )
