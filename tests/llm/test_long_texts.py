"""Test that processing long texts in windows bounds memory usage without changing results.

The credentials and insults in these tests are synthetic.
"""

import tracemalloc
from random import Random

import numpy as np
import pytest

from civicstats.llm import secret_scan, simhash, toxicity, words
from civicstats.llm.secret_examples import build_context_text, generate_examples
from civicstats.llm.secret_features import Featurizer
from civicstats.llm.words import WINDOW_CHARACTERS, WordTokenizer
from tests.llm.samples import documents, generate_prose
from tests.llm.test_simhash import reference_fingerprint, signed
from tests.support import collect_tuples

TEXT_FRAGMENTS = [
    "a",
    "Bc",
    "word",
    "x" * 70,
    "é",
    "漢字",
    "=",
    "!",
    " ",
    " ",
    "\n",
    " " * 50,
]
HUGE_TEXT_LENGTH = 10_000_000


def generate_random_texts(seed):
    rng = Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 2, 5, 200])))
        for _ in range(40)
    ]


def measure_peak_megabytes(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def coder():
    return WordTokenizer()


@pytest.fixture(scope="module")
def tagging():
    return Featurizer(build_context_text()), secret_scan.fit_tagger(
        generate_examples([], 300)
    )


@pytest.mark.parametrize(
    "overlap, multiple, keep_symbols", [(0, 1, True), (3, 1, False), (0, 16, False)]
)
def test_each_word_is_assigned_to_exactly_one_window(
    coder, monkeypatch, overlap, multiple, keep_symbols
):
    monkeypatch.setattr(words, "WINDOW_CHARACTERS", 32)
    texts = generate_random_texts(overlap + multiple)

    def get_word_records(window):
        tokens = window.words
        text_indices = window.words.owners()
        ngrams = dict(zip(*tokens.grams(overlap + 1)))
        return [
            (
                window.first_text + text_index,
                window.first_word + pos - tokens.bounds[text_index],
                window.first_point
                + tokens.starts[pos]
                - tokens.text_starts[text_index],
                tokens.codes[pos],
                ngrams.get(pos),
            )
            for pos, text_index in enumerate(text_indices[: window.own])
        ]

    all_tokens = coder.split(texts, keep_symbols)
    windows = list(coder.windows(texts, overlap, multiple, keep_symbols))
    assert [
        word for window in windows for word in get_word_records(window)
    ] == get_word_records(words.Window(all_tokens, len(all_tokens.codes), 0))
    assert all(window.first_word % multiple == 0 for window in windows)


@pytest.mark.parametrize("window_bytes", [1, 7, 64])
def test_fingerprints_are_independent_of_window_size(monkeypatch, window_bytes):
    monkeypatch.setattr(simhash, "WINDOW_BYTES", window_bytes)
    for text in generate_random_texts(window_bytes):
        assert simhash._simhash(text.encode(), 3) == signed(reference_fingerprint(text))


def test_toxicity_sums_compression_gains_across_chunks(spark, coder):
    toxic_dictionary, clean_dictionary = (
        coder.split([word]).codes.tobytes() + bytes(range(16))
        for word in ("snarf", "please")
    )
    model = toxicity.ToxicityModel(
        toxic_dictionary, clean_dictionary, 3, (-3.0, 0.5, -0.1)
    )
    texts = [
        "snarf",
        f"{generate_prose(1, 333)} SNARF " * 400,
        "",
        f"{generate_prose(2, 50)} please",
    ]
    assert len(texts[1]) > 2 * WINDOW_CHARACTERS
    all_tokens = coder.split(texts)
    compression_stats = toxicity._DictionaryCompressors(
        toxic_dictionary, clean_dictionary
    ).tallies(all_tokens.codes, all_tokens.bounds, [3])
    expected = toxicity._sigmoid(
        toxicity._compute_features(compression_stats, [3])[:, 0] @ model.weights
    )
    scored_df = toxicity.score_toxicity(
        documents(spark, list(enumerate(texts))).coalesce(1), model
    )
    assert compression_stats[1, 1] > 400
    assert [
        score for _, score in collect_tuples(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)


@pytest.mark.parametrize("separator", ["\n", " "])
def test_secret_spans_across_window_boundaries_match_full_text_scan(
    tagging, monkeypatch, separator
):
    monkeypatch.setattr(secret_scan, "WINDOW_CHARACTERS", 97)
    monkeypatch.setattr(secret_scan, "CONTEXT_CHARACTERS", 200)
    text = separator.join(
        f'{generate_prose(seed, 5)}{separator}password = "Zq8{seed}xT4mW9pL2v"'
        for seed in range(60)
    )
    (expected_spans,) = secret_scan._decode_spans(*tagging, [text], [""])
    assert sum(span.start // 97 != (span.end - 1) // 97 for span in expected_spans) > 2
    assert secret_scan._predict_spans(*tagging, ["", text, ""], ["", "", ""]) == [
        [],
        expected_spans,
        [],
    ]


def test_memory_is_bounded_for_ten_million_character_line(coder, tagging):
    passage = generate_prose(3, 1000) + " "
    secret = "Zq81xT4mW9pL2v"
    text = passage * (HUGE_TEXT_LENGTH // len(passage)) + f'password = "{secret}"'
    encoded = text.encode()
    word_count, tokenize_peak_mb = measure_peak_megabytes(
        lambda: np.sum([window.own for window in coder.windows([text])])
    )
    _, simhash_peak_mb = measure_peak_megabytes(lambda: simhash._simhash(encoded, 3))
    (spans,), scan_peak_mb = measure_peak_megabytes(
        lambda: secret_scan._predict_spans(*tagging, [text], [""])
    )
    assert word_count == 1000 * (HUGE_TEXT_LENGTH // len(passage)) + 2
    assert text[spans[-1].start : spans[-1].end] == secret
    assert max(tokenize_peak_mb, simhash_peak_mb, scan_peak_mb) < 40
