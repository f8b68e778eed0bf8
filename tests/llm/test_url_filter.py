"""Test URL filtering and word segmentation. All hosts and URLs are synthetic."""

import math
import re
from collections import Counter
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicstats.llm import corpus, jobs, segmentation
from civicstats.llm.segmentation import (
    UNKNOWN_LETTER,
    UNKNOWN_WORD,
    segment_name,
    learn_lexicon,
    segment,
)
from civicstats.llm.url_filter import (
    SMOOTHING,
    classify_urls,
    classify_urls_by_topic,
    build_rule_table,
    train_url_model,
)
from tests.llm.samples import documents, with_clashing_columns
from tests.support import read_rows, collect_tuples

SPAM_WORDS = "casino poker bonus lucky jackpot pills cheap winner".split()
BENIGN_WORDS = "city library garden school museum weather recipe science".split()
NEUTRAL_WORDS = "online best world the my daily".split()
RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return learn_lexicon(
        documents(
            spark,
            enumerate(
                [
                    " ".join(SPAM_WORDS + BENIGN_WORDS + NEUTRAL_WORDS).title(),
                    "on line a",
                    None,
                ]
            ),
        )
    )


def reference_rule_match(url, rules):
    """Return the URL's host and path, the longest matching rule and that rule's verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host_and_path.split("/")[0])
    path = host_and_path[len(host) :]
    matches = [(0, None, None)]
    for verdict, rule in rules:
        domain = rule.split("/")[0]
        if f".{host}".endswith(f".{domain}") and path.startswith(rule[len(domain) :]):
            matches.append((len(rule), verdict, rule))
    return host, path, *max(matches)[:0:-1]


def generate_sites(seed, count):
    """Generate (url, is_blocked, words) tuples with distinct hosts."""
    random, sites = Random(seed), {}
    while len(sites) < count:
        topic_words = random.choice([SPAM_WORDS, BENIGN_WORDS, BENIGN_WORDS])
        words = random.sample(
            [*random.sample(topic_words, 2), random.choice(NEUTRAL_WORDS)], 3
        )
        path_word = random.choice(topic_words + NEUTRAL_WORDS)
        sites["".join(words)] = (
            f"https://{''.join(words)}.test/{path_word}",
            topic_words is SPAM_WORDS,
            [*words, "test", path_word],
        )
    return list(sites.values())


@settings(max_examples=200, deadline=None)
@given(
    st.text("ab", max_size=9),
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.floats(-25, -1)),
)
def test_viterbi_finds_maximum_likelihood_segmentation(name, log_probs):
    def log_likelihood(split):
        return sum(
            max(
                log_probs.get(word, -math.inf),
                UNKNOWN_WORD + UNKNOWN_LETTER * len(word),
            )
            for word in split
        )

    splits = (
        "".join(map("".join, zip(name, separators))).split()
        for separators in product(["", " "], repeat=len(name))
    )
    matches = [
        (start, len(word), log_probs[word])
        for word in log_probs
        for start in range(len(name))
        if name.startswith(word, start)
    ]
    best_split = segment_name(name, matches)
    assert "".join(best_split) == name and log_likelihood(best_split) == pytest.approx(
        max(map(log_likelihood, splits))
    )


def test_segments_names_into_known_words_and_unknown_substrings(spark, lexicon):
    expected = [
        ["cheap", "online", "casino"],
        ["my", "qzxv", "garden"],
        ["poker"] * 5_000,
        ["zzz"],
    ]
    names_df = spark.createDataFrame(
        [("".join(words),) for words in expected * 2], "name string"
    )
    assert [
        words for _, words in collect_tuples(segment(names_df, lexicon))
    ] == expected


def test_unseen_hosts_match_naive_bayes_scores_and_true_labels(spark, lexicon):
    sites = generate_sites(0, 400)
    training, held_out = sites[:300], sites[300:]
    rows = [
        *(site[:2] for site in training),
        *[training[0][:2]] * 500,
        ("https://casino.test/", None),
    ]
    model = train_url_model(
        spark.createDataFrame(rows, "url string, blocked boolean"), lexicon
    )
    pages_df = spark.createDataFrame([site[:1] for site in held_out], "url string")
    classified_df = classify_urls(pages_df, build_rule_table(spark, []), model)
    predictions = {
        url: prediction
        for url, *prediction in collect_tuples(classified_df, "url", "score", "verdict")
    }

    blocked_counts, allowed_counts = (
        Counter(word for site in training if site[1] is label for word in set(site[2]))
        for label in (True, False)
    )
    smoothing_term = SMOOTHING / (blocked_counts.total() + allowed_counts.total())
    num_blocked = sum(site[1] for site in training)
    for url, is_blocked, words in held_out:
        odds = (num_blocked + SMOOTHING) / (len(training) - num_blocked + 1 - SMOOTHING)
        odds *= math.prod(
            (blocked_counts[word] / blocked_counts.total() + smoothing_term)
            / (allowed_counts[word] / allowed_counts.total() + smoothing_term)
            for word in words
        )
        assert predictions[url] == [
            pytest.approx(odds / (1 + odds)),
            "block" if is_blocked else "allow",
        ]


def test_seed_words_generalize_to_co_occurring_words(spark, lexicon):
    sites = generate_sites(1, 400)
    seed_words = ["casino", "poker", "jackpot", "pills"]
    urls = [
        url
        for url, is_blocked, words in sites
        if not is_blocked or set(words[:3]) & set(seed_words)
    ]
    pages_df = spark.createDataFrame(
        [(url,) for url in [*urls, "http://luckybonuswinner.test"]], "url string"
    )
    classified_df = classify_urls_by_topic(
        pages_df, build_rule_table(spark, []), lexicon, seed_words
    )
    blocked_urls = {
        url
        for (url,) in collect_tuples(classified_df.filter("verdict = 'block'"), "url")
    }
    assert blocked_urls == {
        site[0] for site in sites if site[1] and site[0] in urls
    } | {"http://luckybonuswinner.test"}


@pytest.mark.parametrize("broadcast_size", [250_000, 0])
def test_applies_rules_to_edge_case_urls_and_preserves_extra_columns(
    spark, lexicon, monkeypatch, broadcast_size
):
    for module in (corpus, segmentation):
        monkeypatch.setattr(module, "BROADCAST_SIZE", broadcast_size)
    hosts = [
        "",
        *"net A.Example.NET example.net notexample.net internet example.com x.org É.org:80".split(),
    ]
    urls = [
        f"http://{host}{suffix}"
        for host in hosts
        for suffix in ("", "/", "/en/", "/EN/", "/de/1?/en/", "/fr/#", "?/")
    ]
    urls += [
        None,
        None,
        "",
        "example.net/",
        "://",
        "a://b://c.net/",
        "x://a\n.net/\n",
        f"x://a.net/{'city/' * 20_000}",
    ]
    rules = [*RULES, ("allow", "x.org/e"), ("block", "org/en/")]
    pages_df = with_clashing_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["address", "page", "host"], F.lit("extra"))
    )
    classified_df = classify_urls_by_topic(
        pages_df, build_rule_table(spark, rules), lexicon
    )
    expected = [
        (*match[:3], match[3] or "allow", "extra")
        for match in (reference_rule_match(url, rules) for url in urls)
    ]
    assert [
        row[1:]
        for row in collect_tuples(
            classified_df, "page_id", "host", "path", "rule", "verdict", "address"
        )
    ] == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert collect_tuples(jobs.url_verdicts(spark, str(tmp_path))) == []


def test_sample_verdicts_follow_rules_and_otherwise_block_only_spam_hosts(
    spark, sample_dir
):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        host, path, rule, verdict = reference_rule_match(page["url"], RULES)
        expected.append(
            (
                page["page_id"],
                host,
                path,
                rule,
                verdict or ("block" if "-" in host else "allow"),
            )
        )
    assert [
        row[:5] for row in collect_tuples(jobs.url_verdicts(spark, sample_dir))
    ] == sorted(expected)
