"""Allow or block web pages by URL, using explicit rules with a text classifier as the fallback.

Hosts and paths are segmented into words, which a multinomial naive Bayes model scores. All work is done once per
distinct address and letter run, so even a host with a third of the pages causes no task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.text import quoted
from civicstats.llm.corpus import broadcast_or_salted_join, sanitized_text
from civicstats.llm.segmentation import Lexicon, extract_letter_runs, segment
from civicstats.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Host keywords, one line per category: gambling, pornography, drugs, advertising and spam, and piracy.
BLOCKED_KEYWORDS = (
    "bets",
    "betting",
    "bookmaker",
    "casino",
    "casinos",
    "gambling",
    "jackpot",
    "lottery",
    "poker",
    "roulette",
    "slots",
    "adult",
    "erotic",
    "escort",
    "escorts",
    "hentai",
    "nude",
    "nudes",
    "porn",
    "porno",
    "xxx",
    "cialis",
    "pills",
    "steroids",
    "viagra",
    "ads",
    "adserver",
    "clickbait",
    "malware",
    "phishing",
    "popunder",
    "spam",
    "keygen",
    "torrent",
    "torrents",
    "warez",
)
# Additive smoothing pseudocount per word, split between the classes in proportion to their sizes.
SMOOTHING = 0.1

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "score", "host_words")


class UrlModel(NamedTuple):
    """The lexicon, a ``weight`` per ``word`` (positive favours blocking), vocabulary size and prior log odds."""

    lexicon: Lexicon
    weights: DataFrame
    size: int
    prior: float


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Pairs such as ``("block", "example.com/de/")`` as a table of ``verdict``, ``host`` and ``path``."""
    rows = [(verdict, *rule.partition("/")) for verdict, rule in rules]
    if any(verdict not in (ALLOW, BLOCK) for verdict, *_ in rows):
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}.")
    records = [
        {"verdict": verdict, "host": host, "path": slash + rest}
        for verdict, host, slash, rest in rows
    ]
    schema = pa.schema(dict.fromkeys(("verdict", "host", "path"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def tokenize_urls(pages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``host``, ``path``, ``host_words`` and ``words`` for each distinct ``address`` in the ``url`` column.

    ``words`` lists the host tokens followed by the path tokens.
    """
    addresses = materialize(pages.select(*_parse_url_columns()).distinct(), "addresses")
    host_runs = extract_letter_runs(F.col("host"))
    exploded_runs = F.posexplode(
        F.concat(host_runs, extract_letter_runs(F.col("path")))
    ).alias("place", "name")
    letter_runs = addresses.withColumn("host_names", F.size(host_runs)).select(
        "address", "host_names", exploded_runs
    )
    segments = materialize(segment(letter_runs, lexicon), "segments")
    total_chars = segments.agg(F.sum(F.length("name"))).first()[0] or 0

    def collect_ordered_words(condition: Column) -> Column:
        return F.flatten(
            F.sort_array(F.collect_list(F.when(condition, F.struct("place", "words"))))[
                "words"
            ]
        )

    word_aggs = {
        "host_words": collect_ordered_words(F.col("place") < F.col("host_names")),
        "words": collect_ordered_words(F.lit(True)),
    }
    tokenized = broadcast_or_salted_join(
        letter_runs, segments, total_chars, "name"
    ).groupBy("address")
    tokenized = addresses.join(
        tokenized.agg(*(expr.alias(name) for name, expr in word_aggs.items())),
        "address",
        "left",
    )
    return materialize(
        tokenized.withColumns(
            {name: F.coalesce(name, F.array()) for name in word_aggs}
        ),
        "worded",
    )


def train_url_model(examples: DataFrame, lexicon: Lexicon) -> UrlModel:
    """Train a model on rows with a ``url`` and a ``blocked`` label.

    Null labels are skipped, and an address with conflicting labels is treated as blocked.
    """
    labelled = examples.filter(F.col("blocked").isNotNull())
    labels = labelled.groupBy(_parse_url_columns()[0]).agg(
        F.max(F.col("blocked").cast("boolean")).alias("blocked")
    )
    return fit_naive_bayes(
        tokenize_urls(labelled, lexicon).join(labels, "address"), lexicon
    )


def fit_naive_bayes(addresses: DataFrame, lexicon: Lexicon) -> UrlModel:
    """Fit naive Bayes to all rows of a :func:`tokenize_urls` result with an added ``blocked`` label.

    Hosts and their words are deduplicated within each class, so that a large site cannot dominate the model.
    Without blocked examples the model blocks nothing.
    """
    blocked = F.col("blocked")
    distinct_words = addresses.select(
        "host", "blocked", F.explode("words").alias("word")
    ).distinct()
    counts = distinct_words.groupBy("word").agg(
        F.count_if(blocked).alias("bad"), F.count_if(~blocked).alias("good")
    )
    counts = materialize(counts, "word-counts")
    vocab_size, blocked_total, allowed_total = counts.agg(
        F.count("*"), F.zeroifnull(F.sum("bad")), F.zeroifnull(F.sum("good"))
    ).first()
    host_counts = (
        addresses.select("host", "blocked")
        .distinct()
        .agg(F.count_if(blocked), F.count_if(~blocked))
        .first()
    )
    smoothing = SMOOTHING / max(blocked_total + allowed_total, 1)
    weight = (
        F.log(
            (F.col("bad") / blocked_total + smoothing)
            / (F.col("good") / allowed_total + smoothing)
        )
        if blocked_total and allowed_total
        else F.lit(0.0)
    )
    prior = math.log((host_counts[0] + SMOOTHING) / (host_counts[1] + 1 - SMOOTHING))
    return UrlModel(
        lexicon, counts.select("word", weight.alias("weight")), vocab_size, prior
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel,
    addresses: DataFrame | None = None,
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``host_words`` columns.

    The host follows the first ``://`` in ``url``, with ASCII letters lowercased. The path follows the host, up to any
    ``?`` or ``#``. A rule from :func:`build_rule_table` matches its host and all subdomains by path prefix. The
    longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when its score, the
    predicted probability of the blocked class, exceeds 0.5.

    A URL that is null or lacks ``://`` gets an empty host and path, and is scored by the model's prior. Long URLs are
    not truncated, duplicate rows are preserved, and empty input gives empty output. Pass the :func:`tokenize_urls`
    result for these pages as ``addresses`` to avoid recomputing it.
    """
    addresses = tokenize_urls(pages, model.lexicon) if addresses is None else addresses
    words = addresses.select("address", F.explode("words").alias("word"))
    evidence = broadcast_or_salted_join(
        words, model.weights, model.size, "word"
    ).groupBy("address")
    # Sum as decimals so the result does not depend on row order.
    evidence = evidence.agg(
        F.sum(F.col("weight").cast("decimal(18,12)")).cast("double").alias("evidence")
    )
    score = 1 / (1 + F.exp(-model.prior - F.zeroifnull("evidence")))
    verdict = F.coalesce("verdict", F.when(score > 0.5, BLOCK).otherwise(ALLOW))
    classified = addresses.join(evidence, "address", "left").join(
        _match_rules(addresses, rules), "address", "left"
    )
    classified = materialize(
        classified.withColumns({"score": score, "verdict": verdict}).select(
            "address", *_OUTPUT_COLUMNS
        ),
        "judged",
    )

    passthrough_columns = [
        name for name in pages.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    total_chars = (
        classified.agg(F.sum(F.length("host") + F.length("path") + 1)).first()[0] or 0
    )
    keyed_pages = pages.select(
        F.struct(*map(quoted, passthrough_columns)).alias("page"),
        _parse_url_columns()[0],
    )
    return broadcast_or_salted_join(
        keyed_pages, classified, total_chars, "address"
    ).select("page.*", *_OUTPUT_COLUMNS)


def classify_urls_by_topic(
    pages: DataFrame,
    rules: DataFrame,
    lexicon: Lexicon,
    blocked_keywords: Sequence[str] = BLOCKED_KEYWORDS,
) -> DataFrame:
    """Run :func:`classify_urls` on unlabelled pages. The lexicon should include ``blocked_keywords``.

    Hosts containing a keyword are weakly labelled as blocked, and all others as allowed. From these labels the model
    learns other words associated with the same topics.
    """
    addresses = tokenize_urls(pages, lexicon)
    has_keyword = F.exists("host_words", lambda word: word.isin(*blocked_keywords))
    return classify_urls(
        pages,
        rules,
        fit_naive_bayes(addresses.withColumn("blocked", has_keyword), lexicon),
        addresses,
    )


def _parse_url_columns() -> list[Column]:
    """Return ``address`` (a join key hashed from host and path), ``host`` and ``path``, parsed from ``url``."""
    host, path = (
        F.regexp_extract(sanitized_text("url"), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = _lower_ascii(host)
    return [
        F.unhex(F.sha2(F.concat(host, path), 224)).alias("address"),
        host.alias("host"),
        path.alias("path"),
    ]


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each ``address`` that has a match.

    Each domain suffix of a host is joined to its rules' path lengths, and the path is truncated to each length. This
    avoids pairing an address with every rule for its host, so even millions of rules need only ordinary equi-joins.
    """
    rules = rules.select(
        _lower_ascii(F.col("host")).alias("domain"),
        F.col("path").alias("start"),
        "verdict",
    ).dropna()
    rules = rules.withColumn("rule", F.concat("domain", "start"))
    total_chars, max_depth = rules.agg(
        F.sum(F.length("rule") + 1), F.max(F.size(F.split("domain", r"\.")))
    ).first()
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("start")).alias("lengths")
    )
    domains = F.array_distinct(
        F.array(
            *(F.substring_index("host", ".", -n - 1) for n in range(max_depth or 1))
        )
    )
    candidates = addresses.select("address", "path", F.explode(domains).alias("domain"))
    candidates = broadcast_or_salted_join(
        candidates, prefix_lengths, total_chars or 0, "domain"
    ).withColumn("length", F.explode("lengths"))
    candidates = candidates.select(
        "address", F.concat("domain", F.left("path", "length")).alias("rule")
    )
    matches = broadcast_or_salted_join(
        candidates, rules.select("rule", "verdict").distinct(), total_chars or 0, "rule"
    )
    best_matches = matches.groupBy("address").agg(
        F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best")
    )
    return best_matches.select("address", "best.rule", "best.verdict")
