"""Resolve redirect chains from a table of recorded HTTP responses."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.operators.joins import lookup
from civicstats.sources.scratch import materialize

MAX_REDIRECTS = 30


def resolve_urls(
    urls: DataFrame, responses: DataFrame, follows: Column | None = None
) -> DataFrame:
    """Resolve each ``url`` to the final response in its redirect chain.

    Uses the latest recorded response per URL. ``follows`` is an optional predicate on ``url`` and ``http_status``
    that selects the redirects to follow. Adds ``final_url``, the number of ``redirects`` followed, and the final
    response's ``fetch_id``, ``http_status`` and ``redirect_to``, which are null if it was never fetched.
    Response bodies are excluded from these joins; look them up by ``fetch_id`` afterwards.
    """
    latest = F.max(F.struct("fetch_id", "http_status", "redirect_to")).alias("latest")
    latest_responses = materialize(
        responses.groupBy("url").agg(latest).select("url", "latest.*"), "answers"
    )
    links = latest_responses.filter(F.col("redirect_to").isNotNull())
    links = links if follows is None else links.filter(follows)
    resolved = follow_links(
        urls,
        links.select("url", F.col("redirect_to").alias("final_url")),
        MAX_REDIRECTS,
    )
    return lookup(
        resolved,
        latest_responses.withColumnRenamed("url", "final_url"),
        "final_url",
        costly=True,
    )


def follow_links(urls: DataFrame, links: DataFrame, max_hops: int) -> DataFrame:
    """Follow ``links`` (``url``, ``final_url``) from each ``url`` for at most ``max_hops``, which also bounds cycles.

    The links are first self-joined into segments of about sqrt(max_hops) hops, which are then chained into full
    paths. Thirty hops take ten joins, only one of which involves ``urls``.
    """
    single_hops = links.withColumn("redirects", F.lit(1))
    segment_length = math.isqrt(max_hops)
    segments = materialize(
        reduce(_extend_paths, [single_hops] * segment_length), "redirects"
    )
    paths = reduce(
        _extend_paths,
        [segments] * (max_hops // segment_length)
        + [single_hops] * (max_hops % segment_length),
    )
    return _extend_paths(
        urls.select(
            "url", F.col("url").alias("final_url"), F.lit(0).alias("redirects")
        ),
        paths,
    )


def is_on_hosts(url_col: str, hosts: Sequence[str]) -> Column:
    """Return whether ``url_col`` holds an HTTPS URL on one of the ``hosts``."""
    return reduce(
        operator.or_,
        (F.col(url_col).startswith(f"https://{host}/") for host in hosts),
        F.lit(False),
    )


def _extend_paths(walks: DataFrame, onward: DataFrame) -> DataFrame:
    """Extend each path in ``walks`` with the path in ``onward`` that starts at its ``final_url``, if any."""
    return lookup(
        walks,
        onward.toDF("final_url", "next_url", "next_redirects"),
        "final_url",
        costly=True,
    ).selectExpr(
        "url",
        "coalesce(next_url, final_url) AS final_url",
        "redirects + coalesce(next_redirects, 0) AS redirects",
    )
