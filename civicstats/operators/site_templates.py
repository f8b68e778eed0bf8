"""Remove website boilerplate by counting the HTML blocks that repeat across pages.

Markup alone misses most boilerplate because menus, notices and advertisements are often plain ``div`` elements.
Instead, blocks are counted across all pages, and *regions* (their locations in the DOM tree) are classified by their
typical content (based on Yi, Liu and Li, KDD 2003). Only hashes and lengths are aggregated, and partial aggregation
and salted joins prevent data skew on large sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.functions.html_blocks import blocks_to_markdown, extract_html_blocks
from civicstats.operators.joins import lookup
from civicstats.sources.scratch import materialize

MIN_PAGES = 3
BLOCK_KEY = ["site", "region", "wording"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's ``html`` into ``blocks`` and materialize them with its ``page_id``, ``url`` and ``site``.

    ``site`` is the lowercase host, or ``''`` if missing. ``edition`` is a content hash shared by duplicate pages.
    """
    site = F.lower(
        F.regexp_extract(
            F.coalesce("url", F.lit("")), r"://(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )
    parsed_pages = pages.select(
        "page_id",
        "url",
        site.alias("site"),
        extract_html_blocks(F.col("html")).alias("blocks"),
    )
    return materialize(
        parsed_pages.withColumn("edition", F.xxhash64("blocks.text")), "pages"
    )


def find_templates(parsed_pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return each site's template blocks as ``BLOCK_KEY`` columns with a page count (``pages``) and a ``reason``.

    A block is ``on most pages`` if it appears on at least half of the site's pages and on at least ``min_pages``.
    It is ``in a side region`` if at least half of the block occurrences in its region are links or blocks found on
    ``min_pages`` or more pages across all sites, which catches rotating notices. The region with the most distinct
    text is the site's main content and is never a side region. If most of its text appears on most pages, the pages
    are near-duplicates and the content is retained. Duplicate pages are counted once.
    """
    occurrences = _explode_blocks(parsed_pages)
    distinct_page_count = F.count_distinct("edition")
    blocks = occurrences.groupBy(*BLOCK_KEY, "characters").agg(
        distinct_page_count.alias("pages"), F.max("is_link").alias("is_link")
    )
    frequent_hashes = (
        occurrences.groupBy("wording")
        .agg(distinct_page_count.alias("shared"))
        .filter(F.col("shared") >= min_pages)
    )
    site_page_counts = parsed_pages.groupBy("site").agg(
        distinct_page_count.alias("site_pages")
    )
    blocks = lookup(
        lookup(materialize(blocks, "blocks"), frequent_hashes, "wording"),
        site_page_counts,
        "site",
    )
    pages = F.col("pages")
    flags = {
        "is_common": (pages >= min_pages) & (2 * pages >= F.col("site_pages")),
        "is_stock": F.col("is_link") | F.col("shared").isNotNull(),
    }
    blocks = materialize(blocks.withColumns(flags), "traits")

    def has_weighted_majority(flag_col: str, weight: Column) -> Column:
        return 2 * F.sum(F.when(F.col(flag_col), weight).otherwise(0)) >= F.sum(weight)

    regions = blocks.groupBy("site", "region").agg(
        F.sum(F.when(F.col("is_link"), 0).otherwise(F.col("characters"))).alias(
            "own_text"
        ),
        has_weighted_majority("is_stock", pages).alias("is_side"),
        has_weighted_majority("is_common", pages * F.col("characters")).alias(
            "is_copied"
        ),
    )
    content_regions = regions.groupBy("site").agg(
        F.max(F.struct("own_text", "region"))["region"].alias("content")
    )
    is_content = F.col("region") == F.col("content")
    reason = F.when(
        F.col("is_common") & ~(is_content & F.col("is_copied")), "on most pages"
    )
    reason = reason.when(F.col("is_side") & ~is_content, "in a side region")
    classified_blocks = lookup(
        blocks, lookup(regions, content_regions, "site"), ["site", "region"]
    )
    return classified_blocks.select(*BLOCK_KEY, "pages", reason.alias("reason")).dropna(
        subset="reason"
    )


def with_texts(templates: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Add the ``text`` of each template block for manual review."""
    texts = (
        lookup(_explode_blocks(parsed_pages), templates, BLOCK_KEY, "left_semi")
        .select(*BLOCK_KEY, "text")
        .distinct()
    )
    return templates.join(texts, BLOCK_KEY)


def strip_templates(parsed_pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Remove template blocks and return each page's ``title`` and remaining ``full_text`` as Markdown.

    ``templates`` may come from other pages of the same sites. ``full_text`` is ``''`` for a page without text.
    """
    template_positions = lookup(
        _explode_blocks(parsed_pages).select("page_id", "position", *BLOCK_KEY),
        templates,
        BLOCK_KEY,
        "left_semi",
    )
    template_positions = template_positions.groupBy("page_id").agg(
        F.collect_list("position").alias("dropped")
    )
    pages = parsed_pages.join(template_positions, "page_id", "left").withColumn(
        "dropped", F.coalesce("dropped", F.array())
    )
    content_positions = F.array_except(
        F.transform("blocks", lambda _, position: position), "dropped"
    )
    return pages.select(
        "page_id",
        "site",
        "url",
        F.get(F.filter("blocks", lambda block: block["kind"] == "title"), 0)[
            "text"
        ].alias("title"),
        blocks_to_markdown(
            F.transform(content_positions, lambda position: F.col("blocks")[position])
        ).alias("full_text"),
        F.size("dropped").alias("template_blocks"),
    )


def _explode_blocks(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages into one row per non-title block, adding a hash of its text as ``wording``."""
    blocks = parsed_pages.select(
        "page_id", "site", "edition", F.posexplode("blocks").alias("position", "block")
    )
    blocks = blocks.select(*blocks.columns[:-1], "block.*").filter(
        F.col("kind") != "title"
    )
    return blocks.withColumns(
        {"wording": F.xxhash64("text"), "characters": F.length("text")}
    )
