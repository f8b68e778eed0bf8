"""Extract the main content of raw web pages and split it into searchable chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.operators.documents import build_chunk_table
from civicstats.operators.partitioning import repartition_if_small
from civicstats.operators.site_templates import (
    MIN_PAGES,
    find_templates,
    parse_pages,
    strip_templates,
    with_texts,
)
from civicstats.sources.store import Store
from civicstats.sources.tables import read_table

__all__ = ["page_text_extract", "page_chunks", "site_template_blocks"]


def page_text_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    min_pages: int = MIN_PAGES,
    store_dir: str | None = None,
) -> DataFrame:
    """Extract each page's title and its headings and body as Markdown, removing scripts, navigation and boilerplate.

    Writes the extracted text to ``page_texts`` and the detected templates to ``site_templates``.
    """
    store = Store(spark, store_dir)
    return store.replace(
        "page_texts",
        strip_templates(*_load_pages_and_templates(store, data_dir, min_pages)),
    )


def page_chunks(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Split extracted page text at headings and other natural boundaries, and write the chunks to ``page_chunks``.

    Extraction is skipped if ``page_texts`` already exists in the store.
    """
    store = Store(spark, store_dir)
    if not store.has("page_texts"):
        page_text_extract(spark, data_dir, store_dir=store.root)
    column_mapping = {"site": "org_code", "url": "file_path", "page_id": "upload_id"}
    texts = store.read("page_texts").withColumn(
        "file_name", F.format_string("page%d", "page_id")
    )
    chunks = build_chunk_table(texts.withColumnsRenamed(column_mapping))
    chunks = chunks.withColumnsRenamed(
        {upload_col: page_col for page_col, upload_col in column_mapping.items()}
    )
    return store.replace("page_chunks", chunks.drop("file_name"))


def site_template_blocks(
    spark: SparkSession,
    data_dir: str,
    *,
    min_pages: int = MIN_PAGES,
    store_dir: str | None = None,
) -> DataFrame:
    """Return each site's detected template blocks with their page region, page count and detection reason."""
    parsed, templates = _load_pages_and_templates(
        Store(spark, store_dir), data_dir, min_pages
    )
    return with_texts(templates, parsed).select(
        "site", "region", "text", "pages", "reason"
    )


def _load_pages_and_templates(
    store: Store, data_dir: str, min_pages: int
) -> tuple[DataFrame, DataFrame]:
    parsed = parse_pages(
        repartition_if_small(read_table(store.spark, data_dir, "pages"), "page_id")
    )
    return parsed, store.replace("site_templates", find_templates(parsed, min_pages))
