"""Ingest the resources in the portal listing into all-string tables and an audit catalog.

By default, recorded responses are read from the ``portal_downloads`` table instead of the network. To override
this, pass a ``fetcher``: a function that maps a DataFrame of ``url`` to responses with ``url``, ``http_status``,
``redirect_to`` and ``content``, such as :class:`civicstats.sources.http.HttpFetcher`. Its responses are
persisted in the store, and later jobs on that store reuse them without downloading again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.json_text import typed_literal
from civicstats.functions.text import is_blank
from civicstats.operators.joins import lookup
from civicstats.operators.measures import SLOTS
from civicstats.operators.partitioning import repartition_if_small
from civicstats.operators.ranking import latest_per_key
from civicstats.operators.redirects import is_on_hosts, resolve_urls
from civicstats.sources import manifest
from civicstats.sources.csv_files import ENCODINGS, parse_files, count_repairs
from civicstats.sources.manifest import LISTING_ORDER, RESOURCE_TEXT_COLUMNS
from civicstats.sources.model import ModelEntry, SemanticModel, read_model
from civicstats.sources.raw_tables import FILE_METADATA_COLUMNS, RawTables
from civicstats.sources.scratch import materialize
from civicstats.sources.store import Store
from civicstats.sources.tables import read_table

__all__ = [
    "portal_ingest",
    "portal_ingest_rerun",
    "manifest_resources",
    "resource_table_names",
    "resource_fetch",
    "ingest_summary",
    "portal_series_rows",
    "loaded_table_read",
]

Fetcher = Callable[[DataFrame], DataFrame]

PORTAL_HOSTS = ("data.portal.example",)
TABLE_KEY = ("org_code", "table_name")
MAX_MESSAGE_LENGTH = 500
CATALOG_COLUMNS = (
    *LISTING_ORDER,
    "org_code",
    *RESOURCE_TEXT_COLUMNS,
    "table_name",
    "ingest_status",
    "row_count",
    "ingest_message",
)
SAMPLE_TABLES = ("S201_TRAM_USE", "S101_RESIDENTS", "WIRELESS_POINTS")
# The art museum is on the dashboard but not in the semantic model, so its table and headers are defined here.
ART_MUSEUM = (
    ModelEntry("art_museum", "table", "art_museum", source_name="S403_GALLERY_ENTRIES"),
    ModelEntry("art_museum.year", "dimension", "art_museum", "stat_year", "年度"),
    ModelEntry(
        "art_museum.visitors", "fact", "art_museum", "value1", "入館者総数【人】"
    ),
)


def manifest_resources(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Return one row per listed resource, flagged ``loadable`` if it is a CSV file with a URL.

    Pages without a package list are quarantined in ``unreadable_pages``.
    """
    pages = read_table(spark, data_dir, "portal_pages")
    Store(spark, store_dir).replace(
        "unreadable_pages", manifest.unreadable_pages(pages)
    )
    return manifest.extract_resources(pages).withColumn(
        "loadable", manifest.is_csv() & ~is_blank("resource_url")
    )


def resource_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV resource's table name, how many in its organisation share it, and whether it is listed last."""
    resources = _read_named_resources(spark, data_dir)
    position = F.struct(*LISTING_ORDER)
    name_stats = resources.groupBy(*TABLE_KEY).agg(
        F.count("*").alias("claimants"), F.max(position).alias("last")
    )
    return lookup(resources, name_stats, TABLE_KEY, costly=True).select(
        *LISTING_ORDER,
        "org_code",
        "name_rule",
        "table_name",
        "claimants",
        (position == F.col("last")).alias("is_last"),
    )


def resource_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    hosts: Sequence[str] = PORTAL_HOSTS,
    fetcher: Fetcher | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Fetch every listed CSV URL, following redirects on the allowed hosts, and return each outcome.

    File contents are written to ``fetched_files``, deduplicated by final URL.
    """
    store = Store(spark, store_dir)
    urls = manifest.get_resource_urls(
        manifest.extract_csv_resources(read_table(spark, data_dir, "portal_pages"))
    )
    responses = _get_responses(store, data_dir, urls, fetcher)
    status = F.col("http_status")
    outcome = (
        F.when(~is_on_hosts("final_url", hosts), "blocked")
        .when(status.isNull(), "unanswered")
        .when(F.col("redirect_to").isNotNull(), "too_many_redirects")
        .when(status == 200, "ok")
        .otherwise("http_error")
    )
    resolved = resolve_urls(
        urls, responses, follows=is_on_hosts("url", hosts) & status.isNotNull()
    )
    outcomes = store.replace("fetch_outcomes", resolved.withColumn("outcome", outcome))
    successful_ids = (
        outcomes.filter(F.col("outcome") == "ok").select("fetch_id").distinct()
    )
    fetched = responses.join(successful_ids, "fetch_id", "left_semi")
    size = F.length("content").cast("long").alias("content_bytes")
    files = store.replace(
        "fetched_files",
        fetched.select("fetch_id", F.col("url").alias("final_url"), size, "content"),
    )
    return lookup(
        outcomes, files.select("final_url", "content_bytes"), "final_url"
    ).select("url", "outcome", "final_url", "redirects", "content_bytes")


def portal_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    encodings: Sequence[str] = ENCODINGS,
    fetcher: Fetcher | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Load every CSV file that the portal lists into all-string tables and return the audit catalog.

    If an organisation's resources share a table name, the last successfully loaded one in listing order is
    published. A failed resource is recorded and leaves its table unchanged. Read the tables with
    ``RawTables(store, TABLE_KEY).read(org_code, table_name)``. The job also writes
    ``dataset_catalog`` and the JSON ``ingest_totals``. A rerun parses only new downloads.
    """
    store = Store(spark, store_dir)
    tables = RawTables(store, TABLE_KEY, encodings)
    resources = _read_named_resources(spark, data_dir)
    audited = _audit_resources(store, data_dir, resources, fetcher, tables.load)
    is_ok = F.col("ingest_status") == "OK"
    is_missing_table_name = is_ok & (F.col("table_name") == "")
    message = (
        F.when(F.col("ingest_status") == "NOT_RUN", "")
        .when(
            is_missing_table_name,
            "neither the resource nor its package gives a table name",
        )
        .when(is_ok, F.col("resource_name"))
        .otherwise(F.coalesce("message", _response_error_message()))
    )
    audited = audited.withColumns(
        {
            "ingest_status": F.when(is_missing_table_name, "ERROR").otherwise(
                F.col("ingest_status")
            ),
            "row_count": F.when(is_missing_table_name, 0).otherwise(F.col("row_count")),
            "ingest_message": message.substr(1, MAX_MESSAGE_LENGTH),
        }
    )
    catalog = store.replace(
        "dataset_catalog",
        audited.select(*dict.fromkeys([*CATALOG_COLUMNS, *FILE_METADATA_COLUMNS])),
    )
    tables.publish(
        latest_per_key(
            catalog.filter(F.col("ingest_status") == "OK"), TABLE_KEY, *LISTING_ORDER
        )
    )
    tables.compact_if_wasteful()
    store.replace(
        "ingest_totals", catalog.agg(*_status_totals(F.lit(1))), file_format="json"
    )
    return catalog.select(*CATALOG_COLUMNS)


def ingest_summary(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Count resources and loadable rows per organisation and ingest status, without loading any table.

    Writes one JSON line per organisation to ``ingest_totals_by_org`` with its ok, error, skip and total counts.
    """
    store = Store(spark, store_dir)
    resources = manifest.extract_csv_resources(
        read_table(spark, data_dir, "portal_pages")
    )

    def count_rows(contents: DataFrame, successful_ids: DataFrame) -> DataFrame:
        files = contents.join(successful_ids, "fetch_id", "left_semi")
        return count_repairs(
            parse_files(repartition_if_small(files, "fetch_id")), "fetch_id"
        )

    audited = _audit_resources(store, data_dir, resources, None, count_rows)
    rollup = store.replace("ingest_summary", status_rollup(audited))
    totals = rollup.groupBy("org_code").agg(*_status_totals(F.col("resources")))
    store.replace("ingest_totals_by_org", totals, file_format="json")
    return rollup


def portal_ingest_rerun(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load each URL's first download, then its latest, and report how its table changed.

    A recovered or revised file overwrites the whole table; a failed download leaves it unchanged.
    """
    tables = RawTables(Store(spark, store_dir), ["url"])
    responses = read_table(spark, data_dir, "portal_downloads").filter(
        F.col("redirect_to").isNull()
    )
    history = responses.groupBy("url").agg(
        F.min("fetch_id").alias("first_id"), F.max("fetch_id").alias("latest_id")
    )

    def load_downloads(fetch_id_col: str) -> DataFrame:
        fetch_ids = history.select("url", F.col(fetch_id_col).alias("fetch_id"))
        files = tables.load(responses.filter(F.col("http_status") == 200), fetch_ids)
        valid_files = fetch_ids.join(files.filter(F.col("status") == "OK"), "fetch_id")
        tables.publish_newest(valid_files)
        return valid_files

    initial_hashes = load_downloads("first_id").select(
        "url", F.col("content_hash").alias("hash_before")
    )
    load_downloads("latest_id")
    outcome = (
        F.when(F.col("fetch_id").isNull(), "absent")
        .when(F.col("fetch_id") != F.col("latest_id"), "kept")
        .when(F.col("hash_before").isNull(), "created")
        .when(F.col("hash_before") == F.col("content_hash"), "unchanged")
        .otherwise("replaced")
    )
    changes = history.join(initial_hashes, "url", "left").join(
        tables.directory(), "url", "left"
    )
    return changes.select("url", outcome.alias("outcome"), "fetch_id", "row_count")


def portal_series_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    fetcher: Fetcher | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Ingest the portal and union the modelled tables and the art museum table into the ``stat_rows`` schema.

    The result is saved as ``stat_rows``, which feeds the reports and the dashboard. Cells are selected by the
    headers defined in the model; columns missing from a file are null.
    """
    store = Store(spark, store_dir)
    model = SemanticModel(read_model(spark, data_dir).entries + ART_MUSEUM)
    portal_ingest(spark, data_dir, fetcher=fetcher, store_dir=store.root)
    layouts = {
        table: [
            {"series": name, "wanted": [model.header(name, slot) for slot in SLOTS]}
            for name in names
        ]
        for table, names in model.series_by_table().items()
    }
    layout = typed_literal(
        layouts, "map<string, array<struct<series: string, wanted: array<string>>>>"
    )[F.col("table_name")]
    positions = F.transform(
        "wanted", lambda header: (F.array_position("header", header) - 1).cast("int")
    )
    tables = RawTables(store, TABLE_KEY)
    entries = (
        tables.directory()
        .select("*", F.inline(layout))
        .withColumn("positions", positions)
    )
    cells = (
        F.get("cells", F.col("positions")[index]).alias(slot)
        for index, slot in enumerate(SLOTS)
    )
    rows = tables.rows(entries).select(
        "org_code", "series", *cells, F.localtimestamp().alias("loaded_at")
    )
    return store.replace("stat_rows", rows, partition_by=["series"]).select(
        rows.columns
    )


def loaded_table_read(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = SAMPLE_TABLES,
    store_dir: str | None = None,
) -> DataFrame:
    """Ingest the whole portal, then read the named tables for every organisation that has them."""
    store = Store(spark, store_dir)
    portal_ingest(spark, data_dir, store_dir=store.root)
    return read_loaded_tables(store, names)


def read_loaded_tables(
    store: Store, names: Sequence[str], org_code: str | None = None
) -> DataFrame:
    """Return the ``headers`` and ``cells`` of every record in the named tables of a previously loaded store.

    No files are fetched or parsed. To read one organisation's table with its headers as column names, use
    ``RawTables(store, TABLE_KEY).read(org_code, name)``.
    """
    predicate = F.col("table_name").isin(list(names))
    if org_code is not None:
        predicate &= F.col("org_code") == org_code
    rows = RawTables(store, TABLE_KEY).rows_where(predicate)
    return rows.select(*TABLE_KEY, "row_no", F.col("header").alias("headers"), "cells")


def status_rollup(catalog: DataFrame) -> DataFrame:
    """Aggregate an audit catalog's resource and row counts by organisation and ingest status."""
    return catalog.groupBy("org_code", "ingest_status").agg(
        F.count("*").alias("resources"), F.sum("row_count").alias("total_rows")
    )


def load_responses(tables: RawTables, responses: DataFrame) -> DataFrame:
    """Load the downloaded files and return each response's file metadata and ``failure`` reason, if any."""
    files = tables.load(responses.filter(F.col("http_status") == 200))
    results = responses.select("url", "fetch_id", "http_status", "redirect_to").join(
        files, "fetch_id", "left"
    )
    failure = F.when(
        ~F.col("status").eqNullSafe("OK"),
        F.coalesce("message", _response_error_message()),
    )
    return results.select("url", *FILE_METADATA_COLUMNS, failure.alias("failure"))


def _response_error_message() -> Column:
    """Build the error message for an unsuccessful response."""
    return (
        F.when(F.col("redirect_to").isNotNull(), "too many redirects")
        .when(F.col("http_status").isNull(), "no answer")
        .otherwise(F.concat(F.lit("HTTP status "), F.col("http_status").cast("string")))
    )


def _read_named_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    resources = manifest.extract_csv_resources(
        read_table(spark, data_dir, "portal_pages")
    )
    return manifest.with_table_names(
        resources, read_table(spark, data_dir, "table_name_map")
    )


def _get_responses(
    store: Store, data_dir: str, urls: DataFrame, fetcher: Fetcher | None
) -> DataFrame:
    """Run ``fetcher`` if given, then return the stored responses, falling back to ``portal_downloads``."""
    if fetcher is not None:
        last_id = (
            store.read("downloads").agg(F.max("fetch_id")).first()[0]
            if store.has("downloads")
            else None
        )
        fetch_id = F.monotonically_increasing_id() + (last_id or 0) + 1
        store.append(
            "downloads",
            fetcher(urls).withColumns(
                {"fetch_id": fetch_id, "fetched_at": F.localtimestamp()}
            ),
        )
    return (
        store.read("downloads")
        if store.has("downloads")
        else read_table(store.spark, data_dir, "portal_downloads")
    )


def _audit_resources(
    store: Store,
    data_dir: str,
    resources: DataFrame,
    fetcher: Fetcher | None,
    process_files: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Add ``ingest_status``, ``row_count`` and any other file metadata from ``process_files`` to each resource.

    ``process_files`` receives the response contents and the distinct fetch IDs of the successfully resolved URLs.
    """
    urls = manifest.get_resource_urls(resources)
    responses = _get_responses(store, data_dir, urls, fetcher)
    resolved = materialize(resolve_urls(urls, responses), "resolved")
    successful_ids = (
        resolved.filter(F.col("http_status") == 200).select("fetch_id").distinct()
    )
    files = process_files(responses.select("fetch_id", "content"), successful_ids)
    status = F.when(F.col("url") == "", "NOT_RUN").otherwise(
        F.coalesce("status", F.lit("ERROR"))
    )
    return lookup(
        resources, lookup(resolved, files, "fetch_id"), "url", costly=True
    ).withColumns(
        {"ingest_status": status, "row_count": F.coalesce("row_count", F.lit(0))}
    )


def _status_totals(weight: Column) -> list[Column]:
    def sum_by_status(*statuses: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("ingest_status").isin(*statuses), weight)), F.lit(0)
        )

    statuses = ("OK", "ERROR", "SKIP")
    return [
        *(sum_by_status(status).alias(status.lower()) for status in statuses),
        sum_by_status(*statuses).alias("total"),
    ]
