"""Streaming ingestion of portal downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicstats.plans.ingest import load_responses
from civicstats.sources.raw_tables import RawTables
from civicstats.sources.store import Store
from civicstats.streaming.runner import BATCH_BYTES, start_stream

__all__ = ["portal_ingest_stream"]


def portal_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    store_dir: str | None = None,
) -> DataFrame:
    """Ingest the available downloads and return response counts, failure counts and current table metadata per URL."""
    store = Store(spark, store_dir)
    start_portal_ingest(
        store, data_dir, interval=None, batch_bytes=batch_bytes
    ).awaitTermination()
    log_by_url = store.read("response_log").groupBy("url")
    catalog = RawTables(store, ["url"]).directory()
    tables = catalog.select(
        "url", "fetch_id", F.col("header").alias("headers"), "row_count"
    )
    return log_by_url.agg(
        F.count("*").alias("responses"), F.count("failure").alias("failures")
    ).join(tables, "url", "left")


def start_portal_ingest(
    store: Store,
    data_dir: str,
    interval: str | None = "1 hour",
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start a query that loads each URL's latest valid file into its raw table, logging errors to ``response_log``."""
    tables = RawTables(store, ["url"])

    def ingest_batch(responses: DataFrame, tag: str) -> None:
        load_results = load_responses(
            tables, responses.filter(F.col("redirect_to").isNull())
        )
        tables.publish_newest(
            store.append("response_log", load_results, tag=tag).filter(
                F.col("failure").isNull()
            )
        )
        store.defragment("response_log")
        tables.compact_if_wasteful()

    return start_stream(
        store, data_dir, "portal_downloads", ingest_batch, interval, batch_bytes
    )
