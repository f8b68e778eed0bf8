"""Data profiling for loaded tables: inventories, samples, column profiles and generated descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.periods import is_before
from civicstats.functions.text import is_blank
from civicstats.operators import profiling
from civicstats.operators.joins import lookup
from civicstats.operators.measures import SLOTS, VALUE_SLOTS
from civicstats.operators.partitioning import (
    materialize_in_small_tasks,
    repartition_if_small,
)
from civicstats.operators.ranking import top_n_per_group
from civicstats.operators.semantic import expand_by_series
from civicstats.operators.summaries import find_heavy_hitters, summarize
from civicstats.plans.files import read_current_downloads
from civicstats.plans.series import statistics
from civicstats.sources.csv_files import parse_files, extract_repaired_rows
from civicstats.sources.model import read_model
from civicstats.sources.store import Store
from civicstats.sources.tables import read_table

__all__ = [
    "table_inventory",
    "raw_table_preview",
    "csv_column_profile",
    "describe_from_table_data",
    "column_top_values",
    "column_profile_approx",
    "column_profile_refresh",
]

TABLE = ["org_code", "series"]
AUDIT_TABLE = "DATASET_CATALOG"
SUMMARIES = "column_summaries"

# 2^14 registers estimate a distinct count within 0.8% (one standard error).
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def table_inventory(
    spark: SparkSession, data_dir: str, *, schema: str = "PUBLIC"
) -> DataFrame:
    """List each database's base tables with their comments and loaded row counts, excluding the audit table."""
    tables_by_series: dict[str, list[dict]] = {}
    for table_name, series_names in (
        read_model(spark, data_dir).series_by_table().items()
    ):
        for name in series_names:
            tables_by_series.setdefault(name, []).append({"table_name": table_name})
    rows = expand_by_series(
        read_table(spark, data_dir, "stat_rows"), tables_by_series, "table_name: string"
    )
    counts = rows.groupBy("org_code", "table_name").agg(F.count("*").alias("row_count"))
    tables = read_table(spark, data_dir, "catalog_tables").filter(
        (F.col("table_schema") == schema)
        & (F.col("table_type") == "BASE TABLE")
        & (F.col("table_name") != AUDIT_TABLE)
    )
    return lookup(tables, counts, ["org_code", "table_name"]).select(
        "table_id", "org_code", "table_name", "table_comment", "row_count"
    )


def raw_table_preview(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the earliest loaded rows for each organisation and series, with the table's total row count."""
    rows = read_table(spark, data_dir, "stat_rows")
    row_counts = rows.groupBy(*TABLE).agg(F.count("*").alias("table_rows"))
    preview = top_n_per_group(rows, TABLE, ["loaded_at", *SLOTS], limit, "preview_no")
    return preview.join(row_counts, TABLE).select(
        *TABLE, "preview_no", "table_rows", *SLOTS
    )


def csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the current downloads: row, blank and distinct counts, min/max and numeric share."""
    column_key = ["fetch_id", *profiling.COLUMN_KEY]
    profiles = profiling.profile_columns(
        _count_download_cells(spark, data_dir, ["fetch_id"]), column_key
    ).select(
        *column_key,
        "row_count",
        "blank_count",
        "distinct_count",
        "min_text",
        "max_text",
        "numeric_share",
    )
    return materialize_in_small_tasks(profiles, "profiles")


def describe_from_table_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate Japanese descriptions of each current download and its columns from a full scan of its rows."""
    table_key = ["fetch_id", "org_code"]
    counts = materialize_in_small_tasks(
        _count_download_cells(spark, data_dir, table_key), "cells"
    )
    return profiling.describe_from_counts(counts, table_key)


def column_top_values(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """Return the most frequent values per column of each loaded series, for use as samples and filter candidates."""
    cells = read_table(spark, data_dir, "stat_rows").unpivot(
        TABLE, list(SLOTS), "column_name", "cell"
    )
    column_key = [*TABLE, "column_name"]
    counts = cells.groupBy(*column_key, "cell").agg(F.count("*").alias("frequency"))
    return profiling.top_values(counts, column_key, limit).select(
        *column_key, "value_rank", F.col("cell").alias("cell_text"), "frequency"
    )


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min/max, distinct count, median and 95th percentile for each series' value columns.

    Distinct counts and quantiles are approximated with fixed-size sketches, so raw values are not shuffled.
    """
    profiles = (
        statistics(spark, data_dir)
        .groupBy("series")
        .agg(F.array(*map(_build_column_sketch, VALUE_SLOTS)).alias("slots"))
    )
    return profiles.select("series", F.inline("slots")).filter(F.col("cells") > 0)


def column_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = "2020-01-01",
    store_dir: str | None = None,
) -> DataFrame:
    """Incrementally track heavy hitters (over 0.1% of values) in each series' columns using compact stored summaries.

    Version 1 covers the rows loaded before ``since``, and version 2 adds the rest as a second load. ``estimate``
    comes from that version's summary and undercounts the exact ``frequency`` by at most 0.1% of the column's
    ``cells``. Blank cells are ignored.
    """
    store = Store(spark, store_dir)
    rows = read_table(spark, data_dir, "stat_rows")
    initial_rows = rows.filter(is_before("loaded_at", since))
    incremental_rows = rows.filter(~is_before("loaded_at", since))
    profile_v1 = find_heavy_hitters(
        summarize_load(store, "first", initial_rows),
        _unpivot_non_blank_cells(initial_rows),
    )
    profile_v2 = find_heavy_hitters(
        summarize_load(store, "second", incremental_rows),
        _unpivot_non_blank_cells(rows),
    )
    return profile_v1.select(F.lit(1).alias("profile_version"), "*").union(
        profile_v2.select(F.lit(2), "*")
    )


def summarize_load(store: Store, load_name: str, rows: DataFrame) -> DataFrame:
    """Merge the statistical rows of a named load into ``column_summaries``, and return the summary as of that load.

    Earlier rows are not rescanned. The load name is committed with the summary, so replaying a load is idempotent.
    """
    if not load_name:
        raise ValueError("A load needs a name by which it can be recognised.")
    versions = store.live_folders(SUMMARIES)
    if matching_versions := [
        version for version in versions if version.tag == load_name
    ]:
        return store.read(SUMMARIES, matching_versions)
    latest_summary = store.read(SUMMARIES, versions[-1:]) if versions else None
    return store.append(
        SUMMARIES,
        summarize(_unpivot_non_blank_cells(rows), latest_summary),
        tag=load_name,
    )


def _unpivot_non_blank_cells(rows: DataFrame) -> DataFrame:
    return rows.unpivot("series", SLOTS, "column_name", "cell_text").filter(
        ~is_blank("cell_text")
    )


def _build_column_sketch(slot: str) -> Column:
    value_col = f"{slot}_real"
    quantiles = F.percentile_approx(value_col, [0.5, 0.95], QUANTILE_ACCURACY)
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(
        F.when(F.col(slot).isNotNull(), F.xxhash64(slot)), DISTINCT_SKETCH_BITS
    )
    return F.struct(
        F.lit(slot).alias("column_name"),
        F.count(slot).alias("cells"),
        F.count(value_col).alias("numeric_cells"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
        F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        quantiles[0].alias("median_value"),
        quantiles[1].alias("p95_value"),
    )


def _count_download_cells(
    spark: SparkSession, data_dir: str, table_key: list[str]
) -> DataFrame:
    files = repartition_if_small(
        read_current_downloads(spark, data_dir), "fetch_id"
    ).select(*table_key, "content")
    blocks = parse_files(files).filter(F.size("records") > 0)
    return profiling.count_cells(
        extract_repaired_rows(blocks, *table_key, "header", with_header=True), table_key
    )
