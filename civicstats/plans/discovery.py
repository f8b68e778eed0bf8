"""Discover candidate keys and relationships for a semantic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.text import is_blank
from civicstats.operators.inclusion import find_foreign_keys
from civicstats.operators.joins import lookup
from civicstats.operators.partitioning import repartition_if_small
from civicstats.operators.relationships import (
    infer_relationships,
    profile_relationships,
)
from civicstats.operators.unique_columns import find_minimal_keys
from civicstats.plans.files import read_current_downloads
from civicstats.sources.csv_files import parse_files, extract_repaired_rows
from civicstats.sources.model import read_model
from civicstats.sources.scratch import materialize
from civicstats.sources.store import Store
from civicstats.sources.tables import read_table

__all__ = ["table_key_discovery", "table_reference_discovery", "model_relationships"]


def table_key_discovery(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Find all minimal unique keys of each current download and store them as ``candidate_keys``.

    Cells are compared as exact strings, and records are deduplicated first. ``has_blanks`` flags keys that contain
    a blank value, which makes them poor primary keys. Column positions are zero-based.
    """
    headers, records = _load_headers_and_records(spark, data_dir)
    cells = records.select("table_id", F.posexplode("cells").alias("position", "cell"))
    blank_positions = (
        cells.filter(is_blank("cell"))
        .groupBy("table_id")
        .agg(F.collect_set("position").alias("blanks"))
    )
    keys = (
        find_minimal_keys(records)
        .join(headers, "table_id")
        .join(blank_positions, "table_id", "left")
    )
    candidate_keys = keys.select(
        F.col("table_id").alias("fetch_id"),
        F.array_join(F.col("key").cast("array<string>"), ",").alias("key_positions"),
        F.transform("key", lambda position: F.col("header")[position]).alias(
            "key_columns"
        ),
        "distinct_rows",
        F.coalesce(F.arrays_overlap("key", "blanks"), F.lit(False)).alias("has_blanks"),
    )
    return Store(spark, store_dir).replace("candidate_keys", candidate_keys)


def table_reference_discovery(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Find candidate foreign keys among each organisation's current downloads.

    A column qualifies if it has at least two distinct values and all of them occur in a unique column of another
    download, ignoring blanks. Each result includes the number of such ``parents`` and the parent with the lowest
    cardinality. The result is stored as ``candidate_references``.
    """
    headers, records = _load_headers_and_records(spark, data_dir)
    foreign_keys = find_foreign_keys(records, "org_code").join(headers, "table_id")
    references = lookup(
        foreign_keys,
        headers.toDF("parent_id", "parent_header"),
        "parent_id",
        "inner",
        costly=True,
    ).selectExpr(
        "table_id AS fetch_id",
        "column_pos",
        "header[column_pos] AS column_name",
        "distinct_count",
        "parents",
        "parent_id AS parent_fetch_id",
        "parent_pos",
        "parent_header[parent_pos] AS parent_name",
    )
    return Store(spark, store_dir).replace("candidate_references", references)


def model_relationships(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Infer joins between series from the model and profile their matches and fan-out per publisher.

    Series join on all shared dimension headers, so a new series only needs entries in the model. Unless the
    ``cardinality`` is ``one_to_one``, sums over the join are inflated. The result is stored as ``relationships``.
    """
    relationships = infer_relationships(read_model(spark, data_dir))
    profiles = profile_relationships(
        read_table(spark, data_dir, "stat_rows"), relationships
    )
    return Store(spark, store_dir).replace("relationships", profiles)


def _load_headers_and_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``header`` and distinct records of each parseable current download, keyed by ``table_id``."""
    files = repartition_if_small(read_current_downloads(spark, data_dir), "fetch_id")
    blocks = parse_files(
        files.selectExpr("fetch_id AS table_id", "org_code", "content")
    ).filter("status = 'OK'")
    rows = extract_repaired_rows(blocks, "table_id", "org_code", with_header=True)
    rows = rows.withColumn("is_header", F.col("row_no") == 0).drop("row_no").distinct()
    # Sort within partitions first so record IDs are deterministic across task retries.
    rows = rows.sortWithinPartitions(rows.columns).withColumn(
        "record_id", F.monotonically_increasing_id()
    )
    rows = materialize(rows, "records")
    return rows.filter("is_header").selectExpr(
        "table_id", "cells AS header"
    ), rows.filter("NOT is_header")
