"""Infer a draft semantic model from the downloaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.numbers import is_number
from civicstats.functions.text import is_blank
from civicstats.operators.joins import lookup
from civicstats.operators.partitioning import co_locate, repartition_if_small, task_key
from civicstats.plans import series
from civicstats.plans.files import read_current_downloads
from civicstats.sources.csv_files import parse_files, extract_repaired_rows
from civicstats.sources.scratch import materialize
from civicstats.sources.store import Store

__all__ = ["semantic_model_draft"]

# Headers that publishers use for year and month columns.
YEAR_HEADERS = ("年次", "年度")
MONTH_HEADERS = ("月次", "年月")


def semantic_model_draft(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Infer a role, data type and total label for each column of every current download.

    A column is classified as ``year`` or ``month`` by its header, as ``fact`` if most non-blank values are numeric,
    and otherwise as ``dimension``. ``has_key`` is true if a table's non-fact columns uniquely identify its records.
    The draft is stored as ``draft_model``, with ``table``, ``dimension`` and ``fact`` entries.
    """
    files = repartition_if_small(
        read_current_downloads(spark, data_dir), "fetch_id"
    ).select("fetch_id", "content")
    blocks = parse_files(files).filter(F.col("status") == "OK")
    rows = materialize(
        extract_repaired_rows(blocks, "fetch_id", with_header=True), "records"
    )
    columns = materialize(_infer_column_roles(rows), "columns")
    sorted_columns = F.sort_array(F.collect_list(F.struct(columns.columns[1:])))
    tables = columns.groupBy("fetch_id").agg(sorted_columns.alias("columns"))
    key = F.filter("columns", lambda column: column.column_role != "fact")["column_pos"]
    duplicates = _find_files_with_duplicate_keys(
        rows, tables.select("fetch_id", key.alias("key")).filter(F.size("key") > 0)
    )
    tables = tables.join(duplicates, "fetch_id", "left").withColumn(
        "has_key", (F.size(key) > 0) & F.isnull("repeats")
    )

    entries = Store(spark, store_dir).replace(
        "draft_model", _build_model_entries(tables)
    )
    return entries.filter(F.col("entry_kind") != "table").select(
        "fetch_id",
        "column_pos",
        F.col("source_name").alias("column_name"),
        "column_role",
        "data_type",
        "total_member",
        "has_key",
    )


def _infer_column_roles(rows: DataFrame) -> DataFrame:
    cells = rows.select(
        "fetch_id", "row_no", F.posexplode("cells").alias("column_pos", "text")
    )
    cell = F.when(F.col("row_no") > 0, F.col("text"))
    total_labels = (
        F.when(F.bool_or(cell == label), label)
        for label in (series.TOTAL, series.ALL_FIRES)
    )
    column_stats = cells.groupBy("fetch_id", "column_pos").agg(
        F.count_if(~is_blank(cell)).alias("filled"),
        F.count_if(is_number(cell)).alias("numbers"),
        F.count_if(cell.contains(".") & is_number(cell)).alias("fractions"),
        F.coalesce(*total_labels).alias("total_member"),
    )
    headers = cells.filter(F.col("row_no") == 0).withColumnRenamed(
        "text", "column_name"
    )
    role = (
        F.when(F.col("column_name").isin(*YEAR_HEADERS), "year")
        .when(F.col("column_name").isin(*MONTH_HEADERS), "month")
        .when(2 * F.col("numbers") > F.col("filled"), "fact")
        .otherwise("dimension")
    )
    numeric_type = F.when(2 * F.col("fractions") > F.col("numbers"), "float").otherwise(
        "int"
    )
    data_type = F.when(role == "fact", numeric_type).otherwise("string")
    return column_stats.join(headers, ["fetch_id", "column_pos"]).select(
        "fetch_id",
        "column_pos",
        "column_name",
        role.alias("column_role"),
        data_type.alias("data_type"),
        F.when(role == "dimension", F.col("total_member")).alias("total_member"),
    )


def _find_files_with_duplicate_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return files with duplicates on the column positions in ``key``; ``repeats`` counts the duplicated keys."""
    records = lookup(rows.filter(F.col("row_no") > 0), keys, "fetch_id", "inner")
    key_values = F.transform("key", lambda position: F.get("cells", position)).alias(
        "values"
    )
    records = co_locate(records.select("fetch_id", key_values), "fetch_id", "values")
    duplicate_keys = (
        records.groupBy("fetch_id", "values", *task_key(records))
        .count()
        .filter(F.col("count") > 1)
    )
    return duplicate_keys.groupBy("fetch_id").agg(F.count("*").alias("repeats"))


def _build_model_entries(tables: DataFrame) -> DataFrame:
    """Build one model entry per table and per column, named by fetch ID and column position."""
    # The prepended null element produces the table-level entry.
    exploded = tables.select(
        "fetch_id", "has_key", F.inline(F.array_prepend("columns", F.lit(None)))
    )
    role = F.col("column_role")
    table_name = F.format_string("download_%d", "fetch_id")
    return exploded.select(
        F.concat_ws(".", table_name, "column_pos").alias("entry_name"),
        F.when(role.isNull(), "table")
        .when(role == "fact", "fact")
        .otherwise("dimension")
        .alias("entry_kind"),
        table_name.alias("series"),
        F.col("column_name").alias("source_name"),
        "data_type",
        F.when(role == "fact", "sum").alias("default_agg"),
        "total_member",
        "fetch_id",
        "column_pos",
        "column_role",
        "has_key",
    )
