"""Catalog documentation: find and fill in missing table and column comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.text import is_blank
from civicstats.operators import descriptions
from civicstats.operators.descriptions import (
    COLUMN_KEY,
    Describer,
    Translator,
    filter_documentable,
    with_column_key,
)
from civicstats.operators.joins import lookup, never_broadcast
from civicstats.operators.ranking import latest_per_key
from civicstats.sources.scratch import materialize
from civicstats.sources.store import Store
from civicstats.sources.tables import read_table

__all__ = [
    "describe_database",
    "describe_database_overwrite",
    "catalog_comment_map",
    "undocumented_objects",
    "generate_descriptions",
    "validate_descriptions",
    "translate_descriptions",
    "merge_comments",
]


def describe_database(
    spark: SparkSession,
    data_dir: str,
    *,
    describer: Describer | None = None,
    translator: Translator | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Fill blank table and column comments with validated, translated descriptions, and return each object's status.

    By default, descriptions are read from ``description_replies`` and translated using ``translation_memory``.
    """
    results = _describe(
        spark, data_dir, describer, translator, store_dir, overwrite=False
    )
    return results.select(
        "table_id", "status", "tbl_updated", "cols_updated", "warnings", "table_comment"
    )


def describe_database_overwrite(
    spark: SparkSession,
    data_dir: str,
    *,
    describer: Describer | None = None,
    translator: Translator | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Regenerate all comments, overwriting existing ones, and summarise the run per organisation."""
    results = _describe(
        spark, data_dir, describer, translator, store_dir, overwrite=True
    )
    return results.groupBy("org_code").agg(
        F.count("*").alias("total_objects"),
        F.count_if(F.col("status") == "error").alias("object_errors"),
        F.sum("tbl_updated").alias("tables_updated"),
        F.sum("cols_updated").alias("columns_updated"),
        F.sum("warnings").alias("column_warnings"),
        F.sum("translated").alias("translated"),
    )


def catalog_comment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per object with its ordered column names and their comments, keyed by uppercase name.

    If column names differ only in case, the comment of the last column is used.
    """
    tables, columns = _metadata(spark, data_dir)
    columns = with_column_key(columns).fillna("", ["column_comment"])
    columns_by_table = columns.groupBy("table_id").agg(
        F.sort_array(F.collect_list(F.struct("ordinal_position", "column_name"))).alias(
            "by_position"
        ),
        F.sort_array(
            F.collect_list(F.struct("column_key", "ordinal_position", "column_comment"))
        ).alias("by_key"),
    )
    last_per_key = F.filter(
        "by_key",
        lambda column, index: ~column.column_key.eqNullSafe(
            F.get("by_key", index + 1).column_key
        ),
    )
    comments = F.transform(
        last_per_key, lambda column: column.dropFields("ordinal_position")
    )
    objects = filter_documentable(tables).fillna("", ["table_comment"])
    return objects.join(never_broadcast(columns_by_table), "table_id", "left").select(
        "table_id",
        F.concat_ws(".", "org_code", "table_schema", "table_name").alias("full_name"),
        "table_comment",
        F.coalesce("by_position.column_name", F.array()).alias("column_names"),
        F.coalesce(comments, F.array()).alias("comments"),
    )


def undocumented_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables and views that are missing a table comment or any column comment."""
    return _find_undocumented(*_metadata(spark, data_dir)).select(
        "table_id",
        "org_code",
        "table_schema",
        "table_name",
        "table_blank",
        "column_count",
        "blank_columns",
    )


def generate_descriptions(
    spark: SparkSession,
    data_dir: str,
    *,
    describer: Describer = descriptions.template_describer,
    store_dir: str | None = None,
) -> DataFrame:
    """Draft a description for every undocumented object and each of its columns.

    The describer's replies are written to ``drafted_replies``. The result follows the catalog schema:
    unknown columns are dropped, and missing descriptions get a placeholder.
    """
    tables, columns = _metadata(spark, data_dir)
    pending_tables = materialize(
        _find_undocumented(tables, columns).select(*tables.columns), "pending"
    )
    columns = lookup(columns, pending_tables, "table_id", "left_semi")
    replies = Store(spark, store_dir).replace(
        "drafted_replies", describer(pending_tables, columns)
    )

    entries_by_target = F.create_map(
        F.lit("table"), F.slice("parsed.TABLE", 1, 1), F.lit("column"), "parsed.COLUMNS"
    )
    entries = descriptions.parse_replies(replies).select(
        "table_id", F.explode(entries_by_target).alias("target", "entries")
    )
    entries = entries.select("*", F.posexplode("entries").alias("entry_pos", "entry"))
    # Table entries match regardless of name; column entries must match the column name exactly.
    is_column = F.col("target") == "column"
    drafts = (
        entries.filter(~is_blank("entry.description"))
        .groupBy(
            "table_id",
            "target",
            F.when(is_column, F.col("entry.name")).otherwise("").alias("name"),
        )
        .agg(F.max_by("entry.description", "entry_pos").alias("draft"))
    )
    targets = (
        pending_tables.select("table_id", F.lit("table"), F.lit(0), "table_name")
        .union(
            columns.select(
                "table_id", F.lit("column"), "ordinal_position", "column_name"
            )
        )
        .toDF("table_id", "target", "ordinal_position", "target_name")
    )
    keyed_targets = targets.withColumn(
        "name", F.when(is_column, F.col("target_name")).otherwise("")
    )
    description = F.coalesce(
        "draft", F.format_string("%s is not described yet.", "target_name")
    ).alias("description")
    targets_with_drafts = lookup(
        keyed_targets, never_broadcast(drafts), ["table_id", "target", "name"]
    )
    return targets_with_drafts.select(*targets.columns, description)


def validate_descriptions(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Validate each reply's column entries, accepting only names that exist in the table (case-insensitive).

    Rejected entries and unparseable replies are written to ``validation_report``.
    """
    store = Store(spark, store_dir)
    tables, columns = _metadata(spark, data_dir)
    replies = descriptions.parse_replies(
        read_table(spark, data_dir, "description_replies")
    )
    column_names = with_column_key(columns).groupBy(*COLUMN_KEY)
    column_names = column_names.agg(
        F.max_by("column_name", "ordinal_position").alias("column_name")
    )
    entries = descriptions.explode_column_entries(replies, "reply_id")
    entries = lookup(
        entries, tables.select("table_id", "table_name"), "table_id", costly=True
    )
    verdict = (
        F.when(F.col("table_name").isNull(), "unknown_table")
        .when(F.col("column_name").isNull(), "unknown_column")
        .otherwise("accepted")
    )
    validated_entries = lookup(
        entries, never_broadcast(column_names), COLUMN_KEY, costly=True
    ).select(
        "reply_id",
        "entry_pos",
        "table_id",
        "proposed_name",
        "description",
        verdict.alias("verdict"),
        F.when(verdict == "accepted", F.col("column_name")).alias("column_name"),
    )
    validated_entries = store.replace("checked_descriptions", validated_entries)
    malformed_replies = replies.filter(F.col("parsed").isNull()).select(
        "reply_id", "table_id", F.lit("unreadable_reply").alias("verdict"), "reply"
    )
    rejected_entries = validated_entries.filter(F.col("verdict") != "accepted").drop(
        "column_name"
    )
    store.replace(
        "validation_report",
        rejected_entries.unionByName(malformed_replies, allowMissingColumns=True),
    )
    return validated_entries


def translate_descriptions(
    spark: SparkSession, data_dir: str, *, translator: Translator | None = None
) -> DataFrame:
    """Translate each distinct description once, falling back to the original text if no translation is returned."""
    replies = descriptions.parse_replies(
        read_table(spark, data_dir, "description_replies")
    )
    entry_arrays = replies.select(
        F.explode(F.array("parsed.TABLE", "parsed.COLUMNS")).alias("entries")
    )
    texts = entry_arrays.select(
        F.explode("entries.description").alias("source_text")
    ).dropna()
    texts = materialize(
        texts.groupBy("source_text").agg(F.count("*").alias("uses")), "texts"
    )
    translated = descriptions.translate_texts(
        texts, translator or _load_memory_translator(spark, data_dir)
    )
    outcome = (
        F.when(is_blank("source_text"), "blank")
        .when(F.col("target_text").isNotNull(), "translated")
        .otherwise("fallback")
    )
    return texts.join(translated, "source_text", "left").select(
        "source_text",
        "uses",
        outcome.alias("outcome"),
        F.coalesce("target_text", "source_text").alias("result_text"),
    )


def merge_comments(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Return each column's existing comment and the result of applying proposals in fill-only and overwrite modes.

    The ``column_comments`` table is initialised with the existing comments, then replaced with the fill-only result.
    """
    store = Store(spark, store_dir)
    tables, columns = _metadata(spark, data_dir)
    existing = store.replace(
        "column_comments",
        lookup(columns, filter_documentable(tables), "table_id", "left_semi"),
    )
    replies = latest_per_key(
        read_table(spark, data_dir, "description_replies"), ["table_id"], "reply_id"
    )
    proposals = descriptions.get_column_proposals(descriptions.parse_replies(replies))

    def resolve_comment(overwrite: bool) -> Column:
        applied_proposal = F.when(
            descriptions.should_apply_proposal("old_comment", overwrite),
            F.col("proposal"),
        )
        return F.coalesce(applied_proposal, "old_comment")

    proposed = lookup(with_column_key(existing), proposals, COLUMN_KEY)
    proposed = materialize(
        proposed.withColumnRenamed("column_comment", "old_comment"), "proposed"
    )
    store.replace(
        "column_comments",
        proposed.withColumn("column_comment", resolve_comment(False)).select(
            columns.columns
        ),
    )
    return proposed.select(
        "table_id",
        "ordinal_position",
        "column_name",
        "old_comment",
        resolve_comment(False).alias("filled_comment"),
        resolve_comment(True).alias("overwritten_comment"),
    )


def _metadata(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "catalog_tables"), read_table(
        spark, data_dir, "catalog_columns"
    )


def _find_undocumented(tables: DataFrame, columns: DataFrame) -> DataFrame:
    return descriptions.with_comment_gaps(filter_documentable(tables), columns).filter(
        "has_gap"
    )


def _load_memory_translator(spark: SparkSession, data_dir: str) -> Translator:
    return descriptions.memory_translator(
        read_table(spark, data_dir, "translation_memory")
    )


def _describe(
    spark: SparkSession,
    data_dir: str,
    describer: Describer | None,
    translator: Translator | None,
    store_dir: str | None,
    overwrite: bool,
) -> DataFrame:
    describer = describer or descriptions.recorded_describer(
        read_table(spark, data_dir, "description_replies")
    )
    tables, columns = _metadata(spark, data_dir)
    translator = translator or _load_memory_translator(spark, data_dir)
    return descriptions.describe_objects(
        Store(spark, store_dir), tables, columns, describer, translator, overwrite
    )
