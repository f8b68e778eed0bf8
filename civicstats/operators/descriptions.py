"""Find missing table and column comments, then generate, validate, translate and merge new ones.

Two steps are pluggable:

a *describer*
    takes objects and their columns and returns ``table_id`` and one JSON ``reply`` per object, in the format
    ``{"TABLE": [{"name", "description"}], "COLUMNS": [{"name", "description"}]}``;
a *translator*
    takes distinct ``source_text`` values and returns them with a ``target_text``.

The output of both is untrusted: a reply may be missing, malformed or refer to columns that do not exist,
and a translation may be missing or empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.functions.guarded import guarded_text_udf
from civicstats.functions.json_text import parse_json_object
from civicstats.functions.planning import evaluate_once
from civicstats.functions.text import is_blank
from civicstats.operators.joins import lookup, never_broadcast
from civicstats.operators.ranking import latest_per_key
from civicstats.sources.store import Store

Describer = Callable[[DataFrame, DataFrame], DataFrame]
Translator = Callable[[DataFrame], DataFrame]

REPLY_SCHEMA = """
    TABLE array<struct<name: string, description: string>>,
    COLUMNS array<struct<name: string, description: string>>"""
COLUMN_KEY = ["table_id", "column_key"]


def filter_documentable(tables: DataFrame) -> DataFrame:
    """Return the objects that support comments: base tables and views outside the system schema."""
    is_system = F.col("table_schema") == "INFORMATION_SCHEMA"
    return tables.filter(F.col("table_type").isin("BASE TABLE", "VIEW") & ~is_system)


def with_comment_gaps(objects: DataFrame, columns: DataFrame) -> DataFrame:
    """Add ``table_blank``, ``column_count``, ``blank_columns`` and ``has_gap`` (true if any comment is blank)."""
    counts = columns.groupBy("table_id").agg(
        F.count("*").alias("column_count"),
        F.count_if(is_blank("column_comment")).alias("blank_columns"),
    )
    gaps = objects.join(counts, "table_id", "left").fillna(
        0, ["column_count", "blank_columns"]
    )
    gaps = gaps.withColumn("table_blank", is_blank("table_comment"))
    return gaps.withColumn(
        "has_gap", F.col("table_blank") | (F.col("blank_columns") > 0)
    )


def with_column_key(columns: DataFrame, name_col: str = "column_name") -> DataFrame:
    """Add the upper-cased name as the join key ``column_key``, since describers often change a name's case."""
    return columns.withColumn("column_key", F.upper(name_col))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse ``reply`` into the struct ``parsed``, which is null unless the reply is a single valid JSON object."""
    return replies.withColumn(
        "parsed", evaluate_once(parse_json_object("reply", REPLY_SCHEMA))
    )


def explode_column_entries(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``COLUMNS`` into rows with ``entry_pos``, ``proposed_name``, ``description`` and ``column_key``."""
    entries = parsed.select(
        *keep_cols,
        "table_id",
        F.posexplode("parsed.COLUMNS").alias("entry_pos", "entry"),
    )
    entries = entries.select(
        *keep_cols,
        "entry_pos",
        "table_id",
        F.col("entry.name").alias("proposed_name"),
        "entry.description",
    )
    return with_column_key(entries, "proposed_name")


def get_column_proposals(parsed: DataFrame) -> DataFrame:
    """Return the last description (``proposal``) and the number of ``entries`` per object and ``column_key``."""
    entries = explode_column_entries(parsed).dropna(
        subset=["proposed_name", "description"]
    )
    last_description = F.max_by("description", "entry_pos").alias("proposal")
    return never_broadcast(
        entries.groupBy(*COLUMN_KEY).agg(
            last_description, F.count("*").alias("entries")
        )
    )


def should_apply_proposal(comment_col: str, overwrite: bool) -> Column:
    """Return whether a non-null ``proposal`` applies: always when overwriting, otherwise only to a blank comment."""
    return F.col("proposal").isNotNull() & (F.lit(overwrite) | is_blank(comment_col))


def translate_texts(texts: DataFrame, translator: Translator) -> DataFrame:
    """Return the non-empty translations of distinct ``source_text`` values. Blanks are not sent to the translator."""
    translations = translator(
        texts.filter(~is_blank("source_text")).select("source_text")
    )
    return translations.filter(F.col("target_text") != "").select(
        "source_text", "target_text"
    )


def describe_objects(
    store: Store,
    tables: DataFrame,
    columns: DataFrame,
    describer: Describer,
    translator: Translator,
    overwrite: bool,
) -> DataFrame:
    """Generate descriptions where needed, merge them into the comments, and return one summary row per object.

    Writes ``description_replies``; the merged ``comments``, where ``ordinal_position`` 0 is the table-level
    comment; and a ``description_report`` of failed objects and entries that match no column.
    """
    objects = filter_documentable(tables)
    objects = (
        objects.withColumn("has_gap", F.lit(True))
        if overwrite
        else with_comment_gaps(objects, columns)
    )
    pending = objects.filter("has_gap").select(*tables.columns)
    replies = describer(
        pending, lookup(columns, pending, "table_id", "left_semi")
    ).select("table_id", "reply")
    status = (
        F.when(~F.col("has_gap"), "skipped")
        .when(F.col("parsed").isNull(), "error")
        .otherwise("ok")
    )
    described = objects.join(
        never_broadcast(parse_replies(replies)), "table_id", "left"
    ).withColumn("status", status)
    # Describers can be expensive and non-deterministic, so all downstream steps read the persisted replies.
    described = store.replace(
        "description_replies",
        described.select(*tables.columns, "status", "reply", "parsed"),
    )

    columns = with_column_key(columns)
    proposals = get_column_proposals(described)
    proposed = lookup(
        lookup(columns, described, "table_id", "left_semi"),
        proposals,
        COLUMN_KEY,
        costly=True,
    )
    outputs = store.replace_all(
        {
            "comments": _merge_comments(described, proposed, translator, overwrite),
            "description_report": _build_issue_report(
                described, proposals.join(columns, COLUMN_KEY, "left_anti")
            ),
        }
    )

    is_table_comment = F.col("ordinal_position") == 0
    events = outputs["comments"].unionByName(
        outputs["description_report"], allowMissingColumns=True
    )
    summary = events.groupBy("table_id").agg(
        F.count_if(is_table_comment & F.col("updated"))
        .cast("int")
        .alias("tbl_updated"),
        F.count_if(~is_table_comment & F.col("updated")).alias("cols_updated"),
        F.coalesce(F.sum("entries"), F.lit(0)).alias("warnings"),
        F.count_if("translated").alias("translated"),
        F.max(F.when(is_table_comment, F.col("comment"))).alias("table_comment"),
    )
    return described.drop("table_comment", "reply", "parsed").join(
        never_broadcast(summary), "table_id"
    )


def recorded_describer(replies: DataFrame) -> Describer:
    """Create a describer that returns the latest recorded reply for each object."""
    return lambda objects, _: latest_per_key(replies, ["table_id"], "reply_id").join(
        objects, "table_id", "left_semi"
    )


def template_describer(objects: DataFrame, columns: DataFrame) -> DataFrame:
    """Generate templated English descriptions from names alone, for use when no model is available."""
    unit = F.nullif(F.regexp_extract("column_name", "【([^】]+)】", 1), F.lit(""))
    meaning = (
        F.when(unit.isNotNull(), F.concat(F.lit("a quantity measured in "), unit))
        .when(F.col("column_name").contains("年度"), "the fiscal year of the row")
        .when(F.col("column_name").contains("年次"), "the calendar year of the row")
        .when(F.col("column_name").rlike("月次|年月"), "the month of the row")
        .otherwise("a value as published")
    )
    drafts = columns.withColumn(
        "description", F.format_string("Column %s holds %s.", "column_name", meaning)
    )
    object_type = F.when(F.col("table_type") == "VIEW", "View").otherwise("Table")
    summary = F.format_string(
        "%s %s, with %d column(s).", object_type, "table_name", F.size("entries")
    )
    return _build_replies(
        _with_column_entries(objects, drafts), summary, F.col("entries")
    )


def model_describer(call_model: Callable[[str], str]) -> Describer:
    """Create a describer from a function mapping an object's JSON to a reply. An exception fails only that object."""

    def describe(objects: DataFrame, columns: DataFrame) -> DataFrame:
        with_entries = _with_column_entries(
            objects, columns.withColumnRenamed("column_comment", "description")
        )
        request = F.struct(*objects.columns, F.col("entries").alias("columns"))
        return with_entries.select(
            "table_id", guarded_text_udf(call_model)(F.to_json(request)).alias("reply")
        )

    return describe


def replies_from_rows(objects: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Serialize description rows as JSON replies. ``ordinal_position`` 0 holds the table-level description."""
    table_description = F.get("entries", 0)["description"]
    columns = F.slice("entries", 2, F.size("entries"))
    return _build_replies(
        _with_column_entries(objects, descriptions), table_description, columns
    )


def memory_translator(translation_memory: DataFrame) -> Translator:
    """Create a translator backed by a lookup table of ``source_text`` and ``target_text``."""
    return lambda texts: texts.join(translation_memory, "source_text")


def model_translator(translate: Callable[[str], str]) -> Translator:
    """Create a translator from a text-to-text function. An exception leaves that text untranslated."""
    return lambda texts: texts.withColumn(
        "target_text", guarded_text_udf(translate)("source_text")
    )


def no_translator(texts: DataFrame) -> DataFrame:
    """Skip translation by returning a null ``target_text`` for every text."""
    return texts.withColumn("target_text", F.lit(None).cast("string"))


def _with_column_entries(objects: DataFrame, columns: DataFrame) -> DataFrame:
    entry = F.struct(F.col("column_name").alias("name"), "description").alias("entry")
    sorted_entries = F.sort_array(F.collect_list(F.struct("ordinal_position", entry)))
    entries_by_table = columns.groupBy("table_id").agg(sorted_entries.alias("list"))
    joined = objects.join(never_broadcast(entries_by_table), "table_id", "left")
    return joined.withColumn("entries", F.coalesce("list.entry", F.array()))


def _build_replies(
    objects: DataFrame, description: Column, columns: Column
) -> DataFrame:
    table = F.array(
        F.struct(F.col("table_name").alias("name"), description.alias("description"))
    )
    return objects.select(
        "table_id",
        F.to_json(F.struct(table.alias("TABLE"), columns.alias("COLUMNS"))).alias(
            "reply"
        ),
    )


def _merge_comments(
    described: DataFrame, columns: DataFrame, translator: Translator, overwrite: bool
) -> DataFrame:
    table_rows = described.select(
        "table_id",
        F.lit(0).alias("ordinal_position"),
        F.lit(None).cast("string").alias("column_name"),
        F.col("table_comment").alias("comment"),
        F.get("parsed.TABLE", 0)["description"].alias("proposal"),
    )
    targets = table_rows.unionByName(
        columns.withColumnRenamed("column_comment", "comment").select(
            table_rows.columns
        )
    )
    targets = targets.withColumn(
        "source_text",
        F.when(should_apply_proposal("comment", overwrite), F.col("proposal")),
    )
    translations = translate_texts(targets.select("source_text").distinct(), translator)
    return lookup(targets, translations, "source_text", costly=True).select(
        "table_id",
        "ordinal_position",
        "column_name",
        F.coalesce("target_text", "source_text", "comment").alias("comment"),
        F.col("source_text").isNotNull().alias("updated"),
        F.col("target_text").isNotNull().alias("translated"),
    )


def _build_issue_report(
    described: DataFrame, unmatched_proposals: DataFrame
) -> DataFrame:
    reason = F.when(F.col("reply").isNull(), "no reply").otherwise(
        "the reply is not a JSON object"
    )
    errors = described.filter(F.col("status") == "error").select(
        "table_id", F.lit("error").alias("level"), reason.alias("message")
    )
    warnings = unmatched_proposals.select(
        "table_id",
        F.lit("warning").alias("level"),
        F.concat(F.lit("no such column: "), "column_key").alias("message"),
        "entries",
    )
    return errors.unionByName(warnings, allowMissingColumns=True)
