"""Column profiling across many tables at once, used to generate table and column descriptions.

Tables are processed in long format, one row per cell. Cells are first counted by distinct value, so a value
that fills a whole column is shuffled once per task and each value is inspected only once. A task hashes or
sorts all the distinct values it receives, so large tables are profiled in small tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.functions.numbers import as_double
from civicstats.functions.periods import is_month, is_year
from civicstats.functions.text import is_blank
from civicstats.operators.partitioning import materialize_in_small_tasks
from civicstats.operators.ranking import top_n_per_group

COLUMN_KEY = ("column_pos", "column_name")
SAMPLE_VALUES = 3
MAX_CATEGORIES = 30
ROLE_THRESHOLD = 0.8


def count_cells(rows: DataFrame, table: Sequence[str]) -> DataFrame:
    """Count occurrences of each ``cell`` value per column, from rows with ``header``, ``row_no`` and ``cells``.

    Row 0 is excluded from the counts. It ensures that the columns of an empty table still appear.
    """
    is_data_row = F.col("row_no") > 0
    cells = rows.select(
        *table, "header", "row_no", F.posexplode("cells").alias("column_pos", "cell")
    )
    column_name = F.get("header", "column_pos").alias("column_name")
    return cells.groupBy(
        *table,
        "column_pos",
        column_name,
        F.when(is_data_row, F.col("cell")).alias("cell"),
    ).agg(F.count_if(is_data_row).alias("frequency"))


def profile_columns(counts: DataFrame, column: Sequence[str]) -> DataFrame:
    """Compute each column's row, blank and distinct counts, min/max values, and numeric and period shares."""

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("frequency")).otherwise(0))

    def compute_share(name: str) -> Column:
        return F.try_divide(
            count_where(F.col(name).isNotNull()), count_where(F.col("text").isNotNull())
        )

    parsed = counts.withColumns(
        {
            "text": F.when(~is_blank("cell"), F.col("cell")),
            "number": as_double(F.col("cell")),
            "period": F.when(is_year("cell") | is_month("cell"), F.col("cell")),
        }
    )
    return parsed.groupBy(*column).agg(
        F.sum("frequency").alias("row_count"),
        count_where(F.col("text").isNull()).alias("blank_count"),
        F.count("text").alias("distinct_count"),
        *(F.min(name).alias(f"min_{name}") for name in ("text", "number", "period")),
        *(F.max(name).alias(f"max_{name}") for name in ("text", "number", "period")),
        compute_share("number").alias("numeric_share"),
        compute_share("period").alias("period_share"),
    )


def top_values(counts: DataFrame, column: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` most frequent non-blank values per column, with their ``value_rank``."""
    return top_n_per_group(
        counts.filter(~is_blank("cell")),
        column,
        [F.desc("frequency"), "cell"],
        n,
        "value_rank",
    )


def describe_from_counts(counts: DataFrame, table: Sequence[str]) -> DataFrame:
    """Generate Japanese table and column descriptions from the output of :func:`count_cells`.

    Each column gets a ``role`` (``period``, ``measure``, ``category``, ``identifier``, ``text`` or
    ``empty``) and its most frequent values, untruncated, as examples. Each table gets a summary row with
    ``ordinal_position`` 0 and the role ``table``.
    """
    key_cols = [*table, *COLUMN_KEY]
    samples = (
        top_values(counts, key_cols, SAMPLE_VALUES)
        .groupBy(*key_cols)
        .agg(_format_quoted_list("value_rank", "cell", "samples"))
    )
    profiles = profile_columns(counts, key_cols).join(samples, key_cols, "left")
    profiles = materialize_in_small_tasks(profiles, "profiles").withColumn(
        "role", _infer_role()
    )

    def list_columns_with_role(role: str) -> Column:
        return _format_quoted_list(
            "column_pos", F.when(F.col("role") == role, F.col("column_name")), role
        )

    is_period = F.col("role") == "period"
    column_entry = F.struct(
        (F.col("column_pos") + 1).alias("ordinal_position"),
        "column_name",
        "role",
        _column_description().alias("description"),
    )
    # These collected lists have at most one entry per column, so they are bounded by the table's width.
    tables = profiles.groupBy(*table).agg(
        F.collect_list(column_entry).alias("entries"),
        F.max("row_count").alias("row_count"),
        F.min(F.when(is_period, F.left("min_period", F.lit(4)))).alias("first_year"),
        F.max(F.when(is_period, F.left("max_period", F.lit(4)))).alias("last_year"),
        list_columns_with_role("category"),
        list_columns_with_role("measure"),
    )
    table_entry = F.struct(
        F.lit(0).alias("ordinal_position"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit("table").alias("role"),
        _table_description().alias("description"),
    )
    return tables.select(*table, F.inline(F.array_prepend("entries", table_entry)))


def _format_quoted_list(order: str, item: Column | str, name: str) -> Column:
    """Concatenate the non-null items in order as ``「a」「b」``, or return null if there are none."""
    quoted = F.concat(F.lit("「"), item, F.lit("」"))
    items = F.sort_array(
        F.collect_list(
            F.when(quoted.isNotNull(), F.struct(order, quoted.alias("item")))
        )
    )
    return F.nullif(F.array_join(items["item"], ""), F.lit("")).alias(name)


def _infer_role() -> Column:
    non_blank_count = F.col("row_count") - F.col("blank_count")
    is_unique = F.col("distinct_count") == non_blank_count
    # A four-digit value could also be a count, so the column name must indicate a period too.
    has_period_name = F.col("column_name").rlike("(?i)年|月|year|month") & ~F.col(
        "column_name"
    ).contains("【")
    has_id_name = F.col("column_name").rlike(
        "ID|コード|番号|(?i:(?<![a-z])(?:id|code)(?![a-z]))"
    )
    return (
        F.when(non_blank_count == 0, "empty")
        .when(has_period_name & (F.col("period_share") >= ROLE_THRESHOLD), "period")
        .when(has_id_name, "identifier")
        .when(F.col("numeric_share") >= ROLE_THRESHOLD, "measure")
        .when(
            ~is_unique
            & (
                F.col("distinct_count")
                <= F.greatest(F.lit(MAX_CATEGORIES), non_blank_count / 10)
            ),
            "category",
        )
        .otherwise("text")
    )


def _column_description() -> Column:
    role = F.col("role")
    distinct_count = F.col("distinct_count")
    min_value, max_value = (
        F.format_number(name, 2) for name in ("min_number", "max_number")
    )
    min_value, max_value = (
        F.regexp_replace(number, r"\.?0{1,2}\z", "")
        for number in (min_value, max_value)
    )
    summary = (
        F.when(role == "empty", "値の入っていない列。")
        .when(
            role == "period",
            F.format_string(
                "時期を表す列。%sから%sまでを含む。", "min_period", "max_period"
            ),
        )
        .when(
            role == "measure",
            F.format_string("数値の列。最小は%s、最大は%s。", min_value, max_value),
        )
        .when(
            role == "identifier",
            F.format_string("識別に使う列。%d種類の値がある。", distinct_count),
        )
        .when(
            role == "category",
            F.format_string("区分を表す列。%d種類の値がある。", distinct_count),
        )
        .otherwise(F.format_string("文字の列。%d種類の値がある。", distinct_count))
    )
    unit = F.nullif(F.regexp_extract("column_name", "【([^】]+)】", 1), F.lit(""))
    return F.concat_ws(
        "",
        F.format_string("「%s」は", "column_name"),
        summary,
        F.when(role == "measure", F.concat(F.lit("単位は"), unit, F.lit("。"))),
        F.when(
            (role == "measure") & (F.col("numeric_share") < 1),
            "数値として読めない値も含む。",
        ),
        F.concat(F.lit("例は"), "samples", F.lit("。")),
        F.when(
            F.col("blank_count") > 0,
            F.format_string("%d行のうち%d行は空欄。", "row_count", "blank_count"),
        ),
    )


def _table_description() -> Column:
    return F.concat_ws(
        "",
        F.format_string("%d列、%d行の表。", F.size("entries"), "row_count"),
        F.concat(
            F.lit("対象は"),
            "first_year",
            F.lit("年から"),
            "last_year",
            F.lit("年まで。"),
        ),
        F.concat(F.lit("行は"), "category", F.lit("で分かれる。")),
        F.concat(F.lit("数値として"), "measure", F.lit("を収める。")),
    )
