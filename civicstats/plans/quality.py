"""Data quality checks against the semantic model. Run these before relying on the data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.json_text import typed_literal
from civicstats.operators.keys import check_key_constraints
from civicstats.operators.measures import LABEL_SLOTS, Measure, aggregate_with_fanout
from civicstats.operators.semantic import (
    MEMBER_SLOTS,
    cell_state,
    fact_cells,
    expand_by_series,
    slot_value,
)
from civicstats.plans import series
from civicstats.plans.series import ORG_MONTH, ORG_YEAR, monthly_rows
from civicstats.sources.keys import infer_model_keys, read_keys
from civicstats.sources.model import read_model
from civicstats.sources.tables import read_table

__all__ = [
    "semantic_model_validate",
    "cast_rejects",
    "model_key_check",
    "model_integrity",
    "member_check",
    "totals_vs_parts",
    "join_fanout_audit",
]

# Series that publish total rows, mapped to the (column, label) pair that identifies those rows.
TOTAL_ROWS = {
    "population": ("member1", series.TOTAL),
    "tram": ("member1", series.TOTAL),
    "museum": ("member1", series.TOTAL),
    "fire": ("member1", series.ALL_FIRES),
    "vitals": ("member2", series.TOTAL),
    "migration": ("member2", series.TOTAL),
}


def semantic_model_validate(
    spark: SparkSession, data_dir: str, *, schema: str = "PUBLIC"
) -> DataFrame:
    """Check that each organisation's database has the source table and column for every model field."""
    model = read_model(spark, data_dir)
    fields = [
        {
            "entry_name": entry.entry_name,
            "series": entry.series,
            "column_name": entry.source_name,
        }
        for entry in model.of_kind("dimension", "fact", "metric")
    ]
    table_series = typed_literal(model.series_by_table(), "map<string, array<string>>")[
        F.col("table_name")
    ]
    tables = read_table(spark, data_dir, "catalog_tables").select(
        "table_id",
        "org_code",
        F.explode_outer(F.when(F.col("table_schema") == schema, table_series)).alias(
            "series"
        ),
    )
    required_columns = sorted({field["column_name"] for field in fields} - {None})
    columns = read_table(spark, data_dir, "catalog_columns").filter(
        F.col("column_name").isin(required_columns)
    )
    columns = columns.groupBy("table_id").agg(
        F.collect_set("column_name").alias("names")
    )
    column_key = F.when(
        F.col("column_name").isNotNull(), F.struct("series", "column_name")
    )
    # The collected sets contain only names from the model, so they stay small regardless of the number of tables.
    catalog_by_org = (
        tables.join(columns, "table_id", "left")
        .withColumn("column_name", F.explode_outer("names"))
        .groupBy("org_code")
        .agg(
            F.collect_set("series").alias("tables"),
            F.collect_set(column_key).alias("columns"),
        )
    )
    column_status = F.when(F.array_contains("columns", column_key), "ok").otherwise(
        "no_column"
    )
    status = F.when(
        F.array_contains("tables", F.col("series")), column_status
    ).otherwise("no_table")
    entries = F.inline(
        typed_literal(
            fields,
            "array<struct<entry_name: string, series: string, column_name: string>>",
        )
    )
    return catalog_by_org.select("*", entries).select(
        "org_code", "entry_name", status.alias("status")
    )


def cast_rejects(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count blank, accepted, rounded and non-numeric cells per organisation and fact, with a sample rejected value.

    With ``strict``, the query fails on the first cell that is neither blank nor a number.
    """
    cell, state = F.col("cell"), F.col("state")
    cells = fact_cells(
        read_table(spark, data_dir, "stat_rows"),
        read_model(spark, data_dir).of_kind("fact"),
    )
    cast_error = F.raise_error(
        F.format_string("%s of %s is not a number: '%s'", "fact", "org_code", cell)
    )
    is_rounded = (
        (state == "ok")
        & F.col("is_whole")
        & cell.contains(".")
        & cell.rlike(r"\.0*[1-9]")
    )
    counts = (
        cells.withColumn("state", cell_state(cell))
        .withColumn(
            "example",
            F.when(state == "rejected", cast_error.cast("string") if strict else cell),
        )
        .groupBy("org_code", "fact", "state", "example")
        .agg(F.count("*").alias("cells"), F.count_if(is_rounded).alias("rounded"))
    )
    states = {"blank": "blank", "accepted": "ok", "rejected": "rejected"}
    most_frequent_reject = F.min(
        F.when(state == "rejected", F.struct(-F.col("cells"), "example"))
    )
    return counts.groupBy("org_code", "fact").agg(
        F.sum("cells").alias("cells"),
        *(
            F.sum(F.when(state == value, F.col("cells")).otherwise(0)).alias(name)
            for name, value in states.items()
        ),
        F.sum("rounded").alias("rounded"),
        most_frequent_reject["example"].alias("example"),
    )


def model_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values of the declared keys that violate uniqueness or referential integrity.

    A key with several references is reported as an ``orphan`` once for each parent it is missing from.
    """
    check_results = check_key_constraints(
        read_table(spark, data_dir, "stat_rows"), read_keys(spark, data_dir)
    )
    return check_results.filter("problem IS NOT NULL").drop(
        "is_conflicting", "parent_series"
    )


def model_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each publisher's violations of the primary and foreign keys inferred from the model's dimensions.

    A null ``parent_series`` denotes the series' primary key, where ``broken_keys`` counts duplicate keys; for a
    foreign key it counts orphans. ``conflicting_keys`` counts violating keys whose rows differ, which deduplication
    would not fix. ``example`` holds the labels of one violating key as JSON, choosing the lexicographically smallest.
    """
    check_results = check_key_constraints(
        read_table(spark, data_dir, "stat_rows"),
        infer_model_keys(read_model(spark, data_dir)),
    )
    is_violation = F.col("problem").isNotNull()
    return check_results.groupBy("org_code", "series", "parent_series").agg(
        F.count("*").alias("key_count"),
        F.sum("row_count").alias("row_count"),
        F.count("problem").alias("broken_keys"),
        F.sum(F.when(is_violation, F.col("row_count")).otherwise(0)).alias(
            "broken_rows"
        ),
        F.count_if(is_violation & F.col("is_conflicting")).alias("conflicting_keys"),
        F.min(F.when(is_violation, F.to_json(F.struct(*LABEL_SLOTS)))).alias("example"),
    )


def member_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each publisher's undeclared or unused dimension members, which a filter would silently miss."""
    dimensions = {
        name: [
            {
                "dimension": entry.entry_name,
                "slot": entry.slot,
                "declared": sorted(set(entry.members) - {None}),
            }
            for entry in entries
            if entry.slot in MEMBER_SLOTS and entry.members is not None
        ]
        for name, entries in read_model(spark, data_dir).by_series("dimension").items()
    }
    dimensions = {name: records for name, records in dimensions.items() if records}
    row_counts = (
        read_table(spark, data_dir, "stat_rows")
        .groupBy(*series.SERIES_MEMBER_KEY)
        .count()
    )
    row_counts = expand_by_series(
        row_counts,
        dimensions,
        "dimension: string, slot: string, declared: array<string>",
    )
    # Position 0 is the observed member. Declared members follow with a zero count, so unused ones are reported.
    members = F.posexplode(F.array_prepend("declared", slot_value(MEMBER_SLOTS))).alias(
        "position", "member"
    )
    member_counts = (
        row_counts.select("org_code", "dimension", "count", members)
        .filter(F.col("member").isNotNull())
        .groupBy("org_code", "dimension", "member")
        .agg(
            F.sum(F.when(F.col("position") == 0, F.col("count")).otherwise(0)).alias(
                "row_count"
            ),
            (F.max("position") > 0).alias("is_declared"),
        )
    )
    problem = F.when(~F.col("is_declared"), "undeclared").when(
        F.col("row_count") == 0, "missing"
    )
    check_results = member_counts.select(
        "org_code", "dimension", "member", problem.alias("problem"), "row_count"
    )
    return check_results.filter(F.col("problem").isNotNull())


def totals_vs_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published monthly totals against the sum of their detail rows, and return the mismatches."""
    is_total = F.lit(False)
    for name, (slot, label) in TOTAL_ROWS.items():
        is_total |= (F.col("series") == name) & F.col(slot).eqNullSafe(label)
    has_total_in_member1 = F.col("series").isin(
        [name for name, (slot, _) in TOTAL_ROWS.items() if slot == "member1"]
    )
    other_member = F.when(has_total_in_member1, F.col("member2")).otherwise(
        F.col("member1")
    )
    value = F.col("value1_whole")
    return (
        monthly_rows(spark, data_dir, *TOTAL_ROWS)
        .withColumn("is_total", is_total)
        .groupBy(
            "org_code",
            "series",
            "stat_year",
            "stat_month",
            other_member.alias("other_member"),
        )
        .agg(
            F.sum(F.when(F.col("is_total"), value)).alias("total_value"),
            F.sum(F.when(~F.col("is_total"), value)).alias("parts_value"),
        )
        .withColumn("difference", F.col("total_value") - F.col("parts_value"))
        .filter(F.col("difference") != 0)
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much fan-out inflates annual totals when fire and accident rows are joined by month before summing."""
    monthly = aggregate_with_fanout(
        monthly_rows(spark, data_dir, "fire", "accidents"),
        ORG_MONTH,
        anchor="fire",
        fires=Measure("fire", member1=series.ALL_FIRES, default=0),
        accidents=replace(series.ACCIDENTS, default=0),
    )
    return monthly.groupBy(*ORG_YEAR).agg(
        F.sum("joined_rows").alias("joined_rows"),
        F.sum("fires").alias("fires_joined"),
        F.sum("accidents").alias("accidents_joined"),
        F.sum("fires_once").alias("fires_once"),
        F.sum("accidents_once").alias("accidents_once"),
    )
