"""The semantic layer: typed tables and the model's facts and metrics."""

from __future__ import annotations

from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.json_text import typed_literal
from civicstats.functions.periods import is_month, is_year
from civicstats.functions.text import quoted
from civicstats.operators.keys import join_related_facts, join_parent_measures
from civicstats.operators.measures import LABEL_SLOTS, SLOTS, roll_up, align_measures
from civicstats.operators.semantic import (
    MEMBER_SLOTS,
    unpivot_facts,
    cast_rows,
    fact_cells,
    query_metrics,
    typed_columns,
    get_non_additive_dimensions,
)
from civicstats.plans import series
from civicstats.plans.series import (
    ORG_MONTH,
    ORG_YEAR,
    monthly_rows,
    statistics,
    yearly_rows,
)
from civicstats.sources.keys import infer_model_keys, read_keys
from civicstats.sources.model import read_model_with_flags, read_model
from civicstats.sources.store import Store
from civicstats.sources.tables import read_table

__all__ = [
    "semantic_layer_build",
    "facts_default_aggregates",
    "facts_yearly_totals",
    "model_metrics_yearly",
    "filtered_metrics_monthly",
    "museum_zoo_relationship",
    "related_fact_ratios",
]

_LISTING_SCHEMA = """array<struct<
    series: string, table: string, description: string,
    columns: array<struct<name: string, type: string, comment: string, source: string>>>>"""


def semantic_layer_build(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Cast the all-string series to typed tables and return every fact cell with its value and parse status.

    A single pass casts all rows and writes each series to its own partition of ``typed_rows``. ``typed_tables`` holds
    the table descriptions and the column names, types and comments that :func:`read_typed_table` uses to read
    them. Non-numeric cells are also written to ``rejected_cells``.
    """
    store = Store(spark, store_dir)
    model = read_model(spark, data_dir)
    table_specs = [
        {
            "series": name,
            "table": f"typed_{quote(name, safe='')}",
            "description": model.table_description(name),
            "columns": typed_columns(model, name),
        }
        for name in model.by_series("dimension", "fact")
    ]
    table_name = typed_literal(
        {spec["series"]: spec["table"] for spec in table_specs}, "map<string, string>"
    )[F.col("series")]
    typed_rows = cast_rows(read_table(spark, data_dir, "stat_rows"), model).withColumn(
        "table", table_name
    )
    typed_rows = store.replace("typed_rows", typed_rows, partition_by=["table"])

    label_columns = ["org_code", "series", *LABEL_SLOTS, "fact"]
    has_rejected_cell = F.coalesce(
        *(name for name in typed_rows.columns if name.startswith("rejected_"))
    ).isNotNull()
    rejected = (
        unpivot_facts(typed_rows.filter(has_rejected_cell), model)
        .filter(F.col("cell").isNotNull())
        .select(*label_columns, "cell")
    )
    store.replace_all(
        {
            "rejected_cells": rejected,
            "typed_tables": spark.tvf.inline(
                typed_literal(table_specs, _LISTING_SCHEMA)
            ),
        }
    )
    state = (
        F.when(F.isnotnull("fact_value"), "ok")
        .when(F.isnotnull("cell"), "rejected")
        .otherwise("blank")
    )
    return unpivot_facts(typed_rows, model).select(
        *label_columns, "fact_value", state.alias("cell_state"), "is_total"
    )


def read_typed_table(store: Store, series_name: str) -> DataFrame:
    """Read one series from a built semantic layer, with its dimensions and facts as named, commented columns."""
    table_spec = (
        store.read("typed_tables").filter(F.col("series") == series_name).first()
    )
    if table_spec is None:
        raise LookupError(
            f"No typed table of the series {series_name!r} in {store.root}"
        )
    columns = (
        F.expr(field.source)
        .cast(field.type)
        .alias(field.name, metadata={"comment": field.comment})
        for field in table_spec.columns
    )
    return (
        store.read("typed_rows")
        .filter(F.col("table") == table_spec.table)
        .select("org_code", *columns, "is_total")
    )


def create_published_views(
    spark: SparkSession, data_dir: str, org_code: str
) -> list[str]:
    """Register one organisation's series as temporary views and return the view names.

    The views use the warehouse table names and the original headers, with every column as a string, so that
    SQL written for the loaded tables runs against them.
    """
    model = read_model(spark, data_dir)
    rows = read_table(spark, data_dir, "stat_rows").filter(
        F.col("org_code") == org_code
    )
    for table, (series_name, *_) in model.series_by_table().items():
        columns = [
            F.col(slot).alias(header)
            for slot in SLOTS
            if (header := model.header(series_name, slot))
        ]
        rows.filter(F.col("series") == series_name).select(
            columns
        ).createOrReplaceTempView(quoted(table))
    return list(model.series_by_table())


def facts_default_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate every modelled fact by year and member pair, using the sum or mean as the model declares."""
    rows = read_table(spark, data_dir, "stat_rows").filter(is_year())
    total = F.sum("fact_value")
    count = F.count("fact_value")
    return (
        fact_cells(rows, read_model(spark, data_dir).of_kind("fact"))
        .groupBy("org_code", "fact", "is_mean", "stat_year", *MEMBER_SLOTS)
        .agg(
            F.when(F.col("is_mean"), F.try_divide(total, count))
            .otherwise(total)
            .alias("amount"),
            count.alias("value_count"),
        )
        .drop("is_mean")
    )


def facts_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate every modelled fact by year without double counting total rows.

    Semi-additive facts are not summed across months, and no fact is summed across a non-additive dimension.
    """
    model = read_model_with_flags(spark, data_dir)
    facts = [fact.entry_name for fact in model.of_kind("fact")]
    dimensions = [
        dimension.entry_name for dimension in get_non_additive_dimensions(model)
    ]
    return query_metrics(
        read_table(spark, data_dir, "stat_rows").filter(is_year()),
        model,
        facts,
        dimensions=dimensions,
    )


def model_metrics_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's six metrics from four series, with one row per organisation and labelled year."""
    return align_measures(
        yearly_rows(spark, data_dir, "tram_ops", "zoo", "fire", "water"),
        ORG_YEAR,
        tram_distance=series.TRAM_DISTANCE,
        zoo_open_days=series.ZOO_OPEN_DAYS,
        zoo_visitors=series.ZOO_VISITORS,
        fire_cases=series.FIRE_CASES,
        fire_damage=series.FIRE_DAMAGE,
        water_volume=series.WATER_VOLUME,
    )


def filtered_metrics_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly metrics that need a total-row or unit filter to avoid double counting."""
    return align_measures(
        statistics(spark, data_dir, "population", "tram", "museum", "jobs").filter(
            is_month()
        ),
        ["org_code", "stat_month"],
        total_population=series.POPULATION,
        tram_riders=series.TRAM_RIDERS,
        tram_revenue=series.TRAM_REVENUE,
        museum_visitors=series.MUSEUM_VISITORS,
        job_vacancy_rate=series.OPENINGS_RATIO,
    )


def museum_zoo_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each museum row to the zoo measures it references. Duplicate zoo keys do not cause join fan-out."""
    joined = join_parent_measures(
        monthly_rows(spark, data_dir, "museum"),
        monthly_rows(spark, data_dir, "zoo"),
        read_keys(spark, data_dir),
        "museum",
        "zoo",
        zoo_open_days=replace(series.ZOO_OPEN_DAYS, how="max"),
        zoo_visitors=replace(series.ZOO_VISITORS, how="max"),
    )
    return joined.select(
        *ORG_MONTH,
        F.col("member1").alias("exhibit_class"),
        F.col("member2").alias("age_group"),
        F.col("value1_whole").alias("museum_visitors"),
        "zoo_open_days",
        "zoo_visitors",
    )


def related_fact_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly ratio of every fact to each related fact in the model, such as riders per kilometre.

    Relationships are inferred from the model's dimensions. Both amounts cover only the periods present in both series,
    so missing periods do not distort the ``ratio``. The ratio is null if the parent amount is 0.
    """
    model = read_model_with_flags(spark, data_dir)
    amounts = join_related_facts(
        read_table(spark, data_dir, "stat_rows").filter(is_year()),
        model,
        infer_model_keys(model),
    )
    return amounts.withColumn("ratio", F.try_divide("amount", "parent_amount"))
