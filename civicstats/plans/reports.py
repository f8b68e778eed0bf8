"""Standard single-series reports across all organisations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.numbers import as_bigint, percent
from civicstats.functions.periods import in_year_range, is_month
from civicstats.operators.measures import roll_up, filter_measure_rows, align_measures
from civicstats.operators.ranking import top_n_per_group, number_rows
from civicstats.plans import series
from civicstats.plans.series import (
    ORG_MONTH,
    RECENT_MONTHS,
    monthly_rows,
    read_series_with_grain,
)
from civicstats.sources.tables import read_table

__all__ = [
    "recent_indicators",
    "population_by_sex_recent",
    "population_one_year",
    "tram_annual",
    "tram_pass_share",
    "fire_annual",
    "waste_recent",
    "spending_by_category",
    "spending_monthly",
]

RECENT_ROWS = 24


def recent_indicators(
    spark: SparkSession, data_dir: str, *, limit: int = RECENT_ROWS
) -> DataFrame:
    """Return the latest monthly values for total population, total tram riders and the job openings ratio.

    ``limit`` applies to published rows without deduplication, so a month delivered twice counts as two rows.
    """
    indicators = [series.POPULATION, series.TRAM_RIDERS, series.OPENINGS_RATIO]
    amount = F.coalesce(*(indicator.value().cast("double") for indicator in indicators))
    rows = monthly_rows(spark, data_dir, "population", "tram", "jobs")
    indicator_rows = filter_measure_rows(rows, indicators).withColumn("amount", amount)
    order_by = [F.desc("stat_year"), F.desc("stat_month"), F.desc("amount")]
    return top_n_per_group(
        indicator_rows, ["org_code", "series"], order_by, limit, "recency"
    ).select("org_code", "series", "recency", "stat_year", "stat_month", "amount")


def population_by_sex_recent(
    spark: SparkSession, data_dir: str, *, limit: int = RECENT_ROWS
) -> DataFrame:
    """Return each organisation's latest population rows by month and sex; 24 rows usually cover eight months."""
    rows = read_table(spark, data_dir, "stat_rows").filter(
        F.col("series") == "population"
    )
    return latest_population_rows(rows, ["org_code"], limit)


def population_one_year(
    spark: SparkSession, data_dir: str, *, year: int = 2023, limit: int = 12
) -> DataFrame:
    """Return each organisation's first population rows for a year with their raw values, to spot-check a load."""
    columns = ["stat_month", "sex", "people_text"]
    population = (
        read_table(spark, data_dir, "stat_rows")
        .filter((F.col("series") == "population") & in_year_range(year, year))
        .withColumnsRenamed({"member1": "sex", "value1": "people_text"})
    )
    order_by = [F.asc_nulls_last(column) for column in columns]
    return top_n_per_group(population, ["org_code"], order_by, limit, "row_no").select(
        "org_code", "row_no", *columns
    )


def tram_annual(
    spark: SparkSession, data_dir: str, *, by_month: bool = False
) -> DataFrame:
    """Aggregate tram riders and fare revenue by fiscal year, using the published total rows."""
    rows, grain = read_series_with_grain(spark, data_dir, by_month, "tram")
    return roll_up(rows, grain, riders=series.TRAM_RIDERS, revenue=series.TRAM_REVENUE)


def tram_pass_share(
    spark: SparkSession, data_dir: str, *, by_month: bool = False
) -> DataFrame:
    """Return pass, non-pass and total tram riders per fiscal year, with the percentage of pass holders.

    The denominator is the published total, not the sum of the categories, so the percentage can exceed 100.
    """
    riders = align_measures(
        *read_series_with_grain(spark, data_dir, by_month, "tram"),
        pass_riders=replace(series.PASS_RIDERS, default=0),
        non_pass_riders=replace(series.NON_PASS_RIDERS, default=0),
        total_riders=replace(series.TRAM_RIDERS, default=0),
    )
    return riders.withColumn(
        "pass_pct", percent(F.col("pass_riders"), F.col("total_riders"))
    )


def fire_annual(
    spark: SparkSession, data_dir: str, *, by_month: bool = False
) -> DataFrame:
    """Aggregate fire cases and damage by year across all fire types, whether or not total rows are published."""
    rows, grain = read_series_with_grain(spark, data_dir, by_month, "fire")
    return roll_up(
        rows, grain, fire_cases=series.FIRE_CASES, fire_damage=series.FIRE_DAMAGE
    )


def waste_recent(
    spark: SparkSession, data_dir: str, *, months: int = RECENT_MONTHS
) -> DataFrame:
    """Return tonnes of waste collected in each organisation's latest months."""
    tonnes = roll_up(
        monthly_rows(spark, data_dir, "waste"), ORG_MONTH, tonnes=series.WASTE_COLLECTED
    )
    return series.get_latest_months(tonnes, months)


def spending_by_category(
    spark: SparkSession, data_dir: str, *, by_month: bool = False
) -> DataFrame:
    """Aggregate household spending by year and major category, ranked in descending order."""
    rows, grain = read_series_with_grain(spark, data_dir, by_month, "spending")
    spending = roll_up(
        rows, [*grain, F.col("member1").alias("category")], yen=series.SPENDING
    )
    return number_rows(
        spending, grain, [F.desc("yen"), F.asc_nulls_last("category")], "spend_rank"
    )


def spending_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate household spending by month and major category."""
    grain = [*ORG_MONTH, F.col("member1").alias("category")]
    return roll_up(
        monthly_rows(spark, data_dir, "spending"), grain, yen=series.SPENDING
    )


def latest_population_rows(
    rows: DataFrame, source_key: Sequence[str], limit: int = RECENT_ROWS
) -> DataFrame:
    """Return the latest population rows for each source, by month and sex."""
    population = rows.filter(is_month()).withColumns(
        {"sex": F.col("member1"), "people": as_bigint(F.col("value1"))}
    )
    order_by = [F.desc("stat_month"), F.asc_nulls_last("sex"), F.desc("people")]
    latest = top_n_per_group(population, source_key, order_by, limit, "recency")
    return latest.select(*source_key, "recency", "stat_month", "sex", "people")
