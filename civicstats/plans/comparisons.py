"""Reports that compare two series.

Each series is aggregated to monthly grain before the two are combined, which avoids double counting. The
``*_row_joined`` variants reproduce the same report written as a row-level SQL join. Join fan-out inflates
those figures; they exist to reconcile with reports that were published that way.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstats.functions.periods import APRIL, fiscal_year, is_month
from civicstats.operators.measures import (
    Measure,
    roll_up,
    aggregate_with_fanout,
    align_measures,
)
from civicstats.plans import series
from civicstats.plans.series import (
    ORG_MONTH,
    RECENT_MONTHS,
    get_latest_months,
    monthly_rows,
    statistics,
    roll_up_to_years,
)

__all__ = [
    "museum_zoo_monthly",
    "museum_zoo_annual",
    "museum_zoo_annual_row_joined",
    "population_vitals",
    "population_vitals_row_joined",
    "tram_vs_airport",
    "tram_vs_airport_row_joined",
    "fire_vs_accidents",
    "fire_vs_accidents_row_joined",
    "population_vs_waste",
    "population_vs_waste_row_joined",
    "population_tram_fiscal",
    "population_tram_correlation",
]

_VITALS_MEASURES = {
    "population": replace(series.POPULATION, how="max"),
    "births": replace(series.BIRTHS, default=0),
    "deaths": replace(series.DEATHS, default=0),
}
_TRAVEL_MEASURES = {
    "tram_riders": replace(series.TRAM_RIDERS, default=0),
    "airport_passengers": series.AIRPORT_PASSENGERS,
}
_SAFETY_MEASURES = {
    "fire_cases": Measure("fire", member1=series.ALL_FIRES, default=0),
    "fire_damage": Measure("fire", "value2", member1=series.ALL_FIRES, default=0),
    "accidents": replace(series.ACCIDENTS, default=0),
    "road_deaths": replace(series.ROAD_DEATHS, default=0),
}
_WASTE_MEASURES = {
    "people": replace(series.POPULATION, default=0),
    "tonnes": replace(series.WASTE_COLLECTED, default=0),
}


def museum_zoo_monthly(
    spark: SparkSession, data_dir: str, *, months: int = RECENT_MONTHS
) -> DataFrame:
    """Return museum and zoo visitors for the museum's latest months. Duplicate zoo months count once."""
    rows = monthly_rows(spark, data_dir, "museum", "zoo")
    visitors = align_measures(
        rows,
        ORG_MONTH,
        anchor="museum",
        museum_visitors=series.MUSEUM_VISITORS,
        zoo_visitors=replace(series.ZOO_VISITORS, how="max"),
    )
    return get_latest_months(visitors, months)


def museum_zoo_annual(
    spark: SparkSession, data_dir: str, *, by_month: bool = False
) -> DataFrame:
    """Return museum and zoo visitors per fiscal year, limited to months with museum data."""
    rows = monthly_rows(spark, data_dir, "museum", "zoo")
    measures = {
        "museum_visitors": series.MUSEUM_VISITORS,
        "zoo_visitors": series.ZOO_VISITORS,
    }
    return roll_up_to_years(
        align_measures(rows, ORG_MONTH, anchor="museum", **measures),
        *measures,
        by_month=by_month,
    )


def museum_zoo_annual_row_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly museum and zoo visitors with join fan-out, including the museum's total rows."""
    rows = monthly_rows(spark, data_dir, "museum", "zoo")
    measures = {
        "museum_visitors": Measure("museum"),
        "zoo_visitors": series.ZOO_VISITORS,
    }
    return roll_up_to_years(
        aggregate_with_fanout(rows, ORG_MONTH, anchor="museum", **measures), *measures
    )


def population_vitals(
    spark: SparkSession, data_dir: str, *, months: int = RECENT_MONTHS
) -> DataFrame:
    """Return the latest months' population, births, deaths and population change since the previous reported month."""
    rows = monthly_rows(spark, data_dir, "population", "vitals")
    monthly = align_measures(rows, ORG_MONTH, anchor="population", **_VITALS_MEASURES)
    return _with_population_change(monthly, months)


def population_vitals_row_joined(
    spark: SparkSession, data_dir: str, *, months: int = RECENT_MONTHS
) -> DataFrame:
    """Return population and vitals with join fan-out: births and deaths count once per population row."""
    rows = monthly_rows(spark, data_dir, "population", "vitals")
    monthly = aggregate_with_fanout(
        rows, ORG_MONTH, anchor="population", **_VITALS_MEASURES
    )
    return _with_population_change(monthly, months)


def tram_vs_airport(
    spark: SparkSession, data_dir: str, *, months: int = RECENT_MONTHS
) -> DataFrame:
    """Return tram riders and airport passengers (departures plus arrivals) for the tram's latest months."""
    rows = monthly_rows(spark, data_dir, "tram", "airport")
    return get_latest_months(
        align_measures(rows, ORG_MONTH, anchor="tram", **_TRAVEL_MEASURES), months
    )


def tram_vs_airport_row_joined(
    spark: SparkSession, data_dir: str, *, months: int = RECENT_MONTHS
) -> DataFrame:
    """Return tram riders and airport passengers with join fan-out, usually 2x and 3x respectively."""
    rows = monthly_rows(spark, data_dir, "tram", "airport")
    monthly = aggregate_with_fanout(rows, ORG_MONTH, anchor="tram", **_TRAVEL_MEASURES)
    return get_latest_months(monthly.select(*ORG_MONTH, *_TRAVEL_MEASURES), months)


def fire_vs_accidents(
    spark: SparkSession, data_dir: str, *, by_month: bool = False
) -> DataFrame:
    """Return fires, fire damage, road accidents and road deaths per year, limited to months with fire data.

    Monthly fire figures use the published total, falling back to the sum of all kinds if there is no total row.
    """
    rows = monthly_rows(spark, data_dir, "fire", "accidents")
    monthly = align_measures(
        rows,
        ORG_MONTH,
        anchor="fire",
        total_rows=Measure("fire", member1=series.ALL_FIRES, how="rows"),
        summed_cases=replace(series.FIRE_CASES, default=0),
        summed_damage=replace(series.FIRE_DAMAGE, default=0),
        **_SAFETY_MEASURES,
    )
    has_total = F.col("total_rows") > 0
    fire_columns = {
        "fire_cases": F.when(has_total, F.col("fire_cases")).otherwise(
            F.col("summed_cases")
        ),
        "fire_damage": F.when(has_total, F.col("fire_damage")).otherwise(
            F.col("summed_damage")
        ),
    }
    return roll_up_to_years(
        monthly.withColumns(fire_columns), *_SAFETY_MEASURES, by_month=by_month
    )


def fire_vs_accidents_row_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly fires and road accidents with join fan-out, taking fire figures from total rows only."""
    rows = monthly_rows(spark, data_dir, "fire", "accidents")
    return roll_up_to_years(
        aggregate_with_fanout(rows, ORG_MONTH, anchor="fire", **_SAFETY_MEASURES),
        *_SAFETY_MEASURES,
    )


def population_vs_waste(
    spark: SparkSession, data_dir: str, *, by_month: bool = False
) -> DataFrame:
    """Return average population and waste collected per calendar year.

    Waste is published by fiscal year, so the series are matched on month only; also matching on the
    year label would drop January to March.
    """
    rows = monthly_rows(spark, data_dir, "population", "waste")
    population_rows = Measure("population", how="rows")
    monthly = align_measures(
        rows, ORG_MONTH, population_rows=population_rows, **_WASTE_MEASURES
    )
    # The data is already at monthly grain per organisation, and one shuffle covers both the window and the aggregation.
    aligned = monthly.repartition("org_code").withColumn(
        "tonnes", F.sum("tonnes").over(Window.partitionBy("org_code", "stat_month"))
    )
    aligned = aligned.filter(F.col("population_rows") > 0)
    if by_month:
        return aligned.selectExpr(
            *ORG_MONTH, "double(people) AS avg_population", "tonnes AS waste_tonnes"
        )
    return _yearly_population_and_waste(aligned)


def population_vs_waste_row_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population and waste with join fan-out, treating calendar and fiscal years as the same join key."""
    rows = monthly_rows(spark, data_dir, "population", "waste")
    monthly = aggregate_with_fanout(
        rows, ORG_MONTH, anchor="population", **_WASTE_MEASURES
    )
    return _yearly_population_and_waste(monthly)


def population_tram_fiscal(
    spark: SparkSession, data_dir: str, *, first_month: int = APRIL
) -> DataFrame:
    """Return mean population, tram riders and rides per resident by fiscal year, using months in both series."""
    return (
        _population_and_riders(spark, data_dir)
        .groupBy("org_code", fiscal_year(first_month=first_month).alias("fiscal_year"))
        .agg(
            F.count("*").alias("months"),
            F.avg("population").alias("mean_population"),
            F.sum("riders").alias("tram_riders"),
        )
        .withColumn(
            "rides_per_resident", F.try_divide("tram_riders", "mean_population")
        )
    )


def population_tram_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of monthly tram riders and population, or null if either is constant."""
    # On a constant series, Spark's built-in corr raises a divide-by-zero error or divides by floating-point noise.
    both_vary = (F.min("population") < F.max("population")) & (
        F.min("riders") < F.max("riders")
    )
    stddev_product = F.when(
        both_vary, F.stddev_pop("population") * F.stddev_pop("riders")
    )
    return (
        _population_and_riders(spark, data_dir)
        .groupBy("org_code")
        .agg(
            F.count("*").alias("months"),
            F.min("stat_month").alias("first_month"),
            F.max("stat_month").alias("last_month"),
            F.try_divide(F.covar_pop("population", "riders"), stddev_product).alias(
                "correlation"
            ),
        )
    )


def _with_population_change(monthly: DataFrame, months: int) -> DataFrame:
    # Include one extra month so the change can be computed for the oldest month in the output.
    recent = get_latest_months(monthly, months + 1, "recency")
    previous_population = F.lead("population").over(
        Window.partitionBy("org_code").orderBy("recency")
    )
    return (
        recent.withColumn(
            "population_change", F.col("population") - previous_population
        )
        .filter(F.col("recency") <= months)
        .select(*ORG_MONTH, *_VITALS_MEASURES, "population_change")
    )


def _yearly_population_and_waste(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy(*series.ORG_YEAR).agg(
        (F.sum("people") / series.MONTHS_PER_YEAR).alias("avg_population"),
        F.sum("tonnes").alias("waste_tonnes"),
    )


def _population_and_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = roll_up(
        statistics(spark, data_dir, "population", "tram").filter(is_month()),
        ["org_code", "stat_month"],
        population=_VITALS_MEASURES["population"],
        riders=series.TRAM_RIDERS,
    )
    return monthly.dropna(subset=["population", "riders"])
