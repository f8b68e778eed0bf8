"""Datasets for the dashboard's six tabs.

Each dataset is built from the rows in the selected year range. Standalone calls read the raw rows;
:func:`dashboard_refresh` runs the same builders over one shared yearly rollup.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstats.functions.numbers import as_decimal, as_double
from civicstats.functions.periods import in_year_range
from civicstats.operators.joins import lookup
from civicstats.operators.measures import (
    Measure,
    roll_up,
    align_measures,
    with_numeric_columns,
)
from civicstats.operators.ranking import top_n_per_group
from civicstats.plans import series
from civicstats.plans.series import MONTHS_PER_YEAR, ORG_YEAR, statistics
from civicstats.sources.concurrency import run_concurrently
from civicstats.sources.store import Store
from civicstats.sources.tables import read_table

__all__ = [
    "dashboard_refresh",
    "dash_demography",
    "dash_transport",
    "dash_fire",
    "dash_accidents",
    "dash_culture",
    "dash_museum_vs_zoo",
    "dash_employment",
    "dash_spending_top",
    "dash_spending_total",
    "dash_waste",
    "dash_waste_top",
    "dash_water",
]

START_YEAR, END_YEAR = 2015, 2021
TOP_SPENDING_CATEGORIES = 8
TOP_WASTE_KINDS = 5

_MEAN_POPULATION = replace(series.POPULATION, how="mean")
_HEADLINE_MEASURES = (
    _MEAN_POPULATION,
    series.TRAM_RIDERS,
    series.AIRPORT_PASSENGERS,
    series.FIRE_CASES,
    series.ACCIDENTS,
    series.MUSEUM_VISITORS,
    series.ZOO_VISITORS,
    series.ART_MUSEUM_VISITORS,
    series.SPENDING,
    series.WASTE_COLLECTED,
    series.WATER_VOLUME,
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = START_YEAR,
    end: int = END_YEAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Rebuild all dashboard datasets for a year range and return one headline metric per series and year."""
    return write_datasets(
        Store(spark, store_dir), read_table(spark, data_dir, "stat_rows"), start, end
    )


def write_datasets(
    store: Store, stat_rows: DataFrame, start: int, end: int
) -> DataFrame:
    """Overwrite all datasets using input with the ``stat_rows`` schema and return the stored headline metrics."""
    rows = with_numeric_columns(stat_rows).filter(in_year_range(start, end))
    # Only waste has fractional values, and decimal parsing is the most expensive step of the scan.
    tonnes = F.when(F.col("series") == "waste", F.col("value1"))
    rollup = rows.groupBy(*ORG_YEAR, "series", "member1", "member2").agg(
        *(
            F.sum(name).alias(name)
            for name in ("value1_whole", "value1_count", "value2_whole")
        ),
        F.sum(as_double(tonnes)).alias("value1_real"),
        F.sum(as_decimal(tonnes)).alias("value1_exact"),
    )
    rollup = store.replace("dash_rollup", rollup.sortWithinPartitions("series"))
    builders = {
        "dash_headlines": _build_headlines,
        "dash_demography": _build_demography,
        "dash_transport": _build_transport,
        "dash_fire": _build_fire,
        "dash_accidents": _build_accidents,
        "dash_culture": _build_culture,
        "dash_museum_vs_zoo": _build_museum_vs_zoo,
        "dash_employment": lambda _: _build_employment(rows),
        "dash_spending_top": _build_spending_top,
        "dash_spending_total": _build_spending_total,
        "dash_waste": _build_waste,
        "dash_waste_top": _build_waste_top,
        "dash_water": _build_water,
    }
    datasets = run_concurrently(
        store.spark, builders, lambda name: store.replace(name, builders[name](rollup))
    )
    return datasets["dash_headlines"]


def dash_demography(
    spark: SparkSession, data_dir: str, *, start: int = START_YEAR, end: int = END_YEAR
) -> DataFrame:
    """Demography tab: yearly births, deaths, migration and population by sex, averaged over reported months."""
    return _build_demography(_read_stat_rows(spark, data_dir, start, end))


def dash_transport(
    spark: SparkSession, data_dir: str, *, start: int = START_YEAR, end: int = END_YEAR
) -> DataFrame:
    """Transport tab: monthly tram riders and revenue (yearly total / 12), riders by ticket, and airport passengers."""
    return _build_transport(_read_stat_rows(spark, data_dir, start, end))


def dash_fire(
    spark: SparkSession, data_dir: str, *, start: int = START_YEAR, end: int = END_YEAR
) -> DataFrame:
    """Safety tab: yearly fire cases and damage for the four main kinds, plus an ``all`` total across every kind."""
    return _build_fire(_read_stat_rows(spark, data_dir, start, end))


def dash_accidents(
    spark: SparkSession, data_dir: str, *, start: int = START_YEAR, end: int = END_YEAR
) -> DataFrame:
    """Safety tab: road accidents, deaths and injuries per year across all police stations."""
    return _build_accidents(_read_stat_rows(spark, data_dir, start, end))


def dash_culture(
    spark: SparkSession, data_dir: str, *, start: int = START_YEAR, end: int = END_YEAR
) -> DataFrame:
    """Culture tab: yearly visitors to the museum, the zoo and the art museum."""
    return _build_culture(_read_stat_rows(spark, data_dir, start, end))


def dash_museum_vs_zoo(
    spark: SparkSession, data_dir: str, *, start: int = START_YEAR, end: int = END_YEAR
) -> DataFrame:
    """Culture tab: museum and zoo visitors in long format, for years present in both series."""
    return _build_museum_vs_zoo(_read_stat_rows(spark, data_dir, start, end))


def dash_employment(
    spark: SparkSession, data_dir: str, *, start: int = START_YEAR, end: int = END_YEAR
) -> DataFrame:
    """Economy tab: the monthly job openings ratio, placement rate and fill rate, as published."""
    return _build_employment(_read_stat_rows(spark, data_dir, start, end))


def dash_spending_top(
    spark: SparkSession, data_dir: str, *, start: int = START_YEAR, end: int = END_YEAR
) -> DataFrame:
    """Economy tab: the top eight spending categories in each organisation's latest year, with the yearly total."""
    return _build_spending_top(_read_stat_rows(spark, data_dir, start, end))


def dash_spending_total(
    spark: SparkSession, data_dir: str, *, start: int = START_YEAR, end: int = END_YEAR
) -> DataFrame:
    """Economy tab: household spending per year across all categories."""
    return _build_spending_total(_read_stat_rows(spark, data_dir, start, end))


def dash_waste(
    spark: SparkSession, data_dir: str, *, start: int = START_YEAR, end: int = END_YEAR
) -> DataFrame:
    """Environment tab: tonnes of waste collected per fiscal year."""
    return _build_waste(_read_stat_rows(spark, data_dir, start, end))


def dash_waste_top(
    spark: SparkSession, data_dir: str, *, start: int = START_YEAR, end: int = END_YEAR
) -> DataFrame:
    """Environment tab: yearly tonnes for the top five waste kinds, ranked by total collected over the year range."""
    return _build_waste_top(_read_stat_rows(spark, data_dir, start, end))


def dash_water(
    spark: SparkSession, data_dir: str, *, start: int = START_YEAR, end: int = END_YEAR
) -> DataFrame:
    """Environment tab: water volume per fiscal year and purpose, with the yearly total."""
    return _build_water(_read_stat_rows(spark, data_dir, start, end))


def _read_stat_rows(
    spark: SparkSession, data_dir: str, start: int, end: int
) -> DataFrame:
    return statistics(spark, data_dir).filter(in_year_range(start, end))


def _build_headlines(rows: DataFrame) -> DataFrame:
    measures = {measure.series: measure for measure in _HEADLINE_MEASURES}
    metrics = roll_up(rows, [*ORG_YEAR, "series"], **measures).withColumn(
        "tram", F.col("tram") / MONTHS_PER_YEAR
    )
    amount = F.coalesce(*(F.col(name).cast("double") for name in measures))
    return metrics.select(*ORG_YEAR, "series", amount.alias("amount"))


def _build_demography(rows: DataFrame) -> DataFrame:
    return align_measures(
        rows.filter(F.col("series").isin("population", "vitals", "migration")),
        ORG_YEAR,
        mean_total=_MEAN_POPULATION,
        mean_male=replace(_MEAN_POPULATION, member1=series.MALE),
        mean_female=replace(_MEAN_POPULATION, member1=series.FEMALE),
        births=series.BIRTHS,
        deaths=series.DEATHS,
        moved_in=series.MOVED_IN,
        moved_out=series.MOVED_OUT,
    )


def _build_transport(rows: DataFrame) -> DataFrame:
    avg_measures = {
        "avg_monthly_riders": series.TRAM_RIDERS,
        "avg_monthly_revenue": series.TRAM_REVENUE,
    }
    yearly = align_measures(
        rows.filter(F.col("series").isin("tram", "airport")),
        ORG_YEAR,
        **avg_measures,
        pass_riders=series.PASS_RIDERS,
        non_pass_riders=series.NON_PASS_RIDERS,
        airport_passengers=series.AIRPORT_PASSENGERS,
    )
    return yearly.withColumns(
        {name: F.col(name) / MONTHS_PER_YEAR for name in avg_measures}
    )


def _build_fire(rows: DataFrame) -> DataFrame:
    is_main_kind = F.col("member1").isin(*series.MAIN_FIRE_KINDS)
    kinds = F.when(is_main_kind, F.array("member1", F.lit("all"))).otherwise(
        F.array(F.lit("all"))
    )
    rows = rows.withColumn("kind", F.explode(kinds))
    return roll_up(
        rows,
        [*ORG_YEAR, "kind"],
        fire_cases=series.FIRE_CASES,
        fire_damage=series.FIRE_DAMAGE,
    )


def _build_accidents(rows: DataFrame) -> DataFrame:
    return roll_up(
        rows,
        ORG_YEAR,
        accidents=series.ACCIDENTS,
        deaths=series.ROAD_DEATHS,
        injuries=series.ROAD_INJURIES,
    )


def _build_culture(rows: DataFrame) -> DataFrame:
    return align_measures(
        rows.filter(F.col("series").isin("museum", "zoo", "art_museum")),
        ORG_YEAR,
        museum_visitors=series.MUSEUM_VISITORS,
        zoo_visitors=series.ZOO_VISITORS,
        art_museum_visitors=series.ART_MUSEUM_VISITORS,
    )


def _build_museum_vs_zoo(rows: DataFrame) -> DataFrame:
    yearly = roll_up(
        rows,
        ORG_YEAR,
        museum=series.MUSEUM_VISITORS,
        zoo=series.ZOO_VISITORS,
        museum_rows=replace(series.MUSEUM_VISITORS, how="rows"),
        zoo_rows=Measure("zoo", how="rows"),
    )
    common_years = yearly.filter((F.col("museum_rows") > 0) & (F.col("zoo_rows") > 0))
    return common_years.unpivot(
        list(ORG_YEAR), ["museum", "zoo"], "facility", "visitors"
    )


def _build_employment(rows: DataFrame) -> DataFrame:
    is_rate = F.col("member1").isin(series.OPENINGS, series.PLACEMENTS, series.FILLED)
    return rows.filter((F.col("series") == "jobs") & is_rate).select(
        *series.ORG_MONTH,
        F.col("member1").alias("kind"),
        F.col("value1_real").alias("rate"),
    )


def _build_spending_top(rows: DataFrame) -> DataFrame:
    spending = rows.filter(series.SPENDING.selects).withColumnRenamed(
        "member1", "category"
    )
    totals = spending.groupingSets(
        [[*ORG_YEAR, "category"], ORG_YEAR], *ORG_YEAR, "category"
    ).agg(
        F.sum("value1_whole").alias("yen"),
        (F.grouping("category") == 1).alias("is_total"),
    )
    totals = totals.filter(
        F.col("is_total") | (F.col("category").isNotNull() & F.col("yen").isNotNull())
    )
    # Sort each organisation's latest yearly total first, followed by that year's categories.
    sort_order = [
        F.desc("stat_year"),
        F.desc("is_total"),
        F.desc("yen"),
        F.asc("category"),
    ]
    ranked = top_n_per_group(
        totals, ["org_code"], sort_order, TOP_SPENDING_CATEGORIES + 1, "place"
    )
    latest_total = F.first(F.struct("stat_year", "yen")).over(
        Window.partitionBy("org_code").orderBy("place")
    )
    return (
        ranked.withColumn("latest", latest_total)
        .filter((F.col("stat_year") == F.col("latest.stat_year")) & ~F.col("is_total"))
        .select(
            "org_code",
            (F.col("place") - 1).alias("spend_rank"),
            "stat_year",
            "category",
            "yen",
            F.col("latest.yen").alias("year_total"),
        )
    )


def _build_spending_total(rows: DataFrame) -> DataFrame:
    return roll_up(rows, ORG_YEAR, yen=series.SPENDING)


def _build_waste(rows: DataFrame) -> DataFrame:
    return roll_up(rows, ORG_YEAR, tonnes=series.WASTE_COLLECTED)


def _build_waste_top(rows: DataFrame) -> DataFrame:
    yearly = roll_up(
        rows.filter(F.col("member2").isNotNull()),
        [*ORG_YEAR, F.col("member2").alias("kind")],
        tonnes=replace(series.WASTE_COLLECTED, number="exact"),
    )
    # Collect each kind's yearly totals into an array (one element per year in the range) to avoid joining them back.
    totals = yearly.groupBy("org_code", "kind").agg(
        F.coalesce(F.sum("tonnes"), F.lit(0)).alias("all_years"),
        F.collect_list(
            F.struct("stat_year", F.col("tonnes").cast("double").alias("tonnes"))
        ).alias("years"),
    )
    ranked = top_n_per_group(
        totals,
        ["org_code"],
        [F.desc("all_years"), "kind"],
        TOP_WASTE_KINDS,
        "kind_rank",
    )
    return ranked.select("*", F.inline("years")).select(
        "org_code", "kind", "stat_year", "kind_rank", "tonnes"
    )


def _build_water(rows: DataFrame) -> DataFrame:
    by_purpose = roll_up(
        rows,
        [*ORG_YEAR, F.col("member1").alias("purpose")],
        volume_m3=series.WATER_VOLUME,
    )
    totals = by_purpose.groupBy(*ORG_YEAR).agg(
        F.sum("volume_m3").alias("year_total_m3")
    )
    return lookup(by_purpose, totals, ORG_YEAR, "inner")
