"""Category labels, grains and measure definitions for the published statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.periods import is_month, is_year
from civicstats.operators.measures import Measure, with_numeric_columns
from civicstats.operators.ranking import top_n_per_group
from civicstats.sources.tables import read_table

ORG_YEAR = ("org_code", "stat_year")
ORG_MONTH = ("org_code", "stat_year", "stat_month")
SERIES_MEMBER_KEY = ("org_code", "series", "member1", "member2")

RECENT_MONTHS = 24
MONTHS_PER_YEAR = 12

# Category labels, exactly as the publishers write them.
TOTAL = "総数"
MALE, FEMALE = "男", "女"
BIRTH, DEATH = "出生", "死亡"
MOVE_IN, MOVE_OUT = "転入", "転出"
PASS, NON_PASS = "定期", "定期外"
COLLECTED = "収集および搬入量"
ALL_FIRES = "計"
MAIN_FIRE_KINDS = ("建物", "車両", "林野", "その他")
CASES = "件数"
KILLED = "死者"
INJURED = "傷者"
OPENINGS = "有効求人倍率"
PLACEMENTS = "就職率"
FILLED = "充足率"

POPULATION = Measure("population", member1=TOTAL)
BIRTHS = Measure("vitals", member1=BIRTH, member2=TOTAL)
DEATHS = Measure("vitals", member1=DEATH, member2=TOTAL)
MOVED_IN = Measure("migration", member1=MOVE_IN, member2=TOTAL)
MOVED_OUT = Measure("migration", member1=MOVE_OUT, member2=TOTAL)

TRAM_RIDERS = Measure("tram", member1=TOTAL)
TRAM_REVENUE = Measure("tram", "value2", member1=TOTAL)
PASS_RIDERS = Measure("tram", member1=PASS)
NON_PASS_RIDERS = Measure("tram", member1=NON_PASS)
TRAM_DISTANCE = Measure("tram_ops", "value3", number="real")
AIRPORT_PASSENGERS = Measure("airport")

# Only some publishers include total rows for fires and museums, so these measures sum the detail rows.
FIRE_CASES = Measure("fire", without=ALL_FIRES)
FIRE_DAMAGE = Measure("fire", "value2", without=ALL_FIRES)
MUSEUM_VISITORS = Measure("museum", without=TOTAL)

ACCIDENTS = Measure("accidents", member2=CASES)
ROAD_DEATHS = Measure("accidents", member2=KILLED)
ROAD_INJURIES = Measure("accidents", member2=INJURED)

ZOO_OPEN_DAYS = Measure("zoo")
ZOO_VISITORS = Measure("zoo", "value2")
ART_MUSEUM_VISITORS = Measure("art_museum")

SPENDING = Measure("spending")
OPENINGS_RATIO = Measure("jobs", member1=OPENINGS, number="real", how="mean")
WASTE_COLLECTED = Measure("waste", member1=COLLECTED, number="real")
WATER_VOLUME = Measure("water", "value2")


def statistics(spark: SparkSession, data_dir: str, *series: str) -> DataFrame:
    """Read the given series (all by default) and add the numeric columns that measures use.

    Spark evaluates predicates in order, so filtering by series here skips all later predicates for other series.
    """
    rows = read_table(spark, data_dir, "stat_rows")
    return with_numeric_columns(
        rows.filter(F.col("series").isin(*series)) if series else rows
    )


def yearly_rows(spark: SparkSession, data_dir: str, *series: str) -> DataFrame:
    """Read the rows with a valid year, filtering out footnotes that publishers put in that column."""
    return statistics(spark, data_dir, *series).filter(is_year())


def monthly_rows(spark: SparkSession, data_dir: str, *series: str) -> DataFrame:
    """Read the rows with a valid year and month."""
    return statistics(spark, data_dir, *series).filter(is_year() & is_month())


def get_latest_months(
    monthly: DataFrame, months: int, rank_column: str | None = None
) -> DataFrame:
    """Return each organisation's latest ``months`` rows from a table with one row per month."""
    return top_n_per_group(
        monthly,
        ["org_code"],
        [F.desc("stat_year"), F.desc("stat_month")],
        months,
        rank_column,
    )


def read_series_with_grain(
    spark: SparkSession, data_dir: str, by_month: bool, series_name: str
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return a series' rows and grouping columns at yearly grain, or at monthly grain if ``by_month`` is set."""
    read_rows, grain = (
        (monthly_rows, ORG_MONTH) if by_month else (yearly_rows, ORG_YEAR)
    )
    return read_rows(spark, data_dir, series_name), grain


def roll_up_to_years(
    monthly: DataFrame, *metrics: str, by_month: bool = False
) -> DataFrame:
    """Sum monthly metrics by organisation and year, or keep the monthly grain if ``by_month`` is set."""
    if by_month:
        return monthly.select(*ORG_MONTH, *metrics)
    return monthly.groupBy(*ORG_YEAR).agg(
        *(F.sum(metric).alias(metric) for metric in metrics)
    )
