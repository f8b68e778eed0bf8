"""Jobs over every published time series, keyed by organisation, series and a pair of category labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstats.functions.numbers import as_decimal
from civicstats.functions.periods import is_month, to_month_index
from civicstats.operators.measures import LABEL_SLOTS, VALUE_SLOTS
from civicstats.operators.partitioning import co_locate, small_tasks, task_key
from civicstats.plans.series import SERIES_MEMBER_KEY, MONTHS_PER_YEAR, statistics
from civicstats.sources.merged import MergedTable
from civicstats.sources.store import Store
from civicstats.sources.tables import read_table

__all__ = ["series_period_change", "series_trend", "series_corrections_upsert"]

ROW_KEY = ("org_code", "series", *LABEL_SLOTS)


def series_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each time series' monthly amount and its change from the previous reported month.

    Amounts are summed as decimals with scale 4, so that equal months differ by exactly 0.
    """
    rows = co_locate(
        read_table(spark, data_dir, "stat_rows"), *SERIES_MEMBER_KEY
    ).filter(is_month())
    group_keys = [*SERIES_MEMBER_KEY, *task_key(rows)]
    monthly = rows.groupBy(*group_keys, "stat_month").agg(
        F.sum(as_decimal(F.col("value1"), 4)).alias("total")
    )
    window = Window.partitionBy(F.xxhash64(*SERIES_MEMBER_KEY), *group_keys).orderBy(
        "stat_month"
    )
    return monthly.select(
        *SERIES_MEMBER_KEY,
        "stat_month",
        F.col("total").cast("double").alias("amount"),
        F.lag("stat_month").over(window).alias("previous_month"),
        (F.col("total") - F.lag("total").over(window))
        .cast("double")
        .alias("amount_change"),
    )


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualised least-squares slope of every time series with at least two months of data."""
    points = (
        statistics(spark, data_dir)
        .filter(is_month())
        .groupBy(*SERIES_MEMBER_KEY, to_month_index().alias("month"))
        .agg(F.avg("value1_real").alias("amount"))
        .filter(F.col("amount").isNotNull())
    )
    trends = points.groupBy(*SERIES_MEMBER_KEY).agg(
        F.count("*").alias("months"),
        F.avg("amount").alias("mean_amount"),
        (F.regr_slope("amount", "month") * MONTHS_PER_YEAR).alias("slope_per_year"),
    )
    return trends.filter(F.col("months") >= 2)


def current_rows(store: Store) -> MergedTable:
    """Return the stored table that holds the latest row and first load time for each key."""
    return MergedTable(store, "current_rows", ROW_KEY, _newest_rows)


def merge_rows(store: Store, rows: DataFrame, *, for_reading: bool = False) -> None:
    """Upsert newly loaded rows and corrections into ``current_rows``. The merge is idempotent.

    Set ``for_reading`` when the whole table is read next, so that a large batch is compacted into it immediately.
    """
    table = current_rows(store)
    rows = rows.withColumn("first_loaded_at", F.col("loaded_at"))
    merge = table.merge_for_reading if for_reading else table.merge
    merge_input = (
        store.read(table.name).unionByName(rows)
        if for_reading and store.has(table.name)
        else rows
    )
    # With more than 200 shuffle partitions, a task buffers its entire input split in memory before writing.
    with small_tasks(merge_input):
        merge(rows)


def series_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = "2020-01-01",
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert the rows loaded at or after ``since`` into ``current_rows`` and report the action for each key.

    If the table does not exist yet, it is first bootstrapped from the rows loaded before that time.
    """
    store = Store(spark, store_dir)
    rows = read_table(spark, data_dir, "stat_rows")
    cutoff = F.lit(since).cast("timestamp_ntz")
    if not store.has("current_rows"):
        merge_rows(store, rows.filter(F.col("loaded_at") < cutoff))
    merge_rows(store, rows.filter(F.col("loaded_at") >= cutoff), for_reading=True)
    action = (
        F.when(F.col("first_loaded_at") >= cutoff, "inserted")
        .when(F.col("loaded_at") < cutoff, "untouched")
        .otherwise("updated")
    )
    return (
        current_rows(store)
        .read()
        .select(*ROW_KEY, *VALUE_SLOTS, "loaded_at", action.alias("action"))
    )


def _newest_rows(rows: DataFrame) -> DataFrame:
    rows = co_locate(rows, *SERIES_MEMBER_KEY)
    # Sorting on the key hash first is fast and keeps each time series contiguous, which improves compression.
    grouped = rows.groupBy(F.xxhash64(*SERIES_MEMBER_KEY), *ROW_KEY, *task_key(rows))
    # Break ties on loaded_at with the value columns, so the result does not depend on arrival order.
    latest = grouped.agg(
        F.max(F.struct("loaded_at", *VALUE_SLOTS)).alias("newest"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    )
    return latest.select(*ROW_KEY, "newest.*", "first_loaded_at")
