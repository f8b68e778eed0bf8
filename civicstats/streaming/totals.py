"""Incremental aggregation of monthly rows into yearly totals, including arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicstats.functions.numbers import as_double
from civicstats.functions.periods import is_year
from civicstats.sources.merged import MergedTable
from civicstats.sources.store import Store
from civicstats.streaming.runner import BATCH_BYTES, start_stream

__all__ = ["yearly_totals_stream"]

TOTAL_KEY = ("org_code", "series", "stat_year", "member1", "member2")


def yearly_totals_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge the available ``stat_rows`` into the stored yearly totals and return the updated totals."""
    store = Store(spark, store_dir)
    start_yearly_totals(
        store, data_dir, interval=None, batch_bytes=batch_bytes
    ).awaitTermination()
    return yearly_totals(store).read()


def start_yearly_totals(
    store: Store,
    data_dir: str,
    interval: str | None = "1 hour",
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start a query that updates ``yearly_totals``. Each batch merges its partial sums, so Spark keeps no state."""

    def merge_batch(batch_df: DataFrame, tag: str) -> None:
        amounts = batch_df.filter(is_year()).withColumn(
            "amount", as_double(F.col("value1"))
        )
        counts = {
            "row_count": F.lit(1),
            "value_count": F.col("amount").isNotNull().cast("int"),
        }
        yearly_totals(store).merge(
            amounts.withColumns(counts).withColumnRenamed(
                "loaded_at", "last_loaded_at"
            ),
            tag=tag,
        )

    return start_stream(
        store, data_dir, "stat_rows", merge_batch, interval, batch_bytes
    )


def yearly_totals(store: Store) -> MergedTable:
    """Return the store's yearly totals table."""
    return MergedTable(store, "yearly_totals", TOTAL_KEY, _merge_partial_sums)


def _merge_partial_sums(partial: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("row_count", "value_count", "amount"))
    return partial.groupBy(*TOTAL_KEY).agg(
        *sums, F.max("last_loaded_at").alias("last_loaded_at")
    )
