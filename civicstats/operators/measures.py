"""Measure definitions and aggregations over statistical series in long format.

All series share one long table that mixes total and detail rows, and a value column can hold several
units. A :class:`Measure` defines the rows and value column to aggregate. Measures from different
series are combined with conditional aggregation instead of row-level joins, which takes only one scan
and one shuffle and prevents join fan-out from inflating the sums.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.numbers import as_decimal, as_double, as_bigint, is_number

VALUE_SLOTS = ("value1", "value2", "value3")
LABEL_SLOTS = ("stat_year", "stat_month", "member1", "member2")
SLOTS = LABEL_SLOTS + VALUE_SLOTS


@lru_cache(maxsize=1)
def _build_numeric_columns(spark: SparkSession) -> dict[str, Column]:
    """Build the numeric column expressions. Cached per session because they are bound to its JVM."""
    columns = {}
    for slot in VALUE_SLOTS:
        raw_value = F.col(slot)
        columns[f"{slot}_whole"] = as_bigint(raw_value)
        columns[f"{slot}_real"] = as_double(raw_value)
        columns[f"{slot}_exact"] = as_decimal(raw_value)
        columns[f"{slot}_count"] = is_number(raw_value).cast("int")
    return columns


def with_numeric_columns(rows: DataFrame) -> DataFrame:
    """Add the columns that measures read: ``<slot>_whole``, ``_real``, ``_exact`` and ``_count``.

    Catalyst prunes the unused ones. All four are additive, so sums and means can also be computed
    from a rollup that has summed them under the same names.
    """
    return rows.withColumns(_build_numeric_columns(rows.sparkSession))


@dataclass(frozen=True)
class Measure:
    """A filtered aggregation over one series.

    ``member1`` and ``member2`` filter rows by exact label. ``without`` excludes rows whose ``member1``
    equals that total label. ``default`` replaces a null aggregate.
    """

    series: str
    slot: str = "value1"
    member1: str | None = None
    member2: str | None = None
    without: str | None = None
    number: Literal["whole", "real", "exact"] = "whole"
    how: Literal["sum", "mean", "max", "rows"] = "sum"
    default: int | None = None

    @property
    def selects(self) -> Column:
        """The filter condition for this measure's rows."""
        condition = F.col("series") == self.series
        if self.member1 is not None:
            condition &= F.col("member1") == self.member1
        if self.member2 is not None:
            condition &= F.col("member2") == self.member2
        if self.without is not None:
            condition &= ~F.col("member1").eqNullSafe(self.without)
        return condition

    def value(self) -> Column:
        """Return the row's value if it matches the measure's filter, otherwise null."""
        return F.when(self.selects, F.col(f"{self.slot}_{self.number}"))

    def aggregate(self) -> Column:
        """Build the aggregate expression for this measure."""
        if self.how == "rows":
            return F.count_if(self.selects)
        agg_expr = F.max(self.value()) if self.how == "max" else F.sum(self.value())
        if self.how == "mean":
            agg_expr = F.try_divide(
                agg_expr, F.sum(F.when(self.selects, F.col(f"{self.slot}_count")))
            )
        return (
            agg_expr
            if self.default is None
            else F.coalesce(agg_expr, F.lit(self.default))
        )


def filter_measure_rows(rows: DataFrame, measures: Iterable[Measure]) -> DataFrame:
    """Keep the rows that match at least one measure's filter."""
    return rows.filter(reduce(operator.or_, (measure.selects for measure in measures)))


def roll_up(
    rows: DataFrame, group_cols: Sequence[Column | str], **measures: Measure
) -> DataFrame:
    """Aggregate the measures, aliased by keyword name, for every group with at least one matching row."""
    return align_measures(
        filter_measure_rows(rows, measures.values()), group_cols, **measures
    )


def align_measures(
    rows: DataFrame,
    group_cols: Sequence[Column | str],
    *,
    anchor: str | None = None,
    **measures: Measure,
) -> DataFrame:
    """Aggregate the measures for every group, like a full outer join of the per-series aggregates.

    With an ``anchor`` series this acts as a left join, keeping only the groups where that series has rows.
    """
    if anchor is None:
        return rows.groupBy(*group_cols).agg(
            *(measure.aggregate().alias(name) for name, measure in measures.items())
        )
    aggregated = align_measures(
        rows, group_cols, _anchor_rows=Measure(anchor, how="rows"), **measures
    )
    return aggregated.filter(F.col("_anchor_rows") > 0).drop("_anchor_rows")


def aggregate_with_fanout(
    rows: DataFrame, group_cols: Sequence[str], *, anchor: str, **measures: Measure
) -> DataFrame:
    """Aggregate the measures of two series as if ``anchor`` were left-joined to the other at row level.

    Such a join duplicates each row once per match, so each sum is multiplied by the other side's row
    count without running the join. Also returns the value without fan-out as ``<name>_once`` and the
    join's row count as ``joined_rows``.
    """
    (other_series,) = {measure.series for measure in measures.values()} - {anchor}
    row_counts = {
        "_left_rows": Measure(anchor, how="rows"),
        "_right_rows": Measure(other_series, how="rows"),
    }
    fanout = {
        anchor: F.greatest("_right_rows", F.lit(1)),
        other_series: F.col("_left_rows"),
    }
    columns = [(fanout[anchor] * fanout[other_series]).alias("joined_rows")]
    for name, measure in measures.items():
        joined_value = (
            F.col(name) * fanout[measure.series]
            if measure.how in ("sum", "rows")
            else F.col(name)
        )
        columns += [joined_value.alias(name), F.col(name).alias(f"{name}_once")]
    return align_measures(
        rows, group_cols, anchor=anchor, **measures, **row_counts
    ).select(*group_cols, *columns)
