"""Helpers for years and months, which are published and compared as strings: ``2023`` and ``2023-04``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

APRIL = 4


def is_year(column: str = "stat_year") -> Column:
    """Check whether the value is exactly four ASCII digits."""
    return F.col(column).rlike(r"\A[0-9]{4}\z")


def is_month(column: str = "stat_month") -> Column:
    """Check whether the value is a valid ``YYYY-MM``."""
    return F.col(column).rlike(r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z")


def in_year_range(start: int, end: int, column: str = "stat_year") -> Column:
    """Check whether the value is a year from ``start`` to ``end``, inclusive.

    A string range would also match ``2016年``. An IN list does not, and is still pushed down to the Parquet scan.
    """
    return F.col(column).isin([f"{year:04d}" for year in range(start, end + 1)])


def to_month_index(column: str = "stat_month") -> Column:
    """Convert a valid month to the number of months since January of year 0."""
    return (
        F.substring(column, 1, 4).cast("int") * 12
        + F.substring(column, 6, 2).cast("int")
        - 1
    )


def fiscal_year(column: str = "stat_month", first_month: int = APRIL) -> Column:
    """Return the fiscal year of a valid month, labelled by the calendar year in which it starts."""
    return F.floor((to_month_index(column) - (first_month - 1)) / 12).cast("int")


def is_before(column: str, cutoff: str) -> Column:
    """Check whether a timestamp is before ``cutoff``, a date or timestamp string."""
    return F.col(column) < F.lit(cutoff).cast("timestamp_ntz")
