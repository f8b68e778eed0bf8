"""Parse numbers from the text cells of published tables.

Publishers mix numbers with symbols (``-``, ``x``, ``△5``), thousands separators and full-width digits.
Only plain decimal numbers are parsed; any other cell becomes null instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A *-?[0-9]{1,15}(?:\.[0-9]+)? *\z"


def is_number(cell: Column) -> Column:
    """Check whether a cell is a plain decimal number, ignoring surrounding spaces. Null for null input."""
    return cell.rlike(NUMBER_PATTERN)


def as_double(cell: Column) -> Column:
    """Parse a cell as a double."""
    return F.when(is_number(cell), cell.cast("double"))


def as_bigint(cell: Column) -> Column:
    """Parse a cell as a bigint, rounding half away from zero."""
    rounded = F.when(
        cell.contains("."), cell.cast("decimal(16,0)").cast("long")
    ).otherwise(cell.cast("long"))
    return F.when(is_number(cell), rounded)


def as_decimal(cell: Column, scale: int = 18) -> Column:
    """Parse a cell as a decimal, for sums that must be exact because they are ranked or subtracted."""
    return F.when(is_number(cell), cell.cast(f"decimal({16 + scale},{scale})"))


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` for integers, rounded half away from zero to one decimal; null if total is 0.

    Rounding uses integer arithmetic because floating-point error can round a tie in the wrong direction.
    """
    abs_total = F.abs(total.cast("decimal(20,0)"))
    numerator = F.abs(part.cast("decimal(20,0)")) * 2000 + abs_total
    rounded = (numerator - numerator % (abs_total * 2)) / (abs_total * 20)
    return F.when(
        total != 0, F.when((part < 0) == (total < 0), rounded).otherwise(-rounded)
    ).cast("double")
