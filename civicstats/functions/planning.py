"""Expressions that control Catalyst optimisation without changing results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive ``select`` or ``withColumn`` expression so it is not recomputed at each reference.

    Predicate pushdown inlines a column's expression into every pushed filter, but Catalyst does not inline generators.
    """
    return F.explode_outer(F.array(expression))
