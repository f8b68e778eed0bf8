"""Primary and foreign keys of the series in the semantic model.

Keys are declared in the optional ``semantic_keys`` table or inferred from the model's dimensions. Like the model, they
are configuration. Every key is scoped to one organisation.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import SparkSession

from civicstats.operators.measures import LABEL_SLOTS
from civicstats.sources.model import SemanticModel, read_optional_rows


class ForeignKey(NamedTuple):
    """A many-to-one relationship: a series' ``slots`` reference its parent's primary key columns, in order."""

    series: str
    slots: tuple[str, ...]
    parent_series: str


@dataclass(frozen=True)
class ModelKeys:
    """The primary key slots and foreign keys of each series. Keys that cannot be joined on are rejected."""

    primary: Mapping[str, tuple[str, ...]]
    references: tuple[ForeignKey, ...] = ()

    def __post_init__(self):
        for series, slots in self.primary.items():
            if (
                series is None
                or not slots
                or len(set(slots) & set(LABEL_SLOTS)) < len(slots)
            ):
                raise ValueError(
                    f"The primary key of {series} must name different columns of {LABEL_SLOTS}."
                )
        for series, slots, parent in self.references:
            if parent not in self.primary or len(slots) != len(self.primary[parent]):
                raise ValueError(
                    f"{series} must refer to the whole of a primary key of {parent}."
                )
            if not set(slots) <= set(self.primary.get(series, ())):
                raise ValueError(
                    f"{series} must refer to {parent} by columns of its own primary key."
                )
        if len({(fk.series, fk.parent_series) for fk in self.references}) < len(
            self.references
        ):
            raise ValueError("A series can refer to another in one way only.")

    def reference(self, series: str, parent_series: str) -> ForeignKey:
        """Return the foreign key from ``series`` to ``parent_series``."""
        for fk in self.references:
            if (fk.series, fk.parent_series) == (series, parent_series):
                return fk
        raise LookupError(
            f"The model has no reference from {series} to {parent_series}."
        )


# Default for a data directory that declares no keys: each museum row references the zoo row for the same month.
STANDARD_KEYS = ModelKeys(
    {"museum": LABEL_SLOTS, "zoo": ("stat_year", "stat_month")},
    (ForeignKey("museum", ("stat_year", "stat_month"), "zoo"),),
)


def read_keys(spark: SparkSession, data_dir: str) -> ModelKeys:
    """Read ``semantic_keys``, falling back to ``STANDARD_KEYS``. A row without a parent declares a primary key."""
    rows = read_optional_rows(spark, data_dir, "semantic_keys")
    declared_keys = dict.fromkeys(
        ForeignKey(row.series, tuple(row.slots or ()), row.parent_series)
        for row in rows
    )
    primary_keys = {}
    for series, slots, parent in declared_keys:
        if parent is None and primary_keys.setdefault(series, slots) != slots:
            raise ValueError(f"{series} has more than one primary key.")
    foreign_keys = tuple(key for key in declared_keys if key.parent_series is not None)
    return ModelKeys(primary_keys, foreign_keys) if declared_keys else STANDARD_KEYS


def infer_model_keys(model: SemanticModel) -> ModelKeys:
    """Infer primary keys from dimensions, and a foreign key wherever a series has all of another's key headers."""
    slots = model.slots_by_header(LABEL_SLOTS)
    primary_keys: dict[str, dict[str, str | None]] = {}
    for series, dimensions in model.by_series("dimension").items():
        headers = {entry.slot: entry.source_name for entry in reversed(dimensions)}
        if labels := {slot: headers[slot] for slot in LABEL_SLOTS if slot in headers}:
            primary_keys[series] = labels
    foreign_keys = (
        ForeignKey(
            series,
            tuple(slots[series][header] for header in primary_keys[parent].values()),
            parent,
        )
        for series, parent in permutations(sorted(slots), 2)
        if set(primary_keys[parent].values()) <= slots[series].keys()
    )
    return ModelKeys(
        {series: tuple(labels) for series, labels in primary_keys.items()},
        tuple(foreign_keys),
    )
