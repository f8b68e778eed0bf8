"""The semantic model: names, types, labels and synonyms for the columns of each series.

The model is configuration. It is read once, checked against a size limit and inlined into query plans as
literals, so the statistical rows are never joined or shuffled on their low-cardinality series names.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from civicstats.functions.json_text import typed_literal
from civicstats.sources.tables import read_table

MAX_ENTRIES = 10_000


@dataclass(frozen=True)
class ModelEntry:
    """A table, dimension, fact, metric or verified query. Fields that do not apply are ``None``."""

    entry_name: str
    entry_kind: str
    series: str | None = None
    slot: str | None = None
    source_name: str | None = None
    data_type: str | None = None
    default_agg: str | None = None
    total_member: str | None = None
    members: list[str | None] | None = None
    synonyms: list[str | None] | None = None
    description: str | None = None
    # Marks a semi-additive fact, such as population, which is averaged across months and never summed over them.
    is_level: bool | None = None
    # Marks a dimension whose members have different units or meanings and must not be summed together.
    keep_apart: bool | None = None

    @property
    def short_name(self) -> str:
        """The name without its series prefix: ``riders`` for ``tram.riders``."""
        return self.entry_name.removeprefix(f"{self.series}.")


@dataclass(frozen=True)
class SemanticModel:
    """A collection of model entries with lookup helpers."""

    entries: tuple[ModelEntry, ...]

    def of_kind(self, *kinds: str) -> list[ModelEntry]:
        """Return the entries of the given kinds, sorted by name."""
        matches = (entry for entry in self.entries if entry.entry_kind in kinds)
        return sorted(matches, key=lambda entry: entry.entry_name)

    def by_series(self, *kinds: str) -> dict[str, list[ModelEntry]]:
        """Group the entries of the given kinds by series, omitting series that have none."""
        grouped: dict[str, list[ModelEntry]] = {}
        for entry in self.of_kind(*kinds):
            if entry.series is not None:
                grouped.setdefault(entry.series, []).append(entry)
        return grouped

    def table_description(self, series: str | None) -> str | None:
        """Return the table-level description of a series."""
        return next(
            (
                entry.description
                for entry in self.of_kind("table")
                if entry.series == series
            ),
            None,
        )

    def header(self, series: str, slot: str) -> str | None:
        """Return the source column header that maps to ``slot`` in a series."""
        fields = self.of_kind("dimension", "fact")
        return next(
            (
                entry.source_name
                for entry in fields
                if (entry.series, entry.slot) == (series, slot)
            ),
            None,
        )

    def slots_by_header(
        self, allowed_slots: Collection[str]
    ) -> dict[str, dict[str, str]]:
        """Map dimension headers to slots for each series. For duplicate headers, use the first entry by name."""
        slots: dict[str, dict[str, str]] = {}
        for series, dimensions in self.by_series("dimension").items():
            for entry in dimensions:
                if entry.source_name is not None and entry.slot in allowed_slots:
                    slots.setdefault(series, {}).setdefault(
                        entry.source_name, entry.slot
                    )
        return slots

    def series_by_table(self) -> dict[str, list[str]]:
        """Map each warehouse table in the model to the series it contains."""
        grouped: dict[str, set[str]] = {}
        for entry in self.of_kind("table"):
            if entry.series is not None and entry.source_name is not None:
                grouped.setdefault(entry.source_name, set()).add(entry.series)
        return {table: sorted(names) for table, names in grouped.items()}


def read_model(spark: SparkSession, data_dir: str) -> SemanticModel:
    """Load the model from the ``semantic_model`` table."""
    return SemanticModel(
        tuple(
            ModelEntry(**row.asDict())
            for row in _collect_bounded_rows(spark, data_dir, "semantic_model")
        )
    )


def read_model_with_flags(spark: SparkSession, data_dir: str) -> SemanticModel:
    """Load the model and apply the additivity flags from ``semantic_flags``, if that table exists."""
    flags = {
        row.entry_name: row.asDict()
        for row in read_optional_rows(spark, data_dir, "semantic_flags")
    }
    entries = read_model(spark, data_dir).entries
    return SemanticModel(
        tuple(replace(entry, **flags.get(entry.entry_name, {})) for entry in entries)
    )


def read_optional_rows(spark: SparkSession, data_dir: str, table: str) -> list[Row]:
    """Collect the rows of an optional model table, or return an empty list if it does not exist."""
    try:
        return _collect_bounded_rows(spark, data_dir, table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def create_text_table(
    spark: SparkSession, records: list[dict], *columns: str
) -> DataFrame:
    """Build an all-string DataFrame from model records. The model's size limit makes it safe to broadcast."""
    fields = ", ".join(f"{column}: string" for column in columns)
    return spark.tvf.inline(typed_literal(records, f"array<struct<{fields}>>"))


def _collect_bounded_rows(spark: SparkSession, data_dir: str, table: str) -> list[Row]:
    rows = read_table(spark, data_dir, table).take(MAX_ENTRIES + 1)
    if len(rows) > MAX_ENTRIES:
        raise ValueError(
            f"The semantic model has more than {MAX_ENTRIES} entries; split it by subject."
        )
    return rows
