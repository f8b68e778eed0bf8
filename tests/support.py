"""Test helpers for writing small input tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicstats.sources.tables import SCHEMAS

DEFAULT_TIMESTAMP = datetime(2024, 6, 1, 12)


def write_table(
    data_dir: Path, table_name: str, rows: Iterable[Mapping], part: int = 0
) -> str:
    """Write one Parquet part file of an input table. ``org_code`` and timestamps have defaults; other omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    defaults = {
        "org_code": "A",
        **{
            field.name: DEFAULT_TIMESTAMP
            for field in schema
            if pa.types.is_timestamp(field.type)
        },
    }
    table_path = data_dir / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([{**defaults, **row} for row in rows], schema),
        table_path / f"{part}.parquet",
    )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_sort_key,
    )


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, it includes adaptive query execution rewrites."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            table_path = Path(data_dir, f"{table_name}.parquet")
            if table_path.exists():
                connection.read_parquet(
                    str(table_path / "*.parquet" if table_path.is_dir() else table_path)
                ).create_view(table_name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    count_message = f"{len(actual)} rows for {len(expected)}"
    for actual_row, expected_row in zip(
        _unmatched_rows(actual, expected), _unmatched_rows(expected, actual)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({count_message})"
    assert len(actual) == len(expected), count_message


def _unmatched_rows(rows: list[dict], other_rows: list[dict]) -> list[dict]:
    """Return the sorted multiset difference of ``rows`` minus ``other_rows``, using exact matches."""
    remaining_counts = Counter(repr(sorted(row.items())) for row in other_rows)
    unmatched = []
    for row in rows:
        row_key = repr(sorted(row.items()))
        remaining_counts[row_key] -= 1
        if remaining_counts[row_key] < 0:
            unmatched.append(row)
    return sorted(unmatched, key=_sort_key)


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict):
        # Compare float fields last so rounding errors cannot reorder rows that differ in other fields.
        names = sorted(value, key=lambda name: (isinstance(value[name], float), name))
        return 1, [(name, _sort_key(value[name])) for name in names]
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (0,) if value is None else (1, value)


def _is_close(actual: object, expected: object, tolerance: float = 1e-9) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[name], expected[name]) for name in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        # Use a looser tolerance because all numeric lists are single-precision vectors.
        return len(actual) == len(expected) and all(
            _is_close(a, b, 1e-6) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
