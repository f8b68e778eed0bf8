"""Helpers for processing text in Spark Python workers with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import TypeVar
from weakref import proxy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_SIZE = 2**18
CACHE_BYTES = 2**26
# Python's memory overhead per cache entry, excluding the characters of the key.
ENTRY_BYTES = 160

Tool = TypeVar("Tool")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args: object
) -> Callable[[], Tool]:
    """Return a getter that calls ``factory(*args)`` once per Python worker and reuses the result across tasks.

    The arguments are broadcast, so they must be bounded in size and consist of built-in and NumPy values.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = factory(*broadcast.value["data"])
        return broadcast.value["tool"]

    return get_or_create


def batch_udf(
    func: Callable[[pa.Array], Sequence], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on batches of about ``BATCH_SIZE`` bytes or array elements."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply_in_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for batch in _iter_slices(column):
                result = func(batch)
                yield (
                    result.cast(arrow_type)
                    if isinstance(result, pa.Array)
                    else pa.array(result, arrow_type)
                )

    # Catalyst would inline a deterministic UDF into every filter on its result, evaluating it several times.
    return F.arrow_udf(apply_in_batches, data_type).asNondeterministic()


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array of ``values[offsets[i]:offsets[i + 1]]``, reinterpreting uint64 as Spark's signed long."""
    values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


class BoundedCache(dict):
    """Size-bounded memoization cache for a method that takes a string.

    When full, it evicts the newer half, since frequent strings tend to be among the first seen.
    """

    def __init__(self, method: Callable[[str], object], max_bytes: int = CACHE_BYTES):
        super().__init__()
        # The method's instance owns the cache. A weak proxy avoids a cycle, so both are freed when a worker switches jobs.
        self.function = partial(method.__func__, proxy(method.__self__))
        self.max_bytes, self.used = max_bytes, 0

    def __missing__(self, key: str) -> object:
        if self.used > self.max_bytes:
            while self.used > self.max_bytes // 2:
                self.used -= ENTRY_BYTES + 4 * len(self.popitem()[0])
        self[key] = value = self.function(key)
        self.used += ENTRY_BYTES + 4 * len(key)
        return value


def _iter_slices(column: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``BATCH_SIZE``, never splitting a value. A struct is sized by its first field."""
    values = column.field(0) if pa.types.is_struct(column.type) else column
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    batch_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // BATCH_SIZE
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(column)]):
        yield column[start:end]
