"""Build a Spark session with the settings that the jobs are tuned for."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark otherwise reports only an average block size, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming state has an entry per file, so keep it on disk in RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs with many small steps, and streams that repeat them, exceed the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # One concurrent writer per series lets writes partitioned by series skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # No job adds its own classes, and a per-session class loader slows compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.Lock()
# Maps (session hash, config key) to (reference count, original value).
_active_overrides: dict[tuple[int, str], tuple[int, str]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Job results do not depend on using this session."""
    builder = SparkSession.builder.appName("civicstats").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring it when the last thread using the override exits.

    Use only for settings that do not affect results.
    """
    override_key = spark._jsparkSession.hashCode(), key
    with _lock:
        ref_count, original_value = _active_overrides.get(override_key) or (
            0,
            spark.conf.get(key),
        )
        spark.conf.set(key, value)
        _active_overrides[override_key] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _lock:
            ref_count, original_value = _active_overrides.pop(override_key)
            if ref_count > 1:
                _active_overrides[override_key] = ref_count - 1, original_value
            else:
                spark.conf.set(key, original_value)
