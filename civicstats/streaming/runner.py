"""Shared runner for streaming queries that write micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civicstats.sources.store import Store
from civicstats.sources.tables import stream_table

BATCH_BYTES = 256 * 2**30


def start_stream(
    store: Store,
    data_dir: str,
    table: str,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None,
    batch_bytes: int = BATCH_BYTES,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    name: str | None = None,
) -> StreamingQuery:
    """Stream a table through ``transform`` to ``process_batch`` every ``interval``, or with ``availableNow`` if unset.

    After a crash, Spark replays the last micro-batch. It gets the same tag, which lets the store skip writes
    that are already committed. The checkpoint is kept in the store so that it stays with the data, under
    ``name`` if given and the table name otherwise.
    """
    writer = transform(
        stream_table(store.spark, data_dir, table, batch_bytes)
    ).writeStream
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer = writer.option(
        "checkpointLocation", f"{store.root}/checkpoints/{name or table}"
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch{batch_id}")
    ).start()
