"""Working space in the cluster's shared folder, ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from civicstats.session import tuned

# Each open writer buffers one row group.
OPEN_WRITERS, ROW_GROUP_BYTES = 32, 2**24


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions may fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="civicstats-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/civicstats/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write rows to the shared folder and read them back.

    The rows are computed once, survive executor loss, and have an on-disk size that Spark uses to plan joins.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Write rows partitioned by the given columns, using concurrent writers regardless of the session's settings.

    By default, each task sorts all its rows first. Here it sorts only if it sees more than ``OPEN_WRITERS`` partitions.
    """
    with tuned(
        rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_WRITERS)
    ):
        rows.write.option("parquet.block.size", ROW_GROUP_BYTES).save(
            path, file_format, partitionBy=list(partition_by)
        )
