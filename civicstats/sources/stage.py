"""File staging: a shared directory where documents are stored as regular files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.operators.documents import file_extension
from civicstats.sources.store import Store

MANIFEST_TABLE = "staged_files"


def scan_files(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """Recursively read the ``path``, ``length`` and ``content`` of files whose names match a glob pattern.

    Spark skips empty files and names that start with ``_`` or ``.``.
    """
    return spark.read.load(
        directory, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )


def land_files(store: Store, files: DataFrame) -> tuple[str, DataFrame]:
    """Write each upload's ``content`` to a new staging directory; return its path and the persisted manifest.

    Files are named by ``upload_id`` because an uploaded path could escape the directory, be ignored by Spark or
    differ from another only in case. The manifest maps each ``staged_name`` back to the other columns.
    """
    stage_dir = f"stage/{uuid.uuid4().hex}"
    uri = store.make_folder(stage_dir)
    bucket = F.pmod(
        F.xxhash64("upload_id"), F.lit(store.spark.sparkContext.defaultParallelism)
    )
    relative_path = F.format_string(
        "%d/%d.%s", bucket, "upload_id", F.left(file_extension(), F.lit(16))
    )
    staged_df = files.withColumns(
        {"staged_name": relative_path, "is_empty": F.length("content") == 0}
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        created_dirs = set()
        for batch in batches:
            for staged_name, content in zip(
                batch["staged_name"].to_pylist(), batch["content"]
            ):
                parent = f"{root}/{staged_name}".rpartition("/")[0]
                if parent not in created_dirs:
                    fs.create_dir(parent)
                    created_dirs.add(parent)
                # Write to a temporary path and rename, so a failed or retried task never exposes a partial file.
                temp_path = f"{parent}/_{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{staged_name}")
            yield batch.drop_columns("content")

    return f"{store.root}/{stage_dir}", store.replace(
        MANIFEST_TABLE,
        staged_df.mapInArrow(write_files, staged_df.drop("content").schema),
    )


def list_staged(
    stage_dir: str, manifest: DataFrame, extensions: list[str]
) -> DataFrame:
    """Return the manifest rows matching ``extensions``, with each staged file's size and checksum.

    The query fails if a file is missing. Empty files are skipped by the scan, so they are identified from
    the manifest.
    """
    scanned_df = scan_files(
        manifest.sparkSession, stage_dir, "*.{" + ",".join(extensions) + "}"
    ).select(
        F.substring_index("path", "/", -2).alias("staged_name"),
        F.col("length").alias("size_bytes"),
        F.md5("content").alias("content_md5"),
    )
    missing_error = F.raise_error(
        F.concat(F.lit("Missing from the stage: "), "staged_name")
    ).cast("string")
    checksum = F.coalesce(
        "content_md5",
        F.when(F.col("is_empty"), F.md5(F.lit(b""))).otherwise(missing_error),
    )
    joined_df = manifest.filter(file_extension().isin(extensions)).join(
        scanned_df, "staged_name", "left"
    )
    return joined_df.withColumn("content_md5", checksum).fillna(0, ["size_bytes"])
