"""Input table schemas and readers.

Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory. Explicit schemas
avoid a schema inference job and make incompatible input fail at scan time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "stat_rows": """
        org_code string, series string, stat_year string, stat_month string, member1 string, member2 string,
        value1 string, value2 string, value3 string, loaded_at timestamp_ntz""",
    "semantic_model": """
        entry_name string, entry_kind string, series string, slot string, source_name string,
        data_type string, default_agg string, total_member string, members array<string>,
        synonyms array<string>, description string""",
    "semantic_flags": "entry_name string, is_level boolean, keep_apart boolean",
    "semantic_keys": "series string, slots array<string>, parent_series string",
    "portal_pages": "page_id bigint, org_code string, fetched_at timestamp_ntz, body string",
    "portal_downloads": """
        fetch_id bigint, org_code string, url string, fetched_at timestamp_ntz, http_status int,
        redirect_to string, content binary""",
    "table_name_map": "name_key string, table_name string",
    "catalog_tables": """
        table_id bigint, org_code string, table_schema string, table_name string, table_type string,
        table_comment string""",
    "catalog_columns": "table_id bigint, ordinal_position int, column_name string, column_comment string",
    "description_replies": "reply_id bigint, table_id bigint, replied_at timestamp_ntz, reply string",
    "translation_memory": "source_text string, target_text string",
    "staged_documents": """
        upload_id bigint, org_code string, file_path string, uploaded_at timestamp_ntz, content binary""",
    "documents": "doc_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "chunk_changes": """
        change_id bigint, org_code string, chunk_id string, file_name string, chunk_index int,
        chunk_text string, embedding array<float>, changed_at timestamp_ntz""",
    "user_questions": """
        question_id bigint, org_code string, asked_at timestamp_ntz, question string, embedding array<float>,
        max_results int, file_filter string, max_chunk_index int, tool_label string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Read an input table as a file stream, in micro-batches of about ``batch_bytes``."""
    # The file source treats a plain path as a directory. A glob pattern also matches a single file.
    escaped_dir = escape_glob(data_dir)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark ignores files more than a week older than the newest file seen.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{escaped_dir}/{{{name}.parquet}}"
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(path))
