"""Read table metadata and set comments in the Spark catalog.

The session accesses the catalog one object at a time. Objects are therefore streamed in bounded batches and
processed concurrently, all column comments of a table are set in one call, and results are written directly
to the shared folder. Table rows never leave the cluster.

A *database* here contains *schemas*. It is either a catalog, whose namespaces are its schemas, or a prefix shared by
namespaces in the current catalog: ``sales`` has the namespaces ``sales`` and ``sales__<schema>``.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicstats.functions.text import quoted
from civicstats.sources.concurrency import run_concurrently
from civicstats.sources.store import Store

SCHEMA_SEPARATOR = "__"
OBJECTS_PER_BATCH = 500

_OBJECT_SCHEMA = """
    table_schema string, table_name string, full_name string, table_type string, table_comment string,
    columns array<struct<column_name: string, column_comment: string>>, failure string"""
_PROBLEM_SCHEMA = "full_name string, column_name string, level string, message string"


def get_or_create_store_database(store: Store, suffix: str = "") -> str:
    """Return the name of a namespace located in the store, creating it if it does not exist."""
    name = f"civicstats_{hashlib.sha256(store.root.encode()).hexdigest()[:16]}{suffix}"
    store.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :path",
        {"path": f"{store.root}/catalog{suffix}"},
    )
    return name


def get_schema_namespaces(spark: SparkSession, database: str) -> dict[str, str]:
    """Map each schema of a database to its quoted namespace."""
    if database in (catalog.name for catalog in spark.catalog.listCatalogs()):
        names = (
            row.namespace.strip("`")
            for row in spark.sql(f"SHOW NAMESPACES IN {quoted(database)}").collect()
        )
        return {name: quoted(database, name) for name in names}
    prefix = database.lower() + SCHEMA_SEPARATOR
    names = [
        namespace.name
        for namespace in spark.catalog.listDatabases(f"{database}|{prefix}*")
    ]
    if not names:
        raise LookupError(f"No database {database!r} in the catalog")
    return {name.removeprefix(prefix): quoted(name) for name in names}


def read_catalog_metadata(
    spark: SparkSession, database: str
) -> tuple[DataFrame, DataFrame]:
    """Return table, view and column metadata for all schemas, in ``catalog_tables`` and ``catalog_columns`` format.

    Each object also has its quoted ``full_name`` and, if it could not be read, a ``failure`` message. View
    columns are omitted because they do not support comments.
    """

    def list_objects() -> Iterator[Row]:
        for schema, namespace in get_schema_namespaces(spark, database).items():
            for table in (
                spark.sql(f"SHOW TABLES IN {namespace}")
                .where("NOT isTemporary")
                .toLocalIterator()
            ):
                yield Row(
                    schema=schema,
                    name=table.tableName,
                    full_name=f"{namespace}.{quoted(table.tableName)}",
                )

    def describe_object(obj: Row) -> list[tuple]:
        try:
            table = spark.catalog.getTable(obj.full_name)
            fields = spark.table(obj.full_name).schema
        except (PySparkException, Py4JJavaError) as error:
            return [(*obj, None, None, [], str(error))]
        if table.tableType == "VIEW":
            return [(*obj, "VIEW", table.description, [], None)]
        columns = [(field.name, field.metadata.get("comment")) for field in fields]
        return [(*obj, "BASE TABLE", table.description, columns, None)]

    objects = _for_each_object(
        spark, list_objects(), describe_object, _OBJECT_SCHEMA
    ).withColumn("table_id", F.xxhash64("full_name"))
    columns = objects.select("table_id", F.posexplode("columns"))
    return objects.drop("columns"), columns.select(
        "table_id", (F.col("pos") + 1).alias("ordinal_position"), "col.*"
    )


def apply_comments(comments: DataFrame) -> DataFrame:
    """Set each ``comment`` on ``column_name`` of ``full_name``, or on the object itself if ``column_name`` is null.

    Returns the failures, with level ``error`` for an object and ``warning`` for a column. A failure does not
    prevent the remaining comments from being applied.
    """
    spark = comments.sparkSession

    def apply_table_comments(table: Row) -> list[tuple]:
        name = table.full_name
        texts = dict(table.comments)
        problems = []
        if None in texts and (
            failure := _capture_error(_set_object_comment, spark, name, texts.pop(None))
        ):
            problems.append((name, None, "error", failure))
        if texts and _capture_error(_set_column_comments, spark, name, texts):
            failures = {
                column: _capture_error(
                    _set_column_comments, spark, name, {column: texts[column]}
                )
                for column in texts
            }
            problems += [
                (name, column, "warning", failure)
                for column, failure in failures.items()
                if failure
            ]
        return problems

    tables = comments.groupBy("full_name").agg(
        F.collect_list(F.struct("column_name", "comment")).alias("comments")
    )
    return _for_each_object(
        spark, tables.toLocalIterator(), apply_table_comments, _PROBLEM_SCHEMA
    )


def _for_each_object(
    spark: SparkSession,
    objects: Iterator[Row],
    handler: Callable[[Row], Sequence[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``handler`` on each object and return the combined rows. Only one batch is held in memory at a time."""
    result_store = Store(spark)
    schema = StructType.fromDDL(schema_ddl)
    while True:
        batch = {obj.full_name: obj for obj in islice(objects, OBJECTS_PER_BATCH)}
        batch_results = run_concurrently(
            spark, batch, lambda name: handler(batch[name])
        )
        rows = [
            dict(zip(schema.names, row))
            for object_rows in batch_results.values()
            for row in object_rows
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        result_store.append("rows", spark.createDataFrame(table, schema).coalesce(1))
        if len(batch) < OBJECTS_PER_BATCH:
            return result_store.read("rows")


def _capture_error(action: Callable[..., None], *args: object) -> str | None:
    try:
        action(*args)
    except (PySparkException, Py4JJavaError) as error:
        return str(error)
    return None


def _set_object_comment(spark: SparkSession, name: str, text: str) -> None:
    if spark.catalog.getTable(name).tableType == "VIEW":
        spark.sql(
            f"ALTER VIEW {name} SET TBLPROPERTIES ('comment' = :text)", {"text": text}
        )
    else:
        spark.sql(f"COMMENT ON TABLE {name} IS :text", {"text": text})


def _set_column_comments(spark: SparkSession, name: str, texts: dict[str, str]) -> None:
    clauses = ", ".join(
        f"{quoted(column)} COMMENT :text{index}" for index, column in enumerate(texts)
    )
    params = {f"text{index}": text for index, text in enumerate(texts.values())}
    try:
        spark.sql(f"ALTER TABLE {name} ALTER COLUMN {clauses}", params)
    except PySparkException as error:
        if (
            len(texts) == 1
            or error.getCondition() != "UNSUPPORTED_FEATURE.TABLE_OPERATION"
        ):
            raise
        _set_session_table_column_comments(spark, name, texts)


def _set_session_table_column_comments(
    spark: SparkSession, name: str, texts: dict[str, str]
) -> None:
    """Set all column comments in one schema update, as the session catalog alters only one column per statement."""
    session_state = spark._jsparkSession.sessionState()
    table_identifier = session_state.sqlParser().parseTableIdentifier(name)
    stored_schema = (
        session_state.catalog().getTableRawMetadata(table_identifier).dataSchema()
    )
    schema = StructType.fromJson(json.loads(stored_schema.json()))
    for column, text in texts.items():
        schema[column].metadata["comment"] = text
    session_state.catalog().alterTableDataSchema(
        table_identifier, spark._jsparkSession.parseDataType(schema.json())
    )
    spark.catalog.refreshTable(name)
