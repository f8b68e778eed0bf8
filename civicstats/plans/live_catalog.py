"""Manage comments on tables and views in the Spark catalog."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.json_text import typed_literal
from civicstats.functions.text import quoted
from civicstats.operators import descriptions, profiling
from civicstats.operators.descriptions import Describer, Translator
from civicstats.operators.measures import SLOTS
from civicstats.operators.partitioning import small_tasks
from civicstats.sources.concurrency import run_concurrently
from civicstats.sources.model import (
    MAX_ENTRIES,
    SemanticModel,
    read_model,
    create_text_table,
)
from civicstats.sources.scratch import OPEN_WRITERS
from civicstats.sources.spark_catalog import (
    SCHEMA_SEPARATOR,
    apply_comments,
    read_catalog_metadata,
    get_or_create_store_database,
)
from civicstats.sources.store import Store
from civicstats.sources.tables import read_table

__all__ = ["catalog_comments_apply", "document_database"]

TABLES_PER_JOB = 50
SERIES_COLUMNS = ("org_code", *SLOTS)
POSITION_KEY = ["table_id", "ordinal_position"]


def catalog_comments_apply(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Save each series in the model as a catalog table, apply its descriptions as comments, and read them back.

    Comments rejected by the catalog are written to ``comment_problems``.
    """
    store = Store(spark, store_dir)
    model = read_model(spark, data_dir)
    database = get_or_create_store_database(store)
    rows = read_table(spark, data_dir, "stat_rows")
    series_by_table = save_series_tables(
        store, database, rows, list(model.by_series("table"))
    )
    comments = _build_model_comments(
        spark, model, database, series_by_table, "table", "dimension", "fact"
    )
    store.replace("comment_problems", apply_comments(comments))
    catalog_comments = _read_catalog_comments(spark, database, series_by_table)
    return catalog_comments.select(
        "series", "ordinal_position", "column_name", "comment_text"
    )


def document_database(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Publish every series to a new database, generate missing comments from the data, and return all comments.

    Each series gets a table in the ``raw`` schema, with fact column comments seeded from the model, and a view in
    ``reporting``. The result shows whether each object or table column comment was ``kept`` or ``filled``, along with
    its ``evidence``: the row count or the most frequent value. Comments are generated by :func:`document_catalog`.
    """
    store = Store(spark, store_dir)
    rows = read_table(spark, data_dir, "stat_rows")
    series_names = [
        row.series for row in rows.select("series").distinct().take(MAX_ENTRIES + 1)
    ]
    if len(series_names) > MAX_ENTRIES:
        raise ValueError(
            f"There are more than {MAX_ENTRIES} series, too many to give each a table."
        )
    version = f"_{store.next_number('series_rows')}"
    database = get_or_create_store_database(store, version)
    raw, reporting = (
        get_or_create_store_database(store, version + SCHEMA_SEPARATOR + schema)
        for schema in ("raw", "reporting")
    )
    series_by_table = save_series_tables(store, raw, rows, series_names)
    view_ddl = "CREATE VIEW {} AS SELECT * FROM {}"
    run_concurrently(
        spark,
        series_by_table,
        lambda table: spark.sql(
            view_ddl.format(quoted(reporting, table), quoted(raw, table))
        ),
    )
    apply_comments(
        _build_model_comments(
            spark, read_model(spark, data_dir), raw, series_by_table, "fact"
        )
    )

    document_catalog(spark, database, use_data=True, store_dir=store.root)
    action = F.when(F.col("updated"), "filled").otherwise("kept").alias("action")
    catalog_comments = _read_catalog_comments(
        spark, database, series_by_table
    ).withColumnRenamed("table_schema", "schema_name")
    catalog_comments = catalog_comments.join(
        store.read("comments").select(*POSITION_KEY, action), POSITION_KEY
    )
    return catalog_comments.join(store.read("evidence"), POSITION_KEY, "left").select(
        "schema_name",
        "series",
        "ordinal_position",
        "column_name",
        "action",
        "evidence",
        "comment_text",
    )


def document_catalog(
    spark: SparkSession,
    database: str,
    *,
    overwrite: bool = False,
    use_data: bool = False,
    describer: Describer | None = None,
    translator: Translator = descriptions.no_translator,
    store_dir: str | None = None,
) -> DataFrame:
    """Generate and apply comments for the tables and views in every schema of a Spark catalog database.

    Only objects with a blank comment are described, unless ``overwrite`` is set. Without a describer, descriptions
    are generated from names or, with ``use_data``, by profiling the data, which also writes ``evidence`` to the store.
    An object that cannot be read or commented gets the status ``error`` without failing the others; nonexistent
    columns and rejected column comments count towards its ``warnings``. Returns one outcome per object, and writes
    the totals to ``documentation_totals`` as JSON.
    """
    store = Store(spark, store_dir)
    describer = describer or (
        partial(_describe_rows, store) if use_data else descriptions.template_describer
    )
    tables, columns = read_catalog_metadata(spark, database)
    described = descriptions.describe_objects(
        store, tables.drop("failure"), columns, describer, translator, overwrite
    )
    failures = apply_comments(
        store.read("comments").filter("updated").join(tables, "table_id")
    )
    failures_by_object = store.replace("comment_problems", failures).groupBy(
        "full_name"
    )
    failures_by_object = failures_by_object.agg(
        F.count_if(F.isnull("column_name")).alias("own"),
        F.count("column_name").alias("columns"),
    )

    table_failures = F.zeroifnull("own")
    columns = F.zeroifnull("columns")
    counts = described.select(
        "table_id", "status", "tbl_updated", "cols_updated", "warnings"
    )
    outcomes = tables.join(counts, "table_id", "left").join(
        failures_by_object, "full_name", "left"
    )
    outcomes = outcomes.select(
        "table_schema",
        "table_name",
        F.when(F.isnull("status") | (table_failures > 0), "error")
        .otherwise(F.col("status"))
        .alias("status"),
        (F.zeroifnull("tbl_updated") - table_failures).alias("tbl_updated"),
        (F.zeroifnull("cols_updated") - columns).alias("cols_updated"),
        (F.zeroifnull("warnings") + columns).alias("warnings"),
    )
    outcomes = store.replace("documentation_outcomes", outcomes)
    totals = outcomes.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("status") != "skipped").alias("processed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "error").alias("errors"),
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("tbl_updated", "cols_updated", "warnings")
        ),
    )
    store.replace("documentation_totals", totals, file_format="json")
    return outcomes


def save_series_tables(
    store: Store, namespace: str, rows: DataFrame, series_names: list[str]
) -> dict[str, str]:
    """Save each requested non-empty series as a catalog table, and return a mapping of table name to series.

    A single partitioned write creates one directory per series, and each is then registered as an external table.
    """
    table_by_series = {name: _table_name(name) for name in series_names}
    partition_col = typed_literal(table_by_series, "map<string, string>")[
        F.col("series")
    ].alias("table")
    rows = rows.filter(F.col("series").isin(series_names)).select(
        *SERIES_COLUMNS, partition_col
    )
    if len(series_names) <= OPEN_WRITERS:
        store.replace("series_rows", rows, partition_by=["table"])
    else:
        # A task writing this many partitions sorts its rows. Small tasks bound the sort; rebalancing limits file count.
        with small_tasks(rows):
            store.replace(
                "series_rows", rows.hint("rebalance", "table"), partition_by=["table"]
            )
    spark = store.spark
    partition_paths = store.partition_folders("series_rows")
    columns = ", ".join(f"{column} STRING" for column in SERIES_COLUMNS)

    def register_table(table: str) -> None:
        name = quoted(namespace, table)
        if spark.catalog.tableExists(name):
            spark.sql(
                f"ALTER TABLE {name} SET LOCATION :path",
                {"path": partition_paths[table]},
            )
        else:
            spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet LOCATION :path",
                {"path": partition_paths[table]},
            )

    run_concurrently(spark, partition_paths, register_table)
    return {
        table: name
        for name, table in table_by_series.items()
        if table in partition_paths
    }


def _build_model_comments(
    spark: SparkSession,
    model: SemanticModel,
    namespace: str,
    series_by_table: Mapping[str, str],
    *kinds: str,
) -> DataFrame:
    """Build comments from model entries of the given kinds, using the first entry for each table or column."""
    entries, comments = model.by_series(*kinds), []
    for table, series_name in series_by_table.items():
        comment_by_column = {}
        for entry in entries.get(series_name, []):
            if entry.entry_kind == "table" or entry.slot in SERIES_COLUMNS:
                comment_by_column.setdefault(
                    None if entry.entry_kind == "table" else entry.slot,
                    entry.description,
                )
        full_name = quoted(namespace, table)
        comments += [
            {"full_name": full_name, "column_name": column, "comment": text}
            for column, text in comment_by_column.items()
            if text
        ]
    return create_text_table(spark, comments, "full_name", "column_name", "comment")


def _read_catalog_comments(
    spark: SparkSession, database: str, series_by_table: Mapping[str, str]
) -> DataFrame:
    """Read the catalog's ``comment_text`` for each saved series (``ordinal_position`` 0) and its columns."""
    tables, columns = read_catalog_metadata(spark, database)
    table_comments = tables.select(
        "table_id",
        F.lit(0).alias("ordinal_position"),
        F.col("table_comment").alias("column_comment"),
    )
    comments = columns.unionByName(table_comments, allowMissingColumns=True).join(
        tables, "table_id"
    )
    series = typed_literal(dict(series_by_table), "map<string, string>")[
        F.col("table_name")
    ]
    return comments.withColumns(
        {"series": series, "comment_text": F.col("column_comment")}
    ).dropna(subset="series")


def _describe_rows(store: Store, objects: DataFrame, columns: DataFrame) -> DataFrame:
    """Describe catalog objects by profiling their data in batches. Unreadable objects are omitted from the result."""
    spark, scratch = store.spark, Store(store.spark)
    empty_cells = spark.createDataFrame(
        [], "table_id bigint, header array<string>, row_no int, cells array<string>"
    )

    def read_as_cells(catalog_object: Row) -> DataFrame:
        rows = spark.table(catalog_object.full_name)
        table_id = F.lit(catalog_object.table_id).cast("long")
        header = typed_literal(rows.columns, "array<string>")
        cells = F.expr(
            f"array({', '.join(f'string({quoted(column)})' for column in rows.columns)})"
        )
        header_row = spark.range(1, numPartitions=1).select(
            table_id, header, F.lit(0), header
        )
        return header_row.union(rows.select(table_id, header, F.lit(1), cells))

    def profile_batch(batch: Sequence[Row]) -> None:
        try:
            rows = reduce(DataFrame.union, map(read_as_cells, batch), empty_cells)
            with small_tasks(rows):
                scratch.append("cells", profiling.count_cells(rows, ["table_id"]))
        except (PySparkException, Py4JJavaError):
            if len(batch) > 1:
                profile_batch(batch[: len(batch) // 2])
                profile_batch(batch[len(batch) // 2 :])
            else:
                logging.getLogger("civicstats").warning(
                    "Could not read %s", batch, exc_info=True
                )

    pending = objects.select("table_id", "full_name").toLocalIterator()
    while batch := list(islice(pending, TABLES_PER_JOB)):
        profile_batch(batch)
    counts = (
        scratch.read("cells")
        if scratch.has("cells")
        else profiling.count_cells(empty_cells, ["table_id"])
    )

    row_counts = (
        counts.filter("column_pos = 0")
        .groupBy("table_id")
        .agg(F.lit(0), F.sum("frequency").cast("string"))
    )
    most_frequent = profiling.top_values(counts, ["table_id", "column_pos"], 1)
    most_frequent = most_frequent.select("table_id", F.col("column_pos") + 1, "cell")
    with small_tasks(counts):
        evidence = store.replace(
            "evidence", row_counts.union(most_frequent).toDF(*POSITION_KEY, "evidence")
        )
    profiled_objects = objects.join(evidence, "table_id", "left_semi")
    comment_targets = columns.select(POSITION_KEY).union(
        objects.select("table_id", F.lit(0))
    )
    described = profiling.describe_from_counts(counts, ["table_id"]).join(
        comment_targets, POSITION_KEY, "left_semi"
    )
    return descriptions.replies_from_rows(profiled_objects, described)


def _table_name(series: str) -> str:
    """Return the series name if it is a valid table name, otherwise a name derived from its hash."""
    if re.fullmatch(r"[a-z][a-z0-9_]{0,99}", series):
        return series
    return "series_" + hashlib.sha256(series.encode()).hexdigest()[:16]
