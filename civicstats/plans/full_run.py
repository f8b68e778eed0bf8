"""End-to-end pipelines from the portal listing to table descriptions and sample reports, or to the dashboard."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.operators import descriptions, profiling
from civicstats.operators.descriptions import Describer
from civicstats.operators.partitioning import materialize_in_small_tasks
from civicstats.operators.ranking import top_n_per_group
from civicstats.plans import files
from civicstats.plans.dashboard import END_YEAR, START_YEAR, write_datasets
from civicstats.plans.ingest import (
    TABLE_KEY,
    Fetcher,
    portal_ingest,
    portal_series_rows,
    status_rollup,
)
from civicstats.plans.reports import latest_population_rows
from civicstats.sources.raw_tables import RawTables
from civicstats.sources.store import Store
from civicstats.sources.tables import read_table

__all__ = ["portal_full_run", "portal_dashboard_build"]

PREVIEW_ROWS = 10
REPORTS = ("tram", "population", "preview")


def portal_full_run(
    spark: SparkSession,
    data_dir: str,
    *,
    describer: Describer | None = None,
    fetcher: Fetcher | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the ingest, describe and report stages, and return each loaded table's comment and report row counts.

    Each stage writes a completion marker to the store. An interrupted run resumes after its last completed
    stage; otherwise a new run starts and picks up new downloads. By default, descriptions are generated in
    Japanese from the table rows. Output from a custom ``describer`` is translated using ``translation_memory``.
    """
    store = Store(spark, store_dir)
    raw = RawTables(store, TABLE_KEY)
    stages: dict[str, Callable[[], object]] = {
        "ingest": lambda: portal_ingest(
            spark, data_dir, fetcher=fetcher, store_dir=store.root
        ),
        "describe": lambda: _describe_tables(
            raw, read_table(spark, data_dir, "translation_memory"), describer
        ),
        "report": lambda: _write_reports(raw),
    }
    run_no = next(
        number
        for number in count(1)
        if not store.has_folder(f"finished_stages/{number}/report")
    )
    for name, run_stage in stages.items():
        if not store.has_folder(marker_path := f"finished_stages/{run_no}/{name}"):
            run_stage()
            store.make_folder(marker_path)

    is_table_comment = F.col("ordinal_position") == 0
    comments = store.read("comments").groupBy("table_id")
    comments = comments.agg(
        F.max(F.when(is_table_comment, F.col("comment"))).alias("table_comment"),
        F.count_if(~is_table_comment & F.col("updated")).alias("described_columns"),
        F.count_if("translated").alias("translated_comments"),
    )
    summary = store.read("loaded_tables").join(comments, "table_id")
    count_cols = [f"{report}_report_rows" for report in REPORTS]
    for report, column in zip(REPORTS, count_cols):
        row_counts = (
            store.read(f"report_{report}")
            .groupBy(*TABLE_KEY)
            .agg(F.count("*").alias(column))
        )
        summary = summary.join(row_counts, list(TABLE_KEY), "left")
    return summary.fillna(0, count_cols).select(
        *TABLE_KEY, "row_count", *comments.drop("table_id").columns, *count_cols
    )


def portal_dashboard_build(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = START_YEAR,
    end: int = END_YEAR,
    fetcher: Fetcher | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Ingest the portal, rebuild all dashboard datasets from the stored tables, and return the headline metrics.

    A failed or missing file only leaves a gap in its own series.
    """
    store = Store(spark, store_dir)
    return write_datasets(
        store,
        portal_series_rows(spark, data_dir, fetcher=fetcher, store_dir=store.root),
        start,
        end,
    )


def _describe_tables(
    raw: RawTables, translation_memory: DataFrame, describer: Describer | None
) -> None:
    loaded = raw.store.replace(
        "loaded_tables",
        raw.directory().withColumn("table_id", F.monotonically_increasing_id()),
    )
    null_comment = F.lit(None).cast("string")
    tables = loaded.select("table_id", *TABLE_KEY).withColumns(
        {
            "table_schema": F.lit("PUBLIC"),
            "table_type": F.lit("BASE TABLE"),
            "table_comment": null_comment,
        }
    )
    columns = loaded.select(
        "table_id", F.posexplode("header").alias("position", "column_name")
    ).select(
        "table_id",
        (F.col("position") + 1).alias("ordinal_position"),
        "column_name",
        null_comment.alias("column_comment"),
    )

    def describe_from_rows(objects: DataFrame, _: DataFrame) -> DataFrame:
        counts = profiling.count_cells(raw.rows(loaded, with_header=True), ["table_id"])
        counts = materialize_in_small_tasks(counts, "cells")
        return descriptions.replies_from_rows(
            objects, profiling.describe_from_counts(counts, ["table_id"])
        )

    translator = descriptions.memory_translator(translation_memory)
    descriptions.describe_objects(
        raw.store,
        tables,
        columns,
        describer or describe_from_rows,
        translator,
        overwrite=True,
    )


def _write_reports(raw: RawTables) -> None:
    directory = raw.directory()
    tram = files.read_stored_series(
        raw, directory.filter(files.has_headers(files.TRAM_HEADERS)), files.TRAM_HEADERS
    )
    population = files.read_stored_series(
        raw, directory.filter(files.is_population_file()), files.POPULATION_HEADERS
    )
    preview = top_n_per_group(raw.rows(), TABLE_KEY, ["row_no"], PREVIEW_ROWS)
    raw.store.replace_all(
        {
            "report_status": status_rollup(raw.store.read("dataset_catalog")),
            "report_tram": files.build_tram_report(tram, TABLE_KEY),
            "report_population": latest_population_rows(population, TABLE_KEY),
            "report_preview": preview.select(
                *TABLE_KEY, "row_no", F.map_from_arrays("header", "cells").alias("row")
            ),
        }
    )
