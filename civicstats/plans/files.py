"""Jobs that decode, repair and report directly on the downloaded CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.numbers import as_bigint
from civicstats.functions.periods import is_year
from civicstats.operators.measures import roll_up, with_numeric_columns
from civicstats.operators.partitioning import repartition_if_small
from civicstats.operators.ranking import top_n_per_group, latest_by_id
from civicstats.plans import series
from civicstats.sources import csv_files
from civicstats.sources.csv_files import ENCODINGS, parse_files
from civicstats.sources.csv_ranges import load_ranges
from civicstats.sources.raw_tables import FILE_KEY, RawTables
from civicstats.sources.stage import scan_files
from civicstats.sources.store import Store
from civicstats.sources.tables import read_table

__all__ = [
    "csv_decode",
    "csv_rows_repaired",
    "csv_repair_audit",
    "csv_ranges_load",
    "population_files_load",
    "tram_report_from_files",
]

# Source CSV header to column name mappings for the population and tram series.
POPULATION_HEADERS = {
    "年次": "stat_year",
    "月次": "stat_month",
    "性別": "member1",
    "人数【人】": "value1",
}
TRAM_HEADERS = {
    "年度": "stat_year",
    "総数/定期/定期外": "member1",
    "乗車人数【人】": "value1",
    "乗車料収入【円】": "value2",
}
# Birth and death files contain this header in addition to all the population headers.
KIND_HEADER = "種別"

TRAM_REPORT_YEARS = 10


def csv_decode(
    spark: SparkSession, data_dir: str, *, encodings: Sequence[str] = ENCODINGS
) -> DataFrame:
    """Strictly decode each successful download and flag files whose encoding is ambiguous."""
    files = _read_successful_downloads(spark, data_dir).filter(
        F.col("content").isNotNull()
    )
    return csv_files.decode_files(files, encodings).select(
        "fetch_id",
        "encoding",
        "file_text",
        F.length("file_text").cast("long").alias("char_count"),
        "ambiguous",
    )


def csv_rows_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's stripped header as row 0, then its non-blank records resized to the header's width."""
    blocks = parse_files(
        repartition_if_small(_read_successful_downloads(spark, data_dir), "fetch_id")
    ).filter(F.col("header").isNotNull())
    return csv_files.extract_repaired_rows(blocks, "fetch_id", with_header=True)


def csv_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download would load and how many records would be dropped, padded or truncated."""
    return csv_files.count_repairs(
        parse_files(
            repartition_if_small(
                _read_successful_downloads(spark, data_dir), "fetch_id"
            )
        ),
        "fetch_id",
    )


def csv_ranges_load(
    spark: SparkSession,
    data_dir: str,
    *,
    range_bytes: int = 4_096,
    landed: str = "",
    store_dir: str | None = None,
) -> DataFrame:
    """Load CSV files in parallel as independent byte ranges, with support for quoted line breaks.

    Reads the successful downloads or, if ``landed`` is set, that folder's ``*.csv`` files of any size. Landed files
    use a hash of their path as ``fetch_id`` and load best with ranges of a few megabytes. Each range in which a record
    starts is written to ``range_rows``; the combined ``loaded_rows`` match the output of ``csv_rows_repaired``.
    ``range_files`` records each file's encoding or failure reason.
    """
    store = Store(spark, store_dir)
    files = _read_successful_downloads(spark, data_dir).withColumnRenamed(
        "fetch_id", "file_id"
    )
    if landed:
        files = scan_files(spark, landed, "*.[cC][sS][vV]").selectExpr(
            "xxhash64(path) AS file_id", "path", "length"
        )
    outcomes, ranges = load_ranges(files, range_bytes)
    outcomes = outcomes.join(files, "file_id") if landed else outcomes
    tables = {"range_files": outcomes, "range_rows": ranges}
    tables = {
        name: df.withColumnRenamed("file_id", "fetch_id") for name, df in tables.items()
    }
    return store.replace_all(tables)["range_rows"]


def population_files_load(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load all publishers' current population files into a single typed ``population`` table."""
    files = read_current_downloads(spark, data_dir).select(
        "fetch_id", "org_code", "content"
    )
    blocks = parse_files(files, mentioning=list(POPULATION_HEADERS)).filter(
        is_population_file()
    )
    rows = csv_files.extract_repaired_rows(
        blocks, "fetch_id", "org_code", header_positions(POPULATION_HEADERS)
    )
    population = rows.withColumns(named_cells(POPULATION_HEADERS)).select(
        "fetch_id",
        "row_no",
        *series.ORG_MONTH,
        F.col("member1").alias("sex"),
        as_bigint(F.col("value1")).alias("people"),
    )
    return Store(spark, store_dir).replace("population", population)


def tram_report_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    years: int = TRAM_REPORT_YEARS,
    store_dir: str | None = None,
) -> DataFrame:
    """Store each organisation's latest tram file and report riders and revenue for its latest fiscal years."""
    tables = RawTables(Store(spark, store_dir), ["org_code"])
    files = tables.load(
        _read_successful_downloads(spark, data_dir), mentioning=list(TRAM_HEADERS)
    )
    org_lookup = read_table(spark, data_dir, "portal_downloads").select(
        "fetch_id", "org_code"
    )
    tram_files = files.filter(
        (F.col("status") == "OK") & has_headers(TRAM_HEADERS)
    ).join(org_lookup, "fetch_id")
    tables.publish_newest(tram_files)
    return build_tram_report(
        read_stored_series(tables, tables.directory(), TRAM_HEADERS),
        ["org_code"],
        years,
    )


def build_tram_report(
    df: DataFrame, source_keys: Sequence[str], years: int = TRAM_REPORT_YEARS
) -> DataFrame:
    """Aggregate riders and revenue for each source's latest fiscal years, using the ``TRAM_HEADERS`` column names."""
    df = df.withColumns(
        {"series": F.lit("tram"), "value3": F.lit(None).cast("string")}
    ).filter(is_year())
    group_cols = [*source_keys, F.col("stat_year").alias("fiscal_year")]
    yearly = roll_up(
        with_numeric_columns(df),
        group_cols,
        riders=series.TRAM_RIDERS,
        revenue=series.TRAM_REVENUE,
    )
    return top_n_per_group(yearly, source_keys, [F.desc("fiscal_year")], years)


def read_stored_series(
    tables: RawTables, entries: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Read the given raw tables into a common schema, regardless of each file's column order."""
    rows = tables.rows(
        entries.select(*tables.key, *FILE_KEY, header_positions(headers))
    )
    return rows.withColumns(named_cells(headers)).select(*tables.key, *headers.values())


def read_current_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's latest download if it succeeded, without falling back to an older download."""
    latest = latest_by_id(
        read_table(spark, data_dir, "portal_downloads"), ["url"], "fetch_id"
    )
    return latest.filter(F.col("http_status") == 200)


def has_headers(headers: Mapping[str, str]) -> Column:
    """Check whether a file's ``header`` contains each of the given headers exactly once."""
    matched_headers = F.filter("header", lambda name: name.isin(*headers))
    return F.sort_array(matched_headers) == F.sort_array(F.lit(list(headers)))


def is_population_file() -> Column:
    """Check whether a file's ``header`` matches the population series."""
    return has_headers(POPULATION_HEADERS) & ~F.array_contains("header", KIND_HEADER)


def header_positions(headers: Mapping[str, str]) -> Column:
    """Return the zero-based positions of the given headers, computed once per file for :func:`named_cells`."""
    return F.array(
        *((F.array_position("header", header) - 1).cast("int") for header in headers)
    ).alias("positions")


def named_cells(headers: Mapping[str, str]) -> dict[str, Column]:
    """Map each target column name to the cell at its index in ``positions``."""
    return {
        name: F.get("cells", F.col("positions")[index])
        for index, name in enumerate(headers.values())
    }


def _read_successful_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    downloads = read_table(spark, data_dir, "portal_downloads")
    return downloads.filter(F.col("http_status") == 200).select("fetch_id", "content")
