"""Parse the portal's listing (CKAN ``package_search`` responses) into one row per resource."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.functions.json_text import is_json_object, parse_json_object
from civicstats.functions.text import strip
from civicstats.operators.joins import lookup

LISTING_SCHEMA = """
    result struct<results: array<struct<
        name: string, title: string,
        resources: array<struct<id: string, name: string, format: string, url: string>>>>>"""

LISTING_ORDER = ("page_id", "package_pos", "resource_pos")
RESOURCE_TEXT_COLUMNS = (
    "package_name",
    "package_title",
    "resource_id",
    "resource_name",
    "resource_url",
)
MAX_PACKAGE_TABLE_NAME = 30


def extract_resources(pages: DataFrame) -> DataFrame:
    """Explode parseable pages into one row per package resource, with its position in the listing."""
    packages = pages.select(
        "page_id",
        "org_code",
        F.posexplode(_parse_packages()).alias("package_pos", "package"),
    )
    return packages.select(
        "*", F.posexplode("package.resources").alias("resource_pos", "resource")
    ).select(
        *LISTING_ORDER,
        "org_code",
        *(
            F.col(f"package.{field}").alias(f"package_{field}")
            for field in ("name", "title")
        ),
        *(
            F.col(f"resource.{field}").alias(f"resource_{field}")
            for field in ("id", "name", "format", "url")
        ),
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """The pages that hold no package list, such as refusals and cut-off responses, with the ``reason``."""
    reason = (
        F.when(F.col("body").isNull(), "no body")
        .when(~is_json_object("body"), "not a JSON object")
        .otherwise("no package list")
    )
    return pages.filter(_parse_packages().isNull()).withColumn("reason", reason)


def is_csv() -> Column:
    """Check whether a resource's format is CSV, ignoring case. The result is never null."""
    return F.coalesce(F.col("resource_format").rlike(r"(?iu)\Acsv\z"), F.lit(False))


def extract_csv_resources(pages: DataFrame) -> DataFrame:
    """Return CSV resources with null text columns filled with ``''`` and a trimmed ``url`` (``''`` if blank)."""
    resources = (
        extract_resources(pages).filter(is_csv()).fillna("", RESOURCE_TEXT_COLUMNS)
    )
    return resources.withColumn("url", strip("resource_url"))


def get_resource_urls(resources: DataFrame) -> DataFrame:
    """Return the distinct non-empty URLs of CSV resources."""
    return resources.filter(F.col("url") != "").select("url").distinct()


def with_table_names(resources: DataFrame, name_map: DataFrame) -> DataFrame:
    """Add each CSV resource's target ``table_name`` and the ``name_rule`` that produced it.

    ``code``: the file name starts with a code such as ``S101_``, which is looked up or used as is.
    ``name``: the whole file name is in the map. ``package``: the package name, sanitised into an identifier.
    """
    base_name = strip(F.regexp_replace("resource_name", r"(?i)\.csv\z", ""))
    code = F.upper(F.regexp_substr(base_name, F.lit(r"\A[A-Za-z0-9]+(?=_)")))
    keyed_resources = resources.withColumn("_code", code).withColumn(
        "name_key", F.coalesce("_code", base_name)
    )
    mapping = name_map.select("name_key", F.col("table_name").alias("_mapped"))

    identifier = F.regexp_replace(F.upper("package_name"), "[^A-Z0-9_]", "_").substr(
        1, MAX_PACKAGE_TABLE_NAME
    )
    fallback_name = F.regexp_replace(
        F.rtrim(identifier, F.lit("_")), r"\A(?=[0-9])", "T_"
    )
    rule = (
        F.when(F.col("_code").isNotNull(), "code")
        .when(F.col("_mapped").isNotNull(), "name")
        .otherwise("package")
    )
    return lookup(keyed_resources, mapping, "name_key", costly=True).select(
        *resources.columns,
        rule.alias("name_rule"),
        F.coalesce("_mapped", "_code", fallback_name).alias("table_name"),
    )


def _parse_packages() -> Column:
    return parse_json_object("body", LISTING_SCHEMA)["result"]["results"]
