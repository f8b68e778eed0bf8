"""Discover foreign key candidates from inclusion dependencies, without comparing every pair of columns.

Columns with the same distinct values share a *domain*, so a list of years repeated in a thousand tables is compared
once. A domain's candidate parents are pruned to those that contain its rarest value, are at least as large and cover
its range. The remaining candidates are then validated value by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstats.functions.text import is_blank
from civicstats.operators.joins import lookup
from civicstats.operators.ranking import top_n_per_group
from civicstats.sources.scratch import materialize

COLUMN_KEY = ["table_id", "column_pos"]
# Number of leading characters of the min and max values used to compare ranges.
RANGE_PREFIX_LENGTH = 32


def find_foreign_keys(records: DataFrame, scope: str) -> DataFrame:
    """Find the columns whose values all occur in a unique column of another table in the same ``scope``.

    ``records`` has ``table_id`` and ``cells`` and must be deduplicated. Blank cells are ignored, and a column needs at
    least two distinct values to qualify. Returns ``COLUMN_KEY``, ``distinct_count``, the number of ``parents``, and the
    closest parent (fewest distinct values, then lowest id and position) as ``parent_id`` and ``parent_pos``.
    """
    cells = records.select(
        scope, "table_id", F.posexplode("cells").alias("column_pos", "value")
    )
    value_counts = materialize(
        cells.filter(~is_blank("value")).groupBy(scope, *COLUMN_KEY, "value").count(),
        "values",
    )
    digests = (F.bit_xor(F.xxhash64(F.lit(seed), "value")) for seed in range(2))
    columns = value_counts.groupBy(scope, *COLUMN_KEY).agg(
        F.count("*").alias("distinct_count"),
        (F.max("count") == 1).alias("is_unique"),
        F.unhex(F.md5(F.concat_ws(" ", F.count("*"), *digests, scope))).alias("domain"),
    )
    columns = materialize(columns.filter("distinct_count > 1").drop(scope), "columns")
    inclusions = materialize(
        _find_inclusion_dependencies(value_counts, columns, scope), "inclusions"
    )

    unique_columns = columns.filter("is_unique").withColumnRenamed("domain", "parent")
    parents = unique_columns.groupBy("parent", "distinct_count", "table_id")
    parents = parents.agg(
        F.count("*").alias("columns"), F.min("column_pos").alias("column_pos")
    )
    by_domain = lookup(
        inclusions, unique_columns.groupBy("parent").count(), "parent", "inner"
    ).groupBy("domain")
    self_refs = lookup(columns, inclusions, "domain", "inner").select(
        *COLUMN_KEY, "parent"
    )
    self_refs = self_refs.join(
        parents.select("parent", "table_id", "columns"), ["parent", "table_id"]
    ).groupBy(COLUMN_KEY)
    candidates = by_domain.agg(F.sum("count").alias("in_all")).join(
        _find_closest_parents(inclusions, parents), "domain"
    )
    matches = lookup(columns, candidates, "domain", "inner").join(
        self_refs.agg(F.sum("columns").alias("own")), COLUMN_KEY, "left"
    )
    parent = F.get(
        F.filter(
            "closest", lambda candidate: candidate["table_id"] != F.col("table_id")
        ),
        0,
    )
    return matches.filter(parent.isNotNull()).select(
        *COLUMN_KEY,
        "distinct_count",
        (F.col("in_all") - F.zeroifnull("own")).alias("parents"),
        parent["table_id"].alias("parent_id"),
        parent["column_pos"].alias("parent_pos"),
    )


def _find_inclusion_dependencies(
    value_counts: DataFrame, columns: DataFrame, scope: str
) -> DataFrame:
    """Pair each ``domain`` with every ``parent``: the domain of a unique column that contains all its values."""
    domains = columns.groupBy("domain").agg(
        F.min(F.struct(COLUMN_KEY)).alias("one"), F.max("is_unique").alias("is_parent")
    )
    values = lookup(
        value_counts,
        domains.select("one.*", "domain", "is_parent"),
        COLUMN_KEY,
        "inner",
    )
    values = materialize(
        values.select("domain", "is_parent", scope, "value"), "domains"
    )
    value_key = [scope, "value"]
    parent_values = values.filter("is_parent").select(
        F.col("domain").alias("parent"), *value_key
    )

    prefix = F.left("value", F.lit(RANGE_PREFIX_LENGTH))
    stats = F.struct(
        F.count("*").alias("size"),
        F.min(prefix).alias("low"),
        F.max(prefix).alias("high"),
    )
    rarest_value = F.min(F.struct(F.zeroifnull("count"), *value_key))
    domain_stats = lookup(
        values, parent_values.groupBy(value_key).count(), value_key
    ).groupBy("domain")
    domain_stats = materialize(
        domain_stats.agg(stats.alias("own"), rarest_value.alias("rarest")), "outlines"
    )
    candidates = lookup(
        domain_stats.select("domain", "own", "rarest.*"),
        parent_values,
        value_key,
        "inner",
    )
    candidates = lookup(
        candidates,
        domain_stats.selectExpr("domain AS parent", "own AS other"),
        "parent",
        "inner",
    )
    candidates = candidates.filter(
        "own.size < other.size AND other.low <= own.low AND own.high <= other.high"
    )

    required = lookup(
        values, candidates.select("domain", "parent", "own.size"), "domain", "inner"
    )
    match_counts = (
        required.join(parent_values, ["parent", "value"], "left_semi")
        .groupBy("domain", "parent", "size")
        .count()
    )
    self_inclusions = domains.filter("is_parent").selectExpr(
        "domain", "domain AS parent"
    )
    return (
        match_counts.filter("count = size")
        .select("domain", "parent")
        .union(self_inclusions)
    )


def _find_closest_parents(inclusions: DataFrame, parents: DataFrame) -> DataFrame:
    """Return each domain's two ``closest`` parent columns from different tables, as one may be a self-reference."""
    candidates = lookup(
        inclusions,
        top_n_per_group(parents, ["parent"], ["table_id"], 2),
        "parent",
        "inner",
    )
    per_table = candidates.groupBy("domain", "table_id").agg(
        F.min(F.struct("distinct_count", *COLUMN_KEY)).alias("column")
    )
    top_two = top_n_per_group(per_table, ["domain"], ["column"], 2)
    return top_two.groupBy("domain").agg(
        F.sort_array(F.collect_list("column")).alias("closest")
    )
