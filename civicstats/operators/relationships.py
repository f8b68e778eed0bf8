"""Infer and profile joins between series, using shared dimension headers in the semantic model as join keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstats.functions.json_text import typed_literal
from civicstats.operators.measures import LABEL_SLOTS
from civicstats.operators.partitioning import task_key
from civicstats.operators.semantic import co_locate_by_month, expand_by_series
from civicstats.sources.model import SemanticModel

_SERIES_PAIR_SCHEMA = "left_series: string, right_series: string"


class Relationship(NamedTuple):
    """A join between two series: their shared headers and the corresponding slots on each side."""

    left_series: str
    right_series: str
    join_columns: tuple[str, ...]
    left_slots: tuple[str, ...]
    right_slots: tuple[str, ...]


def infer_relationships(model: SemanticModel) -> list[Relationship]:
    """Return all series pairs that share a dimension header. If a series repeats one, use its first entry by name."""
    slots = model.slots_by_header(LABEL_SLOTS)
    return [
        Relationship(
            *pair,
            join_columns,
            *(tuple(slots[series][name] for name in join_columns) for series in pair),
        )
        for pair in combinations(sorted(slots), 2)
        if (
            join_columns := tuple(sorted(slots[pair[0]].keys() & slots[pair[1]].keys()))
        )
    ]


def profile_relationships(
    df: DataFrame, relationships: Sequence[Relationship]
) -> DataFrame:
    """Compute each join's match counts and cardinality for every organisation that publishes both series.

    A record is a distinct combination of a series' labels, and null keys never match. Statistics come from record
    counts per key, without running the join. Joins on the month have nearly as many keys as records, so they are
    profiled within that month's partition. For other joins, only each task's partial counts are reshuffled.
    """
    records = co_locate_by_month(
        df.select("org_code", "series", *LABEL_SLOTS)
    ).distinct()
    monthly_joins, other_joins = [], []
    for rel in relationships:
        is_monthly = ("stat_month", "stat_month") in zip(
            rel.left_slots, rel.right_slots
        )
        (monthly_joins if is_monthly else other_joins).append(rel)
    return _profile_joins(records, monthly_joins, task_key(records)).union(
        _profile_joins(records, other_joins, [])
    )


def _profile_joins(
    records: DataFrame,
    relationships: Sequence[Relationship],
    partition_cols: Sequence[str],
) -> DataFrame:
    """Profile joins whose matching records always have the same values in ``partition_cols``."""
    # Most series join on the same few headers, so count and shuffle records once per distinct header set.
    by_headers = defaultdict(list)
    key_specs = defaultdict(dict)
    for rel_id, rel in enumerate(relationships):
        by_headers[rel.join_columns].append({"relationship": rel_id, **rel._asdict()})
        header_set_id = list(by_headers).index(rel.join_columns)
        for series, slots in (
            (rel.left_series, rel.left_slots),
            (rel.right_series, rel.right_slots),
        ):
            key_specs[series][header_set_id] = {
                "headers": header_set_id,
                "slots": list(map(LABEL_SLOTS.index, slots)),
            }

    expanded = expand_by_series(
        records,
        {name: [*specs.values()] for name, specs in key_specs.items()},
        "headers: int, slots: array<int>",
    )
    key_values = (
        F.array(*LABEL_SLOTS)[F.get("slots", i)]
        for i in range(max(map(len, by_headers), default=1))
    )
    join_key = F.slice(F.array(*key_values), 1, F.size("slots")).alias("key")
    group_cols = ["org_code", "headers", "key", *partition_cols]
    key_counts = expanded.select("*", join_key).groupBy(*group_cols, "series").count()
    # Collecting lists uses sort-based aggregation, which is faster when the first column decides most comparisons.
    key_counts = key_counts.groupBy(F.xxhash64(*group_cols), *group_cols)
    key_counts = key_counts.agg(
        F.map_from_entries(F.collect_list(F.struct("series", "count"))).alias("counts")
    )
    key_counts = key_counts.withColumn(
        "has_null", F.size(F.array_compact("key")) < F.size("key")
    )
    joins = typed_literal(
        [*by_headers.values()],
        f"array<array<struct<relationship: int, {_SERIES_PAIR_SCHEMA}>>>",
    )[F.col("headers")]
    side_counts = {
        side: F.zeroifnull(F.col("counts")[F.col(f"{side}_series")])
        for side in ("left", "right")
    }
    key_counts = key_counts.select(
        "org_code", "has_null", "counts", F.inline(joins)
    ).withColumns(side_counts)

    pair_count = F.when(F.col("has_null"), 0).otherwise(F.col("left") * F.col("right"))
    match_counts = {
        side: F.when(pair_count > 0, F.col(side)).otherwise(0) for side in side_counts
    }
    cardinalities = (
        F.when(F.max(count) > 1, "many").otherwise("one")
        for count in match_counts.values()
    )
    stats = key_counts.groupBy("org_code", "relationship").agg(
        *(F.sum(side).alias(f"{side}_records") for side in side_counts),
        *(
            F.sum(count).alias(f"{side}_matched")
            for side, count in match_counts.items()
        ),
        F.sum(pair_count).alias("joined_rows"),
        F.when(F.sum(pair_count) > 0, F.concat_ws("_to_", *cardinalities))
        .otherwise("none")
        .alias("cardinality"),
    )
    fields = f"{_SERIES_PAIR_SCHEMA}, join_columns: array<string>"
    rel_struct = typed_literal(
        [rel._asdict() for rel in relationships], f"array<struct<{fields}>>"
    )[F.col("relationship")]
    profiles = stats.filter("left_records > 0 AND right_records > 0").withColumn(
        "relationship", rel_struct
    )
    return profiles.select("org_code", "relationship.*", *stats.columns[2:])
