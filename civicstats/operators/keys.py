"""Validate the model's key constraints, and join series on their foreign keys without fan-out.

The number of scans and shuffles is independent of the number of keys: each row looks up the key definitions of its
series in a literal, and all foreign keys are resolved in one join. If they all include the month, the rows are
shuffled once by month, and the aggregations and joins reuse that partitioning.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.operators.joins import lookup, never_broadcast
from civicstats.operators.measures import LABEL_SLOTS, VALUE_SLOTS, Measure, roll_up
from civicstats.operators.partitioning import TASK_COLUMN, task_key
from civicstats.operators.semantic import (
    MEMBER_SLOTS,
    aggregate_cells,
    fact_cells,
    get_semi_additive_names,
    co_locate_by_month,
    expand_by_series,
    get_non_additive_dimensions,
)
from civicstats.sources.keys import ModelKeys
from civicstats.sources.model import SemanticModel

_PARENT_KEY = ("org_code", "parent_series", "key")
_BREAKDOWNS = ("stat_month", *MEMBER_SLOTS)


def join_parent_measures(
    children: DataFrame,
    parents: DataFrame,
    keys: ModelKeys,
    series: str,
    parent_series: str,
    **measures: Measure,
) -> DataFrame:
    """Inner join the rows of a child series to ``measures`` aggregated by the parent's primary key."""
    slots = keys.reference(series, parent_series).slots
    key_cols = (
        F.col(parent_slot).alias(slot)
        for parent_slot, slot in zip(keys.primary[parent_series], slots)
    )
    return lookup(
        children,
        roll_up(parents, ["org_code", *key_cols], **measures),
        ["org_code", *slots],
        "inner",
    )


def check_key_constraints(df: DataFrame, keys: ModelKeys) -> DataFrame:
    """Check each primary key value, returning one row for uniqueness (null ``parent_series``) and one per foreign key.

    ``problem`` is ``duplicate`` if the key has multiple rows, ``orphan`` if it has no parent row, and null otherwise.
    ``row_count`` is the key's row count, and ``is_conflicting`` is true if those rows' values differ. Labels are compared
    as exact strings, and non-key labels are set to null. Nulls group together but never match a parent.
    """

    def key_label(slot: str) -> Column:
        keyed_series = [
            series for series, slots in keys.primary.items() if slot in slots
        ]
        return F.when(F.col("series").isin(keyed_series), F.col(slot)).alias(slot)

    keyed = df.filter(F.col("series").isin(list(keys.primary)))
    keyed = _co_locate_with_parents(
        keyed.select("series", "org_code", *map(key_label, LABEL_SLOTS), *VALUE_SLOTS),
        keys,
    )
    # xxhash64 skips nulls, so include null flags to distinguish their positions.
    value_hash = F.xxhash64(*VALUE_SLOTS, *map(F.isnull, VALUE_SLOTS))
    counts = keyed.groupBy("series", "org_code", *LABEL_SLOTS, *task_key(keyed))
    counts = counts.agg(
        F.count("*").alias("row_count"),
        (F.min(value_hash) < F.max(value_hash)).alias("is_conflicting"),
    )

    checks = _with_join_keys(
        counts,
        [
            *((series, slots, None) for series, slots in keys.primary.items()),
            *keys.references,
        ],
    )
    join_key = [*_PARENT_KEY, *task_key(keyed)]
    parents = (
        _get_parent_rows(keyed, keys)
        .select(*join_key, F.lit(True).alias("has_parent"))
        .distinct()
    )
    problem = F.when(
        F.col("parent_series").isNull(), F.when(F.col("row_count") > 1, "duplicate")
    )
    problem = problem.when(F.col("has_parent").isNull(), "orphan")
    results = _join_parents(checks, parents, join_key, "left").select(
        problem.alias("problem"), *counts.columns, "parent_series"
    )
    return results.drop(TASK_COLUMN)


def join_related_facts(
    df: DataFrame, model: SemanticModel, keys: ModelKeys
) -> DataFrame:
    """Pair each fact with every fact of the series it references, per organisation and year.

    Both sides are first aggregated to the parent's grain using the ``query_metrics`` rules, which avoids join fan-out.
    Only ``periods`` where both sides have a value are included. Over those, semi-additive facts and means are averaged
    and the rest are summed. ``member1`` and ``member2`` hold the child's join key labels and non-additive dimensions.
    """
    non_additive = {
        (entry.series, entry.slot) for entry in get_non_additive_dimensions(model)
    }
    avg_facts = get_semi_additive_names(model) + [
        entry.entry_name for entry in model.entries if entry.default_agg == "avg"
    ]

    def get_child_grain(series: str, slots: Sequence[str]) -> int:
        return _grain_bitmask(
            [
                slot
                for slot in _BREAKDOWNS
                if slot in slots or (series, slot) in non_additive
            ]
        )

    related_series = sorted(
        {
            series
            for ref in keys.references
            for series in (ref.series, ref.parent_series)
        }
    )
    df = _co_locate_with_parents(df.filter(F.col("series").isin(related_series)), keys)
    # Foreign keys at the same grain share their aggregates, so aggregate first and then expand per foreign key.
    specs = [
        (series, get_child_grain(series, slots), parent)
        for series, slots, parent in keys.references
    ]
    children = _with_join_keys(
        _aggregate_facts(df, model, (spec[:2] for spec in specs)), keys.references
    )
    matches_spec = F.concat_ws("/", "series", "grain", "parent_series").isin(
        ["/".join(map(str, spec)) for spec in specs]
    )
    parent_grains = (
        (ref.parent_series, _grain_bitmask(keys.primary[ref.parent_series]))
        for ref in keys.references
    )
    parents = _get_parent_rows(_aggregate_facts(df, model, parent_grains), keys)
    join_key = [*_PARENT_KEY, "stat_year", *task_key(df)]
    parents = parents.selectExpr(
        *join_key, "fact AS parent_fact", "amount AS parent_amount"
    )

    def aggregate_yearly(fact_col: str, amount_col: str) -> Column:
        return (
            F.when(F.col(fact_col).isin(avg_facts), F.avg(amount_col))
            .otherwise(F.sum(amount_col))
            .alias(amount_col)
        )

    joined = _join_parents(
        children.filter(matches_spec), parents, join_key, "inner", costly=True
    )
    return joined.groupBy(
        "org_code", "fact", "parent_fact", "stat_year", *MEMBER_SLOTS
    ).agg(
        aggregate_yearly("fact", "amount"),
        aggregate_yearly("parent_fact", "parent_amount"),
        F.count("*").alias("periods"),
    )


def _co_locate_with_parents(df: DataFrame, keys: ModelKeys) -> DataFrame:
    """Co-locate child and parent rows by month if every foreign key joins on ``stat_month`` on both sides."""
    slot_pairs = (
        zip(ref.slots, keys.primary[ref.parent_series]) for ref in keys.references
    )
    return (
        co_locate_by_month(df)
        if all(("stat_month", "stat_month") in pairs for pairs in slot_pairs)
        else df
    )


def _join_parents(
    children: DataFrame,
    parents: DataFrame,
    key: Sequence[str],
    how: str,
    costly: bool = False,
) -> DataFrame:
    """Join child rows to their parents, reusing the partitioning if co-located and salting hot keys otherwise."""
    if task_key(children):
        return children.join(never_broadcast(parents), list(key), how)
    return lookup(children, parents, key, how, costly)


def _with_join_keys(
    df: DataFrame, key_specs: Iterable[tuple[str, Sequence[str], str | None]]
) -> DataFrame:
    """Emit each row once per key spec of its series, adding ``parent_series`` and a ``key`` array of its slot values."""
    specs_by_series = defaultdict(list)
    for series, slots, parent in key_specs:
        specs_by_series[series].append(
            {"parent_series": parent, "places": list(map(LABEL_SLOTS.index, slots))}
        )
    key_parts = (
        F.array(*LABEL_SLOTS)[F.get("places", index)]
        for index in range(len(LABEL_SLOTS))
    )
    expanded = expand_by_series(
        df, specs_by_series, "parent_series: string, places: array<int>"
    )
    return expanded.withColumn(
        "key", F.slice(F.array(*key_parts), 1, F.size("places"))
    ).drop("places")


def _get_parent_rows(df: DataFrame, keys: ModelKeys) -> DataFrame:
    """Return the rows of referenced series, dropping keys with nulls because arrays with nulls compare as equal."""
    parent_series = dict.fromkeys(ref.parent_series for ref in keys.references)
    keyed = _with_join_keys(
        df, ((series, keys.primary[series], series) for series in parent_series)
    )
    return keyed.filter(F.size(F.array_compact("key")) == F.size("key"))


def _grain_bitmask(slots: Sequence[str]) -> int:
    """Encode a grain as a bitmask with one bit set for each of the ``_BREAKDOWNS`` in ``slots``."""
    return sum(1 << bit for bit, slot in enumerate(_BREAKDOWNS) if slot in slots)


def _aggregate_facts(
    df: DataFrame, model: SemanticModel, grains: Iterable[tuple[str, int]]
) -> DataFrame:
    """Aggregate every fact of the given series at each requested ``grain``, dropping rows with a null ``amount``."""
    grains_by_series = defaultdict(list)
    for series, grain in dict.fromkeys(grains):
        grains_by_series[series].append({"grain": grain})
    cells = fact_cells(
        expand_by_series(df, grains_by_series, "grain: int"), model.of_kind("fact")
    )
    breakdown_flags = {
        f"by_{slot}": F.getbit("grain", F.lit(bit)) == 1
        for bit, slot in enumerate(_BREAKDOWNS)
    }
    group_cols = ["org_code", "series", "fact", "grain", "stat_year", *task_key(df)]
    return aggregate_cells(
        cells.withColumns(breakdown_flags), model, group_cols
    ).filter("amount IS NOT NULL")
