"""Cast, unpivot and aggregate the stacked statistical rows using the semantic model."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.functions.json_text import typed_literal
from civicstats.functions.numbers import as_double, as_bigint, is_number
from civicstats.functions.periods import is_month
from civicstats.functions.text import is_blank
from civicstats.operators.measures import LABEL_SLOTS, SLOTS
from civicstats.operators.partitioning import co_locate, task_key
from civicstats.sources.model import ModelEntry, SemanticModel

MEMBER_SLOTS = ("member1", "member2")


def expand_by_series(
    df: DataFrame, records: Mapping[str, list[dict]], fields: str
) -> DataFrame:
    """Repeat each row once per record of its series, adding the record's ``fields``. Unlisted series are dropped."""
    by_series = typed_literal(dict(records), f"map<string, array<struct<{fields}>>>")
    return df.filter(F.col("series").isin(list(records))).select(
        "*", F.inline(by_series[F.col("series")])
    )


def co_locate_by_month(df: DataFrame) -> DataFrame:
    """Co-locate rows of all series by organisation and month. Rows with a null month are partitioned by label."""
    fallback_keys = (
        F.when(F.isnull("stat_month"), F.col(slot))
        for slot in ("stat_year", *MEMBER_SLOTS)
    )
    return co_locate(df, "org_code", "stat_month", *fallback_keys)


def slot_value(slots: Collection[str | None]) -> Column:
    """Return the value of the column named in the ``slot`` column, or null if that name is not in ``slots``."""
    cases = " ".join(f"WHEN '{name}' THEN {name}" for name in SLOTS if name in slots)
    return F.expr(f"CASE slot {cases} END") if cases else F.lit(None).cast("string")


def cell_state(cell: Column) -> Column:
    """Classify a cell as ``ok`` (numeric), ``blank`` or ``rejected`` (anything else)."""
    return (
        F.when(is_number(cell), "ok")
        .when(is_blank(cell), "blank")
        .otherwise("rejected")
    )


def fact_cells(df: DataFrame, facts: Sequence[ModelEntry]) -> DataFrame:
    """Unpivot each statistical row into one row per fact of its series.

    Adds the ``fact`` name, the raw ``cell``, the parsed ``fact_value``, and the ``is_whole`` and ``is_mean``
    flags, which come from the fact's declared type and aggregation.
    """
    records: dict[str, list[dict]] = {}
    for fact in facts:
        if fact.series is not None:
            flags = {
                "is_whole": fact.data_type == "int",
                "is_mean": fact.default_agg == "avg",
            }
            records.setdefault(fact.series, []).append(
                {"fact": fact.entry_name, "slot": fact.slot, **flags}
            )
    cells = expand_by_series(
        df, records, "fact: string, slot: string, is_whole: boolean, is_mean: boolean"
    )
    cell = F.col("cell")
    value = F.when(F.col("is_whole"), as_bigint(cell).cast("double")).otherwise(
        as_double(cell)
    )
    cells = cells.withColumn("cell", slot_value({fact.slot for fact in facts})).drop(
        "slot"
    )
    return cells.withColumn("fact_value", value)


def is_total(dimensions: Sequence[ModelEntry]) -> Column:
    """Return whether a row has the total label of any of the ``dimensions``. Never null."""
    condition = F.lit(False)
    for dimension in dimensions:
        if (
            dimension.total_member is not None
            and dimension.series is not None
            and dimension.slot in SLOTS
        ):
            condition |= (F.col("series") == dimension.series) & F.col(
                dimension.slot
            ).eqNullSafe(dimension.total_member)
    return condition


def cast_rows(df: DataFrame, model: SemanticModel) -> DataFrame:
    """Project the rows of all modelled series onto a common schema, casting each fact once.

    Returns the labels, ``is_total``, and each series' ``n``-th fact as ``value_n``. If a cell is neither
    numeric nor blank, its raw text is kept in ``rejected_n``.
    """
    facts = model.by_series("fact")
    dimensions = model.of_kind("dimension")
    labels = [
        slot
        for slot in SLOTS
        if slot in LABEL_SLOTS or any(entry.slot == slot for entry in dimensions)
    ]
    columns = []
    for index in range(max(map(len, facts.values()), default=1)):
        entries = [
            series_facts[index]
            for series_facts in facts.values()
            if index < len(series_facts)
        ]
        series_by_slot = {
            slot: [entry.series for entry in entries if entry.slot == slot]
            for slot in SLOTS
        }
        cells = (
            F.when(F.col("series").isin(names), F.col(slot))
            for slot, names in series_by_slot.items()
            if names
        )
        cell = F.coalesce(*cells, F.lit(None).cast("string"))
        is_integer = F.col("series").isin(
            [entry.series for entry in entries if entry.data_type == "int"]
        )
        value = F.when(is_integer, as_bigint(cell).cast("double")).otherwise(
            as_double(cell)
        )
        rejected = F.when(value.isNull() & ~is_blank(cell), cell)
        columns += [value.alias(f"value_{index}"), rejected.alias(f"rejected_{index}")]
    modelled = df.filter(
        F.col("series").isin(list(model.by_series("dimension", "fact")))
    )
    return modelled.select(
        "org_code", "series", *labels, is_total(dimensions).alias("is_total"), *columns
    )


def unpivot_facts(typed_df: DataFrame, model: SemanticModel) -> DataFrame:
    """Unpivot :func:`cast_rows` output to one row per fact, with ``fact``, ``fact_value`` and any rejected ``cell``."""
    facts = model.by_series("fact")
    records = {
        name: [{"fact": fact.entry_name, "n": n} for n, fact in enumerate(entries)]
        for name, entries in facts.items()
    }

    def get_fact_column(prefix: str) -> Column:
        return F.get(
            F.array(*(name for name in typed_df.columns if name.startswith(prefix))),
            "n",
        )

    cells = expand_by_series(typed_df, records, "fact: string, n: int")
    return cells.withColumns(
        {"fact_value": get_fact_column("value_"), "cell": get_fact_column("rejected_")}
    )


def typed_columns(model: SemanticModel, series: str) -> list[dict]:
    """Describe each column of a series: ``name``, ``type``, ``comment`` and its ``source`` in :func:`cast_rows`."""
    facts = model.by_series("fact").get(series, [])
    columns = []
    entries = model.by_series("dimension", "fact").get(series, [])
    for entry in sorted(
        entries, key=lambda entry: (*SLOTS, entry.slot).index(entry.slot)
    ):
        source = entry.slot if entry.slot in SLOTS else "NULL"
        data_type = "string"
        if entry.entry_kind == "fact":
            source = f"value_{facts.index(entry)}"
            data_type = "bigint" if entry.data_type == "int" else "double"
        comment = entry.description or ""
        columns.append(
            {
                "name": entry.short_name,
                "type": data_type,
                "comment": comment,
                "source": source,
            }
        )
    return columns


def query_metrics(
    df: DataFrame,
    model: SemanticModel,
    metric_names: Sequence[str],
    periods: Sequence[str] = ("stat_year",),
    dimensions: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the named facts and metrics per organisation, at any grain, without double-counting totals.

    ``periods`` are the period columns to group by. ``dimensions`` names the categorical dimensions to group
    by, such as ``population.sex``; their labels are returned in ``member1`` or ``member2``. All other
    dimensions are rolled up: a month uses its published total rows if they have values, and otherwise
    its detail rows. Semi-additive measures, such as population, are averaged across months, weighted by the
    number of times each month was delivered. To restrict the result, filter ``df`` first.

    Returns ``org_code``, ``metric``, the periods, ``member1``, ``member2``, ``amount`` and ``months``,
    the number of valid months that contribute to the amount.
    """
    metrics = _resolve_entries(model.of_kind("fact", "metric"), metric_names)
    group_dims = _resolve_entries(
        [entry for entry in model.of_kind("dimension") if entry.slot in MEMBER_SLOTS],
        dimensions,
    )
    grouping_flags = {"by_stat_month": F.lit("stat_month" in periods)}
    for slot in MEMBER_SLOTS:
        grouping_flags[f"by_{slot}"] = F.col("series").isin(
            [entry.series for entry in group_dims if entry.slot == slot]
        )
    group_cols = ["org_code", "fact", *({"stat_year"} & set(periods))]
    amounts = aggregate_cells(
        fact_cells(df, metrics).withColumns(grouping_flags), model, group_cols
    )
    return amounts.select(
        "org_code",
        F.col("fact").alias("metric"),
        *periods,
        *MEMBER_SLOTS,
        "amount",
        "months",
    )


def aggregate_cells(
    cells: DataFrame, model: SemanticModel, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate fact cells into ``amount`` and ``months`` by ``group_cols``, which must include ``fact``.

    The per-row flags ``by_stat_month``, ``by_member1`` and ``by_member2`` control whether to group by that column too;
    if not, it is returned as null. Cells already co-located by month are aggregated to months without a shuffle.
    """
    optional_keys = {
        slot: F.when(F.col(f"by_{slot}"), F.col(slot))
        for slot in ("stat_month", *MEMBER_SLOTS)
    }
    # Depth counts the rolled-up dimensions for which a row is a total. Use the greatest depth that has values.
    depth = F.lit(0)
    for slot in MEMBER_SLOTS:
        dimensions = [
            entry for entry in model.of_kind("dimension") if entry.slot == slot
        ]
        depth += (~F.col(f"by_{slot}") & is_total(dimensions)).cast("int")
    is_semi_additive = F.col("fact").isin(get_semi_additive_names(model))
    member_key = F.when(is_semi_additive, F.struct(*MEMBER_SLOTS))
    grain_cols = {
        "year": F.col("stat_year"),
        "month": F.col("stat_month"),
        "line": member_key,
    }
    month_keys = [
        *dict.fromkeys([*group_cols, *task_key(cells)]),
        *optional_keys,
        "is_mean",
        "year",
        "month",
    ]
    partials = cells.withColumns(
        {"depth": depth, **grain_cols, **optional_keys}
    ).groupBy(*month_keys, "depth", "line")
    # For semi-additive measures, average repeated deliveries of each member combination before summing the month.
    total = F.when(is_semi_additive, F.avg("fact_value")).otherwise(F.sum("fact_value"))
    partials = partials.agg(
        total.alias("total"), F.nullif(F.count("fact_value"), F.lit(0)).alias("weight")
    )

    def agg_at_max_depth(agg_func: Callable[[Column], Column], col_name: str) -> Column:
        depths = range(len(MEMBER_SLOTS), -1, -1)
        return F.coalesce(
            *(agg_func(F.when(F.col("depth") == d, F.col(col_name))) for d in depths)
        )

    weight = F.when(is_semi_additive, agg_at_max_depth(F.max, "weight")).otherwise(
        agg_at_max_depth(F.sum, "weight")
    )
    monthly = partials.groupBy(month_keys).agg(
        agg_at_max_depth(F.sum, "total").alias("total"), weight.alias("weight")
    )
    amount = (
        F.when(
            is_semi_additive, F.sum(F.col("total") * F.col("weight")) / F.sum("weight")
        )
        .when(F.col("is_mean"), F.sum("total") / F.sum("weight"))
        .otherwise(F.sum("total"))
    )
    month_count = F.count_if(F.col("total").isNotNull() & is_month("month"))
    return (
        monthly.groupBy(*group_cols, *optional_keys, "is_mean")
        .agg(amount.alias("amount"), month_count.alias("months"))
        .drop("is_mean")
    )


def get_semi_additive_names(model: SemanticModel) -> list[str]:
    """Return the names of entries that are averaged, never summed, over months. Metrics inherit this from their fact."""
    semi_additive_slots = {
        (entry.series, entry.slot) for entry in model.entries if entry.is_level
    }
    return [
        entry.entry_name
        for entry in model.entries
        if (entry.series, entry.slot) in semi_additive_slots
    ]


def get_non_additive_dimensions(model: SemanticModel) -> list[ModelEntry]:
    """Return the dimensions whose members must not be summed together, such as births and deaths."""
    return [
        entry
        for entry in model.of_kind("dimension")
        if entry.slot in MEMBER_SLOTS and entry.keep_apart
    ]


def _resolve_entries(
    entries: Sequence[ModelEntry], names: Sequence[str]
) -> list[ModelEntry]:
    unknown = set(names) - {entry.entry_name for entry in entries}
    if unknown:
        raise ValueError(f"Not in the semantic model: {', '.join(sorted(unknown))}")
    return [entry for entry in entries if entry.entry_name in names]
