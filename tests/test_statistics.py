"""Example-based tests for the reports and for the tables that the statistical jobs persist."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from civicstats.operators.semantic import query_metrics
from civicstats.plain_sql import duckdb_sql
from civicstats.plans import (
    comparisons,
    dashboard,
    profiles,
    quality,
    reports,
    semantic,
    trends,
)
from civicstats.sources import model
from civicstats.sources.tables import read_table
from tests.brute_force import number
from tests.support import (
    assert_same_rows,
    executed_plan,
    read_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
    write_table,
)


def write_series(folder, *rows):
    columns = ("series", "stat_year", "stat_month", "member1", "value1", "value2")
    return write_table(
        folder, "stat_rows", [dict(zip(columns, map(str, row))) for row in rows]
    )


def test_row_level_join_fan_out_inflates_both_series(spark, tmp_path):
    tram = [
        ("tram", 2020, "2020-05", ticket, riders)
        for ticket, riders in [("総数", 100), ("定期", 40), ("定期外", 60)]
    ]
    folder = write_series(
        tmp_path,
        *tram,
        ("airport", 2020, "2020-05", "乗客", 7),
        ("airport", 2020, "2020-05", "降客", 5),
    )
    metrics = ("tram_riders", "airport_passengers")
    assert collect_tuples(comparisons.tram_vs_airport(spark, folder), *metrics) == [
        (100, 12)
    ]
    assert collect_tuples(
        comparisons.tram_vs_airport_row_joined(spark, folder), *metrics
    ) == [(200, 36)]
    assert collect_tuples(reports.tram_pass_share(spark, folder), "pass_pct") == [
        (40.0,)
    ]


def test_population_change_spans_missing_months_and_is_computed_before_limit(
    spark, tmp_path
):
    months = [("2020-01", 100), ("2020-02", 103), ("2020-04", 101)]
    folder = write_series(
        tmp_path,
        *(
            ("population", 2020, month, "総数", population)
            for month, population in months
        ),
    )
    changes = [("2020-01", None), ("2020-02", 3), ("2020-04", -2)]
    for limit in (24, 2):
        report_df = comparisons.population_vitals(spark, folder, months=limit)
        assert (
            collect_tuples(report_df, "stat_month", "population_change")
            == changes[-limit:]
        )


def test_constant_population_has_null_correlation_regardless_of_partitioning(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        {
            "org_code": str(org),
            "series": series,
            "stat_month": f"{year}-01",
            "member1": "総数",
            "value1": str(value),
        }
        for org in range(60)
        for year in range(1900, 2000)
        for series, value in (("population", 738_865 + 7 * org), ("tram", year))
    ]
    report_df = comparisons.population_tram_correlation(
        spark, write_table(tmp_path, "stat_rows", rows)
    )
    assert collect_tuples(report_df, "correlation") == [(None,)] * 60


def test_reports_handle_partial_year_and_month_in_previous_fiscal_year(spark, tmp_path):
    half_year = [
        ("population", 2021, f"2021-0{month}", "総数", 120) for month in range(1, 7)
    ]
    folder = write_series(
        tmp_path, *half_year, ("waste", 2020, "2021-02", "収集および搬入量", 1.5)
    )
    assert collect_tuples(dashboard.dash_demography(spark, folder), "mean_total") == [
        (120.0,)
    ]
    assert collect_tuples(
        comparisons.population_vs_waste(spark, folder), "avg_population", "waste_tonnes"
    ) == [(60.0, 1.5)]
    assert collect_tuples(
        comparisons.population_vs_waste_row_joined(spark, folder), "waste_tonnes"
    ) == [(0.0,)]


def test_query_metrics_does_not_double_count_totals(spark, tmp_path, sample_dir):
    january = [
        ("fire", 2020, "2020-01", kind, cases, 10)
        for kind, cases in [("計", 5), ("建物", 3), ("車両", 1)]
    ]
    folder = write_series(tmp_path, *january, ("fire", 2020, "2020-02", "建物", 2, 7))
    stats_df = read_table(spark, folder, "stat_rows")
    entries = model.read_model(spark, sample_dir)
    yearly_df = query_metrics(stats_df, entries, ["fire_cases", "fire.damage"])
    assert collect_tuples(yearly_df, "metric", "amount", "months") == [
        ("fire.damage", 17.0, 2),
        ("fire_cases", 7.0, 2),
    ]
    by_kind_df = query_metrics(
        stats_df, entries, ["fire_cases"], periods=[], dimensions=["fire.kind"]
    )
    assert dict(collect_tuples(by_kind_df, "member1", "amount")) == {
        "計": 5.0,
        "建物": 5.0,
        "車両": 1.0,
    }
    with pytest.raises(ValueError, match="floods"):
        query_metrics(stats_df, entries, ["floods"])


def test_oversized_model_is_rejected(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(model, "MAX_ENTRIES", 10)
    with pytest.raises(ValueError, match="more than 10"):
        model.read_model(spark, sample_dir)


def test_strict_cast_fails_on_non_numeric_values_but_allows_blanks(spark, tmp_path):
    fact = {
        "entry_name": "zoo.days",
        "entry_kind": "fact",
        "series": "zoo",
        "slot": "value1",
    }
    write_table(tmp_path, "semantic_model", [fact])
    folder = write_series(
        tmp_path, ("zoo", 2020, "", "", 30), ("zoo", 2020, "", "", " ")
    )
    assert collect_tuples(
        quality.cast_rejects(spark, folder, strict=True), "accepted", "blank"
    ) == [(1, 1)]
    write_series(tmp_path, ("zoo", 2020, "", "", "1,234"))
    with pytest.raises(
        PySparkException, match="zoo.days of A is not a number: '1,234'"
    ):
        quality.cast_rejects(spark, folder, strict=True).collect()


def test_semantic_layer_builds_typed_tables_with_comments(
    spark, sample_dir, odd_dir, store
):
    semantic.semantic_layer_build(spark, odd_dir, store_dir=store.root)
    semantic.semantic_layer_build(spark, sample_dir, store_dir=store.root)
    tram_df = semantic.read_typed_table(store, "tram")
    expected_sql = f"""
        SELECT org_code, stat_year AS year, stat_month AS month, member1 AS ticket, whole1 AS riders,
               whole2 AS revenue, member1 IS NOT DISTINCT FROM '総数' AS is_total
        FROM ({duckdb_sql("typed_rows")}) WHERE series = 'tram'"""
    assert_same_rows(collect_dicts(tram_df), run_sql(expected_sql, sample_dir))
    assert "乗車人数" in tram_df.schema["riders"].metadata["comment"]
    assert "typed_tram" in executed_plan(tram_df).partition("PartitionFilters")[2]
    assert "value1" not in store.read("typed_rows").columns
    assert store.read("typed_tables").dropna().count() == 14
    rejected_sql = f"SELECT org_code, fact, cell FROM ({duckdb_sql('fact_cells')}) WHERE cell_state = 'rejected'"
    rejected_df = store.read("rejected_cells").select("org_code", "fact", "cell")
    assert_same_rows(collect_dicts(rejected_df), run_sql(rejected_sql, sample_dir))


def test_source_table_sql_runs_on_published_views(
    spark, tmp_path, sample_dir, configure
):
    configure({"spark.sql.ansi.doubleQuotedIdentifiers": "true"})
    write_table(tmp_path, "semantic_model", read_rows(sample_dir, "semantic_model"))
    folder = write_series(
        tmp_path,
        ("tram", 2020, "2020-05", "総数", 100),
        ("tram", 2020, "2020-05", "定期", 40),
    )
    assert len(semantic.create_published_views(spark, folder, "A")) == 14
    query = """SELECT "月次", "乗車人数【人】"::INT FROM S201_TRAM_USE WHERE "総数/定期/定期外" <> '総数'"""
    assert collect_tuples(spark.sql(query)) == [("2020-05", 40)]


def test_refresh_overwrites_all_dashboard_datasets(spark, data_dir, store):
    single_year_df = dashboard.dashboard_refresh(
        spark, data_dir, start=2020, end=2020, store_dir=store.root
    )
    assert set(collect_tuples(single_year_df, "stat_year")) == {("2020",)}
    dashboard.dashboard_refresh(spark, data_dir, store_dir=store.root)
    for name in set(dashboard.__all__) - {"dashboard_refresh"}:
        assert_same_rows(
            collect_dicts(store.read(name)), run_sql(duckdb_sql(name), data_dir)
        )


def test_corrections_upsert_is_idempotent(spark, odd_dir, store):
    first_run = collect_tuples(
        trends.series_corrections_upsert(spark, odd_dir, store_dir=store.root)
    )
    trends.current_rows(store).compact()
    assert (
        collect_tuples(
            trends.series_corrections_upsert(spark, odd_dir, store_dir=store.root)
        )
        == first_run
    )


def test_approximate_profiles_stay_within_error_bounds(spark, data_dir):
    cells_by_column = defaultdict(list)
    for row in read_rows(data_dir, "stat_rows"):
        for name in ("value1", "value2", "value3"):
            if row[name] is not None:
                cells_by_column[row["series"], name].append(row[name])
    actual = collect_dicts(profiles.column_profile_approx(spark, data_dir))
    assert len(actual) == len(cells_by_column)
    for row in actual:
        cells = cells_by_column[row["series"], row["column_name"]]
        values = sorted(
            float(value) for value in map(number, cells) if value is not None
        )
        exact_stats = (len(cells), len(values), values[0], values[-1])
        assert (
            row["cells"],
            row["numeric_cells"],
            row["min_value"],
            row["max_value"],
        ) == exact_stats
        assert abs(row["approx_distinct"] - len(set(cells))) <= max(
            2, 0.05 * len(set(cells))
        )
        for quantile, value in ((0.5, row["median_value"]), (0.95, row["p95_value"])):
            assert value in values
            assert bisect_left(values, value) / len(values) <= quantile + 0.01
            assert bisect_right(values, value) / len(values) >= quantile - 0.01
