"""Tests that stored summaries retain all heavy hitters, however input is split across loads, tasks and batches."""

from collections import Counter
from random import Random

import pytest

from civicstats.operators import summaries
from civicstats.plain_sql import duckdb_sql
from civicstats.plans.profiles import column_profile_refresh, summarize_load
from civicstats.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
    write_table,
)


def test_heavy_hitter_counts_are_exact_and_estimates_within_bounds(
    spark, data_dir, store
):
    actual = collect_dicts(
        column_profile_refresh(spark, data_dir, store_dir=store.root)
    )
    assert_same_rows(
        collect_dicts(column_profile_refresh(spark, data_dir, store_dir=store.root)),
        actual,
    )
    assert all(
        0 <= row["frequency"] - row.pop("estimate") <= row["cells"] / 1_000
        for row in actual
    )
    assert_same_rows(actual, run_sql(duckdb_sql("frequent_column_values"), data_dir))
    assert len(store.live_folders("column_summaries")) == 2


def test_low_capacity_summary_preserves_error_bounds_across_merges(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(summaries, "CELLS_PER_STEP", 100)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng, rows, summary_df, schema = Random(0), [], None, "name string, cell_text string"
    for load_id in range(3):
        batch = [("skewed", str(int(60 ** rng.random()))) for _ in range(2_000)]
        batch += [
            ("barely", "x" if n % 9 == 0 else f"{load_id}-{n}") for n in range(900)
        ] + [(None, "alone")]
        rows, summary_df = rows + batch, summaries.summarize(
            spark.createDataFrame(batch, schema), summary_df, capacity=9
        )
    counts = Counter(rows)
    totals = Counter(name for name, _ in rows)
    summary_rows = collect_tuples(summary_df)
    estimates = {(name, text): estimate for name, text, estimate in summary_rows}
    assert max(Counter(name for name, text, _ in summary_rows if text).values()) <= 9
    assert all(
        0 <= n - estimates.get(key, 0) <= estimates[key[0], None] / 10
        for key, n in counts.items()
    )
    actual = collect_tuples(
        summaries.find_heavy_hitters(
            summary_df, spark.createDataFrame(rows, schema), 9
        ).drop("estimate")
    )
    assert set(actual) == {
        (*key, n, totals[key[0]])
        for key, n in counts.items()
        if 10 * n > totals[key[0]]
    }


def test_load_is_counted_exactly_once_after_crash_or_replay(
    spark, tmp_path, store, crash_before
):
    def run_load(name, *values):
        folder = write_table(
            tmp_path / name,
            "stat_rows",
            [{"series": "s", "value1": value} for value in values],
        )
        summary_df = summarize_load(store, name, read_table(spark, folder, "stat_rows"))
        return dict(collect_tuples(summary_df.dropna(), "cell_text", "estimate"))

    assert run_load("april", "1", "1", " ") == {"1": 2}
    crash_before("column_summaries")
    with pytest.raises(RuntimeError):
        run_load("may", "1", "2")
    assert run_load("may", "1", "2") == {"1": 3, "2": 1}
    assert run_load("april", "1", "1", " ") == {"1": 2}
    assert run_load("june", "2") == {"1": 3, "2": 2}
