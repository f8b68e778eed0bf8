"""Check that every job runs on empty tables and has no Cartesian join in its physical plan."""

import pytest

from civicstats.cli import jobs
from civicstats.sources.tables import SCHEMAS
from tests.support import executed_plan, write_table


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, in_background):
    folder = tmp_path_factory.mktemp("empty")
    jobs_by_name = jobs()
    for table in SCHEMAS:
        write_table(folder, table, [])

    def run_job(name):
        result_df = jobs_by_name[name](spark, str(folder))
        return executed_plan(result_df), result_df.collect()

    return in_background(run_job)


@pytest.mark.parametrize("name", jobs())
def test_job_returns_no_rows(results, name):
    plan, rows = results[name].result()
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )
    assert rows == []
