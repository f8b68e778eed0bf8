from typing import get_type_hints

import pytest
from pyspark.sql import DataFrame

from civicstats import cli
from civicstats.plans.dashboard import dash_waste
from tests.support import collect_tuples


def test_job_runs_with_options_and_writes_result(spark, sample_dir, tmp_path):
    cli.main(
        [
            "dash_waste",
            sample_dir,
            "--start",
            "2018",
            "--end",
            "2019",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_tuples(output_df) == collect_tuples(
        dash_waste(spark, sample_dir, start=2018, end=2019)
    )


@pytest.mark.parametrize(
    ("options", "status"), [([], "UNSUPPORTED"), (["--read-pdfs"], "OK")]
)
def test_pdf_files_are_read_only_when_enabled(
    spark, sample_dir, tmp_path, options, status
):
    cli.main(
        [
            "document_text_extract",
            sample_dir,
            "--output",
            str(tmp_path / "result"),
            *options,
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert set(
        collect_tuples(output_df.filter("file_path LIKE '%.pdf'"), "status")
    ) == {(status,)}


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.jobs()) <= set(capsys.readouterr().out.split())


def test_all_job_type_hints_resolve():
    assert all(
        get_type_hints(job)["return"] is DataFrame for job in cli.jobs().values()
    )
