import runpy

from tests.llm.samples import documents, generate_prose
from tests.support import collect_tuples


def test_cli_runs_corpus_job_with_options(spark, tmp_path, monkeypatch):
    documents(
        spark, [(seed, generate_prose(seed, 50)) for seed in range(30)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    args = [
        "byte_balanced_shards",
        str(tmp_path),
        "--shards",
        "3",
        "--output",
        f"{tmp_path}/result",
    ]
    monkeypatch.setattr("sys.argv", ["civicstats.llm", *args])
    runpy.run_module("civicstats.llm", run_name="__main__")
    assert set(collect_tuples(spark.read.parquet(f"{tmp_path}/result"), "shard")) == {
        (0,),
        (1,),
        (2,),
    }
