"""Tests for running the corpus jobs from the CLI."""

from sentifold import cli
from sentifold.llm.__main__ import JOBS


def test_cli_runs_job_with_options(spark, awkward, tmp_path):
    arguments = [
        "remove_boilerplate",
        awkward,
        "--min-sites",
        "99",
        "--save",
        f"{tmp_path}/rows",
    ]
    cli.main(arguments, {job.__name__: job for job in JOBS})
    assert (
        spark.read.parquet(f"{tmp_path}/rows").selectExpr("max(n_removed)").first()[0]
        == 0
    )
