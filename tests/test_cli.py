"""The command line runs a job by name and writes its result."""

from __future__ import annotations

from pitenrich.__main__ import main
from pitenrich.plans.catalog import JOBS


def test_catalog_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS)
    assert "enrich_bets" in listed and len(listed) >= 50


def test_cli_writes_the_job_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "latest")
    assert main(["latest_per_key", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == JOBS["latest_per_key"](spark, sf0001).count()
