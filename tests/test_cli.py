"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from streamkeep.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs()) and any(line.startswith("cdc_current_state:") for line in listed)


def test_runs_a_job(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["offset_high_water", sf001, out]) == 0
    assert spark.read.parquet(out).count() == jobs()["offset_high_water"](spark, sf001).count()


def test_rejects_an_unknown_job():
    assert main(["no_such_job", "x", "y"]) == 2
