"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from paylens.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "turnover_rates" in listed and "hr_snapshot_refresh" in listed
    assert len(listed) == len(available_jobs())


def test_runs_a_job_to_parquet(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="paylens-cli-"), "turnover")
    assert main(["turnover_rates", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
