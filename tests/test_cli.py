"""The command-line runner finds the jobs and writes a result."""

from __future__ import annotations

import os

from sparkprep.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "title_release_report:" in listed and "review_vocabulary:" in listed
    assert {"top_countries", "segment_fraud_rates", "question_answers_flat"} <= set(jobs())


def test_runs_a_job_into_parquet(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    assert main(["top_countries", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5
