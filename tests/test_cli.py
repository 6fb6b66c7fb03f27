"""The command line lists jobs and runs one."""

from __future__ import annotations

import os

from carelake.__main__ import jobs, main


def test_jobs_are_discovered():
    names = set(jobs())
    assert {"high_risk_patients", "lab_trends", "refresh_data_lake", "stream_lab_flags"} <= names


def test_run_writes_parquet(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "hr")
    assert main(["run", "high_risk_patients", "--source", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == jobs()["high_risk_patients"](spark, sf0001).count()
