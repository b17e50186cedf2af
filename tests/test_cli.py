"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from marginlens.__main__ import jobs, main


def test_lists_every_job():
    names = jobs()
    assert {"weekly_summary", "fact_build", "report_pack", "txn_stream_ingest"} <= set(names)
    assert "load_fact" not in names


def test_runs_a_job_to_parquet(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/weekly"
    assert main(["run", "weekly_summary", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
