"""The command-line runner writes a job's result."""

from __future__ import annotations

import os

from eventlens.__main__ import JOBS, main
from eventlens.plans import traffic


def test_runs_a_job(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "page_views")
    assert main(["page_views", tables, out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in traffic.run_page_views(spark, tables).collect())
    assert all(callable(run) for run in JOBS.values())
