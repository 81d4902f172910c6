"""The command-line runner lists the jobs and writes a job's result as Parquet."""

import os

from trafficpulse.__main__ import JOBS, main


def test_list_and_run(spark, data_root, tmp_folder, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "stats_backfill" in listed and "ingest_rejects" in listed
    assert all(f.__doc__ for f in JOBS.values())
    out = os.path.join(tmp_folder, "gaps")
    assert main(["stats_gap_report", "--data-dir", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["gap_start", "gap_end", "missing_seconds"]
