"""The command-line runner finds the jobs and writes a result."""

from __future__ import annotations

from compare import data_root
from vidpulse.__main__ import jobs, main


def test_runs_a_job_with_options(spark, tmp_path):
    out = str(tmp_path / "cards")
    main(["channel_scorecard", data_root("sf0.001"), out, "--as-of", "2024-03-01 00:00:00"])
    back = spark.read.parquet(out)
    assert back.count() == spark.read.parquet(f"{data_root('sf0.001')}/channels.parquet").count()
