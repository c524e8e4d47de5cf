"""The command-line runner finds every job and writes results."""

from __future__ import annotations

from pitboss import cli


def test_run_a_job_into_a_folder(spark, data_root, tmp_path):
    out = str(tmp_path / "alerts")
    cli.main(["detect_batch", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0
