"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from rxlens.__main__ import main


def test_run_writes_the_result(spark, data_root, tmp_path):
    out = str(tmp_path / "monthly")
    assert main(["run", "monthly_sales", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
