"""The command line runs a job by name and writes its result."""

from __future__ import annotations

from cratekit.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "sales_commissions" in listed and "order_upsert_stream" in listed
    assert listed == sorted(available_jobs())


def test_runs_a_job_into_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    assert main(["crate_type_share", str(data_root / "sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["crate_type", "order_count", "share_pct"]
    assert written.count() > 0


def test_rejects_unknown_jobs(capsys):
    assert main(["no_such_job", "x", "y"]) == 2
