"""The command-line runner lists the jobs and writes a job's result."""

import pytest

from kpiloom.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"fct_mrr_daily", "build_warehouse", "stream_dau", "churned_mrr_daily"} <= set(listed)


def test_runs_a_job_into_a_folder(spark, data_root, tmp_path):
    out = str(tmp_path / "mrr")
    assert main(["mart_revenue_summary_monthly", f"{data_root}/sf0.001", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[0] == "month_start" and written.count() > 0


def test_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "a", "b"])


def test_stream_continues_from_its_state(spark, data_root, tmp_path):
    args = ["stream_dau", f"{data_root}/sf0.001", str(tmp_path / "out"), "--state-dir", str(tmp_path / "state")]
    assert main(args) == 0
    first = sorted(spark.read.parquet(str(tmp_path / "out")).collect())
    assert main(args) == 0
    assert first and sorted(spark.read.parquet(str(tmp_path / "out")).collect()) == first
    # The second run found no new file and merged no second batch.
    assert [p.name for p in (tmp_path / "state/stream_dau/table/dau.merged").glob("batch-*")] == ["batch-0"]
