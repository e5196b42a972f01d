"""The command-line runner for named queries."""

from __future__ import annotations

from metricwatch.__main__ import main, named_queries


def test_lists_every_query(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "detect_anomalies" in listed and "threshold_alert_job" in listed
    assert set(listed) == set(named_queries())


def test_runs_a_query_into_a_folder(spark, small, tmp_path):
    out = str(tmp_path / "alerts")
    assert main(["detect_anomalies", "--data", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
