"""Approximate reports within their allowed error, streams against batch, publishing helpers."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from metricwatch.operators import alerts as A
from metricwatch.operators import publish as PB
from metricwatch.plans import samples as SQ
from metricwatch.plans import streams as ST
from rowcompare import diff, duck_connection, spark_rows


def _rank_ok(values_sorted, got, q):
    n = len(values_sorted)
    target = math.ceil(q * n)
    tol = 0.01 * n
    ranks = [i + 1 for i, v in enumerate(values_sorted) if v == got]
    return any(abs(r - target) <= tol + 1e-9 for r in ranks)


def test_distinct_hosts_within_error(spark, medium):
    con = duck_connection(medium)
    exact = {(t, h.isoformat()): n for t, h, n in con.sql("""
        SELECT topic, make_timestamp((time - time % 3600000) * 1000) AS hour, count(DISTINCT host)
        FROM (SELECT 'host.cpu' AS topic, host, time FROM cpu_samples
              UNION ALL SELECT 'host-mem', host, time FROM mem_samples)
        WHERE time IS NOT NULL AND host IS NOT NULL GROUP BY ALL""").fetchall()}
    got = {(r.topic, r.hour.isoformat()): r.hosts for r in SQ.approx_distinct_hosts(spark, medium).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 10 else 0.1 * n), k


def test_used_quantiles_within_rank_error(spark, medium):
    used = defaultdict(list)
    for r in spark.read.parquet(f"{medium}/cpu_samples.parquet").select("host", "idle").collect():
        if r.host is not None and r.idle is not None and not math.isnan(r.idle):
            used[r.host].append(100.0 - r.idle)
    out = SQ.approx_used_quantiles(spark, medium).collect()
    assert {r.host for r in out} == set(used)
    for r in out:
        vals = sorted(used[r.host])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.host, q, v)


def test_suggested_thresholds_within_rank_error(spark, medium):
    readings = SQ.union_metrics(spark, medium).filter(
        F.col("time").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")).collect()
    vals = defaultdict(list)
    for r in readings:
        vals[(r.topic, r.metric)].append(100.0 - r.value)
    for r in SQ.suggested_thresholds(spark, medium).collect():
        v = sorted(vals[(r.topic, r.metric)])
        assert r.n == len(v)
        assert _rank_ok(v, r.suggested_up, 0.99) and _rank_ok(v, r.suggested_down, 0.01)


def test_window_stream_emits_closed_windows_once(spark, medium):
    batch = SQ.window_stats(spark, medium)
    max_time = spark.read.parquet(f"{medium}/cpu_samples.parquet").agg(F.max("time")).first()[0]
    closed = batch.filter(F.unix_millis("window_end") <= max_time - 20_000)
    got = spark_rows(ST.window_stats_stream(spark, medium))
    want = spark_rows(closed)
    assert got == want, diff(got, want)


def test_alerts_as_json_keep_nulls(spark, medium):
    alerts = SQ.detect_anomalies(spark, medium)
    rows = [json.loads(r.json) for r in A.alerts_to_json(alerts).collect()]
    assert all(set(r) == set(A.ALERT_COLUMNS) for r in rows)
    assert any(r["host"] is None for r in rows)
    assert len(rows) == alerts.count()


def test_conform_fails_before_running_on_a_missing_field(spark, medium):
    from metricwatch.plans.publish import alert_schema
    text, _ = alert_schema(spark, medium)
    alerts = SQ.detect_anomalies(spark, medium).drop("model")
    with pytest.raises(ValueError, match="model"):
        PB.conform_to_schema(alerts, text)


def test_local_time_follows_daylight_saving(spark):
    df = spark.createDataFrame([(1719835200000,), (1704110400000,)], "anomaly_time long")
    out = A.local_alert_time(df, "Europe/Berlin").collect()
    assert [r.anomaly_local.hour for r in out] == [14, 13]
    fixed = A.local_alert_time(df).collect()
    assert [r.anomaly_local.hour for r in fixed] == [15, 15]
