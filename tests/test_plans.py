"""Physical plan shape of the hot paths: broadcast rules, no shuffle of readings, pruned scans."""

from __future__ import annotations

import contextlib
import io

from metricwatch.plans import samples as SQ


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_broadcasts_rules_and_never_shuffles_samples(spark, small):
    plan = _plan(SQ.detect_anomalies(spark, small))
    # Constant topic and metric keys fold into a filter on the rules, so the
    # join node may be a hash or nested-loop join; either way it is broadcast.
    assert "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The only exchange is the broadcast of the rule table.
    assert plan.count("Exchange") == plan.count("BroadcastExchange")
    assert "ReadSchema: struct<time:bigint,host:string,idle:double>" in plan


def test_alignment_prunes_both_scans(spark, small):
    plan = _plan(SQ.align_metrics(spark, small))
    assert "ReadSchema: struct<time:bigint,host:string,idle:double>" in plan
    assert "ReadSchema: struct<time:bigint,host:string,free:double>" in plan
    assert "PushedFilters: [IsNotNull(host)" in plan


def test_reports_aggregate_map_side(spark, small):
    for q in (SQ.readings_quality, SQ.window_stats, SQ.alert_counts_hourly, SQ.dedup_readings):
        plan = _plan(q(spark, small))
        assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
        assert "partial_" in plan, q.__name__
