"""Alerts at every threshold and chart points, against plain versions on rows made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from metricwatch.operators import curves
from metricwatch.plans import samples


def test_curve_counts_what_each_threshold_would_raise(spark):
    rng = random.Random(1)
    nan, now = float("nan"), datetime(2025, 3, 3)
    rows = [(rng.choice([now, now, now, None]), rng.choice(["a", "b", None]), rng.choice([rng.uniform(-20, 120), float(rng.randint(0, 100)), None, nan]),
             "m", rng.choice(["cpu", "mem", "other"])) for _ in range(400)] + [(now, "a", None, "m", "dark")]
    readings = spark.createDataFrame(rows, "time timestamp, host string, value double, metric string, topic string")
    subs = spark.createDataFrame([("cpu", "m"), ("mem", "m"), ("none", "m")], "topic string, metric string")
    got = {(r.topic, r.up_threshold): tuple(r)[3:] for r in curves.alert_budget_curve(readings, subs, 3).collect()}
    assert len(got) == 202
    for topic in ("cpu", "mem"):
        known = [(h, v) for t, h, v, _, name in rows if name == topic and t and v is not None]
        chosen = False
        for up in range(101):
            alerts = [h for h, v in known if v != v or 100 - v >= up]
            fits = 3 * len(alerts) <= len(known)
            assert got[topic, up] == (len(known), len(alerts), len({*alerts} - {None}), fits and not chosen)
            chosen |= fits


def test_curve_agrees_with_the_dry_run_of_the_rules(spark, odd):
    dry = samples.rule_alert_counts(spark, odd).where("up_threshold between 0 and 100 and up_threshold = floor(up_threshold)")
    curve = samples.alert_budget_curve(spark, odd)
    both = dry.where("not isnan(down_threshold)").join(curve, ["topic", "metric", "up_threshold"])
    assert both.count() and both.where(F.col("alerts") != F.col("up_alerts")).isEmpty()


def test_chart_keeps_every_extreme(spark):
    rng = random.Random(2)
    rows = [(rng.randint(-5, 105), rng.choice(["a", "A", None]), rng.choice([1.0, 2.0, 3.5, 50.0, None, float("nan")])) for _ in range(600)]
    frame = spark.createDataFrame(rows + rows[:50] + [(None, "a", 1.0)], "time long, host string, idle double")
    got = curves.chart_points(frame, 0, 100, 7)
    groups = defaultdict(list)
    for t, h, v in rows:
        if h and 0 <= t < 100 and v is not None and v == v:
            groups[h, t * 7 // 100].append((t, v))
    want = {(h, b, *p) for (h, b), g in groups.items() for p in (
        min(g), max(g), min(g, key=lambda p: (p[1], p[0])), min(g, key=lambda p: (-p[1], p[0])))}
    flat = got.select("host", "bucket", F.unix_millis("time").alias("time"), "idle")
    assert sorted(map(tuple, flat.collect())) == sorted(want)
    again = curves.chart_points(flat, 0, 100, 7)
    assert again.exceptAll(got).isEmpty() and again.count() == got.count()
