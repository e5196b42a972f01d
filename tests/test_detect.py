"""Hand-built edge cases for rule parsing and threshold detection."""

from __future__ import annotations

import math
from metricwatch.sources import rules as RL

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC
NAN = float("nan")

# Made-up (host, time, idle) samples for the test; each row exercises one edge.
SAMPLES = [
    ("a", T0 + 1999, 5.0),   # milliseconds are dropped from alert times
    ("b", T0, 10.0),          # exactly on the threshold: inclusive
    ("c", T0, 10.5),          # just past the boundary
    ("d", T0, 95.0),          # low usage: only a lower alert
    ("e", T0, None),          # null value never alerts
    ("f", T0, NAN),           # NaN orders above every number and alerts
    ("g", None, 5.0),         # null time is not publishable
    (None, T0, 5.0),          # a null host is kept
    ("h", T0, -5.0),          # no clamping
]


def _samples(spark):
    return spark.createDataFrame(SAMPLES, "host string, time long, idle double")


def _rules(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "line_no long, line string")
    return RL.rules_scan(df)


# Made-up rule lines for the test, in the rule file's format.
RULE = '{"topic": "cpu", "metric": "idle", "up_threshold": 90.0, "down_threshold": 10.0}'


def test_rule_line_classification(spark):
    # Made-up rule file lines, including deliberately broken ones.
    lines = [
        RULE,
        "",
        "   ",
        "# a comment line",
        '{"topic": "cpu", "metric": "idle", "up_threshold": 90.0,',
        '{"metric": "idle", "up_threshold": 1.0}',
        '{"topic": 5, "metric": "idle"}',
        '{"topic": "cpu", "metric": "idle", "up_threshold": "80"}',
        '{"topic": "cpu", "metric": "idle", "up_threshold": 1e2, "down_threshold": 0}',
        '{"topic": "Cpu ", "metric": "idle", "host": [{"name": "x", "sigma": null}], "note": "ünïcode"}',
        '[1, 2]',
    ]
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "line_no long, line string")
    reasons = {r.line_no: r.reason for r in RL.rules_validation(df).collect()}
    assert reasons == {4: "not_json", 5: "not_json", 6: "missing_key", 7: "missing_key",
                       8: "bad_threshold", 11: "not_json"}
    rules = {r.line_no: r for r in RL.rules_scan(df).collect()}
    assert sorted(rules) == [1, 9, 10]
    assert rules[9].up_threshold == 100.0 and rules[9].down_threshold == 0.0
    assert rules[10].topic == "Cpu " and rules[10].up_threshold is None
    assert [(h.name, h.sigma) for h in rules[10].host] == [("x", None)]
    expanded = RL.host_rules(RL.rules_scan(df)).collect()
    assert len(expanded) == 3


def test_lines_with_trailing_content_are_not_rules(spark):
    # Made-up rule lines: one JSON object followed by more text is not a rule.
    lines = ['{"topic": "cpu", "metric": "idle"} {"x": 1}', '{"topic": "cpu", "metric": "idle"},',
             '{"topic": "cpu", "metric": "idle"}   ', '{"topic": "cpu", "metric": "idle", "note": "]["}']
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "line_no long, line string")
    reasons = {r.line_no: r.reason for r in RL.rules_validation(df).collect()}
    assert reasons == {1: "not_json", 2: "not_json"}
