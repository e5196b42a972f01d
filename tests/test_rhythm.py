"""Load cycles, series that move together and alert sequences, against plain versions.

All rows are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from metricwatch.operators import sequences

NAN = float("nan")
HOUR = 3_600_000
START = 1_741_000_000_000 // HOUR


def _pearson(a: dict[int, float], b: dict[int, float]) -> float | None:
    both = sorted(a.keys() & b.keys())
    x, y = (np.array([s[h] for h in both]) for s in (a, b))
    if len(both) < 24 or np.ptp(x) < 1e-9 or np.ptp(y) < 1e-9:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def _means(rows: list[tuple]) -> dict[tuple, dict[int, float]]:
    """Hourly means of usable (key..., time, value) rows."""
    values: dict[tuple, dict[int, list[float]]] = {}
    for *key, time, value in rows:
        if None not in (key[-1], time, value) and time > 10**12 and value == value:
            values.setdefault(tuple(key), {}).setdefault(time // HOUR, []).append(value)
    return {k: {h: float(np.mean(v)) for h, v in hours.items()} for k, hours in values.items()}


def test_sequences_equal_plain_enumeration(spark):
    rng = random.Random(8)
    cases = []
    for _ in range(60):
        rules = rng.sample(range(1, 8), rng.randint(1, 6))
        cases.append({r: rng.randint(0, 6) + (3 if r > 4 else 0) for r in rules})
    want = Counter(p for case in cases for n in range(2, 8) for p in permutations(case, n)
                   if all(case[a] < case[b] for a, b in zip(p, p[1:])))
    want = {p: n for p, n in want.items() if n * 10 >= len(cases)}
    rows = [(f"h{i % 7}", i, r, at) for i, case in enumerate(cases) for r, at in case.items()]
    found = sequences.alert_sequences(spark.createDataFrame(rows, "host string, hour long, rule long, at long"), one_in=10).collect()
    assert {tuple(r.pattern): r.support for r in found} == want and max(map(len, want)) > 2 and {r.cases for r in found} == {60}
    assert sequences.alert_sequences(spark.createDataFrame([], "host string, hour long, rule long, at long")).count() == 0


def test_equal_rules_are_one_and_stand_at_their_first_alert(spark):
    alerts = [("a", 5_000, "t", "m", 90.0, None), ("a", 3_000, "t", "m", 90.0, None), ("a", HOUR, "t", "m", 90.0, None),
              ("A", 9_000, "t", "m", 80.0, 5.0), (None, 1_000, "t", "m", 90.0, None)]
    rules = [(7, "t", "m", 90.0, None), (4, "t", "m", 90.0, None), (5, "t", "m", 80.0, 5.0), (6, "t", "m", 80.0, None)]
    kinds = "topic string, metric string, up_threshold double, down_threshold double"
    got = sequences.first_alerts(spark.createDataFrame(alerts, f"host string, anomaly_time long, {kinds}"),
                                 spark.createDataFrame(rules, f"line_no int, {kinds}"))
    assert sorted(map(tuple, got.collect())) == [("A", 0, 5, 9_000), ("a", 0, 4, 3_000), ("a", 1, 4, HOUR)]
