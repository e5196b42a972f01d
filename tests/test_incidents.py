"""As-of alignment, incident groups, seasonal ranges, level shifts and incidents on the stream, against plain versions.

All rows are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricwatch.operators import align, incidents, seasonal, shifts
from metricwatch.plans import samples
from metricwatch.streaming import incidents as live

NAN = float("nan")


def _key(row) -> tuple:
    return tuple("nan" if x != x else x for x in row)


@pytest.mark.parametrize("tolerance", [7, 50])
def test_asof_equals_a_plain_search(spark, tolerance):
    rng = random.Random(tolerance)
    host = lambda: rng.choice(["a", "a", "a", "A", None])
    cpu = [(rng.choice([None, rng.randint(-100, 300)]) if rng.random() < 0.1 else rng.randint(-100, 300), host(), rng.choice([1.0, None, NAN]))
           for _ in range(300)]
    start = datetime(2025, 3, 3)
    mem = [(rng.randint(-100, 300), host(), rng.choice([5.0, 6.0, 7.0, None, NAN]), start + timedelta(seconds=rng.randint(0, 3))) for _ in range(120)]
    want = Counter()
    for time, name, idle in cpu:
        if time is not None and name is not None:
            near = [(t, r, v) for t, h, v, r in mem if h == name and v == v and v is not None and time - tolerance <= t <= time]
            found = max(near) if near else (None, None, None)
            want[_key((time, name, idle, found[0], found[2]))] += 1
    got = align.asof_align(
        spark.createDataFrame(cpu, "time long, host string, idle double"),
        spark.createDataFrame(mem + mem[:20], "time long, host string, free double, received_at timestamp"), "idle", "free", tolerance)
    assert Counter(map(_key, got.collect())) == want


def plain_incidents(episodes: list[tuple[str, int]], apart: int) -> set[frozenset[int]]:
    place = lambda h: int(d) if (d := h[len(h.rstrip("0123456789")):]) else None
    group = list(range(len(episodes)))
    for i, j in combinations(range(len(episodes)), 2):
        (a, s), (b, t) = episodes[i], episodes[j]
        p, q = place(a), place(b)
        if abs(s - t) <= apart and (a == b or (p is not None and q is not None and abs(p - q) <= 1)) and group[i] != group[j]:
            old = group[j]
            group = [group[i] if g == old else g for g in group]
    found = defaultdict(set)
    for i, g in enumerate(group):
        found[g].add(i)
    return set(map(frozenset, found.values()))


@pytest.mark.parametrize("size", [0, 1, 40, 250])
def test_incidents_equal_a_plain_union(spark, size):
    rng = random.Random(size)
    hosts = [f"web-{i}" for i in range(0, 40)] + ["db-07", "db-8", "edge", "Edge", "x99999999999999999999", "7a"]
    episodes = list({(rng.choice(hosts), rng.randint(0, 4000)) for _ in range(size)})
    rows = [(h, float(i), None, s) for i, (h, s) in enumerate(episodes)]
    got = incidents.incident_groups(spark.createDataFrame(rows, "host string, up_threshold double, down_threshold double, start_time long"), 60).collect()
    groups = defaultdict(set)
    for r in got:
        groups[r.incident].add(int(r.up_threshold))
    assert len(got) == len(episodes) and set(map(frozenset, groups.values())) == plain_incidents(episodes, 60)
    for r in got:
        members = [episodes[i] for i in groups[r.incident]]
        assert (r.incident_start, r.episodes, r.hosts) == (min(s for _, s in members), len(members), len({h for h, _ in members}))


def test_seasonal_ranges_hold_their_ranks_and_lots_count_once(spark, tmp_path):
    rng = np.random.default_rng(3)
    monday = datetime(2025, 3, 3, 5, 30)
    values = {("a", monday): rng.normal(50, 10, 30_000), ("a", monday + timedelta(days=7)): rng.normal(60, 5, 9000),
              (None, monday + timedelta(hours=1)): np.array([1.0, 2.0]), ("a", datetime(1999, 1, 1)): np.array([9.0])}
    lots = [[(t, h, float(v), "m", "t") for (h, t), vs in values.items() for v in vs[k::2]] for k in range(2)]
    for k in (0, 1, 1, 0):  # adding a lot again changes nothing
        seasonal.add_lot(spark.createDataFrame([*lots[k], (monday, "a", NAN, "m", "t"), (None, "a", 1.0, "m", "t")],
                                               "time timestamp, host string, value double, metric string, topic string"), str(tmp_path), str(k))
    got = {(r.host, r.hour_of_week): r for r in seasonal.seasonal_baseline(spark, str(tmp_path)).collect()}
    both = np.sort(np.concatenate([values["a", monday], values["a", monday + timedelta(days=7)]]))
    assert {k: r.n for k, r in got.items()} == {("a", 5): len(both), (None, 6): 2}
    for name, q in seasonal.QUANTILES.items():
        assert got["a", 5][name] in both
        assert abs(np.searchsorted(both, got["a", 5][name]) - q * len(both)) <= 0.01 * len(both) + 1


def test_levels_equal_an_exhaustive_search():
    rng = np.random.default_rng(5)
    cost = lambda part: ((part - part.mean()) ** 2).sum() + 20
    for _ in range(60):
        values = rng.normal(0, 2, rng.integers(1, 11)) + np.repeat(rng.normal(0, 8, 11), rng.integers(1, 5, 11))[:1]
        values[len(values) // 2:] += rng.choice([0, 9])
        places = range(1, len(values))
        best = min(sum(map(cost, np.split(values, cuts))) for n in range(len(values)) for cuts in combinations(places, n))
        found = shifts.best_levels(values, 20)
        assert found[0] == 0 and sum(map(cost, np.split(values, found[1:]))) == pytest.approx(best, rel=1e-9)


def test_planted_shift_is_found(spark):
    hour = 3_600_000
    rows = [(1_741_000_000_000 // hour * hour + h * hour + m, "a", 80.0 - 30 * (h >= 10) + m % 3) for h in range(20) for m in range(5)]
    rows += [(None, "a", 1.0), (5, "a", 1.0), (rows[0][0], None, 1.0), (rows[0][0], "b", None), (rows[0][0], "c", 5.0), (rows[3][0], "a", NAN)]
    frame = spark.createDataFrame(rows, "time long, host string, idle double")
    found = shifts.level_shifts(frame).select("host", F.unix_millis("shift_time"), "before", "after").collect()
    assert [tuple(r) for r in found] == [("a", rows[50][0], pytest.approx(80.8), pytest.approx(50.8))]


def test_asof_over_the_sample_tables_keeps_every_cpu_sample(spark, odd):
    got = samples.asof_align_metrics(spark, odd)
    exact = samples.align_metrics(spark, odd).where("mem_free is not null and not isnan(mem_free)")
    assert got.count() == spark.read.parquet(f"{odd}/cpu_samples.parquet").where("host is not null and time is not null").count()
    # A partner at the very same instant is the nearest one there can be.
    same = got.where("mem_time = cpu_time").select("cpu_host", "cpu_time").distinct()
    assert exact.select("cpu_host", "cpu_time").distinct().exceptAll(same).isEmpty()


DECODED = "topic string, host string, time long, reason string, numbers map<string,double>, timestamp timestamp"


def test_incidents_open_and_close_once_across_restarts(spark, tmp_path):
    start = datetime(2025, 3, 3)
    rules = spark.createDataFrame([("cpu", "idle", 90.0, None), ("cpu", "idle", 90.0, None), ("cpu", "idle", NAN, 1.0), ("cpu", "user", None, 1.0)],
                                  "topic string, metric string, up_threshold double, down_threshold double")
    alert = lambda s, host="a", idle=5.0, reason=None: ("cpu", host, 1, reason, {"idle": idle, "user": 1.0}, start + timedelta(seconds=s))
    arrivals = [[alert(0), alert(50), alert(50), alert(60, idle=50.0), alert(70, None)],
                [alert(155), alert(156, "b")],  # a's pause is over 100 s, but nothing tells yet that the first incident is over
                [("other", None, None, "bad_body", None, start + timedelta(seconds=277))]]  # any message moves the clock
    events = [("open", "a", 0, 0), ("open", "a", 155, 155), ("open", "b", 156, 156), ("close", "a", 0, 150), ("close", "a", 155, 255), ("close", "b", 156, 256)]
    for n, rows in enumerate(arrivals):
        spark.createDataFrame(rows, DECODED).write.parquet(f"{tmp_path}/in/{n}")
        stream = spark.readStream.schema(DECODED).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/in")
        live.alert_lifecycle(stream, rules, f"{tmp_path}/out", f"{tmp_path}/checkpoint", quiet_s=100)
        got = spark.read.schema(live.EVENT_SCHEMA).parquet(f"{tmp_path}/out").collect()
        assert len(got) == [1, 3, 6][n]
    seconds = lambda t: int((t - start).total_seconds())
    assert sorted((r.event, r.host, seconds(r.opened_at), seconds(r.event_time)) for r in got) == sorted(events)
    assert {(r.topic, r.metric, r.up_threshold, r.down_threshold) for r in got} == {("cpu", "idle", 90.0, None)}
