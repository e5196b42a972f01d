"""Quality reports on small hand-built samples, against brute-force loops."""

from __future__ import annotations

import datetime as dt
import random

from metricwatch.operators import alerts as A
from metricwatch.operators import quality as Q

BASE = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def _at(ms: int) -> dt.datetime:
    return BASE + dt.timedelta(milliseconds=ms)


def _brute_late(rows, lateness=20_000):
    out = []
    for host, time, recv in rows:
        if time is None:
            continue
        earlier = [t for _, t, r in rows if t is not None and r < recv]
        if not earlier:
            continue
        w = max(earlier)
        if time < w - lateness:
            out.append((host, time, w - lateness, w - lateness - time))
    return sorted(out, key=repr)


def test_late_rows_with_ties_bursts_and_null_times(spark):
    # Made-up samples: random arrivals, some late, a burst stamped alike, a null time.
    rng = random.Random(7)
    rows = []
    t0 = 1_740_960_000_000
    for i in range(400):
        recv = rng.randrange(0, 7_200_000)
        late = rng.random() < 0.1
        rows.append((rng.choice(["a", "b", "HOT"]), t0 + recv - (rng.randrange(25_000, 3_000_000) if late else 0),
                     recv))
    rows += [("HOT", t0 + 5_000_000, 3_000_000)] * 50           # burst stamped alike
    rows += [("c", None, 1_000), ("c", t0 - 10**9, 3_000_000)]   # null time; very old row in the burst
    df = spark.createDataFrame([(h, t, _at(r)) for h, t, r in rows],
                               "host string, time long, received_at timestamp")
    got = sorted(((r.host, r.time, r.watermark_ms, r.behind_ms) for r in Q.late_readings(df).collect()),
                 key=repr)
    want = _brute_late(rows)
    assert got == want


def test_episodes_split_on_gaps_only(spark):
    gap = 300_000
    times = [0, 100_000, 400_000, 700_001, 700_001, 1_000_000, 2_000_000]
    df = spark.createDataFrame([("h", 90.0, 10.0, t, float(i)) for i, t in enumerate(times)] +
                               [("h", 90.0, None, 0, 1.0)],
                               "host string, up_threshold double, down_threshold double, "
                               "anomaly_time long, value double")
    got = sorted(((r.down_threshold, r.start_time, r.end_time, r.alerts, r.peak)
                  for r in A.alert_episodes(df, gap).collect()), key=repr)
    assert got == sorted([(10.0, 0, 400_000, 3, 2.0), (10.0, 700_001, 1_000_000, 3, 5.0),
                          (10.0, 2_000_000, 2_000_000, 1, 6.0), (None, 0, 0, 1, 1.0)], key=repr)


def test_duplicate_payloads_compare_bytes(spark):
    # Made-up bus records with re-reads, a producer retry and null payloads.
    rows = [("t", 0, 1, b"x"), ("t", 0, 1, b"x"), ("t", 0, 2, b"x"), ("t", 1, 2, b"y"),
            ("t", 0, 3, None), ("t", 0, 4, None), ("u", 0, 9, b"x")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = [(r.topic, bytes(r.value), r.records, r.rows, r.first_offset)
           for r in Q.duplicate_records(df).collect()]
    assert got == [("t", b"x", 2, 3, 1)]


def test_metric_coverage_matches_brute_force(spark, small):
    from collections import defaultdict
    from metricwatch.plans import samples as SQ
    rows = defaultdict(set)
    for topic, table in (("host.cpu", "cpu_samples"), ("host-mem", "mem_samples")):
        for r in spark.read.parquet(f"{small}/{table}.parquet").select("host", "time").collect():
            if r.host is not None and r.time is not None and r.time >= 100_000_000_000:  # not in seconds
                rows[(topic, r.host)].add(r.time)
    interval, per_hour = {}, defaultdict(lambda: defaultdict(int))
    for key, ts in rows.items():
        gaps = []
        by_hour = defaultdict(list)
        for t in ts:
            by_hour[t - t % 3_600_000].append(t)
        for hour, hts in by_hour.items():
            hts.sort()
            gaps += [b - a for a, b in zip(hts, hts[1:]) if b > a]
            per_hour[key][hour] = len(hts)
        if gaps:
            interval[key] = sorted(gaps)
    got = {(r.topic, int(r.hour.timestamp() * 1000)): r for r in SQ.metric_coverage(spark, small).collect()}
    import math
    want = defaultdict(lambda: [0, 0, 0.0])
    for key, hours in per_hour.items():
        if key not in interval:
            continue
        gaps = interval[key]
        median = gaps[math.ceil(0.5 * len(gaps)) - 1]   # the sketch is exact at this size
        for hour in range(min(hours), max(hours) + 1, 3_600_000):
            n = hours.get(hour, 0)
            w = want[(key[0], hour)]
            w[0] += 1
            w[1] += n
            w[2] += 3_600_000 / median
    assert set(got) == set(want)
    for k, (hosts, samples, expected) in want.items():
        assert got[k].hosts == hosts and got[k].samples == samples
        assert abs(got[k].expected - expected) <= 1e-6 * expected


def test_silent_hours_lower_the_coverage(spark):
    # Made-up samples, one a minute, none in the second of three hours.
    hour, start = 3_600_000, 1_740_960_000_000
    times = [start + h * hour + m * 60_000 for h in (0, 2) for m in range(60)]
    df = spark.createDataFrame([("h", t, _at(t - start)) for t in [*times, 1_740_960_000]],
                               "host string, time long, received_at timestamp")
    got = [(r.hosts, r.samples, r.coverage) for r in Q.metric_coverage([(df, "t")]).orderBy("hour").collect()]
    assert got == [(1, 60, 1.0), (1, 0, 0.0), (1, 60, 1.0)]
