"""The readings history, disk forecasts, sustained alerts and joint anomalies."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricwatch.operators import forecast, joint
from metricwatch.operators import history as H
from metricwatch.plans import messages as MQ
from metricwatch.plans import streams as ST
from metricwatch.sources import rules as RL
from metricwatch.sources.registry import load_registry
from rowcompare import diff, spark_rows

AS_OF = datetime(2025, 3, 6, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def history(spark, small, tmp_path_factory):
    """All readings of the small tables as a history at a path."""
    out = str(tmp_path_factory.mktemp("history"))
    tables = [f"{out}/readings", f"{out}/rejects"]
    MQ.ingest_messages(spark, spark.read.parquet(f"{small}/metric_messages.parquet"), MQ.registry_of(spark, small), *tables)
    readings = spark.read.parquet(tables[0])
    H.append(H.history_rows(readings), readings.select(*H.RECORD).distinct(), f"{out}/history")
    return readings, f"{out}/history"


def test_old_readings_become_hourly_summaries(spark, history):
    readings, path = history
    raw = H.read_history(spark, path)
    start = AS_OF - timedelta(hours=24)
    want = defaultdict(lambda: [0, []])
    for r in readings.where("time is not null").withColumn("ms", F.unix_millis("time")).collect():
        recent = r.ms >= start.timestamp() * 1000
        key = (r.topic, r.metric, r.host, r.instance, "raw" if recent else "hour", r.ms if recent else r.ms // 3_600_000 * 3_600_000)
        want[key][0] += 1
        want[key][1] += [r.value] if r.value is not None and r.value == r.value else []
    got = defaultdict(lambda: [0, 0, 0.0])
    for r in H.summarise_before(raw, start).withColumn("ms", F.unix_millis("start")).collect():
        key = (r.topic, r.metric, r.host, r.instance, r.grain, r.ms)
        assert r.grain == "raw" or key not in got
        got[key] = [a + b for a, b in zip(got[key], (r.readings, r.numbers, r["sum"] or 0.0))]
        values = want[key][1]
        assert (r["sum"] is None) == (r.numbers == 0)
        assert r.grain == "raw" or (r.min, r.max) == ((min(values), max(values)) if values else (None, None))
    assert got.keys() == want.keys() and {k[3] for k in got} > {None}
    assert all(got[k][:2] == [n, len(v)] and got[k][2] == pytest.approx(sum(v)) for k, (n, v) in want.items())


def test_retention_can_be_repeated_and_continued(spark, history):
    _, path = history
    raw = H.read_history(spark, path)
    early = AS_OF - timedelta(hours=7)
    H.retain(spark, path, early)
    once = spark_rows(H.read_history(spark, path))
    raw.limit(5).drop("grain").write.parquet(f"{path}/raw/part=unfinished/day=2025-03-05")  # left by a job that stopped before its log entry
    H.retain(spark, path, early)
    again = spark_rows(H.read_history(spark, path))
    assert again == once, diff(again, once)
    H.retain(spark, path, AS_OF)
    later, direct = spark_rows(H.read_history(spark, path)), spark_rows(H.summarise_before(raw, AS_OF - timedelta(hours=24)))
    assert later == direct, diff(later, direct)


def test_lots_may_come_in_any_order_around_a_retention_run(spark, small, tmp_path):
    messages, registry = spark.read.parquet(f"{small}/metric_messages.parquet"), MQ.registry_of(spark, small)
    as_of, keep = datetime(2025, 3, 4, 12, tzinfo=timezone.utc), timedelta(hours=1, minutes=20)
    add = lambda lot, name: MQ.add_to_history(spark, lot, registry, f"{tmp_path}/{name}", f"{tmp_path}/{name}-rejects")
    add(messages, "whole")
    H.retain(spark, f"{tmp_path}/whole", as_of, keep)
    odd = F.col("offset") % 2 == 1
    add(messages.where(odd), "lots")
    H.retain(spark, f"{tmp_path}/lots", as_of, keep)
    add(messages.where(~odd), "lots")
    add(messages.where("partition = 0"), "lots")  # read again: nothing is new
    lots, whole = (spark_rows(H.read_history(spark, f"{tmp_path}/{name}")) for name in ("lots", "whole"))
    assert lots == whole, diff(lots, whole)
    rejects = [spark.read.parquet(f"{tmp_path}/{name}-rejects").count() for name in ("lots", "whole")]
    assert rejects[0] == rejects[1] > 0
    in_force = {f"{tmp_path}/lots/{p.kind}/part={p.name}/day={p.day}" for p in H.current_version(spark, f"{tmp_path}/lots").parts}
    old = {r.folder for r in H.superseded(spark, f"{tmp_path}/lots").collect()}
    assert old and not old & in_force and all(os.path.isdir(folder) for folder in old | in_force)


def test_replayed_rejects_give_the_tables_of_a_full_registry(spark, small, tmp_path):
    messages = spark.read.parquet(f"{small}/metric_messages.parquet")
    schemas = spark.read.parquet(f"{small}/schema_versions.parquet")
    ends = schemas.groupBy("subject").agg(F.min("version").alias("a"), F.max("version").alias("b"))
    full, outdated = load_registry(schemas), load_registry(schemas.join(ends, "subject").where("version in (a, b)"))
    late, direct = ([f"{tmp_path}/{name}/{table}" for table in ("readings", "rejects")] for name in ("late", "direct"))
    MQ.ingest_messages(spark, messages, full, *direct)
    MQ.ingest_messages(spark, messages, outdated, *late)
    missing = spark.read.parquet(direct[0]).count() - spark.read.parquet(late[0]).count()
    for _ in range(2):  # the second replay changes nothing
        MQ.replay_rejects(spark, full, *late)
        for got, want in ((spark.read.parquet(p).select(*MQ.READINGS_COLUMNS) for p in (late[0], direct[0])),
                          (MQ.current_rejects(spark, p) for p in (late[1], direct[1]))):
            got, want = spark_rows(got), spark_rows(want)
            assert got == want, diff(got, want)
    assert MQ.recovered_readings(spark, *late).count() == missing > 0


def test_forecast_follows_the_least_squares_line(spark):
    day, t0 = 86_400_000, 1_741_000_000_000
    rng = np.random.default_rng(4)
    noisy = [("a", "sda", t0 + int(t), float(50 + 4 * t / day + rng.normal())) for t in rng.integers(0, 3 * day, 200)]
    odd = [("b", "sda", t0, 5.0), ("b", "sda", t0, 6.0), ("c", "x", t0, 100.0), ("c", "x", t0 + day, 100.0),
           ("d", "x", t0, 30.0), ("d", "x", t0 + day, 20.0), ("d", "x", t0 + day, float("nan")), ("d", "x", 1_741_000_000, 9.0),
           (None, "x", t0, 1.0), ("e", "x", t0, 40.0), ("e", "x", t0 + day, 40.0)]
    rows = spark.createDataFrame(noisy + noisy[:50] + odd, "host string, device string, time long, used_percent double")
    got = {r.host: r for r in forecast.disk_full_forecast(rows).collect()}
    assert got.keys() == {"a", "c", "d", "e"}
    x, y = (np.array([r[i] for r in set(noisy)], float) for i in (2, 3))
    slope, level = np.polyfit((x - x.max()) / day, y, 1)
    assert (got["a"].readings, got["a"].last_time) == (len(set(noisy)), x.max())
    assert got["a"][4:] == pytest.approx((slope, level, (100 - level) / slope), rel=1e-6)
    assert got["c"].days_to_full == 0 and got["d"].days_to_full is None and got["d"].slope_per_day == pytest.approx(-10)
    assert (got["e"].slope_per_day, got["e"].days_to_full) == (0, None)


def test_hosts_without_a_usual_combination_have_no_model(spark):
    rows = [(h, x, y) for h, pairs in {
        "one": [(1.0, 2.0)], "constant": [(33.3, 1.0), (33.3, 2.0), (33.3, 3.0)], "line": [(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)],
        "usual": [(1.0, 2.0), (2.0, 1.0), (3.0, 5.0)]}.items() for x, y in pairs]
    pairs = spark.createDataFrame(rows, "cpu_host string, cpu_idle double, mem_free double")
    assert [r.cpu_host for r in joint.joint_model(pairs).collect()] == ["usual"]


def test_sustained_alerts_equal_means_over_all_messages(spark, small):
    from metricwatch.sources.messages import decode_all, timed_readings
    decoded = decode_all(spark.read.parquet(f"{small}/metric_messages.parquet"), MQ.registry_of(spark, small))
    usage = defaultdict(list)
    for r in timed_readings(decoded).withColumn("ms", F.unix_millis("time")).dropna().where("not isnan(value)").collect():
        usage[r.topic, r.metric, r.host, r.ms // 300_000 * 300_000].append(100 - r.value)
    rules = RL.rules_scan(spark.read.parquet(f"{small}/rule_lines.parquet")).collect()
    number = lambda x: x is None or x == x
    want = sorted((t, h, at, r.up_threshold, round(np.mean(v), 6)) for (t, m, h, at), v in usage.items() for r in rules
                  if (r.topic, r.metric) == (t, m) and r.up_threshold is not None and number(r.up_threshold)
                  and number(r.down_threshold) and np.mean(v) >= r.up_threshold)
    got = sorted((r.topic, r.host, r.window_start_time, r.up_threshold, round(r.value, 6))
                 for r in ST.sustained_alert_job(spark, small).collect())
    newest = max(at for *_, at in usage)
    assert [x for x in got if x[2] < newest - 300_000] == [x for x in want if x[2] < newest - 300_000] and got
