"""Message decoding and the batch alert jobs against a brute-force row-by-row computation."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from avro_rowwise import Truncated, decode_exact
from metricwatch.plans import messages as MQ
from metricwatch.plans import samples as SQ
from metricwatch.plans import streams as ST
from metricwatch.operators.publish import decode_framed
from metricwatch.operators.publish import require_encodable
from metricwatch.plans import publish as PQ
from metricwatch.plans.publish import alert_schema
from metricwatch.session import work_folder
from metricwatch.sources import messages as M
from metricwatch.sources.messages import decode_all, decode_topic
from metricwatch.sources.registry import Registry
from rowcompare import _norm, diff, spark_rows

JSON_FIELDS = {"time": "long", "host": "string", "latency_ms": "double", "status": "string",
               "detail": "string"}
TAGS = {"time", "host", "device", "iface", "status", "detail"}


@pytest.fixture(scope="module", params=["medium", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _registry(spark, folder):
    rows = spark.read.parquet(f"{folder}/schema_versions.parquet").collect()
    by_id = {r.schema_id: r.schema for r in rows}
    latest = {}
    for r in rows:
        if r.subject not in latest or r.version > latest[r.subject][0]:
            latest[r.subject] = (r.version, r.schema)
    return by_id, {s: v[1] for s, v in latest.items()}


def _typed(kind, v):
    if v is None:
        return None
    if kind == "long":
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if kind == "string":
        return v if isinstance(v, str) else None
    return v


def brute_decode(spark, folder):
    """Every message as (row, reason, record dict under the reader, numeric reader fields)."""
    by_id, latest = _registry(spark, folder)
    out = []
    for r in spark.read.parquet(f"{folder}/metric_messages.parquet").collect():
        v = r.value
        reader = latest.get(f"{r.topic}-value")
        if v is None:
            out.append((r, "null_value", None, []))
            continue
        v = bytes(v)
        if len(v) < 5:
            out.append((r, "short_frame", None, []))
            continue
        if v[0] != 0:
            out.append((r, "bad_magic", None, []))
            continue
        sid = int.from_bytes(v[1:5], "big", signed=True)
        if sid not in by_id:
            out.append((r, "unknown_schema", None, []))
            continue
        try:
            value = decode_exact(by_id[sid], v[5:])
        except (Truncated, IndexError):
            out.append((r, "bad_body", None, []))
            continue
        if json.loads(by_id[sid]) == "string":
            try:
                obj = json.loads(value)
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                out.append((r, "bad_body", None, []))
                continue
            rec = {k: _typed(t, obj.get(k)) for k, t in JSON_FIELDS.items()}
            numeric = ["latency_ms"]
        else:
            rschema = json.loads(reader)
            rec = {f["name"]: value.get(f["name"]) for f in rschema["fields"]}
            numeric = [f["name"] for f in rschema["fields"] if f["name"] not in TAGS and
                       any(t in ("int", "long", "float", "double") for t in
                           (f["type"] if isinstance(f["type"], list) else [f["type"]]))]
        out.append((r, None, rec, numeric))
    return out


def _trunc(ms):
    return ms - int(math.fmod(ms, 1000))


def brute_alerts(spark, folder, two_sided=False):
    rules = SQ.rules_scan(spark, folder).collect()
    alerts = Counter()
    for r, reason, rec, numeric in brute_decode(spark, folder):
        if reason is not None or rec.get("time") is None:
            continue
        for metric in numeric:
            x = rec.get(metric)
            if x is None:
                continue
            v = 100.0 - float(x)
            for rule in rules:
                if rule.topic != r.topic or rule.metric != metric:
                    continue
                up, down = rule.up_threshold, rule.down_threshold
                if (up is not None and math.isnan(up)) or (down is not None and math.isnan(down)):
                    continue
                if up is not None and (math.isnan(v) or v >= up):
                    label = "up"
                elif two_sided and down is not None and not math.isnan(v) and v <= down:
                    label = "down"
                else:
                    continue
                t = _trunc(rec["time"])
                alerts[tuple(_norm(x) for x in (rec.get("host"), label, v, up, down, t, t, t,
                                                 "threshold", "usedpercent", r.topic))] += 1
    return alerts


def test_every_message_decodes_or_is_rejected_once(spark, folder):
    want = Counter((r.topic, r.partition, r.offset, reason, r.value and bytes(r.value), None if len(r.value or b"") < 5
                    else int.from_bytes(bytes(r.value)[1:5], "big", signed=True))
                   for r, reason, _, _ in brute_decode(spark, folder) if reason is not None)
    got = Counter((r.topic, r.partition, r.offset, r.reason, r.value and bytes(r.value), r.schema_id)
                  for r in MQ.rejected_messages(spark, folder).collect())
    assert got == want, diff(got, want)


def test_decode_messages_matches_row_reader(spark, folder):
    want = Counter()
    for r, reason, rec, _ in brute_decode(spark, folder):
        if r.topic == "host.cpu" and reason is None:
            want[tuple(_norm(x) for x in (r.topic, r.partition, r.offset,
                                          int.from_bytes(bytes(r.value)[1:5], "big", signed=True),
                                          rec["time"], rec["host"], rec.get("idle"), rec.get("user"),
                                          rec.get("system"), rec.get("iowait"), rec.get("steal")))] += 1
    got = spark_rows(MQ.decode_messages(spark, folder))
    assert got == want, diff(got, want)


def test_parse_flatten_matches_json_reader(spark, folder):
    want = Counter()
    for r, reason, rec, _ in brute_decode(spark, folder):
        if r.topic == "app.health" and reason is None:
            want[tuple(_norm(x) for x in (r.topic, r.partition, r.offset, rec["time"], rec["host"],
                                          rec["latency_ms"], rec["status"], rec["detail"]))] += 1
    got = spark_rows(MQ.parse_flatten(spark, folder))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("two_sided", [False, True])
def test_alert_job_matches_brute_force(spark, folder, two_sided):
    job = MQ.two_sided_alert_job if two_sided else MQ.threshold_alert_job
    got = spark_rows(job(spark, folder))
    want = brute_alerts(spark, folder, two_sided)
    assert got == want, diff(got, want)


def test_backfill_writes_each_alert_once(spark, folder):
    got = spark_rows(ST.backfill_available_now(spark, folder))
    assert got == brute_alerts(spark, folder)


def test_streaming_job_publishes_encodable_alerts(spark, folder):
    text, _ = alert_schema(spark, folder)
    published = decode_framed(ST.streaming_alert_job(spark, folder), text)
    assert published.filter("not exact").count() == 0
    got = spark_rows(published.select("host", "anomaly", "value", "up_threshold", "down_threshold",
                                      "window_start_time", "window_end_time", "anomaly_time",
                                      "model", "metric", "topic"))
    want = Counter()
    for k, n in brute_alerts(spark, folder).items():
        if k[4] is not None:
            t = [None if x is None else _norm(__import__("datetime").datetime.fromtimestamp(
                x / 1000, __import__("datetime").timezone.utc)) for x in k[5:8]]
            want[k[:5] + tuple(t) + k[8:]] += n
    assert got == want, diff(got, want)


def test_ingest_deals_a_hot_topic_over_tasks(spark, small, monkeypatch):
    monkeypatch.setattr(M, "OFFSET_RANGE", 50)
    work = work_folder(spark, "ingest-hot-topic")
    messages = spark.read.parquet(f"{small}/metric_messages.parquet").where("topic = 'host.cpu'").withColumns(
        {"partition": F.lit(1), "timestamp": F.lit(dt.datetime(2025, 3, 3, 12))})
    # One split holds all staged messages, so that only the ingest itself can deal them out.
    changed = {"spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1",
               "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        MQ.ingest_messages(spark, messages, MQ.registry_of(spark, small), f"{work}/readings", f"{work}/rejects")
    finally:
        for name in changed:
            spark.conf.unset(name)
    assert len(spark.read.parquet(f"{work}/readings").inputFiles()) >= 4


def test_ingest_is_keyed_and_replay_safe(spark, folder):
    work = work_folder(spark, "ingest-test")
    messages = spark.read.parquet(f"{folder}/metric_messages.parquet")
    registry = MQ.registry_of(spark, folder)
    # Half of the messages first, then all of them, then all of them again.
    for part in (messages.where("offset % 2 = 0"), messages, messages):
        MQ.ingest_messages(spark, part, registry, f"{work}/readings", f"{work}/rejects")
    want, rejects = {}, {}
    for r, reason, rec, numeric in brute_decode(spark, folder):
        schema_id = int.from_bytes(bytes(r.value)[1:5], "big", signed=True) if r.value and len(r.value) > 4 else None
        if reason is not None:
            rejects[r.topic, r.partition, r.offset, schema_id, reason, r.value and bytes(r.value)] = 1
            continue
        for m in numeric:
            time = None if rec["time"] is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(
                milliseconds=rec["time"])
            value = None if rec.get(m) is None else float(rec[m])
            want[r.topic, r.partition, r.offset, m] = tuple(
                _norm(x) for x in (r.topic, r.partition, r.offset, schema_id, time, rec["host"], m, value))
    want = Counter(want.values())
    got = spark_rows(spark.read.parquet(f"{work}/readings").select(*MQ.READINGS_COLUMNS))
    assert got == want, diff(got, want)
    assert spark_rows(MQ.message_ingest_job(spark, folder)) == want
    found = Counter((r.topic, r.partition, r.offset, r.schema_id, r.reason, r.value and bytes(r.value))
                    for r in spark.read.parquet(f"{work}/rejects").collect())
    assert found == Counter(rejects.keys())


def test_topic_report_and_dynamic_tables(spark, medium):
    fan = {(r.topic, r.metric): r for r in MQ.source_fanout(spark, medium).collect()}
    assert fan[("host.cpu", "idle")].has_field is True
    assert fan[("host.gpu", "util")].subject == "host.gpu-value" and fan[("host.gpu", "util")].version is None
    assert fan[("host.cpu ", "idle")].topic_rows == 0
    tables = {r.topic: r for r in MQ.decode_all_topics_dynamic(spark, medium).collect()}
    assert "steal" in tables["host.cpu"].columns and "latency_ms" in tables["app.health"].columns
    assert tables["host.cpu"].rows == MQ.decode_messages(spark, medium).count()


def test_topic_summary_and_top_hosts_match_brute_force(spark, folder):
    alerts = brute_alerts(spark, folder)
    per_host = Counter()
    groups = {}
    for k, n in alerts.items():
        host, topic, up, down, t = k[0], k[10], k[3], k[4], k[7]
        if host is not None:
            per_host[host] += n
        g = groups.setdefault((topic, up, down), [0, set(), None, None])
        g[0] += n
        if host is not None:
            g[1].add(host)
        g[2] = t if g[2] is None else min(g[2], t)
        g[3] = t if g[3] is None else max(g[3], t)
    ranked = sorted(per_host.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    want_top = [(i + 1, h, n) for i, (h, n) in enumerate(ranked)]
    got_top = sorted((r.rank, r.host, r.alerts) for r in MQ.top_alerting_hosts(spark, folder).collect())
    assert got_top == want_top
    want = Counter({(t, u, d, g[0], len(g[1]), g[2], g[3]): 1 for (t, u, d), g in groups.items()})
    got = spark_rows(MQ.alerts_by_topic(spark, folder))
    assert got == want, diff(got, want)


def test_alert_delays_match_brute_force(spark, folder):
    rules = SQ.rules_scan(spark, folder).collect()
    delays = {}
    for r, reason, rec, numeric in brute_decode(spark, folder):
        if reason is not None or rec.get("time") is None:
            continue
        for metric in numeric:
            x = rec.get(metric)
            if x is None:
                continue
            v = 100.0 - float(x)
            for rule in rules:
                up, down = rule.up_threshold, rule.down_threshold
                if rule.topic != r.topic or rule.metric != metric or up is None or math.isnan(up):
                    continue
                if down is not None and math.isnan(down):
                    continue
                if math.isnan(v) or v >= up:
                    ms = int(r.timestamp.timestamp() * 1_000_000) // 1000 - rec["time"]
                    delays.setdefault(r.topic, []).append(ms)
    got = {row.topic: row for row in MQ.alert_delay_stats(spark, folder).collect()}
    assert set(got) == set(delays)
    for topic, ds in delays.items():
        row = got[topic]
        assert row.alerts == len(ds) and row.max_delay_ms == max(ds)
        assert row.late_alerts == sum(d > 20_000 for d in ds)
        assert abs(row.avg_delay_ms - sum(ds) / len(ds)) <= 1e-6 * max(1.0, abs(row.avg_delay_ms))
        assert row.p50_delay_ms in ds and row.p95_delay_ms in ds


def test_json_bodies_are_read_by_type(spark):
    # Made-up bodies: right types, wrong types, a repeated key, trailing text, an array.
    bodies = ['{"time": 5, "host": "a", "latency_ms": 7, "status": "ok", "detail": "\\u00e9"}',
              '{"time": "5", "host": 5, "latency_ms": "NaN", "status": true, "detail": {"x": 1}}',
              '{"time": 6.5, "host": "a", "host": "b", "latency_ms": 1.5}', '{"time": 5} x', '[{"time": 5}]']
    rows = [("t", 0, i, None, 0, None, bytearray(b"\0\0\0\0\1" + _varint(len(b.encode())) + b.encode()))
            for i, b in enumerate(bodies)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                                           "timestamp_type int, key binary, value binary")
    registry = Registry({1: ("t-value", 1, '"string"')}, {"t-value": (1, 1, '"string"')})
    got = {r.offset: (r.reason, r.time, r.host, r.latency_ms, r.status, r.detail)
           for r in decode_topic(messages, registry, "t").collect()}
    assert got == {0: (None, 5, "a", 7.0, "ok", "é"), 1: (None,) * 6, 2: (None, None, "b", 1.5, None, None),
                   3: ("bad_body",) + (None,) * 5, 4: ("bad_body",) + (None,) * 5}
    got = {r.offset: (r.reason, r.time, r.host, r.numbers) for r in decode_all(messages, registry).collect()}
    assert got == {0: (None, 5, "a", {"latency_ms": 7.0}), 1: (None, None, None, {"latency_ms": None}),
                   2: (None, None, "b", {"latency_ms": 1.5}), 3: ("bad_body", None, None, None),
                   4: ("bad_body", None, None, None)}


def _varint(length: int) -> bytes:
    """The length of an Avro string."""
    n, out = length << 1, bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def test_published_messages_decode_to_the_alerts(spark, folder):
    text, schema_id = alert_schema(spark, folder)
    names = [f["name"] for f in json.loads(text)["fields"]]
    values = [bytes(r.value) for r in PQ.encode_messages(spark, folder).collect()]
    assert values and all(v[:5] == b"\0" + schema_id.to_bytes(4, "big") for v in values)
    got = Counter(tuple(_norm(decode_exact(text, v[5:])[n]) for n in names) for v in values)
    alerts = PQ.conform_to_schema(spark, folder)
    want = Counter(tuple(_norm(_epoch_ms(r[n])) for n in names) for r in alerts.collect())
    assert got == want, diff(got, want)
    source = SQ.local_alert_time(spark, folder).selectExpr("anomaly_time", "host", "value").collect()
    kept = Counter((_norm(_epoch_ms(r.anomaly_time)), r.host, _norm(r.value)) for r in alerts.collect())
    assert kept == Counter((_norm(r.anomaly_time), r.host, _norm(r.value)) for r in source)


def _epoch_ms(x):
    if isinstance(x, dt.datetime):
        return round(x.astimezone(dt.timezone.utc).timestamp() * 1000)
    return x


def test_rows_without_a_required_field_fail_the_encoding(spark):
    schema = '{"type": "record", "name": "r", "fields": [{"name": "a", "type": "long"}]}'
    rows = spark.createDataFrame([(1,), (None,)], "a long")
    assert require_encodable(rows.where("a = 1"), schema).count() == 1
    with pytest.raises(Exception, match="null_in_required_field:a"):
        require_encodable(rows, schema).collect()
