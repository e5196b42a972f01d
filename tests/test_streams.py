"""Streaming jobs over several micro-batches, restarts and starting positions."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from metricwatch.plans import samples as SQ
from metricwatch.plans import streams as ST
from metricwatch.plans.messages import registry_of
from metricwatch.sources import messages as M
from metricwatch.sources import rules as RL
from metricwatch.sources.tables import read_if_present
from metricwatch.streaming import jobs as J
from metricwatch.streaming import sources as SRC
from rowcompare import diff, spark_rows


def _land_in_arrival_order(spark, folder, table, landing, parts=4):
    """Split a sample table into files by arrival time, to be streamed one file per batch."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy("received_at")))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1) \
            .write.parquet(f"{landing}/{table}-{i:02d}")


def test_sustained_alerts_do_not_shuffle_single_readings(spark, small, tmp_path, capsys):
    messages = SRC.file_stream(spark, small, "metric_messages", SRC.MESSAGE_SCHEMA)
    rules = RL.rules_scan(spark.read.parquet(f"{small}/rule_lines.parquet"))
    query = J.sustained_alerts(M.decode_all(messages, registry_of(spark, small)), rules, str(tmp_path / "alerts"), str(tmp_path / "ck"))
    query.explain()
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_detection_is_the_same_whatever_the_batches(spark, small, tmp_path):
    landing = str(tmp_path / "landing")
    _land_in_arrival_order(spark, small, "cpu_samples", landing)
    stream = SRC.file_stream(spark, landing, None, max_files_per_trigger=1)
    rules = RL.rules_scan(spark.read.parquet(f"{small}/rule_lines.parquet"))
    J.stream_detect(stream, rules, str(tmp_path / "alerts"), str(tmp_path / "ck"))
    got = spark_rows(spark.read.parquet(str(tmp_path / "alerts")))
    want = spark_rows(SQ.detect_anomalies(spark, small))
    assert got == want, diff(got, want)


def test_alignment_over_batches_is_a_sub_bag_of_the_batch_join(spark, small, tmp_path):
    for t in ("cpu_samples", "mem_samples"):
        _land_in_arrival_order(spark, small, t, str(tmp_path / t))
    cpu = SRC.file_stream(spark, str(tmp_path / "cpu_samples"), None, max_files_per_trigger=1)
    mem = SRC.file_stream(spark, str(tmp_path / "mem_samples"), None, max_files_per_trigger=1)
    J.metric_alignment(cpu, mem, str(tmp_path / "pairs"), str(tmp_path / "ck"))
    got = spark_rows(spark.read.parquet(str(tmp_path / "pairs")))
    want = spark_rows(SQ.align_metrics(spark, small))
    assert not (got - want), diff(got, want)
    assert sum(got.values()) > 0.9 * sum(want.values())


def test_latest_start_reads_nothing_from_a_finished_table(spark, small):
    assert ST.topic_source(spark, small, starting=SRC.LATEST).count() == 0
    assert ST.topic_source(spark, small).count() == spark.read.parquet(
        f"{small}/metric_messages.parquet").filter("topic = 'host.cpu'").count()


def test_live_job_runs_until_stopped(spark, small, tmp_path):
    from metricwatch.plans.messages import registry_of
    q = J.start_alert_job(ST.subscribed_sources(spark, small),
                          RL.rules_scan(spark.read.parquet(f"{small}/rule_lines.parquet")),
                          registry_of(spark, small), str(tmp_path / "out"), str(tmp_path / "ck"))
    try:
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    assert os.path.isdir(tmp_path / "out" / "alerts")


def test_late_row_alerts_but_is_not_aligned(spark, tmp_path):
    # Made-up samples of one host, one file per micro-batch, event times in seconds:
    # the 50 s row arrives after the watermark has passed 280 s.
    seconds = [100, 200, 300, 50, 290]
    t0 = 1_704_067_200_000
    for i, s in enumerate(seconds):
        row = [(t0 + s * 1000, "a", 1.0, 1.0, 1.0, 1.0, None)]
        spark.createDataFrame(row, "time long, host string, idle double, user double, system double, "
                                   "iowait double, received_at timestamp") \
            .coalesce(1).write.parquet(str(tmp_path / "cpu" / f"f{i}"))
        spark.createDataFrame([(t0 + s * 1000, "a", 50.0)], "time long, host string, free double") \
            .coalesce(1).write.parquet(str(tmp_path / "mem" / f"f{i}"))
    rules = spark.createDataFrame(
        [(1, '{"topic": "host.cpu", "metric": "idle", "up_threshold": 90.0, "down_threshold": 10.0}')],
        "line_no long, line string")
    cpu = SRC.file_stream(spark, str(tmp_path / "cpu"), None, max_files_per_trigger=1)
    J.stream_detect(cpu, RL.rules_scan(rules), str(tmp_path / "alerts"), str(tmp_path / "ck1"))
    alerted = sorted(r.anomaly_time for r in spark.read.parquet(str(tmp_path / "alerts")).collect())
    assert alerted == sorted(t0 + s * 1000 for s in seconds)

    cpu = SRC.file_stream(spark, str(tmp_path / "cpu"), None, max_files_per_trigger=1)
    mem = SRC.file_stream(spark, str(tmp_path / "mem"), None, max_files_per_trigger=1)
    J.metric_alignment(cpu, mem, str(tmp_path / "pairs"), str(tmp_path / "ck2"))
    aligned = sorted(int(r.cpu_time.timestamp()) - t0 // 1000
                     for r in spark.read.parquet(str(tmp_path / "pairs")).collect())
    assert aligned == [100, 200, 290, 300]


def test_launcher_runs_the_live_job_over_a_landing_folder(spark, small, tmp_path):
    from metricwatch.plans import messages as MQ
    from metricwatch.streaming.__main__ import main
    lines = [r.line for r in spark.read.parquet(f"{small}/rule_lines.parquet").orderBy("line_no").collect()]
    (tmp_path / "rules.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")
    spark.read.parquet(f"{small}/metric_messages.parquet").write.parquet(str(tmp_path / "landing" / "a"))
    main(["--rules", str(tmp_path / "rules.jsonl"),
          "--registry", f"{small}/schema_versions.parquet",
          "--out", str(tmp_path / "out"), "--checkpoint", str(tmp_path / "ck"),
          "--messages-folder", str(tmp_path / "landing"), "--starting", "earliest", "--available-now"])
    got = spark_rows(spark.read.parquet(str(tmp_path / "out" / "alerts")).drop("query", "batch"))
    want = spark_rows(MQ.threshold_alert_job(spark, small))
    assert got == want, diff(got, want)


def test_latest_start_skips_old_files_and_resumes_on_restart(spark, small, tmp_path):
    from metricwatch.plans import messages as MQ
    from metricwatch.streaming.__main__ import main
    lines = [r.line for r in spark.read.parquet(f"{small}/rule_lines.parquet").orderBy("line_no").collect()]
    (tmp_path / "rules.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")
    args = ["--rules", str(tmp_path / "rules.jsonl"), "--registry", f"{small}/schema_versions.parquet",
            "--out", str(tmp_path / "out"), "--checkpoint", str(tmp_path / "ck"),
            "--messages-folder", str(tmp_path / "landing"), "--starting", "latest", "--available-now"]
    messages = spark.read.parquet(f"{small}/metric_messages.parquet")
    messages.write.parquet(str(tmp_path / "landing" / "before"))
    main(args)
    assert not (tmp_path / "out" / "alerts").exists()
    messages.write.parquet(str(tmp_path / "landing" / "after"))
    main(args)
    got = spark_rows(spark.read.parquet(str(tmp_path / "out" / "alerts")).drop("query", "batch"))
    want = spark_rows(MQ.threshold_alert_job(spark, small))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("query", ["topic_source", "stream_detect", "streaming_alert_job", "backfill_available_now",
                                   "metric_alignment_job", "window_stats_stream", "sigma_detect_stream"])
def test_a_folder_of_part_files_streams_like_one_file(spark, small, tmp_path, query):
    for name in ("cpu_samples", "mem_samples", "metric_messages", "rule_lines", "schema_versions"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    run = getattr(ST, query)
    got, want = run(spark, str(tmp_path)).count(), run(spark, small).count()
    assert got == want > 0


def test_two_checkpoints_keep_each_others_alerts(spark, small, tmp_path):
    from metricwatch.plans.messages import registry_of
    rules = RL.rules_scan(spark.read.parquet(f"{small}/rule_lines.parquet"))
    counts = []
    for checkpoint in ("first", "second", "second"):
        J.start_alert_job(ST.subscribed_sources(spark, small), rules, registry_of(spark, small), str(tmp_path / "out"),
                          str(tmp_path / checkpoint), trigger=J.AVAILABLE_NOW)
        counts.append(spark.read.parquet(str(tmp_path / "out" / "alerts")).count())
    assert counts[1] == counts[2] == 2 * counts[0] > 0


def test_kafka_records_and_options(spark):
    records = spark.sql("SELECT binary('k') key, binary('v') value, 't' topic, 0 partition, 1L offset, "
                        "timestamp '2025-01-01' timestamp, 1 timestampType")
    assert SRC.bus_columns(records).columns == SRC.MESSAGE_SCHEMA.fieldNames()
    assert SRC.reader_options("t", {"startingOffsets": "earliest"})["startingOffsets"] == "earliest"


def test_only_a_missing_path_counts_as_new(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_text("no Parquet file")  # made up for the test
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_if_present(spark, str(tmp_path / "broken"))


def test_a_batch_keeps_its_rules_and_survives_a_missing_rule_file(spark, tmp_path):
    rules = {name: spark.createDataFrame([(name, 1.0)] if name else [], "topic string, up_threshold double") for name in ("a", "b", "")}

    def missing():
        return spark.read.parquet(f"{tmp_path}/no-such-file")

    steps = [(0, lambda: rules["a"], "a"), (0, lambda: rules["b"], "a"), (0, missing, "a"), (1, missing, "a"),
             (2, lambda: rules[""], "a"), (3, lambda: rules["b"], "b"), (2, lambda: rules["b"], "a")]
    for batch_id, load, want in steps:
        assert [r.topic for r in J.rules_of_batch(spark, load, f"{tmp_path}/rules", batch_id).collect()] == [want]
    with pytest.raises(AnalysisException):
        J.rules_of_batch(spark, missing, f"{tmp_path}/other", 0)
