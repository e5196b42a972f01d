"""Named queries that run the streaming jobs over tables arriving as files.

Each query streams the tables of a folder with Spark's file source, runs the
job with an available-now trigger into folders below the session's checkpoint
root, and returns what the sink holds as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators import detect as D
from metricwatch.operators import readings as R
from metricwatch.operators import stats as S
from metricwatch.plans.messages import registry_of
from metricwatch.session import work_folder
from metricwatch.sources import messages as M
from metricwatch.sources import rules as RL
from metricwatch.sources.tables import read_table
from metricwatch.streaming import jobs as J
from metricwatch.streaming import sources as SRC


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return RL.rules_scan(read_table(spark, folder, "rule_lines"))


def topic_source(spark: SparkSession, folder: str, topic: str = "host.cpu",
                 starting: str = SRC.EARLIEST) -> DataFrame:
    """One topic of the message table read as a stream, every column unchanged.

    With ``starting="latest"`` (the live default of the source) only records
    that arrive after the start are read, so a finished table gives no rows.
    """
    work = work_folder(spark, "topic-source")
    stream = SRC.file_topic_source(spark, folder, topic)
    if starting == SRC.LATEST:
        J.skip_existing(stream, f"{work}/checkpoint")
    J.append_to_folder(stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(SRC.MESSAGE_SCHEMA).parquet(f"{work}/out")


def stream_detect(spark: SparkSession, folder: str) -> DataFrame:
    """CPU idle alerts from the sample archive read as a stream (late rows included)."""
    work = work_folder(spark, "stream-detect")
    samples = SRC.file_stream(spark, folder, "cpu_samples")
    J.stream_detect(samples, _rules(spark, folder), f"{work}/alerts", f"{work}/checkpoint")
    return spark.read.schema(D.ALERT_SCHEMA).parquet(f"{work}/alerts")


def subscribed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of all subscribed topics that have a schema subject, as one stream that reads each file once."""
    registry = registry_of(spark, folder)
    topics = sorted({r.topic for r in RL.subscriptions(_rules(spark, folder)).collect()
                     if registry.reader_schema(r.topic) is not None})
    return SRC.file_stream(spark, folder, "metric_messages", SRC.MESSAGE_SCHEMA).where(F.col("topic").isin(topics))


def _run_alert_job(spark: SparkSession, folder: str, work: str, two_sided: bool = False) -> dict:
    J.start_alert_job(subscribed_sources(spark, folder), _rules(spark, folder),
                      registry_of(spark, folder), f"{work}/out", f"{work}/checkpoint",
                      two_sided=two_sided, trigger=J.AVAILABLE_NOW)
    return J.alert_job_outputs(f"{work}/out")


def streaming_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The live job run over every record present: framed alert messages for the alert topic."""
    work = work_folder(spark, "streaming-alerts")
    outs = _run_alert_job(spark, folder, work)
    return spark.read.parquet(outs["messages"]).select("topic", "value")


def backfill_available_now(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert job over all available records, then again on the same checkpoint.

    The second run finds no new records and writes nothing; the alerts written
    equal those of the batch job.
    """
    work = work_folder(spark, "backfill")
    outs = _run_alert_job(spark, folder, work)
    _run_alert_job(spark, folder, work)
    return spark.read.parquet(outs["alerts"]).select(*D.ALERT_COLUMNS)


def sustained_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on five-minute mean usage instead of single readings.

    Messages are decoded once into a folder, which the alerts and the quarantine of
    undecodable messages both stream from.
    """
    work = work_folder(spark, "sustained-alerts")
    messages = SRC.file_stream(spark, folder, "metric_messages", SRC.MESSAGE_SCHEMA)
    decoded = M.decode_all(messages, registry_of(spark, folder))
    J.append_to_folder(decoded, f"{work}/decoded", f"{work}/checkpoints/decoded")
    staged = spark.readStream.schema(decoded.schema).parquet(f"{work}/decoded")
    J.append_to_folder(M.rejects(staged), f"{work}/rejects", f"{work}/checkpoints/rejects")
    J.sustained_alerts(staged, _rules(spark, folder), f"{work}/alerts", f"{work}/checkpoints/alerts")
    return spark.read.schema(D.ALERT_SCHEMA).parquet(f"{work}/alerts")


def metric_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """CPU and memory sample streams joined on host and exact event time."""
    work = work_folder(spark, "alignment")
    J.metric_alignment(SRC.file_stream(spark, folder, "cpu_samples"),
                       SRC.file_stream(spark, folder, "mem_samples"),
                       f"{work}/pairs", f"{work}/checkpoint")
    return spark.read.schema(
        "cpu_time timestamp, cpu_host string, cpu_idle double, mem_free double"
    ).parquet(f"{work}/pairs")


def window_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute CPU idle statistics emitted as windows close on the stream."""
    work = work_folder(spark, "window-stats")
    J.window_stats_stream(SRC.file_stream(spark, folder, "cpu_samples"),
                          f"{work}/windows", f"{work}/checkpoint")
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, host string, n bigint, sum double, "
        "avg double, stddev double, min double, max double, last double"
    ).parquet(f"{work}/windows")


def sigma_detect_stream(spark: SparkSession, folder: str, k: float = S.DEFAULT_SIGMA) -> DataFrame:
    """Sigma detection of streamed samples against a baseline written before the stream starts."""
    work = work_folder(spark, "sigma-stream")
    history = R.union_metrics([
        (read_table(spark, folder, "cpu_samples"), R.CPU_TOPIC, R.CPU_METRICS),
        (read_table(spark, folder, "mem_samples"), R.MEM_TOPIC, R.MEM_METRICS),
    ])
    S.series_baseline(history).write.parquet(f"{work}/baseline")
    baseline = spark.read.parquet(f"{work}/baseline")
    readings = R.union_metrics([
        (SRC.file_stream(spark, folder, "cpu_samples"), R.CPU_TOPIC, R.CPU_METRICS),
        (SRC.file_stream(spark, folder, "mem_samples"), R.MEM_TOPIC, R.MEM_METRICS),
    ])
    J.sigma_detect_stream(readings, baseline, f"{work}/flags", f"{work}/checkpoint", k=k)
    return spark.read.schema(
        "time timestamp, host string, topic string, metric string, value double, mean double, "
        "stddev double, z double, anomaly string"
    ).parquet(f"{work}/flags")
