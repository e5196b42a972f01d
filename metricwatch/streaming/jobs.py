"""Structured Streaming versions of the alerting jobs.

Every job takes streaming DataFrames (Kafka or file sources), reuses the batch
operators unchanged and writes through a checkpointed sink:

* Stateless jobs (detection, sigma detection against a pinned baseline) declare
  the 20 s watermark but keep no state, so late rows still alert.
* Stateful jobs (metric alignment, window statistics) keep event time in the
  join or grouping key, so state behind the watermark is evicted.
* Jobs with several outputs (alerts, encoded messages, rejects) write them from
  ``foreachBatch`` into folders keyed by batch id with overwrite, so a replayed
  micro-batch replaces its own output and each alert is written exactly once.

``trigger`` is ``"available_now"`` (process what is there, then stop - for
backfills and tests) or ``None`` for back-to-back micro-batches until stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricwatch.sources.tables import read_if_present
from metricwatch.functions.joins import bounded_broadcast, pin_small
from metricwatch.operators import detect as D
from metricwatch.operators import publish as PB
from metricwatch.operators import readings as R
from metricwatch.operators import stats as S
from metricwatch.operators.align import align_metrics
from metricwatch.sources import messages as M
from metricwatch.sources.registry import Registry
from metricwatch.functions.time import epoch_ms_to_timestamp

AVAILABLE_NOW = "available_now"
WATERMARK = R.DEFAULT_WATERMARK


def _start(writer, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    q = writer.start()
    if trigger == AVAILABLE_NOW:
        q.awaitTermination()
    return q


def skip_existing(stream: DataFrame, checkpoint: str) -> None:
    """Start a file stream at the latest position: mark every file present now as seen.

    A Kafka source starts at the latest offsets by itself; a file source always
    begins with the files already in its folder.  One available-now pass into
    the no-op sink records them in a new checkpoint, so a query started on that
    checkpoint only sees files that arrive afterwards.  A checkpoint that has
    already logged offsets belongs to a query being restarted and is left as
    it is, so the restart resumes where it stopped.
    """
    if checkpoint_started(stream.sparkSession, checkpoint):
        return
    _start(stream.writeStream.format("noop"), checkpoint, AVAILABLE_NOW)


def checkpoint_started(spark, checkpoint: str) -> bool:
    """True when a streaming query has already logged offsets in ``checkpoint``."""
    offsets = read_if_present(spark, f"{checkpoint}/offsets", "binaryFile")
    return offsets is not None and not offsets.isEmpty()


def append_to_folder(df: DataFrame, path: str, checkpoint: str,
                     trigger: str | None = AVAILABLE_NOW) -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink's log makes it exactly-once."""
    return _start(df.writeStream.format("parquet").option("path", path).outputMode("append"),
                  checkpoint, trigger)


# --- detection on samples ---------------------------------------------------------

def stream_detect(samples: DataFrame, rules: DataFrame, out_path: str, checkpoint: str, *,
                  topic: str = R.CPU_TOPIC, metric: str = "idle",
                  trigger: str | None = AVAILABLE_NOW) -> StreamingQuery:
    """Threshold alerts for one metric of a sample stream, appended to a folder."""
    readings = R.normalize_long(samples, topic, metric, watermark=WATERMARK)
    alerts = D.detect_anomalies(readings, pin_small(rules))
    return append_to_folder(alerts, out_path, checkpoint, trigger)


# --- the live alert job --------------------------------------------------------------

def alert_job_outputs(out_folder: str) -> dict[str, str]:
    return {k: f"{out_folder}/{k}" for k in ("alerts", "messages", "alert_rejects", "rejects")}


def rules_of_batch(spark: SparkSession, load: Callable[[], DataFrame], folder: str, batch_id: int) -> DataFrame:
    """The rules in force for one micro-batch, kept below ``folder`` under its id.

    A batch that runs again after a failure gets the rules of its first attempt, so its alerts stay
    the same whatever the rule file holds by then.  While the file is missing, unreadable or
    without any rule, as when it is just being replaced, the rules of the batch before stay in force.
    """
    path = f"{folder}/batch={batch_id}"
    if read_if_present(spark, path) is None:
        before = read_if_present(spark, f"{folder}/batch={batch_id - 1}")
        try:
            now = pin_small(load())
            if before is not None and now.isEmpty():
                now = before
        except (PySparkException, Py4JJavaError):
            if before is None:
                raise
            now = before
        now.coalesce(1).write.mode("overwrite").parquet(path)  # one file: it is there as a whole or not at all
    return pin_small(spark.read.parquet(path))


def start_alert_job(messages: DataFrame, rules: DataFrame | Callable[[], DataFrame], registry: Registry, out_folder: str,
                    checkpoint: str, *, alert_topic: str = PB.ALERT_TOPIC,
                    alert_subject: str = PB.ALERT_SUBJECT, two_sided: bool = False,
                    trigger: str | None = None,
                    kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Stream messages, detect threshold alerts per micro-batch and publish them.

    Input and output schemas and the rules are pinned at start-up.  If ``rules``
    is a function, it is called for every micro-batch instead, so that a changed
    rule file holds for all messages that arrive after the change (see ``rules_of_batch``).  Each
    micro-batch writes, keyed by its batch id: ``alerts`` (the alert rows),
    ``messages`` (value-only framed records for ``alert_topic``),
    ``alert_rejects`` (alerts the output schema cannot carry) and ``rejects``
    (undecodable messages with a reason).  With ``kafka_options`` the framed
    records are also sent to ``alert_topic`` on Kafka (options passed through
    unchanged; Kafka delivery is at-least-once).
    """
    pinned_rules = None if callable(rules) else pin_small(rules)
    _, schema_id, schema_text = registry.latest[alert_subject]
    outs = alert_job_outputs(out_folder)
    decoded = M.decode_all(messages, registry) \
        .withColumn("event_time", epoch_ms_to_timestamp("time")) \
        .withWatermark("event_time", WATERMARK)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Each output of a micro-batch lives in a folder of its own, named by the
        # query (its id is kept in the checkpoint) and the batch, and is written
        # with overwrite: a batch replayed after a failure replaces what its
        # earlier attempt left, and a query on another checkpoint replaces nothing.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch = batch.drop("event_time").persist()
        try:
            in_force = (rules_of_batch(batch.sparkSession, rules, f"{out_folder}/rules/query={query}", batch_id)
                        if callable(rules) else pinned_rules)
            alerts = D.alerts_of(D.attach_message_rules(batch, in_force), two_sided=two_sided).persist()
            ok, bad = PB.split_encodable(PB.conform_to_schema(alerts, schema_text), schema_text)
            part = f"query={query}/batch={batch_id}"
            alerts.write.mode("overwrite").parquet(f"{outs['alerts']}/{part}")
            PB.as_bus_records(PB.encode_messages(ok, schema_text, schema_id), alert_topic) \
                .write.mode("overwrite").parquet(f"{outs['messages']}/{part}")
            if kafka_options:
                writer = batch.sparkSession.read.parquet(f"{outs['messages']}/{part}") \
                    .select("value").write.format("kafka").option("topic", alert_topic)
                for k, v in kafka_options.items():
                    writer = writer.option(k, v)
                writer.save()
            bad.write.mode("overwrite").parquet(f"{outs['alert_rejects']}/{part}")
            M.rejects(batch).write.mode("overwrite").parquet(f"{outs['rejects']}/{part}")
            alerts.unpersist()
        finally:
            batch.unpersist()

    return _start(decoded.writeStream.foreachBatch(write_batch), checkpoint, trigger)


# --- stateful jobs -------------------------------------------------------------------

def metric_alignment(cpu: DataFrame, mem: DataFrame, out_path: str, checkpoint: str, *,
                     trigger: str | None = AVAILABLE_NOW) -> StreamingQuery:
    """Stream-stream join of CPU idle and memory free on host and exact event time.

    Both sides carry a 20 s watermark on event time, which is part of the join
    key, so Spark evicts join state once the watermark passes.
    """
    left = R.normalize_prefixed(cpu, "cpu", "idle", watermark=WATERMARK)
    right = R.normalize_prefixed(mem, "mem", "free", watermark=WATERMARK)
    pairs = align_metrics(left, right, "cpu", "idle", "mem", "free")
    return append_to_folder(pairs, out_path, checkpoint, trigger)


def window_stats_stream(samples: DataFrame, out_path: str, checkpoint: str, *,
                        length: str = S.DEFAULT_WINDOW,
                        trigger: str | None = AVAILABLE_NOW) -> StreamingQuery:
    """Tumbling-window statistics emitted once per window when the watermark passes its end."""
    stats = S.window_stats(samples, "idle", length=length, watermark=WATERMARK)
    return append_to_folder(stats, out_path, checkpoint, trigger)


def sustained_alerts(decoded: DataFrame, rules: DataFrame, out_path: str, checkpoint: str, *,
                     length: str = S.DEFAULT_WINDOW,
                     trigger: str | None = AVAILABLE_NOW) -> StreamingQuery:
    """Alerts on windows in which a host's mean usage reaches a rule's upper threshold.

    ``decoded`` is a stream of decoded messages.  Means are kept per window, host and
    subscribed metric, and meet the rules once the watermark has passed the window's end.
    """
    pinned = pin_small(rules)
    usage = M.timed_readings(decoded).where("time is not null and value is not null and not isnan(value)").withWatermark(
        "time", WATERMARK).join(bounded_broadcast(pinned.select("topic", "metric").distinct()), ["topic", "metric"], "left_semi")
    means = usage.groupBy(F.window("time", length).alias("span"), "topic", "metric", "host").agg(
        F.avg(100 - F.col("value")).alias("value"))
    judged = D.classify(D.attach_rules(means, pinned), complement=False).withColumns({
        "window_start_time": F.col("span.start"), "window_end_time": F.col("span.end"), "anomaly_time": F.col("span.end")})
    alerts = D.format_alerts(D.valid_alerts(judged), model="window mean")
    return append_to_folder(alerts, out_path, checkpoint, trigger)


def sigma_detect_stream(readings: DataFrame, baseline: DataFrame, out_path: str, checkpoint: str, *,
                        k: float = S.DEFAULT_SIGMA,
                        trigger: str | None = AVAILABLE_NOW) -> StreamingQuery:
    """Sigma detection of streaming readings against a baseline computed before the start."""
    flagged = S.sigma_detect(readings.withWatermark("time", WATERMARK), baseline, k)
    return append_to_folder(flagged, out_path, checkpoint, trigger)


def forward_messages(encoded: DataFrame, out_path: str, checkpoint: str, *,
                     topic: str = PB.ALERT_TOPIC,
                     trigger: str | None = AVAILABLE_NOW) -> StreamingQuery:
    """Append encoded messages, value only, to a folder standing in for the alert topic."""
    return append_to_folder(PB.as_bus_records(encoded, topic), out_path, checkpoint, trigger)


def kafka_sink(encoded: DataFrame, topic: str, options: dict[str, str], checkpoint: str, *,
               trigger: str | None = None) -> StreamingQuery:
    """Append value-only records to a Kafka topic; connection options pass through unchanged."""
    writer = encoded.select("value").writeStream.format("kafka").option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    return _start(writer, checkpoint, trigger)
