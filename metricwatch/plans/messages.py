"""Named queries and batch jobs over raw metric messages and the schema registry.

The batch jobs mirror the live alerting job on history: decode every topic's
messages, match all subscribed rules, write alerts and quarantine what cannot
be decoded.  Decoded messages are staged once as a written table, so the
alerts, the rejects and any report derive from it without decoding twice and
without a long lineage that a lost executor would have to replay.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.joins import pin_small
from metricwatch.functions.time import epoch_ms_to_timestamp, utc_day
from metricwatch.operators import alerts as A
from metricwatch.operators import detect as D
from metricwatch.operators import forecast
from metricwatch.operators import history as H
from metricwatch.operators import quality as Q
from metricwatch.operators import sequences as SEQ
from metricwatch.session import remove_work_folder, work_folder
from metricwatch.sources import messages as M
from metricwatch.sources import registry as REG
from metricwatch.sources import rules as RL
from metricwatch.sources.tables import read_if_present, read_table


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_messages")


def _schemas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "schema_versions")


def registry_of(spark: SparkSession, folder: str) -> REG.Registry:
    """The registry export of the folder, pinned on the driver."""
    return REG.load_registry(_schemas(spark, folder))


# --- registry and frames ------------------------------------------------------------

def latest_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The highest registered version of every subject."""
    return REG.latest_schema(_schemas(spark, folder))


def schema_version_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per topic and writer schema id, with the id's subject, version and whether it is latest."""
    from metricwatch.functions.frames import frame_schema_id, has_magic
    v = F.col("value")
    frames = (_messages(spark, folder)
              .filter(v.isNotNull() & (F.octet_length(v) >= 5) & has_magic(v))
              .select("topic", frame_schema_id(v).alias("schema_id")))
    return Q.schema_version_usage(frames, _schemas(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: rows, records, offset range and offsets missing from it."""
    return Q.offset_gaps(_messages(spark, folder))


def reread_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that were read more than once under the same topic, partition and offset."""
    return Q.reread_records(_messages(spark, folder))


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads a producer sent more than once under different offsets."""
    return Q.duplicate_records(_messages(spark, folder))


# --- decoding -----------------------------------------------------------------------

def decode_messages(spark: SparkSession, folder: str, topic: str = "host.cpu") -> DataFrame:
    """One topic's messages decoded into its latest schema; undecodable ones left out."""
    reg = registry_of(spark, folder)
    keep = ["topic", "partition", "offset", "schema_id"]
    out = M.decode_topic(_messages(spark, folder), reg, topic, keep=keep)
    fields = [c for c in out.columns if c not in keep and c != "reason"]
    return out.filter(F.col("reason").isNull()).select(*keep, *fields)


def parse_flatten(spark: SparkSession, folder: str, topic: str = "app.health") -> DataFrame:
    """JSON-text messages parsed with the body layout and lifted to typed columns."""
    reg = registry_of(spark, folder)
    out = M.decode_topic(_messages(spark, folder), reg, topic, keep=["topic", "partition", "offset"])
    return out.filter(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "time", "host", "latency_ms", "status", "detail")


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that does not decode, with the first failing reason."""
    return M.rejects(M.decode_all(_messages(spark, folder), registry_of(spark, folder)))


def decode_all_topics(spark: SparkSession, messages: DataFrame, registry: REG.Registry,
                      out_folder: str) -> DataFrame:
    """Write one typed table per topic, columns following its subject's latest schema.

    The messages are split by topic once, so that each topic reads only its own part.
    Returns one row per topic: subject, version, the table's columns as DDL,
    decoded rows and the table path.
    """
    summaries = []
    known = [s[: -len("-value")] for s in registry.latest if s.endswith("-value")]
    split = work_folder(spark, "messages-by-topic")
    messages.where(F.col("topic").isin(known)).write.mode("overwrite").partitionBy("topic").parquet(split)
    messages = spark.read.schema(messages.schema).parquet(split)
    topics = sorted(r.topic for r in messages.select("topic").distinct().collect())
    for topic in topics:
        path = f"{out_folder}/{topic}"
        reader = M.reader_node(registry, topic)
        own = {n for n, _ in reader["fields"]} if reader["type"] == "record" else set()
        keep = [c for c in ("topic", "partition", "offset", "timestamp", "schema_id") if c not in own]
        decoded = M.decode_topic(messages, registry, topic, keep=keep)
        decoded.filter(F.col("reason").isNull()).drop("reason").write.parquet(path)
        table = spark.read.parquet(path)
        version = registry.latest[REG.subject_for(topic)][0]
        summaries.append(table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(topic).alias("topic"), F.lit(REG.subject_for(topic)).alias("subject"),
            F.lit(version).alias("version"), F.lit(table.schema.toDDL()).alias("columns"),
            "rows", F.lit(path).alias("path")))
    remove_work_folder(spark, split)
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def decode_all_topics_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    """Every input topic decoded into its own typed table under its latest schema."""
    return decode_all_topics(spark, _messages(spark, folder), registry_of(spark, folder),
                             work_folder(spark, "decoded-topics"))


def source_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscription: its subject, latest version and id, whether the metric is a field, rows."""
    reg = registry_of(spark, folder)
    subs = RL.subscriptions(RL.rules_scan(read_table(spark, folder, "rule_lines")))
    fields = [(subject, version, sid, M.numeric_fields(reg, subject[: -len("-value")]),
               _all_fields(reg, subject[: -len("-value")]))
              for subject, (version, sid, _) in reg.latest.items()]
    lookup = spark.createDataFrame(
        [(s, v, i, f) for s, v, i, _, f in fields],
        "subject string, version int, schema_id int, fields array<string>")
    counts = _messages(spark, folder).groupBy("topic").agg(F.count(F.lit(1)).alias("topic_rows"))
    return (
        subs.withColumn("subject", REG.subject_for(F.col("topic")))
        .join(F.broadcast(lookup), "subject", "left")
        .join(counts, "topic", "left")
        .select("topic", "metric", "subject", "version", "schema_id",
                F.when(F.col("fields").isNotNull(), F.array_contains("fields", F.col("metric")))
                .alias("has_field"),
                F.coalesce("topic_rows", F.lit(0)).cast("long").alias("topic_rows"))
    )


def _all_fields(reg: REG.Registry, topic: str) -> list[str]:
    text = reg.reader_schema(topic)
    if text is None:
        return []
    if text.strip() == REG.STRING_SCHEMA:
        return [n for n, _ in M.json_fields()]
    from metricwatch.functions.avro import cached_schema
    node = cached_schema(text)
    return [n for n, _ in node["fields"]] if node["type"] == "record" else []


# --- batch alert jobs ------------------------------------------------------------------

def rule_coverage(rules: DataFrame, registry: REG.Registry) -> DataFrame:
    """Rules whose topic has no schema subject or whose metric is no numeric field of it."""
    spark = rules.sparkSession
    known = [(t[: -len("-value")], m) for t in registry.latest if t.endswith("-value")
             for m in M.numeric_fields(registry, t[: -len("-value")])]
    subjects = [(t[: -len("-value")],) for t in registry.latest if t.endswith("-value")]
    k = spark.createDataFrame(known or [("", "")], "topic string, metric string") \
             .withColumn("_field", F.lit(True))
    s = spark.createDataFrame(subjects or [("",)], "topic string").withColumn("_subject", F.lit(True))
    return (
        rules.join(F.broadcast(s), "topic", "left").join(F.broadcast(k), ["topic", "metric"], "left")
        .filter(F.col("_subject").isNull() | F.col("_field").isNull())
        .select("line_no", "topic", "metric",
                F.when(F.col("_subject").isNull(), "no_subject").otherwise("no_field").alias("problem"))
    )


def alert_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, the delay from event time to bus record time of the readings that alert."""
    registry = registry_of(spark, folder)
    rules = RL.rules_scan(read_table(spark, folder, "rule_lines"))
    decoded = M.decode_all(_messages(spark, folder), registry)
    readings = (M.long_readings(decoded)
                .select(epoch_ms_to_timestamp("time").alias("time"), "host", "value", "metric", "topic",
                        "timestamp"))
    alerting = (D.attach_rules(readings, rules).transform(D.point_window)
                .transform(D.classify).transform(D.valid_alerts))
    return A.alert_delay_stats(alerting)


def rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rules that can never alert: no schema subject for the topic, or no such numeric field."""
    return rule_coverage(RL.rules_scan(read_table(spark, folder, "rule_lines")), registry_of(spark, folder))


def run_alert_job(spark: SparkSession, rule_lines: DataFrame, schema_versions: DataFrame,
                  messages: DataFrame, out_folder: str, *, two_sided: bool = False,
                  model: str = D.DEFAULT_MODEL,
                  metric_label: str | None = D.DEFAULT_METRIC_LABEL) -> dict[str, str]:
    """Batch alert job: decode, stage, detect; writes alerts, rejects and a rule report.

    Returns the paths written: ``decoded`` (staging), ``alerts``, ``rejects`` and
    ``rule_report``.
    """
    registry = REG.load_registry(schema_versions)
    rules = pin_small(RL.rules_scan(rule_lines))
    paths = {k: f"{out_folder}/{k}" for k in ("decoded", "alerts", "rejects", "rule_report")}
    M.decode_all(messages, registry).write.parquet(paths["decoded"])
    decoded = spark.read.parquet(paths["decoded"])
    M.rejects(decoded).write.parquet(paths["rejects"])
    alerts = D.alerts_of(D.attach_message_rules(decoded, rules), two_sided=two_sided, model=model, metric_label=metric_label)
    alerts.write.parquet(paths["alerts"])
    rule_coverage(rules, registry).write.parquet(paths["rule_report"])
    return paths


def _job_alerts(spark: SparkSession, folder: str, two_sided: bool) -> DataFrame:
    out = work_folder(spark, "two-sided-alerts" if two_sided else "threshold-alerts")
    paths = run_alert_job(spark, read_table(spark, folder, "rule_lines"), _schemas(spark, folder),
                          _messages(spark, folder), out, two_sided=two_sided)
    return spark.read.parquet(paths["alerts"])


def threshold_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch run of the live job over all messages: upper threshold alerts for every rule."""
    return _job_alerts(spark, folder, two_sided=False)


def two_sided_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upper and lower threshold alerts for every subscribed metric of every topic."""
    return _job_alerts(spark, folder, two_sided=True)


def alerts_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and distinct hosts of the batch alert job per topic and rule thresholds."""
    return A.alerts_by_topic(threshold_alert_job(spark, folder))


def top_alerting_hosts(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` hosts that raised most alerts in the batch alert job."""
    return A.top_alerting_hosts(threshold_alert_job(spark, folder), n)


def alert_sequences(spark: SparkSession, folder: str, one_in: int = SEQ.DEFAULT_ONE_IN) -> DataFrame:
    """Rules that tend to alert one after another on a host within an hour, with their support."""
    rules = RL.rules_scan(read_table(spark, folder, "rule_lines"))
    decoded = M.decode_all(_messages(spark, folder), registry_of(spark, folder))
    alerts = D.alerts_of(D.attach_message_rules(decoded, rules), metric_label=None)
    return SEQ.alert_sequences(SEQ.first_alerts(alerts, rules), one_in)


# --- ingest ---------------------------------------------------------------------------

READINGS_KEY = ["topic", "partition", "offset", "metric"]
READINGS_COLUMNS = ["topic", "partition", "offset", "schema_id", "time", "host", "metric", "value"]
# The readings table is partitioned by topic and the record's bus day, so a
# merge only reads back the partitions its new rows can collide with.
PARTITION_COLUMNS = ["topic", "day"]


def ingest_messages(spark: SparkSession, messages: DataFrame, registry: REG.Registry,
                    readings_path: str, rejects_path: str) -> None:
    """Merge decoded readings into a long readings table keyed by record and field.

    Re-read records (same topic, partition, offset) count once.  Rows whose key is
    already in the table are skipped, so replaying a range or restarting after a
    failure leaves the table unchanged; rejects are merged the same way.  A re-read
    copy carries the same bus timestamp, so the day partition of a key never
    changes and the merge only scans the days of the new messages.  The decoded
    messages are staged in a folder of this run, which is removed at the end.
    """
    day = utc_day(F.col("timestamp"))
    staged = work_folder(spark, "ingest")
    try:
        M.one_row_per_record(M.decode_all(messages, registry).withColumn("day", day)) \
            .write.mode("overwrite").parquet(staged)
        decoded = spark.read.parquet(staged)
        readings = M.long_readings(decoded).withColumns({"time": epoch_ms_to_timestamp("time"), "day": day})
        days = decoded.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
        _merge_append(spark, readings.select(*READINGS_COLUMNS, "instance", "day"), readings_path, READINGS_KEY, days)
        _merge_append(spark, M.rejects(decoded).withColumn("day", day), rejects_path, READINGS_KEY[:3], days)
    finally:
        remove_work_folder(spark, staged)


def _merge_append(spark: SparkSession, new: DataFrame, path: str, key: list[str], days: Row) -> None:
    """Append rows whose key is not yet in the table at ``path`` (insert-only merge).

    ``new`` holds each key once.  The table is partitioned by topic and day; only
    the days from ``days.first`` to ``days.last`` are read back for the anti-join.
    A task sorts its rows by topic and day to write them, so a hot topic is dealt over tasks by ranges of offsets.
    """
    existing = read_if_present(spark, path)
    if existing is not None:
        present = existing.where(F.col("day").between(days.first, days.last)).select(*key, "day")
        new = new.join(present, [*key, "day"], "left_anti")
    dealt = new.withColumn("_range", M.offset_range()).hint("rebalance", *PARTITION_COLUMNS, "partition", "_range").drop("_range")
    dealt.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path)


def message_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all messages into a new readings table and return it."""
    out = work_folder(spark, "readings")
    ingest_messages(spark, _messages(spark, folder), registry_of(spark, folder), f"{out}/readings", f"{out}/rejects")
    return spark.read.parquet(f"{out}/readings").select(*READINGS_COLUMNS)


# What the rejects table holds: a row for each rejected message and, with the number of
# the replay, one for each change that a replay brought (no reason: it decoded).
REJECTS_SCHEMA = ("partition int, offset bigint, timestamp timestamp, value binary, schema_id int, reason string, "
                  "replay int, topic string, day date")


def current_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """The messages that still don't decode, whole and with the reason that applies now."""
    rows = spark.read.schema(REJECTS_SCHEMA).parquet(rejects_path)
    changes = rows.where("replay is not null").groupBy(*READINGS_KEY[:3], "day").agg(
        F.max(F.struct("replay", "reason")).alias("latest"))
    return rows.where("replay is null").join(changes, [*READINGS_KEY[:3], "day"], "left").withColumn(
        "reason", F.when(F.col("latest").isNull(), F.col("reason")).otherwise(F.col("latest.reason"))).where(
        "reason is not null").select("topic", "partition", "offset", "timestamp", "value", "schema_id", "reason")


def replay_rejects(spark: SparkSession, registry: REG.Registry, readings_path: str, rejects_path: str) -> None:
    """Decode the rejected messages again and merge those that now decode into the readings table.

    The rejects are only marked once their readings are in the table, and both steps pass over what
    is already there, so a replay that stopped part-way can be repeated.
    """
    staged = work_folder(spark, "replay")
    try:
        day = utc_day(F.col("timestamp"))
        before = current_rejects(spark, rejects_path)
        M.decode_all(before, registry).withColumn("day", day).write.mode("overwrite").parquet(f"{staged}/decoded")
        decoded = spark.read.parquet(f"{staged}/decoded")
        days = decoded.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
        readings = M.long_readings(decoded).withColumns({"time": epoch_ms_to_timestamp("time"), "day": day})
        _merge_append(spark, readings.select(*READINGS_COLUMNS, "instance", "day"), readings_path, READINGS_KEY, days)
        last = spark.read.schema(REJECTS_SCHEMA).parquet(rejects_path).agg(F.max("replay")).first()[0] or 0
        old = before.select(*READINGS_KEY[:3], F.col("reason").alias("old_reason"))
        decoded.join(old, READINGS_KEY[:3]).where(~F.col("reason").eqNullSafe(F.col("old_reason"))).select(
            "topic", "partition", "offset", "timestamp", "schema_id", "reason", F.lit(last + 1).alias("replay"), "day",
        ).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(rejects_path)
    finally:
        remove_work_folder(spark, staged)


def recovered_readings(spark: SparkSession, readings_path: str, rejects_path: str) -> DataFrame:
    """The readings of messages that were rejected at first."""
    rejected = spark.read.schema(REJECTS_SCHEMA).parquet(rejects_path).select(*READINGS_KEY[:3], "day")
    return spark.read.parquet(readings_path).join(rejected, [*READINGS_KEY[:3], "day"], "left_semi").select(*READINGS_COLUMNS)


def add_to_history(spark: SparkSession, messages: DataFrame, registry: REG.Registry, history_path: str, rejects_path: str) -> None:
    """Decode a lot of messages and add its readings to the history; undecodable ones go to the rejects.

    Records that the history already has are passed over, so a lot can be added again after a stop.
    """
    staged = work_folder(spark, "history-lot")
    try:
        decoded = M.one_row_per_record(M.decode_all(messages, registry).withColumn("day", utc_day(F.col("timestamp"))))
        decoded.write.mode("overwrite").parquet(f"{staged}/decoded")
        decoded = spark.read.parquet(f"{staged}/decoded")
        days = decoded.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
        _merge_append(spark, M.rejects(decoded).select("*", utc_day(F.col("timestamp")).alias("day")), rejects_path, READINGS_KEY[:3], days)
        H.unseen(decoded.where("reason is null"), history_path).write.parquet(f"{staged}/new")
        new = spark.read.parquet(f"{staged}/new")
        readings = M.long_readings(new).withColumn("time", epoch_ms_to_timestamp("time"))
        H.append(H.history_rows(readings), new, history_path)
    finally:
        remove_work_folder(spark, staged)


def history_retention_job(spark: SparkSession, folder: str,
                          as_of: datetime = datetime(2025, 3, 6, tzinfo=timezone.utc),
                          keep: timedelta = timedelta(hours=24)) -> DataFrame:
    """Add all messages to a readings history, then replace its old readings by hourly summaries."""
    out = work_folder(spark, "history")
    add_to_history(spark, _messages(spark, folder), registry_of(spark, folder), f"{out}/history", f"{out}/rejects")
    H.retain(spark, f"{out}/history", as_of, keep)
    return H.read_history(spark, f"{out}/history")


# --- forecasts ------------------------------------------------------------------------

def disk_full_forecast(spark: SparkSession, folder: str, topic: str = "host_disk") -> DataFrame:
    """Per host and device, the usage trend and the days until the disk is full."""
    decoded = M.decode_topic(_messages(spark, folder), registry_of(spark, folder), topic, keep=["offset"])
    return forecast.disk_full_forecast(decoded.where("reason is null"))
