"""Named queries that publish CPU alerts: conform, encode and append to the alert topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricwatch.operators import publish as PB
from metricwatch.plans import samples as S
from metricwatch.session import work_folder
from metricwatch.sources import registry as REG
from metricwatch.sources.tables import read_table


def alert_schema(spark: SparkSession, folder: str) -> tuple[str, int]:
    """Latest alert schema text and id, pinned once from the registry export."""
    reg = REG.load_registry(read_table(spark, folder, "schema_versions"))
    version, schema_id, text = reg.latest[PB.ALERT_SUBJECT]
    return text, schema_id


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """CPU alerts reordered and typed to the alert subject's latest schema."""
    text, _ = alert_schema(spark, folder)
    return PB.conform_to_schema(S.local_alert_time(spark, folder), text)


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """CPU alerts framed and Avro-encoded under the alert subject's latest schema.

    Fails on an alert that the schema cannot carry; ``publish_alerts`` sets such alerts aside.
    """
    text, schema_id = alert_schema(spark, folder)
    alerts = PB.conform_to_schema(S.local_alert_time(spark, folder), text)
    return PB.encode_messages(PB.require_encodable(alerts, text), text, schema_id)


def publish_alerts(alerts: DataFrame, schema_text: str, schema_id: int, out_folder: str,
                   topic: str = PB.ALERT_TOPIC,
                   kafka_options: dict[str, str] | None = None) -> dict[str, str]:
    """Conform (failing early on a missing field), encode and append value-only records.

    Writes ``messages`` (topic, key, value) and ``rejects`` (rows the schema
    cannot carry) below ``out_folder``.  With ``kafka_options`` the written
    records are also sent to ``topic`` on Kafka, options passed through unchanged.
    """
    conformed = PB.conform_to_schema(alerts, schema_text)
    ok, bad = PB.split_encodable(conformed, schema_text)
    paths = {"messages": f"{out_folder}/messages", "rejects": f"{out_folder}/rejects"}
    records = PB.as_bus_records(PB.encode_messages(ok, schema_text, schema_id), topic)
    if kafka_options:
        # Encoded once for both destinations; a lost block is recomputed from the alerts.
        records = records.persist()
    records.write.mode("append").parquet(paths["messages"])
    bad.write.mode("append").parquet(paths["rejects"])
    if kafka_options:
        writer = records.select("value").write.format("kafka").option("topic", topic)
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
        records.unpersist()
    return paths


def alert_publish_job(spark: SparkSession, folder: str, topic: str = PB.ALERT_TOPIC) -> DataFrame:
    """CPU alerts conformed, encoded and appended as value-only records to the alert topic."""
    text, schema_id = alert_schema(spark, folder)
    out = work_folder(spark, "alert-topic")
    paths = publish_alerts(S.detect_anomalies(spark, folder), text, schema_id, out, topic)
    return spark.read.parquet(paths["messages"]).select("topic", "value")
