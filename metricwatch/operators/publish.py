"""Shaping alerts for the bus: conform to the output subject's schema, frame and encode.

The output schema is pinned once at start-up.  Column checks happen while the
plan is built, so a missing field fails the job before anything is written.
Encoding runs in Arrow-batched tasks with the columnar Avro encoder; rows that
the schema cannot carry (a null in a non-nullable field) are routed to a
rejects output instead of failing the stream.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricwatch.functions import avro as AV
from metricwatch.functions.frames import frame_prefix
from metricwatch.functions.workers import ensure_on_workers
from metricwatch.functions.time import epoch_ms_to_timestamp

ALERT_SUBJECT = "metric-alerts-value"
ALERT_TOPIC = "metric-alerts"
NULL_IN_REQUIRED = "null_in_required_field"


def _is_nullable(node: dict) -> bool:
    return node["type"] == "null" or (
        node["type"] == "union" and any(b["type"] == "null" for b in node["branches"]))


def conform_to_schema(df: DataFrame, schema_text: str) -> DataFrame:
    """Columns of the record schema in its order, matched by name and typed.

    Extra columns are dropped.  A timestamp field takes an epoch-millisecond
    column as that instant.  Raises ``ValueError`` for a missing field.
    """
    node = AV.cached_schema(schema_text)
    if node["type"] != "record":
        raise ValueError("output schema must be a record")
    missing = [n for n, _ in node["fields"] if n not in df.columns]
    if missing:
        raise ValueError(f"alert columns lack schema fields: {missing}")
    cols: list[Column] = []
    for name, f in node["fields"]:
        target = AV.spark_type(f)
        src = df.schema[name].dataType
        c = F.col(name)
        if isinstance(target, T.TimestampType) and isinstance(src, (T.LongType, T.IntegerType)):
            c = epoch_ms_to_timestamp(c)
        elif src != target:
            c = c.cast(target)
        cols.append(c.alias(name))
    return df.select(*cols)


def required_null(df: DataFrame, schema_text: str) -> Column:
    """Name of the first non-nullable field holding a null, else null."""
    node = AV.cached_schema(schema_text)
    expr = F.lit(None).cast("string")
    for name, f in reversed(node["fields"]):
        if not _is_nullable(f):
            expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    return expr


def _encode_batches(batches, schema_text: str, schema_id: int, keep: list[str]):
    node = AV.cached_schema(schema_text)
    prefix = frame_prefix(schema_id)
    for rb in batches:
        cols = {name: rb.column(name) for name in rb.schema.names}
        value = AV.encode_records(cols, node, rb.num_rows, prefix=prefix)
        yield pa.RecordBatch.from_arrays([rb.column(k) for k in keep] + [value],
                                         names=list(keep) + ["value"])


def encode_messages(conformed: DataFrame, schema_text: str, schema_id: int,
                    keep: list[str] | None = None) -> DataFrame:
    """One framed message per conformed row: byte 0, the schema id, then the Avro body.

    The rows must be encodable (see :func:`split_encodable`).  Columns listed in
    ``keep`` are carried next to ``value``.
    """
    keep = keep or []
    fields = [conformed.schema[k] for k in keep] + [T.StructField("value", T.BinaryType(), True)]
    ensure_on_workers(conformed.sparkSession)
    fn = partial(_encode_batches, schema_text=schema_text, schema_id=int(schema_id), keep=keep)
    return conformed.mapInArrow(fn, T.StructType(fields))


def require_encodable(conformed: DataFrame, schema_text: str) -> DataFrame:
    """The rows unchanged; the job fails if the schema cannot carry one of them."""
    bad = required_null(conformed, schema_text)
    return conformed.filter(F.when(bad.isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(NULL_IN_REQUIRED + ":"), bad)).cast("boolean")))


def split_encodable(conformed: DataFrame, schema_text: str) -> tuple[DataFrame, DataFrame]:
    """(rows the schema can carry, rows it cannot with a ``reason``)."""
    bad = required_null(conformed, schema_text)
    marked = conformed.withColumn("_bad", bad)
    ok = marked.filter(F.col("_bad").isNull()).drop("_bad")
    rejected = marked.filter(F.col("_bad").isNotNull()).select(
        "*", F.concat(F.lit(NULL_IN_REQUIRED + ":"), F.col("_bad")).alias("reason")).drop("_bad")
    return ok, rejected


def as_bus_records(encoded: DataFrame, topic: str = ALERT_TOPIC) -> DataFrame:
    """Value-only bus records: the topic, a null key and the framed value."""
    return encoded.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), "value")


def decode_framed(values: DataFrame, schema_text: str) -> DataFrame:
    """Decode framed values written under one schema (used to check what was published)."""
    node = AV.cached_schema(schema_text)
    out_t = AV.spark_type(node)

    def run(batches):
        for rb in batches:
            data, starts, ends = AV.binary_parts(rb.column("value"))
            arr, exact = AV.decode_values(data, starts + 5, ends, node)
            cols = arr.flatten()
            yield pa.RecordBatch.from_arrays(cols + [pa.array(exact)],
                                             names=[f.name for f in out_t.fields] + ["exact"])

    schema = T.StructType(list(out_t.fields) + [T.StructField("exact", T.BooleanType(), True)])
    ensure_on_workers(values.sparkSession)
    return values.select("value").mapInArrow(run, schema)


__all__ = ["ALERT_SUBJECT", "ALERT_TOPIC", "as_bus_records", "conform_to_schema", "decode_framed",
           "encode_messages", "require_encodable", "required_null",
           "split_encodable"]
