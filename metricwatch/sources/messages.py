"""Decoding framed metric messages into typed records and long readings.

Messages arrive with the bus's columns (``topic, partition, offset, timestamp,
timestamp_type, key, value``).  The frame header is checked with column
expressions; bodies are decoded by the columnar Avro codec in ``mapInArrow``
tasks, one Arrow batch at a time, under the writer schema named by the frame
and read into the topic's latest schema.  A body whose subject schema is
``"string"`` holds JSON text, which Spark's own JSON reader parses.

Nothing fails on bad input: every message either decodes or carries the first
reason it does not (``null_value``, ``short_frame``, ``bad_magic``,
``unknown_schema``, ``bad_body``), so the caller can quarantine it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricwatch.functions import avro as AV
from metricwatch.functions.frames import BAD_BODY, HEADER_BYTES, frame_schema_id, header_reason
from metricwatch.functions.jsontext import is_single_json_object, json_members, typed_member
from metricwatch.functions.partitioning import spread
from metricwatch.functions.time import epoch_ms_to_timestamp
from metricwatch.functions.workers import ensure_on_workers
from metricwatch.sources.registry import STRING_SCHEMA, Registry

# Layout of JSON text bodies (subjects whose schema is "string").
JSON_BODY_SCHEMA = "time bigint, host string, latency_ms double, status string, detail string"
# Fields of a reading that identify it rather than measure something.
TAG_FIELDS = ("time", "host", "device", "iface", "status", "detail")
# Those that tell a host's like parts apart; a record has one of them at most.
INSTANCE_FIELDS = ("device", "iface")

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"]


def with_header(messages: DataFrame, registry: Registry) -> DataFrame:
    """Add ``schema_id`` (from the frame) and ``reason`` (first failing header check)."""
    v = F.col("value")
    return messages.withColumns({
        "schema_id": frame_schema_id(v),
        "reason": header_reason(v, registry.by_id.keys()),
    })


# --- record reader per topic ---------------------------------------------------

def reader_node(registry: Registry, topic: str) -> dict | None:
    text = registry.reader_schema(topic)
    return AV.cached_schema(text) if text else None


def json_fields() -> list[tuple[str, T.DataType]]:
    st = T.StructType.fromDDL(JSON_BODY_SCHEMA)
    return [(f.name, f.dataType) for f in st.fields]


def numeric_fields(registry: Registry, topic: str) -> list[str]:
    """Measured fields of a topic's reading schema: numeric fields that are not tags."""
    text = registry.reader_schema(topic)
    if text is None:
        return []
    if text.strip() == STRING_SCHEMA:
        return [n for n, t in json_fields()
                if n not in TAG_FIELDS and isinstance(t, (T.LongType, T.IntegerType, T.DoubleType, T.FloatType))]
    node = AV.cached_schema(text)
    if node["type"] != "record":
        return []
    return [n for n, f in node["fields"] if n not in TAG_FIELDS and AV.is_numeric(f)]


def _decode_group(data, starts, ends, sel, writer_text, reader):
    """Decode rows ``sel`` written under ``writer_text``; returns (resolved values, exact)."""
    writer = AV.cached_schema(writer_text)
    arr, exact = AV.decode_values(data, starts[sel] + HEADER_BYTES, ends[sel], writer)
    return (AV.resolve(arr, writer, reader) if reader is not None else arr), exact


def _typed_batches(batches, writers: dict[int, str], reader_text: str, keep: list[str]):
    """mapInArrow body: decode one topic's messages into the reader schema's fields."""
    reader = AV.cached_schema(reader_text)
    string_body = reader["type"] == "string"
    for rb in batches:
        n = rb.num_rows
        data, starts, ends = AV.binary_parts(rb.column("value"))
        sid = np.asarray(rb.column("schema_id").fill_null(-1).to_numpy(zero_copy_only=False))
        reason = rb.column("reason")
        cand = np.asarray(reason.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        exact_all = np.zeros(n, dtype=bool)
        parts_idx, parts = [], []
        for s in np.unique(sid[cand]):
            sel = np.nonzero(cand & (sid == s))[0]
            vals, exact = _decode_group(data, starts, ends, sel, writers[int(s)], reader)
            exact_all[sel] = exact
            parts_idx.append(sel)
            parts.append(vals)
        out_t = AV.arrow_type(reader)
        decoded = AV.merge_parts(parts_idx, parts, n, out_t)
        body_bad = pa.array(np.where(cand & ~exact_all, BAD_BODY, None), pa.string())
        reason = pa.compute.coalesce(reason, body_bad)
        cols = [rb.column(c) for c in keep] + [reason]
        names = list(keep) + ["reason"]
        if string_body:
            cols.append(decoded)
            names.append("json")
        else:
            for fname, arr in zip([f for f, _ in reader["fields"]], decoded.flatten()):
                cols.append(arr)
                names.append(fname)
        yield pa.RecordBatch.from_arrays(cols, names=names)


def _json_values(members: str) -> dict[str, Column]:
    """The fields of a JSON body, from the struct column that holds its members; wrong types give null."""
    return {name: typed_member(F.col(members)[name], kind.simpleString()) for name, kind in json_fields()}


def _body_members() -> Column:
    return json_members(F.col("json"), [name for name, _ in json_fields()])


def _parse_json_bodies(df: DataFrame) -> DataFrame:
    """Parse ``json`` text with the body layout; text that is not one JSON object is a bad body."""
    bad = F.col("json").isNotNull() & ~is_single_json_object(F.col("json"))
    out = df.withColumns({"reason": F.coalesce("reason", F.when(bad, F.lit(BAD_BODY))), "_j": _body_members()})
    return out.withColumns({
        name: F.when(F.col("reason").isNull(), value) for name, value in _json_values("_j").items()}).drop("_j")


def decode_topic(messages: DataFrame, registry: Registry, topic: str,
                 keep: list[str] | None = None) -> DataFrame:
    """All messages of one topic with ``reason`` and the fields of the topic's latest schema.

    Decoded rows have ``reason`` null; other rows keep their passthrough columns
    (``keep``, default the bus columns) and null fields.  For a JSON-text subject
    the fields are those of the JSON body layout.
    """
    keep = keep or MESSAGE_COLUMNS
    reader_text = registry.reader_schema(topic)
    if reader_text is None:
        raise ValueError(f"no schema subject for topic {topic!r}")
    reader = AV.cached_schema(reader_text)
    framed = with_header(spread(messages.filter(F.col("topic") == topic)), registry)
    base = framed.select(*keep, *[c for c in ("value", "schema_id") if c not in keep], "reason")
    fields: list[T.StructField] = [base.schema[c] for c in keep]
    fields.append(T.StructField("reason", T.StringType(), True))
    if reader["type"] == "string":
        fields.append(T.StructField("json", T.StringType(), True))
    else:
        fields += [T.StructField(n, AV.spark_type(f), True) for n, f in reader["fields"]]
    ensure_on_workers(messages.sparkSession)
    fn = partial(_typed_batches, writers=registry.writer_schemas(), reader_text=reader_text,
                 keep=list(keep))
    out = base.mapInArrow(fn, T.StructType(fields))
    if reader["type"] == "string":
        out = _parse_json_bodies(out).drop("json")
    return out


# --- long readings over all topics --------------------------------------------------

LONG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("schema_id", T.IntegerType(), True),
    T.StructField("reason", T.StringType(), True),
    T.StructField("time", T.LongType(), True),
    T.StructField("host", T.StringType(), True),
    T.StructField("numbers", T.MapType(T.StringType(), T.DoubleType(), True), True),
    T.StructField("json", T.StringType(), True),
    T.StructField("instance", T.StringType(), True),
])


def _long_batches(batches, writers: dict[int, str], readers: dict[str, str]):
    """mapInArrow body: decode any topic's messages to time, host and a map of numeric fields."""
    for rb in batches:
        n = rb.num_rows
        data, starts, ends = AV.binary_parts(rb.column("value"))
        sid = np.asarray(rb.column("schema_id").fill_null(-1).to_numpy(zero_copy_only=False))
        topics = np.asarray(rb.column("topic").to_numpy(zero_copy_only=False), dtype=object)
        reason = rb.column("reason")
        cand = np.asarray(reason.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        exact_all = np.zeros(n, dtype=bool)
        t_idx, t_parts, h_parts, j_idx, j_parts, i_idx, i_parts = [], [], [], [], [], [], []
        m_rows, m_keys, m_vals = [], [], []
        for topic in {t for t in topics[cand]}:
            reader_text = readers.get(topic)
            reader = AV.cached_schema(reader_text) if reader_text else None
            in_topic = cand & (topics == topic)
            for s in np.unique(sid[in_topic]):
                sel = np.nonzero(in_topic & (sid == s))[0]
                writer_text = writers[int(s)]
                vals, exact = _decode_group(data, starts, ends, sel, writer_text, reader)
                exact_all[sel] = exact
                node = reader or AV.cached_schema(writer_text)
                if node["type"] == "string":
                    j_idx.append(sel)
                    j_parts.append(vals.cast(pa.string()))
                    continue
                if node["type"] != "record":
                    continue
                names = [f for f, _ in node["fields"]]
                fields = vals.flatten()
                if "time" in names:
                    t_idx.append(sel)
                    t_parts.append(AV.cast_or_null(fields[names.index("time")], pa.int64()))
                    h_parts.append(AV.cast_or_null(fields[names.index("host")], pa.string())
                                   if "host" in names else pa.nulls(sel.size, pa.string()))
                for fname in set(INSTANCE_FIELDS).intersection(names):
                    i_idx.append(sel)
                    i_parts.append(AV.cast_or_null(fields[names.index(fname)], pa.string()))
                for i, (fname, fnode) in enumerate(node["fields"]):
                    if fname in TAG_FIELDS or not AV.is_numeric(fnode):
                        continue
                    m_rows.append(sel)
                    m_keys.append(np.full(sel.size, fname, dtype=object))
                    m_vals.append(AV.cast_or_null(fields[i], pa.float64()))
        time = AV.merge_parts(t_idx, t_parts, n, pa.int64())
        host = AV.merge_parts(t_idx, h_parts, n, pa.string())
        js = AV.merge_parts(j_idx, j_parts, n, pa.string())
        instance = AV.merge_parts(i_idx, i_parts, n, pa.string())
        counts = np.zeros(n, dtype=np.int64)
        if m_rows:
            rows = np.concatenate(m_rows)
            order = np.argsort(rows, kind="stable")
            np.add.at(counts, rows, 1)
            keys = pa.array(np.concatenate(m_keys)[order], pa.string())
            vals = pa.concat_arrays(m_vals).take(pa.array(order))
        else:
            keys, vals = pa.array([], pa.string()), pa.array([], pa.float64())
        offsets = np.zeros(n + 1, dtype=np.int32)
        np.cumsum(counts, out=offsets[1:])
        numbers = pa.MapArray.from_arrays(pa.array(offsets), keys, vals)
        bad = cand & ~exact_all
        reason = pa.compute.coalesce(reason, pa.array(np.where(bad, BAD_BODY, None), pa.string()))
        ok = np.asarray(reason.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        value = rb.column("value")
        ok &= np.asarray(js.is_null().to_numpy(zero_copy_only=False), dtype=bool)  # JSON text is checked later
        value = pa.compute.if_else(pa.array(ok), pa.nulls(n, value.type), value)
        yield pa.RecordBatch.from_arrays(
            [rb.column("topic"), rb.column("partition"), rb.column("offset"), rb.column("timestamp"),
             value, rb.column("schema_id"), reason, time, host, numbers, js, instance],
            names=[f.name for f in LONG_SCHEMA.fields],
        )


def decode_all(messages: DataFrame, registry: Registry) -> DataFrame:
    """Every message, decoded in one pass over the table whatever its topic.

    Columns: ``topic, partition, offset, timestamp, value`` (kept only for
    rejected messages), ``schema_id, reason, time, host``, ``instance`` (the disk
    or network interface of records that name one) and ``numbers``, a
    map from each numeric field of the topic's reading schema to its value as
    double (null when the writer lacks the field).  Decoded rows have a null
    ``reason``.
    """
    topics = {s[: -len("-value")] for s in registry.latest if s.endswith("-value")}
    readers = {t: registry.reader_schema(t) for t in topics}
    framed = with_header(spread(messages), registry).select(
        "topic", "partition", "offset", "timestamp", "value", "schema_id", "reason")
    ensure_on_workers(messages.sparkSession)
    fn = partial(_long_batches, writers=registry.writer_schemas(), readers=readers)
    out = framed.mapInArrow(fn, LONG_SCHEMA)
    is_object = is_single_json_object(F.col("json"))
    json_numbers = [n for n, t in json_fields()
                    if n not in TAG_FIELDS and isinstance(t, (T.LongType, T.IntegerType, T.DoubleType))]
    has_json = F.col("json").isNotNull()
    reason = F.coalesce(F.col("reason"), F.when(has_json & ~is_object, F.lit(BAD_BODY)))
    ok_json = has_json & is_object
    values = _json_values("_j")
    nums = F.create_map(*[x for n in json_numbers for x in (F.lit(n), values[n].cast("double"))])
    return (
        out.withColumn("_j", _body_members())
        .select(
            "topic", "partition", "offset", "timestamp",
            F.when(reason.isNotNull(), F.col("value")).alias("value"),
            "schema_id", reason.alias("reason"),
            F.when(ok_json, values["time"]).otherwise(F.col("time")).alias("time"),
            F.when(ok_json, values["host"]).otherwise(F.col("host")).alias("host"),
            F.when(ok_json, nums).when(~has_json, F.col("numbers")).alias("numbers"),
            "instance",
        )
    )


# Offsets of a topic partition that one task takes together; few enough to be sorted in memory.
OFFSET_RANGE = 100_000


def offset_range() -> Column:
    """Number of the range that a record's offset is in."""
    return F.floor(F.col("offset") / OFFSET_RANGE)


def one_row_per_record(decoded: DataFrame) -> DataFrame:
    """Decoded messages with one row per record (topic, partition, offset), clustered by topic and day.

    Re-read copies are identical, ``day`` included.  One shuffle serves both ends:
    rows meet by topic, day, partition and a range of offsets, so a hot topic is
    dealt over as many tasks as it has ranges, and each task writes few files.
    """
    place = ["topic", "day", "partition", "_range"]
    ranged = decoded.withColumn("_range", offset_range())
    return ranged.repartition(*place).dropDuplicates([*place, "offset"]).drop("_range")


def long_readings(decoded: DataFrame) -> DataFrame:
    """Decoded messages as long readings: one row per message and numeric field."""
    return (
        decoded.filter(F.col("reason").isNull())
        .select("topic", "partition", "offset", "timestamp", "schema_id", "time", "host", "instance",
                F.explode("numbers").alias("metric", "value"))
    )


def timed_readings(decoded: DataFrame) -> DataFrame:
    """Decoded messages as long readings with event time: ``time, host, value, metric, topic``."""
    return long_readings(decoded).select(epoch_ms_to_timestamp("time").alias("time"), "host", "value", "metric", "topic")


def rejects(decoded: DataFrame) -> DataFrame:
    """Messages that did not decode, with the bus columns kept and the first failing reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "value", "schema_id", "reason")
