"""A readings history that keeps recent readings and holds older ones as hourly summaries.

The history is a folder of parts: readings as they came (``raw``), summaries (``hour``) and the
bus records taken in so far (``seen``), each written once for one day.  Every change writes new
parts and then one log entry that lists all parts in force.  So a job that stops before its entry
leaves the history as it was, and adding readings or ageing a day only touches that day's parts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.time import floor_to_hour, utc_day
from metricwatch.sources.tables import read_if_present

SERIES = ["topic", "metric", "host", "instance"]
RECORD = ["day", "topic", "partition", "offset"]
RAW, HOUR, SEEN = "raw", "hour", "seen"
HISTORY_COLUMNS = [*SERIES, "grain", "start", "readings", "numbers", "sum", "min", "max"]
ROW_SCHEMA = ("topic string, metric string, host string, instance string, start timestamp, readings bigint, numbers bigint, "
              "sum double, min double, max double, day date")
SCHEMAS = {RAW: ROW_SCHEMA, HOUR: ROW_SCHEMA, SEEN: "topic string, partition int, offset bigint, day date"}
LOG_SCHEMA = "version bigint, raw_from timestamp, kind string, day date, part string"
# Times of broken clocks share one day, so that they can't make a folder each.
FIRST_DAY, LAST_DAY, ODD_DAY = date(2000, 1, 1), date(2100, 1, 1), date(1970, 1, 1)


@dataclass(frozen=True)
class Part:
    """Rows of one kind and day, written together."""
    kind: str
    day: date
    name: str


@dataclass(frozen=True)
class Version:
    """What is in force: the parts, and the time before which readings are summarised."""
    number: int = 0
    raw_from: datetime | None = None
    parts: frozenset[Part] = frozenset()

    def of(self, kind: str, days: set[date]) -> set[Part]:
        return {p for p in self.parts if p.kind == kind and p.day in days}


def history_rows(readings: DataFrame) -> DataFrame:
    """Long readings as history rows, each standing for itself; rows without a time are left out.

    ``numbers`` counts values that are neither null nor NaN; ``sum``, ``min`` and ``max`` cover those.
    """
    number = F.when(~F.isnan("value"), F.col("value"))
    return readings.where(F.col("time").isNotNull()).select(
        *SERIES, F.lit(RAW).alias("grain"), F.col("time").alias("start"), F.lit(1).cast("long").alias("readings"),
        number.isNotNull().cast("long").alias("numbers"), *(number.alias(c) for c in ("sum", "min", "max")))


def _is_recent(start: datetime | None) -> Column:
    return F.lit(True) if start is None else (F.col("grain") == RAW) & (F.col("start") >= F.lit(start))


def summarise_before(history: DataFrame, start: datetime) -> DataFrame:
    """The history with everything before ``start`` in one row per series and UTC hour.

    Summaries add up, so those of earlier runs are merged and never split again.
    """
    recent = _is_recent(start)
    hours = history.where(~recent).groupBy(*SERIES, floor_to_hour(F.col("start")).alias("start")).agg(
        F.sum("readings").alias("readings"), F.sum("numbers").alias("numbers"),
        F.sum("sum").alias("sum"), F.min("min").alias("min"), F.max("max").alias("max"))
    return history.where(recent).unionByName(hours.withColumn("grain", F.lit(HOUR)))


def _day(start: Column) -> Column:
    day = utc_day(start)
    return F.when(day.between(F.lit(FIRST_DAY), F.lit(LAST_DAY)), day).otherwise(F.lit(ODD_DAY))


def _days(rows: DataFrame) -> set[date]:
    return {r.day for r in rows.select("day").distinct().collect()}


def current_version(spark: SparkSession, path: str) -> Version:
    """The version in force; an empty one if nothing was ever added at ``path``.

    Its list of parts holds a few entries for each day, so it is small however many readings there are.
    """
    log = read_if_present(spark, f"{path}/log")
    if log is None:
        return Version()
    rows = log.withColumn("raw_from", F.unix_micros("raw_from")).join(F.broadcast(log.agg(F.max("version").alias("version"))), "version").collect()
    raw_from = rows[0].raw_from
    return Version(rows[0].version, None if raw_from is None else datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=raw_from),
                   frozenset(Part(r.kind, r.day, r.part) for r in rows if r.kind))


def _read(spark: SparkSession, path: str, kind: str, parts: set[Part]) -> DataFrame:
    """The rows of ``parts``, all of one kind, with their day."""
    if not parts:
        return spark.createDataFrame([], SCHEMAS[kind])
    folders = sorted(f"{path}/{kind}/part={p.name}/day={p.day}" for p in parts)
    return spark.read.schema(f"{SCHEMAS[kind]}, part string").option("basePath", f"{path}/{kind}").parquet(*folders).drop("part")


def _rows(spark: SparkSession, path: str, parts: set[Part]) -> DataFrame:
    raw, hours = (_read(spark, path, kind, {p for p in parts if p.kind == kind}).withColumn("grain", F.lit(kind)) for kind in (RAW, HOUR))
    return raw.unionByName(hours).select(*HISTORY_COLUMNS)


def _write(rows: DataFrame, path: str, kind: str) -> set[Part]:
    """Write ``rows`` (with their ``day``) as new parts, one for each day; large days are split over tasks."""
    spark, name = rows.sparkSession, uuid.uuid4().hex[:12]
    folder = f"{path}/{kind}/part={name}"
    rows.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(folder)
    return {Part(kind, day, name) for day in _days(spark.read.schema(SCHEMAS[kind]).parquet(folder))}


def _write_rows(rows: DataFrame, path: str, kind: str) -> set[Part]:
    return _write(rows.where(F.col("grain") == kind).drop("grain").withColumn("day", _day(F.col("start"))), path, kind)


def _commit(spark: SparkSession, path: str, version: Version) -> None:
    """Put ``version`` in force by one small file."""
    entries = [(version.number, version.raw_from, p.kind, p.day, p.name) for p in version.parts] or [(version.number, version.raw_from, None, None, None)]
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/log")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history in force at ``path``: ``HISTORY_COLUMNS``, raw rows and hourly summaries."""
    version = current_version(spark, path)
    if not version.number:
        raise ValueError(f"no history at {path}")
    return _rows(spark, path, set(version.parts))


def unseen(records: DataFrame, path: str) -> DataFrame:
    """Those of ``records`` (with ``day, topic, partition, offset``) that were not added before."""
    spark = records.sparkSession
    version = current_version(spark, path)
    known = version.of(SEEN, _days(records)) if version.number else set()
    return records.join(_read(spark, path, SEEN, known), RECORD, "left_anti") if known else records


def append(readings: DataFrame, records: DataFrame, path: str) -> None:
    """Add the history rows ``readings`` of the bus records ``records``; only one job may write at a time.

    Readings of a time that is already summarised change the summary of their hour, or start one.  Both
    inputs are read more than once, so they should be written tables; ``records`` must be new (:func:`unseen`).
    """
    spark = readings.sparkSession
    now = current_version(spark, path)
    late = readings.where(~_is_recent(now.raw_from))
    replaced = now.of(HOUR, _days(late.select(_day(F.col("start")).alias("day"))))
    added = _write_rows(readings.where(_is_recent(now.raw_from)), path, RAW) | _write(records.select(*RECORD), path, SEEN)
    if now.raw_from is not None:
        added |= _write_rows(summarise_before(_rows(spark, path, replaced).unionByName(late), now.raw_from), path, HOUR)
    _commit(spark, path, Version(now.number + 1, now.raw_from, now.parts - replaced | added))


def retain(spark: SparkSession, path: str, as_of: datetime, keep: timedelta = timedelta(hours=24)) -> None:
    """Replace the readings older than ``keep`` at ``as_of`` by hourly summaries.

    Only days with such readings are rewritten.  Parts no longer in force stay on disk for readers
    that still use them; :func:`superseded` lists them for the storage's clean-up.
    """
    now = current_version(spark, path)
    start = max(filter(None, [as_of - keep, now.raw_from]))
    last = (start - timedelta(microseconds=1)).astimezone(timezone.utc).date()
    aged = {p for p in now.parts if p.kind == RAW and p.day <= last}
    replaced = aged | now.of(HOUR, {p.day for p in aged})
    rows = summarise_before(_rows(spark, path, replaced), start)
    added = _write_rows(rows, path, RAW) | _write_rows(rows, path, HOUR) if aged else set()
    _commit(spark, path, Version(now.number + 1, start, now.parts - replaced | added))


def superseded(spark: SparkSession, path: str) -> DataFrame:
    """``folder`` of every part that an earlier version used and the one in force doesn't."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log")
    newest = log.agg(F.max("version")).first()[0]
    return log.where("kind is not null").groupBy("kind", "day", "part").agg(F.max("version").alias("last")).where(
        F.col("last") < newest).select(
        F.format_string(f"{path}/%s/part=%s/day=%s", "kind", "part", F.col("day").cast("string")).alias("folder"))
