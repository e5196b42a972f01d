"""Data-quality reports over raw messages and sample archives.

These explain alert results: re-read ranges and producer retries repeat
alerts, late rows are dropped by stateful streaming operators, silent hosts
raise no alert at all.  Every report is a grouped aggregation with map-side
combining; none gathers a whole host or topic into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions.joins import bounded_broadcast
from metricwatch.functions.time import epoch_ms_to_timestamp

DEFAULT_LATENESS_MS = 20_000
# Epoch-millisecond values below this are too small for the sampled period and
# were written in seconds.
SECONDS_TIME_BELOW = 100_000_000_000
HOUR_MS = 3_600_000


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, offset range, offsets missing in it."""
    return (
        messages.groupBy("topic", "partition").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("offset").alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
        .select("topic", "partition", "rows", "records", "min_offset", "max_offset", "missing",
                "first_timestamp", "last_timestamp")
    )


def reread_records(messages: DataFrame) -> DataFrame:
    """Records (topic, partition, offset) that were read more than once."""
    return (
        messages.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def duplicate_records(messages: DataFrame) -> DataFrame:
    """Payloads sent more than once under different offsets (producer retries).

    Shuffling every payload to group by its bytes would move the whole table.
    Instead candidates are found on two independent 64/32-bit hashes (a shuffle
    of small columns only); just the candidate rows are then grouped by their
    actual bytes, so the result is exact even if hashes collide.
    """
    hashed = (messages.filter(F.col("value").isNotNull())
              .select("topic", "partition", "offset", "value",
                      F.xxhash64("value").alias("h1"), F.hash("value").alias("h2")))
    candidates = (
        hashed.groupBy("topic", "h1", "h2")
        .agg(F.count_distinct("partition", "offset").alias("records"))
        .filter(F.col("records") >= 2)
        .select("topic", "h1", "h2")
    )
    rows = hashed.join(candidates, ["topic", "h1", "h2"], "left_semi")
    return (
        rows.groupBy("topic", "value").agg(
            F.count_distinct("partition", "offset").alias("records"),
            F.count(F.lit(1)).alias("rows"),
            F.min("offset").alias("first_offset"),
        )
        .filter(F.col("records") >= 2)
    )


def readings_quality(samples: DataFrame, value_col: str = "idle") -> DataFrame:
    """Per host: rows, null/NaN/out-of-range values, second-based times and repeated rows.

    Equal rows are first counted as one, nulls being equal; every defect is then a sum
    over those counts.  The table is read once and shuffled once, by whole rows, so a
    host with many samples is spread over all tasks.
    """
    v, t, n = F.col(value_col), F.col("time"), F.col("_n")

    def rows_if(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    return samples.groupBy(*samples.columns).agg(F.count(F.lit(1)).alias("_n")).groupBy("host").agg(
        F.sum(n).alias("rows"),
        rows_if(t.isNull()).alias("null_time"),
        rows_if(v.isNull()).alias("null_idle"),
        rows_if(F.isnan(v)).alias("nan_idle"),
        rows_if(~F.isnan(v) & ((v < 0) | (v > 100))).alias("out_of_range"),
        rows_if(t < SECONDS_TIME_BELOW).alias("seconds_time"),
        F.sum(n - 1).alias("repeats"),
    )


def dedup_readings(samples: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """One sample per (host, time): the one received last.

    Ties on ``received_at`` go to the greatest values of ``order_cols`` in turn,
    null lowest and NaN highest - exactly the ordering of ``max`` over a struct,
    which aggregates map-side and never sorts a host's rows in one task.
    """
    order_cols = order_cols or ["idle", "user", "system", "iowait"]
    cols = samples.columns
    rest = [c for c in cols if c not in ("received_at", *order_cols)]
    best = F.max(F.struct("received_at", *order_cols, *rest)).alias("best")
    return (
        samples.filter(F.col("host").isNotNull() & F.col("time").isNotNull())
        .groupBy("host", "time").agg(best)
        .select(*[F.col(f"best.{c}").alias(c) for c in cols])
    )


def late_readings(samples: DataFrame, lateness_ms: int = DEFAULT_LATENESS_MS,
                  bucket_ms: int = 1_000, block_ms: int = 3_600_000) -> DataFrame:
    """Samples behind the event-time watermark at the moment they arrived.

    For a sample, W is the largest event time among samples received strictly
    earlier; it is late when ``time < W - lateness``.  This is a prefix maximum
    in arrival order, computed without ever ordering the table in one task:

    1. rows are combined per arrival instant (microsecond), so a burst of
       deliveries stamped alike becomes one row;
    2. arrival blocks (``block_ms``) carry the maximum of all earlier blocks -
       an ordered pass over one row per block;
    3. arrival buckets (``bucket_ms``) inside a block carry the maximum of the
       earlier buckets of that block;
    4. arrival instants inside a bucket take the maximum of earlier instants of
       the same bucket.

    Every ordered pass sees a number of rows bounded by the time span or the
    clock resolution, not by the data volume.  Rows then pick up the W of their
    arrival instant with an equi-join.
    """
    rows = (samples.filter(F.col("time").isNotNull())
            .select("host", "time", "received_at", F.unix_micros("received_at").alias("_us")))
    per_us = (rows.groupBy("_us").agg(F.max("time").alias("_umax"))
              .withColumn("_bucket", F.floor(F.col("_us") / F.lit(bucket_ms * 1000)).cast("long"))
              .withColumn("_block", F.floor(F.col("_us") / F.lit(block_ms * 1000)).cast("long")))

    per_bucket = per_us.groupBy("_block", "_bucket").agg(F.max("_umax").alias("_bmax"))
    per_block = per_bucket.groupBy("_block").agg(F.max("_bmax").alias("_kmax"))
    earlier = Window.unboundedPreceding
    block_carry = per_block.withColumn(
        "_kcarry", F.max("_kmax").over(Window.orderBy("_block").rowsBetween(earlier, -1))
    ).select("_block", "_kcarry")
    bucket_carry = per_bucket.withColumn(
        "_bcarry",
        F.max("_bmax").over(Window.partitionBy("_block").orderBy("_bucket").rowsBetween(earlier, -1)),
    ).join(block_carry, "_block") \
     .select("_bucket", F.greatest("_bcarry", "_kcarry").alias("_carry"))

    in_bucket = Window.partitionBy("_bucket").orderBy("_us").rowsBetween(earlier, -1)
    marks = (per_us.withColumn("_local", F.max("_umax").over(in_bucket))
             .join(bucket_carry, "_bucket")
             .select("_us", F.greatest("_local", "_carry").alias("_w")))
    mark = F.try_subtract(F.col("_w"), F.lit(lateness_ms))
    return (
        rows.join(marks, "_us")
        .filter(F.col("_w").isNotNull() & (F.col("time") < mark))
        .select("host", "time", "received_at",
                mark.alias("watermark_ms"), F.try_subtract(mark, F.col("time")).alias("behind_ms"))
    )


def arrival_delay_stats(samples: DataFrame, lateness_ms: int = DEFAULT_LATENESS_MS) -> DataFrame:
    """Per host: samples, mean and largest arrival delay, samples later than the lateness."""
    # try_subtract: a corrupt time far outside the epoch range gives null, not an error.
    delay = F.try_subtract(F.unix_millis("received_at"), F.col("time"))
    return (
        samples.filter(F.col("host").isNotNull() & F.col("time").isNotNull())
        .withColumn("_d", delay)
        .groupBy("host").agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("_d").alias("avg_delay_ms"),
            F.max("_d").alias("max_delay_ms"),
            F.count(F.when(F.col("_d") > lateness_ms, 1)).alias("late_rows"),
        )
    )


def host_last_seen(tables: list[tuple[DataFrame, str]]) -> DataFrame:
    """Per (topic, host): first and last event time and sample count."""
    parts = [df.select(F.lit(topic).alias("topic"), "host", "time") for df, topic in tables]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return (
        allp.filter(F.col("host").isNotNull() & F.col("time").isNotNull())
        .groupBy("topic", "host").agg(
            epoch_ms_to_timestamp(F.min("time")).alias("first_time"),
            epoch_ms_to_timestamp(F.max("time")).alias("last_time"),
            F.count(F.lit(1)).alias("samples"),
        )
    )


def silent_hosts(samples: DataFrame, as_of_ms: int, silence_ms: int) -> DataFrame:
    """Hosts whose last sample at or before ``as_of`` is older than ``silence`` (or absent)."""
    t = F.col("time")
    last = (samples.filter(F.col("host").isNotNull())
            .groupBy("host").agg(F.max(F.when(t <= as_of_ms, t)).alias("_last")))
    return (
        last.filter(F.col("_last").isNull() | (F.col("_last") < F.lit(as_of_ms - silence_ms)))
        .select("host",
                epoch_ms_to_timestamp(F.col("_last")).alias("last_time"),
                F.floor(F.try_subtract(F.lit(as_of_ms), F.col("_last")) / F.lit(60_000)).cast("long")
                .alias("silent_minutes"))
    )


def schema_version_usage(frames: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows per (topic, writer schema id), with the id's subject, version and whether it is latest.

    ``frames`` carries ``topic`` and the frame's ``schema_id`` (only rows with a
    well-formed header).  The registry export is small and broadcast once its
    size is checked.
    """
    counts = frames.groupBy("topic", "schema_id").agg(F.count(F.lit(1)).alias("rows"))
    latest = registry.groupBy("subject").agg(F.max("version").alias("_latest"))
    reg = (registry.join(latest, "subject")
           .select("schema_id", "subject", "version",
                   (F.col("version") == F.col("_latest")).alias("is_latest")))
    return counts.join(bounded_broadcast(reg), "schema_id", "left").select(
        "topic", "schema_id", "rows", "subject", "version", "is_latest"
    )


def metric_coverage(tables: list[tuple[DataFrame, str]], accuracy: int = 10_000) -> DataFrame:
    """Per topic and UTC hour: samples that arrived against those the agents' grids promise.

    Each host samples on a fixed grid; its interval is taken as the median gap
    between consecutive distinct sample times.  Gaps are computed inside
    (topic, host, hour) partitions, which hold at most one hour of one host, so
    a host with a large share of the rows is still spread over many tasks.  A
    host owes ``3_600_000 / interval`` samples in every hour from its first to its
    last sample, silent hours included.
    Columns: topic, hour, hosts (that owe samples), samples (distinct times),
    expected, coverage.  Times written in seconds, or more than an hour after
    their arrival, are no sample times and are left out.
    """
    parts = [df.select(F.lit(topic).alias("topic"), "host", "time", "received_at") for df, topic in tables]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    latest = F.unix_millis("received_at") + HOUR_MS
    times = (rows.filter(F.col("host").isNotNull() & F.col("time").between(SECONDS_TIME_BELOW, latest))
             .withColumn("hour", F.col("time") - F.pmod(F.col("time"), F.lit(HOUR_MS)))
             .select("topic", "host", "hour", "time").distinct())
    w = Window.partitionBy("topic", "host", "hour").orderBy("time")
    per_hour = times.groupBy("topic", "host", "hour").agg(F.count(F.lit(1)).alias("samples"))
    gaps = times.withColumn("_gap", F.col("time") - F.lag("time").over(w)).where("_gap is not null")
    interval = gaps.groupBy("topic", "host").agg(F.percentile_approx("_gap", 0.5, accuracy).alias("_interval"))
    owed = (per_hour.groupBy("topic", "host").agg(F.min("hour").alias("_first"), F.max("hour").alias("_last"))
            .join(interval, ["topic", "host"])
            .select("topic", "host", (F.lit(float(HOUR_MS)) / F.col("_interval")).alias("expected"),
                    F.explode(F.sequence("_first", "_last", F.lit(HOUR_MS).cast("long"))).alias("hour")))
    return (
        owed.join(per_hour, ["topic", "host", "hour"], "left").groupBy("topic", "hour").agg(
            F.count(F.lit(1)).alias("hosts"),
            F.coalesce(F.sum("samples"), F.lit(0)).alias("samples"),
            F.sum("expected").alias("expected"),
        )
        .select("topic", epoch_ms_to_timestamp("hour").alias("hour"), "hosts", "samples", "expected",
                (F.col("samples") / F.col("expected")).alias("coverage"))
    )
