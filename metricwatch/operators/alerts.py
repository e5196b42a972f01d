"""Reports and reshaping over published alerts.

All aggregations here use map-side partial aggregation, so a host that raises a
large share of all alerts is combined inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions.joins import bounded_broadcast
from metricwatch.functions.time import epoch_ms_to_timestamp, floor_to_hour, local_wall_clock, whole_second_ms
from metricwatch.operators.detect import ALERT_COLUMNS
from metricwatch.operators.readings import percent_complement

DEFAULT_DISPLAY_ZONE = "+03:00"
DEFAULT_EPISODE_GAP_MS = 300_000


def tiered_alerts(alerts: DataFrame) -> DataFrame:
    """One row per reading (host, anomaly_time, value) naming the highest tier reached.

    ``tiers`` counts distinct (up, down) threshold pairs; a struct keeps a null
    down threshold as a value of its own.
    """
    return alerts.groupBy("host", "anomaly_time", "value").agg(
        F.max("up_threshold").alias("top_threshold"),
        F.count_distinct(F.struct("up_threshold", "down_threshold")).alias("tiers"),
        F.count(F.lit(1)).alias("alerts"),
    )


def local_alert_time(alerts: DataFrame, zone: str = DEFAULT_DISPLAY_ZONE) -> DataFrame:
    """Add ``anomaly_local``: the alert instant as wall-clock time in ``zone``.

    The epoch columns are left untouched; zones with daylight saving use the
    offset in force at the instant.
    """
    return alerts.withColumn("anomaly_local", local_wall_clock(F.col("anomaly_time"), zone))


def alerts_to_json(alerts: DataFrame) -> DataFrame:
    """Each alert as one JSON object with all eleven keys; nulls are written as null."""
    return alerts.select(
        F.to_json(F.struct(*ALERT_COLUMNS), {"ignoreNullFields": "false"}).alias("json")
    )


def alert_counts_hourly(alerts: DataFrame) -> DataFrame:
    """Alerts per host, UTC hour and upper threshold (dashboard feed)."""
    hour = floor_to_hour(epoch_ms_to_timestamp("anomaly_time"))
    return alerts.groupBy("host", hour.alias("hour"), "up_threshold").agg(
        F.count(F.lit(1)).alias("alerts")
    )


def alerts_by_topic(alerts: DataFrame) -> DataFrame:
    """Alerts, distinct hosts and first/last alert time per topic and rule thresholds."""
    return alerts.groupBy("topic", "up_threshold", "down_threshold").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("host").alias("hosts"),
        F.min("anomaly_time").alias("first_alert"),
        F.max("anomaly_time").alias("last_alert"),
    )


def top_alerting_hosts(alerts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hosts with most alerts (ties by host, code-point order), ranked 1..n.

    Counting is a partial aggregation; only the ``n`` winners are ordered, so
    the final single-partition window sees at most ``n`` rows.
    """
    counts = (alerts.filter(F.col("host").isNotNull())
              .groupBy("host").agg(F.count(F.lit(1)).alias("alerts")))
    top = counts.orderBy(F.col("alerts").desc(), F.col("host").asc()).limit(n)
    w = Window.orderBy(F.col("alerts").desc(), F.col("host").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "host", "alerts")


def alert_episodes(alerts: DataFrame, gap_ms: int = DEFAULT_EPISODE_GAP_MS) -> DataFrame:
    """Merge each series' alerts into episodes separated by quiet gaps longer than ``gap_ms``.

    A series is (host, up_threshold, down_threshold).  Alert times are first
    combined into buckets ``gap_ms`` wide: two alerts in one bucket are never
    more than ``gap_ms`` apart, so an episode break can only fall between
    buckets.  The ordered pass then runs over bucket summaries, whose number is
    bounded by the time span, not by the number of alerts - a host that raises
    a third of all alerts does not land in a single task.
    """
    series = ["host", "up_threshold", "down_threshold"]
    buckets = (
        alerts.filter(F.col("host").isNotNull())
        .withColumn("bucket", F.floor(F.col("anomaly_time") / F.lit(gap_ms)).cast("long"))
        .groupBy(*series, "bucket")
        .agg(F.min("anomaly_time").alias("first"), F.max("anomaly_time").alias("last"),
             F.count(F.lit(1)).alias("n"), F.max("value").alias("peak"))
    )
    w = Window.partitionBy(*series).orderBy("bucket")
    prev_last = F.lag("last").over(w)
    starts = buckets.withColumn(
        "new_episode",
        F.when(prev_last.isNull() | ((F.col("first") - prev_last) > F.lit(gap_ms)), 1).otherwise(0),
    )
    numbered = starts.withColumn(
        "episode", F.sum("new_episode").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*series, "episode").agg(
        F.min("first").alias("start_time"),
        F.max("last").alias("end_time"),
        F.sum("n").alias("alerts"),
        F.max("peak").alias("peak"),
    ).select(*series, "start_time", "end_time", "alerts", "peak")


def alert_recovery(episodes: DataFrame, samples: DataFrame, value_col: str = "idle",
                   bucket_ms: int = DEFAULT_EPISODE_GAP_MS) -> DataFrame:
    """For each episode, the first later sample of its host below the upper threshold.

    Columns: host, up_threshold, down_threshold, start_time, end_time and
    ``recovery_time`` (epoch ms; null while the incident is open).  Samples meet
    episodes only in the time bucket an episode ends in.  For recoveries in later
    buckets, samples are first reduced to the earliest calm time per host,
    threshold and bucket, so the ordered pass grows with the time span of a host and
    not with its samples.
    """
    episode = ["host", "up_threshold", "down_threshold", "start_time", "end_time"]
    bucket = F.floor(F.col("time") / F.lit(bucket_ms)).cast("long")
    calm = (samples.where(F.col("host").isNotNull() & F.col("time").isNotNull() & ~F.isnan(value_col))
            .select("host", "time", percent_complement(F.col(value_col)).alias("used"), bucket.alias("bucket")))
    ended = episodes.select(*episode, F.floor(F.col("end_time") / F.lit(bucket_ms)).cast("long").alias("bucket"))

    closes = (F.col("used") < F.col("up_threshold")) & (whole_second_ms(F.col("time")) > F.col("end_time"))
    soon = (ended.join(calm, ["host", "bucket"], "left").groupBy(*episode, "bucket")
            .agg(F.min(F.when(closes, F.col("time"))).alias("soon")))

    thresholds = bounded_broadcast(episodes.select("host", "up_threshold").distinct())
    firsts = (calm.join(thresholds, "host").where(F.col("used") < F.col("up_threshold"))
              .groupBy("host", "up_threshold", "bucket").agg(F.min("time").alias("calm_time")))
    # From the last bucket back, the least calm time of the buckets after each row's own.
    later = (Window.partitionBy("host", "up_threshold").orderBy(F.desc("bucket"))
             .rangeBetween(Window.unboundedPreceding, -1))
    return (
        soon.unionByName(firsts, allowMissingColumns=True)
        .withColumn("later", F.min("calm_time").over(later))
        .where(F.col("end_time").isNotNull())
        .select(*episode, F.coalesce("soon", "later").alias("recovery_time"))
    )


def alert_delay_stats(alerting: DataFrame, lateness_ms: int = 20_000,
                      accuracy: int = 10_000) -> DataFrame:
    """Per topic: how long after the event the bus recorded the readings that alert.

    ``alerting`` holds valid alert rows that still carry the reading's event
    ``time`` and the bus record ``timestamp``.  For topics stamped at append
    time this is the delivery delay an alert inherits; for topics stamped at
    creation it is zero.  Columns: topic, alerts, avg_delay_ms, p50_delay_ms,
    p95_delay_ms, max_delay_ms and late_alerts (delay above ``lateness_ms``).
    """
    delay = F.unix_millis("timestamp") - F.unix_millis("time")
    q = F.percentile_approx("_d", [0.5, 0.95], accuracy)
    return (
        alerting.withColumn("_d", delay)
        .groupBy("topic").agg(
            F.count(F.lit(1)).alias("alerts"),
            F.avg("_d").alias("avg_delay_ms"),
            q.alias("_q"),
            F.max("_d").alias("max_delay_ms"),
            F.count(F.when(F.col("_d") > lateness_ms, 1)).alias("late_alerts"),
        )
        .select("topic", "alerts", "avg_delay_ms", F.col("_q")[0].alias("p50_delay_ms"),
                F.col("_q")[1].alias("p95_delay_ms"), "max_delay_ms", "late_alerts")
    )


def rule_flapping(episodes: DataFrame) -> DataFrame:
    """Per host and rule: how often alerting starts and stops, from the alert episodes.

    A rule whose threshold sits inside the normal noise of a host produces many
    short episodes.  Columns: host, up_threshold, down_threshold, episodes,
    alerts, short_episodes (a single alert), mean_episode_ms (end minus start,
    averaged) and first_start / last_end (epoch ms).
    """
    length = F.col("end_time") - F.col("start_time")
    return episodes.groupBy("host", "up_threshold", "down_threshold").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("alerts").alias("alerts"),
        F.count(F.when(F.col("alerts") == 1, 1)).alias("short_episodes"),
        F.avg(length).alias("mean_episode_ms"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )


def alert_suppression(alerts: DataFrame, quiet_ms: int = DEFAULT_EPISODE_GAP_MS) -> DataFrame:
    """The first alert of every burst, with how many repeats it stands for.

    A series is (topic, host, up_threshold, down_threshold); a null host is a
    series of its own.  Alerts of a series that follow the previous one within
    ``quiet_ms`` are suppressed.  Each kept row carries the eleven alert
    columns of the first alert (the greatest value among alerts at that same
    instant, NaN above every number), ``suppressed`` (the alerts it stands for minus one) and
    ``last_time`` (epoch ms of the last alert it covers).  Like
    ``alert_episodes``, the ordered pass runs over ``quiet_ms``-wide buckets.
    """
    series = ["topic", "host", "up_threshold", "down_threshold"]
    # Earliest alert first; at one instant the greatest value, NaN counting above all.
    first = F.min(F.struct(F.col("anomaly_time").alias("_t"),
                           F.when(F.isnan("value"), 0).otherwise(1).alias("_nan_last"),
                           (-F.col("value")).alias("_neg"),
                           *[F.col(c) for c in ALERT_COLUMNS]))
    buckets = (
        alerts.withColumn("bucket", F.floor(F.col("anomaly_time") / F.lit(quiet_ms)).cast("long"))
        .groupBy(*series, "bucket")
        .agg(F.min("anomaly_time").alias("first"), F.max("anomaly_time").alias("last"),
             F.count(F.lit(1)).alias("n"), first.alias("head"))
    )
    w = Window.partitionBy(*series).orderBy("bucket")
    prev_last = F.lag("last").over(w)
    numbered = buckets.withColumn(
        "new", F.when(prev_last.isNull() | ((F.col("first") - prev_last) > F.lit(quiet_ms)), 1).otherwise(0)
    ).withColumn("burst", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    bursts = numbered.groupBy(*series, "burst").agg(
        F.min("head").alias("head"), F.sum("n").alias("n"), F.max("last").alias("last_time"))
    return bursts.select(*[F.col(f"head.{c}").alias(c) for c in ALERT_COLUMNS],
                         (F.col("n") - 1).alias("suppressed"), "last_time")
