"""Series reduced for people to look at: alerts at every threshold, and points for a line chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions.joins import bounded_broadcast
from metricwatch.functions.time import epoch_ms_to_timestamp
from metricwatch.operators.readings import percent_complement

#: One alert in so many readings is acceptable.
DEFAULT_BUDGET = 20
DEFAULT_BUCKETS = 300


def alert_budget_curve(readings: DataFrame, subscriptions: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Alerts and alerting hosts of each subscribed series at every upper threshold from 0 to 100.

    ``readings`` are long readings, ``subscriptions`` pairs of topic and metric.  ``chosen`` marks the
    lowest threshold with at most one alert in ``budget`` readings.  Readings without time or value
    do not count; NaN is above every threshold.

    The readings are counted once, by the highest threshold they reach; what a lower threshold
    catches is the sum over all higher ones.  A host alerts up to the highest threshold that any of
    its readings reaches.
    """
    used = percent_complement(F.col("value"))
    reached = F.when(F.isnan(used) | (used >= 100), 100).when(used < 0, -1).otherwise(F.floor(used)).cast("int")
    level = F.when(F.col("time").isNotNull() & F.col("value").isNotNull(), reached).alias("level")
    counts = readings.join(bounded_broadcast(subscriptions), ["topic", "metric"], "left_semi").groupBy(
        "topic", "metric", "host", level).agg(F.count("*").alias("n"))
    # One row for each host, with a list of the levels it reached: never more than 102.
    hosts = counts.groupBy("topic", "metric", "host").agg(
        F.collect_list(F.struct("level", "n", F.lit(0).alias("hosts"))).alias("found"), F.max("level").alias("top"))
    top = F.array(F.struct(F.col("top").alias("level"), F.lit(0).cast("long").alias("n"), F.col("host").isNotNull().cast("int").alias("hosts")))
    grid = F.transform(F.sequence(F.lit(-1), F.lit(100)), lambda t: F.struct(t.alias("level"), F.lit(0).cast("long").alias("n"), F.lit(0).alias("hosts")))
    found = hosts.select("topic", "metric", F.explode(F.concat("found", top)).alias("at")).unionByName(
        hosts.select("topic", "metric").distinct().select("topic", "metric", F.explode(grid).alias("at")))
    levels = found.where("at.level is not null").groupBy("topic", "metric", F.col("at.level").alias("level")).agg(
        F.sum("at.n").alias("n"), F.sum("at.hosts").alias("hosts"))
    series = Window.partitionBy("topic", "metric")
    above = series.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = levels.select("topic", "metric", "level", F.sum("n").over(series).alias("readings"),
                          F.sum("n").over(above).alias("alerts"), F.sum("hosts").over(above).alias("hosts")).where("level >= 0")
    fits = F.when(F.col("alerts") * budget <= F.col("readings"), F.col("level"))
    return curve.select("topic", "metric", F.col("level").cast("double").alias("up_threshold"), "readings", "alerts", "hosts",
                        F.coalesce(F.col("level") == F.min(fits).over(series), F.lit(False)).alias("chosen"))


def chart_points(samples: DataFrame, start_ms: int, end_ms: int, buckets: int = DEFAULT_BUCKETS, value: str = "idle") -> DataFrame:
    """The first, last, lowest and highest sample of every host and bucket of time: ``host, bucket, time`` and the value.

    The time from ``start_ms`` to before ``end_ms`` is cut into equal buckets.  Of equal values the
    earliest sample counts.  Samples without host, time or value are passed over, and repeats give one point.
    """
    reading, time = F.col(value), F.col("time")
    bucket = F.floor((time - start_ms) * buckets / (end_ms - start_ms)).cast("int").alias("bucket")
    point = F.struct("time", reading.alias("value"))
    ends = samples.where(F.col("host").isNotNull() & (time >= start_ms) & (time < end_ms) & reading.isNotNull() & ~F.isnan(reading)).groupBy(
        "host", bucket).agg(F.min(point).alias("first"), F.max(point).alias("last"),
                            F.min(F.struct(reading, "time", point.alias("point"))).alias("low"),
                            F.min(F.struct(-reading, "time", point.alias("point"))).alias("high"))
    kept = F.array_distinct(F.array("first", "last", "low.point", "high.point"))
    return ends.select("host", "bucket", F.explode(kept).alias("kept")).select(
        "host", "bucket", epoch_ms_to_timestamp("kept.time").alias("time"), F.col("kept.value").alias(value))
