"""When disks will be full, from a straight line through their usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.operators.quality import SECONDS_TIME_BELOW

MS_PER_DAY = 86_400_000
# Slopes (points a day) and distances from 100 that count as none.
FLAT = 1e-9
FULL = 1e-6


def disk_full_forecast(readings: DataFrame) -> DataFrame:
    """Per host and device, the least-squares trend of ``used_percent`` and the days until it reaches 100.

    ``readings`` has ``host``, ``device``, ``time`` (epoch ms) and ``used_percent``.
    Rows with a null or NaN among them, or a time in seconds, are passed over and
    repeated readings count once.  ``days_to_full`` is 0 for a disk that is full on
    its line and null for one that does not fill.  Series with a single time have no
    trend and no row.  The line is one partial aggregation, so a host with many
    readings is not brought together in one task.
    """
    used = F.col("used_percent").cast("double")
    points = readings.select("host", "device", "time", used.alias("used")).dropna().where(
        ~F.isnan("used") & (F.col("time") >= SECONDS_TIME_BELOW)).distinct()
    lines = points.groupBy("host", "device").agg(
        F.count("*").alias("readings"), F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.regr_slope("used", "time").alias("slope"), F.avg("time").alias("mid_time"), F.avg("used").alias("mid_used"),
    ).where("first_time < last_time")
    slope = F.col("slope") * MS_PER_DAY
    trend = lines.select(
        "host", "device", "readings", "last_time",
        F.when(F.abs(slope) <= FLAT, 0.0).otherwise(slope).alias("slope_per_day"),
        (F.col("mid_used") + F.col("slope") * (F.col("last_time") - F.col("mid_time"))).alias("used_now"))
    return trend.withColumn("days_to_full", F.when(F.col("used_now") >= 100 - FULL, 0.0).when(
        F.col("slope_per_day") > 0, (100 - F.col("used_now")) / F.col("slope_per_day")))
