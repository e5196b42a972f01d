"""Unusual combinations of CPU and memory load, measured against each host's own habit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.joins import bounded_broadcast

DEFAULT_DISTANCE = 3.0
# Above this squared correlation the two metrics are one, and no combination is unusual.
ONE_LINE = 0.999999


def joint_model(pairs: DataFrame) -> DataFrame:
    """Per host, mean and deviation of ``cpu_idle`` and ``mem_free`` and their correlation ``r``.

    Hosts with a single pair, a constant metric or metrics on one line have no model.
    """
    return pairs.groupBy("cpu_host").agg(
        F.avg("cpu_idle").alias("cpu_mean"), F.stddev_samp("cpu_idle").alias("cpu_deviation"),
        F.avg("mem_free").alias("mem_mean"), F.stddev_samp("mem_free").alias("mem_deviation"),
        F.covar_samp("cpu_idle", "mem_free").alias("together"),
    ).where((F.col("cpu_deviation") > 0) & (F.col("mem_deviation") > 0)).withColumn(
        "r", F.try_divide("together", F.col("cpu_deviation") * F.col("mem_deviation"))).drop("together").where(
        F.col("r") * F.col("r") <= ONE_LINE)


def joint_anomalies(pairs: DataFrame, model: DataFrame, k: float = DEFAULT_DISTANCE) -> DataFrame:
    """Pairs whose Mahalanobis distance from their host's usual combination is over ``k``."""
    a = (F.col("cpu_idle") - F.col("cpu_mean")) / F.col("cpu_deviation")
    b = (F.col("mem_free") - F.col("mem_mean")) / F.col("mem_deviation")
    r = F.col("r")
    distance = F.sqrt((a * a - 2 * r * a * b + b * b) / (1 - r * r))
    return pairs.join(bounded_broadcast(model), "cpu_host").withColumn("distance", distance).where(
        F.col("distance") > k).select("cpu_time", "cpu_host", "cpu_idle", "mem_free", "r", "distance")
