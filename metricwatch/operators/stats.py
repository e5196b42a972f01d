"""Statistics per series: event-time windows, baselines, sigma detection, quantiles.

A series is (topic, metric, host).  Baselines are computed by one grouped
aggregation and joined back to readings.  Give detection a baseline that was
written and read again: its rows are counted before the join, and a baseline of
bounded size is broadcast, so that readings are not shuffled.  A larger one is
joined by a shuffle, where adaptive execution splits the rows of a hot host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.joins import bounded_broadcast
from metricwatch.functions.time import epoch_ms_to_timestamp, floor_to_hour
from metricwatch.operators.readings import percent_complement

SERIES = ["topic", "metric", "host"]
DEFAULT_SIGMA = 3.0
DEFAULT_WINDOW = "5 minutes"
# Relative standard deviation asked of the distinct-count sketch (well inside 10%).
DEFAULT_RSD = 0.02
# Accuracy of the quantile sketch: rank error at most n / accuracy.
DEFAULT_QUANTILE_ACCURACY = 10_000


def window_stats(samples: DataFrame, value_col: str = "idle", *, time_col: str = "time",
                 length: str = DEFAULT_WINDOW, watermark: str | None = None) -> DataFrame:
    """Per host and tumbling event-time window: n, sum, avg, stddev, min, max and last value.

    Windows are aligned to the epoch.  ``last`` is the value of the row with the
    greatest time (ties: greatest received_at, then greatest value).  NaN ranks
    above every number, counts in ``n`` and turns sum, avg and stddev into NaN.
    Works on a stream when ``watermark`` is given (append mode emits closed
    windows once).
    """
    v = F.col(value_col).cast("double")
    ts = epoch_ms_to_timestamp(F.col(time_col))
    rows = (samples.filter(F.col(time_col).isNotNull() & v.isNotNull())
            .select(ts.alias("_ts"), "host", v.alias("_v"), F.col(time_col).alias("_t"),
                    F.col("received_at")))
    if watermark:
        rows = rows.withWatermark("_ts", watermark)
    return (
        rows.groupBy(F.window("_ts", length).alias("w"), "host").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("_v").alias("sum"),
            F.avg("_v").alias("avg"),
            F.stddev_samp("_v").alias("stddev"),
            F.min("_v").alias("min"),
            F.max("_v").alias("max"),
            F.max(F.struct("_t", "received_at", "_v")).alias("_last"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "host", "n", "sum", "avg", "stddev", "min", "max",
                F.col("_last._v").alias("last"))
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings usable for statistics: time set, value neither null nor NaN."""
    return readings.filter(F.col("time").isNotNull() & F.col("value").isNotNull()
                           & ~F.isnan("value"))


def series_baseline(readings: DataFrame) -> DataFrame:
    """Historical count, mean and sample standard deviation per (topic, metric, host)."""
    return clean_readings(readings).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )


def _usable_baseline(baseline: DataFrame) -> DataFrame:
    return baseline.filter(F.col("stddev").isNotNull() & (F.col("stddev") != 0)) \
                   .select(*SERIES, "mean", "stddev")


def sigma_detect(readings: DataFrame, baseline: DataFrame, k: float = DEFAULT_SIGMA) -> DataFrame:
    """Readings more than ``k`` deviations from their series mean.

    Values are idle/free style percentages, so a reading far *below* the mean
    is unusually high usage ('up') and one far above is 'down'.
    """
    r = clean_readings(readings).filter(F.col("host").isNotNull())
    j = r.join(bounded_broadcast(_usable_baseline(baseline)), SERIES, "inner")
    lo = F.col("mean") - F.lit(float(k)) * F.col("stddev")
    hi = F.col("mean") + F.lit(float(k)) * F.col("stddev")
    label = F.when(F.col("value") < lo, "up").when(F.col("value") > hi, "down")
    return (
        j.withColumn("anomaly", label).filter(F.col("anomaly").isNotNull())
        .select("time", "host", "topic", "metric", "value", "mean", "stddev",
                ((F.col("value") - F.col("mean")) / F.col("stddev")).alias("z"), "anomaly")
    )


def host_sigma_detect(readings: DataFrame, baseline: DataFrame, host_rules: DataFrame) -> DataFrame:
    """Sigma detection with each rule's per-host sigma, for the hosts a rule names."""
    hr = host_rules.filter(F.col("host").isNotNull() & F.col("sigma").isNotNull()) \
                   .select("line_no", "topic", "metric", "host", "sigma")
    r = clean_readings(readings).filter(F.col("host").isNotNull())
    j = r.join(bounded_broadcast(hr), SERIES, "inner").join(
        bounded_broadcast(_usable_baseline(baseline)), SERIES, "inner")
    lo = F.col("mean") - F.col("sigma") * F.col("stddev")
    hi = F.col("mean") + F.col("sigma") * F.col("stddev")
    label = F.when(F.col("value") < lo, "up").when(F.col("value") > hi, "down")
    return (
        j.withColumn("anomaly", label).filter(F.col("anomaly").isNotNull())
        .select("line_no", "time", "host", "topic", "metric", "value", "mean", "stddev",
                "sigma", "anomaly")
    )


def approx_distinct_hosts(tables: list[tuple[DataFrame, str]], rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct reporting hosts per topic and UTC hour (HyperLogLog++)."""
    parts = [df.select(F.lit(t).alias("topic"), "host", "time") for df, t in tables]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return (
        allp.filter(F.col("time").isNotNull() & F.col("host").isNotNull())
        .groupBy("topic", floor_to_hour(epoch_ms_to_timestamp("time")).alias("hour"))
        .agg(F.approx_count_distinct("host", rsd).alias("hosts"))
    )


def approx_used_quantiles(samples: DataFrame, value_col: str = "idle",
                          accuracy: int = DEFAULT_QUANTILE_ACCURACY) -> DataFrame:
    """Per host: exact count and approximate p50, p95, p99 of used = 100 - value."""
    v = F.col(value_col)
    used = percent_complement(v)
    q = F.percentile_approx(used, [0.5, 0.95, 0.99], accuracy)
    return (
        samples.filter(F.col("host").isNotNull() & v.isNotNull() & ~F.isnan(v))
        .groupBy("host").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("host", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                F.col("_q")[2].alias("p99"))
    )


def suggested_thresholds(readings: DataFrame, accuracy: int = DEFAULT_QUANTILE_ACCURACY) -> DataFrame:
    """Per (topic, metric): the 0.99 and 0.01 quantiles of used values as upper/lower thresholds."""
    used = percent_complement(F.col("value"))
    q = F.percentile_approx(used, [0.99, 0.01], accuracy)
    return (
        clean_readings(readings).groupBy("topic", "metric")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("topic", "metric", "n", F.col("_q")[0].alias("suggested_up"),
                F.col("_q")[1].alias("suggested_down"))
    )
