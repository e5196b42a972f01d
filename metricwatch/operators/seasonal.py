"""The usual range of every series for each hour of the week, kept as quantile sketches.

Readings arrive in lots.  A lot is reduced to one sketch for each series and hour of the
week, stored under the lot's name; the baseline merges the sketches of all lots.  So a new
lot never reads the readings of earlier ones, and adding a lot again replaces its own sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEASON = ["topic", "metric", "host", "hour_of_week"]
#: Size of a sketch: ranks are off by about 0.3 % of the readings.
SKETCH = 1024
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Monday 1970-01-05 00:00 UTC in hours, the length of a week, and the start of 2000 in seconds.
MONDAY, WEEK, LEAST_TIME_S = 96, 168, 946_684_800


def add_lot(readings: DataFrame, store: str, lot: str) -> None:
    """Store the sketches of one lot of long readings (``time`` timestamp, host, value, metric, topic).

    Readings before 2000 (a broken clock) and those without time or value are passed over.
    """
    seconds = F.unix_seconds("time")
    hour = F.pmod(F.floor(seconds / 3600) - MONDAY, F.lit(WEEK)).cast("int")
    readings.where((seconds >= LEAST_TIME_S) & F.col("value").isNotNull() & ~F.isnan("value")).groupBy(
        "topic", "metric", "host", hour.alias("hour_of_week")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH)).alias("sketch"),
    ).write.mode("overwrite").parquet(f"{store}/lot={lot}")


def seasonal_baseline(spark: SparkSession, store: str) -> DataFrame:
    """``topic, metric, host, hour_of_week, n`` and the quantiles of all stored lots."""
    merged = spark.read.parquet(store).groupBy(*SEASON).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH)).alias("sketch"))
    return merged.select(*SEASON, "n", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()))
