"""Rules that tend to alert one after another on the same host."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.joins import bounded_broadcast
from metricwatch.functions.time import MS_PER_HOUR
from metricwatch.session import work_folder

RULE = ["topic", "metric", "up_threshold", "down_threshold"]
DEFAULT_ONE_IN = 20


def first_alerts(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, hour, rule, at``: when each rule first alerted on a host in an hour (epoch ms).

    ``rule`` is the least ``line_no`` of the rules that are equal in topic, metric and thresholds.
    """
    firsts = alerts.where(F.col("host").isNotNull()).groupBy(
        "host", F.floor(F.col("anomaly_time") / F.lit(MS_PER_HOUR)).alias("hour"), *RULE).agg(F.min("anomaly_time").alias("at")).alias("f")
    names = bounded_broadcast(rules.groupBy(*RULE).agg(F.min("line_no").cast("long").alias("rule"))).alias("n")
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"n.{c}")) for c in RULE]
    return firsts.join(names, same).select("host", "hour", "rule", "at")


def alert_sequences(firsts: DataFrame, one_in: int = DEFAULT_ONE_IN) -> DataFrame:
    """``pattern, support, cases``: rules in the order in which they first alert within a host's hour.

    A host's hour supports a pattern if its rules alerted there at ever later times, whatever came between.
    Patterns of two or more rules that at least one case in ``one_in`` supports are returned.

    They grow by one rule at a time.  A part of a pattern has at least its support, so only patterns that are
    frequent themselves are extended.  A case holds at most one alert of each rule, so it is a short row.
    """
    spark = firsts.sparkSession
    folder = work_folder(spark, "alert-sequences")
    firsts.groupBy("host", "hour").agg(F.collect_list(F.struct("at", "rule")).alias("alerts")).select("alerts").write.parquet(f"{folder}/cases")
    grown = spark.read.parquet(f"{folder}/cases")
    cases = grown.count()
    grown = grown.select("alerts", F.array().cast("array<bigint>").alias("pattern"), F.lit(None).cast("long").alias("until"))
    found, length = [], 0
    while True:
        length += 1
        later = F.filter("alerts", lambda a: F.col("until").isNull() | (a["at"] > F.col("until")))
        longer = grown.select("alerts", "pattern", F.explode(later).alias("next")).select(
            "alerts", F.array_append("pattern", F.col("next.rule")).alias("pattern"), F.col("next.at").alias("until"))
        longer.groupBy("pattern").agg(F.count("*").alias("support")).where(F.col("support") * one_in >= cases).write.parquet(
            f"{folder}/frequent-{length}")
        frequent = spark.read.parquet(f"{folder}/frequent-{length}")
        if length > 1:
            found.append(f"{folder}/frequent-{length}")
            if frequent.isEmpty():
                break
        longer.join(bounded_broadcast(frequent), "pattern", "left_semi").write.parquet(f"{folder}/grown-{length}")
        grown = spark.read.parquet(f"{folder}/grown-{length}")
    return spark.read.parquet(*found).withColumn("cases", F.lit(cases).cast("long"))
