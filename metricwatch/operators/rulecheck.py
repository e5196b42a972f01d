"""Dry runs of the rule file against history."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.joins import bounded_broadcast
from metricwatch.operators.detect import DOWN, UP, label_two_sided
from metricwatch.operators.readings import percent_complement


def rule_alert_counts(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Upper and lower alerts each valid rule line alone would raise over ``readings``.

    Readings meet the broadcast rules where they are read, and only counts per
    rule are shuffled.  Rules that match nothing report zeros.
    """
    r = rules.select("line_no", "topic", "metric", "up_threshold", "down_threshold")
    v = percent_complement(F.col("value"))
    ok = ~F.isnan("up_threshold") & ~F.isnan("down_threshold")
    label = label_two_sided(v, F.col("up_threshold"), F.col("down_threshold"))
    matched = (
        readings.filter(F.col("time").isNotNull()).join(bounded_broadcast(r), ["topic", "metric"])
        .withColumn("_label", F.when(ok, label))
        .groupBy("line_no").agg(
            F.count_if(F.col("_label") == UP).alias("up_alerts"),
            F.count_if(F.col("_label") == DOWN).alias("down_alerts"),
        )
    )
    return (
        r.join(matched, "line_no", "left")
        .select("line_no", "topic", "metric", "up_threshold", "down_threshold",
                F.coalesce("up_alerts", F.lit(0)).cast("long").alias("up_alerts"),
                F.coalesce("down_alerts", F.lit(0)).cast("long").alias("down_alerts"))
    )


def host_rule_fit(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Each host's alert rate under a rule against the median rate of the rule's hosts.

    One row per rule line and host with readings: their number, the upper alerts
    among them, ``alert_rate``, the median ``fleet_rate`` and ``excess`` over it.
    Host names that differ only in the case of A-Z are one host.
    """
    r = rules.select("line_no", "topic", "metric", "up_threshold", "down_threshold")
    host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    alert = ((percent_complement(F.col("value")) >= F.col("up_threshold"))
             & ~F.isnan("up_threshold") & ~F.isnan("down_threshold"))
    rates = (
        readings.dropna(subset=["time", "host"]).where(F.col("value").isNotNull()).withColumn("host", host)
        .join(bounded_broadcast(r), ["topic", "metric"])
        .groupBy("line_no", "topic", "metric", "up_threshold", "host")
        .agg(F.count("*").alias("readings"), F.count_if(alert).alias("alerts"))
        .withColumn("alert_rate", F.col("alerts") / F.col("readings"))
    )
    fleet = rates.groupBy("line_no").agg(F.median("alert_rate").alias("fleet_rate"))
    return rates.join(fleet, "line_no").select(
        "line_no", "topic", "metric", "up_threshold", "host", "readings", "alerts", "alert_rate", "fleet_rate",
        (F.col("alert_rate") - F.col("fleet_rate")).alias("excess"))
