"""Reshaping wide sample tables into time series readings.

The common shape is the *long reading*: ``time timestamp, host string,
value double, metric string, topic string`` - one row per sample and metric.
All reshaping is projection only (no shuffle), so it streams and prunes columns
down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.time import epoch_ms_to_timestamp

DEFAULT_WATERMARK = "20 seconds"

# Metric columns of the two agent sample archives and the topic each belongs to.
CPU_TOPIC = "host.cpu"
CPU_METRICS = ["idle", "user", "system", "iowait"]
MEM_TOPIC = "host-mem"
MEM_METRICS = ["free", "used_bytes", "cached_bytes", "swap_free"]


def _event_time(df: DataFrame, time_col: str) -> Column:
    return epoch_ms_to_timestamp(F.col(time_col), df.schema[time_col].dataType)


def normalize_long(df: DataFrame, topic: str, metric: str, *, time_col: str = "time",
                   host_col: str = "host", watermark: str | None = DEFAULT_WATERMARK) -> DataFrame:
    """One metric of a wide table as long readings tagged with metric and topic.

    ``time`` becomes a timestamp from epoch milliseconds (a timestamp column is
    kept as is).  The watermark is declared for streaming use; a batch run is
    unaffected.
    """
    out = df.select(
        _event_time(df, time_col).alias("time"),
        F.col(host_col).alias("host"),
        F.col(metric).cast("double").alias("value"),
        F.lit(metric).alias("metric"),
        F.lit(topic).alias("topic"),
    )
    return out.withWatermark("time", watermark) if watermark else out


def normalize_prefixed(df: DataFrame, prefix: str, field: str, *, time_col: str = "time",
                       host_col: str = "host", watermark: str | None = DEFAULT_WATERMARK) -> DataFrame:
    """One metric with columns ``<prefix>_time, <prefix>_host, <prefix>_<field>``.

    Any prefix works, including ones with ``.`` or ``-``: names are never
    spliced into SQL text.
    """
    t = f"{prefix}_time"
    out = df.select(
        _event_time(df, time_col).alias(t),
        F.col(host_col).alias(f"{prefix}_host"),
        F.col(field).cast("double").alias(f"{prefix}_{field}"),
    )
    return out.withWatermark(t, watermark) if watermark else out


def unpivot_metrics(df: DataFrame, topic: str, metrics: Sequence[str], *, time_col: str = "time",
                    host_col: str = "host") -> DataFrame:
    """All listed metric columns of one wide table as long readings, in one scan."""
    wide = df.select(
        _event_time(df, time_col).alias("time"),
        F.col(host_col).alias("host"),
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    return (
        wide.unpivot(["time", "host"], list(metrics), "metric", "value")
        .select("time", "host", "value", "metric", F.lit(topic).alias("topic"))
    )


def union_metrics(tables: Iterable[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Every metric of every sampled topic in one long readings table.

    ``tables`` holds ``(wide table, topic, metric columns)``; each input row
    gives one row per metric column, repeats included.
    """
    parts = [unpivot_metrics(df, topic, metrics) for df, topic, metrics in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def percent_complement(value: Column) -> Column:
    """100 minus a percentage (idle -> used), unclamped; null and NaN pass through."""
    return F.lit(100.0) - value.cast("double")
