"""Aligning two metric series of a host: at exactly the same event time, or with the last value known then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions.time import epoch_ms_to_timestamp

DEFAULT_TOLERANCE_MS = 60_000


def align_metrics(left: DataFrame, right: DataFrame, left_prefix: str, left_field: str,
                  right_prefix: str, right_field: str) -> DataFrame:
    """Inner join of two prefixed series (see ``normalize_prefixed``) on host and time.

    The time stays in the join key, so on streams Spark can evict join state
    behind the watermark.  Each side is referred to through its own alias, never
    by splicing names into SQL, so prefixes with ``.`` or ``-`` and two metrics of
    one topic are safe.  Null keys never match; repeated keys multiply.
    Output: ``<l>_time, <l>_host, <l>_<lf>, <r>_<rf>``.
    """
    lt, lh, lv = f"{left_prefix}_time", f"{left_prefix}_host", f"{left_prefix}_{left_field}"
    rt, rh, rv = f"{right_prefix}_time", f"{right_prefix}_host", f"{right_prefix}_{right_field}"
    a = left.select(F.col(f"`{lt}`").alias("_lt"), F.col(f"`{lh}`").alias("_lh"),
                    F.col(f"`{lv}`").alias("_lv")).alias("a")
    b = right.select(F.col(f"`{rt}`").alias("_rt"), F.col(f"`{rh}`").alias("_rh"),
                     F.col(f"`{rv}`").alias("_rv")).alias("b")
    cond = (F.col("a._lh") == F.col("b._rh")) & (F.col("a._lt") == F.col("b._rt"))
    return a.join(b, cond, "inner").select(
        F.col("a._lt").alias(lt), F.col("a._lh").alias(lh), F.col("a._lv").alias(lv),
        F.col("b._rv").alias(rv),
    )


def asof_align(left: DataFrame, right: DataFrame, left_value: str, right_value: str,
               tolerance_ms: int = DEFAULT_TOLERANCE_MS) -> DataFrame:
    """Every ``left`` sample with its host's last ``right`` value at most ``tolerance_ms`` old.

    Both sides have ``time`` (epoch ms) and ``host``, the right one also ``received_at``.  Left
    rows without host or time drop out, as do right rows without host, time or value; repeated
    left rows stay.  Of right rows at one time the one received last counts, then the one with
    the greatest value.  Returns ``time, host``, the left value, ``found_time`` and ``found``,
    both null if there is no such value.

    Samples meet in stretches of time as long as the tolerance, each of which also gets the last
    right row of the one before.  So no task has to order the whole series of a busy host.
    """
    stretch = F.floor(F.col("time") / F.lit(tolerance_ms)).alias("stretch")
    asked = left.where("host is not null and time is not null").select(
        "host", "time", stretch, F.lit(1).alias("kind"), F.col(left_value).alias("value"))
    value = F.col(right_value).cast("double")
    known = (right.where(F.col("host").isNotNull() & F.col("time").isNotNull() & value.isNotNull() & ~F.isnan(value))
             .groupBy("host", "time", stretch).agg(F.max(F.struct("received_at", value.alias("value"))).alias("last"))
             .select("host", "stretch", F.struct("time", "last.value").alias("known")))
    carried = known.groupBy("host", (F.col("stretch") + 1).alias("stretch")).agg(F.max("known").alias("known"))
    rows = asked.unionByName(
        known.unionByName(carried).select("host", "known.time", "stretch", F.lit(0).alias("kind"), "known"),
        allowMissingColumns=True)
    before = (Window.partitionBy("host", "stretch").orderBy("time", "kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = F.when(F.col("time") - F.col("found.time") <= tolerance_ms, F.col("found"))
    return (rows.withColumn("found", F.last("known", ignorenulls=True).over(before)).where("kind = 1")
            .withColumn("found", near)
            .select("time", "host", F.col("value").alias(left_value), F.col("found.time").alias("found_time"),
                    F.col("found.value").alias("found")))


def asof_pairs(cpu: DataFrame, mem: DataFrame, tolerance_ms: int = DEFAULT_TOLERANCE_MS) -> DataFrame:
    """CPU samples with the host's last known free memory, in the layout of the exact alignment plus ``mem_time``."""
    return asof_align(cpu, mem, "idle", "free", tolerance_ms).select(
        epoch_ms_to_timestamp("time").alias("cpu_time"), F.col("host").alias("cpu_host"), F.col("idle").alias("cpu_idle"),
        epoch_ms_to_timestamp("found_time").alias("mem_time"), F.col("found").alias("mem_free"))
