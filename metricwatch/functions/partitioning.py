"""Partitioning helpers for work that runs in Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch input over at least ``min_partitions`` tasks (default: all cores).

    Arrow-batched Python work is CPU bound per task.  A large input already
    arrives in many file splits and is returned unchanged, with no shuffle; only
    an input whose scan yields fewer splits than cores (a single small file, a
    single row group) is redistributed round-robin.  Streams are left alone.
    """
    if df.isStreaming:
        return df
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's splits.
        return df
    return df.repartition(want) if have < want else df
