"""Join helpers that broadcast a side only after proving its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be shipped to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast when it holds at most ``max_rows`` rows.

    The count is one cheap job over a lookup table (rules, schemas, baselines).
    Beyond the bound the side is returned unhinted: Spark then plans a shuffle
    join, and adaptive execution splits skewed partitions of the large side.
    A streaming side cannot be counted and is returned as is.
    """
    if small.isStreaming:
        return small
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def pin_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Materialise a lookup table on the driver as a local relation if it has at most ``max_rows`` rows.

    Long-running streams use this for rules and baselines: the table is read
    once at start-up (restart the query to pick up changes), and each
    micro-batch joins against the pinned copy without rescanning or recounting.
    A larger table is returned as it is and joined by a shuffle.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return df.sparkSession.createDataFrame(rows, df.schema)
