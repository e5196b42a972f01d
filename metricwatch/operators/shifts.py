"""Finding when a host's load moved to a new level and stayed there."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.time import epoch_ms_to_timestamp, floor_to_hour
from metricwatch.functions.workers import ensure_on_workers

#: Squared percentage points that another level must save to be worth it.
DEFAULT_PENALTY = 500.0
# The start of 2000 in epoch ms: earlier times come from a broken clock.
LEAST_TIME_MS = 946_684_800_000


def best_levels(values: np.ndarray, penalty: float) -> list[int]:
    """Starts of the consecutive segments with the least squared distance to their means plus ``penalty`` each.

    The best cutting up to each place extends the best one up to an earlier place.  An earlier place
    that is already worse by more than the penalty can never be the best again and is left out.
    """
    values = values - values.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    best, origin = np.zeros(len(values) + 1), np.zeros(len(values) + 1, np.int64)
    starts = np.zeros(1, np.int64)
    for end in range(1, len(values) + 1):
        cost = best[starts] + squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        k = int(cost.argmin())
        best[end], origin[end] = cost[k] + penalty, starts[k]
        starts = np.append(starts[cost <= best[end]], end)
    cuts = [int(origin[-1])]
    while cuts[-1]:
        cuts.append(int(origin[cuts[-1]]))
    return cuts[::-1]


def level_shifts(samples: DataFrame, value: str = "idle", penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """``host, shift_time, before, after``: every move of a host's hourly mean to a new level.

    Samples without host, time or value and those before 2000 are passed over; hours without
    samples are skipped.  Only hourly means reach the search, one row for each hour of a host.
    """
    ensure_on_workers(samples.sparkSession)
    reading = F.col(value).cast("double")
    hourly = samples.where(F.col("host").isNotNull() & (F.col("time") >= LEAST_TIME_MS) & reading.isNotNull() & ~F.isnan(reading)).groupBy(
        "host", floor_to_hour(epoch_ms_to_timestamp("time")).alias("hour")).agg(F.avg(reading).alias("mean"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour", ignore_index=True)
        means = rows["mean"].to_numpy()
        cuts = best_levels(means, penalty)
        levels = [part.mean() for part in np.split(means, cuts[1:])]
        return pd.DataFrame({"host": rows["host"].iloc[0], "shift_time": rows["hour"].iloc[cuts[1:]],
                             "before": levels[:-1], "after": levels[1:]})

    return hourly.groupBy("host").applyInPandas(search, "host string, shift_time timestamp, before double, after double")
