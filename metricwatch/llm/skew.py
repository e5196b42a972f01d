"""Joining rows with what is known of their groups when one group may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import DEFAULT_BROADCAST_ROWS

#: A group with more than this part of all rows is large; there are fewer such groups than its inverse.
LARGE = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int,
                most: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """All ``rows`` with the columns of their group, null without one.

    ``groups`` has one row for each ``key`` and the group's number of rows in ``size``;
    it is read more than once.  Up to ``most`` groups are broadcast.  Of more, only the
    large ones are, and their rows are dealt evenly over the tasks of the join.
    """
    if groups.limit(most + 1).count() <= most:
        return rows.join(F.broadcast(groups), key, "left")
    rest = [c for c in groups.columns if c != key]
    large = groups.where(F.col(size) > total * LARGE).select(key, F.struct(*rest).alias("_large"))
    small = groups.where(F.col(size) <= total * LARGE).select(key, F.struct(*rest).alias("_small"), F.lit(0).alias("_deal"))
    known = rows.join(F.broadcast(large), key, "left").withColumn(
        "_deal", F.when(F.col("_large").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20))).cast("int"))
    both = known.join(small, [key, "_deal"], "left").withColumn("_group", F.coalesce("_large", "_small"))
    return both.select(*(both[c] for c in rows.columns), *(both["_group"][c].alias(c) for c in rest))
