"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.session import checkpoint_root

#: Links that one task handles in a round.
LINKS = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a long, b long)``; a component is named by its least node.

    Alternates two steps until nothing changes: every node's larger neighbours are
    tied to its least neighbour, then its smaller ones are.  Links only ever move to
    smaller nodes, and their number does not grow.  Each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)

    def tie(edges: DataFrame) -> DataFrame:
        """``edges`` (u, v) with the least v of u."""
        return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")).coalesce(tasks), "u").coalesce(tasks)

    state = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    tasks = state.count() // LINKS + 1  # a small graph isn't dealt out over all partitions again and again
    state, seen = state.coalesce(tasks), None
    while True:
        both = state.union(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = tie(both).where("v > u").select(F.col("v").alias("u"), F.least("least", "u").alias("v")).distinct().coalesce(tasks)
        small = tie(large)
        state = (small.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .union(small.select("u", F.col("least").alias("v"))).distinct().coalesce(tasks).checkpoint())
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
