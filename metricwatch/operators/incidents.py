"""Grouping alert episodes of neighbouring hosts that start together into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.components import connected_components
from metricwatch.functions.joins import bounded_broadcast
from metricwatch.session import work_folder

DEFAULT_APART_MS = 120_000


def incident_groups(episodes: DataFrame, apart_ms: int = DEFAULT_APART_MS) -> DataFrame:
    """Each episode with its incident: ``incident, incident_start, episodes, hosts``.

    ``episodes`` has ``host, up_threshold, down_threshold, start_time`` (epoch ms).  The number
    that ends a host's name is its place.  Episodes are linked if they start at most
    ``apart_ms`` apart on one host or on hosts whose places differ by at most one; an incident
    is all that links connect.

    All episodes at two neighbouring places are each other's neighbours, so there only their
    order in time matters.  Starts at such a pair of places are put in cells of ``apart_ms``: what
    is in a cell is connected, and a cell can only be linked with the next one.  An episode stands in
    two pairs of places and ties their cells.  No episodes are compared with each other, so a place
    with very many costs no more than the others.
    """
    place = F.regexp_extract("host", r"([0-9]+)\z", 1).try_cast("decimal(38,0)")
    row = lambda place: F.struct(place.alias("place"), F.lit(None).cast("string").alias("name"))
    pairs = F.when(place.isNotNull(), F.array(row(place - 1), row(place))).otherwise(
        F.array(F.struct(place.alias("place"), F.col("host").alias("name"))))
    folder = work_folder(episodes.sparkSession, "incident-groups")
    cell = F.floor(F.col("start_time") / F.lit(apart_ms))
    episodes.select("host", "up_threshold", "down_threshold", "start_time", cell.alias("cell"),
                    F.transform(pairs, lambda p: F.xxhash64(p, cell)).alias("nodes"), pairs.alias("pairs")
                    ).write.parquet(f"{folder}/placed")
    placed = episodes.sparkSession.read.parquet(f"{folder}/placed")

    starts = placed.select("start_time", "cell", F.explode("pairs").alias("pair"))
    last = F.when(F.col("step") == 0, F.col("start_time"))
    following = F.when(F.col("step") == 1, F.col("start_time"))
    follow = starts.withColumn("step", F.explode(F.array(F.lit(0), F.lit(1)))).groupBy(
        "pair", (F.col("cell") - F.col("step")).alias("cell")).agg(F.max(last).alias("last"), F.min(following).alias("next")).where(
        F.col("next") - F.col("last") <= apart_ms).select(
        F.xxhash64("pair", "cell").alias("a"), F.xxhash64("pair", F.col("cell") + 1).alias("b"))
    ties = placed.where(F.size("nodes") > 1).select(F.col("nodes")[0].alias("a"), F.col("nodes")[1].alias("b"))
    groups = connected_components(follow.union(ties)).withColumnRenamed("node", "first_node")

    named = placed.withColumn("first_node", F.col("nodes")[0]).join(bounded_broadcast(groups), "first_node", "left").withColumn(
        "incident", F.coalesce("component", "first_node"))
    totals = named.groupBy("incident", "host").agg(F.min("start_time").alias("start"), F.count("*").alias("n")).groupBy("incident").agg(
        F.min("start").alias("incident_start"), F.sum("n").alias("episodes"), F.count("*").alias("hosts"))
    return named.join(bounded_broadcast(totals), "incident").select(
        "host", "up_threshold", "down_threshold", "start_time", F.col("incident").cast("string"), "incident_start", "episodes", "hosts")
