"""Dealing documents into shards of nearly equal size, equal texts together.

Longest-processing-time scheduling: units in order of size go to the least-loaded
shard, taken from a heap.  A unit is one large group of equal texts or a bundle of
many small groups, so the number of units does not grow with the corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: A group is large from this part of a shard on; bundles for each shard.
PARTS, BUNDLES = 50, 64


def schedule(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each unit: largest first, each to the shard with the least so far."""
    loads = [(0, shard) for shard in range(shards)]
    chosen = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        chosen[unit] = shard
    return chosen


def assign_shards(docs: DataFrame, shards: int, *, overhead: int = 16, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)``, one row for each input row.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; ``slot`` numbers the rows of
    a shard from 0 without gaps.  Equal texts, repeated rows among them, share a
    shard, however many there are; null counts as empty.  A group larger than an even
    share of all bytes fills a shard alone.  Other columns are left out.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(
        docs[id_column].alias("id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")).checkpoint()

    total = rows.agg(F.sum("size")).first()[0] or 0
    large = (rows.groupBy("a", "b").agg(F.sum("size").alias("bytes"))
             .where(F.col("bytes") * (shards * PARTS) > total).select("a", "b").collect())  # under shards * PARTS rows
    units = shards * BUNDLES
    known = spark.createDataFrame([(r.a, r.b, units + i) for i, r in enumerate(large)], "a long, b long, unit long")
    # Bundles from small to large: the small ones come last and level the shards.
    even = F.pmod(F.xxhash64("b", "a"), F.lit(1 << 52)) / float(1 << 52)
    rows = rows.join(F.broadcast(known), ["a", "b"], "left").withColumn(
        "unit", F.coalesce("unit", F.floor(F.sqrt(even) * units)))

    loads = rows.groupBy("unit").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    shard_of = schedule({r.unit: r.bytes for r in loads}, shards)
    # Rows are numbered in cells of bounded size, so a group of copies is no single task.
    most = max(1000, sum(r.n for r in loads) // (shards * PARTS))
    cells = spark.createDataFrame([(r.unit, shard_of[r.unit], -(-r.n // most)) for r in loads],
                                  "unit long, shard int, cells long")
    rows = rows.join(F.broadcast(cells), "unit").withColumn(
        "cell", F.pmod(F.xxhash64("id", F.spark_partition_id()), "cells")).drop("cells")
    rows = rows.drop("a", "b").checkpoint()
    before, filled = [], [0] * shards
    for r in rows.groupBy("unit", "cell", "shard").count().orderBy("unit", "cell").collect():
        before.append((r.unit, r.cell, filled[r.shard]))
        filled[r.shard] += r["count"]
    starts = spark.createDataFrame(before, "unit long, cell long, before long")
    place = F.row_number().over(Window.partitionBy("unit", "cell").orderBy("id", "text_crc32"))
    return rows.join(F.broadcast(starts), ["unit", "cell"]).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("before") + place - 1).alias("slot"))
