"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents whose banded signatures collide are candidates.  A pair's signatures are
compared batch by batch; it is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below a chosen chance of a miss.  What survives
is verified on the full shingle sets, so documents that only happen to share a band
never meet there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.components import connected_components
from ..functions.workers import ensure_on_workers, release_memory
from ..session import work_folder
from .chunks import ragged, text_blocks

#: Hashes in a band and bands: two sets of similarity 0.8 share no band with probability 7e-5.
ROWS, BANDS = 5, 24
#: Signature values compared before each look at the posterior.
BATCH = 20
#: Chance at which a pair may be dropped although it is similar.
MISS = 1e-6
#: Documents compared with each other in one task.
BLOCK = 2048
#: Rows of small buckets that one call compares, bucket by bucket.
LOT = 20_000
#: Bits of the filter that keeps most unneeded sets out of shuffles: at most 2**18 rows to broadcast.
FILTER = 1 << 24

_ODD = np.random.default_rng(11).integers(1, 2**63, ROWS * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.random.default_rng(12).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles; a shorter text is one shingle, no words give none."""
    known: dict[bytes, int] = {}
    sets = []
    for text in texts:
        parts = text.encode("utf-8", "replace").lower().split() if text else []  # bytes: A-Z and ASCII white space only
        for w in parts:
            if w not in known:
                known[w] = xxhash.xxh3_64_intdigest(w)
        codes = np.fromiter(map(known.__getitem__, parts), np.uint64, len(parts))
        width = min(words, len(codes))
        total = np.full(max(len(codes) - width + 1, 0) if width else 0, width, np.uint64)
        for i in range(width):
            total = _mix(total + codes[i:len(codes) - width + 1 + i] * _PLACE[i % 64])
        sets.append(np.unique(total))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, one row each."""
    flat, starts = np.concatenate(sets), ragged(np.array([len(s) for s in sets]))[:-1]
    values = np.empty((len(sets), len(_ODD)), np.uint32)
    for k, odd in enumerate(_ODD):
        values[:, k] = np.minimum.reduceat(flat * odd, starts) >> np.uint64(32)
    return values


def fewest_matches(similarity: float, miss: float) -> list[tuple[int, int]]:
    """After so many compared values, the fewest matches that keep a pair.

    With a uniform prior, m matches among n values leave the posterior probability
    P(Binomial(n + 1, similarity) <= m) that the pair is similar enough.
    """
    limits = []
    for n in range(BATCH, ROWS * BANDS + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        limits.append((n, m))
    return limits


def still_alike(values: np.ndarray, left: np.ndarray, right: np.ndarray, limits: list[tuple[int, int]]) -> np.ndarray:
    """Which of the pairs of rows ``(left, right)`` keep enough matching values at every look."""
    pairs, matches, done = np.arange(len(left)), np.zeros(len(left), np.int64), 0
    for n, fewest in limits:
        matches += (values[left[pairs], done:n] == values[right[pairs], done:n]).sum(axis=1)
        keep = matches >= fewest
        pairs, matches, done = pairs[keep], matches[keep], n
        if not len(pairs):
            break
    return pairs


def exact_check(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function that keeps those of ``others`` whose sets are similar enough to that of row ``i``."""
    size = np.array([len(s) for s in sets])
    ends, shingle = ragged(size), np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(int(shingle.max()) + 1, bool)

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        own, kept = shingle[ends[i]:ends[i + 1]], []
        marked[own] = True
        for at in range(0, len(others), 256):
            some = others[at:at + 256]
            flat = np.concatenate([shingle[ends[j]:ends[j + 1]] for j in some])
            both = np.add.reduceat(marked[flat].astype(np.int64), ragged(size[some])[:-1])
            kept.append(some[100 * both >= percent * (size[some] + size[i] - both)])
        marked[own] = False
        return np.concatenate(kept)

    return similar


def spanning_links(values: np.ndarray, size: np.ndarray, outside: np.ndarray, group: np.ndarray, percent: int,
                   limits: list[tuple[int, int]], check: Callable[[int, np.ndarray], np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that join the groups of similar documents, found by comparing each row with those of other groups.

    ``outside`` marks the rows to compare with all others; ``group`` numbers what is
    known to be connected.  No link is returned within a group.  ``check`` has the last
    word on rows whose signatures are alike.
    """
    group, links = group.copy(), []
    for i in np.flatnonzero(outside):
        others = np.flatnonzero(group != group[i])
        low, high = np.minimum(size[others], size[i]), np.maximum(size[others], size[i])
        others = others[100 * low >= percent * high]
        others = others[still_alike(values, np.full(len(others), i), others, limits)]
        for j in check(i, others) if check and len(others) else others:
            if group[j] != group[i]:
                links.append((int(i), int(j)))
                group[group == group[j]] = group[i]
    return links


def links_by_signature(rows: pd.DataFrame, percent: int, limits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links that span the documents with signatures alike, within each ``(cluster, part)`` of the sorted rows.

    All rows are compared with the first of their part at once; most parts are done then.
    """
    values = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
    size, outside = rows["n_shingles"].to_numpy(), rows["outside"].to_numpy()
    group = np.unique(rows["component"], return_inverse=True)[1]
    part = rows.groupby(["cluster", "part"], sort=False).ngroup().to_numpy()
    starts = ragged(np.bincount(part))
    first, row = starts[part], np.arange(len(rows))
    near = 100 * np.minimum(size, size[first]) >= percent * np.maximum(size, size[first])
    row = row[near & (row != first) & (group != group[first])]
    row = row[still_alike(values, row, first[row], limits)]
    links = list(zip(row.tolist(), first[row].tolist()))
    tied = np.zeros(len(rows), bool)
    tied[row] = True
    tied_or_first = tied.copy()
    tied_or_first[starts[:-1]] = True
    for p in np.unique(part[~tied_or_first]):
        a, b = starts[p], starts[p + 1]
        if b - a > 2:
            known = group[a:b].copy()
            known[np.isin(known, known[tied[a:b]])] = known[0]
            links += [(i + a, j + a) for i, j in spanning_links(values[a:b], size[a:b], outside[a:b], known, percent, limits)]
    return links


def connected_within(groups: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(node, component)`` of the nodes that are linked within groups ``(cluster, node, hub, n)``.

    ``compare`` gets cells ``(cluster, part, node, outside, component)`` and returns
    links ``(a, b)`` that span what is similar in each ``(cluster, part)``.
    """
    # First within blocks of each group, its hub in every block.
    placed = groups.withColumn("parts", F.ceil(F.col("n") / BLOCK))
    cells = placed.select("node", "cluster", F.explode(F.when(
        F.col("node") == F.col("hub"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("node"), "parts")))).alias("part"))
    links = compare(cells.select("cluster", "part", "node", F.lit(True).alias("outside"),
                                 F.col("node").alias("component"))).checkpoint()
    joined = connected_components(links)
    wide = placed.where("parts > 1")
    if wide.isEmpty():
        return joined

    # In groups of several blocks, what is not connected with the hub still has to meet the other blocks.
    state = wide.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    home = state.where("node = hub").select("cluster", F.col("component").alias("home"))
    state = state.join(home, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), "parts")).checkpoint()
    apart = state.where("component != home")
    blocks = apart.groupBy("cluster", "parts").count().select(
        "cluster", F.ceil(F.col("count") / BLOCK).alias("rounds"))
    # A cell is one block of those apart with one block of the group.
    every = F.sequence(F.lit(0).cast("long"), F.col("rounds") - 1)
    whole = state.join(blocks, "cluster").select(
        "cluster", "node", "component", F.lit(False).alias("outside"), F.explode(every).alias("round"), "block", "parts")
    left = apart.join(blocks, "cluster").select(
        "cluster", "node", "component", F.lit(True).alias("outside"),
        F.pmod(F.xxhash64(F.lit(1), "node"), "rounds").alias("round"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("block"), "parts")
    cells = left.unionByName(whole).groupBy("cluster", "node", "component", "round", "block", "parts").agg(
        F.max("outside").alias("outside")).withColumn("part", F.col("round") * F.col("parts") + F.col("block"))
    return connected_components(links.union(compare(cells.select("cluster", "part", "node", "outside", "component"))))


def _likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` may be among the wanted ones, by a bit map of fixed size.

    All wanted rows pass, and the more others the fuller the map is.
    """
    bit = F.pmod(F.xxhash64("key"), F.lit(FILTER))
    word, mask = F.floor(bit / 64), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    bits = wanted.select(word.alias("word"), mask.alias("mask")).groupBy("word").agg(F.bit_or("mask").alias("bits"))
    return rows.withColumns({"word": word, "mask": mask}).join(F.broadcast(bits), "word").where(
        F.col("bits").bitwiseAND(F.col("mask")) != 0).drop("word", "mask", "bits")


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80, miss: float = MISS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)``, one row for each input row.

    Two documents are linked if their sets of ``words``-word shingles, A-Z in lower
    case, have a Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is
    the least id reachable over links; documents without words have no shingles and
    stand alone.  Equal sets are one node, so copies cost no comparisons.  Ids must be
    whole numbers; other columns are left out.

    Sets and signatures are staged below the checkpoint folder for the result to read.
    """
    spark = docs.sparkSession
    ensure_on_workers(spark)
    folder = work_folder(spark, "near-duplicates")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for block in text_blocks(batches, limit=2 << 20):
            sets = shingle_sets(block.column("text").to_pylist(), words)
            full = [s for s in sets if len(s)]
            found = iter(signatures(full) if full else ())
            keys, values, bands = [], [], []
            for s in sets:
                row = next(found) if len(s) else None
                keys.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                values.append(None if row is None else row.astype(np.uint8).tobytes())  # a byte tells most values apart
                bands.append(None if row is None else [
                    xxhash.xxh3_64_intdigest(row[k:k + ROWS].tobytes(), seed=k) >> 1 for k in range(0, len(row), ROWS)])
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(values, pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                ["id", "n_shingles", "key", "bands", "signature", "shingles"])

    docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")).mapInArrow(
        prepare, "id long, n_shingles long, key binary, bands array<long>, signature binary, shingles binary",
    ).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")

    rows.where("key is not null").groupBy("key").agg(F.min("id").alias("least_id"), *(
        F.first(c).alias(c) for c in ("n_shingles", "bands", "signature"))).withColumn(
        "node", F.monotonically_increasing_id()).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    limits = fewest_matches(percent / 100, miss)

    def linked(node: pd.Series, links: list[tuple[int, int]]) -> pd.DataFrame:
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pd.DataFrame({"a": node.to_numpy()[a], "b": node.to_numpy()[b]})

    def compare_signatures(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cluster", "part", "node"], ignore_index=True)
        return linked(rows["node"], links_by_signature(rows, percent, limits))

    def compare_sets(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node", ignore_index=True)
        values = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        group = np.unique(rows["component"], return_inverse=True)[1]
        return linked(rows["node"], spanning_links(values, np.array([len(s) for s in sets]), rows["outside"].to_numpy(), group,
                                                   percent, limits, exact_check(sets, percent)))

    # Buckets of documents that share a band; of buckets with the same documents one is enough.
    members = nodes.select("node", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(
        F.min("node").alias("hub"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("all")).where("n > 1").groupBy(
        "hub", "n", "all").agg(F.min("band").alias("band")).drop("all")
    buckets = members.join(buckets, "band").withColumnRenamed("band", "cluster").checkpoint()
    lots = buckets.count() // LOT + 1

    def by_signature(cells: DataFrame) -> DataFrame:
        full = cells.join(nodes.select("node", "n_shingles", "signature"), "node")
        return full.groupBy(F.pmod(F.xxhash64("cluster", "part"), F.lit(lots))).applyInPandas(compare_signatures, "a long, b long")

    def by_sets(cells: DataFrame) -> DataFrame:
        chosen = nodes.select("node", "key", "least_id").join(cells.select("node").distinct(), "node")
        once = rows.select("key", F.col("id").alias("least_id"), "signature", "shingles")
        full = cells.join(_likely(once, chosen).join(chosen, ["key", "least_id"]).drop("key", "least_id"), "node")
        return full.groupBy("cluster", "part").applyInPandas(compare_sets, "a long, b long")

    # Whatever is similar lies in one cluster of documents whose signatures are alike.
    clusters = connected_within(buckets, by_signature).select("node", F.col("component").alias("cluster")).checkpoint()
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
    joined = connected_within(clusters.join(sizes, "cluster").withColumn("hub", F.col("cluster")), by_sets)

    named = nodes.select("node", "key", "least_id").join(joined, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_key = named.join(names, "component").select("key", "component_id")
    return rows.select("id", "n_shingles", "key").join(by_key, "key", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
