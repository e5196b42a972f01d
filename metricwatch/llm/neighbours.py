"""Approximate nearest neighbours by inner product, with a forest of sorted hash strings.

Each tree is a sorted array of long hash strings, one bit for each random hyperplane.
A query descends to its longest matching prefix in every tree; all trees then ascend
together, one bit at a time, until they hold enough candidates, which are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.workers import ensure_on_workers

#: Vectors in one forest, and queries that search it in one task.
INDEXED, QUERIES = 8192, 8192
#: Trees of a forest.
TREES = 48
#: Products summed in another order differ by less than this part of the largest sum there can be.
ROUNDING = 1e-12


def candidate_share(rows: int) -> float:
    """How many candidates the trees must hold together, as a part of the vectors in a forest.

    The more vectors there are in all, the closer the nearest ones are and the sooner they share a
    prefix.  For 64 components without structure, this keeps about 0.96 of the true neighbours.
    """
    return min(1.0, 0.9 * (2000 / max(rows, 1)) ** 0.15)


class HashForest:
    """Sorted hash strings of the vectors in each tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 5) -> None:
        norms = (vectors**2).sum(axis=1)
        # One more dimension makes all norms equal, so the nearest angle is the largest inner product.
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))])
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).standard_normal((trees, lifted.shape[1], 32))
        hashes = [self._hash(lifted, p) for p in self.planes]
        self.order = [np.argsort(h, kind="stable") for h in hashes]
        self.sorted = [h[o] for h, o in zip(hashes, self.order)]

    @staticmethod
    def _hash(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (vectors @ planes > 0) @ (np.uint64(1) << np.arange(31, -1, -1, dtype=np.uint64))

    def candidates(self, queries: np.ndarray, least: int) -> list[np.ndarray]:
        """Rows that share each query's prefix in some tree, for the longest prefix with ``least`` rows over all trees."""
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        hashes = [self._hash(lifted, p) for p in self.planes]
        first = np.zeros((len(self.planes), len(queries)), np.int64)
        last = np.full_like(first, len(self.vectors))
        open_ = np.ones(len(queries), bool)
        for bits in range(32, 0, -1):
            low = [h >> np.uint64(32 - bits) << np.uint64(32 - bits) for h in hashes]
            a = np.array([np.searchsorted(s, x) for s, x in zip(self.sorted, low)])
            b = np.array([np.searchsorted(s, x + (np.uint64(1) << np.uint64(32 - bits))) for s, x in zip(self.sorted, low)])
            enough = open_ & ((b - a).sum(axis=0) >= least)
            first[:, enough], last[:, enough] = a[:, enough], b[:, enough]
            open_ &= ~enough
            if not open_.any():
                break
        found = []
        for q in range(len(queries)):
            hit = np.zeros(len(self.vectors), bool)
            for order, a, b in zip(self.order, first[:, q], last[:, q]):
                hit[order[a:b]] = True
            found.append(np.flatnonzero(hit))
        return found


def _usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and not all of them are zero."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)


def nearest(index: DataFrame, queries: DataFrame, k: int = 20, *, trees: int = TREES, share: float | None = None,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest found of each query: ``(query_id, rank, id, score)``, nearest first, ties to smaller ids.

    ``score`` is the inner product in double precision.  A vector is no neighbour of a
    query with its own id.  Every usable vector is indexed; null and zero vectors,
    those with null or non-finite components, and those of another length than most
    take no part, nor do repeats of a row.  A larger ``share`` of candidates than
    ``candidate_share`` finds more of the true neighbours and takes longer.
    """
    ensure_on_workers(index.sparkSession)

    def usable(rows: DataFrame) -> DataFrame:
        vector = rows[vector_column].cast("array<double>")
        return rows.select(rows[id_column].alias("id"), vector.alias("vector")).where(
            F.col("id").isNotNull() & F.coalesce(_usable(F.col("vector")), F.lit(False))).distinct()

    index, queries = usable(index), usable(queries)
    sizes = index.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    length, rows = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    index, queries = (x.where(F.size("vector") == length) for x in (index, queries))
    part = candidate_share(rows) if share is None else share
    parts, rounds = -(-rows // INDEXED) or 1, -(-queries.count() // QUERIES) or 1
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), spread(rounds).alias("round"))
    queries = queries.select("id", "vector", spread(parts).alias("part"), F.pmod(F.xxhash64("id"), F.lit(rounds)).cast("int").alias("round"))

    def search(vectors: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(wanted):
            vectors = vectors.sort_values("id", ignore_index=True)
            ids, matrix = vectors["id"].to_numpy(), np.stack(vectors["vector"])
            asked = np.stack(wanted["vector"])
            forest, reach = HashForest(matrix, trees), np.abs(matrix).sum(axis=1).max()
            least = max(k + 1, int(part * len(matrix)))
            for query, vector, rows in zip(wanted["id"], asked, forest.candidates(asked, least)):
                rows = rows[ids[rows] != query]
                scores = matrix[rows] @ vector
                if len(rows) > k:  # what may tie with the last place stays for now
                    last = np.partition(scores, -k)[-k]
                    rows = rows[scores >= last - ROUNDING * reach * np.abs(vector).max()]
                scores = (matrix[rows] * vector).sum(axis=1)  # each row alone, so that equal vectors score the same
                best = np.lexsort((ids[rows], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query, "id": ids[rows[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    hits = index.groupBy("part", "round").cogroup(queries.groupBy("part", "round")).applyInPandas(
        search, "query_id long, id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
