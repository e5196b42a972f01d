"""Quality rules on documents, and an isolation forest over their statistics.

Plain rules reject documents that are too short or repeat themselves.  The forest
finds the rest by how quickly random splits separate a document's statistics from
those of good ones; labelled documents set how quick is too quick.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import DEFAULT_BROADCAST_ROWS
from ..functions.workers import ensure_on_workers, release_memory
from ..session import work_folder
from .chunks import text_blocks

#: White space between words; no other character separates them.
SPACE = b" \t\n\v\f\r"
#: Characters counted as symbols.
SYMBOLS = b"#*$%&|<>"
#: Marks that crowd shouted or broken text.
MARKS = b"!?=_~^+/\\@{}[]" + SYMBOLS
#: Words in a window when looking for repeats.
WINDOW = 8
#: Steps from 0 to 1 in which anomalies are counted to find the threshold; a power of two, so borders are exact.
STEPS = 1 << 16
FEATURES = ["symbols", "marks", "doubled", "repeated", "lines"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a window of eight words found at least twice, every occurrence counted."""
    if len(codes) <= WINDOW:
        return 0
    joined, width = codes.astype(np.uint64), 1
    while width < WINDOW:  # numbers of ever longer runs: equal numbers mean equal runs
        pair = joined[:-width] << np.uint64(32) | joined[width:]
        width *= 2
        if width == WINDOW:
            ordered = np.sort(pair)
            if not (ordered[1:] == ordered[:-1]).any():
                return 0
        joined, counts = np.unique(pair, return_inverse=True, return_counts=True)[1:]
        joined = joined.astype(np.uint64)
    edge = np.zeros(len(codes) + 1, np.int64)
    starts = np.flatnonzero(counts[joined] > 1)
    edge[starts] += 1
    edge[starts + WINDOW] -= 1
    return int((np.cumsum(edge) > 0).sum())


def statistics(texts: list[str | None]) -> np.ndarray:
    """For each text the ``COUNTS``, then marks and doubled words."""
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    rows = np.zeros((len(texts), len(COUNTS) + 2), np.int64)
    for i, text in enumerate(texts):
        if not text:
            continue
        raw = text.encode("utf-8", "replace")
        words = raw.split()
        without = lambda some: len(raw) - len(raw.translate(None, some))
        lines = [line for line in raw.split(b"\n") if line.strip()]
        codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        rows[i] = (len(words), len(text) - without(SPACE), without(SYMBOLS), len(lines) - len(set(lines)),
                   repeated_words(codes), without(MARKS), (codes[1:] == codes[:-1]).sum())
    return rows


def features(rows: np.ndarray) -> np.ndarray:
    """Roots of shares that do not depend on a document's length: symbols, marks, doubled and repeated words, repeated lines."""
    chars, words = np.maximum(rows[:, 1], 1), np.maximum(rows[:, 0], 1)
    return np.sqrt(np.stack([rows[:, 2] / chars, rows[:, 5] / chars, rows[:, 6] / words, rows[:, 4] / words, rows[:, 3] / words], axis=1))


def base_failed(rows: np.ndarray) -> np.ndarray:
    """Under 20 words, or over 30 % of the words in repeated windows."""
    return (rows[:, 0] < 20) | (100 * rows[:, 4] > 30 * rows[:, 0])


@dataclass
class IsolationForest:
    """Random binary trees over feature vectors; ``threshold`` is the highest score that is still normal.

    Where a tree splits does not depend on the rows.  So any number of them can be counted in
    parts, and a document's path ends where fewer than two of them are left beside it.
    """

    column: np.ndarray  # of each tree's inner nodes, heap order
    split: np.ndarray
    depth: np.ndarray  # expected path length that ends in each node of the last level
    usual: float = 1.0
    threshold: float = 1.0

    @classmethod
    def grow(cls, low: np.ndarray, high: np.ndarray, *, trees: int = 200, height: int = 10, seed: int = 1) -> IsolationForest:
        """Split the range from ``low`` to ``high`` at random, ``height`` times on each path.

        The range may be wider than that of the rows counted later: what lies where no row does is isolated soonest.
        """
        rng = np.random.default_rng(seed)
        column = rng.integers(len(low), size=(trees, 2**height - 1))
        split = rng.random(column.shape)
        tree, ranges = np.arange(trees), {0: (np.tile(low, (trees, 1)), np.tile(high, (trees, 1)))}
        for node in range(2**height - 1):
            (low, high), k = ranges.pop(node), column[:, node]
            split[:, node] = at = low[tree, k] + split[:, node] * (high[tree, k] - low[tree, k])
            below, above = high.copy(), low.copy()
            below[tree, k] = above[tree, k] = at
            ranges |= {2 * node + 1: (low, below), 2 * node + 2: (above, high)}
        return cls(column, split, np.zeros((trees, 2**height)))

    @classmethod
    def fit(cls, data: np.ndarray, low: np.ndarray, high: np.ndarray, *, sample: int = 2048, **shape: int) -> IsolationForest:
        """A forest grown from ``low`` to ``high`` with all rows of ``data`` counted."""
        forest = cls.grow(low, high, **shape)
        forest.weigh(forest.count(data), sample)
        return forest

    def _ends(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the node of the last level that each row falls into."""
        inner, rows = self.column.shape[1], np.arange(len(data))
        for column, split in zip(self.column, self.split):
            node = np.zeros(len(data), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (data[rows, column[node]] > split[node])
            yield node - inner

    def count(self, data: np.ndarray) -> np.ndarray:
        """Rows in each node of the last level, by tree; counts of parts add up."""
        return np.stack([np.bincount(ends, minlength=self.depth.shape[1]) for ends in self._ends(data)])

    def weigh(self, counts: np.ndarray, scale: int = 2048) -> None:
        """Set path lengths by the counts of all rows.

        Counts are brought to a total of ``scale``, so that scores do not depend on how many rows there are.
        """
        total = int(counts[0].sum())
        scale, height = min(scale, total), counts.shape[1].bit_length() - 1
        self.usual, ended = _path(scale), np.zeros(counts.shape, bool)
        for level in range(height + 1):
            rows = counts.reshape(len(counts), 2**level, -1).sum(axis=2) * scale / max(total, 1)
            rows = np.repeat(rows, 2 ** (height - level), axis=1)
            ends = ~ended & ((rows < 2) | (level == height))
            self.depth[ends] = level + _path(rows[ends])
            ended |= ends

    def score(self, data: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1: near 1 for rows that few splits isolate."""
        total = np.zeros(len(data))
        for depth, ends in zip(self.depth, self._ends(data)):
            total += depth[ends]
        return 2.0 ** (-total / len(self.depth) / max(self.usual, 1e-9))


def _path(n: np.ndarray | float) -> np.ndarray | float:
    """Expected path length of an unsuccessful search among n rows."""
    many = np.maximum(n, 2)
    return np.where(np.less(n, 2), 0.0, np.where(np.equal(n, 2), 1.0, 2 * (np.log(many - 1) + np.euler_gamma) - 2 * (many - 1) / many))[()]


def _labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``good`` and the ``FEATURES`` of every labelled document that passes the plain rules."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    texts = docs.select("doc_id", "text")
    if known.count() <= DEFAULT_BROADCAST_ROWS:  # else all are counted: texts are too large to be shuffled
        texts = texts.join(F.broadcast(known), "doc_id", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for block in text_blocks(batches):
            counts = statistics(block.column("text").to_pylist())
            passed = ~base_failed(counts)
            yield pa.RecordBatch.from_arrays([block.column("doc_id").filter(pa.array(passed)), *map(pa.array, features(counts[passed]).T)],
                                             ["doc_id", *FEATURES])

    kind = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(run, f"doc_id {kind}, {', '.join(f'{c} double' for c in FEATURES)}")
    return found.join(known, "doc_id").select("good", *FEATURES)


def _totals(rows: DataFrame, count: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of ``count(features, good)``, an array of ``size`` numbers; each task adds up its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            if batch.num_rows:
                data = np.column_stack([batch.column(c).to_numpy() for c in FEATURES])
                total += count(data, batch.column("good").to_numpy(zero_copy_only=False)).ravel()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    found = rows.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, np.int64)
    total[found["at"].to_numpy()] = found["n"].to_numpy()
    return total


def fit_forest(docs: DataFrame, labels: DataFrame, *, lost: float = 0.002) -> IsolationForest | None:
    """A forest fitted on all good ones of the labelled documents that pass the plain rules.

    The threshold separates the labels ``quality`` 1 and 0 of all of them best among those that
    reject at most the share ``lost`` of the good documents.  None if no labelled
    document is there.  Only counts of fixed size reach the driver.
    """
    ensure_on_workers(docs.sparkSession)
    path = f"{work_folder(docs.sparkSession, 'quality-features')}/rows"
    _labelled_features(docs, labels).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    n, any_good, *ends = rows.agg(F.count("*"), F.max("good"), *map(F.min, FEATURES), *map(F.max, FEATURES)).first()
    if not n:
        return None
    forest = IsolationForest.grow(np.array(ends[:len(FEATURES)]), np.array(ends[len(FEATURES):]))
    counts = _totals(rows.where("good") if any_good else rows, lambda data, good: forest.count(data), forest.depth.size)
    forest.weigh(counts.reshape(forest.depth.shape))

    def by_score(data: np.ndarray, good: np.ndarray) -> np.ndarray:
        step = np.ceil(forest.score(data) * STEPS).astype(np.int64)
        return np.stack([np.bincount(step[side], minlength=STEPS + 1) for side in (~good, good)])

    bad, good = _totals(rows, by_score, 2 * (STEPS + 1)).reshape(2, -1)
    limits = np.union1d(np.flatnonzero(bad + good), [STEPS])
    bad_caught, good_lost = (bad.sum() - np.cumsum(bad))[limits], (good.sum() - np.cumsum(good))[limits]
    worth = np.where(good_lost <= lost * max(good.sum(), 1), bad_caught - good_lost, -np.inf)
    best = int(worth.argmax())
    above = limits[best + 1] - 1 if best + 1 < len(limits) else STEPS
    forest.threshold = float((limits[best] + above) / 2 / STEPS)
    return forest


def verdict(counts: np.ndarray, forest: IsolationForest | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether the plain rules reject each text, its anomaly, and whether it is kept."""
    failed = base_failed(counts)
    anomaly = forest.score(features(counts)) if forest else np.zeros(len(counts))
    return failed, anomaly, ~failed & (anomaly <= (forest.threshold if forest else 1))


def judge(docs: DataFrame, forest: IsolationForest | None, *, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Rule statistics and the verdict on every whole text, one row for each input row.

    ``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    anomaly, kept)``.  Null and empty texts have no words and so fail the plain rules.
    Without a forest only the plain rules count and ``anomaly`` is 0.
    """
    ensure_on_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for block in text_blocks(batches):
            counts = statistics(block.column("text").to_pylist())
            failed, anomaly, kept = verdict(counts, forest)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), *(pa.array(counts[:, i]) for i in range(len(COUNTS))), pa.array(failed),
                 pa.array(anomaly), pa.array(kept)], ["id", *COUNTS, "base_failed", "anomaly", "kept"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, anomaly double, kept boolean"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def good_documents(docs: DataFrame, forest: IsolationForest | None, *, text_column: str = "text") -> DataFrame:
    """The whole rows that ``judge`` would keep; rows with a null text go."""
    ensure_on_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for block in text_blocks(batches, text_column):
            yield block.filter(pa.array(verdict(statistics(block.column(text_column).to_pylist()), forest)[2]))

    return docs.mapInArrow(run, docs.schema)
