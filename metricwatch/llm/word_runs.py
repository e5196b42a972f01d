"""Periodic runs of words: stretches of a text that repeat the same words over and over.

A run with period p holds two neighbouring multiples of p, so trying those places for every p
(a harmonic number of them in all) finds every run.  How far the words from two places on agree
is looked up: only suffixes at the places of a difference cover are sorted, and any two places
reach two of those after a few equal steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..functions.workers import ensure_on_workers
from .chunks import ragged, text_blocks

#: Every difference modulo ``CYCLE`` is one of two places in the cover.
CYCLE, COVER = 13, np.array([0, 1, 3, 9])
#: Shortest run, and how often its period must fit in.
SHORTEST, TURNS = 12, 2
#: Places of all texts up to this length are kept; of longer ones, about ``PLACES`` are tried at a time.
KEPT, PLACES = 4096, 1 << 20

# Steps that lead from two places, by their remainders, to two of the cover.
_STEPS = np.array([[next(s for s in range(CYCLE) if (i + s) % CYCLE in COVER and (j + s) % CYCLE in COVER)
                    for j in range(CYCLE)] for i in range(CYCLE)])
_NUMBER = np.searchsorted(COVER, np.arange(CYCLE))


class CommonExtensions:
    """How many words agree from two different places of ``words`` (numbers from 1 on) on."""

    def __init__(self, words: np.ndarray) -> None:
        self.size = len(words)
        self.words = np.concatenate([words, np.zeros(2 * CYCLE, words.dtype)])  # no word equals the end
        self.least: list[np.ndarray] | None = None

    def _sort(self) -> None:
        """Sort the suffixes in the cover; keep how far neighbours agree, and the least over 1, 2, 4, ... of them."""
        places = (np.arange(0, self.size + 1, CYCLE)[:, None] + COVER).ravel()
        places = places[places < self.size]
        heads = np.ascontiguousarray(self.words[places[:, None] + np.arange(CYCLE)])
        names = np.unique(heads.view(f"V{heads.strides[0]}").ravel(), return_inverse=True)[1].ravel() + 1
        levels = [np.append(names, 0)]  # equal names at level k: CYCLE * 2**k equal words
        while names.max() < len(places):
            after = levels[-1][np.minimum(np.arange(len(places)) + (len(COVER) << len(levels) - 1), len(places))]
            names = np.unique(names.astype(np.int64) * (len(places) + 1) + after, return_inverse=True)[1] + 1
            levels.append(np.append(names, 0))
        order = np.argsort(names)
        self.rank = np.empty(len(places), np.int64)
        self.rank[order] = np.arange(len(places))
        x, y, agree = order[:-1].copy(), order[1:].copy(), np.zeros(len(places) - 1, np.int64)
        for k in range(len(levels) - 1, -1, -1):
            same = (levels[k][x] == levels[k][y]) & (x < len(places)) & (y < len(places))
            agree[same] += CYCLE << k
            x[same], y[same] = (np.minimum(z[same] + (len(COVER) << k), len(places)) for z in (x, y))
        agree += self._few(places[order[:-1]] + agree, places[order[1:]] + agree)
        self.least = [agree]
        while 2 << len(self.least) - 1 <= len(agree):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _few(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The same for up to ``CYCLE`` words, by looking at them."""
        steps = np.arange(CYCLE)
        i, j = np.minimum(i, self.size), np.minimum(j, self.size)
        differ = self.words[i[:, None] + steps] != self.words[j[:, None] + steps]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), CYCLE)

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        agree = self._few(i, j)
        far = np.flatnonzero(agree == CYCLE)
        if len(far):
            if self.least is None:
                self._sort()
            steps = _STEPS[i[far] % CYCLE, j[far] % CYCLE]
            a, b = (self.rank[z // CYCLE * len(COVER) + _NUMBER[z % CYCLE]] for z in (i[far] + steps, j[far] + steps))
            a, b = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp(b - a)[1] - 1
            for k in np.unique(level):
                at = level == k
                agree[far[at]] = steps[at] + np.minimum(self.least[k][a[at]], self.least[k][b[at] - (1 << k)])
        return agree


def _grid(size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """For periods from ``low`` to below ``high``, their multiples i with i + period < size, and the periods."""
    periods = np.arange(low, high)
    counts = (size - 1) // periods
    ends = ragged(counts)
    period = np.repeat(periods, counts)
    return (np.arange(ends[-1]) - np.repeat(ends[:-1], counts)) * period, period


@lru_cache(maxsize=1)
def _kept() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start, period = _grid(KEPT, 1, KEPT // TURNS + 1)
    order = np.argsort(start + period, kind="stable")
    start, period = start[order], period[order]
    return start, period, np.searchsorted(start + period, np.arange(KEPT + 1))


def _places(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if size <= KEPT:
        start, period, ends = _kept()
        yield start[:ends[size]], period[:ends[size]]
        return
    low = 1
    while low <= size // TURNS:
        high = min(low + max(1, PLACES * low // size), size // TURNS + 1)
        yield _grid(size, low, high)
        low = high


def find_runs(words: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` of every run among word numbers from 1 on, by start, then period.

    A run has the smallest period it can have, holds ``SHORTEST`` words and its period twice at
    least, and no word next to it continues it.
    """
    size = len(words)
    if size < SHORTEST:
        return np.zeros((0, 3), np.int64)
    ahead, back, found = CommonExtensions(words), CommonExtensions(words[::-1]), []
    for start, period in _places(size):
        same = np.flatnonzero(words[start] == words[start + period])
        i, p = start[same], period[same]
        after = ahead(i, i + p)
        before = back(size - i - p, size - i)
        run = after + before >= np.maximum((TURNS - 1) * p, SHORTEST - p)
        i, p, after, before = i[run], p[run], after[run], before[run]
        found.append(np.unique(np.stack([i - before, before + p + after, p], axis=1), axis=0))
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    # Multiples of a period give the same stretch again.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]] if len(runs) else runs


def collapse(size: int, runs: np.ndarray) -> np.ndarray:
    """Whether each word stays if every run is cut to its first period."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) == 0


def word_runs(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, runs, collapsed)``, one row for each input row, whatever its id.

    Words are separated by ASCII white space and compared exactly.  ``runs`` lists every
    periodic run of the whole text as (start, length, period) in words, by start, then period.
    ``collapsed`` has the words, joined by single spaces, without those that only repeat a
    run's first period.  Null and empty texts have no runs and collapse to an empty text.
    Other columns are left out.
    """
    ensure_on_workers(docs.sparkSession)
    run_type = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            number: defaultdict[bytes, int] = defaultdict(count(1).__next__)
            found, texts = [], []
            for text in block.column("text").to_pylist():
                words = text.encode("utf-8", "replace").split() if text else []
                runs = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
                if len(runs):
                    words = [w for w, stays in zip(words, collapse(len(words), runs).tolist()) if stays]
                found.append(runs)
                texts.append(b" ".join(words))
            flat = np.concatenate(found)
            runs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(run_type))
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.ListArray.from_arrays(pa.array(ragged(np.array(list(map(len, found)))), pa.int32()), runs),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
                           ).withColumnRenamed("id", id_column)
