"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order.  A text gets the
language whose profile its own most frequent n-grams are least out of place in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.workers import ensure_on_workers, release_memory
from .chunks import text_blocks

#: N-grams in a profile.
PROFILE = 400
#: About so many labelled texts of each language are read to learn its profile.
SAMPLE = 3000
#: Bits of a code point; three of them fit a 64-bit number.
_BITS = np.uint64(21)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters inside words, as numbers, and their counts."""
    points = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    points = points[np.append(True, (points[1:] != 32) | (points[:-1] != 32))].astype(np.uint64)
    pairs = points[:-1] << _BITS | points[1:]
    triples = pairs[:-1] << _BITS | points[2:]
    grams = np.sort(np.concatenate([points[points != 32], pairs, triples[points[1:-1] != 32]]))
    if not len(grams):  # no letters
        return grams, np.zeros(0, np.int64)
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    return grams[first], np.diff(np.append(first, len(grams)))


def ranked(grams: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams and their ranks; equal counts share their middle rank."""
    order = np.argsort(-counts, kind="stable")[:most]
    counts = counts[order]
    first = np.flatnonzero(np.append(True, counts[1:] != counts[:-1]))
    last = np.append(first[1:], len(counts)) - 1
    return grams[order], np.repeat((first + last) / 2, last - first + 1)


def learn_profiles(labelled: DataFrame, *, sample: int = SAMPLE, most: int = PROFILE,
                   text_column: str = "text", lang_column: str = "lang") -> dict[str, np.ndarray]:
    """The profile of every language among the labelled texts, from a sample of about ``sample`` whole texts each.

    Rows without text or language are passed over.  The n-gram counts are summed by
    Spark; only the profiles reach the driver.
    """
    ensure_on_workers(labelled.sparkSession)
    rows = labelled.select(labelled[lang_column].alias("lang"), labelled[text_column].alias("text")).dropna()
    shares = rows.groupBy("lang").count().select("lang", (sample / F.col("count")).alias("share"))
    chosen = rows.join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for block in text_blocks(batches):
            grams: dict[str, list] = {}
            for lang, text in zip(block.column("lang").to_pylist(), block.column("text").to_pylist()):
                grams.setdefault(lang, []).append(ngrams(text))
            for lang, lists in grams.items():
                gram, at = np.unique(np.concatenate([g for g, _ in lists]), return_inverse=True)
                n = np.bincount(at, np.concatenate([c for _, c in lists])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram)), pa.array(gram.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    totals = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).where(F.col("place") <= most).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.uint64) for lang, grams in profiles.items()}


def classifier(profiles: dict[str, np.ndarray], most: int = PROFILE) -> Callable[[str | None], tuple[str, float]]:
    """The function that names the language of a text and how well its profile fits, from 0 to 1."""
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *profiles.values()]))
    places = np.full((len(known) + 1, len(names)), float(most))  # the last row is for n-grams in no profile
    for k, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def guess(text: str | None) -> tuple[str, float]:
        if not text or not names:
            return "und", 0.0
        grams, counts = ngrams(text)
        if not len(grams):
            return "und", 0.0
        grams, ranks = ranked(grams, counts, most)
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        at[known[at] != grams] = len(known)
        found = places[at]
        apart = np.where(found == most, most, np.abs(found - ranks[:, None])).mean(axis=0)
        best = int(apart.argmin())
        return names[best], float(1 - min(apart[best] / most, 1))

    return guess


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], *, most: int = PROFILE,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` of every whole text, one row for each input row.

    ``score`` is 1 for n-grams that all stand where the profile has them and 0 for
    none in common.  Texts that are null or have no letters, and all texts if there
    are no profiles, get ``und`` and 0.  Ties go to the language first in the alphabet.
    """
    ensure_on_workers(docs.sparkSession)
    guess = classifier(profiles, most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for block in text_blocks(batches):
            langs, scores = zip(*map(guess, block.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(langs), pa.array(scores)],
                                             ["id", "lang_pred", "score"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)


def in_known_languages(docs: DataFrame, profiles: dict[str, np.ndarray], least_score: float, *,
                       text_column: str = "text") -> DataFrame:
    """The whole rows whose text is in a learned language with at least this score; others, null texts too, go."""
    ensure_on_workers(docs.sparkSession)
    guess = classifier(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for block in text_blocks(batches, text_column):
            found = map(guess, block.column(text_column).to_pylist())
            yield block.filter(pa.array([lang != "und" and score >= least_score for lang, score in found]))

    return docs.mapInArrow(run, docs.schema)
