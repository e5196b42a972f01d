"""Blocks of texts as dictionary-coded chunks, so that costly work runs once per distinct chunk.

A chunk is a run of non-space characters with the white space before it.  Byte-level
and word-level tokenizers never join characters across such a border, so the tokens
of a text are those of its chunks in order.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task holds dictionary-coded at a time; a longer text is a block of its own.
BLOCK_BYTES = 12 << 20

#: A word of Latin letters and the one mark that ends it: two pre-tokens wherever they stand.
_MARKED = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?])")
#: White space before a space: only then do borders depend on more than single spaces.
_RUN = re.compile(r"\s ")
#: White space as tokenizers see it (Python also counts the separators 1C to 1F), then the rest.
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``limit`` bytes of text.

    After the last one, unused buffers go back to the system: workers wait for their next task without them.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in itertools.pairwise(starts):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def index_chunks(texts: Iterable[str | None]) -> tuple[list[np.ndarray], list[str]]:
    """Chunk codes of each text (none for null and empty texts), and the distinct chunks by code."""
    number = itertools.count()
    spaced, whole = defaultdict(number.__next__), defaultdict(number.__next__)
    coded = []
    for text in texts:
        if not text:
            codes: Iterable[int] = ()
        elif _RUN.search(text):
            codes = map(whole.__getitem__, _CHUNK.findall(text))
        else:
            words = iter(text.split(" "))
            first = next(words)
            codes = itertools.chain((whole[first],) if first else (), map(spaced.__getitem__, words))
        coded.append(np.fromiter(codes, np.int32))
    chunks = [""] * (len(spaced) + len(whole))
    for text, code in whole.items():
        chunks[code] = text
    for text, code in spaced.items():
        chunks[code] = " " + text
    return coded, chunks


def gather(ends: np.ndarray, values: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Concatenate the lists ``index`` of a ragged array whose list i ends before ``ends[i + 1]``."""
    starts = ends[index]
    lengths = ends[index + 1] - starts
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def ragged(lengths: np.ndarray) -> np.ndarray:
    """The borders of consecutive lists of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_mark(chunk: str) -> tuple[str, ...]:
    """The chunk as separate pre-tokens: a closing mark after a Latin word is one, any other chunk stays whole."""
    match = _MARKED.fullmatch(chunk)
    return match.groups() if match else (chunk,)
