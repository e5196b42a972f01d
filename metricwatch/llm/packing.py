"""Packing tokenized documents into training sequences with little padding.

First-fit decreasing inside randomised groups of documents: a tournament tree over
the free room of all sequences finds the first one with enough room in logarithmic
time, and groups are independent, so no step sees more than one group.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Encoding

from ..functions.workers import ensure_on_workers
from .chunks import gather, index_chunks, ragged, text_blocks
from .token_counts import once_each

#: Bytes of text tokenized at a time; the pieces of a larger block are packed together.
STEP_BYTES = 2 << 20

PIECES = ("id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def first_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, largest pieces first, each into the first bin with room.

    Every inner node of the tournament holds the larger free room of its two children,
    so the walk from the root always turns to the leftmost bin that fits.
    """
    leaves = 1 << max(len(sizes) - 1, 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def _packed_ids(encoded: Encoding) -> bytes:
    return array("I", encoded.ids).tobytes()


def tokenize(definition: str, texts: list[str | None], end_id: int) -> list[np.ndarray]:
    """Ids of each text and the end id, every distinct word tokenized once."""
    coded, chunks = index_chunks(texts)
    of_chunks = once_each(chunks, definition, _packed_ids)
    ends = ragged(np.array([len(x) // 4 for x in of_chunks], np.int64))
    values = np.frombuffer(b"".join(of_chunks), np.uint32)
    return [np.append(gather(ends, values, c), np.uint32(end_id)) for c in coded]


def pack_documents(docs: DataFrame, definition: str, *, capacity: int = 4096, end_id: int = 2,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``capacity`` tokens.

    ``definition`` is the JSON text of a tokenizer that splits texts at white space.
    Every document, null and empty ones too, ends with ``end_id``.  Whole sequences
    are cut from long documents; what remains is packed.  Returns ``(id, start,
    length, ids, doc_tokens, sequence_id, offset)``: ``ids`` holds the piece's ids as
    little-endian unsigned 32-bit numbers, ``start`` its place in the document.
    Sequence ids are unique but have gaps.  Other columns are left out.
    """
    ensure_on_workers(docs.sparkSession)
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    schema = PIECES.format(kind=rows.schema["id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        for block in text_blocks(batches):
            tokens = [ids for step in text_blocks([block], limit=STEP_BYTES)
                      for ids in tokenize(definition, step.column("text").to_pylist(), end_id)]
            sizes = np.array([len(t) for t in tokens], np.int64)
            counts = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(tokens)), counts)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * capacity
            length = np.minimum(sizes[doc] - start, capacity)
            bins, offsets = first_fit(length, capacity)
            ids = [tokens[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(ids, pa.binary()),
                 pa.array(sizes[doc]), pa.array(bins + sequence), pa.array(offsets)],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += int(bins.max()) + 1

    # Dealt out evenly in an order that does not follow the files, so each group mixes all lengths.
    return rows.hint("rebalance").mapInArrow(run, schema).withColumnRenamed("id", id_column)
