"""Token counts of documents, each distinct pre-token tokenized once and no ids kept."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from ..functions.workers import ensure_on_workers, remembered
from .chunks import index_chunks, split_mark, text_blocks

#: Pre-tokens given to the tokenizer at a time, and those that a Python worker remembers between blocks.
BATCH, REMEMBERED = 20_000, 500_000


@remembered
@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> tuple[Tokenizer, dict]:
    """A tokenizer from its JSON text, for a task that has one core, and the worker's memory for its results."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def once_each(chunks: list[str], definition: str, result: Callable[[Encoding], Any]) -> list[Any]:
    """``result`` of each chunk's pieces, computed once per distinct pre-token.

    ``+`` must join the results of neighbouring pre-tokens.  Results of a bounded
    number of pre-tokens are kept for later blocks; frequent ones come early.
    """
    tokenizer, memory = load_tokenizer(definition)
    results = list(map(memory.get, chunks))
    missing = [i for i, r in enumerate(results) if r is None]
    parts = [split_mark(chunks[i]) for i in missing]
    found = {}
    for p in {p for group in parts for p in group}:
        found[p] = memory.get(p)
    new = [p for p, r in found.items() if r is None]
    for i in range(0, len(new), BATCH):
        words = new[i:i + BATCH]
        found.update(zip(words, map(result, tokenizer.encode_batch_fast(words, add_special_tokens=False))))
    for i, group in zip(missing, parts):
        results[i] = found[group[0]] if len(group) == 1 else found[group[0]] + found[group[1]]
    if len(memory) < REMEMBERED:
        memory.update(found)
        memory.update((chunks[i], results[i]) for i in missing)
    return results


def count_pieces(definition: str, texts: list[str | None]) -> np.ndarray:
    """Tokens of each text: pieces per distinct pre-token, summed over its occurrences."""
    coded, chunks = index_chunks(texts)
    pieces = np.array(once_each(chunks, definition, len), np.int64)
    return np.array([pieces[c].sum() for c in coded], np.int64)


def token_counts(docs: DataFrame, definition: str, *, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every whole text, one row for each input row.

    ``definition`` is the JSON text of a byte-level tokenizer.  Special strings inside
    a text count as the tokenizer takes them by default.  A null text counts as an
    empty one: no bytes, no tokens.  Other columns are left out.

    Pre-tokens and their frequencies are joined inside the task that reads the texts:
    a shuffle of them would move more bytes than the texts hold.
    """
    ensure_on_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            text = block.column("text")
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pc.fill_null(pc.binary_length(text), 0).cast(pa.int64()),
                 pa.array(count_pieces(definition, text.to_pylist()))], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
