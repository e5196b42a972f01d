"""Byte-level BPE encoding by corpus-level merge replay, and decoding.

The distinct pre-tokens of a block of texts are laid out in one array of symbols.
An inverted index leads from each mergeable pair to its positions; merges are
applied in rank order to all their positions at once, and only the neighbours of
merged symbols are looked up again.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ..functions.workers import ensure_on_workers
from .chunks import gather, index_chunks, ragged, text_blocks

#: Pre-tokens of the byte-level vocabularies: contractions, words, numbers, other symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.int32(2**31 - 1)


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a file of lines ``base64-token rank``."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


@dataclass
class ByteBpe:
    """A vocabulary of byte strings whose position is both id and merge rank.

    It must hold all 256 single bytes.  ``encode`` and ``decode`` work on lists of
    texts and of id arrays.
    """

    tokens: list[bytes]
    pattern: str = SPLIT_PATTERN
    ranks: dict[bytes, int] = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.ranks = {t: i for i, t in enumerate(self.tokens)}
        self._base = len(self.tokens) + 1
        keys, merged = [], []
        for rank, token in enumerate(self.tokens):
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left * self._base + right)
                    merged.append(rank)
        order = np.argsort(np.array(keys, np.int64))
        self._keys = np.append(np.array(keys, np.int64)[order], np.iinfo(np.int64).max)
        self._merged = np.append(np.array(merged, np.int32)[order], _NONE)
        self._bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self._ends = ragged(np.array([len(t) for t in self.tokens]))
        self._of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self._byte_pairs = self._rank_of(np.repeat(self._of_byte, 256), np.tile(self._of_byte, 256))

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self._base + right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._merged[at], _NONE)

    def _encode_alone(self, word: bytes) -> list[int]:
        """One word, lowest rank first, leftmost first."""
        parts = [bytes([b]) for b in word]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, _NONE), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NONE:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, concatenated, and the borders between words."""
        if not words:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        gap = self._base - 1  # no token: stands after each word and merges with nothing
        sizes = np.array([len(w) for w in words], np.int64)
        stops = np.cumsum(sizes + 1) - 1
        raw = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        symbol = self._of_byte[raw]
        symbol[stops] = gap
        form = np.append(self._byte_pairs[raw[:-1].astype(np.int64) * 256 + raw[1:]], _NONE)
        form[stops] = _NONE
        form[stops[sizes > 0] - 1] = _NONE
        n = len(raw)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)

        places = np.flatnonzero(form != _NONE).astype(np.int32)
        places = places[np.argsort(form[places], kind="stable")]
        found, cuts = np.unique(form[places], return_index=True)
        index = defaultdict(list, {r: [p] for r, p in zip(found.tolist(), np.split(places, cuts[1:]))})
        queue = found.tolist()
        redo = []
        while queue:
            rank = heapq.heappop(queue)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[form[at] == rank]
            if not len(at):
                continue
            if len(at) > 1 and (touch := after[at[:-1]] == at[1:]).any():  # runs of one symbol: every other pair
                place = np.arange(len(at))
                first = np.maximum.accumulate(np.where(np.append(True, ~touch), place, 0))
                at = at[(place - first) % 2 == 0]
            right = after[at]
            beyond = after[right]
            symbol[at] = rank
            symbol[right] = -1
            form[right] = _NONE
            after[at] = beyond
            before[beyond] = at
            left = before[at]
            near = np.concatenate([at, left[left >= 0]])
            new = self._rank_of(symbol[near], symbol[after[near]])
            form[near] = new
            keep = new != _NONE
            if not keep.any():
                continue
            near, new = near[keep], new[keep]
            if (new < rank).any():  # a pair that ranks before this merge: the order within the word matters
                redo.append(near[new < rank])
            order = np.argsort(new, kind="stable")
            near, new = near[order], new[order]
            edges = [0, *(np.flatnonzero(new[1:] != new[:-1]) + 1).tolist(), len(new)]
            for r, a, b in zip(new[edges[:-1]].tolist(), edges, edges[1:]):
                if r not in index:
                    heapq.heappush(queue, r)
                index[r].append(near[a:b])

        left = symbol >= 0
        ends = np.concatenate([[0], np.cumsum(left)[stops]]) - np.arange(len(words) + 1)
        ids = symbol[left & (symbol != gap)]
        if redo:
            exact = {int(w): self._encode_alone(words[w]) for w in np.unique(np.searchsorted(stops, np.concatenate(redo)))}
            lists = [exact.get(i, ids[ends[i]:ends[i + 1]]) for i in range(len(words))]
            return np.concatenate(lists).astype(np.int32), ragged(np.array([len(x) for x in lists]))
        return ids, ends

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for null and empty texts."""
        coded, chunks = index_chunks(texts)
        split = Split(Regex(self.pattern), "isolated").pre_tokenize_str
        known: dict[str, int] = {}
        pieces, counts = [], np.zeros(len(chunks), np.int64)
        for i, chunk in enumerate(chunks):
            parts = split(chunk)
            counts[i] = len(parts)
            pieces += [known.setdefault(p, len(known)) for p, _ in parts]
        words = [w.encode() for w in known]
        ids, ends = self.replay([b"" if w in self.ranks else w for w in words])
        whole = np.array([self.ranks.get(w, -1) for w in words], np.int32)  # words that are tokens themselves
        lengths = np.diff(ends) + (whole >= 0)
        borders = ragged(lengths)
        values = np.empty(borders[-1], np.int32)
        alone = borders[:-1][whole >= 0]
        rest = np.ones(len(values), bool)
        rest[alone] = False
        values[alone], values[rest] = whole[whole >= 0], ids
        by_piece = np.array(pieces, np.int64)
        ids_of_chunks = gather(borders, values, by_piece)
        chunk_ends = ragged(lengths[by_piece])[ragged(counts)]
        return [gather(chunk_ends, ids_of_chunks, codes) for codes in coded]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that these ids stand for."""
        return gather(self._ends, self._bytes, np.asarray(ids, np.int64)).tobytes()


def encode_documents(docs: DataFrame, bpe: ByteBpe, *, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Token ids of every whole text: ``(id, ids array<int>)``, one row for each input row.

    Null and empty texts have no ids.  Other columns are left out, so their names
    cannot clash with the result's.
    """
    spark = docs.sparkSession
    ensure_on_workers(spark)
    shared = spark.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            ids = shared.value.encode(block.column("text").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(ragged(np.array([len(x) for x in ids])), pa.int32()),
                                             pa.array(np.concatenate(ids), pa.int32()))
            yield pa.RecordBatch.from_arrays([block.column("id"), lists], ["id", "ids"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, bpe: ByteBpe, *, id_column: str = "doc_id",
                     ids_column: str = "ids") -> DataFrame:
    """The bytes of every list of token ids: ``(id, decoded binary)``; null ids give null."""
    spark = encoded.sparkSession
    ensure_on_workers(spark)
    shared = spark.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [None if x is None else shared.value.decode(x) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(decoded, pa.binary())], ["id", "decoded"])

    rows = encoded.select(encoded[id_column].alias("id"), encoded[ids_column].alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, decoded binary").withColumnRenamed("id", id_column)


def round_trip_digests(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both instead of the lists.

    ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: lowercase hex digests of the
    decimal ids joined by commas, and of the decoded bytes.  Both steps run in one
    pass, so no list of ids leaves its task.
    """
    spark = docs.sparkSession
    ensure_on_workers(spark)
    shared = spark.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        decimal = [str(i) for i in range(len(bpe.tokens))]
        for block in text_blocks(batches, "text"):
            counts, of_ids, of_bytes = [], [], []
            for ids in bpe.encode(block.column("text").to_pylist()):
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_bytes)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
