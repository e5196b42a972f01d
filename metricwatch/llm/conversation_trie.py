"""Prefix trie of conversations: how many share each beginning, and what sharing it would save.

Conversations are sorted by their turns and cut into shards of neighbours.  Every shard packs
its beginnings into a double-array trie and sums over its nodes.  Only the beginnings of a
shard's first and last conversation may go on in other shards; those are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.workers import ensure_on_workers
from ..session import work_folder
from .chunks import ragged
from .skew import join_groups

#: About so many turns of distinct conversations are in a shard.
TURNS = 1 << 20
#: Conversation ids in a row of text to be hashed.
IDS = 1 << 16
#: Free slots tried for a node's children before they go behind the last one.
TRIES = 1024


class DoubleArrayTrie:
    """Slot ``t`` holds the child of slot ``s`` by turn ``c`` if ``base[s] + c == t`` and ``check[t] == s``.

    ``codes`` are the turns of all sequences, numbered densely from 0, and ``ends`` their borders.
    The root is slot 0.
    """

    def __init__(self, codes: np.ndarray, ends: np.ndarray) -> None:
        self.codes, self.ends = codes, ends
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1, np.int64)
        self.check[0] = 0  # taken; no sequence walks into the root
        self._low = self._end = 1  # no slot before the one is free, none from the other on is taken
        turns = int(codes.max(initial=0)) + 1
        at = np.zeros(len(ends) - 1, np.int64)
        for alive, code in self._levels():
            pairs = np.unique(at[alive] * turns + code)
            parents, children = pairs // turns, pairs % turns
            first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
            sizes = np.diff(np.append(first, len(pairs)))
            for a, n in zip(first[sizes > 1], sizes[sizes > 1]):
                self._place(parents[a], children[a:a + n])
            self._fill(parents[first[sizes == 1]], children[first[sizes == 1]])
            at[alive] = self.base[at[alive]] + code

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth the sequences that reach it, and their turns there."""
        alive, depth = np.flatnonzero(np.diff(self.ends)), 0
        while len(alive):
            yield alive, self.codes[self.ends[alive] + depth]
            depth += 1
            alive = alive[self.ends[alive + 1] - self.ends[alive] > depth]

    def _grow(self, size: int) -> None:
        more = max(size - len(self.check), 0)
        if more:
            more = max(more, len(self.check))
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _free(self, least: int) -> np.ndarray:
        """The first ``least`` free slots."""
        width = 2 * least
        while True:
            self._grow(self._low + width)
            free = np.flatnonzero(self.check[self._low:self._low + width] < 0)
            if len(free) >= least:
                self._low += int(free[0])
                return free[:least] + self._low - int(free[0])
            width *= 2

    def _place(self, parent: int, children: np.ndarray) -> None:
        """Several children need slots at the distances of their turns."""
        apart = children - children[0]
        slots = self._free(TRIES)
        self._grow(max(int(slots[-1]), self._end) + int(apart[-1]) + 1)
        fits = np.ones(len(slots), bool)
        for step in apart[1:]:
            fits[fits] = self.check[slots[fits] + step] < 0
        start = int(slots[fits.argmax()]) if fits.any() else self._end
        self.base[parent] = start - children[0]
        self.check[start + apart] = parent
        self._end = max(self._end, start + int(apart[-1]) + 1)

    def _fill(self, parents: np.ndarray, children: np.ndarray) -> None:
        """Single children take the first free slots."""
        if len(parents):
            slots = self._free(len(parents))
            self.base[parents], self.check[slots] = slots - children, parents
            self._end = max(self._end, int(slots[-1]) + 1)

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 1 on, the sequences that reach it and the slots where they are."""
        at = np.zeros(len(self.ends) - 1, np.int64)
        for alive, code in self._levels():
            slots = self.base[at[alive]] + code
            if not (self.check[slots] == at[alive]).all():
                raise AssertionError("a sequence left the trie")
            at[alive] = slots
            yield alive, slots


NODE = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved long, chars long, ends_sha binary")


def shard_nodes(conv_id: np.ndarray, n_convs: np.ndarray, turns: np.ndarray, chars: np.ndarray, ends: np.ndarray,
                ends_sha: list[bytes]) -> pa.RecordBatch:
    """The nodes (``NODE``) of one shard, whose distinct sequences are sorted.

    Nodes with a ``key`` may have more in other shards: theirs are the sums without what lies
    below other such nodes.  All other nodes are complete, but for the parent's id where there is a ``parent_key``.
    """
    trie = DoubleArrayTrie(np.unique(turns, return_inverse=True)[1], ends)
    levels = [(np.arange(len(conv_id)), np.zeros(len(conv_id), np.int64)), *trie.walk()]
    size = len(trie.check)
    least, convs, length, depths = np.full(size, np.iinfo(np.int64).max), *np.zeros((3, size), np.int64)
    stop = np.zeros(len(conv_id), np.int64)
    for depth, (alive, slots) in enumerate(levels):
        np.minimum.at(least, slots, conv_id[alive])
        np.add.at(convs, slots, n_convs[alive])
        if depth:
            length[slots] = chars[ends[alive] + depth - 1]
        depths[slots], stop[alive] = depth, slots
    last = np.full(size, -1)
    last[stop] = np.arange(len(stop))

    keys = {}
    for edge in (0, len(conv_id) - 1):  # beginnings of the first and last sequence
        path = xxhash.xxh3_128(b"")
        keys[0] = path.digest()
        slot, codes = 0, trie.codes[ends[edge]:ends[edge + 1]]
        for code, turn in zip(codes.tolist(), turns[ends[edge]:ends[edge + 1]]):
            path.update(turn.tobytes())
            slot = int(trie.base[slot]) + code
            keys[slot] = path.digest()
    shared = np.zeros(size, bool)
    shared[list(keys)] = True

    children, leaves, saved = np.zeros((3, size), np.int64)
    nodes = []
    for _, slots in reversed(levels):
        slots = np.unique(slots)
        nodes.append(slots)
        own = slots[~shared[slots]]
        leaves[own] += children[own] == 0
        saved[own] += (convs[own] - 1) * length[own]
        for total, part in ((children, 1), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(total, trie.check[own], part)
    nodes = np.concatenate(nodes)
    above = trie.check[nodes]
    known = ~shared[above]
    return pa.RecordBatch.from_arrays([
        pa.array([keys.get(s) for s in nodes.tolist()], pa.binary()),
        pa.array([keys.get(s) if t else None for s, t in zip(above.tolist(), nodes.tolist())], pa.binary()),
        pa.array(depths[nodes]), pa.array(least[nodes]), pa.array(least[above], mask=~known),
        *(pa.array(x[nodes]) for x in (convs, children, leaves, saved, length)),
        pa.array([ends_sha[i] if i >= 0 else None for i in last[nodes].tolist()], pa.binary())],
        [c.split()[0] for c in NODE.split(", ")])


def _ends(sequences: DataFrame) -> DataFrame:
    """``(a, b, ends_sha)``: the hash of the sorted, comma-joined ids of the conversations with the same turns.

    Ids are joined in blocks first; one task then only hashes the blocks of a conversation in order.
    """
    blocks = sequences.groupBy("a", "b", F.floor(F.col("conv_id") / IDS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, state.digest()))
                key, state = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha"), row)) for row in done], schema)
        if key:
            yield pa.RecordBatch.from_pylist([{"a": key[0], "b": key[1], "ends_sha": state.digest()}], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha", pa.binary())])
    return blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block").mapInArrow(
        digest, "a long, b long, ends_sha binary")


def _merged(parts: DataFrame, folder: str) -> DataFrame:
    """Nodes that several shards share, with the sums over everything below them."""
    def stage(nodes: DataFrame, name: int) -> DataFrame:
        nodes.write.parquet(f"{folder}/shared-{name}")
        return nodes.sparkSession.read.parquet(f"{folder}/shared-{name}")

    nodes = parts.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")),
        F.max("chars").alias("chars"), F.max("ends_sha").alias("ends_sha"))
    below = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more")).where("key is not null")
    nodes = nodes.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more")
    nodes = stage(nodes.withColumns({
        "n_leaves": F.col("n_leaves") + (F.col("n_children") == 0).cast("long"),
        "saved": F.col("saved") + (F.col("n_convs") - 1) * F.col("chars"), "jump": F.col("parent_key")}), 0)
    # Each round adds what lies up to twice as far below, so their number is the logarithm of the depth.
    for number in range((nodes.agg(F.max("depth")).first()[0] or 0).bit_length()):
        gained = nodes.where("jump is not null").groupBy(F.col("jump").alias("key")).agg(
            F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("more"))
        above = nodes.select(F.col("key").alias("jump"), F.col("jump").alias("next"))
        nodes = stage(nodes.join(gained, "key", "left").join(above, "jump", "left").withColumns({
            "n_leaves": F.col("n_leaves") + F.coalesce("leaves", F.lit(0)), "saved": F.col("saved") + F.coalesce("more", F.lit(0)),
            "jump": F.col("next")}).drop("leaves", "more", "next"), number + 1)
    return nodes.drop("jump")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn``, null
    first, and equal numbers by a hash of role and text.  Repeated rows are turns of their own, a null
    role or text is an empty one, and rows without ``conv_id`` are passed over.  ``conversations`` may
    list further ``conv_id``, those without turns.  Without conversations there are no rows.

    ``conv_id`` is the smallest member, i.e. conversation with this beginning, ``parent_conv_id``
    that of the beginning one turn shorter.  ``n_convs`` counts members, ``n_children`` beginnings
    one turn longer, ``n_leaves`` the complete conversations below that no longer one begins with,
    and ``saved_tokens`` the characters that storing every beginning below only once would save.
    ``ends_sha256`` is the hash of the sorted, comma-joined ids of members without further turns.

    Turns are compared by 64-bit hashes, within the same beginning.  The turns of one conversation must fit a task.
    """
    spark = turns.sparkSession
    ensure_on_workers(spark)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct(
        "turn", F.xxhash64(role, text).alias("code"), F.length(text).cast("long").alias("chars")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    said = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    codes = F.col("said.code")
    folder = work_folder(spark, "conversation-trie")
    said.select("conv_id", codes.alias("turns"), F.col("said.chars").alias("chars"), F.xxhash64(codes, F.size(codes)).alias("a"),
                F.xxhash64(F.lit(1), codes).alias("b")).write.parquet(f"{folder}/conversations")
    sequences = spark.read.parquet(f"{folder}/conversations")
    distinct = sequences.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                               F.first("turns").alias("turns"), F.first("chars").alias("chars"))
    distinct.join(_ends(sequences), ["a", "b"]).drop("a", "b").write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    total = distinct.agg(F.sum(F.size("turns") + 1)).first()[0] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        ends = ragged(pc.list_value_length(rows["turns"]).to_numpy())
        flat = [pc.list_flatten(rows[c]).to_numpy() for c in ("turns", "chars")]
        yield shard_nodes(rows["conv_id"].to_numpy(), rows["n_convs"].to_numpy(), *flat, ends, rows["ends_sha"].to_pylist())

    distinct.repartitionByRange(total // TURNS + 1, "turns").sortWithinPartitions("turns").select(
        "conv_id", "n_convs", "turns", "chars", "ends_sha").mapInArrow(build, NODE).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    shared = _merged(nodes.where("key is not null"), folder)
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"), "n_children")
    parents = parents.withColumnRenamed("n_children", "size")
    whole = nodes.where("key is null").unionByName(shared, allowMissingColumns=True)
    return join_groups(whole, parents, "parent_key", "size", total).select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce(F.lower(F.hex("ends_sha")), F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
