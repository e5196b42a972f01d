"""Exact duplicates among whole texts, found with counting quotient filters.

Every task packs the fingerprints of its texts into quotient filters: the high bits of a
fingerprint are its place, only the low ones are stored, sorted, with how often they occur.
Filters of the same range of fingerprints merge without loss, whatever their sizes, because
place and remainder together are the fingerprint.  Only texts whose fingerprint counts more
than one are compared byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.workers import ensure_on_workers
from ..session import work_folder
from .chunks import text_blocks
from .skew import join_groups

#: Fingerprints that a task holds before it packs them, and about so many rows for each merged filter.
BLOCK, MERGED = 1 << 22, 1 << 18


@dataclass
class QuotientFilter:
    """Sorted fingerprints of ``width`` bits and their counts, in one slot each.

    ``occupied`` has a bit for every quotient (the high bits of a fingerprint), ``last``
    one for every slot: whether the slot ends the run of its quotient.
    """

    width: int
    occupied: np.ndarray
    last: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, prints: np.ndarray, counts: np.ndarray, width: int) -> QuotientFilter:
        """From distinct fingerprints in ascending order; there are about as many quotients as fingerprints."""
        bits = min(len(prints).bit_length(), width - 1)
        rest = np.uint64(width - bits)
        quotients = prints >> rest
        occupied = np.zeros(1 << bits, bool)
        occupied[quotients.astype(np.int64)] = True
        last = np.append(quotients[1:] != quotients[:-1], True)[:len(prints)]
        return cls(width, occupied, last, prints & ((np.uint64(1) << rest) - np.uint64(1)), counts)

    def prints(self) -> np.ndarray:
        """The fingerprints in ascending order."""
        rest = np.uint64(self.width - (len(self.occupied).bit_length() - 1))
        run = np.cumsum(self.last) - self.last
        return np.flatnonzero(self.occupied).astype(np.uint64)[run] << rest | self.remainders

    @classmethod
    def merge(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """One filter that counts what all of them count; they must have the same width."""
        filters = list(filters)
        prints = np.concatenate([f.prints() for f in filters])
        order = np.argsort(prints, kind="stable")  # merges the sorted runs
        prints, counts = prints[order], np.concatenate([f.counts for f in filters])[order]
        first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[:len(prints)])
        return cls.build(prints[first], np.add.reduceat(counts, first) if len(first) else counts, filters[0].width)

    def pack(self) -> bytes:
        """Bit maps, remainders in as many bytes as they need, and the counts above one."""
        rest = self.width - (len(self.occupied).bit_length() - 1)
        many = self.counts > 1
        head = np.array([self.width, len(self.occupied), len(self.last)], "<i8")
        low = self.remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-rest // 8)]
        return b"".join(x.tobytes() for x in (
            head, np.packbits(self.occupied), np.packbits(self.last), np.packbits(many), low, self.counts[many].astype("<i8")))

    @classmethod
    def unpack(cls, data: bytes) -> QuotientFilter:
        width, places, slots = np.frombuffer(data, "<i8", 3).tolist()
        raw, at = np.frombuffer(data, np.uint8), 24

        def take(size: int) -> np.ndarray:
            nonlocal at
            at += size
            return raw[at - size:at]

        occupied, last, many = (np.unpackbits(take(-(-n // 8)), count=n).astype(bool) for n in (places, slots, slots))
        size = -(-(width - (places.bit_length() - 1)) // 8)
        low = np.zeros((slots, 8), np.uint8)
        low[:, :size] = take(slots * size).reshape(slots, size)
        counts = np.ones(slots, np.int64)
        counts[many] = np.frombuffer(raw[at:].tobytes(), "<i8")
        return cls(width, occupied, last, low.view("<u8").ravel(), counts)


def repeated_prints(prints: DataFrame, rows: int) -> DataFrame:
    """``(print, n)`` of the fingerprints that occur ``n`` > 1 times in the column ``print`` of about ``rows`` rows."""
    ensure_on_workers(prints.sparkSession)
    bits = max(1, (rows // MERGED).bit_length())  # of a fingerprint, to tell which merged filter counts it
    width = 64 - bits

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filters() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held).view(np.uint64), return_counts=True)
            shard = (found >> np.uint64(width)).astype(np.int64)
            starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
            parts = zip(starts, np.append(starts[1:], len(found)))
            packed = [QuotientFilter.build(found[a:b] & np.uint64((1 << width) - 1), counts[a:b], width).pack() for a, b in parts]
            return pa.RecordBatch.from_arrays([pa.array(shard[starts]), pa.array(packed, pa.binary())], ["shard", "filter"])

        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False))
            if sum(map(len, held)) >= BLOCK:
                yield filters()
                held = []
        if sum(map(len, held)):
            yield filters()

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        merged = QuotientFilter.merge(map(QuotientFilter.unpack, rows["filter"]))
        many = merged.counts > 1
        prints = np.uint64(int(rows["shard"].iloc[0]) << width) | merged.prints()[many]
        return pd.DataFrame({"print": prints.view(np.int64), "n": merged.counts[many]})

    return prints.select("print").mapInArrow(pack, "shard long, filter binary").groupBy("shard").applyInPandas(
        merge, "print long, n long")


def exact_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)``, one row for each input row.

    Texts are equal if they are identical once A-Z are in lower case; a null text is an
    empty one.  Of equal texts the row with the largest id stays: ``keep_id``.  Rows
    without an id count in ``group_size`` and are kept only if no row of their group has
    an id; rows that repeat the largest id are all kept.  Other columns are left out.

    Digests are staged below the checkpoint folder; texts are read a second time, and only
    those that may have a copy are shuffled, once for each task that holds them.
    """
    spark = docs.sparkSession
    ensure_on_workers(spark)
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def normal(block: pa.RecordBatch) -> list[bytes]:
        raw = pc.fill_null(block.column("text"), "").cast(pa.binary())
        return [t.lower() for t in raw.to_pylist()]  # of bytes, only A-Z change

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            known = normal(block)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array([xxhash.xxh3_64_intdigest(t) for t in known], pa.uint64()).view(pa.int64()),
                 pa.array([hashlib.sha256(t).digest() for t in known], pa.binary())], ["id", "print", "sha"])

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            known = normal(block)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array([xxhash.xxh3_64_intdigest(t) for t in known], pa.uint64()).view(pa.int64()),
                 pa.array(known, pa.binary())], ["id", "print", "normal"])

    folder = work_folder(spark, "exact-duplicates")
    texts.mapInArrow(digest, f"id {kind}, print long, sha binary").write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    rows = digests.count()
    repeated_prints(digests, rows).write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")

    # Byte for byte: rows meet only if their whole texts are equal, and copies in one task meet before the shuffle.
    suspects = join_groups(texts.mapInArrow(normalise, f"id {kind}, print long, normal binary"), repeated, "print", "n", rows)
    suspects.where("n is not null").groupBy("print", "normal").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1").select(
        F.unhex(F.sha2("normal", 256)).alias("sha"), "keep_id", "group_size").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return join_groups(digests.select("id", "sha"), groups, "sha", "group_size", rows).select(
        F.col("id").alias(id_column), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))
