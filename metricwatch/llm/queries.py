"""The text operators applied to the tables of a folder; each query takes (spark, folder).

Tokenizer files are read from the folder named by the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    bpe, conversations, exact_duplicates, languages, lines, near_duplicates, neighbours, packing, quality, sharding,
    token_counts, word_runs,
)


def _tokenizer(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the multilingual byte-level vocabulary and decoded again."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), bpe.ByteBpe(ranks))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 1024 tokens."""
    counts = token_counts.token_counts(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def recurring_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return lines.drop_recurring_lines(read_table(spark, folder, "documents"))


def _held_out() -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles of those documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    profiles = languages.learn_profiles(docs.where(~_held_out()))
    return languages.identify(docs, profiles).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with similar sets of word pairs in one component; the least id of each is kept."""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    forest = quality.fit_forest(docs, read_table(spark, folder, "labels"))
    return quality.judge(docs, forest)


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one begins with, as one training text."""
    return conversations.render_conversations(read_table(spark, folder, "conversations"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    dealt = sharding.assign_shards(read_table(spark, folder, "documents"), 40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose texts are equal but for the case of A-Z; the one with the largest id is kept."""
    return exact_duplicates.exact_duplicates(read_table(spark, folder, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs of words each document has, the longest one, and checksums of all and of the text without them."""
    first = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return word_runs.word_runs(docs).withColumn("top", first).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"), (-F.col("top.shorter")).alias("length"),
        F.col("top.period").alias("period"), F.floor(-1000 * F.col("top.shorter") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
