"""From raw documents to packed training sequences, stage by stage.

``run(spark, folder)`` applies ``STAGES`` to the table ``documents`` of the folder.
Each stage is ``(spark, docs, folder) -> DataFrame``; its result is written as Parquet
below the checkpoint folder and read again as the next one's documents.  All but the
last return the columns of ``documents``.

Documents are judged row by row: those without a ``doc_id``, or with different texts for
one, pass or go by their own text.  Only line dedup leaves rows without an id as they are.
"""

from __future__ import annotations

import os
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.joins import bounded_broadcast
from metricwatch.llm import languages, lines, near_duplicates, packing, quality
from metricwatch.llm.skew import join_groups
from metricwatch.session import work_folder
from metricwatch.sources.tables import read_table

#: Texts that share so little with every learned language are in none of them.
LEAST_SCORE = 0.25


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the table's labels name; texts that are null or without letters go."""
    return languages.in_known_languages(docs, languages.learn_profiles(docs), LEAST_SCORE)


def check_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and are no anomaly; null texts go."""
    return quality.good_documents(docs, quality.fit_forest(docs, read_table(spark, folder, "labels")))


def dedup_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without recurring lines; those that are null or have nothing but white space left go."""
    return lines.drop_recurring_lines(docs).where(F.col("text").rlike(r"[^\s\p{Z}]")).withColumn(
        "n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the least id; of repeated rows one stays.

    Only the rows to drop are looked up, so the texts stay where they are.
    """
    key = next(name for n in count() if (name := f"row_key_{n}") not in docs.columns)
    rows = docs.withColumn(key, F.xxhash64("doc_id", "text"))  # only equal rows share it
    staged = work_folder(spark, "near-duplicate-rows")
    groups = near_duplicates.near_duplicates(rows, id_column=key).groupBy("component_id", key).agg(F.count("*").alias("copies"))
    groups.join(rows.select(key, "doc_id").distinct(), key).write.parquet(f"{staged}/groups")
    members = spark.read.parquet(f"{staged}/groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key"))).alias("first")
    several = members.groupBy("component_id").agg(F.count("*").alias("n"), first).where("n > 1")
    several.write.parquet(f"{staged}/several")
    several = spark.read.parquet(f"{staged}/several")
    judged = join_groups(members, several, "component_id", "n", members.count()).select(
        key, "copies", F.coalesce(F.col(key) == F.col("first.key"), F.lit(True)).alias("stays"))
    judged.where("not stays or copies > 1").write.parquet(f"{staged}/judged")
    judged = spark.read.parquet(f"{staged}/judged")
    repeated = rows.join(bounded_broadcast(judged.where("stays")), key, "left_semi").dropDuplicates([key])
    return rows.join(bounded_broadcast(judged), key, "left_anti").unionByName(repeated).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of at most 4096 tokens, as pieces of documents."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return packing.pack_documents(docs, tokenizer)


STAGES = [
    ("language identification", identify_language),
    ("quality rules", check_quality),
    ("line dedup", dedup_lines),
    ("near-duplicate removal", dedup_documents),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    staged = work_folder(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{staged}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
