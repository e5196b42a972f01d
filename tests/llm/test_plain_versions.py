"""Text operators against plain versions of the same method, and the corpus pipeline on odd rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from metricwatch.llm import bpe, languages, near_duplicates, sharding


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_round_trip_digests_equal_the_library(spark):
    import tiktoken
    own = bpe.ByteBpe(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    texts = [None, "", " \n ", "don't <|endoftext|>", "日本語 é 12 34.5", "same", "same", "word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        want[i] = (len(ids), _sha256(",".join(map(str, ids)).encode()), _sha256((text or "").encode()))
    assert {r[0]: tuple(r[1:4]) for r in bpe.round_trip_digests(docs, own).collect()} == want


def _plain_language(text: str, profiles: dict[str, list[str]], most: int) -> tuple[str, float]:
    """Out-of-place distance with strings and dictionaries."""
    line = re.sub(" +", " ", "".join(c if c.isalpha() else " " for c in f" {text.lower()} "))
    grams = Counter(line[i:i + n] for n in (1, 2, 3) for i in range(len(line) - n + 1))
    grams = {g: n for g, n in grams.items() if g != " " and not (len(g) == 3 and g[1] == " ")}
    if not grams:
        return "und", 0.0
    top = sorted(grams, key=lambda g: (-grams[g], len(g), g))[:most]
    alike: dict[int, list[int]] = {}
    for place, gram in enumerate(top):
        alike.setdefault(grams[gram], []).append(place)
    apart = {}
    for name, profile in profiles.items():
        places = {g: i for i, g in enumerate(profile)}
        apart[name] = np.mean([abs(places[g] - np.mean(alike[grams[g]])) if g in places else most for g in top])
    best = min(sorted(apart), key=apart.__getitem__)
    return best, 1 - min(apart[best] / most, 1)


def test_languages_equal_a_plain_out_of_place_distance(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    learned = languages.learn_profiles(docs)
    spelled = {name: ["".join(chr(int(g) >> shift & 0x1FFFFF) for shift in (42, 21, 0) if int(g) >> shift) for g in profile]
               for name, profile in learned.items()}
    guess = languages.classifier(learned)
    texts = [r.text for r in docs.limit(100).collect() if r.text] + ["a", "12 .", "É é", "x1y2 z", "日本語 中文"]
    for text in texts:
        name, score = guess(text)
        plain, expected = _plain_language(text, spelled, languages.PROFILE)
        assert name == plain and abs(score - expected) < 1e-9


def test_shards_equal_a_plain_search_for_the_least_load():
    sizes = {unit: int(size) for unit, size in enumerate(np.random.default_rng(4).integers(1, 50, 200))}
    loads, want = [0] * 7, {}
    for unit in sorted(sizes, key=lambda u: (-sizes[u], u)):
        want[unit] = loads.index(min(loads))
        loads[want[unit]] += sizes[unit]
    assert sharding.schedule(sizes, 7) == want


def _joined(n: int, links: list[tuple[int, int]]) -> list[int]:
    name = list(range(n))
    for a, b in links:
        name = [min(name[a], name[b]) if x in (name[a], name[b]) else x for x in name]
    return name


def test_links_by_signature_span_all_that_is_alike():
    rng, limits = np.random.default_rng(6), near_duplicates.fewest_matches(0.8, 1e-6)
    width = near_duplicates.ROWS * near_duplicates.BANDS
    families = rng.integers(0, 256, (12, width), dtype=np.uint8)
    values = families[rng.integers(0, 12, 90)]
    values = np.where(rng.random(values.shape) < rng.uniform(0, 0.3, (90, 1)), rng.integers(0, 256, values.shape), values).astype(np.uint8)
    rows = pd.DataFrame({"cluster": np.sort(rng.integers(0, 9, 90)), "part": 0, "node": range(90), "component": range(90),
                         "outside": True, "n_shingles": rng.integers(90, 125, 90), "signature": [v.tobytes() for v in values]})
    every = []
    for a in range(90):
        for b in range(a):
            low, high = sorted((rows["n_shingles"][a], rows["n_shingles"][b]))
            alike = all((values[a, :n] == values[b, :n]).sum() >= fewest for n, fewest in limits)
            if rows["cluster"][a] == rows["cluster"][b] and 100 * low >= 80 * high and alike:
                every.append((a, b))
    found = near_duplicates.links_by_signature(rows, 80, limits)
    assert every and {*map(lambda x: (max(x), min(x)), found)} <= {*every}
    assert _joined(90, found) == _joined(90, every)


def test_pipeline_stages_on_odd_rows(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    few = docs.orderBy("doc_id").limit(3)
    odd = [few.withColumn("text", F.lit(t)) for t in (None, "", "\n \n", "12 .", "word " * 30_000)]
    odd += [few, few.withColumn("doc_id", F.lit(None).cast("long"))]
    docs = reduce(DataFrame.unionByName, odd, docs).withColumns(
        {name: F.lit(name) for name in ("id", "key", "drops", "row_key_0", "component_id", "copies", "stays", "n_tokens")})
    columns, before = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, small).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == columns and 0 < docs.count() <= before
        assert docs.where(r"text is null or not text rlike '\\p{L}' or row_key_0 != 'row_key_0'").isEmpty()
        before = docs.count()
    assert docs.groupBy("text").count().where("count > 1").isEmpty()
    packed = corpus_pipeline.pack(spark, docs, small)
    assert packed.where("start = 0").count() == before


def test_pipeline_on_an_empty_table(spark, small, tmp_path):
    for table in ("documents", "labels"):
        rows = spark.read.parquet(f"{small}/{table}.parquet")
        (rows.where("false") if table == "documents" else rows).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
