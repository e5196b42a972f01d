"""Text operators on small rows made up for the tests: against plain versions, round trips and odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from metricwatch.functions.workers import release_memory
from metricwatch.llm import (
    bpe, conversations, languages, lines, near_duplicates, neighbours, packing, quality, sharding, token_counts,
)

SCHEMA = "doc_id long, text string, id string, n_tokens string"
ODD = [None, "", " ", "a  b", "a ", "\n\n a\n", "aaaa" * 3000, "don't 'snot <|endoftext|> ", "x\x1c\x1c y !\x1c z",
       "日本語 中文 　é é.", "12 34.5", "same text here", "same text here", "word " * 30_000]


def _definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, repeated rows, a repeated id, long texts, and columns named like results."""
    rows = [(i, t, "x", "y") for i, t in enumerate(ODD)] + [(3, "a  b", "x", "y"), (3, "other", None, None), (None, "no id", "x", "y")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def byte_bpe():
    return bpe.ByteBpe(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


def test_merge_replay_equals_the_library_and_decodes_back(byte_bpe):
    import tiktoken
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.ranks, special_tokens={})
    rng = random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(rng.choices("ab '\n\t.1é漢́", k=rng.randint(1, 60))) for _ in range(500)]
    for text, ids in zip(texts, byte_bpe.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text)
        assert byte_bpe.decode(ids) == text.encode()


def test_encoding_round_trip_over_rows(odd_docs, empty_docs, byte_bpe):
    encoded = bpe.encode_documents(odd_docs, byte_bpe)
    decoded = Counter(bytes(r.decoded) for r in bpe.decode_documents(encoded, byte_bpe).collect())
    assert decoded == Counter((r.text or "").encode() for r in odd_docs.collect())
    assert bpe.round_trip_digests(odd_docs, byte_bpe).count() == odd_docs.count()
    assert bpe.encode_documents(empty_docs, byte_bpe).count() == 0


def test_token_counts_equal_the_library(odd_docs, empty_docs):
    definition = _definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    want = Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False)))
                   for r in odd_docs.collect())
    assert Counter(map(tuple, token_counts.token_counts(odd_docs, definition).collect())) == want
    assert token_counts.token_counts(empty_docs, definition).count() == 0


def test_packing_holds_every_token_once(odd_docs, empty_docs):
    definition = _definition("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    pieces = packing.pack_documents(odd_docs.where("doc_id != 3"), definition, capacity=64).toPandas()
    for doc, parts in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(parts["ids"]), "<u4").tolist()
        assert ids == [*library.encode(ODD[int(doc)] or "", add_special_tokens=False).ids, 2]
    for _, parts in pieces.sort_values("offset").groupby("sequence_id"):
        ends = (parts["offset"] + parts["length"]).tolist()
        assert parts["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(empty_docs, definition).count() == 0


def test_other_work_gets_the_memory_of_tokenizing():
    definition = _definition("word_bpe_49k.json")
    ids = packing.tokenize(definition, ["some words to remember"], 2)[0].tolist()
    assert token_counts.load_tokenizer.cache_info().currsize == 1
    release_memory()
    assert token_counts.load_tokenizer.cache_info().currsize == 0
    assert packing.tokenize(definition, ["some words to remember"], 2)[0].tolist() == ids


def test_first_fit_equals_a_plain_search():
    sizes = np.random.default_rng(1).integers(1, 100, 300)
    free, want = [], {}
    for i in np.argsort(-sizes, kind="stable"):
        k = next((k for k, room in enumerate(free) if room >= sizes[i]), len(free))
        free += [100] * (k == len(free))
        free[k] -= sizes[i]
        want[i] = k
    assert packing.first_fit(sizes, 100)[0].tolist() == [want[i] for i in range(300)]


def test_languages_of_held_out_documents(spark, small, odd_docs, empty_docs):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    profiles = languages.learn_profiles(docs.where("doc_id % 2 = 0"))
    found = languages.identify(docs.where("doc_id % 2 = 1"), profiles).join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.95 * found.count()
    odd = {r.doc_id: r for r in languages.identify(odd_docs, profiles).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2, 10))
    assert languages.learn_profiles(empty_docs.withColumn("lang", empty_docs.id)) == {}
    assert {r.lang_pred for r in languages.identify(odd_docs, {}).collect()} == {"und"}


def _plain_statistics(text: str) -> list[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {k for i, w in enumerate(windows) if w in often for k in range(i, i + 8)}
    full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated)]


def test_quality_statistics_and_verdicts(spark, small, odd_docs, empty_docs):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    texts = [r.text for r in docs.select("text").collect()] + [t or "" for t in ODD[:-1]] + ["a b c d e f g h i\n" * 5]
    assert quality.statistics(texts)[:, :5].tolist() == [_plain_statistics(t) for t in texts]
    forest = quality.fit_forest(docs, labels)
    judged = quality.judge(docs, forest).join(labels, "doc_id").where("not base_failed")
    assert judged.where("kept = (quality = 1)").count() > 0.95 * judged.count()
    assert quality.judge(odd_docs, forest).count() == odd_docs.count()
    assert quality.fit_forest(empty_docs, labels) is None
    assert quality.judge(odd_docs.where("doc_id = 0"), None).first().kept is False


def test_shards_are_even_gapless_and_keep_copies_together(spark, small, odd_docs, empty_docs):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = sharding.assign_shards(docs, 5).join(docs, "doc_id").toPandas()
    assert (found.groupby("text")["shard"].nunique() == 1).all()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    loads = found.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() < 0.02 * loads.mean()
    odd = sharding.assign_shards(odd_docs, 3).toPandas()
    assert len(odd) == odd_docs.count() and sorted(odd["size"])[:3] == [16, 16, 17]
    assert sharding.assign_shards(empty_docs, 3).count() == 0


def _components(texts: dict[int, str | None], words: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        parts = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(parts[k:k + words]) for k in range(max(len(parts) - words + 1, 1))} if parts else set()
    least = {i: i for i in texts}
    for _ in texts:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    return least


@pytest.mark.parametrize("block", [2048, 8])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "one", 3: "ONE", 4: "É é", 5: "é É"}
    base = [str(rng.random()) for _ in range(60)]
    for i in range(6, 46):  # copies with ever more changed words, so that groups hang together by chains
        if i % 2:
            base[rng.randrange(60)] = str(i)
        texts[i] = " ".join(base)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, words=2).collect()}
    assert got == _components(texts, 2)


def test_near_duplicates_of_odd_rows(odd_docs, empty_docs):
    rows = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.component_id for r in rows if r.doc_id in (11, 12)} == {11}
    assert near_duplicates.near_duplicates(empty_docs).count() == 0


def test_recurring_lines_stay_in_the_first_document_only(spark, odd_docs, empty_docs):
    docs = spark.createDataFrame([
        (1, "first words of one\nOrder 12 was sent to you on day 7 of May", "a"),
        (2, "second words of two\nOrder 99 was sent to you on day 31 of May\nok", "b"),
        (3, "Order 5 was sent to you on day 1 of May", "c"), (4, None, "d"), (5, "ok", "e"),
        (6, "a b c d\na b c d", "f"), (7, "a b c e", "g")], "doc_id long, text string, drops string")
    got = {r.doc_id: r.text for r in lines.drop_recurring_lines(docs).collect()}
    assert got == {1: "first words of one\nOrder 12 was sent to you on day 7 of May", 2: "second words of two\nok",
                   3: "", 4: None, 5: "", 6: "a b c d\na b c d", 7: "a b c e"}
    assert lines.drop_recurring_lines(docs).columns == docs.columns
    assert lines.drop_recurring_lines(odd_docs).count() == odd_docs.count()
    assert lines.drop_recurring_lines(empty_docs).count() == 0


def test_lines_of_figures_recur_only_exactly(spark):
    texts = ["2019 14 3.5\n1 2 3 4 5 6", "2020 17 9.1\n1 2 3 4 5 7", "2019 14 3.5\nkept", "価格は3円です 数は5 以上",
             "色は4番です 数は5 以上", "価格は8円です 数は9 以上"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.drop_recurring_lines(docs).collect()}
    assert got == dict(enumerate(texts)) | {2: "kept", 5: ""}


def test_short_lines_and_lines_without_spaces_recur_too(spark):
    repeated = "Menu\n日本語の長い一行です。\nHome\tNews\tContact\n}\n12"
    docs = spark.createDataFrame([(1, repeated), (2, f"{repeated}\n\n \r\nnew"), (3, "\n \r\n13\nMenus")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.drop_recurring_lines(docs).collect()}
    assert got == {1: repeated, 2: "\n \r\nnew", 3: "\n \r\n13\nMenus"}


def _alike(a, b):
    """Whether two lines of ten tokens agree in four of five pairs of tokens, among them the first, and in a word."""
    same = [k for k in range(0, 10, 2) if a[k:k + 2] == b[k:k + 2]]
    return len(same) >= 4 and 0 in same and any(t != "<*>" for k in same for t in a[k:k + 2])


def test_recurring_lines_equal_all_pairs(spark):
    rng = random.Random(5)
    made = [[[rng.choice(["all", "<*>"]), "<*>", *rng.choices(["<*>", "x", "y"], [6, 1, 1], k=8)] for _ in range(2)] for _ in range(60)]
    made = [[t for t in doc if set(t) != {"<*>"}] for doc in made]
    texts = {k: [" ".join(t).replace("<*>", str(k)) for t in doc] for k, doc in enumerate(made)}
    docs = spark.createDataFrame([(k, "\n".join(t)) for k, t in texts.items()], "doc_id long, text string")
    want = {k: "\n".join(line for line, a in zip(texts[k], doc) if not any(_alike(a, b) for e in made[:k] for b in e))
            for k, doc in enumerate(made)}
    assert 20 < sum(map(bool, want.values())) < 55
    assert {r.doc_id: r.text for r in lines.drop_recurring_lines(docs, varied=1).collect()} == want


def test_lines_that_differ_in_a_word_recur_only_as_a_template_of_many_documents(spark):
    texts = ["My name is John Smith", "My name is John Baker", "The capital of France is Paris today", "The capital of France is Lyon today",
             "My name is John Smith"]
    texts += [f"This page was last edited by {c * 4} on our site" for c in "abcdefghijkl"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.drop_recurring_lines(docs).collect()}
    assert got == {k: "" if k == 4 or k > 5 else t for k, t in enumerate(texts)}


def test_no_line_is_lost_that_did_not_recur(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    rest = {r.doc_id: Counter((r.text or "").split("\n")) for r in lines.drop_recurring_lines(docs).collect()}
    seen, dropped, unique = set(), 0, 0
    for r in docs.orderBy("doc_id").collect():
        own = Counter((r.text or "").split("\n"))
        for line in own - rest[r.doc_id]:
            dropped += 1
            unique += re.sub(r"\S*\d\S*", "<*>", line) not in seen
        seen |= {re.sub(r"\S*\d\S*", "<*>", line) for line in own}
    assert dropped > 100 and unique == 0


def test_pipeline_selects_rows_whatever_their_ids(spark, small):
    one, two, three = ("the first text has these words in it", "another text with quite different words", "no id stands beside this one here")
    docs = spark.createDataFrame([(7, one), (7, two), (None, three), (9, one), (None, two), (7, one)], "doc_id long, text string")
    kept = corpus_pipeline.dedup_documents(spark, docs, small).collect()
    assert sorted(kept, key=lambda r: r.text) == sorted([(7, one), (7, two), (None, three)], key=lambda r: r[1])

    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = corpus_pipeline.identify_language(spark, docs, small).count()
    assert found and corpus_pipeline.identify_language(spark, docs.withColumn("doc_id", F.lit(None).cast("long")), small).count() == found


def test_every_labelled_document_counts_for_the_forest(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(5000)]
    texts = [" ".join(rng.sample(words, 40)) + " #" * (i % 7) for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    labels = spark.createDataFrame([(i, int(i % 7 < 6)) for i in range(3000)], "doc_id long, quality int")
    forest = quality.fit_forest(docs, labels)
    data = quality.features(quality.statistics(texts))
    good = np.arange(3000) % 7 < 6
    want = quality.IsolationForest.fit(data[good], data.min(axis=0), data.max(axis=0))
    assert np.array_equal(forest.depth, want.depth) and forest.usual == want.usual
    assert np.array_equal(forest.score(data) <= forest.threshold, good)


def test_path_lengths_equal_a_plain_recursion():
    rng = np.random.default_rng(8)
    data, height = rng.random((60, 3)), 6
    forest = quality.IsolationForest.fit(data, np.zeros(3), np.full(3, 2.0), trees=20, sample=60, height=height)

    def path(row, tree, node, level, rows):
        if level == height or len(rows) < 2:
            return level + quality._path(len(rows))
        k, at = forest.column[tree, node], forest.split[tree, node]
        right = row[k] > at
        return path(row, tree, 2 * node + 1 + right, level + 1, rows[(rows[:, k] > at) == right])

    asked = np.concatenate([data[:20], rng.random((20, 3)) * 2])
    want = [2 ** (-np.mean([path(row, t, 0, 0, data) for t in range(20)]) / quality._path(60)) for row in asked]
    assert np.allclose(forest.score(asked), want)


@pytest.mark.parametrize("block", [1000, 2])
def test_only_maximal_conversations_are_rendered(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    said = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "bye"), ("user", "again")]
    logs = {1: said[:2], 2: said[:4], 3: said, 4: said, 5: [said[1], said[0]], 6: said[:3] + [("assistant", "no")]}
    rows = [(c, k, role, text) for c, turns in logs.items() for k, (role, text) in enumerate(turns)]  # made-up chats
    turns = spark.createDataFrame(rows + [rows[0], (7, None, "user", "x"), (None, 1, "user", "x")],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.text for r in conversations.render_conversations(turns).collect()}
    want = {c: "".join(f"<|im_start|>{role}\n{text or ''}<|im_end|>\n" for role, text in logs[c]) for c in (3, 5, 6)}
    assert got == want
    assert conversations.render_conversations(turns.where("false")).count() == 0


def test_nearest_neighbours_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "INDEXED", 300)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((900, 16)) * rng.uniform(0.5, 2, (900, 1))
    vectors[1] = vectors[40] = vectors[60]
    vectors[100:130] = vectors[3] * 3  # copies in several places, near the top for many queries
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] + [1.0] * 15), (2004, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(0, vectors[0].tolist())],
                                 "vec_id long, embedding array<double>")
    got = neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), 10).toPandas()
    found = 0
    for query, hits in got.groupby("query_id"):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:10]
        assert hits["rank"].tolist() == list(range(1, 11))
        assert np.allclose(hits["score"], scores[hits["vec_id"]])
        copies = hits[hits["vec_id"].between(100, 129)]
        assert copies["score"].nunique() < 2 and copies["vec_id"].is_monotonic_increasing
        found += len({*best} & {*hits["vec_id"]})
    assert got["query_id"].nunique() == 45 and found >= 0.9 * 450
    assert neighbours.nearest(rows.where("false"), rows, 10).count() == 0
