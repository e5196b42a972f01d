"""Exact duplicates, shared conversation beginnings and periodic runs against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from metricwatch.llm import conversation_trie, exact_duplicates, skew, word_runs
from metricwatch.llm.exact_duplicates import QuotientFilter

SCHEMA = "doc_id long, text string, print string, n string"
TURNS = "conv_id long, turn long, role string, text string, key string"


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    lots = [rng.integers(0, 3000, n).astype(np.uint64) * np.uint64(2**50 + 7) % np.uint64(2**60) for n in (0, 1, 500, 4000)]
    filters = []
    for lot in lots:
        prints, counts = np.unique(lot, return_counts=True)
        filters.append(QuotientFilter.unpack(QuotientFilter.build(prints, counts, 60).pack()))
        assert (filters[-1].prints() == prints).all() and (filters[-1].counts == counts).all()
    merged = QuotientFilter.merge(filters)
    assert dict(zip(merged.prints().tolist(), merged.counts.tolist())) == Counter(np.concatenate(lots).tolist())


@pytest.mark.parametrize("most", [1000, 2])
def test_equal_texts_are_grouped_byte_for_byte(spark, monkeypatch, most):
    texts = ["Same TEXT", "same text", "same text ", None, "", "ÉCOLE", "école", "école ", "word " * 40_000] + ["hot"] * 300
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, None, None, None), (None, "hot", None, None), (None, "alone", None, None)]
    monkeypatch.setattr(exact_duplicates, "join_groups", lambda *a: skew.join_groups(*a, most))  # beyond a broadcast, too
    got = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(i)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter(map(tuple, got)) == want
    assert exact_duplicates.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, found in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(found) - 1) * (len(path[-1][1]) if path else 0)
    return [(min(found), len(path), min(members[path[:-1]]) if path else None, len(found), children[path], leaves[path], saved[path],
             hashlib.sha256(",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(path)).encode()).hexdigest())
            for path, found in members.items()]


@pytest.mark.parametrize("shard", [1 << 20, 20])
def test_trie_equals_a_plain_one(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "TURNS", shard)
    monkeypatch.setattr(conversation_trie, "IDS", 7)
    rng = random.Random(2)
    convs = {i: [("user", rng.choice("abc")) for _ in range(rng.randint(1, 6))] for i in range(120)}
    convs |= {i: [("user", "a"), ("", "")] for i in range(200, 260)} | {300: [("user", "x" * 50_000)] * 40, 301: []}
    rows = [(c, i or None, role or None, text or None, "k") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "no conversation", None)]
    turns = spark.createDataFrame(rows, TURNS)
    got = conversation_trie.prefix_trie(turns, spark.createDataFrame([(301,), (300,)], "conv_id long"))
    # Conversation 300 repeats one row's content under its own turn numbers; 301 has no turns.
    assert Counter(map(tuple, got.collect())) == Counter(plain_trie(convs))


def test_trie_of_nothing_is_empty(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_repeated_turns_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "a", ""), (1, 0, "user", "a", "")]
    got = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).select("depth", "n_children").collect()
    assert sorted(map(tuple, got)) == [(0, 1), (1, 1), (2, 0)]


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = None
        for k in range(len(words) - p + 1):
            if k < len(words) - p and words[k] == words[k + p]:
                start = k if start is None else start
            elif start is not None:
                if k - start + p >= max(12, 2 * p):
                    found.setdefault((start, k - start + p), p)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("kept", [4096, 20])
def test_runs_equal_a_plain_search(monkeypatch, kept):
    monkeypatch.setattr(word_runs, "KEPT", kept)
    monkeypatch.setattr(word_runs, "PLACES", 1 << 20 if kept > 20 else 64)
    word_runs._kept.cache_clear()
    rng = np.random.default_rng(4)
    for _ in range(500):
        size = int(rng.integers(0, 150))
        words = rng.integers(1, int(rng.integers(2, 6)), size)
        if size > 20 and rng.random() < 0.5:  # a long period, several times
            period = size // int(rng.integers(3, 9))
            words = rng.integers(1, 50, size)[np.arange(size) % period]
        assert list(map(tuple, word_runs.find_runs(words).tolist())) == plain_runs(words.tolist())
    word_runs._kept.cache_clear()


def test_runs_of_documents(spark):
    texts = [None, "", " \n", "a b c " * 4 + "end", "x\x1cy " * 12, "la " * 5000 + "no", "a b " * 5]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, texts[3], None, None), (None, "a", None, None)]
    got = Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in word_runs.word_runs(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == Counter([
        (0, (), ""), (1, (), ""), (2, (), ""), (3, ((0, 12, 3),), "a b c end"), (3, ((0, 12, 3),), "a b c end"),
        (4, ((0, 12, 1),), "x\x1cy"), (5, ((0, 5000, 1),), "la no"), (6, (), "a b " * 4 + "a b"), (None, (), "a")])
    assert word_runs.word_runs(spark.createDataFrame([], SCHEMA)).count() == 0
