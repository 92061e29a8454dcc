"""Ranked search against scoring every document. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from contactflow.llm.ranked_search import best_of_lists, search

DOCS = "doc_id long, text string, n long, query string, score int, terms string"  # names that the search uses inside
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _all_scored(docs, queries, k):
    held = {i: Counter(_terms(t)) for i, t in docs}
    held = {i: c for i, c in held.items() if c}
    total = sum(c.total() for c in held.values())
    holders = Counter(w for c in held.values() for w in c)
    rows = []
    for q, text in queries:
        scores = {}
        for i, c in held.items():
            m = 100 - 25 + 25 * c.total() * len(held) // total
            scores[i] = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                            for w in _terms(text) if w in c)
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return rows


def _texts(seed, many, vocabulary=60):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)] + ["Élan", "ÉLAN", "élan", "x_y", "a-B", "漢字", "3rd"]
    falling = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(rnd.choices(words, falling, k=rnd.choice([1, 3, 10, 40, 200]))) for _ in range(many)]


ODD = [None, "", " ,;\n", "w0", "W0", "w0 w0 w0", "\x00w1\x7fw2", "long " * 30_000 + "w59"]


@pytest.mark.parametrize("shard", [7, 1 << 15])
def test_search_equals_scoring_every_document(spark, shard):
    docs = list(enumerate(ODD + _texts(1, 300) + _texts(2, 5) * 12))  # with many equal documents
    queries = list(enumerate([*_texts(3, 12), None, "", "unheard of", "w0 w0 w1 W59", "long"]))
    rows = spark.createDataFrame([(i, t, 1, "clash", 2, None) for i, t in docs], DOCS).repartition(3)
    found = search(rows,
                   spark.createDataFrame(queries, "item_id long, text string"), k=9, shard_docs=shard)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _all_scored(docs, queries, 9)


def test_queries_in_several_blocks(spark):
    docs, queries = list(enumerate(_texts(4, 80))), list(enumerate(_texts(5, 15)))
    found = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"),
                   k=3, block_bytes=600)
    assert sorted(map(tuple, found.collect())) == _all_scored(docs, queries, 3)


def test_reading_lists_from_the_top_finds_the_best():
    rnd = np.random.default_rng(6)
    for _ in range(300):
        n, k = int(rnd.integers(1, 3000)), int(rnd.integers(1, 12))
        lists, scores = [], np.zeros(n, np.int64)
        for _ in range(int(rnd.integers(1, 6))):
            docs = rnd.permutation(n)[: int(rnd.integers(1, n + 1))]
            worth = np.sort(rnd.integers(1, int(rnd.choice([3, 1000])), len(docs)))[::-1]
            lists.append((docs, worth))
            scores[docs] += worth
        least = int(rnd.integers(1, scores.max() + 2))
        own, found = best_of_lists(lists, n, k, least)
        assert (found == scores[own]).all()
        want = [(-s, i) for i, s in enumerate(scores.tolist()) if s >= least]
        assert sorted(zip((-found).tolist(), own.tolist(), strict=True))[:k] == sorted(want)[:k]


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "w0")], "item_id long, text string")
    assert search(docs, queries).isEmpty()
    assert search(spark.createDataFrame([(1, "w0"), (2, None)], "doc_id long, text string"), queries.limit(0)).isEmpty()
