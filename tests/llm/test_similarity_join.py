"""The similarity join against a comparison of all pairs. All texts are made up for the test."""

import random
import re

import pytest

from contactflow.llm.similarity_join import similarity_join

DOCS = "doc_id long, text string, id string, token long, `group` string, n long"  # names that the join uses inside
ODD = ["", None, " \n\t ", "one", "One", "two words", "a b c d", "x" * 3000, "same words here " * 40, "same words here " * 41]


def _sets(texts):
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        yield {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _all_pairs(texts, percent):
    sets, parent = list(_sets(texts)), list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                lo, hi = sorted((root(i), root(j)))
                parent[hi] = lo
    return [(i, len(s), root(i)) for i, s in enumerate(sets)]


def _edited(rnd, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rnd.randrange(len(words))] = f"new{rnd.randrange(10**6)}"
    return words


def _families(seed):
    """Copies of copies, edited near the limit, and texts made of passages that many hold."""
    rnd = random.Random(seed)
    texts = list(ODD)
    passages = [[f"p{i}w{j}" for j in range(30)] for i in range(4)]
    for _ in range(15):
        chain = [f"w{rnd.randrange(500)}" for _ in range(rnd.randrange(20, 120))]
        texts.append(" ".join(chain))
        for _ in range(rnd.randrange(9)):
            chain = _edited(rnd, chain if rnd.random() < 0.5 else texts[-1].split(), rnd.randrange(4))
            texts.append(" ".join(chain).upper() if rnd.random() < 0.2 else " ".join(chain))
    for _ in range(30):
        own = [w for p in rnd.sample(passages, rnd.randrange(1, 4)) for w in p] + [f"v{rnd.randrange(500)}" for _ in range(rnd.randrange(25))]
        texts.append(" ".join(own))
    rnd.shuffle(texts)
    return texts


@pytest.mark.parametrize(("seed", "percent"), [(1, 80), (2, 80), (3, 60)])
def test_join_equals_all_pairs(spark, seed, percent):
    texts = _families(seed)
    rows = spark.createDataFrame([(i, t, "clash", 1, None, 2) for i, t in enumerate(texts)], DOCS).repartition(3)
    assert sorted(map(tuple, similarity_join(rows, percent=percent).collect())) == _all_pairs(texts, percent)


def test_empty_table(spark):
    assert similarity_join(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
