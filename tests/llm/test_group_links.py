"""Links between groups against a comparison of all pairs. All token sets are made up for the test."""

import random

import numpy as np
import pytest

from contactflow.llm import group_links as gl


def _family(rnd, size, edits):
    """Edited copies of one set and edited copies of these, most of them near the limit."""
    sets = [set(range(100))]
    while len(sets) < size:
        own = set(sets[0] if rnd.random() < 0.5 else rnd.choice(sets))
        for token in rnd.sample(sorted(own), rnd.randrange(edits)):
            own.remove(token)
            own.add(rnd.randrange(100, 2000))
        sets.append(own)
    return sets


def _components(n, links):
    label = list(range(n))
    while True:
        before = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


@pytest.mark.parametrize("documents", [gl.DOCUMENTS, 20])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, documents):
    monkeypatch.setattr(gl, "DOCUMENTS", documents)
    sets = _family(random.Random(7), 150, 20) + [set(range(5000, 5080)), set(range(5000, 5079)), {9000}]
    group = [0 if i and i % 3 == 0 else i for i in range(len(sets))]
    linked = {(i, j) for j in range(len(sets)) for i in range(j)
              if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "id long, tokens array<long>")
    rows = rows.union(rows.filter("id % 7 < 2"))  # repeated rows change nothing
    groups = spark.createDataFrame([(i, g) for i, g in enumerate(group) if g == 0], "id long, `group` long")
    found = [(r.a, r.b) for r in gl.links_between_groups(rows, groups, 75).collect()]
    assert linked.issuperset(found)
    known = list(enumerate(group))
    assert _components(len(sets), known + found) == _components(len(sets), known + sorted(linked))
    if documents > len(sets):
        assert len(found) < len(linked) / 2  # a large family isn't turned into pairs


def test_overlaps_of_rare_and_frequent_tokens():
    rnd = random.Random(2)
    sets = [sorted(rnd.sample(range(3000), 2500) + rnd.sample(range(3000, 9000), 300)) for _ in range(80)]
    common = gl._overlaps(np.array([len(s) for s in sets]), np.concatenate([np.array(s) for s in sets]))
    assert all(common[i, j] == len(set(sets[i]) & set(sets[j])) for i in range(80) for j in range(i))
