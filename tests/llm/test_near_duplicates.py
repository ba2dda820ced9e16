from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplake.llm import near_duplicates as nd
from shoplake.llm.components import components
from tests.llm.samples import corpus, frame, words_of


def expected(rows, k, percent):
    sets = []
    for _, text in rows:
        w = words_of(text)
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} or ({tuple(w)} if w else set()))
    up = {i: i for i in range(len(rows))}

    def find(i):
        while up[i] != i:
            i = up[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            same_id = rows[i][0] is not None and rows[i][0] == rows[j][0]
            equal = sets[i] == sets[j]
            known = rows[i][0] is not None and rows[j][0] is not None
            if sets[i] and sets[j] and (same_id or equal or known and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])):
                up[find(i)] = find(j)
    ids = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        ids[find(i)].append(doc_id)
    least = {r: min((x for x in own if x is not None), default=None) for r, own in ids.items()}
    return Counter((rows[i][0], len(sets[i]), least[find(i)], rows[i][0] == least[find(i)]) for i in range(len(rows)))


@pytest.mark.parametrize(("k", "percent", "seed"), [(3, 85, 1), (5, 80, 2)])
def test_components_equal_all_pairs(spark, k, percent, seed):
    rows = corpus(seed, 90)
    found = nd.near_duplicates(frame(spark, rows), k, percent)
    assert Counter(map(tuple, found.collect())) == expected(rows, k, percent)


def test_buckets_larger_than_a_tile(spark, monkeypatch):
    monkeypatch.setattr(nd, "TILE", 3)
    rows = corpus(5, 80)
    found = nd.near_duplicates(frame(spark, rows), 3, 85)
    assert Counter(map(tuple, found.collect())) == expected(rows, 3, 85)


def test_empty_table(spark):
    assert nd.near_duplicates(frame(spark, [])).count() == 0


def test_signature_bound_keeps_pairs_at_the_limit():
    rng = np.random.default_rng(1)
    matches = rng.random((20_000, nd.BANDS * nd.ROWS)) < 0.85
    a = np.zeros(matches.shape, np.uint32)
    steps = nd.least_matches(0.85)
    assert len(nd.plausible(a, np.where(matches, 0, 1).astype(np.uint32), steps)) > 19_980
    far = rng.random(matches.shape) < 0.4
    assert len(nd.plausible(a, np.where(far, 0, 1).astype(np.uint32), steps)) < 20


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 50), (50, 100)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 100: 50}
