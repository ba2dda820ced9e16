from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplake.llm.vector_codes import Nearest, compress

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, whole int, error int"


def slow(rows, n_parts, n_entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v], l) for i, v, l, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // n_parts
    parts = [[v[p * width:(p + 1) * width] for p in range(n_parts)] for _, v, _ in kept]
    books = [[own[p] for own in parts[:n_entries]] for p in range(n_parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for turn in range(rounds + 1):
        found = [[nearest(own[p], books[p]) for p in range(n_parts)] for own in parts]
        if turn < rounds:
            for p in range(n_parts):
                for k in range(len(books[p])):
                    mine = [own[p] for own, f in zip(parts, found) if f[p][1] == k]
                    if mine:
                        books[p][k] = [sum(x) // len(mine) for x in zip(*mine)]
    errors = [sum(e for e, _ in f) for f in found]
    by_label = defaultdict(int)
    for (_, _, label), e in zip(kept, errors):
        by_label[label] += e
    return Counter((i, tuple(k for _, k in f), e, by_label[l]) for (i, _, l), f, e in zip(kept, found, errors)), books


@pytest.mark.parametrize("seed,n,entries,rounds", [(1, 150, 8, 2), (2, 90, 16, 5), (3, 5, 8, 2), (4, 200, 4, 0)])
def test_codes_equal_those_of_full_comparisons(spark, seed, n, entries, rounds):
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.05) for c in rng.choice(centres)], rng.choice([1, 2, None])) for i in range(n)]
    rows += [(5000, None, 1), (5001, [math.nan] + [0.0] * 7, 1), (5002, [None] + [0.0] * 7, 1), (5003, [math.inf] * 8, 2)]
    rows += [(None, [0.5] * 8, 1), rows[0], (1, [0.25] * 8, 2), (6000, [-0.001] * 8, 2)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "x", 1, 1) for r in rows], SCHEMA).repartition(4)
    found, books = compress(table, n_parts=4, n_entries=entries, rounds=rounds)
    expected, expected_books = slow(rows, 4, entries, rounds)
    assert Counter((r.vec_id, tuple(r.codes), r.error, r.label_error) for r in found.collect()) == expected
    assert books.tolist() == expected_books


def test_bounds_spare_comparisons_and_stay_right(monkeypatch):
    from shoplake.llm import vector_codes

    compared = []
    full = vector_codes.distances
    monkeypatch.setattr(vector_codes, "distances", lambda parts, entries: compared.append(len(parts)) or full(parts, entries))
    rng = np.random.default_rng(7)
    centres = rng.integers(-500, 500, (10, 4))
    parts = (centres[rng.integers(0, 10, 2000)] + rng.integers(-20, 20, (2000, 4))).astype(float)
    history = [centres[None]]
    codes, bounds, stamps = np.full(2000, -1), np.zeros(2000), np.zeros(2000, int)
    for _ in range(6):
        error = Nearest(history).settle(0, parts, codes, bounds, stamps)
        every = full(parts, history[-1][0].astype(float))
        assert (codes == every.argmin(1)).all() and (error == every.min(1)).all()
        history.append(history[-1] + rng.integers(-5, 6, (1, 10, 4)))
    assert compared[0] == 2000 and sum(compared[1:]) < 2000


def test_empty_and_unusable_tables(spark):
    for rows in ([], [(1, None, 1, "x", 1, 1)], [(1, [], 1, "x", 1, 1)], [(1, [0.5] * 7, 1, "x", 1, 1)]):
        found, books = compress(spark.createDataFrame(rows, SCHEMA), n_parts=4)
        assert found.count() == 0 and books.size == 0


def test_vectors_of_another_length_are_left_out(spark):
    rows = [(1, [0.5] * 8, 1, "x", 1, 1), (2, [0.5] * 4, 1, "x", 1, 1), (3, [1e30] * 8, 1, "x", 1, 1)]
    found, _ = compress(spark.createDataFrame(rows, SCHEMA), n_parts=4)
    assert [(r.vec_id, r.error) for r in found.orderBy("vec_id").collect()] == [(1, 0), (3, 0)]
