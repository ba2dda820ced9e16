from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shoplake.llm.repeated_strings import remove_repeats, suffix_array
from tests.llm.samples import corpus, frame


def expected(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        gone = gone[:-1]
        n_spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum()) if len(t) else 0
        out.append((doc_id, len(t), int(gone.sum()), n_spans, bytes(np.frombuffer(t, np.uint8)[~gone])))
    return Counter(out)


def test_suffix_array_equals_sorting():
    for seed in range(200):
        rng = random.Random(seed)
        text = bytes(rng.choice(b"abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(0, 80)))
        assert suffix_array(np.frombuffer(text, np.uint8), 80)[0].tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize(("length", "common"), [(200, 20_000), (60, 20_000), (200, 2)])
def test_equals_all_strings(spark, length, common):
    rows = corpus(3, 50)
    found = remove_repeats(frame(spark, rows), length, common)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()) == expected(rows, length)


def test_empty_table(spark):
    assert remove_repeats(frame(spark, [])).count() == 0
