from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm.bytetokens import ByteTokens, stretches
from shoplake.llm.ordered_packing import best_cuts, pack_in_order, possible_cuts
from tests.llm.samples import corpus, frame


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def padding(length: int, capacity: int) -> int:
    return 0 if length & (length - 1) == 0 else capacity - length


def least_cost(places, price, capacity):
    """The cost of the best cuts, trying every window."""
    best = {places[0]: 0}
    for at, own in zip(places[1:], price[1:]):
        best[at] = own + min(best[p] + padding(at - p, capacity) for p in best if at - p <= capacity)
    return best[places[-1]]


def test_cuts_cost_as_little_as_any():
    for seed in range(300):
        rng = random.Random(seed)
        capacity = rng.choice([8, 20, 64, 100])
        places = np.cumsum([0] + [rng.randint(1, rng.choice([3, capacity])) for _ in range(rng.randint(1, 60))])
        price = np.array([rng.choice([0, 5, 20]) for _ in places])
        cuts = best_cuts(places, price, capacity)
        assert cuts[0] == 0 and cuts[-1] == places[-1] and set(cuts) <= set(places.tolist())
        prices = dict(zip(places.tolist(), price.tolist()))
        assert all(b - a <= capacity for a, b in zip(cuts, cuts[1:]))
        assert sum(padding(b - a, capacity) + prices[b] for a, b in zip(cuts, cuts[1:])) == least_cost(
            places.tolist(), price.tolist(), capacity)


def test_possible_cuts_leave_no_long_gap():
    for seed in range(100):
        rng = random.Random(seed)
        capacity, total = rng.choice([1, 32, 64, 2048]), rng.randint(1, 9000)
        documents = np.array(sorted({total, *(rng.randint(1, total) for _ in range(rng.randint(0, 5)))}))
        sentences = np.array(sorted({rng.randint(1, total) for _ in range(rng.randint(0, 9))}), int)
        places, price = possible_cuts(total, documents, sentences, capacity, 1, 2)
        assert places[0] == 0 and places[-1] == total and max(np.diff(places)) <= capacity
        assert all((p == 0) == (q in documents) for q, p in zip(places, price) if q)


def test_tokens_equal_those_of_the_vocabulary_file():
    # Special-token strings and runs of white space are made up for the test.
    texts = [t or "" for _, t in corpus()] + ["a<|endoftext|> b", " " * 30000 + "x", "a  b\n\n c\t\x85d \x1c e", "漢字 " * 9]
    ours, theirs = ByteTokens(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    for special in (True, False):
        theirs.encode_special_tokens = not special
        for text in texts:
            assert ours.encode(text, special).tolist() == theirs.encode(text, add_special_tokens=False).ids
    theirs.encode_special_tokens = False
    for text in texts:
        parts = list(stretches(text, 10))
        assert "".join(parts) == text
        assert [i for p in parts for i in theirs.encode(p).ids] == theirs.encode(text).ids


@pytest.mark.parametrize("capacity", [50, 64, 2048])
def test_pieces_hold_every_id_once_in_order(spark, capacity):
    rows = [*corpus(), (900, "a<|endoftext|>B")]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = defaultdict(list)
    for doc_id, text in rows:
        ids[doc_id].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    found = pack_in_order(frame(spark, rows), tokenizer_path(), capacity, 1, capacity // 64, capacity // 16).collect()
    bins, pieces = defaultdict(list), defaultdict(list)
    for r in found:
        bins[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for own in bins.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    for doc_id, own in pieces.items():
        assert sum(r.length for r in own) == sum(map(len, ids[doc_id]))
        for r in own:
            assert any(len(d) == r.doc_tokens and zlib.crc32(np.array(d[r.start:r.start + r.length], "<u4").tobytes()) == r.ids_crc32
                       for d in ids[doc_id])
    assert set(pieces) == set(ids)
    total = sum(end for own in bins.values() for end in [sum(n for _, n in own)])
    assert sum(padding(sum(n for _, n in own), capacity) for own in bins.values()) < 0.05 * total


def test_empty_table(spark):
    assert pack_in_order(frame(spark, []), tokenizer_path()).count() == 0
