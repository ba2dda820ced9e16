from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm.packing import pack, plan_bins
from tests.llm.samples import corpus, frame


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_plan_places_every_piece_once_without_gaps():
    for seed in range(200):
        rng = random.Random(seed)
        capacity = rng.choice([10, 50, 4096])
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 300)))
        bins, seen = defaultdict(list), Counter()
        for length, first, last, sequence, offset in plan_bins(dict(counts), capacity):
            assert first == seen[length]
            seen[length] += last - first + 1
            for i in range(last - first + 1):
                bins[sequence + i].append((offset, length))
        assert seen == counts
        for own in bins.values():
            end = 0
            for offset, length in sorted(own):
                assert offset == end
                end += length
            assert end <= capacity


def test_plan_fixes_perfect_pairs():
    assert len({row[3] for row in plan_bins({7: 1, 3: 1, 6: 1, 4: 1}, 10)}) == 2


@pytest.mark.parametrize("capacity", [64, 4096])
def test_pieces_hold_the_tokenizers_ids(spark, capacity):
    # Special-token strings and other white space inside words are made up for the test.
    rows = [*corpus(), (900, "a<|endoftext|>B"), (901, "<|ENDOFTEXT|> x"), (902, "ΟΔΟΣ,ΟΔΟΣ. it's IT'S,. \x85!\x1c! a.\n,b")]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at:at + capacity]
            expected.append((doc_id, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    found = pack(frame(spark, rows), tokenizer_path(), capacity).collect()
    assert Counter(tuple(r)[:5] for r in found) == Counter(expected)
    bins = defaultdict(list)
    for r in found:
        bins[r.sequence_id].append((r.offset, r.length))
    for own in bins.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity


def test_empty_table(spark):
    assert pack(frame(spark, []), tokenizer_path()).count() == 0
