from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplake.llm.bytetokens import byte_alphabet
from shoplake.llm.token_alignment import align_tokens, byte_ranges
from tests.llm.samples import corpus, frame


def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def spans(tokens):
    at = 0
    for i, data in tokens:
        yield i, at, at + len(data)
        at += len(data)


def slow(rows):
    """The alignment by comparing all tokens of a text with all others."""
    first = Tokenizer.from_file(files()[0])
    first.encode_special_tokens = True
    spelled = {i: bytes(byte_alphabet()[c] for c in t) for t, i in first.get_vocab().items() if "<|" not in t}
    second = sentencepiece.SentencePieceProcessor(model_file=files()[1])
    found, count = [], Counter()
    for doc_id, text in rows:
        a = [(i, spelled[i]) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a = b = []
        a, b = list(spans(a)), list(spans(b))
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [tuple(",".join(str(i) for i, _, e in kind if low < e <= high) for kind in (a, b)) for low, high in zip([0, *ends], ends)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        count.update(links)
        found.append((doc_id, len(a), len(b), len(groups), links, ";".join("|".join(g) for g in groups)))
    most = defaultdict(int)
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    return Counter((i, n_a, n_b, n, len(links), sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links), groups)
                   for i, n_a, n_b, n, links, groups in found)


# Special-token strings, control characters and the tokenizer's own space mark are made up for the test.
ODD = [(700, "a<|endoftext|>b </s><0x41>"), (701, "x▁y long enough to be cut into ranges, a few at least"), (702, " "), (703, "  two\n\n spaces "),
       (704, "漢字かな交じり文🙂🙂 と空白"), (705, "\x00\x01\ttab"), (706, "unbrokenstretch" * 40)]


@pytest.mark.parametrize("size", [3, 7, 40, 1 << 16])
def test_alignment_equals_that_of_all_pairs(spark, size):
    rows = [(i, t if t is None else t[:400]) for i, t in corpus(n=25)] + ODD
    found = align_tokens(frame(spark, rows), *files(), size=size)
    assert Counter(map(tuple, found.collect())) == slow(rows)


def test_digest_is_that_of_the_groups(spark):
    rows = [(1, "one two, three " * 30), (2, ""), (3, "short")]
    written = {r.doc_id: r.groups for r in align_tokens(frame(spark, rows), *files(), size=50).collect()}
    digests = {r.doc_id: r.groups for r in align_tokens(frame(spark, rows), *files(), text=False, size=50).collect()}
    assert digests == {i: hashlib.sha256(g.encode()).hexdigest() if g else "" for i, g in written.items()}


def test_ranges_cover_a_text_once():
    rng = random.Random(5)
    for _ in range(300):
        text = " " + "".join(rng.choice("aé漢 \n") for _ in range(rng.randint(0, 90)))
        size, data, at = rng.randint(1, 20), text.encode(), 0
        for part, lead, own in byte_ranges(text, size):
            assert part.encode() == data[at - lead:at - lead + len(part.encode())] and lead + own <= len(part.encode())
            at += own
        assert at == len(data)


def test_empty_table(spark):
    assert align_tokens(frame(spark, []), *files()).count() == 0
