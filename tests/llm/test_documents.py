from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplake.llm import line_frequency, quality_trees, secrets, string_tiling
from shoplake.llm.line_windows import remove_repeated_lines
from tests.llm.samples import corpus, frame, prose, words_of


def test_line_rules_equal_plain_counts(spark):
    rows = corpus(4)
    hosts = ("a", "b", None)
    docs = frame(spark, rows, hosts)
    lines = [[(tuple(w), len(w)) for x in (t or "").split("\n") if (w := words_of(x))] for _, t in rows]
    per_host, host_size = Counter(), Counter(hosts[k % 3] for k in range(len(rows)))
    for k, own in enumerate(lines):
        per_host.update({(hosts[k % 3], line) for line, _ in own})
    expected = []
    for k, (doc_id, text) in enumerate(rows):
        text, host, words = text or "", hosts[k % 3], words_of(text, lower=False)
        filled = [x for x in text.split("\n") if words_of(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        again = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        common = sum(n for line, n in lines[k] if per_host[host, line] >= 3 and per_host[host, line] > 0.1 * host_size[host])
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)),
                         len(again), common, failed, not failed and len(words) - common >= 0.5 * len(words)))
    found = line_frequency.judge(docs, most_share=0.1, least_documents=3).collect()
    assert Counter(map(tuple, found)) == Counter(expected)


def test_common_lines_are_taken_out_of_the_texts(spark):
    rows = corpus(4)
    hosts = ("a", "b", None)
    parts = [re.findall(r"[^\n]*\n|[^\n]+$", t or "") for _, t in rows]
    per_host, host_size = Counter(), Counter(hosts[k % 3] for k in range(len(rows)))
    for k, own in enumerate(parts):
        per_host.update({(hosts[k % 3], tuple(w)) for x in own if (w := words_of(x))})
    expected = []
    for k, (doc_id, text) in enumerate(rows):
        n = [per_host[hosts[k % 3], tuple(words_of(x))] for x in parts[k]]
        kept = [x for x, n in zip(parts[k], n) if n < 3 or n <= 0.1 * host_size[hosts[k % 3]]]
        expected.append((doc_id, hosts[k % 3], 7, None if text is None else "".join(kept), len(n) - len(kept)))
    found = line_frequency.remove_common_lines(frame(spark, rows, hosts), most_share=0.1, least_documents=3)
    assert Counter(tuple(r) for r in found.select("doc_id", "source", "row", "text", "n_common_lines").collect()) == Counter(expected)
    assert sum(r[-1] for r in expected) > 20


def test_repeated_line_windows(spark):
    rows = corpus(6)
    key = lambda r: (r[0] is not None, r[0] or 0)
    order = sorted(set(rows), key=key)
    assert len({r[0] for r in order if r[0] is not None}) == sum(r[0] is not None for r in order)
    found = remove_repeated_lines(frame(spark, rows)).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    # Rows without an id come first in an order of their own, so only their windows count as seen before the others.
    seen = {tuple(w[i:i + 3]) for d, t in order if d is None for w in [[tuple(words_of(x)) for x in (t or "").split("\n") if words_of(x)]] for i in range(len(w) - 2)}
    expected = {}
    for doc_id, text in (r for r in order if r[0] is not None):
        parts = re.findall(r"[^\n]*\n|[^\n]+$", text or "")
        filled = [i for i, x in enumerate(parts) if words_of(x)]
        gone = set()
        for a in range(len(filled) - 2):
            window = tuple(tuple(words_of(parts[i])) for i in filled[a:a + 3])
            if window in seen:
                gone |= set(filled[a:a + 3])
            seen.add(window)
        expected[doc_id] = (None if text is None else "".join(x for i, x in enumerate(parts) if i not in gone), len(filled), len(gone))
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found if r.doc_id is not None} == expected


def secret_rows():
    """Credentials here are random and made up for the test."""
    rng = random.Random(2)
    draw = lambda alphabet, n: "".join(rng.choice(alphabet) for _ in range(n))
    hexed, base64 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts = [None, "", "no secret at all", "PassWord = 'abc'", "token=token\"=abcdefgh", "api-key: x api_key: abcdef9", "é漢 secret: \"" + draw(base64, 30) + "\" secret:abcdef"]
    for _ in range(60):
        texts.append(f"{prose(rng, 5)} AKIA{draw('ABCDEFGHIJ0123456789', rng.randint(10, 20))} {draw(hexed, rng.randint(20, 44))} Token := {draw(base64, rng.randint(3, 9))} {draw(base64, 40)}")
    return list(enumerate(texts))


def test_known_forms_equal_regular_expressions(spark):
    forms = {"assign": r"""(?a:([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    fits = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    rows = secret_rows()
    found = {r.doc_id: r for r in secrets.find_secrets(frame(spark, rows)).collect()}
    for doc_id, text in rows:
        spans = {k: [m.span() for m in re.finditer(p, text or "") if fits[k](m)] for k, p in forms.items()}
        listed = ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted((a, i, b, k) for i, k in enumerate(forms) for a, b in spans[k]))
        own = found[doc_id]
        assert (own.n_assign, own.n_access, own.n_hex) == tuple(map(len, spans.values()))
        assert own.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [x for x in own.spans.split(",") if x and not x.startswith("random")] == [x for x in listed.split(",") if x]


def test_random_tokens_are_found_and_regular_ones_not(spark):
    rng = random.Random(3)  # tokens are made up for the test
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(i, "x " + "".join(rng.choice(alphabet) for _ in range(40)) + " y") for i in range(200)]
    rows += [(1000 + i, f"x {'item' * 9}{i:04d} y") for i in range(200)]
    found = {r.doc_id: "random" in r.spans for r in secrets.find_secrets(frame(spark, rows)).collect()}
    assert sum(found[i] for i in range(200)) > 180
    assert sum(found[1000 + i] for i in range(200)) < 20


def test_few_regular_tokens_among_many_random_ones_are_dropped(spark):
    rng = random.Random(4)  # tokens are made up for the test
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(i, "x " + "".join(rng.choice(alphabet) for _ in range(40)) + " y") for i in range(2000)]
    rows += [(5000 + i, f"x {'item' * 9}{i:04d} y") for i in range(20)]
    found = {r.doc_id: "random" in r.spans for r in secrets.find_secrets(frame(spark, rows)).collect()}
    assert sum(found[i] for i in range(2000)) >= 1995
    assert not any(found[5000 + i] for i in range(20))


def test_leaks_are_found_in_any_order(spark):
    rng = random.Random(5)
    item = [f"w{i}" for i in range(40)]
    reordered = " ".join([*item[20:], prose(rng, 9), *item[:20]]).upper()
    docs = [(1, prose(rng, 50) + " ".join(item)), (2, reordered), (3, " ".join(item[:15])), (4, None), (5, ""), (None, " ".join(item)), (6, "w1 " * 5000)]
    bench = spark.createDataFrame([(7, " ".join(item), 1), (8, "too short", 1), (9, None, 1), (None, "w1 " * 300, 1)], "item_id long, text string, doc_id long")
    found = {(r.doc_id, r.item_id): (r.n_words, r.n_covered) for r in string_tiling.find_leaks(frame(spark, docs), bench).collect()}
    assert found == {(1, 7): (40, 40), (2, 7): (40, 40), (None, 7): (40, 40), (6, None): (300, 300)}
    assert string_tiling.find_leaks(frame(spark, docs), bench.where("false")).count() == 0


def test_tiles_take_the_longest_first():
    text, item = "a b c d e f g x a b c d e".split(), "a b c d e f g".split()
    pairs = [(i, j) for i in range(len(text) - 4) for j in range(3) if text[i:i + 5] == item[j:j + 5]]
    assert string_tiling.tile(*map(np.array, zip(*pairs))) == 7


def test_quality_is_learnt_from_labels(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, 80) if i % 2 else (rng.choice("abcdef") * 5 + " | ") * 60) for i in range(600)] + [(None, None), (None, ""), (5000, None)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(600)] + [(None, 1, 0), (5000, None, 0), (3, 1, 1)], "doc_id long, quality int, toxic int")
    found = quality_trees.score_quality(frame(spark, rows), labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 600]
    assert len(held) > 150 and sum(r.predicted == r.doc_id % 2 for r in held) > 0.98 * len(held)
    assert {r.score for r in quality_trees.score_quality(frame(spark, rows), labels.where("false")).collect()} == {0.5}


@pytest.mark.parametrize("run", [line_frequency.judge, line_frequency.remove_common_lines, remove_repeated_lines, secrets.find_secrets])
def test_empty_tables(spark, run):
    assert run(frame(spark, [])).count() == 0
