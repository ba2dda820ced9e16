"""Small made-up corpora with copies, near copies and odd rows."""

from __future__ import annotations

import random
import re

WORDS = ["lorem", "ipsum", "Dolor", "sit", "amet,", "élan", "vital.", "über", "a", "I", "zzz", " x", "漢字", "q́"]


def words_of(text: str | None, lower: bool = True) -> list[str]:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice(("", str(rng.randint(0, 99)))) + rng.choice((" ", " ", " ", "\n", "  \t")) for _ in range(n))


def corpus(seed: int = 1, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Documents with copies, edited copies and shared passages, then odd ones; ids repeat and may be null."""
    rng = random.Random(seed)
    shared = prose(rng, 60)
    texts: list[str | None] = []
    for i in range(n):
        kind = rng.randint(0, 5)
        if texts and kind == 0:
            texts.append(rng.choice(texts))
        elif texts and kind in (1, 2):
            words = (rng.choice(texts) or "").split(" ")
            for _ in range(rng.randint(1, 4)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
        elif kind == 3:
            texts.append(prose(rng, rng.randint(0, 50)) + shared + prose(rng, rng.randint(0, 50)))
        else:
            texts.append(prose(rng, rng.randint(1, 120)))
    odd = [None, "", " \n\n ", "\n", "one", "one two", "One TWO", "ab " * 300, "ab " * 300, "x" * 700, "x" * 650, "\x1c\x00 \x7f", prose(rng, 3000)]
    rows: list[tuple[int | None, str | None]] = list(enumerate([*texts, *odd], start=10))
    return [*rows, rows[0], (None, texts[1]), (None, None), (None, "alone and without an id")]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, class string, n long"


def frame(spark, rows, hosts=("a", "b", None)):
    """As a table with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, hosts[k % len(hosts)], 0, 7, "c", 1) for k, (i, t) in enumerate(rows)], SCHEMA).repartition(5)
