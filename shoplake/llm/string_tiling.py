"""Benchmark passages in documents, found by greedy string tiling.

Passages that were reordered or edited still share runs of words with the
benchmark item. Runs are marked longest first, no word twice, and the share of
the item's words that they cover decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.textarrays import LOWER, buffer, shingles, slices, span_hashes, words

LEAST_MATCH = 5
#: Bytes of benchmark text that are searched for at a time.
BLOCK_BYTES = 8 << 20


def tile(text_at: np.ndarray, item_at: np.ndarray, k: int = LEAST_MATCH) -> int:
    """Words covered by greedy tiles, given the pairs of places whose ``k`` words are equal.

    Equal rolling hashes at successive places on one diagonal make a longer
    match. The longest match is marked, pairs that touch marked words go, and
    so on until none is left.
    """
    order = np.lexsort((text_at, text_at - item_at))
    text_at, item_at = text_at[order], item_at[order]
    covered = 0
    while len(text_at):
        breaks = (np.diff(text_at) != 1) | (np.diff(item_at) != 1)
        starts = np.concatenate([[0], np.flatnonzero(breaks) + 1])
        runs = np.diff(np.append(starts, len(text_at)))
        best = int(np.argmax(runs))
        length = int(runs[best]) + k - 1
        a, b = text_at[starts[best]], item_at[starts[best]]
        covered += length
        free = ((text_at + k <= a) | (text_at >= a + length)) & ((item_at + k <= b) | (item_at >= b + length))
        text_at, item_at = text_at[free], item_at[free]
    return covered


class Passages:
    """The benchmark items of one block, as hashed words."""

    def __init__(self, ids: list[int], texts: list[str]):
        data, offsets = buffer(pa.array(texts, pa.string()))
        data = LOWER[data]
        starts, ends, first = words(data, offsets)
        h, first_seed = shingles(span_hashes(data, starts, ends), first, LEAST_MATCH, short=False)
        owner = np.repeat(np.arange(len(ids)), np.diff(first_seed))
        order = np.argsort(h, kind="stable")
        self.ids, self.n_words = ids, np.diff(first)
        self.seeds, self.owner, self.at = h[order], owner[order], (np.arange(len(h)) - first_seed[owner])[order]

    def search(self, batch: pa.RecordBatch, least_cover: float) -> list[tuple]:
        data, offsets = buffer(batch.column("text"))
        data = LOWER[data]
        starts, ends, first = words(data, offsets)
        h, first_seed = shingles(span_hashes(data, starts, ends), first, LEAST_MATCH, short=False)
        low = np.searchsorted(self.seeds, h)
        hits = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == h)
        if not len(hits):
            return []
        counts = np.searchsorted(self.seeds, h[hits], side="right") - low[hits]
        seed = np.repeat(low[hits], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(hits, counts)
        text = np.searchsorted(first_seed, at, side="right") - 1
        item = self.owner[seed]
        order = np.lexsort((item, text))
        edges = np.flatnonzero(np.diff(text[order]) | np.diff(item[order])) + 1
        found = []
        for pairs in np.split(order, edges):
            i, j = text[pairs[0]], item[pairs[0]]
            covered = tile(at[pairs] - first_seed[i], self.at[seed[pairs]])
            if covered >= least_cover * self.n_words[j]:
                found.append((batch.column("doc_id")[i].as_py(), self.ids[j], int(self.n_words[j]), covered))
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_cover: float = 0.5) -> DataFrame:
    """Documents that hold at least ``least_cover`` of a benchmark item's words in runs of 5 or more.

    Returns a row per document and item: doc_id, item_id, n_words (of the
    item), n_covered. Words are compared in lower case. Items of under 5 words
    are too short to tell from chance and never found; null texts hold
    nothing. Rows with a null or repeated id are searched each on its own;
    other columns are ignored. The benchmark is read in blocks of about
    ``BLOCK_BYTES``, each sent to all tasks, so its size is no limit.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    blocks = 1 + total // BLOCK_BYTES
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        passages = Passages([r.item_id for r in own], [r.text for r in own])
        if not len(passages.seeds):
            continue
        shared = spark.sparkContext.broadcast(passages)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                if leaks := shared.value.search(batch, least_cover):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*leaks)],
                                                     names=["doc_id", "item_id", "n_words", "n_covered"])

        part = rows.mapInArrow(search, "doc_id long, item_id long, n_words long, n_covered long")
        found = part if found is None else found.unionAll(part)
    return found if found is not None else spark.createDataFrame([], "doc_id long, item_id long, n_words long, n_covered long")
