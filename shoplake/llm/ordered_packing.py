"""Packing that keeps documents in their order and cuts them where it hurts least.

The tokens of successive documents form one stream, which is cut into windows
of at most ``capacity`` tokens. A window may end after a document, for a price
after a sentence, and for a higher price within one. Dynamic programming finds
the cuts with the least padding plus prices: the best cut before each place is
the smallest value in a sliding window, which a monotone queue hands out in
constant time.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.bytetokens import ByteTokens, byte_tokens
from shoplake.llm.tables import stored
from shoplake.llm.textarrays import slices

#: Tokens that are cut at once; a block ends after a document.
BLOCK = 1 << 20
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class SentenceEnds:
    """Where sentences end in a stream of ids: after a stop that white space follows, or after a line break."""

    def __init__(self, tokens: ByteTokens):
        self.stops = np.array([t.endswith((b".", b"!", b"?", "。".encode())) for t in tokens.bytes])
        self.breaks = np.array([t.endswith(b"\n") for t in tokens.bytes])
        self.spaces = np.array([t[:1].isspace() for t in tokens.bytes])

    def after(self, ids: np.ndarray) -> np.ndarray:
        """Places between two ids, counted from 1, where the sentence before has ended."""
        breaks = self.breaks[ids]
        return 1 + np.flatnonzero((breaks[:-1] | self.stops[ids[:-1]] & self.spaces[ids[1:]]) & ~breaks[1:])


def possible_cuts(total: int, documents: np.ndarray, sentences: np.ndarray, capacity: int,
                  sentence_price: int, inner_price: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a stream of ``total`` tokens may be cut, in order, and the price of each.

    Long sentences may be cut at regular places and the last two windows
    anywhere, so that the stream's end needs little padding.
    """
    step = max(1, capacity // 32)
    known = np.union1d(np.union1d(sentences, documents), [0])
    grid = np.arange(0, total, step)
    after = np.searchsorted(known, grid, side="right")
    grid = grid[known[np.minimum(after, len(known) - 1)] - known[after - 1] > step]
    places = np.union1d(np.union1d(known, grid), np.arange(max(0, total - 2 * capacity), total))
    price = np.full(len(places), inner_price)
    price[np.isin(places, sentences, assume_unique=True)] = sentence_price
    price[np.isin(places, documents, assume_unique=True)] = 0
    return places, price


def best_cuts(places: np.ndarray, price: np.ndarray, capacity: int) -> list[int]:
    """Those of ``places``, the first and last included, that cost least.

    A window costs its padding up to ``capacity``, none if its length is a
    power of two, and the price of the cut at its end. No two successive
    places may lie further apart than ``capacity``.
    """
    number = np.full(places[-1] + 1, -1)
    number[places] = np.arange(len(places))
    exact: dict[int, list[int]] = {}  # by place, those that lie a power of two before it
    for power in (1 << k for k in range(capacity.bit_length())):
        later = np.flatnonzero(places >= power)
        other = number[places[later] - power]
        for i, j in zip(later[other >= 0].tolist(), other[other >= 0].tolist()):
            exact.setdefault(i, []).append(j)
    where, cost = places.tolist(), price.tolist()
    total, before = [0] * len(where), [0] * len(where)
    queue = deque([(where[0], where[0], 0)])  # (cost so far + place, place, its number): all rise
    for i in range(1, len(where)):
        place = where[i]
        while queue[0][1] < place - capacity:
            queue.popleft()
        least, _, source = queue[0]
        least += capacity - place
        if i in exact:
            for j in exact[i]:
                if total[j] <= least:
                    least, source = total[j], j
        total[i] = least = least + cost[i]
        before[i] = source
        least += place
        while queue and queue[-1][0] >= least:
            queue.pop()
        queue.append((least, place, i))
    cuts = [len(where) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return [where[i] for i in reversed(cuts)]


def pack_in_order(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
                  sentence_price: int = 16, inner_price: int = 64) -> DataFrame:
    """Cut the stream of all documents' tokens into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is a file with byte-level tokens that every executor can
    read; ``end_id`` follows each document. The prices are in tokens of
    padding. Documents keep the order that they have within each partition of
    ``docs``, and no sequence holds documents of two partitions.

    Returns a row per piece of a document: doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset. A null or empty text is the end token
    alone. Rows with a null or repeated doc_id are packed like others, each on
    its own; other columns are ignored. An empty table gives an empty result.
    """

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(tokenizer)
        sentence_ends = SentenceEnds(tokens)
        end = np.array([end_id], np.uint32)
        names: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0
        next_sequence = TaskContext.get().partitionId() << 32

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            ids = np.concatenate(held)
            ends = np.cumsum([len(d) for d in held])
            begins = np.concatenate([[0], ends[:-1]])
            cuts = np.array(best_cuts(*possible_cuts(len(ids), ends, sentence_ends.after(ids), capacity,
                                                     sentence_price, inner_price), capacity))
            edges = np.union1d(cuts, ends)
            starts, lengths = edges[:-1], np.diff(edges)
            owner = np.searchsorted(begins, starts, side="right") - 1
            sequence = np.searchsorted(cuts, starts, side="right") - 1
            data = memoryview(ids.astype("<u4", copy=False))
            crcs = [zlib.crc32(data[a:b]) for a, b in zip(starts.tolist(), edges[1:].tolist())]
            columns = [pa.array(names, pa.int64()).take(pa.array(owner)), starts - begins[owner], lengths, crcs,
                       (ends - begins)[owner], next_sequence + sequence, starts - cuts[sequence]]
            next_sequence += len(cuts) - 1
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              names=[field.split()[0] for field in PIECES.split(", ")])

        for batch in slices(batches, "text", 4 << 20):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                names.append(doc_id)
                held.append(np.concatenate([tokens.encode(text or ""), end]))
                size += len(held[-1])
                if size >= BLOCK:
                    yield packed()
                    names, held, size = [], [], 0
        if held:
            yield packed()

    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(place, PIECES), "ordered_pieces")
