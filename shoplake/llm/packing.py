"""Packing token sequences of bounded length from whole documents.

Texts are tokenized once, inside tasks. What decides the packing is only how
many pieces there are of each length, a table of at most ``capacity`` rows, so
the plan is made from that table: first the bins that a dominance argument
proves optimal, then best fit for the rest. The plan says for ranges of pieces
of one length which sequences they go to, and a join carries it out.
"""

from __future__ import annotations

import gc
import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.bytetokens import byte_alphabet
from shoplake.llm.tables import stored
from shoplake.llm.textarrays import slices

MAX_KNOWN_WORDS = 800_000
#: Rows of one length that one task numbers.
ROWS_PER_SLOT = 200_000


#: Latin letters in lower case, which the tokenizer takes as one piece and changes no further.
PLAIN = re.compile("[a-zß-öø-ÿ]+")


class PlainWords:
    """A fast encoder for words of ``PLAIN`` letters with a vocabulary that marks word ends.

    The vocabulary has two symbols per byte, one of them for the last byte of a
    word. Each symbol is spelled as a character of two bytes, which a byte-level
    encoder puts together first, since single symbols have the lowest ids.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        alphabet, end = byte_alphabet(), "</w>"
        self.inner = {b: chr(0x100 + b) for b in range(256)}
        self.last = {b: chr(0x200 + b) for b in range(256)}
        ranks = {}
        for token, i in vocabulary.items():
            body = token.removesuffix(end)
            if all(c in alphabet for c in body) and not body.startswith("<|"):
                data = [alphabet[c] for c in body]
                ranks["".join([*map(self.inner.get, data[:-1]), (self.last if token != body else self.inner)[data[-1]]]).encode()] = i
        self.space = len(vocabulary)
        unused = (bytes([b]) for b in range(256) if b != 0x20)
        ranks |= {b" ": self.space} | {b: self.space + 1 + i for i, b in enumerate(unused)}
        self.encoding = tiktoken.Encoding("word ends", pat_str="[^ ]+| ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word."""
        spelled = [w[:-1].decode("latin-1").translate(self.inner) + self.last[w[-1]] for w in words]
        ids = np.array(self.encoding.encode_ordinary(" ".join(spelled)), "<u4")
        data, cuts = ids.tobytes(), (4 * np.flatnonzero(ids == self.space)).tolist()
        return [data[a:b] for a, b in zip([0, *(c + 4 for c in cuts)], [*cuts, len(data)])] if words else []


class WordTokens(dict):
    """Token ids (little-endian, 4 bytes each) by white-space-separated chunk of text.

    The tokenizer never joins text across white space, so a text's ids are its
    chunks' ids on end. Chunks are kept in ASCII lower case, which the
    tokenizer applies itself. The memory is emptied when it is full.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.plain = PlainWords(path)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, unknown: set[bytes]) -> None:
        """Tokenize chunks met for the first time; a letter before a final comma or stop ends a token."""
        split = {w: w[:-1] if w[-1:] in (b",", b".") and w[-2:-1].isalnum() else w for w in unknown}
        stems = [w for w in set(split.values()) | {b",", b"."} if w not in self]
        plain = [w for w in stems if PLAIN.fullmatch(w.decode())]
        self.update(zip(plain, self.plain.encode(plain)))
        stems = [w for w in stems if w not in self]
        for w, e in zip(stems, self.tokenizer.encode_batch_fast([w.decode() for w in stems], add_special_tokens=False)):
            self[w] = np.array(e.ids, "<u4").tobytes()
        for w, stem in split.items():
            if w is not stem:
                self[w] = self[stem] + self[w[-1:]]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text."""
        if len(self) > MAX_KNOWN_WORDS:
            self.clear()
        parts, gaps = [], []
        for text in texts:
            if b"<|" in text:  # may hold a special token, which is case-sensitive
                parts.append([self.whole(text.decode())])
                continue
            chunks = text.lower().replace(b"\n", b" ").split(b" ")
            found = list(map(self.get, chunks))
            parts.append(found)
            at = -1
            for _ in range(found.count(None)):
                at = found.index(None, at + 1)
                gaps.append((found, at, chunks[at]))
        self.learn({chunk for _, _, chunk in gaps})
        for found, at, chunk in gaps:
            found[at] = self[chunk]
        return list(map(b"".join, parts))


_known: dict[str, WordTokens] = {}

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` ids: place, length and CRC-32.

    ``tokenizer`` is a file that every executor can read.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _known:
            _known[tokenizer] = WordTokens(tokenizer)
        known = _known[tokenizer]
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, "text", 4 << 20):
            rows = []
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            gc.disable()  # nothing here refers in circles, and walking the known words would take a third of the time
            encoded = known.encode([t or b"" for t in texts])
            gc.enable()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Sequences for ``counts`` pieces by length, as rows (length, first, last, sequence, offset).

    Row: the pieces numbered ``first`` to ``last`` of that length go to
    successive sequences from ``sequence`` on, each at ``offset``.

    Reduction: let the longest piece have length a. If nothing fits beside it,
    or its longest partner b fills the sequence, or no two pieces fit beside
    it, then {a} or {a, b} dominates every other set that holds a, and that
    sequence is fixed. All equal pieces are fixed at once. The rest is packed
    longest first, each into the fullest sequence that takes it. The work
    depends on the number of lengths, not of pieces.
    """
    left = dict(sorted((k, n) for k, n in counts.items() if n))
    used: dict[int, int] = defaultdict(int)
    rows: list[tuple[int, int, int, int, int]] = []
    lengths = list(left)
    next_bin = 0

    def place(length: int, n: int, at: int, offset: int) -> None:
        rows.append((length, used[length], used[length] + n - 1, at, offset))
        used[length] += n
        left[length] -= n
        if not left[length]:
            del left[length]
            lengths.remove(length)

    while lengths:
        a = lengths[-1]
        room, n = capacity - a, left[a]
        if lengths[0] > room:
            place(a, n, next_bin, 0)
            next_bin += n
            continue
        b = lengths[bisect_left(lengths, room + 1) - 1]
        least_two = 2 * lengths[0] if left[lengths[0]] > 1 or len(lengths) == 1 else lengths[0] + lengths[1]
        if b != room and least_two <= room:
            break
        n = n // 2 if a == b else min(n, left[b])
        if not n:
            break
        place(a, n, next_bin, 0)
        place(b, n, next_bin, a)
        next_bin += n

    open_bins: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []

    def keep(room: int, at: int, n: int) -> None:
        if room and n:
            if room not in open_bins:
                open_bins[room] = []
                insort(rooms, room)
            open_bins[room].append((at, n))

    while lengths:
        a = lengths[-1]
        fit = bisect_left(rooms, a)
        if fit < len(rooms):
            room = rooms[fit]
            at, n = open_bins[room].pop()
            taken = min(n, left[a])
            keep(room, at + taken, n - taken)
            if not open_bins[room]:
                del open_bins[room]
                rooms.remove(room)
            place(a, taken, at, capacity - room)
            keep(room - a, at, taken)
            continue
        each = capacity // a
        full, rest = divmod(left[a], each)
        if full:
            for k in range(each):
                place(a, full, next_bin, k * a)
            keep(capacity - each * a, next_bin, full)
            next_bin += full
        for k in range(rest):
            place(a, 1, next_bin, k * a)
        if rest:
            keep(capacity - rest * a, next_bin, 1)
            next_bin += 1
    return rows


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every piece of every document into sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. A null or empty text is the end token alone. Rows
    with a null or repeated doc_id are packed like others, each on its own;
    other columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "token_pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = 1 + max(counts.values(), default=0) // ROWS_PER_SLOT
    pieces = pieces.withColumn("slot", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slots)))
    # Pieces of one length are numbered slot by slot, so a common length is not one task's work.
    before = pieces.groupBy("length", "slot").agg(F.count("*").alias("n")).withColumn(
        "before", F.sum("n").over(Window.partitionBy("length").orderBy("slot")) - F.col("n")).drop("n")
    order = Window.partitionBy("length", "slot").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (pieces.withColumn("in_slot", F.row_number().over(order) - 1)
                .join(before, ["length", "slot"]).withColumn("number", F.col("in_slot") + F.col("before")))
    plan = spark.createDataFrame(plan_bins(counts, capacity), "length long, first long, last long, sequence long, offset long")
    return (numbered.join(F.broadcast(plan), "length").where(F.col("number").between(F.col("first"), F.col("last")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset"))
