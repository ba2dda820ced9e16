"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes. Places where a token of each ends cut a
text into groups, and two tokens are linked where their bytes overlap. Long
texts are cut into byte ranges that tasks align apart. What a range finds is a
fragment: tokens before the first common end, which need what comes before,
closed groups, and tokens after the last common end, which need what follows.
Fragments of neighbouring ranges join into one in any grouping, so those of a
long text are joined in a tree, and only their open ends travel.

Between two successive ends of either tokenizer lies exactly one link, since a
further end would cut one of its two tokens. So links are counted and listed
by merging ends, without comparing tokens.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.bytetokens import byte_tokens
from shoplake.llm.tables import stored
from shoplake.llm.textarrays import slices

#: Characters that one task aligns at once of a long text.
RANGE = 1 << 16
#: Neighbouring fragments that one step joins.
FAN = 16
#: A space between other characters, where tokens of both kinds begin.
CUT = re.compile(r"(?<=\S) (?=\S)")

RANGES = "doc_id long, row long, k long, text string, at long, lead long, own long"
FRAGMENTS = ("part long, doc_id long, row long, k long, sound boolean, n_a long, n_b long, n_groups long, n_links long, "
             "groups string, links array<int>, times array<int>, head binary, tail binary, closed boolean, "
             "pairs array<long>, pair_times array<long>")
EDGES = "row long, k long, head binary, tail binary, closed boolean, group binary"
TOTALS = "doc_id long, row long, k long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
SUMMED = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
KINDS = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
         "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}


class PieceTokens:
    """A ``sentencepiece`` model whose tokens are spelled as the bytes that they stand for."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size()
        spelled = [self.model.id_to_piece(i) for i in range(self.size)]
        if any("▁" in piece.lstrip("▁") for piece in spelled):
            raise ValueError("tokens that reach across a space can't be cut into ranges")
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(spelled)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, which begins with a space that the model adds itself."""
        return [np.array(ids, np.int64) for ids in self.model.encode([text[1:] for text in texts], num_threads=1)]


@dataclass
class Tokens:
    """Ids in order and the byte after each, counted over a whole batch."""

    ids: np.ndarray
    ends: np.ndarray

    def between(self, low: int, high: int) -> Tokens:
        """Those that end after ``low`` and not after ``high``."""
        a, b = np.searchsorted(self.ends, (low, high), side="right")
        return Tokens(self.ids[a:b], self.ends[a:b])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.ids, other.ids]), np.concatenate([self.ends, other.ends]))


NONE = Tokens(np.zeros(0, np.int64), np.zeros(0, np.int64))


@dataclass
class Open:
    """Tokens of both kinds whose groups aren't closed yet."""

    a: Tokens = field(default_factory=lambda: NONE)
    b: Tokens = field(default_factory=lambda: NONE)

    def __add__(self, other: Open) -> Open:
        return Open(self.a + other.a, self.b + other.b)

    def within(self, low: int, high: int) -> Open:
        return Open(self.a.between(low, high), self.b.between(low, high))

    def moved(self, by: int) -> Open:
        """The same tokens with their ends counted from elsewhere."""
        return Open(*(Tokens(t.ids, t.ends + by) for t in (self.a, self.b)))

    def pack(self) -> bytes:
        return np.concatenate([[len(self.a.ids)], self.a.ids, self.a.ends, self.b.ids, self.b.ends]).astype("<i8").tobytes()

    @classmethod
    def unpack(cls, data: bytes) -> Open:
        n, *_ = values = np.frombuffer(data, "<i8")
        m = (len(values) - 1 - 2 * n) // 2
        a, b = values[1:1 + 2 * n], values[1 + 2 * n:]
        return cls(Tokens(a[:n], a[n:]), Tokens(b[:m], b[m:]))


def compose(parts: Iterable[tuple[int, Open, Open, bool]]) -> tuple[tuple[Open, Open, bool], list[tuple[int, Open]]]:
    """Join successive fragments (k, head, tail, closed) into one; also the groups that this closes, by the k of the later one.

    A fragment without a common end isn't closed: all its tokens are its head,
    and its tail is empty.
    """
    head, tail, closed, between = Open(), Open(), False, []
    for k, next_head, next_tail, next_closed in parts:
        if not closed:
            head = head + next_head
            if next_closed:
                tail, closed = next_tail, True
        elif next_closed:
            group = tail + next_head
            if len(group.a.ids):
                between.append((k, group))
            tail = next_tail
        else:
            tail = tail + next_head
    return (head, tail, closed), between


class Aligner:
    """Turns tokens whose groups are complete into the columns of fragments."""

    def __init__(self, n_a: int, n_b: int):
        self.n_b = n_b
        #: How each id is written, followed by another of its kind or as the last of its group.
        self.written = pa.array([f"{i}{mark}" for end in "|;" for i in range(max(n_a, n_b)) for mark in (",", end)], pa.large_string())
        self.turn = 2 * max(n_a, n_b)

    def columns(self, a: Tokens, b: Tokens, edges: np.ndarray, text: bool) -> tuple[dict, np.ndarray, np.ndarray]:
        """Counts, groups and links for each stretch between ``edges``; the distinct pairs and how often each is linked.

        Both kinds end at every edge, or neither has a token there. With
        ``text`` groups are written out, else as their SHA-256.
        """
        common = np.intersect1d(a.ends, b.ends, assume_unique=True)
        group_a, group_b = np.searchsorted(common, a.ends), np.searchsorted(common, b.ends)
        last_a, last_b = common[group_a] == a.ends, common[group_b] == b.ends
        # Of each group the tokens of the first kind come first.
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        order[np.arange(len(a.ids)) + np.searchsorted(group_b, group_a)] = 2 * a.ids + last_a
        order[np.arange(len(b.ids)) + np.searchsorted(group_a, group_b, side="right")] = self.turn + 2 * b.ids + last_b
        taken = self.written.take(pa.array(order))
        places = np.frombuffer(taken.buffers()[1], np.int64)
        data = memoryview(taken.buffers()[2] or b"")
        until_a, until_b = np.searchsorted(a.ends, edges, side="right"), np.searchsorted(b.ends, edges, side="right")
        cuts = places[until_a + until_b].tolist()
        groups = [bytes(data[x:max(x, y - 1)]) for x, y in zip(cuts, cuts[1:])]
        groups = [g.decode() if text else hashlib.sha256(g).hexdigest() if g else "" for g in groups]

        ends = np.union1d(a.ends, b.ends)
        pair = a.ids[np.searchsorted(a.ends, ends)] * self.n_b + b.ids[np.searchsorted(b.ends, ends)]
        pairs, number = np.unique(pair, return_inverse=True)
        until = np.searchsorted(ends, edges, side="right")
        owner = np.repeat(np.arange(len(edges) - 1), np.diff(until))
        own, times = np.unique(owner * max(1, len(pairs)) + number, return_counts=True)
        lists = pa.array(np.searchsorted(own, np.arange(len(edges)) * max(1, len(pairs))), pa.int32())
        return {
            "n_a": np.diff(until_a), "n_b": np.diff(until_b),
            "n_groups": np.diff(np.searchsorted(common, edges, side="right")), "n_links": np.diff(until),
            "groups": groups,
            "links": pa.ListArray.from_arrays(lists, pa.array(own % max(1, len(pairs)), pa.int32())),
            "times": pa.ListArray.from_arrays(lists, pa.array(times, pa.int32())),
        }, pairs, np.bincount(number, minlength=len(pairs))


def record_batch(schema: str, columns: dict) -> pa.RecordBatch:
    """Columns, by name, as a batch of ``schema``."""
    named = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([columns[c] if isinstance(columns[c], pa.Array) else pa.array(columns[c], KINDS[t])
                                       for c, t in named], names=[c for c, _ in named])


def first_part(series: int) -> int:
    """Where this task numbers its parts from in one of three series of fragments: whole texts, ranges and what lies between."""
    return (3 * TaskContext.get().partitionId() + series) << 32


def fragment_batch(rows: dict, pairs: np.ndarray, times: np.ndarray, part: int) -> pa.RecordBatch:
    """``rows`` as one part of the fragments; its first row lists the part's pairs, to which links refer by number."""
    n = len(rows["groups"])
    return record_batch(FRAGMENTS, rows | {"part": [part] * n, "pairs": [pairs] + [None] * (n - 1),
                                           "pair_times": [times] + [None] * (n - 1)})


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cut a text into ranges of about ``size`` characters, at any place.

    Yields the text from the last safe cut before the range to the first one
    after it, the bytes in it before the range and the bytes of the range. A
    stretch without a safe cut that is longer than a range stays in one.
    """
    begin = safe = 0
    while begin < len(text):
        end = begin + size
        following = CUT.search(text, end) if end < len(text) else None
        after = following.start() if following else len(text)
        last = max((cut.start() for cut in CUT.finditer(text, begin + 1, min(end + 2, len(text)))), default=safe)
        if end >= len(text) or after - max(last, begin) > size:
            end = last = after
        yield text[safe:after], len(text[safe:begin].encode()), len(text[begin:end].encode())
        begin, safe = end, last


def long_ranges(docs: DataFrame, size: int) -> DataFrame:
    """The ranges of long texts, each text under a number of its own. Ranges have odd numbers; what lies between gets the even ones."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                row, at = row + 1, 0
                for k, (part, lead, own) in enumerate(byte_ranges(" " + text, size)):
                    yield record_batch(RANGES, {"doc_id": [doc_id], "row": [row], "k": [2 * k + 1], "text": [part], "at": [at],
                                                "lead": [lead], "own": [own]})
                    at += own

    return docs.mapInArrow(cut, RANGES)


def given_back(spelled: pa.Array, ids: list[np.ndarray]) -> bytes:
    """The bytes that tokens stand for, on end."""
    return (spelled.take(pa.array(np.concatenate(ids))).buffers()[2] or pa.py_buffer(b"")).to_pybytes()


def fragments(ranges: DataFrame, byte_file: str, piece_file: str, text: bool, at_once: int) -> DataFrame:
    """Tokenize ranges with both tokenizers and align what lies within each.

    A part holds texts of about ``at_once`` bytes; with 1, a single range.
    """

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_tokens(byte_file), PieceTokens(piece_file)
        sizes_a, sizes_b = (np.array([len(t) for t in v.bytes]) for v in (first, second))
        spelled_a, spelled_b = (pa.array(v.bytes, pa.large_binary()) for v in (first, second))
        aligner = Aligner(first.size, second.size)
        part = first_part(int(at_once == 1))
        for batch in slices(batches, "text", at_once):
            part += 1
            texts = batch.column("text").to_pylist()
            given = np.array([len(t.encode()) for t in texts])
            ids_a = [first.encode(t, special=False) for t in texts]
            ids_b = second.encode(texts)
            sound = given > 1  # more than the space before the text
            if not all(given_back(*v) == b"".join(t.encode() for t in texts) for v in ((spelled_a, ids_a), (spelled_b, ids_b))):
                for i, t in enumerate(texts):
                    sound[i] &= given_back(spelled_a, ids_a[i:i + 1]) == given_back(spelled_b, ids_b[i:i + 1]) == t.encode()
            for i in np.flatnonzero(~sound).tolist():
                ids_a[i], ids_b[i], given[i] = ids_a[i][:0], ids_b[i][:0], 0
            a = np.concatenate(ids_a).astype(np.int64)
            b = np.concatenate(ids_b)
            a, b = Tokens(a, np.cumsum(sizes_a[a])), Tokens(b, np.cumsum(sizes_b[b]))
            offsets = np.concatenate([[0], np.cumsum(given)])
            heads, tails, closed = ([None] * len(texts) for _ in range(3))
            keep_a, keep_b = np.ones(len(a.ids), bool), np.ones(len(b.ids), bool)
            rows, at, lead, own = (batch.column(c).to_pylist() for c in ("row", "at", "lead", "own"))
            for i, row in enumerate(rows):
                if row is None or not sound[i]:
                    continue  # a whole text has no open ends
                low = int(offsets[i]) + lead[i]
                high = low + own[i]
                mine = Open(a, b).within(low, high)
                common = np.intersect1d(mine.a.ends, mine.b.ends, assume_unique=True)
                if not lead[i]:
                    common = np.concatenate([[low], common])  # all tokens before end here
                closed[i] = len(common) > 0
                first_end, last_end = (common[0], common[-1]) if closed[i] else (high, high)
                heads[i] = mine.within(low, first_end).moved(at[i] - low).pack()
                tails[i] = mine.within(last_end, high).moved(at[i] - low).pack()
                for keep, t in ((keep_a, a), (keep_b, b)):
                    x, u, v, y = np.searchsorted(t.ends, (offsets[i], first_end, last_end, offsets[i + 1]), side="right")
                    keep[x:u] = keep[v:y] = False
            columns, pairs, times = aligner.columns(Tokens(a.ids[keep_a], a.ends[keep_a]), Tokens(b.ids[keep_b], b.ends[keep_b]),
                                                    offsets, text)
            yield fragment_batch(columns | {"doc_id": batch.column("doc_id"), "row": batch.column("row"), "k": batch.column("k"),
                                            "sound": pa.array(sound), "head": heads, "tail": tails, "closed": closed}, pairs, times, part)

    return ranges.mapInArrow(align, FRAGMENTS)


def close_between(found: DataFrame) -> DataFrame:
    """The groups that reach across ranges of long texts: row, k (just before the range in which they end), group.

    Each step joins up to ``FAN`` neighbours, whatever task holds them.
    """

    def join(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["k"])
        (head, tail, closed), between = compose((r["k"], Open.unpack(r["head"]), Open.unpack(r["tail"]), r["closed"]) for r in rows)
        n = len(between)
        return pa.Table.from_batches([record_batch(EDGES, {
            "row": [rows[0]["row"]] * (n + 1), "k": [rows[0]["k"], *(k - 1 for k, _ in between)],
            "head": [head.pack()] + [None] * n, "tail": [tail.pack()] + [None] * n, "closed": [closed] + [None] * n,
            "group": [None, *(g.pack() for _, g in between)]})])

    edges = found.select("row", "k", "head", "tail", "closed")
    most = edges.agg(F.max("k")).first()[0] or 0
    groups, width = [], 2
    while not groups or width <= most:
        width *= FAN
        joined = stored(edges.groupBy("row", F.floor(F.col("k") / width)).applyInArrow(join, EDGES), "open_ends")
        groups.append(joined.where("group IS NOT NULL").select("row", "k", "group"))
        edges = joined.where("group IS NULL").drop("group")
    every = groups[0]
    for more in groups[1:]:
        every = every.unionByName(more)
    return every


def closed_fragments(groups: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Groups that reach across ranges, as fragments that come before those of their range."""

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_tokens(byte_file).size, PieceTokens(piece_file).size)
        part = first_part(2)
        for batch in slices(batches, "group"):
            part += 1
            total, offsets = Open(), [0]
            for data in batch.column("group").to_pylist():
                group = Open.unpack(data)
                before = min(group.a.ends[0], group.b.ends[0]) - 1
                total = total + group.moved(offsets[-1] - before)
                offsets.append(offsets[-1] + int(group.a.ends[-1] - before))
            columns, pairs, times = aligner.columns(total.a, total.b, np.array(offsets), True)
            n = batch.num_rows
            yield fragment_batch(columns | {"row": batch.column("row"), "k": batch.column("k"), "sound": [True] * n}
                                 | {c: [None] * n for c in ("doc_id", "head", "tail", "closed")}, pairs, times, part)

    return groups.mapInArrow(align, FRAGMENTS)


def scored(found: DataFrame, n_b: int) -> DataFrame:
    """Fragments with what their links' pairs count in the whole corpus.

    Counts come to the texts part by part: a part names each of its pairs once.
    """

    def score(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        place = pairs["place"].to_numpy()
        total, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        total[place], best[place] = pairs["total"].to_numpy(), pairs["best"].to_numpy()
        links, times = (pa.concat_arrays(rows[c].chunks) if rows[c].num_chunks else pa.array([], pa.list_(pa.int32())) for c in ("links", "times"))
        number, often = (v.flatten().to_numpy().astype(np.int64) for v in (links, times))
        until = np.concatenate([[0], np.cumsum([len(v) for v in links])]).astype(np.int64)
        sums = [np.diff(np.concatenate([[0], np.cumsum(often * v[number])])[until]) for v in (best, total)]
        kept = {f: rows[f].combine_chunks() for f in ("doc_id", "row", "k", "n_a", "n_b", "n_groups", "n_links", "groups")}
        kept = {f: pa.concat_arrays(c.chunks) if isinstance(c, pa.ChunkedArray) else c for f, c in kept.items()}
        return pa.Table.from_batches([record_batch(TOTALS, kept | {"n_best": sums[0], "count_sum": sums[1]})])

    listed = found.where("pairs IS NOT NULL").select(F.col("part").alias("of_part"), F.posexplode(F.arrays_zip("pairs", "pair_times")).alias("place", "p"))
    listed = listed.select("of_part", "place", F.col("p.pairs").alias("pair"), F.col("p.pair_times").alias("n"))
    total = listed.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair") % n_b)
    most = total.groupBy("b").agg(F.max("total").alias("most"))
    counted = total.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    counts = listed.drop("n").join(counted, "pair").drop("pair")
    rows = found.drop("pairs", "pair_times", "head", "tail", "closed", "sound")
    return rows.groupBy("part").cogroup(counts.groupBy("of_part")).applyInArrow(score, TOTALS)


def fold_long(rows: DataFrame, text: bool) -> DataFrame:
    """One row per long text from its fragments, read in order and added up as they come."""

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, doc_id, sums, groups = None, None, None, None

        def done() -> pa.RecordBatch:
            joined = b"".join(groups) if text else groups.hexdigest()
            return record_batch(ALIGNED, {"doc_id": [doc_id], "groups": [joined.decode() if text else joined],
                                          **{c: [v] for c, v in sums.items()}})

        for batch in slices(batches, "groups"):
            for r in batch.to_pylist():
                if r["row"] != row:
                    if sums:
                        yield done()
                    row, doc_id, sums, groups = r["row"], None, dict.fromkeys(SUMMED, 0), [] if text else hashlib.sha256()
                doc_id = r["doc_id"] if doc_id is None else doc_id
                if r["groups"]:
                    (groups.append if text else groups.update)((b";" if sums["n_groups"] else b"") + r["groups"].encode())
                for c in SUMMED:
                    sums[c] += r[c]
        if sums:
            yield done()

    return rows.repartition("row").sortWithinPartitions("row", "k").mapInArrow(fold, ALIGNED)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, text: bool = True, size: int = RANGE) -> DataFrame:
    """Align the tokens of every text, a space put before it, under two tokenizers.

    ``byte_file`` is a ``tokenizers`` file with byte-level tokens (first kind),
    ``piece_file`` a ``sentencepiece`` model (second kind); every executor can
    read both. Special tokens' strings in a text are plain text. Texts of more
    than ``size`` characters are cut into ranges.

    Returns a row per document: doc_id, n_a and n_b (tokens of each kind),
    n_groups, n_links, n_best (links whose pair is the corpus's most frequent
    for its second token, ties included), count_sum (what the links' pairs
    count in the corpus, added up) and groups, as ``a1,a2|b1;a3|b2,b3`` in ids,
    or with ``text`` false its SHA-256 in hex. Texts that are null, empty or
    not given back by the tokens have none: zeros and an empty string. Rows
    with a null or repeated doc_id are aligned each on its own; other columns
    are ignored. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    short = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= size).select(
        "doc_id", F.lit(None).cast("long").alias("row"), F.lit(0).cast("long").alias("k"),
        F.concat(F.lit(" "), F.coalesce("text", F.lit(""))).alias("text"),
        *(F.lit(0).cast("long").alias(c) for c in ("at", "lead", "own")))
    whole = stored(fragments(short, byte_file, piece_file, text, 1 << 20), "aligned_texts")
    # Every task takes ranges of any text; each is a part, so that a text can be left out.
    ranges = stored(long_ranges(docs.where(F.length("text") > size), size), "text_ranges")
    found = stored(fragments(ranges.repartition("row", "k"), byte_file, piece_file, True, 1), "aligned_ranges")
    unsound = found.where("NOT sound").select("row").distinct()
    kept = found.join(unsound, "row", "left_anti").select(found.columns)
    between = stored(closed_fragments(close_between(kept), byte_file, piece_file), "aligned_between")
    every = scored(whole.unionByName(kept).unionByName(between), PieceTokens(piece_file).size)
    names = [f.split()[0] for f in ALIGNED.split(", ")]
    lost = found.join(unsound, "row", "left_semi").groupBy("row").agg(F.first("doc_id").alias("doc_id")).select(
        "doc_id", *(F.lit(0).cast("long").alias(c) for c in SUMMED), F.lit("").alias("groups"))
    every = stored(every, "aligned_scored")
    return (every.where("row IS NULL").select(names).unionByName(fold_long(every.where("row IS NOT NULL"), text))
            .unionByName(lost.select(names)))
