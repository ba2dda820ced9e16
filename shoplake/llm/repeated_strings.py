"""Removal of byte strings that occur more than once in a corpus, by suffix arrays.

Equal strings of ``length`` bytes hold the same anchor: the least hashed
k-gram inside them. Only strings whose anchor occurs more than once can
repeat, and all places that share an anchor meet in one part. Each part is
small enough for a suffix array of its own, whose adjacent common prefixes
give exactly the strings that repeat.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored
from shoplake.llm.textarrays import buffer, slices, span_hashes

GRAM = 32
#: Bytes of text around anchors for one suffix array.
PART_BYTES = 2 << 20
#: Places of one anchor up to which they go to a suffix array.
COMMON = 20_000
#: Instead of a part: strings that are counted, and spans known to repeat.
COUNTED, KNOWN = -1, -2
PLACE = np.uint64((1 << 31) - 1)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string of ``length`` bytes within a text, grouped by its anchor.

    The anchor is the string's leftmost k-gram of least hash, so equal strings
    have equal anchors. Successive strings with one anchor are given by the
    places of the first and the last, and the anchor's hash.
    """
    m = len(data) - GRAM + 1
    if m < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(m)
    h = span_hashes(data, at, at + GRAM)
    least, span, wanted = (h & ~PLACE) | at.astype(np.uint64), 1, length - GRAM + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if wanted > span:
        least = np.minimum(least[:len(least) - (wanted - span)], least[wanted - span:])
    starts = np.arange(len(least))
    text = np.searchsorted(offsets, starts, side="right") - 1
    starts = starts[starts + length <= offsets[text + 1]]
    found = (least[starts] & PLACE).astype(np.int64)
    new = np.diff(found, prepend=-1) != 0
    last = np.append(new[1:], True) if len(new) else new
    return starts[new], starts[last], h[found[new]]


def suffix_array(t: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of ``t`` in the order of their first ``depth`` bytes at least, and hashes of these bytes.

    Two stages: suffixes that are smaller than their successor are sorted
    directly; every other suffix is larger than its successor, so one scan of
    the buckets from the smallest byte up finds it in order from the suffix
    that follows it.
    """
    n = len(t)
    padded = np.concatenate([t, np.zeros(depth + 16, np.uint8)]).astype(np.uint64)
    word = np.zeros(n + depth + 8, np.uint64)
    for j in range(8):
        word = (word << np.uint64(8)) | padded[j:j + len(word)]
    # Within a run of one byte, all suffixes compare to their successors as the last one does.
    change = np.append(np.flatnonzero(t[1:] != t[:-1]), n - 1)[-n:] if n else np.zeros(0, np.int64)
    follower = np.append(t[1:].astype(np.int64), -1)
    rising = np.repeat(follower[change] > t[change], np.diff(change, prepend=-1))

    h = span_hashes(padded.astype(np.uint8), np.arange(n), np.arange(n) + depth)
    direct = ordered(np.flatnonzero(rising), word, h, depth)

    sizes = np.bincount(t, minlength=256)
    head = np.cumsum(sizes) - sizes
    out = np.full(n, -1, np.int64)
    cut = np.searchsorted(t[direct], np.arange(257))
    ends = head + sizes
    if n:  # the last suffix is followed by nothing, which is smaller than all
        out[head[t[-1]]] = n - 1
        head[t[-1]] += 1
    begin = np.cumsum(sizes) - sizes
    for byte in np.flatnonzero(sizes):
        own = direct[cut[byte]:cut[byte + 1]]
        out[ends[byte] - len(own):ends[byte]] = own
        done = begin[byte]
        while True:  # suffixes of this bucket may bring more of the same bucket
            todo = out[done:head[byte]]
            if not len(todo):
                break
            done = head[byte]
            induce(t, rising, todo, head, out)
        induce(t, rising, own, head, out)
    return out, h


def ordered(places: np.ndarray, word: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Sort ``places`` by the ``depth`` bytes from each on; ``h`` hashes these bytes, so equal strings are sorted as one."""
    places = places[np.lexsort((h[places], word[places]))]
    fresh = np.ones(len(places), bool)
    fresh[1:] = (h[places[1:]] != h[places[:-1]]) | (word[places[1:]] != word[places[:-1]])
    starts = np.flatnonzero(fresh)
    heads, index = places[starts], np.arange(len(starts))
    new = np.ones(len(heads), bool)
    new[1:] = word[heads[1:]] != word[heads[:-1]]
    for deep in range(8, depth, 8):
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        key = word[heads[index[at]] + deep]
        order = np.lexsort((key, np.cumsum(new)[at]))
        index[at], key = index[at][order], key[order]
        new[at[1:]] |= key[1:] != key[:-1]
    counts = np.diff(np.append(starts, len(places)))[index]
    return places[np.repeat(starts[index] - np.cumsum(counts) + counts, counts) + np.arange(len(places))]


def induce(t: np.ndarray, rising: np.ndarray, scanned: np.ndarray, head: np.ndarray, out: np.ndarray) -> None:
    """Put the predecessors of the scanned suffixes, where larger, at the heads of their buckets in the order of the scan."""
    before = scanned[scanned > 0] - 1
    before = before[~rising[before]]
    bucket = t[before]
    order = np.argsort(bucket, kind="stable")
    before, counts = before[order], np.bincount(bucket, minlength=256)
    offset = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
    out[np.repeat(head, counts) + offset] = before
    head += counts


def repeated_places(t: np.ndarray, room: np.ndarray, length: int) -> np.ndarray:
    """Places whose ``length`` bytes also start elsewhere; ``room`` is what is left of the own text from each place."""
    order, h = suffix_array(t, length)
    order = order[room[order] >= length]
    prefix = h[order]
    shared = prefix[1:] == prefix[:-1]
    out = np.zeros(len(t), bool)
    out[order[1:][shared]] = out[order[:-1][shared]] = True
    return np.flatnonzero(out)


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans as maximal runs in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def runs(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes covered by the strings that start at the sorted ``places``."""
    first = np.diff(places, prepend=-length - 1) > length
    last = np.append(first[1:], True) if len(places) else first
    return places[first], places[last] + length


def remove_repeats(docs: DataFrame, length: int = 200, common: int = COMMON) -> DataFrame:
    """Remove every byte that is in a string of ``length`` bytes which also starts anywhere else.

    Returns a row per document: doc_id, n_bytes, n_removed, n_spans and kept
    (the remaining bytes, which may cut a code point). Strings are judged on
    the input and never cross documents. Null counts as empty. Rows with a
    null or repeated doc_id are documents of their own; other columns are
    ignored.

    An anchor at more than ``common`` places is settled by counting the hashes
    of the strings around it instead, which splits evenly over tasks.
    """
    if length < GRAM + 8:
        raise ValueError(f"strings must have {GRAM + 8} bytes or more")
    # Equal texts are one class, known by its digest: it is searched once and its copies are removed whole.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def seek(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = buffer(batch.column("text"))
            first, last, h = anchors(data, offsets, length)
            text = np.searchsorted(offsets, first, side="right") - 1
            own = pa.array([xxhash.xxh3_128_digest(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), own.take(pa.array(text)),
                                              *(pa.array((x - offsets[text]).astype(np.int32)) for x in (first, last))], names=["anchor", "class", "first", "last"])

    place = F.struct("class", "first")
    found = stored(rows.select("text").mapInArrow(seek, "anchor long, class binary, first int, last int"), "anchors")
    shared = found.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.count("*").alias("n")).where("a != b")
    around = found.join(shared.select("anchor", (F.col("n") > common).alias("common")), "anchor")
    around = stored(around.groupBy("class").agg(F.collect_set(F.struct("anchor", "first", "last", "common")).alias("places")), "shared_anchors")
    parts = 1 + (around.agg(F.sum(F.size("places"))).first()[0] or 0) * 2 * length // PART_BYTES

    def with_class(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own = [xxhash.xxh3_128_digest(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.binary()), batch.column("text")], names=["doc_id", "class", "text"])

    classed = rows.mapInArrow(with_class, "doc_id long, class binary, text string")

    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut out the strings of each shared anchor; what a text itself holds twice is known to repeat and cut out once."""
        for batch in slices(batches, "text"):
            out = []
            for own, text, places in zip(batch.column("class").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("places").to_pylist()):
                seen: dict[tuple[int, bytes], int] = {}
                twice = set()
                for p in places:
                    start, end = p["first"], p["last"] + length
                    key = p["anchor"], text[start:end]
                    if key in seen:
                        twice |= {(seen[key], seen[key] + end - start), (start, end)}
                    else:
                        seen[key] = start
                        out.append((COUNTED if p["common"] else p["anchor"] % parts, own, p["anchor"], start, end, key[1]))
                out += [(KNOWN, own, None, start, end, None) for start, end in merged(twice)]
            if out:
                types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["part", "class", "anchor", "start", "end", "bytes"])

    once = classed.groupBy("class").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    pieces = stored(once.join(around, "class").select("class", "text", "places").mapInArrow(contexts, "part long, class binary, anchor long, start long, end long, bytes binary"), "contexts")

    def solve(group: pa.Table) -> pa.Table:
        """The repeated spans of one part."""
        group = group.combine_chunks()
        owner = group.column("class").combine_chunks().dictionary_encode().indices.to_pylist()
        start, end, text = (group.column(c).to_pylist() for c in ("start", "end", "bytes"))
        same: dict[tuple[int, bytes], list[int]] = {}
        for i, key in enumerate(zip(group.column("anchor").to_pylist(), text)):
            same.setdefault(key, []).append(i)
        # Equal cuts repeat as a whole. One of each meets the different cuts of its anchor, if there are any.
        variants = Counter(anchor for anchor, _ in same)
        out = [(i, start[i], end[i]) for own in same.values() if len(own) > 1 for i in own]
        heads = sorted((owner[own[0]], start[own[0]], own[0]) for (anchor, _), own in same.items() if variants[anchor] > 1)
        joined: list[list] = []  # row, start and bytes, without overlap within a text
        for own, at, i in heads:
            if joined and owner[joined[-1][0]] == own and at <= (reached := joined[-1][1] + len(joined[-1][2])):
                joined[-1][2] += text[i][reached - at:] if end[i] > reached else b""
            else:
                joined.append([i, at, bytearray(text[i])])
        if joined:
            sizes = np.array([len(x[2]) for x in joined])
            ends = np.cumsum(sizes)
            t = np.frombuffer(b"".join(x[2] for x in joined), np.uint8)
            cut = np.repeat(np.arange(len(joined)), sizes)
            places = repeated_places(t, ends[cut] - np.arange(len(t)), length)
            for own in np.split(places, np.flatnonzero(np.diff(cut[places])) + 1):
                if len(own):
                    i, at, _ = joined[cut[own[0]]]
                    shift = at - int(ends[cut[own[0]]] - sizes[cut[own[0]]])
                    out += [(i, a + shift, b + shift) for a, b in zip(*(x.tolist() for x in runs(own, length)))]
        rows, a, b = (pa.array(c, pa.int64()) for c in (zip(*out) if out else ((), (), ())))
        return pa.table({"class": group.column("class").take(rows), "start": a, "end": b})

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes"):
            for own, start, text in zip(*(batch.column(c).to_pylist() for c in ("class", "start", "bytes"))):
                at = np.arange(max(0, len(text) - length + 1))
                h = span_hashes(np.frombuffer(text, np.uint8), at, at + length)
                yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array([own] * len(at), pa.binary()), pa.array(at + start)], names=["string", "class", "start"])

    schema = "class binary, start long, end long"
    spans = pieces.where("part >= 0").groupBy("part").applyInArrow(solve, schema)
    counted = pieces.where(F.col("part") == COUNTED).select("class", "start", "bytes").mapInArrow(strings, "string long, class binary, start long")
    where = F.struct("class", "start")
    again = counted.groupBy("string").agg(F.min(where).alias("first"), F.max(where).alias("last")).where("first != last").select("string")
    spans = spans.unionAll(counted.join(again, "string").select("class", "start", (F.col("start") + length).alias("end")))
    spans = spans.unionAll(pieces.where(F.col("part") == KNOWN).select("class", "start", "end"))
    spans = spans.groupBy("class").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    copies = once.where("copies > 1").select("class", F.lit(True).alias("copied"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for text, spans, copied in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), batch.column("copied").to_pylist()):
                gone = [(0, len(text))] if copied and len(text) >= length else merged((s["start"], s["end"]) for s in spans or ())
                edges = [0, *(x for span in gone for x in span), len(text)]
                out.append((len(text), sum(b - a for a, b in gone), len(gone), b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (classed.join(spans, "class", "left").join(copies, "class", "left").select("doc_id", "text", "spans", "copied")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
