"""Words, lines and their hashes as numpy arrays over Arrow text columns.

Texts are read as UTF-8 bytes straight from the Arrow buffers. Words are runs
of bytes other than ASCII white space, so no code point is ever cut. Hashes
are 64-bit and depend on the bytes alone, so every task and run agrees.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
CONTINUATION = (np.arange(256) & 0xC0) == 0x80
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over all others."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _powers[base] = known
    return known[:n]


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text; one longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end and where each begins (one more offset at the end); null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` within each text."""
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more at the end)."""
    inside = np.concatenate([[False], ~SPACE[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    r"""Start and end byte of every ``\n``-split line, and each text's first line; an empty text has one empty line."""
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(offsets, breaks, side="right") - 1
    n = len(offsets) - 1
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([breaks, offsets[1:]])
    by_start = np.argsort(np.concatenate([np.arange(n), owner]), kind="stable")
    by_end = np.argsort(np.concatenate([owner, np.arange(n)]), kind="stable")
    first = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n) + 1)])
    return starts[by_start], ends[by_end], first


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, whatever its place."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers(_BASE, len(data)))])
    h = (total[ends] - total[starts]) * powers(_INVERSE, len(data) + 1)[starts]
    return mix(h + (ends - starts).astype(np.uint64))


def shingles(h: np.ndarray, first: np.ndarray, k: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` successive words of a text, and the index of each text's first.

    With ``short``, a text of fewer words has its whole sequence as one shingle.
    """
    n, counts = len(h), np.diff(first)
    padded = np.concatenate([h, np.zeros(k, np.uint64)])
    rolled = np.zeros(n, np.uint64)
    for j in range(k):
        rolled = rolled * np.uint64(_BASE) + padded[j:j + n]
    whole = np.arange(n) + k <= np.repeat(first[1:], counts)
    if short:
        for i in np.flatnonzero((counts > 0) & (counts < k)):
            value = int(counts[i])
            for x in h[first[i]:first[i + 1]].tolist():
                value = (value * _BASE + x) % (1 << 64)
            rolled[first[i]] = value
            whole[first[i]] = True
    return mix(rolled[whole]), np.concatenate([[0], np.cumsum(per_text(whole, first))])


def within_texts(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes made distinct between texts, so that equal ones come from one text."""
    return mix(h + np.repeat(np.arange(1, len(first), dtype=np.uint64) * np.uint64(_BASE), np.diff(first)))
