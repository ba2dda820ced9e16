"""A quality classifier: gradient-boosted trees over statistics of each text.

The statistics come from tasks that read whole texts. The trees are fitted on
a bounded sample of labelled rows, by histograms of binned values, and kept as
flat arrays, so that a batch is scored level by level without a loop over rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import row_key, stored
from shoplake.llm.textarrays import (CONTINUATION, LOWER, SPACE, buffer, lines, per_text, shingles, slices, span_hashes,
                                     within_texts, words)

BYTES = np.arange(256)
CLASSES = {
    "space": SPACE, "newline": BYTES == 10, "digit": (BYTES >= 48) & (BYTES <= 57), "upper": (BYTES >= 65) & (BYTES <= 90),
    "lower": (BYTES >= 97) & (BYTES <= 122), "stop": np.isin(BYTES, list(b".,;:")), "mark": np.isin(BYTES, list(b"!?")),
    "symbol": np.isin(BYTES, list(b"#*$%&|<>{}[]=+~^_/\\")), "other": BYTES >= 128,
}


def distinct(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Distinct values in each text."""
    _, at = np.unique(within_texts(h, first), return_index=True)
    marks = np.zeros(len(h), np.int64)
    marks[at] = 1
    return per_text(marks, first)


def statistics(column: pa.Array) -> np.ndarray:
    """One row per text: sizes, shares of character classes, word lengths and how much repeats."""
    data, offsets = buffer(column)
    starts, ends, first = words(data, offsets)
    lowered = LOWER[data]
    h = span_hashes(lowered, starts, ends)
    pairs, first_pair = shingles(h, first, 2, short=False)
    fives, first_five = shingles(h, first, 5, short=False)
    line_start, line_end, first_line = lines(data, offsets)
    line_hash = span_hashes(data, line_start, line_end)
    n_chars = np.maximum(per_text(~CONTINUATION[data], offsets), 1)
    n_words, n_lines = np.maximum(np.diff(first), 1), np.diff(first_line)
    length = ends - starts
    mean = per_text(length, first) / n_words
    columns = [np.log1p(np.diff(first)), np.log1p(n_lines), mean, per_text(length * length, first) / n_words - mean * mean,
               per_text(length > 14, first) / n_words, n_words / n_lines, distinct(h, first) / n_words,
               distinct(pairs, first_pair) / np.maximum(np.diff(first_pair), 1), distinct(fives, first_five) / np.maximum(np.diff(first_five), 1),
               distinct(line_hash, first_line) / n_lines]
    return np.stack([*columns, *(per_text(c[data], offsets) / n_chars for c in CLASSES.values())], axis=1).astype(np.float32)


@dataclass
class Trees:
    """Complete binary trees of one depth as flat arrays: node ``i`` has children ``2i+1`` and ``2i+2``."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)] if len(node) else 0
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, n_bins: int = 64, least: float = 5.0) -> Trees:
    """Fit by Newton steps on the logistic loss; each split is the best of all bin edges."""
    nodes = 2 ** depth - 1
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1)
        return Trees(np.zeros((0, nodes), int), np.zeros((0, nodes)), np.zeros((0, nodes + 1)), float(np.log(share / (1 - share))))
    edges = np.quantile(x, np.linspace(0, 1, n_bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    total = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    out = Trees(np.zeros((trees, nodes), int), np.full((trees, nodes), np.inf), np.zeros((trees, nodes + 1)), float(total[0]))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            base, width = 2 ** level - 1, 2 ** level
            place = (node - base) * n_bins
            best = np.zeros(width)
            for f in range(x.shape[1]):
                g, w = (np.bincount(place + binned[:, f], v, width * n_bins).reshape(width, n_bins).cumsum(1) for v in (slope, weight))
                gain = (g ** 2 / (w + 1) + (g[:, -1:] - g) ** 2 / (w[:, -1:] - w + 1) - g[:, -1:] ** 2 / (w[:, -1:] + 1))[:, :-1]
                gain[(w[:, :-1] < least / 4) | (w[:, -1:] - w[:, :-1] < least / 4)] = 0
                at = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(width), at] > best + 1e-9)
                best[better] = gain[better, at[better]]
                out.feature[t, base + better], out.limit[t, base + better] = f, edges[at[better], f]
            node = 2 * node + 1 + (x[np.arange(len(y)), out.feature[t, node]] > out.limit[t, node])
        g, w = (np.bincount(node - nodes, v, nodes + 1) for v in (slope, weight))
        out.leaf[t] = rate * g / (w + 1)
        total += out.leaf[t, node - nodes]
    return out


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by their id, whose labels are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 30_000) -> DataFrame:
    """Score every document's text: doc_id, held_out, score (0 to 1), predicted (0 or 1) and row_key.

    Learns from at most ``sample`` labelled documents outside the held-out
    third, chosen by a hash of their id. Rows without a label, a null quality
    or a null doc_id are never learnt from; without labels of both kinds all
    scores are the labels' share (one half without any). A null text counts as
    empty. Rows that repeat a doc_id are scored each on its own; other columns
    are ignored.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = statistics(batch.column("text"))
            held = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), held], names=["doc_id", "row_key", "x"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text")
    described = stored(rows.mapInArrow(describe, "doc_id long, row_key long, x array<float>"), "text_statistics")
    known = (labels.where("quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"))
             .where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    learnt = described.join(known, "doc_id").orderBy("doc_id", "x").limit(sample).select("x", "quality").toPandas()
    x = np.stack(learnt.x.to_list()) if len(learnt) else np.zeros((0, 1), np.float32)
    trees = fit(x, (learnt.quality.to_numpy() > 0).astype(float))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(trees.score(x), pa.float64())],
                                                 names=["doc_id", "row_key", "score"])

    return described.mapInArrow(score, "doc_id long, row_key long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "row_key")
