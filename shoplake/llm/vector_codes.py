"""Compressing vectors into short codes with one small codebook per part.

Vectors are cut into equal parts, and each part is replaced by the number of
the nearest entry in its position's codebook. The codebooks are refined in
rounds: every part goes to its nearest entry, then each entry moves to the mean
of its parts. All arithmetic is in integers, so results don't depend on the
order of rows or the number of tasks.

Most parts needn't be compared with all entries again. When a part was last
compared with all, the distance to its second nearest entry was kept, with the
round. Since then no entry has come closer than that distance less its net
displacement, measured between the codebooks of the two rounds, which are all
kept. That is never more than the sum of its moves in between.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored

#: Whole components stay within this, so that sums of squares are exact in doubles.
LARGEST = 1 << 20
STATE = "vec_id long, label_key string, whole array<int>, codes array<int>, bounds array<double>, stamps array<int>, errors array<long>"


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component, held within ``LARGEST``; null for a null vector or a component that is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))),
                                                            F.lit(float(-LARGEST)))).cast("int"))
    return F.when(fine, held)


def few_rows(batches: Iterable[pa.RecordBatch], components: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``components`` components at most."""
    for batch in batches:
        if batch.num_rows:
            n = max(1, components * batch.num_rows // max(1, len(batch.column("whole").flatten())))
            yield from (batch.slice(at, n) for at in range(0, batch.num_rows, n))


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between all parts and all entries, exact."""
    return (parts ** 2).sum(1)[:, None] - 2 * (parts @ entries.T) + (entries ** 2).sum(1)[None]


class Nearest:
    """Finds every part's nearest entry in the newest of ``history``, the codebooks of all rounds so far."""

    def __init__(self, history: list[np.ndarray]):
        self.now = len(history) - 1
        self.entries = history[-1].astype(float)  # (position, entry, component)
        # How far each entry lies from its place in each earlier round.
        self.moved = np.stack([np.sqrt(((self.entries - old) ** 2).sum(2)) for old in history])

    def settle(self, p: int, parts: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray) -> np.ndarray:
        """Bring codes, bounds and stamps of position ``p`` up to date in place; returns the squared distances."""
        entries = self.entries[p]
        error = ((parts - entries[np.maximum(codes, 0)]) ** 2).sum(1)
        others = np.sort(self.moved[:, p], axis=1)[:, -2:]
        most = self.moved[:, p].max(1)[stamps]
        own = self.moved[stamps, p, np.maximum(codes, 0)]
        most = np.where(own == most, others[stamps, 0], most)  # its own entry doesn't count
        # Rounding errors in the roots are far below the margin.
        unsure = np.flatnonzero((codes < 0) | (np.sqrt(error) + 1e-6 >= bounds - most))
        if len(unsure):
            found = distances(parts[unsure], entries)
            best = found.argmin(1)  # the first of equal ones
            rows = np.arange(len(unsure))
            codes[unsure], error[unsure] = best, found[rows, best]
            found[rows, best] = np.inf
            bounds[unsure], stamps[unsure] = np.sqrt(found.min(1)), self.now
        return error


def settled(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``state`` with every part at its nearest entry of the newest codebooks."""

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(history)
        n_parts = len(history[0])
        for batch in few_rows(batches):
            whole = matrix(batch.column("whole"), float)
            parts = whole.reshape(len(whole), n_parts, -1)
            codes, bounds, stamps = (matrix(batch.column(c), t) for c, t in (("codes", int), ("bounds", float), ("stamps", int)))
            errors = np.empty(codes.shape)
            for p in range(n_parts):
                own = codes[:, p].copy(), bounds[:, p].copy(), stamps[:, p].copy()
                errors[:, p] = nearest.settle(p, parts[:, p], *own)
                codes[:, p], bounds[:, p], stamps[:, p] = own
            ends = pa.array(np.arange(len(whole) + 1) * n_parts, pa.int32())
            new = [pa.ListArray.from_arrays(ends, pa.array(v.ravel(), t)) for v, t in (
                (codes.astype(np.int32), pa.int32()), (bounds, pa.float64()), (stamps.astype(np.int32), pa.int32()),
                (errors.astype(np.int64), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("vec_id", "label_key", "whole")), *new],
                                             names=[field.split()[0] for field in STATE.split(", ")])

    return state.mapInArrow(settle, STATE)


def moved_entries(state: DataFrame, entries: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean, rounded down, of its parts; unused entries stay.

    Every task adds up its parts first, so as many rows are shuffled per task
    as there are entries.
    """
    n_parts, n_entries, width = entries.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_parts * n_entries, np.int64)
        sums = np.zeros((n_parts * n_entries, width), np.int64)
        for batch in few_rows(batches):
            at = matrix(batch.column("codes"), int) + np.arange(n_parts) * n_entries
            parts = matrix(batch.column("whole"), np.int64).reshape(-1, width)
            counts += np.bincount(at.ravel(), minlength=len(counts))
            for k in range(width):  # whole numbers below 2**53 add up exactly as doubles
                sums[:, k] += np.bincount(at.ravel(), parts[:, k], len(counts)).astype(np.int64)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(counts[used]),
             pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * width, pa.int32()), pa.array(sums[used].ravel()))],
            names=["entry", "n", "total"])

    added = state.select("codes", "whole").mapInArrow(add, "entry int, n long, total array<long>")
    total = added.groupBy("entry").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n"), *[
        F.sum(F.col("total")[k].cast("decimal(38,0)")).alias(f"t{k}") for k in range(width)])
    moved = entries.reshape(-1, width).copy()
    for row in total.collect():  # at most one row per entry
        moved[row.entry] = [int(row[f"t{k}"]) // int(row.n) for k in range(width)]
    return moved.reshape(entries.shape)


def compress(vectors: DataFrame, vector: str = "embedding", scale: int = 256, n_parts: int = 16, n_entries: int = 64,
             rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of all rows of ``vectors`` (vec_id, label and ``vector``), and the codebooks (position, entry, component).

    Components count as floor(``scale`` * x); beyond 2**20 either way they
    count as that. The codebooks start as the parts of the ``n_entries`` rows
    with the smallest vec_id (equal ids: smallest vector; null ids last) and
    are refined ``rounds`` times.

    Returned columns: vec_id, codes (an entry's number per part), error (sum of
    squared distances) and label_error (sum of error over rows with this
    label; null is a label of its own). Rows with a null vector, or with null
    or non-finite components, are left out, and so are vectors of another
    length than the first row's and those that can't be cut evenly. Repeated
    rows each count. Other columns are ignored; an empty table gives no rows.
    """
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label_key"),
                          whole_components(F.col(vector), scale).alias("whole"))
    kept = kept.where((F.size("whole") > 0) & (F.size("whole") % n_parts == 0))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(n_entries).select("whole").collect()
    length = len(first[0].whole) if first else n_parts
    seeds = np.array([r.whole for r in first if len(r.whole) == length], np.int64).reshape(-1, n_parts, length // n_parts)
    history = [seeds.transpose(1, 0, 2)]
    fresh = [F.array_repeat(F.lit(v), n_parts).alias(c) for v, c in ((-1, "codes"), (0.0, "bounds"), (0, "stamps"))]
    state = stored(settled(kept.where(F.size("whole") == length).select("*", *fresh), history), "vector_codes")
    for _ in range(rounds if first else 0):
        history.append(moved_entries(state, history[-1]))
        state = stored(settled(state, history), "vector_codes")
    coded = state.select("vec_id", "label_key", "codes", F.aggregate("errors", F.lit(0).cast("long"), lambda a, x: a + x).alias("error"))
    by_label = coded.groupBy("label_key").agg(F.sum("error").alias("label_error"))
    same = F.col("c.label_key").eqNullSafe(F.col("l.label_key"))
    return coded.alias("c").join(by_label.alias("l"), same).select("vec_id", "codes", "error", "label_error"), history[-1]
