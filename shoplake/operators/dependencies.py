"""Which columns of a table determine others, up to a few faulty rows.

Rows are grouped by the values of one or two columns. Where a group's rows
agree on another column, apart from exceptions, these columns determine it.
Pairs are only tried where neither column does so alone.

The rows of a value of one column meet in one task, and with them all groups
that this column forms with any other, so that each row is sent once per
column and not once per pair. Values with so many rows that they would fill a
task are left out there. Most candidates have too many exceptions even so; only
the others are counted group by group in Spark, which sums up per task first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

DEPENDENCIES = "determinant string, dependent string, rows_checked long, exceptions long"
#: Rows that meet in a task, about. A value with more rows than that is a frequent one.
TASK_ROWS = 100_000
#: The values of a column that are looked at for being frequent, and those that are counted in each task.
COMMON, COUNTED = 1000, 32

Candidates = dict[tuple[int, ...], list[int]]


def _hashed(rows: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """``keys`` and a hash of every column, v0 and so on; NULL equals NULL, NaN equals NaN, 0.0 equals -0.0."""
    kinds = {f.name: f.dataType for f in rows.schema.fields}
    values = [F.col(c) + 0.0 if isinstance(kinds[c], (DoubleType, FloatType)) else F.col(c) for c in columns]
    return rows.select(*keys, *[F.xxhash64(v.isNull(), v).alias(f"v{i}") for i, v in enumerate(values)])


class _Columns:
    """The most common values of each column, by hash, and what follows from them."""

    def __init__(self, hashed: DataFrame, n: int, task_rows: int):
        values = hashed.select(F.posexplode(F.array(*[f"v{i}" for i in range(n)])).alias("i", "value")).groupBy("i", "value").count()
        place = F.row_number().over(Window.partitionBy("i").orderBy(F.desc("count"), "value"))
        self.common: list[list[tuple[int, int]]] = [[] for _ in range(n)]
        for r in values.withColumn("place", place).where(F.col("place") <= COMMON).orderBy("i", "place").collect():
            self.common[r.i].append((r.value, r["count"]))
        self.rows = hashed.count()
        limit = max(task_rows, self.rows // COMMON)  # so that all frequent values are among the common ones
        self.frequent = [[value for value, count in common if count > limit] for common in self.common]
        self.slices = 1 + self.rows // task_rows

    def most(self, i: int) -> int:
        return self.common[i][0][1] if self.common[i] else 0

    def meeting(self, own: tuple[int, ...]) -> int:
        """The column of a determinant by whose values rows meet: the one with the smaller largest value."""
        return min(own, key=lambda i: (self.most(i), i))

    def fewest_exceptions(self, own: tuple[int, ...], other: int) -> int:
        """No fewer rows than this break the dependency: each group keeps one value, at best one of the most common."""
        groups = 1
        for i in own:
            groups *= len(self.common[i]) if len(self.common[i]) < COMMON else self.rows
        groups = min(groups, self.rows)
        common = [count for _, count in self.common[other]]
        kept = sum(common[:groups]) + max(0, groups - len(common)) * (common[-1] if len(common) == COMMON else 0)
        return self.rows - groups - kept

    def met(self, hashed: DataFrame, columns: list[int]):
        """Rows with a copy for each of ``columns``, grouped by the values in it; those with a frequent value are left out."""
        copies = []
        for i in columns:
            slot = F.pmod(F.xxhash64(f"v{i}"), F.lit(self.slices))
            copies.append(F.when(~F.col(f"v{i}").isin(self.frequent[i]), F.struct(F.lit(i).alias("i"), slot.alias("slot")))
                          if self.frequent[i] else F.struct(F.lit(i).alias("i"), slot.alias("slot")))
        return hashed.select("*", F.explode(F.array(*copies)).alias("_to")).where("_to IS NOT NULL").select(
            *hashed.columns, F.col("_to.i").alias("_column"), F.col("_to.slot").alias("_slot")).groupBy("_column", "_slot")


def _codes(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def _groups(met: pa.Table, column: int, wanted: Candidates, n: int) -> Iterator[tuple]:
    """Each determinant with its dependents, its shared rows by place, the group of each, and the codes of all columns."""
    values = [met.column(f"v{i}").to_numpy() for i in range(n)]
    own = _codes(values[column])
    kept = np.flatnonzero(np.bincount(own)[own] > 1)  # a row alone with its value is alone in every group
    if len(kept):
        codes = [_codes(v[kept]) for v in values]
        for determinant, others in wanted.items():
            group = codes[determinant[0]]
            for i in determinant[1:]:
                group = _codes(group * (codes[i].max() + 1) + codes[i])
            shared = np.flatnonzero(np.bincount(group)[group] > 1)
            if len(shared):
                yield determinant, others, kept[shared], group[shared], [c[shared] for c in codes]


def _runs(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted contents as group * width + value, the rows of each, and where groups begin among them."""
    contents, counts = np.unique(group * (value.max() + 1) + value, return_counts=True)
    groups = contents // (value.max() + 1)
    return contents, counts, np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])


def _judged_together(hashed: DataFrame, known: _Columns, candidates: Candidates, n: int) -> dict[tuple[tuple[int, ...], int], dict[int, tuple[int, int]]]:
    """Per candidate: at -1 rows checked and exceptions, at k the rows checked with the k-th most common value; without frequent values."""
    by_column: dict[int, Candidates] = {}
    for own, others in candidates.items():
        by_column.setdefault(known.meeting(own), {})[own] = others
    common = [np.array([value for value, _ in c[:COUNTED]], dtype=np.int64) for c in known.common]
    names = ["a", "b", "dependent", "place", "n", "exceptions"]

    def judge(met: pa.Table) -> pa.Table:
        column, found = met.column("_column")[0].as_py(), []
        places = {}
        for own, others, rows, group, codes in _groups(met, column, by_column[column], n):
            for other in others:
                _, counts, begins = _runs(group, codes[other])
                found.append((own[0], own[-1], other, -1, len(rows), len(rows) - int(np.maximum.reduceat(counts, begins).sum())))
                if other not in places:
                    values, order = met.column(f"v{other}").to_numpy(), np.argsort(common[other])
                    at = order[np.minimum(np.searchsorted(common[other], values, sorter=order), len(order) - 1)]
                    places[other] = np.where(common[other][at] == values, at, len(order))
                seen = np.bincount(places[other][rows], minlength=len(common[other]) + 1)[:-1]
                found += [(own[0], own[-1], other, int(k), int(seen[k]), 0) for k in np.flatnonzero(seen)]
        return pa.table({c: pa.array([f[i] for f in found], pa.int64()) for i, c in enumerate(names)})

    result: dict = {}
    for column in sorted(by_column):  # one after the other, as each takes a copy of all rows
        summed = known.met(hashed, [column]).applyInArrow(judge, ", ".join(f"{c} long" for c in names)).groupBy(names[:4]).agg(
            F.sum("n").alias("n"), F.sum("exceptions").alias("exceptions"))
        for r in summed.collect():  # at most COUNTED + 1 rows per candidate
            result.setdefault(((r.a,) if r.a == r.b else (r.a, r.b), r.dependent), {})[r.place] = (r.n, r.exceptions)
    return result


def _contents(hashed: DataFrame, candidates: Candidates, keys: list[str]) -> DataFrame:
    """A row per row, determinant and dependent column to try."""
    tried = [F.struct(F.lit(",".join(map(str, own))).alias("determinant"), F.xxhash64(*[f"v{i}" for i in own]).alias("group"),
                      F.lit(i).alias("dependent"), F.col(f"v{i}").alias("value")) for own, others in candidates.items() for i in others]
    return hashed.select(*keys, F.explode(F.array(*tried)).alias("t")).select(*keys, "t.*")


def _counted(hashed: DataFrame, candidates: Candidates) -> dict[tuple[tuple[int, ...], int], tuple[int, int, int]]:
    """Rows checked, exceptions and rows checked with the most common value, per candidate."""
    if not candidates:
        return {}
    group = ["determinant", "dependent", "group"]
    counted = _contents(hashed, candidates, []).groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))
    groups = counted.groupBy(group).agg(F.sum("n").alias("rows"), F.max("n").alias("most")).where("rows > 1")
    exceptions = groups.groupBy("determinant", "dependent").agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") - F.col("most")).alias("exceptions"))
    values = counted.join(groups.select(group), group).groupBy("determinant", "dependent", "value").agg(F.sum("n").alias("n"))
    most = values.groupBy("determinant", "dependent").agg(F.max("n").alias("most"))
    return {(tuple(map(int, r.determinant.split(","))), r.dependent): (r.rows, r.exceptions, r.most)
            for r in exceptions.join(most, ["determinant", "dependent"]).collect()}


def column_dependencies(rows: DataFrame, columns: list[str], share: int = 10, task_rows: int = TASK_ROWS) -> tuple[DataFrame, Candidates]:
    """Dependencies of one column of ``columns`` on one or two others that hold, and these by place in ``columns``.

    A dependency holds if its exceptions are at most one in ``share`` of those
    that a single value would leave. ``rows`` are read several times.
    Returned columns: determinant (names joined by a comma), dependent,
    rows_checked (rows whose determinant occurs at least twice) and exceptions
    (the fewest rows to leave out so that the dependency is strict).
    """
    n, hashed = len(columns), _hashed(rows, columns, [])
    known = _Columns(hashed, n, task_rows)
    owns = [own for size in (1, 2) for own in combinations(range(n), size)]
    candidates = {own: [j for j in range(n) if j not in own and known.fewest_exceptions(own, j) * share <= known.rows - known.most(j)] for own in owns}
    candidates = {own: others for own, others in candidates.items() if others}
    together = _judged_together(hashed, known, candidates, n) if candidates else {}

    holds: dict[tuple[tuple[int, ...], int], tuple[int, int]] = {}
    for size in (1, 2):
        open_: Candidates = {}
        for own, others in candidates.items():
            for j in others if len(own) == size else ():
                if size == 2 and any(((i,), j) in holds for i in own):
                    continue
                counts = together.get((own, j), {})
                checked, exceptions = counts.get(-1, (0, 0))
                most = max((count for k, (count, _) in counts.items() if k >= 0), default=0)
                rest = known.common[j][COUNTED][1] if len(known.common[j]) > COUNTED else 0  # no other value has more rows
                if known.frequent[known.meeting(own)]:
                    if exceptions * share <= known.rows - known.most(j):
                        open_.setdefault(own, []).append(j)
                elif checked > max(most, rest) and exceptions * share <= checked - max(most, rest):
                    holds[own, j] = (checked, exceptions)
                elif checked > most and exceptions * share <= checked - most:
                    open_.setdefault(own, []).append(j)
        holds |= {found: (checked, exceptions) for found, (checked, exceptions, most) in _counted(hashed, open_).items()
                  if checked > most and exceptions * share <= checked - most}

    holding: Candidates = {}
    for own, j in holds:
        holding.setdefault(own, []).append(j)
    named = [(",".join(columns[i] for i in own), columns[j], *counts) for (own, j), counts in holds.items()]
    return rows.sparkSession.createDataFrame(named, DEPENDENCIES), holding


def breaking_rows(rows: DataFrame, columns: list[str], holding: Candidates, keys: list[str], task_rows: int = TASK_ROWS) -> DataFrame:
    """The ``keys`` of the rows that break the dependencies in ``holding``: those that differ from most of their group."""
    spark, n = rows.sparkSession, len(columns)
    if not holding:
        return spark.createDataFrame([], rows.select(keys).schema).withColumns({"determinant": F.lit(""), "dependent": F.lit("")})
    hashed = _hashed(rows, columns, keys)
    known = _Columns(hashed, n, task_rows)
    by_column: dict[int, Candidates] = {}
    for own, others in holding.items():
        by_column.setdefault(known.meeting(own), {})[own] = others

    def differing(met: pa.Table) -> pa.Table:
        column, found, names = met.column("_column")[0].as_py(), [], []
        for own, others, at, group, codes in _groups(met, column, by_column[column], n):
            for other in others:
                value = codes[other]  # in the order of the hashes, so that of equally frequent values the largest counts as usual
                contents, counts, begins = _runs(group, value)
                order = np.lexsort((contents, counts, contents // (value.max() + 1)))
                usual = contents[order[np.r_[begins[1:], len(contents)] - 1]] % (value.max() + 1)
                different = at[value != usual[_codes(group)]]
                found.append(different)
                names += [(",".join(columns[i] for i in own), columns[other])] * len(different)
        picked = met.select(keys).take(pa.array(np.concatenate(found) if found else [], pa.int64()))
        return picked.append_column("determinant", pa.array([d for d, _ in names], pa.string())).append_column(
            "dependent", pa.array([d for _, d in names], pa.string()))

    form = spark.createDataFrame([], rows.select(keys).schema).withColumns({"determinant": F.lit(""), "dependent": F.lit("")}).schema
    breaking = known.met(hashed, sorted(by_column)).applyInArrow(differing, form)

    group, names = ["determinant", "dependent", "group"], F.array(*map(F.lit, columns))
    for column, own in by_column.items():
        if known.frequent[column]:
            contents = _contents(hashed.where(F.col(f"v{column}").isin(known.frequent[column])), own, keys)
            usual = contents.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n")).groupBy(group).agg(
                F.max(F.struct("n", "value")).alias("most"), F.count(F.lit(1)).alias("contents")).where("contents > 1")
            differ = contents.join(usual, group).where(F.col("value") != F.col("most.value"))
            breaking = breaking.unionByName(differ.select(
                *keys, F.array_join(F.transform(F.split("determinant", ","), lambda i: names[i.cast("int")]), ",").alias("determinant"),
                names[F.col("dependent")].alias("dependent")))
    return breaking
