"""Keyed tables that grow by what each landing day brings.

A merge writes the rows of the new landing days, reduced to what the table can
ever need, as one more ``landed=<n>`` folder; what is already stored isn't
rewritten. Reading reduces all folders together. Once the new folders hold as
much as the last ``merged=<n>`` folder, they are merged with it into the next
one, so over time each row is rewritten only a few times.

Reducing must give the same whatever the grouping, order and repetition of
rows. A second delivery of a day, a run repeated after a failure and the
replay of merged days then need no special care.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "day date, rows long, run long"
#: New folders that are read along before merging them is considered.
FEW = 4


def complete_folders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """The numbers of the folders ``<prefix><number>`` in ``root`` that were written to the end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [(status.getPath().getName(), status.getPath()) for status in files.listStatus(folder)]
    return sorted(int(name[len(prefix):]) for name, found in names if name.startswith(prefix) and files.exists(path(found, "_SUCCESS")))


def merge_by_landing_day(rows: DataFrame, target: str, reduce: Callable[[DataFrame], DataFrame],
                         day_col: str = "landed_on") -> DataFrame:
    """Merge the landing days of ``rows`` that are new, or have got more rows since, into ``target``.

    ``rows`` has all that landed on the days it holds. Returns the reduced
    rows of all days merged so far.
    """
    spark, root = rows.sparkSession, target.rstrip("/")
    # One row per calendar day, a bounded list.
    landed = {r[0]: r[1] for r in rows.where(F.col(day_col).isNotNull()).groupBy(day_col).count().collect()}
    records = [r for n in complete_folders(spark, f"{root}/records", "run=")
               for r in spark.read.schema(RECORD).parquet(f"{root}/records/run={n}").collect()]
    known: dict = {}
    for r in records:
        known[r.day] = max(known.get(r.day, 0), r.rows)
    new = [day for day, n in landed.items() if n > known.get(day, 0)]
    run = 1 + max((r.run for r in records), default=0)
    if new or not records:
        reduce(rows.where(F.col(day_col).isin(new))).write.mode("overwrite").parquet(f"{root}/landed={run}")
        noted = spark.createDataFrame([(day, landed[day], run) for day in new] or [(None, 0, run)], RECORD)
        noted.coalesce(1).write.mode("overwrite").parquet(f"{root}/records/run={run}")

    base = complete_folders(spark, root, "merged=")[-1:]
    fresh = [f"{root}/landed={n}" for n in complete_folders(spark, root, "landed=") if not base or n > base[0]]
    old = [f"{root}/merged={n}" for n in base]
    if len(fresh) > FEW and (not old or spark.read.parquet(*fresh).count() >= spark.read.parquet(*old).count()):
        newest = int(fresh[-1].rsplit("=", 1)[1])
        reduce(spark.read.parquet(*old, *fresh)).write.mode("overwrite").parquet(f"{root}/merged={newest}")
        old, fresh = [f"{root}/merged={newest}"], []
    return reduce(spark.read.parquet(*old, *fresh))

