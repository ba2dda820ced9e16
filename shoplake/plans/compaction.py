"""Compacting the many small click files that a stream lands into few large ones.

Each run takes the small files that no earlier run took, as a file stream's
checkpoint remembers, and writes a new version of every day that they belong
to: the day's last version and the new rows. Readers take each day's newest
complete version. Nothing is replaced in place, so a run that broke off only
repeats its own version folders, and readers never see a day half written.
Days without new files are left alone. Small files and old versions can be
removed by a retention rule on the storage.

Within a day, rows are ordered by the interleaved bits of a hash of the user
and the minute of the day, and row groups are small. Both a user's clicks and
those of a short time then lie in few row groups, and the rest is skipped.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.plans.merge_days import complete_folders
from shoplake.streaming.common import with_trigger

BITS = 10
#: Text bytes of a file's rows: compressed, it has at least 128 MB.
FILE_TEXT = 1 << 29
ROW_GROUP = 8 << 20
COMPACTED = "event_id string, user_id string, page string, action string, ts timestamp, user_slot int"


def user_slot(user: Column) -> Column:
    """The slot, one of 1024, of a user; lookups compare it along with the user."""
    return F.pmod(F.xxhash64(user), F.lit(1 << BITS)).cast("int")


def interleaved(a: Column, b: Column) -> Column:
    """The bits of two numbers of ``BITS`` bits in turn, so that near results are near in both."""
    bits = [F.shiftleft(F.shiftright(v, i).bitwiseAND(F.lit(1)), 2 * i + k) for i in range(BITS) for k, v in enumerate((a, b))]
    both = bits[0]
    for bit in bits[1:]:
        both = both.bitwiseOR(bit)
    return both


def text_by_day(rows: DataFrame) -> Counter[dt.date]:
    """The text bytes of each arrival day of ``rows``: one number per calendar day."""
    text = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in ("event_id", "user_id", "page", "action")), F.lit(8))
    return Counter(dict(map(tuple, rows.groupBy("arrival_date").agg(F.sum(text)).collect())))


def laid_out(rows: DataFrame, text: Counter[dt.date]) -> DataFrame:
    """``rows`` (clicks with ``arrival_date``) dealt to files and ordered for lookups, a text of half a gigabyte per file."""
    minute = (F.coalesce(F.hour("ts") * 60 + F.minute("ts"), F.lit(0)) * (1 << BITS) / 1440).cast("int")
    placed = rows.withColumn("user_slot", user_slot(F.col("user_id"))).withColumn("place", interleaved(F.col("user_slot"), minute))
    files = rows.sparkSession.createDataFrame([(day, 1 + size // FILE_TEXT) for day, size in text.items()], "arrival_date date, files long")
    dealt = placed.join(F.broadcast(files), "arrival_date").withColumn("file", F.floor(F.col("place") * F.col("files") / (1 << 2 * BITS)))
    return dealt.repartition("arrival_date", "file").sortWithinPartitions("arrival_date", "place").drop("files", "file", "place")


def newest_versions(spark: SparkSession, root: str, before: int | None = None) -> dict[dt.date, str]:
    """The folder of each day's newest complete version, of those with a number below ``before``."""
    found = {}
    for version in complete_folders(spark, root, "version="):
        if before is None or version < before:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/version={version}")
            for status in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path):
                name = status.getPath().getName()
                if name.startswith("arrival_date="):
                    found[dt.date.fromisoformat(name.split("=")[1])] = f"{root}/version={version}/{name}"
    return found


def start_compaction(small_files: DataFrame, root: str, checkpoint: str, row_group: int = ROW_GROUP) -> StreamingQuery:
    """Compact all new files of a stream of processed clicks with ``arrival_date``, then stop."""
    root = root.rstrip("/")
    columns = [c.split()[0] for c in COMPACTED.split(", ")][:-1]

    def compact(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.select(*columns, "arrival_date")
        text = text_by_day(fresh)  # small files are opened twice: here and when their rows are written
        older = [spark.read.schema(COMPACTED).parquet(folder).select(*columns, F.lit(day).alias("arrival_date"))
                 for day, folder in newest_versions(spark, root, before=batch_id).items() if day in text]
        if older:
            earlier = reduce(DataFrame.unionByName, older)
            fresh, text = fresh.unionByName(earlier), text + text_by_day(earlier)
        # A static overwrite marks the whole version as complete at its end.
        (laid_out(fresh, text).write.mode("overwrite").option("partitionOverwriteMode", "static").option("parquet.block.size", row_group)
         .partitionBy("arrival_date").parquet(f"{root}/version={batch_id}"))

    return with_trigger(small_files.writeStream.foreachBatch(compact).option("checkpointLocation", checkpoint), None).start()


def compacted_clicks(spark: SparkSession, root: str, user: str | None = None) -> DataFrame:
    """The newest version of all days, or only ``user``'s clicks in it."""
    days = list(newest_versions(spark, root.rstrip("/")).values())
    rows = spark.createDataFrame([], f"{COMPACTED}, arrival_date date")
    if days:
        day = F.regexp_extract("_metadata.file_path", r".*/arrival_date=(\d{4}-\d{2}-\d{2})/", 1).cast("date")
        rows = spark.read.schema(COMPACTED).parquet(*days).withColumn("arrival_date", day)
    if user is not None:
        rows = rows.where((F.col("user_slot") == user_slot(F.lit(user))) & (F.col("user_id") == user))
    return rows.drop("user_slot")


def folder_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival date, the clicks and data files of its newest version."""
    days = list(newest_versions(spark, root.rstrip("/")).values())
    if not days:
        return spark.createDataFrame([], "arrival_date date, clicks long, files long")
    per_file = spark.read.schema(COMPACTED).parquet(*days).groupBy(F.col("_metadata.file_path").alias("file")).count()
    day = F.regexp_extract("file", r".*/arrival_date=(\d{4}-\d{2}-\d{2})/", 1).cast("date").alias("arrival_date")
    return per_file.groupBy(day).agg(F.sum("count").alias("clicks"), F.count(F.lit(1)).alias("files"))
