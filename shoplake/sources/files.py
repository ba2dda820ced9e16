"""File readers of the raw and processed zones.

Raw files are read with the datasets' fixed schemas: CSV binds fields by
position and JSON by name, and a value that doesn't fit its type becomes
NULL (permissive mode), so a read never fails on bad content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from shoplake.datasets import CLICKS_SCHEMA, PARTITION_COLUMNS


def read_csv(spark: SparkSession, paths, schema: StructType, sep: str = ",") -> DataFrame:
    """Headed delimited files bound by position to ``schema``.

    Quoted fields may hold the separator; an empty field is NULL; spaces and
    case are kept; a carriage return before the newline ends the line.
    """
    return (spark.read.schema(schema)
            .option("header", "true").option("sep", sep).option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("encoding", "UTF-8")
            .csv(paths))


def read_indexed_tsv(spark: SparkSession, paths, schema: StructType) -> DataFrame:
    """Tab-separated files whose first column is an unnamed row index: the
    index is read as an extra leading text field and dropped."""
    with_index = StructType([StructField("_row_index", StringType())] + list(schema.fields))
    return read_csv(spark, paths, with_index, sep="\t").drop("_row_index")


def read_json_lines(spark: SparkSession, paths, schema: StructType = CLICKS_SCHEMA) -> DataFrame:
    """JSON Lines bound by field name to ``schema``: absent fields are NULL,
    extra fields ignored, a line that isn't one complete object gives an
    all-NULL row, and empty lines are skipped."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(paths)


def landing_day_paths(raw_root: str, day: dt.date) -> list[str]:
    """The two landing layouts of one day's click files:
    ``clickstream/date=yyyy-MM-dd/`` and ``yyyy/MM/dd/<hour>/``."""
    root = raw_root.rstrip("/")
    return [f"{root}/clickstream/date={day.isoformat()}/*",
            f"{root}/{day.year:04d}/{day.month:02d}/{day.day:02d}/*/*"]


def read_landing_day(spark: SparkSession, raw_root: str, day: dt.date,
                     schema: StructType = CLICKS_SCHEMA) -> DataFrame:
    """Every click file that landed on ``day``, whichever layout it used.
    A layout with no files that day contributes nothing."""
    paths = landing_day_paths(raw_root, day)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    present = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        statuses = hp.getFileSystem(conf).globStatus(hp)
        if statuses is not None and len(statuses) > 0:
            present.append(p)
    if not present:
        return spark.createDataFrame([], schema)
    return read_json_lines(spark, present, schema)


def read_processed_day(spark: SparkSession, root: str, day: dt.date, schema: StructType | None = None,
                       with_partitions: bool = False) -> DataFrame:
    """One processing day of a processed dataset.

    Without partition columns, the day's own folder is read. With them, the
    dataset root is read with a filter on the int partition columns, which
    Spark turns into partition pruning: only that day's folders are listed
    and scanned.
    """
    if not with_partitions:
        path = (f"{root.rstrip('/')}/processed_time_year={day.year}"
                f"/processed_time_month={day.month}/processed_time_day={day.day}")
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    full = None
    if schema is not None:
        full = StructType(list(schema.fields) + [StructField(c, IntegerType()) for c in PARTITION_COLUMNS])
    reader = spark.read.schema(full) if full is not None else spark.read
    df = reader.parquet(root)
    return df.where((F.col("processed_time_year") == day.year) & (F.col("processed_time_month") == day.month)
                    & (F.col("processed_time_day") == day.day))


def read_processed_day_all(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """A whole processed dataset, every day, with int partition columns."""
    full = StructType(list(schema.fields) + [StructField(c, IntegerType()) for c in PARTITION_COLUMNS])
    return spark.read.schema(full).parquet(root)
