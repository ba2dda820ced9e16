"""File sinks of the processed zone.

Processed data is Parquet (Snappy, Spark's default) in
``processed_time_year=Y/processed_time_month=M/processed_time_day=D``
folders. A run replaces only its own day by overwriting that day's folder
directly: dynamic partition overwrite would leave a day untouched when the
run has no rows, while a static overwrite of the root would erase the other
days. Writing the folder itself also keeps the partition stamp out of the
data files: the day is in the path, not repeated in every row.

Rejects and the quality summary are headed CSV under the same day folders,
written so a read with :data:`CSV_OPTIONS` gives the values back unchanged:
spaces are kept, NULL is written as ``\\N`` and the empty string as ``""``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplake.datasets import PARTITION_COLUMNS
from shoplake.operators.stamps import partition_values

# CSV options that make a write/read round trip lossless.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
}


def day_folder(root: str, run_ts: dt.datetime) -> str:
    """``root`` plus the run day's three partition folders."""
    parts = partition_values(run_ts)
    return root.rstrip("/") + "/" + "/".join(f"{c}={parts[c]}" for c in PARTITION_COLUMNS)


def write_day(df: DataFrame, root: str, run_ts: dt.datetime, fmt: str = "parquet",
              options: dict | None = None) -> str:
    """Replace the run day's partition of the dataset at ``root`` with ``df``
    (its rows without partition columns). An empty ``df`` empties that day."""
    path = day_folder(root, run_ts)
    data = df.drop(*[c for c in PARTITION_COLUMNS if c in df.columns])
    data.write.mode("overwrite").options(**(options or {})).format(fmt).save(path)
    return path


def write_rejects(df: DataFrame, root: str, dataset: str, run_ts: dt.datetime) -> str:
    """Write rejects as headed CSV to ``root/error/<dataset>/<run day>/``."""
    return write_day(df, f"{root.rstrip('/')}/error/{dataset}", run_ts, "csv", CSV_OPTIONS)


def write_summary(summary: DataFrame, root: str, run_ts: dt.datetime) -> str:
    """Write the quality summary (one row per dataset, so a fixed handful of
    rows) as a single headed CSV file to ``root/summary/<run day>/``."""
    return write_day(summary.coalesce(1), f"{root.rstrip('/')}/summary", run_ts, "csv", CSV_OPTIONS)


def read_csv_day(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a CSV folder written by this module."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
