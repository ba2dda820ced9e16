"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table (``documents``, ``pages``, ``benchmark``, ``labels``) of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, instead of
    repeating the work behind them.
    """
    path = f"{work_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A key for rows whose doc_id may be null or repeated: a hash of doc_id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")
