"""The landed tables, one Parquet dataset each under a folder.

``shop_users``, ``shop_transactions`` and ``clickstream`` hold the rows as the
file readers give them plus their landing metadata (landed_on, source_file,
line_no, arrival_ts). ``stream_records`` holds the keyed click stream and
``landing_lines`` the raw text of landed files, as ``user_file_lines`` does
for users files with quoted fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("shop_users", "shop_transactions", "clickstream", "stream_records", "landing_lines",
               "user_file_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named landed table from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_users")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_transactions")


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "clickstream")


def stream_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stream_records")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def user_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_file_lines")
