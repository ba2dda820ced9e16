"""The curated zone: report tables materialised per run day for dashboards,
and valid clicks laid out by run day and event type."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from shoplake.datasets import CLICKS, PARTITION_COLUMNS
from shoplake.operators import reports
from shoplake.operators.quality import valid_clicks
from shoplake.operators.stamps import as_utc
from shoplake.sinks.files import day_folder, write_day
from shoplake.sources.files import read_processed_day

CURATED_REPORTS = ("revenue_by_country", "peak_hours", "latest_clicks")


def curated_write(users: DataFrame, transactions: DataFrame, clicks: DataFrame, curated_root: str,
                  run_ts: dt.datetime) -> dict[str, str]:
    """Compute the revenue, peak-hour and latest-click reports and write each
    as a curated Parquet table, replacing only the run's day partition.
    Returns the folder written for each report."""
    built = {
        "revenue_by_country": reports.revenue_by_country(transactions, users),
        "peak_hours": reports.peak_hours(clicks),
        "latest_clicks": reports.latest_clicks(clicks),
    }
    root = curated_root.rstrip("/")
    return {name: write_day(df, f"{root}/{name}", run_ts) for name, df in built.items()}


def read_curated_day(spark: SparkSession, curated_root: str, report: str, run_ts: dt.datetime,
                     schema: StructType | None = None) -> DataFrame:
    """A curated report for one run day, with its partition columns."""
    t = as_utc(run_ts)
    day = dt.date(t.year, t.month, t.day)
    return read_processed_day(spark, f"{curated_root.rstrip('/')}/{report}", day, schema, with_partitions=True)


def write_clicks_by_event_type(clicks: DataFrame, root: str, run_ts: dt.datetime) -> str:
    """Write valid clicks under the run day's folders, partitioned further by
    ``action`` as sent (a NULL action gets its own partition), replacing the
    whole run day."""
    path = day_folder(root, run_ts)
    valid_clicks(clicks).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("action").parquet(path)
    return path


EVENT_TYPE_SCHEMA = StructType(
    [f for f in CLICKS.schema.fields if f.name != "action"]
    + [StructField(c, IntegerType()) for c in PARTITION_COLUMNS]
    + [StructField("action", StringType())])


def read_clicks_of_type(spark: SparkSession, root: str, action: str) -> DataFrame:
    """Clicks of one event type from the event-type layout; the filter on the
    partition columns prunes the scan to that type's folders."""
    from pyspark.sql import functions as F
    return spark.read.schema(EVENT_TYPE_SCHEMA).parquet(root).where(F.col("action") == action)
