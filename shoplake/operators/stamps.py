"""Run stamps and typed columns added before data is written or served.

The run clock is read once per run, by the caller, and passed in as
``run_ts``; every stamp is a literal derived from it, so all rows of a run
carry the same values and Catalyst folds the stamps into the projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.datasets import PARTITION_COLUMNS, Dataset


def as_utc(run_ts: dt.datetime) -> dt.datetime:
    """``run_ts`` in UTC; a naive value is taken to be UTC already."""
    if run_ts.tzinfo is None:
        return run_ts
    return run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def partition_values(run_ts: dt.datetime) -> dict[str, int]:
    """The run's UTC year, month and day, the processed zone's partition values."""
    t = as_utc(run_ts)
    return dict(zip(PARTITION_COLUMNS, (t.year, t.month, t.day)))


def partition_stamp(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add int processed_time_year, processed_time_month, processed_time_day of run_ts."""
    return df.withColumns({c: F.lit(v).cast("int") for c, v in partition_values(run_ts).items()})


def load_stamp(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add processed_year, processed_month (int), processed_date (yyyy-MM-dd) and
    processed_time (HH:mm:ss) of one load clock."""
    t = as_utc(run_ts)
    return df.withColumns({
        "processed_year": F.lit(t.year).cast("int"),
        "processed_month": F.lit(t.month).cast("int"),
        "processed_date": F.lit(t.strftime("%Y-%m-%d")),
        "processed_time": F.lit(t.strftime("%H:%M:%S")),
    })


def conform_types(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast the dataset's date and time texts to their declared types; text
    that doesn't parse becomes NULL and never fails the job."""
    return dataset.conform(dataset.project(df))
