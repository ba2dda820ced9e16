"""Active users over many days from one small summary per day.

A day's summary is a HyperLogLog sketch of its users. Sketches merge without
counting anybody twice, so weekly and monthly figures need no clicks, and
adding the same clicks again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.timeparse import parse_instant, utc_date
from shoplake.datasets import CLICKS
from shoplake.session import checkpoint_root

#: 2**14 registers: a standard error of 0.8%, 16 KB a day at most.
PRECISION = 14
SUMMARIES = "users binary, event_date date"


def daily_user_sketches(clicks: DataFrame) -> DataFrame:
    """A sketch of the users of valid clicks per UTC event date."""
    rows = clicks.where(CLICKS.keeps()).select("user_id", utc_date(parse_instant("ts", need_zone=True)).alias("event_date"))
    # Sketches skip empty text, but an empty id is a user.
    named = F.concat(F.lit("u"), "user_id")
    return rows.where("event_date IS NOT NULL").groupBy("event_date").agg(F.hll_sketch_agg(named, F.lit(PRECISION)).alias("users"))


def stored_summaries(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(store)


def add_clicks(clicks: DataFrame, store: str) -> None:
    """Merge newly landed clicks into the summaries at ``store``, one folder per event date.

    Only dates that the clicks fall on are written. A run that stopped halfway
    can be repeated, since merged clicks may be merged again.
    """
    spark = clicks.sparkSession
    checkpoint_root(spark)
    spark.createDataFrame([], SUMMARIES).write.mode("ignore").partitionBy("event_date").parquet(store)
    fresh = daily_user_sketches(clicks).select("users", "event_date").checkpoint()
    known = stored_summaries(spark, store).join(F.broadcast(fresh.select("event_date")), "event_date", "left_semi")  # one row a day
    merged = known.select("users", "event_date").unionByName(fresh).groupBy("event_date").agg(F.hll_union_agg("users").alias("users"))
    # Settled before the folders it was read from are replaced.
    (merged.checkpoint().repartition("event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(store))


def rolling_active_users(summaries: DataFrame, windows: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Per event date with a summary, estimated distinct users on it and the days before, for each window of days."""
    days = summaries.select("event_date")
    reached = summaries.select("users", F.col("event_date").alias("day"), F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1))).alias("age"))
    reached = reached.withColumn("event_date", F.date_add("day", F.col("age"))).join(days, "event_date")
    return reached.groupBy("event_date").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).alias(f"users_{n}d") for n in windows])
