"""Replay rejected clicks whose only fault is a time without a zone.

Live producers send times such as ``2026-03-02T22:09:01``, which the click
rule rejects as too short. They are UTC, so the clicks can be recovered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.datasets import CLICKS
from shoplake.functions.timeparse import parse_instant
from shoplake.session import checkpoint_root
from shoplake.sinks.files import day_folder, read_csv_day, write_rejects

#: Date and time to the second and nothing else.
LOCAL_TIME = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\z"


def replay_rejected_clicks(spark: SparkSession, root: str, run_ts: dt.datetime) -> DataFrame:
    """Move the run day's recoverable click rejects to its processed clicks; returns them.

    The other rejects stay, so a second replay recovers nothing. If a replay
    stops halfway, land the day again, which replaces both folders.
    """
    checkpoint_root(spark)
    rejects = read_csv_day(spark, day_folder(f"{root.rstrip('/')}/error/{CLICKS.name}", run_ts), CLICKS.schema)
    sound = F.col("event_id").isNotNull() & F.col("user_id").isNotNull() & F.col("ts").rlike(LOCAL_TIME)
    # Settled before the folder it was read from is replaced.
    judged = rejects.withColumn("at", F.when(sound, parse_instant("ts"))).checkpoint(eager=True)
    recovered = judged.where("at IS NOT NULL").withColumn("ts", F.col("at")).drop("at")
    recovered.write.mode("append").parquet(day_folder(f"{root.rstrip('/')}/{CLICKS.name}", run_ts))
    write_rejects(judged.where("at IS NULL").drop("at"), root, CLICKS.name, run_ts)
    return recovered
