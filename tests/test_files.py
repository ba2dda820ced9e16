"""Readers and writers of the raw and processed zones, on files built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shoplake.datasets import CLICKS_SCHEMA, TRANSACTIONS, TRANSACTIONS_SCHEMA, USERS_SCHEMA
from shoplake.sinks import files as sinks
from shoplake.sources import files

RUN1 = dt.datetime(2025, 11, 19, 8, 30)
RUN2 = dt.datetime(2025, 11, 20, 8, 30)


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_comma_csv_binds_by_position(spark):
    d = tempfile.mkdtemp()
    # made-up user rows for the test, with a byte-order mark, CRLF ends and quoting
    write(f"{d}/u.csv", "﻿user_id,signup_date,country,age,signup_channel\r\n"
                        'U1,2024-01-05,"Paris, FR",30,ads\r\n'
                        "U2,,US,abc,organic,extra\r\n"
                        " U3 ,2024-01-05,us ,,\r\n"
                        "U4,2024-01-05\r\n")
    rows = files.read_csv(spark, f"{d}/u.csv", USERS_SCHEMA).collect()
    assert [tuple(r) for r in rows] == [
        ("U1", "2024-01-05", "Paris, FR", 30, "ads"),
        ("U2", None, "US", None, "organic"),
        (" U3 ", "2024-01-05", "us ", None, None),
        ("U4", "2024-01-05", None, None, None),
    ]


def test_indexed_tsv_drops_index_and_keeps_ragged_line(spark):
    d = tempfile.mkdtemp()
    header = "\t" + "\t".join(TRANSACTIONS.columns)
    good = "0\tT1\tU1\tI1\tbooks\t10.0\t2\t20.0\tUSD\tcard\t2025-05-01T02:35:34Z"
    ragged = "1   T2\tU2\tI2\ttoys\t5.0\t1\t5.0\tUSD\tupi\t2025-05-01T02:35:34Z"
    write(f"{d}/t.csv", "\n".join([header, good, ragged]) + "\n")
    rows = files.read_indexed_tsv(spark, f"{d}/t.csv", TRANSACTIONS_SCHEMA).collect()
    assert tuple(rows[0]) == ("T1", "U1", "I1", "books", 10.0, 2, 20.0, "USD", "card", "2025-05-01T02:35:34Z")
    # spaces in place of the first tab: the fields shift left and bind as they fall
    assert tuple(rows[1]) == ("U2", "I2", "toys", "5.0", 1.0, None, None, "upi", "2025-05-01T02:35:34Z", None)


def test_json_lines_tolerates_broken_lines(spark):
    d = tempfile.mkdtemp()
    write(f"{d}/c.json", '{"event_id": "E1", "user_id": "U1", "extra": 1}\n'
                         '{"event_id": "E2", "user_id": \n'
                         '\n'
                         '{"event_id": "E3"}{"event_id": "E4"}\n')
    rows = [tuple(r) for r in files.read_json_lines(spark, f"{d}/c.json").collect()]
    assert rows == [("E1", "U1", None, None, None), (None,) * 5, ("E3", None, None, None, None)]


def test_landing_day_reads_both_layouts_only(spark):
    d = tempfile.mkdtemp()
    line = '{"event_id": "%s"}\n'
    write(f"{d}/raw/clickstream/date=2026-03-05/a.json", line % "A")
    write(f"{d}/raw/2026/03/05/07/b.json", line % "B")
    write(f"{d}/raw/2026/03/06/07/c.json", line % "C")
    write(f"{d}/raw/clickstream/date=2026-03-06/d.json", line % "D")
    got = sorted(r.event_id for r in files.read_landing_day(spark, f"{d}/raw", dt.date(2026, 3, 5)).collect())
    assert got == ["A", "B"]


def test_day_overwrite_keeps_other_days_and_empties_on_empty_rerun(spark):
    root = tempfile.mkdtemp() + "/clicks"
    rows = spark.createDataFrame([("E1", "U1", "/", "view", "2026-03-02T22:09:01Z")], CLICKS_SCHEMA)
    sinks.write_day(rows, root, RUN1)
    sinks.write_day(rows, root, RUN2)
    sinks.write_day(rows, root, RUN2)
    back = files.read_processed_day_all(spark, root, CLICKS_SCHEMA)
    assert sorted((r.processed_time_day, r.event_id) for r in back.collect()) == [(19, "E1"), (20, "E1")]
    sinks.write_day(rows.where(F.lit(False)), root, RUN1)
    back = files.read_processed_day_all(spark, root, CLICKS_SCHEMA)
    assert [(r.processed_time_day, r.event_id) for r in back.collect()] == [(20, "E1")]


def test_day_read_prunes_partitions(spark):
    root = tempfile.mkdtemp() + "/clicks"
    rows = spark.createDataFrame([("E1", "U1", "/", "view", "2026-03-02T22:09:01Z")], CLICKS_SCHEMA)
    sinks.write_day(rows, root, RUN1)
    sinks.write_day(rows, root, RUN2)
    df = files.read_processed_day(spark, root, dt.date(2025, 11, 20), CLICKS_SCHEMA, with_partitions=True)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "processed_time_day" in plan
    assert df.count() == 1


def test_reject_csv_round_trip_is_lossless(spark):
    root = tempfile.mkdtemp()
    rows = [("T1", " U1 ", "", None, float("nan"), 0, float("inf"), 'a,"b"', "x\ny", None),
            (None, None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)
    path = sinks.write_rejects(df, root, "transactions", RUN1)
    assert path.endswith("error/transactions/processed_time_year=2025/processed_time_month=11/processed_time_day=19")
    back = sinks.read_csv_day(spark, path, TRANSACTIONS_SCHEMA).collect()
    got = sorted((tuple(str(v) for v in r) for r in back))
    assert got == sorted(tuple(str(v) for v in r) for r in rows)


def test_summary_is_one_file(spark):
    from shoplake.operators.quality import SUMMARY_SCHEMA
    root = tempfile.mkdtemp()
    summary = spark.createDataFrame([("users", 1, 2), ("transactions", 3, 4), ("clickstream", 5, 6)],
                                    SUMMARY_SCHEMA).repartition(3)
    path = sinks.write_summary(summary, root, RUN1)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    assert sorted(tuple(r) for r in sinks.read_csv_day(spark, path, SUMMARY_SCHEMA).collect()) == [
        ("clickstream", 5, 6), ("transactions", 3, 4), ("users", 1, 2)]
