"""Producer records, keyed click records, stamps and parsing of raw lines."""

from __future__ import annotations

import datetime as dt
import json

from shoplake.datasets import TRANSACTIONS, USERS_SCHEMA
from shoplake.operators import stamps
from shoplake.sources.landed_text import parse_landed_lines

T0 = dt.datetime(2026, 3, 4, 8, 50, 33)
RECORDS = "sequence_number long, shard_id int, partition_key string, data string, arrival_ts timestamp"


def test_stamps_come_from_one_clock(spark):
    df = spark.createDataFrame([("U1", "2024-01-05", "FR", 30, "ads")], USERS_SCHEMA)
    run = dt.datetime(2026, 3, 5, 7, 4, 9, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    p = stamps.partition_stamp(df, run).first()
    assert (p.processed_time_year, p.processed_time_month, p.processed_time_day) == (2026, 3, 5)
    s = stamps.load_stamp(df, run).first()
    assert (s.processed_year, s.processed_month, s.processed_date, s.processed_time) == (2026, 3, "2026-03-05",
                                                                                         "05:04:09")


def test_conform_types_never_fails(spark):
    rows = [("T1", "U1", "I", "b", 1.0, 1, 1.0, "USD", "card", "2026-03-05T10:00:00+02:00"),
            ("T2", "U1", "I", "b", 1.0, 1, 1.0, "USD", "card", "2026/03/05 10:00:00"),
            ("T3", "U1", "I", "b", 1.0, 1, 1.0, "USD", "card", "2026-03-05T")]
    got = [r.created_at for r in stamps.conform_types(spark.createDataFrame(rows, TRANSACTIONS.schema),
                                                       TRANSACTIONS).orderBy("transaction_id").collect()]
    assert got == [dt.datetime(2026, 3, 5, 8, 0), None, None]


def test_parse_landed_lines_detects_layouts(spark):
    # made-up landed lines: a tab file with an index column, a comma file with quotes, a click file
    lines = [
        ("raw/users/2026-03-01/a.csv", 1, "\tuser_id\tsignup_date\tcountry\tage\tsignup_channel\r"),
        ("raw/users/2026-03-01/a.csv", 2, "0\tU1\t2024-01-05\tFR\t30\tads\r"),
        ("raw/users/2026-03-01/b.csv", 1, "﻿user_id,signup_date,country,age,signup_channel"),
        ("raw/users/2026-03-01/b.csv", 2, 'U2,2024-01-05,"Paris, FR",x,organic'),
        ("raw/users/2026-03-01/b.csv", 3, ""),
        ("raw/clickstream/date=2026-03-01/c.json", 1, '{"event_id": "E1", "user_id": "U1"}'),
        ("raw/clickstream/date=2026-03-01/c.json", 2, '{"event_id": "E2", "user'),
    ]
    df = spark.createDataFrame(lines, "source_file string, line_no int, line string")
    got = {(r.dataset, r.line_no, r.source_file[-5:]): r for r in parse_landed_lines(df).collect()}
    u1 = got[("users", 2, "a.csv")]
    assert (u1.user_id, u1.signup_date, u1.country, u1.age, u1.signup_channel) == ("U1", "2024-01-05", "FR", 30, "ads")
    u2 = got[("users", 2, "b.csv")]
    assert (u2.user_id, u2.country, u2.age, u2.signup_channel) == ("U2", "Paris, FR", None, "organic")
    assert got[("clickstream", 1, ".json")].event_id == "E1"
    assert got[("clickstream", 2, ".json")].event_id is None
    assert len(got) == 4
