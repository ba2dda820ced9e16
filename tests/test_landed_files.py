"""The landing job from raw files, and quoted fields in users files."""

from __future__ import annotations

import datetime as dt

from shoplake.datasets import USERS_SCHEMA
from shoplake.plans.landed_files import read_landed_files, start_landing_run
from shoplake.sources.files import read_csv

USERS_HEADER = "user_id,signup_date,country,age,signup_channel"
FILES = {
    # Comma-separated, with one rejected user twice.
    "raw/users/2026-03-01/users_a.csv": f"﻿{USERS_HEADER}\r\nU1,2025-01-05,\"Korea, Republic of\",30,ads\r\n"
                                        "U2,2025-1-5,US,30,ads\nU2,2025-1-5,US,30,ads\n",
    # Tab-separated, with a row index first.
    "raw/users/2026-03-02/users_b.csv": "\tuser_id\tsignup_date\tcountry\tage\tsignup_channel\n"
                                        "0\tU3\t2025-01-06\tIN\t41\torganic\n1\tU4\t2025-01-06\tIN\tnan\torganic\n",
    "raw/transactions/2026-03-02/t.csv": "\ttransaction_id\tuser_id\titem_id\titem_category\tprice\tquantity\ttotal"
                                         "\tcurrency\tpayment_type\tcreated_at\n"
                                         "0\tT1\tU1\tI1\ttoys\t2.5\t2\t5.0\tUSD\tcard\t2026-03-01T10:00:00Z\n"
                                         "1\tT2\tU1\tI1\ttoys\t2.5\t2\tinf\tUSD\tcard\t2026-03-01T10:00:00Z\n",
    "raw/clickstream/date=2026-03-01/c.json": '{"event_id":"E1","user_id":"U1","page":"/home","action":"click",'
                                              '"ts":"2026-03-01T10:00:00Z"}\n{"event_id":"E2"\n',
    "raw/2026/03/02/05/c.json": '{"event_id":"E3","user_id":"U1","ts":"2026-03-02T05:00:00Z"}\n' * 2,
    # Only a header.
    "raw/users/2026-03-03/users_c.csv": f"{USERS_HEADER}\n",
}
COUNTS = {
    ("raw/users/2026-03-01/users_a.csv", "users", dt.date(2026, 3, 1), 1, 1),
    ("raw/users/2026-03-02/users_b.csv", "users", dt.date(2026, 3, 2), 1, 1),
    ("raw/transactions/2026-03-02/t.csv", "transactions", dt.date(2026, 3, 2), 1, 1),
    ("raw/clickstream/date=2026-03-01/c.json", "clickstream", dt.date(2026, 3, 1), 1, 1),
    ("raw/2026/03/02/05/c.json", "clickstream", dt.date(2026, 3, 2), 2, 0),
    ("raw/users/2026-03-03/users_c.csv", "users", dt.date(2026, 3, 3), 0, 0),
}


def land(spark, base, rounds, files_at_once=10_000):
    """Write each round's files, then run the job; return the counts per file."""
    for day, names in enumerate(rounds, start=1):
        for name in names:
            path = base / "landing" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(FILES[name].encode())
        query = start_landing_run(spark, str(base / "landing"), str(base / "out"), str(base / "checkpoint"),
                                  dt.datetime(2026, 4, 1 + day // 3, 6), files_at_once)
        query.awaitTermination()
        assert query.exception() is None
    return [tuple(r) for r in read_landed_files(spark, str(base / "out")).collect()]


def test_rounds_do_not_change_what_is_landed(spark, tmp_path):
    names = list(FILES)
    together = land(spark, tmp_path / "one", [names])
    apart = land(spark, tmp_path / "many", [names[3:], names[1:3], names[:1], []])
    assert sorted(together) == sorted(apart) == sorted(COUNTS)


def test_one_run_takes_any_number_of_files_in_bounded_deliveries(spark, tmp_path):
    assert sorted(land(spark, tmp_path, [list(FILES)], files_at_once=2)) == sorted(COUNTS)
    assert len(list((tmp_path / "out" / "files").glob("delivery=*"))) == 3


def test_later_delivery_adds_typed_rows_to_its_day(spark, tmp_path):
    names = list(FILES)
    land(spark, tmp_path, [names[:1], names[1:2]])
    users = spark.read.parquet(str(tmp_path / "out" / "users"))
    assert {(r.user_id, r.signup_date, r.country, r.processed_time_day) for r in users.collect()} == {
        ("U1", dt.date(2025, 1, 5), "Korea, Republic of", 1), ("U3", dt.date(2025, 1, 6), "IN", 1)}


def test_quoted_users_fields(spark, tmp_path):
    (tmp_path / "u.csv").write_text(
        f'{USERS_HEADER}\nU1,2025-01-05,"Korea, Republic of","30","ads, \\"spring sale\\""\n\n'
        '"U2","","",x," organic "\nU3,2025-01-05\nU4,2025-01-05,IN,5,ads,extra\n')
    assert {tuple(r) for r in read_csv(spark, str(tmp_path / "u.csv"), USERS_SCHEMA).collect()} == {
        ("U1", "2025-01-05", "Korea, Republic of", 30, 'ads, "spring sale"'),
        ("U2", None, None, None, " organic "), ("U3", "2025-01-05", None, None, None),
        ("U4", "2025-01-05", "IN", 5, "ads")}
