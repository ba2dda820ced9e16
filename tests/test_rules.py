"""Validation rules, quality split and counts on small rows built here."""

from __future__ import annotations

import math

from shoplake.datasets import CLICKS, TRANSACTIONS, USERS
from shoplake.operators import quality

NAN, INF = float("nan"), float("inf")


def users(spark, rows):
    return spark.createDataFrame(rows, USERS.schema)


def txs(spark, rows):
    return spark.createDataFrame(rows, TRANSACTIONS.schema)


def clicks(spark, rows):
    return spark.createDataFrame(rows, CLICKS.schema)


def tx(total, price=100.0, quantity=1, user="U1"):
    return ("T1", user, "I1", "books", price, quantity, total, "USD", "card", "2025-05-01T02:35:34Z")


def test_user_rule_edges(spark):
    rows = [
        ("U1", "2024-01-05", "US", 30, "ads"),      # valid
        (None, "2024-01-05", "US", 30, "ads"),      # no id
        ("U2", "2024-01-05", "US", 0, "ads"),       # age 0
        ("U3", "2024-01-05", "US", -1, "ads"),      # negative age
        ("U4", "2024-01-05", "US", None, "ads"),    # NULL age
        ("U5", "2024-1-5", "US", 30, "ads"),        # 8 characters
        ("U6", None, "US", 30, "ads"),              # NULL date
        ("U7", "2024-13-45", "US", 30, "ads"),      # 10 characters: valid by length
        ("", "03/05/2025", "US", 30, "ads"),        # empty id passes
        ("U8", " 2025-01-05", "US", 30, "ads"),     # 11 characters
    ]
    valid = {r.user_id for r in quality.valid_users(users(spark, rows)).collect()}
    assert valid == {"U1", "U7", ""}


def test_transaction_band_is_relative_to_total(spark):
    ok = [tx(95.24), tx(105.26), tx(NAN), tx(INF), tx(100.0, user=None)]
    bad = [tx(95.23), tx(105.27), tx(0.0), tx(-100.0), tx(None), tx(100.0, price=0.0),
           tx(100.0, quantity=0), tx(100.0, price=None), tx(-100.0, price=-100.0)]
    out = quality.valid_transactions(txs(spark, ok + bad)).collect()
    assert len(out) == len(ok)
    totals = sorted("nan" if (t.total is not None and math.isnan(t.total)) else str(t.total) for t in out)
    assert totals == sorted(["95.24", "105.26", "nan", "inf", "100.0"])


def test_click_rule_checks_length_only(spark):
    rows = [
        ("E1", "U1", "/home", "view", "2026-03-02T22:09:01Z"),     # valid
        ("E2", "U1", "/home", "view", "2026-03-02T22:09:01"),      # 19 characters
        ("E3", "U1", "/home", "view", "xxxxxxxxxxxxxxxxxxxx"),     # 20 characters of junk pass
        (None, "U1", "/home", "view", "2026-03-02T22:09:01Z"),
        ("E4", None, "/home", "view", "2026-03-02T22:09:01Z"),
        ("E5", "U1", "/home", "view", None),
        ("E6", "", "/home", "view", "2026-03-02T22:09:01Z"),       # empty id passes
    ]
    valid = {r.event_id for r in quality.valid_clicks(clicks(spark, rows)).collect()}
    assert valid == {"E1", "E3", "E6"}


def test_rejects_are_distinct_and_cover_failing_rows(spark):
    bad = ("E1", None, "/home", "view", "2026-03-02T22:09:01Z")
    good = ("E2", "U1", "/home", "view", "2026-03-02T22:09:01Z")
    df = clicks(spark, [bad, bad, good, good, (None, None, None, None, None)])
    assert quality.valid_clicks(df).count() == 2
    assert quality.rejected_clicks(df).count() == 2
    assert quality.rejected_rows(df, CLICKS, distinct=False).count() == 3
    # distinct rejects equal the set difference all - valid
    def key(r):
        return tuple((v is not None, v or "") for v in r)

    expected = df.subtract(quality.valid_clicks(df)).collect()
    assert sorted(quality.rejected_clicks(df).collect(), key=key) == sorted(expected, key=key)


def test_quality_summary_counts_and_empty_input(spark):
    u = users(spark, [("U1", "2024-01-05", "US", 30, "ads"), ("U1", "2024-01-05", "US", 30, "ads"),
                      (None, "x", None, None, None), (None, "x", None, None, None)])
    t = txs(spark, [])
    c = clicks(spark, [])
    got = {r.dataset: (r.valid_count, r.invalid_count) for r in quality.quality_summary(u, t, c).collect()}
    assert got == {"users": (2, 1), "transactions": (0, 0), "clickstream": (0, 0)}


def test_reject_reasons_count_each_broken_part(spark):
    from pyspark.sql import functions as F
    df = users(spark, [(None, "2024-1-5", "US", 0, "ads"), ("U1", "2024-01-05", "US", 30, "ads")])
    df = df.withColumn("landed_on", F.to_date(F.lit("2026-03-01")))
    got = {r.reason: r.rows for r in quality.reject_reasons(df, USERS, F.col("landed_on")).collect()}
    assert got == {"user_id_null": 1, "age_not_positive": 1, "signup_date_length": 1}
