"""Time parsing, money and text normalisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplake.functions import cents, label, normalize_page, parse_date, parse_instant, sum_cents, utc_hour


def one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_instant_forms(spark):
    got = one(spark, [
        "2026-03-02T22:09:01Z", "2026-03-02 22:09:01Z", "2026-03-02T22:09:01.123456Z",
        "2020-03-04T05:06:07+02:00", "2026-03-02T22:09:01", "2026-03-02T", "2026/03/05T22:09:01Z",
        "2026-13-02T22:09:01Z", "2026-03-02T22:09:01.1234567Z", "xxxxxxxxxxxxxxxxxxxx", None,
    ], parse_instant)
    assert got[:5] == [dt.datetime(2026, 3, 2, 22, 9, 1), dt.datetime(2026, 3, 2, 22, 9, 1),
                       dt.datetime(2026, 3, 2, 22, 9, 1, 123456), dt.datetime(2020, 3, 4, 3, 6, 7),
                       dt.datetime(2026, 3, 2, 22, 9, 1)]
    assert got[5:] == [None] * 6


def test_offset_gives_utc_hour(spark):
    assert one(spark, ["2020-03-04T05:06:07+02:00"], lambda c: utc_hour(parse_instant(c))) == [3]


def test_parse_date(spark):
    assert one(spark, ["2025-03-05", "2025-13-45", "2025-1-5", "03/05/2025", " 2025-03-05", None], parse_date) == [
        dt.date(2025, 3, 5), None, None, None, None, None]


def test_cents_round_half_up_and_skip_nonfinite(spark):
    got = one(spark, [1.005, 0.125, -0.125, 641.42, float("nan"), float("inf"), None], cents, "double")
    assert got == [101, 13, -13, 64142, None, None, None]
    df = spark.createDataFrame([(0.1,), (0.2,), (float("nan"),)], "x double")
    assert df.agg(sum_cents("x")).first()[0] == 0.3


def test_labels_and_pages(spark):
    assert one(spark, [" Books ", "BOOKS", None], label) == ["books", "books", None]
    assert one(spark, ["/Product/", "/search?q=a/b", " /home ", "/", "", None, "/prödukt"], normalize_page) == [
        "/product", "/search", "/home", "/", "", None, "/prödukt"]


def test_sums_of_huge_amounts(spark):
    amounts = [1e17, *[9e15] * 12]
    df = spark.createDataFrame([(x,) for x in amounts], "x double")
    assert df.agg(sum_cents("x")).first()[0] == sum(amounts)
    assert one(spark, [9e15, 1e17, 1e300], cents, "double") == [900000000000000000, 10 ** 19, None]
