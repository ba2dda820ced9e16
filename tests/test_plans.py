"""Whole jobs on small inputs built here: landing, merges, serving, catalog,
and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.datasets import CLICKS_SCHEMA, TRANSACTIONS_SCHEMA, USERS_SCHEMA
from shoplake.operators import sequences
from shoplake.plans.merge_days import merge_by_landing_day
from shoplake.plans.replay import replay_rejected_clicks
from shoplake.sinks.files import read_csv_day

RUN = dt.datetime(2025, 11, 19, 8, 30)


def inputs(spark):
    users = spark.createDataFrame([("U1", "2024-01-05", "FR", 30, "ads"), ("U1", "2024-01-05", "FR", 30, "ads"),
                                   ("U2", "2024-13-45", "US", 40, "organic"), (None, "x", None, 0, None)],
                                  USERS_SCHEMA)
    tx = spark.createDataFrame([("T1", "U1", "I1", "b", 10.0, 1, 10.0, "USD", "card", "2025-05-01T02:35:34Z"),
                                ("T2", "U2", "I1", "b", 10.0, 1, 10.0, "USD", "card", "bad"),
                                ("T3", "U2", "I1", "b", 10.0, 1, 50.0, "USD", "card", None)], TRANSACTIONS_SCHEMA)
    clicks = spark.createDataFrame([("E1", "U1", "/", "view", "2026-03-02T22:09:01Z"),
                                    ("E2", None, "/", "view", "2026-03-02T22:09:01Z")], CLICKS_SCHEMA)
    return users, tx, clicks


USERS_SCHEMA_WITH_PLACE = ("user_id string, signup_date string, country string, age int, "
                           "signup_channel string, landed_on date, source_file string, line_no int")


def landed_users(spark):
    rows = [("U1", "2024-01-05", "FR", 30, "ads", dt.date(2026, 3, 1), "f1", 2),
            ("U1", "2024-01-05", "FR", 31, "ads", dt.date(2026, 3, 2), "f2", 2),
            ("U1", "2024-01-05", "FR", 30, "ads", dt.date(2026, 3, 2), "f2", 3),
            ("U2", "2024-01-05", None, 30, "ads", dt.date(2026, 3, 1), "f1", 3),
            ("U2", "2024-01-05", None, 30, "ads", dt.date(2026, 3, 1), "f1", 3)]
    return spark.createDataFrame(rows, USERS_SCHEMA_WITH_PLACE)


def test_day_merges_match_one_shot_and_replays_change_nothing(spark):
    from shoplake.operators import profiles
    users = landed_users(spark)
    target = tempfile.mkdtemp() + "/profiles"
    first = {tuple(r) for r in profiles.user_latest_profile(users, target).collect()}
    assert first == {("U1", "2024-01-05", "FR", 30, "ads", dt.date(2026, 3, 2), 2),
                     ("U2", "2024-01-05", None, 30, "ads", dt.date(2026, 3, 1), 1)}
    again = {tuple(r) for r in profiles.user_latest_profile(users, target).collect()}
    assert again == first
    history = sorted(tuple(r) for r in profiles.users_change_history(users, tempfile.mkdtemp() + "/h").collect())
    assert history == [
        ("U1", "2024-01-05", "FR", 30, "ads", dt.date(2026, 3, 1), dt.date(2026, 3, 2), False),
        ("U1", "2024-01-05", "FR", 30, "ads", dt.date(2026, 3, 2), None, True),
        ("U1", "2024-01-05", "FR", 31, "ads", dt.date(2026, 3, 2), dt.date(2026, 3, 2), False),
        ("U2", "2024-01-05", None, 30, "ads", dt.date(2026, 3, 1), None, True),
    ]


def test_a_merge_writes_only_what_its_day_brings(spark, tmp_path):
    from shoplake.operators import profiles
    schema = USERS_SCHEMA_WITH_PLACE
    days = [dt.date(2026, 3, d) for d in range(1, 15)]
    rnd = random.Random(6)
    rows = [(f"U{i}", "2024-01-05", rnd.choice("AB"), rnd.choice([30, 31]), None, day, f"f{day}", n)
            for day in days for n, i in enumerate([*range(100, 400)] if day == days[0] else [rnd.randint(100, 500) for _ in range(20)])]
    users, target = spark.createDataFrame(rows, schema), str(tmp_path / "profiles")
    written = {}
    for day in days:
        profiles.user_latest_profile(users.where(F.col("landed_on") == F.lit(day)), target)
        for name in os.listdir(target):
            if name != "records" and name not in written:
                written[name] = spark.read.parquet(f"{target}/{name}").count()
    assert all(written[f"landed={n}"] <= 20 for n in range(2, 15))
    assert sum(written.values()) <= 3 * len(rows)
    whole = profiles.user_latest_profile(users, str(tmp_path / "at_once"))
    again = profiles.user_latest_profile(users, target)  # all of it is known
    assert sorted(map(str, again.collect())) == sorted(map(str, whole.collect())) and "landed=15" not in os.listdir(target)


def test_days_may_land_in_any_order_and_in_parts(spark, tmp_path):
    from shoplake.operators import profiles
    rnd = random.Random(8)
    rows = [(f"U{rnd.randint(0, 9)}", "2024-01-05", rnd.choice("AB"), 30, None, dt.date(2026, 3, rnd.randint(1, 9)), "f", n) for n in range(200)]
    users = spark.createDataFrame(rows, USERS_SCHEMA_WITH_PLACE)
    target = str(tmp_path / "history")
    half = users.where("line_no % 2 = 0")
    for part in (half.where("day(landed_on) > 5"), half.where("day(landed_on) <= 3"), users):
        found = profiles.users_change_history(part, target)
    assert sorted(map(str, found.collect())) == sorted(map(str, profiles.users_change_history(users, str(tmp_path / "at_once")).collect()))
    versions = 0
    for user in {r[0] for r in rows}:
        own = [r[2] for r in sorted((r for r in rows if r[0] == user), key=lambda r: (r[5], r[7]))]
        versions += sum(a != b for a, b in zip([None, *own], own))
    assert found.count() == versions and found.where("is_current").count() == len({r[0] for r in rows})


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm_and_prune_columns(spark, small_dir):
    for name in ("revenue_by_country", "peak_hours", "hourly_clicks_by_page", "sessionize_clicks",
                 "funnel_by_day", "quality_summary"):
        plan = plan_of(getattr(jobs, name)(spark, small_dir))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    plan = plan_of(jobs.revenue_by_country(spark, small_dir))
    assert "ReadSchema: struct<user_id:string,price:double,quantity:int,total:double>" in plan
    assert "PushedFilters: [IsNotNull(price), IsNotNull(quantity)" in plan


def test_per_user_windows_are_spread_over_hours(spark, small_dir):
    """Ordering a user's clicks shuffles the rows by (user, hour); the only
    shuffle by user alone carries the per-(user, hour) summary."""
    import re
    for name in ("sessionize_clicks", "page_transitions"):
        plan = plan_of(getattr(jobs, name)(spark, small_dir))
        assert re.search(r"hashpartitioning\(user_id#\d+, _bucket#\d+L?, \d+\)", plan), name
        assert len(re.findall(r"hashpartitioning\(user_id#\d+, \d+\)", plan)) <= 1, name


def test_latest_profile_is_an_aggregate_not_a_window(spark, small_dir):
    plan = plan_of(jobs.revenue_by_country_current(spark, small_dir))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_second_delivery_of_a_landing_day_is_merged(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", dt.date(2026, 3, 1)), (2, "b", dt.date(2026, 3, 1)), (3, "c", dt.date(2026, 3, 2))], "k int, v string, landed_on date")
    target = str(tmp_path / "merged")
    assert merge_by_landing_day(rows.where("k != 2"), target, DataFrame.distinct).count() == 2
    assert merge_by_landing_day(rows, target, DataFrame.distinct).count() == 3
    assert merge_by_landing_day(rows, target, DataFrame.distinct).count() == 3
    assert merge_by_landing_day(rows.where("k = 9"), str(tmp_path / "empty"), DataFrame.distinct).count() == 0


def test_cluster_session_needs_a_shared_folder():
    from types import SimpleNamespace

    from shoplake.session import checkpoint_root

    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scores_that_do_not_settle_raise(spark):
    edges = spark.createDataFrame([("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("c", "a", 2)], "from_page string, to_page string, transitions long")
    with pytest.raises(RuntimeError):
        sequences.page_rank(edges, max_iter=2)


def test_bucketed_tables_join_without_a_shuffle(spark, small_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        found = jobs.revenue_from_bucketed_tables(spark, small_dir, buckets=8)
        joined = plan_of(found).split("Join", 1)[1]
        assert "Exchange" not in joined and "Bucketed: true" in found._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        assert sorted(map(str, found.collect())) == sorted(map(str, jobs.revenue_by_country(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
