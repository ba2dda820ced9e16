"""Sketches and models against exact or brute-force answers."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.datasets import CLICKS_SCHEMA, TRANSACTIONS_SCHEMA
from shoplake.operators import models, sketches


def skewed_clicks(n=4000, seed=2):
    """Made-up clicks: one crawler with a quarter of a day's rows, a few
    power users, a long tail."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        day = dt.date(2026, 3, 1 + i % 3)
        r = rnd.random()
        user = "U7" if r < 0.25 else (f"P{rnd.randint(0, 4)}" if r < 0.4 else f"T{rnd.randint(0, 2000)}")
        rows.append((f"E{i}", user, "/home", "view", f"{day.isoformat()}T{rnd.randint(0, 23):02d}:00:00Z"))
    return rows


def test_heavy_users_are_exact_and_complete(spark):
    rows = skewed_clicks()
    df = spark.createDataFrame(rows, CLICKS_SCHEMA).repartition(6)
    got = {(r.event_date, r.user_id): r.est_clicks for r in sketches.approx_heavy_users(df).collect()}
    per_day, per_user = {}, {}
    for r in rows:
        d = dt.date.fromisoformat(r[4][:10])
        per_day[d] = per_day.get(d, 0) + 1
        per_user[(d, r[1])] = per_user.get((d, r[1]), 0) + 1
    want = {k: v for k, v in per_user.items() if v >= 0.01 * per_day[k[0]]}
    assert got == want


def test_misra_gries_keeps_at_most_k_counters():
    import pandas as pd
    batch = pd.DataFrame({"event_date": ["d"] * 1000, "user_id": [f"u{i}" for i in range(1000)]})
    out = next(sketches.misra_gries(iter([batch, batch]), k=10))
    assert out["user_id"].notna().sum() <= 10
    total = out[out["user_id"].isna()]
    assert list(total["day_clicks"]) == [2000] and total["day_cut"].iloc[0] <= 2000 / 11


def test_heavy_users_within_bounds_when_summaries_overflow(spark):
    rows = skewed_clicks()
    # All clicks of a user in one task: the cuts of the others come on top.
    df = spark.createDataFrame(rows, CLICKS_SCHEMA).repartition(3, "user_id")
    heavy = sketches.approx_heavy_users(df, k=200).collect()
    got = {(r.event_date.isoformat(), r.user_id): r.est_clicks for r in heavy}
    per_day = Counter(r[4][:10] for r in rows)
    per_user = Counter((r[4][:10], r[1]) for r in rows)
    assert {k for k, n in per_user.items() if n >= 0.01 * per_day[k[0]]} <= set(got)
    assert all(per_user[k] <= est <= per_user[k] + per_day[k[0]] / 201 for k, est in got.items())
    assert any(est > per_user[k] for k, est in got.items())


def test_heavy_users_read_the_clicks_once(spark, small_dir):
    clicks = spark.read.parquet(f"{small_dir}/clickstream.parquet")
    plan = sketches.approx_heavy_users(clicks)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1


def test_quantiles_within_rank_bounds(spark):
    rnd = random.Random(4)
    totals = [round(rnd.lognormvariate(4, 1), 2) for _ in range(3000)]
    rows = [("T", "U", "I", " Books", t, 1, t, "USD", "card", "2025-05-01T02:35:34Z") for t in totals]
    rows.append(("T", "U", "I", "books", float("nan"), 1, float("nan"), "USD", "card", None))
    df = spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)
    r = sketches.approx_total_quantiles(df).collect()[0]
    assert r.category == "books" and r.n == 3000
    s = sorted(totals)
    for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        exact = math.ceil(p * 3000)
        ranks = [i + 1 for i, x in enumerate(s) if x == v]
        assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * 3000


def made_up_baskets(seed=8):
    """Made-up purchases: a reseller with a large basket and many small ones."""
    rnd = random.Random(seed)
    rows = []
    for u in range(60):
        items = rnd.sample(range(40), rnd.randint(1, 6))
        rows += [(f"T{u}-{i}", f"U{u}", f"I{i:02d}", "books", 1.0, 1, 1.0, "USD", "card", None) for i in items]
    rows += [(f"R{i}", "RESELLER", f"I{i:02d}", "books", 1.0, 1, 1.0, "USD", "card", None) for i in range(40)]
    return rows + rows[:10]


@pytest.mark.parametrize("large_basket", [None, 12, 3])
def test_item_pairs_match_brute_force_with_chunked_baskets(spark, monkeypatch, large_basket):
    monkeypatch.setattr(models, "TILE_ITEMS", 10)
    monkeypatch.setattr(models, "TILE_BUYERS", 4)
    rows = made_up_baskets()
    df = spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)
    got = {(r.item_a, r.item_b): (r.users, r.support_a, r.support_b, round(r.lift, 9))
           for r in models.item_pairs_bought_together(df, chunk_items=7, large_basket=large_basket).collect()}
    baskets = {}
    for r in rows:
        baskets.setdefault(r[1], set()).add(r[2])
    support = {}
    for items in baskets.values():
        for i in items:
            support[i] = support.get(i, 0) + 1
    pairs = {}
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            pairs[(a, b)] = pairs.get((a, b), 0) + 1
    n = len(baskets)
    want = {k: (v, support[k[0]], support[k[1]], round(v * n / (support[k[0]] * support[k[1]]), 9))
            for k, v in pairs.items() if v >= 3}
    assert got == want


def test_segments_are_a_kmeans_fixed_point(spark):
    rnd = random.Random(6)
    clicks = [(f"E{i}", f"U{i % 80}", "/", "view", "2026-03-01T00:00:00Z") for i in range(rnd.randint(300, 400))]
    tx = [(f"T{i}", f"U{i % 23}", "I", "b", 10.0 * (i % 7 + 1), 1, 10.0 * (i % 7 + 1), "USD", "card", None)
          for i in range(120)]
    out = models.user_segments(spark.createDataFrame(clicks, CLICKS_SCHEMA),
                               spark.createDataFrame(tx, TRANSACTIONS_SCHEMA)).collect()
    segs = {}
    for r in out:
        segs.setdefault(r.segment, []).append(r)
    assert len(segs) == 4
    centres = {s: (rs[0].c1, rs[0].c2, rs[0].c3) for s, rs in segs.items()}
    for s, rs in segs.items():
        for j, name in enumerate(("x1", "x2", "x3")):
            assert abs(sum(getattr(r, name) for r in rs) / len(rs) - centres[s][j]) < 1e-9
    for r in out:
        own = sum((getattr(r, f"x{j + 1}") - centres[r.segment][j]) ** 2 for j in range(3))
        assert all(own <= sum((getattr(r, f"x{j + 1}") - c[j]) ** 2 for j in range(3)) + 1e-12
                   for c in centres.values())


def test_propensity_learns_a_clear_signal(spark):
    """Made-up sessions: carting early is followed by a purchase, browsing is not."""
    rows, t0 = [], dt.datetime(2026, 3, 1)
    for s in range(300):
        u, start = f"U{s}", t0 + dt.timedelta(hours=s)
        carts = s % 2 == 0
        rows.append((f"E{s}a", u, "/cart" if carts else "/home", "add_to_cart" if carts else "view",
                     start.strftime("%Y-%m-%dT%H:%M:%SZ")))
        if carts:
            rows.append((f"E{s}b", u, "/checkout", "purchase",
                         (start + dt.timedelta(minutes=10)).strftime("%Y-%m-%dT%H:%M:%SZ")))
    out = models.purchase_propensity(spark.createDataFrame(rows, CLICKS_SCHEMA)).where("held_out").collect()
    assert out and all(0.0 <= r.probability <= 1.0 for r in out)
    correct = sum((r.probability > 0.5) == r.purchased for r in out)
    assert correct / len(out) > 0.9


def test_forecast_follows_a_linear_trend(spark):
    rows = []
    for d in range(60):
        day = dt.date(2026, 1, 1) + dt.timedelta(days=d)
        rows.append((f"T{d}", "U", "I", "b", 100.0 + d, 1, 100.0 + d, "USD", "card", f"{day}T12:00:00Z"))
    out = models.revenue_forecast(spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)).orderBy("forecast_date").collect()
    assert len(out) == 14
    assert abs(out[0].revenue - 160.0) < 1e-3 and abs(out[-1].revenue - 173.0) < 1e-3


def test_recommendations_exclude_bought_items(spark):
    rows = made_up_baskets(seed=12)
    df = spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)
    recs = models.item_recommendations(df, top=5).collect()
    bought = {(r[1], r[2]) for r in rows}
    assert recs and all((r.user_id, r.item_id) not in bought for r in recs)
    per_user = {}
    for r in recs:
        per_user.setdefault(r.user_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 5 for v in per_user.values())


def test_anomaly_scores_flag_far_off_totals(spark):
    rows = [(f"T{i}", "U", "I", "books", 20.0, 1, 20.0, "USD", "card", None) for i in range(200)]
    rows.append(("BAD", "U", "I", "books", 20.0, 1, 2000.0, "USD", "card", None))
    out = models.transaction_anomaly_scores(spark.createDataFrame(rows, TRANSACTIONS_SCHEMA))
    top = out.orderBy(F.desc("score")).first()
    assert top.transaction_id == "BAD" and top.flagged


def test_recommendation_lists_are_as_long_as_their_users_need(spark, monkeypatch):
    from pyspark.ml.recommendation import ALSModel
    asked, plain = [], ALSModel.recommendForUserSubset

    def noted(self, users, length):
        asked.append((max((r.n for r in users.collect()), default=0), length))
        return plain(self, users, length)

    monkeypatch.setattr(ALSModel, "recommendForUserSubset", noted)
    bought = {"RESELLER": 200, "A": 30, "B": 3, "C": 5}
    rows = [(f"{u}{i}", u, f"I{i}", "books", 1.0, 1, 1.0, "USD", "card", None) for u, n in bought.items() for i in range(n)]
    recs = models.item_recommendations(spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)).collect()
    assert sorted(asked) == [(5, 30), (30, 40), (200, 210)]
    assert Counter(r.user_id for r in recs) == {"A": 10, "B": 10, "C": 10}


def test_sessions_are_built_once_for_training_and_scores(spark):
    clicks = [(f"E{i}", f"U{i % 9}", "/", "purchase" if i % 4 == 0 else "view", f"2026-03-{1 + i % 20:02d}T{i % 24:02d}:00:00Z") for i in range(200)]
    scores = models.purchase_propensity(spark.createDataFrame(clicks, CLICKS_SCHEMA))
    assert "Window" not in scores._jdf.queryExecution().optimizedPlan().toString()
