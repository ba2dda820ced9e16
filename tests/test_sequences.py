"""Sessions, page flow, PageRank and numbering, against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from shoplake.datasets import CLICKS_SCHEMA
from shoplake.operators import sequences

T0 = dt.datetime(2026, 3, 1)


def made_up_clicks(seed=3, users=6, n=600):
    """Clicks made up for the test: one hot user, ties at the same second,
    gaps around 30 minutes and hour boundaries."""
    rnd = random.Random(seed)
    rows, t = [], {}
    for i in range(n):
        u = "U0" if rnd.random() < 0.4 else f"U{rnd.randint(1, users)}"
        step = rnd.choice([0, 5, 60, 29 * 60, 30 * 60, 31 * 60, 3 * 3600])
        t[u] = t.get(u, T0) + dt.timedelta(seconds=step)
        page = rnd.choice(["/home", "/product", "/cart", "/Cart/", "/search?q=x", None])
        action = rnd.choice(["view", "purchase", "add_to_cart"])
        rows.append((f"E{i % 50}", u, page, action, t[u].strftime("%Y-%m-%dT%H:%M:%SZ")))
    return rows + rows[:20]


def brute_sessions(rows, gap=1800):
    distinct = sorted(set(rows), key=lambda r: (r[1], r[4]))
    out, by_user = {}, {}
    for r in distinct:
        by_user.setdefault(r[1], []).append(r)
    for u, rs in by_user.items():
        rs.sort(key=lambda r: r[4])
        start, prev = None, None
        for r in rs:
            ts = dt.datetime.strptime(r[4], "%Y-%m-%dT%H:%M:%SZ")
            if prev is None or (ts - prev).total_seconds() >= gap:
                start = ts
                out[(u, start)] = {"end": ts, "clicks": 0, "pages": set(), "purchased": False}
            s = out[(u, start)]
            s["end"], s["clicks"] = ts, s["clicks"] + 1
            if r[2] is not None:
                s["pages"].add(r[2])
            s["purchased"] |= r[3] == "purchase"
            prev = ts
    return {(k[0], k[1], v["end"], v["clicks"], len(v["pages"]), v["purchased"]) for k, v in out.items()}


def test_sessions_match_brute_force(spark):
    rows = made_up_clicks()
    df = spark.createDataFrame(rows, CLICKS_SCHEMA)
    got = {tuple(r) for r in sequences.sessionize_clicks(df).collect()}
    assert got == brute_sessions(rows)


def test_sessions_do_not_depend_on_bucket_size(spark):
    rows = made_up_clicks(seed=9)
    df = sequences.distinct_parsed_clicks(spark.createDataFrame(rows, CLICKS_SCHEMA)).drop("_bucket")
    a = sequences.sessionize(df, bucket_seconds=600).select("event_id", "user_id", "ts", "page", "session_start")
    b = sequences.sessionize(df, bucket_seconds=86400).select("event_id", "user_id", "ts", "page", "session_start")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_page_transitions_match_brute_force(spark):
    rows = made_up_clicks(seed=5)
    df = spark.createDataFrame(rows, CLICKS_SCHEMA)
    got = {(r.from_page, r.to_page): (r.transitions, r.users) for r in sequences.page_transitions(df).collect()}

    def norm(p):
        p = p.split("?")[0].strip().lower()
        return p[:-1] if len(p) > 1 and p.endswith("/") else p

    distinct = sorted({r for r in set(rows) if r[2] is not None},
                      key=lambda r: (r[1], r[4], r[0], norm(r[2])))
    want, users = {}, {}
    for a, b in zip(distinct, distinct[1:]):
        ta = dt.datetime.strptime(a[4], "%Y-%m-%dT%H:%M:%SZ")
        tb = dt.datetime.strptime(b[4], "%Y-%m-%dT%H:%M:%SZ")
        if a[1] == b[1] and (tb - ta).total_seconds() < 1800:
            k = (norm(a[2]), norm(b[2]))
            want[k] = want.get(k, 0) + 1
            users.setdefault(k, set()).add(a[1])
    assert got == {k: (v, len(users[k])) for k, v in want.items()}


def test_page_rank_matches_dense_solution(spark):
    edges = [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("c", "a", 2), ("a", "d", 1)]  # d has no out-edges
    df = spark.createDataFrame(edges, "from_page string, to_page string, transitions long")
    got = {r.page: r.score for r in sequences.page_rank(df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    n, idx = len(nodes), {p: i for i, p in enumerate(nodes)}
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] else 1.0 / n
    g = 0.85 * m + 0.15 / n
    vals, vecs = np.linalg.eig(g)
    v = np.real(vecs[:, np.argmax(np.real(vals))])
    v = v / v.sum()
    for p in nodes:
        assert abs(got[p] - v[idx[p]]) <= 1e-6 * v[idx[p]]
    assert abs(sum(got.values()) - 1.0) < 1e-9
