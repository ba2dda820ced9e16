from __future__ import annotations

import datetime as dt
import random
import tempfile

from shoplake.operators.active_users import add_clicks, rolling_active_users, stored_summaries

CLICKS = "event_id string, user_id string, page string, action string, ts string"


def test_windows_merge_days_and_late_clicks_change_only_their_own(spark):
    rnd, day = random.Random(2), dt.date(2026, 3, 1)
    days = [day + dt.timedelta(days=i) for i in range(40) if i not in (5, 6, 20)]
    rows = [(f"E{i}", f"U{rnd.randint(0, 3000)}" if i % 50 else "", "/", "view", f"{rnd.choice(days)}T10:00:00Z") for i in range(20000)]
    rows += [("E", "U-x", "/", "view", "2026-03-06T10:00:00.000000"), ("E", None, "/", "view", "2026-03-06T10:00:00Z")]
    store = tempfile.mkdtemp() + "/daily"
    for part in (rows[::2], rows[1::2], rows[1::2]):  # the last delivery is repeated
        add_clicks(spark.createDataFrame(part, CLICKS), store)
    users = {d: {u for _, u, _, _, ts in rows[:-2] if ts.startswith(d.isoformat())} for d in days}
    found = {r.event_date: (r.users_7d, r.users_28d) for r in rolling_active_users(stored_summaries(spark, store)).collect()}
    assert set(found) == set(days) and stored_summaries(spark, store).count() == len(days)
    for d, figures in found.items():
        for n, figure in zip((7, 28), figures):
            exact = len(set().union(*(users.get(d - dt.timedelta(days=k), set()) for k in range(n))))
            assert abs(figure - exact) <= 0.05 * exact
    before = {r.event_date: bytes(r.users) for r in stored_summaries(spark, store).collect()}
    add_clicks(spark.createDataFrame([("late", "U-late", "/", "view", "2026-03-02T23:00:00-02:00")], CLICKS), store)
    after = {r.event_date: bytes(r.users) for r in stored_summaries(spark, store).collect()}
    assert {d for d in days if before[d] != after[d]} == {dt.date(2026, 3, 3)}
    single = add_clicks(spark.createDataFrame([("e", "", "/", "view", "2026-03-02T23:00:00Z")], CLICKS), store + "1")
    assert single is None and rolling_active_users(stored_summaries(spark, store + "1")).first().users_7d == 1
