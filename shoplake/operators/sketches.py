"""Approximate answers with bounded memory: distinct counts, quantiles and
heavy hitters.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summary
behind ``percentile_approx`` are Spark aggregates whose buffers merge
map-side, so no group's values are ever gathered in one place.

Heavy hitters use Misra-Gries summaries: every task keeps at most ``k``
counters per day while it streams its rows, so a task's memory is bounded
whatever the data. When a summary overflows, the same amount is cut from every
counter. The counters of all tasks add up, and so do the cuts, which never
exceed a ``1/(k+1)`` share of the day's clicks: counter plus cuts is at least a
user's exact count and at most that share above it. One pass over the clicks
gives the counters, the cuts and the day's total.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import sqltext as _q
from shoplake.functions.money import finite
from shoplake.functions.text import label
from shoplake.functions.timeparse import parse_instant, utc_date
from shoplake.operators.clicks import parsed_clicks
from shoplake.operators.quality import valid_transactions


def approx_distinct_items(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct items sold per normalised category and UTC month,
    with exact transaction counts."""
    tx = (valid_transactions(transactions).where(F.col("item_id").isNotNull())
          .withColumn("_t", parse_instant("created_at", need_zone=True)).where(F.col("_t").isNotNull()))
    return tx.groupBy(label("item_category").alias("category"),
                      F.trunc(utc_date("_t"), "month").alias("month")).agg(
        F.approx_count_distinct("item_id", rsd).alias("items"),
        F.count(F.lit(1)).alias("transactions"))


def approx_total_quantiles(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finite valid totals per
    normalised category; the rank error is at most n / ``accuracy``."""
    tx = valid_transactions(transactions).where(finite("total"))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return tx.groupBy(label("item_category").alias("category")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


HEAVY_SCHEMA = "event_date date, user_id string, counter long, day_clicks long, day_cut long"


def misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Stream (event_date, user_id) batches through one Misra-Gries summary
    of at most ``k`` counters per day; yield the surviving counters and, per
    day, a row without user that holds the clicks seen and the amount cut."""
    summaries: dict = {}
    clicks: Counter = Counter()
    cuts: Counter = Counter()
    for batch in batches:
        counts = batch.groupby(["event_date", "user_id"], sort=False).size()
        for (day, user), n in counts.items():
            counters = summaries.setdefault(day, {})
            counters[user] = counters.get(user, 0) + int(n)
            clicks[day] += int(n)
        for day, counters in summaries.items():
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                cuts[day] += cut
                summaries[day] = {u: c - cut for u, c in counters.items() if c > cut}
    rows = [(day, user, c, 0, 0) for day, counters in summaries.items() for user, c in counters.items()]
    rows += [(day, None, 0, n, cuts[day]) for day, n in clicks.items()]
    yield pd.DataFrame(rows, columns=["event_date", "user_id", "counter", "day_clicks", "day_cut"])


def approx_heavy_users(clicks: DataFrame, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Users with at least ``share`` of a day's valid clicks, in one pass with
    bounded memory. est_clicks is the exact count or up to ``1/(k+1)`` of the
    day's clicks more; users below ``share`` by no more than that may appear."""
    rows = parsed_clicks(clicks).select(utc_date("instant").alias("event_date"), "user_id")
    merged = (rows.mapInPandas(lambda it: misra_gries(it, k), HEAVY_SCHEMA).groupBy("event_date", "user_id")
              .agg(*[F.sum(c).alias(c) for c in ("counter", "day_clicks", "day_cut")]))
    # At most k rows per day and task reach this window.
    day = Window.partitionBy("event_date")
    totals = merged.select("event_date", "user_id", (F.col("counter") + F.sum("day_cut").over(day)).alias("est_clicks"),
                           F.sum("day_clicks").over(day).alias("_n"))
    return (totals.where(F.col("user_id").isNotNull() & (F.col("est_clicks") >= F.lit(share) * F.col("_n")))
            .select("event_date", "user_id", "est_clicks"))


# Check SQL (DuckDB dialect): the heavy users counted exactly, as the job reports them
# while no task meets more than k users a day.
APPROX_HEAVY_USERS_SQL = f"""
WITH r AS (
  SELECT CAST({_q.zoned_instant('ts')} AS DATE) AS event_date, user_id
  FROM clickstream WHERE {_q.CLICKS_RULE} AND {_q.zoned_instant('ts')} IS NOT NULL
), d AS (SELECT event_date, count(*) AS n FROM r GROUP BY 1),
u AS (SELECT event_date, user_id, count(*) AS est_clicks FROM r GROUP BY 1, 2)
SELECT u.event_date, u.user_id, u.est_clicks FROM u JOIN d USING (event_date)
WHERE u.est_clicks >= 0.01 * d.n
"""
