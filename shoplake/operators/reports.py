"""The shop's reports over validated data.

Most reports take the landed (raw) DataFrames and apply the validation rules
themselves, so they can't be fed unvalidated rows by mistake. The three
dashboard reports also come in a form for validated rows with typed times
(``country_revenue``, ``busiest_hours``, ``newest_clicks``), as the processed
zone, the catalog and the serving tables hold them.

Money is summed in whole cents (see :mod:`shoplake.functions.money`).
Reports that join transactions to users first reduce transactions to one row
per user: the join multiplies a user's transactions by that user's profile
rows, so summing per user before the join is exact, folds hot buyers such as
resellers map-side, and shrinks the join input to the number of buyers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import sqltext as _q

from shoplake.datasets import CLICKS, TRANSACTIONS, USERS
from shoplake.functions.money import cents, finite
from shoplake.functions.text import label, normalize_page
from shoplake.functions.timeparse import parse_instant, parse_date, utc_date, utc_hour
from shoplake.operators.ordering import top_k_per_group, with_position
from shoplake.operators.quality import valid_clicks, valid_transactions, valid_users
from shoplake.operators.versions import latest_by

# Ordering of landed versions of the same key: later landing day, then file, then line.
LANDING_ORDER = ["landed_on", "source_file", "line_no"]


def _revenue(cents_col: str = "_cents"):
    return F.sum(cents_col) / F.lit(100.0)


def latest_valid_users(users: DataFrame) -> DataFrame:
    """Per user_id, the latest valid profile row by landed_on, source_file, line_no."""
    valid = users.where(USERS.keeps())
    return latest_by(valid, ["user_id"], LANDING_ORDER, USERS.columns[1:] + LANDING_ORDER)


def largest_first(value: str, name: str) -> list:
    """Order by ``value``, largest first, then by ``name``; NULLs come last."""
    return [F.desc_nulls_last(value), F.asc_nulls_last(name)]


def country_revenue(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """:func:`revenue_by_country` over validated rows."""
    per_user = transactions.groupBy("user_id").agg(F.sum(cents("total")).alias("_cents"))
    return (per_user.join(users.select("user_id", "country"), "user_id")
            .groupBy("country").agg(_revenue().alias("revenue")).orderBy(*largest_first("revenue", "country")))


def revenue_by_country(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Revenue of valid transactions by the country of their valid users.

    Every valid user row joins (a user listed twice doubles its revenue);
    NULL and unknown users drop out; the country is grouped as written.
    Ordered by revenue descending, then country.
    """
    return country_revenue(valid_transactions(transactions), valid_users(users))


def revenue_by_country_current(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Revenue by country counting each transaction once, in its latest valid
    version, and each user by their latest valid profile."""
    valid = transactions.where(TRANSACTIONS.keeps()).where(F.col("transaction_id").isNotNull())
    latest_tx = latest_by(valid, ["transaction_id"], LANDING_ORDER, ["user_id", "total"])
    per_user = latest_tx.groupBy("user_id").agg(
        F.sum(cents("total")).alias("_cents"), F.count(F.lit(1)).alias("_n"))
    joined = per_user.join(latest_valid_users(users).select("user_id", "country"), "user_id")
    return joined.groupBy("country").agg(
        _revenue().alias("revenue"), F.sum("_n").cast("long").alias("transactions"))


def revenue_by_signup_channel(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Revenue, buyers and transactions by the signup channel of the buyer's
    latest valid profile; channel trimmed and lower-cased."""
    per_user = valid_transactions(transactions).groupBy("user_id").agg(
        F.sum(cents("total")).alias("_cents"), F.count(F.lit(1)).alias("_n"))
    profiles = latest_valid_users(users).select("user_id", label("signup_channel").alias("channel"))
    joined = per_user.join(profiles, "user_id")
    return joined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("_n").cast("long").alias("transactions"),
        _revenue().alias("revenue"),
    )


def daily_revenue(transactions: DataFrame) -> DataFrame:
    """Revenue and count of valid transactions per UTC day of creation."""
    tx = valid_transactions(transactions)
    return (tx.groupBy(utc_date(parse_instant("created_at")).alias("created_date"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 (F.sum(cents("total")) / F.lit(100.0)).alias("revenue")))


def revenue_by_category(transactions: DataFrame) -> DataFrame:
    """Revenue, units and count of valid transactions per normalised category."""
    tx = valid_transactions(transactions)
    return tx.groupBy(label("item_category").alias("category")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("long").alias("units"),
        (F.sum(cents("total")) / F.lit(100.0)).alias("revenue"),
    )


def revenue_by_payment_type(transactions: DataFrame) -> DataFrame:
    """Revenue, count and revenue share of valid transactions per payment type."""
    tx = valid_transactions(transactions)
    groups = tx.groupBy(label("payment_type").alias("payment_type")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(cents("total")).alias("_cents"))
    # The share divides by a grand total over a handful of groups: a window over
    # the already-aggregated rows, not over the transactions.
    return groups.select(
        "payment_type", "transactions", _revenue_col().alias("revenue"),
        (F.col("_cents").cast("double") / F.sum("_cents").over(Window.partitionBy())).alias("share"),
    )


def customer_value(transactions: DataFrame) -> DataFrame:
    """Per buyer: orders, revenue, average order value, first and last purchase,
    counting each transaction id once in its latest valid version. A row without
    an id is an order of its own, known by its file and line."""
    line = F.when(F.col("transaction_id").isNull(), F.struct("source_file", "line_no"))
    valid = transactions.where(TRANSACTIONS.keeps()).where(F.col("user_id").isNotNull()).withColumn("_line", line)
    latest = latest_by(valid, ["transaction_id", "_line"], LANDING_ORDER, ["user_id", "total", "created_at"])
    return latest.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(cents("total")).alias("_cents"),
        F.count(F.when(finite("total"), F.lit(1))).alias("_finite"),
        F.min(parse_instant("created_at", need_zone=True)).alias("first_purchase"),
        F.max(parse_instant("created_at", need_zone=True)).alias("last_purchase"),
    ).select(
        "user_id", "orders", _revenue_col().alias("revenue"),
        (_revenue_col() / F.col("_finite")).alias("avg_order"),
        "first_purchase", "last_purchase",
    )


def _revenue_col():
    return F.col("_cents") / F.lit(100.0)


def top_items_by_revenue(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The k items with the highest revenue per category (ties by item_id).

    Items are first aggregated per (category, item); the ranking then runs in
    two steps (per hash slice of items, then per category) so no task sorts a
    whole category, and the item_id tie-break keeps exactly k rows per category.
    """
    tx = valid_transactions(transactions).where(F.col("item_id").isNotNull())
    items = tx.groupBy(label("item_category").alias("category"), "item_id").agg(
        F.coalesce(F.sum(cents("total")), F.lit(0)).alias("_cents"),
        F.sum("quantity").cast("long").alias("units"),
    )
    ranked = top_k_per_group(items, ["category"], [F.desc("_cents"), F.asc("item_id")], k, "item_id")
    return ranked.select("category", F.col("rank").cast("int"), "item_id", _revenue_col().alias("revenue"), "units")


def orphan_transactions(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Valid transactions whose user_id is NULL or matches no valid user row."""
    known = valid_users(users).select("user_id").distinct()
    tx = transactions.where(TRANSACTIONS.keeps())
    return (tx.join(known, "user_id", "left_anti")
            .select("transaction_id", "user_id", "total", "landed_on"))


def cohort_retention(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Per signup-month cohort and months since signup month, the cohort size
    and the users of the cohort who bought in that month."""
    profiles = latest_valid_users(users).select(
        "user_id", F.trunc(parse_date("signup_date"), "month").alias("cohort_month")
    ).where(F.col("cohort_month").isNotNull())
    sizes = profiles.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    buys = (valid_transactions(transactions)
            .select("user_id", F.trunc(utc_date(parse_instant("created_at", need_zone=True)), "month").alias("buy_month"))
            .where(F.col("buy_month").isNotNull() & F.col("user_id").isNotNull())
            .distinct())
    active = (buys.join(profiles, "user_id")
              .select("cohort_month", "user_id",
                      F.months_between("buy_month", "cohort_month").cast("int").alias("months_since"))
              .where(F.col("months_since") >= 0)
              .groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_users")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_users")


def busiest_hours(clicks: DataFrame) -> DataFrame:
    """:func:`peak_hours` over validated clicks with typed times."""
    return (clicks.groupBy(utc_hour("ts").alias("activity_hour")).agg(F.count(F.lit(1)).alias("event_count"))
            .orderBy(*largest_first("event_count", "activity_hour")))


def peak_hours(clicks: DataFrame) -> DataFrame:
    """Valid clicks per UTC hour of day, busiest first; unparseable time under NULL."""
    return busiest_hours(CLICKS.conform(valid_clicks(clicks)))


def newest_clicks(clicks: DataFrame) -> DataFrame:
    """:func:`latest_clicks` over validated clicks with typed times."""
    order = [F.desc_nulls_last("ts")] + [F.asc_nulls_last(c) for c in ("event_id", "user_id", "page", "action")]
    return with_position(CLICKS.project(clicks), order).select("position", *CLICKS.columns)


def latest_clicks(clicks: DataFrame) -> DataFrame:
    """All valid clicks newest first, numbered by position (1 = newest)."""
    return newest_clicks(CLICKS.conform(valid_clicks(clicks)))


def dashboard_lines(users: DataFrame, transactions: DataFrame, clicks: DataFrame) -> DataFrame:
    """The three dashboard reports over validated, typed rows, one row per line:
    report, position (from 1, in the report's order), label, value."""
    hours = with_position(busiest_hours(clicks), largest_first("event_count", "activity_hour"))
    revenue = with_position(country_revenue(transactions, users), largest_first("revenue", "country"))
    lines = [("latest_clicks", newest_clicks(clicks), "event_id", F.lit(None)),
             ("peak_hours", hours, "activity_hour", F.col("event_count")),
             ("revenue_by_country", revenue, "country", F.col("revenue"))]
    first, second, third = (
        df.select(F.lit(report).alias("report"), "position", F.col(name).cast("string").alias("label"), value.cast("double").alias("value"))
        for report, df, name, value in lines)
    return first.unionAll(second).unionAll(third)


def revenue_by_last_page(clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Credit each valid sale to the page its buyer clicked last before it.

    Of clicks at one instant the greatest page counts. Sales without a buyer,
    a time or an earlier click go to the NULL page. A user's clicks and sales
    are ordered within each minute, and the last click is carried from minute
    to minute over one row each, so no task sorts all of a busy user's clicks.
    """
    seen = valid_clicks(clicks).select("user_id", parse_instant("ts").alias("at"), normalize_page("page").alias("page"),
                                       F.lit(True).alias("clicked"), F.lit(None).cast("long").alias("n"), F.lit(None).cast("long").alias("cents"))
    sales = valid_transactions(transactions).select("user_id", parse_instant("created_at").alias("at"), F.lit(None).cast("string").alias("page"),
                                                    F.lit(False).alias("clicked"), F.lit(1).cast("long").alias("n"), cents("total").alias("cents"))
    placed = F.col("user_id").isNotNull() & F.col("at").isNotNull()
    sums = [F.sum("n").alias("n"), F.sum("cents").alias("cents")]
    moments = (seen.unionAll(sales).where(placed).groupBy("user_id", F.date_trunc("minute", "at").alias("minute"), "at")
               .agg(F.max("page").alias("page"), F.max("clicked").alias("clicked"), *sums))
    within = Window.partitionBy("user_id", "minute").orderBy("at")
    click = F.when(F.col("clicked"), F.struct("page"))
    moments = moments.withColumn("click", F.last(click, ignorenulls=True).over(within))
    sold = moments.where("n IS NOT NULL").groupBy("user_id", "minute", "click").agg(*sums)
    # Sales before their minute's first click look back to earlier minutes.
    ends = (moments.where("clicked").groupBy("user_id", "minute").agg(F.max_by("click", "at").alias("click"))
            .select("user_id", "minute", "click", F.lit(None).cast("long").alias("n"), F.lit(None).cast("long").alias("cents")))
    before = Window.partitionBy("user_id").orderBy("minute", F.col("n").isNull())
    carried = (ends.unionAll(sold.where("click IS NULL"))
               .withColumn("click", F.last("click", ignorenulls=True).over(before)).where("n IS NOT NULL"))
    columns = ["user_id", F.col("click.page").alias("page"), "n", "cents"]
    credited = (sold.where("click IS NOT NULL").select(*columns).unionAll(carried.select(*columns))
                .unionAll(sales.where(~placed).select("user_id", "page", "n", "cents")))
    return credited.groupBy("page").agg(F.sum("n").alias("transactions"), F.count_distinct("user_id").alias("buyers"),
                                        _revenue("cents").alias("revenue"))


# Check SQL (DuckDB dialect) stating what the reports above return.

_VALID_TX = f"(SELECT * FROM shop_transactions WHERE {_q.TRANSACTIONS_RULE})"
_VALID_USERS = f"(SELECT * FROM shop_users WHERE {_q.USERS_RULE})"
_LATEST_USERS = f"""(SELECT * FROM {_VALID_USERS}
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY landed_on DESC, source_file DESC, line_no DESC) = 1)"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT u.country, {_q.revenue('t.total')} AS revenue
FROM {_VALID_TX} t JOIN {_VALID_USERS} u ON t.user_id = u.user_id
GROUP BY u.country
"""

REVENUE_BY_COUNTRY_CURRENT_SQL = f"""
WITH t AS (SELECT * FROM {_VALID_TX} WHERE transaction_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY transaction_id
                                      ORDER BY landed_on DESC, source_file DESC, line_no DESC) = 1)
SELECT u.country, {_q.revenue('t.total')} AS revenue, count(*) AS transactions
FROM t JOIN {_LATEST_USERS} u ON t.user_id = u.user_id
GROUP BY u.country
"""

REVENUE_BY_SIGNUP_CHANNEL_SQL = f"""
SELECT {_q.label('u.signup_channel')} AS channel, count(DISTINCT t.user_id) AS buyers,
       count(*) AS transactions, {_q.revenue('t.total')} AS revenue
FROM {_VALID_TX} t JOIN {_LATEST_USERS} u ON t.user_id = u.user_id
GROUP BY 1
"""

DAILY_REVENUE_SQL = f"""
SELECT CAST({_q.instant('created_at')} AS DATE) AS created_date, count(*) AS transactions,
       {_q.revenue('total')} AS revenue
FROM {_VALID_TX} GROUP BY 1
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT {_q.label('item_category')} AS category, count(*) AS transactions,
       CAST(sum(quantity) AS BIGINT) AS units, {_q.revenue('total')} AS revenue
FROM {_VALID_TX} GROUP BY 1
"""

REVENUE_BY_PAYMENT_TYPE_SQL = f"""
WITH g AS (
  SELECT {_q.label('payment_type')} AS payment_type, count(*) AS transactions,
         sum({_q.cents('total')}) AS rev
  FROM {_VALID_TX} GROUP BY 1
)
SELECT payment_type, transactions, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) AS share
FROM g
"""

CUSTOMER_VALUE_SQL = f"""
WITH t AS (SELECT * FROM {_VALID_TX} WHERE user_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY transaction_id, CASE WHEN transaction_id IS NULL THEN source_file END,
                                                   CASE WHEN transaction_id IS NULL THEN line_no END
                                      ORDER BY landed_on DESC, source_file DESC, line_no DESC) = 1)
SELECT user_id, count(*) AS orders, {_q.revenue('total')} AS revenue,
       {_q.revenue('total')} / count({_q.cents('total')}) AS avg_order,
       min({_q.zoned_instant('created_at')}) AS first_purchase, max({_q.zoned_instant('created_at')}) AS last_purchase
FROM t GROUP BY user_id
"""

TOP_ITEMS_BY_REVENUE_SQL = f"""
WITH items AS (
  SELECT {_q.label('item_category')} AS category, item_id,
         coalesce(sum({_q.cents('total')}), 0) AS rev, CAST(sum(quantity) AS BIGINT) AS units
  FROM {_VALID_TX} WHERE item_id IS NOT NULL GROUP BY 1, 2
)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY rev DESC, item_id) AS INTEGER) AS rank,
       item_id, CAST(rev AS DOUBLE) AS revenue, units
FROM items QUALIFY rank <= 10
"""

ORPHAN_TRANSACTIONS_SQL = f"""
SELECT transaction_id, user_id, total, landed_on FROM {_VALID_TX} t
WHERE t.user_id IS NULL OR t.user_id NOT IN (SELECT user_id FROM {_VALID_USERS})
"""

COHORT_RETENTION_SQL = f"""
WITH u AS (
  SELECT user_id, date_trunc('month', {_q.iso_date('signup_date')}) AS cohort_month FROM {_LATEST_USERS}
), u2 AS (SELECT * FROM u WHERE cohort_month IS NOT NULL),
b AS (
  SELECT DISTINCT user_id, date_trunc('month', CAST({_q.zoned_instant('created_at')} AS DATE)) AS buy_month
  FROM {_VALID_TX}
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM u2 GROUP BY 1)
SELECT CAST(u2.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', u2.cohort_month, b.buy_month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_users
FROM b JOIN u2 ON b.user_id = u2.user_id JOIN sizes s ON s.cohort_month = u2.cohort_month
WHERE b.buy_month IS NOT NULL AND b.buy_month >= u2.cohort_month
GROUP BY 1, 2, 3
"""

PEAK_HOURS_SQL = f"""
SELECT CAST(hour({_q.zoned_instant('ts')}) AS INTEGER) AS activity_hour, count(*) AS event_count
FROM clickstream WHERE {_q.CLICKS_RULE} GROUP BY 1
"""

LATEST_CLICKS_SQL = f"""
SELECT row_number() OVER (ORDER BY t DESC NULLS LAST, event_id NULLS LAST, user_id NULLS LAST,
                          page NULLS LAST, action NULLS LAST) AS position,
       event_id, user_id, page, action, t AS ts
FROM (SELECT *, {_q.zoned_instant('ts')} AS t FROM clickstream WHERE {_q.CLICKS_RULE})
"""

REVENUE_BY_LAST_PAGE_SQL = f"""
WITH c AS (SELECT user_id, {_q.instant('ts')} AS at, max({_q.page('page')}) AS page
           FROM clickstream WHERE {_q.CLICKS_RULE} AND {_q.instant('ts')} IS NOT NULL GROUP BY 1, 2),
s AS (SELECT user_id, {_q.instant('created_at')} AS at, total FROM {_VALID_TX})
SELECT c.page, count(*) AS transactions, count(DISTINCT s.user_id) AS buyers, {_q.revenue('s.total')} AS revenue
FROM s ASOF LEFT JOIN c ON s.user_id = c.user_id AND s.at >= c.at
GROUP BY 1
"""

DASHBOARD_LINES_SQL = f"""
WITH c AS (SELECT event_id, user_id, page, action, {_q.zoned_instant('ts')} AS ts FROM clickstream WHERE {_q.CLICKS_RULE}),
h AS (SELECT hour(ts) AS activity_hour, count(*) AS event_count FROM c GROUP BY 1),
r AS ({REVENUE_BY_COUNTRY_SQL})
SELECT 'latest_clicks' AS report,
       row_number() OVER (ORDER BY ts DESC NULLS LAST, event_id, user_id, page NULLS LAST, action NULLS LAST) AS position,
       event_id AS label, CAST(NULL AS DOUBLE) AS value FROM c
UNION ALL
SELECT 'peak_hours', row_number() OVER (ORDER BY event_count DESC, activity_hour NULLS LAST),
       CAST(activity_hour AS VARCHAR), CAST(event_count AS DOUBLE) FROM h
UNION ALL
SELECT 'revenue_by_country', row_number() OVER (ORDER BY revenue DESC NULLS LAST, country NULLS LAST), country, revenue FROM r
"""
