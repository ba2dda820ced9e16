"""Serving tables kept by key: current user profiles, their change history,
merged transactions and the duplicate-delivery report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.datasets import TRANSACTIONS, USERS
from shoplake.functions import sqltext as _q
from shoplake.operators.merges import daily_changes, history, latest_variant, variants
from shoplake.plans.merge_days import merge_by_landing_day

USER_VALUES = ["signup_date", "country", "age", "signup_channel"]


def _merged_latest(rows: DataFrame, target: str, key: str, values: list[str]) -> DataFrame:
    kept = merge_by_landing_day(rows, target, lambda r: variants(r, key, values))
    return latest_variant(kept, key, values)


def user_latest_profile(users: DataFrame, target: str) -> DataFrame:
    """Upsert the valid user rows of each new landing day into the profile
    table at ``target``; one current row per user."""
    found = _merged_latest(users.where(USERS.keeps()), target, "user_id", USER_VALUES)
    return found.select("user_id", *USER_VALUES, F.col("landed_on").alias("updated_on"), "versions")


def transaction_upsert(transactions: DataFrame, target: str) -> DataFrame:
    """Merge valid transactions into the serving table at ``target`` keyed by
    transaction_id; later corrections replace earlier versions, failing
    corrections never do."""
    values = TRANSACTIONS.columns[1:]
    valid = transactions.where(TRANSACTIONS.keeps() & F.col("transaction_id").isNotNull())
    found = _merged_latest(valid, target, "transaction_id", values)
    return found.select("transaction_id", *values, F.col("landed_on").alias("last_landed_on"), "versions")


def users_change_history(users: DataFrame, target: str) -> DataFrame:
    """A type 2 history of valid user profiles, to which each landing day adds its changes."""
    kept = merge_by_landing_day(users.where(USERS.keeps()), target, lambda r: daily_changes(r, "user_id", USER_VALUES))
    return history(kept, "user_id", USER_VALUES)


def duplicate_transaction_report(transactions: DataFrame) -> DataFrame:
    """Transaction ids landed more than once, whether their copies agree."""
    rows = transactions.where(F.col("transaction_id").isNotNull())
    per_variant = rows.groupBy(*TRANSACTIONS.columns).agg(
        F.count(F.lit(1)).alias("_n"), F.min("landed_on").alias("_first"), F.max("landed_on").alias("_last"))
    return per_variant.groupBy("transaction_id").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("variants"),
        F.min("_first").alias("first_landed_on"),
        F.max("_last").alias("last_landed_on"),
    ).where(F.col("rows") > 1).withColumn("conflicting", F.col("variants") > 1)


_LATEST_USERS = f"""(SELECT * FROM shop_users WHERE {_q.USERS_RULE}
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY landed_on DESC, source_file DESC, line_no DESC) = 1)"""

USER_LATEST_PROFILE_SQL = f"""
WITH v AS (SELECT user_id, count(*) AS versions FROM
             (SELECT DISTINCT {_q.USERS_COLUMNS} FROM shop_users WHERE {_q.USERS_RULE}) GROUP BY 1)
SELECT l.user_id, l.signup_date, l.country, l.age, l.signup_channel, l.landed_on AS updated_on, v.versions
FROM {_LATEST_USERS} l JOIN v ON l.user_id = v.user_id
"""

TRANSACTION_UPSERT_SQL = f"""
WITH t AS (SELECT * FROM shop_transactions WHERE {_q.TRANSACTIONS_RULE} AND transaction_id IS NOT NULL),
v AS (SELECT transaction_id, count(*) AS versions FROM (SELECT DISTINCT {_q.TRANSACTIONS_COLUMNS} FROM t) GROUP BY 1),
l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY transaction_id
                                                  ORDER BY landed_on DESC, source_file DESC, line_no DESC) = 1)
SELECT l.transaction_id, l.user_id, l.item_id, l.item_category, l.price, l.quantity, l.total, l.currency,
       l.payment_type, l.created_at, l.landed_on AS last_landed_on, v.versions
FROM l JOIN v ON l.transaction_id = v.transaction_id
"""

USERS_CHANGE_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, lag(signup_date) OVER w AS p1, lag(country) OVER w AS p2, lag(age) OVER w AS p3,
         lag(signup_channel) OVER w AS p4, row_number() OVER w AS rn
  FROM shop_users WHERE {_q.USERS_RULE}
  WINDOW w AS (PARTITION BY user_id ORDER BY landed_on, source_file, line_no)
), s AS (
  SELECT * FROM r WHERE rn = 1 OR signup_date IS DISTINCT FROM p1 OR country IS DISTINCT FROM p2
                        OR age IS DISTINCT FROM p3 OR signup_channel IS DISTINCT FROM p4
)
SELECT user_id, signup_date, country, age, signup_channel, landed_on AS valid_from,
       lead(landed_on) OVER (PARTITION BY user_id ORDER BY landed_on, source_file, line_no) AS valid_to,
       lead(landed_on) OVER (PARTITION BY user_id ORDER BY landed_on, source_file, line_no) IS NULL AS is_current
FROM s
"""

DUPLICATE_TRANSACTION_REPORT_SQL = f"""
SELECT transaction_id, count(*) AS rows,
       count(DISTINCT ({_q.TRANSACTIONS_COLUMNS})) AS variants,
       min(landed_on) AS first_landed_on, max(landed_on) AS last_landed_on,
       count(DISTINCT ({_q.TRANSACTIONS_COLUMNS})) > 1 AS conflicting
FROM shop_transactions WHERE transaction_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""
