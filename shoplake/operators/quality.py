"""Validation: split each dataset into valid rows and rejects, and count them.

Valid rows keep their repeats. Rejects are the *distinct* failing rows over the
schema columns, NULLs equal, as a set difference ``all - valid`` gives them:
``subtract`` is EXCEPT DISTINCT, which Catalyst rewrites into a negated filter
plus an aggregate, so the filter form is written directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import sqltext as _q
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoplake.datasets import CLICKS, TRANSACTIONS, USERS, Dataset

SUMMARY_SCHEMA = StructType([
    StructField("dataset", StringType()),
    StructField("valid_count", LongType()),
    StructField("invalid_count", LongType()),
])


def valid_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Rows passing the dataset's rule, schema columns only, repeats kept."""
    return dataset.project(df).where(dataset.keeps())


def failing_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Rows failing the rule (NULL counts as failing), repeats kept."""
    return dataset.project(df).where(~dataset.passes())


def rejected_rows(df: DataFrame, dataset: Dataset, distinct: bool = True) -> DataFrame:
    """The reject set: distinct failing rows (NULLs equal), or all of them."""
    bad = failing_rows(df, dataset)
    return bad.distinct() if distinct else bad


def valid_users(df: DataFrame) -> DataFrame:
    return valid_rows(df, USERS)


def valid_transactions(df: DataFrame) -> DataFrame:
    return valid_rows(df, TRANSACTIONS)


def valid_clicks(df: DataFrame) -> DataFrame:
    return valid_rows(df, CLICKS)


def rejected_users(df: DataFrame) -> DataFrame:
    return rejected_rows(df, USERS)


def rejected_transactions(df: DataFrame) -> DataFrame:
    return rejected_rows(df, TRANSACTIONS)


def rejected_clicks(df: DataFrame) -> DataFrame:
    return rejected_rows(df, CLICKS)


def dataset_counts(df: DataFrame, dataset: Dataset) -> DataFrame:
    """One row (dataset, valid_count, invalid_count) for one dataset.

    valid_count counts passing rows with repeats; invalid_count counts the
    distinct failing rows. Both come out of one scan: failing rows are grouped
    by their columns (the distinct step), while every valid row falls into a
    single NULL-keyed group that partial aggregation folds to one row per task,
    so only failing rows cross the shuffle.
    """
    ok = dataset.passes()
    keys = [F.when(~F.col("_ok"), F.col(c)).alias(c) for c in dataset.columns]
    groups = (dataset.project(df).withColumn("_ok", ok)
              .groupBy(*keys, "_ok").agg(F.count(F.lit(1)).alias("_n")))
    return groups.agg(
        F.coalesce(F.sum(F.when(F.col("_ok"), F.col("_n"))), F.lit(0)).cast("long").alias("valid_count"),
        F.count(F.when(~F.col("_ok"), F.lit(1))).cast("long").alias("invalid_count"),
    ).select(F.lit(dataset.name).alias("dataset"), "valid_count", "invalid_count")


def quality_summary(users: DataFrame, transactions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Valid and distinct rejected counts per dataset: users, transactions, clickstream."""
    return (dataset_counts(users, USERS)
            .unionByName(dataset_counts(transactions, TRANSACTIONS))
            .unionByName(dataset_counts(clicks, CLICKS)))


def reject_reasons(df: DataFrame, dataset: Dataset, landed_date) -> DataFrame:
    """Failing rows per (landed_date, reason); each rule part checked on its own.

    A row counts under every part it breaks; NULL counts as breaking. The
    reasons are unpivoted with ``stack`` so a single aggregate counts them all.
    """
    parts = [(name, ~F.coalesce(check(), F.lit(False))) for name, check in dataset.reasons]
    flags = df.select(landed_date.alias("landed_date"),
                      *[c.alias(f"_r{i}") for i, (_, c) in enumerate(parts)])
    stacked = flags.select(
        "landed_date",
        F.explode(F.array(*[
            F.when(F.col(f"_r{i}"), F.lit(name)) for i, (name, _) in enumerate(parts)
        ])).alias("reason"),
    ).where(F.col("reason").isNotNull())
    return (stacked.groupBy("landed_date", "reason").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(dataset.name).alias("dataset"), "landed_date", "reason", "rows"))


def reject_reason_breakdown(users: DataFrame, transactions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Why rows were rejected, per dataset, landing day and broken rule part.

    The landing day is ``landed_on`` for the files and the UTC date of
    ``arrival_ts`` for clicks.
    """
    from shoplake.functions.timeparse import utc_date
    return (reject_reasons(users, USERS, F.col("landed_on"))
            .unionByName(reject_reasons(transactions, TRANSACTIONS, F.col("landed_on")))
            .unionByName(reject_reasons(clicks, CLICKS, utc_date("arrival_ts"))))


# Check SQL (DuckDB dialect) stating what the functions above return.

VALID_USERS_SQL = f"SELECT {_q.USERS_COLUMNS} FROM shop_users WHERE {_q.USERS_RULE}"
VALID_TRANSACTIONS_SQL = f"SELECT {_q.TRANSACTIONS_COLUMNS} FROM shop_transactions WHERE {_q.TRANSACTIONS_RULE}"
VALID_CLICKS_SQL = f"SELECT {_q.CLICKS_COLUMNS} FROM clickstream WHERE {_q.CLICKS_RULE}"
REJECTED_USERS_SQL = (f"SELECT DISTINCT {_q.USERS_COLUMNS} FROM shop_users "
                      f"WHERE NOT coalesce({_q.USERS_RULE}, false)")
REJECTED_TRANSACTIONS_SQL = (f"SELECT DISTINCT {_q.TRANSACTIONS_COLUMNS} FROM shop_transactions "
                             f"WHERE NOT coalesce({_q.TRANSACTIONS_RULE}, false)")
REJECTED_CLICKS_SQL = (f"SELECT DISTINCT {_q.CLICKS_COLUMNS} FROM clickstream "
                       f"WHERE NOT coalesce({_q.CLICKS_RULE}, false)")
QUALITY_SUMMARY_SQL = f"""
SELECT 'users' AS dataset,
       (SELECT count(*) FROM shop_users WHERE {_q.USERS_RULE}) AS valid_count,
       (SELECT count(*) FROM ({REJECTED_USERS_SQL})) AS invalid_count
UNION ALL
SELECT 'transactions',
       (SELECT count(*) FROM shop_transactions WHERE {_q.TRANSACTIONS_RULE}),
       (SELECT count(*) FROM ({REJECTED_TRANSACTIONS_SQL}))
UNION ALL
SELECT 'clickstream',
       (SELECT count(*) FROM clickstream WHERE {_q.CLICKS_RULE}),
       (SELECT count(*) FROM ({REJECTED_CLICKS_SQL}))
"""
REJECT_REASON_BREAKDOWN_SQL = """
WITH flags AS (
  SELECT 'users' AS dataset, landed_on AS landed_date, 'user_id_null' AS reason, user_id IS NULL AS bad FROM shop_users
  UNION ALL SELECT 'users', landed_on, 'age_not_positive', NOT coalesce(age > 0, false) FROM shop_users
  UNION ALL SELECT 'users', landed_on, 'signup_date_length', NOT coalesce(length(signup_date) = 10, false) FROM shop_users
  UNION ALL SELECT 'transactions', landed_on, 'price_not_positive', NOT coalesce(price > 0, false) FROM shop_transactions
  UNION ALL SELECT 'transactions', landed_on, 'quantity_not_positive', NOT coalesce(quantity > 0, false) FROM shop_transactions
  UNION ALL SELECT 'transactions', landed_on, 'total_mismatch',
            NOT coalesce(abs(total - price * quantity) <= 0.05 * total, false) FROM shop_transactions
  UNION ALL SELECT 'clickstream', CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE), 'event_id_null', event_id IS NULL FROM clickstream
  UNION ALL SELECT 'clickstream', CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE), 'user_id_null', user_id IS NULL FROM clickstream
  UNION ALL SELECT 'clickstream', CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE), 'ts_short',
            NOT coalesce(length(ts) >= 20, false) FROM clickstream
)
SELECT dataset, landed_date, reason, count(*) AS rows FROM flags WHERE bad GROUP BY ALL
"""
