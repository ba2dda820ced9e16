"""Runnable jobs over a folder of landed tables.

Each function takes a session and the folder holding the landed tables
(``shop_users.parquet``, ``shop_transactions.parquet``, ``clickstream.parquet``,
``stream_records.parquet``, ``landing_lines.parquet``) and returns the job's
result as a DataFrame. They are thin: they read the tables and hand them to
the operators, which hold the logic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from shoplake.datasets import CLICKS, TRANSACTIONS, USERS
from shoplake.functions import sqltext as _q
from shoplake.operators import active_users, dependencies
from shoplake.operators import clicks as click_ops
from shoplake.operators import models, profiles, quality, records, reports, sequences, sketches, stamps
from shoplake.plans import curated, serving
from shoplake.plans import raw_to_processed as landing
from shoplake.plans import replay
from shoplake.plans.damaged_lines import quarantine
from shoplake.session import shuffles_removed, use_utc, work_dir
from shoplake.sinks import catalog
from shoplake.sinks import files as file_sinks
from shoplake.sinks import jdbc as jdbc_sinks
from shoplake.sources import tables
from shoplake.sources.jdbc import by_last_digit, read_table

# The run clock used when a caller gives none: a fixed instant keeps reruns
# of the same job identical. Jobs that stamp rows take run_ts explicitly.
DEFAULT_RUN_TS = dt.datetime(2026, 3, 31, 8, 30, 0)


def _tables(spark: SparkSession, folder: str):
    use_utc(spark)
    return tables.users(spark, folder), tables.transactions(spark, folder), tables.clicks(spark, folder)


# --- validation -------------------------------------------------------------

def valid_users(spark: SparkSession, folder: str) -> DataFrame:
    """User rows with an id, a positive age and a 10-character signup date, repeats kept."""
    use_utc(spark)
    return quality.valid_users(tables.users(spark, folder))


def valid_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with positive price and quantity whose total is within 5% of price x quantity."""
    use_utc(spark)
    return quality.valid_transactions(tables.transactions(spark, folder))


def valid_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Click events with both ids and a time text of at least 20 characters."""
    use_utc(spark)
    return quality.valid_clicks(tables.clicks(spark, folder))


def rejected_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct user rows failing the user rule: the users reject folder's content."""
    use_utc(spark)
    return quality.rejected_users(tables.users(spark, folder))


def rejected_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transaction rows failing the transaction rule."""
    use_utc(spark)
    return quality.rejected_transactions(tables.transactions(spark, folder))


def rejected_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct click rows failing the click rule."""
    use_utc(spark)
    return quality.rejected_clicks(tables.clicks(spark, folder))


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and distinct rejected row counts per dataset."""
    return quality.quality_summary(*_tables(spark, folder))


def reject_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Failing rows per dataset, landing day and broken rule part."""
    return quality.reject_reason_breakdown(*_tables(spark, folder))


# --- revenue reports --------------------------------------------------------

def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of valid transactions by their valid users' country, highest first."""
    users, transactions, _ = _tables(spark, folder)
    return reports.revenue_by_country(transactions, users)


def revenue_by_country_current(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by country with each transaction in its latest version and each user's latest profile."""
    users, transactions, _ = _tables(spark, folder)
    return reports.revenue_by_country_current(transactions, users)


def revenue_by_signup_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, buyers and transactions by the buyer's current signup channel."""
    users, transactions, _ = _tables(spark, folder)
    return reports.revenue_by_signup_channel(transactions, users)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and transaction count per UTC day of creation."""
    use_utc(spark)
    return reports.daily_revenue(tables.transactions(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and transactions per normalised item category."""
    use_utc(spark)
    return reports.revenue_by_category(tables.transactions(spark, folder))


def revenue_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, transactions and revenue share per normalised payment type."""
    use_utc(spark)
    return reports.revenue_by_payment_type(tables.transactions(spark, folder))


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue, average order value and first/last purchase per buyer."""
    use_utc(spark)
    return reports.customer_value(tables.transactions(spark, folder))


def top_items_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue items of each category."""
    use_utc(spark)
    return reports.top_items_by_revenue(tables.transactions(spark, folder))


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions whose user has no valid profile (dropped by the revenue join)."""
    users, transactions, _ = _tables(spark, folder)
    return reports.orphan_transactions(transactions, users)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per signup-month cohort and months since signup, the cohort's active buyers."""
    users, transactions, _ = _tables(spark, folder)
    return reports.cohort_retention(transactions, users)


# --- click reports ----------------------------------------------------------

def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks per UTC hour of day, busiest first."""
    use_utc(spark)
    return reports.peak_hours(tables.clicks(spark, folder))


def latest_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """All valid clicks newest first, numbered by position."""
    use_utc(spark)
    return reports.latest_clicks(tables.clicks(spark, folder))


def hourly_clicks_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and distinct users per UTC hour, normalised page and action."""
    use_utc(spark)
    return click_ops.hourly_clicks_by_page(tables.clicks(spark, folder))


def distinct_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact daily active users and clicks."""
    use_utc(spark)
    return click_ops.distinct_users_per_day(tables.clicks(spark, folder))


def approx_distinct_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active users estimated with a HyperLogLog sketch, exact clicks."""
    use_utc(spark)
    return click_ops.approx_distinct_users_per_day(tables.clicks(spark, folder))


def top_pages_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The five pages with most distinct users per day."""
    use_utc(spark)
    return click_ops.top_pages_per_day(tables.clicks(spark, folder))


def funnel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel of viewers, carters and buyers."""
    use_utc(spark)
    return click_ops.funnel_by_day(tables.clicks(spark, folder))


def clicks_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, purchases and users per country of the current user profile."""
    users, _, clicks = _tables(spark, folder)
    return click_ops.clicks_by_country(clicks, users)


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: clicks by kind, first and last seen, valid transactions."""
    _, transactions, clicks = _tables(spark, folder)
    return click_ops.user_activity_summary(clicks, transactions)


def late_click_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per event day and lateness band, with the greatest lateness."""
    use_utc(spark)
    return click_ops.late_click_report(tables.clicks(spark, folder))


def heavy_click_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose daily clicks are far above the day's median (crawlers)."""
    use_utc(spark)
    return click_ops.heavy_click_users(tables.clicks(spark, folder))


def click_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct click content with its first arrival and copies."""
    use_utc(spark)
    return click_ops.click_dedup(tables.clicks(spark, folder))


def click_sample_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample of valid clicks."""
    use_utc(spark)
    return click_ops.click_sample_by_day(tables.clicks(spark, folder))


# --- sequences --------------------------------------------------------------

def sessionize_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """User sessions split by 30 minutes of inactivity."""
    use_utc(spark)
    return sequences.sessionize_clicks(tables.clicks(spark, folder))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """The page-flow matrix: moves between consecutive pages of a user."""
    use_utc(spark)
    return sequences.page_transitions(tables.clicks(spark, folder))


def page_rank_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages ranked by PageRank over the page-flow matrix."""
    use_utc(spark)
    return sequences.page_rank_of_pages(tables.clicks(spark, folder))


# --- sketches ---------------------------------------------------------------

def approx_distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct items sold per category and month."""
    use_utc(spark)
    return sketches.approx_distinct_items(tables.transactions(spark, folder))


def approx_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of totals per category."""
    use_utc(spark)
    return sketches.approx_total_quantiles(tables.transactions(spark, folder))


def approx_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users with at least 1% of a day's clicks, found with bounded memory."""
    use_utc(spark)
    return sketches.approx_heavy_users(tables.clicks(spark, folder))


# --- keyed serving tables ---------------------------------------------------

def user_latest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Current profile per user, merged one landing day at a time."""
    use_utc(spark)
    return profiles.user_latest_profile(tables.users(spark, folder), work_dir(spark, "user_latest_profile"))


def users_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of user profiles, merged one landing day at a time."""
    use_utc(spark)
    return profiles.users_change_history(tables.users(spark, folder), work_dir(spark, "users_change_history"))


def transaction_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Serving transactions keyed by id, later valid corrections replacing earlier ones."""
    use_utc(spark)
    return profiles.transaction_upsert(tables.transactions(spark, folder), work_dir(spark, "transaction_upsert"))


def duplicate_transaction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids landed more than once, and whether their copies conflict."""
    use_utc(spark)
    return profiles.duplicate_transaction_report(tables.transactions(spark, folder))


# --- stamps and records -----------------------------------------------------

def partition_stamp(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Users with the run's UTC year, month and day added."""
    use_utc(spark)
    return stamps.partition_stamp(tables.users(spark, folder), run_ts)


def load_stamp(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Transactions with the load year, month, date and time added."""
    use_utc(spark)
    return stamps.load_stamp(tables.transactions(spark, folder), run_ts)


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions with created_at cast to a timestamp (NULL when unparseable)."""
    use_utc(spark)
    return stamps.conform_types(quality.valid_transactions(tables.transactions(spark, folder)), TRANSACTIONS)


def normalize_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Producer stream records mapped onto the clickstream schema."""
    use_utc(spark)
    return records.normalize_clicks(tables.stream_records(spark, folder))


def encode_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks as keyed JSON records for a stream or file sink."""
    use_utc(spark)
    return records.encode_clicks(tables.clicks(spark, folder))


# --- models -----------------------------------------------------------------

def item_pairs_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Item pairs bought by at least three of the same users, with lift."""
    use_utc(spark)
    return models.item_pairs_bought_together(tables.transactions(spark, folder))


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Four k-means behaviour segments of users."""
    _, transactions, clicks = _tables(spark, folder)
    return models.user_segments(clicks, transactions)


def item_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Top items per user from ALS on implicit purchase feedback."""
    use_utc(spark)
    return models.item_recommendations(tables.transactions(spark, folder))


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's purchase probability from its early clicks."""
    use_utc(spark)
    return models.purchase_propensity(tables.clicks(spark, folder))


def transaction_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Robust anomaly scores of transactions within their category."""
    use_utc(spark)
    return models.transaction_anomaly_scores(tables.transactions(spark, folder))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue forecast for the next two weeks."""
    use_utc(spark)
    return models.revenue_forecast(tables.transactions(spark, folder))


# --- landing, processed zone, catalog and serving ---------------------------

def _run_day(run_ts: dt.datetime) -> dt.date:
    return dt.date(run_ts.year, run_ts.month, run_ts.day)


def raw_to_processed(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Run the landing job on the landed tables into a fresh processed zone."""
    users, transactions, clicks = _tables(spark, folder)
    out = work_dir(spark, "processed")
    return landing.raw_to_processed(users, transactions, clicks, out, run_ts, database=_database(out))


def _database(root: str) -> str:
    return "shop_" + root.rstrip("/").rsplit("/", 1)[-1][:12]


def reject_write(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write the distinct transaction rejects for the run day and read them back."""
    use_utc(spark)
    out = work_dir(spark, "rejects")
    path = file_sinks.write_rejects(quality.rejected_transactions(tables.transactions(spark, folder)),
                                    out, "transactions", run_ts)
    return file_sinks.read_csv_day(spark, path, TRANSACTIONS.schema)


def summary_write(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write the quality summary as one CSV file for the run day and read it back."""
    summary = quality.quality_summary(*_tables(spark, folder))
    out = work_dir(spark, "summary")
    path = file_sinks.write_summary(summary, out, run_ts)
    return file_sinks.read_csv_day(spark, path, quality.SUMMARY_SCHEMA)


# The two run days on which catalog_register lands the same input.
CATALOG_RUN_DAYS = (dt.datetime(2026, 3, 30, 6, 0), DEFAULT_RUN_TS)


def catalog_register(spark: SparkSession, folder: str, run_days: tuple = CATALOG_RUN_DAYS) -> DataFrame:
    """Land the same input on two run days, declare the catalog tables (again,
    which is a no-op) and scan the clickstream table with its partition columns."""
    users, transactions, clicks = _tables(spark, folder)
    out = work_dir(spark, "catalog")
    database = _database(out)
    for run_ts in run_days:
        landing.raw_to_processed(users, transactions, clicks, out, run_ts, database=database)
    landing.register_processed(spark, out, database)
    return spark.table(f"{database}.clickstream")


def jdbc_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a serving table with the valid transactions (twice: the second
    load replaces the first) and read it back in parallel."""
    use_utc(spark)
    out = work_dir(spark, "jdbc")
    _derby_log(spark, out)
    url = serving.derby_url(out)
    valid = quality.valid_transactions(tables.transactions(spark, folder))
    for _ in range(2):
        jdbc_sinks.write_table(valid, url, "transactions", serving.DERBY_PROPERTIES, encode_nonfinite=True)
    return read_table(spark, url, "transactions", serving.DERBY_PROPERTIES, schema=TRANSACTIONS.schema,
                      predicates=by_last_digit("transaction_id"))


def _derby_log(spark: SparkSession, folder: str) -> None:
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")


def processed_to_serving(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land the tables for the run day, then load that processed day into the
    serving tables (twice: a reload replaces, never appends)."""
    users, transactions, clicks = _tables(spark, folder)
    out = work_dir(spark, "serving")
    landing.raw_to_processed(users, transactions, clicks, f"{out}/processed", run_ts, database=_database(out))
    _derby_log(spark, out)
    url = serving.derby_url(out)
    loaded = None
    for _ in range(2):
        loaded = serving.processed_to_serving(spark, f"{out}/processed", _run_day(run_ts), run_ts, url,
                                              serving.DERBY_PROPERTIES, encode_nonfinite=True)
    return loaded


def serving_reports(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land the tables, load them into the serving tables and run the three
    dashboard reports there: one row per line of each report."""
    users, transactions, clicks = _tables(spark, folder)
    out = work_dir(spark, "dashboard")
    landing.raw_to_processed(users, transactions, clicks, f"{out}/processed", run_ts, database=_database(out))
    _derby_log(spark, out)
    url = serving.derby_url(out)
    serving.processed_to_serving(spark, f"{out}/processed", _run_day(run_ts), run_ts, url, serving.DERBY_PROPERTIES,
                                 encode_nonfinite=True)
    return reports.dashboard_lines(*(serving.serving_rows(spark, url, d, serving.DERBY_PROPERTIES)
                                     for d in (USERS, TRANSACTIONS, CLICKS)))


def replay_rejected_clicks(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land the clicks, then move the rejects whose time only lacks a zone to
    the processed clicks; returns the recovered ones."""
    use_utc(spark)
    out = work_dir(spark, "replay")
    landing.process_dataset(tables.clicks(spark, folder), CLICKS, out, run_ts)
    return replay.replay_rejected_clicks(spark, out, run_ts)


def revenue_by_last_page(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, buyers and revenue by the page that the buyer clicked last before buying."""
    _, transactions, clicks = _tables(spark, folder)
    return reports.revenue_by_last_page(clicks, transactions)


def curated_write(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Materialise the curated reports for the run day; return the curated
    revenue table of that day."""
    users, transactions, clicks = _tables(spark, folder)
    out = work_dir(spark, "curated")
    curated.curated_write(users, transactions, clicks, out, run_ts)
    from pyspark.sql.types import DoubleType, StructField, StructType
    schema = StructType([StructField("country", StringType()), StructField("revenue", DoubleType())])
    return curated.read_curated_day(spark, out, "revenue_by_country", run_ts, schema)


def event_type_partitioned_write(spark: SparkSession, folder: str,
                                 run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write valid clicks by run day and action; read back the purchases."""
    use_utc(spark)
    out = work_dir(spark, "by_event_type")
    curated.write_clicks_by_event_type(tables.clicks(spark, folder), out, run_ts)
    return curated.read_clicks_of_type(spark, out, "purchase")


def raw_text_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every landed file's lines into typed users, transactions and clicks."""
    use_utc(spark)
    from shoplake.sources.landed_text import parse_landed_lines
    return parse_landed_lines(tables.landing_lines(spark, folder))


def external_table(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land the tables for one run day and scan the clickstream catalog table
    with SQL, partition columns included."""
    users, transactions, clicks = _tables(spark, folder)
    out = work_dir(spark, "external")
    database = _database(out)
    landing.raw_to_processed(users, transactions, clicks, out, run_ts, database=database)
    return spark.sql(f"SELECT * FROM `{database}`.`clickstream`")


# --- check SQL (DuckDB dialect) for the jobs above that land or stamp data ---

_RUN = DEFAULT_RUN_TS
_RUN_PARTS = f"{_RUN.year} AS processed_time_year, {_RUN.month} AS processed_time_month, " \
             f"{_RUN.day} AS processed_time_day"
_VALID_CLICKS_TYPED = (f"SELECT event_id, user_id, page, action, {_q.zoned_instant('ts')} AS ts FROM clickstream "
                       f"WHERE {_q.CLICKS_RULE}")

PARTITION_STAMP_SQL = f"SELECT *, {_RUN_PARTS} FROM shop_users"

LOAD_STAMP_SQL = (f"SELECT *, {_RUN.year} AS processed_year, {_RUN.month} AS processed_month, "
                  f"'{_RUN:%Y-%m-%d}' AS processed_date, '{_RUN:%H:%M:%S}' AS processed_time FROM shop_transactions")

CONFORM_TYPES_SQL = (f"SELECT transaction_id, user_id, item_id, item_category, price, quantity, total, currency, "
                     f"payment_type, {_q.instant('created_at')} AS created_at FROM shop_transactions "
                     f"WHERE {_q.TRANSACTIONS_RULE}")

EVENT_TYPE_PARTITIONED_WRITE_SQL = (f"SELECT event_id, user_id, page, ts, {_RUN_PARTS}, action FROM clickstream "
                                    f"WHERE {_q.CLICKS_RULE} AND action = 'purchase'")

CURATED_WRITE_SQL = f"""
SELECT u.country, {_q.revenue('t.total')} AS revenue, {_RUN_PARTS}
FROM (SELECT * FROM shop_transactions WHERE {_q.TRANSACTIONS_RULE}) t
JOIN (SELECT * FROM shop_users WHERE {_q.USERS_RULE}) u ON t.user_id = u.user_id
GROUP BY u.country
"""

CATALOG_REGISTER_SQL = "\nUNION ALL\n".join(
    f"SELECT *, {d.year} AS processed_time_year, {d.month} AS processed_time_month, "
    f"{d.day} AS processed_time_day FROM ({_VALID_CLICKS_TYPED})" for d in CATALOG_RUN_DAYS)

EXTERNAL_TABLE_SQL = f"SELECT *, {_RUN_PARTS} FROM ({_VALID_CLICKS_TYPED})"

REPLAY_REJECTED_CLICKS_SQL = rf"""
SELECT event_id, user_id, page, action, {_q.instant('ts')} AS ts
FROM (SELECT DISTINCT {_q.CLICKS_COLUMNS} FROM clickstream)
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND {_q.instant('ts')} IS NOT NULL
  AND regexp_full_match(ts, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}')
"""

PROCESSED_TO_SERVING_SQL = f"""
SELECT 'users' AS table_name, count(*) AS rows_loaded FROM shop_users WHERE {_q.USERS_RULE}
UNION ALL SELECT 'transactions', count(*) FROM shop_transactions WHERE {_q.TRANSACTIONS_RULE}
UNION ALL SELECT 'clickstream', count(*) FROM clickstream WHERE {_q.CLICKS_RULE}
"""


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and monthly active users for every day, from stored daily summaries."""
    use_utc(spark)
    store = f"{work_dir(spark, 'active_users')}/daily"
    active_users.add_clicks(tables.clicks(spark, folder), store)
    return active_users.rolling_active_users(active_users.stored_summaries(spark, store))


def damaged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that don't fit their file's layout, with what is wrong, quarantined per landing day."""
    use_utc(spark)
    lines = tables.landing_lines(spark, folder).unionByName(tables.user_file_lines(spark, folder))
    return quarantine(lines, f"{work_dir(spark, 'quarantine')}/lines")


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the transactions determine others; the rows that break
    such a rule are written beside it, per dependency."""
    use_utc(spark)
    place = ["source_file", "line_no"]
    out = work_dir(spark, "dependencies")
    with shuffles_removed(spark):
        # Stored, as they are read several times; a file that landed twice counts once.
        tables.transactions(spark, folder).dropDuplicates(place).select(*place, *TRANSACTIONS.columns).write.parquet(f"{out}/rows")
        rows = spark.read.parquet(f"{out}/rows")
        found, holding = dependencies.column_dependencies(rows, TRANSACTIONS.columns)
        breaking = dependencies.breaking_rows(rows, TRANSACTIONS.columns, holding, place)
        breaking.write.partitionBy("determinant", "dependent").parquet(f"{out}/breaking")
    return found


# Buckets of the user tables: enough for files of about 100 MB where users and their sales take 25 GB.
USER_BUCKETS = 256


def revenue_from_bucketed_tables(spark: SparkSession, folder: str, buckets: int = USER_BUCKETS) -> DataFrame:
    """Revenue by country over valid users and transactions stored in buckets
    of user_id, so that neither is shuffled for the join."""
    users, transactions, _ = _tables(spark, folder)
    out = work_dir(spark, "bucketed")
    database = _database(out)
    catalog.create_database(spark, database, f"{out}/{database}.db")
    catalog.write_bucketed(quality.valid_users(users), database, "users", "user_id", buckets)
    catalog.write_bucketed(quality.valid_transactions(transactions), database, "transactions", "user_id", buckets)
    return reports.country_revenue(spark.table(f"{database}.transactions"), spark.table(f"{database}.users"))


def sessions_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, session length, clicks per session and purchase rate per signup channel."""
    users, _, clicks = _tables(spark, folder)
    return sequences.sessions_by_channel(clicks, users)
