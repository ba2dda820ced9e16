"""The three landed datasets, described once.

Each description holds the schema the readers bind to, the validation rule,
the casts applied before writing processed data, the folder name used in
every zone and the catalog table name. Readers, writers, DDL and the quality
split all derive from these descriptions.

The rules check exactly what the landing contract promises and nothing else:

* users: an id, a positive age and a signup date text of exactly 10 characters;
* transactions: positive price and quantity, and a total within 5% of the
  total from price times quantity, in doubles (NaN and +Infinity totals pass
  because Spark orders NaN above every number and equal to itself);
* clicks: both ids and a time text of at least 20 characters.

A rule that evaluates to NULL fails; :func:`passes` turns NULL into false so
that the valid and rejected sides together cover every row.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from shoplake.functions.timeparse import parse_date, parse_instant

USERS_SCHEMA = StructType([
    StructField("user_id", StringType()),
    StructField("signup_date", StringType()),
    StructField("country", StringType()),
    StructField("age", IntegerType()),
    StructField("signup_channel", StringType()),
])

TRANSACTIONS_SCHEMA = StructType([
    StructField("transaction_id", StringType()),
    StructField("user_id", StringType()),
    StructField("item_id", StringType()),
    StructField("item_category", StringType()),
    StructField("price", DoubleType()),
    StructField("quantity", IntegerType()),
    StructField("total", DoubleType()),
    StructField("currency", StringType()),
    StructField("payment_type", StringType()),
    StructField("created_at", StringType()),
])

CLICKS_SCHEMA = StructType([
    StructField("event_id", StringType()),
    StructField("user_id", StringType()),
    StructField("page", StringType()),
    StructField("action", StringType()),
    StructField("ts", StringType()),
])

# Partition columns of the processed zone: the run's UTC year, month and day.
PARTITION_COLUMNS = ["processed_time_year", "processed_time_month", "processed_time_day"]


def users_rule() -> Column:
    return (F.col("user_id").isNotNull() & (F.col("age") > 0)
            & (F.length("signup_date") == 10))


def transactions_rule() -> Column:
    price, quantity, total = F.col("price"), F.col("quantity"), F.col("total")
    return ((price > 0) & (quantity > 0)
            & (F.abs(total - price * quantity) <= F.lit(0.05) * total))


def clicks_rule() -> Column:
    return (F.col("event_id").isNotNull() & F.col("user_id").isNotNull()
            & (F.length("ts") >= 20))


@dataclass(frozen=True)
class Dataset:
    """One landed dataset: its name, schema, rule, reasons and typed casts."""

    name: str
    schema: StructType
    rule: callable
    casts: dict = field(default_factory=dict)
    reasons: tuple = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def passes(self) -> Column:
        """The rule with NULL counted as failing: a non-NULL flag, for splits."""
        return F.coalesce(self.rule(), F.lit(False))

    def keeps(self) -> Column:
        """The rule as a filter condition. A filter drops NULL like false, and
        the bare comparisons let Spark push them into the Parquet scan."""
        return self.rule()

    def project(self, df: DataFrame) -> DataFrame:
        """Only the schema columns, in schema order."""
        return df.select(*self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast date and time texts to the types the tables declare; NULL when unparseable."""
        if not self.casts:
            return df
        return df.withColumns({c: fn(F.col(c)) for c, fn in self.casts.items()})


USERS = Dataset(
    "users", USERS_SCHEMA, users_rule,
    casts={"signup_date": parse_date},
    reasons=(
        ("user_id_null", lambda: F.col("user_id").isNotNull()),
        ("age_not_positive", lambda: F.col("age") > 0),
        ("signup_date_length", lambda: F.length("signup_date") == 10),
    ),
)

TRANSACTIONS = Dataset(
    "transactions", TRANSACTIONS_SCHEMA, transactions_rule,
    casts={"created_at": parse_instant},
    reasons=(
        ("price_not_positive", lambda: F.col("price") > 0),
        ("quantity_not_positive", lambda: F.col("quantity") > 0),
        ("total_mismatch", lambda: F.abs(F.col("total") - F.col("price") * F.col("quantity"))
         <= F.lit(0.05) * F.col("total")),
    ),
)

CLICKS = Dataset(
    "clickstream", CLICKS_SCHEMA, clicks_rule,
    casts={"ts": partial(parse_instant, need_zone=True)},
    reasons=(
        ("event_id_null", lambda: F.col("event_id").isNotNull()),
        ("user_id_null", lambda: F.col("user_id").isNotNull()),
        ("ts_short", lambda: F.length("ts") >= 20),
    ),
)

ALL = (USERS, TRANSACTIONS, CLICKS)
BY_NAME = {d.name: d for d in ALL}
