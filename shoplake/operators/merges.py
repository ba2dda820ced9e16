"""What keyed serving tables need to keep of the rows that land.

Both reductions give the same whatever the grouping, order and repetition of
rows, as :mod:`shoplake.plans.merge_days` asks for: what they keep are rows as
they landed, and a row that was kept once never does harm later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANDING_ORDER = ["landed_on", "source_file", "line_no"]


def variants(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each distinct content of a key once, with the latest place where it landed."""
    latest = rows.groupBy(key, *columns).agg(F.max(F.struct(*LANDING_ORDER)).alias("_at"))
    return latest.select(key, *columns, *[F.col(f"_at.{c}").alias(c) for c in LANDING_ORDER])


def latest_variant(kept: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key: its latest variant, and ``versions``, how many it has had."""
    latest = kept.groupBy(key).agg(F.max(F.struct(*LANDING_ORDER, *columns)).alias("_r"), F.count(F.lit(1)).alias("versions"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in [*columns, *LANDING_ORDER]], "versions")


def _differs_from_last(columns: list[str], order: Window) -> Column:
    changed = F.lag(F.lit(1)).over(order).isNull()
    for c in columns:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(order))
    return changed


def daily_changes(rows: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """The rows of each landing day that differ from the key's row before them on that day.

    The first row of a day always stays: whether it changes anything depends
    on earlier days, of which more may still land.
    """
    order = Window.partitionBy(key, "landed_on").orderBy("source_file", "line_no")
    return (rows.select(key, *tracked, *LANDING_ORDER).withColumn("_changed", _differs_from_last(tracked, order))
            .where("_changed").drop("_changed"))


def history(kept: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """A type 2 history: one row per change of a key, valid until the next one."""
    order = Window.partitionBy(key).orderBy(*LANDING_ORDER)
    starts = kept.withColumn("_changed", _differs_from_last(tracked, order)).where("_changed")
    dated = starts.withColumn("valid_to", F.lead("landed_on").over(order))
    return dated.select(key, *tracked, F.col("landed_on").alias("valid_from"), "valid_to",
                        F.col("valid_to").isNull().alias("is_current"))
