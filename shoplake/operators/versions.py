"""Keyed versions: the latest row per key.

Picking the latest row per key is an aggregate, not a window: ``max`` over a
struct whose leading fields are the ordering keys returns the whole latest row.
Partial aggregation then folds a hot key (a reseller, a crawler) to one row per
map task before the shuffle, where a ``row_number`` window would sort every
row of that key inside a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` (and ``order`` columns) of the row
    that is greatest by ``order``. Rows tied on ``order`` must be copies."""
    fields = list(dict.fromkeys(order + [v for v in values if v not in keys]))
    picked = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in fields])
