"""Text normalisation for grouping labels and page paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label(x) -> Column:
    """A label with surrounding white space removed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(x)))


def normalize_page(x) -> Column:
    """A page path for grouping: the text before any ``?``, trimmed,
    lower-cased, with a trailing ``/`` removed unless it is the whole text."""
    p = F.lower(F.trim(F.split_part(_col(x), F.lit("?"), F.lit(1))))
    return F.when((F.length(p) > 1) & p.endswith("/"), F.regexp_replace(p, "/$", "")).otherwise(p)
