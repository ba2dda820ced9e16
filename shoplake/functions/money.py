"""Money: totals are doubles on landing and are summed exactly in cents.

Each total is rounded half up to cents by a decimal cast (the decimal value
of the double's shortest text, so 1.005 becomes 1.01) and kept as whole cents in
a decimal of 38 digits, so that no sum of real amounts is too large, and the
sum is returned as a double. NaN and infinite totals are left out, and so are
those of 10**34 or more.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(x) -> Column:
    """True when a double is neither NaN nor infinite (NULL stays NULL)."""
    c = _col(x)
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def cents(x) -> Column:
    """A finite amount rounded half up to whole cents, as a decimal; else NULL."""
    c = _col(x)
    return F.when(finite(c), F.try_multiply(c.try_cast("decimal(38,2)"), F.lit(100)).cast("decimal(38,0)"))


def sum_cents(x) -> Column:
    """The exact sum of amounts rounded to cents, as a double (NULL if none)."""
    return F.sum(cents(x)) / F.lit(100.0)
