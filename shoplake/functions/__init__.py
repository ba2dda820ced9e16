"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from shoplake.functions.money import cents, finite, sum_cents
from shoplake.functions.text import label, normalize_page
from shoplake.functions.timeparse import (
    iso_micro_utc,
    parse_date,
    parse_instant,
    utc_date,
    utc_hour,
)

__all__ = [
    "cents", "finite", "sum_cents", "label", "normalize_page", "iso_micro_utc",
    "parse_date", "parse_instant", "utc_date", "utc_hour",
]
