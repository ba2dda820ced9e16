"""Parsing of the date and time texts that the landed files carry.

The landed texts mix forms: ``2026-03-02T22:09:01Z``, a space for the ``T``,
a fraction of up to six digits, a ``+02:00`` offset, no zone at all (read as
UTC), and junk such as a bare date followed by ``T``. A text is accepted only
when it matches the ISO instant pattern below; it is then converted with
``try_cast``, which returns NULL instead of failing the job (ANSI mode would
abort on a plain cast of a bad month).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO instant: date, T or space, time, optional 1-6 digit fraction, optional zone Z or +hh:mm.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
# Zone suffix of an instant text: Z or a signed hh:mm offset.
ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"
# Calendar date: yyyy-MM-dd.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text, need_zone: bool = False) -> Column:
    """The instant an ISO text denotes, as a timestamp; NULL when it doesn't parse.

    Text without a zone is read as UTC whatever the session zone is, by
    appending ``Z`` before the cast; with ``need_zone`` it doesn't parse.
    """
    t = _col(text)
    if need_zone:
        return F.when(t.rlike(INSTANT_PATTERN) & t.rlike(ZONE_PATTERN), t.try_cast("timestamp"))
    zoned = F.when(t.rlike(ZONE_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(INSTANT_PATTERN), zoned.try_cast("timestamp"))


def parse_date(text) -> Column:
    """A ``yyyy-MM-dd`` text as a date; NULL for other forms or impossible dates."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp (the jobs run with a UTC session)."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_hour(ts) -> Column:
    """The UTC hour of day (0-23) of a timestamp."""
    return F.hour(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def iso_micro_utc(ts) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` text in UTC."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()),
                         "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
