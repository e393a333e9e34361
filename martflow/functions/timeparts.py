"""Date and hour parts computed from epoch values, independent of the session time zone.

All event times in the warehouse are UTC.  Deriving ``dt``/``hr`` arithmetically
from epoch milliseconds or seconds keeps results identical whatever
``spark.sql.session.timeZone`` a cluster runs with, and keeps the expressions
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
SEC_PER_DAY = 86_400
SEC_PER_HOUR = 3_600


def date_of_millis(ms: Column) -> Column:
    """UTC date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def hour_of_millis(ms: Column) -> Column:
    """Two-digit UTC hour (``'00'``..``'23'``) of an epoch-millisecond instant."""
    return F.lpad(F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("string"), 2, "0")


def date_of_timestamp(ts: Column) -> Column:
    """UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SEC_PER_DAY)).cast("int"))


def day_from(ts: Column, start: str) -> Column:
    """Whole UTC days from the start of the date ``start`` to a timestamp, negative before it."""
    return F.datediff(date_of_timestamp(ts), F.lit(start).cast("date"))


def hour_of_timestamp(ts: Column) -> Column:
    """Two-digit UTC hour of a timestamp."""
    secs = F.unix_seconds(ts)
    return F.lpad(F.floor(F.pmod(secs, F.lit(SEC_PER_DAY)) / F.lit(SEC_PER_HOUR)).cast("string"), 2, "0")


def utc_timestamp(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse a UTC date-time text into a TIMESTAMP; NULL when it does not match ``pattern``.

    An explicit ``+0000`` offset is appended before parsing, so the session time
    zone never shifts the instant.
    """
    well_formed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
    return F.when(well_formed, parsed)


def utc_date(text: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Parse a ``yyyy-MM-dd`` calendar date; NULL for other text and impossible dates
    such as ``0000-00-00``."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, pattern))


def millis_of_timestamp(ts: Column) -> Column:
    return F.unix_millis(ts)
