"""Arithmetic on timezone-naive timestamps.

A day always has 24 hours here. ``timestamp_diff`` and ``date_trunc`` use the session time zone
and are off by an hour around DST transitions, so these helpers use intervals instead.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartpath.functions.columns import ColumnOrName, as_column
from cartpath.schemas import TIMESTAMP

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast(TIMESTAMP)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the number of ``unit`` intervals between two timestamps, truncated towards zero."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(unit))


def since_epoch(time: ColumnOrName, unit: timedelta = MICROSECOND) -> Column:
    """Return the number of whole ``unit`` intervals since the Unix epoch."""
    return elapsed(_epoch(), time, unit)


def from_epoch_micros(micros: Column | int) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + F.lit(MICROSECOND) * micros


def date_of(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(date_of(time), "month")


def as_utc_instant(time: ColumnOrName) -> Column:
    """Interpret a naive timestamp as UTC, since watermarks require timezone-aware timestamps."""
    return F.timestamp_micros(since_epoch(time))


def from_utc_instant(instant: ColumnOrName) -> Column:
    """Convert an instant to a naive UTC timestamp; the inverse of :func:`as_utc_instant`."""
    return from_epoch_micros(F.unix_micros(instant))
