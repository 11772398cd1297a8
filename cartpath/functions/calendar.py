"""Window frames over time series already aggregated to one row per day or month.

The row count depends on the date range rather than the data volume, so a single partition is safe.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from cartpath.functions.columns import ColumnOrName


def month_index(date: ColumnOrName) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def previous_month_window(date: ColumnOrName) -> WindowSpec:
    """Return a window over the calendar month preceding the current row's month."""
    return Window.orderBy(month_index(date)).rangeBetween(-1, -1)


def previous_days_window(date: ColumnOrName, days: int) -> WindowSpec:
    """Return a window over the ``days`` calendar days preceding the current row's date."""
    return Window.orderBy(F.unix_date(date)).rangeBetween(-days, -1)
