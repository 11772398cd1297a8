"""Exact money arithmetic. Decimals make sums independent of partitioning and row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartpath.functions.columns import ColumnOrName, as_column, zero_if_null
from cartpath.schemas import TOTAL

# Default BRL to INR exchange rate, used when no date-specific rate is supplied.
INR_PER_BRL = Decimal("19")

RUPEES_PER_CRORE = 10_000_000

Rate = Decimal | float | int


def total(amount: ColumnOrName) -> Column:
    """Sum an amount column, ignoring nulls and returning zero if there are no values."""
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def exchanged(amount: ColumnOrName, rate: Column | Rate = INR_PER_BRL) -> Column:
    """Apply an exchange rate with exact arithmetic, rounding half to even to two decimal places."""
    rate_col = rate if isinstance(rate, Column) else F.lit(Decimal(str(rate)))
    return F.bround(as_column(amount) * rate_col, 2).cast(TOTAL)


def format_crore(amount: ColumnOrName) -> Column:
    """Format a rupee amount in crore, such as ``₹1,234.50 Cr``."""
    # format_number alone would round half to even.
    crore = F.round(as_column(amount) / RUPEES_PER_CRORE, 2)
    return F.concat(F.lit("₹"), F.format_number(crore, 2), F.lit(" Cr"))
