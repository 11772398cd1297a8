"""Currency conversion of prepared orders from Brazilian reais (BRL) to rupees (INR)."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpath.functions.clock import date_of
from cartpath.functions.money import INR_PER_BRL, Rate, exchanged
from cartpath.plans.literals import constant
from cartpath.schemas import AMOUNT, TOTAL


def convert_currency(orders: DataFrame, rate: Rate = INR_PER_BRL) -> DataFrame:
    """Convert the amount at a fixed rate, keeping the original as ``transaction_amount_brl``.

    If that column already exists it is used as the source, so the conversion is idempotent.
    Orders with no amount column are returned unchanged. Amounts that overflow become null.
    """
    if rate <= 0:
        raise ValueError(f"the exchange rate must be positive, not {rate}")
    if "transaction_amount_brl" not in orders.columns:
        if "transaction_amount_inr" not in orders.columns:
            return orders
        orders = orders.withColumn(
            "transaction_amount_brl", F.col("transaction_amount_inr")
        )
    converted = exchanged("transaction_amount_brl", rate).try_cast(AMOUNT)
    return orders.withColumn("transaction_amount_inr", converted)


def convert_at_dated_rates(
    orders: DataFrame, rates: DataFrame, fixed_rate: Rate = INR_PER_BRL
) -> DataFrame:
    """Convert each order at the latest positive exchange rate as of its order date.

    Orders with no such rate fall back to ``fixed_rate``. ``difference_inr`` is the difference from
    the fixed-rate amount. Rates are unique per date, so the forward-filled lookup has at most one
    row per day and is broadcast to avoid shuffling the orders.
    """
    valid_rates = rates.where(F.col("inr_per_brl") > 0)
    next_date = F.lead("rate_date").over(Window.orderBy("rate_date"))
    daily_rates = valid_rates.withColumn(
        "until", F.coalesce(next_date - 1, "rate_date")
    ).select(
        "rate_date",
        "inr_per_brl",
        F.explode(F.sequence("rate_date", "until")).alias("day"),
    )

    order_date = date_of("order_timestamp")
    max_rate_date = constant(valid_rates, F.max("rate_date"))
    lookup_date = F.when(order_date > max_rate_date, max_rate_date).otherwise(
        order_date
    )
    fallback_rate = F.lit(Decimal(str(fixed_rate))).cast(
        rates.schema["inr_per_brl"].dataType
    )
    rate = F.coalesce("inr_per_brl", fallback_rate)
    amount = F.col("transaction_amount_inr")
    converted = exchanged(amount, rate)
    return (
        orders.withColumn("day", lookup_date)
        .join(F.broadcast(daily_rates), "day", "left")
        .select(
            "order_id",
            "user_id",
            "order_timestamp",
            amount.alias("transaction_amount_brl"),
            "rate_date",
            rate.alias("inr_per_brl"),
            converted.alias("transaction_amount_inr"),
            (converted - exchanged(amount, fixed_rate))
            .cast(TOTAL)
            .alias("difference_inr"),
        )
    )
