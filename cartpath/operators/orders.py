"""Build and audit orders keyed by unique customer from raw order, payment and customer exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.functions.clock import DAY, HOUR, elapsed, month_of
from cartpath.functions.columns import (
    all_matches,
    first_match,
    zero_if_null,
    safe_divide,
)
from cartpath.functions.money import INR_PER_BRL, Rate, exchanged, total
from cartpath.functions.stages import PAYMENT, is_stage
from cartpath.plans.skew import (
    find_hot_keys,
    join_ignoring_duplicates,
    join_preserving_duplicates,
    lookup_join,
    many_to_many_join,
)
from cartpath.plans.successors import forward_asof_join
from cartpath.schemas import AMOUNT, RAW_CUSTOMERS, RAW_ORDERS, TOTAL

TRACKING_DELAY = 2 * HOUR


def payment_totals(payments: DataFrame) -> DataFrame:
    """Sum payments per order, including instalments, split payments and refunds."""
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(total("payment_value").alias("payment_total"))
    )


def join_order_payments(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``payment_total`` to each raw order, dropping orders without a payment."""
    return join_preserving_duplicates(
        orders.select(*RAW_ORDERS.names), totals, ["order_id"]
    )


def resolve_customer_identity(
    orders: DataFrame, customers: DataFrame, *, keyed_like: DataFrame | None = None
) -> DataFrame:
    """Add ``customer_unique_id`` by joining on each order's single-use ``customer_id``.

    Orders without a matching customer are dropped, and duplicate customer rows fan out the join.
    ``keyed_like`` is a cheaper DataFrame with the orders' customer ids, used to detect hot keys.
    """
    hot_keys = find_hot_keys(
        orders if keyed_like is None else keyed_like, ["customer_id"]
    )
    customer_lookup = customers.select(*RAW_CUSTOMERS.names)
    return many_to_many_join(
        orders, customer_lookup, ["customer_id"], hot_left=hot_keys
    )


def to_canonical_orders(joined: DataFrame) -> DataFrame:
    """Select the four canonical order columns used downstream, without converting the currency."""
    return joined.select(
        "order_id",
        F.col("customer_unique_id").alias("user_id"),
        F.col("order_purchase_timestamp").alias("order_timestamp"),
        F.col("payment_total").try_cast(AMOUNT).alias("transaction_amount_inr"),
    )


def prepare_orders(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per paid order and matching customer row, regardless of order status."""
    paid_orders = join_order_payments(orders, payment_totals(payments))
    return to_canonical_orders(
        resolve_customer_identity(paid_orders, customers, keyed_like=orders)
    )


def map_orders_to_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return exactly one row per order with a known customer, using its min user id and timestamp."""
    customer_lookup = customers.groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("user_id")
    )
    joined = join_ignoring_duplicates(
        orders.select(*RAW_ORDERS.names), customer_lookup, ["customer_id"]
    )
    return joined.groupBy("order_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("order_purchase_timestamp").alias("order_timestamp"),
    )


def count_rows_and_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the row count and the number of distinct non-null keys."""
    return df.agg(
        F.count("*").alias("row_count"), F.countDistinct(key).alias("key_count")
    )


def order_span(orders: DataFrame) -> DataFrame:
    """Summarize order and customer counts, the time range and its span in whole days (minimum 1)."""
    first = F.min("order_timestamp")
    last = F.max("order_timestamp")
    span_days = F.when(
        first.isNotNull(), F.greatest(elapsed(first, last, DAY), F.lit(1))
    )
    return orders.agg(
        F.count("*").alias("order_count"),
        F.countDistinct("user_id").alias("customer_count"),
        first.alias("first_order_at"),
        last.alias("last_order_at"),
        span_days.alias("span_days"),
    )


def order_join_audit(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Report why :func:`prepare_orders` drops or duplicates orders, one row per order and reason."""
    customer_counts = customers.groupBy("customer_id").agg(
        F.count("*").alias("customer_rows"),
        F.count("customer_unique_id").alias("person_rows"),
    )
    order_counts = orders.groupBy("order_id", "customer_id").agg(
        F.count("*").alias("order_rows")
    )
    hot_keys = find_hot_keys(orders, ["customer_id"])
    order_flags = (
        lookup_join(
            order_counts, customer_counts, ["customer_id"], "left", hot=hot_keys
        )
        .groupBy("order_id")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.bool_or(F.col("customer_rows").isNull()).alias("no_customer"),
            F.bool_or(F.col("customer_rows") > 1).alias("repeated_customer"),
            F.bool_or(F.col("person_rows") < F.col("customer_rows")).alias("no_person"),
        )
    )
    problems = all_matches(
        [
            (F.col("payment_total").isNull(), "no_payment"),
            (F.col("order_rows").isNull(), "orphan_payment"),
            (F.col("order_rows") > 1, "repeated_order"),
            *(
                (F.col(flag), flag)
                for flag in ("no_customer", "repeated_customer", "no_person")
            ),
        ]
    )
    return order_flags.join(payment_totals(payments), "order_id", "full").select(
        "order_id",
        F.explode(problems).alias("problem"),
        zero_if_null("payment_total").cast(TOTAL).alias("amount_brl"),
    )


def unfulfilled_order_impact(
    orders: DataFrame,
    payments: DataFrame,
    statuses: Sequence[str] = ("canceled", "unavailable"),
    exchange_rate: Rate = INR_PER_BRL,
) -> DataFrame:
    """Compute the monthly amount and share of payments that belong to unfulfilled orders.

    Order preparation ignores status, so these payments inflate revenue and monetary scores. An
    order with duplicate rows counts once, and is unfulfilled if any row has one of ``statuses``.
    """
    is_unfulfilled = F.col("unfulfilled")
    paid_amount = F.col("payment_total")
    return (
        orders.groupBy("order_id")
        .agg(
            month_of(F.min("order_purchase_timestamp")).alias("order_month"),
            F.bool_or(F.col("order_status").isin(*statuses)).alias("unfulfilled"),
        )
        .join(payment_totals(payments), "order_id")
        .groupBy("order_month")
        .agg(
            F.count("*").alias("paid_orders"),
            F.count_if(is_unfulfilled).alias("unfulfilled_orders"),
            exchanged(total(paid_amount), exchange_rate).alias("paid_inr"),
            exchanged(total(F.when(is_unfulfilled, paid_amount)), exchange_rate).alias(
                "unfulfilled_inr"
            ),
        )
        .withColumn("unfulfilled_share", safe_divide("unfulfilled_inr", "paid_inr"))
    )


def order_event_reconciliation(
    orders: DataFrame, events: DataFrame, exchange_rate: Rate = INR_PER_BRL
) -> DataFrame:
    """Reconcile each prepared order against its user's payment events in the next two hours.

    Two as-of joins find the first payment of the same amount and the first of any amount, which
    avoids a Cartesian product of a shared account's orders and payments.
    """
    expected = (
        orders.dropna(subset=["user_id", "order_timestamp"])
        .select(
            "order_id",
            "user_id",
            "order_timestamp",
            exchanged("transaction_amount_inr", exchange_rate).alias("expected_inr"),
        )
        .distinct()
    )
    payments = (
        events.where(is_stage(PAYMENT))
        .dropna(subset=["user_id", "event_timestamp"])
        .withColumn("expected_inr", F.col("cart_value_inr").cast(TOTAL))
    )

    def with_first_payment(
        df: DataFrame, join_keys: list[str], output_col: str
    ) -> DataFrame:
        ordered_at = F.col("order_timestamp")
        paid_at = F.col("match.event_timestamp")
        candidates = payments.select(*join_keys, "event_timestamp").dropna()
        return (
            forward_asof_join(df, ordered_at, candidates, "event_timestamp", join_keys)
            .withColumn(
                output_col, F.when(paid_at <= ordered_at + TRACKING_DELAY, paid_at)
            )
            .drop("match")
        )

    joined = with_first_payment(expected, ["user_id", "expected_inr"], "same_amount_at")
    joined = with_first_payment(joined, ["user_id"], "any_amount_at")
    status = first_match(
        [
            (F.col("same_amount_at").isNotNull(), "matched"),
            (F.col("any_amount_at").isNotNull(), "amount_differs"),
        ],
        "untracked",
    )
    return joined.select(
        *expected.columns,
        status.alias("match_status"),
        F.coalesce("same_amount_at", "any_amount_at").alias("paid_at"),
    )
