"""Cart abandonment analysis: abandoned sessions, lost GMV and cart recovery."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.functions.clock import DAY, MICROSECOND, month_of
from cartpath.functions.columns import (
    explode_structs,
    zero_if_null,
    safe_divide,
    record,
)
from cartpath.functions.money import total
from cartpath.functions.stages import (
    CART,
    CHECKOUT,
    PAYMENT,
    first_event_time,
    has_stage,
    is_stage,
)
from cartpath.operators.kpis import aggregate_session_facts
from cartpath.operators.ranking import ScoreSpec, with_quantile_scores
from cartpath.plans.scratch import materialize
from cartpath.plans.successors import forward_asof_join
from cartpath.schemas import TOTAL


def is_abandoned() -> Column:
    """Return an aggregate that is true if the group has a cart event and no payment at any time."""
    return has_stage(CART) & ~has_stage(PAYMENT)


def abandoned_sessions(events: DataFrame) -> DataFrame:
    """Return sessions with a cart event and no payment, with their maximum cart value."""
    return (
        events.groupBy("session_id")
        .agg(
            first_event_time(CART).alias("carted_at"),
            has_stage(CHECKOUT).alias("reached_checkout"),
            F.max("cart_value_inr").alias("lost_value_inr"),
            is_abandoned().alias("abandoned"),
        )
        .where("abandoned")
        .drop("abandoned")
    )


def abandoned_carts_by_month(events: DataFrame) -> DataFrame:
    """Return each abandoned session's first cart month, ID and value, dropping rows with nulls."""
    return (
        abandoned_sessions(events.where(F.col("session_id").isNotNull()))
        .select(
            month_of("carted_at").alias("cart_month"), "session_id", "lost_value_inr"
        )
        .dropna()
    )


def top_lost_carts(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` abandoned carts by value, with their share of its lost GMV."""
    carts = abandoned_carts_by_month(events)
    monthly_totals = carts.groupBy("cart_month").agg(
        F.sum("lost_value_inr").alias("all_lost")
    )
    # Spark applies the rank limit in each task before the shuffle, so large months cause no skew.
    rank_window = Window.partitionBy("cart_month").orderBy(
        F.desc("lost_value_inr"), "session_id"
    )
    return (
        carts.withColumn("cart_rank", F.row_number().over(rank_window))
        .where(F.col("cart_rank") <= top_n)
        .join(F.broadcast(monthly_totals), "cart_month")
        .select(
            "cart_month",
            "cart_rank",
            "session_id",
            "lost_value_inr",
            safe_divide("lost_value_inr", "all_lost").alias("share_of_month"),
        )
    )


def cart_recovery(events: DataFrame, max_delay: timedelta = 7 * DAY) -> DataFrame:
    """Match each abandoned cart to the same user's next payment within ``max_delay``, if any."""
    valid_df = events.dropna(subset=["session_id", "user_id", "event_timestamp"])
    carts = (
        valid_df.groupBy("session_id", "user_id")
        .agg(
            F.max("event_timestamp").alias("abandoned_at"),
            F.max("cart_value_inr").alias("lost_value_inr"),
            is_abandoned().alias("abandoned"),
        )
        .where("abandoned")
        .drop("abandoned")
    )
    payments = valid_df.where(is_stage(PAYMENT)).select(
        "user_id", "event_timestamp", "session_id"
    )
    abandoned_at = F.col("abandoned_at")
    recovery = F.when(
        F.col("match.event_timestamp") <= abandoned_at + max_delay, F.col("match")
    )
    return forward_asof_join(
        carts, abandoned_at + MICROSECOND, payments, "event_timestamp", ["user_id"]
    ).select(
        *carts.columns,
        recovery["event_timestamp"].alias("recovered_at"),
        recovery["session_id"].alias("recovery_session_id"),
    )


def abandonment_by_cart_value(events: DataFrame, num_quantiles: int = 10) -> DataFrame:
    """Compute the cart abandonment rate for each exact quantile of cart value."""
    carts = materialize(
        aggregate_session_facts(events.where(F.col("session_id").isNotNull()))
        .where("carted")
        .select("cart_value", "paid")
    )
    is_lost = ~F.col("paid")
    return (
        with_quantile_scores(
            carts, [ScoreSpec("value_band", "cart_value")], num_quantiles
        )
        .groupBy("value_band")
        .agg(
            F.min("cart_value").alias("lowest_inr"),
            F.max("cart_value").alias("highest_inr"),
            F.count("*").alias("carted_sessions"),
            F.count_if(is_lost).alias("abandoned_sessions"),
            total(F.when(is_lost, F.col("cart_value"))).alias("lost_gmv_inr"),
        )
        .withColumn(
            "abandonment_rate", safe_divide("abandoned_sessions", "carted_sessions")
        )
    )


def payment_failure_impact(
    events: DataFrame, failure_event: str = "Payment Failed"
) -> DataFrame:
    """Aggregate sessions with a failed payment, and their lost GMV, by month of first failure.

    A session is recovered if it pays at or after its first failure, and lost if it never pays.
    """
    last_paid_at = F.max(F.when(is_stage(PAYMENT), F.col("event_timestamp")))
    is_lost = ~F.col("paid")
    return (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            first_event_time(failure_event).alias("failed_at"),
            last_paid_at.alias("last_paid_at"),
            has_stage(PAYMENT).alias("paid"),
            F.max("cart_value_inr").alias("cart_value"),
        )
        .where(F.col("failed_at").isNotNull())
        .groupBy(month_of("failed_at").alias("failure_month"))
        .agg(
            F.count("*").alias("failed_sessions"),
            F.count_if(F.col("last_paid_at") >= F.col("failed_at")).alias(
                "recovered_sessions"
            ),
            F.count_if(is_lost).alias("lost_sessions"),
            total(F.when(is_lost, F.col("cart_value"))).alias("lost_gmv_inr"),
        )
        .withColumn(
            "recovery_rate", safe_divide("recovered_sessions", "failed_sessions")
        )
    )


def lost_gmv_reconciliation(events: DataFrame) -> DataFrame:
    """Reconcile four definitions of lost GMV against the dashboard figure in a single scan.

    The dashboard uses ``session`` and the headline funnel uses ``session_user``. The other two are
    common mistakes: ``checkout_only`` requires a checkout instead of a cart event, and
    ``every_event`` sums an abandoned session's cart values instead of taking the maximum.
    """
    carted = F.col("carted")
    paid = F.col("paid")
    max_cart_value = F.col("largest")
    is_lost = carted & ~paid
    sessions = (
        events.groupBy("session_id", "user_id")
        .agg(
            has_stage(CART).alias("carted"),
            has_stage(CHECKOUT).alias("checked_out"),
            has_stage(PAYMENT).alias("paid"),
            F.max("cart_value_inr").alias("largest"),
            F.sum("cart_value_inr").alias("summed"),
        )
        .groupBy("session_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("carted", "checked_out", "paid", "largest")
            ),
            F.sum("summed").alias("summed"),
            F.count_if(is_lost).alias("lost_users"),
            F.sum(F.when(is_lost, max_cart_value)).alias("lost_by_users"),
        )
    )

    def count_and_sum_if(condition: Column, value: Column) -> tuple[Column, Column]:
        return F.count_if(condition), total(F.when(condition, value))

    metrics_by_basis = {
        "session": count_and_sum_if(is_lost, max_cart_value),
        "session_user": (zero_if_null(F.sum("lost_users")), total("lost_by_users")),
        "checkout_only": count_and_sum_if(F.col("checked_out") & ~paid, max_cart_value),
        "every_event": count_and_sum_if(is_lost, F.col("summed")),
    }
    _, dashboard_lost_gmv = metrics_by_basis["session"]
    return sessions.select(
        explode_structs(
            [
                record(
                    basis=basis,
                    lost_sessions=session_count,
                    lost_gmv_inr=lost_gmv,
                    difference_inr=(lost_gmv - dashboard_lost_gmv).cast(TOTAL),
                )
                for basis, (session_count, lost_gmv) in metrics_by_basis.items()
            ]
        )
    )
