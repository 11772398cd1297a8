"""Compare the backfill's assumptions about shoppers with a tracked event log."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.functions.columns import explode_structs, safe_divide, record
from cartpath.functions.stages import (
    CART_NO,
    CHECKOUT_NO,
    PAYMENT_NO,
    VIEW_NO,
    stage_number,
)
from cartpath.operators.event_log import BENCHMARK_ABANDONMENT
from cartpath.operators.journeys import flag_browsing_loops
from cartpath.plans.scratch import materialize

# Assumptions for shops without tracking. Abandoned cart values (INR) follow a gamma distribution.
ASSUMPTIONS = {
    "abandonment_rate": BENCHMARK_ABANDONMENT,
    "stop_at_view": 0.45,
    "stop_at_cart": 0.35,
    "stop_at_checkout": 0.20,
    "loop_fraction": 0.35,
    "cart_shape": 2.2,
    "cart_scale": 750.0,
}


def fit_assumptions(events: DataFrame) -> DataFrame:
    """Return each of the :data:`ASSUMPTIONS` with its fitted value, or null if not estimable."""
    max_stage = F.col("furthest")
    value = F.col("cart_value").cast("double")
    unpaid_count = F.count_if(max_stage < PAYMENT_NO)
    abandoned_value = F.when(
        max_stage.between(CART_NO, CHECKOUT_NO) & (value > 0), value
    )
    drop_off_stages = {"view": VIEW_NO, "cart": CART_NO, "checkout": CHECKOUT_NO}
    stats_df = materialize(
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.max(stage_number()).alias("furthest"),
            F.max("cart_value_inr").alias("cart_value"),
        )
        .agg(
            safe_divide(unpaid_count, F.count(max_stage)).alias("abandonment_rate"),
            *(
                safe_divide(F.count_if(max_stage == n), unpaid_count).alias(
                    f"stop_at_{stage}"
                )
                for stage, n in drop_off_stages.items()
            ),
            F.avg(abandoned_value).alias("mean"),
            F.avg(F.log(abandoned_value)).alias("mean_log"),
            (F.min(abandoned_value) < F.max(abandoned_value)).alias("varies"),
        )
    )
    stats = stats_df.first()
    shape = (
        estimate_gamma_shape(math.log(stats.mean) - stats.mean_log)
        if stats.varies
        else None
    )
    checkouts = flag_browsing_loops(events).where(max_stage >= CHECKOUT_NO)
    fitted = {
        "loop_fraction": checkouts.agg(F.avg(F.col("looped").cast("double"))).scalar(),
        "cart_shape": F.lit(shape).cast("double"),
        "cart_scale": safe_divide("mean", F.lit(shape)),
    }
    rows = [
        record(parameter_name=name, assumed_value=assumed, fitted_value=F.col(name))
        for name, assumed in ASSUMPTIONS.items()
    ]
    return stats_df.withColumns(fitted).select(explode_structs(rows))


def estimate_gamma_shape(log_gap: float) -> float:
    """Find the maximum-likelihood gamma shape by bisection, given log(mean(x)) - mean(log(x))."""
    low, high = 1e-9, 1e18
    for _ in range(64):
        mid = math.sqrt(low * high)
        low, high = (mid, high) if _log_minus_digamma(mid) > log_gap else (low, mid)
    return low


def _log_minus_digamma(x: float) -> float:
    """Compute log(x) - digamma(x) by recurrence for x < 20, otherwise by asymptotic series."""
    if x < 20:
        return _log_minus_digamma(x + 1) + 1 / x - math.log1p(1 / x)
    return (
        1 / (2 * x)
        + 1 / (12 * x**2)
        - 1 / (120 * x**4)
        + 1 / (252 * x**6)
        - 1 / (240 * x**8)
    )
