"""Repeat purchase prediction and customer value forecasting.

Both models train on historical snapshots that pair point-in-time buyer features with subsequent
outcomes. To avoid leakage, training uses no data at or after the prediction cutoff.
"""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.functions.clock import DAY
from cartpath.functions.columns import safe_divide
from cartpath.functions.money import total
from cartpath.models.fitting import (
    REGULARIZATION,
    evaluate_classifier,
    feature_vector,
    fit_and_store,
    logistic_regression,
    build_training_data,
    with_probability,
)
from cartpath.plans.literals import constant
from cartpath.plans.scratch import materialize
from cartpath.sources.warehouse import Warehouse

NUM_SNAPSHOTS = 3
SNAPSHOT_INTERVAL_DAYS = 60

# Exponential decay timescales, one per feature. An order's weight is 1/e after this many days.
ACTIVITY_TIMESCALES_DAYS = (30, 120)

# Prior weight, in orders, for shrinking a buyer's average order value towards the shop average.
PRIOR_ORDERS = 2

# Accounts with more orders than this are assumed to be shared and are excluded from evaluation.
PERSONAL_ORDER_LIMIT = 50


def build_buyer_histories(orders: DataFrame, horizon_days: int) -> DataFrame:
    """Aggregate each buyer's order history and next ``horizon_days`` of orders per snapshot.

    The cutoff is one horizon before the latest order. ``days_back`` is 0 for the snapshot at the
    cutoff; the other snapshots are early enough that their outcome windows end by the cutoff.
    """
    order_ts = F.col("order_timestamp")
    amount = F.col("transaction_amount_inr")
    cutoff = constant(orders, F.max(order_ts) - horizon_days * DAY)
    days_back = [
        0,
        *(
            horizon_days + step * SNAPSHOT_INTERVAL_DAYS
            for step in range(NUM_SNAPSHOTS)
        ),
    ]
    snapshot_ts = cutoff - F.lit(DAY) * F.col("days_back")
    is_past = order_ts < snapshot_ts
    in_horizon = ~is_past & (
        (F.col("days_back") == 0) | (order_ts < snapshot_ts + horizon_days * DAY)
    )
    age = F.when(is_past, (snapshot_ts - order_ts).cast("long") / DAY.total_seconds())
    return materialize(
        orders.withColumn("days_back", F.explode(F.lit(days_back)))
        .groupBy("days_back", "user_id")
        .agg(
            F.count_if(is_past).alias("past_orders"),
            total(F.when(is_past, amount)).alias("past_spend_inr"),
            F.min(age).alias("days_since_last"),
            F.max(age).alias("days_since_first"),
            *(
                F.sum(F.exp(-age / days)).alias(f"activity_{days}")
                for days in ACTIVITY_TIMESCALES_DAYS
            ),
            F.count_if(in_horizon).alias("next_orders"),
            total(F.when(in_horizon, amount)).alias("next_spend_inr"),
        )
        .where(F.col("past_orders") > 0)
    )


def buyer_features() -> list[Column]:
    """Return log-scaled recency, frequency, tenure, activity and average order value features."""
    avg_order_value = F.greatest(safe_divide("past_spend_inr", "past_orders"), F.lit(0))
    activity = [f"activity_{days}" for days in ACTIVITY_TIMESCALES_DAYS]
    measures = [
        "past_orders",
        "days_since_last",
        "days_since_first",
        *activity,
        avg_order_value,
    ]
    return [F.sqrt("days_since_last"), *(F.log1p(measure) for measure in measures)]


def order_rate_features() -> list[Column]:
    """Return features that stay bounded regardless of an account's order count."""
    activity_ratios = [
        safe_divide(f"activity_{days}", "past_orders")
        for days in ACTIVITY_TIMESCALES_DAYS
    ]
    log_ages = [F.log1p("days_since_last"), F.log1p("days_since_first")]
    return [
        *activity_ratios,
        *log_ages,
        F.sqrt("days_since_last"),
        1 / F.col("past_orders"),
    ]


def repeat_purchase_model(
    warehouse: Warehouse, orders: DataFrame, horizon_days: int = 90
) -> DataFrame:
    """Predict each buyer's probability of reordering in the held-out last ``horizon_days``."""
    histories = build_buyer_histories(
        orders.dropna(subset=["user_id", "order_timestamp"]), horizon_days
    )
    at_cutoff = F.col("days_back") == 0
    ordered_again = F.col("next_orders") > 0
    features = buyer_features()
    train_df = build_training_data(histories.where(~at_cutoff), features, ordered_again)
    model = fit_and_store(warehouse, "repeat_purchase", logistic_regression(), train_df)

    scores = warehouse.replace_table(
        "repeat_purchase_scores",
        with_probability(
            histories.where(at_cutoff), model, features, "return_probability"
        ).select(
            "user_id",
            "past_orders",
            ordered_again.alias("ordered_again"),
            "return_probability",
        ),
    )
    metrics = evaluate_classifier(scores, "ordered_again", "return_probability")
    warehouse.write_report("repeat_purchase_model", **metrics)
    return scores


def customer_value_forecast(
    warehouse: Warehouse, orders: DataFrame, horizon_days: int = 180
) -> DataFrame:
    """Forecast each buyer's spend over the horizon as expected orders times smoothed order value.

    A Poisson regression predicts future orders per past order, so the forecast for a shared
    account grows only linearly with its order count.
    """
    sales = orders.dropna(subset=["user_id", "order_timestamp"]).where(
        F.col("transaction_amount_inr") > 0
    )
    histories = build_buyer_histories(sales, horizon_days)
    features = order_rate_features()
    at_cutoff = F.col("days_back") == 0
    poisson = GeneralizedLinearRegression(
        family="poisson", regParam=REGULARIZATION, tol=1e-2
    )
    order_rate = safe_divide("next_orders", "past_orders")
    train_df = build_training_data(histories.where(~at_cutoff), features, order_rate)
    model = fit_and_store(warehouse, "customer_value", poisson, train_df)

    buyers = histories.where(at_cutoff)
    past_orders = F.col("past_orders")
    past_spend = F.col("past_spend_inr")
    prior_mean = constant(buyers, safe_divide(F.sum(past_spend), F.sum(past_orders)))
    order_value = (past_spend.cast("double") + PRIOR_ORDERS * prior_mean) / (
        past_orders + PRIOR_ORDERS
    )
    expected_orders = F.col("prediction") * past_orders
    forecast = warehouse.replace_table(
        "customer_value_forecast",
        model.transform(buyers.select("*", feature_vector(features))).select(
            "user_id",
            past_orders,
            past_spend,
            F.col("next_spend_inr").alias("actual_spend_inr"),
            (expected_orders * order_value).alias("predicted_spend_inr"),
        ),
    )
    personal_accounts = forecast.where(past_orders <= PERSONAL_ORDER_LIMIT)
    warehouse.write_report(
        "customer_value_forecast", **_evaluate_forecast(personal_accounts)
    )
    return forecast.drop("past_orders")


def _evaluate_forecast(forecast: DataFrame) -> dict:
    predicted = F.col("predicted_spend_inr")
    actual = F.col("actual_spend_inr")
    in_top_decile = predicted > constant(forecast, F.percentile_approx(predicted, 0.9))
    [metrics] = forecast.agg(
        F.count("*").alias("held_out_rows"),
        safe_divide(F.sum(predicted), F.sum(actual)).alias("predicted_over_actual"),
        safe_divide(total(F.when(in_top_decile, actual)), F.sum(actual)).alias(
            "top_tenth_share"
        ),
        F.avg(F.abs(predicted - actual)).alias("mean_absolute_error"),
    ).collect()
    return metrics.asDict()
