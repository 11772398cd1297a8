"""Predict the probability that a session ends in payment, as of its first cart event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.functions.clock import DAY, SECOND, elapsed
from cartpath.functions.columns import record
from cartpath.functions.stages import CART, PAYMENT, VIEW, first_event_time, is_stage
from cartpath.models.fitting import (
    evaluate_classifier,
    fit_and_store,
    logistic_regression,
    build_training_data,
    with_probability,
)
from cartpath.plans.literals import constant
from cartpath.plans.scratch import materialize
from cartpath.plans.skew import join_ignoring_duplicates
from cartpath.sources.warehouse import Warehouse

DEVICES = ("app", "desktop", "mobile", "tablet")


def first_carts(events: DataFrame) -> DataFrame:
    """Return each cart session's state as of its first cart, and its first payment time, if any."""
    event_ts = F.col("event_timestamp")
    cart = record(
        carted_at=event_ts, device=F.col("device"), cart_value=F.col("cart_value_inr")
    )
    carts = materialize(
        events.where(is_stage(CART) | is_stage(PAYMENT))
        .groupBy("session_id")
        .agg(
            F.min(F.when(is_stage(CART), cart)).alias("cart"),
            first_event_time(PAYMENT).alias("paid_at"),
        )
        .where(F.col("cart").isNotNull())
        .select("session_id", "cart.*", "paid_at")
    )
    views = events.where(is_stage(VIEW)).select("session_id", event_ts)
    view_stats = (
        join_ignoring_duplicates(
            views, carts.select("session_id", "carted_at"), ["session_id"]
        )
        .where(event_ts <= F.col("carted_at"))
        .groupBy("session_id")
        .agg(
            F.countDistinct(event_ts).alias("views"),
            F.min(event_ts).alias("first_view_at"),
        )
    )
    return carts.join(view_stats, "session_id", "left")


def cart_features() -> list[Column]:
    """Return features for device, hour of day, cart value and pre-cart browsing activity."""
    value = F.col("cart_value")
    hour = F.hour("carted_at")
    return [
        *(F.col("device") == device for device in DEVICES),
        *(hour == hour_of_day for hour_of_day in range(24)),
        value > 0,
        F.log1p(F.greatest(value, F.lit(0))),
        F.col("views").isNull(),
        F.log1p("views"),
        F.log1p(elapsed("first_view_at", "carted_at", SECOND)),
    ]


def cart_conversion_model(
    warehouse: Warehouse, events: DataFrame, held_out_days: int = 90
) -> DataFrame:
    """Score sessions with a first cart in the last ``held_out_days``, training on earlier data."""
    valid_events = events.dropna(subset=["session_id", "event_timestamp"])
    cutoff = constant(valid_events, F.max("event_timestamp") - held_out_days * DAY)
    carts = materialize(first_carts(valid_events))
    features = cart_features()

    # Avoid label leakage: payments at or after the cutoff would not be known at training time.
    label = (F.col("paid_at") < cutoff).eqNullSafe(True)
    train_df = build_training_data(
        carts.where(F.col("carted_at") < cutoff), features, label
    )
    model = fit_and_store(warehouse, "cart_conversion", logistic_regression(), train_df)

    held_out_df = carts.where(F.col("carted_at") >= cutoff)
    scores = warehouse.replace_table(
        "cart_conversion_scores",
        with_probability(held_out_df, model, features, "pay_probability").select(
            "session_id",
            "carted_at",
            F.col("paid_at").isNotNull().alias("paid"),
            "pay_probability",
        ),
    )
    warehouse.write_report(
        "cart_conversion_model",
        **evaluate_classifier(scores, "paid", "pay_probability")
    )
    return scores
