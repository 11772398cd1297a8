"""Tests that the models are accurate on held-out data and free of target leakage."""

import math
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartpath.functions.stages import CHECKOUT, PAYMENT
from cartpath.models import (
    backfill_fit,
    buyer_outlook,
    cart_conversion,
    clusters,
    sales_forecast,
)
from cartpath.plans.literals import constant
from cartpath.schemas import ORDERS
from cartpath.sources.tables import read_events, read_table
from tests.support.rows import (
    at,
    create_edge_case_sessions,
    make_event,
    create_events_df,
    collect_sorted_tuples,
)


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def is_within_last(days, df, timestamp_col):
    return F.col(timestamp_col) >= constant(df, F.max(timestamp_col) - timedelta(days))


def test_cart_conversion_model_is_discriminative_and_calibrated(
    spark, warehouse, large_shop
):
    scores = to_pandas(
        cart_conversion.cart_conversion_model(warehouse, read_events(spark, large_shop))
    )
    auc = roc_auc(scores.paid, scores.pay_probability)
    assert scores.session_id.is_unique and len(scores) > 2000
    assert auc >= 0.66
    assert scores.pay_probability.mean() == pytest.approx(scores.paid.mean(), abs=0.05)
    assert warehouse.report("cart_conversion_model")["roc_auc"] == pytest.approx(
        auc, abs=0.005
    )


def test_cart_scores_ignore_checkouts_and_payments_after_cutoff(
    spark, warehouse, awkward_shop
):
    events = read_events(spark, awkward_shop).dropna(subset="session_id")
    is_outcome = F.col("event_type").isin(CHECKOUT, PAYMENT)
    masked_event_type = F.when(
        ~(is_outcome & is_within_last(90, events, "event_timestamp")),
        F.col("event_type"),
    )

    def score_sessions(df):
        scored = cart_conversion.cart_conversion_model(warehouse, df)
        return dict(collect_sorted_tuples(scored, "session_id", "pay_probability"))

    baseline = score_sessions(events)
    assert baseline and all(0 <= probability <= 1 for probability in baseline.values())
    assert score_sessions(
        events.withColumn("event_type", masked_event_type)
    ) == pytest.approx(baseline, abs=1e-6)


def test_repeat_purchase_model_is_discriminative_and_calibrated(
    spark, warehouse, large_shop
):
    orders = read_table(spark, large_shop, "store_orders")
    scores = to_pandas(buyer_outlook.repeat_purchase_model(warehouse, orders))
    assert scores.user_id.is_unique and len(scores) > 2000
    assert roc_auc(scores.ordered_again, scores.return_probability) >= 0.8
    assert scores.return_probability.mean() == pytest.approx(
        scores.ordered_again.mean(), abs=0.03
    )


def test_value_forecast_identifies_high_value_buyers(spark, warehouse, large_shop):
    buyer_outlook.customer_value_forecast(
        warehouse, read_table(spark, large_shop, "store_orders")
    )
    personal_accounts = to_pandas(
        warehouse.table("customer_value_forecast").where("past_orders <= 50")
    )
    actual_spend = personal_accounts.actual_spend_inr.astype(float)
    top_decile = personal_accounts.predicted_spend_inr.nlargest(
        len(personal_accounts) // 10
    ).index
    assert 0.5 <= personal_accounts.predicted_spend_inr.sum() / actual_spend.sum() <= 2
    assert actual_spend[top_decile].sum() >= 0.4 * actual_spend.sum()


@pytest.mark.parametrize(
    ("model", "days", "prediction"),
    [
        (buyer_outlook.repeat_purchase_model, 90, "return_probability"),
        (buyer_outlook.customer_value_forecast, 180, "predicted_spend_inr"),
    ],
)
def test_buyer_predictions_ignore_orders_on_or_after_cutoff(
    spark, warehouse, awkward_shop, model, days, prediction
):
    last_order = spark.createDataFrame(
        [("last", "u1", at(days=340), Decimal(1))], ORDERS
    )
    orders = (
        read_table(spark, awkward_shop, "store_orders")
        .select(*ORDERS.names)
        .union(last_order)
    )
    is_holdout = is_within_last(days, orders, "order_timestamp")
    masked_user_id = F.when(is_holdout, "stranger").otherwise(F.col("user_id"))

    def predict(df):
        return dict(collect_sorted_tuples(model(warehouse, df), "user_id", prediction))

    baseline = predict(orders)
    assert baseline and all(0 <= value < np.inf for value in baseline.values())
    assert predict(orders.withColumn("user_id", masked_user_id)) == pytest.approx(
        baseline, rel=1e-6
    )


def test_buyer_histories_split_at_cutoff(spark):
    day_offsets = {"before": 9, "at": 10, "last": 100}
    rows = [
        (order_id, "u", at(days=day), Decimal(day))
        for order_id, day in day_offsets.items()
    ]
    histories = buyer_outlook.build_buyer_histories(
        spark.createDataFrame(rows, ORDERS), 90
    )
    assert collect_sorted_tuples(
        histories, "days_back", "past_spend_inr", "next_spend_inr"
    ) == [(0, 9, 110)]


@pytest.mark.parametrize("shop", ["sample_shop", "large_shop"])
def test_clusters_are_compact_and_converged(spark, warehouse, request, shop):
    events = read_events(spark, request.getfixturevalue(shop))
    assignments = to_pandas(clusters.rfm_clusters(warehouse, events))
    log_features = np.log1p(
        assignments[list(clusters.MEASURES)].astype(float).clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(assignments.cluster_no).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), assignments.cluster_no]

    assert list(centroids.index) == list(range(6))
    assert assigned_sq_distances.sum() <= 0.42 * (points**2).to_numpy().sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.9
    cluster_sizes = collect_sorted_tuples(
        warehouse.table("rfm_cluster_centres"), "cluster_no", "customers"
    )
    assert dict(cluster_sizes) == assignments.cluster_no.value_counts().to_dict()


def test_identical_buyers_share_one_cluster(spark, warehouse):
    events = create_events_df(
        spark, [make_event(user, "P", value=-5, user=user) for user in "abc"]
    )
    assert (
        collect_sorted_tuples(clusters.rfm_clusters(warehouse, events), "cluster_no")
        == [(0,)] * 3
    )


def test_sales_forecast_outperforms_flat_baseline(spark, warehouse, large_shop):
    forecast = to_pandas(
        sales_forecast.daily_gmv_forecast(warehouse, read_events(spark, large_shop))
    )
    mae = (
        (forecast.forecast_gmv_inr - forecast.actual_gmv_inr.astype(float)).abs().mean()
    )
    report = warehouse.report("daily_gmv_forecast")
    assert len(forecast) == 28
    assert mae == pytest.approx(report["mean_absolute_error"])
    assert mae < report["flat_mean_absolute_error"]


def test_sales_forecast_extrapolates_trend_without_holdout_leakage(spark, warehouse):
    rows = [make_event("s", "P", at(days=day), 100 + day) for day in range(70)]
    rows.append(make_event("s", "P", at(days=97), 99999))
    forecast = collect_sorted_tuples(
        sales_forecast.daily_gmv_forecast(warehouse, create_events_df(spark, rows))
    )
    assert [row[1] for row in forecast] == [0] * 27 + [99999]
    assert [row[2] for row in forecast] == pytest.approx(list(range(170, 198)))
    assert warehouse.table("daily_gmv_forecast").first().flat_gmv_inr == 134.5


def test_sales_forecast_covers_full_horizon_for_single_day_log(spark, warehouse):
    forecast = sales_forecast.daily_gmv_forecast(
        warehouse, create_events_df(spark, [make_event("s", "P", value=5)])
    )
    assert collect_sorted_tuples(forecast, "forecast_gmv_inr") == [(0.0,)] * 28


def test_sales_forecast_trains_on_full_three_year_history(spark, warehouse):
    def forecast_first_day(early_value):
        rows = [
            make_event("s", "P", at(days=day), early_value if day < 300 else 100)
            for day in range(1100)
        ]
        return collect_sorted_tuples(
            sales_forecast.daily_gmv_forecast(warehouse, create_events_df(spark, rows))
        )[0][2]

    assert forecast_first_day(100) == pytest.approx(100)
    assert forecast_first_day(50) > 105


def test_value_forecast_for_large_shared_account_is_within_order_of_magnitude(
    spark, warehouse, large_shop
):
    orders = read_table(spark, large_shop, "store_orders")
    guest_account = (
        buyer_outlook.customer_value_forecast(warehouse, orders)
        .orderBy(F.desc("past_spend_inr"))
        .first()
    )
    assert (
        0.1
        < guest_account.predicted_spend_inr / float(guest_account.actual_spend_inr)
        < 10
    )


def test_fitted_assumptions_match_hand_computed_values(spark):
    fitted_params = dict(
        collect_sorted_tuples(
            backfill_fit.fit_assumptions(create_edge_case_sessions(spark)),
            "parameter_name",
            "fitted_value",
        )
    )
    shape = fitted_params.pop("cart_shape")
    scale = fitted_params.pop("cart_scale")
    assert list(fitted_params.values()) == pytest.approx(
        [4 / 8, 1 / 3, 2 / 4, 1 / 4, 1 / 4]
    )

    def log_likelihood(k):
        cart_values = np.array([80, 300, 25])
        theta = 135 / k
        return (
            (k - 1) * np.log(cart_values)
            - cart_values / theta
            - k * np.log(theta)
            - math.lgamma(k)
        ).sum()

    assert shape * scale == pytest.approx(135)
    assert log_likelihood(shape) > max(
        log_likelihood(shape * 0.9999), log_likelihood(shape * 1.0001)
    )
    single_cart_fit = backfill_fit.fit_assumptions(
        create_events_df(spark, [make_event("s", "C", value=5)])
    )
    assert single_cart_fit.where("fitted_value is null").count() == 3
