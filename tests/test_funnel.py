"""Test funnel metrics and dashboard KPIs against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartpath.functions.money import format_crore
from cartpath.operators import carts, funnel, kpis, quality
from tests.support.rows import (
    at,
    create_edge_case_sessions,
    make_event,
    make_session_events,
    create_events_df,
    collect_sorted_tuples,
)


def test_funnel_stage_counts_require_previous_stage(spark):
    assert collect_sorted_tuples(
        funnel.funnel_summary(create_edge_case_sessions(spark))
    ) == [(8, 6, 4, 3, 2, 66.67, 405)]


def test_empty_log_returns_zero_sessions_and_null_metrics(spark):
    assert collect_sorted_tuples(
        funnel.funnel_summary(create_events_df(spark, []))
    ) == [(0, *[None] * 6)]


def test_dashboard_kpis(spark):
    expected = (6, 5, 4, 4 / 6, 1 / 5, 405, 460, "₹0.00 Cr")
    assert collect_sorted_tuples(
        kpis.dashboard_kpis(create_edge_case_sessions(spark))
    ) == [expected]


def test_abandoned_sessions_use_max_cart_value(spark):
    abandoned_df = carts.abandoned_sessions(create_edge_case_sessions(spark))
    assert collect_sorted_tuples(
        abandoned_df, "session_id", "reached_checkout", "lost_value_inr"
    ) == [
        ("bare cart", False, 25),
        ("shrinking cart", False, 80),
        ("two checkouts", True, 300),
    ]


def test_cart_paid_by_another_user_counts_as_lost_in_funnel_but_not_kpis(spark):
    events = create_events_df(
        spark,
        [
            make_event("s", "C", value=10, user="a"),
            make_event("s", "P", value=10, user="b"),
        ],
    )
    assert collect_sorted_tuples(
        funnel.funnel_summary(events), "total_sessions", "lost_cart_gmv_inr"
    ) == [(1, 10)]
    assert collect_sorted_tuples(kpis.kpis_by(events), "lost_gmv_inr") == [(0,)]


def test_cart_paid_next_day_counts_as_lost_in_daily_but_not_rolling_kpis(spark):
    events = create_events_df(
        spark, [make_event("s", "C", value=70), make_event("s", "P", at(days=1), 70)]
    )
    cart_date = date(2024, 1, 1)
    payment_date = date(2024, 1, 2)
    metric_columns = ("carted_sessions", "lost_gmv_inr")
    daily_df = kpis.kpis_by_day(events)
    rolling_df = kpis.compute_rolling_kpis(events, days=2)
    assert collect_sorted_tuples(daily_df, "event_date", *metric_columns) == [
        (cart_date, 1, 70),
        (payment_date, 0, 0),
    ]
    assert collect_sorted_tuples(rolling_df, "window_end", *metric_columns) == [
        (cart_date, 1, 70),
        (payment_date, 1, 0),
    ]


def test_cart_counts_as_lost_when_payment_leaves_rolling_window(spark):
    rows = [
        make_event("s", "P", value=90),
        make_event("s", "C", at(days=1), 70),
        make_event("t", "V", at(days=2)),
    ]
    rolling_df = kpis.compute_rolling_kpis(create_events_df(spark, rows), days=2)
    assert [
        lost_gmv
        for _, lost_gmv in collect_sorted_tuples(
            rolling_df, "window_end", "lost_gmv_inr"
        )
    ] == [0, 0, 70]


@pytest.mark.parametrize("column", ["event_type", "Event_Type"])
def test_kpis_reject_event_type_as_grouping_column(spark, column):
    with pytest.raises(ValueError, match="event_type"):
        kpis.kpis_by(create_events_df(spark, []), [column])


def test_format_crore_rounds_half_away_from_zero(spark):
    expected_by_amount = {
        "210500000": "₹21.05 Cr",
        "12345000000": "₹1,234.50 Cr",
        "1250000": "₹0.13 Cr",
        "1249999.99": "₹0.12 Cr",
        "-1250000": "₹-0.13 Cr",
        "-1": "₹0.00 Cr",
    }
    formatted_df = spark.range(1).select(
        *(format_crore(F.lit(Decimal(amount))) for amount in expected_by_amount)
    )
    assert list(formatted_df.first()) == list(expected_by_amount.values())


def test_ordered_funnel_window_ends_exactly_one_week_after_first_view(spark):
    rows = [
        make_event("s", "C", at(minutes=-1)),
        make_event("s", "V"),
        make_event("t", "C", at(days=7)),
        make_event("t", "K", at(days=7)),
        make_event("t", "P", at(days=7, microseconds=1)),
    ]
    funnel_df = funnel.ordered_user_funnel(create_events_df(spark, rows))
    assert collect_sorted_tuples(funnel_df) == [
        ("u", at(), at(days=7), at(days=7), None, 3)
    ]


def test_cart_recovery_requires_strictly_later_payment(spark):
    rows = [
        make_event("cart", "C", value=5),
        make_event("same moment", "P"),
        make_event("b", "P", at(days=7)),
        make_event("a", "P", at(days=7)),
        make_event("other user", "P", at(hours=1), user="v"),
    ]
    recovery_df = carts.cart_recovery(create_events_df(spark, rows))
    assert collect_sorted_tuples(recovery_df) == [
        ("cart", "u", at(), 5, at(days=7), "a")
    ]


def test_cleaning_reports_all_four_steps_for_bot_only_traffic(spark):
    rows = [make_event("robot", "V", at(seconds=second)) for second in range(30)]
    rows += make_session_events("robot", "u", [" add to cart "], 9)
    steps_df = quality.funnel_after_cleaning(create_events_df(spark, rows))
    assert collect_sorted_tuples(
        steps_df, "step_no", "total_sessions", "cart_sessions"
    ) == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, None),
    ]


def test_conform_events_defaults_cart_value_and_nulls_failed_casts(spark):
    columns = ["event_id", "user_id", "session_id", "event_timestamp", "event_type"]
    raw_df = spark.createDataFrame([(1, 2, 3, "soon", "Product View")], columns)
    assert collect_sorted_tuples(quality.conform_events(raw_df)) == [
        ("1", "2", "3", None, "Product View", 0)
    ]
    overflow_df = quality.conform_events(
        raw_df.withColumn("cart_value_inr", F.lit(1e10))
    )
    assert collect_sorted_tuples(overflow_df, "cart_value_inr") == [(None,)]


def test_validation_flags_duplicate_ids_and_invalid_amounts(spark):
    rows = [
        ("a", "", 1, 5.0),
        ("a", "u", 3, 1.0),
        ("a", "u", 2, 7.0),
        ("a", "u", 2, 7.0),
    ]
    rows += [("b", "u", 1, 1e10), ("b", "u", 2, None), ("c", "u", 1, float("nan"))]
    raw_df = spark.createDataFrame(
        rows, ["event_id", "user_id", "received_at", "cart_value_inr"]
    )
    constant_columns = {
        "session_id": F.lit("s"),
        "event_timestamp": F.lit("2024-01-01"),
        "event_type": F.lit("x"),
    }
    validated_df = quality.validate_events(raw_df.withColumns(constant_columns))
    assert collect_sorted_tuples(
        validated_df, "event_id", "received_at", "cart_value_inr", "reason"
    ) == [
        ("a", 1, 5, "missing user_id"),
        ("a", 2, 7, None),
        ("a", 2, 7, "repeated event_id"),
        ("a", 3, 1, "repeated event_id"),
        ("b", 1, None, "no valid cart_value_inr"),
        ("b", 2, 0, None),
        ("c", 1, None, "no valid cart_value_inr"),
    ]


def test_unique_ids_pass_validation_when_duplicate_bitmap_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "BITMAP_WORDS", 1)
    rows = [make_event("s", "V") for _ in range(1000)]
    validated_df = quality.validate_events(create_events_df(spark, rows + rows[:600]))
    expected = [(row[0], None) for row in rows]
    expected += [(row[0], "repeated event_id") for row in rows[:600]]
    assert collect_sorted_tuples(validated_df, "event_id", "reason") == sorted(
        expected, key=lambda pair: pair[0]
    )
