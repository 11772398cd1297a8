"""Test reports against hand-calculated results for a small synthetic shop dataset.

The last event is on 1 June 2024. As of that snapshot, recency, frequency and monetary value (INR)
are 1, 2 and 400 for ``amy``; 60, 1 and 100 for ``bob``; and 122, 1 and 50 for ``cat``. Their RFM
scores are 525, 313 and 111. In the snapshot 90 days earlier, ``cat`` was the most recent buyer and
``amy`` the least recent.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from cartpath.queries import catalog
from tests.support.awkward_shop import write_table
from tests.support.compare import assert_same_rows
from tests.support.rows import STAGE_BY_CODE, at, make_event, make_session_events

JAN, FEB, APR, JUN = (date(2024, month, 1) for month in (1, 2, 4, 6))
VIEW, CART, CHECKOUT, PAYMENT = STAGE_BY_CODE.values()
ATTENTION = "Need Attention"
HIBERNATING = "Hibernating"
NEW = "New Buyers"
UNSCORED = "Unscored"

REDELIVERED_EVENT = make_event("s5", "P", at(days=92, minutes=5), 50, "bob", "twice")

TABLES = {
    "user_events": [
        *make_session_events("s1", "amy", "VCKP", 100),
        *make_session_events("s2", "bob", "VCC", [0, 80, 60], at(minutes=10)),
        *make_session_events("s3", "cat", "VC", 50, at(days=31)),
        make_event("s3", "Payment Failed", at(days=31, minutes=2), 50, "cat"),
        make_event(
            "s3",
            "P",
            at(days=31, minutes=3),
            50,
            "cat",
            received=at(days=32, minutes=3),
        ),
        *make_session_events("s4", "dan", "VCK", 20, at(days=1)),
        make_event("s4", "Payment Failed", at(days=1, minutes=3), 20, "dan"),
        REDELIVERED_EVENT,
        REDELIVERED_EVENT,
        *make_session_events("s6", None, "VC", 300, at(days=152)),
        make_event("s6", "P", at(days=152, minutes=3), 300, "amy"),
    ],
    "raw_orders": [
        ("o1", "c1", at(), "delivered"),
        ("o2", "c2", at(days=152), "delivered"),
        ("o3", "c3", at(days=1), "delivered"),
        ("o3", "c3", at(days=1), "canceled"),
        ("o4", "nobody", at(), "delivered"),
    ],
    "raw_payments": [
        (order, Decimal(value), 1, "card", at())
        for order, value in [("o1", 3), ("o1", 2), ("o2", 10), ("o3", 15), ("stray", 7)]
    ],
    "raw_customers": [
        ("c1", "amy", "x", "SP"),
        ("c2", "amy", "x", "RJ"),
        ("c3", "dan", "x", "SP"),
    ],
    "store_orders": [
        ("t1", "amy", at(days=-5), Decimal(10), "toys", "x"),
        ("t2", "amy", at(days=5), Decimal(30), "toys", "x"),
        ("t3", "eve", at(days=10), Decimal(20), "toys", "x"),
        ("t4", "fay", at(days=30), Decimal(5), "Toys", "x"),
        ("t5", None, None, None, None, None),
    ],
    "unpaid_sessions": [
        (f"v{stage}", "eve", at(), Decimal(1), stage, False, []) for stage in range(4)
    ],
    "events": [
        (1, at(), 7, "view", 1.0),
        (2, at(), 7, "click", 2.675),
        (3, at(days=1), 7, "purchase", 9.0),
        (4, at(), 8, "view", None),
    ],
}

METRIC_COLUMNS = (
    "viewed_sessions carted_sessions paid_sessions lost_gmv_inr completed_gmv_inr"
)

# Maps each report name to the columns to compare and the full set of expected rows.
EXPECTED = {
    "funnel_by_month": (
        "start_month total_sessions session_conversion_rate_pct lost_cart_gmv_inr"
        " conversion_change_pts",
        [
            (JAN, 3, 33.33, 100, None),
            (FEB, 1, 100.0, 0, 66.67),
            (APR, 1, None, 0, None),
            (JUN, 1, 100.0, 300, None),
        ],
    ),
    "funnel_by_buyer_history": (
        "shopper total_sessions cart_sessions lost_cart_gmv_inr",
        [("new", 5, 4, 100), ("returning", 1, 0, 0), ("anonymous", 1, 1, 300)],
    ),
    "funnel_custom_stages": ("*", [(3, 2, 1, 0, 0, 50.0, Decimal("2.68"))]),
    "stage_leakage": (
        "stage reached_sessions stopped_sessions stopped_value_inr drop_off_rate",
        [
            (VIEW, 6, 0, 0, 0.0),
            (CART, 6, 1, 80, 1 / 6),
            (CHECKOUT, 5, 1, 20, 0.2),
            (PAYMENT, 4, 4, 500, None),
        ],
    ),
    "kpis_cube": (
        "slice_level event_month paid_sessions lost_gmv_inr",
        [
            *[(level, None, 4, 100) for level in ("all", "device")],
            *[
                (level, month, 1, 100 if month == JAN else 0)
                for level in ("month", "month_device")
                for month in (JAN, FEB, APR, JUN)
            ],
        ],
    ),
    "kpis_by_state": (
        f"customer_state {METRIC_COLUMNS}",
        [("RJ", 1, 1, 2, 0, 400), ("SP", 1, 1, 0, 20, 0), (None, 3, 3, 2, 380, 150)],
    ),
    "kpis_by_prior_segment": (
        "event_month prior_segment lost_gmv_inr completed_gmv_inr",
        [
            (JAN, UNSCORED, 100, 100),
            (FEB, UNSCORED, 0, 50),
            (APR, UNSCORED, 0, 100),
            (JUN, UNSCORED, 300, 0),
            (JUN, HIBERNATING, 0, 300),
        ],
    ),
    "dashboard_by_segment": (
        f"Customer_Segment customers {METRIC_COLUMNS}",
        [
            (ATTENTION, 2, 2, 2, 3, 80, 500),
            (HIBERNATING, 1, 1, 1, 1, 0, 50),
            (UNSCORED, 0, 2, 2, 0, 320, 0),
        ],
    ),
    "conversion_anomalies": (
        "viewed_sessions paid_sessions baseline_rate z_score",
        [
            (2, 1, None, None),
            (1, 0, 0.5, -1.0),
            (1, 1, None, None),
            (0, 1, None, None),
            (1, 1, None, None),
        ],
    ),
    "conversion_change_drivers": ("*", [(FEB, "app", 1, 1, 2 / 3, 0.0)]),
    "top_lost_carts": ("*", [(JAN, 1, "s2", 80, 0.8), (JAN, 2, "s4", 20, 0.2)]),
    "abandonment_by_cart_value": (
        "value_band lowest_inr abandoned_sessions lost_gmv_inr",
        [
            (1, 20, 1, 20),
            (3, 50, 0, 0),
            (5, 80, 1, 80),
            (8, 100, 0, 0),
            (10, 300, 0, 0),
        ],
    ),
    "payment_failure_impact": ("*", [(JAN, 1, 0, 1, 20, 0.0), (FEB, 1, 1, 0, 0, 1.0)]),
    "lost_gmv_reconciliation": (
        "*",
        [
            ("session", 2, 100, 0),
            ("session_user", 3, 400, 300),
            ("checkout_only", 1, 20, -80),
            ("every_event", 2, 220, 120),
        ],
    ),
    "stage_transitions": (
        "from_stage to_stage moves move_share",
        [
            ("Start", VIEW, 5, 5 / 6),
            ("Start", PAYMENT, 1, 1 / 6),
            (VIEW, CART, 5, 1.0),
            (CART, CART, 1, 1 / 6),
            (CART, CHECKOUT, 2, 2 / 6),
            (CART, PAYMENT, 2, 2 / 6),
            (CART, "Exit", 1, 1 / 6),
            (CHECKOUT, PAYMENT, 1, 0.5),
            (CHECKOUT, "Exit", 1, 0.5),
            (PAYMENT, "Exit", 4, 1.0),
        ],
    ),
    "browsing_loop_impact": ("*", [(False, 5, 3, 0.6, 1.0, 100)]),
    "stage_durations": (
        "stage_month from_stage sessions median_seconds",
        [
            (JAN, VIEW, 3, 60),
            (JAN, CART, 2, 60),
            (JAN, CHECKOUT, 1, 60),
            (FEB, VIEW, 1, 60),
            (JUN, VIEW, 1, 60),
        ],
    ),
    "event_contract_audit": (
        "rule_name violations rows_checked",
        [
            ("duplicate_key", 1, 20),
            ("unknown_stage", 2, 20),
            ("missing", 2, 20),
            *[("missing", 0, 20)] * 5,
            *[("too_long", 0, 20)] * 4,
        ],
    ),
    "repeated_payments": ("*", [("s5", 2, 1, 100, 50, "redelivered")]),
    "late_arrival_impact": (
        "event_rows late_rows max_delay_seconds first_lost_gmv_inr final_lost_gmv_inr",
        [
            (7, 0, 0, 80, 80),
            (4, 0, 0, 20, 20),
            (4, 1, 86_400, 50, 0),
            (2, 0, 0, 0, 0),
            (3, 0, 0, 0, 0),
        ],
    ),
    "snapshot_window": (
        "*",
        [(datetime(2024, 6, 2, 10, 3), datetime(2023, 6, 3, 10, 3))],
    ),
    "rfm_segment_profile": (
        "*",
        [
            (ATTENTION, 2, 1, 2 / 3, 500, 10 / 11, 30.5, 1.5, 100),
            (HIBERNATING, 1, 2, 1 / 3, 50, 1 / 11, 122.0, 1.0, 50),
        ],
    ),
    "rfm_lookback_comparison": (
        "*",
        [
            (90, NEW, 1, 300, 0),
            (90, HIBERNATING, 1, 100, 0),
            *[(days, ATTENTION, 2, 500, 2) for days in (180, 365, 730)],
            *[(days, HIBERNATING, 1, 50, 1) for days in (180, 365, 730)],
        ],
    ),
    "rfm_by_category": (
        "category user_id Monetary Recency RFM_Score Customer_Segment",
        [
            ("toys", "amy", 40, 26, "125", HIBERNATING),
            ("toys", "eve", 20, 21, "511", NEW),
            ("Toys", "fay", 5, 1, "313", ATTENTION),
        ],
    ),
    "rfm_segment_migration": (
        "*",
        [
            (HIBERNATING, ATTENTION, 1, 1.0, 300),
            (NEW, HIBERNATING, 1, 1.0, 0),
            (UNSCORED, ATTENTION, 1, 1.0, 100),
        ],
    ),
    "segment_size_projection": (
        "*",
        [
            (
                period,
                segment,
                (
                    {ATTENTION: 3.0} if period else {ATTENTION: 2.0, HIBERNATING: 1.0}
                ).get(segment, 0.0),
            )
            for period in range(9)
            for segment in (
                "Champions",
                "Loyal Customers",
                "At Risk",
                NEW,
                ATTENTION,
                HIBERNATING,
                UNSCORED,
            )
        ],
    ),
    "rfm_score_ranges": (
        "measure score customers lowest",
        [
            *[
                ("Recency", score, 1, days)
                for score, days in ((5, 1), (3, 60), (1, 122))
            ],
            *[
                ("Monetary", score, 1, spend)
                for score, spend in ((5, 400), (3, 100), (1, 50))
            ],
            ("Frequency", 1, 2, 1),
            ("Frequency", 2, 1, 2),
        ],
    ),
    "distinct_buyers": ("*", [("amy",), ("eve",), ("fay",)]),
    "buyer_directory": (
        "*",
        [
            ("amy", 2, 2, at(days=-5), at(days=152)),
            ("dan", 1, 0, at(days=1), at(days=1)),
            ("eve", 0, 1, at(days=10), at(days=10)),
            ("fay", 0, 1, at(days=30), at(days=30)),
        ],
    ),
    "purchase_frequency_distribution": (
        "*",
        [(1, 1, 0.5, 0.5, 1), (2, 1, 0.5, 1.0, 2)],
    ),
    "cohort_retention": (
        "cohort_month months_since gmv_inr cumulative_gmv_inr",
        [(JAN, 0, 100, 100), (JAN, 5, 300, 400), (FEB, 0, 50, 50), (APR, 0, 100, 100)],
    ),
    "repurchase_curve": (
        "*",
        [(0, 3, 0, 1, 1.0), (10, 2, 1, 0, 0.5), (20, 1, 0, 1, 0.5)],
    ),
    "revenue_concentration": (
        "*",
        [
            ("amy", 400, 1, 8 / 11, "A"),
            ("bob", 100, 2, 10 / 11, "A"),
            ("cat", 50, 3, 1.0, "B"),
        ],
    ),
    "customer_funnel_profile": (
        "user_id sessions abandoned_sessions lost_gmv_inr completed_gmv_inr Customer_Segment",
        [
            ("amy", 2, 0, 0, 400, ATTENTION),
            ("bob", 2, 1, 80, 100, ATTENTION),
            ("cat", 1, 0, 0, 50, HIBERNATING),
            ("dan", 1, 1, 20, 0, UNSCORED),
        ],
    ),
    "order_join_audit": (
        "*",
        [
            ("o3", "repeated_order", 15),
            ("o4", "no_payment", 0),
            ("o4", "no_customer", 0),
            ("stray", "orphan_payment", 7),
        ],
    ),
    "order_event_reconciliation": (
        "order_id expected_inr match_status paid_at",
        [
            ("o1", 95, "amount_differs", at(minutes=3)),
            ("o2", 190, "amount_differs", at(days=152, minutes=3)),
            ("o3", 285, "untracked", None),
        ],
    ),
    "unfulfilled_order_impact": (
        "*",
        [(JAN, 2, 1, 380, 285, 0.75), (JUN, 1, 0, 190, 0, 0.0)],
    ),
    "order_calibration": ("*", [(5, 3, at(days=-5), at(days=30), 35, 12, 3, 3 / 8)]),
    "order_span": ("*", [(5, 3, at(days=-5), at(days=30), 35)]),
    "sort_events": (
        "position session_id cart_value_inr",
        [
            (position, f"s{session}", value)
            for position, session, value in zip(
                range(1, 21),
                "11112223333444455666",
                [100] * 4 + [0, 80, 60] + [50] * 4 + [20] * 4 + [50] * 2 + [300] * 3,
            )
        ],
    ),
}


def write_shop(folder, tables):
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the reports concurrently, since a single report leaves most cores idle."""
    folder = write_shop(tmp_path_factory.mktemp("worked"), TABLES)
    reports = catalog()

    def run_report(name):
        return reports[name](spark, folder).select(*EXPECTED[name][0].split()).collect()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_report, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][1])


def test_reconciliation_matches_order_by_amount_within_two_hours_inclusive(
    spark, tmp_path
):
    payments = [(1, 94), (120, 95), (152 * 1440 + 121, 190)]
    events = [
        make_event("s", "P", at(minutes=minutes), value, "amy")
        for minutes, value in payments
    ]
    folder = write_shop(tmp_path, TABLES | {"user_events": events})
    df = catalog()["order_event_reconciliation"](spark, folder).select(
        "match_status", "paid_at"
    )
    assert_same_rows(
        df.collect(), [("matched", at(hours=2)), *[("untracked", None)] * 2]
    )
