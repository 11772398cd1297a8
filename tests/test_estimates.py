"""Test that approximate reports match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from cartpath.queries import estimates
from cartpath.queries import sql_parts as sql
from cartpath.queries.carts import ABANDONED_SESSIONS_SQL
from cartpath.queries.rfm import RFM_BASE_SQL
from cartpath.queries.warehouse import CSV_SINK_SQL
from tests.support.compare import assert_same_rows, connect


@pytest.fixture(params=["large_shop", "awkward_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, query):
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def assert_close_counts(estimated, exact, tolerance):
    estimated, exact = (
        {key: counts for key, *counts in rows} for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, count in zip(estimated[key], counts):
            assert abs(estimate - count) <= (
                max(2, tolerance * count) if count else 0
            ), key


def test_monthly_sessions_are_within_three_percent(spark, shop):
    count_exprs = (
        f"count(DISTINCT session_id) FILTER ({predicate})"
        for predicate in (sql.VIEW, sql.CART, sql.PAYMENT)
    )
    exact = query_exact_results(
        shop,
        f"""SELECT {sql.month("event_timestamp")} AS m, {", ".join(count_exprs)} FROM user_events
            WHERE event_timestamp IS NOT NULL AND session_id IS NOT NULL GROUP BY ROLLUP (m)""",
    )
    assert_close_counts(
        estimates.approx_kpis_by_month(spark, shop).collect(), exact, 0.03
    )


def test_active_users_are_within_five_percent(spark, shop):
    exact = query_exact_results(
        shop,
        f"""SELECT event_timestamp::DATE + age::INT AS day,
                   count(DISTINCT user_id) FILTER (age < 1) AS users,
                   count(DISTINCT user_id) FILTER (age < 7), count(DISTINCT user_id),
                   count(DISTINCT user_id) FILTER ({sql.PAYMENT})
            FROM (SELECT *, unnest(range(30)) AS age FROM user_events)
            WHERE event_timestamp IS NOT NULL GROUP BY day HAVING users > 0""",
    )
    assert_close_counts(
        estimates.approx_active_users(spark, shop).collect(), exact, 0.05
    )


def test_spend_quintile_rank_error_is_within_half_a_percent(spark, shop):
    scored_rows = estimates.approx_monetary_scores(spark, shop).collect()
    exact = query_exact_results(shop, f"SELECT user_id, Monetary FROM ({RFM_BASE_SQL})")
    assert_same_rows([row[:2] for row in scored_rows], exact)
    amounts = sorted(row.Monetary for row in scored_rows)
    tolerance = 0.005 + 1 / len(amounts)
    for _, amount, score in scored_rows:
        percentile_rank = bisect_left(amounts, amount) / len(amounts)
        assert (
            math.floor(1 + 5 * (percentile_rank - tolerance))
            <= score
            <= min(5, 1 + 5 * (percentile_rank + tolerance))
        )


def test_lost_cart_percentile_rank_error_is_within_half_a_percent(spark, shop):
    monthly_values_sql = f"""
    SELECT {sql.month("carted_at")}, list_sort(list(lost_value_inr)) FROM ({ABANDONED_SESSIONS_SQL})
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
    """
    exact = dict(query_exact_results(shop, monthly_values_sql))
    rows = estimates.approx_lost_cart_quantiles(spark, shop).collect()
    assert {row.cart_month: row.sessions for row in rows} == {
        m: len(v) for m, v in exact.items()
    }
    for month, count, *values in rows:
        tolerance = 0.005 * count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(exact[month], value) + 1
            max_rank = bisect_right(exact[month], value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_users_and_exclude_infrequent_users(
    spark, shop
):
    exact = Counter(
        user for (user,) in query_exact_results(shop, "SELECT user_id FROM user_events")
    )
    del exact[None]
    total_rows = exact.total()
    heavy_hitters = {
        row.user_id: row for row in estimates.approx_heavy_users(spark, shop).collect()
    }
    assert {
        user for user, count in exact.items() if count >= 0.002 * total_rows
    } <= heavy_hitters.keys()
    for user, row in heavy_hitters.items():
        assert exact[user] >= 0.001 * total_rows
        assert abs(row.estimated_rows - exact[user]) <= 0.001 * total_rows
        assert row.total_rows == total_rows


def test_sample_contains_all_events_for_ten_percent_of_sessions(spark, shop):
    sample = estimates.session_sample(spark, shop).collect()
    sampled_ids = {row.session_id for row in sample}
    assert None not in sampled_ids
    assert_same_rows(
        sample,
        [
            row
            for row in query_exact_results(shop, CSV_SINK_SQL)
            if row[2] in sampled_ids
        ],
    )
    sessions_by_outcome_sql = f"""
    SELECT list(session_id)
    FROM (SELECT session_id, bool_or({sql.PAYMENT}) AS paid FROM user_events GROUP BY ALL)
    GROUP BY paid
    """
    for (sessions,) in query_exact_results(shop, sessions_by_outcome_sql):
        sampling_error = len(sampled_ids.intersection(sessions)) - 0.1 * len(sessions)
        assert abs(sampling_error) <= 1 + 1.5 * math.sqrt(len(sessions))
