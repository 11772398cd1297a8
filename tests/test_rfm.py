"""Tests for RFM scores and segments against hand-calculated results."""

from datetime import date, datetime
from itertools import product

import pytest

from cartpath.functions.segments import assign_segment, threshold_score
from cartpath.operators import rfm, segment_changes
from cartpath.operators.ranking import ScoreSpec, with_quantile_scores, rank_and_score
from tests.support.rows import (
    at,
    create_edge_case_sessions,
    make_event,
    create_events_df,
    collect_sorted_tuples,
)

QUINTILE_CASES = {
    "no ties": ([10, 20, 30, 40, 50], [1, 2, 3, 4, 5]),
    "one row": ([9], [3]),
    "constant": ([7, 7, 7], [3, 3, 3]),
    "empty bins between two": ([1, 2], [1, 5]),
    "empty bins between three": ([1, 2, 3], [1, 3, 5]),
    "nearly all low": ([1] * 9 + [2], [3] * 10),
    "nearly all high": ([1] + [2] * 9, [3] * 10),
    "two bins": ([1, 1, 1, 1, 2], [1, 1, 1, 1, 5]),
    "three bins": ([1, 1, 1, 2, 3], [1, 1, 1, 3, 5]),
    "four bins": ([1, 1, 2, 3, 4], [1, 1, 2, 4, 5]),
    "values on edges": ([1, 2, 3, 4, 5, 6], [1, 1, 2, 3, 4, 5]),
    "edges that floats would split": ([1, 2, 2, 2, 3, 4], [1, 1, 1, 1, 3, 5]),
    "nulls take no part": ([None, 1, 2], [None, 1, 5]),
    None: ([1, 2], [1, 5]),
}


def test_quintile_scores_are_rescaled_when_ties_collapse_bins(spark):
    rows = [
        (case, value)
        for case, (values, _) in QUINTILE_CASES.items()
        for value in values
    ]
    df = spark.createDataFrame(rows, "case string, value int")
    scored_rows = collect_sorted_tuples(
        with_quantile_scores(df, [ScoreSpec("score", "value")], by=["case"])
    )
    for case, (_, expected) in QUINTILE_CASES.items():
        assert [
            score for name, _, score in scored_rows if name == case
        ] == expected, case


def test_rescaled_score_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,)], "value int")
    assert collect_sorted_tuples(rank_and_score(df, "value", levels=4)) == [
        (1, 1, 1, 4),
        (1, 1, 1, 4),
        (2, 2, 1, 4),
        (3, 3, 2, 3),
        (4, 4, 4, 1),
    ]


def test_midpoint_score_is_same_ascending_and_descending(spark):
    df = spark.createDataFrame([(7,), (7,)], "value int")
    assert (
        collect_sorted_tuples(rank_and_score(df, "value", levels=10))
        == [(7, 1, 5, 5)] * 2
    )


def test_frequency_bins_include_upper_bound(spark):
    scores_df = spark.range(10).select("id", threshold_score("id"))
    assert [score for _, score in collect_sorted_tuples(scores_df)] == [
        None,
        1,
        2,
        3,
        3,
        4,
        4,
        4,
        5,
        5,
    ]


def test_each_score_pair_maps_to_expected_segment(spark):
    scores_by_segment = {
        "Champions": product([4, 5], [4, 5]),
        "Loyal Customers": [(3, 3), (3, 4), (3, 5), (4, 3), (5, 3)],
        "New Buyers": [(4, 1), (5, 1)],
        "At Risk": product([1, 2], [3, 4, 5]),
        "Hibernating": product([1, 2], [1, 2]),
        "Need Attention": [(3, 1), (3, 2), (4, 2), (5, 2), (1, None), (5, None)],
    }
    rows = [
        (*scores, segment)
        for segment, pairs in scores_by_segment.items()
        for scores in pairs
    ]
    df = spark.createDataFrame(rows, "r int, f int, expected string")
    for *scores, expected, actual in collect_sorted_tuples(
        df.select("*", assign_segment("r", "f"))
    ):
        assert actual == expected, scores


def test_recency_counts_whole_days_and_frequency_counts_sessions(spark):
    assert collect_sorted_tuples(
        rfm.rfm_segments(create_edge_case_sessions(spark))
    ) == [
        ("u1", 2, 300, 6, 1, 2, 5, "125", "Hibernating"),
        ("u4", 1, 40, 3, 3, 1, 1, "311", "Need Attention"),
        ("u5", 1, 120, 1, 5, 1, 3, "513", "New Buyers"),
    ]


def test_lookback_is_start_inclusive_and_anchored_on_latest_event_of_any_type(spark):
    rows = [
        make_event("a", "P", at(microseconds=-1), user="expired"),
        make_event("b", "P", at(), user="kept"),
        make_event("c", "V", at(days=9), user="browser"),
    ]
    assert collect_sorted_tuples(
        rfm.compute_rfm_base(create_events_df(spark, rows), 10), "user_id", "Recency"
    ) == [("kept", 10)]


def test_recency_ignores_dst_transition(spark):
    rows = [
        make_event("a", "P", datetime(2024, 3, 9, 12)),
        make_event("b", "V", datetime(2024, 3, 10, 12)),
    ]
    assert collect_sorted_tuples(
        rfm.compute_rfm_base(create_events_df(spark, rows)), "Recency"
    ) == [(2,)]


def test_lookback_must_be_positive(spark):
    with pytest.raises(ValueError, match="lookback"):
        rfm.compute_rfm_base(create_events_df(spark, []), 0)


def test_segment_history_has_gap_when_buyer_has_no_payment_in_lookback(spark):
    rows = [
        make_event("a", "P", datetime(2024, 1, 1)),
        make_event("b", "P", datetime(2024, 5, 20)),
        make_event("c", "V", datetime(2024, 7, 1)),
    ]
    history = segment_changes.segment_history(
        create_events_df(spark, rows), lookback_days=60
    )
    assert collect_sorted_tuples(history, "valid_from", "valid_to") == [
        (date(2024, 2, 1), date(2024, 4, 1)),
        (date(2024, 6, 1), None),
    ]
