"""Tests for session event sequences, sessionization and identity resolution."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from cartpath.functions.stages import PAYMENT, STAGES
from cartpath.operators import journeys, visitors
from cartpath.operators.chances import compute_conversion_probabilities
from cartpath.operators.visits import sessionize_by_inactivity
from cartpath.sources.tables import read_events
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    at,
    create_edge_case_sessions,
    make_event,
    make_session_events,
    create_events_df,
    generate_event_log,
    collect_sorted_tuples,
)
from tests.support.tasks import collect_task_metrics


def test_next_event_heuristic_flags_paid_loop_and_misses_abandoned_checkout(spark):
    assert collect_sorted_tuples(
        journeys.audit_next_event_abandonment(create_edge_case_sessions(spark))
    ) == [(5, 3, 1, 3, 1, 1 / 3)]


def test_long_session_path_is_complete_across_chunks(spark):
    paths = journeys.rank_session_paths(
        create_events_df(spark, make_session_events("s", "u", "VVVCCK" * 200 + "PP", 3))
    )
    assert collect_sorted_tuples(paths) == [("VCK" * 200 + "P", 1, 1.0, 3, 1)]


@pytest.mark.parametrize("crowd", [0, 8000], ids=["short sessions", "hot session"])
def test_stage_transitions_bound_task_size_on_large_log(spark, rows_per_task, crowd):
    events = generate_event_log(spark, 24_000, crowd)
    actual = []
    metrics = collect_task_metrics(
        spark, lambda: actual.extend(journeys.stage_transitions(events).collect())
    )
    assert metrics.fullest_task < 3 * rows_per_task
    num_sessions = (24_000 - crowd) // 4 + bool(crowd)
    expected = dict.fromkeys(pairwise(STAGES), (6000, num_sessions))
    expected |= dict.fromkeys(
        [("Start", STAGES.view), (PAYMENT, "Exit")], (num_sessions, num_sessions)
    )
    if crowd:
        expected[PAYMENT, STAGES.view] = crowd // 4 - 1, 1
    assert {row[:2]: row[2:4] for row in actual} == expected


def solve_absorption_probabilities(events):
    steps_by_session = defaultdict(set)
    for row in events:
        if (
            row.session_id is not None
            and row.event_timestamp
            and row.event_type in STAGES
        ):
            steps_by_session[row.session_id].add(
                (row.event_timestamp, STAGES.index(row.event_type))
            )
    transitions_by_month = defaultdict(Counter)
    for steps in steps_by_session.values():
        path = [STAGES[stage] for _, stage in sorted(steps)]
        path = path[: path.index(PAYMENT) + 1] if PAYMENT in path else [*path, "Exit"]
        transitions_by_month[min(steps)[0].date().replace(day=1)].update(
            pairwise(["Start", *path])
        )
    for month, counts in transitions_by_month.items():
        states = sorted({source for source, _ in counts})
        count_matrix = np.array(
            [[counts[src, dst] for dst in (*states, PAYMENT, "Exit")] for src in states]
        )
        outgoing_counts = count_matrix.sum(axis=1)
        probabilities = np.linalg.solve(
            np.diag(outgoing_counts) - count_matrix[:, :-2], count_matrix[:, -2]
        )
        yield from (
            (month, *row)
            for row in zip(states, outgoing_counts.tolist(), probabilities.tolist())
        )


@pytest.mark.parametrize("shop", ["sample_shop", "awkward_shop"])
def test_conversion_probabilities_match_markov_chain_solution(spark, request, shop):
    events = read_events(spark, request.getfixturevalue(shop))
    expected = solve_absorption_probabilities(events.collect())
    assert_same_rows(compute_conversion_probabilities(events).collect(), expected)


@pytest.mark.parametrize("crowd", [0, 8000], ids=["short sessions", "hot session"])
def test_conversion_probabilities_bound_task_size_on_large_log(
    spark, rows_per_task, crowd
):
    events = generate_event_log(spark, 24_000, crowd)
    actual = []
    metrics = collect_task_metrics(
        spark, lambda: actual.extend(compute_conversion_probabilities(events).collect())
    )
    assert metrics.fullest_task < 3 * rows_per_task
    num_sessions = (24_000 - crowd) // 4 + bool(crowd)
    expected = [(stage, num_sessions, 1.0) for stage in ("Start", *STAGES[:-1])]
    assert sorted(row[1:] for row in actual) == sorted(expected)


def test_conversion_probability_is_exactly_zero_when_payment_is_unreachable(spark):
    rows = make_session_events("loops", "u", "VCVCV", 1) + make_session_events(
        "pays", "u", "KPV", 1
    )
    probabilities = compute_conversion_probabilities(create_events_df(spark, rows))
    assert dict(collect_sorted_tuples(probabilities, "from_stage", "pay_chance")) == {
        "Start": 0.5,
        "Product View": 0.0,
        "Add to Cart": 0.0,
        "Checkout Initiated": 1.0,
    }


@pytest.mark.parametrize("copies", [1, 100], ids=["ordinary user", "hot user"])
def test_inactivity_gap_equal_to_timeout_continues_visit(spark, copies):
    timestamps = [at(), at(minutes=30), at(minutes=60, microseconds=1)]
    rows = [make_event("s", "V", timestamp) for timestamp in timestamps] * copies
    rows += [make_event("t", "V", user=f"other {i}") for i in range(300)]
    visits = sessionize_by_inactivity(create_events_df(spark, rows)).where(
        "user_id = 'u'"
    )
    assert collect_sorted_tuples(
        visits, "visit_no", "ended_at", "event_count", "source_sessions"
    ) == [
        (1, timestamps[1], 2, 1),
        (2, timestamps[2], 1, 1),
    ]


@pytest.mark.parametrize(
    "crowd", [0, 1200], ids=["ordinary users", "user beyond one task"]
)
def test_sessionization_bounds_task_size_on_large_log(spark, rows_per_task, crowd):
    events = generate_event_log(spark, 24_000, crowd)
    visits = []
    metrics = collect_task_metrics(
        spark, lambda: visits.extend(sessionize_by_inactivity(events).collect())
    )
    assert metrics.fullest_task < 3 * rows_per_task
    expected = Counter({4: (24_000 - crowd) // 4, crowd: int(crowd > 0)})
    assert Counter(visit.event_count for visit in visits) == expected
    assert {(visit.visit_no, visit.source_sessions) for visit in visits} == {(1, 1)}


def test_bot_detection_excludes_window_end_and_deduplicates_events(spark):
    def make_burst(session_id, last_timestamp):
        timestamps = [at(seconds=second) for second in range(29)] + [last_timestamp]
        return [make_event(session_id, "V", timestamp) for timestamp in timestamps]

    rows = (
        make_burst("robot", at(seconds=59.999999))
        + make_burst("person", at(seconds=60)) * 2
    )
    assert collect_sorted_tuples(
        visitors.detect_bot_sessions(create_events_df(spark, rows))
    ) == [("robot", "u", 30, 30, at())]


def test_null_session_ids_do_not_link_users(spark):
    session_users = [
        ("s", "b"),
        ("s", "c"),
        ("t", "c"),
        ("t", "a"),
        (None, "a"),
        (None, "z"),
    ]
    groups = visitors.resolve_identity_groups(
        create_events_df(
            spark, [make_event(s, "V", user=user) for s, user in session_users]
        )
    )
    assert collect_sorted_tuples(groups) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("z", "z", 1),
    ]
