"""Test customer erasure on synthetic event fact tables: rows deleted, scanned and shuffled."""

import pytest

from cartpath.jobs import retention
from tests.support.rows import (
    make_event,
    create_events_df,
    generate_event_log,
    collect_sorted_tuples,
)
from tests.support.tasks import collect_task_metrics


def create_erasure_requests(spark, *users):
    return spark.createDataFrame([(user,) for user in users], "user_id string")


def test_erasure_avoids_fact_table_rescan_and_shuffle_with_skewed_user(
    spark, warehouse
):
    num_rows = 12_000
    events = generate_event_log(spark, num_rows, crowd=2000).replace(
        "Payment Completed", "Product View"
    )
    warehouse.replace_event_fact(events)
    metrics = collect_task_metrics(
        spark,
        lambda: retention.erase_customers(
            warehouse, create_erasure_requests(spark, "600")
        ),
    )
    assert metrics.scanned < 8.5 * num_rows
    assert metrics.shuffled < num_rows
    assert warehouse.report("erase_customers") == {"people": 1, "rows": 4}


@pytest.mark.parametrize("copies", [1, 200], ids=["single rows", "hot rows"])
def test_erasure_preserves_duplicates_and_distinguishes_nulls_users_and_sessions(
    spark, warehouse, copies
):
    erased_keys = [("s", "gone"), (None, "gone"), ("s", None), ("s", "too")]
    retained_keys = [
        (None, None),
        ("gone", None),
        ("t", None),
        ("s", "s"),
        (None, "other"),
        ("s", ""),
    ]
    erased_rows, retained_rows = (
        [make_event(session, "V", user=user) for session, user in keys] * copies
        for keys in (erased_keys, retained_keys)
    )
    warehouse.replace_event_fact(create_events_df(spark, erased_rows + retained_rows))
    retention.erase_customers(
        warehouse, create_erasure_requests(spark, "gone", "gone", "too", "t", None)
    )
    assert collect_sorted_tuples(
        warehouse.table("fact_user_events")
    ) == collect_sorted_tuples(create_events_df(spark, retained_rows))
    assert warehouse.report("erase_customers") == {
        "people": 2,
        "rows": len(erased_rows),
    }


def test_erasure_reports_counts_when_result_is_empty(spark, warehouse):
    warehouse.replace_event_fact(create_events_df(spark, [make_event("s", "V")]))
    for erased_count in (1, 0):
        assert retention.erase_customers(
            warehouse, create_erasure_requests(spark, "u")
        ).isEmpty()
        assert warehouse.report("erase_customers") == {
            "people": erased_count,
            "rows": erased_count,
        }
