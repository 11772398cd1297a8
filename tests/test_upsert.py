"""Tests for batch IDs and scan volume when upserting synthetic events into the fact table."""

import pytest
from pyspark.sql import functions as F

from cartpath.jobs import merges
from cartpath.sources.arrivals import Arrivals
from tests.support.rows import (
    at,
    make_event,
    create_events_df,
    generate_event_log,
    collect_sorted_tuples,
)
from tests.support.tasks import collect_task_metrics


def test_upsert_scans_source_once_per_batch(spark, warehouse):
    num_events = 6000
    metrics = collect_task_metrics(
        spark,
        lambda: merges.upsert_event_fact(
            warehouse, generate_event_log(spark, num_events)
        ),
    )
    # Two shared scans plus one per batch; the remaining reads are of persisted IDs and keys.
    assert metrics.scanned < 9 * num_events
    assert warehouse.table("fact_user_events").count() == num_events


@pytest.mark.parametrize("batches", [1, 3])
def test_batch_ids_use_content_hash_with_gaps_duplicates_and_null_ids(
    spark, warehouse, batches
):
    first_event = make_event("s", "V", event_id="e")
    latest_event = make_event(
        None, "P", None, None, None, event_id="e", received=at(days=90)
    )
    expected_rows = [latest_event, (None, *latest_event[1:])]
    events = create_events_df(
        spark,
        [
            first_event,
            first_event,
            (None, *first_event[1:]),
            latest_event,
            *expected_rows,
        ],
    )
    row_hash = F.xxhash64(F.struct("*").cast("string")).cast("decimal(28)")
    expected_batch_ids = [
        "{}_{}".format(
            *events.where(batch_filter).agg(F.count("*"), F.sum(row_hash)).first()
        )
        for batch_filter in Arrivals.of(events, batches).batches()
    ]
    assert merges.upsert_event_fact(warehouse, events.limit(0), batches).isEmpty()
    for _ in range(2):
        fact_df = merges.upsert_event_fact(warehouse, events, batches)
        assert warehouse.batch_table("fact_user_events").batches() == expected_batch_ids
    assert collect_sorted_tuples(fact_df) == collect_sorted_tuples(
        create_events_df(spark, expected_rows)
    )
