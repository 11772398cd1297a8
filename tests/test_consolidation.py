"""Test consolidation of synthetic event logs: reporting, export order and rows scanned."""

from pathlib import Path

from cartpath.jobs import loads
from cartpath.plans.ordered import range_partition_and_sort
from tests.support.rows import (
    at,
    make_event,
    create_events_df,
    generate_event_log,
    collect_sorted_tuples,
)
from tests.support.tasks import collect_task_metrics


def test_sorts_numbered_rows_in_one_scan_with_balanced_partitions(spark):
    num_rows, ids = 1003, []
    sorted_df = range_partition_and_sort(
        spark.range(num_rows, 0, -1), ["id"], 4, numbered_to=num_rows
    )
    metrics = collect_task_metrics(
        spark, lambda: ids.extend(row.id for row in sorted_df.collect())
    )
    assert ids == list(range(1, num_rows + 1))
    assert (metrics.scanned, metrics.fullest_task) == (num_rows, 251)


def test_consolidation_exports_fact_table_without_sampling(spark, warehouse):
    logs = {
        "tracked": generate_event_log(spark, 10_000),
        "foreign": generate_event_log(spark, 100),
    }
    metrics = collect_task_metrics(
        spark, lambda: loads.consolidate_event_logs(warehouse, logs)
    )
    assert metrics.scanned < 8.5 * 10_000


def test_report_includes_empty_and_fully_quarantined_logs(spark, warehouse):
    valid_event = make_event("s", "V", event_id="e1")
    late_duplicate = make_event("a", "V", event_id="e1", received=at(days=1))
    null_id_event = (None, *valid_event[1:])
    logs = {
        "mixed": create_events_df(
            spark,
            [
                valid_event,
                valid_event,
                make_event("r", "V", event_id="e2"),
                make_event(None, "V"),
            ],
        ),
        "rejected": create_events_df(
            spark, [late_duplicate, null_id_event, null_id_event]
        ),
        "empty": create_events_df(spark, []),
    }
    fact_df = loads.consolidate_event_logs(warehouse, logs)
    assert collect_sorted_tuples(fact_df, "log_position", "event_id") == [
        (1, "e2"),
        (2, "e1"),
    ]
    assert warehouse.report("consolidate_event_logs") == {
        "stored": {"mixed": 2, "rejected": 0, "empty": 0},
        "quarantined": {"mixed": 2, "rejected": 3, "empty": 0},
    }
    files = sorted(Path(warehouse.export_folder("fact_user_events")).glob("*.csv"))
    lines = [line for file in files for line in file.read_text().splitlines()[1:]]
    assert [line.partition(",")[0] for line in lines] == ["e2", "e1"]
