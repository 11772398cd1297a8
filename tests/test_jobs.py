"""Tests for the batch jobs: CLI runs on synthetic CSV files, reruns and failure recovery."""

import csv
import io
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cartpath import cli, schemas
from cartpath.jobs import loads, merges, retention
from cartpath.operators.event_log import build_event_log
from cartpath.operators.funnel import funnel_summary
from cartpath.operators.rfm import compute_rfm_base, rfm_segments
from cartpath.queries import warehouse as warehouse_reports
from cartpath.queries.kpis import KPIS_BY_DAY_SQL
from cartpath.sources.csv_files import read_csv
from cartpath.sources.tables import read_events, read_raw_exports
from tests.support.compare import assert_matches_sql
from tests.support.faults import (
    run_with_injected_failure,
    second_commit_pattern,
    stopped_write,
)
from tests.support.rows import (
    at,
    make_out_of_order_batches,
    create_edge_case_sessions,
    make_event,
    create_events_df,
    generate_event_log,
    collect_sorted_tuples,
)
from tests.support.tasks import collect_task_metrics

RAW_EXPORTS = {
    "orders": """order_status,order_id,customer_id,order_purchase_timestamp
delivered,o1,c1,2024-01-01 10:00:00
canceled,o2,c2,2024-01-05 10:00:00
delivered,o3,c3,2024-01-06 10:00:00
""",
    "payments": "order_id,payment_value\no1,10.00\no1,5.50\no2,20\n",
    "customers": "customer_id,customer_unique_id\nc1,p1\nc2,p1\nc3,p2\n",
}


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    """Return a function that runs a CLI command against the test warehouse and Spark session."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([*map(str, args), "--out", warehouse.root.path])


@pytest.fixture
def raw_options(tmp_path):
    for name, text in RAW_EXPORTS.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return [
        arg for name in RAW_EXPORTS for arg in (f"--{name}", tmp_path / f"{name}.csv")
    ]


def test_each_export_is_valid_input_for_downstream_job(
    spark, warehouse, run, raw_options
):
    exports_dir = Path(warehouse.root.path) / "exports"
    run("prepare-orders", *raw_options)
    run("build-event-log", "--orders", exports_dir / "prepared_orders")
    run(
        "segment-customers",
        "--events",
        exports_dir / "fact_user_events",
        "--lookback-days",
        2,
    )

    assert warehouse.report("prepare_orders") == {"orders": 2, "customers": 1}
    assert warehouse.report("build_event_log") == {"events": 8, "sessions": 2}
    assert warehouse.report("rfm_segments") == {
        "customers": 1,
        "segments": {"Need Attention": 1},
    }
    dimension = spark.read.csv(str(exports_dir / "dim_customer_rfm"), header=True)
    assert collect_sorted_tuples(dimension, "user_id", "Frequency", "Monetary") == [
        ("p1", "1", "20.00")
    ]


def test_refresh_rerun_does_not_convert_currency_twice(
    warehouse, run, raw_options, tmp_path
):
    for _ in range(2):
        run("refresh-from-raw", *raw_options)
    assert collect_sorted_tuples(
        warehouse.table("dim_customer_rfm"), "Frequency", "Monetary"
    ) == [(2, Decimal("674.5"))]
    assert (
        warehouse.report("raw_exports_to_segments")["funnel"]["payment_sessions"] == 2
    )
    assert {
        name: (tmp_path / f"{name}.csv").read_text() for name in RAW_EXPORTS
    } == RAW_EXPORTS


def test_refresh_overwrites_partial_output_of_failed_run(
    spark, warehouse, run, raw_options, capsys
):
    root = Path(warehouse.root.path)
    run("prepare-orders", *raw_options)
    (root / "fact_user_events").mkdir()
    (root / "fact_user_events" / "part-0.parquet").write_text("cut short")
    run(
        "refresh-warehouse",
        "--orders",
        root / "exports" / "prepared_orders",
        "--rate",
        2,
    )
    run("publish-dashboard")
    run("sql", "--text", "SELECT sum(Monetary) FROM dim_customer_rfm")

    report = warehouse.report("warehouse_refresh")
    assert (report["order_count"], report["event_count"], report["need_attention"]) == (
        2,
        8,
        1,
    )
    assert capsys.readouterr().out.count("71.00") == 2
    exported = read_csv(
        spark, str(root / "exports" / "fact_user_events"), schemas.EVENT_FACT
    )
    assert collect_sorted_tuples(exported) == collect_sorted_tuples(
        warehouse.table("fact_user_events")
    )


def test_job_refuses_to_overwrite_directory_containing_its_input(warehouse, run):
    orders_path = (
        Path(warehouse.root.path) / "exports" / "fact_user_events" / "orders.csv"
    )
    orders_path.parent.mkdir(parents=True)
    orders_path.write_text(",".join(schemas.ORDERS.names) + "\n")
    with pytest.raises(ValueError, match="holds input"):
        run("build-event-log", "--orders", orders_path)
    assert orders_path.exists()


def test_order_files_are_parsed_with_per_file_headers(warehouse, run, tmp_path):
    files = {
        "moved": "user_id,transaction_amount_inr,order_timestamp,order_id\r\nu,2,,o1\r\nu,2\r\n",
        "no amount": 'order_id,user_id,order_timestamp\no2,"a,""b""",2024-01-01 10:00:00\n',
        "unprepared": "order_id,customer_id\no3,c\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    run("load-order-files", "--files", tmp_path / "in", "--rate", "18.5")

    assert collect_sorted_tuples(
        warehouse.table("marketplace_orders").drop("file_id")
    ) == [
        ("o1", "u", None, 37, 2),
        ("o2", 'a,"b"', at(), None, None),
    ]
    assert collect_sorted_tuples(
        warehouse.table("marketplace_order_rejects"), "line_no", "reason"
    ) == [
        (None, "no column user_id, order_timestamp"),
        (3, "wrong number of fields"),
    ]
    expected = {
        "inr_per_brl": "18.5",
        "orders": 2,
        "rejected_files": 1,
        "rejected_lines": 1,
    }
    assert warehouse.report("load_order_files") == expected
    with pytest.raises(AnalysisException):
        run("load-order-files", "--files", tmp_path / "absent")


def test_stored_quarantined_and_skipped_line_counts_reconcile(warehouse, run, tmp_path):
    (tmp_path / "kiosk.csv").write_text(
        "event_id,user_id,session_id,event_timestamp,event_type\n"
        "e1,u,s,2024-02-30 10:00:00,Product View,1\n"
        "e1,u,s,2024-01-01 10:00:00,Product View\n"
        "\n"
        "e1,u,s,2024-01-01 10:00:00,Product View,3\n"
        'e2,u,s,2024-01-01 10:00:00,Product View,"1,00"\n'
        "e3,u\n"
    )
    run("load-event-fact", "--files", tmp_path / "kiosk.csv")
    assert collect_sorted_tuples(
        warehouse.table("fact_user_events"), "event_id", "cart_value_inr"
    ) == [("e1", 0)]
    assert collect_sorted_tuples(
        warehouse.table("event_line_quarantine"), "line_id", "reason"
    ) == [
        (2, "no valid event_timestamp"),
        (5, "repeated event_id"),
        (6, "no valid cart_value_inr"),
        (7, "wrong number of fields"),
    ]
    assert warehouse.report("load_event_fact") == {
        "stored": 1,
        "quarantined": 4,
        "skipped": 2,
    }


def test_history_and_sketch_rebuilds_are_idempotent(spark, warehouse, run):
    events = create_events_df(
        spark, [make_event("s", "P"), make_event("t", "V", at(days=70))]
    )
    warehouse.replace_table("fact_user_events", events)
    for _ in range(2):
        run("segment-history")
        run("sketch-sessions")
        assert warehouse.table("customer_segment_history").count() == 1
        assert warehouse.table("daily_session_sketches").count() == 2


def test_reports_can_be_listed_and_stored(warehouse, run, sample_shop, capsys):
    cli.main(["list"])
    assert "stage_leakage: Where the funnel leaks" in capsys.readouterr().out
    run("report", "--name", "stage_leakage", "--data", sample_shop)
    assert warehouse.table("stage_leakage").count() == 4


def test_event_upsert_resumes_after_failure(spark, warehouse, awkward_shop):
    events = read_events(spark, awkward_shop)
    run_with_injected_failure(
        lambda: merges.upsert_event_fact(warehouse, events, min_batches=2),
        second_commit_pattern("fact_user_events"),
    )
    fact = warehouse.table("fact_user_events")
    assert_matches_sql(fact, warehouse_reports.EVENT_FACT_UPSERT_SQL, awkward_shop)


def test_event_upsert_is_independent_of_batch_order(spark, warehouse, awkward_shop):
    for batch in make_out_of_order_batches(read_events(spark, awkward_shop)):
        fact = merges.upsert_event_fact(warehouse, batch, min_batches=1)
    assert len(warehouse.batch_table("fact_user_events").batches()) == 3
    assert_matches_sql(fact, warehouse_reports.EVENT_FACT_UPSERT_SQL, awkward_shop)


def test_payment_merge_handles_out_of_order_batches(spark, warehouse, awkward_shop):
    orders, payments, customers = read_raw_exports(spark, awkward_shop)
    for batch in make_out_of_order_batches(payments):
        merged = merges.merge_payments(
            warehouse, orders, batch, customers, min_batches=1
        )
    assert_matches_sql(
        merged, warehouse_reports.PREPARED_ORDERS_MERGE_SQL, awkward_shop
    )


def test_daily_kpi_refresh_handles_out_of_order_batches_and_resumes_after_failure(
    spark, warehouse, awkward_shop
):
    def refresh():
        for batch in make_out_of_order_batches(read_events(spark, awkward_shop)):
            merges.refresh_daily_kpis(warehouse, batch)

    run_with_injected_failure(refresh, second_commit_pattern("daily_kpis"))
    daily_kpis = warehouse.table("daily_kpis").drop("added_in", "refreshed_in")
    assert_matches_sql(daily_kpis, KPIS_BY_DAY_SQL, awkward_shop)


def test_payments_with_same_timestamp_are_merged_across_batches(spark, warehouse):
    customers = spark.createDataFrame([("c", "p")], schemas.RAW_CUSTOMERS)
    orders = spark.createDataFrame([("o", "c", at())], schemas.RAW_ORDERS)
    for amount in (10, 5):
        payment = spark.createDataFrame(
            [("o", Decimal(amount), 1, "card", at())], schemas.PAYMENT_DELIVERIES
        )
        merged = merges.merge_payments(warehouse, orders, payment, customers)
    assert collect_sorted_tuples(merged, "transaction_amount_brl") == [(15,)]


def test_payment_merge_is_idempotent_regardless_of_batch_boundaries(
    spark, warehouse, awkward_shop
):
    orders, payments, customers = read_raw_exports(spark, awkward_shop)
    early_payments = payments.where("year(received_at) < 2024")
    for incoming, min_batches in ((early_payments, 1), (payments, 2), (payments, 5)):
        merged = merges.merge_payments(
            warehouse, orders, incoming, customers, min_batches
        )
    assert_matches_sql(
        merged, warehouse_reports.PREPARED_ORDERS_MERGE_SQL, awkward_shop
    )


def test_payment_arriving_before_its_order_is_merged_after_failure(spark, warehouse):
    customers = spark.createDataFrame([("c", "p")], schemas.RAW_CUSTOMERS)
    orders = spark.createDataFrame([("o", "c", at())], schemas.RAW_ORDERS)
    instalments = [
        ("o", Decimal(10), 1, "card", at()),
        ("o", Decimal(5), 2, "card", at(days=30)),
    ]
    payments = spark.createDataFrame(instalments, schemas.PAYMENT_DELIVERIES)

    first_payment = payments.where("payment_sequential = 1")
    assert merges.merge_payments(
        warehouse, orders.limit(0), first_payment, customers
    ).isEmpty()
    run_with_injected_failure(
        lambda: merges.merge_payments(warehouse, orders, payments, customers),
        second_commit_pattern("prepared_orders"),
    )
    assert collect_sorted_tuples(warehouse.table("prepared_orders")) == [
        ("o", "p", at(), 2, 15, at(days=30))
    ]


def test_late_arriving_payment_removes_its_cart_from_daily_lost_gmv(spark, warehouse):
    initial_rows = [
        make_event("old", "C", at(days=-40), 5),
        make_event("s", "C", at(), 70),
    ]
    late_rows = [
        make_event("s", "P", at(), 70, received=at(days=3)),
        make_event("new", "V", at(days=3)),
    ]
    initial_files = merges.refresh_daily_kpis(
        warehouse, create_events_df(spark, initial_rows)
    ).inputFiles()
    for _ in range(2):
        daily_kpis = merges.refresh_daily_kpis(
            warehouse, create_events_df(spark, initial_rows + late_rows)
        )
        kpi_rows = collect_sorted_tuples(
            daily_kpis, "event_date", "lost_gmv_inr", "refresh_action"
        )
        assert [row[1:] for row in kpi_rows] == [
            (5, "kept"),
            (0, "replaced"),
            (0, "added"),
        ]
    assert len(set(initial_files) & set(daily_kpis.inputFiles())) == 1


def test_change_feed_recovers_from_failure_between_feed_and_dimension_commits(
    spark, warehouse
):
    events = create_edge_case_sessions(spark)
    old_segments = rfm_segments(events.where("user_id < 'u5'"))
    new_segments = rfm_segments(events, lookback_days=5)
    merges.merge_customer_dimension(warehouse, old_segments, "monday")
    run_with_injected_failure(
        lambda: merges.merge_customer_dimension(warehouse, new_segments, "tuesday"),
        second_commit_pattern("dim_customer_rfm"),
    )
    change_feed = merges.merge_customer_dimension(warehouse, new_segments, "tuesday")
    expected = [("u1", "delete"), ("u4", "update"), ("u5", "insert")]
    assert collect_sorted_tuples(change_feed, "user_id", "change_type") == expected
    assert collect_sorted_tuples(
        warehouse.table("dim_customer_rfm")
    ) == collect_sorted_tuples(new_segments)


def test_order_lines_with_unbalanced_quotes_are_rejected(warehouse, run, tmp_path):
    (tmp_path / "in.csv").write_text(
        'order_id,user_id,order_timestamp\n"o\n2",u,\no3,u,\n'
    )
    run("load-order-files", "--files", tmp_path / "in.csv")
    assert collect_sorted_tuples(warehouse.table("marketplace_orders"), "order_id") == [
        ("o3",)
    ]
    rejects = collect_sorted_tuples(
        warehouse.table("marketplace_order_rejects"), "line_no", "reason"
    )
    assert rejects == [(2, "unbalanced quotes"), (3, "unbalanced quotes")]


def test_staging_reports_malformed_records_and_control_totals(
    warehouse, run, raw_options, tmp_path, capsys
):
    (tmp_path / "payments.csv").write_text(
        "received_at,order_id,payment_value,payment_sequential,payment_type\r\n"
        '1969-12-31 23:59:58.5,o1,"",1,"gift,\ncard"\n\n,o2,ten,1,card\r\n,o3\n'
    )
    (tmp_path / "customers.csv").write_text(
        ",".join(schemas.SHOP_TABLES["raw_customers"].names)
    )
    run("stage-raw-exports", *raw_options)
    assert collect_sorted_tuples(
        warehouse.table("raw_payments"), "payment_value", "payment_type"
    ) == [(None, "gift,\ncard")]
    reasons = collect_sorted_tuples(warehouse.table("raw_export_rejects"), "reason")
    assert reasons == [("unreadable payment_value",), ("wrong number of fields",)]
    rejected_counts = {"raw_orders": 0, "raw_payments": 2, "raw_customers": 0}
    assert warehouse.report("stage_raw_exports") == {"rejected": rejected_counts}
    assert "|raw_payments|received_at|1|0|1|-2.00|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_consolidated_and_quarantined_event_counts_reconcile(
    spark, warehouse, run, awkward_shop
):
    run("consolidate-logs", "--data", awkward_shop)
    report = warehouse.report("consolidate_event_logs")
    fact = warehouse.table("fact_user_events")
    for source in ("user_events", "events"):
        input_count = spark.read.parquet(f"{awkward_shop}/{source}.parquet").count()
        assert report["stored"][source] + report["quarantined"][source] == input_count
    assert (
        sum(report["stored"].values())
        == fact.count()
        == fact.dropna().select("event_id").distinct().count()
    )
    files = sorted(Path(warehouse.root.path).glob("exports/fact_user_events/*.csv"))
    exported_ids = [
        row["event_id"]
        for file in files
        for row in csv.DictReader(io.StringIO(file.read_bytes().decode()))
    ]
    assert exported_ids == [
        event_id
        for _, event_id in collect_sorted_tuples(fact, "log_position", "event_id")
    ]


def test_consolidation_deduplicates_without_writing_extra_log_copies(spark, warehouse):
    logs = {
        "tracked": generate_event_log(spark, 10_000),
        "foreign": generate_event_log(spark, 100),
    }
    metrics = collect_task_metrics(
        spark, lambda: loads.consolidate_event_logs(warehouse, logs)
    )
    # Expect three shuffles (ID hashes, two sorts) and three writes (sorted rows, table, export).
    assert metrics.shuffled < 3.2 * 10_000
    assert metrics.written < 3.2 * 10_000
    assert warehouse.report("consolidate_event_logs") == {
        "stored": {"tracked": 9900, "foreign": 100},
        "quarantined": {"tracked": 100, "foreign": 0},
    }


def test_event_type_filter_affects_only_lost_gmv(spark, warehouse, run):
    with pytest.raises(FileNotFoundError):
        run("kpis")
    warehouse.replace_event_fact(create_edge_case_sessions(spark))
    run(
        "kpis",
        "--by",
        "user_id",
        "--where",
        "event_type=Checkout Initiated",
        "event_weekday=Thu,Fri",
    )
    kpi_rows = collect_sorted_tuples(
        warehouse.table("kpis"), "user_id", "carted_sessions", "lost_gmv_inr"
    )
    assert kpi_rows == [("u2", 1, 0), ("u3", 1, 300)]
    with pytest.raises(ValueError, match="no column colour"):
        run("kpis", "--by", "colour")


def test_rfm_scoring_prunes_month_partitions_and_backfilled_events_are_not_shuffled(
    spark, warehouse
):
    execution = compute_rfm_base(
        warehouse.replace_event_fact(create_edge_case_sessions(spark))
    )._jdf.queryExecution()
    assert re.search(
        r"PartitionFilters: \[[^]]*stored_month", execution.executedPlan().toString()
    )
    events = build_event_log(
        spark.createDataFrame([("o", "u", at(), None)], schemas.ORDERS)
    )
    plan_after_explode = (
        events._jdf.queryExecution().executedPlan().toString().split("Generate")[0]
    )
    assert "Exchange" not in plan_after_explode and "Scan" not in plan_after_explode


@pytest.mark.parametrize(
    "stopped_in", ["/standby/fact_user_events", "house/fact_user_events"]
)
def test_session_archiving_is_idempotent_and_recovers_from_failure(
    spark, warehouse, run, stopped_in
):
    events = create_edge_case_sessions(spark).union(
        create_events_df(spark, [make_event("loop", "V", None, user="u1")])
    )
    warehouse.replace_event_fact(events)
    with stopped_write(stopped_in):
        run("archive-sessions", "--lookback-days", 5)
    for _ in range(2):
        run("archive-sessions", "--lookback-days", 5)
        archived = collect_sorted_tuples(
            warehouse.table("session_archive"), "session_id", "event_rows"
        )
        assert archived == [("straight", 4), ("view only", 1)]
    _, combined_funnel, live_funnel = collect_sorted_tuples(
        retention.funnel_by_store(warehouse)
    )
    assert live_funnel[1] == 18 and combined_funnel == (
        "both",
        23,
        *funnel_summary(events).first(),
    )


def test_erasure_purges_customer_from_all_files_after_failure(
    spark, warehouse, run, tmp_path
):
    retained_event = make_event("shared", "P", user="other")
    rows = [
        make_event("shared", "P", user="forget me"),
        make_event("shared", "V", user=None),
        retained_event,
        retained_event,
    ]
    warehouse.replace_event_fact(
        create_events_df(spark, [*rows, make_event("own", "V", user=None)])
    )
    run("publish-dashboard")
    requests_path = str(tmp_path / "requests")
    spark.createDataFrame([("forget me",), (None,)], "user_id string").write.parquet(
        requests_path
    )
    with stopped_write("/standby/fact_user_events"):
        run("erase-customers", "--requests", requests_path)
    run("erase-customers", "--requests", requests_path)

    assert warehouse.report("erase_customers") == {"people": 1, "rows": 2}
    remaining_rows = collect_sorted_tuples(
        warehouse.table("fact_user_events"), "session_id", "user_id"
    )
    assert remaining_rows == [("own", None), ("shared", "other"), ("shared", "other")]
    root = Path(warehouse.root.path)
    assert not any("forget me" in file.read_text() for file in root.rglob("*.csv"))
    assert not any(
        "forget me" in str(pq.ParquetFile(file).read().to_pylist())
        for file in root.rglob("*.parquet")
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("load-order-files", "marketplace_orders"),
        ("load-event-fact", "event_line_quarantine"),
    ],
)
def test_load_refuses_to_overwrite_input_files_in_output_directory(
    run, tmp_path, name, table
):
    input_file = tmp_path / "ware house" / table / "part-0.csv"
    input_file.parent.mkdir(parents=True)
    input_file.write_text("order_id,user_id,order_timestamp\no,u,\n")
    with pytest.raises(ValueError, match="holds input"):
        run(name, "--files", input_file.parent)
    assert input_file.exists()


@pytest.mark.parametrize("copies", [0, 3000], ids=["distinct rows", "hot row"])
def test_daily_kpi_refresh_bounds_task_size_on_large_log(
    spark, warehouse, rows_per_task, copies
):
    def build_events(num_rows, num_duplicates):
        duplicates = create_events_df(
            spark, [make_event("s", "P", value=1, event_id="again")] * num_duplicates
        )
        return generate_event_log(spark, num_rows, crowd=num_rows).union(duplicates)

    merges.refresh_daily_kpis(warehouse, build_events(12_000, copies))
    extended_log = build_events(16_000, copies + 2)
    kpi_rows = []
    metrics = collect_task_metrics(
        spark,
        lambda: kpi_rows.extend(
            merges.refresh_daily_kpis(warehouse, extended_log).collect()
        ),
    )
    assert metrics.fullest_task < 3 * rows_per_task
    assert sum(row.completed_gmv_inr for row in kpi_rows) == 4000 + copies + 2
    assert collect_sorted_tuples(
        warehouse.table("daily_kpis_ledger"), *extended_log.columns
    ) == collect_sorted_tuples(extended_log)
