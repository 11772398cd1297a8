"""Streaming jobs write incrementally and recover from failures without data loss or duplicates."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from cartpath import schemas
from cartpath.queries import streams as stream_reports
from cartpath.sources.tables import read_events, read_table
from cartpath.streaming import live_tables, windows
from cartpath.streaming.feed import Sink, read_feed
from cartpath.streaming.replay import replay
from tests.support.compare import assert_matches_sql
from tests.support.faults import (
    INJECTED_FAILURE_MESSAGE,
    run_with_injected_failure,
    second_commit_pattern,
)
from tests.support.rows import (
    at,
    make_out_of_order_batches,
    make_event,
    create_events_df,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, warehouse):
    """Return a helper that lands rows as a single batch and runs a streaming job on them."""
    return lambda job, *rows: replay(
        warehouse, create_events_df(spark, list(rows)), job, min_batches=1
    )


def test_ingest_skips_rewrite_on_redelivery_but_applies_tiebreak(spark, warehouse):
    def ingest(batch_id, value, received_at):
        event = make_event("s", "V", value=value, event_id="e", received=received_at)
        live_tables.ingest_events(warehouse, create_events_df(spark, [event]), batch_id)
        return warehouse.table("fact_user_events")

    files_before = ingest(0, 5, at()).inputFiles()
    fact_df = ingest(1, 1, at(days=1))
    assert set(files_before) <= set(fact_df.inputFiles())
    assert collect_sorted_tuples(fact_df, "cart_value_inr") == [(5,)]
    assert collect_sorted_tuples(ingest(2, None, at()), "cart_value_inr") == [(0,)]


def test_live_funnel_retracts_lost_gmv_and_backdates_session(warehouse, deliver):
    def collect_funnel():
        funnel_df = live_tables.read_funnel(warehouse)
        return collect_sorted_tuples(
            funnel_df, "start_date", "total_sessions", "lost_cart_gmv_inr"
        )

    deliver(live_tables.funnel_by_day, make_event("s", "C", value=70))
    assert collect_funnel() == [(date(2024, 1, 1), 1, 70)]
    late_view = make_event("s", "V", at(days=-1), received=at(days=90))
    deliver(live_tables.funnel_by_day, make_event("s", "P", at(minutes=1)), late_view)
    assert collect_funnel() == [(date(2023, 12, 31), 1, 0)]


def test_payments_expire_when_any_event_advances_event_time(warehouse, deliver):
    job = partial(live_tables.buyer_measures, lookback_days=10)
    deliver(
        job,
        make_event("a", "P", at(), 1, "gone"),
        make_event("b", "P", at(), 2, "shrinks"),
        make_event("c", "P", at(days=5), 4, "shrinks"),
        make_event("d", "P", at(days=6), 8, "ages"),
    )
    deliver(job, make_event("e", "V", at(days=12), user="browser"))
    assert collect_sorted_tuples(live_tables.read_buyer_measures(warehouse)) == [
        ("ages", at(days=6), 7, 1, 8),
        ("shrinks", at(days=5), 8, 1, 4),
    ]


def make_clock_skew_batches(stage_code):
    """Return batches where a future-dated event precedes one at the allowed lateness limit."""
    received_at = at(hours=24, minutes=30)
    return [
        [
            make_event(
                "fast", "V", at(hours=48, minutes=29), received=at(hours=24, minutes=29)
            )
        ],
        [make_event("s", stage_code, at(minutes=30), 9, received=received_at)],
        [make_event("much later", "V", at(days=9))],
    ]


def test_hourly_window_is_emitted_after_allowed_lateness(warehouse, deliver):
    on_time_event = make_event("s", "P", value=1)
    late_event = make_event("s", "P", at(days=-2), received=at())
    for batch in [
        [on_time_event, on_time_event, late_event],
        *make_clock_skew_batches("P"),
    ]:
        deliver(windows.hourly_stages, *batch)
    assert collect_sorted_tuples(warehouse.table(windows.HOURLY_TABLE)) == [
        (at(), "Payment Completed", 2, 1, 10),
        (at(hours=48), "Product View", 1, 1, 0),
    ]
    assert collect_sorted_tuples(warehouse.table(windows.EXCLUDED_EVENTS_TABLE)) == [
        late_event
    ]


def test_session_window_is_emitted_after_allowed_lateness(warehouse, deliver):
    for batch in [[make_event("s", "C", value=1)], *make_clock_skew_batches("K")]:
        deliver(windows.abandoned_carts, *batch)
    abandoned_carts_df = warehouse.table(windows.ABANDONED_CARTS_TABLE)
    assert collect_sorted_tuples(abandoned_carts_df) == [
        ("s", at(), at(minutes=30), True, 9)
    ]


def test_checkout_matches_payment_at_allowed_lateness_limit(warehouse, deliver):
    for batch in [
        [make_event("s", "K"), make_event("t", "K")],
        *make_clock_skew_batches("P"),
    ]:
        deliver(windows.checkout_payments, *batch)
    assert collect_sorted_tuples(warehouse.table(windows.CHECKOUTS_TABLE)) == [
        ("s", at(), at(minutes=30), 1800),
        ("t", at(), None, None),
    ]


@pytest.mark.parametrize(
    ("job", "written_last", "read", "sql"),
    [
        (
            live_tables.event_ingest,
            "fact_user_events",
            lambda warehouse: warehouse.table("fact_user_events"),
            stream_reports.STREAM_EVENT_INGEST_SQL,
        ),
        (
            live_tables.funnel_by_day,
            "funnel_by_day_sessions",
            live_tables.read_funnel,
            stream_reports.STREAM_FUNNEL_BY_DAY_SQL,
        ),
        (
            live_tables.buyer_measures,
            "buyer_measures",
            live_tables.read_buyer_measures,
            stream_reports.STREAM_RFM_MEASURES_SQL,
        ),
        (
            windows.checkout_payments,
            "checkout_payments_waiting",
            lambda warehouse: warehouse.table("checkout_payments"),
            stream_reports.STREAM_CHECKOUT_PAYMENTS_SQL,
        ),
    ],
    ids=["ingest", "funnel", "buyers", "checkouts"],
)
def test_stream_recovers_from_partially_written_batch(
    spark, warehouse, awkward_shop, job, written_last, read, sql
):
    events = read_events(spark, awkward_shop)
    failure_pattern = second_commit_pattern(written_last)
    run_with_injected_failure(
        lambda: replay(warehouse, events, job, 2, close=True), failure_pattern
    )
    assert_matches_sql(read(warehouse), sql, awkward_shop)


def test_hourly_windows_are_not_duplicated_on_batch_retry(
    spark, warehouse, awkward_shop
):
    events = read_events(spark, awkward_shop)
    job = partial(replay, warehouse, events, windows.hourly_stages, 2, close=True)
    run_with_injected_failure(
        job, second_commit_pattern(windows.HOURLY_TABLE), after=True
    )
    hourly_df = warehouse.table(windows.HOURLY_TABLE)
    assert_matches_sql(hourly_df, stream_reports.STREAM_HOURLY_STAGES_SQL, awkward_shop)


def test_accepted_and_quarantined_payment_counts_reconcile_after_failure(
    spark, warehouse, awkward_shop
):
    payments = read_table(spark, awkward_shop, "raw_payments")
    read_orders = partial(read_table, data_dir=awkward_shop, name="raw_orders")
    job = partial(live_tables.order_revenue, read_orders=read_orders)
    failure_pattern = second_commit_pattern("order_revenue_orders")
    run_with_injected_failure(
        lambda: replay(warehouse, payments, job, 2), failure_pattern
    )

    revenue = live_tables.read_order_revenue(warehouse)
    assert_matches_sql(revenue, stream_reports.STREAM_ORDER_REVENUE_SQL, awkward_shop)
    accepted_count = sum(
        count for (count,) in collect_sorted_tuples(revenue, "payment_rows")
    )
    assert (
        accepted_count + warehouse.table("payment_quarantine").count()
        == payments.count()
    )


def test_replay_processes_out_of_order_events_exactly_once(
    spark, warehouse, awkward_shop
):
    for batch_df in make_out_of_order_batches(read_events(spark, awkward_shop)):
        replay(warehouse, batch_df, live_tables.funnel_by_day, min_batches=1)
    funnel_df = live_tables.read_funnel(warehouse)
    assert_matches_sql(funnel_df, stream_reports.STREAM_FUNNEL_BY_DAY_SQL, awkward_shop)


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (windows.hourly_stages, windows.HOURLY_TABLE, "hour_start"),
        (windows.abandoned_carts, windows.ABANDONED_CARTS_TABLE, "started_at"),
    ],
)
def test_pre_epoch_events_are_not_dropped_as_late(spark, warehouse, job, table, column):
    timestamps = [datetime(1969, 7, 20, 20), at()]
    replay(
        warehouse,
        create_events_df(spark, [make_event("s", "C", ts) for ts in timestamps]),
        job,
        2,
        close=True,
    )
    assert collect_sorted_tuples(warehouse.table(table), column) == [
        (ts,) for ts in timestamps
    ]


def test_abandoned_carts_stream_recovers_from_write_failure(
    spark, warehouse, awkward_shop, monkeypatch
):
    job = partial(
        replay,
        warehouse,
        read_events(spark, awkward_shop),
        windows.abandoned_carts,
        2,
        close=True,
    )
    original_append_to = Sink.append_to

    def append_or_fail(sink, table, df, **options):
        if len((warehouse.root / "landing").names()) == 2:
            session_id = F.col("session_id")
            failing_col = F.when(
                F.hash(session_id) % 3 == 0, F.raise_error(INJECTED_FAILURE_MESSAGE)
            ).otherwise(session_id)
            df = df.withColumn("session_id", failing_col)
        return original_append_to(sink, table, df, **options)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Sink, "append_to", append_or_fail)
        job()
    job()
    abandoned_carts_df = warehouse.table(windows.ABANDONED_CARTS_TABLE)
    assert_matches_sql(
        abandoned_carts_df, stream_reports.STREAM_ABANDONED_CARTS_SQL, awkward_shop
    )


def test_buyers_are_not_rewritten_when_only_recency_changes(warehouse, deliver):
    deliver(live_tables.buyer_measures, make_event("a", "P", user="early"))
    files_before = set(warehouse.table(live_tables.BUYER_METRICS_TABLE).inputFiles())
    deliver(live_tables.buyer_measures, make_event("b", "P", at(days=9), user="late"))
    assert files_before < set(
        warehouse.table(live_tables.BUYER_METRICS_TABLE).inputFiles()
    )
    buyers = live_tables.read_buyer_measures(warehouse)
    assert collect_sorted_tuples(buyers, "user_id", "Recency") == [
        ("early", 10),
        ("late", 1),
    ]


def test_revenue_stream_reads_orders_added_after_startup(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    orders_path = str(tmp_path / "orders")
    landing_dir.mkdir()
    [query] = live_tables.order_revenue(
        read_feed(spark, str(landing_dir), schemas.PAYMENT_DELIVERIES),
        Sink(warehouse, {"processingTime": "100 milliseconds"}),
        lambda session: session.read.parquet(orders_path),
    )
    try:
        for order_id in ("o1", "o2"):
            order_df = spark.createDataFrame(
                [(order_id, "c", at())], schemas.RAW_ORDERS
            )
            order_df.write.parquet(orders_path, "append")
            payment_df = spark.createDataFrame(
                [(order_id, Decimal(1), 1, "card", at())], schemas.PAYMENT_DELIVERIES
            )
            payment_df.write.parquet(str(tmp_path / order_id))
            (tmp_path / order_id).rename(landing_dir / order_id)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        live_tables.read_order_revenue(warehouse), "order_count", "amount_inr"
    ) == [(2, 38)]
