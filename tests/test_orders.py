"""Hand-computed test cases for order preparation, currency conversion and event log backfill."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartpath import schemas
from cartpath.operators import currency, event_log, orders
from cartpath.operators.csv_loads import parse_order_files, parse_order_lines
from cartpath.sources.csv_files import read_lines_with_headers
from cartpath.sources.tables import read_table
from tests.support.rows import STAGE_BY_CODE, START, at, collect_sorted_tuples

CODE_BY_STAGE = {stage: code for code, stage in STAGE_BY_CODE.items()}


def create_orders_df(spark, *amounts, time=START):
    rows = [(f"o{i}", "u", time, Decimal(amount)) for i, amount in enumerate(amounts)]
    return spark.createDataFrame(rows, schemas.ORDERS)


def test_prepare_orders_sums_payments_and_resolves_unique_customer_id(spark):
    order_rows = [
        ("o1", "c1", START),
        ("o2", "c2", START),
        ("o3", "c3", START),
        ("o4", "c9", START),
    ]
    payment_rows = [("o1", "10"), ("o1", "5.5"), ("o2", "20"), ("o4", "7"), ("o8", "1")]
    prepared = orders.prepare_orders(
        spark.createDataFrame(order_rows, schemas.RAW_ORDERS),
        spark.createDataFrame(
            [(order_id, Decimal(value)) for order_id, value in payment_rows],
            schemas.RAW_PAYMENTS,
        ),
        spark.createDataFrame(
            [("c1", "p1"), ("c2", "p1"), ("c3", "p2")], schemas.RAW_CUSTOMERS
        ),
    )
    assert collect_sorted_tuples(prepared) == [
        ("o1", "p1", START, Decimal("15.5")),
        ("o2", "p1", START, 20),
    ]


def test_currency_conversion_is_idempotent(spark):
    converted = currency.convert_currency(
        create_orders_df(spark, "15.50", "9999999999")
    )
    assert collect_sorted_tuples(
        converted, "transaction_amount_brl", "transaction_amount_inr"
    ) == [
        (Decimal("15.5"), Decimal("294.5")),
        (9999999999, None),
    ]
    assert collect_sorted_tuples(
        currency.convert_currency(converted)
    ) == collect_sorted_tuples(converted)


def test_dated_conversion_forward_fills_rates_and_rounds_half_to_even(spark):
    rate_rows = [(date(2023, 12, 1), Decimal("18.5")), (date(2023, 12, 31), None)]
    rates = spark.createDataFrame(rate_rows, schemas.SHOP_TABLES["fx_rates"])
    input_orders = create_orders_df(spark, "0.01", "0.03").union(
        create_orders_df(spark, "1", time=at(days=-40))
    )
    converted = currency.convert_at_dated_rates(input_orders, rates)
    assert collect_sorted_tuples(converted, "transaction_amount_inr", "rate_date") == [
        (Decimal("0.18"), date(2023, 12, 1)),
        (Decimal("0.56"), date(2023, 12, 1)),
        (19, None),
    ]


def test_only_sessions_that_reach_checkout_contain_loops(spark):
    rows = [
        (f"{has_loop}{stage}", "u", START, Decimal(5), stage, has_loop)
        for has_loop in (False, True)
        for stage in range(-1, 5)
    ]
    events = event_log.expand_sessions(
        spark.createDataFrame(rows, schemas.SESSION_SUMMARIES)
    )
    paths = {}
    for session_id, _, event_type in collect_sorted_tuples(
        events, "session_id", "step", "event_type"
    ):
        paths[session_id] = paths.get(session_id, "") + CODE_BY_STAGE[event_type]
    assert list(paths.values()) == [
        "V",
        "VC",
        "VCK",
        "VCKP",
        "V",
        "VC",
        "VCVK",
        "VCVKP",
    ]


def test_build_event_log_respects_non_linear_and_gap_minutes(spark):
    events = event_log.build_event_log(
        create_orders_df(spark, "1", "2"),
        non_linear=F.col("order_id") == "o1",
        gap_minutes=5,
    )
    rows = collect_sorted_tuples(
        events, "event_id", "session_id", "event_type", "event_timestamp"
    )
    assert (
        "".join(CODE_BY_STAGE[event_type] for _, _, event_type, _ in rows)
        == "VCKP" + "VCVKP"
    )
    assert rows[-1] == ("EVT_900008", "SES_800002", STAGE_BY_CODE["P"], at(minutes=20))


def test_event_ids_follow_lexicographic_session_id_order(spark):
    input_orders = spark.range(200_001).select(
        F.col("id").cast("string").alias("order_id"),
        F.lit("u").alias("user_id"),
        F.lit(None).cast(schemas.TIMESTAMP).alias("order_timestamp"),
        F.lit(1).cast(schemas.AMOUNT).alias("transaction_amount_inr"),
    )
    boundary_ids = [
        "EVT_900000",
        "EVT_900007",
        "EVT_900008",
        "EVT_1700003",
        "EVT_1700004",
    ]
    events = event_log.build_event_log(input_orders).where(
        F.col("event_id").isin(boundary_ids)
    )
    assert dict(collect_sorted_tuples(events, "event_id", "session_id")) == {
        "EVT_900000": "SES_1000000",
        "EVT_900007": "SES_1000001",
        "EVT_900008": "SES_800001",
        "EVT_1700003": "SES_999999",
    }


def test_implied_unpaid_sessions(spark):
    order_counts = spark.createDataFrame([(3200,), (99440,)], "orders long")
    unpaid_counts = order_counts.select(event_log.implied_unpaid_sessions("orders"))
    assert collect_sorted_tuples(unpaid_counts) == [(7467,), (232027,)]
    with pytest.raises(ValueError, match="abandonment rate"):
        event_log.implied_unpaid_sessions("orders", 1.0)


def test_repartitioning_large_files_preserves_parse_results(spark, awkward_shop):
    files = read_table(spark, awkward_shop, "order_csv_files")
    baseline = parse_order_files(files)
    repartitioned = parse_order_files(files, large_file_bytes=400)
    assert collect_sorted_tuples(repartitioned.accepted) == collect_sorted_tuples(
        baseline.accepted
    )
    assert collect_sorted_tuples(repartitioned.rejected) == collect_sorted_tuples(
        baseline.rejected
    )


def test_parsing_small_input_splits_matches_whole_file_parsing(
    spark, awkward_shop, tmp_path
):
    stored_files = read_table(spark, awkward_shop, "order_csv_files").where(
        F.col("content") != ""
    )
    line_endings = ["\n", "\r\n", "\n\n", ",surplus\n", "\r\r\n"]
    lines = (
        f"2024-01-01 10:00:00,o\r{n},u{n}{line_endings[n % 5]}" for n in range(500)
    )
    contents = [row.content for row in stored_files.collect()] + [
        "order_id\n" + "o\n" * 900
    ]
    contents.append("order_timestamp,order_id,user_id\r\n" + "".join(lines))
    files = [
        (file_id, f"{file_id}.csv", content) for file_id, content in enumerate(contents)
    ]
    for _, name, content in files:
        (tmp_path / name).write_bytes(content.encode())

    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        split_result = parse_order_lines(read_lines_with_headers(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    whole_file_result = parse_order_files(
        spark.createDataFrame(files, ["file_id", "file_name", "content"])
    )
    assert split_result.accepted.count() >= 400 and split_result.rejected.count() > 100
    for actual, expected in zip(split_result, whole_file_result):
        assert collect_sorted_tuples(actual.drop("file_id")) == collect_sorted_tuples(
            expected.drop("file_id")
        )
