"""Tests for CSV round trips, warehouse storage and incremental batch tables."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cartpath import schemas
from cartpath.sources import folders
from cartpath.sources.csv_files import (
    check_csv,
    csv_writer,
    read_csv,
    read_export,
    read_lines,
)
from cartpath.sources.folders import Location
from cartpath.sources.warehouse import Warehouse
from tests.support.faults import stopped_write
from tests.support.rows import create_edge_case_sessions, collect_sorted_tuples

# Synthetic strings that CSV writers and readers tend to corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    "a,b",
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "\\",
    "#a",
    "\\N",
    "null",
    "₹😀",
]

parametrize_multiline = pytest.mark.parametrize("multiline", [False, True])


@pytest.mark.parametrize(
    ("line_breaks", "multiline"), [(True, True), (False, True), (False, False)]
)
def test_csv_round_trip_is_lossless(spark, tmp_path, line_breaks, multiline):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    path = str(tmp_path / "orders")
    texts = [text for text in EDGE_CASE_STRINGS if line_breaks or "\n" not in str(text)]
    rows = [(text, text, timestamp, Decimal("-0.01")) for text in texts] + [(None,) * 4]
    original_df = spark.createDataFrame(rows, schemas.ORDERS)
    csv_writer(original_df).save(path)
    assert collect_sorted_tuples(
        read_csv(spark, path, schemas.ORDERS, multiline=multiline)
    ) == collect_sorted_tuples(original_df)
    assert collect_sorted_tuples(
        read_export(spark, path, schemas.ORDERS)
    ) == collect_sorted_tuples(original_df)


@parametrize_multiline
@pytest.mark.parametrize("ends", [("\r\n", "\n"), ("\n", "\r\n")])
def test_reads_mixed_line_endings_blank_lines_and_quoted_empty_values(
    spark, tmp_path, multiline, ends
):
    first_eol, second_eol = ends
    header = "\ufefftransaction_amount_inr,order_timestamp,user_id,order_id"
    path = tmp_path / "orders.csv"
    path.write_bytes(
        f'{header}{first_eol}1,,u,o1{first_eol}"","",u,o2{second_eol}  {second_eol}{first_eol}3,,u,"o3"{second_eol}'.encode()
    )
    assert collect_sorted_tuples(
        read_csv(spark, str(path), schemas.ORDERS, multiline=multiline)
    ) == [
        ("o1", "u", None, 1),
        ("o2", "u", None, None),
        ("o3", "u", None, 3),
    ]


@parametrize_multiline
@pytest.mark.parametrize("faulty", ["c2,p2", "c2,p2,x,y"])
def test_rejects_record_with_wrong_field_count(spark, tmp_path, multiline, faulty):
    path = tmp_path / "customers.csv"
    path.write_text(f"customer_id,customer_unique_id,unread\nc1,p1,x\n{faulty}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(path), schemas.RAW_CUSTOMERS, multiline=multiline).collect()
    validation_df = check_csv(
        spark, str(path), schemas.RAW_CUSTOMERS, multiline=multiline
    )
    assert collect_sorted_tuples(validation_df, "reason", "record") == [
        (None, None),
        ("wrong number of fields", faulty),
    ]


@parametrize_multiline
def test_rejects_files_with_mismatched_headers(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_text("customer_id,customer_unique_id\nc1,p1\n")
    (tmp_path / "b.csv").write_text("customer_unique_id,customer_id\np2,c2\n")
    with pytest.raises(Exception, match="header"):
        read_csv(
            spark, str(tmp_path), schemas.RAW_CUSTOMERS, multiline=multiline
        ).collect()


def test_large_csv_is_split_across_partitions(spark, tmp_path):
    path = tmp_path / "payments.csv"
    path.write_text("order_id,payment_value\n" + f'"{"o" * 1000}",1\n' * 10_000)
    payments = read_csv(spark, str(path), schemas.RAW_PAYMENTS)
    partition_sizes = [
        size for _, size in payments.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 1 and sum(partition_sizes) == 10_000


def test_quoted_newlines_are_preserved_across_input_splits(spark, tmp_path):
    path = tmp_path / "payments.csv"
    order_id = "o,1\n" + ("o" * 99 + "\n") * 50
    path.write_text("order_id,payment_value\n" + f'"{order_id}",1\n' * 2000)
    assert spark.read.text(str(path)).rdd.getNumPartitions() > 1
    payments = read_csv(spark, str(path), schemas.RAW_PAYMENTS, multiline=True)
    assert collect_sorted_tuples(payments.groupBy(*payments.columns).count()) == [
        (order_id, 1, 2000)
    ]


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "payments.csv"
    path.write_text("payment_value,note,order_id\n1.50,x,o1\n")
    assert collect_sorted_tuples(read_csv(spark, str(path), schemas.RAW_PAYMENTS)) == [
        ("o1", Decimal("1.5"))
    ]
    with pytest.raises(ValueError, match="no column customer_id"):
        read_csv(spark, str(path), schemas.RAW_ORDERS)


def test_missing_csv_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_csv(spark, str(tmp_path / "absent.csv"), schemas.ORDERS)
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path))


def test_lines_are_numbered_in_reading_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("z\ny\n")
    (tmp_path / "b.csv").write_text("a much longer line\n\nb\n")
    lines = collect_sorted_tuples(read_lines(spark, str(tmp_path)), "line_id", "line")
    assert lines == list(enumerate(["z", "y", "a much longer line", "", "b"], start=1))


def test_replace_table_removes_stale_partitions(spark, warehouse):
    warehouse.replace_table(
        "t", spark.createDataFrame([(1, "a"), (2, "b")], ["n", "p"]), ["p"]
    )
    stored_df = warehouse.replace_table(
        "t", spark.createDataFrame([(3, "b")], ["n", "p"]), ["p"]
    )
    assert collect_sorted_tuples(stored_df) == [(3, "b")]


def test_replace_table_rejects_overwriting_its_input(spark, warehouse):
    stored_df = warehouse.replace_table("t", spark.range(3))
    with pytest.raises(ValueError, match="holds input"):
        warehouse.replace_table("t", stored_df.where("id > 0"))
    assert warehouse.table("t").count() == 3


def test_overwrite_and_incremental_modes_are_mutually_exclusive(spark, warehouse):
    warehouse.batch_table("incremental").append(1, spark.range(3))
    with pytest.raises(ValueError, match="no earlier output"):
        warehouse.replace_table("incremental", spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.batch_table("incremental").append(2, spark.range(1).toDF("other"))
    warehouse.replace_table("whole", spark.range(1))
    with pytest.raises(ValueError, match="replaces it whole"):
        warehouse.batch_table("whole")


def create_keyed_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, period string, amount long")


def summed(rows):
    return rows.groupBy("key", "period").agg(F.sum("amount").alias("amount"))


def test_merge_is_idempotent_per_batch(spark, warehouse):
    table = warehouse.batch_table("t")
    for batch_id in ("first", "second", "first", "second"):
        table.merge(
            batch_id,
            create_keyed_df(spark, ("a", "x", 1), (None, "x", 10)),
            ["key"],
            summed,
        )
    assert table.batches() == ["first", "second"]
    assert collect_sorted_tuples(table.read()) == [(None, "x", 20), ("a", "x", 2)]


def test_batch_id_must_be_filename_safe(spark, warehouse):
    with pytest.raises(ValueError, match="batch name"):
        warehouse.batch_table("t").append("2024/01/01", spark.range(1))


def test_merge_rewrites_only_directories_with_matching_keys(spark, warehouse):
    table = warehouse.batch_table("t", F.col("period"))
    table.merge(
        1,
        create_keyed_df(spark, ("same", "jan", 1), ("moves", "f b", 1), ("c", None, 1)),
        ["key"],
    )
    files_before = set(table.read().inputFiles())
    table.merge(
        2, create_keyed_df(spark, ("moves", "mar", 2), ("d", "jan", 1)), ["key"]
    )
    [dropped_file] = files_before - set(table.read().inputFiles())
    assert "part=f_b" in dropped_file
    assert collect_sorted_tuples(table.read(), "key", "amount") == [
        ("c", 1),
        ("d", 1),
        ("moves", 2),
        ("same", 1),
    ]


def test_uncommitted_batch_is_invisible_and_can_be_retried(
    spark, warehouse, monkeypatch
):
    table = warehouse.batch_table("t")
    table.append(1, create_keyed_df(spark, ("a", "x", 1)))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Location, "publish_as")
        table.append(2, create_keyed_df(spark, ("b", "x", 1)))
    assert collect_sorted_tuples(table.read(), "key") == [("a",)]
    table.append(2, create_keyed_df(spark, ("b", "x", 1)))
    assert collect_sorted_tuples(table.read(), "key") == [("a",), ("b",)]


def test_small_merge_skips_unrelated_directories_after_compaction(spark, warehouse):
    table = warehouse.batch_table("t", indexed=["key"])
    for batch_id in range(20):
        table.append(
            batch_id,
            create_keyed_df(
                spark, (f"{batch_id:02d}a", "x", 1), (f"{batch_id:02d}z", "x", 1)
            ).coalesce(1),
        )
    assert len(table.read().inputFiles()) == 2 + 4
    updates_df = create_keyed_df(
        spark, ("03a", "x", 10), ("18m", "x", 10), ("99", "x", 10)
    )
    candidate_files = set(table.read(near=updates_df).inputFiles())
    assert len(candidate_files) == 2

    # Temporarily corrupt the other files to verify that the merge never reads them.
    skipped_paths = [
        Path(unquote(urlsplit(file).path))
        for file in set(table.read().inputFiles()) - candidate_files
    ]
    original_contents = [path.read_bytes() for path in skipped_paths]
    for path in skipped_paths:
        path.write_bytes(b"not Parquet")
    table.merge(20, updates_df, ["key"], summed)
    for path, content in zip(skipped_paths, original_contents):
        path.write_bytes(content)
    assert collect_sorted_tuples(table.read().where("amount > 1"), "key", "amount") == [
        ("03a", 11),
        ("18m", 10),
        ("99", 10),
    ]
    assert table.read().count() == 42


def test_superseded_directories_are_deleted_only_by_the_run_that_created_them(
    spark, warehouse, monkeypatch
):
    table = warehouse.batch_table("t")
    data_dir = warehouse.root / "t" / "data"
    for batch_id in range(5):
        table.replace(batch_id, spark.range(1))
    first_run_dirs = data_dir.names()
    assert len(first_run_dirs) == 2
    monkeypatch.setattr(folders, "_MADE_BY_THIS_RUN", set())
    for batch_id in range(5, 9):
        table.replace(batch_id, spark.range(1))
    assert len(data_dir.names()) == 4 and set(first_run_dirs) < set(data_dir.names())


@pytest.mark.parametrize(("stopped_in", "rows"), [("/standby/t", 3), ("house/t", 5)])
def test_interrupted_overwrite_leaves_complete_table(
    spark, warehouse, stopped_in, rows
):
    warehouse.replace_table("t", spark.range(3))
    with stopped_write(stopped_in):
        warehouse.replace_table("t", spark.range(5))
    assert warehouse.table("t").count() == rows
    warehouse.replace_table("t", spark.range(7))
    assert warehouse.table("t").count() == 7


def test_sql_is_isolated_between_warehouses(spark, warehouse, tmp_path):
    count_query = "SELECT count(*) FROM fact_user_events"
    warehouse.replace_event_fact(create_edge_case_sessions(spark))
    result_df = warehouse.sql(count_query)
    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    with pytest.raises(FileNotFoundError, match="no table fact_user_events"):
        other_warehouse.sql(count_query)
    other_warehouse.replace_event_fact(create_edge_case_sessions(spark).limit(0))
    assert (
        collect_sorted_tuples(other_warehouse.sql(count_query)),
        collect_sorted_tuples(result_df),
    ) == ([(0,)], [(22,)])


@pytest.mark.parametrize(
    ("stopped_in", "readable"), [("standby", 3), ("ware house", 5)]
)
def test_interrupted_export_leaves_complete_copy(
    spark, warehouse, stopped_in, readable
):
    def count_exported_rows():
        return spark.read.csv(warehouse.export_folder("numbers"), header=True).count()

    original_save = DataFrameWriter.save
    failing_df = spark.sql("select string(raise_error('stop')) as id")

    def save_or_fail(writer, path):
        should_fail = path.endswith(f"{stopped_in}/exports/numbers")
        original_save(
            failing_df.write.format("csv").mode("overwrite") if should_fail else writer,
            path,
        )

    warehouse.export_csv("numbers", spark.range(3))
    for _ in range(2):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stop"
        ):
            patch.setattr(DataFrameWriter, "save", save_or_fail)
            warehouse.export_csv("numbers", spark.range(5))
        folders._MADE_BY_THIS_RUN.clear()
        assert count_exported_rows() == readable
    assert (
        warehouse.export_csv("numbers", spark.range(7)).count()
        == count_exported_rows()
        == 7
    )
    standby_dir = warehouse.root / "standby/exports/numbers"
    assert spark.read.csv(standby_dir.path, header=True).count() == 7


def test_multiline_input_splits_are_computed_only_once(spark, tmp_path):
    path = tmp_path / "customers.csv"
    ids = [(f"c\n{n}\n", f"u{n}") for n in range(300)]
    records = (f'"{customer}",{user}\n' for customer, user in ids)
    path.write_text(",".join(schemas.RAW_CUSTOMERS.names) + "\n" + "".join(records))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    try:
        customers = read_csv(spark, str(path), schemas.RAW_CUSTOMERS, multiline=True)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert not any(file.endswith(".csv") for file in customers.inputFiles())
    assert sorted(collect_sorted_tuples(customers)) == sorted(ids)
