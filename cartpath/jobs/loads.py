"""Ingest orders and events from exports and logs into the warehouse."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.functions.money import INR_PER_BRL, Rate
from cartpath.operators.csv_loads import (
    ValidationResult,
    parse_event_lines,
    parse_order_files,
    parse_order_lines,
)
from cartpath.operators.currency import convert_currency
from cartpath.operators.orders import prepare_orders, count_rows_and_keys
from cartpath.operators.quality import validate_events, control_totals
from cartpath.plans.ordered import range_partition_and_sort, with_global_row_number
from cartpath.plans.scratch import materialize
from cartpath.plans.sizing import sort_task_count
from cartpath.schemas import (
    EVENT_FACT,
    ORDERS,
    RAW_CUSTOMERS,
    RAW_ORDERS,
    RAW_PAYMENTS,
    SHOP_TABLES,
)
from cartpath.sources.csv_files import check_csv, read_csv, read_lines_with_headers
from cartpath.sources.warehouse import EVENT_FACT_TABLE, Warehouse, frees_scratch


def read_raw_csv(
    spark: SparkSession,
    orders_csv: str,
    payments_csv: str,
    customers_csv: str,
    multiline: bool,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the columns needed for order preparation from the three raw exports."""
    return (
        read_csv(spark, orders_csv, RAW_ORDERS, multiline=multiline),
        read_csv(spark, payments_csv, RAW_PAYMENTS, multiline=multiline),
        read_csv(spark, customers_csv, RAW_CUSTOMERS, multiline=multiline),
    )


@frees_scratch
def prepare_order_export(
    warehouse: Warehouse,
    orders_csv: str,
    payments_csv: str,
    customers_csv: str,
    multiline: bool = False,
) -> DataFrame:
    """Join the three raw CSV exports, export the result as ``prepared_orders`` and return it."""
    exports = read_raw_csv(
        warehouse.spark, orders_csv, payments_csv, customers_csv, multiline
    )
    warehouse.protect(orders_csv, payments_csv, customers_csv)
    # Orders and customers are also sampled for hot keys, so materialize them to parse only once.
    orders, payments, customers = exports
    prepared_df = materialize(
        prepare_orders(materialize(orders), payments, materialize(customers))
    )
    [(order_count, customer_count)] = count_rows_and_keys(
        prepared_df, "user_id"
    ).collect()
    export_df = warehouse.export_csv("prepared_orders", prepared_df)
    warehouse.write_report(
        "prepare_orders", orders=order_count, customers=customer_count
    )
    return export_df


def read_prepared_orders(
    spark: SparkSession, path: str, rate: Rate = INR_PER_BRL, multiline: bool = False
) -> DataFrame:
    """Read prepared orders from CSV and convert the amount, if present, to INR."""
    optional_cols = ("transaction_amount_inr",)
    orders_df = read_csv(
        spark, path, ORDERS, optional=optional_cols, multiline=multiline
    )
    return convert_currency(orders_df, rate)


@frees_scratch
def stage_raw_exports(
    warehouse: Warehouse, orders_csv: str, payments_csv: str, customers_csv: str
) -> DataFrame:
    """Load third-party exports into typed tables, and return their control totals.

    Quoted fields may contain line breaks. Records with the wrong field count or an unparseable
    value go to ``raw_export_rejects``, so stored and rejected counts reconcile with the source.
    """
    paths = {
        "raw_orders": orders_csv,
        "raw_payments": payments_csv,
        "raw_customers": customers_csv,
    }
    exports = {
        name: check_csv(warehouse.spark, path, SHOP_TABLES[name], multiline=True)
        for name, path in paths.items()
    }
    warehouse.protect(*paths.values())
    is_valid = F.col("reason").isNull()
    totals_dfs = []
    reject_dfs = []
    for name, export_df in exports.items():
        df = materialize(export_df)
        source_col = F.lit(name).alias("table_name")
        stored_df = warehouse.replace_table(
            name, df.where(is_valid).drop("reason", "record")
        )
        totals_dfs.append(control_totals(stored_df).select(source_col, "*"))
        reject_dfs.append(df.where(~is_valid).select(source_col, "reason", "record"))
    rejects_df = warehouse.replace_table(
        "raw_export_rejects", reduce(DataFrame.union, reject_dfs)
    )
    reject_counts = dict(rejects_df.groupBy("table_name").count().collect())
    warehouse.write_report(
        "stage_raw_exports", rejected=dict.fromkeys(paths, 0) | reject_counts
    )
    return reduce(DataFrame.union, totals_dfs)


@frees_scratch
def load_order_files(
    warehouse: Warehouse, files: DataFrame, rate: Rate = INR_PER_BRL
) -> DataFrame:
    """Load order files with varying schemas into ``marketplace_orders``, with amounts in INR.

    Unparseable files and lines go to ``marketplace_order_rejects`` with a rejection reason.
    """
    warehouse.protect(files)
    return _store_orders(warehouse, parse_order_files(files), rate)


@frees_scratch
def load_order_folder(
    warehouse: Warehouse, path: str, rate: Rate = INR_PER_BRL
) -> DataFrame:
    """Like :func:`load_order_files`, but read from a path and split large files across tasks."""
    warehouse.protect(path)
    lines_df = read_lines_with_headers(warehouse.spark, path)
    return _store_orders(warehouse, parse_order_lines(lines_df), rate)


def _store_orders(
    warehouse: Warehouse, parsed: ValidationResult, rate: Rate
) -> DataFrame:
    valid_df, invalid_df = parsed
    orders_df = warehouse.replace_table(
        "marketplace_orders", convert_currency(valid_df, rate)
    )
    rejects_df = warehouse.replace_table("marketplace_order_rejects", invalid_df)
    [(reject_count, line_reject_count)] = rejects_df.agg(
        F.count("*"), F.count("line_no")
    ).collect()
    warehouse.write_report(
        "load_order_files",
        inr_per_brl=rate,
        orders=orders_df.count(),
        rejected_files=reject_count - line_reject_count,
        rejected_lines=line_reject_count,
    )
    return orders_df


@frees_scratch
def load_event_fact(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the event fact table with the valid events parsed from CSV lines, and return it.

    Headers and empty lines are skipped. Invalid lines go to ``event_line_quarantine``.
    """
    warehouse.protect(lines)
    valid_df, invalid_df = parse_event_lines(lines)
    reject_count = warehouse.replace_table("event_line_quarantine", invalid_df).count()
    fact_df = warehouse.replace_event_fact(valid_df).select(*EVENT_FACT.names)
    stored_count = fact_df.count()
    warehouse.write_report(
        "load_event_fact",
        stored=stored_count,
        quarantined=reject_count,
        skipped=lines.count() - stored_count - reject_count,
    )
    return fact_df


@frees_scratch
def consolidate_event_logs(
    warehouse: Warehouse, logs: Mapping[str, DataFrame]
) -> DataFrame:
    """Overwrite the event fact table and its export with the logs' valid events; return the table.

    Each log has the event columns and ``received_at``. Events are deduplicated by ID, keeping the
    first valid delivery, and assigned a ``log_position`` in session order. All other rows go to
    ``event_log_quarantine`` with their source and rejection reason.
    """
    warehouse.protect(*logs.values())
    source_dfs = [
        log_df.select(*EVENT_FACT.names, "received_at", F.lit(name).alias("source"))
        for name, log_df in logs.items()
    ]
    validated_df = validate_events(*source_dfs)
    is_valid = F.col("reason").isNull()
    rejects_df = warehouse.replace_table(
        "event_log_quarantine", validated_df.where(~is_valid)
    )
    reject_counts = dict.fromkeys(logs, 0) | dict(
        rejects_df.groupBy("source").count().collect()
    )
    # Derive valid counts by subtraction: counting a log reads no columns and avoids revalidation.
    valid_counts = {
        name: log_df.count() - reject_counts[name] for name, log_df in logs.items()
    }
    row_count = sum(valid_counts.values())
    num_tasks = sort_task_count(warehouse.spark, row_count)

    valid_df = validated_df.where(is_valid).select(*EVENT_FACT.names)
    sort_cols = ["session_id", "event_timestamp", "event_id"]
    numbered_df = with_global_row_number(
        valid_df, sort_cols, "log_position", tasks=num_tasks
    )
    fact_df = warehouse.replace_table(EVENT_FACT_TABLE, numbered_df)
    export_df = range_partition_and_sort(
        fact_df, ["log_position"], num_tasks, numbered_to=row_count
    ).drop("log_position")
    warehouse.export_csv(EVENT_FACT_TABLE, export_df)
    warehouse.write_report(
        "consolidate_event_logs", stored=valid_counts, quarantined=reject_counts
    )
    return fact_df
