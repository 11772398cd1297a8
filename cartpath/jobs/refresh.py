"""Jobs that rebuild the event fact, the customer dimension and their derived tables and extracts.

The jobs are idempotent: every step overwrites its output with rows that depend only on the job's
inputs, so a rerun after success or a failure at any point produces the same tables and report.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.functions.money import INR_PER_BRL, Rate
from cartpath.functions.segments import SEGMENTS
from cartpath.operators.currency import convert_currency
from cartpath.operators.customers import kpis_by_segment
from cartpath.operators.estimates import daily_session_sketches
from cartpath.operators.event_log import build_event_log, compute_backfill_size
from cartpath.operators.funnel import funnel_summary
from cartpath.operators.orders import prepare_orders, count_rows_and_keys
from cartpath.operators.rfm import (
    LOOKBACK_DAYS,
    rfm_segments,
    extract_scoring_events,
    segment_counts,
)
from cartpath.operators.segment_changes import segment_history
from cartpath.plans.scratch import materialize
from cartpath.schemas import EVENT_FACT, ORDERS
from cartpath.sources.csv_files import read_csv
from cartpath.sources.warehouse import (
    CUSTOMER_TABLE,
    EVENT_FACT_TABLE,
    Warehouse,
    frees_scratch,
)


@frees_scratch
def export_event_log(
    warehouse: Warehouse,
    orders_csv: str,
    unpaid_sessions: DataFrame | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Backfill the event log from an orders CSV, export it as CSV and return its rows."""
    orders = read_csv(warehouse.spark, orders_csv, ORDERS, multiline=multiline)
    warehouse.protect(orders_csv, unpaid_sessions)
    orders = materialize(orders)
    exported = warehouse.export_csv(
        EVENT_FACT_TABLE, build_event_log(orders, unpaid_sessions)
    )
    warehouse.write_report(
        "build_event_log",
        **compute_backfill_size(orders, unpaid_sessions).first().asDict(),
    )
    return exported


@frees_scratch
def export_customer_segments(
    warehouse: Warehouse,
    events_csv: str,
    lookback_days: int = LOOKBACK_DAYS,
    multiline: bool = False,
) -> DataFrame:
    """Score the buyers in an events CSV, export the dimension as CSV and return its rows."""
    events = read_csv(warehouse.spark, events_csv, EVENT_FACT, multiline=multiline)
    warehouse.protect(events_csv)
    scored = rfm_segments(materialize(extract_scoring_events(events)), lookback_days)
    exported = warehouse.export_csv(CUSTOMER_TABLE, scored)
    segment_sizes = dict(scored.groupBy("Customer_Segment").count().collect())
    warehouse.write_report(
        "rfm_segments", customers=sum(segment_sizes.values()), segments=segment_sizes
    )
    return exported


@frees_scratch
def refresh_warehouse(
    warehouse: Warehouse,
    orders: DataFrame,
    unpaid_sessions: DataFrame | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Rebuild the event fact, its CSV export and the customer dimension from orders in rupees.

    Returns a single-row run report, which is also stored as ``refresh_report``. Without
    unpaid sessions every session converts, so the conversion rate is 100%.
    """
    warehouse.protect(orders, unpaid_sessions)
    fact = warehouse.replace_event_fact(build_event_log(orders, unpaid_sessions))
    warehouse.export_csv(EVENT_FACT_TABLE, fact.select(*EVENT_FACT.names))
    customers = warehouse.replace_table(
        CUSTOMER_TABLE, rfm_segments(fact, lookback_days)
    )

    segment_count_exprs = [
        F.count_if(F.col("Customer_Segment") == name).alias(
            name.lower().replace(" ", "_")
        )
        for name in SEGMENTS
    ]
    report = warehouse.replace_table(
        "refresh_report",
        _combine_single_row_tables(
            count_rows_and_keys(orders, "user_id").toDF(
                "order_count", "customer_count"
            ),
            fact.agg(F.count("*").alias("event_count")),
            funnel_summary(fact),
            customers.agg(F.count("*").alias("scored_customers"), *segment_count_exprs),
        ),
    )
    warehouse.write_report("warehouse_refresh", **report.first().asDict())
    return report


def _combine_single_row_tables(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row using scalar subqueries."""
    subqueries = {
        f"part_{i}": df.select(F.struct("*")).scalar() for i, df in enumerate(dfs)
    }
    base_df = dfs[0].sparkSession.range(1, numPartitions=1)
    return base_df.withColumns(subqueries).select(*(f"{name}.*" for name in subqueries))


@frees_scratch
def refresh_from_raw_exports(
    warehouse: Warehouse,
    orders: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    rate: Rate = INR_PER_BRL,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Rebuild prepared orders, the event fact and the customer dimension from the raw exports.

    Returns the dimension. Currency conversion always starts from the raw amounts, so a rerun
    never applies it twice.
    """
    warehouse.protect(orders, payments, customers)
    converted = convert_currency(prepare_orders(orders, payments, customers), rate)
    prepared = warehouse.replace_table("converted_orders", converted)
    fact = warehouse.replace_event_fact(build_event_log(prepared))
    dimension = warehouse.replace_table(
        CUSTOMER_TABLE, rfm_segments(fact, lookback_days)
    )
    warehouse.write_report(
        "raw_exports_to_segments",
        inr_per_brl=rate,
        funnel=funnel_summary(fact).first().asDict(),
        segments=dict(segment_counts(dimension).collect()),
    )
    return dimension


@frees_scratch
def store_segment_history(
    warehouse: Warehouse, events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Rebuild and return ``customer_segment_history`` by scoring the event log for each month."""
    warehouse.protect(events)
    history = segment_history(events, lookback_days)
    return warehouse.replace_table("customer_segment_history", history)


def store_session_sketches(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Rebuild ``daily_session_sketches``, used to estimate session counts for any date range."""
    warehouse.protect(events)
    return warehouse.replace_table(
        "daily_session_sketches", daily_session_sketches(events)
    )


def publish_dashboard(
    warehouse: Warehouse, events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Export the event fact and the customer dimension as CSV, and return KPIs by segment.

    A file-backed DataFrame keeps the file listing from when it was created, so both exports
    reflect the same snapshot of the log even if new events arrive during the run.
    """
    warehouse.protect(events)
    fact = events.select(*EVENT_FACT.names)
    customers = rfm_segments(events, lookback_days)
    warehouse.export_csv(EVENT_FACT_TABLE, fact)
    warehouse.export_csv(CUSTOMER_TABLE, customers)
    return kpis_by_segment(fact, customers)
