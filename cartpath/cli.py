"""Command-line interface: one subcommand per job, writing to the warehouse directory ``--out``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from cartpath.functions.money import INR_PER_BRL
from cartpath.functions.stages import EXTERNAL_STAGES
from cartpath.jobs import loads, merges, refresh, retention
from cartpath.models import buyer_outlook, cart_conversion, clusters, sales_forecast
from cartpath.operators.estimates import kpis_from_sketches
from cartpath.operators.funnel import to_delivery_schema, build_funnel_summary_sql
from cartpath.operators.kpis import filtered_kpis
from cartpath.operators.rfm import LOOKBACK_DAYS, rfm_segments
from cartpath.plans.scratch import materialize
from cartpath.queries import catalog
from cartpath.schemas import ORDERS, SHOP_TABLES
from cartpath.session import build_session
from cartpath.sources.csv_files import read_csv, read_lines
from cartpath.sources.tables import read_events, read_raw_exports, read_table
from cartpath.sources.warehouse import Warehouse
from cartpath.streaming import live_tables, windows
from cartpath.streaming.feed import Sink, read_feed, run_until_stopped
from cartpath.streaming.replay import replay

MODELS = {
    "cart-conversion": ("user_events", cart_conversion.cart_conversion_model),
    "repeat-purchase": ("store_orders", buyer_outlook.repeat_purchase_model),
    "customer-value": ("store_orders", buyer_outlook.customer_value_forecast),
    "clusters": ("user_events", clusters.rfm_clusters),
    "daily-gmv": ("user_events", sales_forecast.daily_gmv_forecast),
}

STREAMS = {
    "event-ingest": ("user_events", live_tables.event_ingest),
    "funnel-by-day": ("user_events", live_tables.funnel_by_day),
    "buyer-measures": ("user_events", live_tables.buyer_measures),
    "order-revenue": ("raw_payments", live_tables.order_revenue),
    "hourly-stages": ("user_events", windows.hourly_stages),
    "abandoned-carts": ("user_events", windows.abandoned_carts),
    "checkout-payments": ("user_events", windows.checkout_payments),
}

# CLI options are derived from each command's parameters; those without a default are required.
OPTIONS = {
    "orders": {"help": "CSV file or folder of orders"},
    "payments": {"help": "CSV file or folder of raw payments"},
    "customers": {"help": "CSV file or folder of raw customers"},
    "events": {"help": "CSV file or folder of events"},
    "files": {"help": "folder of CSV files"},
    "multiline": {
        "help": "allow line breaks inside quoted CSV fields",
        "action": "store_true",
    },
    "requests": {"help": "Parquet table of the people to erase, by user_id"},
    "by": {"help": "columns to slice by, such as device or event_hour", "nargs": "+"},
    "where": {
        "help": "filters such as device=app,mobile or event_weekday=Sun",
        "nargs": "+",
    },
    "unpaid_sessions": {
        "help": "Parquet table of the visits that ended without an order"
    },
    "data": {"help": "folder of the shop's Parquet tables"},
    "rate": {"help": "rupees per real, for amounts that are in reais", "type": Decimal},
    "lookback_days": {"help": "how many days of payments count", "type": int},
    "batch": {
        "help": "name of this run, such as its date; a repeated name changes nothing"
    },
    "text": {"help": "Spark SQL; the headline funnel if left out"},
    "name": {"help": "a report named by the list command"},
    "csv": {"help": "export CSV instead of storing a table", "action": "store_true"},
    "model": {"choices": MODELS},
    "job": {"choices": STREAMS},
    "landing": {
        "help": "folder in which Parquet files arrive; if left out, --data is replayed"
    },
    "every": {"help": "keep running, with a batch this often, such as '10 minutes'"},
    "close": {
        "help": "let all open windows time out after a replay",
        "action": "store_true",
    },
    "state_partitions": {
        "help": "partitions of a stream's state, fixed at its start",
        "type": int,
    },
}

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a subcommand. It takes a warehouse, then any of :data:`OPTIONS`."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read_visits(warehouse: Warehouse, path: str | None) -> DataFrame | None:
    return warehouse.spark.read.parquet(path) if path else None


@command
def prepare_orders(
    warehouse: Warehouse,
    orders: str,
    payments: str,
    customers: str,
    multiline: bool = False,
) -> None:
    """Join the three raw exports into one CSV of orders keyed by user."""
    loads.prepare_order_export(warehouse, orders, payments, customers, multiline)


@command
def stage_raw_exports(
    warehouse: Warehouse, orders: str, payments: str, customers: str
) -> None:
    """Load the three raw exports into typed tables, and show their control totals."""
    loads.stage_raw_exports(warehouse, orders, payments, customers).show(truncate=False)


@command
def consolidate_logs(warehouse: Warehouse, data: str) -> None:
    """Overwrite the event fact table with valid events from the tracked and external logs."""
    external_df = to_delivery_schema(
        read_table(warehouse.spark, data, "events"), EXTERNAL_STAGES
    )
    tracked_df = read_events(warehouse.spark, data)
    loads.consolidate_event_logs(
        warehouse, {"user_events": tracked_df, "events": external_df}
    )


@command
def load_order_files(
    warehouse: Warehouse, files: str, rate: Decimal = INR_PER_BRL
) -> None:
    """Load order files with varying schemas and convert their amounts to INR."""
    loads.load_order_folder(warehouse, files, rate)


@command
def load_event_fact(warehouse: Warehouse, files: str) -> None:
    """Overwrite the event fact table with valid CSV lines and quarantine the rest."""
    warehouse.protect(files)
    loads.load_event_fact(warehouse, read_lines(warehouse.spark, files))


@command
def build_event_log(
    warehouse: Warehouse,
    orders: str,
    unpaid_sessions: str | None = None,
    multiline: bool = False,
) -> None:
    """Backfill a funnel event log from orders and export it as CSV."""
    refresh.export_event_log(
        warehouse, orders, _read_visits(warehouse, unpaid_sessions), multiline
    )


@command
def segment_customers(
    warehouse: Warehouse,
    events: str,
    lookback_days: int = LOOKBACK_DAYS,
    multiline: bool = False,
) -> None:
    """Score and segment the buyers in a CSV of events, and export them as CSV."""
    refresh.export_customer_segments(warehouse, events, lookback_days, multiline)


@command
def refresh_warehouse(
    warehouse: Warehouse,
    orders: str,
    unpaid_sessions: str | None = None,
    rate: Decimal | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    multiline: bool = False,
) -> None:
    """Rebuild the event fact table and the customer dimension from prepared orders."""
    if rate is None:
        orders_df = read_csv(warehouse.spark, orders, ORDERS, multiline=multiline)
    else:
        orders_df = loads.read_prepared_orders(warehouse.spark, orders, rate, multiline)
    warehouse.protect(orders)
    unpaid_sessions_df = _read_visits(warehouse, unpaid_sessions)
    refresh.refresh_warehouse(
        warehouse, materialize(orders_df), unpaid_sessions_df, lookback_days
    )


@command
def refresh_from_raw(
    warehouse: Warehouse,
    orders: str,
    payments: str,
    customers: str,
    rate: Decimal = INR_PER_BRL,
    lookback_days: int = LOOKBACK_DAYS,
    multiline: bool = False,
) -> None:
    """Rebuild the event fact table and the customer dimension from the three raw exports."""
    exports = loads.read_raw_csv(
        warehouse.spark, orders, payments, customers, multiline
    )
    warehouse.protect(orders, payments, customers)
    refresh.refresh_from_raw_exports(
        warehouse, *map(materialize, exports), rate, lookback_days
    )


@command
def publish_dashboard(warehouse: Warehouse, lookback_days: int = LOOKBACK_DAYS) -> None:
    """Export both dashboard extracts from the event fact table, and show metrics per segment."""
    refresh.publish_dashboard(warehouse, warehouse.event_fact(), lookback_days).show()


@command
def segment_history(warehouse: Warehouse, lookback_days: int = LOOKBACK_DAYS) -> None:
    """Rebuild each customer's segment history from the event fact table."""
    refresh.store_segment_history(warehouse, warehouse.event_fact(), lookback_days)


@command
def sketch_sessions(warehouse: Warehouse) -> None:
    """Rebuild the daily session sketches from the event fact table, and show monthly estimates."""
    sketches_df = refresh.store_session_sketches(warehouse, warehouse.event_fact())
    kpis_from_sketches(sketches_df).orderBy("event_month").show()


@command
def sql(warehouse: Warehouse, text: str | None = None) -> None:
    """Show the first rows of a query on fact_user_events and dim_customer_rfm."""
    warehouse.sql(text or build_funnel_summary_sql()).show(truncate=False)


@command
def kpis(
    warehouse: Warehouse, by: Sequence[str] = (), where: Sequence[str] = ()
) -> None:
    """Compute filtered, grouped KPIs from the event fact table, save as kpis and show a preview."""
    if malformed := [condition for condition in where if "=" not in condition]:
        raise SystemExit(f"a filter reads column=value,value and not {malformed[0]!r}")
    filters = {
        name: values.split(",")
        for name, values in (text.split("=", 1) for text in where)
    }
    warehouse.replace_table(
        "kpis", filtered_kpis(warehouse.event_fact(), by, filters)
    ).show()


@command
def archive_sessions(warehouse: Warehouse, lookback_days: int = LOOKBACK_DAYS) -> None:
    """Roll up sessions older than the lookback to one row each, and show the funnel by store."""
    retention.archive_old_sessions(warehouse, lookback_days).show()


@command
def erase_customers(
    warehouse: Warehouse, requests: str, lookback_days: int = LOOKBACK_DAYS
) -> None:
    """Delete customers from the event fact table and customer dimension, and rescore the rest."""
    retention.erase_customers(
        warehouse, warehouse.spark.read.parquet(requests), lookback_days
    )


@command
def upsert_events(warehouse: Warehouse, data: str) -> None:
    """Upsert new deliveries into the event fact table; corrections replace earlier versions."""
    merges.upsert_event_fact(
        warehouse, read_events(warehouse.spark, data), min_batches=1
    )


@command
def merge_payments(warehouse: Warehouse, data: str) -> None:
    """Add new instalments and refunds to the stored order totals."""
    merges.merge_payments(
        warehouse, *read_raw_exports(warehouse.spark, data), min_batches=1
    )


@command
def refresh_daily_kpis(warehouse: Warehouse, data: str) -> None:
    """Recompute the stored daily KPIs for dates affected by new deliveries."""
    merges.refresh_daily_kpis(warehouse, read_events(warehouse.spark, data))


@command
def merge_customers(
    warehouse: Warehouse, data: str, batch: str, lookback_days: int = LOOKBACK_DAYS
) -> None:
    """Update the customer dimension and append the changes to its change feed."""
    scored_df = rfm_segments(read_events(warehouse.spark, data), lookback_days)
    merges.merge_customer_dimension(warehouse, scored_df, batch)


@command
def train(warehouse: Warehouse, model: str, data: str) -> None:
    """Fit a model, store its results and report its evaluation metrics."""
    table, job = MODELS[model]
    job(warehouse, read_table(warehouse.spark, data, table))


@command
def stream(
    warehouse: Warehouse,
    job: str,
    data: str | None = None,
    landing: str | None = None,
    every: str | None = None,
    close: bool = False,
    state_partitions: int | None = None,
) -> None:
    """Run a streaming job on a landing directory, or backfill it from a stored table."""
    spark, (table, start) = warehouse.spark, STREAMS[job]
    needs_orders = start is live_tables.order_revenue
    if data is None and (landing is None or needs_orders):
        raise SystemExit(
            "--data is needed for a replay, and for the orders that payments book to"
        )
    if needs_orders:
        start = partial(
            start, read_orders=partial(read_table, data_dir=data, name="raw_orders")
        )
    if landing is None:
        deliveries_df = read_table(spark, data, table)
        replay(
            warehouse,
            deliveries_df,
            start,
            close=close,
            state_partitions=state_partitions,
        )
    else:
        trigger = {"processingTime": every} if every else {"availableNow": True}
        sink = Sink(warehouse, trigger, state_partitions)
        run_until_stopped(start(read_feed(spark, landing, SHOP_TABLES[table]), sink))


@command
def report(warehouse: Warehouse, name: str, data: str, csv: bool = False) -> None:
    """Run a report, save it under its name and show its first rows."""
    reports = catalog()
    if name not in reports:
        raise SystemExit(
            f"there is no report {name!r}; the list command names them all"
        )
    write_output = warehouse.export_csv if csv else warehouse.replace_table
    write_output(name, reports[name](warehouse.spark, data)).show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="cartpath", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="Name the reports and say what each gives.")
    for name, function in COMMANDS.items():
        subparser = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.add_argument("--out", required=True, help="the warehouse folder")
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    if name == "list":
        for report_name, query in catalog().items():
            print(f"{report_name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cartpath").setLevel(logging.INFO)
    COMMANDS[name](Warehouse(build_session(), options.pop("out")), **options)
