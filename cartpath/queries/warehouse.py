"""Queries that run a batch job in a temporary warehouse and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.functions.clock import month_of
from cartpath.jobs import loads, merges, refresh
from cartpath.operators.rfm import rfm_segments
from cartpath.queries import sql_parts as sql
from cartpath.queries.event_log import BACKFILLED_EVENTS_SQL
from cartpath.queries.kpis import KPIS_BY_DAY_SQL
from cartpath.queries.orders import CONVERT_CURRENCY_SQL, convert_currency
from cartpath.queries.quality import LATEST_DELIVERIES
from cartpath.queries.rfm import CUSTOMER_SEGMENTS_SQL
from cartpath.schemas import EVENT_FACT
from cartpath.sources.arrivals import get_snapshot_days_ago
from cartpath.sources.tables import read_events, read_raw_exports, read_table
from cartpath.sources.warehouse import EVENT_FACT_TABLE, Warehouse

RECENT_DAYS = 30

_IS_RECENT = f"received_at >= (SELECT max(received_at) FROM user_events) - to_days({RECENT_DAYS})"


def _fields(line: str) -> str:
    raw_fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"""[nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '') FOR f IN {raw_fields}]"""


def _parse_timestamp_sql(text: str) -> str:
    parsed = f"TRY_CAST({text} AS TIMESTAMP)"
    return f"if(strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} AND year({parsed}) > 0, {parsed}, NULL)"


def _parse_amount_sql(text: str) -> str:
    is_valid_format = rf"regexp_full_match({text}, '-?\d{{1,10}}(\.\d\d?)?')"
    return f"if({is_valid_format}, TRY_CAST({text} AS DECIMAL(12, 2)), NULL)"


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event fact as CSV and read it back."""
    fact = read_events(spark, data_dir).select(*EVENT_FACT.names)
    return Warehouse.temporary(spark).export_csv(EVENT_FACT_TABLE, fact)


CSV_SINK_SQL = f"SELECT {', '.join(EVENT_FACT.names)} FROM user_events"


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event fact to a table partitioned by month and read it back."""
    month = month_of("event_timestamp").alias("event_month")
    fact = read_events(spark, data_dir).select(*EVENT_FACT.names, month)
    return Warehouse.temporary(spark).replace_table(
        EVENT_FACT_TABLE, fact, ["event_month"]
    )


TABLE_OVERWRITE_SQL = f"""
SELECT *, {sql.month("event_timestamp")} AS event_month FROM ({CSV_SINK_SQL})
"""


def load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse marketplace order files by header, cast the columns and convert amounts to INR."""
    files = read_table(spark, data_dir, "order_csv_files")
    return loads.load_order_files(Warehouse.temporary(spark), files)


LOAD_ORDER_FILES_SQL = rf"""
WITH files AS (
    SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines FROM order_csv_files),
records AS (
    SELECT file_id, header, {_fields("line")} AS fields
    FROM (SELECT file_id, {_fields("lines[1]")} AS header, unnest(lines[2:]) AS line FROM files)
    WHERE line <> '' AND len(string_split(line, '"')) % 2 = 1
          AND list_has_all(header, ['order_id', 'user_id', 'order_timestamp'])),
typed AS (
    SELECT file_id, fields[list_position(header, 'order_id')] AS order_id,
           fields[list_position(header, 'user_id')] AS user_id,
           {_parse_timestamp_sql("fields[list_position(header, 'order_timestamp')]")} AS order_timestamp,
           {_parse_amount_sql("fields[list_position(header, 'transaction_amount_inr')]")} AS brl
    FROM records WHERE len(fields) = len(header))
SELECT * EXCLUDE (brl), TRY_CAST(brl * 19 AS DECIMAL(12, 2)) AS transaction_amount_inr,
       brl AS transaction_amount_brl
FROM typed
"""


def load_event_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event fact from kiosk CSV lines, enforcing its constraints."""
    lines = read_table(spark, data_dir, "event_csv_lines")
    return loads.load_event_fact(Warehouse.temporary(spark), lines)


VALID_EVENT_PREDICATE = """
length(event_id) BETWEEN 1 AND 64 AND length(user_id) BETWEEN 1 AND 64
AND length(session_id) BETWEEN 1 AND 64 AND length(event_type) BETWEEN 1 AND 32
AND event_timestamp IS NOT NULL
"""

LOAD_EVENT_FACT_SQL = f"""
SELECT DISTINCT ON (event_id) * EXCLUDE (line_id)
FROM (SELECT line_id, fields[1] AS event_id, fields[2] AS user_id, fields[3] AS session_id,
             {_parse_timestamp_sql("fields[4]")} AS event_timestamp, fields[5] AS event_type,
             {_parse_amount_sql("coalesce(fields[6], '0')")} AS cart_value_inr
      FROM (SELECT line_id, {_fields("line")} AS fields FROM event_csv_lines)
      WHERE len(fields) IN (5, 6))
WHERE event_id <> 'event_id' AND cart_value_inr IS NOT NULL AND {VALID_EVENT_PREDICATE}
ORDER BY line_id
"""


def _build_refresh_report_sql(orders: str, events: str) -> str:
    return f"""
    WITH fact AS MATERIALIZED ({events})
    FROM (SELECT count(*) AS order_count, count(DISTINCT user_id) AS customer_count FROM {orders})
    POSITIONAL JOIN (SELECT count(*) AS event_count FROM fact)
    POSITIONAL JOIN ({sql.funnel("fact")})
    POSITIONAL JOIN (
        SELECT count(*) AS scored_customers,
               count(*) FILTER (Customer_Segment = 'Champions') AS champions,
               count(*) FILTER (Customer_Segment = 'Loyal Customers') AS loyal_customers,
               count(*) FILTER (Customer_Segment = 'New Buyers') AS new_buyers,
               count(*) FILTER (Customer_Segment = 'Need Attention') AS need_attention,
               count(*) FILTER (Customer_Segment = 'At Risk') AS at_risk,
               count(*) FILTER (Customer_Segment = 'Hibernating') AS hibernating
        FROM ({sql.customer_segments("fact")}))
    """


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the second store's orders and unpaid sessions; return the report."""
    return refresh.refresh_warehouse(
        Warehouse.temporary(spark),
        read_table(spark, data_dir, "store_orders"),
        read_table(spark, data_dir, "unpaid_sessions"),
    )


WAREHOUSE_REFRESH_SQL = _build_refresh_report_sql("store_orders", BACKFILLED_EVENTS_SQL)

_MAIN_SHOP_EVENTS_SQL = f"""
SELECT user_id, session_id, order_timestamp + to_minutes(step) AS event_timestamp,
       {sql.STAGE_LABELS}[step + 1] AS event_type, transaction_amount_inr AS cart_value_inr
FROM (SELECT *, unnest(range(4)) AS step
      FROM (SELECT *, row_number() OVER () AS session_id FROM ({CONVERT_CURRENCY_SQL})))
"""


def orders_only_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the main shop's orders (no unpaid sessions); return the report."""
    return refresh.refresh_warehouse(
        Warehouse.temporary(spark), convert_currency(spark, data_dir)
    )


ORDERS_ONLY_REFRESH_SQL = _build_refresh_report_sql(
    f"({CONVERT_CURRENCY_SQL})", _MAIN_SHOP_EVENTS_SQL
)


def raw_exports_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension end to end from the main shop's raw exports."""
    exports = read_raw_exports(spark, data_dir)
    return refresh.refresh_from_raw_exports(Warehouse.temporary(spark), *exports)


RAW_EXPORTS_TO_SEGMENTS_SQL = sql.customer_segments(f"({_MAIN_SHOP_EVENTS_SQL})")


def dashboard_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two dashboard extracts and return KPIs per customer segment."""
    return refresh.publish_dashboard(
        Warehouse.temporary(spark), read_events(spark, data_dir)
    )


DASHBOARD_BY_SEGMENT_SQL = f"""
WITH dimension AS ({CUSTOMER_SEGMENTS_SQL}),
labelled AS (
    SELECT user_events.*, coalesce(Customer_Segment, 'Unscored') AS Customer_Segment
    FROM user_events LEFT JOIN dimension USING (user_id))
SELECT Customer_Segment,
       (SELECT count(*) FROM dimension d WHERE d.Customer_Segment = k.Customer_Segment)
           AS customers,
       * EXCLUDE (Customer_Segment)
FROM ({sql.kpis("labelled", "Customer_Segment")}) k
"""


def event_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into the event fact in batches, keeping each event's latest version."""
    return merges.upsert_event_fact(
        Warehouse.temporary(spark), read_events(spark, data_dir)
    )


EVENT_FACT_UPSERT_SQL = LATEST_DELIVERIES


def prepared_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge instalments and refunds in batches and return the order totals."""
    return merges.merge_payments(
        Warehouse.temporary(spark), *read_raw_exports(spark, data_dir)
    )


PREPARED_ORDERS_MERGE_SQL = f"""
FROM (SELECT order_id, min(customer_unique_id) AS user_id,
             min(order_purchase_timestamp) AS order_timestamp
      FROM raw_orders JOIN raw_customers USING (customer_id) GROUP BY order_id)
JOIN (SELECT order_id, count(*) AS payment_rows,
             {sql.total("payment_value")} AS transaction_amount_brl,
             max(received_at) AS last_received_at
      FROM raw_payments GROUP BY order_id) USING (order_id)
"""


def daily_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the daily KPI table with events received in the last 30 days."""
    warehouse = Warehouse.temporary(spark)
    events = read_events(spark, data_dir)
    merges.refresh_daily_kpis(warehouse, get_snapshot_days_ago(events, RECENT_DAYS))
    return merges.refresh_daily_kpis(warehouse, events)


DAILY_KPI_REFRESH_SQL = f"""
SELECT k.*, refresh_action
FROM ({KPIS_BY_DAY_SQL}) k
JOIN (SELECT event_timestamp::DATE AS day,
             if(bool_and(recent), 'added', if(bool_or(recent), 'replaced', 'kept'))
                 AS refresh_action
      FROM (SELECT *, {_IS_RECENT} AS recent FROM user_events) GROUP BY day)
  ON day IS NOT DISTINCT FROM event_date
"""


def rfm_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension changes caused by events received in the last 30 days."""
    warehouse = Warehouse.temporary(spark)
    events = read_events(spark, data_dir)
    previous_snapshot = get_snapshot_days_ago(events, RECENT_DAYS)
    merges.merge_customer_dimension(
        warehouse, rfm_segments(previous_snapshot), "earlier"
    )
    return merges.merge_customer_dimension(warehouse, rfm_segments(events), "current")


RFM_DIMENSION_MERGE_SQL = f"""
SELECT user_id,
       if(o.user_id IS NULL, 'insert', if(n.user_id IS NULL, 'delete', 'update')) AS change_type,
       o.RFM_Score AS old_score, n.RFM_Score AS new_score,
       o.Customer_Segment AS old_segment, n.Customer_Segment AS new_segment
FROM ({sql.customer_segments(f"(FROM user_events WHERE NOT {_IS_RECENT})")}) o
FULL JOIN ({CUSTOMER_SEGMENTS_SQL}) n USING (user_id)
WHERE old_score IS DISTINCT FROM new_score OR old_segment IS DISTINCT FROM new_segment
"""
