"""Jobs that build, query and archive the event fact table, each run in a temporary warehouse."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.functions.stages import CHECKOUT, EXTERNAL_STAGES
from cartpath.jobs import loads, retention
from cartpath.operators.funnel import to_delivery_schema
from cartpath.operators.kpis import filtered_kpis
from cartpath.queries import sql_parts as sql
from cartpath.queries.warehouse import VALID_EVENT_PREDICATE
from cartpath.sources.tables import read_events, read_table
from cartpath.sources.warehouse import Warehouse

# Maps each request name to its group-by columns and filters.
_SLICE_REQUESTS = {
    "unfiltered": (["device", "event_hour"], {}),
    "weekend_handheld": (
        ["event_hour"],
        {"event_weekday": ["Sat", "Sun"], "device": ["mobile", "app"]},
    ),
    "checkout": (["device"], {"event_type": [CHECKOUT]}),
}


def _build_event_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.replace_event_fact(read_events(spark, data_dir))
    return warehouse


def consolidate_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the tracked and external logs into one validated event fact, sorted by session."""
    external_events = to_delivery_schema(
        read_table(spark, data_dir, "events"), EXTERNAL_STAGES
    )
    logs = {"user_events": read_events(spark, data_dir), "events": external_events}
    return loads.consolidate_event_logs(Warehouse.temporary(spark), logs)


CONSOLIDATE_EVENT_LOGS_SQL = f"""
WITH deliveries AS (
    SELECT event_id, user_id, session_id, event_timestamp, event_type,
           coalesce(cart_value_inr, 0) AS cart_value_inr, received_at
    FROM user_events
    UNION ALL
    SELECT event_id::TEXT, user_id::TEXT, user_id || '_' || ts::DATE, ts,
           coalesce({sql.STAGE_LABELS}[list_position({list(EXTERNAL_STAGES)}, event_type)],
                    event_type),
           TRY_CAST(coalesce(value, 0)::TEXT AS DECIMAL(12, 2)), ts
    FROM events),
winners AS (
    SELECT DISTINCT ON (event_id) * EXCLUDE (received_at) FROM deliveries
    WHERE cart_value_inr IS NOT NULL AND {VALID_EVENT_PREDICATE}
    ORDER BY received_at, user_id, session_id, event_timestamp, event_type, cart_value_inr)
SELECT *, row_number() OVER (ORDER BY session_id, event_timestamp, event_id) AS log_position
FROM winners
"""


def slice_stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs for three slice requests from the stored event fact."""
    fact = _build_event_warehouse(spark, data_dir).event_fact()
    kpi_dfs = [
        filtered_kpis(fact, group_cols, filters).select(
            F.lit(name).alias("request_name"), "*"
        )
        for name, (group_cols, filters) in _SLICE_REQUESTS.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), kpi_dfs)


SLICE_STORED_FACT_SQL = f"""
WITH timed AS (SELECT *, hour(event_timestamp)::INT AS event_hour FROM user_events),
weekend AS (FROM timed WHERE isodow(event_timestamp) > 5 AND device IN ('mobile', 'app')),
checkouts AS (
    SELECT * REPLACE (if({sql.CHECKOUT} OR {sql.PAYMENT}, cart_value_inr, NULL) AS cart_value_inr)
    FROM user_events)
SELECT 'unfiltered' AS request_name, * FROM ({sql.kpis("timed", "device", "event_hour")})
UNION ALL BY NAME
SELECT 'weekend_handheld' AS request_name, * FROM ({sql.kpis("weekend", "event_hour")})
UNION ALL BY NAME
SELECT 'checkout' AS request_name, * FROM ({sql.kpis("checkouts", "device")})
"""


def archive_old_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old sessions and return funnel metrics for the archived, live and combined data."""
    return retention.archive_old_sessions(_build_event_warehouse(spark, data_dir))


def _store_funnel_sql(name: str, condition: str) -> str:
    subquery = f"(FROM marked WHERE {condition})"
    return f"""
    SELECT '{name}' AS store_name, (SELECT count(*) FROM {subquery}) AS event_rows, *
    FROM ({sql.funnel(subquery)})
    """


ARCHIVE_OLD_SESSIONS_SQL = f"""
WITH marked AS MATERIALIZED (
    SELECT *, bool_and(coalesce(event_timestamp < cut, false))
                  OVER (PARTITION BY session_id, user_id) AS is_old
    FROM (SELECT *, max(event_timestamp) OVER () - to_days(364) AS cut FROM user_events))
{_store_funnel_sql("archive", "is_old")}
UNION ALL {_store_funnel_sql("live", "NOT is_old")}
UNION ALL {_store_funnel_sql("both", "true")}
"""
