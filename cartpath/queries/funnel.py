"""Funnel reports over the tracked event log."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.functions.stages import EXTERNAL_STAGES
from cartpath.operators import funnel
from cartpath.queries import sql_parts as sql
from cartpath.schemas import EVENT_FACT
from cartpath.sources.tables import read_events, read_table
from cartpath.sources.warehouse import Warehouse, run_sql_with_temp_views

_STAGE_COUNT_COLUMNS = (
    "total_sessions",
    "product_view_sessions",
    "cart_sessions",
    "checkout_sessions",
    "payment_sessions",
)


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events into a temporary warehouse's fact table and query the funnel summary."""
    warehouse = Warehouse.temporary(spark)
    event_fact = read_events(spark, data_dir).select(*EVENT_FACT.names)
    warehouse.replace_event_fact(event_fact)
    return warehouse.sql(funnel.build_funnel_summary_sql())


FUNNEL_SUMMARY_SQL = sql.funnel()


def sql_over_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the funnel summary SQL on a temporary view of the event log, without a warehouse."""
    events = read_events(spark, data_dir)
    return run_sql_with_temp_views(
        spark, funnel.build_funnel_summary_sql(), fact_user_events=events
    )


SQL_OVER_TABLE_SQL = FUNNEL_SUMMARY_SQL


def session_stage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start time, funnel stage flags and maximum cart value."""
    return funnel.session_stage_flags(read_events(spark, data_dir))


SESSION_STAGE_FLAGS_SQL = sql.stage_flags()


def funnel_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and per-stage session counts."""
    return funnel.funnel_summary(read_events(spark, data_dir)).select(
        *_STAGE_COUNT_COLUMNS
    )


FUNNEL_STAGE_COUNTS_SQL = (
    f"SELECT {', '.join(_STAGE_COUNT_COLUMNS)} FROM ({FUNNEL_SUMMARY_SQL})"
)


def funnel_conversion_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid sessions as a percentage of sessions with a product view."""
    return funnel.funnel_summary(read_events(spark, data_dir)).select(
        "session_conversion_rate_pct"
    )


FUNNEL_CONVERSION_PCT_SQL = (
    f"SELECT session_conversion_rate_pct FROM ({FUNNEL_SUMMARY_SQL})"
)


def lost_cart_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross merchandise value (GMV) of abandoned carts."""
    return funnel.funnel_summary(read_events(spark, data_dir)).select(
        "lost_cart_gmv_inr"
    )


LOST_CART_GMV_SQL = f"SELECT lost_cart_gmv_inr FROM ({FUNNEL_SUMMARY_SQL})"


def funnel_custom_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the funnel for an external log with custom stage labels and no session IDs."""
    external_events = read_table(spark, data_dir, "events")
    events = funnel.with_daily_sessions(
        external_events, "user_id", "ts", "event_type", "value"
    )
    return funnel.funnel_summary(events, EXTERNAL_STAGES)


FUNNEL_CUSTOM_STAGES_SQL = sql.funnel(f"""(
    SELECT user_id, user_id || '@' || ts::DATE AS session_id, ts AS event_timestamp,
           {sql.STAGE_LABELS}[list_position(['view', 'click', 'signup', 'purchase'], event_type)]
               AS event_type,
           TRY_CAST(value::TEXT AS DECIMAL(12, 2)) AS cart_value_inr
    FROM events)""")


def funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the funnel by session start month, with month-over-month conversion change."""
    return funnel.funnel_by_month(read_events(spark, data_dir))


FUNNEL_BY_MONTH_SQL = f"""
WITH monthly AS ({sql.funnel(slices=sql.month("session_start") + " AS start_month,")})
SELECT m.*, round(m.session_conversion_rate_pct - p.session_conversion_rate_pct, 2)
                AS conversion_change_pts
FROM monthly m LEFT JOIN monthly p ON p.start_month + INTERVAL 1 MONTH = m.start_month
"""


def funnel_by_buyer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the funnel separately for returning buyers, new users and anonymous users."""
    return funnel.funnel_by_buyer_history(read_events(spark, data_dir))


_SHOPPER_TYPE = f"""
CASE WHEN user_id IS NULL THEN 'anonymous'
     WHEN EXISTS (FROM ({sql.stage_flags()}) earlier
                  WHERE earlier.user_id = flags.user_id AND earlier.completed_payment = 1
                    AND earlier.session_start < flags.session_start) THEN 'returning'
     ELSE 'new' END
"""

FUNNEL_BY_BUYER_HISTORY_SQL = sql.funnel(slices=f"{_SHOPPER_TYPE} AS shopper,")


def stage_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the funnel leaks: sessions and cart value by the furthest stage reached."""
    return funnel.stage_leakage(read_events(spark, data_dir))


STAGE_LEAKAGE_SQL = f"""
SELECT stage_no::INT AS stage_no, {sql.STAGE_LABELS}[stage_no + 1] AS stage,
       count(furthest) AS reached_sessions,
       count(*) FILTER (furthest = stage_no) AS stopped_sessions,
       {sql.total("largest", "furthest = stage_no")} AS stopped_value_inr,
       if(stage_no = 3, NULL, stopped_sessions / nullif(reached_sessions, 0)) AS drop_off_rate
FROM range(4) stages(stage_no)
LEFT JOIN (SELECT max({sql.STAGE_NO}) AS furthest, max(cart_value_inr) AS largest
           FROM user_events WHERE session_id IS NOT NULL GROUP BY session_id)
       ON furthest >= stage_no
GROUP BY stage_no
"""


def ordered_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stages each user completes in order within seven days of their first view."""
    return funnel.ordered_user_funnel(read_events(spark, data_dir))


def _next_stage_time_sql(stage_filter: str, prev_ts_col: str) -> str:
    return f"""(SELECT min(event_timestamp) FROM user_events e WHERE e.user_id = u.user_id
        AND {stage_filter} AND event_timestamp BETWEEN {prev_ts_col} AND viewed_at + INTERVAL 168 HOUR)"""


ORDERED_USER_FUNNEL_SQL = f"""
WITH viewers AS (
    SELECT user_id, min(event_timestamp) AS viewed_at FROM user_events
    WHERE {sql.VIEW} AND user_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY user_id),
carts AS (SELECT *, {_next_stage_time_sql(sql.CART, "viewed_at")} AS carted_at FROM viewers u),
checkouts AS (SELECT *, {_next_stage_time_sql(sql.CHECKOUT, "carted_at")} AS checkout_at FROM carts u),
payments AS (SELECT *, {_next_stage_time_sql(sql.PAYMENT, "checkout_at")} AS paid_at FROM checkouts u)
SELECT *, list_count([viewed_at, carted_at, checkout_at, paid_at])::INT AS stages_done FROM payments
"""
