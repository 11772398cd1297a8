"""Reports on abandoned carts."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.operators import carts
from cartpath.queries import sql_parts as sql
from cartpath.sources.tables import read_events

_UNPAID = f"NOT bool_or({sql.PAYMENT})"


def abandoned_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with an add-to-cart event but no payment, which make up lost GMV."""
    return carts.abandoned_sessions(read_events(spark, data_dir))


ABANDONED_SESSIONS_SQL = f"""
SELECT session_id, min(event_timestamp) FILTER ({sql.CART}) AS carted_at,
       bool_or({sql.CHECKOUT}) AS reached_checkout, max(cart_value_inr) AS lost_value_inr
FROM user_events GROUP BY session_id HAVING bool_or({sql.CART}) AND {_UNPAID}
"""


def top_lost_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten highest-value abandoned carts and their share of its lost GMV."""
    return carts.top_lost_carts(read_events(spark, data_dir))


TOP_LOST_CARTS_SQL = f"""
SELECT {sql.month("carted_at")} AS cart_month,
       row_number() OVER (PARTITION BY cart_month ORDER BY lost_value_inr DESC, session_id)::INT
           AS cart_rank,
       session_id, lost_value_inr,
       lost_value_inr / nullif(sum(lost_value_inr) OVER (PARTITION BY cart_month), 0)
           AS share_of_month
FROM ({ABANDONED_SESSIONS_SQL})
WHERE session_id IS NOT NULL AND carted_at IS NOT NULL AND lost_value_inr IS NOT NULL
QUALIFY cart_rank <= 10
"""


def cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each abandoned cart with the user's next payment within seven days, if any."""
    return carts.cart_recovery(read_events(spark, data_dir))


CART_RECOVERY_SQL = f"""
WITH known AS (
    FROM user_events
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL),
carts AS (
    SELECT session_id, user_id, max(event_timestamp) AS abandoned_at,
           max(cart_value_inr) AS lost_value_inr
    FROM known GROUP BY ALL HAVING bool_or({sql.CART}) AND {_UNPAID})
SELECT DISTINCT ON (c.session_id, c.user_id) c.*, p.event_timestamp AS recovered_at,
       p.session_id AS recovery_session_id
FROM carts c LEFT JOIN (FROM known WHERE {sql.PAYMENT}) p ON p.user_id = c.user_id
     AND event_timestamp > abandoned_at AND event_timestamp <= abandoned_at + INTERVAL 168 HOUR
ORDER BY recovered_at, recovery_session_id
"""


def abandonment_by_cart_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the abandonment rate and lost GMV by cart value decile."""
    return carts.abandonment_by_cart_value(read_events(spark, data_dir))


ABANDONMENT_BY_CART_VALUE_SQL = f"""
WITH carts AS (
    SELECT max(cart_value_inr) AS worth, {_UNPAID} AS lost
    FROM user_events WHERE session_id IS NOT NULL GROUP BY session_id HAVING bool_or({sql.CART})),
sorted AS (SELECT list_sort(list(worth)) AS amounts FROM carts WHERE worth IS NOT NULL)
SELECT {sql.quantile_score("worth", "edges", 10)} AS value_band, min(worth) AS lowest_inr,
       max(worth) AS highest_inr, count(*) AS carted_sessions,
       count(*) FILTER (lost) AS abandoned_sessions, {sql.total("worth", "lost")} AS lost_gmv_inr,
       abandoned_sessions / carted_sessions AS abandonment_rate
FROM (SELECT *, (SELECT {sql.scaled_edges("amounts", 10)} FROM sorted) AS edges FROM carts)
GROUP BY value_band
"""


def payment_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly recovery rate and lost GMV for sessions with a failed payment."""
    return carts.payment_failure_impact(read_events(spark, data_dir))


PAYMENT_FAILURE_IMPACT_SQL = f"""
SELECT {sql.month("failed_at")} AS failure_month, count(*) AS failed_sessions,
       count(*) FILTER (paid_at >= failed_at) AS recovered_sessions,
       count(*) FILTER (lost) AS lost_sessions, {sql.total("worth", "lost")} AS lost_gmv_inr,
       recovered_sessions / failed_sessions AS recovery_rate
FROM (SELECT min(event_timestamp) FILTER (event_type = 'Payment Failed') AS failed_at,
             max(event_timestamp) FILTER ({sql.PAYMENT}) AS paid_at, {_UNPAID} AS lost,
             max(cart_value_inr) AS worth
      FROM user_events WHERE session_id IS NOT NULL GROUP BY session_id)
WHERE failed_at IS NOT NULL GROUP BY failure_month
"""


def lost_gmv_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile lost GMV across the funnel, dashboard and two rejected definitions."""
    return carts.lost_gmv_reconciliation(read_events(spark, data_dir))


def _lost_gmv_basis_sql(name: str, group_by: str, stage: str, agg_func: str) -> str:
    return f"""
    SELECT '{name}' AS basis, count(*) AS lost_sessions, {sql.total("worth")} AS lost_gmv_inr
    FROM (SELECT {agg_func}(cart_value_inr) AS worth FROM user_events
          GROUP BY {group_by} HAVING bool_or({stage}) AND {_UNPAID})
    """


LOST_GMV_RECONCILIATION_SQL = f"""
WITH bases AS (
    {_lost_gmv_basis_sql("session", "session_id", sql.CART, "max")}
    UNION ALL {_lost_gmv_basis_sql("session_user", "session_id, user_id", sql.CART, "max")}
    UNION ALL {_lost_gmv_basis_sql("checkout_only", "session_id", sql.CHECKOUT, "max")}
    UNION ALL {_lost_gmv_basis_sql("every_event", "session_id", sql.CART, "sum")})
SELECT *, (lost_gmv_inr - (SELECT lost_gmv_inr FROM bases WHERE basis = 'session'))::DECIMAL(22, 2)
              AS difference_inr
FROM bases
"""
