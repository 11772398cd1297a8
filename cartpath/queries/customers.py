"""Reports on the customer base."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.operators import customers
from cartpath.queries import sql_parts as sql
from cartpath.queries.orders import canonical_orders
from cartpath.queries.rfm import (
    CUSTOMER_SEGMENTS_SQL,
    RFM_SEGMENT_HISTORY_SQL,
    customer_segments,
)
from cartpath.sources.tables import read_events, read_table


def distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users who ordered from the second store (``store_orders``)."""
    return customers.distinct_buyers(read_table(spark, data_dir, "store_orders"))


DISTINCT_BUYERS_SQL = (
    "SELECT DISTINCT user_id FROM store_orders WHERE user_id IS NOT NULL"
)


def buyer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's order counts and first and last order times across both shops."""
    store_orders = read_table(spark, data_dir, "store_orders")
    return customers.buyer_directory(canonical_orders(spark, data_dir), store_orders)


BUYER_DIRECTORY_SQL = f"""
SELECT user_id, count(DISTINCT order_id) FILTER (shop = 'main') AS main_order_count,
       count(DISTINCT order_id) FILTER (shop = 'store') AS store_order_count,
       min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at
FROM (SELECT *, 'main' AS shop FROM ({sql.PREPARED_ORDERS})
      UNION ALL BY NAME SELECT *, 'store' AS shop FROM store_orders)
WHERE user_id IS NOT NULL GROUP BY user_id
"""


def purchase_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders per customer, whose skew motivates fixed score bands."""
    return customers.purchase_frequency_distribution(canonical_orders(spark, data_dir))


PURCHASE_FREQUENCY_DISTRIBUTION_SQL = f"""
SELECT order_count, count(*) AS customers, customers / sum(customers) OVER () AS customer_share,
       sum(customers) OVER (ORDER BY order_count) / sum(customers) OVER () AS cumulative_share,
       {sql.frequency_score("order_count")} AS F_Score
FROM (SELECT count(DISTINCT order_id) AS order_count FROM ({sql.PREPARED_ORDERS})
      WHERE user_id IS NOT NULL GROUP BY user_id)
GROUP BY order_count
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and cumulative spend for monthly first-purchase cohorts."""
    return customers.cohort_retention(read_events(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH payments AS (
    SELECT *, {sql.month("min(event_timestamp) OVER (PARTITION BY user_id)")} AS cohort_month
    FROM user_events WHERE {sql.PAYMENT} AND user_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT cohort_month, date_diff('month', cohort_month, event_timestamp)::INT AS months_since,
       cohort_size, count(DISTINCT user_id) AS active_customers,
       active_customers / cohort_size AS retention_rate, {sql.total("cart_value_inr")} AS gmv_inr,
       sum(gmv_inr) OVER (PARTITION BY cohort_month ORDER BY months_since)::DECIMAL(22, 2)
           AS cumulative_gmv_inr
FROM payments
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM payments GROUP BY ALL)
     USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival curve of days from a store buyer's first order to their second."""
    return customers.repurchase_curve(read_table(spark, data_dir, "store_orders"))


REPURCHASE_CURVE_SQL = f"""
WITH buyers AS (
    SELECT list_sort(list_distinct(list(order_timestamp))) AS times,
           max(max(order_timestamp)) OVER () AS study_end
    FROM store_orders WHERE user_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY user_id),
days AS (
    SELECT {sql.whole(sql.DAY_MICROS, "times[1]", "coalesce(times[2], study_end)")} AS day_no,
           sum(count(*)) OVER (ORDER BY day_no DESC)::BIGINT AS at_risk,
           count(times[2]) AS returned, count(*) - count(times[2]) AS censored
    FROM buyers GROUP BY day_no)
SELECT *, product(1 - returned / at_risk) OVER (ORDER BY day_no) AS not_returned_share FROM days
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by lifetime spend and assign ABC tiers by cumulative revenue share."""
    return customers.revenue_concentration(read_events(spark, data_dir))


REVENUE_CONCENTRATION_SQL = f"""
SELECT user_id, spend_inr, spend_rank, at_least / overall AS cumulative_share,
       CASE WHEN (at_least - tied) * 100 < overall * 80 THEN 'A'
            WHEN (at_least - tied) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS tier
FROM (SELECT user_id, {sql.total("cart_value_inr")} AS spend_inr,
             rank() OVER (ORDER BY spend_inr DESC) AS spend_rank,
             sum(spend_inr) OVER (ORDER BY spend_inr DESC) AS at_least,
             sum(spend_inr) OVER (PARTITION BY spend_inr) AS tied, sum(spend_inr) OVER () AS overall
      FROM user_events WHERE {sql.PAYMENT} AND user_id IS NOT NULL
      GROUP BY user_id HAVING spend_inr > 0)
"""


def customer_funnel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with funnel metrics, lost GMV and customer segment."""
    events = read_events(spark, data_dir)
    return customers.customer_funnel_profile(events, customer_segments(spark, data_dir))


CUSTOMER_FUNNEL_PROFILE_SQL = f"""
WITH outcomes AS (
    SELECT user_id, count(session_id) AS sessions,
           count(session_id) FILTER (added_to_cart = 1) AS carted_sessions,
           count(session_id) FILTER (completed_payment = 1) AS paid_sessions,
           count(*) FILTER (lost) AS abandoned_sessions,
           {sql.total("final_cart_value", "lost")} AS lost_gmv_inr
    FROM (SELECT *, added_to_cart > completed_payment AND session_id IS NOT NULL AS lost
          FROM ({sql.stage_flags()}))
    GROUP BY user_id)
SELECT outcomes.*, completed_gmv_inr, last_seen_at,
       coalesce(Customer_Segment, 'Unscored') AS Customer_Segment
FROM outcomes
JOIN (SELECT user_id, {sql.total("cart_value_inr", sql.PAYMENT)} AS completed_gmv_inr,
             max(event_timestamp) AS last_seen_at FROM user_events GROUP BY ALL) USING (user_id)
LEFT JOIN ({CUSTOMER_SEGMENTS_SQL}) USING (user_id)
"""


def kpis_by_prior_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly dashboard KPIs by customer segment as of the start of the month."""
    return customers.kpis_by_prior_segment(read_events(spark, data_dir))


KPIS_BY_PRIOR_SEGMENT_SQL = sql.kpis(
    f"""(SELECT e.*, coalesce(Customer_Segment, 'Unscored') AS prior_segment
         FROM (SELECT *, {sql.month("event_timestamp")} AS event_month FROM user_events
               WHERE event_timestamp IS NOT NULL) e
         LEFT JOIN ({RFM_SEGMENT_HISTORY_SQL}) h ON h.user_id = e.user_id
              AND event_month >= valid_from AND event_month < coalesce(valid_to, 'infinity'))""",
    "event_month",
    "prior_segment",
)
