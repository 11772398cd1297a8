"""Queries for order preparation, currency conversion, auditing and value scoring."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.operators import currency, orders, ranking
from cartpath.queries import sql_parts as sql
from cartpath.schemas import RAW_ORDERS
from cartpath.sources.tables import read_events, read_raw_exports, read_table


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments per order, including all instalments and refunds."""
    return orders.payment_totals(read_table(spark, data_dir, "raw_payments"))


PAYMENT_TOTALS_SQL = f"""
SELECT order_id, {sql.total("payment_value")} AS payment_total
FROM raw_payments WHERE order_id IS NOT NULL GROUP BY order_id
"""


def join_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join raw orders to their payment totals."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    return orders.join_order_payments(raw_orders, payment_totals(spark, data_dir))


JOIN_ORDER_PAYMENTS_SQL = f"""
SELECT order_id, customer_id, order_purchase_timestamp, payment_total
FROM raw_orders JOIN ({PAYMENT_TOTALS_SQL}) USING (order_id)
"""


def resolve_customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the unique customer ID for both paid and unpaid raw orders."""
    raw_orders, _, customers = read_raw_exports(spark, data_dir)
    return orders.resolve_customer_identity(
        raw_orders.select(*RAW_ORDERS.names), customers
    )


RESOLVE_CUSTOMER_IDENTITY_SQL = """
SELECT customer_id, order_id, order_purchase_timestamp, customer_unique_id
FROM raw_orders JOIN raw_customers USING (customer_id)
"""


def canonical_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main store's paid orders with unique customer IDs and amounts still in BRL."""
    return orders.prepare_orders(*read_raw_exports(spark, data_dir))


CANONICAL_ORDERS_SQL = sql.PREPARED_ORDERS


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the main store's orders to INR at the fixed rate, retaining the BRL amount."""
    return currency.convert_currency(canonical_orders(spark, data_dir))


CONVERT_CURRENCY_SQL = f"""
SELECT order_id, user_id, order_timestamp,
       TRY_CAST(o.transaction_amount_inr * 19 AS DECIMAL(12, 2)) AS transaction_amount_inr,
       o.transaction_amount_inr AS transaction_amount_brl
FROM ({sql.PREPARED_ORDERS}) o
"""


def convert_at_dated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order at the FX rate as of its date and compare with the fixed-rate amount."""
    fx_rates = read_table(spark, data_dir, "fx_rates")
    return currency.convert_at_dated_rates(canonical_orders(spark, data_dir), fx_rates)


CONVERT_AT_DATED_RATES_SQL = f"""
WITH dated AS (
    SELECT *, (SELECT max(rate_date) FROM fx_rates
               WHERE inr_per_brl > 0 AND rate_date <= order_timestamp::DATE) AS rate_date
    FROM ({sql.PREPARED_ORDERS})),
products AS (
    SELECT order_id, user_id, order_timestamp, transaction_amount_inr AS brl, rate_date,
           coalesce(inr_per_brl, 19)::DECIMAL(8, 4) AS rate,
           (brl * 100)::HUGEINT * (rate * 10000)::HUGEINT AS millionths
    FROM dated LEFT JOIN fx_rates USING (rate_date)),
rounded AS (
    SELECT *, sign(millionths) * ((abs(millionths) + 4999 + abs(millionths) // 10000 % 2) // 10000)
                  AS paise
    FROM products)
SELECT order_id, user_id, order_timestamp, brl AS transaction_amount_brl, rate_date,
       rate AS inr_per_brl, (paise * 0.01)::DECIMAL(22, 2) AS transaction_amount_inr,
       (paise * 0.01 - brl * 19)::DECIMAL(22, 2) AS difference_inr
FROM rounded
"""


def order_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and payments that the order preparation joins silently drop or duplicate."""
    return orders.order_join_audit(*read_raw_exports(spark, data_dir))


ORDER_JOIN_AUDIT_SQL = f"""
WITH totals AS ({PAYMENT_TOTALS_SQL}),
problems AS (
    SELECT order_id, 'no_payment' AS problem FROM raw_orders ANTI JOIN totals USING (order_id)
    UNION SELECT order_id, 'orphan_payment' FROM totals ANTI JOIN raw_orders USING (order_id)
    UNION SELECT order_id, 'repeated_order' FROM raw_orders GROUP BY order_id HAVING count(*) > 1
    UNION SELECT order_id, 'no_customer' FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION SELECT order_id, 'repeated_customer' FROM raw_orders WHERE customer_id IN
        (SELECT customer_id FROM raw_customers GROUP BY customer_id HAVING count(*) > 1)
    UNION SELECT order_id, 'no_person' FROM raw_orders WHERE customer_id IN
        (SELECT customer_id FROM raw_customers WHERE customer_unique_id IS NULL))
SELECT order_id, problem, coalesce(payment_total, 0) AS amount_brl
FROM problems LEFT JOIN totals USING (order_id)
"""


def unfulfilled_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly value and share of payments for canceled or unavailable orders."""
    raw_orders, payments, _ = read_raw_exports(spark, data_dir)
    return orders.unfulfilled_order_impact(raw_orders, payments)


UNFULFILLED_ORDER_IMPACT_SQL = f"""
SELECT order_month, count(DISTINCT order_id) AS paid_orders,
       count(DISTINCT order_id) FILTER (unfulfilled) AS unfulfilled_orders,
       {sql.total("payment_value * 19")} AS paid_inr,
       {sql.total("payment_value * 19", "unfulfilled")} AS unfulfilled_inr,
       unfulfilled_inr / nullif(paid_inr, 0) AS unfulfilled_share
FROM raw_payments
JOIN (SELECT order_id, {sql.month("min(order_purchase_timestamp)")} AS order_month,
             bool_or(order_status IN ('canceled', 'unavailable')) AS unfulfilled
      FROM raw_orders GROUP BY order_id) USING (order_id)
GROUP BY order_month
"""


def order_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each order has a matching payment event with the same amount."""
    prepared_orders = canonical_orders(spark, data_dir)
    return orders.order_event_reconciliation(
        prepared_orders, read_events(spark, data_dir)
    )


ORDER_EVENT_RECONCILIATION_SQL = f"""
SELECT order_id, o.user_id, order_timestamp, expected_inr,
       CASE WHEN bool_or(cart_value_inr = expected_inr) THEN 'matched'
            WHEN count(event_id) > 0 THEN 'amount_differs' ELSE 'untracked' END AS match_status,
       coalesce(min(event_timestamp) FILTER (cart_value_inr = expected_inr), min(event_timestamp))
           AS paid_at
FROM (SELECT *, (transaction_amount_inr * 19)::DECIMAL(22, 2) AS expected_inr
      FROM ({sql.PREPARED_ORDERS}) WHERE user_id IS NOT NULL AND order_timestamp IS NOT NULL) o
LEFT JOIN (FROM user_events WHERE {sql.PAYMENT}) e ON e.user_id = o.user_id
     AND event_timestamp BETWEEN order_timestamp AND order_timestamp + INTERVAL 2 HOUR
GROUP BY order_id, o.user_id, order_timestamp, expected_inr
"""


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct sessions in the event log."""
    return orders.count_rows_and_keys(read_events(spark, data_dir), "session_id")


TABLE_COUNTS_SQL = """
SELECT count(*) AS row_count, count(DISTINCT session_id) AS key_count FROM user_events
"""


def order_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second store's order count, customer count and order date range."""
    return orders.order_span(read_table(spark, data_dir, "store_orders"))


ORDER_SPAN_SQL = f"""
SELECT count(*) AS order_count, count(DISTINCT user_id) AS customer_count,
       min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at,
       if(first_order_at IS NULL, NULL,
          greatest({sql.whole(sql.DAY_MICROS, "first_order_at", "last_order_at")}, 1)) AS span_days
FROM store_orders
"""


def _read_order_values(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    store_orders = read_table(spark, data_dir, "store_orders")
    return store_orders.select("order_id", *extra_cols, "transaction_amount_inr")


def dense_value_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each store order a dense rank by amount, so equal amounts share a rank."""
    return ranking.with_dense_rank(
        _read_order_values(spark, data_dir), "transaction_amount_inr"
    )


DENSE_VALUE_RANK_SQL = """
SELECT order_id, transaction_amount_inr,
       if(transaction_amount_inr IS NULL, NULL,
          dense_rank() OVER (ORDER BY transaction_amount_inr NULLS LAST)) AS value_rank
FROM store_orders
"""


def quantile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each store order a value quintile within its category; ties share a score."""
    score_spec = ranking.ScoreSpec("value_score", "transaction_amount_inr")
    order_values = _read_order_values(spark, data_dir, "category")
    return ranking.with_quantile_scores(order_values, [score_spec], by=["category"])


QUANTILE_SCORE_SQL = f"""
SELECT order_id, o.category, transaction_amount_inr,
       {sql.quantile_score("transaction_amount_inr", "edges", 5)} AS value_score
FROM store_orders o LEFT JOIN (
    SELECT category, {sql.scaled_edges("amounts", 5)} AS edges
    FROM (SELECT category, list_sort(list(transaction_amount_inr)) AS amounts
          FROM store_orders WHERE transaction_amount_inr IS NOT NULL GROUP BY category)
) e ON o.category IS NOT DISTINCT FROM e.category
"""


def order_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank store orders by value and add ascending and descending deciles; ties share a score."""
    return ranking.rank_and_score(
        _read_order_values(spark, data_dir), "transaction_amount_inr", 10
    )


ORDER_VALUE_SCORES_SQL = f"""
SELECT * EXCLUDE (edges),
       {sql.quantile_score("transaction_amount_inr", "edges", 10)} AS score_ascending,
       {sql.quantile_score("transaction_amount_inr", "edges", 10, False)} AS score_descending
FROM (SELECT *, (SELECT {sql.scaled_edges("amounts", 10)}
                 FROM (SELECT list_sort(list(transaction_amount_inr)) AS amounts
                       FROM store_orders WHERE transaction_amount_inr IS NOT NULL)) AS edges
      FROM ({DENSE_VALUE_RANK_SQL}))
"""
