-- The headline funnel in Spark SQL, for those who query the warehouse as text.
-- A stage counts wherever it occurs in a session, and together with the stage before it.
WITH sessions AS (
    SELECT
        session_id,
        bool_or(event_type <=> 'Product View') AS viewed,
        bool_or(event_type <=> 'Add to Cart') AS carted,
        bool_or(event_type <=> 'Checkout Initiated') AS checked_out,
        bool_or(event_type <=> 'Payment Completed') AS paid,
        coalesce(max(cart_value_inr), 0) AS cart_value
    FROM fact_user_events
    GROUP BY session_id, user_id
)
SELECT
    count(DISTINCT session_id) AS total_sessions,
    sum(int(viewed)) AS product_view_sessions,
    sum(int(viewed AND carted)) AS cart_sessions,
    sum(int(carted AND checked_out)) AS checkout_sessions,
    sum(int(checked_out AND paid)) AS payment_sessions,
    round(try_divide(100 * count_if(paid), count_if(viewed)), 2) AS session_conversion_rate_pct,
    sum(if(carted AND NOT paid, cart_value, 0)) AS lost_cart_gmv_inr
FROM sessions
