-- uses: in_period_orders, order_facts
SELECT *, row_number() OVER (ORDER BY otif_late, user_subscription_id) AS position
FROM (
    SELECT user_subscription_id,
           count(*) AS order_count,
           count(*) FILTER (NOT otif) AS late_orders,
           late_orders / order_count AS otif_late
    FROM order_facts SEMI JOIN in_period_orders USING (order_id)
    GROUP BY user_subscription_id
)
