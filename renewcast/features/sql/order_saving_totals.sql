-- uses: in_period_orders, order_facts
SELECT order_id, user_subscription_id, order_saving,
       (sum(order_saving) OVER (PARTITION BY user_subscription_id))::DECIMAL(22, 2) AS ac,
       order_saving::DOUBLE / nullif(ac, 0)::DOUBLE AS share
FROM order_facts SEMI JOIN in_period_orders USING (order_id)
WHERE status = 5
