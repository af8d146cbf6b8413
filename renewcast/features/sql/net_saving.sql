-- uses: in_period_orders
SELECT user_subscription_id,
       coalesce(sum(total_saving), 0)::DECIMAL(22, 2) AS gross_saving,
       fee,
       (gross_saving - fee)::DECIMAL(22, 2) AS saving
FROM in_period_orders
JOIN subscriptions ON id = subscription_id
LEFT JOIN (SELECT DISTINCT * FROM order_details) USING (order_id)
WHERE status = 5
GROUP BY user_subscription_id, fee
