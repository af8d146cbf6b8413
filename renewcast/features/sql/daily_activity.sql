-- uses: in_period_orders, order_facts
SELECT user_subscription_id, schedule_on,
       count(*) FILTER (status = 8) AS total_cancel,
       total_cancel > 0 AS order_cancel,
       count(*) FILTER (status IN (6, 7)) AS payment_declined_orders,
       payment_declined_orders > 0 AS payment_fail,
       count(issue_id) AS total_order_issues,
       total_order_issues > 0 AS issue_count
FROM order_facts SEMI JOIN in_period_orders USING (order_id)
GROUP BY user_subscription_id, schedule_on
