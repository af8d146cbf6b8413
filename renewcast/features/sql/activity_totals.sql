-- uses: in_period_orders, order_facts
SELECT user_subscription_id,
       count(*) AS order_count,
       count(*) FILTER (status IN (5, 10)) AS delivered_orders,
       count(*) FILTER (status = 8) AS total_cancel,
       count(*) FILTER (status IN (6, 7)) AS payment_declined_orders,
       count(issue_id) AS total_order_issues,
       count(DISTINCT schedule_on) FILTER (status = 8) AS order_cancel,
       count(DISTINCT schedule_on) FILTER (status IN (6, 7)) AS payment_fail,
       count(DISTINCT schedule_on) FILTER (issue_id IS NOT NULL) AS issue_count
FROM order_facts SEMI JOIN in_period_orders USING (order_id)
GROUP BY user_subscription_id
