-- uses: training_cohort, in_period_orders
WITH used AS (
    SELECT user_subscription_id, actual_Y = 'cancel' AS cancels
    FROM training_cohort SEMI JOIN in_period_orders USING (user_subscription_id)
), kinds AS (
    SELECT issue_id, count(DISTINCT order_id) AS order_count,
           count(DISTINCT user_subscription_id) AS subscription_count,
           count(DISTINCT user_subscription_id) FILTER (cancels) AS cancelled
    FROM used JOIN in_period_orders USING (user_subscription_id) JOIN order_issue USING (order_id)
    WHERE issue_id IS NOT NULL
    GROUP BY issue_id
)
SELECT *, cancelled / subscription_count AS cancel_rate,
       ((SELECT count(*) FROM used WHERE cancels) - cancelled)
           / nullif((SELECT count(*) FROM used) - subscription_count, 0) AS others_cancel_rate
FROM kinds
