-- uses: training_cohort, in_period_orders
WITH passed AS (
    SELECT 1 AS step_no, user_id FROM user_subscriptions
    UNION ALL SELECT 2, user_id FROM user_subscriptions WHERE promo_id IS NULL
    UNION ALL SELECT 3, user_id FROM user_subscriptions WHERE promo_id IS NULL AND is_trial = 0
    UNION ALL SELECT 4, user_id FROM churn_labels
    UNION ALL SELECT 5, user_id FROM churn_labels WHERE actual_Y <> 'other'
    UNION ALL SELECT 6, user_id FROM churn_labels WHERE actual_Y <> 'other'
        AND start_date BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2024-05-15'
    UNION ALL SELECT 7, user_id FROM training_cohort
    UNION ALL SELECT 8, user_id FROM training_cohort
        WHERE user_subscription_id IN (SELECT user_subscription_id FROM in_period_orders)
    UNION ALL SELECT 9, user_id FROM training_cohort WHERE user_subscription_id IN
        (SELECT user_subscription_id FROM in_period_orders WHERE status = 5)
)
SELECT step_no, step, count(user_id) AS remaining, count(DISTINCT user_id) AS user_count,
       coalesce(lag(count(user_id)) OVER (ORDER BY step_no) - count(user_id), 0) AS dropped
FROM (VALUES (1, 'all'), (2, 'no_promo'), (3, 'paid'), (4, 'on_plan'), (5, 'not_lapsed'),
             (6, 'in_window'), (7, 'not_paused'), (8, 'has_order'), (9, 'has_delivery')
     ) steps(step_no, step)
LEFT JOIN passed USING (step_no)
GROUP BY step_no, step
