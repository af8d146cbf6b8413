WITH counted AS (
    SELECT u.id, status, o.id IN (SELECT order_id FROM order_details) AS detailed
    FROM user_subscriptions u JOIN meal_orders o ON u.id = user_subscription_id
    WHERE schedule_on BETWEEN start_date AND TIMESTAMP '2024-06-30'
)
SELECT id AS user_subscription_id, user_id,
       date_diff('microsecond', TIMESTAMP '2024-06-30', end_date) // 86400000000
           AS remaining_days_sub,
       CASE WHEN is_trial IS DISTINCT FROM 0 THEN 'not_paid'
            WHEN subscription_id IS DISTINCT FROM 2
              OR 2 NOT IN (SELECT id FROM subscriptions) THEN 'other_plan'
            WHEN abs(date_diff('microsecond', start_date, cancelled_at)) < 4 * 86400000000
                THEN 'early_cancel'
            WHEN end_date >= start_date + INTERVAL 32 DAY THEN 'paused'
            WHEN id NOT IN (SELECT id FROM counted) THEN 'no_orders'
            WHEN id NOT IN (SELECT id FROM counted WHERE status = 5 AND detailed) THEN 'no_delivery'
            WHEN remaining_days_sub NOT BETWEEN 5 AND 15 THEN 'outside_window'
            ELSE 'reported' END AS outcome
FROM user_subscriptions
WHERE end_date >= TIMESTAMP '2024-06-30'
