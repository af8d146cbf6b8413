WITH last_periods AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS paid_periods
    FROM user_subscriptions
    WHERE is_trial = 0
    QUALIFY lead(id) OVER (PARTITION BY user_id ORDER BY start_date NULLS LAST, id) IS NULL
), last_meals AS (
    SELECT user_id, max(schedule_on) AS last_delivery
    FROM user_subscriptions u JOIN meal_orders ON u.id = user_subscription_id
    WHERE is_trial = 0 AND status IN (5, 10)
    GROUP BY user_id
)
SELECT user_id, id AS user_subscription_id, end_date,
       date_diff('microsecond', end_date, TIMESTAMP '2024-06-30') // 86400000000 AS days_lapsed,
       paid_periods, last_delivery
FROM last_periods LEFT JOIN last_meals USING (user_id)
WHERE cancelled_at IS NULL AND days_lapsed >= 11
