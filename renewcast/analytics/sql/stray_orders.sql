WITH strays AS (
    SELECT o.id AS order_id, user_subscription_id, schedule_on, user_id,
           CASE WHEN user_subscription_id IS NULL THEN 'no_subscription'
                WHEN u.id IS NULL THEN 'unknown_subscription'
                WHEN schedule_on IS NULL OR start_date IS NULL OR end_date IS NULL
                    THEN 'missing_date'
                WHEN schedule_on < start_date THEN 'before_start'
                WHEN schedule_on > end_date THEN 'after_end' END AS reason
    FROM meal_orders o LEFT JOIN user_subscriptions u ON u.id = user_subscription_id
    WHERE reason IS NOT NULL
)
SELECT order_id, user_subscription_id, schedule_on, reason, id AS covering_id
FROM strays s
LEFT JOIN user_subscriptions u
  ON u.user_id = s.user_id AND schedule_on BETWEEN start_date AND end_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY start_date DESC, id DESC) = 1
