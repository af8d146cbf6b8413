WITH numbered AS (
    SELECT o.id, user_id, schedule_on, status,
           row_number() OVER (PARTITION BY user_id ORDER BY schedule_on, o.id) AS place
    FROM meal_orders o JOIN user_subscriptions u ON u.id = user_subscription_id
    WHERE schedule_on IS NOT NULL
), declined AS (
    SELECT *, place - row_number() OVER (PARTITION BY user_id ORDER BY place) AS streak
    FROM numbered
    WHERE status IN (6, 7)
), last_meals AS (
    SELECT user_id, max(place) AS last_meal FROM numbered WHERE status IN (5, 10) GROUP BY user_id
)
SELECT arg_min(id, place) AS first_order_id, user_id, count(*) AS declined_orders,
       min(schedule_on) AS first_declined, max(schedule_on) AS last_declined,
       coalesce(last_meal > max(place), false) AS recovered
FROM declined LEFT JOIN last_meals USING (user_id)
GROUP BY user_id, streak, last_meal
HAVING count(*) >= 2
