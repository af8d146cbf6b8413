SELECT o.id AS order_id, user_subscription_id, schedule_on, status, user_id, end_date,
       subscription_id
FROM meal_orders o
JOIN user_subscriptions u ON u.id = user_subscription_id
WHERE schedule_on BETWEEN start_date AND end_date
